"""All credentials in these tests are fake."""

import hashlib
import random
import re
import string
from collections import Counter
from math import log2

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwork.llm.queries import build_span_report
from shelfwork.llm.secret_scan import (
    PATTERN_KINDS,
    SecretScanner,
    find_secrets,
    redact_secrets,
    iter_window_entropies,
)
from tests.comparing import collect_sorted
from tests.llm.corpus import make_documents_df, generate_text

RANDOM_TOKEN = "q7Zp2LmX9vTb4KcR8wNy3HdF6sJe"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
TEXT_FRAGMENTS = [
    *" =:'\"𝄞-",
    "Token",
    "api_key=",
    "toKen=",
    "AKIA",
    "AB12CD",
    "0a1b2c3d4e5f6a7b",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8).map("".join))
def test_patterns_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in filter(is_valid, re.finditer(pattern, text))
    ]
    actual = [span for span in SecretScanner().spans(text) if span[0] in PATTERN_KINDS]
    assert actual == sorted(expected, key=lambda span: span[1])


@settings(deadline=None)
@given(st.text("abcd", max_size=60), st.integers(1, 20))
def test_sliding_window_entropy_matches_brute_force(text, size):
    window_counts = [
        Counter(text[start : start + size]).values()
        for start in range(len(text) - size + 1)
    ]
    expected = [
        -sum(n / size * log2(n / size) for n in counts) for counts in window_counts
    ]
    assert list(iter_window_entropies(text, size)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "letters", ["ABCDEF", string.ascii_lowercase, string.ascii_letters + "+/"]
)
def test_detects_full_span_of_random_tokens(letters):
    rng = random.Random(1)
    tokens = ["".join(rng.choices(letters + string.digits, k=36)) for _ in range(300)]
    detected = [
        SecretScanner().spans(f"use {token} now") == [("entropy", 4, 40)]
        for token in tokens
    ]
    assert sum(detected) >= 0.98 * len(tokens)


def test_detects_high_entropy_substring_in_low_entropy_token():
    ((_, start, end),) = SecretScanner().spans("A" * 500 + RANDOM_TOKEN + "A" * 500)
    assert 480 <= start <= 500 and 528 <= end <= 548


@pytest.mark.parametrize(
    "text",
    [
        "3f2B8c1E-9d47-4A60-b5e3-7C81D09F2a64",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "https://news.test/2024/quick-brown-fox-jumps-over-lazy-dog",
        "91827364554637281900192837465",
    ],
)
def test_default_allowlist_suppresses_false_positives(text):
    assert SecretScanner(allowed_patterns=()).spans(text) and not SecretScanner().spans(
        text
    )


def test_allowlisted_value_is_still_detected_by_pattern():
    scanner = SecretScanner(allowed_values=frozenset([RANDOM_TOKEN]))
    assert scanner.spans(f"{RANDOM_TOKEN} token={RANDOM_TOKEN}") == [("assign", 29, 63)]


def test_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text} {RANDOM_TOKEN}"),
        *[(None, "𝄞 token=" + "a" * 32)] * 2,
    ]
    documents_df = make_documents_df(spark, rows)
    empty_digest = hashlib.sha256().hexdigest()
    spans = "assign:2:40,hex:8:40"
    assert collect_sorted(
        build_span_report(find_secrets(documents_df), "secrets", PATTERN_KINDS)
    ) == [
        (1, 0, 0, 0, empty_digest, ""),
        (2, 0, 0, 0, empty_digest, ""),
        (
            3,
            0,
            0,
            0,
            empty_digest,
            f"entropy:{len(long_text) + 1}:{len(long_text) + 29}",
        ),
        *[(None, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)] * 2,
    ]
    assert collect_sorted(redact_secrets(documents_df), "doc_id", "text") == [
        *[(1, None), (2, ""), (3, f"{long_text} <SECRET>")],
        *[(None, "𝄞 <SECRET>")] * 2,
    ]


def test_empty_input(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []
