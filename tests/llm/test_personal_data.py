"""All addresses and numbers in these tests are synthetic."""

import random
import re

from shelfwork.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    sort_rows,
    generate_text,
)


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    )
    return 14 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}
TEXT_FRAGMENTS = [
    *" -.@+_(𝄞\n07",
    "a@b.c",
    "1.2.",
    "256",
    "4111 1111 1111 1111",
    "+1 (555) 010-",
    "0" * 12,
]


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, rows, config=BootstrapConfig()) -> list[tuple]:
    marked_df = find_personal_data(make_documents_df(spark, rows), config)
    assert marked_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "personal_data",
    ]
    return sort_rows(
        (row.doc_id, [*map(tuple, row.personal_data)]) for row in marked_df.collect()
    )


def test_seed_patterns_match_reference_regexes(spark):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 40))) for n in range(1_500)]
    rows += [
        (0, None),
        (None, "a@b.c_d@e.f"),
        *[(1, "1.2.3.4.5.6.7.8 999.1.2.3.4")] * 2,
    ]
    actual = collect_pii_spans(spark, rows, BootstrapConfig(iterations=0))
    assert actual == sort_rows(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )
    assert {
        kind for _, spans in actual for kind, *_ in spans
    } == REFERENCE_PATTERNS.keys()


def test_long_repetitive_text_does_not_hang_or_overflow_stack(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + " 1@",
        "a@b" + ".c" * 100_000,
        "x@y.z " * 20_000,
    ]
    assert collect_pii_spans(spark, enumerate(texts)) == [
        (0, []),
        (1, []),
        (2, [("email", 0, 200_003)]),
        (3, [("email", 6 * n, 6 * n + 5) for n in range(20_000)]),
    ]


def test_bootstrapping_iteratively_discovers_identifiers_from_trusted_contexts(
    spark, large_scale_paths
):
    phrases = [f"reach me at user{n}@mail.test" for n in range(200)]
    phrases += [
        f"{prefix} QX-{7000 + n}"
        for n in range(12)
        for prefix in ("Reach me at", "my handle")
    ]
    phrases += ["my handle ZZ-9999", "order no 10.0.0.1"]
    phrases += [f"order no AB-{1000 + n}" for n in range(20)]
    texts = [f"{generate_text(n, 5)} {phrase}" for n, phrase in enumerate(phrases)]

    def discover_identifiers(iterations: int) -> set[str]:
        doc_spans = collect_pii_spans(
            spark, enumerate(texts), BootstrapConfig(iterations)
        )
        assert all(
            set(find_reference_spans(texts[n])) <= set(spans) for n, spans in doc_spans
        )
        return {
            texts[n][start:end]
            for n, spans in doc_spans
            for kind, start, end in spans
            if kind == "identifier"
        }

    handles = {f"QX-{7000 + n}" for n in range(12)}
    assert discover_identifiers(1) == handles
    assert discover_identifiers(3) == handles | {"ZZ-9999"}


def test_empty_input(spark):
    assert collect_pii_spans(spark, []) == []
