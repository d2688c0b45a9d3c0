"""Detect and redact credentials in text.

Three regular expressions match well-known credential formats. Other random-looking tokens are
detected by comparing their sliding-window Shannon entropy with a threshold for their character
class, unless they match the allow-list. The job is a single pass over the texts, with no shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.columns import apply_text_udf

PATTERN_KINDS = ("assign", "access", "hex")
ENTROPY_KIND = "entropy"

# A value assigned to a credential-like name, a cloud access-key id, and a long hexadecimal string.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_STRING_PATTERN = re.compile(r"[0-9a-f]{32,}")
_MIN_ASSIGNED_VALUE_LENGTH = 8

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``characters`` where a ``window`` of them reaches ``min_bits`` of entropy."""

    characters: str
    window: int
    min_bits: float

    def random_stretches(self, token: str) -> Iterator[tuple[int, int]]:
        """Yield a token's high-entropy windows, extending those near a run boundary to reach it."""
        for run in re.finditer(f"[{self.characters}]{{{self.window},}}", token):
            for start, entropy in enumerate(
                iter_window_entropies(run[0], self.window), run.start()
            ):
                if entropy >= self.min_bits:
                    end = start + self.window
                    yield (
                        run.start() if start - run.start() < self.window else start,
                        run.end() if run.end() - end < self.window else end,
                    )


# Hexadecimal, single-case alphanumeric, and base64 (standard and URL-safe). Each threshold is
# slightly below the entropy of a random string of the window's length.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", 24, 3.0),
    CharacterClass("0-9a-z", 20, 3.5),
    CharacterClass("0-9A-Z", 20, 3.5),
    CharacterClass(r"0-9A-Za-z+/_\-", 24, 4.0),
)

# High-entropy false positives: numbers, identifiers without digits, UUIDs, sequential characters,
# placeholders, integrity checksums, and paths or slugs that contain several plain words.
ALLOWED_PATTERNS = (
    r"^[0-9]+$",
    r"^[^0-9]+$",
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|sample|dummy|placeholder",
    r"^sha(1|256|384|512)-",
    r"(^|[/_-])([A-Za-z][a-z]{2,}[/_-]){2}",
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by pattern and entropy. The allow-list applies only to entropy findings."""

    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed_patterns: tuple[str, ...] = ALLOWED_PATTERNS
    allowed_values: frozenset[str] = frozenset()

    def spans(self, text: str) -> list[Span]:
        """Return the kind, start and end of each secret, sorted by start, then detector order."""
        findings = []
        if "=" in text or ":" in text:
            assignments = _ASSIGNMENT_PATTERN.finditer(text)
            findings += [
                ("assign", *match.span())
                for match in assignments
                if len(match[1]) >= _MIN_ASSIGNED_VALUE_LENGTH
            ]
        findings += [
            ("access", *match.span()) for match in _ACCESS_KEY_PATTERN.finditer(text)
        ]
        findings += [
            ("hex", *match.span()) for match in _HEX_STRING_PATTERN.finditer(text)
        ]

        is_matched = bytearray(len(text))
        for _, start, end in findings:
            is_matched[start:end] = b"\1" * (end - start)
        for start, end in self._random_stretches(text):
            if 0 in is_matched[start:end]:
                findings.append((ENTROPY_KIND, start, end))
        return sorted(findings, key=lambda span: span[1])

    def redacted(self, text: str, placeholder: str) -> str | None:
        """Replace each merged secret span with ``placeholder``. Return None if there are none."""
        parts, position = [], 0
        for start, end in _merge_spans(
            [(start, end) for _, start, end in self.spans(text)]
        ):
            parts += [text[position:start], placeholder]
            position = end
        return "".join([*parts, text[position:]]) if parts else None

    def _random_stretches(self, text: str) -> Iterator[tuple[int, int]]:
        alphabet = "".join(char_class.characters for char_class in self.classes)
        min_window = min(char_class.window for char_class in self.classes)
        for token in re.finditer(
            f"(?<![{alphabet}])[{alphabet}]{{{min_window},}}", text
        ):
            windows = [
                span
                for char_class in self.classes
                for span in char_class.random_stretches(token[0])
            ]
            for start, end in _merge_spans(windows):
                if not self._is_allowed(token[0][start:end]):
                    yield token.start() + start, token.start() + end

    def _is_allowed(self, value: str) -> bool:
        return value in self.allowed_values or any(
            re.search(pattern, value) for pattern in self.allowed_patterns
        )


def find_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a ``secrets`` column of spans: ``kind``, ``start`` and exclusive ``end`` in code points.

    Rows are scanned independently, and a null text is treated as empty. An existing ``secrets``
    column is replaced.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(text) for text in texts.to_pylist()], _SPANS_ARROW_TYPE
        )

    spans = apply_text_udf(scan, "array<struct<kind: string, start: long, end: long>>")
    return documents.withColumn("secrets", spans)


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    placeholder: str = "<SECRET>",
) -> DataFrame:
    """Redact the secrets in ``text``. Null texts and texts without secrets are left unchanged."""

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.redacted(text, placeholder) for text in texts.to_pylist()], "utf8"
        )

    return documents.withColumn(
        "text", F.coalesce(apply_text_udf(redact, "string"), "text")
    )


def iter_window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield each sliding window's entropy in bits per character, updating counts incrementally."""
    terms = [count * log2(count or 1) for count in range(window + 1)]
    counts, total = Counter(), 0.0
    for position, incoming_char in enumerate(text):
        if position >= window:
            outgoing_char = text[position - window]
            counts[outgoing_char] -= 1
            total += terms[counts[outgoing_char]] - terms[counts[outgoing_char] + 1]
        counts[incoming_char] += 1
        total += terms[counts[incoming_char]] - terms[counts[incoming_char] - 1]
        if position >= window - 1:
            yield log2(window) - total / window


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
