"""Detect personal data (PII) using only built-in Spark functions.

Regexes with validators find email addresses, IP addresses, card numbers and phone numbers. These
are the *seeds*. Their surrounding words become lexical *contexts*. Contexts and values form a
bipartite graph that is scored iteratively: a context's confidence comes from its values, and a
value takes the confidence of its best context. A phrase like "reach me at" that precedes many seeds
can therefore reveal identifiers in formats that no PII pattern covers (Agichtein and Gravano,
"Snowball", 2000). Only the extracted mentions are shuffled, not the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.llm.columns import text_key, text_or_empty, with_findings
from shelfwork.operators.frames import materialize_as_parquet, union_all
from shelfwork.operators.skew import salted_join

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

_DOCUMENT_KEY = ("doc_id", "text_key")
_CONTEXT_CHARACTERS = 64


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for bootstrapping identifiers from seeds.

    A context is trusted once it has ``min_support`` known values and reaches ``min_confidence``.
    Its confidence is the sum of their confidences divided by (its distinct value count + 1).
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.7


def find_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``personal_data`` spans with ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted by start, then by pattern order. Discovered identifiers never overlap a seed.
    Null texts are treated as empty, and null ids like any other id. Duplicate rows get the same
    spans and count once as evidence. An existing ``personal_data`` column is overwritten.
    """
    mentions = materialize_as_parquet(_extract_mentions(documents))
    is_seed = F.col("kind") != DISCOVERED_KIND
    known_values = _bootstrap_identifiers(mentions, mentions.filter(is_seed), config)
    discovered = salted_join(
        mentions.filter(~is_seed), known_values, "value", "left_semi", by="doc_id"
    )
    sorted_spans = F.array_sort(
        F.collect_list(F.struct("start", "shape", "kind", "end"))
    )
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    pii_mentions = union_all([mentions.filter(is_seed), discovered])
    spans_by_doc = pii_mentions.groupBy(*_DOCUMENT_KEY).agg(
        spans.alias("personal_data")
    )
    return with_findings(documents, spans_by_doc, "personal_data")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(value: Column) -> Column:
    digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    weighted = F.transform(digits, lambda digit, i: digit * (1 + i % 2))
    luhn_sum = F.aggregate(
        weighted, F.lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
    )
    return F.length(_extract_digits(value)).between(14, 19) & (luhn_sum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_candidate_identifier(value: Column) -> Column:
    return (F.length(value) >= 6) & (F.length(_extract_digits(value)) >= 4)


@dataclass(frozen=True)
class _PiiPattern:
    """A regex with a cheap prefilter column (``needs``) and a validator for each match."""

    kind: str
    pattern: str
    needs: str
    is_valid: Callable[[Column], Column]


# The lookbehinds only skip start positions that cannot match, and the possessive quantifiers only
# prevent backtracking that cannot succeed. They keep time and stack usage linear on very long runs.
_PII_PATTERNS = (
    _PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "has_at",
        F.isnotnull,
    ),
    _PiiPattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", "has_digit", _is_ip
    ),
    _PiiPattern("card", r"[0-9](?:[ -]?[0-9]){13,}+", "has_digit", _is_card),
    _PiiPattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", "has_digit", _is_phone),
    _PiiPattern(
        DISCOVERED_KIND,
        r"(?<![\w.@/-])[A-Za-z_.@/-]*+[0-9][\w.@/-]*(?<=[A-Za-z0-9])",
        "has_digit",
        _is_candidate_identifier,
    ),
)


def _find_pattern_matches(documents: DataFrame) -> DataFrame:
    """Return one row per regex match, with the preceding gap's length and the surrounding text."""
    text = F.col("text")
    df = documents.select(
        F.col("doc_id").cast("long"), text_key(), text_or_empty().alias("text")
    )
    df = df.withColumns(
        {"has_at": text.contains("@"), "has_digit": text.rlike("[0-9]")}
    )
    for spec in _PII_PATTERNS:
        values = F.when(
            F.col(spec.needs), F.regexp_extract_all(text, F.lit(spec.pattern), 0)
        )
        gaps = F.when(F.size(spec.kind) > 0, F.split(text, spec.pattern))
        df = df.withColumn(spec.kind, F.coalesce(values, F.array()))
        df = df.withColumn(f"{spec.kind}_gaps", gaps)

    def build_match_structs(pattern_index: int, kind: str) -> Column:
        gaps = F.col(f"{kind}_gaps")
        return F.transform(
            kind,
            lambda value, match_index: F.struct(
                F.lit(pattern_index).alias("shape"),
                F.lit(kind).alias("kind"),
                match_index.alias("place"),
                value.alias("value"),
                F.length(gaps[match_index]).alias("gap"),
                F.right(gaps[match_index], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[match_index + 1], F.lit(_CONTEXT_CHARACTERS)).alias(
                    "after"
                ),
            ),
        )

    matches = F.concat(
        *[build_match_structs(i, spec.kind) for i, spec in enumerate(_PII_PATTERNS)]
    )
    return df.select(*_DOCUMENT_KEY, F.inline(matches))


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Return seeds and candidate identifiers that overlap no seed, with offsets and contexts."""
    value = F.col("value")
    start = F.col("start")
    end = F.col("end")
    pattern_window = Window.partitionBy(*_DOCUMENT_KEY, "shape").orderBy("place")
    is_valid = F.coalesce(
        *[
            F.when(F.col("kind") == spec.kind, spec.is_valid(value))
            for spec in _PII_PATTERNS
        ]
    )
    is_seed = F.col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy(*_DOCUMENT_KEY)
    max_seed_end = F.max(F.when(is_seed, end)).over(doc_window.orderBy("start"))
    next_seed_start = F.min(F.when(is_seed, start)).over(
        doc_window.orderBy(F.desc("start"))
    )
    return (
        _find_pattern_matches(documents)
        .repartition(*_DOCUMENT_KEY)
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.length(value)).over(pattern_window))
        .withColumn("start", end - F.length(value))
        .filter(is_valid)
        .withColumn(
            "overlaps",
            F.coalesce((max_seed_end > start) | (next_seed_start < end), F.lit(False)),
        )
        .filter(is_seed | ~F.col("overlaps"))
        .select(
            *_DOCUMENT_KEY,
            "shape",
            "kind",
            "start",
            "end",
            "value",
            _context_keys().alias("contexts"),
        )
    )


def _context_keys() -> Column:
    """Build a mention's context keys: the two preceding words, and one word on each side.

    Words are lowercased and digit runs are normalised to ``0``.
    """

    def extract_words(col_name: str) -> Column:
        normalized = F.regexp_replace(F.lower(col_name), "[0-9]+", "0")
        return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)

    prev_word, second_prev_word = (
        F.try_element_at(extract_words("before"), F.lit(-n)) for n in (1, 2)
    )
    next_word = F.try_element_at(extract_words("after"), F.lit(1))
    left_context = F.concat(second_prev_word, F.lit(" "), prev_word, F.lit(" _"))
    return F.array_compact(
        F.array(left_context, F.concat(prev_word, F.lit(" _ "), next_word))
    )


def _bootstrap_identifiers(
    mentions: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return ``value`` and ``confidence`` for the seeds and all values bootstrapped from them."""
    edges = materialize_as_parquet(
        mentions.select("value", F.explode("contexts").alias("context")).distinct()
    )
    known_values = materialize_as_parquet(
        seeds.select("value", F.lit(1.0).alias("confidence")).distinct()
    )
    for _ in range(config.iterations):
        trusted_contexts = (
            salted_join(edges, known_values, "value", "left", by="context")
            .groupBy("context")
            .agg(
                F.round(F.sum("confidence") / (F.count("*") + 1), 9).alias(
                    "confidence"
                ),
                F.count("confidence").alias("support"),
            )
            .filter(F.col("support") >= config.min_support)
            .filter(F.col("confidence") >= config.min_confidence)
        )
        candidates = salted_join(edges, trusted_contexts, "context", by="value").select(
            *known_values.columns
        )
        previous_count = known_values.count()
        grouped = union_all([known_values, candidates]).groupBy("value")
        known_values = materialize_as_parquet(
            grouped.agg(F.max("confidence").alias("confidence"))
        )
        if known_values.count() == previous_count:
            break
    return known_values
