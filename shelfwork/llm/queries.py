"""Queries that run each corpus operator on a full table and return a compact, auditable result."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm import personal_data, quality, secret_scan
from shelfwork.llm.decontamination import mark_contamination
from shelfwork.llm.near_duplicates import find_near_duplicate_groups
from shelfwork.llm.packing import pack
from shelfwork.llm.repeats import remove_repeats
from shelfwork.llm.tables import is_held_out, read_table, read_training_labels
from shelfwork.llm.vector_search import to_fixed_point, find_top_k_inner_products
from shelfwork.llm.warc import WarcArchive
from shelfwork.session import new_scratch_folder

QUERY_SAMPLE_INTERVAL = 50


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.train(documents, read_training_labels(spark, data_dir))
    scored_df = quality.classify(documents, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the rest."""
    deduplicated_df = remove_repeats(read_table(spark, data_dir, "documents"))
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive and read them back through its capture index."""
    pages = read_table(spark, data_dir, "pages")
    archive = WarcArchive(out_dir or new_scratch_folder(spark))
    archive.write(pages, datetime.now(UTC))
    return archive.pages_at(pages).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return with_checksums(pack(read_table(spark, data_dir, "documents"))).drop(
        "token_ids"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials detected in each document."""
    scanned_df = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return build_span_report(scanned_df, "secrets", secret_scan.PATTERN_KINDS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(F.col("embedding")).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_top_k_inner_products(
        vectors, queries.withColumnRenamed("vec_id", "query_id")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and highest similarity."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    matches = F.col("benchmark_matches")
    return mark_contamination(documents, benchmark).select(
        "doc_id",
        (F.size(matches) > 0).alias("contaminated"),
        F.size(matches).cast("long").alias("n_items"),
        F.zeroifnull(F.array_max(matches["similarity"])).alias("similarity"),
        F.array_join(matches["item_id"].cast("array<string>"), ",").alias("items"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) detected in each document."""
    scanned_df = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return build_span_report(scanned_df, "personal_data", personal_data.SEED_KINDS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is retained."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so readers can verify their token ids."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def build_span_report(
    documents: DataFrame, spans_col: str, kinds: tuple[str, ...]
) -> DataFrame:
    """Return per-document span counts and a digest for ``kinds``, plus all spans as a string."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return documents.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    )
