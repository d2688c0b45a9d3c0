"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
Its result is materialized to shared storage before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm import quality
from shelfwork.llm.decontamination import drop_contaminated
from shelfwork.llm.near_duplicates import drop_near_duplicates
from shelfwork.llm.packing import pack
from shelfwork.llm.queries import with_checksums
from shelfwork.llm.secret_scan import redact_secrets
from shelfwork.llm.tables import read_table, read_training_labels
from shelfwork.operators.frames import materialize_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and filter out low-scoring documents."""
    model = quality.train(docs, read_training_labels(spark, sf_dir))
    return docs.filter(model.score() >= quality.ACCEPT_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder and recompute ``n_chars`` if the column exists."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk, with token ids and sequence position."""
    return with_checksums(pack(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
