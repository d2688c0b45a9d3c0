"""Readers for the corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` hashes into the 20% evaluation holdout. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality ``label`` of each labelled ``doc_id``, excluding the holdout set."""
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels_df.select("doc_id", F.col("quality").alias("label"))
