"""Detect ineffective corrections: items logged as failed check-ins in consecutive runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.checkins.errors import has_barcode
from shelfwork.operators.frames import materialize, materialize_as_parquet
from shelfwork.operators.ranking import with_row_number
from shelfwork.operators.skew import salted_join
from shelfwork.sources.tables import Tables

_STREAK_KEY = ["barcode", "streak"]


def find_failure_streaks(tables: Tables, min_runs: int = 2) -> DataFrame:
    """Return one row per barcode and streak of at least ``min_runs`` consecutive failing runs.

    The log is aggregated to one row per barcode and run before the window sort. This limits skew:
    even a placeholder barcode's window partition has at most one row per run.
    """
    error_log = tables["checkin_error_log"].filter(F.col("run_gmt").isNotNull())
    runs = materialize_as_parquet(
        with_row_number(
            error_log.select("run_gmt").distinct(), [], ["run_gmt"], name="run"
        )
    )
    entries = error_log.filter(has_barcode())
    barcode_runs = entries.groupBy("barcode", "run_gmt").agg(
        F.min("username").alias("username")
    )
    streak_id = F.col("run") - F.row_number().over(
        Window.partitionBy("barcode").orderBy("run")
    )
    failures = materialize(
        salted_join(barcode_runs, runs, "run_gmt", by="barcode").withColumn(
            "streak", streak_id
        )
    )
    streaks = failures.groupBy(*_STREAK_KEY).agg(
        F.min("run_gmt").alias("first_run"),
        F.max("run_gmt").alias("last_run"),
        F.count("*").alias("runs"),
        F.max_by("username", "run").alias("username"),
    )
    note_counts = (
        entries.select("barcode", "run_gmt", "message")
        .distinct()
        .join(failures, ["barcode", "run_gmt"])
        .groupBy(*_STREAK_KEY)
        .agg(F.count_distinct("message").alias("notes"))
    )
    item_counts = (
        tables["item_record"].groupBy("barcode").agg(F.count("*").alias("item_count"))
    )
    is_ongoing = F.col("last_run") == runs.agg(F.max("run_gmt")).scalar()
    return (
        streaks.filter(F.col("runs") >= min_runs)
        .join(note_counts, _STREAK_KEY)
        .join(item_counts, "barcode", "left")
        .select(
            *("barcode", "first_run", "last_run", "runs", "notes", "username"),
            is_ongoing.alias("ongoing"),
            F.zeroifnull("item_count").alias("item_count"),
        )
    )
