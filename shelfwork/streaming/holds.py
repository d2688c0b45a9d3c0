"""Ingest, rank and count a stream of holds. Late data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.demand.trending import (
    COLUMN_NAMES,
    ENTRY_COLUMNS,
    TrendingRules,
    get_top_titles,
    compute_sliding_counts,
)
from shelfwork.functions.dates import to_local_date
from shelfwork.operators.frames import materialize
from shelfwork.operators.skew import salted_join
from shelfwork.plans.holds import count_holds_per_title
from shelfwork.plans.narrowing import prune_to_records
from shelfwork.run import Run
from shelfwork.session import run_concurrently
from shelfwork.sinks.tables import BucketedTable, Table
from shelfwork.sources.tables import Tables
from shelfwork.streaming.feeds import (
    foreach_batch_writer,
    run_available_now,
    get_stream_output_path,
)

_INGEST = "hold_ingest"
_TRENDING = "trending"
_WINDOWS = "hold_windows"
_TITLE_KEY = "bib_record_id"


def loaded_holds_table(run: Run) -> Table:
    """Return the table of valid holds, partitioned by ``placed_date``."""
    return Table(
        get_stream_output_path(run, _INGEST, "holds"), partition_by=["placed_date"]
    )


def quarantined_holds_table(run: Run) -> Table:
    """Return the quarantine table for invalid holds, with the rejection reason in ``outcome``."""
    return Table(get_stream_output_path(run, _INGEST, "quarantine"))


def trending_table(run: Run) -> Table:
    """Return the table of trending titles as of the latest micro-batch."""
    return Table(get_stream_output_path(run, _get_trending_job_name(run), "list"))


def window_counts_table(run: Run, buckets: int | None = None) -> BucketedTable:
    """Return the table of non-zero ``holds_on_title`` counts per title and window end date."""
    output_path = get_stream_output_path(run, _WINDOWS, "counts")
    return BucketedTable(output_path, [_TITLE_KEY], buckets, within=["last_day"])


def ingest_holds(run: Run, holds: DataFrame) -> None:
    """Ingest holds by date, quarantining null or future timestamps and unknown record IDs."""
    rejection_reason = (
        F.when(F.col("placed_gmt").isNull(), "no_time")
        .when(F.col("placed_gmt") > run.clock.run_time, "future")
        .when(F.col("is_known").isNull(), "unknown_record")
    )

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        metadata_df = prune_to_records(run.tables, batch_df.select("record_id"))[
            "record_metadata"
        ]
        known_ids_df = metadata_df.select(
            F.col("id").alias("record_id"), F.lit(True).alias("is_known")
        )
        validated_df = materialize(
            salted_join(batch_df, known_ids_df, "record_id", "left", by="id").select(
                *batch_df.columns,
                to_local_date("placed_gmt", run.clock.zone).alias("placed_date"),
                rejection_reason.alias("outcome"),
            )
        )
        is_valid = F.col("outcome").isNull()
        run_concurrently(
            run.spark,
            partial(
                loaded_holds_table(run).append_once,
                validated_df.filter(is_valid).drop("outcome"),
                label,
            ),
            partial(
                quarantined_holds_table(run).append_once,
                validated_df.filter(~is_valid),
                label,
            ),
        )

    run_available_now(run, _INGEST, foreach_batch_writer(holds, ingest_batch))


def follow_trending(
    run: Run,
    holds: DataFrame,
    rules: TrendingRules = TrendingRules(),
    buckets: int | None = None,
) -> None:
    """Republish the run date's trending list after each micro-batch.

    Each batch is merged into the stored per-title counts. Counts only increase, so the only
    candidates are updated titles and the previous top titles. The exception is when two previous
    entries become duplicates and leave a rank vacant; only then are all titles re-ranked.
    """
    counts_table = BucketedTable(
        get_stream_output_path(run, _get_trending_job_name(run), "counts"),
        [_TITLE_KEY],
        buckets,
    )
    top_titles_table = Table(
        get_stream_output_path(run, _get_trending_job_name(run), "leaders")
    )

    def update_trending(batch_df: DataFrame, label: str) -> None:
        batch_counts_df = materialize(
            count_holds_per_title(_get_batch_tables(run, batch_df))
        )
        _merge_counts_idempotently(counts_table, batch_counts_df, label)
        candidates_df = counts_table.near(batch_counts_df).join(
            batch_counts_df, _TITLE_KEY, "left_semi"
        )
        if top_titles_table.exists():
            updated_counts_df = candidates_df.withColumnRenamed("holds_on_title", "now")
            previous_top_df = materialize(
                top_titles_table.read().join(updated_counts_df, _TITLE_KEY, "left")
            )
            previous_top_df = previous_top_df.withColumn(
                "holds_on_title", F.coalesce("now", "holds_on_title")
            )
            if _has_vacant_rank(previous_top_df):
                candidates_df = counts_table.read()
            else:
                candidates_df = candidates_df.union(
                    previous_top_df.select(*candidates_df.columns)
                ).distinct()
        tables = prune_to_records(run.tables, candidates_df.select(_TITLE_KEY))
        top_titles_df = top_titles_table.replace(
            get_top_titles(tables, candidates_df, rules), label
        )
        trending_table(run).replace(
            top_titles_df.select(*COLUMN_NAMES).distinct().orderBy("rank"), label
        )

    recent_holds_df = holds.filter(rules.window(run.clock).covers("placed_gmt"))
    run_available_now(
        run,
        _get_trending_job_name(run),
        foreach_batch_writer(recent_holds_df, update_trending),
    )


def count_hold_windows(
    run: Run, holds: DataFrame, days: int = 7, buckets: int | None = None
) -> None:
    """Incrementally update the stored sliding-window counts with incoming holds.

    The output table serves as the state. Late data can change any window, so a streaming
    aggregation would have to keep the full history in the state store. With the table, a hold
    updates only one of the ``buckets`` in each window that contains it.
    """
    placed_date = to_local_date("placed_gmt", run.clock.zone)

    def update_counts(batch_df: DataFrame, label: str) -> None:
        daily_counts_df = count_holds_per_title(
            _get_batch_tables(run, batch_df), day=placed_date
        )
        _merge_counts_idempotently(
            window_counts_table(run, buckets),
            materialize(compute_sliding_counts(daily_counts_df, days)),
            label,
        )

    run_available_now(
        run,
        _WINDOWS,
        foreach_batch_writer(
            holds.filter(F.col("placed_gmt").isNotNull()), update_counts
        ),
    )


def _get_batch_tables(run: Run, holds: DataFrame) -> Tables:
    return prune_to_records(run.tables, holds.select("record_id")).with_tables(
        hold_request=holds
    )


def _merge_counts_idempotently(
    counts_table: BucketedTable, batch_counts_df: DataFrame, label: str
) -> None:
    """Add ``holds_on_title`` to the stored counts, skipping batches that were already merged."""
    if not counts_table.versions(label):
        grouped = counts_table.with_neighbours(batch_counts_df).groupBy(
            *counts_table.within, *counts_table.key
        )
        counts_table.replace_buckets(
            grouped.agg(F.sum("holds_on_title").alias("holds_on_title")), label
        )


def _has_vacant_rank(top_titles_df: DataFrame) -> bool:
    distinct_entry_count = F.count_distinct(F.struct(*ENTRY_COLUMNS))
    return top_titles_df.agg(distinct_entry_count < F.count_distinct("rank")).first()[0]


def _get_trending_job_name(run: Run) -> str:
    """Return a job name scoped to the run date, since counts are valid for only one window."""
    return f"{_TRENDING}/{run.clock.run_date}"
