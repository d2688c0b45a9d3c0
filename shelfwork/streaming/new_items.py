"""Incrementally update the new-items report as items are catalogued."""

from pyspark.sql import DataFrame

from shelfwork.new_items.report import (
    GRAIN,
    NewItemRules,
    deduplicate_members,
    build_report_members,
    aggregate_report_rows,
)
from shelfwork.operators.frames import materialize
from shelfwork.plans.narrowing import prune_to_records
from shelfwork.run import Run
from shelfwork.sinks.tables import BucketedTable
from shelfwork.streaming.feeds import (
    foreach_batch_writer,
    run_available_now,
    get_stream_output_path,
)


def live_report_table(run: Run, buckets: int | None = None) -> BucketedTable:
    """Return the weekly report table as of the latest micro-batch."""
    return BucketedTable(
        get_stream_output_path(run, _get_job_name(run), "report"), GRAIN, buckets
    )


def follow_new_items(
    run: Run,
    items: DataFrame,
    rules: NewItemRules = NewItemRules(),
    buckets: int | None = None,
) -> None:
    """Upsert the report rows affected by incoming items, rewriting only their buckets.

    Each row's underlying items and bibs are also stored, and affected rows are re-aggregated from
    them. A title's holds and orders are therefore counted once even if its items span several
    batches, and reprocessing a batch is idempotent.
    """
    members_table = BucketedTable(
        get_stream_output_path(run, _get_job_name(run), "members"), GRAIN, buckets
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        tables = prune_to_records(run.tables, batch_df.select("id")).with_tables(
            item_record=batch_df
        )
        new_members_df = materialize(build_report_members(tables, run.clock, rules))
        merged_df = materialize(
            deduplicate_members(members_table.with_neighbours(new_members_df), *GRAIN)
        )
        members_table.replace_buckets(merged_df, label)
        live_report_table(run, members_table.bucket_count()).replace_buckets(
            aggregate_report_rows(merged_df), label
        )

    is_new = rules.window(run.clock).covers("record_creation_date_gmt")
    run_available_now(
        run,
        _get_job_name(run),
        foreach_batch_writer(items.filter(is_new), upsert_batch),
    )


def _get_job_name(run: Run) -> str:
    """Return a job name scoped to the report week, since each week has its own window."""
    return f"new_items/{run.clock.latest_sunday}"
