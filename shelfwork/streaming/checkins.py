"""Detect failed check-ins from streams of transit notes and loans."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.checkins import errors
from shelfwork.checkins.errors import SETTLE_SECONDS
from shelfwork.functions.dates import seconds_between
from shelfwork.operators.frames import create_literal_df
from shelfwork.operators.skew import hot_keys
from shelfwork.plans import records
from shelfwork.plans.narrowing import prune_to_records
from shelfwork.run import Run
from shelfwork.session import run_concurrently, get_shuffle_partitions
from shelfwork.sinks.tables import Table
from shelfwork.streaming.feeds import (
    foreach_batch_writer,
    run_available_now,
    get_stream_output_path,
)

_CORRECTIONS = "checkin_corrections"
_MATCHES = "loan_matches"
_CASE_KEY = ["item_id", "message"]
_MATCH_SCHEMA = (
    "item_id BIGINT, message STRING, checkout_gmt TIMESTAMP, checkin_ts TIMESTAMP, "
    "origin_loc STRING, seconds_on_loan BIGINT"
)


def pending_cases_table(run: Run) -> Table:
    """Return the table of cases whose note was too recent to release on the last run."""
    return Table(get_stream_output_path(run, _CORRECTIONS, "waiting"))


def released_cases_table(run: Run) -> Table:
    """Return the table of cases released for correction, with the run time as ``released_at``."""
    return Table(get_stream_output_path(run, _CORRECTIONS, "released"))


def quarantined_notes_table(run: Run) -> Table:
    """Return the quarantine table for notes with an unparseable timestamp."""
    return Table(get_stream_output_path(run, _CORRECTIONS, "quarantine"))


def loan_matches(run: Run) -> DataFrame:
    """Read the stored matches: notes written while their item was on loan."""
    output_path = get_stream_output_path(run, _MATCHES, "matches")
    return run.spark.read.schema(_MATCH_SCHEMA).parquet(output_path.uri)


def follow_transit_notes(
    run: Run, fields: DataFrame, settle_seconds: float = SETTLE_SECONDS
) -> None:
    """Create cases from incoming notes and release those past ``settle_seconds`` at the run time.

    Pending cases are persisted, so a later run can release them even without new input.
    """

    def append_cases(batch_df: DataFrame, label: str) -> None:
        tables = prune_to_records(run.tables, batch_df.select("record_id")).with_tables(
            varfield=batch_df
        )
        notes_df = errors.join_transit_notes(
            tables, errors.get_candidate_items(tables), run.clock
        )
        cases_df = (
            errors.with_username(tables, notes_df)
            .filter(F.col("readable") & F.col("username").isNotNull())
            .select(*_CASE_KEY, "barcode", "username", "checkin_ts")
        )
        malformed_df = (
            errors.get_transit_notes(tables, run.clock)
            .filter("NOT readable")
            .select(*_CASE_KEY)
        )
        run_concurrently(
            run.spark,
            partial(pending_cases_table(run).append_once, cases_df, label),
            partial(quarantined_notes_table(run).append_once, malformed_df, label),
        )

    run_available_now(run, _CORRECTIONS, foreach_batch_writer(fields, append_cases))
    if pending_cases_table(run).exists():
        _release_settled_cases(run, settle_seconds)


def match_loans(
    run: Run, loans: DataFrame, fields: DataFrame, state_partitions: int | None = None
) -> None:
    """Run a stream-stream join of loans and transit notes, and write the deduplicated matches.

    No watermark is set because either side can be arbitrarily late. Only hot items are salted:
    their notes are spread across state keys and their loan is replicated to each salt. Every other
    loan is stored in the join state once.
    """
    tables = run.tables.with_tables(checkout=loans, varfield=fields)
    num_salts = _get_item_salt_count(
        run, state_partitions or get_shuffle_partitions(run.spark)
    )
    notes_df = (
        errors.get_transit_notes(tables, run.clock)
        .filter("readable")
        .select(
            *_CASE_KEY,
            "checkin_ts",
            "origin_loc",
            F.pmod(F.hash("message"), num_salts).alias("salt")
        )
    )
    salted_loans_df = (
        records.loans(tables)
        .filter(F.col("checkout_gmt").isNotNull())
        .select(
            "item_id",
            "checkout_gmt",
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt"),
        )
    )
    matches_df = (
        notes_df.join(salted_loans_df, ["item_id", "salt"])
        .filter(F.col("checkin_ts") >= F.col("checkout_gmt"))
        .dropDuplicates(_CASE_KEY)
        .withColumn("seconds_on_loan", seconds_between("checkout_gmt", "checkin_ts"))
        .drop("salt")
    )
    output_path = get_stream_output_path(run, _MATCHES, "matches")
    writer = matches_df.writeStream.format("parquet").option("path", output_path.uri)
    run_available_now(run, _MATCHES, writer, state_partitions)


def _get_item_salt_count(run: Run, salts_per_hot_key: int) -> Column:
    """Return a column with the number of salts for each ``item_id``.

    Hot items are detected from the stored notes on the job's first start. The result is persisted
    because the join keys must stay stable for the lifetime of the streaming state.
    """
    hot_items_table = Table(get_stream_output_path(run, _MATCHES, "hot_items"))
    if not hot_items_table.exists():
        hot_item_ids = hot_keys(errors.get_transit_messages(run.tables), "item_id")
        rows = [(item_id, salts_per_hot_key) for item_id in hot_item_ids]
        hot_items_table.replace(
            create_literal_df(run.spark, rows, "item_id long, salts int")
        )
    hot_items = hot_items_table.read().collect()
    is_hot = F.col("item_id").isin([row.item_id for row in hot_items])
    return F.when(is_hot, hot_items[0].salts).otherwise(1) if hot_items else F.lit(1)


def _release_settled_cases(run: Run, settle_seconds: float) -> None:
    """Release settled cases. Both writes are idempotent, so a failure between them is safe."""
    pending_df = pending_cases_table(run).read().dropDuplicates(_CASE_KEY)
    is_settled = errors.is_settled(run.clock, settle_seconds)
    settled_df = pending_df.filter(is_settled).withColumn(
        "released_at", F.lit(run.clock.run_time)
    )
    released_cases_table(run).append_missing(settled_df, _CASE_KEY, run.clock.run_id)
    pending_cases_table(run).replace(pending_df.filter(~is_settled), run.clock.run_id)
