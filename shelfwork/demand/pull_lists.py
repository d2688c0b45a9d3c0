"""Allocate available copies to pending holds and export a pull list for each location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.delivery.outbox import make_report_file_namer
from shelfwork.functions.codes import AVAILABLE_STATUS, extract_library_code
from shelfwork.operators.frames import materialize, union_all
from shelfwork.operators.ranking import nulls_last, with_row_number
from shelfwork.operators.skew import salted_join
from shelfwork.plans import records
from shelfwork.run import Run
from shelfwork.sinks.csv_files import CsvLayout
from shelfwork.sinks.files import FileSet
from shelfwork.sources.tables import Tables

REPORT = "pull_list"

_COLUMNS = {
    "hold_id": "BIGINT",
    "item_id": "BIGINT",
    "bib_record_id": "BIGINT",
    "location_code": "STRING",
    "barcode": "STRING",
    "pickup_location_code": "STRING",
    "match_kind": "STRING",
}
_CSV_LAYOUT = CsvLayout(", ".join(map(" ".join, _COLUMNS.items())), tuple(_COLUMNS))


def matches(tables: Tables) -> DataFrame:
    """Match available copies to holds, returning one row per matched hold.

    Matching runs in three passes, recorded in ``match_kind``. Each copy is first assigned to its
    oldest item-level hold (``item``). Remaining copies are assigned to the title's oldest holds
    at the same library (``local``), and then at any library (``transfer``).
    """
    copies_df = materialize(
        records.items(tables)
        .filter(F.col("item_status_code") == AVAILABLE_STATUS)
        .select(
            "item_id",
            "location_code",
            "barcode",
            extract_library_code("location_code").alias("library"),
        )
        .join(records.loans(tables), "item_id", "left_anti")
        .join(records.get_first_bib_per_item(tables), "item_id")
    )
    hold_cols = ["placed_gmt", F.col("id").alias("hold_id"), "pickup_location_code"]
    holds_df = tables["hold_request"]
    oldest_holds_df = holds_df.groupBy(F.col("record_id").alias("item_id")).agg(
        F.min(F.struct(F.isnull("placed_gmt"), *hold_cols)).alias("oldest")
    )
    match_dfs = [
        _materialize_matches(
            copies_df.join(oldest_holds_df.select("item_id", "oldest.*"), "item_id"),
            "item",
        )
    ]

    pending_df = holds_df.select(F.col("record_id").alias("bib_record_id"), *hold_cols)
    pending_df = pending_df.withColumn("library", F.col("pickup_location_code"))
    for match_kind, join_keys in (
        ("local", ["bib_record_id", "library"]),
        ("transfer", ["bib_record_id"]),
    ):
        copies_df = copies_df.join(
            match_dfs[-1].select("item_id"), "item_id", "left_anti"
        )
        pending_df = pending_df.join(
            match_dfs[-1].select("hold_id"), "hold_id", "left_anti"
        )
        match_dfs.append(
            _materialize_matches(
                _match_by_position(copies_df, pending_df, join_keys), match_kind
            )
        )
    return union_all(match_dfs)


def export_pull_lists(run: Run) -> FileSet:
    """Overwrite the run date's pull lists: one CSV per location, plus the ``matches`` table."""
    matches_df = matches(run.tables)
    files = FileSet(run.dated_output(REPORT, "csv"), _CSV_LAYOUT)
    files.write(
        with_row_number(matches_df, ["location_code"], ["bib_record_id", "item_id"]),
        F.col("location_code"),
        make_report_file_namer(run, REPORT),
        beside={"matches": matches_df},
        label=run.clock.run_id,
    )
    return files


def _match_by_position(
    copies_df: DataFrame, holds_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join the nth copy to the nth hold for each key. Skewed keys are spread across tasks."""
    ranked_copies_df = with_row_number(copies_df, join_keys, ["item_id"])
    available_keys_df = ranked_copies_df.filter(F.col("position") == 1).select(
        *join_keys
    )
    candidate_holds_df = materialize(
        salted_join(holds_df, available_keys_df, join_keys, "left_semi", by="hold_id")
    )
    ranked_holds_df = with_row_number(
        candidate_holds_df, join_keys, nulls_last("placed_gmt", "hold_id")
    )
    return ranked_copies_df.join(ranked_holds_df, [*join_keys, "position"])


def _materialize_matches(pairs_df: DataFrame, match_kind: str) -> DataFrame:
    return materialize(
        pairs_df.withColumn("match_kind", F.lit(match_kind)).select(*_COLUMNS)
    )
