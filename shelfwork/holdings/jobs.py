"""Jobs that export holdings files, validate them before upload and track supplier state."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.identifiers import LIST_SEPARATOR
from shelfwork.functions.text import file_safe, null_to_empty
from shelfwork.holdings.extract import (
    build_network_extract,
    build_profile_extract,
    with_marc_record,
)
from shelfwork.holdings.profiles import PROFILES, LibraryProfile
from shelfwork.operators.frames import materialize
from shelfwork.operators.ranking import with_row_number
from shelfwork.plans import records
from shelfwork.run import Run
from shelfwork.session import run_concurrently
from shelfwork.sinks import marc
from shelfwork.sinks.files import FileSet
from shelfwork.sinks.tables import Table
from shelfwork.sinks.versions import VersionedFolder

_JOB_NAME = "holdings"
_STATE_KEY = ["library", "record_id"]
_STATE_VALUE_COLUMNS = ["control_number", "isbns"]


@dataclass(frozen=True)
class MarcValidationResult:
    """The result of validating MARC files.

    Attributes:
        records: Valid parsed records.
        damage: Quarantined corrupt bytes.
        counts: Per-file record counts reconciled against the manifest.
    """

    records: DataFrame
    damage: DataFrame
    counts: DataFrame


def get_marc_files(run: Run, layout: marc.MarcLayout = marc.MarcLayout()) -> FileSet:
    """Return the MARC file set for the run date, with one output per library."""
    return FileSet(run.dated_output(_JOB_NAME, "marc"), layout)


def list_marc_exports(run: Run) -> dict[str, FileSet]:
    """Return all published MARC file sets, keyed by run date."""
    files_by_date = {
        export_date: FileSet(
            run.output(_JOB_NAME, export_date, "marc"), marc.MarcLayout()
        )
        for export_date in run.output(_JOB_NAME).names()
    }
    return {
        export_date: files
        for export_date, files in files_by_date.items()
        if files.exists()
    }


def supplier_state(run: Run) -> VersionedFolder:
    """Return the versioned folder that stores the supplier ``state`` and its ``changes``."""
    return VersionedFolder(run.output(_JOB_NAME, "supplier_state"))


def file_stem(library: Column, run_date: date) -> Column:
    """Build the file name suppliers expect, without its extension: ``blm_holdings2024-01-30``."""
    return F.concat(file_safe(library), F.lit(f"_holdings{run_date}"))


def export_marc(
    run: Run,
    profiles: Sequence[LibraryProfile] = PROFILES,
    layout: marc.MarcLayout = marc.MarcLayout(),
) -> FileSet:
    """Overwrite the given libraries' MARC files for the run date, preserving other libraries'.

    Two sidecar tables are also published: ``contents`` maps each position in a library's output
    to its ``record_id``, and ``oversize`` lists titles whose record exceeds the MARC size limit.
    """
    files = get_marc_files(run, layout)
    library_codes = [profile.code for profile in profiles]
    if run.can_reuse(files, library_codes):
        return files
    encoded_df = with_marc_record(build_profile_extract(run.tables, profiles)).drop(
        "isbns"
    )
    numbered_df = with_row_number(
        encoded_df.withColumn("fits", F.col("marc").isNotNull()),
        ["library", "fits"],
        ["record_id", "control_number"],
    )
    valid_df = numbered_df.filter("fits")
    files.write(
        valid_df,
        F.col("library"),
        partial(file_stem, run_date=run.clock.run_date),
        only_keys=library_codes,
        beside={
            "contents": valid_df.select("library", "position", "record_id"),
            "oversize": numbered_df.filter("NOT fits").select(
                "library", "record_id", "control_number"
            ),
        },
        label=run.clock.run_id,
    )
    return files


def read_exported_records(files: FileSet) -> DataFrame:
    """Read the raw MARC records from the latest export's files, joined to their record IDs."""
    file_name = F.substring_index("output", "/", -1).alias("file_name")
    return (
        files.read()
        .join(files.manifest().select("key", file_name).distinct(), "key")
        .withColumnRenamed("key", "library")
        .join(files.latest().read("contents"), ["library", "position"])
        .select("library", "record_id", "file_name", "marc")
    )


def validate_marc_files(
    run: Run, paths: Sequence[str], manifest_df: DataFrame
) -> MarcValidationResult:
    """Decode the MARC files at or under ``paths`` and publish the validation results.

    Corrupt bytes are quarantined with their file and offset. Each file's valid record count is
    reconciled against ``manifest_df``; ``agrees`` is false for a missing, unexpected, truncated
    or corrupt file.
    """
    file_name = F.substring_index("path", "/", -1)
    scanned_df = materialize(
        marc.scan_marc_files(run.spark, paths).withColumn("file_name", file_name)
    )
    corrupt_df = scanned_df.filter(F.col("damaged").isNotNull()).select(
        "file_name", "path", "offset", "damaged"
    )
    actual_counts_df = scanned_df.groupBy("file_name").agg(
        F.count("fields").alias("sound_records"),
        F.sum(F.length("damaged")).alias("damaged_bytes"),
    )
    expected_counts_df = manifest_df.select(
        "file_name", F.col("row_count").alias("expected_records")
    )
    is_complete = F.col("sound_records").eqNullSafe(F.col("expected_records"))
    counts_df = (
        actual_counts_df.join(expected_counts_df, "file_name", "full")
        .fillna(0, ["sound_records", "damaged_bytes"])
        .withColumn("agrees", is_complete & (F.col("damaged_bytes") == 0))
    )
    with VersionedFolder(run.dated_output(_JOB_NAME, "file_check")).publish(
        run.clock.run_id
    ) as version:
        version.write_all({"quarantine": corrupt_df, "counts": counts_df})
    return MarcValidationResult(
        _parse_scanned_records(scanned_df),
        version.read("quarantine"),
        version.read("counts"),
    )


def export_all_libraries(run: Run) -> DataFrame:
    """Overwrite and return the run date's network-wide extract, partitioned by library."""
    extract_df = build_network_extract(run.tables).withColumn(
        "extract", file_safe(F.col("library"))
    )
    table = Table(
        run.dated_output(_JOB_NAME, "every_library"), partition_by=["extract"]
    )
    return table.replace(extract_df, run.clock.run_id).drop("extract")


def merge_extract(run: Run, extract_df: DataFrame) -> DataFrame:
    """Merge a full extract, covering all of the suppliers' libraries, into the stored state.

    Returns every title in the extract or the state with its ``action``: add, change, delete or
    keep. The new state and the per-library change lists are published atomically.
    """
    state_folder = supplier_state(run)
    source_df = extract_df.groupBy(*_STATE_KEY).agg(
        F.min(F.struct(*_STATE_VALUE_COLUMNS)).alias("new")
    )
    previous_state_df = (
        state_folder.latest().read("state")
        if state_folder.exists()
        else extract_df.limit(0)
    )
    target_df = previous_state_df.select(
        *_STATE_KEY, F.struct(*_STATE_VALUE_COLUMNS).alias("old")
    )
    action = (
        F.when(F.col("old").isNull(), "add")
        .when(F.col("new").isNull(), "delete")
        .when(F.col("old") != F.col("new"), "change")
        .otherwise("keep")
    )
    merged_df = materialize(
        source_df.join(target_df, _STATE_KEY, "full")
        .select(
            *_STATE_KEY,
            action.alias("action"),
            F.coalesce("new", "old").alias("values"),
        )
        .select(*_STATE_KEY, "action", "values.*")
    )
    new_state_df = merged_df.filter(F.col("action") != "delete").drop("action")
    changes_df = merged_df.filter(F.col("action") != "keep").hint(
        "rebalance", "library"
    )
    with state_folder.publish(run.clock.run_id) as version:
        run_concurrently(
            run.spark,
            partial(version.write, new_state_df, "state"),
            partial(version.write, changes_df, "changes", ["library"]),
        )
    return merged_df


def _parse_scanned_records(scanned_df: DataFrame) -> DataFrame:
    control_numbers = marc.field_bodies("fields", records.CONTROL_NUMBER_TAG)
    isbns = marc.subfield_values("fields", records.ISBN_TAG, records.ISBN_SUBFIELD)
    return (
        scanned_df.filter(F.col("fields").isNotNull())
        .withColumn("isbns", isbns)
        .select(
            F.substring_index("file_name", "_holdings", 1).alias("library"),
            null_to_empty(F.get(control_numbers, 0)).alias("control_number"),
            F.array_join("isbns", LIST_SEPARATOR).alias("isbns"),
            F.size("isbns").cast("long").alias("isbn_count"),
            "record_bytes",
        )
    )
