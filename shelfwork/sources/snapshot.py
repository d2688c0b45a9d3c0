"""Stage all source tables as a single validated snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.frames import union_all
from shelfwork.run import Run
from shelfwork.sinks.versions import VersionedFolder
from shelfwork.sources.schemas import SCHEMAS
from shelfwork.sources.tables import SourceError, Tables


def snapshot_folder(run: Run) -> VersionedFolder:
    """Return the versioned snapshot folder for the run date."""
    return VersionedFolder(run.dated_output("snapshots", "tables"))


def stage_snapshot(run: Run) -> Tables:
    """Copy the source tables unchanged and publish the copy only if schema and key checks pass.

    Replaces any earlier snapshot for the same date. The result's ``data_dir`` works with any job.
    """
    run.tables.check()
    with snapshot_folder(run).publish(run.clock.run_id) as version:
        version.write_all({f"{name}.parquet": run.tables[name] for name in SCHEMAS})
        staged_tables = Tables(run.spark, version.folder.uri)
        check_keys(staged_tables)
    return staged_tables


def check_keys(tables: Tables) -> None:
    """Raise ``SourceError`` listing every uniqueness and not-null constraint violation."""
    counts_df = union_all(_count_key_violations(name, tables[name]) for name in SCHEMAS)
    if violations := counts_df.filter(F.col("rows") > 0).collect():
        raise SourceError(
            "; ".join(
                f"{violation} in {count} rows"
                for violation, count in sorted(violations)
            )
        )


def profile_columns(tables: Tables) -> DataFrame:
    """Return row and null counts for every column of every table, scanning each table once."""
    return union_all(_profile_table_columns(name, tables[name]) for name in SCHEMAS)


def _count_key_violations(table_name: str, df: DataFrame) -> DataFrame:
    key = SCHEMAS[table_name].key
    required_columns = SCHEMAS[table_name].filled
    checks = {
        f"{table_name}.{column} is null": F.count("*") - F.count(column)
        for column in filter(None, (key, *required_columns))
    }
    if key:
        checks[f"{table_name}.{key} is repeated"] = F.count(key) - F.count_distinct(key)
    counts = F.map_from_arrays(F.lit(list(checks)), F.array(*checks.values()))
    return df.agg(counts.alias("counts")).select(
        F.explode("counts").alias("fault", "rows")
    )


def _profile_table_columns(table_name: str, df: DataFrame) -> DataFrame:
    non_null_counts = F.map_from_arrays(
        F.lit(df.columns), F.array(*map(F.count, df.columns))
    )
    return (
        df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
        .select("row_count", F.explode("filled").alias("column_name", "filled"))
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("null_count"),
        )
    )
