"""Load and run reports defined in Spark SQL files with ``:name`` parameters."""

import re
from importlib.resources import files
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from shelfwork.sources.schemas import SCHEMAS
from shelfwork.sources.tables import Tables


def load_report_sql(folder: str | None = None) -> dict[str, str]:
    """Return SQL text by report name, read from ``folder`` or, by default, the bundled reports."""
    reports_dir = Path(folder) if folder else files(__package__) / "reports"
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in reports_dir.iterdir()
        if entry.name.endswith(".sql")
    }


def run_sql_report(
    tables: Tables, name: str, parameters: dict[str, object], folder: str | None = None
) -> DataFrame:
    """Run a report, binding its parameters as values to prevent SQL injection.

    Each source table the report references is registered as a temporary view of the same name.
    """
    sql_by_name = load_report_sql(folder)
    if name not in sql_by_name:
        raise ValueError(f"unknown report {name!r}; known are {sorted(sql_by_name)}")
    for table in SCHEMAS:
        if re.search(rf"\b{table}\b", sql_by_name[name], re.IGNORECASE):
            tables[table].createOrReplaceTempView(table)
    try:
        return tables.spark.sql(sql_by_name[name], args=parameters)
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        missing_parameter = error.getMessageParameters()["name"]
        raise ValueError(
            f"report {name!r} needs the parameter {missing_parameter!r}"
        ) from None
