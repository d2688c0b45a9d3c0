import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwork import Tables
from shelfwork.operators.frames import create_literal_df
from shelfwork.quality.references import check_references, findings_table
from shelfwork.sources import folding
from shelfwork.sources.snapshot import snapshot_folder, stage_snapshot
from shelfwork.sources.sql_reports import run_sql_report
from shelfwork.sources.tables import SourceError
from tests.building import utc
from tests.comparing import collect_sorted


@pytest.fixture
def database_url(spark, tmp_path) -> str:
    """Return the JDBC URL of an in-memory Derby database embedded in the driver JVM."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex}"


def test_all_schema_errors_are_reported_together(spark, make_tables, tmp_path):
    orders_df = (
        make_tables()["order_record"].drop("bib_record_id").withColumn("id", F.lit("1"))
    )
    orders_df.write.parquet(str(tmp_path / "order_record.parquet"))
    with pytest.raises(SourceError) as exc_info:
        Tables(spark, str(tmp_path)).check(["order_record", "checkout"])
    assert str(exc_info.value).split("; ") == [
        "column order_record.id is string, not bigint",
        "column order_record.bib_record_id is missing",
        f"table checkout is missing from {tmp_path}",
    ]


def test_snapshot_with_invalid_keys_does_not_replace_valid_snapshot(make_run):
    valid_snapshot = stage_snapshot(make_run(varfield=[(1, "x", " ")] * 2))
    invalid_run = make_run(item_record=[(1,), (1,), (None,)], varfield=[(None,)])
    with pytest.raises(SourceError) as exc_info:
        stage_snapshot(invalid_run)
    assert str(exc_info.value).split("; ") == [
        "item_record.id is null in 1 rows",
        "item_record.id is repeated in 1 rows",
        "varfield.record_id is null in 1 rows",
    ]
    assert snapshot_folder(invalid_run).latest().folder.uri == valid_snapshot.data_dir
    assert collect_sorted(valid_snapshot["varfield"]) == [(1, "x", " ")] * 2


def test_orphaned_foreign_keys_are_stored(make_run):
    run = make_run(
        bib_record_property=[(1,)], order_record=[(1, 1), (2, 7), (3, 7), (4, None)]
    )
    counts_df = check_references(run).filter("row_count > 1")
    assert collect_sorted(counts_df) == [
        ("order_record.bib_record_id", "bib_record_property", 4, 1, 2, 1)
    ]
    assert collect_sorted(findings_table(run).read()) == [
        ("bib_record_property.bib_record_id", 1, 1),
        ("order_record.bib_record_id", 7, 2),
    ]


def test_parameter_binding_prevents_sql_injection(make_tables):
    injection_payload = "x' OR '1'='1"
    created_at = utc("2024-01-18")
    tables = make_tables(
        item_record=[(1, injection_payload, "", created_at), (2, "x", "", created_at)]
    )
    parameters = {"location": injection_payload, "first_day": date(2024, 1, 18)}
    report_df = run_sql_report(tables, "items_added_at_location", parameters)
    assert collect_sorted(report_df, "item_id") == [(1,)]


def test_custom_sql_report_runs_and_rejects_invalid_arguments(make_tables, tmp_path):
    tables = make_tables(checkout=[(1,), (2,)])
    folder = str(tmp_path)
    Path(folder, "loans.sql").write_text(
        "-- not :this\nSELECT count(*) * :times FROM checkout;"
    )
    assert collect_sorted(run_sql_report(tables, "loans", {"times": 3}, folder)) == [
        (6,)
    ]
    with pytest.raises(ValueError, match="needs the parameter 'times'"):
        run_sql_report(tables, "loans", {}, folder)
    with pytest.raises(ValueError, match="unknown report"):
        run_sql_report(tables, "../loans", {}, folder)


def test_source_tables_are_denormalized_to_declared_schemas(spark, make_tables):
    def make_df(schema: str, *rows: tuple):
        return create_literal_df(spark, rows, schema)

    item_columns = "id int, location_code string, item_status_code string"
    denormalized = make_tables().with_tables(
        item_record=folding.denormalize_items(
            make_df(
                f"{item_columns}, checkout_statistic_group_code_num int",
                (1, "a", "t", 5),
            ),
            make_df(
                "id int, barcode string, record_creation_date_gmt timestamp",
                (1, "007", None),
            ),
        ),
        order_record=folding.denormalize_orders(
            make_df(
                "id int, order_status_code string, accounting_unit_code_num short",
                (2, "o", 8),
            ),
            make_df(
                "id int, order_record_id int, bib_record_id int", (8, 2, 3), (9, 2, 3)
            ),
        ),
        patron_record=folding.denormalize_patrons(
            make_df(
                "id int, expiration_date_gmt timestamp, ptype_code short", (4, None, 1)
            ),
            make_df(
                "patron_record_id int, first_name string, last_name string",
                (4, "A", None),
            ),
        ),
        statistic_group=folding.denormalize_service_points(
            make_df("code int, name string", (5, "Desk"), (6, "Unstaffed")),
            make_df("name string, statistic_group_code_num int", ("b", 5), ("a", 5)),
        ),
    )
    denormalized.check()
    assert collect_sorted(denormalized["item_record"]) == [
        (1, "a", "007", None, "t", 5)
    ]
    assert collect_sorted(denormalized["order_record"]) == [(2, 3, "o", 8)]
    assert collect_sorted(denormalized["patron_record"], "fullnames.first_name") == [
        (["A"],)
    ]
    assert collect_sorted(denormalized["statistic_group"]) == [
        (5, "Desk", ["a", "b"]),
        (6, "Unstaffed", None),
    ]
