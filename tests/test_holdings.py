import pytest
from pyspark.sql import functions as F

from shelfwork.holdings import audits, jobs
from shelfwork.holdings.extract import build_profile_extract
from shelfwork.holdings.profiles import PROFILES, LibraryProfile, get_profiles_by_code
from shelfwork.operators.frames import create_literal_df
from shelfwork.session import session_settings
from tests.comparing import collect_sorted


def build_owned_book_tables(
    *copies: tuple[int, str, str | None], **extra_rows: list
) -> dict:
    """Build tables with one printed book per (bib, location, status) tuple. Each item ID is its bib ID + 100."""
    tables = {
        "bib_record_property": [(bib, None, None, "a") for bib, _, _ in copies],
        "item_record": [
            (bib + 100, location, None, None, status)
            for bib, location, status in copies
        ],
        "bib_record_item_record_link": [(bib, bib + 100) for bib, _, _ in copies],
        "subfield": [(bib, "020", "a", f"{bib:010d} (pbk.)") for bib, _, _ in copies],
    }
    return {
        name: tables.get(name, []) + extra_rows.get(name, [])
        for name in tables | extra_rows
    }


def test_profiles_apply_different_status_filters(make_tables):
    copies = [
        (1, "blma", "-"),
        (2, "blma", "w"),
        (3, "blma", None),
        (4, "cot", "w"),
        (5, "x", "-"),
    ]
    orders = [(1, 5, "q", 5), (2, 2, "a", 5), (3, 3, None, 8)]
    tables = make_tables(**build_owned_book_tables(*copies, order_record=orders))
    extracted_rows = collect_sorted(
        build_profile_extract(tables, PROFILES), "library", "record_id"
    )
    assert extracted_rows == [("blm", 1), ("blm", 5), ("con", 3), ("con", 4)]
    regex_extract_df = build_profile_extract(
        tables, [LibraryProfile("own", "^(x|c.t)", accounting_unit=0)]
    )
    assert collect_sorted(regex_extract_df, "record_id") == [(4,), (5,)]


def test_extract_has_one_row_per_control_field(make_tables):
    fields = [
        (1, "001", None, "ocm007-2"),
        (1, "001", "", "ocm007-2"),
        (1, "001", None, "local"),
    ]
    fields += [
        (1, "020", "a", "0000000000"),
        (1, "020", "a", "unknown"),
        (1, "020", "z", "1" * 10),
    ]
    tables = make_tables(**build_owned_book_tables((1, "blma", "-"), subfield=fields))
    assert collect_sorted(
        build_profile_extract(tables, PROFILES), "control_number", "isbns"
    ) == [(number, "0000000000|0000000001") for number in ("", "007", "007")]


def test_excluded_titles_report_each_exclusion_reason(make_tables):
    tables = make_tables(
        order_record=[(bib, bib, "o", 5) for bib in range(1, 6)],
        bib_record_property=[
            (2, "", "", "A"),
            *[(bib, "", "", "a") for bib in (3, 4, 5)],
        ],
        bib_record_item_record_link=[(4, 40), (4, 41), (5, 50)],
        varfield=[(41, "v", ""), (50, "v", None)],
    )
    reasons = ["no_bib", "material", "no_items", "multi_volume", "no_isbn_field"]
    assert collect_sorted(
        audits.find_excluded_titles(tables), "record_id", "reason"
    ) == list(enumerate(reasons, 1))


def test_unknown_library_is_rejected():
    with pytest.raises(ValueError, match="no profile for library 'xyz'"):
        get_profiles_by_code(["blm", "xyz"])


def test_merge_applies_changes_and_is_idempotent(spark, make_run):
    run = make_run()

    def merge(*rows: tuple) -> list[tuple]:
        schema = "library string, record_id long, control_number string, isbns string"
        merged_df = jobs.merge_extract(run, create_literal_df(spark, rows, schema))
        return collect_sorted(merged_df, "record_id", "action")

    merge(("blm", 1, "1", "x"), ("blm", 2, "2", "x"), ("con", 3, "3", "x"))
    state = [("blm", 1, "1", "x"), ("blm", 2, "2", "y"), ("con", 4, "", "")]
    changes = [(2, "change"), (3, "delete"), (4, "add")]
    assert merge(*state, ("blm", 1, "9", "x")) == [(1, "keep"), *changes]
    latest_version = jobs.supplier_state(run).latest()
    assert collect_sorted(latest_version.read("state")) == state
    assert (
        collect_sorted(latest_version.read("changes"), "record_id", "action") == changes
    )
    assert merge(*state) == [(1, "keep"), (2, "keep"), (4, "keep")]


def make_oversized_isbn_fields(bib: int) -> list[tuple]:
    return [(bib, "020", "a", f"978{number:010d}") for number in range(4000)]


def test_single_library_rerun_preserves_other_library_output(make_run):
    copies = [(1, "blma", "-"), (2, "cona", "-"), (3, "cona", "-")]
    run = make_run(
        **build_owned_book_tables(*copies, subfield=make_oversized_isbn_fields(3))
    )
    jobs.export_marc(run)
    files = jobs.export_marc(run, get_profiles_by_code(["blm"]))
    assert collect_sorted(
        jobs.read_exported_records(files), "library", "record_id"
    ) == [("blm", 1), ("con", 2)]
    assert collect_sorted(files.latest().read("oversize"), "library", "record_id") == [
        ("con", 3)
    ]


def test_duplicate_control_fields_do_not_cause_partition_skew(
    spark, make_tables, large_scale_paths
):
    tables = make_tables(
        **build_owned_book_tables(
            (1, "blma", "-"), subfield=[(1, "001", None, "7")] * 20_001
        )
    )
    no_skew_join_conf = {"spark.sql.adaptive.skewJoin.enabled": "false"}
    with session_settings(
        spark, no_skew_join_conf | {"spark.sql.shuffle.partitions": "16"}
    ):
        partition_ids_df = build_profile_extract(tables, PROFILES).select(
            F.spark_partition_id().alias("task")
        )
        partition_sizes = [
            count for _, count in partition_ids_df.groupBy("task").count().collect()
        ]
    assert (
        sum(partition_sizes) == 20_001
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
