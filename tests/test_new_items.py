from datetime import date

from shelfwork.clock import SAMPLE_CLOCK
from shelfwork.delivery.outbox import queue_deliveries
from shelfwork.new_items import jobs, totals
from shelfwork.new_items.report import NewItemRules, report_rows, sorted_report
from tests.building import utc
from tests.comparing import collect_sorted

NEW = utc("2024-01-18T00:00:00")
OLD = utc("2024-01-17T23:59:59")


def build_single_title_tables(*items: tuple, **extra_rows: list) -> dict:
    """Build tables in which bib 1 has the given items, each with the call number "fic"."""
    tables = {
        "record_metadata": [(1, "b", 1000007)],
        "bib_record_property": [(1, None, "Title")],
        "item_record": list(items),
        "bib_record_item_record_link": [(1, item[0]) for item in items],
        "phrase_entry": [(item[0], "c", "c", "fic") for item in items],
    }
    return {
        name: tables.get(name, []) + extra_rows.get(name, [])
        for name in tables | extra_rows
    }


def test_report_lists_all_new_copies_but_counts_only_usable_ones(make_tables):
    tables = make_tables(
        **build_single_title_tables(
            (10, "adfic", "2", NEW, "-"),
            (11, "adfic", "1", utc("2030-01-01"), "m"),
            (12, "adfic", "1", NEW, None),
            (13, "adfic", None, NEW, "-"),
            (14, "adfic", "old", OLD, "-"),
            hold_request=[(1, 1), (2, 1), (3, 10), (4, 14)],
            order_record=[(1, 1, "o"), (2, 1, "o"), (3, 1, "q")],
            phrase_entry=[
                (1, "t", "s", "b"),
                (1, "t", "s", "a"),
                (1, "t", "t", "no series"),
            ],
            bib_record_item_record_link=[(1, 10)],
        )
    )
    assert collect_sorted(report_rows(tables, SAMPLE_CLOCK)) == [
        ("b1000007a", "adfic", "FIC", None, "Title", "1 2", "a | b", 2, 2, 3)
    ]
    relaxed_rules = NewItemRules(lookback_days=11, excluded_statuses=())
    assert collect_sorted(
        report_rows(tables, SAMPLE_CLOCK, relaxed_rules), "item_count", "hold_count"
    ) == [(4, 4)]


def test_duplicate_bibs_merge_without_double_counting_shared_copy(make_tables):
    tables = make_tables(
        **build_single_title_tables(
            (10, "adfic", "1", NEW, "-"),
            record_metadata=[(2, "b", 1000007)],
            bib_record_property=[(2, None, "Title")],
            bib_record_item_record_link=[(2, 10)],
            hold_request=[(1, 1), (2, 2), (3, 10)],
        )
    )
    assert collect_sorted(
        report_rows(tables, SAMPLE_CLOCK), "item_count", "hold_count"
    ) == [(1, 3)]


def test_rows_are_sorted_with_nulls_last(make_tables):
    items = [(10, None, "1", NEW), (11, "jfic", "2", NEW), (12, "ADFIC", "3", NEW)]
    tables = make_tables(
        **build_single_title_tables(
            *items, phrase_entry=[(11, "c"), (11, "c", "c", "straße")]
        )
    )
    rows = sorted_report(tables, SAMPLE_CLOCK).collect()
    assert [(row.location_code, row.call_number) for row in rows] == [
        ("ADFIC", "FIC"),
        ("jfic", "FIC"),
        ("jfic", "STRASSE"),
        ("jfic", None),
        (None, "FIC"),
    ]


def test_grand_total_deduplicates_titles_across_locations(make_tables):
    items = [(10, "adfic", "1", NEW, "-"), (11, None, "2", NEW, "m")]
    tables = make_tables(
        **build_single_title_tables(
            *items, hold_request=[(1, 1)], order_record=[(1, 1, "o")]
        )
    )
    assert collect_sorted(totals.compute_location_totals(tables, SAMPLE_CLOCK)) == [
        (False, "adfic", 1, 1, 1, 1, 1),
        (False, None, 1, 1, 0, 1, 1),
        (True, None, 1, 2, 1, 1, 1),
    ]


def test_excluded_copies_report_exclusion_reason(make_tables):
    tables = make_tables(
        **build_single_title_tables(
            (10, "adfic", "listed", NEW),
            item_record=[(item_id, "adfic", "missed", NEW) for item_id in (11, 12, 13)],
            bib_record_item_record_link=[(99, 12), (1, 13)],
            phrase_entry=[(1, "c", "c", "only on the bib")],
        )
    )
    assert collect_sorted(
        totals.find_excluded_copies(tables, SAMPLE_CLOCK), "item_id", "reason"
    ) == [
        (11, "no_link"),
        (12, "no_bib"),
        (13, "no_call_number"),
    ]


def test_backfill_uses_overlapping_windows_and_overwrites_by_week(make_run):
    history_df = jobs.backfill_history(
        make_run(**build_single_title_tables((10, "a", "", NEW), (11, "a", "", OLD)))
    )
    previous_sunday = date(2024, 1, 21)
    latest_sunday = date(2024, 1, 28)
    assert collect_sorted(history_df, "report_sunday", "new_items") == [
        (previous_sunday, 2),
        (latest_sunday, 1),
    ]
    history_df = jobs.backfill_history(make_run(), since=latest_sunday)
    assert collect_sorted(history_df, "report_sunday", "new_items") == [
        (previous_sunday, 2)
    ]


def test_exports_workbook_for_location_without_new_items(make_run):
    run = make_run(
        **build_single_title_tables((10, "adfic", "1", NEW), (11, "ADFIC", "2", NEW))
    )
    addresses = {"adfic": "a@example.org", "jfic": "j@example.org"}
    report_df = report_rows(run.tables, run.clock)
    deliveries = jobs.export_locations(run, report_df, jobs.WORKBOOK_LAYOUT, addresses)
    queued = collect_sorted(
        queue_deliveries(run, deliveries), "attachment", "subject", "row_count"
    )
    assert [(path.rpartition("/")[2], *rest) for path, *rest in queued] == [
        ("new_items_adfic_2024-01-30.xlsx", "Weekly New Report", 1),
        ("new_items_jfic_2024-01-30.xlsx", "Weekly New Report", 0),
    ]
