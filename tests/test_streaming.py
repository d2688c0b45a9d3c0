"""Test streaming jobs against late data, duplicate rows, and mid-batch failures."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from shelfwork import Tables
from shelfwork.checkins.errors import failed_checkins
from shelfwork.clock import SAMPLE_CLOCK
from shelfwork.demand.trending import TrendingRules
from shelfwork.expiry.notices import notice_outbox, queue_notices
from shelfwork.holdings.extract import build_profile_extract
from shelfwork.holdings.profiles import STRICT_PROFILE
from shelfwork.new_items.report import build_location_report, report_rows
from shelfwork.plans.holds import count_recent_holds_per_title
from shelfwork.plans.narrowing import prune_to_records
from shelfwork.session import session_settings
from shelfwork.streaming import checkins, holds, new_items, notices
from shelfwork.streaming.feeds import foreach_batch_writer, run_available_now, read_feed
from shelfwork.streaming.replay import ReplayFeed, replay_with_restart
from tests.building import build_in_transit_loan_tables, note, utc
from tests.comparing import plan_of, collect_sorted

SINGLE_TITLE_TABLES = {
    "record_metadata": [(1, "b", 7)],
    "bib_record_property": [(1, None, "Title")],
}
MONDAY = utc("2024-01-29T10:00:00")


@pytest.fixture
def arrive(spark, make_tables, tmp_path):
    """Return a function that appends rows to a table's feed and returns its streaming DataFrame."""

    def append_to_feed(table: str, *rows: tuple):
        feed_dir = str(tmp_path / "feeds" / table)
        if rows:
            make_tables(**{table: rows})[table].write.parquet(feed_dir, mode="append")
        return read_feed(spark, table, feed_dir)

    return append_to_feed


@contextmanager
def stop_before_batch_is_committed():
    """Fail a micro-batch after its writes but before its commit, so a restart reprocesses it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("power cut")

        return original_foreach_batch(writer, process_then_fail)

    with patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch):
        with pytest.raises(StreamingQueryException, match="power cut"):
            yield


def test_replay_delivers_each_row_exactly_once_across_batches(make_run):
    rows = [(key, "x", "same") for key in range(30)] * 2
    run = make_run(varfield=rows)
    batches = []
    start_indices = []

    def collect_batches(stream_df):
        start_indices.append(len(batches))
        run_available_now(
            run,
            "copy",
            foreach_batch_writer(
                stream_df, lambda batch_df, _: batches.append(collect_sorted(batch_df))
            ),
        )

    replay_with_restart(collect_batches, ReplayFeed(run, "varfield"))
    assert (start_indices, len(batches)) == ([0, 2], 3)
    assert sorted(row for batch in batches for row in batch) == sorted(rows)


def test_ingest_writes_each_hold_exactly_once(make_run, arrive):
    run = make_run(**SINGLE_TITLE_TABLES)
    rows = [
        (1, 1, MONDAY),
        (2, 9, None),
        (3, 9, utc("2024-01-30T12:00:01")),
        (4, 9, MONDAY),
    ]
    with stop_before_batch_is_committed():
        holds.ingest_holds(run, arrive("hold_request", *rows))
    holds.ingest_holds(run, arrive("hold_request", (5, 1, utc("2023-01-01"))))
    assert collect_sorted(
        holds.loaded_holds_table(run).read(), "id", "placed_date"
    ) == [
        (1, date(2024, 1, 29)),
        (5, date(2023, 1, 1)),
    ]
    assert collect_sorted(
        holds.quarantined_holds_table(run).read(), "id", "outcome"
    ) == [
        (2, "no_time"),
        (3, "future"),
        (4, "unknown_record"),
    ]


def test_late_hold_updates_windows_and_batch_retry_is_idempotent(make_run, arrive):
    run = make_run(**SINGLE_TITLE_TABLES)
    with stop_before_batch_is_committed():
        holds.count_hold_windows(run, arrive("hold_request", (1, 1, MONDAY)), days=2)
    holds.count_hold_windows(
        run, arrive("hold_request", (2, 1, utc("2024-01-28"))), days=2
    )
    assert collect_sorted(
        holds.window_counts_table(run).read(), "last_day", "holds_on_title"
    ) == [
        (date(2024, 1, 28), 1),
        (date(2024, 1, 29), 2),
        (date(2024, 1, 30), 1),
    ]


def test_trending_list_is_overwritten_after_each_batch(make_run, arrive):
    run = make_run(**SINGLE_TITLE_TABLES)
    with stop_before_batch_is_committed():
        holds.follow_trending(run, arrive("hold_request", (1, 1, MONDAY)))
    assert holds.trending_table(run).read().count() == 0
    holds.follow_trending(run, arrive("hold_request", (2, 1, utc("2024-01-24"))))
    assert collect_sorted(holds.trending_table(run).read()) == [
        (1, "b7a", "Title", None, 2)
    ]


def test_new_item_upserts_report_row_without_double_counting_title(make_run, arrive):
    run = make_run(
        **SINGLE_TITLE_TABLES,
        bib_record_item_record_link=[(1, 10), (1, 11)],
        phrase_entry=[(10, "c"), (11, "c")],
        hold_request=[(1, 1), (2, 11)],
        order_record=[(1, 1, "o")],
    )
    first_item = (10, None, "b", MONDAY, "-")
    second_item = (11, None, "a", MONDAY, "-")
    with stop_before_batch_is_committed():
        new_items.follow_new_items(run, arrive("item_record", first_item))
    new_items.follow_new_items(run, arrive("item_record", first_item, second_item))
    assert collect_sorted(new_items.live_report_table(run).read()) == [
        ("b7a", None, None, None, "Title", "a b", None, 2, 1, 2)
    ]


def test_stream_and_daily_job_share_outbox_without_duplicates(make_run, arrive):
    patrons = [(patron_id, utc("2024-02-29"), 1, [("A", "B")]) for patron_id in (1, 2)]
    run = make_run(
        patron_record=patrons[:1], varfield=[(n, "z", "a@example.org") for n in (1, 2)]
    )
    queue_notices(run)
    same_day_duplicate = (2, utc("2024-02-29T04:00:00"), 1, [("A", "B")])
    notices.stream_expiry_notices(
        run, arrive("patron_record", *patrons, *patrons, same_day_duplicate)
    )
    outbox_df = notice_outbox(run).read()
    assert collect_sorted(outbox_df, "patron_id", "written_by") == [
        (1, "daily"),
        (2, "stream"),
    ]


def test_recent_notes_stay_pending_until_clock_advances(make_run, arrive):
    run = make_run(**build_in_transit_loan_tables(dict.fromkeys(range(1, 5))))
    notes = [
        note(1, "11:57AM"),
        note(2, "11:58AM"),
        note(3, "12:02PM"),
        note(4, "noon"),
    ]
    checkins.follow_transit_notes(run, arrive("varfield", *notes))
    later_run = run.at(run.clock.shifted(timedelta(minutes=4)))
    checkins.follow_transit_notes(later_run, arrive("varfield", notes[0]))
    assert collect_sorted(
        checkins.released_cases_table(run).read(), "item_id", "released_at"
    ) == [
        (1, datetime(2024, 1, 30, 12, 0)),
        (2, datetime(2024, 1, 30, 12, 4)),
    ]
    assert collect_sorted(checkins.pending_cases_table(run).read(), "item_id") == [(3,)]
    assert collect_sorted(checkins.quarantined_notes_table(run).read(), "item_id") == [
        (4,)
    ]


def test_loan_and_note_join_regardless_of_arrival_order(make_run, arrive):
    run = make_run()
    checkout_time = utc("2024-01-30T08:59:58.5")
    first_notes = [note(2, "09:00AM"), note(2, "08:00AM")]
    checkins.match_loans(
        run, arrive("checkout", (1, checkout_time)), arrive("varfield", *first_notes)
    )
    loans_df = arrive("checkout", (2, checkout_time), (3, None))
    checkins.match_loans(
        run, loans_df, arrive("varfield", *[note(n, "09:00AM") for n in (1, 2, 3)])
    )
    assert collect_sorted(checkins.loan_matches(run), "item_id", "seconds_on_loan") == [
        (1, 1),
        (2, 1),
    ]


def test_pruning_tables_for_small_batch_preserves_report(spark, sample):
    tables = Tables(spark, sample)
    batch_df = tables["item_record"].filter("location_code = 'jfic'")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        pruned_tables = prune_to_records(tables, batch_df.select("id"))
        assert prune_to_records(tables, tables["item_record"].select("id")) is tables
    assert pruned_tables["phrase_entry"].count() < tables["phrase_entry"].count() / 4
    reports = [
        collect_sorted(
            report_rows(source_tables.with_tables(item_record=batch_df), SAMPLE_CLOCK)
        )
        for source_tables in (tables, pruned_tables)
    ]
    assert reports[0] == reports[1] != []


@pytest.mark.parametrize(
    "report",
    [
        lambda tables: build_location_report(tables, SAMPLE_CLOCK, ["jfic"]),
        lambda tables: failed_checkins(tables, SAMPLE_CLOCK),
        lambda tables: build_profile_extract(tables, [STRICT_PROFILE]),
        lambda tables: count_recent_holds_per_title(
            tables, SAMPLE_CLOCK.window(SAMPLE_CLOCK.run_date)
        ),
    ],
)
def test_selective_reports_prune_large_tables_without_changing_results(
    spark, sample, report
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        pruned_df = report(Tables(spark, sample))
        assert "_wanted" in plan_of(pruned_df)
        rows = collect_sorted(pruned_df)
    assert rows == collect_sorted(report(Tables(spark, sample))) != []


def count_rewritten_buckets(table) -> int:
    latest_version = table.latest()
    return list(latest_version.notes["parts"].values()).count(latest_version.name)


def test_single_row_batch_rewrites_only_affected_buckets(make_run, arrive):
    bib_ids = range(1, 30)
    run = make_run(
        record_metadata=[(bib_id, "b", bib_id) for bib_id in bib_ids],
        bib_record_property=zip(bib_ids),
        bib_record_item_record_link=[(bib_id, 100 + bib_id) for bib_id in bib_ids],
        phrase_entry=[(100 + bib_id, "c") for bib_id in bib_ids],
    )
    for batch in (bib_ids[1:], bib_ids[:1]):
        items_df = arrive(
            "item_record", *[(100 + bib_id, None, None, MONDAY) for bib_id in batch]
        )
        new_items.follow_new_items(run, items_df)
        holds.count_hold_windows(
            run, arrive("hold_request", *[(n, n, MONDAY) for n in batch]), 2
        )
    report_table = new_items.live_report_table(run)
    counts_table = holds.window_counts_table(run)
    assert (count_rewritten_buckets(report_table), report_table.read().count()) == (
        1,
        len(bib_ids),
    )
    assert (count_rewritten_buckets(counts_table), counts_table.read().count()) == (
        2,
        2 * len(bib_ids),
    )


def test_unchanged_title_ranks_higher_when_two_entries_are_deduplicated(
    make_run, arrive
):
    run = make_run(
        record_metadata=[(1, "b", 7), (2, "b", 7), (3, "b", 8)],
        bib_record_property=zip([1, 2, 3]),
    )
    rules = TrendingRules(min_holds=1, length=2)
    for bib_ids, expected_second in (
        ([1, 1, 1, 2, 2, 3], ("b7a", 2)),
        ([2], ("b8a", 1)),
    ):
        batch = [
            (10 * len(bib_ids) + n, bib_id, MONDAY) for n, bib_id in enumerate(bib_ids)
        ]
        holds.follow_trending(run, arrive("hold_request", *batch), rules)
        ranking = collect_sorted(
            holds.trending_table(run).read(), "rank", "bib_number", "holds_on_title"
        )
        assert ranking == [(1, "b7a", 3), (2, *expected_second)]


def test_join_state_replicates_loans_only_for_hot_keys(
    make_run, arrive, large_scale_paths
):
    notes = [note(1, f"09:{minute:02d}AM") for minute in range(30)] + [
        note(2, "09:00AM")
    ]
    run = make_run(varfield=notes)
    loans_df = arrive("checkout", *[(item_id, MONDAY) for item_id in (1, 2, 3)])
    queries = []
    original_start = DataStreamWriter.start
    with patch.object(
        DataStreamWriter,
        "start",
        lambda w: queries.append(original_start(w)) or queries[0],
    ):
        checkins.match_loans(run, loans_df, arrive("varfield", *notes))
    assert checkins.loan_matches(run).count() == len(notes)
    state_row_counts = {
        op.operatorName: op.numRowsTotal
        for op in queries[0].lastProgress.stateOperators
    }
    assert state_row_counts["symmetricHashJoin"] == len(notes) + 4 + 1 + 1
