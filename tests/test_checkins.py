from datetime import timedelta

from shelfwork.checkins import audits, errors, jobs
from shelfwork.clock import SAMPLE_CLOCK
from tests.building import build_in_transit_loan_tables, note
from tests.comparing import collect_sorted


def test_note_must_be_strictly_older_than_settle_seconds(make_tables):
    tables = make_tables(**build_in_transit_loan_tables({1: "b1"}, note(1, "11:58AM")))
    assert errors.failed_checkins(tables, SAMPLE_CLOCK).count() == 0
    assert (
        errors.failed_checkins(
            tables, SAMPLE_CLOCK.shifted(timedelta(seconds=0.5))
        ).count()
        == 1
    )
    assert errors.failed_checkins(tables, SAMPLE_CLOCK, settle_seconds=119).count() == 1


def test_failed_checkins_are_sorted_by_time_with_one_row_per_note_and_hold(make_tables):
    notes = [
        note(1, "01:00AM"),
        note(1, "01:00AM"),
        note(2, "12:30AM"),
        note(3, "9:00AM"),
    ]
    tables = make_tables(
        **build_in_transit_loan_tables({1: "b1", 2: "b2", 3: None}, *notes),
        hold_request=[(1, 1), (2, 1), (3, 1)],
    )
    rows = errors.failed_checkins(tables, SAMPLE_CLOCK).collect()
    assert [(row.barcode, row.checkin_time, row.fulfilling_hold) for row in rows] == [
        ("b2", "2024-01-30 00:30:00+00", False),
        *[("b1", "2024-01-30 01:00:00+00", True)] * 6,
        (None, "2024-01-30 09:00:00+00", False),
    ]


def test_job_deduplicates_corrections_and_quarantines_invalid_rows(make_run):
    notes = [
        *[note(item_id, "09:00AM", "r&d é") for item_id in (1, 2, 3)],
        note(4, "noon"),
    ]
    run = make_run(
        **build_in_transit_loan_tables({1: "a/#1", 2: "a/#1", 3: "", 4: "b4"}, *notes)
    )
    path = "items/checkouts/a%2F%231?username=r%26d%20%C3%A9&statgroup=5"
    assert collect_sorted(jobs.correct_checkins(run)) == [
        ("a/#1", "r&d é", "5", "DELETE", path)
    ]
    assert jobs.audit_log(run).read().count() == 3
    assert collect_sorted(jobs.without_barcode(run).read(), "barcode") == [("",)]
    assert collect_sorted(jobs.unreadable_notes(run).read(), "item_id") == [(4,)]


def test_restart_uses_logged_errors_when_source_tables_change(make_run):
    jobs.log_errors(
        make_run(**build_in_transit_loan_tables({1: "logged"}, note(1, "09:00AM")))
    )
    restarted_run = make_run(
        **build_in_transit_loan_tables({2: "newer"}, note(2, "09:00AM"))
    )
    assert collect_sorted(jobs.correct_checkins(restarted_run), "barcode") == [
        ("logged",)
    ]


def test_job_succeeds_on_empty_input(make_run):
    run = make_run()
    assert jobs.correct_checkins(run).count() == jobs.audit_log(run).read().count() == 0


def test_uncorrected_checkins_report_each_skip_reason(make_tables):
    notes = [
        note(2, "noon"),
        note(3, "11:59AM"),
        note(4, "11:59AM"),
        note(4, "09:00AM", "nobody"),
    ]
    rows = build_in_transit_loan_tables(
        dict.fromkeys(range(1, 7)), *notes, note(5, "9:00AM"), note(6, "9:00AM")
    )
    rows["item_record"][4] = (5, None, None, None, "t", 99)
    assert collect_sorted(
        audits.find_uncorrected_checkins(make_tables(**rows), SAMPLE_CLOCK),
        "item_id",
        "reason",
    ) == [
        (1, "no_note"),
        (2, "unreadable_time"),
        (3, "too_recent"),
        (4, "unknown_login"),
        (5, "unknown_group"),
    ]


def test_route_median_interpolates_between_middle_ages(make_tables):
    notes = [
        note(1, "11:59AM"),
        note(2, "11:58AM"),
        note(3, "11:55AM"),
        note(4, "06:00AM"),
    ]
    superseded_and_future_notes = [note(1, "01:00AM"), note(1, "01:00PM")]
    rows = build_in_transit_loan_tables(
        dict.fromkeys(range(1, 5)), *notes, *superseded_and_future_notes
    )
    ages_df = audits.compute_route_ages(
        make_tables(**rows), SAMPLE_CLOCK, stuck_days=0.1
    )
    assert collect_sorted(ages_df) == [("desk", "main", 4, 210.0, 21_600, 1)]
