from datetime import date, timedelta

import pytest

from shelfwork.clock import SAMPLE_CLOCK
from shelfwork.expiry import patrons
from shelfwork.expiry.notices import (
    NoticeTemplate,
    queue_notices,
    unreachable_patrons_table,
)
from shelfwork.expiry.patrons import ExpiryRules
from tests.building import utc
from tests.comparing import collect_sorted

# All patrons and addresses in this module are synthetic.
DUE_EXPIRY_TIME = utc("2024-02-29T23:59:59")
PATRON_NAMES = [("Ann", "Young")]


def make_email_fields(*patron_ids: int) -> list[tuple]:
    return [(patron_id, "z", f"p{patron_id}@example.org") for patron_id in patron_ids]


def test_contact_list_takes_minimum_of_each_field(make_tables):
    tables = make_tables(
        patron_record=[
            (1, DUE_EXPIRY_TIME, 1, [*PATRON_NAMES, ("Zoe", "Adams"), (None, None)])
        ],
        varfield=[
            (1, "z", "b@example.org"),
            (1, "z", "B@example.org"),
            (1, "z"),
            (1, "x", "A"),
        ],
    )
    assert collect_sorted(patrons.contact_list(tables, SAMPLE_CLOCK)) == [
        ("Ann", "Adams", "B@example.org", "Feb 29, 2024", 1)
    ]


def test_contact_list_filters_by_exact_expiry_date_and_patron_type(make_tables):
    next_day = DUE_EXPIRY_TIME + timedelta(seconds=1)
    patron_rows = [
        (1, DUE_EXPIRY_TIME, 1, PATRON_NAMES),
        (2, next_day, 9, PATRON_NAMES),
        (3, DUE_EXPIRY_TIME, 9, PATRON_NAMES),
        (4, None, 1, PATRON_NAMES),
    ]
    tables = make_tables(
        patron_record=patron_rows, varfield=make_email_fields(1, 2, 3, 4)
    )
    assert collect_sorted(patrons.contact_list(tables, SAMPLE_CLOCK), "patron_id") == [
        (1,)
    ]
    rules = ExpiryRules(days_ahead=31, patron_types=(9,))
    assert collect_sorted(
        patrons.contact_list(tables, SAMPLE_CLOCK, rules), "patron_id"
    ) == [(2,)]


def test_names_are_escaped_only_in_html(make_run):
    run = make_run(
        patron_record=[(1, DUE_EXPIRY_TIME, 1, [(None, "<b>{date}%s'")])],
        varfield=make_email_fields(1),
    )
    template = NoticeTemplate("By {date}", "{first}|{last}", "<p>{last}</p>")
    outbox_df = queue_notices(run, template=template)
    assert collect_sorted(outbox_df, "subject", "body_text", "body_html") == [
        ("By Feb 29, 2024", "|<b>{date}%s'", "<p>&lt;b&gt;{date}%s&#x27;</p>")
    ]


def test_template_with_unknown_placeholder_is_rejected():
    with pytest.raises(ValueError, match="unknown slot {name}"):
        NoticeTemplate(text="Dear {name}")


def test_unreachable_patrons_are_quarantined_once_and_notified_after_correction(
    make_run,
):
    patron_rows = [
        (1, DUE_EXPIRY_TIME, 1, []),
        (2, DUE_EXPIRY_TIME, 1, PATRON_NAMES),
        (3, DUE_EXPIRY_TIME, 1, PATRON_NAMES),
        (4, DUE_EXPIRY_TIME, 1, PATRON_NAMES),
    ]
    run = make_run(
        patron_record=patron_rows,
        varfield=[*make_email_fields(1, 3, 4), (3, "z", "  ")],
    )
    assert collect_sorted(queue_notices(run), "patron_id") == [(4,)]
    corrected_run = make_run(
        patron_record=patron_rows, varfield=make_email_fields(1, 2, 4)
    )
    assert collect_sorted(queue_notices(corrected_run), "patron_id") == [(2,), (4,)]
    assert collect_sorted(
        unreachable_patrons_table(run).read(), "patron_id", "obstacle"
    ) == [
        (1, "no_name"),
        (2, "no_email_field"),
        (3, "blank_email"),
    ]


def test_backfill_adds_missed_days_and_is_idempotent(make_run):
    patron_rows = [
        (patron_id, DUE_EXPIRY_TIME - timedelta(days=patron_id), 1, PATRON_NAMES)
        for patron_id in range(3)
    ]
    run = make_run(patron_record=patron_rows, varfield=make_email_fields(0, 1, 2))
    queue_notices(run)
    for _ in range(2):
        outbox_df = queue_notices(run, since=date(2024, 1, 29), written_by="backfill")
    assert collect_sorted(outbox_df, "patron_id", "run_date", "written_by") == [
        (0, date(2024, 1, 30), "daily"),
        (1, date(2024, 1, 29), "backfill"),
    ]
