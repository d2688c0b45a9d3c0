"""Check queries against hand-computed results for a library network of three titles and four items."""

from datetime import date, datetime

import pytest

from shelfwork.ready_made import discover_queries
from tests.building import note, utc, write_tables
from tests.comparing import collect_sorted

ISBN = "9780000000011"
JANUARY = {day: datetime(2024, 1, day) for day in range(1, 32)}


def january_utc(day: int) -> datetime:
    return utc(f"2024-01-{day:02d}")


# Titles 1 and 2 share an ISBN. Item 12 links to both titles 1 and 3, and item 13 has no title.
TABLES = {
    "record_metadata": [(1, "b", 101), (2, "b", 102), (10, "i", 1), (11, "i", 2)],
    "bib_record_property": [
        (1, "Ames", "Oak", "a"),
        (2, "Ames", "Oak!", "a"),
        (3, None, "Elm"),
    ],
    "item_record": [
        (10, "blma", "0 1", january_utc(5), "t", 5),
        (11, "blma", "01", january_utc(9), "-"),
        (12, "cona", "1", None, "t", 5),
        (13, "blma", " ", january_utc(1), "-"),
    ],
    "bib_record_item_record_link": [(1, 10), (1, 10), (1, 11), (1, 12), (3, 12)],
    "order_record": [
        (20, 1, "o", 5),
        (21, 2, "q", 5),
        (22, 3, "o", 5),
        (23, 1, "z", 8),
    ],
    "hold_request": [
        (30, 1, january_utc(26), 40, "con"),
        (31, 10, january_utc(25), 40, "blm"),
        (32, 2, january_utc(29), 41, "blm"),
        (33, 3, None, 41, "blm"),
        (34, 1, january_utc(27), 41, "blm"),
    ],
    "checkout": [(10, january_utc(20), 40)],
    "phrase_entry": [
        (10, "c", "c", "z9"),
        (1, "c", "c", "fic"),
        (1, "t", "s", "trees 2"),
        (1, "t", "s", "nature"),
    ],
    "varfield": [
        note(10, "09:00AM"),
        note(12, "08:00AM"),
        *[(12, "v", "v.1"), (12, "v", "v.1"), (12, "v", ""), (11, "v", None)],
        *[(40, "z", "b@example.org,a@example.org junk"), (41, "z", " ")],
    ],
    "subfield": [
        *[
            (1, "020", "a", f"{ISBN} (pbk.)"),
            (1, "020", "a", "123456789X"),
            (2, "020", "a", ISBN),
        ],
        *[(1, "001", None, "ocm07"), (3, "020", "a", "1-2")],
    ],
    "patron_record": [
        *[(patron_id, utc("2024-02-29"), 1, [("A", "B")]) for patron_id in (40, 41)],
        *[
            (42, utc("2024-03-01"), 2),
            (43, utc("2024-02-28"), 1),
            (44, utc("2024-03-01"), 9),
        ],
    ],
    "statistic_group": [(5, "Main desk", ["desk"])],
    "library_profile": [(1, "blm", "blm", 5), (2, "con", "co", 8)],
    "checkin_error_log": [
        *[
            (50, january_utc(1), "01", "first", "b"),
            (51, january_utc(2), "01", "second", "a"),
            (52, january_utc(3), ""),
        ],
        *[
            (53, january_utc(8), "01", None, "c"),
            (54, january_utc(9), "01"),
            (55, january_utc(9), "1"),
        ],
    ],
}

EXPECTED = {
    "shelf_list": [
        (10, "blma", 2, "Z9", "item", "Ames", "Oak", "0 1"),
        (11, "blma", 1, "FIC", "bib", "Ames", "Oak", "01"),
        (12, "cona", 1, "FIC", "bib", "Ames", "Oak", "1"),
        (13, "blma", 3, None, "none", None, None, " "),
    ],
    "title_summary_table": [
        (1, "b101a", "Oak", "nature | trees 2", 3, 1, 2, 2, JANUARY[9], 1, 3),
        (2, "b102a", "Oak!", None, 0, 0, 0, 0, None, 0, 1),
        (3, None, "Elm", None, 1, 0, 1, 1, None, 1, 1),
    ],
    "title_identifiers": [
        (1, f"123456789X|{ISBN}", 2, "07"),
        (2, ISBN, 1, None),
        (3, "", 0, None),
    ],
    "title_volume_status": [(1, 3, 1, 2, False), (3, 1, 1, 2, False)],
    "item_hold_demand": [
        (10, "blma", 3, 1, 31, JANUARY[25]),
        (11, "blma", 2, 0, 30, JANUARY[26]),
        (12, "cona", 3, 0, 30, JANUARY[26]),
        (13, "blma", 0, 0, None, None),
    ],
    "orders_already_owned": [
        (20, "blm", 1, "same_record", 1),
        (21, "blm", 2, "same_isbn", 1),
    ],
    "shared_barcodes": [(10, "0 1", "01", 2, 1), (11, "01", "01", 2, 1)],
    "checkin_errors_by_desk": [("desk", 5, 2, 1, 1, 0.5, datetime(2024, 1, 30, 9))],
    "recipient_lists": [(40, "a@example.org, b@example.org", 2, 1), (41, None, 0, 0)],
    "expiry_calendar": [(date(2024, 1, 30), 1, 2, 1), (date(2024, 1, 31), 2, 1, 0)],
    "trending_works": [(1, 1, "Oak", 2, 4)],
    "hold_pull_list": [(34, 11, 1, "blma", "01", "blm", "local")],
    "library_weekly_summary": [
        (1, "blm", 3, 1, 0, 1, 0, 2, 3, 2),
        (2, "con", 1, 0, 0, 2, 1, 0, 1, 1),
    ],
    "checkin_corrections_repeated": [
        ("01", JANUARY[1], JANUARY[2], 2, 2, "a", False, 1),
        ("01", JANUARY[8], JANUARY[9], 2, 0, None, True, 1),
    ],
}


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("network"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, network, name):
    assert collect_sorted(discover_queries()[name](spark, network)) == EXPECTED[name]
