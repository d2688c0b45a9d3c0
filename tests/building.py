"""Builders for the small source tables used in tests. All data is synthetic."""

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwork.clock import SAMPLE_CLOCK
from shelfwork.sources.schemas import ALL_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "007",
    "=1+1",
    "#hash",
    'comma, "quote"',
    '"',
    "back\\slash\\",
    "line\nfeed",
    "both\r\nends\r",
    "tab\tbell\x07nul\x00\uffff",
    "<b>&amp;'",
    "_x0041_ _x005F_",
    "{first} 100% %s",
    "Straße",
    "éclair 漢字 \U0001f4da",
    "\uff5e",
]


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty; short rows are null-padded."""
    assert tables.keys() <= ALL_SCHEMAS.keys()
    folder.mkdir(parents=True, exist_ok=True)
    for name, table_schema in ALL_SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(table_schema.ddl))
        rows = [
            dict(zip(arrow_schema.names, row, strict=False))
            for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), folder / f"{name}.parquet"
        )
    return str(folder)


def note(item_id: int, time: str, login: str = "desk") -> tuple:
    """Build a varfield row with a transit note dated on the sample run date."""
    return item_id, "m", f"Tue Jan 30 2024 {time}: IN TRANSIT from {login} to main"


def build_in_transit_loan_tables(
    barcodes: dict[int, str | None], *notes: tuple
) -> dict[str, list]:
    """Build tables where every item is in transit and on loan since 08:00 UTC on the run date."""
    return {
        "item_record": [
            (item_id, "blma", barcode, None, "t", 5)
            for item_id, barcode in barcodes.items()
        ],
        "checkout": [(item_id, utc("2024-01-30T08:00:00"), 1) for item_id in barcodes],
        "statistic_group": [(5, "Main desk", ["desk", "r&d é"])],
        "varfield": list(notes),
    }


class RandomTableGenerator:
    """Generate random source tables that are only guaranteed to satisfy the key constraints.

    ID ranges overlap across record types, a third of each foreign key column is one hot key, rows
    are duplicated, strings include edge cases, and timestamps cluster at the jobs' window bounds.
    """

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.bibs = range(-5, 70)
        self.items = range(60, 330)
        self.patrons = range(320, 420)
        self.logins = ["desk1", "desk 2", "photo", "r&d+é*~", ""]

    def write(self, folder: Path) -> str:
        """Write the tables and return the folder path."""
        pick = self._pick
        foreign_key = self._point
        timestamp = self._time
        text = self._text
        bibs = self.bibs
        items = self.items
        patrons = self.patrons
        record_types = {**dict.fromkeys(items, "i"), **dict.fromkeys(bibs, "b")}
        locations = (
            "adfic",
            "adfic",
            "jfic",
            "blma",
            "blmj",
            "cona",
            "cotx",
            "co",
            "d'l/2",
            "",
            None,
        )
        run_times = [utc(f"2024-01-{day:02d}") for day in (1, 2, 3, 9, 10, 11, 12, 20)]
        return write_tables(
            folder,
            record_metadata=[
                (
                    key,
                    pick(*[record_types[key]] * 12, "j", None),
                    pick(key % 9, key, None),
                )
                for key in self._most(record_types)
            ],
            bib_record_property=[
                (
                    key,
                    pick(None, text()),
                    pick("same", text()),
                    pick("a", "a", "2", "A", None),
                )
                for key in self._most(bibs)
            ],
            item_record=[
                (
                    key,
                    pick(*locations, "ADFIC", "adfic ", "é漢\U0001f4da!", "../x"),
                    pick(str(key), str(key), f"0 {key % 7}", f"0{key % 7}", text()),
                    timestamp(-12, -7, -30),
                    pick("-", "-", "t", "t", "t", "w", "$", "m", "", None),
                    pick(1, 2, 3, 99, None),
                )
                for key in self._most(items)
            ],
            bib_record_item_record_link=self._repeat(
                500, lambda: (foreign_key(bibs), foreign_key(items))
            ),
            order_record=[
                (
                    key,
                    pick(foreign_key(bibs), foreign_key(bibs), None),
                    pick(*"ooqaO", None),
                    pick(5, 8, None),
                )
                for key in range(120)
            ],
            hold_request=[
                (
                    key,
                    foreign_key(pick(bibs, items)),
                    timestamp(-6, 0, -9, -20),
                    foreign_key(patrons),
                    pick(*locations),
                )
                for key in range(1500)
            ],
            checkout=[
                (key, timestamp(0, -3), foreign_key(patrons))
                for key in self._most(items)
            ],
            phrase_entry=self._repeat(
                600,
                lambda: (
                    foreign_key(pick(bibs, items, items)),
                    pick("c", "c", "t", "C", None),
                    pick("s", "c", None),
                    pick(
                        "fic",
                        "FIC",
                        text(),
                        *[f"{pick('saga', 'a 1')} 0{pick(*range(9))}"] * 2,
                    ),
                ),
            ),
            varfield=[
                *self._repeat(
                    400, lambda: (foreign_key(items), pick("m", "m", "x"), self._note())
                ),
                *self._repeat(
                    12, lambda: (pick(*items), "v", pick("v.1", "v.2", "", None))
                ),
                *self._repeat(
                    200,
                    lambda: (foreign_key(patrons), pick("z", "z", "Z"), self._email()),
                ),
            ],
            subfield=self._repeat(300, lambda: (foreign_key(bibs), *self._subfield())),
            patron_record=[
                (
                    key,
                    timestamp(30, 31, 25),
                    pick(1, 12, 110, 312, 9, None),
                    self._names(),
                )
                for key in self._most(patrons)
            ],
            statistic_group=[
                (1, "main", [*self.logins, None]),
                (2, None, ["desk1", "desk1"]),
                (3, "main", None),
            ],
            library_profile=[
                (1, "blma", "blm", 5, ["w", "$", "z"], ["o", "q"], "UTC"),
                (2, "co", "co", 8, None, None, "Pacific/Kiritimati"),
                (3, "adfic", "con", 8, [], [], "America/New_York"),
                (4, "adfic", "", None, ["m", None, "m"], [None, "o"], "Nowhere/Land"),
                (-5, None, None, 5, None, ["a"], None),
                (6, "d'l/2", "../", 99, None, None, "Asia/Kolkata"),
                (7, "closed", "zz", None, None, None, ""),
            ],
            holdings_sent=self._repeat(
                300,
                lambda: (
                    pick(1, 2, 2, 4, -5, 9),
                    utc(pick("2023-12-01", "2023-12-29", "2023-12-29")),
                    foreign_key(bibs),
                    pick("", "000", "ocm7", None),
                    pick("", "0000000000", "0000000000||1", "|1", None),
                ),
            ),
            checkin_error_log=[
                (
                    key,
                    pick(None, *run_times),
                    pick(str(foreign_key(items)), text()),
                    text(),
                    text(),
                )
                for key in range(900)
            ],
        )

    def _pick(self, *choices: object) -> object:
        return self.random.choice(choices)

    def _point(self, keys: range) -> int:
        return self._pick(keys[20], self.random.choice(keys), self.random.choice(keys))

    def _most(self, keys: Iterable[int]) -> list[int]:
        return [key for key in keys if self.random.random() < 0.92]

    def _repeat(self, count: int, make_row) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + rows[::10]

    def _text(self) -> str | None:
        return self.random.choice(EDGE_CASE_TEXTS)

    def _time(self, *day_offsets: int) -> datetime | None:
        """Return a nullable timestamp biased to midnight or noon, offset in days from the run date."""
        noon = SAMPLE_CLOCK.run_time + timedelta(days=self._pick(*day_offsets))
        hours = self._pick(0, -12, self.random.uniform(-12, 12))
        timestamp = noon + timedelta(hours=hours, microseconds=self._pick(-1, 0, 1))
        return None if self.random.random() < 0.05 else timestamp

    def _note(self) -> str:
        age_minutes = self._pick(
            -2, -1, 0, 2, 3, 1442, 1443, 10080, self.random.randrange(20_000)
        )
        valid_timestamp = f"{SAMPLE_CLOCK.run_time - timedelta(minutes=age_minutes):%a %b %d %Y %I:%M%p}"
        timestamp_text = self._pick(
            *[valid_timestamp] * 12,
            valid_timestamp.upper(),
            f" {valid_timestamp.lower().replace(' 0', '  ')} ",
            f"{valid_timestamp}\n",
            valid_timestamp.replace(" ", "\t"),
            "Xyz" + valid_timestamp[3:],
            "Fri Feb 30 2024 03:05PM",
            "Mon Jan 29 2024 00:05AM",
            "Mon Jan 29 2024 13:05PM",
            "Mon Jan 29 2024 03:60PM",
            "Mon Foo 29 2024 03:05PM",
            "Mon Jan 29 0000 03:05PM",
            "Sun Oct 10 1582 12:00AM",
        )
        login = self._pick(*self.logins, "desk1", "nobody")
        route = self._pick(
            *[f" from {login}{suffix}" for suffix in (" to main", " to a to b", "")], ""
        )
        return (
            f"{timestamp_text}: {self._pick(*['IN TRANSIT'] * 9, 'in transit')}{route}"
        )

    def _names(self) -> list | None:
        name_lists = [
            [(self._text(), self._text()) for _ in range(length)]
            for length in (1, 1, 2)
        ]
        return self._pick(None, [], [None], *name_lists)

    def _email(self) -> str | None:
        multiple_addresses = (
            "b@example.org,\x0ba@example.org\tA@example.org a@@b @c junk"
        )
        return self._pick(
            "a@example.org", " z@example.org", multiple_addresses, self._text()
        )

    def _subfield(self) -> tuple:
        number = self.random.randrange(150)
        isbn = self._pick(
            f"978{number:010d} (pbk.)",
            f"{number:09d}{self._pick(*'0123456789Xx|')}",
            f"{number:011d}",
            "978-0-306-40615-7",
            "0000000000",
            self._text(),
        )
        control_number = self._pick(
            f"ocm{number:011d}", f"{number}-1", "local", "000", None
        )
        subfield_code = self._pick("a", "z")
        return self._pick(
            ("020", "a", isbn),
            ("020", subfield_code, isbn),
            ("001", None, control_number),
        )
