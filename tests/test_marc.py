import random

from shelfwork.holdings.extract import with_marc_record
from shelfwork.operators.frames import create_literal_df

RECORD = (
    b"00101    a2200061   4500001000600000020001500006020001800021\x1e"
    b"12345\x1e  \x1fa080442957X\x1e  \x1fa9780306406157\x1e\x1d"
)
EMPTY_RECORD = b"00039    a2200037   4500001000100000\x1e\x1e\x1d"


def encode(spark, *rows: tuple[str, str]) -> list[bytes | None]:
    extract_df = create_literal_df(spark, rows, "control_number string, isbns string")
    return with_marc_record(extract_df).toArrow()["marc"].to_pylist()


def test_encodes_known_records(spark):
    assert encode(spark, ("12345", "080442957X|9780306406157"), ("", "")) == [
        RECORD,
        EMPTY_RECORD,
    ]


def test_isbns_after_empty_entry_are_dropped(spark):
    with_gap, without_gap = encode(
        spark, ("1", "123456789||9780306406157"), ("1", "123456789")
    )
    assert with_gap == without_gap


def test_record_and_field_size_limit_boundaries(spark):
    isbns = "|".join(["9780306406157"] * 3331)
    rows = [("1" * 30, isbns), ("1" * 31, isbns), ("1" * 9998, ""), ("1" * 9999, "")]
    sizes = [record and len(record) for record in encode(spark, *rows)]
    assert sizes == [99_999, None, 10_037, None]
