"""Functions for parsing transit notes.

Example note: ``Mon Jan 29 2024 03:05PM: IN TRANSIT from blmcirc1 to adfic``. The origin is the
staff login that checked the item in.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal marker and field delimiters of the note format.
TRANSIT_MARKER = "IN TRANSIT"
_TIME_END_DELIMITER = ": IN"
_ORIGIN_START_DELIMITER = "from "
_ORIGIN_END_DELIMITER = " to"
_DESTINATION_START_DELIMITER = "to "

# The weekday is required but is not validated against the date.
_TIME_PATTERN = (
    r"(?i)\A *(?:mon|tue|wed|thu|fri|sat|sun) +"
    r"([a-z]{3} +[0-9]{1,2} +(?!0000)[0-9]{4} +(?:0?[1-9]|1[0-2]):[0-5][0-9][ap]m) *\z"
)


def parse_note_timestamp(message: Column | str, time_zone: str) -> Column:
    """Parse a note's timestamp as local time in ``time_zone``; null if malformed or invalid."""
    time_str = F.regexp_extract(
        _piece(message, _TIME_END_DELIMITER, 1), _TIME_PATTERN, 1
    )
    zoned_time_str = F.concat(
        F.regexp_replace(time_str, " {2,}", " "), F.lit(f" {time_zone}")
    )
    return F.try_to_timestamp(zoned_time_str, F.lit("MMM d yyyy h:mma VV"))


def note_origin(message: Column | str) -> Column:
    """Extract the login that sent the item; empty if the note has none."""
    return _piece(_piece(message, _ORIGIN_START_DELIMITER, 2), _ORIGIN_END_DELIMITER, 1)


def note_destination(message: Column | str) -> Column:
    """Extract the item's destination; empty if the note has none or its origin ends in "to"."""
    return _piece(message, _DESTINATION_START_DELIMITER, 2)


def _piece(text: Column | str, delimiter: str, part_number: int) -> Column:
    return F.split_part(text, F.lit(delimiter), F.lit(part_number))
