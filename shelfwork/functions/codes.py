"""Status and location codes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Item statuses for copies that cannot be lent (missing, in transit, withdrawn, etc.).
UNUSABLE_STATUSES = ("m", "n", "z", "t", "s", "$", "d", "8", "w", "y")
# Item statuses for copies no longer in the collection: withdrawn, lost, claimed returned.
REMOVED_STATUSES = ("w", "$", "z")
IN_TRANSIT_STATUS = "t"
# A copy with this status is on the shelf unless it is checked out.
AVAILABLE_STATUS = "-"

# Order statuses: open orders, and unfilled orders (open, with or without a first payment).
OPEN_ORDER_STATUS = "o"
UNFILLED_ORDER_STATUSES = ("o", "q")

_LIBRARY_CODE_LENGTH = 3


def has_status_not_in(statuses: Sequence[str]) -> Column:
    """Return whether the item status is non-null and not in ``statuses``. Never returns null."""
    status = F.col("item_status_code")
    return status.isNotNull() & ~status.isin(*statuses)


def extract_library_code(location_code: Column | str) -> Column:
    """Return the library prefix of a location code, or null if the code is too short."""
    return F.when(
        F.length(location_code) >= _LIBRARY_CODE_LENGTH,
        F.substring(location_code, 1, _LIBRARY_CODE_LENGTH),
    )
