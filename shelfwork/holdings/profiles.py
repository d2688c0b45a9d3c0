"""Library profiles that define which copies and orders count as a library's holdings."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.codes import (
    REMOVED_STATUSES,
    UNFILLED_ORDER_STATUSES,
    has_status_not_in,
)
from shelfwork.operators.frames import create_literal_df

# Material codes for printed books.
PRINT_MATERIALS = ("2", "f", "9", "a", "e", "o", "p", "t")


@dataclass(frozen=True)
class LibraryProfile:
    """A library's holdings filters: a location regex and the accounting unit for its orders.

    A status filter set to ``None`` matches every status, including null.
    """

    code: str
    location_pattern: str
    accounting_unit: int
    excluded_item_statuses: tuple[str, ...] | None = None
    order_statuses: tuple[str, ...] | None = None
    materials: tuple[str, ...] = PRINT_MATERIALS

    def __post_init__(self) -> None:
        if not self.code or not self.materials:
            raise ValueError("a library needs a code and at least one material")

    def check(self, spark: SparkSession) -> None:
        """Raise ``ValueError`` if the location pattern is not a valid Spark regex."""
        sample_df = create_literal_df(spark, [("",)], "location_code string")
        try:
            sample_df.select(
                F.col("location_code").rlike(self.location_pattern)
            ).collect()
        except PySparkException as error:
            message = f"{self.location_pattern!r} of library {self.code} is no regular expression"
            raise ValueError(message) from error

    def has_item(self) -> Column:
        """Return a predicate that matches this library's items.

        Simple prefix patterns use ``startswith`` to allow predicate pushdown.
        """
        location = F.col("location_code")
        prefix_match = re.fullmatch(r"\^(\w+)", self.location_pattern)
        matches_location = (
            location.startswith(prefix_match[1])
            if prefix_match
            else location.rlike(self.location_pattern)
        )
        if self.excluded_item_statuses is None:
            return matches_location
        return matches_location & has_status_not_in(self.excluded_item_statuses)

    def has_order(self) -> Column:
        """Return a predicate that matches this library's orders."""
        matches_unit = F.col("accounting_unit_code_num") == self.accounting_unit
        if self.order_statuses is None:
            return matches_unit
        return matches_unit & F.col("order_status_code").isin(*self.order_statuses)


STRICT_PROFILE = LibraryProfile(
    "blm", "^blm", 5, REMOVED_STATUSES, UNFILLED_ORDER_STATUSES
)
OPEN_PROFILE = LibraryProfile("con", "^co", 8)
PROFILES = (STRICT_PROFILE, OPEN_PROFILE)


def get_profiles_by_code(
    codes: Iterable[str], profiles: Sequence[LibraryProfile] = PROFILES
) -> list[LibraryProfile]:
    """Look up profiles by library code."""
    profiles_by_code = {profile.code: profile for profile in profiles}
    try:
        return [profiles_by_code[code] for code in dict.fromkeys(codes)]
    except KeyError as error:
        raise ValueError(
            f"no profile for library {error}; known are {sorted(profiles_by_code)}"
        ) from None


def assign_libraries(
    df: DataFrame,
    profiles: Sequence[LibraryProfile],
    predicate: Callable[[LibraryProfile], Column],
) -> DataFrame:
    """Explode each row into one row per ``library`` matching ``predicate``, in a single pass."""
    library_codes = F.array(
        *[F.when(predicate(profile), profile.code) for profile in profiles]
    )
    return (
        df.filter(reduce(or_, map(predicate, profiles)))
        .withColumn("library", F.explode(library_codes))
        .filter(F.col("library").isNotNull())
    )


def is_material_exported(profiles: Sequence[LibraryProfile]) -> Column:
    """Return whether a row's ``library`` exports its ``material_code``; never null."""
    material = F.col("material_code")
    conditions = [
        (F.col("library") == profile.code) & material.isin(*profile.materials)
        for profile in profiles
    ]
    return material.isNotNull() & reduce(or_, conditions)
