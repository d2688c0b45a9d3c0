"""Parsing, validation and formatting of record numbers, ISBNs and control numbers."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwork.functions.text import split_until_empty

# Matches the ISBN value exported to suppliers. The pipe in the character class is a literal.
EXPORTED_ISBN_PATTERN = "^[0-9]{9,12}[0-9|X]"
LIST_SEPARATOR = "|"

# The standard check-digit weights.
_ISBN10_WEIGHTS = (1, 2, 3, 4, 5, 6, 7, 8, 9)
_ISBN13_WEIGHTS = (1, 3) * 6


def format_record_label(record_type: Column | str, record_number: Column) -> Column:
    """Format the staff-facing record number, e.g. ``b1000007a``; null if either input is null."""
    return F.concat(record_type, record_number.cast("string"), F.lit("a"))


def exported_isbn(content: Column | str) -> Column:
    """Extract a subfield's ISBN-like prefix without validating it; null if there is no match."""
    return F.regexp_substr(content, F.lit(EXPORTED_ISBN_PATTERN))


def extract_first_digits(text: Column | str) -> Column:
    """Extract the first sequence of ASCII digits, keeping leading zeros; null if there is none."""
    return F.regexp_substr(text, F.lit("[0-9]+"))


def strip_non_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]", "")


def is_placeholder(identifier: Column | str) -> Column:
    """Return whether an identifier is all zeros, which cataloguers enter for a missing value."""
    return F.btrim(identifier, F.lit("0")) == ""


def listed_isbns(isbns: Column | str) -> Column:
    """Split a pipe-delimited ISBN list into an array, stopping at the first empty entry."""
    return split_until_empty(isbns, r"\|")


def extract_isbn_candidate(content: Column | str) -> Column:
    """Extract a candidate ISBN: the first digit sequence and optional X, ignoring hyphens."""
    candidate = F.regexp_substr(F.replace(content, F.lit("-")), F.lit("[0-9]+[Xx]?"))
    return F.replace(candidate, F.lit("x"), F.lit("X"))


def isbn_validation_status(candidate: Column) -> Column:
    """Classify a candidate ISBN as ``missing``, ``bad_form``, ``bad_check`` or ``valid``."""
    check_digit = F.when(
        F.length(candidate) == 13, _isbn13_check_digit(candidate)
    ).otherwise(_isbn10_check_digit(candidate))
    return (
        F.when(candidate.isNull(), "missing")
        .when(~candidate.rlike(r"\A(97[89][0-9]{10}|[0-9]{9}[0-9X])\z"), "bad_form")
        .when(candidate.endswith(check_digit), "valid")
        .otherwise("bad_check")
    )


def as_isbn13(isbn: Column) -> Column:
    """Normalize a valid ISBN to ISBN-13."""
    prefix = F.concat(F.lit("978"), F.substring(isbn, 1, 9))
    return F.when(F.length(isbn) == 13, isbn).otherwise(
        F.concat(prefix, _isbn13_check_digit(prefix))
    )


def _isbn10_check_digit(digits: Column) -> Column:
    return F.substring(
        F.lit("0123456789X"), _weighted_sum(digits, _ISBN10_WEIGHTS) % 11 + 1, 1
    )


def _isbn13_check_digit(digits: Column) -> Column:
    return F.pmod(-_weighted_sum(digits, _ISBN13_WEIGHTS), 10).cast("string")


def _weighted_sum(digits: Column, weights: tuple[int, ...]) -> Column:
    terms = (
        F.substring(digits, position, 1).try_cast("int") * weight
        for position, weight in enumerate(weights, start=1)
    )
    return reduce(add, terms)
