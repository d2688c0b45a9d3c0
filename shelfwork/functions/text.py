"""String functions for delimited lists, templates, and HTML, URL and file name escaping."""

from collections.abc import Collection, Iterable, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML special characters and their entities. The ampersand must be first to avoid double escaping.
_HTML_ENTITIES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("'", "&#x27;"),
)

# Replacements that convert Spark's form encoding to RFC 3986 percent-encoding.
_FORM_TO_PERCENT_ENCODING = (("+", "%20"), ("*", "%2A"), ("%7E", "~"))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether a string is null, empty or contains only spaces."""
    return F.trim(null_to_empty(text)) == ""


def join_sorted(values: Column, separator: str) -> Column:
    """Join an array's elements in code-point order; null if the array is empty."""
    return F.when(F.size(values) > 0, F.array_join(F.sort_array(values), separator))


def join_distinct(column: Column | str, separator: str) -> Column:
    """Aggregate distinct non-null values into a string in code-point order; null if none."""
    return join_sorted(F.collect_set(column), separator)


def split_until_empty(text: Column | str, separator_pattern: str) -> Column:
    """Split a delimited string and return the tokens before the first empty one."""
    tokens = F.concat(F.split(text, separator_pattern), F.array(F.lit("")))
    return F.slice(tokens, 1, F.array_position(tokens, "").cast("int") - 1)


def recipient_line(addresses: Column | str) -> Column:
    """Format whitespace-separated addresses as a ``To`` header value."""
    return F.array_join(F.array_remove(F.split(addresses, r"\s+"), ""), ", ")


def validate_placeholders(template: str, allowed_names: Collection[str]) -> None:
    """Raise ``ValueError`` if the template has a placeholder that is not in ``allowed_names``."""
    for _, placeholder, _, _ in Formatter().parse(template):
        if placeholder is not None and placeholder not in allowed_names:
            raise ValueError(
                f"unknown slot {{{placeholder}}} in template; known are {sorted(allowed_names)}"
            )


def render_template(template: str, values: Mapping[str, Column]) -> Column:
    """Substitute column values for a template's ``{name}`` placeholders.

    Nulls render as empty strings. Placeholders inside the values are not expanded.
    """
    validate_placeholders(template, values)
    parts = []
    for literal, placeholder, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if placeholder is not None:
            parts.append(values[placeholder])
    return F.concat_ws("", *parts)


def replace_literals(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape_html(text: Column) -> Column:
    """Escape special characters for use in HTML or XML."""
    return replace_literals(text, _HTML_ENTITIES)


def percent_encode(text: Column | str) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits and ``-._~``."""
    return replace_literals(F.url_encode(text), _FORM_TO_PERCENT_ENCODING)


def file_safe(code: Column) -> Column:
    """Sanitize a code for use in a file name, avoiding collisions on any file system.

    Short lowercase alphanumeric codes are unchanged. Others are reduced to a lowercase
    alphanumeric slug and suffixed with a hash of the original code.
    """
    slug = F.substring(F.lower(F.regexp_replace(code, "[^A-Za-z0-9]", "")), 1, 20)
    digest = F.substring(F.sha2(code, 256), 1, 20)
    return (
        F.when(code.isNull(), "no-code")
        .when(code.rlike(r"\A[a-z0-9]{1,40}\z"), code)
        .otherwise(F.concat(F.lit("code-"), slug, F.lit("-"), digest))
    )
