"""Column-level cleaning rules, written with built-in Spark expressions only.

All of these stay inside the JVM (no Python UDF), so they fuse into
whole-stage code generation and run next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The spreadsheet error value that replaced some corrupted ids in the exports.
INVALID_ID = "#NAME?"

# month/day/four-digit-year with one- or two-digit month and day.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# A plain decimal number: digits with an optional fraction, optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Runs of white space inside a city name.
WHITESPACE_RUN = r"[ \t\n\r\f\u000B]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Id values that are not usable as keys: "" stands for empty or blank ids.
DEFAULT_INVALID = ("", INVALID_ID)


def is_valid_id(c: str | Column, invalid: tuple[str, ...] = DEFAULT_INVALID) -> Column:
    """True when an id is usable as a key: not NULL and none of `invalid`.

    `""` in `invalid` rejects ids that are empty after trimming; `invalid=()`
    keeps every non-NULL id, so corrupted values act as one shared key.
    """
    c = _col(c)
    cond = c.isNotNull()
    for bad in invalid:
        cond = cond & ((F.trim(c) != F.lit("")) if bad == "" else (c != F.lit(bad)))
    return cond


def parse_mdy_date(c: str | Column) -> Column:
    """Parse `M/d/yyyy` text (spaces trimmed) into a date; impossible dates give NULL."""
    s = F.trim(_col(c))
    return F.when(s.rlike(MDY_PATTERN), F.try_to_date(s, "M/d/yyyy"))


def parse_mdy_date_lenient(c: str | Column) -> Column:
    """Parse `M/d/yyyy` text letting fields overflow: `2/30/2009` is 2 March, `13/5/2012` is 5 January 2013.

    Out-of-range months and days roll over into the next months and years, as
    a lenient calendar does; text not made of three numbers gives NULL.
    """
    s = F.trim(_col(c))
    parts = F.split(s, "/")
    m, d, y = (parts.getItem(i).try_cast("int") for i in range(3))
    rolled = F.date_add(F.add_months(F.make_date(y, F.lit(1), F.lit(1)), m - 1), d - 1)
    return F.when(s.rlike(MDY_PATTERN), rolled)


def parse_date(c: str | Column, lenient: bool = False) -> Column:
    """`parse_mdy_date`, or `parse_mdy_date_lenient` when `lenient`."""
    return parse_mdy_date_lenient(c) if lenient else parse_mdy_date(c)


def parse_stars(c: str | Column) -> Column:
    """Read a star rating as a double in [1, 5]; anything else gives NULL."""
    s = F.trim(_col(c))
    v = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    return F.when((v >= 1.0) & (v <= 5.0), v)


def parse_int(c: str | Column) -> Column:
    """Read trimmed integer text; NULL when it is not an integer or overflows."""
    s = F.trim(_col(c))
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def norm_city(c: str | Column) -> Column:
    """Normalized city: white space runs collapsed, trimmed, lower-cased; NULL if empty."""
    s = F.lower(F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " ")))
    return F.when(s != F.lit(""), s)


def first_word(c: str | Column) -> Column:
    """Text before the first space character (the whole text if it has none)."""
    return F.substring_index(_col(c), " ", 1)


def tokens(c: str | Column) -> Column:
    """Lower-cased pieces between U+0020 spaces, empty pieces dropped; empty for NULL."""
    pieces = F.split(F.lower(_col(c)), " ")
    return F.coalesce(
        F.filter(pieces, lambda t: t != F.lit("")),
        F.array().cast("array<string>"),
    )


def n_tokens(c: str | Column) -> Column:
    """Number of tokens of a text, 0 for NULL or blank text."""
    return F.size(tokens(c))


def month_name(c: str | Column) -> Column:
    """Full English month name (`September`) of a date; NULL for a NULL date."""
    return F.date_format(_col(c), "MMMM")
