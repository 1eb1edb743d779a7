"""Column expressions for labels, guards, dates and message text.

Every function takes and returns a ``Column`` so it runs inside whole-stage
code generation over a whole table; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def week_label(col: Column | str) -> Column:
    """``yyyyMMdd`` text to ``yyyy-MM-dd`` by slicing, without validation; NULL stays NULL."""
    c = _c(col)
    return F.when(
        c.isNotNull(),
        F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2)),
    )


def parse_yyyymmdd(col: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; malformed text gives NULL instead of failing."""
    return F.try_to_date(_c(col), "yyyyMMdd")


def date_label(col: Column | str) -> Column:
    """A date written ``yyyy-MM-dd``."""
    return F.date_format(_c(col), "yyyy-MM-dd")


def text_guard(col: Column | str) -> Column:
    """Prefix with an apostrophe so spreadsheets keep the value as text; NULL stays NULL."""
    return F.concat(F.lit("'"), _c(col))


def safe_name(col: Column | str) -> Column:
    """Replace every '/' with '-' so the name can label a sheet or a file."""
    return F.translate(_c(col), "/", "-")


def clean_email(col: Column | str, min_length: int = 4) -> Column:
    """An address shorter than ``min_length`` characters (or NULL) means no address."""
    c = _c(col)
    return F.when(F.length(c) >= min_length, c)


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(col)) / F.lit(86400)).cast("int"))


def zip5(col: Column | str) -> Column:
    """First five characters of a ZIP; NULL when shorter than five."""
    c = _c(col)
    return F.when(F.length(c) >= 5, F.substring(c, 1, 5))


def yyyymm(col: Column | str) -> Column:
    """Calendar month of a date as ``yyyyMM`` text."""
    return F.date_format(_c(col), "yyyyMM")


def fill_placeholders(template: Column, replacements: list[tuple[str, Column]]) -> Column:
    """Replace each literal placeholder with a column value (plain text, not a regex)."""
    out = template
    for placeholder, value in replacements:
        out = F.replace(out, F.lit(placeholder), value)
    return out


def delimited(columns: list[Column | str]) -> Column:
    """One line of comma-separated text.

    Values that are empty, hold a comma, quote or line break, or begin or end with a blank stand in double
    quotes, inner quotes doubled; NULL is an unquoted empty field.
    """
    def field(c: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(c.isNull(), "").when(c.rlike(r'^$|^\s|\s$|[,"\r\n]'), quoted).otherwise(c)

    return F.concat_ws(",", *[field(_c(c).cast("string")) for c in columns])


def strip_newlines(col: Column | str) -> Column:
    return F.replace(_c(col), F.lit("\n"), F.lit(""))
