"""Parsing raw track and label lines with column expressions.

Everything here is a regular expression, a split or a ``try_`` conversion,
so bad input becomes NULL instead of failing the task, and nothing leaves the
JVM.  The helpers are small on purpose: callers materialise each step in its
own projection, so an expensive expression is evaluated once per row and not
once per reference.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII white space, the four
# information separators, NEL, NBSP and the Unicode space separators.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# A decimal number as Python's float() reads it, with optional surrounding
# blanks (inf and nan are left out: they are not finite).
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# y-M-d and H:m:s with one or two digits per field after a four-digit year.
_PLT_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_PLT_TIME = r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"

# y/M/d H:m:s as written in label files.
_LABEL_TIME = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space, as Python's str.strip() does."""
    return F.trim(col, F.lit(WHITESPACE))


def drop_trailing_cr(col: Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(col, "\r\\z", "")


def number_or_null(text: Column) -> Column:
    """The double written in ``text``; NULL when it is not a decimal number."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def finite_or_null(value: Column) -> Column:
    """``value`` when finite, else NULL (a reference to a materialised column)."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def truncated_int(value: Column) -> Column:
    """A finite double truncated toward zero as a 32-bit int; NULL outside that range."""
    whole = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value))
    return whole.try_cast("int")


def plt_date_parts(date_field: Column) -> Column:
    """[y, M, d] text of a .plt date field, NULL when it has another shape."""
    return F.when(date_field.rlike(_PLT_DATE), F.split(date_field, "-"))


def plt_time_parts(time_field: Column) -> Column:
    """[H, m, s] text of a .plt time field, NULL when it has another shape."""
    return F.when(time_field.rlike(_PLT_TIME), F.split(time_field, ":"))


def label_time_parts(field: Column) -> Column:
    """[y, M, d, H, m, s] text of a label bound, NULL when it has another shape."""
    return F.when(field.rlike(_LABEL_TIME), F.split(field, r"[/\s:]+"))


def timestamp_from_parts(date_parts: Column, time_parts: Column) -> Column:
    """A zoneless timestamp from [y, M, d] and [H, m, s]; NULL unless it is a real time.

    Second 60 is refused before conversion, which would roll it into the next
    minute; an impossible date (30 February) or hour gives NULL.
    """
    def part(arr: Column, i: int) -> Column:
        return arr[i].cast("int")

    return F.when(part(time_parts, 2) < 60, F.try_make_timestamp_ntz(
        part(date_parts, 0), part(date_parts, 1), part(date_parts, 2),
        part(time_parts, 0), part(time_parts, 1), part(time_parts, 2)))


def label_timestamp_from_parts(parts: Column) -> Column:
    """A zoneless timestamp from the six label-time parts."""
    return F.when(parts[5].cast("int") < 60, F.try_make_timestamp_ntz(
        *[parts[i].cast("int") for i in range(6)]))
