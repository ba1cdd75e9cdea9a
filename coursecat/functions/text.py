"""Text cleaning and typing of values that arrive as strings."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from coursecat.functions import _col

# Characters stripped from both ends of listing languages and job roles: the
# Unicode white space set (tab, line feed, vertical tab, form feed, carriage
# return, file/group/record/unit separators, space, next line, no-break space,
# ogham space, en quad through hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def strip_text(col) -> Column:
    """Strip Unicode white space from both ends; inner spaces and case are kept."""
    return F.btrim(_col(col), F.lit(WHITESPACE))


def blank_to_null(col) -> Column:
    """Turn the empty string into NULL; a value of spaces is left alone."""
    return F.nullif(_col(col), F.lit(""))


def to_whole_number(col) -> Column:
    """Read text as a whole number; blank, 'nan', 'None', '12.0' or junk give NULL."""
    return _col(col).try_cast("bigint")


def to_decimal_number(col) -> Column:
    """Read a decimal number as a double; anything else, and numbers too large for one, give NULL."""
    value = F.when(_col(col).cast("string").rlike(_DECIMAL), _col(col).try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def to_day(col) -> Column:
    """The calendar date written as yyyy-mm-dd at the start of the text.

    Any time part after it is ignored and no time zone is applied. Blank, NULL
    or impossible dates (such as the 31st of a 30-day month) give NULL.
    """
    c = _col(col)
    return F.when(c.rlike(_ISO_DATE_PREFIX),
                  F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def month_start(date_col) -> Column:
    """First day of the month of a date column."""
    return F.trunc(_col(date_col), "month")
