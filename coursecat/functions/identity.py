"""Birth year and age label derived from a masked national id number."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from coursecat.functions import _col

# Prefix letters and the year a two-digit birth year is read against: S or s ids
# with digits 68 and above belong to the 1900s, T or t ids to the 2000s; upper-case
# S ids below 68 are only known to be born in 1967 or earlier.
CENTURY_1900_PREFIX = "S"
CENTURY_2000_PREFIX = "T"
EARLIEST_TWO_DIGIT_YEAR = 68
OLDER_THAN_BASE_YEAR = 1967
ID_LENGTH = 9


def _digits(n: Column) -> Column:
    return F.substring(n, 2, 2)


def _two_digits(n: Column) -> Column:
    return _digits(n).rlike("^[0-9]{2}$")


def birth_year(id_number) -> Column:
    """'19dd' or '20dd' from a nine-character id, ignoring the prefix's case; else NULL."""
    n = _col(id_number)
    prefix = F.upper(F.substring(n, 1, 1))
    nine = F.length(n) == ID_LENGTH
    dd = _digits(n)
    ok = nine & _two_digits(n)
    return (F.when(ok & (prefix == CENTURY_1900_PREFIX)
                   & (dd.try_cast("int") >= EARLIEST_TWO_DIGIT_YEAR), F.concat(F.lit("19"), dd))
            .when(ok & (prefix == CENTURY_2000_PREFIX), F.concat(F.lit("20"), dd)))


def age_label(id_number, year_of_birth, as_of: dt.date | str | Column) -> Column:
    """Age in calendar years as text, '<n> or older', or 'Unknown'.

    The 'or older' branch applies to an upper-case S followed by two digits below
    68, whatever the id's length, as the birth-year rule leaves those open.
    """
    n = _col(id_number)
    yob = _col(year_of_birth)
    year = F.year(F.lit(as_of).cast("date"))
    older = (n.startswith(CENTURY_1900_PREFIX) & _two_digits(n)
             & (_digits(n).try_cast("int") < EARLIEST_TWO_DIGIT_YEAR))
    return (F.when(yob.isNotNull(), (year - yob.try_cast("int")).cast("string"))
            .when(older, F.concat((year - OLDER_THAN_BASE_YEAR).cast("string"), F.lit(" or older")))
            .otherwise(F.lit("Unknown")))
