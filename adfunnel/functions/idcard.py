"""Derivations from the personal id number (``idcard``).

An 18-character id is a 6-digit area code, the birth date ``yyyyMMdd``, three
digits and a check character; the 17th digit is odd for men.  Ids are never
validated: the birth year is digits 7-10 of the first run of ten or more ASCII
digits, and the gender digit is digit 17 of the first run of seventeen or
more.  The old 15-digit form therefore yields a meaningless age and no gender.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adfunnel.model import DEFAULT_AS_OF_YEAR, UNKNOWN_IDCARD

# Six digits, then the four birth-year digits: the leftmost match starts the
# first run of at least ten digits.
BIRTH_YEAR_PATTERN = "[0-9]{6}([0-9]{4})"
# Sixteen digits, then the gender digit: the start of the first run of 17+.
GENDER_DIGIT_PATTERN = "[0-9]{16}([0-9])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_group(c: Column, pattern: str) -> Column:
    # regexp_extract yields '' when nothing matches; guard with rlike so a
    # missing run becomes NULL rather than an empty string.
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def age_from_idcard(idcard: Column | str, as_of_year: int = DEFAULT_AS_OF_YEAR) -> Column:
    """``as_of_year`` minus the birth year in the id; NULL without ten digits in a row."""
    year = _first_group(_col(idcard), BIRTH_YEAR_PATTERN).cast("int")
    return (F.lit(int(as_of_year)) - year).cast("int")


def gender_from_idcard(idcard: Column | str) -> Column:
    """Parity of the 17th digit (1 odd, 0 even); NULL without seventeen digits in a row."""
    digit = _first_group(_col(idcard), GENDER_DIGIT_PATTERN).cast("int")
    return (digit % 2).cast("int")


def idcard_form(idcard: Column | str) -> Column:
    """Classify an id: 'null', 'unknown', 'empty', '18', '15' or 'other'.

    '18' is seventeen ASCII digits then a digit, ``X`` or ``x``; '15' is exactly
    fifteen ASCII digits.
    """
    c = _col(idcard)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == UNKNOWN_IDCARD, F.lit("unknown"))
        .when(c == "", F.lit("empty"))
        .when(c.rlike("^[0-9]{17}[0-9Xx]\\z"), F.lit("18"))
        .when(c.rlike("^[0-9]{15}\\z"), F.lit("15"))
        .otherwise(F.lit("other"))
    )
