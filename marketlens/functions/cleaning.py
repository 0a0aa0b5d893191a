"""Null-safe text, number and date coercion for landed feed values.

Spark runs with ANSI mode on, so every coercion here uses ``try_*`` functions or an explicit
pattern gate: a bad value becomes null and the row survives for auditing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() treats as white space: ASCII controls \t \n \v \f \r,
# the file/group/record/unit separators, space, NEL, no-break space and the Unicode space
# separators, line and paragraph separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder texts a feed writes for a missing value.
NULL_TOKENS = ("", "nan", "None")

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# ISO date at the start of the text, followed by a non-digit or the end.
ISO_DATE_PREFIX = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([^0-9]|$)"

# Day-first layouts accepted after the ISO test, each with the pattern that gates it.
DAY_FIRST_FORMATS = (
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$", "d.M.yyyy"),
    (r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$", "d MMM yyyy"),
)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (any Unicode space, tab or newline)."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def clean_text(col: Column | str) -> Column:
    """Stripped text; '', 'nan' and 'None' become null. Case and inner spaces are kept."""
    stripped = strip_ws(col)
    return F.when(~stripped.isin(*NULL_TOKENS), stripped)


def finite_or_null(col: Column | str) -> Column:
    """Double value with NaN and +/-infinity turned into null."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def plain_number(col: Column | str) -> Column:
    """Parse trimmed text that is a plain decimal number; anything else is null."""
    text = strip_ws(F.col(col) if isinstance(col, str) else col)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def mixed_date(col: Column | str) -> Column:
    """Parse a date written ISO-first, otherwise day-first; impossible dates give null."""
    text = strip_ws(F.col(col) if isinstance(col, str) else col)
    iso = F.try_to_date(F.regexp_extract(text, ISO_DATE_PREFIX, 1), "yyyy-M-d")
    day_first = F.when(text.rlike(DAY_FIRST_FORMATS[0][0]), F.try_to_date(text, DAY_FIRST_FORMATS[0][1]))
    for pattern, layout in DAY_FIRST_FORMATS[1:]:
        day_first = day_first.when(text.rlike(pattern), F.try_to_date(text, layout))
    return F.when(text.rlike(ISO_DATE_PREFIX), iso).otherwise(day_first)


def iso_date_with_optional_time(col: Column | str) -> Column:
    """Date from 'yyyy-mm-dd' optionally followed by a space or 'T' and a time; else null."""
    text = strip_ws(F.col(col) if isinstance(col, str) else col)
    head = F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$", 1)
    return F.when(head != "", F.try_to_date(head, "yyyy-MM-dd"))
