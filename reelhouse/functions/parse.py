"""Parsers that turn catalogue text into numbers and dates.

Every parser returns null for text it cannot read; none of them raises, so one bad export
row never stops a job. All are built-in Spark expressions and stay inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# 'November 12, 2019': full month name, day of one or two digits, comma, four-digit year.
ADDED_DATE_SHAPE = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"
ADDED_DATE_FORMAT = "MMMM d, yyyy"
# '31 Mar 1999': day of one or two digits, three-letter month, four-digit year.
RELEASE_DATE_SHAPE = r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$"
RELEASE_DATE_FORMAT = "d MMM yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_runtime(c: Column | str) -> Column:
    """Minutes from runtime text: the first run of ASCII digits ('1 h 37 min' gives 1)."""
    return _number(F.regexp_substr(_col(c), F.lit("[0-9]+")))


def parse_start_year(c: Column | str) -> Column:
    """Start year from year text: the first four consecutive ASCII digits ('2011–2014' gives 2011)."""
    return F.regexp_substr(_col(c), F.lit("[0-9]{4}")).cast("int")


def parse_added_date(c: Column | str) -> Column:
    """Date from add-date text such as 'November 12, 2019'; month names in any letter case."""
    c = _col(c)
    return F.when(c.rlike(ADDED_DATE_SHAPE), F.try_to_date(c, ADDED_DATE_FORMAT))


def parse_release_date(c: Column | str) -> Column:
    """Date from release text such as '31 Mar 1999'; impossible days give null."""
    c = _col(c)
    return F.when(c.rlike(RELEASE_DATE_SHAPE), F.try_to_date(c, RELEASE_DATE_FORMAT))


def parse_score(c: Column | str) -> Column:
    """A score text as a number ('7', '7.0', '70.0'); NaN, infinity and other text give null."""
    return _number(_col(c))


def _number(text: Column) -> Column:
    """A decimal number, null for other text and for numbers too large for a double."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def parse_grouped_number(c: Column | str) -> Column:
    """A count with thousands separators: every comma removed, then read as a decimal number."""
    return _number(F.replace(_col(c), F.lit(","), F.lit("")))
