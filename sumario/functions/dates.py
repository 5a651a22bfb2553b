"""Text dates and the freshness calendar.

The case history stores dates as ``yyyyMMdd`` text.  Reports compare that text
as text (so the comparisons push down to Parquet); a value only becomes a date
when it is exactly eight ASCII digits forming a real calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_DATE_PATTERN = "yyyyMMdd"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_text_date(col) -> Column:
    """True when the text is exactly eight ASCII digits forming a real date.

    Never NULL: a NULL input gives false.
    """
    c = _c(col)
    valid = ((F.length(c) == 8) & c.rlike("^[0-9]{8}$")
             & F.try_to_date(c, TEXT_DATE_PATTERN).isNotNull())
    return F.coalesce(valid, F.lit(False))


def text_to_date(col) -> Column:
    """The text read as a date when valid, else NULL."""
    c = _c(col)
    return F.when(is_text_date(c), F.try_to_date(c, TEXT_DATE_PATTERN))


def year_text(col) -> Column:
    """First four characters of a text date, as stored."""
    return F.left(_c(col), F.lit(4))


def four_month_period(col) -> Column:
    """'1' for days 0101-0430, '2' for 0501-0831, '3' for anything else.

    Reads the last four characters of the text as stored, so malformed text
    such as '0431' falls into period '3'.
    """
    mmdd = F.right(_c(col), F.lit(4))
    return (F.when(mmdd.between("0101", "0430"), F.lit("1"))
             .when(mmdd.between("0501", "0831"), F.lit("2"))
             .otherwise(F.lit("3")))


def cutover_label(day_text, cutover_text) -> Column:
    """'lex' strictly before the cutover day, otherwise 'sae' (text compare)."""
    return F.when(_c(day_text) < _c(cutover_text), F.lit("lex")).otherwise(F.lit("sae"))


def iso_weekday(day) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(_c(day)) + F.lit(1)


def is_weekend(day) -> Column:
    return F.weekday(_c(day)) >= 5


# Days of grace before ``as_of`` by weekday of ``as_of`` (0 = Monday): on Monday
# the weekend and Friday still count, on Sunday Friday and Saturday, otherwise
# only the day before.
DEFAULT_LOOKBACK = {0: 3, 6: 2}
DEFAULT_LOOKBACK_OTHER = 1


def lookback_days(as_of, by_weekday: dict[int, int] | None = None,
                  other: int = DEFAULT_LOOKBACK_OTHER) -> Column:
    rules = DEFAULT_LOOKBACK if by_weekday is None else by_weekday
    wd = F.weekday(_c(as_of))
    expr = None
    for weekday, days in sorted(rules.items()):
        expr = (F.when(wd == weekday, F.lit(days)) if expr is None
                else expr.when(wd == weekday, F.lit(days)))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def accepted_days(as_of, by_weekday: dict[int, int] | None = None,
                  other: int = DEFAULT_LOOKBACK_OTHER) -> Column:
    """Array of the accepted activity days: ``as_of`` and its days of grace."""
    a = _c(as_of)
    return F.sequence(F.date_sub(a, lookback_days(a, by_weekday, other)), a)


def accepted_day_texts(as_of, by_weekday: dict[int, int] | None = None,
                       other: int = DEFAULT_LOOKBACK_OTHER) -> Column:
    """The accepted days written ``yyyyMMdd``, for comparison with text dates."""
    return F.transform(accepted_days(as_of, by_weekday, other),
                       lambda d: F.date_format(d, TEXT_DATE_PATTERN))


def as_date(value) -> dt.date:
    """Accept a date or ISO text for job parameters."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def weekdays_before(day) -> Column:
    """Number of Monday-to-Friday days from 1970-01-05 (a Monday) up to, not
    including, ``day``.  Differences give weekday counts between two days."""
    n = F.datediff(_c(day), F.lit(dt.date(1970, 1, 5)))
    weeks = F.floor(n / 7)
    rest = n - weeks * 7
    return (weeks * 5 + F.least(rest, F.lit(5))).cast("int")


def next_weekday(day) -> Column:
    """First Monday-to-Friday day strictly after ``day``."""
    wd = F.weekday(_c(day))
    return F.date_add(_c(day), F.when(wd == 4, 3).when(wd == 5, 2).otherwise(1))


def previous_weekday(day) -> Column:
    """Last Monday-to-Friday day strictly before ``day``."""
    wd = F.weekday(_c(day))
    return F.date_sub(_c(day), F.when(wd == 0, 3).when(wd == 6, 2).otherwise(1))
