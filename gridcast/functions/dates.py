"""Date-time parsing and month labelling as built-in column expressions.

Month labels in the published outputs use a zero-based month: ``2019-00`` is
January 2019 and ``2019-11`` December.  The label is kept as text next to a
true calendar ``month`` (a DATE on the first of the month) and is never
parsed as an ordinary ``yyyy-MM`` date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted layouts of the balance feed's date field:
#   M/d/yyyy, M/d/yyyy H:mm, M/d/yyyy H:mm:ss   (24-hour clock, time optional)
#   M/d/yyyy h:mm:ss AM/PM                       (12-hour clock, marker in any case)
#   yyyy-MM-ddTHH:mm:ss                          (ISO local date-time)
# Month, day and hour written with one pattern letter take one or two digits.
ACCEPTED_PATTERN = (r"^(?:([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
                    r"(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?: ([AaPp])[Mm])?)?)?"
                    r"|([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2}))\z")
# Year, month, day, hour, minute, second and the letter of AM or PM, from the groups of either layout.
# The zeros make a missing part a number, as a failed cast would cost more than all the rest.
DATE_PARTS = "0$3$8,0$1$9,0$2$10,0$4$11,0$5$12,0$6$13,$7"


def _date_parts(text: Column) -> Column:
    """The parts of an accepted date as seven texts; anything else gives fewer or null."""
    # no accepted layout has a comma, and only an accepted one gets six of them
    return F.when(~text.contains(","), F.split(F.regexp_replace(text, ACCEPTED_PATTERN, DATE_PARTS), ","))


def _from_parts(parts: Column) -> Column:
    number = lambda i: F.get(parts, i).try_cast("int")
    half, hour, second = F.lower(F.get(parts, 6)), number(3), number(5)
    hour_of_day = F.when(half == "", hour).when(hour.between(1, 12), hour % 12 + F.when(half == "p", 12).otherwise(0))
    return F.when((F.size(parts) == 7) & (second < 60), F.try_make_timestamp_ntz(
        number(0), number(1), number(2), hour_of_day, number(4), second))


def observation_time(text: Column | str) -> Column:
    """Parse a balance date field into wall-clock TIMESTAMP_NTZ, or null.

    Accepts the layouts above; anything else, impossible calendar dates
    (2/30, 4/31) and out-of-range clock fields give null, never a date rolled
    into the next month.  The parts are put together without a time zone, so
    the session's zone makes no difference.  Over many rows,
    :func:`with_observation_time` is faster.
    """
    text = F.col(text) if isinstance(text, str) else text
    # bound by a one-element array, so that the text is taken apart once
    return F.transform(F.array(_date_parts(text)), _from_parts)[0]


def with_observation_time(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out`` = :func:`observation_time` of column ``text``.

    The parts get a column of their own before they are put together, so that
    Spark compiles both steps and takes each text apart once.
    """
    parts = df.withColumn("_date_parts", _date_parts(F.col(text)))
    return parts.withColumn(out, _from_parts(F.col("_date_parts"))).drop("_date_parts")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of ``ts`` as a DATE."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(ts.cast("date"), "month")


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour of a wall-clock ``ts``, whatever the session's time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.extract(F.lit("SECOND"), ts))


def month_label(ts: Column | str) -> Column:
    """Published month label: four-digit year, '-', zero-based two-digit month."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts) - F.lit(1)))


PERIOD_PATTERN = r"^([0-9]{4})-([0-9]{2})\z"


def period_year(period: Column) -> Column:
    return F.regexp_extract(period, PERIOD_PATTERN, 1).try_cast("int")


def period_month0(period: Column) -> Column:
    """Zero-based month number of a label, null unless it is 00 to 11."""
    m0 = F.regexp_extract(period, PERIOD_PATTERN, 2).try_cast("int")
    return F.when(m0.between(0, 11), m0)


def period_month(period: Column | str) -> Column:
    """Decode a zero-based label into the first day of its calendar month."""
    period = F.col(period) if isinstance(period, str) else period
    year, m0 = period_year(period), period_month0(period)
    return F.when(year.isNotNull() & m0.isNotNull(), F.make_date(year, m0 + F.lit(1), F.lit(1)))


def period_month_index(period: Column | str, base_year: int = 2015) -> Column:
    """Months since January of ``base_year``: (year - base) * 12 + zero-based month."""
    period = F.col(period) if isinstance(period, str) else period
    return (period_year(period) - F.lit(base_year)) * F.lit(12) + period_month0(period)


def date_month_index(month: Column | str, base_year: int = 2015) -> Column:
    """Months since January of ``base_year`` for a calendar date."""
    month = F.col(month) if isinstance(month, str) else month
    return (F.year(month) - F.lit(base_year)) * F.lit(12) + F.month(month) - F.lit(1)


def month_index_time(month_index: Column | str) -> Column:
    """Fractional years since the base year: month_index / 12."""
    month_index = F.col(month_index) if isinstance(month_index, str) else month_index
    return month_index.cast("double") / F.lit(12.0)
