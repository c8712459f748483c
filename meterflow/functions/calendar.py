"""Calendar columns: UTC bins, local time parts and seasons.

The session time zone is UTC (see :func:`meterflow.session.prepare`), so
``to_date`` and ``date_trunc`` give UTC days, weeks and months.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Europe/Berlin"


def season(month: Column) -> Column:
    """Meteorological season of a month number: Dec-Feb winter, and so on."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("winter"))
        .when(month.isin(3, 4, 5), F.lit("spring"))
        .when(month.isin(6, 7, 8), F.lit("summer"))
        .when(month.isin(9, 10, 11), F.lit("autumn"))
    )


def week_ending_sunday(day: Column) -> Column:
    """Label of the Monday-to-Sunday week holding ``day``: its Sunday."""
    return F.next_day(F.date_sub(day, 1), "Sun")


def bin_label(day: Column, freq: str) -> Column:
    """Calendar bin label of a UTC day: the day, the week's Sunday or the month's last day."""
    if freq == "day":
        return day
    if freq == "week":
        return week_ending_sunday(day)
    if freq == "month":
        return F.last_day(day)
    raise ValueError(f"freq must be day, week or month, not {freq!r}")


def bin_step(freq: str) -> Column:
    """The interval between consecutive bin labels, for ``sequence``."""
    return {
        "day": F.expr("INTERVAL 1 DAY"),
        "week": F.expr("INTERVAL 7 DAYS"),
        "month": F.expr("INTERVAL 1 MONTH"),
    }[freq]


def dense_bins(first: Column, last: Column, freq: str) -> Column:
    """Every bin label from ``first`` to ``last`` (both labels), as an array.

    Month-end labels are generated from month starts, because stepping a
    last-day-of-month by one month drifts (31 Jan + 1 month = 29 Feb).
    """
    if freq == "month":
        starts = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), bin_step(freq))
        return F.transform(starts, lambda d: F.last_day(d))
    return F.sequence(first, last, bin_step(freq))


def local_time(ts: Column, zone: Column) -> Column:
    """Wall-clock time of a UTC instant in an IANA zone, as timestamp_ntz."""
    return F.convert_timezone(F.lit("UTC"), zone, ts.cast("timestamp_ntz"))


def weekday_monday0(ts: Column) -> Column:
    """Weekday with Monday = 0 to Sunday = 6."""
    return F.weekday(ts)
