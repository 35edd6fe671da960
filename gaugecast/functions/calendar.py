"""Calendar and clock Column builders.

All timestamps are UTC instants.  Local clocks are derived per row from the
site's IANA zone with ``from_utc_timestamp`` and are never used as sort keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/New_York"

# Meteorological seasons by month number (UTC month).
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}

# Time-of-day bands by local hour, inclusive bounds; hours 22-23 and 0-4 are Night.
TIME_OF_DAY_BANDS = [
    ("Night", 0, 4),
    ("Morning", 5, 10),
    ("Afternoon", 11, 16),
    ("Evening", 17, 21),
    ("Night", 22, 23),
]

DAYLIGHT_FIRST_HOUR = 5
DAYLIGHT_LAST_HOUR = 21


def zone(col: Column | str) -> Column:
    """The site's zone, New York when unknown."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(DEFAULT_ZONE))


def local_time(ts: Column | str, tz: Column | str) -> Column:
    """Wall-clock time of ``ts`` in zone ``tz`` (a timestamp rendered in UTC)."""
    return F.from_utc_timestamp(F.col(ts) if isinstance(ts, str) else ts, zone(tz))


def local_hour(ts: Column | str, tz: Column | str) -> Column:
    return F.hour(local_time(ts, tz))


def local_date(ts: Column | str, tz: Column | str) -> Column:
    return F.to_date(local_time(ts, tz))


def season(ts: Column | str) -> Column:
    """Season of the UTC month of ``ts``."""
    m = F.month(F.col(ts) if isinstance(ts, str) else ts)
    out = None
    for name, months in SEASON_MONTHS.items():
        cond = m.isin(*months)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def time_of_day(hour: Column) -> Column:
    out = None
    for name, lo, hi in TIME_OF_DAY_BANDS:
        cond = hour.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def is_daylight(hour: Column) -> Column:
    return hour.between(DAYLIGHT_FIRST_HOUR, DAYLIGHT_LAST_HOUR)


def display_time(ts: Column | str, tz: Column | str) -> Column:
    """Local time as ``yyyy-MM-dd hh:mm AM``, hour with a leading zero."""
    return F.date_format(local_time(ts, tz), "yyyy-MM-dd hh:mm a")


def clock_label(ts: Column | str, tz: Column | str) -> Column:
    """Local time as ``h:mm AM``, hour without a leading zero."""
    return F.date_format(local_time(ts, tz), "h:mm a")


def weekday_label(ts: Column | str, tz: Column | str) -> Column:
    """Local time as ``EEE h:mm AM``, such as ``Sat 6:00 PM``."""
    return F.date_format(local_time(ts, tz), "EEE h:mm a")


def week_start(d: Column) -> Column:
    """Monday on or before date ``d``."""
    return F.trunc(d, "week")


def stocking_weeks(years: DataFrame, year_col: str = "year") -> DataFrame:
    """Monday dates of the expected fish-stocking weeks of each year.

    For year Y: every Monday-to-Sunday week touching 1 April .. 31 July; the two
    weeks starting 14 and 7 days before Labor Day (the first Monday of
    September); and the week holding 1 October.  Returns ``year, week_start``,
    one row per distinct Monday.
    """
    y = F.col(year_col)
    apr1 = F.make_date(y, F.lit(4), F.lit(1))
    jul31 = F.make_date(y, F.lit(7), F.lit(31))
    aug31 = F.make_date(y, F.lit(8), F.lit(31))
    oct1 = F.make_date(y, F.lit(10), F.lit(1))
    labor_day = F.next_day(aug31, "Mon")
    spring = F.sequence(F.trunc(apr1, "week"), jul31, F.expr("INTERVAL 7 DAYS"))
    fall = F.array(F.date_sub(labor_day, 14), F.date_sub(labor_day, 7), F.trunc(oct1, "week"))
    return (
        years.select(y.cast("int").alias("year"), F.explode(F.array_union(spring, fall)).alias("week_start"))
        .distinct()
    )


def years_frame(spark: SparkSession, years: list[int]) -> DataFrame:
    return spark.createDataFrame([(int(v),) for v in years], "year int")
