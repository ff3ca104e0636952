"""Local day, hour and calendar expressions, all independent of the session time zone."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    element_at,
    expr,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    make_date,
    month,
    pmod,
    unix_seconds,
    weekday,
    when,
    year,
)

from clickprep.hours import DEFAULT_ZONE, Hour, contiguous_hour_ranges

WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _local_epoch_seconds(timestamp: Column, zone: str) -> Column:
    return unix_seconds(from_utc_timestamp(timestamp, zone))


def _day_to_date(day: Column) -> Column:
    return make_date(
        (day / 10000).cast("int"), (day / 100).cast("int") % 100, day % 100
    )


def local_epoch_hour(timestamp: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Return wall-clock hours since 1970, from which the local day and hour are derived."""
    return floor(_local_epoch_seconds(timestamp, zone) / 3600).cast("int")


def epoch_hour_to_day(epoch_hour: Column) -> Column:
    """Convert an epoch hour to a YYYYMMDD day."""
    date = date_from_unix_date(floor(epoch_hour / 24).cast("int"))
    return year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def hour_partition_columns(epoch_hour: Column) -> list[Column]:
    """Convert an epoch hour to the ``stats_dttm`` and ``stats_hh`` partition columns."""
    return [
        epoch_hour_to_day(epoch_hour).alias("stats_dttm"),
        pmod(epoch_hour, 24).alias("stats_hh"),
    ]


def hour_key(epoch_hour: Column) -> Column:
    """Format an epoch hour as a YYYYMMDDHH string."""
    return format_string(
        "%08d%02d", epoch_hour_to_day(epoch_hour), pmod(epoch_hour, 24)
    )


def local_day(timestamp: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Return the local day of a timestamp as YYYYMMDD."""
    return epoch_hour_to_day(local_epoch_hour(timestamp, zone))


def local_minute(timestamp: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Return the minute of the local hour, 0 to 59."""
    return pmod(floor(_local_epoch_seconds(timestamp, zone) / 60), 60).cast("int")


def elapsed_hour_index(timestamp: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Return a sequential local hour index with no gaps or repeats across DST transitions."""
    return floor(
        (unix_seconds(timestamp) - 60 * local_minute(timestamp, zone)) / 3600
    ).cast("int")


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday of a YYYYMMDD day, from 1 (Monday) to 7 (Sunday)."""
    return weekday(_day_to_date(day)) + 1


def weekday_name(day: Column) -> Column:
    """Return the weekday abbreviation (``Mon`` to ``Sun``) of a YYYYMMDD day."""
    return element_at(lit(list(WEEKDAY_NAMES)), iso_weekday(day))


def month_phase(day: Column) -> Column:
    """Bin the day of the month: 1 for days 1-9, 3 for days 10-20 and 2 from day 21."""
    day_of_month = day % 100
    return when(day_of_month <= 9, 1).when(day_of_month <= 20, 3).otherwise(2)


def minute_bin(minute: Column, even: bool = False) -> Column:
    """Assign a minute to one of six bins ending at 8, 18, ... 58. Minute 59 maps to null.

    With ``even``, the bins end at minutes 9, 19, ... 59 instead.
    """
    shift = 0 if even else 1
    return when(minute.between(0, 59 - shift), floor((minute + shift) / 10).cast("int"))


def among(sql_expr: str, values: Iterable[int]) -> Column:
    """Build an ``IN`` predicate for a long integer list, avoiding one JVM call per value."""
    in_list = ", ".join(str(value) for value in sorted(set(values)))
    return expr(f"{sql_expr} IN ({in_list})") if in_list else lit(False)


def hour_partition_filter(hours: Iterable[Hour]) -> Column:
    """Build a partition-pruning predicate on ``stats_dttm`` and ``stats_hh`` for ``hours``."""
    keys = [int(hour.key) for hour in hours]
    day_filter = among("stats_dttm", (key // 100 for key in keys))
    return day_filter & among("stats_dttm * 100L + stats_hh", keys)


def event_time_filter(
    timestamp_col: str, hours: Iterable[Hour], zone: str = DEFAULT_ZONE
) -> Column:
    """Build a predicate that matches timestamps within any of ``hours``.

    Comparing the raw column with constants allows predicate pushdown to Parquet and JDBC sources.
    """

    def start_sql(hour: Hour) -> str:
        return f"timestamp_seconds({int(hour.start(zone).timestamp())})"

    predicates = [
        f"({timestamp_col} >= {start_sql(first)} AND {timestamp_col} < {start_sql(last.shift(1))})"
        for first, last in contiguous_hour_ranges(hours)
    ]
    return expr(" OR ".join(predicates) or "false")
