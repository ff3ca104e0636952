"""Helpers for local days and hours, used to specify job ranges and partition tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo

DEFAULT_ZONE = "Asia/Seoul"

# The columns that identify an hour in every fact table.
HOUR_COLUMNS = ("stats_dttm", "stats_hh")

_EPOCH = datetime(1970, 1, 1)
_ONE_HOUR = timedelta(hours=1)


class Hour(NamedTuple):
    """A local wall-clock hour, equal to its ``(stats_dttm, stats_hh)`` partition key.

    When DST ends, both occurrences of the repeated hour map to the same ``Hour``.
    """

    day: int
    hh: int

    @classmethod
    def containing(cls, timestamp: datetime, zone: str = DEFAULT_ZONE) -> Hour:
        local = timestamp.astimezone(ZoneInfo(zone))
        return cls(int(f"{local:%Y%m%d}"), local.hour)

    @classmethod
    def from_number(cls, epoch_hour: int) -> Hour:
        local = _EPOCH + epoch_hour * _ONE_HOUR
        return cls(int(f"{local:%Y%m%d}"), local.hour)

    @property
    def number(self) -> int:
        """Wall-clock hours since 1970. Consecutive hours differ by one."""
        return (self._wall_clock() - _EPOCH) // _ONE_HOUR

    @property
    def key(self) -> str:
        """The hour formatted as YYYYMMDDHH."""
        return f"{self.day}{self.hh:02d}"

    def shift(self, hours: int) -> Hour:
        return Hour.from_number(self.number + hours)

    def start(self, zone: str = DEFAULT_ZONE) -> datetime:
        return self._wall_clock().replace(tzinfo=ZoneInfo(zone))

    def _wall_clock(self) -> datetime:
        return datetime(
            self.day // 10000, self.day // 100 % 100, self.day % 100, self.hh
        )


def hours_between(first: Hour, last: Hour) -> list[Hour]:
    """Return every hour from ``first`` to ``last``, inclusive."""
    return [
        Hour.from_number(epoch_hour)
        for epoch_hour in range(first.number, last.number + 1)
    ]


def hour_range(first_day: int, last_day: int, start_hour: int = 0) -> list[Hour]:
    """Return the hours in an inclusive date range, starting each day at ``start_hour``."""
    all_hours = hours_between(Hour(first_day, 0), Hour(last_day, 23))
    return [hour for hour in all_hours if hour.hh >= start_hour]


def day_range(first_day: int, last_day: int) -> list[int]:
    """Return the days in an inclusive date range as YYYYMMDD."""
    return [hour.day for hour in hour_range(first_day, last_day, start_hour=23)]


def pad_hours(
    hours: Iterable[Hour], before: int = 0, after: int = 0, zone: str = DEFAULT_ZONE
) -> set[Hour]:
    """Extend ``hours`` by the given number of elapsed (DST-aware) hours before and after each."""
    padded = set(hours)
    for start in [hour.start(zone) for hour in padded]:
        for offset in (*range(-before, 0), *range(1, after + 1)):
            timestamp = (
                start.replace(fold=int(offset > 0)).astimezone(UTC) + offset * _ONE_HOUR
            )
            padded.add(Hour.containing(timestamp, zone))
    return padded


def contiguous_hour_ranges(hours: Iterable[Hour]) -> list[tuple[Hour, Hour]]:
    """Merge consecutive hours into inclusive ``(first, last)`` ranges."""
    hour_set = set(hours)
    starts = sorted(hour for hour in hour_set if hour.shift(-1) not in hour_set)
    ends = sorted(hour for hour in hour_set if hour.shift(1) not in hour_set)
    return list(zip(starts, ends))
