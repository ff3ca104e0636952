from datetime import UTC, datetime

from hypothesis import given
from hypothesis import strategies as st

from clickprep.hours import (
    Hour,
    day_range,
    hour_range,
    hours_between,
    contiguous_hour_ranges,
    pad_hours,
)

hour_sets = st.sets(st.integers(474_000, 474_100).map(Hour.from_number))


def test_shift_crosses_leap_day_and_year_boundaries():
    assert Hour(20240229, 23).shift(1) == Hour(20240301, 0)
    assert Hour(20240101, 0).shift(-1).key == "2023123123"


def test_timestamp_maps_to_local_hour():
    timestamp = datetime(2024, 1, 1, 15, tzinfo=UTC)
    assert Hour.containing(timestamp) == Hour(20240102, 0)
    assert Hour.containing(timestamp, "UTC") == Hour(20240101, 15)
    assert Hour(20240102, 0).start() == timestamp


def test_hour_range_applies_start_hour_to_every_day():
    assert hour_range(20240229, 20240301, start_hour=23) == [
        (20240229, 23),
        (20240301, 23),
    ]


def test_day_range_returns_only_valid_dates():
    assert day_range(20240228, 20240301) == [20240228, 20240229, 20240301]
    assert day_range(20240302, 20240301) == []


def test_pad_hours_adds_adjacent_hours():
    assert pad_hours([Hour(20240305, 0)], before=1) == {(20240304, 23), (20240305, 0)}


@given(hour_sets)
def test_contiguous_ranges_are_maximal_and_cover_input_exactly(hours):
    ranges = contiguous_hour_ranges(hours)
    assert [hour for bounds in ranges for hour in hours_between(*bounds)] == sorted(
        hours
    )
    assert all(
        first.shift(-1) not in hours and last.shift(1) not in hours
        for first, last in ranges
    )
