from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from clickprep.hours import Hour
from clickprep.operators import labeling
from clickprep.operators.attribution import attribute_clicks
from clickprep.operators.labeling import LabelRules, label_log
from clickprep.queries.defaults import RUN_TIME
from clickprep.queries.labeling_sql import LABELED_LOG_WITHOUT_RANDOM_KEY
from clickprep.sources.inputs import read_input
from tests.support import DAY, assert_matches_sql, to_multiset, click, frame, view

RULES = LabelRules(min_clicks=2)

EVENTS = [
    view("10:00:00", "s1", "k1", "twice"),
    click("10:05:00", "s1", "k1", "twice"),
    click("10:40:00", "s1", "k1", "twice"),
    click("10:50:00", "s1", "k1", "click first"),
    view("10:55:00", "s1", "k1", "click first"),
    view("10:01:00", "s1", "k1", "last second"),
    click("11:59:59", "s1", "k1", "last second"),
    view("10:59:00", "s1", "k1", "too late"),
    click("12:00:00", "s1", "k1", "too late"),
    click("09:59:59", "s1", "k1", "too early"),
    view("10:00:00", "s1", "k1", "too early"),
    click("10:10:00", "s2", "k1", "unseen"),
    view("10:09:00", "s2", "k1", "other campaign"),
    click("10:11:00", "s2", "k2", "other campaign"),
    view("10:19:00", "s3", "k1", "quiet slot"),
    click("10:20:00", "s3", "k1", "quiet slot"),
    click("10:21:00", "s3", "k1", ""),
]


@pytest.fixture
def log(spark):
    return frame(spark, "ad_log", EVENTS)


def test_view_yields_one_row_per_click_in_same_or_next_hour(log):
    assert to_multiset(label_log(log, RUN_TIME, RULES), "remote_ip", "click_yn") == {
        ("twice", 1): 2,
        ("click first", 1): 1,
        ("last second", 1): 1,
        ("too late", 0): 1,
        ("too early", 0): 1,
        ("other campaign", 0): 1,
    }


def test_look_ahead_is_configurable(log):
    labeled_df = label_log(log, RUN_TIME, replace(RULES, look_ahead=2), [Hour(DAY, 10)])
    assert to_multiset(labeled_df, "remote_ip", "click_yn")["too late", 1] == 1


def test_strict_label_requires_click_after_view(log):
    views = labeling.match_views(log, RULES).where(
        labeling.is_clicked_after_view() == 1
    )
    assert to_multiset(views, "remote_ip") == {("twice",): 1, ("last second",): 1}


@pytest.mark.parametrize(
    ("once", "must_follow", "twice", "between", "click_first"),
    [(True, False, 1, 1, 1), (False, True, 2, 2, 0), (True, True, 1, 1, 0)],
)
def test_strict_options_apply_individually_and_combined(
    spark, once, must_follow, twice, between, click_first
):
    clicks = [
        click(time, "s1", "k1", "between")
        for time in ("10:29:59", "10:30:00", "11:00:00")
    ]
    log = frame(
        spark, "ad_log", [*EVENTS, *clicks, view("10:30:00", "s1", "k1", "between")]
    )
    rules = replace(RULES, one_row_per_view=once, click_must_follow=must_follow)
    assert to_multiset(label_log(log, RUN_TIME, rules), "remote_ip", "click_yn") == {
        ("twice", 1): twice,
        ("between", 1): between,
        ("click first", click_first): 1,
        ("last second", 1): 1,
        ("too late", 0): 1,
        ("too early", 0): 1,
        ("other campaign", 0): 1,
    }


def test_unquote_browser_strips_enclosing_quotes(spark):
    expected_by_code = {
        '" C\\"H"': ' C\\"H',
        '""': "",
        '"': '"',
        '"cut': '"cut',
        "7": "7",
    }
    log = frame(
        spark,
        "ad_log",
        [view("10:00:00", browser=f'{{"code":{code}') for code in expected_by_code],
    )
    labeled_df = label_log(
        log, RUN_TIME, LabelRules(min_clicks=0, unquote_browser=True)
    )
    assert {row.browser_code for row in labeled_df.collect()} == set(
        expected_by_code.values()
    )


@pytest.mark.parametrize(
    "change", ["2024-03-10T07:00Z", "2024-11-03T06:00Z", "2024-11-03T07:00Z"]
)
def test_dst_transition_does_not_drop_or_duplicate_matches(spark, change):
    view_time, click_time = (
        datetime.fromisoformat(change) + timedelta(seconds=s) for s in (-20, 20)
    )
    log = frame(
        spark,
        "ad_log",
        [
            view("00:00", created_date=view_time),
            click("00:00", created_date=click_time),
        ],
    )
    rules = LabelRules(min_clicks=0, zone="America/New_York")
    hour = Hour.containing(view_time, rules.zone)
    assert to_multiset(
        label_log(log, RUN_TIME, rules, [hour]), "stats_hh", "click_yn"
    ) == {(1, 1): 1}
    assert hour in labeling.find_affected_hours(log.where("log_type = 'C'"), rules)
    assert to_multiset(
        attribute_clicks(log, zone=rules.zone), "labeled_views", "delay_seconds"
    ) == {(1, 40): 1}


@pytest.mark.parametrize(
    ("budget", "expected"),
    [(0, {}), (1, {"s1": 6}), (6, {"s1": 6}), (7, {"s1": 6, "s2": 1})],
)
def test_budget_counts_joined_rows_and_includes_slot_crossing_limit(
    log, budget, expected
):
    labeled_df = label_log(log, RUN_TIME, replace(RULES, budget=budget))
    assert dict(labeled_df.groupBy("media_script_no").count().collect()) == expected


def test_small_budget_matches_reference_sql(spark, tables):
    labeled_df = label_log(
        read_input(spark, tables, "ad_log"), RUN_TIME, LabelRules(budget=150)
    )
    statement = LABELED_LOG_WITHOUT_RANDOM_KEY.replace("2000000", "150")
    assert_matches_sql(labeled_df.drop("random_sample").toArrow(), statement, tables)


def test_labeling_hour_range_matches_labeling_each_hour(spark):
    events = [
        make_event(f"{hh:02d}:{minute:02d}:00", str(minute % 3), ip=str(minute % 7))
        for hh, minutes in ((9, 60), (10, 60), (11, 9))
        for minute in range(minutes)
        for make_event in (view, view, click)
    ]
    log = frame(spark, "ad_log", events)
    rules = replace(RULES, budget=200, sample_size=50)
    range_rows = to_multiset(label_log(log.repartition(5), RUN_TIME, rules))
    hourly_rows = [
        to_multiset(label_log(log, RUN_TIME, rules, [Hour(DAY, hh)]))
        for hh in (9, 10, 11)
    ]
    assert [rows.total() for rows in hourly_rows] == [50, 50, 18]
    assert range_rows == hourly_rows[0] + hourly_rows[1] + hourly_rows[2]


def test_bot_traffic_is_sampled_without_materializing_join(spark):
    # One key joins 300,000 views to 300,000 clicks; a second key yields a third as many rows.
    bot_events = [
        make_event("10:00:00", ip=ip)
        for make_event in (view, click)
        for ip in ("big", "small")
    ]
    repeat_count = when(
        (col("remote_ip") == "small") & (col("log_type") == "C"), 100_000
    )
    repeat_index = explode(sequence(lit(1), repeat_count.otherwise(300_000)))
    log = frame(spark, "ad_log", bot_events).withColumn("repeat", repeat_index)

    sampled_pdf = label_log(log, RUN_TIME, LabelRules(sample_size=20_000)).toPandas()
    assert len(sampled_pdf) == 20_000
    assert (sampled_pdf.remote_ip == "big").mean() == pytest.approx(0.75, abs=0.015)
    assert sampled_pdf.random_sample.nunique() > 19_900
    assert sampled_pdf.random_sample.between(0, 1, inclusive="left").all()
    assert sampled_pdf.random_sample.mean() == pytest.approx(0.5, abs=0.01)


def test_key_with_many_click_timestamps_yields_all_pairs(spark):
    times = [f"10:{second // 60:02d}:{second % 60:02d}" for second in range(300)]
    events = [
        *map(click, times),
        *map(view, times[:3]),
        view(times[0]),
        view(times[0], ip="other"),
    ]
    pairs = labeling.pair_views_with_clicks(frame(spark, "ad_log", events))
    assert to_multiset(pairs, "remote_ip", "click_yn") == {
        ("10.0.0.1", 1): 1200,
        ("other", 0): 1,
    }
    assert set(to_multiset(pairs.dropna(), "click_dttm").values()) == {4}


def test_only_hot_key_views_are_collapsed_for_pairing(spark, monkeypatch):
    captured_dfs = []
    original_collapse = labeling.collapse
    monkeypatch.setattr(
        labeling,
        "collapse",
        lambda df: captured_dfs.append(df) or original_collapse(df),
    )
    clicks = [click("10:05:00", ip=ip) for ip in ["robot"] * 20 + ["person"] * 3]
    views = [view("10:00:00", ip=ip) for ip in ["robot", "person", "idle"] * 2]
    pairs = labeling.pair_views_with_clicks(frame(spark, "ad_log", clicks + views))
    expected = {("robot", 1): 40, ("person", 1): 6, ("idle", 0): 2}
    assert to_multiset(pairs, "remote_ip", "click_yn") == expected
    assert [to_multiset(df, "remote_ip") for df in captured_dfs] == [{("robot",): 2}]


def test_click_affects_same_and_previous_hour(spark):
    batch_df = frame(
        spark, "ad_log", [click("00:10:00"), view("05:00:00"), click("09:00:00", "")]
    )
    assert labeling.find_affected_hours(batch_df) == {
        (20240304, 23),
        (DAY, 0),
        (DAY, 5),
    }


def test_clicks_are_attributed_to_latest_view_regardless_of_age(spark):
    events = [
        click("2024-01-01 08:00:00"),
        view("2024-03-01 10:00:00"),
        click("10:00:00"),
        view("10:30:00"),
        click("10:30:00"),
        click("11:00:00"),
        click("11:00:00"),
    ]
    attributed_df = attribute_clicks(frame(spark, "ad_log", events))
    assert to_multiset(attributed_df, "labeled_views", "delay_seconds") == {
        (0, None): 1,
        (1, 4 * 86400): 1,
        (1, 0): 1,
        (1, 1800): 2,
    }


def test_rejects_negative_limits():
    with pytest.raises(ValueError):
        LabelRules(look_ahead=-1)
