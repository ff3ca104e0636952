"""Test data skipping and shuffle avoidance based on table layouts and statistics."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from clickprep import schemas
from clickprep.hours import Hour
from clickprep.operators import labeling, sampling
from clickprep.operators.labeling import LabelRules, label_log
from clickprep.plans.bucketed_views import BucketedViews
from clickprep.plans.labeling import import_labeled, label_hours
from clickprep.plans.reorganization import reorganize_for_sampling
from clickprep.queries.defaults import RUN_TIME
from clickprep.reports.samples import build_sample_inventory
from clickprep.sources import footers, layouts
from clickprep.sources.inputs import read_input
from clickprep.sources.warehouse import AtomicTable
from clickprep.streaming import labeling as streamed_labeling
from clickprep.streaming.batches import Feed
from tests.awkward_inputs import write_edge_case_inputs
from tests.support import (
    DAY,
    at,
    to_multiset,
    changes_the_catalog,
    click,
    configured,
    frame,
    labeled,
    count_scanned_rows,
    crash_at_each_step,
    view,
)
from tests.test_plans import NO_BROADCAST_SETTINGS

MILLION = 1_000_000


def generate_uniform_rows(spark, num_rows: int, days: int, hours: int):
    def uniform_int(salt: int, num_values: int):
        return pmod(xxhash64("id", lit(salt)), num_values).cast("int")

    df = spark.range(num_rows).select(
        (20240301 + uniform_int(1, days)).alias("stats_dttm"),
        uniform_int(2, hours).alias("stats_hh"),
        uniform_int(3, 60).alias("stats_minute"),
        (uniform_int(4, 1 << 24) / (1 << 24)).cast("float").alias("random_sample"),
    )
    return df.to(schemas.LABELED_HISTORY)


def spy_on(monkeypatch, module, name: str) -> list:
    """Patch a module's function and return a list that captures the DataFrames passed to it."""

    def wrapper(df, /, **kwargs):
        captured_dfs.append(df)
        return original(df, **kwargs)

    captured_dfs, original = [], getattr(module, name)
    monkeypatch.setattr(module, name, wrapper)
    return captured_dfs


def test_sampling_reorganized_table_skips_most_rows(spark, database, monkeypatch):
    table = AtomicTable(spark, f"{database}.labeled", layouts.LABELED_HISTORY)
    table.replace(generate_uniform_rows(spark, MILLION, days=14, hours=24))

    def scanned_fraction(**filters) -> float:
        return (
            count_scanned_rows(sampling.read_sample(table.read(), **filters)) / MILLION
        )

    assert scanned_fraction(band=(0.25, 0.3)) > 0.9
    reorganize_for_sampling(spark, table.name)
    assert (
        0.049 < scanned_fraction(band=(0.25, 0.3)) < 0.125
        and scanned_fraction(band=(0.123, 0.173)) < 0.125
    )
    assert 0.099 < scanned_fraction(minutes=range(12, 18)) < 0.12
    assert scanned_fraction(minutes=range(6), band=(0.25, 0.3)) < 0.025
    assert (
        count_scanned_rows(sampling.sample_bands(table.read(), [0.25, 0.97]))
        < 0.2 * MILLION
    )

    candidate_dfs = spy_on(monkeypatch, sampling, "materialize")
    banners_df = table.read().withColumn("advrts_prdt_code", lit("01"))
    banners_df = banners_df.withColumn(
        "log_dttm", timestamp_seconds(86400 * col("stats_hh"))
    )
    sampling.sample_by_weekday(banners_df, 20240301, 20240314, "ALL")
    assert 0 < count_scanned_rows(candidate_dfs[0]) < 0.08 * MILLION


def test_newly_labeled_hour_is_already_sorted_for_sampling(spark, database):
    table = import_labeled(
        generate_uniform_rows(spark, 500_000, days=1, hours=1), f"{database}.labeled"
    )
    assert (
        count_scanned_rows(sampling.read_sample(table.read(), band=(0.5, 0.55)))
        < 100_000
    )


def test_reorganization_preserves_rows_after_crash_at_any_step(spark, database):
    sample_keys = [None, None, 0.0, 0.25, 0.3, 0.3, 0.999]
    rows = [
        labeled(f"2024-03-0{day} 10:59:00", random_sample=key)
        for day in "456"
        for key in sample_keys
    ]
    table = AtomicTable(spark, f"{database}.labeled", layouts.LABELED_HISTORY)
    table.replace(frame(spark, "labeled_history", rows))
    original_rows = to_multiset(table.read())
    original_files = set(table.read().inputFiles())

    def reorganize():
        reorganize_for_sampling(spark, table.name, [20240304, DAY, 20240399])

    for _ in crash_at_each_step(spark, "sql", reorganize, changes_the_catalog):
        assert to_multiset(table.read()) == original_rows
    assert to_multiset(table.read()) == original_rows
    assert [
        "20240306" in path for path in original_files & set(table.read().inputFiles())
    ] == [True]
    assert spark.table(f"{table.name}_loads").count() == len(rows)

    inventory_df = build_sample_inventory(table.read().where(col("stats_dttm") == DAY))
    expected = {("all", 0, 7), ("minutes", 9, 7), ("band", 6, 2), ("band", 19, 1)}
    assert (
        set(to_multiset(inventory_df, "sample_kind", "sample_no", "row_count"))
        == expected
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"budget": 60, "sample_size": 40},
        {"click_must_follow": True, "unquote_browser": True},
    ],
    ids=["capped", "strict"],
)
def test_bucketed_labeling_matches_unbucketed_rows_and_sample_keys(
    spark, database, tmp_path, settings
):
    log_df = read_input(spark, write_edge_case_inputs(tmp_path), "ad_log")
    rules = LabelRules(**settings)
    views = BucketedViews(spark, f"{database}.views").current(log_df, None, rules)
    expected = to_multiset(label_log(log_df, RUN_TIME, rules))
    assert (
        expected
        and to_multiset(label_log(log_df, RUN_TIME, rules, None, views)) == expected
    )


@pytest.mark.parametrize("must_follow", [False, True])
def test_bucketed_join_avoids_shuffling_views_and_salts_hot_key(
    spark, database, monkeypatch, capsys, must_follow
):
    row_id = col("id").cast("string")
    column_exprs = {name: lit(value) for name, value in view("10:00:00").items()}
    skewed_ip = when(col("id") % 3 == 0, "gateway").otherwise(row_id)
    column_exprs |= {"remote_ip": skewed_ip, "age": row_id}
    log_df = spark.range(90_000).withColumns(column_exprs).to(schemas.RAW_LOG)
    log_df = log_df.union(frame(spark, "ad_log", [click("10:30:00", ip="gateway")]))
    rules = LabelRules(min_clicks=1, click_must_follow=must_follow)
    monkeypatch.setattr(labeling, "VIEWS_PER_SALT", 256)
    views = BucketedViews(spark, f"{database}.views", buckets=16).current(
        log_df, None, rules
    )

    joined_dfs = spy_on(monkeypatch, labeling, "materialize_measured")
    with configured(spark, NO_BROADCAST_SETTINGS):
        result = label_log(log_df, RUN_TIME, rules, None, views)
        result = (
            result.select(spark_partition_id().alias("task"), "click_yn")
            .toArrow()
            .to_pandas()
        )
    assert (len(result), result["click_yn"].sum()) == (90_000, 30_000)
    assert result["task"].value_counts(normalize=True).max() < 1 / 8

    with configured(spark, NO_BROADCAST_SETTINGS | labeling._BUCKETED_JOIN_CONF):
        joined_dfs[0].explain("formatted")
    plan = capsys.readouterr().out
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        "Broadcast" not in plan
        and len(exchanges) == 1
        and "browser_code" not in exchanges[0]
    )


def test_bucketed_views_are_rewritten_for_late_views_but_not_late_clicks(
    spark, database
):
    def label_and_list_files(events, hours) -> set[str]:
        log_df = frame(spark, "ad_log", events)
        label_hours(
            log_df,
            f"{database}.labeled",
            RUN_TIME,
            LabelRules(min_clicks=0),
            hours,
            views,
        )
        return set(views.read().inputFiles())

    views = BucketedViews(spark, f"{database}.views", buckets=2)
    target_hours = [Hour(DAY, 10)]
    initial_files = label_and_list_files([view("09:00:00"), view("10:00:00")], None)
    assert (
        label_and_list_files([view("10:00:00"), click("11:00:00")], target_hours)
        == initial_files
    )
    assert (
        label_and_list_files([view("10:00:00")] * 2 + [click("11:00:00")], target_hours)
        != initial_files
    )
    assert to_multiset(views.read(), "stats_hh", "copies") == {(9, 1): 1, (10, 2): 1}
    labels = to_multiset(spark.table(f"{database}.labeled"), "stats_hh", "click_yn")
    assert labels == {(9, 0): 1, (10, 1): 2}

    reopened = BucketedViews(spark, views.name)
    assert reopened.layout.buckets == 2
    with pytest.raises(ValueError, match="holds views for zone Asia/Seoul"):
        reopened.current(frame(spark, "ad_log", []), None, LabelRules(zone="UTC"))


@pytest.mark.parametrize(
    ("stored", "most_decoded"),
    [
        ([{}] * 4, 200),
        ([{"coerce_timestamps": "ms"}] * 4, 200),
        ([{}, {}, {}, {"write_statistics": False}], 1200),
        ([{"write_statistics": False}] * 4, None),
        ([{"use_deprecated_int96_timestamps": True}] * 4, None),
    ],
    ids=[
        "microseconds",
        "milliseconds",
        "one file without statistics",
        "none",
        "old timestamps",
    ],
)
def test_column_bounds_scan_only_where_footer_statistics_are_insufficient(
    spark, tmp_path, monkeypatch, capsys, stored, most_decoded
):
    start = int(at("00:00:00").timestamp())
    for i, options in enumerate(stored):
        micros = [1_000_000 * (start + 1000 * i + second) for second in range(1000)]
        arrow_table = pa.table(
            {"other": ["x"] * 1000, "at": pa.array(micros, pa.timestamp("us", "UTC"))}
        )
        pq.write_table(
            arrow_table, tmp_path / f"{i}.parquet", row_group_size=100, **options
        )

    df = spark.read.parquet(str(tmp_path))
    scanned_dfs = spy_on(monkeypatch, footers, "materialize_measured")
    bounds_df = footers.get_column_bounds(df, str(tmp_path), "at")
    assert bounds_df.select(*map(unix_seconds, bounds_df.columns)).first() == (
        start,
        start + 3999,
    )
    if most_decoded:
        assert (
            count_scanned_rows(scanned_dfs[0]) <= most_decoded
            and not bounds_df.inputFiles()
        )
    footers.read_footer_bounds(df, str(tmp_path), "at").explain("formatted")
    assert "PushedAggregation: [MIN(at), MAX(at)]" in capsys.readouterr().out


def test_streaming_labeling_scans_small_fraction_of_hourly_events(
    spark, database, tmp_path, monkeypatch
):
    def label_log_spy(log_df, *args):
        scanned_counts.append(count_scanned_rows(log_df))
        return label_log(log_df, *args)

    scanned_counts = []
    input_dir = str(tmp_path / "inbox")
    table_name = f"{database}.labeled"
    monkeypatch.setattr(streamed_labeling, "label_log", label_log_spy)
    # All 2,000 slots are active with 99 views each, so the row budget selects only the first three.
    slot_df = frame(spark, "ad_log", [*[view("10:00:00")] * 99, click("10:00:00")])
    slot_ids = explode(sequence(lit(1000), lit(2999)).cast("array<string>"))
    slot_df.withColumn("inventory_id", slot_ids).write.parquet(input_dir)

    source = Feed(
        spark.readStream.schema(slot_df.schema).parquet(input_dir),
        str(tmp_path / "progress"),
    )
    rules = LabelRules(min_clicks=1, budget=250)
    streamed_labeling.keep_labeled(source, table_name, rules).awaitTermination()
    labeled_df = AtomicTable(spark, table_name, layouts.LABELED_LOG).read()
    assert to_multiset(labeled_df, "media_script_no") == {
        ("1000",): 99,
        ("1001",): 99,
        ("1002",): 99,
    }
    assert 300 <= sum(scanned_counts) < 200_000 / 20
