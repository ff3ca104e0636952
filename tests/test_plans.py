"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from clickprep.functions.local_time import hour_partition_filter
from clickprep.hours import Hour
from clickprep.operators.dimensions import product_dimension
from clickprep.operators.events import filter_events_by_hours
from clickprep.operators.geolocation import with_region
from clickprep.operators.joins import BROADCAST_THRESHOLD_KEY, lookup
from clickprep.operators.labeling import active_slots
from clickprep.plans.labeling import import_labeled
from clickprep.plans.raw_log import archive_days
from clickprep.queries import (
    labeling,
    labeling_sql,
    reports,
    reports_sql,
    training,
    training_sql,
)
from tests.support import (
    DAY,
    assert_matches_sql,
    to_multiset,
    configured,
    frame,
    labeled,
    view,
)

NO_BROADCAST_SETTINGS = {
    BROADCAST_THRESHOLD_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_lookup_is_broadcast_only_below_size_threshold(spark, plan):
    fact_df = spark.range(10)
    with configured(spark, {**NO_BROADCAST_SETTINGS, BROADCAST_THRESHOLD_KEY: "5000"}):
        small_df, large_df = (
            fact_df.withColumn("text", lit("x" * length)) for length in (1, 1000)
        )
        assert "BroadcastHashJoin" in plan(fact_df.join(lookup(small_df), "id"))
        assert "Broadcast" not in plan(fact_df.join(lookup(large_df), "id"))


def test_skewed_key_is_split_when_joined_to_its_own_counts(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    fact_df = spark.range(300_000, numPartitions=16).select(
        join_key.alias("key"), xxhash64("id")
    )
    with configured(spark, NO_BROADCAST_SETTINGS | LOW_SKEW_THRESHOLD_SETTINGS):
        joined_df = fact_df.join(lookup(fact_df.groupBy("key").count()), "key", "left")
        partition_ids = (
            joined_df.withColumn("task", spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.1


def test_skewed_product_join_is_distributed_across_partitions(spark):
    links = frame(
        spark,
        "product_links",
        [("shop", None, 1)] * 3000 + [("shop", "", 1), (None, "", 1)],
    )
    categories = frame(spark, "standard_categories", [(1, "a", "b", "c")])
    hot_key_rows = [("shop", None, "n", i % 3) for i in range(3000)]
    shop_products = frame(
        spark,
        "shop_products",
        [*hot_key_rows, ("shop", "", "n", 7), (None, "", "n", 8)],
    )
    with configured(spark, NO_BROADCAST_SETTINGS):
        products = product_dimension(links, categories, shop_products).withColumn(
            "task", spark_partition_id()
        )
        counts = (
            products.groupBy("task", "pcode", "price").count().toPandas().fillna("none")
        )
    expected = {("", 7): 1, **{("none", price): 3_000_000 for price in range(3)}}
    assert counts.groupby(["pcode", "price"])["count"].sum().to_dict() == expected
    assert counts.groupby("task")["count"].sum().max() < 9_000_000 / 4


def test_ip_addresses_are_shuffled_once_for_large_range_table(spark):
    range_start = col("id") * 10_000
    ranges = spark.range(300_000).select(
        range_start, range_start + col("id") % 23, col("id").cast("string")
    )
    addresses = spark.range(0, 3_000_000_000, 1_000_000).select(
        (col("id") + 9).alias("ip_number")
    )
    with configured(spark, {BROADCAST_THRESHOLD_KEY: str(8 << 20)}):
        geolocated_df = with_region(addresses, ranges.toDF("first", "last", "region"))
    physical_plan = geolocated_df._jdf.queryExecution().executedPlan().toString()
    assert (
        physical_plan.count("SortMergeJoin"),
        physical_plan.count("hashpartitioning"),
    ) == (1, 2)
    assert set(to_multiset(geolocated_df.dropna(), "region")) == {
        (str(n),) for n in range(0, 300_000, 100) if n % 23 >= 9
    }


def test_archive_scan_uses_pruning_and_predicate_pushdown(spark, database, plan):
    archive = archive_days(
        frame(spark, "ad_log", [view("10:00:00")]), f"{database}.archive"
    )
    physical_plan = plan(
        active_slots(filter_events_by_hours(archive.read(), [Hour(DAY, 10)]))
    )
    assert re.search(rf"PartitionFilters: .*{DAY}", physical_plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_date", physical_plan
    )
    assert "browser" not in physical_plan


def test_labeled_table_scan_prunes_hour_partitions(spark, database, plan):
    table = import_labeled(
        frame(spark, "labeled_history", [labeled()]), f"{database}.labeled"
    )
    physical_plan = plan(
        table.read().where(hour_partition_filter([Hour(DAY, 10), Hour(20240306, 1)]))
    )
    assert re.search(r"PartitionFilters: .*stats_hh", physical_plan)


def test_encoding_avoids_shuffles_and_python_udfs(spark, tables, plan):
    physical_plan = plan(training.encode_labeled_history(spark, tables))
    assert not re.search(
        "hashpartitioning|SinglePartition|Python|Cartesian|NestedLoop", physical_plan
    )


def test_top_products_applies_partial_limit_before_shuffle(spark, tables, plan):
    assert "row_number(), 10, Partial" in plan(
        reports.top_products_per_category(spark, tables)
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (labeling.label_views_once, labeling_sql.VIEWS_LABELED_ONCE),
        (labeling.match_clicks_to_views, labeling_sql.ATTRIBUTED_CLICKS),
        (training.refine_training_rows, training_sql.REFINED_ROWS),
        (reports.geolocate_ips, reports_sql.GEOLOCATED_IPS),
    ],
    ids=["labeling", "tracing", "refinement", "geolocation"],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, tables, query, statement
):
    with configured(spark, NO_BROADCAST_SETTINGS):
        assert_matches_sql(query(spark, tables).toArrow(), statement, tables)
