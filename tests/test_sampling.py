import math
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from clickprep.operators import sampling
from clickprep.operators.copies import collapse, repeat
from clickprep.operators.extract import build_enriched_extract
from clickprep.operators.running import with_exclusive_running_sum
from clickprep.queries import sampling as queries
from clickprep.schemas import INT, LONG, TEXT, columns
from clickprep.session import materialize
from clickprep.sources.inputs import read_input
from tests.support import DAY, to_multiset, frame, labeled


@pytest.fixture(scope="module")
def history(spark, tables):
    return read_input(spark, tables, "labeled_history")


def assert_uniform(values):
    """Assert uniformity on [0, 1) using a Kolmogorov-Smirnov test at significance level 0.0001."""
    sorted_values = np.sort(np.asarray(values, dtype=float))
    assert 0 <= sorted_values[0] and sorted_values[-1] < 1
    expected_quantiles = (np.arange(len(sorted_values)) + 0.5) / len(sorted_values)
    assert np.abs(sorted_values - expected_quantiles).max() < 2.23 / math.sqrt(
        len(sorted_values)
    )


def test_collapse_and_repeat_round_trip(spark):
    df = frame(spark, columns(a=TEXT), [(None,)] * 2 + [("",)] + [("hot",)] * 25_000)
    restored_df = repeat(collapse(df))
    assert to_multiset(restored_df, "a") == to_multiset(df)
    assert restored_df.select("row_hash", "copy").distinct().count() == 25_003


def test_repeat_splits_heavily_duplicated_row_across_tasks(spark):
    skewed_df = frame(spark, columns(copies=LONG), [(400_000,)])
    assert max(to_multiset(repeat(skewed_df), spark_partition_id()).values()) <= 60_000


def test_exclusive_running_sum_matches_window_function(spark):
    df = spark.range(500).select(
        "id", (col("id") % 3).alias("g"), F.hash("id").alias("order")
    )
    amount = col("id") % 7
    order_bucket = shiftright("order", 28)
    expected_sum = F.sum(amount).over(Window.partitionBy("g").orderBy("order")) - amount
    actual_df = with_exclusive_running_sum(
        df, ["g"], [order_bucket], ["order"], amount, "before"
    )
    assert to_multiset(actual_df, "id", "before") == to_multiset(df, "id", expected_sum)


@pytest.mark.parametrize("size", [0, 1, 700])
def test_sample_exact_returns_requested_size_per_group(spark, size):
    group = when(col("id") < 5, "few").when(col("id") < 3000, "many")
    df = spark.range(4000).select(group.alias("g"), (col("id") % 900).alias("value"))
    sample_df = sampling.sample_exact(df, size, ["g"])
    assert to_multiset(sample_df, "g") == +Counter(
        {("few",): min(size, 5), ("many",): size, (None,): size}
    )
    assert to_multiset(sample_df) <= to_multiset(df)


def test_retries_only_groups_that_miss_sampling_threshold(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_margin", lambda size: 1.5 * math.sqrt(size))
    df = spark.range(2400).select((col("id") % 12).alias("g"), "id")
    counts_df = materialize(collapse(df))
    with mock.patch.object(
        sampling, "draw_copies", wraps=sampling.draw_copies
    ) as draw_spy:
        sample_df = sampling.draw_copies(counts_df, 20, "g", 0)
    retried_groups = [
        group for (group,) in to_multiset(draw_spy.call_args_list[1].args[0], "g")
    ]
    assert 0 < len(retried_groups) < 12 and set(
        to_multiset(sample_df, "g").values()
    ) == {20}
    not_retried = ~col("g").isin(retried_groups)
    assert to_multiset(
        sampling.draw_copies(counts_df.where(not_retried), 20, "g", 0)
    ) == to_multiset(sample_df.where(not_retried))


def test_raises_when_chunk_exceeds_hit_limit(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_HITS_PER_CHUNK", 1)
    with pytest.raises(Exception, match="too many hits"):
        sampling.sample_exact(
            spark.range(9000).select(lit(1).alias("same")), 100
        ).collect()


def test_sample_depends_on_seed_but_not_on_partitioning_or_row_order(history):
    baseline = to_multiset(sampling.sample_exact(history, 300))
    assert baseline == to_multiset(
        sampling.sample_exact(history.orderBy("remote_ip").repartition(7), 300)
    )
    assert baseline != to_multiset(sampling.sample_exact(history, 300, seed=1))


def test_duplicates_are_sampled_independently_at_same_rate_as_unique_rows(spark):
    # Three classes of equal total weight: unique rows, rows with 20 copies, and one row with 100,000.
    copies = (
        when(col("id") < 100_000, 1).when(col("id") < 105_000, 20).otherwise(100_000)
    )
    counts_df = spark.range(105_001).select(lit(0), xxhash64("id"), copies)
    counts_df = materialize(counts_df.toDF("group", "row_hash", "copies"))
    sample_pdf = sampling.draw_copies(counts_df, 30_000, "group", seed=3).toPandas()

    assert len(sample_pdf) == 30_000 and not sample_pdf.duplicated().any()
    assert sample_pdf.groupby("copies").size().tolist() == pytest.approx(
        [10_000] * 3, abs=320
    )
    assert_uniform(sample_pdf[sample_pdf.copies == 100_000]["copy"] / 100_000)
    hit_histogram = (
        sample_pdf[sample_pdf.copies == 20].groupby("row_hash").size().value_counts()
    )
    for hits in (1, 2, 3, 4, 5):
        expected_count = 5000 * math.comb(20, hits) * 0.1**hits * 0.9 ** (20 - hits)
        assert hit_histogram[hits] == pytest.approx(
            expected_count, abs=4 * math.sqrt(expected_count)
        )


def test_overall_sample_is_unbiased_subset_of_log(spark, tables, history):
    all_rows = to_multiset(history)
    assert (
        to_multiset(queries.sample_exact_overall(spark, tables, size=all_rows.total()))
        == all_rows
    )
    half_df = queries.sample_exact_overall(spark, tables, size=all_rows.total() // 2)
    assert (
        to_multiset(half_df).total() == all_rows.total() // 2
        and to_multiset(half_df) <= all_rows
    )
    clicks = to_multiset(history, "click_yn")[(1,)]
    assert to_multiset(half_df, "click_yn")[(1,)] == pytest.approx(
        clicks / 2, abs=2 * math.sqrt(clicks)
    )


def test_downsampled_hours_get_new_uniform_sample_keys(spark, tables, history):
    sample_df = queries.sample_exact_per_hour(spark, tables, size=10)
    hourly_counts = to_multiset(history, "stats_dttm", "stats_hh")
    assert to_multiset(sample_df, "stats_dttm", "stats_hh") == {
        h: min(n, 10) for h, n in hourly_counts.items()
    }
    assert to_multiset(sample_df.drop("random_sample")) <= to_multiset(
        history.drop("random_sample")
    )
    assert_uniform(sample_df.toPandas().random_sample)


def test_key_sample_keeps_all_rows_per_key_and_is_subset_of_larger_fraction(
    spark, tables, history
):
    key_cols = ("stats_dttm", "stats_minute")
    key_counts = to_multiset(history, *key_cols)
    sampled = to_multiset(queries.sample_fraction(spark, tables), *key_cols)
    assert all(key_counts[key] == count for key, count in sampled.items())
    assert len(sampled) == pytest.approx(
        len(key_counts) / 10, abs=1.5 * math.sqrt(len(key_counts))
    )
    assert sampled <= to_multiset(
        queries.sample_fraction(spark, tables, fraction=0.3), *key_cols
    )


def test_bands_have_exclusive_bounds_and_may_overlap(spark):
    sample_keys = [None, 0.25, 0.375, 0.5, 0.625]
    df = frame(
        spark, "labeled_history", [labeled(random_sample=key) for key in sample_keys]
    )
    band_rows = to_multiset(
        sampling.sample_bands(df, [0.25, 0.3], 0.25), "band_start", "random_sample"
    )
    assert set(band_rows) == {(0.25, 0.375), (0.3, 0.375), (0.3, 0.5)}


def test_weekday_quotas_are_equal_and_shortfalls_are_not_redistributed(spark):
    monday = "2024-03-04 10:05:00"
    tuesday = "2024-03-05 10:00:00"
    rows = [labeled(monday, random_sample=0.51)] * 9 + [
        labeled(tuesday, random_sample=0.51),
        labeled(tuesday, random_sample=0.6),
        labeled(tuesday, random_sample=0.51, advrts_prdt_code="02"),
        labeled("2024-03-05 10:06:00", random_sample=0.51),
    ]
    sample_df = sampling.sample_by_weekday(
        frame(spark, "labeled_history", rows),
        20240304,
        DAY,
        size=20,
        band_starts=[0.5] * 7,
    )
    assert to_multiset(sample_df, "weekday") == {(1,): 2, (2,): 1}


def test_default_band_starts_are_derived_from_seed(history):
    def sample_with_seed(seed):
        return to_multiset(
            sampling.sample_by_weekday(history, 0, 99999999, minute_share=1, seed=seed)
        )

    assert sample_with_seed(1) == sample_with_seed(1) != sample_with_seed(2)


@pytest.fixture
def extract(spark):
    """Return an extract builder for a log where one view fans out to 3 x 400 rows and the other to 3."""
    log_df = frame(
        spark,
        "labeled_history",
        [labeled(pcode="hot")] * 2 + [labeled(pcode=None)] * 800,
    )
    slots = [("1", 0), ("1", 0), ("1", 1), ("2", 9)]
    products = [("shop", "hot", n) for n in range(400)] + [("shop", None, -1)]
    dimensions = {
        "geometry": frame(spark, columns(media_script_no=TEXT, width=INT), slots),
        "products": frame(
            spark, columns(adver_id=TEXT, pcode=TEXT, price=INT), products
        ),
    }
    return lambda size: build_enriched_extract(
        log_df, DAY, DAY, size=size, **dimensions
    )


def test_capped_extract_samples_joined_rows_uniformly(extract):
    all_rows = to_multiset(extract(4800), "width", "price")
    sampled = to_multiset(extract(2400), "width", "price")
    assert (all_rows.total(), sampled.total()) == (4800, 2400) and sampled <= all_rows
    assert sampled[0, None] == pytest.approx(800, abs=70)
    assert sampled[1, None] == pytest.approx(400, abs=55)
    assert_uniform(
        [price / 400 for _, price in sampled.elements() if price is not None]
    )


def test_attribute_groups_can_be_disabled(spark, tables):
    disabled_groups = dict.fromkeys(["advertisers", "media", "products"], False)
    unenriched_df = queries.enriched_log(spark, tables, size=50, **disabled_groups)
    assert unenriched_df.columns[-1] == "click_yn" and unenriched_df.count() == 50
