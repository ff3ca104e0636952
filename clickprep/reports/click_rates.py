"""Click rates of the labeled log by dimension.

The log is pre-aggregated by join key. This reduces a hot slot or advertiser to a single row,
avoiding join skew, and duplicate dimension rows multiply counts instead of fanning out log rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    count,
    desc,
    grouping_id,
    lit,
    nvl,
    row_number,
    try_divide,
)

from clickprep.functions.addresses import clean_ip, ipv4_number
from clickprep.operators.dimensions import keyword_dimension
from clickprep.operators.geolocation import parse_ip_ranges, with_region
from clickprep.operators.hierarchy import find_category_ancestors
from clickprep.operators.joins import lookup
from clickprep.operators.labeled_log import label_count_aggs
from clickprep.operators.refinement import build_calendar_features


def by_advertiser_category(labeled: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Roll up click rates over the top three category levels; ``depth`` 0 is the grand total."""
    levels = ["ctgr_seq_1", "ctgr_seq_2", "ctgr_seq_3"]
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    return (
        _count_labels_by(labeled, "adver_id")
        .join(advertisers, "adver_id")
        .rollup(*levels)
        .agg(depth, count("*").alias("advertisers"), *_weighted_totals())
        .select(
            "depth", *levels, "advertisers", "row_count", "positives", _click_rate()
        )
    )


def click_rate_by_category_subtree(
    labeled: DataFrame, links: DataFrame, tree: DataFrame
) -> DataFrame:
    """Count rows and positives per category subtree, counting each advertiser once per subtree."""
    ancestors = lookup(find_category_ancestors(tree).select("ctgr_seq", "ancestor_seq"))
    subtree_advertisers = (
        links.select(F.col("user_id").alias("adver_id"), "ctgr_seq")
        .dropna()
        .join(ancestors, "ctgr_seq")
        .select("adver_id", F.col("ancestor_seq").alias("ctgr_seq"))
        .distinct()
    )
    subtree_totals = (
        subtree_advertisers.join(
            _count_labels_by(labeled, "adver_id"), "adver_id", "left"
        )
        .groupBy("ctgr_seq")
        .agg(count("*").alias("advertisers"), *_weighted_totals())
    )
    return (
        tree.select("ctgr_seq", "ctgr_nm")
        .join(subtree_totals, "ctgr_seq", "left")
        .fillna(0)
    )


def by_media_size(labeled: DataFrame, geometry: DataFrame) -> DataFrame:
    """Compute click rates by site category and slot size, with ``lift`` over the category rate."""
    group_cols = ["media_cate_info", "width", "height"]
    slot_sizes = geometry.groupBy("media_script_no", *group_cols).agg(
        count("*").alias("repeats")
    )
    category_window = Window.partitionBy("media_cate_info")
    category_rate = F.sum("positives").over(category_window) / F.sum("row_count").over(
        category_window
    )
    return (
        _count_labels_by(labeled, "media_script_no")
        .join(slot_sizes, "media_script_no")
        .groupBy(group_cols)
        .agg(count("*").alias("slots"), *_weighted_totals(times=F.col("repeats")))
        .select("*", _click_rate())
        .withColumn("lift", try_divide("click_rate", category_rate))
    )


def by_calendar(labeled: DataFrame) -> DataFrame:
    """Compute click rates by calendar feature value. Minute 59 has no bin and shows as ``none``."""
    features = {**build_calendar_features(), "stats_hh": F.col("stats_hh")}
    string_cols = [
        nvl(col.cast("string"), lit("none")).alias(name)
        for name, col in features.items()
    ]
    return (
        _count_labels_by(labeled, "stats_dttm", "stats_hh", "stats_minute")
        .select("row_count", "positives", *string_cols)
        .unpivot(["row_count", "positives"], list(features), "feature", "category")
        .groupBy("feature", "category")
        .agg(*_weighted_totals())
        .select("*", _click_rate())
    )


def by_keyword(labeled: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute click rates by keyword, with the name from the keyword dimension if available."""
    keyword_names = (
        keyword_dimension(codes)
        .groupBy("kwrd_seq")
        .agg(F.min("kwrd_nm").alias("kwrd_nm"))
    )
    return (
        _count_labels_by(
            labeled.filter(F.col("kwrd_seq") != ""), "kwrd_seq", "site_code"
        )
        .groupBy("kwrd_seq")
        .agg(count("site_code").alias("campaigns"), *_weighted_totals())
        .join(keyword_names, "kwrd_seq", "left")
        .select(
            "kwrd_seq", "kwrd_nm", "campaigns", "row_count", "positives", _click_rate()
        )
    )


def by_region(labeled: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute click rates by day and client IP region. Unmatched IPs get a null region."""
    cleaned = labeled.withColumn("remote_ip", clean_ip(F.col("remote_ip")))
    with_ip_number = cleaned.withColumn("ip_number", ipv4_number(F.col("remote_ip")))
    return (
        with_region(
            _count_labels_by(with_ip_number, "stats_dttm", "ip_number"),
            parse_ip_ranges(codes),
        )
        .groupBy("stats_dttm", "region")
        .agg(count("ip_number").alias("addresses"), *_weighted_totals())
        .select("*", _click_rate())
    )


def rank_top_products(
    labeled: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most clicked products in each top-level category.

    Spark applies the rank limit within each task before the shuffle, so a skewed category does
    not become a bottleneck.
    """
    product_key = ["adver_id", "pcode"]
    clicked = _count_labels_by(
        labeled.filter(F.col("pcode") != ""), *product_key
    ).filter("positives > 0")
    grouped_products = products.dropna(subset="first_cate").groupBy(
        *product_key, "first_cate"
    )
    category_window = Window.partitionBy("first_cate")
    rank_window = category_window.orderBy(desc("positives"), "row_count", *product_key)
    return (
        clicked.join(
            grouped_products.agg(F.min("price").alias("min_price")), product_key
        )
        .withColumn("product_rank", row_number().over(rank_window))
        .filter(F.col("product_rank") <= top_n)
        .select(
            "first_cate",
            "product_rank",
            *product_key,
            "min_price",
            "row_count",
            "positives"
        )
        .select("*", _click_rate())
    )


def _count_labels_by(labeled: DataFrame, *keys: str) -> DataFrame:
    return labeled.groupBy(*keys).agg(*label_count_aggs())


def _weighted_totals(times: Column | int = 1) -> list[Column]:
    return [
        F.sum(F.col(name) * times).alias(name) for name in ("row_count", "positives")
    ]


def _click_rate() -> Column:
    return (F.col("positives") / F.col("row_count")).alias("click_rate")
