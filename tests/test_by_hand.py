"""Test reports and dimension joins on a small synthetic dataset against hand-computed results."""

import hashlib
from collections import Counter

import pytest

from clickprep.queries import dimensions, labeling, reports, training, upkeep
from clickprep.session import run_concurrently
from tests.support import DAY, at, click, labeled, view, write_inputs

TUESDAY_10AM = DAY, 10
BROWSER_AND_OS = {"browser": '{"code":"CH"}', "os_code": "win"}

# Slot 1 is active in hour 10. IP "a" has two views and three clicks, one of them an hour later.
# IP "b" has four views and a click two hours later. Slot 2 has only one click.
EVENTS = [
    *[view("10:00:00", ip="a", **BROWSER_AND_OS)] * 2,
    *[click("10:10:00", ip="a")] * 2,
    click("11:10:00", ip="a"),
    *[view("10:30:00", ip="b", **BROWSER_AND_OS)] * 4,
    click("12:00:00", ip="b"),
    *[click("10:20:00", ip="c")] * 3,
    view("10:00:00", slot="2"),
    click("10:01:00", slot="2"),
    view("10:00:00", slot=""),
]

# Eleven rows from a frequent environment, one of them in minute 59, followed by one row for each
# funnel stage to filter out.
HISTORY = [
    *[labeled(click_yn=1, pcode="p1", kwrd_seq="7")] * 2,
    *[labeled(kwrd_seq="7")] * 8,
    labeled("10:59:00", site_code="other", kwrd_seq="7", batch_dttm=at("10:00:00")),
    labeled(click_yn=1, media_script_no="2", os_code="rare", remote_ip="10.0.1.1"),
    labeled(media_script_no="2", adver_id="stranger", batch_dttm=at("11:00:00")),
    labeled(media_script_no="9", remote_ip="junk", pcode="gone", kwrd_seq="8"),
    labeled("13:00:00", click_yn=1, advrts_tp_code="RC"),
]

OPERATIONAL_TABLES = dict(
    shop_products=[
        ("shop", "p1", "cup", 30),
        ("shop", "p1", "cup", 20),
        ("shop", None, "?", 1),
    ],
    product_links=[
        ("shop", "p1", 1),
        ("shop", None, 1),
        ("shop", "unsold", 1),
        ("shop", "p1", 9),
    ],
    standard_categories=[(1, "home", "kitchen", "cups")],
    advertiser_links=[("shop", 4), ("shop", 3), ("stranger", 2)],
    category_tree=[
        (1, 10, 0, 1, "top", "01", None),
        (2, 20, 10, 2, "middle", "01", None),
        (3, 30, 20, 3, "leaf", "01", None),
        (4, 40, 20, 3, "later leaf", "01", None),
        (5, 50, 0, 1, "news", "02", 6),
    ],
    media_sites=[(100, "owner", 6), (101, "owner", 18)],
    ad_slots=[
        (slot, site, "pub", "t", "Y", "01")
        for slot, site in ((1, 100), (2, 100), (9, 101))
    ],
    slot_params=[
        (1, "01", "14", "01", "04"),
        (1, "01", "77", "01", "4"),
        (2, "01", "02", "02", "04"),
        (9, "01", "02", "02", "04"),
    ],
    code_dictionary=[
        ("MEDIA_SIZE_CODE", "01", "500_250"),
        ("MEDIA_SIZE_CODE", "02", "100_400"),
        ("KEYWORD", "7", "tea"),
        ("IP_RANGE", "10.0.0.0-10.0.255.255", "country"),
        ("IP_RANGE", "10.0.0.0-10.0.0.9", "town"),
    ],
)


def bucket(value: str, num_buckets: int) -> int:
    return int.from_bytes(hashlib.md5(value.encode()).digest()) % num_buckets


HASHED_FEATURES = [
    ("media_cate_info", "6", 20),
    ("script_tp_code", "03", 25),
    ("adver_media_hash_key", "shop_100", 100),
    ("ctgr_seq_2", "20", 100),
    ("browser_code", '"CH"', 20),
    ("os_code", "win", 15),
]
ONE_HOT_INDICES = [0, 3 + 5, 10 + 10, 34]
ONE_HOT_INDICES += [
    offset + bucket(value, size)
    for offset, (_, value, size) in zip((36, 56, 81, 181), HASHED_FEATURES)
]
FEATURES = {**dict.fromkeys(ONE_HOT_INDICES, 1.0), 281: 0.5, 282: 0.25, 283: 2.0}
SLOT = "t", "Y", "01", "6", "news"

EXPECTED = {
    dimensions.refresh_product_dim: [
        ("2024030700", "shop", code, "1", "home", "kitchen", "cups", name, price)
        for code, name, price in (("p1", "cup", 30), ("p1", "cup", 20), (None, "?", 1))
    ],
    dimensions.refresh_advertiser_dim: [
        ("2024030700", "shop", "30", "leaf", "20", "middle", "10", "top")
    ],
    dimensions.slot_geometry: [
        ("1", "100", "pub", "14", "01", *SLOT, 500, 250, 2.0),
        ("2", "100", "pub", "02", "02", *SLOT, 100, 400, 0.25),
    ],
    labeling.label_funnel: [
        (DAY, 10, 14, 7, 6, 1, 6, 2, 10),
        (DAY, 11, 1, 0, 1, 0, 0, 0, 0),
        (DAY, 12, 1, 0, 1, 0, 0, 0, 0),
    ],
    labeling.label_fan_out: [(1, *TUESDAY_10AM, "1", "k", "a", 2, 3, 4)],
    labeling.labeling_parameter_sweep: [
        *[(min_clicks, 0, 7, 3, 9, 5, 5 / 9) for min_clicks in (0, 1)],
        *[(min_clicks, 1, 7, 3, 11, 7, 7 / 11) for min_clicks in (0, 1)],
        *[(min_clicks, 2, 7, 7, 11, 11, 1.0) for min_clicks in (0, 1)],
        (5, 0, 6, 2, 8, 4, 0.5),
        (5, 1, 6, 2, 10, 6, 0.6),
        (5, 2, 6, 6, 10, 10, 1.0),
        *[(20, lookahead_hours, 0, 0, 0, 0, None) for lookahead_hours in (0, 1, 2)],
    ],
    labeling.click_rate_by_slot_platform: [("1", "01", 10, 6, 0.6)],
    upkeep.drop_rerun_loads: [("1",)] * 12 + [("2",), ("9",)],
    reports.click_rate_by_advertiser_category: [
        (depth, *("10", "20", "30")[:depth], *[None] * (3 - depth), 1, 14, 4, 4 / 14)
        for depth in range(4)
    ],
    reports.click_rate_by_media_size: [
        ("6", 500, 250, 1, 12, 3, 0.25, 0.25 / (4 / 14)),
        ("6", 100, 400, 1, 2, 1, 0.5, 0.5 / (4 / 14)),
    ],
    reports.click_rate_by_calendar: [
        ("week", "Tue", 15, 4, 4 / 15),
        ("month_cate", "1", 15, 4, 4 / 15),
        ("stats_hh", "10", 14, 3, 3 / 14),
        ("stats_hh", "13", 1, 1, 1.0),
        ("minute_bins", "0", 14, 4, 4 / 14),
        ("minute_bins", "none", 1, 0, 0.0),
    ],
    reports.click_rate_by_keyword: [
        ("7", "tea", 2, 11, 2, 2 / 11),
        ("8", None, 1, 1, 0, 0.0),
    ],
    reports.click_rate_by_region: [
        (DAY, "town", 1, 13, 3, 3 / 13),
        (DAY, "country", 1, 1, 1, 1.0),
        (DAY, None, 0, 1, 0, 0.0),
    ],
    reports.top_products_per_category: [("home", 1, "shop", "p1", 20, 2, 2, 1.0)],
    reports.dimension_coverage: [
        ("media", "9", "", 0, 1, 0),
        ("advertiser", "stranger", "", 0, 1, 0),
        ("product", "shop", "p1", 2, 2, 2),
        ("product", "shop", "gone", 0, 1, 0),
    ],
    reports.missing_labeled_hours: [
        ("2024030500", "2024030509", 10, 0),
        ("2024030511", "2024030512", 2, 2),
        ("2024030514", "2024030523", 10, 0),
    ],
    training.training_funnel: [
        (DAY, "labeled", 15, 4),
        (DAY, "targeted", 14, 3),
        (DAY, "with_media", 13, 3),
        (DAY, "with_advertiser", 12, 3),
        (DAY, "frequent", 11, 2),
        (DAY, "complete", 10, 2),
    ],
    training.hash_collisions: [
        (
            name,
            index,
            *((1, 10, value) if index == bucket(value, size) else (0, 0, None)),
        )
        for name, value, size in HASHED_FEATURES
        for index in range(size)
    ],
    training.feature_profile: [
        (
            label,
            index,
            row_count,
            row_count * (index in FEATURES),
            *[FEATURES.get(index, 0.0)] * 3,
        )
        for label, row_count in ((0, 8), (1, 2))
        for index in range(284)
    ],
    training.encoder_vocabulary: [
        ("media_cate_info", "6", 0, 10),
        ("script_tp_code", "03", 0, 10),
        ("month_cate", "1", 0, 10),
        ("week", "Tue", 0, 10),
        ("stats_hh", "10", 0, 10),
        ("minute_bins", "0", 0, 10),
        ("pltfom_tp_code", "01", 0, 10),
    ],
    # The bin for minute 30 does not occur in the history, so it is out of vocabulary.
    training.encode_with_saved_vocabulary: [
        *[(*TUESDAY_10AM, "1", "shop", 1, (1, 1, 1, 1, 1, 1, 1), 0)] * 6,
        *[(*TUESDAY_10AM, "1", "shop", 0, (1, 1, 1, 1, 1, 0, 1), 1)] * 4,
    ],
}

# Queries that are compared on a subset of their columns.
COMPARED_COLUMNS = {upkeep.drop_rerun_loads: "media_script_no"}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = write_inputs(
        tmp_path_factory.mktemp("by_hand"),
        ad_log=EVENTS,
        labeled_history=HISTORY,
        **OPERATIONAL_TABLES
    )

    def run_query(query):
        rows = query(spark, folder).select(COMPARED_COLUMNS.get(query, "*")).collect()
        return [
            tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in rows
        ]

    return dict(zip(EXPECTED, run_concurrently(spark, run_query, EXPECTED)))


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    assert Counter(results[query]) == Counter(EXPECTED[query])
