import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import array, col, lit

from clickprep.functions import addresses, codes, hashing, local_time, vectors
from clickprep.schemas import TIMESTAMP, INT, TEXT, columns
from tests.support import frame


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, data_type=TEXT):
        input_df = frame(spark, columns(value=data_type), [(value,) for value in cases])
        results = [row[0] for row in input_df.select(column_fn(col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_format_and_platform_codes_require_exact_match(check):
    check(
        codes.ad_format_code, {"nor": "01", "sky_m": "02", "mnt": "07", "SKY": "null"}
    )
    check(codes.platform_code, {"W": "01", "mobile": "02", "Web": "null", None: "null"})


def test_browser_code_extracts_raw_json_text(check):
    long_value = '"' + "a\\b" * 50_000 + '"'
    check(
        codes.browser_code,
        {
            '{"code":"CH"}': '"CH"',
            '{"code": 7,"x":1}': "7",
            '{"inner":{"code":"WV"},"code":"CH"}': '"WV"',
            '{"code":"a\\"b,c}"}': '"a\\"b,c}"',
            '{"code":"cut, short': '"cut',
            '{"zipcode":1}': "",
            '{"code":' + long_value + "}": long_value,
        },
    )


def test_parse_size_returns_null_for_malformed_numbers(check):
    check(
        lambda size: array(*codes.parse_size(size)),
        {
            "300_250": [300, 250],
            " 3 _04_5": [3, 4],
            "300x250": [None, None],
            "-3_1234567890": [None, None],
            "3_4\n": [3, None],
            None: [None, None],
        },
    )


def test_code_transforms_preserve_nulls(check):
    check(codes.fill_vacant, {"": "vacant", " ": " ", None: None})
    check(codes.merged_script_type, {"14": "03", "04": "04", None: None})
    check(lambda value: codes.feature_cross(lit("a"), value), {"7": "a_7", None: None})


def test_clean_ip_keeps_first_address(check):
    check(
        addresses.clean_ip,
        {
            "192.0.2.1, 198.51.100.2": "192.0.2.1",
            "1-2-3-4": "1-2-3-4",
            "::1": "",
            "": "",
        },
    )


def test_ipv4_number_converts_only_valid_addresses(check):
    check(
        addresses.ipv4_number,
        {
            "0.0.1.2": 258,
            "255.255.255.255": 2**32 - 1,
            "001.000.00.099": 2**24 + 99,
            "256.0.0.1": None,
            "0001.0.0.1": None,
            "1.2.3": None,
            "1.2.3.4\n": None,
            "9223372036854775807.9.9.9": None,
        },
    )


def test_local_time_ignores_session_time_zone(check):
    # The last two timestamps are both 01:30 in the session time zone (DST overlap).
    cases = {
        datetime(2024, 1, 1, 14, 59, 59, tzinfo=UTC): "2024010123",
        datetime(2024, 1, 1, 15, tzinfo=UTC): "2024010200",
        datetime(1969, 12, 31, 14, 30, tzinfo=UTC): "1969123123",
        datetime(2024, 11, 3, 5, 30, tzinfo=UTC): "2024110314",
        datetime(2024, 11, 3, 6, 30, tzinfo=UTC): "2024110315",
    }
    check(
        lambda ts: local_time.hour_key(local_time.local_epoch_hour(ts)),
        cases,
        TIMESTAMP,
    )


def test_local_minute_supports_fractional_hour_offsets(check):
    noon = datetime(2024, 1, 1, 12, tzinfo=UTC)
    check(
        lambda ts: local_time.local_minute(ts, "Asia/Kathmandu"), {noon: 45}, TIMESTAMP
    )


def test_calendar_features(check):
    check(
        local_time.weekday_name,
        {20240101: "Mon", 20240229: "Thu", 20240303: "Sun"},
        INT,
    )
    check(
        local_time.month_phase,
        {20240109: 1, 20240110: 3, 20240120: 3, 20240121: 2},
        INT,
    )
    check(local_time.minute_bin, {0: 0, 8: 0, 9: 1, 48: 4, 49: 5, 58: 5, 59: None}, INT)


@pytest.mark.parametrize("buckets", [1, 15, 100, 2**19, 2**31 - 1])
def test_md5_bucket_uses_full_digest(check, buckets):
    texts = ["", "01", " 01", "한글", *map(str, range(300))]
    digests = {
        text: int.from_bytes(hashlib.md5(text.encode()).digest()) for text in texts
    }
    check(
        lambda text: hashing.md5_bucket(text, buckets),
        {text: digest % buckets for text, digest in digests.items()},
    )


def test_hash_columns_distinguishes_null_positions(spark):
    df = frame(
        spark, columns(a=TEXT, b=TEXT), [("x", None), (None, "x"), ("x", ""), ("", "x")]
    )
    assert df.select(hashing.hash_columns(["a", "b"])).distinct().count() == 4


def test_dot_product_matches_for_dense_and_sparse_vectors(spark):
    sparse = vectors.sparse_vector(
        4, lit([1, 3]), vectors.double_array_literal([0.1, 1 / 3])
    )
    dense = array_to_vector(vectors.double_array_literal([0, 0.1, 0, 1 / 3]))
    weights = [5, 10, 7, -3e-20]
    row = (
        spark.range(1)
        .select(sparse, *[vectors.dot(v, weights) for v in (sparse, dense)])
        .first()
    )
    assert tuple(row) == (SparseVector(4, [1, 3], [0.1, 1 / 3]), 1.0, 1.0)
