"""Deterministic sampling. A seed selects the same rows for any input order or partitioning."""

import math
import random
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    raise_error,
    sequence,
    when,
)

from clickprep.functions.addresses import clean_ip
from clickprep.functions.codes import BANNER_FORMAT
from clickprep.functions.hashing import (
    DEFAULT_SEED,
    hash_columns,
    uniform,
    uniform_float,
)
from clickprep.functions.local_time import iso_weekday, local_day
from clickprep.hours import DEFAULT_ZONE, HOUR_COLUMNS
from clickprep.operators.copies import (
    COPY_COUNT_COL,
    COPY_INDEX_COL,
    ROW_HASH_COL,
    collapse,
    repeat,
)
from clickprep.operators.joins import broadcast_if_small, build_lookup_with_metrics
from clickprep.session import materialize

DEFAULT_BAND_WIDTH = 0.05
WEEKDAY_SAMPLE_ROWS = 10_000
ANY_TARGETING = "ALL"

# Each chunk has at most one expected hit. Exceeding this limit (probability 1e-36) raises an error.
_HITS_PER_CHUNK = 32


def random_key(seed: int) -> Column:
    """Return the uniform random key stored for a row copy, independent of sample selection."""
    return uniform_float(seed, "random key", ROW_HASH_COL, COPY_INDEX_COL)


def with_random_key(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a ``random_sample`` column. Duplicate rows get independent values."""
    return repeat(collapse(rows)).select(
        *rows.columns, random_key(seed).alias("random_sample")
    )


def sample_exact(
    rows: DataFrame, size: int, groups: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample ``size`` rows per group without replacement. Smaller groups are kept whole."""
    if rows.groupBy(*groups).count().filter(col("count") > size).isEmpty():
        return rows
    return sample_weighted_rows(rows, size, groups, seed).select(rows.columns)


def downsample_hours(
    labeled: DataFrame, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` labeled rows per hour and regenerate their ``random_sample`` values."""
    sampled_df = sample_weighted_rows(labeled, size, HOUR_COLUMNS, seed)
    return sampled_df.withColumn("random_sample", random_key(seed)).drop(
        ROW_HASH_COL, COPY_INDEX_COL
    )


def sample_by_key(
    rows: DataFrame, keys: Sequence[str], fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all rows for a random fraction of the keys. A larger fraction yields a superset."""
    return rows.filter(uniform(seed, "key sample", hash_columns(keys)) < fraction)


def is_in_band(start: Column, width: float = DEFAULT_BAND_WIDTH) -> Column:
    """Check whether the stored random key is strictly inside a band. Bands do not wrap around."""
    return is_random_key_between(start, start + width)


def is_random_key_between(low: Column | float, high: Column | float) -> Column:
    """Check whether the stored random key is strictly between two doubles. Nulls never match."""
    key = col("random_sample").cast("double")
    return (key > low) & (key < high)


def is_in_any_band(
    starts: Sequence[float], width: float = DEFAULT_BAND_WIDTH
) -> Column:
    """Check whether the key is in any band. Literal bounds allow Parquet page-level pushdown."""
    return reduce(or_, (is_in_band(lit(start), width) for start in starts), lit(False))


def read_sample(
    labeled: DataFrame,
    minutes: range | None = None,
    band: tuple[float, float] | None = None,
) -> DataFrame:
    """Filter to a range of ``minutes`` in every hour, a ``band`` of random keys, or both.

    If the table is sorted in sampling order, the scan skips most non-matching rows.
    """
    if minutes is not None:
        labeled = labeled.filter(
            col("stats_minute").between(minutes.start, minutes.stop - 1)
        )
    return labeled if band is None else labeled.filter(is_random_key_between(*band))


def sample_bands(
    labeled: DataFrame, starts: Sequence[float], width: float = DEFAULT_BAND_WIDTH
) -> DataFrame:
    """Return the rows of every band in a single scan, with ``band_start`` as the first column."""
    band_start_col = explode(lit(list(starts))).alias("band_start")
    exploded_df = labeled.filter(is_in_any_band(starts, width)).select(
        band_start_col, "*"
    )
    return exploded_df.filter(is_in_band(col("band_start"), width))


def sample_by_weekday(
    labeled: DataFrame,
    first_day: int,
    last_day: int,
    targeting: str = "AD",
    size: int = WEEKDAY_SAMPLE_ROWS,
    band_starts: Sequence[float] | None = None,
    minute_share: float = 0.1,
    zone: str = DEFAULT_ZONE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to ``size // 7`` banner views per ``weekday``. Unused quota is not redistributed.

    To limit I/O, only the first ``minute_share`` of each hour and one band of the stored key per
    weekday are scanned. ``band_starts`` is ordered Monday to Sunday and is generated from the
    seed if omitted. Targeting ``'ALL'`` includes every targeting type.
    """
    if band_starts is None:
        rng = random.Random(seed)
        band_starts = [rng.random() for _ in range(7)]
    if len(band_starts) != 7:
        raise ValueError("band_starts needs one value for each weekday")
    candidates_df = (
        labeled.filter(col("stats_dttm").between(first_day, last_day))
        .filter(col("advrts_prdt_code") == BANNER_FORMAT)
        .filter(col("stats_minute") < round(60 * minute_share))
        .filter(is_in_any_band(band_starts))
        .select(iso_weekday(local_day(col("log_dttm"), zone)).alias("weekday"), "*")
        .filter(is_in_band(element_at(lit(list(band_starts)), col("weekday"))))
    )
    if targeting != ANY_TARGETING:
        candidates_df = candidates_df.filter(col("advrts_tp_code") == targeting)
    sampled_df = sample_exact(materialize(candidates_df), size // 7, ["weekday"], seed)
    return sampled_df.withColumn("remote_ip", clean_ip(col("remote_ip")))


def sample_weighted_rows(
    rows: DataFrame,
    size: int,
    groups: Sequence[str],
    seed: int,
    weight: Column | None = None,
) -> DataFrame:
    """Apply :func:`draw_copies` to unaggregated rows, each representing ``weight`` copies.

    Only 128-bit row hashes are shuffled. A second scan fetches the sampled rows.
    """
    hash_cols = [ROW_HASH_COL, "_second_hash"]
    hashed_df = rows.withColumns(
        {name: hash_columns(rows.columns, salt) for salt, name in enumerate(hash_cols)}
    )
    copy_count = count("*") if weight is None else F.sum(weight)
    grouped = hashed_df.groupBy(hash_columns(groups).alias("_group"), *hash_cols)
    counts_df = materialize(grouped.agg(copy_count.alias(COPY_COUNT_COL)))
    sampled_df = materialize(
        draw_copies(counts_df, size, "_group", seed).select(*hash_cols, COPY_INDEX_COL)
    )
    sampled_hashes_df = broadcast_if_small(sampled_df.select(ROW_HASH_COL))
    matched_df = hashed_df.join(sampled_hashes_df, ROW_HASH_COL, "left_semi").distinct()
    return matched_df.join(broadcast_if_small(sampled_df), hash_cols).select(
        *rows.columns, ROW_HASH_COL, COPY_INDEX_COL
    )


def draw_copies(counted: DataFrame, size: int, group: str, seed: int) -> DataFrame:
    """Uniformly sample exactly ``size`` rows per ``group`` from ``repeat(counted)``.

    This avoids expanding the repeated rows or sorting a whole group (Meng, 2013). Each copy gets
    a uniform random score (``_ticket``), and the ``size`` lowest scores are selected. The group
    total gives a close estimate of the cutoff: scores well above it are never generated, scores
    well below it are only counted, and only the roughly ``20 * sqrt(size)`` in between are ranked
    to find the exact cutoff.

    The group must not be null. ``counted`` is read several times, so it should be materialized.
    """
    if size == 0:
        return repeat(counted).limit(0)
    total = col("_total")
    oversized_groups_df, oversized_metrics = build_lookup_with_metrics(
        counted.groupBy(group)
        .agg(F.sum(COPY_COUNT_COL).alias("_total"))
        .filter(total > size),
        groups=count("*"),
    )
    if oversized_metrics["groups"] == 0:
        return repeat(counted)

    margin = _margin(size)

    def score_candidates(totals_df: DataFrame) -> DataFrame:
        rate = least((size + margin) / total, lit(1.0))
        candidates_df = _bernoulli_sample_copies(
            counted.join(totals_df, group).withColumn("_rate", rate), seed
        )
        score = col("_rate") * uniform(seed, "ticket", ROW_HASH_COL, COPY_INDEX_COL)
        return candidates_df.withColumn("_ticket", score)

    candidate_cutoff = greatest("_ticket", (size - margin) / total).alias("_cut")
    cutoffs_df, cutoff_metrics = build_lookup_with_metrics(
        score_candidates(oversized_groups_df)
        .groupBy(group, "_total", candidate_cutoff)
        .count()
        .withColumn(
            "count", F.sum("count").over(Window.partitionBy(group).orderBy("_cut"))
        )
        .filter(col("count") == size)
        .drop("count"),
        groups=count("*"),
    )
    selected_df = score_candidates(cutoffs_df).filter(col("_ticket") <= col("_cut"))
    small_groups_df = repeat(counted.join(oversized_groups_df, group, "left_anti"))
    sampled_df = selected_df.select(*counted.columns, COPY_INDEX_COL).unionByName(
        small_groups_df
    )
    if cutoff_metrics == oversized_metrics:
        return sampled_df

    # Resample groups whose cutoff fell outside the margin or between two tied scores.
    retry_df = counted.join(oversized_groups_df, group, "left_semi").join(
        cutoffs_df, group, "left_anti"
    )
    return sampled_df.unionByName(
        draw_copies(materialize(retry_df), size, group, seed + 1)
    )


def _margin(size: int) -> float:
    """Return a margin of ten standard deviations. The cutoff exceeds it with probability < 1e-15."""
    return 10 * math.sqrt(size) + 100


def _bernoulli_sample_copies(df: DataFrame, seed: int) -> DataFrame:
    """Sample each copy independently with probability ``_rate``, in time linear in the sample size.

    Gaps between hits are geometrically distributed, so unsampled copies are skipped. Each row is
    split into chunks with one expected hit, so a row with billions of copies runs in parallel.
    """
    rate = col("_rate")
    chunk_size = col("_span")
    chunk_length = col("_length")

    def sample_gap(step: Column) -> Column:
        random_value = uniform(seed, "gap", ROW_HASH_COL, "_chunk", step)
        return when(rate < 1, floor(log1p(-random_value) / log1p(-rate))).otherwise(0)

    def append_next_offset(offsets: Column, step: Column) -> Column:
        last_offset = element_at(offsets, -1)
        return when(
            last_offset < chunk_length,
            array_append(offsets, last_offset + 1 + sample_gap(step)),
        ).otherwise(offsets)

    def check_overflow(offsets: Column) -> Column:
        overflow_error = raise_error(
            "a chunk of copies has too many hits; use another seed"
        )
        return when(element_at(offsets, -1) >= chunk_length, offsets).otherwise(
            overflow_error
        )

    chunk_sizes_df = df.withColumn("_span", floor(1 / rate))
    chunk_counts_df = chunk_sizes_df.withColumn(
        "_chunks", expr(f"({COPY_COUNT_COL} + _span - 1) DIV _span")
    )
    chunk_start = col("_chunk") * chunk_size
    chunks_df = (
        repeat(chunk_counts_df, count="_chunks", index="_chunk")
        .withColumns(
            {
                "_length": least(chunk_size, col(COPY_COUNT_COL) - chunk_start),
                "_pick": sample_gap(lit(0)),
            }
        )
        .filter(col("_pick") < chunk_length)
    )
    steps = sequence(lit(1), least(chunk_length, lit(_HITS_PER_CHUNK)).cast("int"))
    offsets = when(chunk_length == 1, array("_pick")).otherwise(
        aggregate(steps, array("_pick"), append_next_offset, check_overflow)
    )
    return (
        chunks_df.withColumn("_offset", explode(offsets))
        .filter(col("_offset") < chunk_length)
        .withColumn(COPY_INDEX_COL, chunk_start + col("_offset"))
    )
