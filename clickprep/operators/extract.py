"""Build a size-limited extract of the labeled log, optionally enriched with dimensions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, lit, shiftright

from clickprep.functions.hashing import DEFAULT_SEED
from clickprep.operators.copies import (
    COPY_COUNT_COL,
    COPY_INDEX_COL,
    ROW_HASH_COL,
    collapse,
    repeat,
)
from clickprep.operators.joins import lookup, build_lookup_with_metrics
from clickprep.operators.running import with_exclusive_running_sum
from clickprep.operators.sampling import sample_weighted_rows
from clickprep.session import materialize, run_concurrently

DEFAULT_EXTRACT_ROWS = 1_000_000


def build_enriched_extract(
    labeled: DataFrame,
    first_day: int,
    last_day: int,
    advertisers: DataFrame | None = None,
    geometry: DataFrame | None = None,
    products: DataFrame | None = None,
    size: int = DEFAULT_EXTRACT_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the labeled views in an inclusive date range, joined to the given dimensions.

    Advertisers and slots are inner joined, and products are left joined. If the joins produce more
    than ``size`` rows, a uniform sample of exactly that many is returned. The sample is drawn
    before the joins using only match counts, so attributes are fetched only for the sampled rows.
    """
    all_specs = [
        (advertisers, ["adver_id"], "inner"),
        (geometry, ["media_script_no"], "inner"),
        (products, ["adver_id", "pcode"], "left"),
    ]
    join_specs = [spec for spec in all_specs if spec[0] is not None]
    dims = run_concurrently(
        labeled.sparkSession, lambda spec: _DimensionJoin.prepare(*spec), join_specs
    )

    df = weighted_df = labeled.filter(col("stats_dttm").between(first_day, last_day))
    for dim in dims:
        weighted_df = weighted_df.join(dim.counts, dim.keys, dim.how)
    fanout = math.prod((dim.matches for dim in dims), start=lit(1))

    if (weighted_df.agg(F.sum(fanout)).first()[0] or 0) <= size:
        for dim in dims:
            df = df.join(dim.rows, dim.keys, dim.how)
    else:
        sampled_df = sample_weighted_rows(weighted_df, size, [], seed, weight=fanout)
        df = _resolve_sampled_matches(materialize(sampled_df), dims)
    attribute_cols = [
        name for dim in dims for name in dim.rows.columns if name not in dim.keys
    ]
    return df.select(*labeled.columns, *attribute_cols)


@dataclass(frozen=True)
class _DimensionJoin:
    """A dimension table with its join keys, join type and row count per key."""

    rows: DataFrame
    keys: list[str]
    how: str
    counts: DataFrame
    is_unique: bool

    @classmethod
    def prepare(cls, dim_df: DataFrame, keys: list[str], how: str) -> _DimensionJoin:
        dim_df = lookup(dim_df)
        count_col = f"{keys[-1]}_matches"
        key_counts = dim_df.groupBy(keys).agg(count("*").alias(count_col))
        counts, metrics = build_lookup_with_metrics(key_counts, most=F.max(count_col))
        return cls(dim_df, keys, how, counts, is_unique=metrics["most"] == 1)

    @property
    def matches(self) -> Column:
        """The join fan-out of a log row. Requires the log to be joined with ``counts``."""
        return coalesce(col(self.counts.columns[-1]), lit(1))

    def numbered_for(self, log_df: DataFrame) -> DataFrame:
        """Return the rows referenced by ``log_df``, with a zero-based ``choice`` index per key."""
        matched_df = self.rows.join(
            lookup(log_df.select(self.keys).distinct()), self.keys, "left_semi"
        )
        if self.is_unique:
            return lookup(matched_df.withColumn("choice", lit(0)))
        hash_bucket = shiftright(ROW_HASH_COL, 52)
        collapsed_df = materialize(collapse(matched_df))
        offsets_df = with_exclusive_running_sum(
            collapsed_df,
            self.keys,
            [hash_bucket],
            [ROW_HASH_COL],
            col(COPY_COUNT_COL),
            "before",
        )
        match_index = (col("before") + col(COPY_INDEX_COL)).alias("choice")
        return lookup(repeat(offsets_df).select(*self.rows.columns, match_index))


def _resolve_sampled_matches(
    sampled_df: DataFrame, dims: list[_DimensionJoin]
) -> DataFrame:
    """Join each sampled row to the dimension rows identified by its copy index.

    The copy index is decoded as a mixed-radix number, with one match index per dimension.
    """
    indexed_dfs = run_concurrently(
        sampled_df.sparkSession, lambda dim: dim.numbered_for(sampled_df), dims
    )
    df = sampled_df
    for dim, indexed_df in zip(dims, indexed_dfs):
        match_index = col(COPY_INDEX_COL) % dim.matches
        quotient = call_function("div", col(COPY_INDEX_COL), dim.matches)
        df = df.withColumns({"choice": match_index, COPY_INDEX_COL: quotient})
        df = df.join(indexed_df, [*dim.keys, "choice"], dim.how)
    return df
