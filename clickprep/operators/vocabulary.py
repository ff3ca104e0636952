"""One-hot encoders whose vocabularies are fitted on data and stored as a table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, lit, row_number, when
from pyspark.sql.types import IntegralType

from clickprep.operators.encoding import (
    STANDARD_LAYOUT,
    FeatureLayout,
    OneHotBlock,
    assemble_feature_vector,
)
from clickprep.operators.joins import build_lookup_with_metrics

ENCODED_COLUMNS = (
    "media_cate_info",
    "script_tp_code",
    "month_cate",
    "week",
    "stats_hh",
    "minute_bins",
    "pltfom_tp_code",
)

# Capped because a layout's values are embedded in every query plan that encodes with it.
_MAX_LAYOUT_VALUES = 10_000


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per ``column_name`` and ``category`` in a single pass."""
    string_df = df.select([col(name).cast("string") for name in columns])
    unpivoted_df = string_df.unpivot(
        [], list(columns), "column_name", "category"
    ).dropna()
    return unpivoted_df.groupBy("column_name", "category").agg(
        count("*").alias("row_count")
    )


def fit_vocabulary(
    df: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS
) -> DataFrame:
    """Assign a zero-based ``category_index`` per column, sorting integers numerically, others as text.

    Intended for low-cardinality code columns. Use a hashed block for high-cardinality columns.
    """
    integer_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, IntegralType)
    ]
    numeric_sort_key = when(
        col("column_name").isin(integer_cols), col("category").try_cast("long")
    )
    window = Window.partitionBy("column_name").orderBy(numeric_sort_key, "category")
    index = (row_number().over(window) - 1).alias("category_index")
    return value_counts(df, columns).select(
        "column_name", "category", index, "row_count"
    )


def build_layout_from_vocabulary(
    vocabulary_df: DataFrame, name: str, base_layout: FeatureLayout = STANDARD_LAYOUT
) -> FeatureLayout:
    """Return ``base_layout`` with each one-hot block rebuilt from its column's fitted vocabulary."""
    value_types = {
        block.column: type(block.values[0])
        for block in base_layout.blocks
        if isinstance(block, OneHotBlock)
    }
    entries = vocabulary_df.filter(col("column_name").isin(*value_types)).take(
        _MAX_LAYOUT_VALUES + 1
    )
    if len(entries) > _MAX_LAYOUT_VALUES:
        raise ValueError(
            f"the encoders {name!r} have too many values; hash such columns instead"
        )
    entries.sort(key=lambda entry: entry.category_index)

    def build_block(column: str) -> OneHotBlock:
        categories = (
            entry.category for entry in entries if entry.column_name == column
        )
        return OneHotBlock(column, tuple(map(value_types[column], categories)))

    blocks = tuple(
        build_block(block.column) if block.column in value_types else block
        for block in base_layout.blocks
    )
    return replace(base_layout, blocks=blocks, encoders=name)


def encode_with_vocabulary(
    df: DataFrame, vocabulary_df: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS
) -> DataFrame:
    """Add an ``encoded`` vector column with a one-hot block per input column.

    Out-of-vocabulary values produce an all-zero block and are counted in ``unknown_values``.
    """
    vocabulary_df, block_sizes = build_lookup_with_metrics(
        vocabulary_df.select("column_name", "category", "category_index"),
        **{name: count_if(col("column_name") == name) for name in columns},
    )
    indexed_df = df
    for name in columns:
        join_keys = {"column_name": lit(name), "category": col(name).cast("string")}
        indexed_df = (
            indexed_df.withColumns(join_keys)
            .join(vocabulary_df, list(join_keys), "left")
            .withColumnRenamed("category_index", f"{name}_index")
        )
    blocks = [(col(f"{name}_index"), block_sizes[name]) for name in columns]
    unknown_count = sum(index.isNull().cast("int") for index, _ in blocks).alias(
        "unknown_values"
    )
    return assemble_feature_vector(indexed_df, blocks, [], "encoded").select(
        *df.columns, "encoded", unknown_count
    )
