"""Encode refined rows as sparse ``pyspark.ml`` vectors."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
)

from clickprep import schemas
from clickprep.functions import vectors
from clickprep.functions.codes import PLATFORMS
from clickprep.functions.hashing import md5_bucket
from clickprep.functions.local_time import WEEKDAY_NAMES
from clickprep.operators.refinement import PIXELS_PER_UNIT


@dataclass(frozen=True)
class OneHotBlock:
    """A one-hot feature block over a fixed vocabulary. Unknown values encode as all zeros."""

    column: str
    values: tuple

    @property
    def size(self) -> int:
        return len(self.values)

    def index(self) -> Column:
        position = array_position(lit(list(self.values)), col(self.column))
        return nullif(position, lit(0)) - 1

    def describe(self) -> dict:
        return {"kind": "one_hot", "values": list(self.values)}


@dataclass(frozen=True)
class HashedBlock:
    """A fixed-size feature hashing block that indexes each value by its MD5 bucket."""

    column: str
    size: int

    def index(self) -> Column:
        return md5_bucket(col(self.column), self.size)

    def describe(self) -> dict:
        return {"kind": "md5_bucket"}


@dataclass(frozen=True)
class FeatureLayout:
    """The layout of a feature vector: categorical blocks, then one index per numeric column.

    ``encoders`` identifies the stored vocabulary that the one-hot values come from, if any.
    """

    blocks: tuple[OneHotBlock | HashedBlock, ...]
    numeric: tuple[str, ...] = ("width", "height", "size_ratio")
    encoders: str = ""

    @property
    def digest(self) -> str:
        """A fingerprint that matches only for layouts with the same feature at every index."""
        return hashlib.sha256(json.dumps(self.describe()).encode()).hexdigest()[:16]

    @property
    def categorical_size(self) -> int:
        return sum(block.size for block in self.blocks)

    @property
    def size(self) -> int:
        return self.categorical_size + len(self.numeric)

    def span(self, column: str) -> range:
        """Return the range of vector indices that a column occupies."""
        start = 0
        for block in self.blocks:
            if block.column == column:
                return range(start, start + block.size)
            start += block.size
        start += self.numeric.index(column)
        return range(start, start + 1)

    def describe(self) -> list[dict]:
        """Return a JSON-serializable layout, sufficient to rebuild a vector outside Spark."""
        specs = {block.column: block.describe() for block in self.blocks}
        specs |= {column: {"kind": "numeric"} for column in self.numeric}
        return [
            {
                "column": name,
                "offset": self.span(name).start,
                "size": len(self.span(name)),
                **spec,
            }
            for name, spec in specs.items()
        ]

    def signature(self, vector: Column) -> Column:
        """Build a compact key for an observed vector: one-hot indices, then pixel width and height."""
        indices = vectors.active_indices(vector)
        values = vectors.active_values(vector)
        one_hot_indices = F.filter(
            indices, lambda idx, i: (idx < self.categorical_size) & (values[i] == 1)
        )
        dims = [
            vectors.value_at(indices, values, self.span(dim).start) * PIXELS_PER_UNIT
            for dim in ("width", "height")
        ]
        pixels = [F.round(dim).cast("long").cast("string") for dim in dims]
        return concat_ws("-", one_hot_indices.cast("array<string>"), *pixels)


# The 284 standard features. One-hot values are sorted ascending, so weekdays are alphabetical.
STANDARD_LAYOUT = FeatureLayout(
    (
        OneHotBlock("month_cate", (1, 2, 3)),
        OneHotBlock("week", tuple(sorted(WEEKDAY_NAMES))),
        OneHotBlock("stats_hh", tuple(range(24))),
        OneHotBlock("pltfom_tp_code", tuple(PLATFORMS)),
        HashedBlock("media_cate_info", 20),
        HashedBlock("script_tp_code", 25),
        HashedBlock("adver_media_hash_key", 100),
        HashedBlock("ctgr_seq_2", 100),
    )
)

# The standard features plus the optional browser and operating-system blocks: 319 in total.
CLIENT_LAYOUT = FeatureLayout(
    (
        *STANDARD_LAYOUT.blocks,
        HashedBlock("browser_code", 20),
        HashedBlock("os_code", 15),
    )
)


def with_features(df: DataFrame, layout: FeatureLayout = STANDARD_LAYOUT) -> DataFrame:
    """Add the ``features`` vector column. The numeric columns must not be null."""
    blocks = [(block.index(), block.size) for block in layout.blocks]
    return assemble_feature_vector(df, blocks, layout.numeric, "features")


def training_set(
    refined_df: DataFrame, layout: FeatureLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Encode refined rows and conform them to :data:`clickprep.schemas.TRAINING_SET`."""
    encoded_df = with_features(refined_df, layout).withColumnRenamed(
        "click_yn", "label"
    )
    return encoded_df.to(schemas.TRAINING_SET)


def assemble_feature_vector(
    df: DataFrame,
    blocks: Sequence[tuple[Column, int]],
    numeric_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a vector column built from one-hot blocks followed by numeric columns.

    Each block is an ``(index, size)`` pair. A null index encodes as all zeros.
    """
    blocks = [(index, size) for index, size in blocks if size > 0]
    if not blocks:
        return df.withColumn(
            output_col, array_to_vector(array(*numeric_cols).cast("array<double>"))
        )

    def to_nominal_col(alias: str, index: Column, size: int) -> Column:
        """Attach cardinality metadata so the encoder does not scan the data to infer it."""
        metadata = {"ml_attr": {"type": "nominal", "num_vals": size}}
        return coalesce(index, lit(size)).alias(alias, metadata=metadata)

    index_cols = [f"_index_{i}" for i in range(len(blocks))]
    one_hot_cols = [f"_block_{i}" for i in range(len(blocks))]
    indexed_df = df.select(
        "*",
        *[to_nominal_col(alias, *block) for alias, block in zip(index_cols, blocks)],
    )
    encoder = OneHotEncoder(
        inputCols=index_cols, outputCols=one_hot_cols, handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[*one_hot_cols, *numeric_cols], outputCol=output_col
    )
    assembled_df = assembler.transform(encoder.fit(indexed_df).transform(indexed_df))
    return assembled_df.select(
        *df.columns, col(output_col).alias(output_col, metadata={})
    )
