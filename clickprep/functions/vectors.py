"""Read and build ``pyspark.ml`` vectors with column expressions, without leaving the JVM."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    expr,
    from_json,
    get,
    lit,
    sequence,
    to_json,
    unwrap_udt,
    zip_with,
)

from clickprep import schemas

_SPARSE_TYPE = 0


def active_indices(vector: Column) -> Column:
    """Return the indices of a vector's stored entries, ascending. All other entries are zero."""
    struct = unwrap_udt(vector)
    return coalesce(struct["indices"], sequence(lit(0), F.size(struct["values"]) - 1))


def active_values(vector: Column) -> Column:
    """Return the values at :func:`active_indices`."""
    return unwrap_udt(vector)["values"]


def value_at(indices: Column, values: Column, index: Column | int) -> Column:
    """Return the vector element at ``index``, given the vector's active indices and values."""
    offset = array_position(indices, index).cast("int") - 1
    return coalesce(get(values, offset), lit(0.0))


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip, since Spark cannot cast a struct to a vector."""
    struct = F.struct(
        lit(_SPARSE_TYPE).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = to_json(F.struct(struct.alias("vector")))
    return from_json(vector_json, schemas.columns(vector=VectorUDT()))["vector"]


def double_array_literal(values: Sequence[float]) -> Column:
    """Build an array literal of finite doubles, avoiding one JVM call per value."""
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def dot(vector: Column, weights: Sequence[float]) -> Column:
    """Compute the dot product with constant weights, iterating only over active entries."""
    weight_array = double_array_literal(weights)
    products = zip_with(
        active_indices(vector),
        active_values(vector),
        lambda i, value: weight_array[i] * value,
    )
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
