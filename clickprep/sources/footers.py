"""Find the min and max of a Parquet column using footer statistics."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, timestamp_micros

from clickprep.schemas import TIMESTAMP, LONG, columns
from clickprep.session import materialize_measured

logger = logging.getLogger(__name__)

_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    # Files without statistics are skipped here and covered by the subsequent scan.
    "spark.sql.files.ignoreCorruptFiles": "true",
}
# Distinguishes epoch units: timestamps after 1973 exceed this in microseconds, but not in
# milliseconds.
_MIN_EPOCH_MICROS = 10**14


def get_column_bounds(table: DataFrame, path: str, column: str) -> DataFrame:
    """Return one row with the ``least`` and ``greatest`` value of a numeric or timestamp column.

    The footers of the files at ``path`` provide candidate bounds, which are verified by scanning
    for rows at or beyond them. Predicate pushdown skips every row group and page in between, so
    data is read only at the bounds and where statistics are missing. The result is correct even
    if a footer is misinterpreted.
    """
    value = col(column)
    min_value = col("least")
    max_value = col("greatest")
    bound_exprs = [F.min(value).alias("least"), F.max(value).alias("greatest")]
    if hints := _get_bound_hints(table, path, column):
        min_hint, max_hint = hints
        bounds_df, metrics = materialize_measured(
            table.filter((value <= min_hint) | (value >= max_hint)).agg(*bound_exprs),
            reached=every((min_value <= min_hint) & (max_value >= max_hint)),
        )
        if metrics["reached"]:
            return bounds_df
    logger.info(
        "%s has no usable statistics for %s, and is scanned whole", path, column
    )
    return table.agg(*bound_exprs)


def read_footer_bounds(table: DataFrame, path: str, column: str) -> DataFrame:
    """Read the footer min and max. Timestamps are read as longs to allow aggregate pushdown."""
    session = table.sparkSession.newSession()
    settings = table.sparkSession.conf.getAll
    fs_settings = {
        key: value for key, value in settings.items() if key.startswith("fs.")
    }
    for key, value in (fs_settings | _AGGREGATE_PUSHDOWN_SETTINGS).items():
        session.conf.set(key, value)
    # Statistics are looked up by position, so the schema has to list every column.
    types = {
        field.name: LONG if field.dataType == TIMESTAMP else field.dataType
        for field in table.schema
    }
    return (
        session.read.schema(columns(**types))
        .parquet(path)
        .agg(F.min(column), F.max(column))
    )


def _get_bound_hints(table: DataFrame, path: str, column: str) -> list[Column]:
    try:
        bounds = list(read_footer_bounds(table, path, column).first())
    except (PySparkException, Py4JJavaError):
        # Fall back to a full scan, which either succeeds or raises the underlying error.
        return []
    if None in bounds:
        return []
    if table.schema[column].dataType != TIMESTAMP:
        return [lit(bound) for bound in bounds]
    bounds_micros = (
        bound if abs(bound) >= _MIN_EPOCH_MICROS else 1000 * bound for bound in bounds
    )
    return [timestamp_micros(lit(bound)) for bound in bounds_micros]
