"""Read documents, derive their join keys, and filter them by separately computed key sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from clickprep.operators.joins import lookup
from clickprep.sources.inputs import ParquetFolder

# Document join key: never null, and equal only for rows with the same id and text.
DOC_KEY_COLUMNS = ["id_key", "text_key"]
DOC_KEY_SCHEMA = "id_key long, text_key long"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read ``<name>.parquet`` from ``folder`` using its stored schema."""
    return ParquetFolder(spark, folder).read_as_stored(name)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the text column, with nulls as empty and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def key_columns() -> list[Column]:
    """Return the expressions that compute :data:`DOC_KEY_COLUMNS`."""
    return [
        coalesce(doc_id(), lit(0)).alias("id_key"),
        xxhash64(text(), doc_id().isNull()).alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the :data:`DOC_KEY_COLUMNS`, ``doc_id`` and ``text`` of each document."""
    return docs.select(*key_columns(), doc_id(), text())


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def filter_by_keys(docs: DataFrame, keys: DataFrame, *, listed: bool) -> DataFrame:
    """Semi-join ``docs`` to ``keys`` on :data:`DOC_KEY_COLUMNS`, or anti-join if not ``listed``.

    The document text is shuffled only if the measured size of ``keys`` is too large to broadcast.
    """
    keyed_docs = docs.select(*key_columns(), row_as_struct())
    return keyed_docs.join(
        lookup(keys.select(DOC_KEY_COLUMNS)),
        DOC_KEY_COLUMNS,
        "semi" if listed else "anti",
    ).select("row.*")
