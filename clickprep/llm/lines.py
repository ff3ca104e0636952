"""Deduplicate lines shared by many documents, such as navigation and footers, entirely in the JVM.

Line hashes are range-partitioned and sorted by document and position. For each shared hash, the
first document in that order keeps its lines and later documents drop them. The result is a
run-length encoded keep bitmap per document, so line text is never shuffled with its hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc_nulls_last,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from clickprep.llm import corpus
from clickprep.operators.copies import get_shuffle_partition_count
from clickprep.session import ScratchTables, materialize

_WHITE_SPACE = " \t\n\v\f\r"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Use 128 bits, because 64-bit line hashes would collide in a large corpus.
_HASH_COLUMNS = ["hash_high", "hash_low"]


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for line deduplication.

    A line counts as shared if its normalized text has at least ``min_chars`` code points and
    appears in at least ``min_documents`` documents.
    """

    min_chars: int = 40
    min_documents: int = 5


def build_keep_bitmaps(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return a keep bitmap per document with dropped lines, keyed by :data:`corpus.DOC_KEY_COLUMNS`.

    ``keep_runs`` lists the zero-based ``start`` and the ``length`` of each run of kept lines.
    Lines are normalized by trimming whitespace and lowercasing ASCII letters. For a shared line,
    all occurrences in the document with the largest ``doc_id`` are kept and the rest are dropped.
    Rows with the same ID count as one document, as do all rows with a null ID, which rank last.
    """
    with ScratchTables(docs.sparkSession, "lines") as scratch:
        hashed_df = scratch.write(_hash_lines(docs, config))
        dropped_df = (
            _find_lines_to_drop(hashed_df, config)
            .groupBy(*corpus.DOC_KEY_COLUMNS, "n_lines")
            .agg(sort_array(collect_set("position")).alias("positions"))
        )
        return materialize(
            dropped_df.select(
                *corpus.DOC_KEY_COLUMNS,
                size("positions").cast("long").alias("n_dropped"),
                _kept_line_runs(col("positions"), col("n_lines")).alias("keep_runs"),
            )
        )


def drop_shared_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and deduplicated ``text`` for each input row.

    Applies the bitmaps from :func:`build_keep_bitmaps`. Null or empty text counts as one empty line.
    """
    joined_df = corpus.select_keyed_texts(docs).join(
        build_keep_bitmaps(docs, config), corpus.DOC_KEY_COLUMNS, "left"
    )
    kept_runs = transform(
        "keep_runs", lambda run: F.slice("lines", run.start + 1, run.length)
    )
    return joined_df.withColumn("lines", _split_lines()).select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        coalesce("n_dropped", lit(0)).alias("n_dropped"),
        array_join(coalesce(flatten(kept_runs), "lines"), "\n").alias("text"),
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    line = col("line")
    # lower() is much faster, but also lowercases non-ASCII letters, so use it only on ASCII lines.
    lowercased = when(octet_length(line) == length(line), lower(line)).otherwise(
        translate(line, _UPPER_CASE, _UPPER_CASE.lower())
    )
    doc_columns = [*corpus.DOC_KEY_COLUMNS, "doc_id", "n_lines"]
    return (
        corpus.select_keyed_texts(docs)
        .withColumn("lines", _split_lines())
        .withColumn("n_lines", size("lines"))
        .select(*doc_columns, posexplode("lines").alias("position", "line"))
        .withColumn("line", btrim(line, lit(_WHITE_SPACE)))
        .filter(length(line) >= config.min_chars)
        .withColumn("line", lowercased)
        .select(
            xxhash64(line).alias("hash_high"),
            xxhash64(lit(1), line).alias("hash_low"),
            *doc_columns,
            "position",
        )
    )


def _find_lines_to_drop(hashed_df: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the line occurrences to drop, ranking in two stages to avoid skew on hot lines.

    The documents for each hash are salted into buckets (``stripe``). Documents ranked after the
    first ``min_documents`` of a bucket always drop the line. Only the top-ranked candidates from
    each bucket are merged into one window partition (``lane``) for the final ranking.
    """
    sort_order = [desc_nulls_last("doc_id"), col("position")]

    def document_rank(partition_column: str) -> Column:
        return dense_rank().over(
            Window.partitionBy(*_HASH_COLUMNS, partition_column).orderBy(sort_order[0])
        )

    candidate_bucket = lit(-1)
    salt = pmod(xxhash64("doc_id"), get_shuffle_partition_count(hashed_df.sparkSession))
    is_candidate = document_rank("stripe") <= max(config.min_documents, 1)
    is_duplicate = (col("rank") > 1) & (col("documents") >= config.min_documents)
    return (
        hashed_df.withColumn("stripe", salt)
        .repartitionByRange(*_HASH_COLUMNS, "stripe")
        .sortWithinPartitions(*_HASH_COLUMNS, "stripe", *sort_order)
        .withColumn(
            "lane", when(is_candidate, candidate_bucket).otherwise(col("stripe"))
        )
        .withColumn("rank", document_rank("lane"))
        .withColumn(
            "documents", F.max("rank").over(Window.partitionBy(*_HASH_COLUMNS, "lane"))
        )
        .filter((col("lane") != candidate_bucket) | is_duplicate)
    )


def _kept_line_runs(dropped_positions: Column, n_lines: Column) -> Column:
    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        lambda prev, end: struct(
            (prev + 1).alias("start"), (end - prev - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run.length > 0)
