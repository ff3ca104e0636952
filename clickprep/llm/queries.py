"""Predefined queries that run each corpus operator on the tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    row_number,
    sha2,
    size,
)

from clickprep.llm import (
    decontamination,
    licenses,
    lines,
    mixing,
    near_duplicates,
    quality,
    repeat_groups,
    repeats,
    sharding,
    token_files,
    vector_search,
)
from clickprep.llm.corpus import read_table
from clickprep.session import make_scratch_path

SHARDS = sharding.shard_names(64)
TOKEN_LAYOUT = token_files.TokenLayout("word_bpe_49k.json", end_id=1)


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels from exact phrase (base) and template matches."""
    return licenses.scan_licenses(read_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        array_join(array_sort(array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        size("matches").cast("long").alias("n_matches"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a passage from the ``benchmark`` table, with the matched items."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.flag_leaks(read_table(spark, sf_dir), benchmark)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to 64 shards and read back each document's shard assignment."""
    sharded = sharding.assign_shards(read_table(spark, sf_dir), SHARDS)
    stored = sharding.write_shards(sharded, make_scratch_path(spark, "shards"))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return stored.select("doc_id", "shard", n_bytes.alias("n_bytes"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    clusters = near_duplicates.cluster_near_duplicates(read_table(spark, sf_dir))
    return clusters.select("doc_id", "class_id", "class_size", "keep")


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate substrings of at least 200 bytes."""
    return repeats.remove_repeats(read_table(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def maximal_repeat_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all occurrences of every maximal repeat of at least 200 bytes."""
    return repeat_groups.repeat_groups(read_table(spark, sf_dir))


def texts_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after deduplicating long lines shared by five or more documents."""
    return lines.drop_shared_lines(read_table(spark, sf_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources, ordered by name with nulls last."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().withColumn("weight", position % 3 + 1)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    docs = read_table(spark, sf_dir)
    return mixing.compute_mix_counts(docs, round_robin_weights(docs))


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as token files and read back each document's offset and checksum."""
    output_dir = make_scratch_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, sf_dir), output_dir, TOKEN_LAYOUT)
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word counts, tokenizer fertility and quality filter result."""
    return quality.evaluate_quality(read_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "script",
        "chars_per_token",
        "byte_share",
        "token_entropy",
    )


def embedding_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest ``embeddings`` by inner product for each ``vec_id`` divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return vector_search.find_nearest_neighbors(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0)
    )
