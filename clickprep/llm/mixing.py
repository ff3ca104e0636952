"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size first contributes two full copies of every document.
The remainder is sampled without replacement up to a fixed word budget. Each document gets an
inclusion probability proportional to its sampling weight and is ranked by its random odds divided
by its inclusion odds. The sample is the prefix of that ranking whose word count is closest to the
budget.

The sampling plan is computed from one row of statistics per document and reduces to one cutoff
rank per source. It is applied with a lookup join, so no text is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log,
    log1p,
    log2,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from clickprep.llm import corpus
from clickprep.operators.joins import broadcast_if_small, lookup
from clickprep.operators.running import with_exclusive_running_sum
from clickprep.session import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for the mix.

    The mix contains ``share`` times the corpus word count, with at most ``max_copies`` copies of
    any document. ``preference`` names a sampling weight column, such as a quality score. The
    probability of an extra copy is proportional to it; null and negative values count as zero. If
    unset, the sampling weight is the log of the word count, which favors full articles over
    fragments.
    """

    share: float = 1.0
    max_copies: int = 3
    preference: str | None = None
    seed: int = 0


def compute_mix_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each document's word count, source size and target, and sampled words and copies.

    ``weights`` has ``source`` and ``weight`` columns. Null is treated as a regular source, and
    sources without a positive weight contribute nothing. If ``max_copies`` caps a source, its
    shortfall is redistributed to the others by weight. The sampled word count differs from the
    target by at most half the size of the document at the cutoff. Rows with equal rank, such as
    duplicates, count as one document at the cutoff and get the same number of copies. Null and
    empty texts have ``size`` 0. The result is deterministic for a given seed, regardless of row
    order or partitioning.
    """
    doc_stats_df = materialize(
        docs.select(corpus.doc_id(), "source", *_sampling_columns(config))
    )
    return doc_stats_df.join(
        _build_source_plans(doc_stats_df, weights, config), "source_key"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * _num_copies()).alias("taken"),
        _num_copies().alias("copies"),
        "source",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each document, with all its columns, by its count from :func:`compute_mix_counts`."""
    plans_df = _build_source_plans(
        materialize(docs.select(_sampling_columns(config))), weights, config
    )
    joined_df = docs.select(*_sampling_columns(config), corpus.row_as_struct()).join(
        plans_df, "source_key"
    )
    exploded_copies = explode(array_repeat(lit(0), _num_copies().cast("int")))
    return joined_df.select("row", exploded_copies).select("row.*")


def _source_join_key() -> Column:
    """Return a null-safe join key for the source."""
    prefixed_source = concat(lit("="), col("source").cast("string"))
    return coalesce(prefixed_source, lit("")).alias("source_key")


def _sampling_columns(config: MixConfig) -> list[Column]:
    hash_bits = shiftrightunsigned(
        xxhash64(lit(config.seed), corpus.doc_id(), corpus.text()), 12
    )
    explicit_weight = lit(None)
    if config.preference:
        explicit_weight = greatest(
            nanvl(col(config.preference).cast("double"), lit(0)), lit(0)
        )
    return [
        _source_join_key(),
        regexp_count(corpus.text(), lit(_WORD_PATTERN)).cast("long").alias("size"),
        ((hash_bits + 0.5) / 2**52).alias("uniform"),
        explicit_weight.cast("double").alias("stated_preference"),
    ]


def _sampling_weight() -> Column:
    return coalesce("stated_preference", log2(col("size") + 2))


def _sampling_rank() -> Column:
    """Return log(random odds / inclusion odds), or null if the inclusion probability is zero."""

    def log_odds(probability: Column) -> Column:
        return log(probability) - log1p(-probability)

    # Clamp just below 1 so that documents with certain inclusion still have a relative order.
    inclusion_prob = least(
        _sampling_weight() * col("chance_per_preference"), lit(1 - 1e-15)
    )
    return log_odds(col("uniform")) - log_odds(inclusion_prob)


def _num_copies() -> Column:
    return col("whole_copies") + when(_sampling_rank() <= col("cutoff"), 1).otherwise(0)


def _build_source_plans(
    doc_stats_df: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per source with the columns required by :func:`_num_copies`."""
    targets_df = materialize(_compute_source_targets(doc_stats_df, weights, config))
    # Split the ranks into about sqrt(documents) buckets so that no task sorts an entire source.
    rank_bucket = floor(_sampling_rank() * sqrt("documents") / 8)
    ranked_df = materialize(
        doc_stats_df.join(broadcast_if_small(targets_df), "source_key")
        .filter(_sampling_rank().isNotNull())
        .groupBy(
            "source_key",
            "rest",
            rank_bucket.alias("stretch"),
            _sampling_rank().alias("rank"),
        )
        .agg(F.sum("size").alias("size"))
    )
    cutoffs_df = (
        with_exclusive_running_sum(
            ranked_df, ["source_key"], [col("stretch")], ["rank"], col("size"), "before"
        )
        .filter(col("before") + col("size") / 2 <= col("rest"))
        .groupBy("source_key")
        .agg(F.max("rank").alias("cutoff"))
    )
    return lookup(targets_df.join(cutoffs_df, "source_key", "left"))


def _compute_source_targets(
    doc_stats_df: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    source_weights_df = (
        weights.filter((col("weight") > 0) & ~isnan("weight"))
        .groupBy(_source_join_key())
        .agg(F.sum(col("weight").cast("double")).alias("weight"))
    )
    sources_df = (
        doc_stats_df.groupBy("source_key")
        .agg(
            count("*").alias("documents"),
            F.sum("size").alias("source_size"),
            # Sum as decimal so that the result does not depend on row order.
            F.sum((col("size") * _sampling_weight()).cast("decimal(38,9)")).alias(
                "preferred"
            ),
        )
        .join(source_weights_df, "source_key", "left")
    )

    # Water-filling: sources saturate in order of capacity / weight. Assuming the first k are
    # saturated gives a lower bound on words per unit weight for the rest; the largest is tight.
    size = col("source_size")
    weight = col("weight")
    capacity = when(weight.isNotNull(), config.max_copies * size).otherwise(0)
    saturation_order = Window.orderBy(capacity / weight, "source_key")
    running_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = (
        config.share * F.sum(size).over(full_window)
        - F.sum(capacity).over(running_window)
        + capacity
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    words_per_weight = F.max("bound").over(full_window)
    whole_copies = coalesce(floor(try_divide("target", size)), lit(0))
    inclusion_scale = try_divide("rest", col("preferred").cast("double"))
    return (
        sources_df.withColumn("bound", try_divide(remaining_words, remaining_weight))
        .withColumn("target", least(capacity, words_per_weight * weight))
        .withColumns(
            {"whole_copies": whole_copies, "rest": col("target") - whole_copies * size}
        )
        .withColumn("chance_per_preference", coalesce(inclusion_scale, lit(0.0)))
        .drop("weight", "preferred", "bound")
    )
