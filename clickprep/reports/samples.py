"""Summary statistics for the standard samples of the labeled log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, inline, lit, struct, when

from clickprep.operators.labeled_log import label_count_aggs
from clickprep.operators.sampling import is_random_key_between

_BANDS = 20
_MINUTES_PER_SAMPLE = 6


def build_sample_inventory(labeled: DataFrame) -> DataFrame:
    """Report daily rows, positives and time range per 6-minute bucket, per 5% band, and overall.

    A null random key, or one exactly on a band boundary, belongs to no band. A single scan
    aggregates by minute bucket and band, and each sample is rolled up from those partial results.
    """
    random_key = col("random_sample").cast("double")
    band_index = when(random_key.between(0, 1), floor(random_key * _BANDS))
    band = when(
        is_random_key_between(band_index / _BANDS, (band_index + 1) / _BANDS),
        band_index,
    )
    minute_bucket = floor(col("stats_minute") / _MINUTES_PER_SAMPLE)
    partial_aggs = labeled.groupBy(
        "stats_dttm", minute_bucket.alias("minutes"), band.alias("band")
    ).agg(
        *label_count_aggs(),
        F.min("log_dttm").alias("first"),
        F.max("log_dttm").alias("last"),
    )

    def build_sample_id(kind: str, sample_no: Column) -> Column:
        return struct(
            lit(kind).alias("sample_kind"), sample_no.cast("int").alias("sample_no")
        )

    sample_ids = [build_sample_id(kind, col(kind)) for kind in ("minutes", "band")]
    return (
        partial_aggs.select(
            "*", inline(array(*sample_ids, build_sample_id("all", lit(0))))
        )
        .filter(col("sample_no").isNotNull())
        .groupBy("stats_dttm", "sample_kind", "sample_no")
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", "positives")),
            F.min("first").alias("first_event"),
            F.max("last").alias("last_event"),
        )
    )
