"""Samples and extracts of the labeled log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickprep.functions.hashing import DEFAULT_SEED
from clickprep.operators import sampling
from clickprep.operators.extract import build_enriched_extract
from clickprep.plans.dimensions import DIMENSIONS, live_geometry
from clickprep.queries.defaults import HISTORY_DAYS
from clickprep.session import run_concurrently
from clickprep.sources.inputs import ParquetFolder, read_input

# Storage metadata columns, which are not attributes of the view itself.
_METADATA_COLUMNS = ("random_sample", "batch_dttm")


def sample_exact_overall(
    spark: SparkSession, folder: str, size: int = 100_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` random rows from the whole labeled log."""
    return sampling.sample_exact(
        read_input(spark, folder, "labeled_history"), size, seed=seed
    )


def sample_exact_per_hour(
    spark: SparkSession, folder: str, size: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` random rows per hour and assign each row a new random key."""
    return sampling.downsample_hours(
        read_input(spark, folder, "labeled_history"), size, seed
    )


def sample_fraction(
    spark: SparkSession,
    folder: str,
    keys: tuple[str, ...] = ("stats_dttm", "stats_minute"),
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return all rows for a deterministic fraction of the sampling keys (default: day and minute)."""
    history_df = read_input(spark, folder, "labeled_history")
    return sampling.sample_by_key(history_df, keys, fraction, seed)


def sample_band(
    spark: SparkSession, folder: str, starts: tuple[float, ...] = (0.25, 0.97)
) -> DataFrame:
    """Return deterministic 5% samples by filtering on ranges of the stored random key."""
    return sampling.sample_bands(read_input(spark, folder, "labeled_history"), starts)


def sample_by_weekday(
    spark: SparkSession,
    folder: str,
    days: tuple[int, int] = HISTORY_DAYS,
    size: int = 10_000,
) -> DataFrame:
    """Sample banner views with an equal quota per weekday, for ``AD`` targeting and for all types."""
    history_df = read_input(spark, folder, "labeled_history")
    band_starts = [weekday / 8 for weekday in range(1, 8)]

    def sample_for_targeting(targeting: str) -> DataFrame:
        sampled_df = sampling.sample_by_weekday(
            history_df, *days, targeting, size, band_starts
        )
        return sampled_df.select(lit(targeting).alias("targeting"), "*").drop(
            *_METADATA_COLUMNS
        )

    return DataFrame.unionByName(
        *run_concurrently(spark, sample_for_targeting, ["AD", sampling.ANY_TARGETING])
    )


def enriched_log(
    spark: SparkSession,
    folder: str,
    days: tuple[int, int] = HISTORY_DAYS,
    size: int = 1_000_000,
    advertisers: bool = True,
    media: bool = True,
    products: bool = True,
) -> DataFrame:
    """Return up to ``size`` rows from a date range, joined with the enabled dimensions."""
    source = ParquetFolder(spark, folder)
    builders = {
        "advertisers": DIMENSIONS["advertiser"].build,
        "geometry": live_geometry,
        "products": DIMENSIONS["product"].build,
    }
    enabled_names = [
        name
        for name, is_enabled in zip(builders, (advertisers, media, products))
        if is_enabled
    ]
    dimension_dfs = run_concurrently(
        spark, lambda name: builders[name](source), enabled_names
    )
    log_df = source.read("labeled_history").drop("pname", *_METADATA_COLUMNS)
    return build_enriched_extract(
        log_df, *days, size=size, **dict(zip(enabled_names, dimension_dfs))
    )
