"""Jobs that write training sets and fitted encoders. Sets are partitioned by version and hour."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickprep import schemas
from clickprep.functions.hashing import DEFAULT_SEED
from clickprep.functions.local_time import hour_partition_filter
from clickprep.hours import HOUR_COLUMNS, Hour, hour_range
from clickprep.operators.encoding import STANDARD_LAYOUT, FeatureLayout, training_set
from clickprep.operators.enrichment import DimensionLookups
from clickprep.operators.events import find_hours_with_events
from clickprep.operators.labeling import LabelRules
from clickprep.operators.refinement import (
    DEFAULT_TARGETING,
    LOG_COLUMNS,
    MIN_ENVIRONMENT_ROWS,
    refine,
)
from clickprep.operators.resampling import oversample, remove_tomek_links
from clickprep.operators.sampling import sample_exact
from clickprep.operators.vocabulary import fit_vocabulary, build_layout_from_vocabulary
from clickprep.plans.dimensions import (
    DIMENSIONS,
    TRAINING_DIMENSIONS,
    DEFAULT_DIMENSIONS,
    STATS_TABLE,
    copy_stats,
    refresh_snapshots,
    load_snapshot_dimensions,
)
from clickprep.plans.labeling import label_hours
from clickprep.session import materialize, run_concurrently
from clickprep.sources import layouts
from clickprep.sources.inputs import Source
from clickprep.sources.warehouse import AtomicTable

DEFAULT_VERSION = "ver_01"
BALANCED_SAMPLE_ROWS = 100_000

# Tables that the end-to-end pipeline keeps in its database, alongside the dimension snapshots.
LABELED_TABLE = "labeled_log"
TRAINING_TABLE = "training_sets"
VOCABULARY_TABLE = "vocabularies"


@dataclass(frozen=True)
class Recipe:
    """Configuration for one training set version. ``start_hour`` applies to every day."""

    version: str = DEFAULT_VERSION
    targeting: str = DEFAULT_TARGETING
    start_hour: int = 0
    min_environment_rows: int = MIN_ENVIRONMENT_ROWS
    layout: FeatureLayout = STANDARD_LAYOUT
    even_minute_bins: bool = False

    def refine(
        self,
        labeled: DataFrame,
        dimensions: DimensionLookups,
        groups: Sequence[str] = HOUR_COLUMNS,
    ) -> DataFrame:
        """Return cleaned model inputs for the labeled views that this version trains on."""
        eligible_df = labeled.filter(col("stats_hh") >= self.start_hour)
        min_rows = self.min_environment_rows
        return refine(
            eligible_df,
            dimensions,
            self.targeting,
            min_rows,
            groups,
            self.even_minute_bins,
        )


class TrainingStore(AtomicTable):
    """Features and labels partitioned by version and hour. ``features`` is ready for ``pyspark.ml``."""

    def __init__(self, spark: SparkSession, name: str, create: bool = True) -> None:
        super().__init__(spark, name, layouts.TRAINING_SETS, create)

    def hours(self, version: str) -> set[Hour]:
        return {
            Hour(day, hh)
            for stored_version, day, hh in self.partitions()
            if stored_version == version
        }

    def load(self, version: str) -> DataFrame:
        return self.read().filter(col("version") == version).drop("version")

    def require_layout(self, config: Recipe) -> None:
        """Raise if the configured version was built with a different feature layout."""
        if self.notes().get(f"layout.{config.version}") not in (
            None,
            config.layout.digest,
        ):
            raise ValueError(
                f"version {config.version!r} was built with other encoders"
            )

    def save(
        self, training: DataFrame, version: str, hours: Collection[Hour] | None = None
    ) -> None:
        """Overwrite the given hours of a version (default: all) with ``training``."""
        self.replace(
            training.to(schemas.TRAINING_SET).withColumn("version", lit(version)),
            scope=lambda partition: partition[0] == version
            and (hours is None or partition[1:] in hours),
        )


def build_hours(
    labeled: DataFrame,
    dimensions: DimensionLookups,
    table: str,
    config: Recipe = Recipe(),
    hours: Collection[Hour] | None = None,
) -> TrainingStore:
    """Build the given hours of a version (default: all), leaving other partitions untouched.

    Each hour's training set depends only on that hour's rows, so hours can be built together or
    individually. Changing a version's feature layout requires rebuilding all of its hours.
    """
    store = TrainingStore(labeled.sparkSession, table)
    if hours is not None:
        labeled = labeled.filter(hour_partition_filter(hours))
        if store.hours(config.version).difference(hours):
            store.require_layout(config)
    refined_df = config.refine(labeled, dimensions)
    store.save(training_set(refined_df, config.layout), config.version, hours)
    store.note({f"layout.{config.version}": config.layout.digest})
    return store


def build_training_days(
    labeled: DataFrame,
    dimensions: DimensionLookups,
    table: str,
    first_day: int,
    last_day: int,
    config: Recipe = Recipe(),
    only_missing: bool = False,
) -> TrainingStore:
    """Build an inclusive range of days. ``only_missing`` resumes a run, skipping completed hours."""
    hours = set(hour_range(first_day, last_day, config.start_hour))
    if only_missing:
        hours -= TrainingStore(labeled.sparkSession, table).hours(config.version)
    return build_hours(labeled, dimensions, table, config, hours)


def build_from_raw_log(
    log_df: DataFrame,
    source: Source,
    database: str,
    run_time: datetime,
    rules: LabelRules = LabelRules(),
    config: Recipe = Recipe(),
    hours: Collection[Hour] | None = None,
    snapshots: Sequence[str] = TRAINING_DIMENSIONS,
) -> TrainingStore:
    """Run the end-to-end pipeline: label the log, refresh the snapshots and build training sets.

    Every stage is idempotent, so an interrupted run is safe to retry. If an hour's events no longer
    produce any labeled rows, its training set is deleted too.
    """
    spark = log_df.sparkSession
    labeled_table = f"{database}.{LABELED_TABLE}"
    load_hour = Hour.containing(run_time, rules.zone).key
    stages = [
        lambda: label_hours(log_df, labeled_table, run_time, rules, hours),
        lambda: refresh_snapshots(source, database, load_hour, snapshots),
    ]
    labeled_hours, _ = run_concurrently(spark, lambda stage: stage(), stages)
    labeled = AtomicTable(spark, labeled_table, layouts.LABELED_LOG).read()
    store = TrainingStore(spark, f"{database}.{TRAINING_TABLE}")
    other_hours = store.hours(config.version) - labeled_hours
    stale_hours = find_hours_with_events(
        log_df, other_hours if hours is None else other_hours & set(hours), rules.zone
    )
    dimensions = load_snapshot_dimensions(spark, database)
    return build_hours(
        labeled, dimensions, store.name, config, labeled_hours | stale_hours
    )


def fill_warehouse(
    source: Source,
    database: str,
    run_time: datetime,
    billing_days: tuple[int, int],
    rules: LabelRules = LabelRules(),
    config: Recipe = Recipe(),
    hours: Collection[Hour] | None = None,
) -> None:
    """Run :func:`build_from_raw_log` with all default snapshots, and copy the billing statistics.

    All inputs are opened up front, so a missing source, table or column fails the run before any
    table is modified.
    """
    for name in {
        name for snapshot in DEFAULT_DIMENSIONS for name in DIMENSIONS[snapshot].inputs
    }:
        source.read(name)
    log_df = source.read("ad_log")
    stats_df = source.read("hourly_stats")
    stages = [
        lambda: build_from_raw_log(
            log_df, source, database, run_time, rules, config, hours, DEFAULT_DIMENSIONS
        ),
        lambda: copy_stats(stats_df, f"{database}.{STATS_TABLE}", *billing_days),
    ]
    run_concurrently(source.spark, lambda stage: stage(), stages)


def rebalance(
    store: TrainingStore, config: Recipe, version: str, seed: int = DEFAULT_SEED
) -> None:
    """Oversample each hour of ``config.version``, remove Tomek links and save as ``version``."""
    balanced_df = oversample(store.load(config.version), config.layout, seed=seed)
    store.save(remove_tomek_links(balanced_df, config.layout), version)


def build_balanced_sample(
    labeled: DataFrame,
    dimensions: DimensionLookups,
    table: str,
    config: Recipe = Recipe(),
    size: int = BALANCED_SAMPLE_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample and encode ``size`` labeled rows, oversample the minority class and remove Tomek links.

    The sample is too sparse to process per hour, so rare-environment counts and the neighbor search
    run over the whole sample. The result is saved as version ``<version>_sample``, then read back
    and returned.
    """
    eligible_df = labeled.filter(
        (col("advrts_tp_code") == config.targeting)
        & (col("stats_hh") >= config.start_hour)
    )
    sample_df = materialize(
        sample_exact(eligible_df.select(*LOG_COLUMNS), size, seed=seed)
    )
    refined_df = config.refine(sample_df, dimensions, groups=())
    balanced_df = oversample(
        training_set(refined_df, config.layout), config.layout, groups=(), seed=seed
    )
    store = TrainingStore(labeled.sparkSession, table)
    version = f"{config.version}_sample"
    store.save(remove_tomek_links(balanced_df, config.layout, groups=()), version)
    return store.load(version)


def save_vocabulary(
    refined_df: DataFrame, table: str, version: str = DEFAULT_VERSION
) -> None:
    """Fit the categorical encoders and save their vocabularies under ``version``."""
    vocabulary_df = fit_vocabulary(refined_df).withColumn("version", lit(version))
    vocabulary_table = AtomicTable(refined_df.sparkSession, table, layouts.VOCABULARIES)
    vocabulary_table.replace(
        vocabulary_df, scope=lambda partition: partition == (version,)
    )
    vocabulary_table.note({f"fitted.{version}": True})


def load_vocabulary(
    spark: SparkSession, table: str, version: str = DEFAULT_VERSION
) -> DataFrame:
    vocabulary_table = AtomicTable(spark, table, layouts.VOCABULARIES, create=False)
    if (
        f"fitted.{version}" not in vocabulary_table.notes()
        and (version,) not in vocabulary_table.partitions()
    ):
        raise KeyError(f"{table} holds no encoders named {version!r}")
    return vocabulary_table.read().filter(col("version") == version).drop("version")


def load_layout(
    spark: SparkSession, table: str, version: str, base: FeatureLayout = STANDARD_LAYOUT
) -> FeatureLayout:
    """Return a feature layout whose one-hot blocks are built from the saved vocabulary."""
    return build_layout_from_vocabulary(
        load_vocabulary(spark, table, version), version, base
    )
