"""Migrate labeled views from the legacy table layout to the new one."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickprep import schemas
from clickprep.functions.hashing import DEFAULT_SEED
from clickprep.functions.local_time import among
from clickprep.operators.sampling import with_random_key
from clickprep.sources import layouts
from clickprep.sources.warehouse import AtomicTable

_SEED_PROPERTY_PREFIX = "migration_seed."


def migrate_days(
    spark: SparkSession,
    source_table_name: str,
    target_table_name: str,
    first_day: int,
    last_day: int,
    seed: int = DEFAULT_SEED,
) -> AtomicTable:
    """Copy an inclusive date range, dropping the product name and adding the random key.

    The job is append-only, so existing rows in both tables are never rewritten. Each row's key is
    derived from its values and the seed, so already migrated rows can be detected. A day's seed is
    saved as a table property before its first row is written and reused afterward, so a rerun
    appends only the missing rows, even if called with a different seed.
    """
    target_table = AtomicTable(spark, target_table_name, layouts.LABELED_LOG)
    source_df = spark.table(source_table_name).filter(
        col("stats_dttm").between(first_day, last_day)
    )
    copied_cols = schemas.drop_fields(schemas.LABELED_LOG, "random_sample").names
    days = [day for (day,) in source_df.select("stats_dttm").distinct().collect()]
    keyed_dfs = [
        with_random_key(
            source_df.filter(among("stats_dttm", group_days)).select(copied_cols),
            group_seed,
        )
        for group_seed, group_days in _group_days_by_seed(
            target_table, days, seed
        ).items()
    ]
    pending_df = reduce(DataFrame.union, keyed_dfs).select(schemas.LABELED_LOG.names)
    existing_days = {
        day for day, _ in target_table.partitions() if first_day <= day <= last_day
    }
    if existing_days:
        pending_df = pending_df.exceptAll(
            target_table.read().filter(among("stats_dttm", existing_days))
        )
    target_table.append(pending_df)
    return target_table


def _group_days_by_seed(
    target_table: AtomicTable, days: list[int], seed: int
) -> dict[int, list[int]]:
    properties = target_table.notes()
    seed_by_day = {
        day: int(properties.get(f"{_SEED_PROPERTY_PREFIX}{day}", seed)) for day in days
    }
    target_table.note(
        {
            f"{_SEED_PROPERTY_PREFIX}{day}": day_seed
            for day, day_seed in seed_by_day.items()
        }
    )
    return {
        group_seed: [day for day in days if seed_by_day[day] == group_seed]
        for group_seed in {seed, *seed_by_day.values()}
    }
