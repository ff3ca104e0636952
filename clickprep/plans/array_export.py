"""Export training sets for use outside Spark, as one NumPy archive per version and hour.

``numpy.load("ver_01/2024030520.npz")`` returns the dense features ``x`` and the label column ``y``.
"""

import re
import uuid
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract,
    xxhash64,
)

from clickprep.functions import vectors
from clickprep.functions.local_time import among
from clickprep.operators.copies import get_shuffle_partition_count
from clickprep.operators.joins import lookup
from clickprep.plans.training import Recipe, TrainingStore
from clickprep.session import resolve_hadoop_path, rename_with_overwrite
from clickprep.sources.npz import read_archives, write_archive

MAX_ROWS_PER_FILE = 500_000

_FILE_NAME_PATTERN = r"((\d{8})\d\d)(_\d+)?\.npz"


def export_arrays(
    store: TrainingStore,
    folder: str,
    config: Recipe = Recipe(),
    days: Collection[int] | None = None,
    file_rows: int = MAX_ROWS_PER_FILE,
) -> list[str]:
    """Export each stored hour of ``days`` (default: all) to ``<version>/YYYYMMDDHH.npz``.

    Hours with more than ``file_rows`` rows are split into extra files suffixed ``_1``, ``_2`` and
    so on, each written by a separate task. Returns the names of the non-empty files.

    Files are staged and renamed only after all are complete, so a failed write leaves existing
    files unchanged. A rerun overwrites the files for its hours, replacing any it has no rows for
    with an empty archive. PyArrow writes the files, so it must support the folder's URI scheme.
    """
    store.require_layout(config)
    spark = store.spark
    output_dir = f"{folder.rstrip('/')}/{config.version}"
    training_df = store.load(config.version)
    if days is not None:
        training_df = training_df.filter(among("stats_dttm", days))

    staging_dir = f"{output_dir}/_unfinished-{uuid.uuid4().hex}"
    file_system, staging_path = resolve_hadoop_path(spark, staging_dir)
    file_system.mkdirs(staging_path)
    try:
        staging_uri = staging_path.toUri().toString()
        width = config.layout.size
        temp_files = _write_temp_files(training_df, staging_uri, width, file_rows)
        non_empty_files = sorted(temp_files)
        for stale_name in (
            _list_exported_files(spark, output_dir, days) - temp_files.keys()
        ):
            empty_table = pa.Table.from_batches([], pa.schema({"label": pa.int32()}))
            temp_files[stale_name] = write_archive(staging_uri, empty_table, width)
        for final_name, temp_name in temp_files.items():
            rename_with_overwrite(
                spark, f"{staging_dir}/{temp_name}", f"{output_dir}/{final_name}"
            )
    finally:
        file_system.delete(staging_path, True)
    return non_empty_files


def read_arrays(spark: SparkSession, folder: str, version: str) -> DataFrame:
    """Read a version's exported archives as ``hour_key``, ``features`` and ``label`` columns."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.npz")
    hour_key = regexp_extract("path", f"/{_FILE_NAME_PATTERN}$", 1).alias("hour_key")
    files_df = reader.load(f"{folder.rstrip('/')}/{version}").select(
        hour_key, "content"
    )
    return files_df.filter(col("hour_key") != "").mapInArrow(
        read_archives, "hour_key string, features array<double>, label long"
    )


def _write_temp_files(
    rows: DataFrame, folder: str, width: int, file_rows: int
) -> dict[str, str]:
    """Write the archives and map final names to temp names. Vectors are shuffled in sparse form."""
    keyed_df = rows.select(
        format_string("%08d%02d", "stats_dttm", "stats_hh").alias("hour_key"),
        vectors.active_indices(col("features")).alias("positions"),
        vectors.active_values(col("features")).alias("values"),
        "label",
        # Ids assigned right after a scan are stable on task retry. A content hash can't split duplicates.
        xxhash64(monotonically_increasing_id()).alias("ticket"),
    )
    file_counts_df = keyed_df.groupBy("hour_key").agg(
        ceil(count("*") / file_rows).alias("files")
    )
    part_number = nullif(pmod("ticket", "files"), lit(0))
    file_name = concat(concat_ws("_", "hour_key", part_number), lit(".npz")).alias(
        "name"
    )

    def write_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {"name": group["name"][:1], "draft": [write_archive(folder, group, width)]}
        )

    return dict(
        keyed_df.join(lookup(file_counts_df), "hour_key")
        .select(file_name, "positions", "values", "label")
        .repartition(get_shuffle_partition_count(rows.sparkSession), "name")
        .groupBy("name")
        .applyInArrow(write_group, "name string, draft string")
        .collect()
    )


def _list_exported_files(
    spark: SparkSession, folder: str, days: Collection[int] | None
) -> set[str]:
    file_system, path = resolve_hadoop_path(spark, folder)
    names = (entry.getPath().getName() for entry in file_system.listStatus(path))
    matches = filter(None, (re.fullmatch(_FILE_NAME_PATTERN, name) for name in names))
    return {match[0] for match in matches if days is None or int(match[2]) in days}
