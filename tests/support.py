"""Test data builders and helpers for comparing results against DuckDB."""

import os
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import datetime
from decimal import Decimal
from itertools import count, takewhile
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from clickprep import schemas
from clickprep.queries.defaults import LOCAL_TZ

DAY = 20240305


def at(time: str) -> datetime:
    """Parse a timestamp in the local time zone. The date defaults to ``DAY``."""
    timestamp_str = time if "-" in time else f"2024-03-05 {time}"
    return datetime.fromisoformat(timestamp_str).replace(tzinfo=LOCAL_TZ)


def event(log_type, time, slot="1", campaign="k", ip="10.0.0.1", **others) -> dict:
    return {
        **dict.fromkeys(schemas.RAW_LOG_REQUIRED, ""),
        "log_type": log_type,
        "created_date": at(time),
        "inventory_id": slot,
        "ad_campaign": campaign,
        "remote_ip": ip,
        "ad_type": "AD",
        "ad_product": "banner",
        "adver_id": "shop",
        "platform": "web",
        "cpoint": Decimal("1.50"),
        "mpoint": Decimal("0.25"),
        **others,
    }


def view(time, *key, **others) -> dict:
    return event("V", time, *key, **others)


def click(time, *key, **others) -> dict:
    return event("C", time, *key, **others)


def labeled(time="10:00:00", click_yn=0, **others) -> dict:
    event_time = at(time)
    return {
        "log_dttm": event_time,
        "stats_dttm": int(f"{event_time:%Y%m%d}"),
        "stats_hh": event_time.hour,
        "stats_minute": event_time.minute,
        "media_script_no": "1",
        "site_code": "k",
        "adver_id": "shop",
        "remote_ip": "10.0.0.1",
        "advrts_prdt_code": "01",
        "advrts_tp_code": "AD",
        "pltfom_tp_code": "01",
        "browser_code": '"CH"',
        "os_code": "win",
        "click_yn": click_yn,
        "batch_dttm": event_time,
        **others,
    }


def _to_arrow_table(schema, rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark, schema, rows):
    """Build a DataFrame from tuples or dicts, filling missing values with null.

    ``schema`` is either a Spark schema or the name of an input table.
    """
    schema = schemas.INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_input_file(path, table_name: str, rows) -> None:
    pq.write_table(_to_arrow_table(schemas.INPUT_SCHEMAS[table_name], rows), path)


def write_inputs(folder: Path, **rows) -> str:
    """Write every input table to ``folder`` and return its path. Omitted tables are empty."""
    for table_name in schemas.INPUT_SCHEMAS:
        write_input_file(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(folder)


def to_multiset(rows, *columns) -> Counter:
    """Collect a DataFrame into a Counter of row tuples, optionally selecting ``columns``."""
    return Counter(tuple(row) for row in rows.select(list(columns) or "*").collect())


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a 2D NumPy array."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


@contextmanager
def configured(spark, settings: dict):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` handlers."""


def crash_at_each_step(target, method_name: str, job, is_step=lambda *given: True):
    """Rerun ``job``, injecting a crash one call to the patched method later each time.

    Only calls matching ``is_step`` count as steps. Yields the number of completed steps after
    each crash, and stops once a run succeeds.
    """
    original_method = getattr(target, method_name)
    for crash_step in count():
        step_counter = count()

        def call_or_crash(*given, **kwargs):
            if is_step(*given) and next(step_counter) == crash_step:
                raise SimulatedCrash
            return original_method(*given, **kwargs)

        with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
            patch.setattr(target, method_name, call_or_crash)
            job()
            return
        yield crash_step


def changes_the_catalog(statement: str, *given) -> bool:
    return statement.startswith("ALTER TABLE")


def count_scanned_rows(rows) -> int:
    """Execute the DataFrame and count the rows its file scans output, before filtering."""
    with configured(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = rows.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def collect_task_metrics(spark, job) -> Counter:
    """Run ``job`` and return ``rows_read`` from files and ``rows_shuffled`` across all tasks."""

    def list_stages():
        context.listenerBus().waitUntilEmpty()
        store = context.statusStore()
        default_args = (getattr(store, f"stageList$default${i}")() for i in range(2, 6))
        stages = store.stageList(None, *default_args)
        return (stages.apply(i) for i in range(stages.size()))

    context = spark.sparkContext._jsc.sc()
    totals = Counter()
    # Stages are listed newest first.
    last_stage_id = next((stage.stageId() for stage in list_stages()), -1)
    job()
    for stage in takewhile(
        lambda stage: stage.stageId() > last_stage_id, list_stages()
    ):
        totals.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )
    return totals


def get_checkpoint_file_sizes(spark) -> dict[Path, int]:
    """Return the size of each file in the shared checkpoint directory.

    Spark may clean up old checkpoints concurrently, so missing files are skipped.
    """
    sizes = {}
    for folder, _, filenames in os.walk(spark.conf.get("spark.checkpoint.dir")):
        for path in (Path(folder, filename) for filename in filenames):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in schemas.INPUT_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
        )
    return connection


def assert_matches_sql(result: pa.Table, statement: str, folder: str) -> None:
    """Assert that ``result`` has the same columns and rows as the DuckDB query.

    Row order is ignored, but duplicates count. Doubles are rounded to nine decimal places.
    """

    def normalize_column(field: pa.Field) -> str:
        if pa.types.is_timestamp(field.type):
            return f'epoch_us("{field.name}")'
        return (
            f'round("{field.name}", 9)'
            if field.type == pa.float64()
            else f'"{field.name}"'
        )

    with connect_duckdb(folder) as connection:
        connection.register("actual", result)
        connection.sql(f"CREATE TABLE expected AS {statement}")
        assert result.column_names == connection.table("expected").columns
        select = f"SELECT {', '.join(map(normalize_column, result.schema))} FROM"
        extra = connection.sql(
            f"{select} actual EXCEPT ALL {select} expected LIMIT 3"
        ).fetchall()
        missing = connection.sql(
            f"{select} expected EXCEPT ALL {select} actual LIMIT 3"
        ).fetchall()
    assert (extra, missing) == ([], [])
