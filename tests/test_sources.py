import gzip
import json
import uuid
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from clickprep.plans import raw_log
from clickprep.plans.raw_log import ingest_files
from clickprep.schemas import LONG, columns
from clickprep.sources import layouts
from clickprep.sources.inputs import read_parquet_with_schema
from tests.support import (
    DAY,
    to_multiset,
    get_checkpoint_file_sizes,
    frame,
    collect_task_metrics,
    view,
)

PRODUCTS = [
    ("shop", "p1", "이름 " * 2000, 2**40),
    ("shop", "p1", "이름 " * 2000, 2**40),
    ("", None, "trailing ", -1),
    (None, "", None, None),
    ("edge", "low", "", -(2**63)),
    ("edge", "high", "null", 2**63 - 1),
]


def line(event, **overrides) -> str:
    record = {**event, "created_date": event["created_date"].isoformat(), **overrides}
    return json.dumps(record, default=str)


def test_every_line_is_either_accepted_or_quarantined(spark, database, tmp_path):
    valid_event = view("10:00:00", "007", gender='"a"\r\n\t한', age="", kno="null")
    # Synthetic lines, intentionally invalid for this test.
    invalid_lines = {
        line(valid_event)[:20]: "malformed",
        line(valid_event)[:-1]: "malformed",
        line(valid_event) + line(valid_event): "malformed",
        f"[{line(valid_event)}]": "malformed",
        "": "malformed",
        line(valid_event, price="free"): "malformed",
        line(valid_event, cpoint=1e20): "malformed",
        line(valid_event, created_date="soon"): "malformed",
        line(valid_event, auid=None): "incomplete",
        "{}": "incomplete",
    }
    (tmp_path / "events.json").write_text(
        "\n".join([line(valid_event), *invalid_lines, line(valid_event)])
    )

    for _ in range(2):
        tables = f"{database}.events", f"{database}.quarantine"
        accepted, quarantine = ingest_files(spark, str(tmp_path), *tables, batch_id=7)
        expected_df = frame(spark, "ad_log", [valid_event, valid_event])
        assert to_multiset(accepted.read(), *expected_df.columns) == to_multiset(
            expected_df
        )
        assert to_multiset(quarantine.read(), "line", "reason") == dict.fromkeys(
            invalid_lines.items(), 1
        )


def test_ingests_compressed_files_without_checkpointing_full_copy(
    spark, database, tmp_path
):
    payload = f"{line(view('10:00:00'))}\n".encode() * 5000
    (tmp_path / "events.json.gz").write_bytes(gzip.compress(payload))
    existing_files = get_checkpoint_file_sizes(spark)
    tables = (f"{database}.events", f"{database}.quarantine")
    accepted, _ = ingest_files(spark, str(tmp_path), *tables, batch_id=1)
    new_bytes = sum(
        size
        for path, size in get_checkpoint_file_sizes(spark).items()
        if path not in existing_files
    )
    assert accepted.read().count() == 5000 and new_bytes < len(payload) / 10


@pytest.mark.parametrize(("counted_days", "readings"), [(10, 2), (1, 3)])
def test_parsed_lines_are_read_once_unless_day_count_exceeds_limit(
    spark, database, tmp_path, monkeypatch, counted_days, readings
):
    monkeypatch.setattr(raw_log, "COUNTED_DAYS", counted_days)
    monkeypatch.setattr(
        layouts, "DELIVERED_LOG", replace(layouts.DELIVERED_LOG, file_rows=50)
    )
    busy_lines = [line(view("10:00:00", auid=str(i))) for i in range(400)]
    quiet_lines = [line(view("2024-03-06 10:00:00"))] * 20
    # The last line is synthetic and intentionally malformed for this test.
    (tmp_path / "events.json").write_text(
        "\n".join([*busy_lines, *quiet_lines, busy_lines[0][:20]])
    )

    tables = f"{database}.events", f"{database}.quarantine"
    metrics = collect_task_metrics(
        spark, lambda: ingest_files(spark, str(tmp_path), *tables, batch_id=1)
    )
    assert metrics["rows_read"] == readings * 420 + 2
    rows_per_file = to_multiset(spark.table(tables[0]), "stats_dttm", input_file_name())
    assert sorted(day for day, _ in rows_per_file) == [DAY] * 8 + [DAY + 1]
    assert rows_per_file.total() == 420 and spark.table(tables[1]).count() == 1


def test_batch_rerun_clears_stale_accepted_and_quarantined_rows(
    spark, database, tmp_path
):
    valid_line = line(view("10:00:00"))
    tables = (f"{database}.events", f"{database}.quarantine")
    # Synthetic lines, intentionally invalid for this test.
    invalid_lines = [line(view("10:00:00"), log_type=None), "null"]
    for lines, expected_counts in [
        ([valid_line] * 2, [2, 0]),
        (invalid_lines, [0, 2]),
        ([], [0, 0]),
    ]:
        (tmp_path / "events.json").write_text("\n".join(lines))
        output_tables = ingest_files(spark, str(tmp_path), *tables, batch_id=1)
        assert [table.read().count() for table in output_tables] == expected_counts


@pytest.mark.parametrize("name", ["prices.parquet", "*.parquet"])
def test_schema_is_revalidated_after_file_is_overwritten(spark, tmp_path, name):
    path = str(tmp_path / name)
    schema = columns(price=LONG)
    pq.write_table(pa.table({"price": [3]}), tmp_path / "prices.parquet")
    assert to_multiset(read_parquet_with_schema(spark, path, schema)) == {(3,): 1}

    pq.write_table(pa.table({"cost": [3]}), tmp_path / "prices.parquet")
    for _ in range(2):
        with pytest.raises(ValueError, match="price is missing"):
            read_parquet_with_schema(spark, path, schema)


def test_schema_is_revalidated_after_directory_is_overwritten(spark, tmp_path):
    path = str(tmp_path / "prices")
    schema = columns(price=LONG)
    spark.range(1).toDF("price").write.parquet(path)
    assert to_multiset(read_parquet_with_schema(spark, path, schema)) == {(0,): 1}

    spark.range(1).toDF("cost").write.parquet(path, mode="overwrite")
    with pytest.raises(ValueError, match="price is missing"):
        read_parquet_with_schema(spark, path, schema)
