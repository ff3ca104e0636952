from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, when

from clickprep.schemas import INT, TEXT, columns
from clickprep.session import job_settings, get_plan_settings, get_shared_dir
from clickprep.sources.snapshots import SnapshotTable
from clickprep.sources.warehouse import TableLayout, PlainTable, AtomicTable
from tests.support import to_multiset, changes_the_catalog, frame, crash_at_each_step

LAYOUT = TableLayout(
    columns(day=INT, code=TEXT, value=INT), partition_by=("day", "code")
)
VALUE_SCHEMA = columns(value=INT)


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, LAYOUT.schema, values)


@pytest.fixture
def table(spark, database, rows):
    facts_table = AtomicTable(spark, f"{database}.facts", LAYOUT)
    facts_table.replace(rows((1, "01", 10), (1, "02", 20), (2, "01", 30)))
    return facts_table


@pytest.fixture
def snapshots(spark, database):
    return SnapshotTable(spark, f"{database}.snapshots", VALUE_SCHEMA)


def with_failing_column(rows):
    return rows.withColumn(
        "value", when(col("value") > 0, raise_error("boom")).otherwise(0)
    )


def test_replace_overwrites_only_written_partitions(table, rows):
    assert table.replace(rows((1, "01", 11))) == {(1, "01")}
    assert set(to_multiset(table.read())) == {
        (1, "01", 11),
        (1, "02", 20),
        (2, "01", 30),
    }


def test_replace_drops_stale_partitions_in_scope(table, rows):
    table.replace(rows((1, "01", 11)), scope=lambda partition: partition[1] == "01")
    assert set(to_multiset(table.read())) == {(1, "01", 11), (1, "02", 20)}


def test_append_matches_columns_by_name(table, rows):
    table.append(rows((1, "01", 10)).select("value", lit("spare"), "code", "day"))
    assert to_multiset(table.read())[1, "01", 10] == 2


def test_partition_values_support_special_characters(table, rows):
    partition = (-1, "it's a/b=c\\ 100%")
    table.append(rows((*partition, 1)))
    assert partition in table.partitions()
    table.drop_partitions([partition])
    assert table.read().count() == 3


def test_failed_write_leaves_table_unchanged(table, rows):
    before = to_multiset(table.read()), table.partitions()
    partially_failing_df = with_failing_column(
        rows((1, "01", 0), (3, "01", 1)).repartition(2)
    )
    with pytest.raises(Exception, match="boom"):
        table.replace(partially_failing_df, scope=lambda _: True)
    assert (to_multiset(table.read()), table.partitions()) == before


def list_stored_files(table) -> set[Path]:
    """Return all Parquet files on disk under the table's database location."""
    location = table.spark.catalog.getDatabase(table.name.split(".")[0]).locationUri
    return set(Path(urlparse(location).path).rglob("*.parquet"))


def list_active_files(table) -> set[Path]:
    return {Path(unquote(urlparse(uri).path)) for uri in table.read().inputFiles()}


def test_replace_is_atomic_per_partition_at_every_crash_point(spark, table, rows):
    def read_values_by_day() -> dict:
        visible_rows = spark.newSession().sql(f"SELECT * FROM {table.name}").collect()
        return {
            day: sorted(row.value for row in visible_rows if row.day == day)
            for day in (2, 3, 4)
        }

    def replace():
        base_values.append(100 * len(base_values))
        table.replace(
            rows(
                *[
                    (day, "01", base_values[-1] + offset)
                    for day in (2, 3, 4)
                    for offset in (0, 1)
                ]
            )
        )

    table.append(rows((3, "01", 40)))
    base_values, previous = [0], read_values_by_day()
    for _ in crash_at_each_step(spark, "sql", replace, changes_the_catalog):
        current = read_values_by_day()
        assert all(
            current[day] in (previous[day], [base_values[-1], base_values[-1] + 1])
            for day in current
        )
        previous = current
    assert len(base_values) > 5 and read_values_by_day() == dict.fromkeys(
        (2, 3, 4), [base_values[-1], base_values[-1] + 1]
    )
    assert list_stored_files(table) == list_active_files(table)


def test_sweep_deletes_only_orphan_files_after_writer_crash(spark, table, rows):
    def replace():
        table.replace(rows((1, "01", 11), (2, "01", 31), (5, "01", 50)))

    crash_points = crash_at_each_step(spark, "sql", replace, changes_the_catalog)
    assert (next(crash_points), next(crash_points)) == (0, 1)
    table.sweep()
    assert set(to_multiset(table.read())) == {
        (1, "01", 11),
        (1, "02", 20),
        (2, "01", 30),
    }
    assert list_stored_files(table) == list_active_files(table)


def test_superseded_files_can_be_retained_for_running_queries(spark, table, rows):
    table.append(rows((3, "01", 40)))
    old_files = list_active_files(table)
    retaining_table = AtomicTable(spark, table.name, LAYOUT, keep_superseded=True)
    retaining_table.replace(
        rows((1, "01", 11)), scope=lambda partition: partition[1] == "01"
    )
    assert old_files < list_stored_files(table)
    retaining_table.append(rows((3, "01", 41)))
    assert set(to_multiset(table.read())) == {
        (1, "01", 11),
        (1, "02", 20),
        (3, "01", 41),
    }
    assert list_stored_files(table) == list_active_files(table)


def test_replace_supports_special_characters_in_paths_and_partition_values(
    spark, database, tmp_path, rows
):
    spark.sql(f"CREATE DATABASE {database}_odd LOCATION '{tmp_path}/a b'")
    partition = (-1, "it's a/b=c\\ 100%")
    for value in (1, 2):
        table = AtomicTable(spark, f"{database}_odd.facts", LAYOUT)
        table.replace(rows((*partition, value)))
        assert to_multiset(table.read()) == {(*partition, value): 1}
    assert len(list(tmp_path.rglob("*.parquet"))) == len(list(tmp_path.iterdir())) == 1


def test_plain_table_cannot_be_opened_as_atomic_table(spark, database):
    PlainTable(spark, f"{database}.plain", LAYOUT)
    with pytest.raises(ValueError, match="overwritten in place"):
        AtomicTable(spark, f"{database}.plain", LAYOUT)


def test_append_rejects_mismatched_column_types(table, rows):
    with pytest.raises(ValueError, match="value is string, not int"):
        table.append(rows((1, "01", 1)).withColumn("value", lit("1")))


def test_rejects_table_without_dynamic_partition_overwrite(spark, database):
    table_name = f"{database}.foreign_table"
    frame(spark, LAYOUT.schema, []).write.partitionBy(*LAYOUT.partition_by).saveAsTable(
        table_name
    )
    with pytest.raises(ValueError, match="dynamic"):
        AtomicTable(spark, table_name, LAYOUT)


def test_unregistered_table_files_raise_persistent_catalog_error(
    spark, database, table
):
    location = spark.catalog.getDatabase(database).locationUri
    spark.sql(f"CREATE DATABASE {database}_restarted LOCATION '{location}'")
    with pytest.raises(RuntimeError, match="lasting catalog"):
        AtomicTable(spark, f"{database}_restarted.facts", LAYOUT)
    assert table.read().count() == 3


def test_missing_table_raises_when_create_is_false(spark, database):
    with pytest.raises(AnalysisException):
        AtomicTable(spark, f"{database}.misspelled", LAYOUT, create=False)


def test_prune_keeps_latest_snapshot_and_deletes_older_files(spark, snapshots):
    for value, timestamp in enumerate(["2024030609", "2024030700", "2024030623"]):
        snapshots.add(frame(spark, VALUE_SCHEMA, [(value,)]), timestamp)
    files = [Path(urlparse(uri).path) for uri in snapshots.read().inputFiles()]
    assert to_multiset(snapshots.newest()) == {("2024030700", 1): 1}
    snapshots.prune()
    assert to_multiset(snapshots.read()) == {("2024030700", 1): 1}
    assert sorted(file.exists() for file in files) == [False, False, True]


def test_empty_snapshot_table_can_be_read_and_pruned(snapshots):
    snapshots.prune()
    assert snapshots.newest_stamp() is None and snapshots.newest().isEmpty()


def test_snapshot_is_superseded_only_by_later_successful_publish(spark, snapshots):
    snapshots.publish(frame(spark, VALUE_SCHEMA, [(1,)]), "2024030609")
    snapshots.publish(frame(spark, VALUE_SCHEMA, [(2,)]), "2024030609")
    snapshots.publish(frame(spark, VALUE_SCHEMA, [(3,)]), "2024030608")
    with pytest.raises(Exception, match="boom"):
        snapshots.publish(
            with_failing_column(frame(spark, VALUE_SCHEMA, [(4,)])), "2024030610"
        )
    assert to_multiset(snapshots.read()) == {("2024030609", 2): 1}

    snapshots.publish(frame(spark, VALUE_SCHEMA, []), "2024030610")
    assert snapshots.read().isEmpty()


def test_shared_dir_is_read_from_session_config(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_job_settings_respect_user_overrides_and_revert_on_exit(spark):
    session = spark.newSession()
    overridden_key, unset_key = list(get_plan_settings(session))[:2]
    session.conf.set(overridden_key, "123m")
    with job_settings(session):
        assert session.conf.get(overridden_key) == "123m"
        assert session.conf.get(unset_key) == get_plan_settings(session)[unset_key]
    assert session.conf.get(unset_key, None) is None
