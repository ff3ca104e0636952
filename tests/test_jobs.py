"""Tests for batch job idempotency, resumption and failure handling."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from clickprep import schemas
from clickprep.hours import Hour
from clickprep.operators.labeled_log import (
    union_labeled_tables,
    split_by_schema_version,
)
from clickprep.operators.labeling import LabelRules
from clickprep.operators.refinement import refine
from clickprep.plans import (
    dimensions,
    labeling,
    migration,
    raw_log,
    retention,
    training,
)
from clickprep.plans.training import Recipe
from clickprep.queries.defaults import BILLING_DAYS, RUN_TIME
from clickprep.sources import layouts
from clickprep.sources.inputs import ParquetFolder, RoutingSource
from clickprep.sources.warehouse import AtomicTable
from tests.awkward_inputs import write_edge_case_inputs
from tests.support import (
    DAY,
    at,
    to_multiset,
    changes_the_catalog,
    click,
    frame,
    labeled,
    crash_at_each_step,
    view,
)

ALL_SLOTS_RULES = LabelRules(min_clicks=0)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return ParquetFolder(
        spark, write_edge_case_inputs(tmp_path_factory.mktemp("inputs"))
    )


@pytest.fixture(scope="module")
def attributes(source):
    return dimensions.load_source_dimensions(source)


def files(table):
    return set(table.read().inputFiles())


def test_backfill_overwrites_only_target_hours(spark, database):
    existing_df = frame(
        spark, "labeled_history", [labeled("08:00:00"), labeled("10:00:00", 1)]
    )
    table = labeling.import_labeled(existing_df, f"{database}.labeled")
    log = frame(spark, "ad_log", [view("08:30:00"), view("08:31:00"), view("10:30:00")])
    labeling.backfill(log, table.name, DAY, DAY, RUN_TIME, 9, ALL_SLOTS_RULES)
    first_run_rows = to_multiset(table.read())
    assert labeling.backfill(
        log, table.name, DAY, DAY, RUN_TIME, 9, ALL_SLOTS_RULES
    ) == {(DAY, 10)}
    assert to_multiset(table.read()) == first_run_rows
    assert to_multiset(table.read(), "stats_hh", "stats_minute") == {
        (8, 0): 1,
        (10, 30): 1,
    }


def test_stricter_rerun_drops_stale_labeled_and_training_partitions(
    spark, database, source
):
    def run_pipeline(events, min_clicks):
        log = frame(spark, "ad_log", events)
        config = Recipe(min_environment_rows=1)
        rules = LabelRules(min_clicks=min_clicks)
        training_table = training.build_from_raw_log(
            log, source, database, RUN_TIME, rules, config
        )
        return [
            set(to_multiset(df, "stats_hh"))
            for df in (spark.table(f"{database}.labeled_log"), training_table.read())
        ]

    first_run_only, low_traffic, high_traffic = (
        [view(time, os_code="win"), *[click(time)] * num_clicks]
        for time, num_clicks in (("06:00:00", 1), ("08:00:00", 1), ("10:00:00", 5))
    )
    assert (
        run_pipeline(first_run_only + low_traffic + high_traffic, min_clicks=1)
        == [{(6,), (8,), (10,)}] * 2
    )
    assert run_pipeline(low_traffic + high_traffic, min_clicks=5) == [{(6,), (10,)}] * 2


def test_upsert_preserves_partition_with_no_new_rows(spark, database):
    table = labeling.import_labeled(
        frame(spark, "labeled_history", [labeled()]), f"{database}.t"
    )
    assert (
        labeling.upsert_hours(
            frame(spark, "ad_log", [view("10:00:00")]), table.name, RUN_TIME
        )
        == set()
    )
    assert table.partitions() == {(DAY, 10)}


def test_catch_up_waits_for_look_ahead_and_skips_completed_hours(spark, database):
    times = [
        "2024-02-23 23:59:59",
        "2024-02-24 00:00:00",
        "09:00:00",
        "10:00:00",
        "11:00:00",
    ]
    log = frame(spark, "ad_log", [*map(view, times), click("11:30:00")])
    existing_df = frame(spark, "labeled_history", [labeled("09:45:00")])
    table = labeling.import_labeled(existing_df, f"{database}.labeled")
    files_before = files(table)

    added_hours = labeling.catch_up(log, table.name, at("12:59:59"), ALL_SLOTS_RULES)
    assert added_hours == {(20240224, 0), (DAY, 10)}
    assert set(to_multiset(table.read(), "stats_hh", "click_yn")) == {
        (0, 0),
        (9, 0),
        (10, 1),
    }
    assert files_before < files(table)
    assert labeling.catch_up(log, table.name, at("12:59:59"), ALL_SLOTS_RULES) == set()
    assert labeling.catch_up(log, table.name, at("13:00:00"), ALL_SLOTS_RULES) == {
        (DAY, 11)
    }


def test_catch_up_reprocesses_uncommitted_partition(spark, database):
    table = labeling.import_labeled(
        frame(spark, "labeled_history", [labeled()]), f"{database}.t"
    )
    partition_dir = files(table).pop().rsplit("/", 1)[0]
    uncommitted_df = table.read().drop("stats_dttm", "stats_hh")
    uncommitted_df.write.parquet(partition_dir.replace("stats_hh=10", "stats_hh=11"))

    labeling.catch_up(
        frame(spark, "ad_log", [view("11:07:00")]),
        table.name,
        RUN_TIME,
        ALL_SLOTS_RULES,
    )
    assert to_multiset(table.read(), "stats_hh", "stats_minute") == {
        (10, 0): 1,
        (11, 7): 1,
    }


def test_late_click_rewrites_only_affected_hours(spark, database):
    table_name = f"{database}.labeled"
    views = frame(
        spark, "ad_log", [view("08:00:00"), view("09:00:00"), view("11:00:00")]
    )
    late_clicks = frame(spark, "ad_log", [click("10:00:00")])
    labeling.label_hours(views, table_name, RUN_TIME, ALL_SLOTS_RULES)
    assert labeling.relabel(
        views.union(late_clicks), late_clicks, table_name, RUN_TIME, ALL_SLOTS_RULES
    ) == {(DAY, 9)}
    assert set(to_multiset(spark.table(table_name), "stats_hh", "click_yn")) == {
        (8, 0),
        (9, 1),
        (11, 0),
    }


def test_rearchiving_day_preserves_other_partitions(spark, database):
    log = frame(spark, "ad_log", [view("2024-03-04 23:59:59"), view("00:00:00")])
    files_before = files(raw_log.archive_days(log, f"{database}.archive"))
    archive = raw_log.archive_days(log.union(log), f"{database}.archive", [DAY])
    assert to_multiset(archive.read(), "stats_dttm") == {(20240304,): 1, (DAY,): 2}
    assert len(files_before & files(archive)) == 1


def test_archive_files_are_sorted_for_data_skipping(spark, database, source):
    for path in files(
        raw_log.archive_days(source.read("ad_log"), f"{database}.archive")
    ):
        sort_keys = (
            spark.read.parquet(path).select(*layouts.RAW_ARCHIVE.sort_by).collect()
        )
        assert sort_keys == sorted(sort_keys)


def test_manual_insert_defaults_created_date_to_current_time(spark, database):
    archive = AtomicTable(spark, f"{database}.archive", layouts.RAW_ARCHIVE)
    spark.sql(f"INSERT INTO {archive.name} (log_type, stats_dttm) VALUES ('V', {DAY})")
    assert archive.read().filter("created_date > now() - INTERVAL 1 HOUR").count() == 1


def test_validation_stores_rejected_rows_intact_in_separate_partition(spark, database):
    log = frame(
        spark, "ad_log", [view("10:00:00", ad_type=""), click("10:00:00", ad_type="")]
    )
    validated_df = raw_log.validate_log(log, f"{database}.validated").read()
    verdicts = set(to_multiset(validated_df, "outcome", "verdict"))
    assert verdicts == {("rejected", "no_targeting"), ("click", "valid")}
    assert to_multiset(validated_df, *log.columns) == to_multiset(log)

    corrected_table = raw_log.validate_log(
        log.withColumn("ad_type", lit("AD")), f"{database}.validated"
    )
    assert corrected_table.partitions() == {("view", DAY), ("click", DAY)}
    with pytest.raises(ValueError, match="auid is missing"):
        raw_log.validate_log(log.drop("auid"), f"{database}.validated")


def test_interrupted_migration_resumes_without_data_loss_or_duplicates(spark, database):
    legacy_table = AtomicTable(spark, f"{database}.old", layouts.OLD_LABELED_LOG)
    legacy_rows = [labeled(pname="a")] * 3 + [
        labeled(pname="b"),
        labeled("2024-03-06 01:00:00"),
    ]
    legacy_table.replace(frame(spark, "labeled_history", legacy_rows))
    migrated_df = migration.migrate_days(
        spark, legacy_table.name, f"{database}.whole", DAY, DAY
    ).read()
    assert migrated_df.select("random_sample").dropna().distinct().count() == 4

    existing_df = frame(spark, "labeled_history", [labeled(random_sample=0.5)]).select(
        migrated_df.columns
    )
    target_table = labeling.import_labeled(
        migrated_df.limit(2).union(existing_df), f"{database}.new"
    )
    files_before = files(target_table)
    for _ in range(2):
        migration.migrate_days(spark, legacy_table.name, target_table.name, DAY, DAY)
        assert to_multiset(target_table.read()) == to_multiset(
            migrated_df
        ) + to_multiset(existing_df)
    assert files_before < files(target_table) and legacy_table.read().count() == 5


def test_migration_rerun_with_different_seed_preserves_migrated_days(spark, database):
    legacy_table = AtomicTable(spark, f"{database}.old", layouts.OLD_LABELED_LOG)
    legacy_table.replace(
        frame(
            spark, "labeled_history", [labeled()] * 3 + [labeled("2024-03-06 01:00:00")]
        )
    )
    first_run_rows = to_multiset(
        migration.migrate_days(
            spark, legacy_table.name, f"{database}.new", DAY, DAY, seed=1
        ).read()
    )
    rerun_df = migration.migrate_days(
        spark, legacy_table.name, f"{database}.new", DAY, DAY + 1, seed=2
    ).read()
    assert first_run_rows < to_multiset(rerun_df) and rerun_df.count() == 4


def test_union_of_schema_versions_filters_by_hour(spark):
    rows = [
        labeled(pname="old"),
        labeled(random_sample=0.5, pname="lost"),
        labeled("11:00:00"),
    ]
    tables = split_by_schema_version(frame(spark, "labeled_history", rows))
    assert to_multiset(
        union_labeled_tables(tables, hours=[Hour(DAY, 10)]), "pname"
    ) == {("old",): 1, (None,): 1}


@pytest.fixture
def archive(spark, database):
    times = [
        "2024-03-04 10:00:00",
        "12:00:00",
        "12:00:01",
        "13:00:00",
        "2024-03-06 10:00:00",
    ]
    return raw_log.archive_days(
        frame(spark, "ad_log", map(view, times)), f"{database}.archive"
    )


NINETY_DAYS_AFTER_NOON = at("12:00:00") + timedelta(days=90)


def test_retention_rewrites_only_cutoff_partition(archive):
    files_before = files(archive)
    retention.expire_events(archive, NINETY_DAYS_AFTER_NOON)
    assert to_multiset(archive.read(), "stats_dttm") == {(DAY,): 2, (20240306,): 1}
    files_after = files(archive)
    assert ["20240306" in path for path in files_before & files_after] == [True]
    retention.expire_events(archive, NINETY_DAYS_AFTER_NOON)
    assert files(archive) == files_after


def test_retention_recovers_from_crash_at_any_step(spark, archive):
    def expire():
        retention.expire_events(archive, NINETY_DAYS_AFTER_NOON)

    for _ in crash_at_each_step(spark, "sql", expire, changes_the_catalog):
        counts_by_day = to_multiset(archive.read(), "stats_dttm")
        assert counts_by_day[DAY,] in (2, 3) and counts_by_day[20240306,] == 1
    assert to_multiset(archive.read(), "stats_dttm") == {(DAY,): 2, (20240306,): 1}
    retention.maintain(spark, archive.name, NINETY_DAYS_AFTER_NOON)
    assert spark.table(f"{archive.name}_loads").count() == 3


def test_failed_dimension_refresh_raises_and_keeps_previous_snapshot(
    spark, database, tmp_path
):
    source = ParquetFolder(spark, write_edge_case_inputs(tmp_path))
    tables = dimensions.refresh_snapshots(
        source, database, "2024030623", ["advertiser", "code"]
    )
    # Simulate corruption by overwriting the file with non-Parquet content.
    (tmp_path / "advertiser_links.parquet").write_text("damaged")
    with pytest.raises(Exception, match="advertiser_links"):
        dimensions.refresh_snapshots(
            source, database, "2024030700", ["advertiser", "code"]
        )
    assert tables["advertiser"].partitions() == {("2024030623",)}
    assert tables["code"].partitions() == {("2024030700",)}


def test_missing_column_or_source_fails_before_any_write(spark, database, tmp_path):
    source = ParquetFolder(spark, write_edge_case_inputs(tmp_path))
    tables = dimensions.refresh_snapshots(
        source, database, "2024030623", ["advertiser", "code"]
    )
    source_without_stats = RoutingSource(
        spark, dict.fromkeys(schemas.INPUT_SCHEMAS.keys() - {"hourly_stats"}, source)
    )
    with pytest.raises(
        ValueError, match="no source is given for the table hourly_stats"
    ):
        training.fill_warehouse(source_without_stats, database, RUN_TIME, BILLING_DAYS)

    links_path = tmp_path / "advertiser_links.parquet"
    pq.write_table(
        pq.read_table(links_path).rename_columns({"ctgr_seq": "category"}), links_path
    )
    with pytest.raises(ValueError, match="ctgr_seq is missing"):
        dimensions.refresh_snapshot(source, database, "advertiser", "2024030700")
    with pytest.raises(ValueError, match="ctgr_seq is missing"):
        training.fill_warehouse(source, database, RUN_TIME, BILLING_DAYS)
    assert [table.partitions() for table in tables.values()] == [{("2024030623",)}] * 2
    table_names = {table.name for table in spark.catalog.listTables(database)}
    assert table_names == {"advertiser", "advertiser_loads", "code", "code_loads"}


def test_missing_snapshots_raise_instead_of_loading_empty_dimension(spark, database):
    with pytest.raises(AnalysisException):
        dimensions.load_snapshot_dimensions(spark, database)


def test_stats_reload_drops_partition_with_no_remaining_clicks(spark, database):
    billing_rows = [
        (day, "09", "01", "01", code, "k", 1, "01", "shop", 10, 10, 1)
        for day in (20240229, 20240230, 20240301)
        for code in ("01", "02")
    ]
    stats_df = frame(spark, "hourly_stats", billing_rows)
    table_name = f"{database}.stats"
    for code in ("01", "02"):
        dimensions.copy_stats(stats_df, table_name, 20240229, 20240301, code)
    table = dimensions.copy_stats(
        stats_df.filter("click_cnt < 1"), table_name, 20240301, 20240301
    )
    assert table.partitions() == {(20240229, "01"), (20240229, "02"), (20240301, "02")}


def test_environments_are_counted_before_dropping_incomplete_rows(spark, attributes):
    rows = [labeled(os_code="nine")] * 9 + [labeled(os_code=None)] * 10
    rows += [labeled(os_code="")] * 9 + [labeled("10:59:00", os_code="")]
    rows += [labeled(os_code="split")] * 5 + [labeled("11:00:00", os_code="split")] * 5
    refined_df = refine(frame(spark, "labeled_history", rows), attributes)
    assert to_multiset(refined_df, "os_code") == {("vacant",): 9}


def test_training_hours_can_be_resumed_and_rebuilt(spark, database, attributes):
    def build(times, version="v", **options):
        labeled_df = frame(spark, "labeled_history", map(labeled, times))
        table_name = f"{database}.sets"
        config = Recipe(version, min_environment_rows=1)
        store = training.build_training_days(
            labeled_df, attributes, table_name, DAY, DAY, config, **options
        )
        return to_multiset(store.read(), "version", "stats_hh")

    build(["09:00:00"], version="other")
    build(["09:00:00", "2024-03-06 09:00:00"])
    resumed = build(["09:00:00", "09:00:00", "10:00:00"], only_missing=True)
    assert resumed == {("other", 9): 1, ("v", 9): 1, ("v", 10): 1}
    assert build(["09:00:00", "09:00:00"]) == {("other", 9): 1, ("v", 9): 2}


def test_saved_encoders_define_feature_layout_for_entire_version(
    spark, database, attributes
):
    labeled_df = frame(
        spark, "labeled_history", map(labeled, ["09:00:00", "10:00:00", "11:00:00"])
    )
    vocabulary_table = f"{database}.vocabularies"
    training_table = f"{database}.sets"
    training.save_vocabulary(
        refine(labeled_df.filter("stats_hh < 11"), attributes, "AD", 1),
        vocabulary_table,
        "e",
    )
    layout = training.load_layout(spark, vocabulary_table, "e")
    assert [block.values for block in layout.blocks[:4]] == [
        (1,),
        ("Tue",),
        (9, 10),
        ("01",),
    ]

    store = training.build_hours(
        labeled_df, attributes, training_table, Recipe("v", "AD", 0, 1, layout)
    )
    one_hots = {
        row.stats_hh: row.features.toArray()[:5].tolist()
        for row in store.read().collect()
    }
    assert one_hots == {9: [1, 1, 1, 0, 1], 10: [1, 1, 0, 1, 1], 11: [1, 1, 0, 0, 1]}
    with pytest.raises(ValueError, match="other encoders"):
        training.build_hours(
            labeled_df, attributes, training_table, Recipe("v"), [Hour(DAY, 9)]
        )
    with pytest.raises(KeyError):
        training.load_layout(spark, vocabulary_table, "misspelled")


def test_even_minute_bins_include_last_minute(spark, attributes):
    labeled_df = frame(spark, "labeled_history", map(labeled, ["10:09:00", "10:59:00"]))
    default_config, even_config = (
        Recipe(min_environment_rows=1, even_minute_bins=enabled)
        for enabled in (False, True)
    )
    assert to_multiset(
        default_config.refine(labeled_df, attributes), "minute_bins"
    ) == {(1,): 1}
    assert to_multiset(even_config.refine(labeled_df, attributes), "minute_bins") == {
        (0,): 1,
        (5,): 1,
    }
