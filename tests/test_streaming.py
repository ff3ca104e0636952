"""Tests for streaming jobs with late events, restarts and replayed batches."""

import itertools
import re
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, unix_seconds

from clickprep import schemas
from clickprep.hours import HOUR_COLUMNS, Hour
from clickprep.operators.events import filter_events_by_hours
from clickprep.operators.labeling import LabelRules, label_log
from clickprep.plans.dimensions import get_snapshot_table
from clickprep.plans.retention import maintain
from clickprep.queries.training import create_snapshot_database
from clickprep.sources.batch_tables import BatchTable, open_table
from clickprep.sources.inputs import ParquetFolder
from clickprep.sources.warehouse import TableLayout
from clickprep.streaming import (
    batches,
    counters,
    events,
    labeling,
    slot_totals,
    training,
)
from clickprep.streaming.active_slots import track_active_slots
from clickprep.streaming.batches import Feed, replay
from tests.awkward_inputs import write_edge_case_inputs
from tests.support import (
    DAY,
    at,
    to_multiset,
    click,
    event,
    frame,
    labeled,
    collect_task_metrics,
    view,
    write_input_file,
)


class CrashingStreamSource(Feed):
    """Stream source that fails after writing a batch, before Spark commits it to the checkpoint."""

    def for_each_batch(self, handler):
        def handle_and_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise RuntimeError("crash")

        return super().for_each_batch(handle_and_crash)


@pytest.fixture
def deliver(spark, database, tmp_path):
    """Return a helper that writes input rows, reruns a job to completion and reads its output."""
    input_dir = tmp_path / "inbox"
    file_ids = itertools.count()
    table_name = f"{database}.result"
    input_dir.mkdir()

    def run(job, rows, kind="ad_log", crash=False, checkpoint="progress"):
        write_input_file(input_dir / f"{next(file_ids)}.parquet", kind, rows)
        stream_df = spark.readStream.schema(schemas.INPUT_SCHEMAS[kind]).parquet(
            str(input_dir)
        )
        if crash:
            with pytest.raises(StreamingQueryException, match="crash"):
                job(
                    CrashingStreamSource(stream_df, str(tmp_path / checkpoint)),
                    table_name,
                ).awaitTermination()
        job(Feed(stream_df, str(tmp_path / checkpoint)), table_name).awaitTermination()
        spark.catalog.refreshTable(table_name)
        return spark.table(table_name)

    return run


@pytest.fixture
def snapshots(spark, tmp_path):
    return create_snapshot_database(spark, write_edge_case_inputs(tmp_path))


def test_archive_writes_events_exactly_once_partitioned_by_event_date(deliver):
    deliver(events.archive_events, [view("10:00:00")] * 2)
    late_events = [view("10:00:00"), view("2023-11-20 23:00:00")]
    archive_df = deliver(events.archive_events, late_events, crash=True)
    assert to_multiset(archive_df, "stats_dttm") == {(DAY,): 3, (20231120,): 1}


@pytest.mark.parametrize("stored", [1, 2])
def test_new_checkpoint_cannot_overwrite_earlier_batches(
    spark, database, deliver, stored
):
    for _ in range(stored):
        deliver(events.archive_events, [view("10:00:00")] * 5)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deliver(events.archive_events, [view("12:00:00")], checkpoint="lost")
    assert open_table(spark, f"{database}.result").read().count() == 5 * stored


NINETY_DAYS_AFTER_NOON = at("12:00:00") + timedelta(days=90)
EVENTS_AROUND_NOON = [view("2024-03-04 10:00:00"), view("12:00:00"), view("12:00:01")]


def test_stream_resumes_after_compaction_and_expiration(spark, database, deliver):
    for _ in range(2):
        original_files = deliver(
            events.archive_events, [*EVENTS_AROUND_NOON, view("2024-03-06 10:00:00")]
        ).inputFiles()
    archive = maintain(spark, f"{database}.result", NINETY_DAYS_AFTER_NOON)
    compacted_files = set(archive.read().inputFiles())
    assert len(compacted_files) == 2 and not any(
        Path(urlparse(uri).path).exists() for uri in original_files
    )
    assert (
        set(maintain(spark, archive.name, NINETY_DAYS_AFTER_NOON).read().inputFiles())
        == compacted_files
    )

    result_df = deliver(events.archive_events, EVENTS_AROUND_NOON)
    assert to_multiset(result_df, "stats_dttm") == {
        (20240304,): 1,
        (DAY,): 4,
        (20240306,): 2,
    }


@pytest.mark.parametrize("survived_drops", [0, 2])
def test_interrupted_maintenance_does_not_lose_or_duplicate_rows(
    spark, database, deliver, monkeypatch, survived_drops
):
    def drop_or_interrupt(table, partitions):
        if next(drop_counter) == survived_drops:
            raise KeyboardInterrupt
        original_drop(table, partitions)

    for _ in range(2):
        deliver(events.archive_events, EVENTS_AROUND_NOON)
    table_name = f"{database}.result"
    drop_counter = itertools.count()
    original_drop = BatchTable.drop_partitions
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BatchTable, "drop_partitions", drop_or_interrupt)
        maintain(spark, table_name, NINETY_DAYS_AFTER_NOON)
    assert (
        open_table(spark, table_name)
        .read()
        .filter(col("created_date") > at("12:00:00"))
        .count()
        == 2
    )
    assert len(maintain(spark, table_name, NINETY_DAYS_AFTER_NOON).partitions()) == 1
    assert spark.table(table_name).count() == 2


def test_replayed_batch_does_not_restore_expired_rows(spark, database):
    batch_df = frame(
        spark, "labeled_history", [labeled("09:00:00"), labeled("10:00:00")]
    )
    table = BatchTable(
        spark, f"{database}.rows", TableLayout(batch_df.schema, HOUR_COLUMNS)
    )
    table.store(batch_df, 0)
    table.maintain(col("stats_hh") == 9)
    assert table.store(batch_df, 0) == {(DAY, 10)} and table.read().count() == 1


def test_compaction_limits_partition_count_within_an_hour(spark, database, tmp_path):
    (tmp_path / "ad_log.parquet").mkdir()
    for minute in range(30):
        write_input_file(
            tmp_path / f"ad_log.parquet/{minute}.parquet",
            "ad_log",
            [view(f"10:{minute:02d}")],
        )
    source = replay(ParquetFolder(spark, str(tmp_path)), "ad_log", batches=30)
    counters.count_traffic(source, f"{database}.traffic").awaitTermination()

    state_table = open_table(spark, f"{database}.traffic_batches")
    assert state_table.notes()["last_batch"] == "29"
    assert (
        state_table.read().count()
        == len(state_table.partitions())
        <= batches.MOST_PARTS
    )
    assert to_multiset(
        open_table(spark, f"{database}.traffic").read(), "view_count"
    ) == {(30,): 1}


def test_state_is_compacted_pruned_by_hour_and_expired_with_output_table(
    spark, database, deliver, monkeypatch, capsys
):
    monkeypatch.setattr(batches, "MOST_PARTS", 1)
    for crash in (False, True):
        deliver(
            labeling.keep_matched, [view("09:00:00"), view("13:00:00")], crash=crash
        )
    state_table = open_table(spark, f"{database}.result_events")
    filter_events_by_hours(state_table.read(), [Hour(DAY, 13)]).explain("formatted")
    assert re.search(r"PartitionFilters: .*stats_hh", capsys.readouterr().out)

    maintain(spark, f"{database}.result", NINETY_DAYS_AFTER_NOON)
    assert [partition[:2] for partition in state_table.partitions()] == [(DAY, 13)]
    matched_df = deliver(labeling.keep_matched, [click("14:00:00"), view("08:00:00")])
    assert to_multiset(matched_df, "stats_hh", "click_yn") == {(13, 1): 2, (8, 0): 1}


def test_late_clicks_relabel_stored_negative_as_positives(deliver):
    matched_df = deliver(
        labeling.keep_matched, [view("10:00:00"), view("2024-04-01 10:00:00")]
    )
    assert to_multiset(matched_df, "click_yn") == {(0,): 2}
    matched_df = deliver(labeling.keep_matched, [click("11:59:59")] * 2, crash=True)
    assert to_multiset(matched_df, "stats_dttm", "click_yn") == {
        (DAY, 1): 2,
        (20240401, 0): 1,
    }


def test_slot_is_labeled_after_reaching_min_clicks_across_batches(deliver):
    def job(source, table_name):
        return labeling.keep_labeled(source, table_name, LabelRules(min_clicks=2))

    assert deliver(
        job, [view("10:00:00"), view("10:00:00", ip="b"), click("10:01:00")]
    ).isEmpty()
    result_df = deliver(job, [click("10:02:00", ip="c")], crash=True)
    assert to_multiset(result_df, "remote_ip", "click_yn") == {
        ("10.0.0.1", 1): 1,
        ("b", 0): 1,
    }


def test_labeling_writes_one_totals_file_per_hour_and_drops_unused_columns(
    spark, database, deliver
):
    rows = [
        make_event("10:00:00", str(slot))
        for slot in range(40)
        for make_event in (view, *[click] * 5)
    ]
    assert deliver(labeling.keep_labeled, rows).count() == 200
    assert len(open_table(spark, f"{database}.result_slots").read().inputFiles()) == 1
    assert "auid" not in spark.table(f"{database}.result_events").columns


def test_hour_is_relabeled_only_for_slots_within_budget(spark, deliver):
    def job(source, table_name):
        queries.append(
            labeling.keep_labeled(source, table_name, rules, lambda: at("23:00:00"))
        )
        return queries[-1]

    def deliver_and_list_files(rows, **options):
        delivered_rows.extend(rows)
        result_df = deliver(job, rows, **options)
        expected_df = label_log(
            frame(spark, "ad_log", delivered_rows), at("23:00:00"), rules
        )
        assert to_multiset(result_df.select(expected_df.columns)) == to_multiset(
            expected_df
        )
        return set(result_df.inputFiles())

    queries = []
    delivered_rows = []
    rules = LabelRules(min_clicks=1, budget=3, sample_size=4)
    views = [view("10:00:00", str(slot)) for slot in range(500)] * 3
    initial_files = deliver_and_list_files(
        [*views, *[click("10:01:00", "1")] * 3, click("10:01:00", "2")]
    )
    out_of_budget_events = [click("10:02:00", "2"), view("10:02:00", "3")]
    assert deliver_and_list_files(out_of_budget_events) == initial_files
    (state_metrics,) = queries[-1].recentProgress[0].stateOperators
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (3, 502)

    rank_changing_clicks = [click("10:03:00", "2")] * 2
    assert deliver_and_list_files(rank_changing_clicks, crash=True).isdisjoint(
        initial_files
    )


def test_labeling_reads_each_stored_view_once(spark, deliver):
    rows = [
        make_event("10:00:00", str(slot))
        for slot in range(200)
        for make_event in (view, click)
    ]
    rows = rows * 5 + [view("10:00:00", str(slot), ip="b") for slot in range(200)] * 200
    metrics = collect_task_metrics(spark, lambda: deliver(labeling.keep_labeled, rows))
    # Expect three scans: two of the input (for events and their totals) and one of stored events.
    assert 3 * len(rows) <= metrics["rows_read"] < 3.3 * len(rows)


@pytest.mark.parametrize(("min_clicks", "named_slots"), [(0, 0), (2, 1000)])
def test_streaming_labels_match_batch_labels_for_edge_cases(
    spark, deliver, monkeypatch, min_clicks, named_slots
):
    def job(source, table_name):
        return labeling.keep_labeled(source, table_name, rules, lambda: at("23:00:00"))

    monkeypatch.setattr(slot_totals, "NAMED_SLOTS", named_slots)
    rules = LabelRules(min_clicks=min_clicks, budget=7)
    slot_ids = ["1", "2", "3", "", None]
    initial_events = [
        view("10:00:00", slot, ip=ip) for slot in slot_ids for ip in ("a", "a", None)
    ]
    initial_events += [
        view("11:00:00", "1"),
        click("10:01:00", "2", ip="a"),
        click("10:01:00", "4"),
    ]
    late_events = [
        click("10:02:00", slot, ip=ip) for slot in slot_ids[1:] for ip in ("a", "b", "")
    ]
    late_events += [view("10:00:00", "2", ad_type=None), event(None, "10:00:00", "2")]
    deliver(job, initial_events)
    expected_df = label_log(
        frame(spark, "ad_log", initial_events + late_events), at("23:00:00"), rules
    )
    assert (
        to_multiset(deliver(job, late_events), *expected_df.columns)
        == to_multiset(expected_df)
        != {}
    )


def test_expired_clicks_do_not_activate_slot(spark, database, deliver):
    def job(source, table_name):
        return labeling.keep_labeled(
            source, table_name, LabelRules(min_clicks=2), lambda: at("11:00:00")
        )

    assert deliver(job, [view("09:00:00"), *[click("09:01:00")] * 2]).count() == 2
    maintain(spark, f"{database}.result", NINETY_DAYS_AFTER_NOON)
    assert deliver(job, [view("09:30:00"), click("09:31:00")]).isEmpty()


@pytest.mark.parametrize(
    ("forget_after", "old_label"), [(None, 1), (timedelta(days=9), 0)]
)
def test_click_in_next_hour_relabels_active_slot(deliver, forget_after, old_label):
    def job(source, table_name):
        rules = LabelRules(min_clicks=2)
        return labeling.keep_labeled(
            source, table_name, rules, forget_after=forget_after
        )

    times = ["10:00:00", "2023-11-20 10:00:00"]
    initial_events = [*map(view, times), *[click(time, ip="b") for time in times] * 2]
    assert to_multiset(deliver(job, initial_events), "click_yn") == {(0,): 2}
    result_df = deliver(job, [click("11:59:59"), click("2023-11-20 11:59:59")])
    assert to_multiset(result_df, "stats_dttm", "click_yn") == {
        (DAY, 1): 1,
        (20231120, old_label): 1,
    }


def test_out_of_order_click_updates_activation_time(deliver):
    def collect_slot_state(df):
        return df.select("click_count", unix_seconds("active_since")).collect()

    initial_clicks = [
        click(f"10:{minute}:00") for minute in (10, 20, 20, 30, 40, 50, 55)
    ]
    assert collect_slot_state(deliver(track_active_slots, initial_clicks)) == [
        (7, at("10:40").timestamp())
    ]
    result_df = deliver(track_active_slots, [click("10:00:00")], crash=True)
    assert collect_slot_state(result_df) == [(8, at("10:30").timestamp())]


@pytest.mark.parametrize(
    ("forget_after", "late_count"), [(None, 3), (timedelta(days=9), 2)]
)
def test_batch_updates_state_only_for_affected_slots(deliver, forget_after, late_count):
    def job(source, table_name):
        queries.append(
            track_active_slots(
                source, table_name, LabelRules(min_clicks=2), forget_after
            )
        )
        return queries[-1]

    queries = []
    old_click = click("2023-11-20 10:00:00", "old")
    initial_clicks = [
        old_click,
        old_click,
        *(click("10:00:00", str(slot // 2)) for slot in range(2001)),
    ]
    initial_files = set(deliver(job, initial_clicks).inputFiles())
    result_df = deliver(job, [old_click, click("11:00:00", "7")])
    assert to_multiset(result_df, "stats_dttm", "click_count") == {
        (DAY, 2): 1000,
        (20231120, late_count): 1,
    }
    assert {path for path in initial_files if f"={DAY}" in path} <= set(
        result_df.inputFiles()
    )

    (state_metrics,) = queries[-1].recentProgress[0].stateOperators
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (
        late_count - 1,
        1000 + late_count,
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deliver(job, [old_click], checkpoint="lost")


def test_replayed_batch_is_not_double_counted(deliver):
    deliver(counters.count_traffic, [view("09:00:00"), view("10:00:00")])
    deliver(counters.count_traffic, [view("10:00:00", slot="")])
    result_df = deliver(
        counters.count_traffic, [view("10:30:00"), click("10:31:00")], crash=True
    )
    assert to_multiset(result_df, "stats_hh", "view_count", "click_count") == {
        (9, 1, 0): 1,
        (10, 2, 1): 1,
    }


def test_views_are_enriched_from_latest_snapshot_at_processing_time(
    spark, deliver, snapshots
):
    def job(source, table_name):
        return events.enrich_views(source, snapshots, table_name)

    deliver(job, [view("10:00:00"), view("10:00:00", slot="unknown")])
    media_table = get_snapshot_table(spark, snapshots, "media")
    media_table.add(
        media_table.newest().withColumn("script_tp_code", lit("77")), "2024030701"
    )
    result_df = deliver(job, [view("10:00:00")], crash=True)
    assert to_multiset(result_df, "script_tp_code") == {("14",): 1, ("77",): 1}


def test_rare_rows_are_added_to_training_set_at_ten_occurrences(deliver, snapshots):
    def job(source, table_name):
        return training.maintain_training_sets(source, snapshots, table_name)

    result_df = deliver(
        job, [labeled("09:00:00")] * 10 + [labeled("10:00:00")] * 9, "labeled_history"
    )
    assert to_multiset(result_df, "stats_hh") == {(9,): 10}
    initial_files = set(result_df.inputFiles())
    result_df = deliver(job, [labeled("10:30:00")], "labeled_history", crash=True)
    assert to_multiset(result_df, "stats_hh") == {(9,): 10, (10,): 10}
    assert initial_files < set(result_df.inputFiles())
