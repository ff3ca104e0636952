import json
import os
import subprocess
import sys
from pathlib import Path

import pyarrow.dataset as ds
import pytest

from clickprep import cli, schemas
from tests.awkward_inputs import write_edge_case_inputs
from tests.support import DAY, to_multiset, click, view, write_input_file

DAY_RANGE_ARGS = "--first-day 20240301 --last-day 20240306"


@pytest.fixture
def run(spark, database):
    return lambda command: cli.main([*command.split(), "--database", database], spark)


@pytest.fixture
def table(spark, database):
    return lambda name: spark.table(f"{database}.{name}")


@pytest.fixture
def inputs(tmp_path):
    return f"--inputs {write_edge_case_inputs(tmp_path)}"


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        cli.parse_args([command, "--help"])
    assert "--database" in capsys.readouterr().out


def test_end_to_end_from_raw_log_to_scores(run, table, inputs, tmp_path):
    run(f"run-all {inputs} {DAY_RANGE_ARGS}")
    run(f"refresh-dimensions {inputs} {DAY_RANGE_ARGS}")
    run(f"archive {inputs} {DAY_RANGE_ARGS}")
    run(f"label --log-table raw_archive --labeled-table by_hand {DAY_RANGE_ARGS}")
    run(f"build-training --labeled-table by_hand --version by_hand {DAY_RANGE_ARGS}")
    run_all_rows, stepwise_rows = (
        to_multiset(
            table("training_sets").filter(f"version = '{version}'").drop("version")
        )
        for version in ("ver_01", "by_hand")
    )
    assert run_all_rows and run_all_rows == stepwise_rows

    run("train --model best --last-training-day 20240305")
    run(f"score {inputs} --first-day 20240306 --last-day 20240306")
    run(f"export --path {tmp_path}/model.json")
    assert set(to_multiset(table("scored_views").dropna(), "stats_dttm")) == {
        (20240306,)
    }
    assert len(json.loads((tmp_path / "model.json").read_text())["weights"]) == 284


def test_extract_and_sample_read_from_stored_tables(
    spark, run, table, inputs, tmp_path
):
    run(f"label {inputs} {DAY_RANGE_ARGS}")
    run(f"refresh product {inputs}")
    run(
        f"extract {DAY_RANGE_ARGS} --attributes product --rows 40 --output {tmp_path}/extract"
    )
    extract_df = spark.read.parquet(f"{tmp_path}/extract")
    assert (
        extract_df.count() == 40
        and "price" in extract_df.columns
        and "width" not in extract_df.columns
    )

    run(
        f"sample-weekdays {DAY_RANGE_ARGS} --targeting ALL --rows 7 --output {tmp_path}/sample"
    )
    sample_df = spark.read.parquet(f"{tmp_path}/sample")
    assert to_multiset(sample_df, "random_sample") <= to_multiset(
        table("labeled_log"), "random_sample"
    )
    assert set(to_multiset(sample_df, "weekday").values()) <= {1}


def test_validate_and_copy_stats(run, table, inputs):
    run(f"validate {inputs}")
    run(f"copy-stats {inputs} {DAY_RANGE_ARGS} --targeting-code 02")
    assert set(to_multiset(table("validated_log"), "outcome")) == {
        ("view",),
        ("click",),
        ("rejected",),
    }
    assert set(to_multiset(table("stats"), "advrts_tp_code")) == {("02",)}


def test_catch_up_and_expire(run, table, inputs):
    run(f"catch-up {inputs} --now 2024-03-02T00:00")
    run(f"catch-up {inputs} --now 2024-03-06T00:00")
    run("expire --now 2024-03-12T00:00 --keep-days 10")
    assert set(to_multiset(table("labeled_log"), "stats_dttm")) == {(20240303,), (DAY,)}


def test_stream_processes_available_files(run, table, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_input_file(
        tmp_path / "inbox/0.parquet", "ad_log", [view("10:00:00"), click("10:00:00")]
    )
    run(
        f"stream traffic --files {tmp_path}/inbox --table traffic --checkpoint {tmp_path}/progress"
    )
    assert to_multiset(table("traffic"), "view_count", "click_count") == {(1, 1): 1}


def test_query_command_prints_results(run, inputs, capsys):
    run(f"query reports.date_bounds {inputs}")
    assert "20240219" in capsys.readouterr().out


def test_end_to_end_from_multiple_sources_to_promoted_model(run, table, tmp_path):
    main_dir = Path(write_edge_case_inputs(tmp_path))
    shop_dir = tmp_path / "shop"
    shop_dir.mkdir()
    (main_dir / "shop_products.parquet").rename(shop_dir / "shop_products.parquet")
    sources = [
        {
            "folder": str(main_dir),
            "holds": list(schemas.INPUT_SCHEMAS.keys() - {"shop_products"}),
        },
        {"folder": str(shop_dir), "holds": ["shop_products"]},
    ]
    (tmp_path / "sources.json").write_text(json.dumps(sources))
    run(
        f"fill-warehouse --sources {tmp_path}/sources.json {DAY_RANGE_ARGS} --one-row-per-view"
    )
    assert not table("product").isEmpty() and not table("stats").isEmpty()

    training_args = "--version fitted --encoders march --min-environment-rows 1"
    run(f"fit-encoders --name march {DAY_RANGE_ARGS}")
    run(f"build-training {training_args} {DAY_RANGE_ARGS}")
    run(f"select-model {training_args} --last-training-day 20240304")
    run(
        f"promote {training_args} --first-day {DAY} --last-day {DAY} --path {tmp_path}/model.json"
    )
    published_model = json.loads((tmp_path / "model.json").read_text())
    assert (
        published_model["encoders"] == "march" and len(published_model["weights"]) < 284
    )
    assert to_multiset(table("promotions_fitted"), "stats_dttm", "promoted") == {
        (DAY, True): 1,
        (DAY, False): 3,
    }
    with pytest.raises(KeyError, match="ver_01"):
        run(f"export --path {tmp_path}/other.json")


def test_new_process_resumes_from_persisted_state(tmp_path):
    def run_in_subprocess(*cli_commands):
        script = "import sys, clickprep.cli as c\nfor line in sys.argv[1:]: c.main(line.split())"
        submit_args = "--master local[2] --driver-java-options -XX:TieredStopAtLevel=1 pyspark-shell"
        extra_env = {
            "PYTHONPATH": str(Path(cli.__file__).parents[2]),
            "PYSPARK_SUBMIT_ARGS": submit_args,
        }
        command = [sys.executable, "-c", script, *cli_commands]
        subprocess.run(
            command, cwd=tmp_path, env=os.environ | extra_env, check=True, timeout=600
        )

    def load_dataset(table_name):
        return ds.dataset(tmp_path / "spark-warehouse/clickprep.db" / table_name)

    stream = "stream archive --files inbox --table raw_archive --checkpoint progress"
    catch_up = "catch-up --log-table raw_archive --min-clicks 0 --now 2024-03-06T00:00"
    (tmp_path / "inbox").mkdir()
    write_input_file(tmp_path / "inbox/0.parquet", "ad_log", [view("10:00:00")])
    run_in_subprocess(stream, catch_up)
    initial_files = set(load_dataset("labeled_log_loads").files)

    write_input_file(tmp_path / "inbox/1.parquet", "ad_log", [view("11:00:00")])
    relabel = (
        "relabel --log-table raw_archive --min-clicks 0 --late-events inbox/1.parquet"
    )
    run_in_subprocess(stream, "expire --now 2024-03-06T00:00", catch_up, relabel)
    labeled_dataset = load_dataset("labeled_log_loads")
    assert (
        initial_files < set(labeled_dataset.files) and labeled_dataset.count_rows() == 2
    )
    assert (
        len(load_dataset("raw_archive").files),
        load_dataset("raw_archive").count_rows(),
    ) == (1, 2)
