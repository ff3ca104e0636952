import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from clickprep import cli
from clickprep.plans import array_export
from clickprep.plans.array_export import export_arrays, read_arrays
from clickprep.plans.training import TrainingStore
from clickprep.queries.training import export_training_arrays
from clickprep.queries.training_sql import FEATURE_SUMS_PER_HOUR
from tests.support import DAY, to_multiset, connect_duckdb, write_inputs


@pytest.fixture
def store(spark, database) -> TrainingStore:
    return TrainingStore(spark, f"{database}.training_sets")


def save(store, rows) -> None:
    """Save ``(day, hour, last_feature, label)`` tuples as training examples."""
    examples = [
        (*hour, Vectors.sparse(284, {3: 1, 283: last}), y) for *hour, last, y in rows
    ]
    df = store.spark.createDataFrame(
        examples, ["stats_dttm", "stats_hh", "features", "label"]
    )
    store.save(df, "ver_01")


def read_exported_rows(folder) -> dict[str, list[tuple]]:
    """Return each exported file's ``(last_feature, label)`` rows, read with plain NumPy."""
    rows_by_file = {}
    for path in (folder / "ver_01").iterdir():
        with np.load(path) as arrays:
            x, y = arrays["x"], arrays["y"]
        assert (x.dtype, x.shape, y.dtype, y.shape) == (
            "f8",
            (len(y), 284),
            "i8",
            (len(x), 1),
        )
        assert (x[:, 3] == 1).all() and (x[:, :-1].sum(axis=1) == 1).all()
        rows_by_file[path.name] = sorted(zip(x[:, -1].tolist(), y[:, 0].tolist()))
    return rows_by_file


def test_rerun_overwrites_only_requested_hours_without_stale_rows(
    spark, database, store, tmp_path
):
    save(
        store,
        [
            (DAY, 9, 1 / 3, 1),
            *[(DAY, 9, 0.1, 0)] * 2,
            (DAY, 10, 2, 0),
            (DAY + 1, 0, 3, 1),
        ],
    )
    export_arrays(store, str(tmp_path))
    initial = read_exported_rows(tmp_path)
    assert initial == {
        "2024030509.npz": [(0.1, 0), (0.1, 0), (1 / 3, 1)],
        "2024030510.npz": [(2, 0)],
        "2024030600.npz": [(3, 1)],
    }
    save(store, [(DAY, 9, 5, 0), (DAY + 1, 0, 6, 0)])
    command = f"export-training --first-day {DAY} --last-day {DAY} --folder {tmp_path}"
    cli.main([*command.split(), "--database", database], spark)
    assert read_exported_rows(tmp_path) == initial | {
        "2024030509.npz": [(5, 0)],
        "2024030510.npz": [],
    }


def test_skewed_hour_of_identical_rows_is_split_across_files(spark, store, tmp_path):
    save(store, [(DAY, 9, 1, 1)] * 14_000 + [(DAY, 10, 2, 0)])
    filenames = export_arrays(store, str(tmp_path), file_rows=5000)
    assert filenames == [
        "2024030509.npz",
        "2024030509_1.npz",
        "2024030509_2.npz",
        "2024030510.npz",
    ]
    assert max(map(len, read_exported_rows(tmp_path).values())) <= 5000
    row_counts = to_multiset(
        read_arrays(spark, str(tmp_path), "ver_01"), "hour_key", "label"
    )
    assert row_counts == {("2024030509", 1): 14_000, ("2024030510", 0): 1}


def test_failed_write_leaves_existing_files_unchanged(store, tmp_path, monkeypatch):
    save(store, [(DAY, 9, 1, 0), (DAY, 10, 2, 0)])
    export_arrays(store, str(tmp_path))
    rows_before = read_exported_rows(tmp_path)
    original_write = array_export.write_archive

    def fail_after_writing(folder, rows, width):
        filename = original_write(folder, rows, width)
        if rows["label"][0].as_py():
            raise OSError("the disk is full")
        return filename

    save(store, [(DAY, 9, 3, 0), (DAY, 10, 4, 1)])
    monkeypatch.setattr(array_export, "write_archive", fail_after_writing)
    with pytest.raises(Exception, match="the disk is full"):
        export_arrays(store, str(tmp_path))
    assert read_exported_rows(tmp_path) == rows_before


@pytest.mark.parametrize("inputs", ["sample", "empty"])
def test_exported_feature_sums_match_sql(spark, tables, tmp_path, inputs):
    folder = tables if inputs == "sample" else write_inputs(tmp_path)
    result_df = export_training_arrays(spark, folder)
    with connect_duckdb(folder) as connection:
        relation = connection.sql(FEATURE_SUMS_PER_HOUR)
        expected_columns = relation.columns
        expected_rows = sorted(relation.fetchall())
    assert result_df.columns == expected_columns
    for row, expected in zip(sorted(result_df.collect()), expected_rows, strict=True):
        assert row[:3] == expected[:3] and np.allclose(
            row[3:], expected[3:], rtol=1e-12
        )
