"""Tests for click models, checked against an exact reference fit using Newton's method."""

import hashlib
import json
from dataclasses import replace

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, pmod

from clickprep.models import linear
from clickprep.models.examples import WeightedExamples
from clickprep.models.linear import ClickModel, fit_click_model
from clickprep.models.store import ModelStore, export_model
from clickprep.operators.encoding import FeatureLayout
from clickprep.plans import modeling
from clickprep.plans.promotion import promote_daily
from clickprep.queries import modeling as queries
from clickprep.queries.defaults import LAST_TRAINING_DAY
from clickprep.queries.shared_sql import (
    ADVERTISERS_CTES,
    EVENTS_CTES,
    GEOMETRY_CTES,
    MONTH_PHASE_EXPR,
    WEEKDAY_EXPR,
)
from clickprep.queries.training_sql import TRAINING_ROWS, TRAINING_ROWS_OF_RAW_LOG
from tests.support import connect_duckdb, matrix, write_inputs

SINGLE_FEATURE_LAYOUT = FeatureLayout((), ("x",))

SCORABLE_VIEWS = f"""
WITH {EVENTS_CTES}, {ADVERTISERS_CTES}, {GEOMETRY_CTES}
SELECT media_script_no, adver_id, {MONTH_PHASE_EXPR} AS month_cate, {WEEKDAY_EXPR} AS week, stats_hh,
       pltfom_tp_code, media_cate_info, ctgr_seq_2,
       if(script_tp_code = '14', '03', script_tp_code) AS script_tp_code,
       adver_id || '_' || mediasite_no AS adver_media_hash_key,
       width / 1000 AS width, height / 1000 AS height, size_ratio
FROM views JOIN sized_slots USING (media_script_no) JOIN advertisers USING (adver_id)
WHERE advrts_tp_code = 'AD' AND script_tp_code IS NOT NULL AND size_ratio IS NOT NULL
"""


def load_training_arrays(tables, statement):
    """Return the feature matrix (with a leading intercept column), labels and days for a query."""
    with connect_duckdb(tables) as connection:
        arrow_table = connection.sql(statement).to_arrow_table()
    features = np.insert(matrix(arrow_table["features"]), 0, 1, axis=1)
    return (
        features,
        arrow_table["label"].to_numpy(),
        arrow_table["stats_dttm"].to_numpy(),
    )


@pytest.fixture(scope="module")
def sample(tables):
    return load_training_arrays(tables, TRAINING_ROWS)


@pytest.fixture(scope="module")
def newly_labeled(tables):
    return load_training_arrays(tables, TRAINING_ROWS_OF_RAW_LOG)


@pytest.fixture
def toy(spark):
    """Four days of synthetic data where click probability rises with ``x``. Day 1 has no clicks."""
    day = col("id") % 4 + 1
    x = col("id") % 25 / 25
    label = (day > 1) & (pmod(F.hash("id"), 100) < 100 * x)
    df = spark.range(400).select(
        day.cast("int"), array_to_vector(array(x)), label.cast("int")
    )
    return WeightedExamples.of(
        df.toDF("stats_dttm", "features", "label"), SINGLE_FEATURE_LAYOUT
    )


def predict(x, weights):
    return 1 / (1 + np.exp(-x @ weights))


def log_loss(y, probabilities):
    return -np.mean(y * np.log(probabilities) + (1 - y) * np.log1p(-probabilities))


def auc(y, scores):
    differences = scores[y == 1][:, None] - scores[y == 0]
    return np.mean((differences > 0) + (differences == 0) / 2)


def fit_reference_model(x, y, reg_param=0.001):
    ridge = np.diag([0, *[reg_param] * (x.shape[1] - 1)])
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        p = predict(x, weights)
        hessian = (x.T * (p * (1 - p))) @ x / len(y) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ weights)
    return weights


def score_exported_model(model_json, inputs):
    margin = model_json["intercept"]
    for block in model_json["layout"]:
        value = inputs[block["column"]]
        weights = model_json["weights"][block["offset"] :]
        if block["kind"] == "numeric":
            margin += weights[0] * value
        elif block["kind"] == "md5_bucket":
            margin += weights[
                int.from_bytes(hashlib.md5(value.encode()).digest()) % block["size"]
            ]
        elif value in block["values"]:
            margin += weights[block["values"].index(value)]
    return 1 / (1 + np.exp(-margin))


def test_exported_weights_minimize_objective(spark, tables, sample):
    x, y, _ = sample
    exported = (
        queries.export_click_model(spark, tables)
        .toPandas()
        .sort_values("feature_index")
    )

    def objective(weights):
        return log_loss(y, predict(x, weights)) + 0.0005 * np.square(weights[1:]).sum()

    assert exported.feature_index.tolist() == list(range(-1, 284))
    assert (
        objective(exported.weight.to_numpy())
        <= objective(fit_reference_model(x, y)) * 1.0001
    )
    assert exported.nonzero_count.tolist() == np.count_nonzero(x, axis=0).tolist()
    assert not exported.weight[exported.nonzero_count == 0].any()


def test_exported_model_reproduces_scores_for_new_views(spark, tables, tmp_path):
    queries.export_click_model(spark, tables, str(tmp_path / "model.json"))
    model_json = json.loads((tmp_path / "model.json").read_text())
    with connect_duckdb(tables) as connection:
        views = connection.sql(SCORABLE_VIEWS).to_arrow_table().to_pylist()
    expected = sorted(
        (
            view["media_script_no"],
            view["adver_id"],
            score_exported_model(model_json, view),
        )
        for view in views
    )
    scored = queries.score_new_views(spark, tables)
    actual = sorted(
        scored.select("media_script_no", "adver_id", "click_probability").collect()
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-3
    )


def test_trained_model_matches_reference_auc(spark, tables, sample):
    x, y, days = sample
    test_mask = days > LAST_TRAINING_DAY
    scored = queries.train_click_model(spark, tables).toPandas()
    train_pdf = scored[~scored.held_out]
    test_pdf = scored[scored.held_out]

    assert (len(train_pdf), len(test_pdf)) == ((~test_mask).sum(), test_mask.sum())
    assert scored.click_probability.between(0, 1, inclusive="neither").all()
    baseline_loss = log_loss(train_pdf.label, train_pdf.label.mean())
    assert log_loss(train_pdf.label, train_pdf.click_probability) < baseline_loss
    expected_auc = auc(
        y[test_mask],
        predict(x[test_mask], fit_reference_model(x[~test_mask], y[~test_mask])),
    )
    actual_auc = auc(test_pdf.label.to_numpy(), test_pdf.click_probability.to_numpy())
    assert actual_auc == pytest.approx(expected_auc, abs=0.005)


def test_candidates_are_evaluated_on_held_out_days(spark, tables, sample):
    x, y, days = sample
    test_mask = days > LAST_TRAINING_DAY
    candidates = sorted(queries.select_click_model(spark, tables).collect())
    assert [row.penalty for row in candidates] == [0.1, 0.01, 0.001, 0.0001]
    assert [row for row in candidates if row.best] == [
        min(candidates, key=lambda r: r.log_loss)
    ]
    for row in candidates:
        predicted = predict(
            x[test_mask], fit_reference_model(x[~test_mask], y[~test_mask], row.penalty)
        )
        assert (row.train_rows, row.test_rows) == ((~test_mask).sum(), test_mask.sum())
        assert row.log_loss == pytest.approx(
            log_loss(y[test_mask], predicted), rel=0.002
        )
        assert row.auc == pytest.approx(auc(y[test_mask], predicted), abs=0.005)


def test_daily_retraining_fits_on_prior_days_only(spark, tables, sample):
    x, y, days = sample
    daily_metrics = sorted(queries.retrain_click_model_daily(spark, tables).collect())
    eligible_days = [day for day in np.unique(days) if len(set(y[days < day])) == 2]
    assert [row.stats_dttm for row in daily_metrics] == eligible_days
    for row in daily_metrics:
        train_mask = days < row.stats_dttm
        test_mask = days == row.stats_dttm
        predicted = predict(
            x[test_mask], fit_reference_model(x[train_mask], y[train_mask])
        )
        assert row[1:4] == (train_mask.sum(), test_mask.sum(), y[test_mask].sum())
        assert row.baseline_log_loss == pytest.approx(
            log_loss(y[test_mask], y[train_mask].mean())
        )
        assert row.log_loss == pytest.approx(
            log_loss(y[test_mask], predicted), abs=0.002
        )
        assert row.mean_probability == pytest.approx(predicted.mean(), abs=0.002)


def test_resampling_excludes_held_out_days(spark, tables, sample):
    _, y, days = sample
    test_mask = days > LAST_TRAINING_DAY
    metrics = {
        row[:2]: row for row in queries.resampling_effect(spark, tables).collect()
    }
    test_set_counts = {(row.test_rows, row.test_positives) for row in metrics.values()}
    assert test_set_counts == {(test_mask.sum(), y[test_mask].sum())}
    baseline = metrics["plain", False]
    oversampled = metrics["oversampled", False]
    assert (~test_mask).sum() == baseline.train_rows < oversampled.train_rows
    assert metrics["cleaned", False].train_rows < oversampled.train_rows
    assert oversampled.mean_probability > baseline.mean_probability
    assert oversampled.mean_probability > metrics["oversampled", True].mean_probability


def test_best_model_can_be_loaded_by_name(spark, database, toy):
    store = ModelStore(spark, f"{database}.models")
    best_name = modeling.select_best_model(
        toy, store, "v1", last_training_day=3, penalties=[100.0, 0.01]
    )
    assert best_name == "candidate_2"
    assert (
        store.load("best", "v1")
        == store.load(best_name, "v1")
        != store.load("candidate_1", "v1")
    )
    with pytest.raises(KeyError):
        store.load("worst", "v1")


def test_models_are_isolated_by_version(spark, database, toy):
    store = ModelStore(spark, f"{database}.models")
    modeling.train(toy, store, "best", "v1", penalty=1.0)
    with pytest.raises(KeyError, match="v2"):
        store.load("best", "v2")
    modeling.train(toy, store, "best", "v2", penalty=2.0)
    assert [store.load("best", version).penalty for version in ("v1", "v2")] == [
        1.0,
        2.0,
    ]
    for mismatched_layout in (
        replace(SINGLE_FEATURE_LAYOUT, encoders="saved"),
        FeatureLayout((), ("y",)),
    ):
        with pytest.raises(ValueError, match="other encoders"):
            store.load("best", "v1").require_layout(mismatched_layout)


def test_fit_raises_on_non_convergence(toy, monkeypatch):
    monkeypatch.setattr(linear, "_MOST_STEPS", 1)
    with pytest.raises(RuntimeError, match="converge"):
        fit_click_model(toy)


def test_promotes_best_candidate_for_each_new_day(
    spark, tables, sample, newly_labeled, tmp_path
):
    (x, y, days), (new_x, new_y, new_days) = sample, newly_labeled
    test_mask = days > LAST_TRAINING_DAY
    candidate_weights = [
        fit_reference_model(x[~test_mask], y[~test_mask], reg_param)
        for reg_param in modeling.CANDIDATE_REG_PARAMS
    ]
    serving_candidate = 1 + np.argmin(
        [log_loss(y[test_mask], predict(x[test_mask], w)) for w in candidate_weights]
    )
    metrics = queries.promote_click_model(
        spark, tables, str(tmp_path / "model.json")
    ).toPandas()
    assert set(metrics.stats_dttm) == set(new_days[new_days > days.max()])
    for day, rows in metrics.sort_values("candidate").groupby("stats_dttm"):
        labels, predicted = new_y[new_days == day], [
            predict(new_x[new_days == day], w) for w in candidate_weights
        ]
        assert set(zip(rows.row_count, rows.positives)) == {(len(labels), labels.sum())}
        assert list(rows.log_loss) == pytest.approx(
            [log_loss(labels, p) for p in predicted], rel=0.002
        )
        assert list(rows.mean_probability) == pytest.approx(
            np.mean(predicted, axis=1), abs=0.002
        )
        assert list(rows.candidate[rows.serving]) == [serving_candidate]
        serving_candidate = rows.candidate[rows.log_loss.idxmin()]
        assert list(rows.candidate[rows.promoted]) == [serving_candidate]
    published = json.loads((tmp_path / "model.json").read_text())
    assert published["penalty"] == modeling.CANDIDATE_REG_PARAMS[serving_candidate - 1]


def test_promotion_skips_completed_days_and_does_not_publish_for_late_days(
    spark, database, toy, tmp_path
):
    store = ModelStore(spark, f"{database}.models")
    path = tmp_path / "model.json"
    modeling.select_best_model(
        toy, store, "v1", last_training_day=2, penalties=[100.0, 0.01]
    )
    table = promote_daily(toy, store, "v1", f"{database}.promotions", str(path), [4])
    files_before = set(table.read().inputFiles())
    published = path.read_text()
    promote_daily(toy, store, "v1", table.name, str(path), [1, 4, 5])
    assert (
        files_before < set(table.read().inputFiles()) and path.read_text() == published
    )
    assert sorted(row[:2] for row in table.read().where("promoted").collect()) == [
        (1, 1),
        (4, 2),
    ]


def test_saved_encoders_are_used_for_training_and_scoring(
    spark, tables, sample, newly_labeled
):
    # Some of the first 36 categories never occur in the history, so exclude their feature indices.
    feature_mask = sample[0].any(axis=0) | (np.arange(285) > 36)
    weights = fit_reference_model(sample[0][:, feature_mask], sample[1])
    scored = (
        queries.train_and_score_with_saved_encoders(spark, tables).toArrow().to_pandas()
    )
    for source, (x, y, days) in {"history": sample, "new": newly_labeled}.items():
        rows = scored[scored.source == source]
        features = np.insert(np.stack(list(rows.features)), 0, 1, axis=1)
        expected = sorted(zip(days, y, x[:, feature_mask].tolist()))
        assert sorted(zip(rows.stats_dttm, rows.label, features.tolist())) == expected
        assert list(rows.click_probability) == pytest.approx(
            predict(features, weights), abs=0.005
        )


def test_daily_retraining_skips_completed_days_on_restart(spark, database, toy):
    store = ModelStore(spark, f"{database}.models")
    assert modeling.retrain_daily(toy.on_days(lambda day: day <= 3), store, "v1") == [3]
    assert modeling.retrain_daily(toy, store, "v1") == [4]
    assert store.names("v1") == {"v1_daily_3", "v1_daily_4"}


def test_single_class_fit_predicts_smoothed_click_rate(toy):
    model = fit_click_model(toy.on_days(lambda day: day == 1))
    probabilities = {row.click_probability for row in model.score(toy.frame).collect()}
    assert list(probabilities) == [pytest.approx(1 / 102)]


def test_export_rejects_mismatched_feature_layout(spark, tmp_path):
    with pytest.raises(ValueError, match="2 weights do not fit 1 features"):
        export_model(
            spark,
            ClickModel((1.0, 2.0), 0.0, 0.1),
            SINGLE_FEATURE_LAYOUT,
            str(tmp_path / "m.json"),
        )


def test_export_does_not_overwrite_existing_file(spark, tmp_path):
    existing_path = tmp_path / "model.json"
    existing_path.write_text("in use")
    with pytest.raises(Py4JJavaError, match="already exists"):
        export_model(
            spark,
            ClickModel((1.0,), 0.0, 0.1),
            SINGLE_FEATURE_LAYOUT,
            str(existing_path),
        )
    assert existing_path.read_text() == "in use" and list(tmp_path.iterdir()) == [
        existing_path
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.train_click_model,
        queries.export_click_model,
        queries.select_click_model,
        queries.retrain_click_model_daily,
        queries.resampling_effect,
        queries.score_new_views,
        queries.promote_click_model,
        queries.train_and_score_with_saved_encoders,
    ],
)
def test_empty_log_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_inputs(tmp_path)).collect() == []
