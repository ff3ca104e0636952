"""Test that training and scoring with saved encoders does not recompute expensive steps."""

import pytest

from clickprep.operators.refinement import LOG_COLUMNS
from clickprep.queries import modeling
from tests.support import SimulatedCrash, click, view, write_inputs


def test_new_labeled_hours_are_materialized_with_only_log_columns(
    spark, tmp_path, monkeypatch, capsys
):
    def capture_and_abort(labeled_df, *args):
        raise SimulatedCrash(labeled_df)

    monkeypatch.setattr(modeling.training_jobs, "load_layout", lambda *args: None)
    monkeypatch.setattr(modeling.training_jobs, "build_hours", capture_and_abort)
    folder = write_inputs(tmp_path, ad_log=[view("10:00:00"), *[click("10:01:00")] * 5])
    with pytest.raises(SimulatedCrash) as exc_info:
        modeling.train_and_score_with_saved_encoders(spark, folder)
    (labeled_df,) = exc_info.value.args
    labeled_df.explain()
    assert "Generate" not in capsys.readouterr().out
    assert (tuple(labeled_df.columns), labeled_df.count()) == (LOG_COLUMNS, 5)
