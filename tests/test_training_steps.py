"""Test that model training and saving run their independent steps concurrently."""

from tallycast.config import ForestSettings, TrainingSettings
from tallycast.ml import model
from tallycast.ml.forest import Forest
from tests.helpers import assert_rows
from tests.test_overlap import patch_with_barrier

TINY_SETTINGS = TrainingSettings(
    forest=ForestSettings(trees=3, max_depth=3, min_leaf_rows=1)
)


def test_examples_are_assembled_concurrently_with_split_and_match_reloaded_model(
    spark, results, party_groups, tmp_path, monkeypatch
):
    features_df = model.training_features(results, party_groups, TINY_SETTINGS)
    with monkeypatch.context() as patch:
        patch_with_barrier(
            patch, (model, "holdout_cutoffs"), (model, "assemble_examples")
        )
        patch_with_barrier(patch, (model, "write_sorted"), (Forest, "save"))
        fitted_model, examples_df = model.WinnerModel.train_on_examples(
            features_df, TINY_SETTINGS
        )
        fitted_model.save(str(tmp_path))
    expected_df = model.WinnerModel.load(spark, str(tmp_path)).examples(features_df)
    assert_rows(examples_df.select(expected_df.columns), expected_df.collect())
    assert examples_df.filter("data_split = 'test'").count() == 2
