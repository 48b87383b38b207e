"""Tests for binning the training samples of a large forest, using synthetic data."""

import pickle

import numpy as np
import pytest

from tallycast.core.workspace import materialize
from tallycast.ml import growing
from tallycast.ml.splits import Draws, capped_samples, with_class_weights
from tests.helpers import counted_jobs
from tests.test_large_forest import N_CLASSES, make_noisy_examples


@pytest.mark.parametrize("max_rows", [300, 1000])
def test_batch_binning_uses_few_jobs_and_matches_per_sample_binning(spark, max_rows):
    examples = materialize(spark.createDataFrame(make_noisy_examples(1000)))
    seeds = range(8)
    samples = Draws.of(examples, max_rows, seeds)
    with counted_jobs(spark) as jobs:
        binned = growing.bin_samples(samples, N_CLASSES, 32)
    individual_samples = capped_samples(examples, max_rows, seeds)
    assert len(jobs) < 2 * len(seeds) and len(binned) == len(individual_samples)
    arrow_table = (
        with_class_weights(individual_samples[-1]).orderBy("constituency").toArrow()
    )
    actual = pickle.loads(binned[-1].first().draw)
    expected = growing._bin_features(arrow_table, N_CLASSES, 32)
    assert len(arrow_table) == samples.n_rows
    assert all(np.array_equal(actual[name], expected[name]) for name in expected)
