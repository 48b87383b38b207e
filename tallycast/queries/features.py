"""Queries that build model inputs: features, encodings, the train/test split and class weights."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.config import FeatureOptions, Periods, TrainingSettings
from tallycast.core.workspace import keeps_only_result, materialize
from tallycast.ml import drift, encoding, splits
from tallycast.ml.model import training_features
from tallycast.operators import features, history, parties
from tallycast.operators.results import deduplicate_results, period_slice
from tallycast.schemas import CANDIDACY_KEY
from tallycast.sources.tables import read_archive, read_table

_CURRENT_YEAR = Periods().cur


def _read_party_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "party_groups")


def _read_nominations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nominations")


def _read_labelled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table's keys and labels without the cost of computing the features."""
    current_results = period_slice(read_archive(spark, data_dir), _CURRENT_YEAR)
    return deduplicate_results(current_results).select(*CANDIDACY_KEY, splits.LABEL)


def align_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current result, previous result and win count for each current candidacy."""
    return history.align_periods(read_archive(spark, data_dir))


def vote_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in votes and vote share for each current candidacy."""
    return history.vote_swing(read_archive(spark, data_dir))


def turnout_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constituency's total votes in the last two elections and the percentage change."""
    return history.turnout_change(read_archive(spark, data_dir))


def attach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each nomination to its last two results, filling missing values with zero."""
    return history.attach_history(
        _read_nominations(spark, data_dir), read_archive(spark, data_dir)
    )


def attach_party_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add overall and constituency-level party strength to each current candidacy."""
    return parties.attach_party_strength(read_archive(spark, data_dir), _CURRENT_YEAR)


def flag_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return major, national and regional party flags for each current candidacy."""
    return parties.flag_parties(
        read_archive(spark, data_dir),
        _read_party_groups(spark, data_dir),
        _CURRENT_YEAR,
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature table for the current election."""
    return features.build_features(
        read_archive(spark, data_dir), _read_party_groups(spark, data_dir)
    )


def build_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unlabelled feature table for all nominations."""
    results = read_archive(spark, data_dir)
    profiles = parties.party_profiles(
        results, _read_party_groups(spark, data_dir), _CURRENT_YEAR
    )
    return features.build_scoring_features(
        _read_nominations(spark, data_dir), results, profiles
    )


def local_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scoring features with constituency-level strength and zero margin for unopposed winners."""
    results = read_archive(spark, data_dir)
    return features.build_scoring_features(
        _read_nominations(spark, data_dir),
        results,
        parties.party_profiles(
            results, _read_party_groups(spark, data_dir), _CURRENT_YEAR
        ),
        options=FeatureOptions(strength_scope="contest", unopposed_margin="zero"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training and scoring data."""
    training = build_features(spark, data_dir)
    scoring = build_scoring_features(spark, data_dir)
    return drift.feature_drift(training, scoring)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature rows per winning party to show class imbalance."""
    return splits.class_distribution(_read_labelled_keys(spark, data_dir))


@keeps_only_result
def fit_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit deterministic label encoders for the feature table's constituencies, parties and winners."""
    return encoding.fit_encoders(_read_labelled_keys(spark, data_dir))


@keeps_only_result
def apply_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the nominations with the training encoders and flag unseen categories."""
    current_results = period_slice(read_archive(spark, data_dir), _CURRENT_YEAR)
    encoders = materialize(encoding.fit_encoders(current_results, CANDIDACY_KEY))
    return encoding.apply_encoders(_read_nominations(spark, data_dir), encoders)


@keeps_only_result
def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each feature row's label as a class index, then decode it back to the party name."""
    labelled = materialize(_read_labelled_keys(spark, data_dir))
    encoders = encoding.fit_encoders(labelled, ["target"])
    encoded = encoding.encode(labelled, encoders, ["target"]).select(
        *CANDIDACY_KEY, "target_encoded"
    )
    return encoding.decode_labels(
        encoded, encoders, "target", "target_encoded", splits.LABEL
    )


@keeps_only_result
def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 27-element feature array and encoded label for each current candidacy."""
    results = read_archive(spark, data_dir)
    feature_table = training_features(
        results, _read_party_groups(spark, data_dir), TrainingSettings()
    )
    examples = encoding.assemble_examples(
        feature_table, materialize(encoding.fit_encoders(feature_table))
    )
    return examples.select(*CANDIDACY_KEY, "features", "target_encoded")


@keeps_only_result
def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feature rows to an 80/20 train/test split, stratified by class."""
    return splits.stratified_split(materialize(_read_labelled_keys(spark, data_dir)))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training row count and balanced class weight for each class."""
    sizes = splits.split_sizes(splits.class_sizes(_read_labelled_keys(spark, data_dir)))
    return splits.balanced_weights(sizes)
