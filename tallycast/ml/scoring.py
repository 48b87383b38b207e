"""Score rows with a forest's subforests, using MLlib's ``transform``.

Every task deserializes the trees it applies, which takes seconds for a full forest. Large inputs
are therefore scored data-parallel, with one file split per task and no shuffle. Small inputs cannot
amortize that cost, so they are scored model-parallel, with one subforest per task. Both plans sum
the subforests' votes in the same order and give identical results.
"""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    transform,
    try_divide,
    zip_with,
)

from tallycast.core.frames import with_columns_evaluated_once, make_struct, union_all
from tallycast.core.layout import is_plain_scan, scanned_bytes, steps
from tallycast.core.session import run_concurrently
from tallycast.core.workspace import materialize, materialize_in_splits

# Session config: stored bytes per scoring task, at about 90 bytes per row.
SCORING_SPLIT_BYTES = "spark.tallycast.scoringSplitBytes"
_DEFAULT_SPLIT_BYTES = 16 * 1024 * 1024

# Deserializing one node takes about as long as scoring this many stored bytes.
_BYTES_PER_NODE = 2
# Up to this many nodes, deserializing the forest is faster than launching extra jobs.
_LIGHT_FOREST_NODES = 50_000
_ROW_NUMBER = "_row_number"
_SHUFFLE_BY_KEY = "RepartitionByExpression"

Subforests = Sequence[RandomForestClassificationModel]


def stored_for_scoring(df: DataFrame) -> DataFrame:
    """Materialize assembled rows in file splits sized for scoring tasks."""
    split_bytes = df.sparkSession.conf.get(
        SCORING_SPLIT_BYTES, str(_DEFAULT_SPLIT_BYTES)
    )
    return materialize_in_splits(df, int(split_bytes))


def partition_for_scoring(df: DataFrame) -> DataFrame:
    """Keep existing partitioning by file split or key; otherwise use ``stored_for_scoring``."""
    plan_ops = steps(df)
    partition_preserving_ops = {"Project", "Filter", "Join"}
    if _SHUFFLE_BY_KEY in plan_ops:
        plan_ops = plan_ops[: plan_ops.index(_SHUFFLE_BY_KEY)]
        partition_preserving_ops |= {"Window", "Aggregate"}
    return (
        df if partition_preserving_ops.issuperset(plan_ops) else stored_for_scoring(df)
    )


def prepare_scoring_input(df: DataFrame, node_counts: Sequence[int]) -> DataFrame:
    """Prepare the input for ``with_raw_predictions``. Large plain file scans are returned as is."""
    if is_plain_scan(df) and not _is_small_input(df, node_counts):
        return df
    return stored_for_scoring(df.withColumn(_ROW_NUMBER, monotonically_increasing_id()))


def with_raw_predictions(
    df: DataFrame, groves: Subforests, node_counts: Sequence[int]
) -> DataFrame:
    """Add ``_ballots``: each subforest's votes per class, in subforest order.

    Expects the output of ``prepare_scoring_input``.
    """
    if _ROW_NUMBER in df.columns and _is_small_input(df, node_counts):
        return _score_model_parallel(df, groves)
    return _score_data_parallel(df, groves)


def with_vote_shares(df: DataFrame, n_classes: int) -> DataFrame:
    """Add ``probabilities`` computed from ``_ballots``. They are uniform if no tree voted."""
    votes = aggregate(
        "_ballots",
        array_repeat(lit(0.0), max(n_classes, 2)),
        lambda acc, raw_prediction: zip_with(acc, raw_prediction, lambda a, b: a + b),
    )
    df = with_columns_evaluated_once(df, _votes=F.slice(votes, 1, n_classes))
    df = with_columns_evaluated_once(
        df, _cast=aggregate("_votes", lit(0.0), lambda a, b: a + b)
    )
    uniform = lit(1 / n_classes)
    shares = transform("_votes", lambda x: coalesce(try_divide(x, "_cast"), uniform))
    return df.withColumn("probabilities", shares)


def _is_small_input(stored_df: DataFrame, node_counts: Sequence[int]) -> bool:
    """Return whether a core would spend longer deserializing the forest than scoring its rows."""
    total_nodes = sum(node_counts)
    cores = stored_df.sparkSession.sparkContext.defaultParallelism
    if len(node_counts) == 1 or total_nodes <= _LIGHT_FOREST_NODES:
        return False
    return scanned_bytes(stored_df) < cores * total_nodes * _BYTES_PER_NODE


def _score_data_parallel(df: DataFrame, groves: Subforests) -> DataFrame:
    scored = df.withColumn("_inputs", array_to_vector("features"))
    vote_cols = [f"_votes_{index}" for index in range(len(groves))]
    for vote_col, subforest in zip(vote_cols, groves):
        params = {
            subforest.featuresCol: "_inputs",
            subforest.rawPredictionCol: vote_col,
            subforest.probabilityCol: "",
            subforest.predictionCol: "",
        }
        scored = subforest.transform(scored, params)
    return with_columns_evaluated_once(
        scored, _ballots=array(*map(vector_to_array, vote_cols))
    )


def _score_model_parallel(df: DataFrame, groves: Subforests) -> DataFrame:
    """Run one job per subforest, since every task deserializes all the models its job uses."""
    spark = df.sparkSession
    coalesced = df.coalesce(
        max(1, spark.sparkContext.defaultParallelism // len(groves))
    )

    def score_subforest(index: int) -> DataFrame:
        raw_prediction = make_struct(grove=index, votes=col("_ballots")[0]).alias(
            "ballot"
        )
        scored = _score_data_parallel(coalesced, [groves[index]])
        return materialize(scored.select(_ROW_NUMBER, raw_prediction))

    votes_df = union_all(*run_concurrently(spark, score_subforest, range(len(groves))))
    ordered_votes = sort_array(collect_list("ballot"))["votes"]
    return df.join(
        votes_df.groupBy(_ROW_NUMBER).agg(ordered_votes.alias("_ballots")), _ROW_NUMBER
    )
