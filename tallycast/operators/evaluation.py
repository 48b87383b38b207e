"""Evaluation metrics for winner predictions, per row, per class and per constituency.

The input is any table of scored rows with ``model_name``, ``constituency``, ``party``,
``winning_party``, ``predicted_winner`` and ``prediction_confidence``. Rows without a declared
winner are excluded. Class metrics all derive from the small ``confusion_counts`` table, and
constituency metrics from ``contest_outcomes``, so a job with many reports aggregates its rows once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tallycast.core.frames import explode_records, make_struct
from tallycast.core.workspace import materialize
from tallycast.functions.measures import flag, zero_if_null, safe_divide
from tallycast.functions.ordering import CONFIDENCE_ORDER, first_row
from tallycast.skew import lookup, top_rows

MODEL = ("model_name",)
# Spark sorts fastest when the first key has high cardinality, so constituency comes first.
MODEL_CONTEST = ("constituency", "model_name")
MODEL_CLASS = ("model_name", "class_name")
PREDICTION = (*MODEL_CONTEST, "party", "winning_party", "predicted_winner")

# Sort orders for the two strategies that select a constituency's representative row.
_PICK_ORDERINGS = {"first": ("party",), "confident": CONFIDENCE_ORDER}


def with_model_name(df: DataFrame, name: str = "forest") -> DataFrame:
    """Add the ``model_name`` grouping column to a single model's rows."""
    return df.withColumn("model_name", lit(name))


def declared(scored: DataFrame) -> DataFrame:
    """Filter to scored rows whose contest has a declared winner."""
    return scored.filter(col("winning_party").isNotNull())


def deduplicate_predictions(prediction_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate logged predictions so that retries do not inflate row counts."""
    return prediction_log.select(*PREDICTION, *extra_cols).distinct()


def is_correct() -> Column:
    """Return whether the predicted winner matches the declared winner."""
    return col("predicted_winner") == col("winning_party")


def _with_accuracy(counts: DataFrame, total: str) -> DataFrame:
    return counts.withColumns(
        {
            "n_wrong": col(total) - col("n_correct"),
            "accuracy": safe_divide("n_correct", total),
        }
    )


def row_accuracy(scored: DataFrame) -> DataFrame:
    """Compute row-level accuracy per model, for ``all`` rows and the train and test splits."""
    split = col("data_split")
    per_split = (
        declared(scored)
        .groupBy(*MODEL, when(split.isin("train", "test"), split).alias("data_split"))
        .agg(count("*").alias("n_rows"), count_if(is_correct()).alias("n_correct"))
    )
    counts = (
        per_split.withColumn(
            "data_split", explode(array_compact(array(lit("all"), split)))
        )
        .groupBy(*MODEL, "data_split")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_correct").alias("n_correct"))
    )
    return _with_accuracy(counts, "n_rows")


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Return the non-zero cells of each model's confusion matrix."""
    actual = col("winning_party").alias("actual_party")
    predicted = col("predicted_winner").alias("predicted_party")
    return (
        declared(scored)
        .groupBy(*MODEL, actual, predicted)
        .agg(count("*").alias("n_rows"))
    )


def class_counts(cells: DataFrame) -> DataFrame:
    """Sum confusion counts into support, predicted rows and true positives per model and class."""
    actual = col("actual_party")
    predicted = col("predicted_party")
    n = col("n_rows")
    partial_counts = explode_records(
        make_struct(
            class_name=actual,
            support=n,
            n_predicted=0,
            n_hits=n * flag(actual == predicted),
        ),
        make_struct(class_name=predicted, support=0, n_predicted=n, n_hits=0),
    )
    sums = [F.sum(name).alias(name) for name in ("support", "n_predicted", "n_hits")]
    return cells.select(*MODEL, partial_counts).groupBy(*MODEL_CLASS).agg(*sums)


def class_scores(
    true_positives: Column, n_predicted: Column, support: Column
) -> dict[str, Column]:
    """Compute precision, recall and F1 from a class's counts; division by zero gives 0."""
    precision = safe_divide(true_positives, n_predicted)
    recall = safe_divide(true_positives, support)
    return {
        "precision_score": precision,
        "recall_score": recall,
        "f1_score": safe_divide(2 * precision * recall, precision + recall),
    }


def with_class_scores(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to ``class_counts``."""
    return counts.withColumns(
        class_scores(col("n_hits"), col("n_predicted"), col("support"))
    )


def top_classes(cells: DataFrame, n: int = 10) -> DataFrame:
    """Return each model's top ``n`` classes by support, with their rank and ``class_counts``."""
    return top_rows(
        class_counts(cells), MODEL, ("-support", "class_name"), n, "class_rank"
    )


def _dense_confusion_matrix(cells: DataFrame, classes: DataFrame) -> DataFrame:
    """Build the dense matrix over ``classes``, nesting its columns in ``actual`` and ``predicted``.

    The self-join is over class names, not scored rows, so it is exactly as large as the output.
    """
    actual, predicted = (
        classes.select(
            *MODEL, col("class_name").alias(f"{axis}_party"), struct("*").alias(axis)
        )
        for axis in ("actual", "predicted")
    )
    cores = cells.sparkSession.sparkContext.defaultParallelism
    class_pairs = actual.repartition(cores, "actual_party").join(predicted, list(MODEL))
    matrix = lookup(class_pairs, cells, [*MODEL, "actual_party", "predicted_party"])
    return matrix.withColumn("n_rows", zero_if_null("n_rows"))


def confusion_matrix(cells: DataFrame) -> DataFrame:
    """Return each model's row counts by actual and predicted winner, including zero cells."""
    cells = materialize(cells)
    matrix = _dense_confusion_matrix(cells, class_counts(cells).select(*MODEL_CLASS))
    return matrix.select(*MODEL, "actual_party", "predicted_party", "n_rows")


def top_confusion_matrix(cells: DataFrame, n: int = 10) -> DataFrame:
    """Return the confusion matrix for each model's top ``n`` classes, with ranks and support."""
    cells = materialize(cells)
    return _dense_confusion_matrix(cells, top_classes(cells, n)).select(
        *MODEL,
        "actual_party",
        "predicted_party",
        col("actual.class_rank").alias("actual_rank"),
        col("predicted.class_rank").alias("predicted_rank"),
        col("actual.support").alias("actual_support"),
        "n_rows",
    )


def class_report(cells: DataFrame, n: int = 10) -> DataFrame:
    """Report precision, recall, F1 and support for each model's top classes, using all its rows."""
    return with_class_scores(top_classes(cells, n)).select(
        *MODEL_CLASS,
        "class_rank",
        "precision_score",
        "recall_score",
        "f1_score",
        "support",
    )


def class_report_averages(cells: DataFrame, n: int = 10) -> DataFrame:
    """Compute the micro, macro and support-weighted averages of each model's class report."""
    support = F.sum("support")
    micro = class_scores(F.sum("n_hits"), F.sum("n_predicted"), support)
    macro = {name: avg(name) for name in micro}
    weighted = {
        name: safe_divide(F.sum(col(name) * col("support")), support) for name in micro
    }
    averages = array(
        make_struct(average_kind="micro", **micro),
        make_struct(average_kind="macro", **macro),
        make_struct(average_kind="weighted", **weighted),
    )
    return (
        with_class_scores(top_classes(cells, n))
        .groupBy(*MODEL)
        .agg(averages.alias("averages"), support.alias("support"))
        .select(*MODEL, inline("averages"), "support")
    )


def _representative_rows(scored: DataFrame) -> DataFrame:
    """Return the row each strategy selects per model and constituency, as struct columns."""
    aggregates = [
        first_row([*order, "predicted_winner", "winning_party"]).alias(pick)
        for pick, order in _PICK_ORDERINGS.items()
    ]
    return declared(scored).groupBy(*MODEL_CONTEST).agg(*aggregates)


def contest_outcomes(scored: DataFrame) -> DataFrame:
    """Evaluate the ``first`` and the most ``confident`` row of each model and constituency."""
    outcomes = [
        make_struct(
            pick=pick,
            party=col(f"{pick}.party"),
            predicted_winner=col(f"{pick}.predicted_winner"),
            actual_winner=col(f"{pick}.winning_party"),
        )
        for pick in _PICK_ORDERINGS
    ]
    return (
        _representative_rows(scored)
        .select(*MODEL, "constituency", explode_records(*outcomes))
        .withColumn("correct", flag(col("predicted_winner") == col("actual_winner")))
    )


def contest_accuracy(outcomes: DataFrame) -> DataFrame:
    """Compute constituency-level accuracy per model and selection strategy (``pick``)."""
    counts = outcomes.groupBy(*MODEL, "pick").agg(
        count("*").alias("n_contests"), F.sum("correct").alias("n_correct")
    )
    return _with_accuracy(counts, "n_contests")


def outcome_samples(outcomes: DataFrame, n: int = 10, pick: str = "first") -> DataFrame:
    """Return each model's first ``n`` correct and ``n`` incorrect outcomes by constituency name."""
    selected = outcomes.filter(col("pick") == pick)
    return top_rows(
        selected, [*MODEL, "correct"], ["constituency"], n, "sample_no"
    ).select(
        *MODEL,
        "correct",
        "sample_no",
        "constituency",
        "actual_winner",
        "predicted_winner",
    )


def confidence_calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare mean confidence with constituency-level accuracy per model and confidence bin."""
    bin_index = floor(col("prediction_confidence") * n_bins)
    return (
        _representative_rows(scored)
        .select(*MODEL, "confident.*")
        .withColumn(
            "band", greatest(least(bin_index, lit(n_bins - 1)), lit(0)).cast("int")
        )
        .groupBy(*MODEL, "band")
        .agg(
            count("*").alias("n_contests"),
            avg("prediction_confidence").alias("mean_confidence"),
            avg(flag(is_correct())).alias("accuracy"),
        )
    )
