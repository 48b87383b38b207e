"""A linear baseline trained on the same features as the random forest, for comparison."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, transform

from tallycast.core.workspace import materialize
from tallycast.ml.forest import to_mllib_examples
from tallycast.ml.model import with_prediction

_RIDGE_PENALTY = 1e-3
_MAX_ITERATIONS = 100
# Keep partitions small because every iteration waits for its slowest task.
_ROWS_PER_PARTITION = 65_536


def logistic_baseline(examples: DataFrame, classes: list[str]) -> DataFrame:
    """Fit a class-balanced multinomial logistic regression on the train split and score all rows.

    Counts and percent changes span many orders of magnitude. Unlike trees, linear models are
    sensitive to this, so the features are first transformed with the inverse hyperbolic sine.
    """
    scaled = materialize(examples.withColumn("features", transform("features", asinh)))
    train = scaled.filter(col("data_split") == "train")
    model = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=_RIDGE_PENALTY,
        maxIter=_MAX_ITERATIONS,
    ).fit(to_mllib_examples(train, len(classes), _ROWS_PER_PARTITION))
    scored = model.transform(scaled.withColumn("features", array_to_vector("features")))
    probabilities = F.slice(vector_to_array("probability"), 1, len(classes))
    result = scored.select(
        *examples.drop("features").columns, probabilities.alias("probabilities")
    )
    return with_prediction(result, classes)
