"""Training and evaluation of binary classifiers on human labels."""

from collections.abc import Sequence
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.functions.hashes import N_CELLS
from framelake.storage import files
from framelake.storage.scratch import materialize_and_count

# One in this many labelled rows is held out for evaluation.
HOLDOUT_MODULUS = 5


def is_held_out(id_col: str) -> Column:
    """Return whether a row belongs to the holdout set, based on its id."""
    return F.col(id_col) % HOLDOUT_MODULUS == 0


def as_features(columns: Sequence[Column]) -> Column:
    """Assemble the ``features`` column expected by ``BinaryClassifier``."""
    return F.array(*columns).cast("array<double>").alias("features")


class BinaryClassifier:
    """Logistic regression, robust to a few incorrect labels. Predicts 0 when untrained."""

    def __init__(self, model: LogisticRegressionModel | None):
        self._model = model

    @classmethod
    def fit(cls, df: DataFrame, verdict: str) -> Self:
        """Train on ``features``, using the boolean column named by ``verdict`` as the label."""
        label = F.col(verdict).cast("double").alias("label")
        train_df, n_examples = materialize_and_count(
            df.select(array_to_vector("features").alias("vector"), label)
        )
        estimator = LogisticRegression(
            featuresCol="vector", family="binomial", regParam=1e-3, tol=1e-4
        )
        return cls(estimator.fit(train_df) if n_examples else None)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(LogisticRegressionModel.load(path) if files.exists(path) else None)

    def save(self, path: str) -> None:
        """Save the model in Spark ML format. Nothing is written if it is untrained."""
        if self._model is not None:
            self._model.save(path)

    def judge(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Replace ``features`` with ``probability`` and a prediction (``probability >= 0.5``)."""
        if self._model is None:
            scored_df = df.withColumn("probability", F.lit(0.0))
        else:
            scored_df = self._model.transform(
                df.withColumn("vector", array_to_vector("features"))
            )
            positive_probability = vector_to_array("probability")[1]
            scored_df = scored_df.select(
                *df.columns, positive_probability.alias("probability")
            )
        return scored_df.drop("features").withColumn(
            prediction_col, F.col("probability") >= 0.5
        )


def evaluate_predictions(
    held_out: DataFrame, verdict: str, **predictions: Column
) -> DataFrame:
    """Compute the accuracy and F1 score of each named prediction against the holdout labels."""
    prediction_structs = [
        F.struct(F.lit(name).alias("decider"), prediction.alias("call"))
        for name, prediction in predictions.items()
    ]
    f1 = "2 * count_if(call AND truth) / greatest(count_if(call) + count_if(truth), 1)"
    return (
        held_out.select(
            F.col(verdict).alias("truth"), F.inline(F.array(*prediction_structs))
        )
        .groupBy("decider")
        .agg(
            F.count("*").alias("n_held_out"),
            F.expr("count_if(call = truth) / count(*) AS accuracy"),
            F.expr(f1).alias("f1"),
        )
    )


def threshold_curve(pairs_df: DataFrame, verdict: str) -> DataFrame:
    """Compute TP, FP, FN and F1 against the labels for every hash ``distance`` threshold.

    ``best`` marks the lowest threshold with the highest F1 score. Pairs are first aggregated by
    distance, so the windows process 257 rows regardless of input size.
    """
    thresholds_df = pairs_df.sparkSession.range(N_CELLS + 1).selectExpr(
        "int(id) AS distance"
    )
    counts_df = (
        pairs_df.filter("distance IS NOT NULL")
        .select("distance", verdict)
        .unionByName(thresholds_df, allowMissingColumns=True)
        .groupBy(F.col("distance").alias("max_distance"))
        .agg(
            F.count_if(verdict).alias("n_true"),
            F.count_if(~F.col(verdict)).alias("n_false"),
        )
    )
    return (
        counts_df.selectExpr(
            "max_distance",
            "sum(n_true) OVER (ORDER BY max_distance) AS tp",
            "sum(n_false) OVER (ORDER BY max_distance) AS fp",
            "sum(n_true) OVER (ORDER BY max_distance DESC) - n_true AS fn",
        )
        .selectExpr("*", "if(tp = 0, 0D, 2 * tp / (2 * tp + fp + fn)) AS f1")
        .selectExpr(
            "*", "row_number() OVER (ORDER BY f1 DESC, max_distance) = 1 AS best"
        )
    )
