"""Scene classification from colour profiles."""

from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.storage import files

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Effective number of observations contributed by a single-colour image.
_IMAGE_WEIGHT = 8.0


def normalize_label(label: Column | str) -> Column:
    """Trim spaces from a manual label and lowercase its ASCII letters; return null if empty."""
    return F.nullif(
        F.translate(F.trim(label), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        F.lit(""),
    )


def _with_features(df: DataFrame) -> DataFrame:
    # Take square roots so that one large area, such as the sky, does not dominate the features.
    weights = F.transform(
        "profile", lambda frequency: F.sqrt(frequency) * _IMAGE_WEIGHT
    )
    return df.withColumn("features", array_to_vector(weights))


class SceneTagger:
    """Naive Bayes classifier on the colour ``profile``, trained in one pass over labelled data."""

    def __init__(self, model: PipelineModel | None):
        self._model = model

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Train on a materialized DataFrame with a ``profile`` and a non-null ``label``."""
        if train_df.isEmpty():
            return cls(None)
        indexer = StringIndexer(inputCol="label", outputCol="scene_no")
        estimator = NaiveBayes(labelCol="scene_no", smoothing=0.05)
        return cls(Pipeline(stages=[indexer, estimator]).fit(_with_features(train_df)))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path) if files.exists(path) else None)

    def save(self, path: str) -> None:
        """Save the model in Spark ML format. Nothing is written if it is untrained."""
        if self._model is not None:
            self._model.save(path)

    def tag(self, df: DataFrame) -> DataFrame:
        """Replace ``profile`` with the predicted ``tag``, or null if the model is untrained."""
        if self._model is None:
            return df.drop("profile").withColumn("tag", F.lit(None).cast("string"))
        indexer, classifier = self._model.stages
        decoder = IndexToString(
            inputCol="prediction", outputCol="tag", labels=indexer.labelsArray[0]
        )
        tagged_df = decoder.transform(classifier.transform(_with_features(df)))
        return tagged_df.select(*df.drop("profile").columns, "tag")
