"""K-means clustering of images by colour profile. Each cluster represents a colour mood."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from framelake.functions.arrow import matrix_to_list_array, vectorized_udf
from framelake.functions.histograms import PROFILE_SIZE
from framelake.storage.scratch import materialize

N_CLUSTERS = 8

# Maximum profiles per task; k-means caches about 30 MB for them and scans it on every iteration.
TASK_PROFILES = 50_000

# Clustering has converged once at most this fraction of rows is closer to another cluster's mean.
_CONVERGENCE_TOLERANCE = 0.02
# Squared distances below this are treated as floating-point error.
_SAME_PROFILE_TOLERANCE = 1e-24


def _squared_distances(centres: np.ndarray) -> Column:
    def compute_distances(profiles: pa.Array) -> pa.Array:
        points = profiles.flatten().to_numpy().reshape(-1, PROFILE_SIZE)
        return matrix_to_list_array(
            np.column_stack([((points - c) ** 2).sum(axis=1) for c in centres])
        )

    return vectorized_udf(compute_distances, ArrayType(DoubleType()))("profile")


def assign_clusters(df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the index of the centre nearest to each ``profile`` and the squared distance to it."""
    return df.withColumn("distances", _squared_distances(centres)).selectExpr(
        *df.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS cluster_no",
        "array_min(distances) AS sq_distance",
    )


def fit_clusters(
    df: DataFrame, n_clusters: int = N_CLUSTERS
) -> tuple[DataFrame, np.ndarray]:
    """Cluster a materialized DataFrame by ``profile``; return the assignments and cluster means.

    Spark's k-means can leave a cluster empty or stop before assignments converge. Empty clusters
    are reseeded with the profile farthest from its centre, and updates continue until convergence.
    """
    if df.isEmpty():
        return assign_clusters(df, np.zeros((1, PROFILE_SIZE))), np.zeros(
            (0, PROFILE_SIZE)
        )
    df = _limit_partition_size(df)
    features_df = df.select(array_to_vector("profile").alias("features"))
    centres = np.array(
        KMeans(k=n_clusters, seed=0, tol=0.01).fit(features_df).clusterCenters()
    )
    while True:
        assigned_df = assign_clusters(df, centres)
        means, farthest = _means_and_farthest_row(assigned_df)
        if len(means) < n_clusters and farthest.sq_distance > _SAME_PROFILE_TOLERANCE:
            centres = np.vstack([means, farthest.profile])
            continue
        if len(means) == len(centres):
            scored_df = assigned_df.withColumn("distances", _squared_distances(means))
            scored_df = scored_df.withColumn(
                "sq_distance", F.expr("distances[cluster_no]")
            )
            (reassign_rate,) = scored_df.selectExpr(
                "avg(int(array_min(distances) < sq_distance))"
            ).first()
            if reassign_rate <= _CONVERGENCE_TOLERANCE:
                return scored_df.drop("distances"), means
        centres = means


def _limit_partition_size(df: DataFrame) -> DataFrame:
    """Repartition if a partition has too many rows, e.g. when sized for sparse histograms."""
    partition_sizes_df = df.groupBy(F.spark_partition_id()).count()
    n_rows, max_partition_rows = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    if max_partition_rows <= TASK_PROFILES:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return materialize(df.repartition(max(n_rows // TASK_PROFILES + 1, n_cores)))


def _means_and_farthest_row(df: DataFrame) -> tuple[np.ndarray, Row]:
    """Return the mean profile of each non-empty cluster and the row farthest from its centre."""
    mean = Summarizer.mean(array_to_vector("profile"))
    farthest = F.max(F.struct("sq_distance", "profile"))
    _, means, farthest_rows = zip(
        *sorted(df.groupBy("cluster_no").agg(mean, farthest).collect())
    )
    return np.array(means), max(farthest_rows)


def centres_to_table(spark: SparkSession, centres: np.ndarray) -> DataFrame:
    """Build a DataFrame of ``cluster_no`` and ``centre``, with one row per cluster."""
    cluster_ids = np.arange(len(centres), dtype=np.int32)
    return spark.createDataFrame(
        pa.table({"cluster_no": cluster_ids, "centre": matrix_to_list_array(centres)})
    )


def centres_from_table(centres_df: DataFrame) -> np.ndarray:
    """Collect the output of ``centres_to_table`` back into an array of centres."""
    return np.array([row.centre for row in centres_df.orderBy("cluster_no").collect()])
