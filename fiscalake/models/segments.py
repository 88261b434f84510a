"""Cluster suppliers by billing frequency, amount and number of units billed."""

from operator import itemgetter

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.money import total_or_zero
from fiscalake.reports.suppliers import supplier_accruals
from fiscalake.scratch import materialize

MEASURES = ["accrual_count", "accrued", "unit_count"]


def _log_scaled_features() -> list[Column]:
    return [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in MEASURES
    ]


def fit_centroids(
    suppliers_df: DataFrame, num_segments: int, seed: int = 1
) -> list[list[float]]:
    """Fit k-means on all suppliers and return up to `num_segments` centroids, sorted by ascending amount."""
    features_df = suppliers_df.select(F.array(*_log_scaled_features()).alias("point"))
    # Spark's k-means fails with fewer than two distinct points.
    if len(distinct_points := features_df.distinct().take(2)) < 2:
        return [row.point for row in distinct_points]
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005)
    model = kmeans.fit(features_df.select(array_to_vector("point").alias("features")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return sorted(centroids, key=itemgetter(MEASURES.index("accrued")))


def nearest_centroid_index(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid nearest to each supplier."""
    distances = F.array(
        *(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(_log_scaled_features(), centroid)
            )
            for centroid in centroids
        )
    )
    return (
        (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
        if centroids
        else F.lit(0)
    )


def supplier_segments(expediente_fase: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each supplier's `MEASURES` and the `segment` of its nearest centroid on a log scale.

    Segments are numbered from 0 in ascending order of amount.
    """
    measures_df = (
        supplier_accruals(expediente_fase)
        .groupBy("ruc")
        .agg(
            F.count("*").alias("accrual_count"),
            total_or_zero("monto_nacional").alias("accrued"),
            F.count_distinct("sec_ejec").alias("unit_count"),
        )
    )
    suppliers_df = materialize(measures_df.sortWithinPartitions("ruc"), "suppliers")
    return suppliers_df.withColumn(
        "segment", nearest_centroid_index(fit_centroids(suppliers_df, num_segments))
    )
