"""Patient segmentation by age and healthcare utilisation."""

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.analytics.patients import build_overview
from chartlake.models.common import MAX_AGE
from chartlake.session import map_concurrently
from chartlake.sources.scratch import materialize, materialized

_COUNT_COLUMNS = ("encounter_count", "observation_count", "condition_count")

# k-means can converge to a poor local optimum, so fit once per seed and keep the best model.
_SEEDS = (1, 2, 3)


def segment_patients(
    histories: Mapping[str, DataFrame], year: int, num_segments: int = 5
) -> DataFrame:
    """Assign a ``segment`` to each patient with a plausible age, numbered by ascending mean age.

    The features are age and the three log-transformed counts, each standardised. Patients with
    identical features are clustered as one weighted point, so the iterations run on far fewer
    rows than there are patients.
    """
    patients = materialize(
        build_overview(histories, year)
        .filter(F.col("age").between(0, MAX_AGE))
        .select("patient_id", "age", *_COUNT_COLUMNS)
    )
    feature_cols = [F.col("age"), *map(F.log1p, _COUNT_COLUMNS)]
    means, stddevs = patients.agg(
        F.array(*map(F.avg, feature_cols)), F.array(*map(F.stddev_pop, feature_cols))
    ).first()
    if not any(map(_has_variance, stddevs)):
        return patients.withColumn("segment", F.lit(0))

    features = _standardise_features(feature_cols, means, stddevs).alias("features")
    with materialized(
        patients.groupBy("age", *_COUNT_COLUMNS).count()
    ) as weighted_points:
        model = _fit_best_model(weighted_points.select(features, "count"), num_segments)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(patients.select("*", features))
    return predictions.select(
        *patients.columns, F.get(segment_ids, "prediction").alias("segment")
    )


def _has_variance(deviation: float | None) -> bool:
    return deviation is not None and deviation > 1e-9


def _standardise_features(
    feature_cols: Sequence[Column], means: Sequence[float], stddevs: Sequence[float]
) -> Column:
    scaled = (
        (feature - mean) / stddev if _has_variance(stddev) else F.lit(0.0)
        for feature, mean, stddev in zip(feature_cols, means, stddevs, strict=True)
    )
    return array_to_vector(F.array(*scaled))


def _fit_best_model(points: DataFrame, num_segments: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, weightCol="count", tol=0.02).fit(
            points
        )

    models = map_concurrently(points.sparkSession, fit, _SEEDS).values()
    return min(models, key=lambda model: model.summary.trainingCost)
