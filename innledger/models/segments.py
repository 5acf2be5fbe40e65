"""Segment guests with k-means on stay frequency, total nights and recency."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from innledger.functions.dates import nights
from innledger.functions.statuses import status_in
from innledger.models.training import prepare_training_set
from innledger.session import map_concurrently
from innledger.sources.hotel import Hotel
from innledger.sources.scratch import written

NUM_SEGMENTS = 5

_FEATURE_COLUMNS = ("stays", "nights", "days_since")
# k-means only finds a local optimum, so run it with several seeds and keep the best fit.
_SEEDS = (1, 2, 3)
_EPSILON = 1e-12


def guest_segments(
    hotel: Hotel, today: date, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return the three features and the ``segment`` of each known guest with a completed stay.

    Clustering uses ln(1 + x) of each non-constant feature, standardized to mean 0 and variance 1.
    """
    is_past_stay = (nights() > 0) & (F.col("check_out_date") <= today)
    guests = written(
        hotel["reservation"]
        .filter(status_in("status", "Completed") & is_past_stay)
        .groupBy("customer_id")
        .agg(
            count("*").alias("stays"),
            F.sum(nights()).alias("nights"),
            datediff(lit(today), F.max("check_out_date")).alias("days_since"),
        )
        .join(hotel.ids("guest"), "customer_id")
    )
    log_features = [log1p(name) for name in _FEATURE_COLUMNS]
    stats = guests.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats)
        if stddev and stddev > _EPSILON
    ]
    if not scaled_features:
        return guests.withColumn("segment", lit(0))

    features = array_to_vector(array(*scaled_features)).alias("features")
    # The raw features are small integers, so there are far fewer distinct points than guests.
    weighted_points = prepare_training_set(
        guests.groupBy(*_FEATURE_COLUMNS).count().select("*", features),
        *_FEATURE_COLUMNS
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            maxIter=100,
            tol=0.01,
            seed=seed,
        )
        return estimator.fit(weighted_points)

    models = map_concurrently(hotel.spark, fit_kmeans, _SEEDS).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(guests.select("*", features)).drop("features")
