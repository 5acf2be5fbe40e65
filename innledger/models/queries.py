"""Model entry points: each ``query(spark, folder)`` fits and applies a model on a delivery folder.

Persisted models are saved to ``output``, which defaults to a new shared scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from innledger import defaults
from innledger.models import cancellations, forecast, reviews, segments
from innledger.sources.scratch import new_scratch_path
from innledger.sources.versions import open_tables


def cancellation_risk(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: date = defaults.RISK_SCORED_FROM,
) -> DataFrame:
    """Train on stays before ``since`` and predict the cancellation risk of the remaining stays."""
    hotel = open_tables(spark, folder)
    output = output or new_scratch_path(spark, "cancellations")
    cancellations.train(hotel, since, output)
    return cancellations.score(hotel, since, output)


def review_rating_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: date = defaults.REVIEWS_SCORED_FROM,
) -> DataFrame:
    """Train on reviews before ``since`` and predict the remaining reviews' ratings from their text."""
    hotel = open_tables(spark, folder)
    output = output or new_scratch_path(spark, "reviews")
    reviews.train(hotel, since, output)
    return reviews.score(hotel, since, output)


def occupancy_forecast(
    spark: SparkSession, folder: str, since: date = defaults.FORECAST_FROM
) -> DataFrame:
    """Return forecast and actual occupancy for the four weeks starting on ``since``."""
    return forecast.occupancy_forecast(
        open_tables(spark, folder), defaults.HISTORY_FROM, since
    )


def guest_segments(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """Cluster guests into five segments."""
    return segments.guest_segments(open_tables(spark, folder), today)
