"""Predict a review's rating from its text with ridge regression on unigrams and bigrams."""

from datetime import date

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    to_date,
)

from innledger.models.training import prepare_training_set
from innledger.operators.joins import union_by_name
from innledger.sources.hotel import Hotel

LOWEST_RATING, HIGHEST_RATING = 1, 5

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++|\p{So}"
_NUM_HASH_FEATURES = 2**15


def train(hotel: Hotel, cutoff_date: date, model_dir: str) -> None:
    """Fit on reviews submitted before ``cutoff_date`` and save to a new directory."""
    reviews = _get_rated_reviews(hotel).filter(to_date("date_submitted") < cutoff_date)
    # Add one empty, neutral review so the fit is defined even with no training data.
    prior = hotel.spark.range(1).selectExpr("3 AS rating", "'' AS comments")
    examples = _with_features(union_by_name([reviews, prior])).select(
        "feedback_id", "rating", "features"
    )
    estimator = LinearRegression(labelCol="rating", regParam=0.3, maxIter=20, tol=1e-3)
    estimator.fit(prepare_training_set(examples, "feedback_id")).save(model_dir)


def score(hotel: Hotel, start_date: date, model_dir: str) -> DataFrame:
    """Return ``predicted_rating`` and ``rating`` for reviews submitted on or after ``start_date``."""
    reviews = _with_features(
        _get_rated_reviews(hotel).filter(to_date("date_submitted") >= start_date)
    )
    return (
        LinearRegressionModel.load(model_dir)
        .transform(reviews)
        .selectExpr(
            "feedback_id",
            "rating",
            f"least(greatest(prediction, {LOWEST_RATING}), {HIGHEST_RATING}) AS predicted_rating",
        )
    )


def _get_rated_reviews(hotel: Hotel) -> DataFrame:
    reviews = hotel.distinct("guest_feedback", "rating", "comments", "date_submitted")
    has_valid_rating = col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    return reviews.filter(has_valid_rating & isnotnull("comments"))


def _with_features(reviews: DataFrame) -> DataFrame:
    """Add term frequencies, L1-normalized so that longer reviews don't get more extreme scores."""
    tokenized = reviews.withColumn(
        "words", regexp_extract_all(lower("comments"), lit(_WORD_PATTERN), 0)
    )
    bigrams = "zip_with(words, slice(words, 2, size(words)), (word, next) -> concat(word, ' ', next))"
    terms = tokenized.withColumn(
        "terms", expr(f"concat(words, array_compact({bigrams}))")
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, inputCol="terms", outputCol="counts"
    )
    normalizer = Normalizer(p=1.0, inputCol="counts", outputCol="features")
    return normalizer.transform(hashing_tf.transform(terms))
