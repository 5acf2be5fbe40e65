"""Predict cancellation risk with logistic regression on features known at booking time."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, avg, col, count, expr, isnotnull, lit

from innledger.functions.dates import nights
from innledger.models.training import prepare_training_set
from innledger.operators.joins import lookup_join, union_by_name
from innledger.sources.hotel import Hotel
from innledger.sources.scratch import written

# Smoothing: at this many stays, a customer's cancellation rate and the global rate weigh equally.
_PRIOR_STAYS = 5
_HISTORY_SCHEMA = (
    "customer_id bigint, stays bigint, cancellations bigint, general_rate double"
)

_FEATURE_EXPRS = (
    "ln(greatest(nights, 1))",
    "ln(greatest(num_guests, 1))",
    "ln(greatest(rooms, 1))",
    "IF(rooms IS NULL, 1, 0)",
    # Clip room rates so that a mistyped outlier doesn't dominate.
    "ln(least(greatest(coalesce(mean_rate, 100), 10), 2000))",
    "IF(weekday(check_in_date) IN (4, 5), 1, 0)",
    "sin(2 * pi() * dayofyear(check_in_date) / 365.25)",
    "cos(2 * pi() * dayofyear(check_in_date) / 365.25)",
    f"coalesce((cancellations - general_rate * stays) / (stays + {_PRIOR_STAYS}), 0)",
)


def train(hotel: Hotel, cutoff_date: date, model_dir: str) -> None:
    """Fit on labelled stays that check in before ``cutoff_date`` and save to a new directory."""
    stays = written(
        _build_labelled_stays(hotel)
        .filter((col("check_in_date") < cutoff_date) & isnotnull("cancelled"))
        .withColumn("label", col("cancelled").cast("int"))
    )
    customer_history = (
        stays.groupBy("customer_id")
        .agg(count("*").alias("stays"), F.sum("label").alias("cancellations"))
        .withColumn("general_rate", stays.agg(avg("label")).scalar())
    )
    customer_history.write.parquet(f"{model_dir}/customers")

    # Exclude each stay from its own customer's history to prevent label leakage.
    leave_one_out = {
        "stays": expr("stays - 1"),
        "cancellations": expr("cancellations - label"),
    }
    examples = _with_customer_history(stays, model_dir).withColumns(leave_one_out)
    examples = examples.select(
        "reservation_id", "label", _feature_vector(), lit(1.0).alias("weight")
    )
    # Add one low-weight example per class so the fit is defined even if a class is missing.
    prior = hotel.spark.range(0, 2, numPartitions=1).select(
        col("id").alias("label"),
        array_to_vector(array_repeat(lit(0.0), len(_FEATURE_EXPRS))).alias("features"),
        lit(0.01).alias("weight"),
    )
    # With so few features, Newton's method needs far fewer data passes than gradient methods.
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=0.01, tol=1e-3
    )
    model = estimator.fit(
        prepare_training_set(
            union_by_name([examples, prior]), "reservation_id", "label"
        )
    )
    model.save(f"{model_dir}/model")


def score(hotel: Hotel, start_date: date, model_dir: str) -> DataFrame:
    """Return the ``risk`` and ``cancelled`` label of stays arriving on or after ``start_date``."""
    stays = _with_customer_history(
        _build_labelled_stays(hotel).filter(col("check_in_date") >= start_date),
        model_dir,
    )
    model = GeneralizedLinearRegressionModel.load(f"{model_dir}/model")
    scored = model.transform(
        stays.select("reservation_id", "cancelled", _feature_vector())
    )
    return scored.selectExpr("reservation_id", "cancelled", "prediction AS risk")


def _build_labelled_stays(hotel: Hotel) -> DataFrame:
    room_stats = (
        hotel["reservation_room"]
        .groupBy("reservation_id")
        .agg(count("*").alias("rooms"), avg("rate_applied").alias("mean_rate"))
    )
    return (
        hotel["reservation"]
        .join(room_stats, "reservation_id", "left")
        .withColumns(
            {"nights": nights(), "cancelled": expr("lower(status) = 'cancelled'")}
        )
        .drop("staff_id", "status")
    )


def _with_customer_history(stays: DataFrame, model_dir: str) -> DataFrame:
    history = stays.sparkSession.read.schema(_HISTORY_SCHEMA).parquet(
        f"{model_dir}/customers"
    )
    return lookup_join(stays, history, "customer_id")


def _feature_vector() -> Column:
    features_sql = ", ".join(f"CAST({feature} AS DOUBLE)" for feature in _FEATURE_EXPRS)
    return array_to_vector(expr(f"array({features_sql})")).alias("features")
