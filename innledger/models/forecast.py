"""Forecast room occupancy for the coming weeks from weekly and yearly seasonality."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, lit, log1p, when

from innledger.plans.occupancy import rooms_occupied
from innledger.sources.hotel import Hotel
from innledger.sources.scratch import checkpoint_dataframe

FORECAST_DAYS = 28

# The first days of history omit guests who checked in earlier, so they are down-weighted.
_RAMP_UP_DAYS = 7
_FEATURE_EXPRS = (
    *(f"IF(weekday(stay_date) = {day}, 1D, 0D)" for day in range(1, 7)),
    "sin(2 * pi() * dayofyear(stay_date) / 365.25)",
    "cos(2 * pi() * dayofyear(stay_date) / 365.25)",
)


def occupancy_forecast(
    hotel: Hotel,
    history_start: date,
    forecast_start: date,
    horizon_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return the daily ``forecast`` and actual ``rooms_occupied`` for ``horizon_days`` days.

    The model is trained only on dates before ``forecast_start``. The target is log-transformed, so
    weekday and seasonal effects are multiplicative.
    """
    if history_start >= forecast_start:
        raise ValueError("The history must begin before the forecast does")
    forecast_end = forecast_start + timedelta(days=horizon_days - 1)
    is_after_ramp_up = datediff("stay_date", lit(history_start)) >= _RAMP_UP_DAYS
    daily_occupancy = checkpoint_dataframe(
        rooms_occupied(hotel, history_start, forecast_end)
    ).withColumns(
        {
            "label": log1p("rooms_occupied"),
            "weight": when(is_after_ramp_up, 1.0).otherwise(0.001),
            "features": array_to_vector(expr(f"array({', '.join(_FEATURE_EXPRS)})")),
        }
    )
    # With one row per day, a single sorted partition makes the floating-point fit reproducible.
    history = daily_occupancy.filter(col("stay_date") < forecast_start).coalesce(1)
    estimator = LinearRegression(weightCol="weight", solver="normal", regParam=1e-4)
    model = estimator.fit(history.sortWithinPartitions("stay_date"))
    return (
        model.transform(daily_occupancy.filter(col("stay_date") >= forecast_start))
        .selectExpr(
            "stay_date", "rooms_occupied", "greatest(expm1(prediction), 0D) AS forecast"
        )
        .orderBy("stay_date")
    )
