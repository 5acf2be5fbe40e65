"""Tests that the models beat simple baselines on held-out rows, without label leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lower, to_date, when

from innledger import Hotel, defaults
from innledger.models import cancellations, forecast, queries, reviews, segments
from innledger.plans.occupancy import rooms_occupied
from tests.support import make_hotel, write_input_tables


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(spark, folder):
    scored_pdf = queries.cancellation_risk(spark, folder).toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    scored_pdf = scored_pdf.dropna()
    cancelled = scored_pdf.cancelled.astype(bool)
    mean_rank = scored_pdf.risk.rank()[cancelled].mean()
    roc_auc = (mean_rank - (cancelled.sum() + 1) / 2) / (~cancelled).sum()
    assert roc_auc >= 0.62
    assert scored_pdf.risk.mean() == pytest.approx(cancelled.mean(), abs=0.04)


def test_review_rating_model_beats_mean_baseline(spark, folder):
    scored_pdf = queries.review_rating_model(spark, folder).toPandas()
    train_df = (
        Hotel.from_folder(spark, folder)
        .distinct("guest_feedback")
        .where("rating BETWEEN 1 AND 5 AND comments IS NOT NULL")
        .where(to_date("date_submitted") < defaults.REVIEWS_SCORED_FROM)
    )
    [baseline] = train_df.agg(avg("rating")).first()
    assert scored_pdf.predicted_rating.between(1, 5).all()
    mae = (scored_pdf.predicted_rating - scored_pdf.rating).abs().mean()
    assert mae <= 0.75 * (scored_pdf.rating - baseline).abs().mean()


def test_occupancy_forecast_beats_mean_baseline(spark, folder):
    forecast_pdf = queries.occupancy_forecast(spark, folder).toPandas()
    hotel = Hotel.from_folder(spark, folder)
    history_pdf = rooms_occupied(
        hotel, defaults.HISTORY_FROM, defaults.FORECAST_FROM
    ).toPandas()
    baseline = history_pdf[
        history_pdf.stay_date < defaults.FORECAST_FROM
    ].rooms_occupied.mean()
    assert len(forecast_pdf) == 28
    total_abs_error = (forecast_pdf.forecast - forecast_pdf.rooms_occupied).abs().sum()
    assert (
        total_abs_error <= 0.75 * (forecast_pdf.rooms_occupied - baseline).abs().sum()
    )


def test_segments_have_low_within_cluster_variance(spark, folder):
    guests_pdf = queries.guest_segments(spark, folder).toPandas()
    log_features = np.log1p(
        guests_pdf[["stays", "nights", "days_since"]].to_numpy(float)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = guests_pdf.segment.to_numpy()
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.35 * (points**2).sum()
    )


def assert_no_label_leakage(model, cutoff, hotel, altered_hotel, folder):
    def train_and_predict(dataset, name):
        model.train(dataset, cutoff, str(folder / name))
        return {
            row[0]: row[2]
            for row in model.score(dataset, cutoff, str(folder / name)).collect()
        }

    original_predictions = train_and_predict(hotel, "before")
    assert (
        original_predictions
        and original_predictions.items()
        <= train_and_predict(altered_hotel, "after").items()
    )


def test_held_out_statuses_do_not_affect_cancellation_risk(spark, data_dir, tmp_path):
    hotel = Hotel.from_folder(spark, f"{data_dir}/sf0.001")
    cutoff = defaults.RISK_SCORED_FROM
    status = when(col("check_in_date") >= cutoff, "Cancelled").otherwise(col("status"))
    altered_hotel = hotel.with_tables(
        reservation=hotel["reservation"].withColumn("status", status)
    )
    assert_no_label_leakage(cancellations, cutoff, hotel, altered_hotel, tmp_path)


def test_held_out_ratings_and_letter_case_do_not_affect_predictions(
    spark, data_dir, tmp_path
):
    hotel = Hotel.from_folder(spark, f"{data_dir}/sf0.001")
    cutoff = defaults.REVIEWS_SCORED_FROM
    rating = when(to_date("date_submitted") >= cutoff, 2).otherwise(col("rating"))
    overrides = {"rating": rating, "comments": lower("comments")}
    altered_hotel = hotel.with_tables(
        guest_feedback=hotel["guest_feedback"].withColumns(overrides)
    )
    assert_no_label_leakage(reviews, cutoff, hotel, altered_hotel, tmp_path)


def test_future_arrivals_do_not_affect_forecast(spark, data_dir):
    hotel = Hotel.from_folder(spark, f"{data_dir}/sf0.001")
    history_df = hotel["reservation"].where(
        col("check_in_date") < defaults.FORECAST_FROM
    )
    with_future, without_future = (
        forecast.occupancy_forecast(
            dataset, defaults.HISTORY_FROM, defaults.FORECAST_FROM
        ).collect()
        for dataset in (hotel, hotel.with_tables(reservation=history_df))
    )
    assert [day.forecast for day in with_future] == [
        day.forecast for day in without_future
    ]


def test_models_handle_empty_training_data(spark, tmp_path):
    folder = write_input_tables(
        tmp_path,
        reservation=[{"check_in_date": "2026-09-02", "num_guests": -1}],
        guest_feedback=[
            {"comments": ""},
            {"feedback_id": 2, "comments": "unseen words"},
        ],
    )
    assert 0 <= queries.cancellation_risk(spark, folder).first().risk <= 1
    ratings = queries.review_rating_model(spark, folder).collect()
    assert [review.predicted_rating for review in ratings] == [3, 3]
    assert {
        day.forecast for day in queries.occupancy_forecast(spark, folder).collect()
    } == {0}
    assert queries.guest_segments(spark, folder).isEmpty()


def test_identical_guests_share_a_segment(spark):
    stay = {"check_out_date": "2026-08-03", "status": "Completed"}
    hotel = make_hotel(
        spark,
        guest=[{"customer_id": n} for n in range(3)],
        reservation=[{"reservation_id": n, "customer_id": n, **stay} for n in range(3)],
    )
    segmented_guests = segments.guest_segments(hotel, defaults.TODAY).collect()
    assert [guest.segment for guest in segmented_guests] == [0, 0, 0]
