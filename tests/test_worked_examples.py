"""Business rule tests on small datasets with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from innledger.jobs import bookings, checkouts, payments, statuses
from innledger.plans import (
    availability,
    billing,
    guests,
    occupancy,
    receivables,
    revenue,
)
from tests.support import (
    collect_ordered_by_seq,
    make_dataframe,
    make_hotel,
    make_requests,
    tuples,
)

TODAY = date(2026, 8, 7)


def stay(reservation_id, check_in_day, check_out_day, status):
    return {
        "reservation_id": reservation_id,
        "staff_id": 9,
        "check_in_date": f"2026-08-{check_in_day:02}",
        "check_out_date": f"2026-08-{check_out_day:02}",
        "status": status,
    }


def make_stay(room_id, check_in_day, check_out_day, **extra_fields):
    dates = {
        "check_in": f"2026-08-{check_in_day:02}",
        "check_out": f"2026-08-{check_out_day:02}",
    }
    return {"room_id": room_id, **dates, **extra_fields}


def event(event_id, hall_id, start, end, status="Confirmed"):
    times = {"start_time": f"2026-08-01 {start}", "end_time": f"2026-08-01 {end}"}
    return {"event_id": event_id, "hall_id": hall_id, "status": status, **times}


@pytest.fixture(scope="module")
def hotel(spark):
    return make_hotel(
        spark,
        master_list=[
            {"entry_id": 1, "kind": "room_type", "entry_name": "Single", "rate": 120},
            {"entry_id": 2, "kind": "room_type", "entry_name": "Unbuilt"},
            {"entry_id": 3, "kind": "hall", "entry_name": "Oak", "rate": 60},
            {"entry_id": 4, "kind": "hall", "entry_name": "OAK", "rate": 20},
            {"entry_id": 5, "kind": "hall", "entry_name": "Elm", "rate": 200},
            {"entry_id": 6, "kind": "hall", "entry_name": "Ash", "rate": 10},
            {"entry_id": 9, "kind": "staff"},
        ],
        guest=[{"customer_id": 1}],
        room=[
            {"room_id": 101, "status": "Available"},
            {"room_id": 102, "status": "Occupied"},
            {"room_id": 104, "status": "MAINTENANCE"},
        ],
        reservation=[
            stay(0, 1, 4, "Completed"),
            stay(1, 5, 8, "checked_in"),
            stay(2, 20, 23, "Cancelled"),
            stay(3, 1, 2, "Completed"),
        ],
        reservation_room=[
            {"reservation_id": 0, "room_id": 101, "rate_applied": 120},
            {"reservation_id": 1, "room_id": 102, "rate_applied": 100},
            {"reservation_id": 1, "room_id": 104, "rate_applied": 50},
            {"reservation_id": 2, "room_id": 102, "rate_applied": 90},
        ],
        dining_order=[
            {"order_id": 1, "reservation_id": 0, "order_status": "Paid"},
            {"order_id": 2, "reservation_id": 1, "order_status": "Open"},
            {"order_id": 3, "reservation_id": 3, "order_status": "Open"},
        ],
        order_item=[
            {"order_id": 1, "item_id": 1, "quantity": 2, "price_charged": 24},
            {"order_id": 1, "item_id": 2, "price_charged": 7},
            {"order_id": 2, "price_charged": 10},
            {"order_id": 3, "price_charged": 5},
        ],
        hall_event=[
            event(1, 3, "10:00", "13:00"),
            event(2, 4, "10:45", "12:15"),
            event(3, 5, "10:00", "11:00", "Cancelled"),
            event(4, 6, "10:00", "10:59"),
        ],
        invoice=[
            {
                "invoice_id": 1,
                "total_amount": "100.01",
                "issue_date": "2026-05-31 23:59",
            },
            {"invoice_id": 2, "total_amount": 0, "issue_date": "2026-08-09 08:00"},
        ],
        payment=[{"payment_id": 7, "invoice_id": 1, "amount": "0.01"}] * 2,
        guest_feedback=[
            {"feedback_id": 1, "reservation_id": 1, "rating": 5},
            {"feedback_id": 2, "reservation_id": 2, "rating": 3},
        ],
    )


def test_rates_are_per_night_and_line_prices_are_totals(hotel):
    bills = tuples(
        billing.guest_bill(hotel), "reservation_id", "room_charge", "dining_charge"
    )
    assert bills == [(0, 360, 31), (1, 450, 10), (2, 270, 0)]


def test_total_is_dining_only_without_rooms_and_null_for_unknown_reservation(
    spark, hotel
):
    quotes_df = make_requests(
        spark, "quote", *({"reservation_id": n} for n in (0, 3, 999, None))
    )
    assert collect_ordered_by_seq(
        billing.reservation_total(hotel, quotes_df), "total"
    ) == [391, 5, None, None]


def test_only_whole_hours_are_charged(hotel):
    charges = tuples(
        billing.event_bill(hotel), "event_id", "booked_hours", "hall_charge"
    )
    assert charges == [(1, 3, 180), (2, 1, 20), (3, 1, 200), (4, 0, 0)]


def test_hall_rank_groups_names_case_insensitively_and_skips_ranks_after_ties(hotel):
    ranks = tuples(
        revenue.hall_revenue_rank(hotel), "hall_name", "hall_revenue", "revenue_rank"
    )
    assert ranks == [("Ash", 0, 3), ("Elm", 200, 1), ("OAK", 200, 1)]


def test_revenue_excludes_cancelled_stays_and_events(hotel):
    totals = tuples(revenue.revenue_by_stream(hotel))
    assert totals == [("Dining", 46), ("Events", 200), ("Rooms", 810)]


def test_reviews_count_once_per_room_including_cancelled_stays(hotel):
    ratings = tuples(
        occupancy.rating_breakdown(hotel), "type_name", "reviews", "avg_rating"
    )
    assert ratings == [("Single", 3, Decimal("4.33")), ("Unbuilt", 0, None)]
    assert tuples(
        occupancy.room_type_performance(hotel), "type_name", "times_booked"
    ) == [("Single", 3)]


def test_live_status_is_reported_per_room_or_per_assignment(hotel):
    rooms_df = availability.room_availability(hotel, TODAY)
    assert tuples(rooms_df, "room_id", "live_status", "current_reservation_id") == [
        (101, "Available", None),
        (102, "Occupied", 1),
        (104, "Maintenance", 1),
    ]
    assert availability.room_status_drift(hotel, TODAY).isEmpty()
    per_assignment_df = availability.room_status_drift(
        hotel, TODAY, per_assignment=True
    )
    assert tuples(per_assignment_df, "room_id", "live_status") == [(102, "Available")]


def test_availability(spark, hotel):
    cases = {
        "taken": (make_stay(102, 5, 7), False),
        "arriving on a departure day": (make_stay(102, 8, 10), True),
        "under maintenance": (make_stay(104, 20, 23), False),
        "only a cancelled stay": (make_stay(102, 20, 23), True),
        "a completed stay with id 0": (make_stay(101, 2, 3), False),
        "leaving out the stay itself": (make_stay(101, 2, 3, reservation_id=0), True),
        "no dates": ({"room_id": 101}, True),
        "unknown room": (make_stay(999, 1, 2), False),
    }
    searches_df = make_requests(
        spark, "probe", *(search for search, _ in cases.values())
    )
    actual = collect_ordered_by_seq(
        availability.room_is_available(hotel, searches_df), "available"
    )
    assert dict(zip(cases, actual)) == {
        name: expected for name, (_, expected) in cases.items()
    }


def test_payments_are_deduplicated_and_zero_total_invoice_is_paid(hotel):
    columns = (
        "invoice_id",
        "balance_due",
        "payments_made",
        "days_since_issue",
        "live_status",
    )
    invoices = tuples(receivables.outstanding_invoices(hotel, TODAY), *columns)
    assert invoices == [(1, 100, 1, 68, "Partial"), (2, 0, None, -2, "Paid")]


def test_revenue_trend_skips_empty_months(hotel):
    trend = tuples(
        revenue.monthly_revenue_trend(hotel), "billing_month", "change_on_month"
    )
    assert trend == [("2026-05", None), ("2026-08", Decimal("-100.01"))]


def test_amounts_round_half_up_without_intermediate_rounding(hotel):
    [spender] = tuples(
        guests.above_average_spenders(hotel), "average_invoice", "above_average_by"
    )
    assert spender == (Decimal("50.01"), Decimal("50.01"))


def test_rejected_booking_does_not_block_dates_or_consume_id(spark, hotel):
    booking_fields = {"customer_id": 1, "staff_id": 9, "num_guests": 1}
    requests_df = make_requests(
        spark,
        "book",
        make_stay(101, 20, 23, **booking_fields),
        make_stay(101, 22, 25, **booking_fields),
        make_stay(101, 24, 26, **booking_fields | {"num_guests": 4}),
        make_stay(101, 24, 26, **booking_fields),
        make_stay(101, 24, 26, **booking_fields | {"num_guests": 4}),
    )
    assert tuples(bookings.create_reservations(hotel, requests_df).results) == [
        (1, True, None, 4, 120),
        (2, False, "room_unavailable", None, None),
        (3, False, "over_capacity", None, None),
        (4, True, None, 5, 120),
        (5, False, "room_unavailable", None, None),
    ]


def test_rejected_payment_does_not_reduce_balance(spark, hotel):
    payment_requests = (
        {"invoice_id": 1, "amount": amount, "method": "Cash"}
        for amount in (60, 50, 30, 10)
    )
    changes = payments.record_payments(
        hotel, make_requests(spark, "pay", *payment_requests)
    )
    assert collect_ordered_by_seq(changes.results, "payment_id") == [8, None, 9, 10]
    invoices = tuples(
        hotel.apply(changes)["invoice"], "invoice_id", "amount_paid", "status"
    )
    assert invoices == [(1, Decimal("100.01"), "Paid"), (2, 0, None)]


@pytest.mark.parametrize(
    "release, expected", [(False, "MAINTENANCE"), (True, "Available")]
)
def test_check_out_releases_maintenance_room_only_when_enabled(
    spark, hotel, release, expected
):
    duplicate_requests_df = make_requests(
        spark, "check_out", {"reservation_id": 1}, {"reservation_id": 1}
    )
    changes = checkouts.check_out(
        hotel, duplicate_requests_df, release_maintenance=release
    )
    results = tuples(changes.results, "seq", "reason", "invoice_id", "total_amount")
    assert results == [(1, None, 3, 460), (2, "not_checked_in", None, None)]
    rooms = tuples(hotel.apply(changes)["room"], "room_id", "status")
    assert rooms == [(101, "Available"), (102, "Available"), (104, expected)]


def test_cancelling_future_stay_releases_occupied_room(spark, hotel):
    status_updates = (
        {"reservation_id": 2, "new_status": status}
        for status in ("Confirmed", "Cancelled")
    )
    results_df = statuses.sync_room_status(
        hotel, make_requests(spark, "status", *status_updates)
    ).results
    assert tuples(results_df.filter("last_seq IS NOT NULL")) == [
        (102, "Occupied", "Available", 2)
    ]


def test_double_booked_room_counts_twice_towards_occupancy(spark, hotel):
    stays = [
        stay(0, 1, 4, "Completed"),
        stay(1, 1, 2, "Confirmed"),
        stay(2, 1, 2, "Confirmed"),
    ]
    overbooked_hotel = hotel.with_tables(
        reservation=make_dataframe(spark, "reservation", stays)
    )
    daily_rows = occupancy.daily_occupancy(
        overbooked_hotel, date(2026, 8, 1), date(2026, 8, 4)
    ).collect()
    assert [str(row.occupancy_rate) for row in daily_rows] == [
        "133.3",
        "33.3",
        "33.3",
        "0.0",
    ]
