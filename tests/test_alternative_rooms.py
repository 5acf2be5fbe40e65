"""Tests for offering another room of the same type. All rows, valid or invalid, are synthetic."""

from innledger.plans import availability, queries
from tests.support import make_hotel, make_requests, get_physical_plan, tuples


def make_hotel_with_stays(spark, rooms, stays):
    """Build a hotel from (room_id, room_type_id) rooms and (room_id, check_in, check_out) stays.

    Reservation IDs are assigned sequentially from 1.
    """
    stays_with_ids = list(enumerate(stays, 1))
    return make_hotel(
        spark,
        room=[
            {"room_id": room_id, "room_type_id": type_id, "status": "Available"}
            for room_id, type_id in rooms
        ],
        reservation_room=[
            {"reservation_id": i, "room_id": stay[0]} for i, stay in stays_with_ids
        ],
        reservation=[
            {
                "reservation_id": i,
                "check_in_date": start,
                "check_out_date": end,
                "status": "Confirmed",
            }
            for i, (_, start, end) in stays_with_ids
        ],
    )


def collect_room_offers(hotel, *searches):
    columns = ("room_id", "check_in", "check_out", "reservation_id")
    requests_df = make_requests(
        hotel.spark, "probe", *(dict(zip(columns, row)) for row in searches)
    )
    offers_df = availability.alternative_rooms(
        hotel, requests_df.select("seq", *columns)
    )
    return tuples(offers_df, "seq", "free_rooms", "offered_room_id")


def test_holds_are_filtered_to_searched_period_per_room_type(spark, monkeypatch):
    scanned_holds = []
    original_free_periods = availability.free_periods

    def spy_free_periods(rooms, holds):
        scanned_holds.extend(tuples(holds, "reservation_id"))
        return original_free_periods(rooms, holds)

    monkeypatch.setattr(availability, "free_periods", spy_free_periods)
    stays = [
        (1, "2026-08-01", "2026-08-11"),
        (2, "2026-08-01", "2026-08-10"),
        (2, "2026-08-13", "2026-08-20"),
        (3, "2026-08-11", "2026-08-20"),
        (4, "2020-01-01", "2020-01-05"),
        (5, "2026-08-10", "2026-08-12"),
    ]
    hotel = make_hotel_with_stays(
        spark, [(1, 1), (2, 1), (3, 1), (4, 2), (5, 3)], stays
    )
    offers = collect_room_offers(
        hotel, (1, "2026-08-10", "2026-08-12"), (4, "2020-01-04", "2020-01-06")
    )
    assert offers == [(1, 1, 2), (2, 0, None)]
    assert scanned_holds == [(1,), (4,), (5,)]


def test_searches_and_own_reservations_share_single_sweep(
    spark, messy_folder, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    offers_df = queries.alternative_rooms(spark, messy_folder)
    offers_df.collect()
    final_plan = get_physical_plan(offers_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("AS latest_holder") == 1


def test_handles_nulls_and_duplicate_rooms(spark):
    dates = ("2026-08-10", "2026-08-12")
    rooms = [(1, None), (2, None), (3, 1), (3, 1), (4, 2), (4, 3), (5, 2), (6, 4)]
    hotel = make_hotel_with_stays(
        spark, rooms, [(1, *dates), (4, *dates), (6, *dates), (5, None, None)]
    )
    searches = [(1, *dates), (2, *dates), (3, *dates), (5, *dates, 2), (6, *dates, 3)]
    invalid_searches = [(None, *dates), (6, None, dates[1]), (6, *reversed(dates))]
    assert collect_room_offers(hotel, *searches, *invalid_searches) == [
        (1, 0, None),
        (2, 0, 2),
        (3, 2, 3),
        (3, 2, 3),
        (4, 1, 5),
        (5, 1, 6),
    ]
    assert collect_room_offers(hotel) == []
