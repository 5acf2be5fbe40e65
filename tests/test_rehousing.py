"""Room reassignment may pick any eligible room, so these tests check invariants, not exact output."""

from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest

from innledger import Hotel
from innledger.plans.availability import holds, sellable_rooms
from innledger.plans.clashes import rehouse_double_bookings
from tests.support import make_hotel, tuples

TODAY = date(2026, 8, 7)


def stays_overlap(a, b):
    return a.check_in < b.check_out and b.check_in < a.check_out


def collect_validated_proposals(hotel):
    room_types = dict(tuples(hotel["room"], "room_id", "room_type_id"))
    holds_by_room = {room: [] for room in room_types}
    for hold in holds(hotel).collect():
        if hold.room_id in room_types and hold.check_out > max(hold.check_in, TODAY):
            holds_by_room[hold.room_id].append(hold)
    displaced_holds = {
        (later.reservation_id, room): later
        for room, room_holds in holds_by_room.items()
        for earlier, later in combinations(sorted(room_holds), 2)
        if stays_overlap(earlier, later)
    }
    proposals = tuples(rehouse_double_bookings(hotel, TODAY))
    assert [proposal[:2] for proposal in proposals] == sorted(displaced_holds)

    sellable_room_ids = [room for (room,) in tuples(sellable_rooms(hotel))]
    for stay_id, room, new_room in sorted(
        proposals, key=lambda proposal: proposal[2] is None
    ):
        hold = displaced_holds[stay_id, room]
        available_rooms = [
            candidate
            for candidate in sellable_room_ids
            if room_types[candidate] == room_types[room]
            and not any(stays_overlap(hold, h) for h in holds_by_room[candidate])
        ]
        if new_room is None:
            assert not available_rooms
        else:
            assert new_room in available_rooms
            holds_by_room[new_room].append(hold)
    return [new_room for _, _, new_room in proposals]


@pytest.mark.parametrize("delivery", ["messy", "sample", "empty"])
def test_proposals_are_conflict_free_and_complete(spark, request, delivery):
    collect_validated_proposals(
        Hotel.from_folder(spark, request.getfixturevalue(f"{delivery}_folder"))
    )


def test_overbooked_stays_are_reassigned_across_rooms_of_the_same_type(
    spark, tiny_tasks
):
    rng, stays = Random(4), []
    for n in range(300):
        start = TODAY + timedelta(rng.randrange(12))
        dates = {
            "check_in_date": start,
            "check_out_date": start + timedelta(rng.randint(1, 3)),
        }
        stays.append({"reservation_id": n, "status": "Confirmed", **dates})
    hotel = make_hotel(
        spark,
        room=[{"room_id": n, "status": "Available"} for n in range(30)],
        reservation=stays,
        reservation_room=[
            {"reservation_id": n, "room_id": max(0, n - 290)} for n in range(300)
        ],
    )
    new_rooms = collect_validated_proposals(hotel)
    assert 0 < new_rooms.count(None) < len(new_rooms) - 100
