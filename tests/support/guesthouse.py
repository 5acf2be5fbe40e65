"""A guesthouse dataset small enough to verify results by hand. All people and logins are synthetic."""


def _rows(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def _make_stay_dates(check_in_day, check_out_day):
    return {
        "check_in": f"2026-08-{check_in_day:02}",
        "check_out": f"2026-08-{check_out_day:02}",
    }


_LOGIN_PAYLOAD = (
    '{"username": "porter", "password_hash": "$2b$12$made-up", "role": "manager"}'
)

TABLES = {
    "master_list": _rows(
        "entry_id kind entry_name category capacity rate",
        (1, "room_type", "Single", None, 2, 100),
        (3, "hall", "Oak", None, 10, 60),
        (7, "menu_item", "Soup", "Starter", 0, 5),
        (8, "menu_item", "Salad", "Starter", 0, 6),
        (9, "staff", "n" * 51, "Desk", 0, 0),
    ),
    "guest": _rows(
        "customer_id full_name email phone id_number nationality",
        (1, "Ann", "a@made-up.example", "p1", "i1", " "),
        (2, "Ann B", "A@made-up.example", "p2", "i2", None),
        (3, "Cy", "c@made-up.example", "p2", "i3", "Nowhere"),
        (4, "Di", None, "p4", "i4", None),
    ),
    "room": _rows(
        "room_id status",
        *((room_id, "Available") for room_id in (101, 102, 103)),
        (104, "Maintenance"),
    ),
    "reservation": _rows(
        "reservation_id customer_id staff_id check_in_date check_out_date status",
        (1, 1, 9, "2026-08-05", "2026-08-08", "Checked_In"),
        (2, 2, 9, "2026-08-07", "2026-08-10", "Confirmed"),
        (3, 4, 9, "2026-08-09", "2026-08-11", "Confirmed"),
        (4, 4, 9, "2026-07-30", "2026-08-02", "Completed"),
        (5, 1, 9, "2026-08-20", "2026-08-22", "Cancelled"),
    ),
    "reservation_room": _rows(
        "reservation_id room_id rate_applied",
        (1, 101, 100),
        (2, 101, 80),
        (3, 101, 90),
        (4, 102, 50),
        (5, 103, 70),
    ),
    "hall_event": _rows(
        "event_id customer_id hall_id start_time end_time expected_guests status",
        (1, 1, 3, "2026-08-01 10:00", "2026-08-01 13:00", 5, "Completed"),
        (2, 2, 3, "2026-08-01 12:00", "2026-08-01 14:30", 15, "Completed"),
        (3, 3, 3, "2026-09-01 10:00", "2026-09-01 11:00", 10, "Pending_Deposit"),
        (4, 4, 3, "2026-09-02 10:00", "2026-09-02 11:00", 10, "Cancelled"),
    ),
    "dining_order": _rows(
        "order_id reservation_id order_status", (1, 1, "Open"), (2, 2, "Open")
    ),
    "order_item": _rows("order_id item_id quantity price_charged", (1, 7, 2, 9)),
    "invoice": _rows(
        "invoice_id customer_id event_id issue_date total_amount amount_paid status",
        (1, 1, 1, "2026-06-01 09:00", 180, 180, "Paid"),
        (2, 1, None, "2026-07-20 09:00", 2000, 0, "Unpaid"),
        (3, 3, 3, "2026-08-10 09:00", 60, 10, "Partial"),
    ),
    "payment": _rows(
        "payment_id invoice_id payment_date amount",
        *[(1, 1, "2026-06-02 09:00", 100)] * 2,
        (2, 3, "2026-08-01 09:00", 10),
    ),
    "guest_feedback": _rows(
        "feedback_id customer_id rating", *[(1, 2, 5)] * 2, (2, 2, 4), (3, 2, 9)
    ),
    "desk_request": [
        {"seq": 1, "kind": "probe", "room_id": 101, **_make_stay_dates(8, 9)},
        {"seq": 2, "kind": "redate", "reservation_id": 1, **_make_stay_dates(4, 7)},
        {"seq": 3, "kind": "redate", "reservation_id": 3, **_make_stay_dates(8, 12)},
        {"seq": 4, "kind": "check_out", "reservation_id": 1},
        {"seq": 5, "kind": "add_login", "staff_id": 9, "payload": _LOGIN_PAYLOAD},
        {"seq": 6, "kind": "add_login", "payload": '{"password_hash": "plain"}'},
        {"seq": 7, "kind": "add_crew", "staff_id": 9, "event_id": 3, "payload": "{}"},
        {"seq": 8, "kind": "add_crew", "staff_id": 9, "event_id": 4, "payload": "{}"},
    ],
}
