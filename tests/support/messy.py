"""Generate a small random input dataset with frequent conflicts and data quality issues.

Narrow id and date ranges make requests conflict, and invalid values of every kind are common. All
names, contact details, password hashes and malformed payloads are synthetic.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from innledger import schema
from innledger.jobs.desk import ARGUMENTS_BY_KIND

TYPES = range(0, 6)
HALLS = range(10, 14)
ITEMS = range(20, 26)
STAFF = range(30, 42)
GUESTS = range(40)
ROOMS = range(14)
STAYS = range(90)
EVENTS = range(25)
ORDERS, INVOICES = range(40), range(40)
MAX_MONEY_VALUE = Decimal("99999999.99")

_REQUEST_COUNTS = {
    "book": 150,
    "probe": 150,
    "assign": 170,
    "unassign": 110,
    "pay": 170,
    "status": 120,
    "redate": 90,
    "check_out": 70,
    "add_guest": 90,
    "edit_guest": 90,
    "add_login": 90,
    "drop_staff": 20,
    "drop_type": 14,
}


def generate_tables(seed):
    return _MessyDataGenerator(seed).tables()


class _MessyDataGenerator(Random):
    def tables(self):
        reservations = [self.stay(n) for n in STAYS]
        self.pairs = sorted(
            {(self.choice(range(60)), self.choice(range(9))) for _ in range(70)}
            | {
                (reservation_id, room_id)
                for reservation_id in (3, 4)
                for room_id in range(7)
            }
            | {
                (reservation_id, room_id)
                for reservation_id in (5, 6, 7)
                for room_id in (0, 1, 2)
            }
            | {(999, 1), (8, 999), (9, 999)}
        )
        for n in (3, 4, 5, 6):
            reservations[n] |= self.stay_dates(date(2026, 8, 2 + n), 4) | {
                "status": "Confirmed"
            }
        rates = (self.often(self.money(), MAX_MONEY_VALUE) for _ in self.pairs)
        assignments = [
            {"reservation_id": reservation_id, "room_id": room_id, "rate_applied": rate}
            for (reservation_id, room_id), rate in zip(self.pairs, rates)
        ]
        order_item_keys = {(self.ref(ORDERS), self.ref(ITEMS)) for _ in range(70)}
        all_kinds = [*ARGUMENTS_BY_KIND, "other", "BOOK"]
        kinds = [
            kind for kind in all_kinds for _ in range(_REQUEST_COUNTS.get(kind, 50))
        ]
        self.shuffle(kinds)
        return {
            "master_list": list(self.entries()),
            "guest": [
                self.details() | {"customer_id": n, "full_name": f"No. {n}"}
                for n in GUESTS
            ],
            "room": [self.room(n) for n in ROOMS],
            "reservation": reservations,
            "reservation_room": assignments,
            "hall_event": [self.event(n) for n in EVENTS],
            "dining_order": [self.order(n) for n in ORDERS],
            "order_item": [
                {
                    "order_id": order_id,
                    "item_id": item_id,
                    "quantity": 2,
                    "price_charged": self.money(),
                }
                for order_id, item_id in sorted(order_item_keys)
            ],
            "invoice": [self.invoice(n) for n in INVOICES],
            "payment": self.as_feed([self.payment(n) for n in range(50)]),
            "guest_feedback": self.as_feed([self.review(n) for n in range(50)]),
            "desk_request": self.as_feed(
                [self.call(n, kind) for n, kind in enumerate(kinds)]
            ),
        }

    def often(self, typical_value, *edge_cases):
        return typical_value if self.random() < 0.9 else self.choice(edge_cases)

    def ref(self, ids):
        return self.often(self.choice(ids), 999)

    def argument(self, ids):
        return self.often(self.choice(ids), 999, None)

    def status(self, choices):
        status = self.choice(choices)
        return self.often(
            self.choice([status, status, status.upper()]), None, f"{status} ", ""
        )

    def money(self):
        return self.often(
            Decimal(self.randrange(1, 40)) * Decimal("2.25"), Decimal(0), Decimal(-9)
        )

    def dates(self):
        check_in = date(2026, 7, 20) + timedelta(self.randrange(70))
        return check_in, check_in + timedelta(
            self.often(self.randint(1, 5), 0, 0, -1, -3, 12, 20, 600)
        )

    def time(self):
        # March 8 has a daylight saving time gap in the test time zone.
        month_day = self.choice(
            [(3, 8), (3, 8), (5, 9), (6, 30), (7, 1), (7, 31), (8, 1), (8, 20)]
        )
        return datetime(2026, *month_day) + timedelta(minutes=30 * self.randrange(8))

    def as_feed(self, rows):
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def entries(self):
        for kind, ids in zip(schema.ENTRY_KINDS, (TYPES, HALLS, ITEMS, STAFF)):
            for n in ids:
                yield {
                    "entry_id": n,
                    "kind": kind,
                    "entry_name": self.often(
                        self.choice(["Élm", "élm", "Oak", "Oak "]), "n" * 60
                    ),
                    "category": self.often(self.choice(["a", "A"]), None),
                    "capacity": self.often(3, 0),
                    "rate": self.money(),
                }

    def details(self):
        email = f"guest{self.randrange(110)}@made-up.example"
        return {
            "full_name": self.often("Made Up", "🙂" * 150, "n" * 151, None),
            "email": self.often(
                self.choice([email, email.upper()]), None, "", f" {email}"
            ),
            "phone": self.often(f"+999{self.randrange(70)}", None, "", " ", "9" * 21),
            "id_number": self.often(f"ZZ{self.randrange(70)}", None, "+9991"),
            "nationality": self.often("Nowhere", None, "n" * 51),
        }

    def room(self, n):
        return {
            "room_id": n,
            "room_number": self.often("101", "1" * 11),
            "status": self.status(("Available", "Occupied") * 4 + ("Maintenance",)),
            "room_type_id": self.often(n % 2 if n < 11 else n - 9, HALLS[0]),
        }

    def stay_dates(self, check_in, nights):
        return {
            "check_in_date": check_in,
            "check_out_date": check_in + timedelta(nights),
        }

    def stay(self, n):
        check_in, check_out = self.dates()
        return self.stay_dates(check_in, (check_out - check_in).days) | {
            "reservation_id": n,
            "customer_id": self.often(n // 3, 999),
            "staff_id": self.ref(STAFF[:5]) if n < 86 else STAFF[n - 80],
            "status": self.status(schema.STAY_STATUSES),
        }

    def event(self, n):
        start_time = self.time()
        return {
            "event_id": n,
            "customer_id": self.ref(GUESTS),
            "hall_id": self.often(self.choice(HALLS), TYPES[0]),
            "event_name": self.often("Gala", None, "n" * 151),
            "start_time": start_time,
            "end_time": start_time
            + timedelta(minutes=self.choice([-90, 0, 59.5, 60, 90, 120, 3000])),
            "expected_guests": self.randint(1, 5),
            "status": self.status(schema.EVENT_STATUSES),
        }

    def order(self, n):
        return {
            "order_id": n,
            "staff_id": self.ref(STAFF[:5]),
            "reservation_id": self.ref(STAYS[:30]),
            "order_time": self.time(),
            "order_status": self.status(schema.ORDER_STATUSES),
        }

    def invoice(self, n):
        reservation_id = self.choice(STAYS)
        return {
            "invoice_id": n,
            "customer_id": self.often(reservation_id // 3, 999, 1),
            "reservation_id": self.often(reservation_id, None, 999),
            "event_id": self.often(None, self.ref(EVENTS)),
            "issue_date": self.time(),
            "total_amount": 900 if n == 0 else self.money() * self.choice([1, 5, 40]),
            "amount_paid": self.money(),
            "status": self.status(schema.INVOICE_STATUSES),
        }

    def payment(self, n):
        return {
            "payment_id": n,
            "invoice_id": 9 if n < 2 else self.ref(INVOICES),
            "payment_date": self.time(),
            "amount": MAX_MONEY_VALUE if n < 2 else self.money(),
            "method": self.method(),
        }

    def method(self):
        return self.often(
            self.choice(["Cash", "CASH", "Card"]), None, "Unknown", "m" * 51
        )

    def review(self, n):
        reservation_id = self.choice(STAYS)
        fragments = [
            "'",
            "\\",
            ";",
            "'), (",
            "\r\n",
            "\n",
            " ",
            "NULL",
            "--",
            "é🙂",
            '"',
            "fine",
            "$1",
        ]
        return {
            "feedback_id": n,
            "customer_id": self.often(reservation_id // 3, 999, 1),
            "reservation_id": self.often(reservation_id, None, 999),
            "rating": self.often(self.randint(1, 5), -9, 0, 6),
            "comments": self.often(
                "".join(self.choices(fragments, k=self.randrange(6))), None
            ),
            "date_submitted": self.time()
            + timedelta(microseconds=self.choice([0, 10])),
        }

    def call(self, n, kind):
        """Generate a desk request. It may reference ids that exist only if an earlier request created them."""
        check_in, check_out = self.dates()
        reservation_id = self.argument(range(100))
        room_id = self.argument([*ROOMS, *[9] * 6])
        if self.random() < {"unassign": 0.85, "assign": 0.4, "probe": 0.5}.get(kind, 0):
            reservation_id, room_id = self.choice(self.pairs)
        if self.random() < {"redate": 0.5, "status": 0.2, "check_out": 0.1}.get(
            kind, 0
        ):
            reservation_id = 3
        if kind == "assign":
            self.pairs.append((reservation_id, room_id))
        entry_ids = {"add_event": HALLS, "drop_type": TYPES}.get(kind, range(32))
        repeated_search = {
            "customer_id": 1,
            "room_id": 9,
            "check_in": date(2026, 9, 1),
            "check_out": date(2026, 9, 3),
        }
        return {
            "seq": n * 2**23,
            "requested_at": datetime(2026, 3, 8) + timedelta(minutes=n // 4),
            "kind": kind,
            "db_account": self.status(
                ["admin", "manager", "reception", "accounts", "login"]
            ),
            "db_action": self.status(
                ["select", "insert", "update", "delete", "execute", "*"]
            ),
            "db_object": self.status(
                ["room", "guest", "app_user", "invoice", "check_out", "*"]
            ),
            "customer_id": self.argument(
                range(80) if kind[-6:] == "_guest" else range(46)
            ),
            "staff_id": self.argument(STAFF[:8] if kind == "book" else STAFF),
            "room_id": room_id,
            "reservation_id": reservation_id,
            "invoice_id": self.argument([*range(48), *[0] * 24]),
            "event_id": self.argument(range(15, 32)),
            "entry_id": self.argument(entry_ids),
            "check_in": self.often(check_in, check_in, None),
            "check_out": self.often(check_out, check_out, None),
            "num_guests": self.often(self.randint(1, 3), None, 4),
            "amount": self.often(self.money(), None),
            "method": self.method(),
            "new_status": self.status(schema.STAY_STATUSES),
            "payload": self.payload(kind),
        } | (
            repeated_search if kind in ("book", "probe") and self.random() < 0.1 else {}
        )

    def payload(self, kind):
        start_time = "2026-03-08 02:30:00"
        username = self.choice(["user", "USER"]) + str(self.randrange(14))
        fields_by_kind = {
            "add_event": {
                "event_name": self.often("Gala", None, "n" * 151),
                "event_type": self.often("dinner", None, "n" * 51),
                "start_time": self.often(
                    start_time, "2026-02-30 10:00:00", "2026-03-08"
                ),
                "end_time": self.often(
                    "2026-03-08 03:00:00", start_time, "2026-3-9 1:00:00"
                ),
                "expected_guests": self.often(
                    "007", 7, "-1", "1\n", "1234567890", "٣", None
                ),
                "status": self.status(schema.EVENT_STATUSES),
            },
            "add_crew": {"role_on_event": self.often("runner", None, "", "n" * 51)},
            "add_login": {
                "username": self.often(username, "abc"),
                "password_hash": self.often(
                    "$2b$12$made-up", "$2B$made-up", "$2a", None
                ),
                "role": self.status(schema.ROLES),
                "is_active": self.often("false", True, "TRUE", None),
            },
        }
        keep_probability = 0.6 if kind == "edit_guest" else 0.96
        fields = fields_by_kind.get(kind) or self.details()
        payload_json = json.dumps(
            {
                name: value
                for name, value in fields.items()
                if self.random() < keep_probability
            }
        )
        return self.often(
            payload_json,
            None,
            payload_json[:-1],
            f"[{payload_json}]",
            f"{payload_json} x",
            "null",
        )
