"""Reference implementation that processes requests sequentially on plain Python rows.

It favours clarity over speed: the batch jobs, streams and replay must all match its results.
"""

import json
import re
from copy import deepcopy
from datetime import datetime

from innledger import schema
from innledger.schema import TABLES
from tests.support import make_row

GUEST_FIELD_MAX_LENGTHS = {
    "full_name": 150,
    "email": 150,
    "phone": 20,
    "id_number": 50,
    "nationality": 50,
}
REQUIRED_GUEST_FIELDS = ("full_name", "email", "phone", "id_number")


class RequestRejectedError(Exception):
    pass


def require(condition, reason):
    if not condition:
        raise RequestRejectedError(reason)


def lower(text):
    return text and text.lower()


def match_ignoring_case(text, choices):
    return next((choice for choice in choices if choice.lower() == lower(text)), None)


def parse_payload(request):
    try:
        payload = json.loads(request["payload"])
    except (TypeError, ValueError):
        payload = None
    require(isinstance(payload, dict), "malformed")
    return {
        k: v if v is None or isinstance(v, str) else json.dumps(v)
        for k, v in payload.items()
    }


def parse_or_reject(text, pattern, parse):
    if text is None:
        return None
    require(re.fullmatch(pattern, text, re.ASCII), "miswritten_value")
    try:
        return parse(text)
    except ValueError:
        raise RequestRejectedError("miswritten_value") from None


class SerialRequestProcessor:
    def __init__(self, tables):
        self.tables = {
            name: [make_row(name, row) for row in deepcopy(tables.get(name, []))]
            for name in TABLES
        }
        self.last_ids = {
            name: max((row[TABLES[name].key[0]] for row in rows), default=0)
            for name, rows in self.tables.items()
        }

    def replay(self, *kinds):
        """Process logged requests of the given kinds (default: all) and return outcomes by seq."""
        requests = {request["seq"]: request for request in self.tables["desk_request"]}
        outcomes = {}
        for seq, request in sorted(requests.items()):
            if not kinds or request["kind"] in kinds:
                try:
                    outcomes[seq] = (
                        getattr(self, f"on_{request['kind']}", lambda _: None)(request)
                        or {}
                    )
                except RequestRejectedError as error:
                    outcomes[seq] = {"reason": error.args[0]}
        return outcomes

    def tuples(self, name):
        return [
            tuple(row[column] for column in TABLES[name].columns)
            for row in self.tables[name]
        ]

    def rows(self, name, **filters):
        if None in filters.values():
            return []
        return [row for row in self.tables[name] if filters.items() <= row.items()]

    def row(self, name, **filters):
        return next(iter(self.rows(name, **filters)), None)

    def entry(self, kind, entry_id):
        return self.row("master_list", kind=kind, entry_id=entry_id)

    def insert(self, name, *values):
        self.tables[name].append(dict(zip(TABLES[name].columns, values, strict=True)))

    def insert_numbered(self, name, *values):
        self.last_ids[name] += 1
        self.insert(name, self.last_ids[name], *values)
        return self.last_ids[name]

    def delete(self, name, **filters):
        self.tables[name] = [
            row for row in self.tables[name] if not filters.items() <= row.items()
        ]

    def is_free(self, room_id, check_in, check_out, excluded_reservation_id=None):
        room = self.row("room", room_id=room_id)
        if not room or lower(room["status"]) in (None, "maintenance"):
            return False
        other_stays = (
            self.row("reservation", reservation_id=assignment["reservation_id"])
            for assignment in self.rows("reservation_room", room_id=room_id)
            if assignment["reservation_id"] != excluded_reservation_id
            and check_in
            and check_out
        )
        return not any(
            stay["check_in_date"] < check_out and stay["check_out_date"] > check_in
            for stay in other_stays
            if stay and lower(stay["status"]) not in (None, "cancelled")
        )

    def total(self, stay):
        stay_key = {"reservation_id": stay["reservation_id"]}
        nights = (stay["check_out_date"] - stay["check_in_date"]).days
        total = nights * sum(
            row["rate_applied"] for row in self.rows("reservation_room", **stay_key)
        )
        for order in self.rows("dining_order", **stay_key):
            order_items = self.rows("order_item", order_id=order["order_id"])
            total += sum(item["price_charged"] for item in order_items)
        return total if abs(total) < 10**8 else None

    def stay_of(self, request):
        return self.row("reservation", reservation_id=request["reservation_id"])

    def set_rooms(self, stay, status, spared):
        for assignment in self.rows(
            "reservation_room", reservation_id=stay["reservation_id"]
        ):
            room = self.row("room", room_id=assignment["room_id"])
            if room and lower(room["status"]) not in spared:
                room["status"] = status

    def on_probe(self, request):
        dates = request["check_in"], request["check_out"]
        return {
            "available": self.is_free(
                request["room_id"], *dates, request["reservation_id"]
            )
        }

    def on_quote(self, request):
        stay = self.stay_of(request)
        return {"total": stay and self.total(stay)}

    def on_book(self, request):
        dates = (request["check_in"], request["check_out"])
        num_guests = request["num_guests"]
        require(self.is_free(request["room_id"], *dates), "room_unavailable")
        room_type = self.entry(
            "room_type", self.row("room", room_id=request["room_id"])["room_type_id"]
        )
        require(
            not room_type or num_guests is None or num_guests <= room_type["capacity"],
            "over_capacity",
        )
        require(room_type and num_guests is not None, "constraint_violation")
        require(all(dates) and dates[0] < dates[1], "constraint_violation")
        require(self.entry("staff", request["staff_id"]), "constraint_violation")
        require(
            self.row("guest", customer_id=request["customer_id"]),
            "constraint_violation",
        )
        foreign_keys = request["customer_id"], request["staff_id"]
        new_id = self.insert_numbered(
            "reservation", *foreign_keys, *dates, num_guests, "Confirmed"
        )
        self.delete(
            "reservation_room", reservation_id=new_id, room_id=request["room_id"]
        )
        self.insert("reservation_room", new_id, request["room_id"], room_type["rate"])
        return {"new_id": new_id}

    def on_assign(self, request):
        stay = self.stay_of(request)
        key = {col: request[col] for col in ("reservation_id", "room_id")}
        dates = (
            (stay["check_in_date"], stay["check_out_date"]) if stay else (None, None)
        )
        require(
            self.is_free(request["room_id"], *dates, request["reservation_id"]),
            "room_unavailable",
        )
        require(stay and request["amount"] is not None, "constraint_violation")
        require(not self.row("reservation_room", **key), "constraint_violation")
        self.insert("reservation_room", *key.values(), request["amount"])

    def on_unassign(self, request):
        key = {col: request[col] for col in ("reservation_id", "room_id")}
        require(self.row("reservation_room", **key), "not_held")
        self.delete("reservation_room", **key)

    def on_status(self, request):
        stay = self.stay_of(request)
        new_status = match_ignoring_case(request["new_status"], schema.STAY_STATUSES)
        require(stay, "reservation_not_found")
        require(new_status or request["new_status"] is None, "not_in_list")
        old_status, stay["status"] = stay["status"], new_status
        if (
            old_status is not None
            and new_status not in (None, "Confirmed")
            and lower(old_status) != lower(new_status)
        ):
            room_status = "Occupied" if new_status == "Checked_In" else "Available"
            self.set_rooms(stay, room_status, spared=(None, "maintenance"))

    def on_redate(self, request):
        stay = self.stay_of(request)
        dates = (request["check_in"], request["check_out"])
        require(stay, "reservation_not_found")
        require(all(dates) and dates[0] < dates[1], "invalid_dates")
        stay["check_in_date"], stay["check_out_date"] = dates

    def on_check_out(self, request):
        stay = self.stay_of(request)
        require(stay and stay["status"] is not None, "reservation_not_found")
        require(lower(stay["status"]) == "checked_in", "not_checked_in")
        total = self.total(stay)
        customer_id = stay["customer_id"]
        require(
            total is not None and self.row("guest", customer_id=customer_id),
            "constraint_violation",
        )
        new_id = self.insert_numbered(
            "invoice",
            customer_id,
            stay["reservation_id"],
            None,
            request["requested_at"],
            total,
            0,
            "Unpaid",
        )
        stay["status"] = "Completed"
        self.set_rooms(stay, "Available", spared=("maintenance", "available"))
        for order in self.rows("dining_order", reservation_id=stay["reservation_id"]):
            if lower(order["order_status"]) == "open":
                order["order_status"] = "Billed"
        try:
            payment_outcome = self.on_pay(request | {"invoice_id": new_id})
        except RequestRejectedError:
            payment_outcome = {}
        return {"new_id": new_id, "total": total} | payment_outcome

    def on_pay(self, request):
        invoice = self.row("invoice", invoice_id=request["invoice_id"])
        amount = request["amount"]
        method = request["method"]
        require(invoice, "invoice_not_found")
        require(amount is not None, "constraint_violation")
        require(amount > 0, "non_positive_amount")
        payments = self.rows("payment", invoice_id=request["invoice_id"])
        paid = amount + sum(
            {row["payment_id"]: row["amount"] for row in payments}.values()
        )
        require(paid <= invoice["total_amount"], "exceeds_balance")
        require(method is not None and len(method) <= 50, "constraint_violation")
        status = (
            "Paid"
            if paid >= invoice["total_amount"]
            else "Partial" if paid > 0 else "Unpaid"
        )
        invoice.update(amount_paid=paid, status=status)
        values = request["invoice_id"], request["requested_at"], amount, method
        return {"payment_id": self.insert_numbered("payment", *values)}

    def on_add_guest(self, request):
        self.save_guest(
            request,
            dict.fromkeys(GUEST_FIELD_MAX_LENGTHS) | parse_payload(request),
            may_exist=False,
        )

    def on_edit_guest(self, request):
        self.save_guest(request, parse_payload(request), may_exist=True)

    def save_guest(self, request, payload, may_exist):
        fields = {
            name: payload[name] for name in GUEST_FIELD_MAX_LENGTHS if name in payload
        }
        require(request["customer_id"] is not None, "missing_value")
        require(
            all(fields.get(name, "") is not None for name in REQUIRED_GUEST_FIELDS),
            "missing_value",
        )
        require(
            all(
                len(fields[name] or "") <= GUEST_FIELD_MAX_LENGTHS[name]
                for name in fields
            ),
            "too_long",
        )
        guest = self.row("guest", customer_id=request["customer_id"])
        require(may_exist or not guest, "duplicate_id")
        require(guest or fields.keys() >= set(REQUIRED_GUEST_FIELDS), "guest_not_found")
        email = lower(fields.get("email"))
        if email is not None and not (guest and lower(guest["email"]) == email):
            existing_emails = {lower(row["email"]) for row in self.tables["guest"]}
            require(email not in existing_emails, "duplicate_email")
        if guest:
            guest.update(fields)
        else:
            self.insert(
                "guest",
                request["customer_id"],
                *(fields.get(name) for name in GUEST_FIELD_MAX_LENGTHS),
            )

    def on_add_event(self, request):
        payload = {"expected_guests": "1", "status": "Pending_Deposit"} | parse_payload(
            request
        )
        start, end = (
            parse_or_reject(
                payload.get(field),
                r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
                datetime.fromisoformat,
            )
            for field in ("start_time", "end_time")
        )
        expected_guests = parse_or_reject(payload["expected_guests"], r"\d{1,9}", int)
        event_name = payload.get("event_name")
        event_type = payload.get("event_type")
        foreign_keys = request["customer_id"], request["entry_id"]
        status = match_ignoring_case(payload["status"], schema.EVENT_STATUSES)
        require(
            None not in (*foreign_keys, event_name, start, end, expected_guests),
            "missing_value",
        )
        require(len(event_name) <= 150 and len(event_type or "") <= 50, "too_long")
        require(status or payload["status"] is None, "not_in_list")
        require(start < end, "check_failed")
        require(self.row("guest", customer_id=foreign_keys[0]), "unknown_parent")
        require(self.entry("hall", foreign_keys[1]), "unknown_parent")
        values = (
            *foreign_keys,
            event_name,
            event_type,
            start,
            end,
            expected_guests,
            status,
        )
        return {"new_id": self.insert_numbered("hall_event", *values)}

    def on_add_crew(self, request):
        role = parse_payload(request).get("role_on_event", "Coordinator")
        staff_id = request["staff_id"]
        event_id = request["event_id"]
        require(None not in (staff_id, event_id, role), "missing_value")
        require(len(role) <= 50, "too_long")
        require(self.entry("staff", staff_id), "unknown_parent")
        require(self.row("hall_event", event_id=event_id), "unknown_parent")
        require(
            not self.row("staff_event", staff_id=staff_id, event_id=event_id),
            "duplicate_key",
        )
        self.insert("staff_event", staff_id, event_id, role)

    def on_add_login(self, request):
        payload = parse_payload(request)
        staff_id = request["staff_id"]
        username, password_hash, role = (
            payload.get(key) for key in ("username", "password_hash", "role")
        )
        is_active = parse_or_reject(
            payload.get("is_active", "true"), "true|false", json.loads
        )
        require(None not in (username, password_hash, role, is_active), "missing_value")
        require(len(username) <= 50 and len(password_hash) <= 255, "too_long")
        require(match_ignoring_case(role, schema.ROLES), "not_in_list")
        require(len(username) >= 4, "check_failed")
        require(staff_id is None or self.entry("staff", staff_id), "unknown_parent")
        existing_usernames = {
            lower(user["username"]) for user in self.tables["app_user"]
        }
        require(lower(username) not in existing_usernames, "duplicate_login")
        require(not self.row("app_user", staff_id=staff_id), "duplicate_login")
        values = (
            username,
            password_hash,
            match_ignoring_case(role, schema.ROLES),
            staff_id,
            is_active,
            request["requested_at"],
        )
        return {"new_id": self.insert_numbered("app_user", *values, None)}

    def on_reprice(self, request):
        entry = self.row("master_list", entry_id=request["entry_id"])
        require(entry and entry["kind"] != "staff", "not_found")
        require(request["amount"] is not None, "missing_value")
        entry["rate"] = request["amount"]

    def on_drop_guest(self, request):
        guest_key = {"customer_id": request["customer_id"]}
        require(self.row("guest", **guest_key), "not_found")
        referencing_rows = [
            row
            for stay in self.rows("reservation", **guest_key)
            for name in (
                "reservation_room",
                "dining_order",
                "invoice",
                "guest_feedback",
            )
            for row in self.rows(name, reservation_id=stay["reservation_id"])
        ]
        for event in self.rows("hall_event", **guest_key):
            referencing_rows += self.rows("invoice", event_id=event["event_id"])
        require(
            all(guest_key.items() <= row.items() for row in referencing_rows), "blocked"
        )
        for invoice in self.rows("invoice", **guest_key):
            self.delete("payment", invoice_id=invoice["invoice_id"])
        for event in self.rows("hall_event", **guest_key):
            self.delete("staff_event", event_id=event["event_id"])
        for name in ("guest", "reservation", "hall_event", "invoice", "guest_feedback"):
            self.delete(name, **guest_key)

    def on_drop_staff(self, request):
        staff_key = {"staff_id": request["staff_id"]}
        require(self.entry("staff", request["staff_id"]), "not_found")
        require(not self.row("reservation", **staff_key), "blocked")
        require(not self.row("dining_order", **staff_key), "blocked")
        self.delete("master_list", entry_id=request["staff_id"])
        self.delete("staff_event", **staff_key)
        for user in self.rows("app_user", **staff_key):
            user["staff_id"] = None

    def on_drop_type(self, request):
        require(self.entry("room_type", request["entry_id"]), "not_found")
        for room in self.rows("room", room_type_id=request["entry_id"]):
            require(
                not self.row("reservation_room", room_id=room["room_id"]), "blocked"
            )
        self.delete("master_list", entry_id=request["entry_id"])
        self.delete("room", room_type_id=request["entry_id"])
