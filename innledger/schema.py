"""Declarative schemas and integrity constraints for the hotel tables.

These definitions are the single source of truth for reader schemas, data quality checks, the
loader, form ingestion and cascading deletes.
"""

from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)

# Allowed values for each status and role column, in canonical spelling.
ROOM_STATUSES = ("Available", "Occupied", "Maintenance")
STAY_STATUSES = ("Confirmed", "Checked_In", "Completed", "Cancelled")
EVENT_STATUSES = ("Pending_Deposit", "Confirmed", "Completed", "Cancelled")
ORDER_STATUSES = ("Open", "Billed", "Paid")
INVOICE_STATUSES = ("Unpaid", "Partial", "Paid")
ROLES = ("Admin", "Manager", "Receptionist", "Restaurant", "Accountant")

# Entity types stored in master_list, identified by its kind column.
ENTRY_KINDS = ("room_type", "hall", "menu_item", "staff")

NOW = "localtimestamp()"


class OnDelete(Enum):
    """Referential action applied to a child row when its parent is deleted."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set null"


@dataclass(frozen=True)
class Field:
    """Column definition. ``required`` and ``max_length`` take SQL expressions for per-row rules."""

    name: str
    type: DataType
    required: bool | str = True
    max_length: int | str | None = None
    choices: tuple[str, ...] = ()
    default: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """Foreign key to ``parent``. For master_list, ``kind`` selects the referenced entity type."""

    column: str
    parent: str
    kind: str | None = None
    on_delete: OnDelete = OnDelete.RESTRICT


@dataclass(frozen=True)
class Table:
    """Table definition. A ``feed`` table may contain exact duplicate rows, which count once.

    New rows are written sorted by ``looked_up_by``, the column used for batch lookups.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    unique: tuple[str, ...] = ()
    checks: dict[str, str] = field(default_factory=dict)
    derived: dict[str, str] = field(default_factory=dict)
    feed: bool = False
    looked_up_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(column.name, column.type) for column in self.fields]
        )

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]


# Listed in dependency order: parent tables before their children.
_TABLE_DEFINITIONS = (
    Table(
        "master_list",
        key=("entry_id",),
        fields=(
            Field("entry_id", ID),
            Field("kind", TEXT),
            Field(
                "entry_name",
                TEXT,
                max_length="IF(kind IN ('hall', 'menu_item'), 100, 50)",
            ),
            Field(
                "category",
                TEXT,
                required="kind IN ('menu_item', 'staff')",
                max_length=50,
            ),
            Field("capacity", INT),
            Field("rate", MONEY, default="0"),
        ),
    ),
    Table(
        "guest",
        key=("customer_id",),
        fields=(
            Field("customer_id", ID),
            Field("full_name", TEXT, max_length=150),
            Field("email", TEXT, max_length=150),
            Field("phone", TEXT, max_length=20),
            Field("id_number", TEXT, max_length=50),
            Field("nationality", TEXT, required=False, max_length=50),
        ),
        unique=("email",),
    ),
    Table(
        "room",
        key=("room_id",),
        fields=(
            Field("room_id", ID),
            Field("room_number", TEXT, max_length=10),
            Field("floor_no", TEXT, max_length=10),
            Field(
                "status",
                TEXT,
                required=False,
                choices=ROOM_STATUSES,
                default="'Available'",
            ),
            Field("room_type_id", ID),
        ),
        foreign_keys=(
            ForeignKey("room_type_id", "master_list", "room_type", OnDelete.CASCADE),
        ),
    ),
    Table(
        "reservation",
        key=("reservation_id",),
        fields=(
            Field("reservation_id", ID),
            Field("customer_id", ID),
            Field("staff_id", ID),
            Field("check_in_date", DATE),
            Field("check_out_date", DATE),
            Field("num_guests", INT, default="1"),
            Field(
                "status",
                TEXT,
                required=False,
                choices=STAY_STATUSES,
                default="'Confirmed'",
            ),
        ),
        foreign_keys=(
            ForeignKey("customer_id", "guest", on_delete=OnDelete.CASCADE),
            ForeignKey("staff_id", "master_list", "staff"),
        ),
        checks={"reservation_dates": "check_out_date > check_in_date"},
        derived={"num_nights": "datediff(check_out_date, check_in_date)"},
    ),
    Table(
        "reservation_room",
        key=("reservation_id", "room_id"),
        fields=(
            Field("reservation_id", ID),
            Field("room_id", ID),
            Field("rate_applied", MONEY, default="0"),
        ),
        foreign_keys=(
            ForeignKey("reservation_id", "reservation"),
            ForeignKey("room_id", "room"),
        ),
    ),
    Table(
        "hall_event",
        key=("event_id",),
        fields=(
            Field("event_id", ID),
            Field("customer_id", ID),
            Field("hall_id", ID),
            Field("event_name", TEXT, max_length=150),
            Field("event_type", TEXT, required=False, max_length=50),
            Field("start_time", TIMESTAMP),
            Field("end_time", TIMESTAMP),
            Field("expected_guests", INT, default="1"),
            Field(
                "status",
                TEXT,
                required=False,
                choices=EVENT_STATUSES,
                default="'Pending_Deposit'",
            ),
        ),
        foreign_keys=(
            ForeignKey("customer_id", "guest", on_delete=OnDelete.CASCADE),
            ForeignKey("hall_id", "master_list", "hall"),
        ),
        checks={"event_times": "end_time > start_time"},
    ),
    Table(
        "dining_order",
        key=("order_id",),
        fields=(
            Field("order_id", ID),
            Field("staff_id", ID),
            Field("reservation_id", ID),
            Field("order_time", TIMESTAMP),
            Field(
                "order_status",
                TEXT,
                required=False,
                choices=ORDER_STATUSES,
                default="'Open'",
            ),
        ),
        foreign_keys=(
            ForeignKey("staff_id", "master_list", "staff"),
            ForeignKey("reservation_id", "reservation"),
        ),
    ),
    Table(
        "order_item",
        key=("order_id", "item_id"),
        fields=(
            Field("order_id", ID),
            Field("item_id", ID),
            Field("quantity", INT, default="1"),
            Field("price_charged", MONEY),
        ),
        foreign_keys=(
            ForeignKey("order_id", "dining_order", on_delete=OnDelete.CASCADE),
            ForeignKey("item_id", "master_list", "menu_item"),
        ),
    ),
    Table(
        "invoice",
        key=("invoice_id",),
        looked_up_by="invoice_id",
        fields=(
            Field("invoice_id", ID),
            Field("customer_id", ID),
            Field("reservation_id", ID, required=False),
            Field("event_id", ID, required=False),
            Field("issue_date", TIMESTAMP, default=NOW),
            Field("total_amount", MONEY, default="0"),
            Field("amount_paid", MONEY, default="0"),
            Field(
                "status",
                TEXT,
                required=False,
                choices=INVOICE_STATUSES,
                default="'Unpaid'",
            ),
        ),
        foreign_keys=(
            ForeignKey("customer_id", "guest", on_delete=OnDelete.CASCADE),
            ForeignKey("reservation_id", "reservation"),
            ForeignKey("event_id", "hall_event"),
        ),
    ),
    Table(
        "payment",
        key=("payment_id",),
        looked_up_by="invoice_id",
        fields=(
            Field("payment_id", ID),
            Field("invoice_id", ID),
            Field("payment_date", TIMESTAMP, default=NOW),
            Field("amount", MONEY),
            Field("method", TEXT, max_length=50),
        ),
        foreign_keys=(ForeignKey("invoice_id", "invoice", on_delete=OnDelete.CASCADE),),
        feed=True,
    ),
    Table(
        "guest_feedback",
        key=("feedback_id",),
        fields=(
            Field("feedback_id", ID),
            Field("customer_id", ID),
            Field("reservation_id", ID, required=False),
            Field("rating", INT),
            Field("comments", TEXT, required=False),
            Field("date_submitted", TIMESTAMP, default=NOW),
        ),
        foreign_keys=(
            ForeignKey("customer_id", "guest", on_delete=OnDelete.CASCADE),
            ForeignKey("reservation_id", "reservation"),
        ),
        checks={"rating_range": "rating BETWEEN 1 AND 5"},
        feed=True,
    ),
    Table(
        "staff_event",
        key=("staff_id", "event_id"),
        fields=(
            Field("staff_id", ID),
            Field("event_id", ID),
            Field("role_on_event", TEXT, max_length=50, default="'Coordinator'"),
        ),
        foreign_keys=(
            ForeignKey("staff_id", "master_list", "staff", OnDelete.CASCADE),
            ForeignKey("event_id", "hall_event", on_delete=OnDelete.CASCADE),
        ),
    ),
    Table(
        "app_user",
        key=("user_id",),
        fields=(
            Field("user_id", ID),
            Field("username", TEXT, max_length=50),
            Field("password_hash", TEXT, max_length=255),
            Field("role", TEXT, choices=ROLES),
            Field("staff_id", ID, required=False),
            Field("is_active", BOOLEAN, default="true"),
            Field("created_at", TIMESTAMP, default=NOW),
            Field("last_login", TIMESTAMP, required=False),
        ),
        foreign_keys=(
            ForeignKey("staff_id", "master_list", "staff", OnDelete.SET_NULL),
        ),
        unique=("username", "staff_id"),
        checks={"username_length": "char_length(username) >= 4"},
    ),
    Table(
        "desk_request",
        key=("seq",),
        fields=(
            Field("seq", ID),
            Field("requested_at", TIMESTAMP),
            Field("kind", TEXT),
            Field("db_account", TEXT, required=False),
            Field("db_action", TEXT, required=False),
            Field("db_object", TEXT, required=False),
            Field("customer_id", ID, required=False),
            Field("staff_id", ID, required=False),
            Field("room_id", ID, required=False),
            Field("reservation_id", ID, required=False),
            Field("invoice_id", ID, required=False),
            Field("event_id", ID, required=False),
            Field("entry_id", ID, required=False),
            Field("check_in", DATE, required=False),
            Field("check_out", DATE, required=False),
            Field("num_guests", INT, required=False),
            Field("amount", MONEY, required=False),
            Field("method", TEXT, required=False),
            Field("new_status", TEXT, required=False),
            Field("payload", TEXT, required=False),
        ),
        feed=True,
    ),
)

TABLES = {table.name: table for table in _TABLE_DEFINITIONS}

# Tables that start empty and are populated from desk requests.
DERIVED_TABLES = ("staff_event", "app_user")
# Tables in the input folder: the database export and the desk request log.
SOURCE_TABLES = tuple(name for name in TABLES if name not in DERIVED_TABLES)
EXPORTED_TABLES = tuple(name for name in SOURCE_TABLES if name != "desk_request")
