"""Access policy definitions, and audits of logged calls and submitted logins.

Spark has no built-in privilege model. These plans report on access; they don't enforce it.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    left,
    lit,
    lower,
)

from innledger.functions.forms import get_field_text, parse_payload
from innledger.operators.joins import lookup_join
from innledger.sources.hotel import calls

WILDCARD = "*"

# The hotel's standard policy, as role -> action -> permitted objects.
_PRICE_TABLES = ("room", "room_type", "hall", "menu_item")
STANDARD_ROLE_GRANTS = {
    "Admin": {WILDCARD: (WILDCARD,)},
    "Manager": {
        "select": (WILDCARD,),
        "insert": _PRICE_TABLES,
        "update": _PRICE_TABLES,
        "delete": _PRICE_TABLES,
        "execute": (WILDCARD,),
    },
    "Receptionist": {
        "select": (
            "guest",
            "reservation",
            "reservation_room",
            "hall_event",
            "staff_event",
            "room",
            "room_type",
            "hall",
            "staff",
            "guest_bill",
            "room_availability",
        ),
        "insert": (
            "guest",
            "reservation",
            "reservation_room",
            "hall_event",
            "staff_event",
        ),
        "update": ("guest", "reservation", "hall_event"),
        "delete": ("reservation_room", "staff_event"),
        "execute": ("create_reservation", "check_out", "room_is_available"),
    },
    "Restaurant": {
        "select": ("dining_order", "order_item", "menu_item", "reservation", "guest"),
        "insert": ("dining_order", "order_item"),
        "update": ("dining_order", "order_item"),
        "delete": ("order_item",),
    },
    "Accountant": {
        "select": (
            "invoice",
            "payment",
            "guest",
            "guest_bill",
            "event_bill",
            "outstanding_invoices",
        ),
        "execute": ("record_payment",),
    },
}
# The role of each database account.
STANDARD_ROLE_MEMBERS = {
    "admin": "Admin",
    "manager": "Manager",
    "reception": "Receptionist",
    "restaurant": "Restaurant",
    "accounts": "Accountant",
}
# Privileges granted directly to accounts: signing in reads and updates the app_user row.
STANDARD_DIRECT_GRANTS = {
    account: {"select": ("app_user",), "update": ("app_user",)}
    for account in ("manager", "reception", "restaurant", "accounts", "login")
}

# Accepted bcrypt hash prefixes.
HASH_SCHEMES = ("$2a$", "$2b$")
HASH_PREFIX_LENGTH = 7


@dataclass(frozen=True)
class Policy:
    """A role-based access control policy. ``*`` matches any action or any object.

    The columns are (role, action, object) for ``role_grants``, (account, action, object) for
    ``direct_grants`` and (account, role) for ``members``.
    """

    role_grants: DataFrame
    direct_grants: DataFrame
    members: DataFrame

    @classmethod
    def standard(cls, spark: SparkSession) -> "Policy":
        role_rows = _flatten_grants(STANDARD_ROLE_GRANTS)
        direct_rows = _flatten_grants(STANDARD_DIRECT_GRANTS)
        return cls(
            _create_string_df(spark, ("role", "action", "object"), role_rows),
            _create_string_df(spark, ("account", "action", "object"), direct_rows),
            _create_string_df(
                spark, ("account", "role"), STANDARD_ROLE_MEMBERS.items()
            ),
        )

    def effective_grants(self) -> DataFrame:
        """Return each account's grants in lower case, with the granting role (null if direct)."""
        inherited_grants = self.members.join(self.role_grants, "role")
        grants = inherited_grants.unionByName(
            self.direct_grants, allowMissingColumns=True
        )
        return grants.selectExpr(
            "lower(account) AS account",
            "role",
            "lower(action) AS action",
            "lower(object) AS object",
        )


def flag_allowed(log: DataFrame, policy: Policy) -> DataFrame:
    """Add ``allowed`` to a batch or stream of calls (db_account, db_action, db_object).

    Each call is joined to the actions granted on its object and to those granted on the wildcard.
    Each lookup matches at most one row, so overlapping grants don't duplicate calls.
    """
    granted_actions = (
        policy.effective_grants()
        .groupBy(col("account").alias("_account"), col("object").alias("_object"))
        .agg(collect_set("action").alias("_actions"))
    )
    is_granted = expr(
        f"arrays_overlap(_actions, array(lower(db_action), '{WILDCARD}')) IS TRUE"
    )
    flagged = log.withColumns({"_account": lower("db_account"), "allowed": lit(False)})
    for object_key in (lower("db_object"), lit(WILDCARD)):
        flagged = (
            lookup_join(
                flagged.withColumn("_object", object_key),
                granted_actions,
                ["_account", "_object"],
            )
            .withColumn("allowed", col("allowed") | is_granted)
            .drop("_actions")
        )
    has_required_fields = "db_action IS NOT NULL AND db_object IS NOT NULL"
    return flagged.selectExpr(
        *log.columns, f"allowed AND {has_required_fields} AS allowed"
    )


def access_audit(requests: DataFrame, policy: Policy) -> DataFrame:
    """Return the deduplicated logged calls, each flagged as allowed or denied."""
    log = requests.select("seq", "db_account", "db_action", "db_object").distinct()
    return flag_allowed(log, policy)


def grant_usage(requests: DataFrame, policy: Policy) -> DataFrame:
    """Count the logged calls covered by each account's grants, to help find unused grants."""
    usage = (
        requests.select("seq", "db_account", "db_action", "db_object")
        .dropna()
        .distinct()
        .groupBy(
            *(
                lower(f"db_{name}").alias(name)
                for name in ("account", "action", "object")
            )
        )
        .agg(count("*").alias("calls"), F.max("seq").alias("last_seq"))
    )
    for name in ("action", "object"):
        usage = usage.withColumn(
            name, explode(array_distinct(array(name, lit(WILDCARD))))
        )
    return (
        policy.effective_grants()
        .distinct()
        .join(usage, ["account", "action", "object"], "left")
        .groupBy("account", "role", "action", "object")
        .agg(
            expr("coalesce(sum(calls), 0) AS calls"),
            F.max("last_seq").alias("last_seq"),
        )
    )


def credential_audit(requests: DataFrame) -> DataFrame:
    """Return each submitted login with only its hash prefix, and whether the scheme is accepted."""
    password_hash = get_field_text("form", "password_hash")
    scheme = left(password_hash, lit(len(HASH_SCHEMES[0])))
    return (
        calls(requests, "add_login", "staff_id", "payload")
        .withColumn("form", parse_payload("payload"))
        .filter("form IS NOT NULL")
        .select(
            "seq",
            get_field_text("form", "username").alias("username"),
            get_field_text("form", "role").alias("role"),
            "staff_id",
            get_field_text("form", "is_active", default="true").alias("is_active"),
            left(password_hash, lit(HASH_PREFIX_LENGTH)).alias("hash_prefix"),
            coalesce(scheme.isin(*HASH_SCHEMES), lit(False)).alias("hash_ok"),
        )
    )


def _flatten_grants(
    grants: Mapping[str, Mapping[str, Sequence[str]]],
) -> list[tuple[str, str, str]]:
    return [
        (grantee, action, object_name)
        for grantee, actions in grants.items()
        for action, object_names in actions.items()
        for object_name in object_names
    ]


def _create_string_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[tuple]
) -> DataFrame:
    # An Arrow table becomes a local relation of known size and needs no Python worker to read.
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))
