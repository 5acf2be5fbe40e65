"""Replay guest requests to determine when each guest exists and with which details.

A customer_id has one *lifetime* from each insert to the next delete. Unlike ``upsert_guests``,
replay enforces length limits and email uniqueness on edits, as the live database would.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, lower, when

from innledger.functions import rules
from innledger.jobs.desk import IS_ACCEPTED, select_requests
from innledger.jobs.guests import DETAIL_COLUMNS, GUEST, parse_guest_edits
from innledger.jobs.replay.common import MAX_SEQ, EXISTS_AT_SEQ, MIN_SEQ
from innledger.operators.components import connected_components
from innledger.operators.joins import flag_known, lookup_join, union_by_name
from innledger.operators.scan import bounded_scan
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written

_RESULT_SCHEMA = (
    "seq bigint, customer_id bigint, reason string, born_at bigint, died_at bigint"
)


def guest_calls(log: DataFrame) -> DataFrame:
    """Return guest inserts, edits and deletes, with a ``reason`` if stateless validation fails."""
    upserts = parse_guest_edits(
        select_requests(log, "add_guest", "edit_guest")
    ).withColumns({name: col(f"sent_{name}.value") for name in DETAIL_COLUMNS})
    reason = coalesce(
        "reason",
        when(expr("kind = 'add_guest' AND NOT complete"), rules.MISSING_VALUE),
        rules.first_violation(
            rule for rule in rules.get_row_rules(GUEST) if rule.fault == rules.TOO_LONG
        ),
    )
    deletes = select_requests(log, "drop_guest").withColumn(
        "reason", when(isnull("customer_id"), "not_found")
    )
    return written(
        union_by_name([upserts.withColumn("reason", reason), deletes]).drop("payload")
    )


def guest_queues(hotel: Hotel, calls: DataFrame) -> DataFrame:
    """Return valid requests and the stored guests they reference, with a ``family`` group key.

    Guests who ever have or request the same email share a group, so groups are independent.
    """
    valid = calls.filter(IS_ACCEPTED).select(
        "seq", "kind", "customer_id", "complete", "email"
    )
    stored = flag_known(
        hotel["guest"].selectExpr("customer_id", "lower(email) AS email"),
        valid.select("customer_id").distinct(),
        "named",
    )
    rows = union_by_name(
        [
            valid.withColumn("email", lower("email")),
            stored.filter("named").drop("named"),
        ]
    )
    rows = written(
        flag_known(rows, stored.filter("NOT named").select("email").distinct(), "kept")
    )

    min_id_by_email = rows.groupBy("email").agg(F.min("customer_id").alias("b"))
    edges = lookup_join(rows, min_id_by_email, "email", "inner").selectExpr(
        "customer_id AS a", "b"
    )
    components = connected_components(edges).selectExpr(
        "node AS customer_id", "component"
    )
    group_key = coalesce("component", "customer_id")
    return written(
        lookup_join(rows, components, "customer_id").withColumn("family", group_key)
    )


def judge_guest_calls(queues: DataFrame, unblocked_deletes: DataFrame) -> DataFrame:
    """Return each queued request's rejection ``reason``, or its guest's lifetime as of that seq."""
    rows = flag_known(queues, unblocked_deletes.select("seq"), "unblocked")
    return bounded_scan(
        rows, "family", ["seq"], _GuestGroupState, _process_guest_group, _RESULT_SCHEMA
    )


def build_guest_lifetimes(guests: DataFrame, results: DataFrame) -> DataFrame:
    """Return all lifetimes (customer_id, born_at, died_at); ``first_life`` flags each id's first."""
    stored = guests.selectExpr(
        "customer_id", f"{MIN_SEQ} AS born_at", f"{MAX_SEQ} AS died_at"
    )
    # The window is bounded: an id's results come from its group's queue, which is size-checked.
    first_created_at = F.min("born_at").over(Window.partitionBy("customer_id"))
    return (
        union_by_name([stored, results.filter(IS_ACCEPTED)])
        .repartition("customer_id")
        .groupBy("customer_id", "born_at")
        .agg(F.min("died_at").alias("died_at"))
        .withColumn("first_life", col("born_at") == first_created_at)
    )


def join_first_lifetime(stored: DataFrame, lives: DataFrame) -> DataFrame:
    """Add born_at and died_at to stored rows. The first delete of their guest cascades to them.

    ``guest_from`` is the start of that guest's first lifetime, or null if the guest never exists.
    """
    first_lifetimes = lives.filter("first_life").selectExpr(
        "customer_id", "born_at AS guest_from", "died_at"
    )
    return lookup_join(stored, first_lifetimes, "customer_id").withColumns(
        {"born_at": lit(MIN_SEQ), "died_at": coalesce("died_at", lit(MAX_SEQ))}
    )


def join_current_lifetime(calls: DataFrame, lives: DataFrame) -> DataFrame:
    """Add born_at and died_at for the row each request creates; died_at is null without a guest."""
    join_condition = expr(f"customer_id = owner AND {EXISTS_AT_SEQ}")
    joined = calls.join(
        lives.withColumnRenamed("customer_id", "owner"), join_condition, "left"
    )
    return joined.selectExpr(
        *calls.columns, "born_at AS guest_from", "seq AS born_at", "died_at"
    )


def build_guest_changes(hotel: Hotel, calls: DataFrame, results: DataFrame) -> Changes:
    """Build guest deletes and upserts from each field's latest accepted value in the last lifetime."""
    latest = (
        calls.join(results.filter(IS_ACCEPTED), "seq", "left_semi")
        .groupBy("customer_id")
        .agg(
            F.max("seq").alias("last_seq"),
            expr("max(IF(kind = 'drop_guest', seq, NULL)) AS deleted_at"),
            *(F.max(f"sent_{name}").alias(f"sent_{name}") for name in DETAIL_COLUMNS),
        )
    )
    value_exprs = (
        f"CASE WHEN sent_{name}.seq > coalesce(deleted_at, {MIN_SEQ}) THEN sent_{name}.value"
        f" WHEN deleted_at IS NULL THEN {name} END AS {name}"
        for name in DETAIL_COLUMNS
    )
    remaining = latest.filter("deleted_at IS NULL OR deleted_at < last_seq")
    merged = remaining.join(hotel["guest"], "customer_id", "left")
    return Changes(
        deleted={"guest": latest.filter("deleted_at = last_seq")},
        upserted={"guest": merged.selectExpr("customer_id", *value_exprs)},
    )


class _GuestGroupState:
    """Scan state for one group: each guest's creation seq and email, and the guest count per email."""

    def __init__(self) -> None:
        self.births: dict[int, int] = {}
        self.emails: dict[int, str | None] = {}
        self.holders: Counter = Counter()


def _process_guest_group(family: _GuestGroupState, rows: Iterator) -> Iterator[tuple]:
    """Apply one group's requests in order and yield a result for each.

    Stored guests have a null seq and sort first. ``kept`` flags an email that belongs to a stored
    guest whom no valid request references.
    """
    created_at = family.births
    emails = family.emails
    email_counts = family.holders

    def get_rejection_reason(request) -> str | None:
        exists = request.customer_id in created_at
        if request.kind == "drop_guest":
            return (
                "not_found" if not exists else None if request.unblocked else "blocked"
            )
        if exists and request.kind == "add_guest":
            return "duplicate_id"
        if not exists and not request.complete:
            return "guest_not_found"
        changes_email = request.email not in (None, emails.get(request.customer_id))
        return (
            "duplicate_email"
            if changes_email and (request.kept or email_counts[request.email])
            else None
        )

    def set_email(customer_id: int, email: str | None) -> None:
        email_counts[emails.get(customer_id)] -= 1
        email_counts[email] += 1
        emails[customer_id] = email

    for row in rows:
        customer_id = row.customer_id
        if row.seq is None:
            created_at[customer_id] = MIN_SEQ
            set_email(customer_id, row.email)
        elif reason := get_rejection_reason(row):
            yield row.seq, customer_id, reason, None, None
        elif row.kind == "drop_guest":
            set_email(customer_id, None)
            yield row.seq, customer_id, None, created_at.pop(customer_id), row.seq
        else:
            if row.email is not None:
                set_email(customer_id, row.email)
            yield row.seq, customer_id, None, created_at.setdefault(
                customer_id, row.seq
            ), MAX_SEQ
