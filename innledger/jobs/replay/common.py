"""Shared helpers for the replay steps: row lifetimes, assumptions and id assignment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from innledger.jobs.desk import IS_ACCEPTED
from innledger.operators.ordering import with_new_ids
from innledger.schema import TABLES
from innledger.sources.hotel import Hotel

# seq is the logical clock. Stored rows start at MIN_SEQ, and rows never deleted end at MAX_SEQ.
MIN_SEQ = -(2**63) + 1
MAX_SEQ = 2**63 - 1
EXISTS_AT_SEQ = "coalesce(born_at < seq AND seq < died_at, false)"
NEVER_DELETED = f"died_at = {MAX_SEQ}"

# Each assumption is a (fact, seq, id) row about the request with that seq.
ASSUMPTIONS_SCHEMA = "fact string, seq bigint, id bigint"
DELETE_UNBLOCKED = "no row blocks this delete of id"
CREATES_STAY = "this booking gets the reservation id"
TOTAL_OVERFLOWS = "the total at this check-out fits no invoice"
INITIALIZES_ROOM_STATUS = "this check-out gives room id its first status"

# High-water mark of each table's ids, so that the ids of deleted rows are never reused.
COUNTER_TABLE = "id_counter"
AUTO_INCREMENT_TABLES = ("reservation", "invoice", "payment", "hall_event", "app_user")


def select_assumptions(
    assumptions: DataFrame, fact: str, id_column: str = "id"
) -> DataFrame:
    """Return the seq and id of the assumptions with the given ``fact``."""
    return assumptions.filter(col("fact") == fact).select(
        "seq", col("id").alias(id_column)
    )


def to_assumptions(df: DataFrame, fact: str, id_column: str) -> DataFrame:
    return df.select(lit(fact).alias("fact"), "seq", col(id_column).alias("id"))


def assign_ids_to_accepted(
    hotel: Hotel, requests: DataFrame, table: str, only: str = "true"
) -> DataFrame:
    """Assign the table's next ids to the accepted requests matching the SQL predicate ``only``."""
    [key] = TABLES[table].key
    return with_new_ids(
        requests, key, hotel[COUNTER_TABLE], expr(f"{IS_ACCEPTED} AND {only}")
    )
