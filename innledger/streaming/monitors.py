"""Streaming monitors for desk requests: access denials and search-to-booking conversions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from innledger.functions.dates import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    to_wall_clock_micros,
    truncate_to_hour,
)
from innledger.plans.access import Policy, flag_allowed
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written
from innledger.sources.stored import Stored
from innledger.streaming.runner import (
    start_incremental_aggregation,
    start_versioned_stream,
    read_committed_tables,
    deduplicate_stream,
)

ACCESS_TABLE = "hourly_access"
# The same counts for every account and hour, since a late denial can belong to any of them.
TRAFFIC_TABLE = "hourly_traffic"
CONVERSION_TABLE = "search_conversion"
# The searches and bookings seen so far, with their wall-clock time in microseconds.
SEARCH_TABLE = "search_or_booking"
CONVERSION_WINDOW_MINUTES = 30

_WINDOW_MICROS = CONVERSION_WINDOW_MINUTES * MICROS_PER_MINUTE
_SEARCH_KEY_COLUMNS = ("customer_id", "room_id", "check_in", "check_out")
_CONVERSION_SCHEMA = (
    "book_seq bigint, probe_seq bigint, room_id bigint, seconds_between bigint"
)


def stream_access_denials(
    feed: DataFrame, policy: Policy, output: str, interval: str | None = None
) -> StreamingQuery:
    """Count requests and denials for each account and hour with a denial, including late data."""
    access_log = feed.select(
        "seq", "requested_at", "db_account", "db_action", "db_object"
    )
    requests = flag_allowed(access_log, policy).select(
        "seq", "requested_at", "db_account", "allowed"
    )
    entries = deduplicate_stream(requests, "seq").select(
        expr("coalesce(lower(db_account), 'unknown') AS account"),
        truncate_to_hour("requested_at").alias("hour_start"),
        expr("1 AS calls"),
        expr("IF(allowed, 0, 1) AS denied"),
        expr("IF(allowed, NULL, seq) AS first_denied_seq"),
    )
    measures = {name: F.sum(name) for name in ("calls", "denied")}
    measures["first_denied_seq"] = F.min("first_denied_seq")
    key_columns = ["account", "hour_start"]
    filtered_tables = {ACCESS_TABLE: "denied > 0"}
    return start_incremental_aggregation(
        entries, TRAFFIC_TABLE, key_columns, measures, output, interval, filtered_tables
    )


def stream_search_conversion(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Join each booking to the same customer's matching searches in the preceding 30 minutes.

    Requests can arrive days late and a watermark would drop them, so they are stored in a table
    and each batch reads only the time range it affects. A pair is written once both requests
    have arrived.
    """
    requests = (
        feed.filter("kind IN ('probe', 'book')")
        .select(
            "seq",
            "kind",
            *_SEARCH_KEY_COLUMNS,
            to_wall_clock_micros("requested_at").alias("micros"),
        )
        .dropna()
    )

    def process_batch(hotel: Hotel, batch: DataFrame) -> Changes:
        history = hotel.within(batch, "micros", SEARCH_TABLE, margin=_WINDOW_MICROS)[
            SEARCH_TABLE
        ]
        new_requests = written(batch.distinct().join(history, "seq", "left_anti"))
        combined = new_requests.selectExpr("*", "true AS new").union(
            history.selectExpr("*", "false")
        )
        return Changes(
            appended={
                SEARCH_TABLE: new_requests,
                CONVERSION_TABLE: _find_new_conversions(combined),
            }
        )

    schemas = {
        SEARCH_TABLE: requests.schema,
        CONVERSION_TABLE: StructType.fromDDL(_CONVERSION_SCHEMA),
    }
    initial_state = Hotel(
        feed.sparkSession, {name: Stored(schema) for name, schema in schemas.items()}
    )
    return start_versioned_stream(
        requests, initial_state, output, process_batch, interval
    )


def read_search_conversions(spark: SparkSession, output: str) -> DataFrame:
    """Read the search-booking pairs that ``stream_search_conversion`` committed to ``output``."""
    return read_committed_tables(spark, output)[CONVERSION_TABLE]


def _find_new_conversions(requests: DataFrame) -> DataFrame:
    """Return search-booking pairs within the conversion window where either request is new.

    The join key includes a 30-minute time bucket, so a search repeated all day is only compared
    with bookings close to it in time.
    """
    bucket_expr = f"micros DIV {_WINDOW_MICROS}"

    def build_join_side(kind: str, bucket_exprs: str) -> DataFrame:
        return requests.filter(col("kind") == kind).selectExpr(
            *_SEARCH_KEY_COLUMNS,
            f"struct(seq, micros, new) AS {kind}",
            f"explode(array({bucket_exprs})) AS slot",
        )

    elapsed_micros = "book.micros - probe.micros"
    return (
        build_join_side("book", bucket_expr)
        .join(
            build_join_side("probe", f"{bucket_expr}, {bucket_expr} + 1"),
            [*_SEARCH_KEY_COLUMNS, "slot"],
        )
        .filter(
            f"(book.new OR probe.new) AND {elapsed_micros} BETWEEN 0 AND {_WINDOW_MICROS}"
        )
        .selectExpr(
            "book.seq AS book_seq",
            "probe.seq AS probe_seq",
            "room_id",
            f"({elapsed_micros}) DIV {MICROS_PER_SECOND} AS seconds_between",
        )
    )
