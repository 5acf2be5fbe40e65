"""What all request jobs share: the kinds of desk calls, reason codes, and the entry point."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from innledger.functions.rules import row_fingerprint
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.versions import Store, Version

ENVELOPE_COLUMNS = ("seq", "kind", "requested_at", "db_account")

# The columns of desk_request that each kind of call uses.
ARGUMENTS_BY_KIND = {
    "book": (
        "customer_id",
        "staff_id",
        "room_id",
        "check_in",
        "check_out",
        "num_guests",
    ),
    "probe": ("room_id", "check_in", "check_out", "reservation_id"),
    "quote": ("reservation_id",),
    "check_out": ("reservation_id", "amount", "method"),
    "pay": ("invoice_id", "amount", "method"),
    "assign": ("reservation_id", "room_id", "amount"),
    "unassign": ("reservation_id", "room_id"),
    "status": ("reservation_id", "new_status"),
    "redate": ("reservation_id", "check_in", "check_out"),
    "add_guest": ("customer_id", "payload"),
    "edit_guest": ("customer_id", "payload"),
    "add_event": ("customer_id", "entry_id", "payload"),
    "add_crew": ("staff_id", "event_id", "payload"),
    "add_login": ("staff_id", "payload"),
    "reprice": ("entry_id", "amount"),
    "drop_guest": ("customer_id",),
    "drop_staff": ("staff_id",),
    "drop_type": ("entry_id",),
}

IS_ACCEPTED = "reason IS NULL"

# The seq of every call that a job, a stream or a replay has applied or refused. It is committed
# with the tables, and so travels with them.
PROCESSED_REQUEST_TABLE = "handled_call"

Job = Callable[..., Changes]


def handles(*kinds: str) -> Callable[[Job], Job]:
    """Declare the kinds of call that a request job applies."""

    def declare(job: Job) -> Job:
        job.kinds = kinds
        return job

    return declare


def run_job(
    job: Job,
    hotel: Hotel,
    requests: DataFrame,
    output: str,
    run_id: str | None = None,
    **options,
) -> Version:
    """Apply the calls that ``hotel`` hasn't seen yet, and commit the changes as one version.

    So a log may be sent again, with copies and new calls in it. A run that has committed before
    returns its version instead. It is known by ``run_id`` or, without one, by the job, its calls
    and the tables that it started from.
    """
    store = Store(hotel.spark, output)
    kinds = getattr(job, "kinds", ())
    if kinds:
        requests = filter_unprocessed(hotel, requests.filter(col("kind").isin(*kinds)))
    if run_id is None:
        name = f"{job.__name__} {sorted(options.items())}"
        latest = store.latest()
        digest = F.sum(row_fingerprint(requests.columns).cast("decimal(28,0)"))
        calls, content = requests.distinct().agg(count("*"), digest).first()
        on_own_result = (
            latest and latest.run_id.startswith(name) and latest.tables == hotel.stored
        )
        if on_own_result and not calls:
            return latest
        run_id = f"{name}: {calls} calls, digest {content}, on {hotel.identity}"

    def apply(hotel: Hotel) -> Changes:
        changes = job(hotel, requests, **options)
        return changes | mark_processed(requests) if kinds else changes

    return store.run(run_id, hotel, apply)


def filter_unprocessed(hotel: Hotel, requests: DataFrame) -> DataFrame:
    """The requests whose seq the tables haven't seen."""
    if PROCESSED_REQUEST_TABLE not in hotel:
        return requests
    # The bound reaches the scan, which skips all earlier stretches of seq.
    handled = hotel[PROCESSED_REQUEST_TABLE].filter(
        col("seq") >= requests.agg(F.min("seq")).scalar()
    )
    return requests.join(handled, "seq", "left_anti")


def mark_processed(requests: DataFrame) -> Changes:
    return Changes(
        appended={PROCESSED_REQUEST_TABLE: requests.select("seq").distinct()}
    )


def get_request_columns(*kinds: str) -> list[str]:
    """The columns that identify a call, and the arguments of the given kinds."""
    return list(
        dict.fromkeys(
            [
                *ENVELOPE_COLUMNS,
                *(name for kind in kinds for name in ARGUMENTS_BY_KIND[kind]),
            ]
        )
    )


def select_requests(requests: DataFrame, *kinds: str) -> DataFrame:
    """The requests of the given kinds with their arguments, each once."""
    return (
        requests.filter(col("kind").isin(*kinds))
        .selectExpr(*get_request_columns(*kinds))
        .distinct()
    )


def get_rejected_requests(judged: DataFrame, *kinds: str) -> DataFrame:
    """The judged calls that have a ``reason``, with their original arguments."""
    return judged.filter(f"NOT {IS_ACCEPTED}").selectExpr(
        *get_request_columns(*kinds), "reason"
    )
