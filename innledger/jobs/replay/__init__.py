"""Replay the full desk request log, including effects across request kinds.

The result is equivalent to applying the requests sequentially in ``seq`` order, but the work is
parallelized by guest, stay, room and invoice. Most dependencies point forward through those steps.
The few backward ones, such as a booking that blocks a later delete of its guest, are resolved by
fixed-point iteration: each pass starts from *assumptions* about them and recomputes them at the
end, until the two match. A request depends only on earlier requests, so every pass extends the
correct prefix of the log, and convergence means the whole log is correct. Later passes revalidate
only the stays and rooms whose assumptions changed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from innledger.jobs.desk import mark_processed, filter_unprocessed
from innledger.jobs.replay.passes import replay_until_converged
from innledger.jobs.replay.reach import prune_to_referenced_rows
from innledger.jobs.replay.tables import OUTCOME_TABLE, build_table_changes
from innledger.operators.ordering import with_row_index
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import temporary_tables, written
from innledger.sources.versions import Store, Version

__all__ = ["OUTCOME_TABLE", "replay_desk_requests"]


def replay_desk_requests(
    hotel: Hotel, requests: DataFrame, output: str, calls_per_commit: int | None = None
) -> Version:
    """Apply the requests not yet processed in ``output``, and commit the changed rows.

    Each request's outcome is appended to ``OUTCOME_TABLE`` in the same commit. The log is processed
    in batches of ``calls_per_commit`` (one batch by default). A restart resumes from the last commit.
    """
    store = Store(hotel.spark, output)
    hotel = store.current(hotel)
    with temporary_tables(hotel.spark):
        # Each step reads only a few request kinds. Sorting by kind lets it skip the other pages.
        pending = written(
            filter_unprocessed(hotel, requests).distinct().sortWithinPartitions("kind")
        )
        pending_count = pending.count()
        if calls_per_commit and calls_per_commit < pending_count:
            indexed = with_row_index(pending, "place", ["seq"])
            batches = [
                indexed.filter(
                    col("place").between(start, start + calls_per_commit - 1)
                )
                for start in range(0, pending_count, calls_per_commit)
            ]
        else:
            up_to_date = not pending_count and OUTCOME_TABLE in hotel and store.latest()
            batches = [] if up_to_date else [pending]
        for batch in batches:
            store.run(
                None, store.current(hotel), partial(_build_replay_changes, log=batch)
            )
    return store.latest()


def _build_replay_changes(hotel: Hotel, log: DataFrame) -> Changes:
    pruned_hotel = prune_to_referenced_rows(hotel, log)
    return build_table_changes(
        pruned_hotel, replay_until_converged(hotel, pruned_hotel, log)
    ) | mark_processed(log)
