"""Check amounts against a balance in order, where rejected amounts leave the balance unchanged.

With a balance of 100, requests for 60, 50 and 30 are accepted, rejected and accepted. A running sum
would also reject the last one, so this requires a fold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from innledger.operators.joins import flag_known, lookup_join, union_by_name
from innledger.operators.ordering import running_sum, with_running
from innledger.session import get_max_rows_per_task
from innledger.sources.scratch import checkpoint_dataframe, written

# Maximum number of rows per account to fold as a single array.
_MAX_FOLD_ROWS = 2_000

_FOLD_EXPR = """
    aggregate(
        queue,
        named_struct('left', balance, 'fitting', CAST(array() AS ARRAY<BIGINT>)),
        (state, offer) -> IF(
            offer.cents <= state.left,
            named_struct(
                'left', state.left - IF(offer.draws, offer.cents, 0),
                'fitting', array_append(state.fitting, offer.seq)),
            state),
        state -> state.fitting)
"""


def flag_within_balance(requests: DataFrame, account_col: str) -> DataFrame:
    """Add ``fits``: whether ``amount`` is positive and within the balance remaining at that point.

    Each request has a unique ``seq`` and its account's opening ``balance``. An accepted request
    reduces the balance only if ``draws`` is true.

    Accounts with few requests are folded directly. Hot accounts are first reduced by distributed
    passes that each at least halve the balance, so the pass count is logarithmic in the balance.
    """
    requests = checkpoint_dataframe(requests)
    pending = requests.filter("amount > 0 AND amount <= balance").selectExpr(
        f"{account_col} AS account",
        "seq",
        "draws",
        "CAST(amount * 100 AS BIGINT) AS cents",
        "CAST(balance * 100 AS BIGINT) AS balance",
    )
    accepted_dfs = []
    while not (hot_accounts := _find_hot_accounts(pending)).isEmpty():
        accepted_dfs.append(
            _fold_account_queues(
                lookup_join(pending, hot_accounts, "account", "left_anti")
            )
        )
        accepted, pending = _settle_by_halving(
            lookup_join(pending, hot_accounts, "account", "left_semi")
        )
        accepted_dfs.append(accepted)
    return flag_known(
        requests, union_by_name([*accepted_dfs, _fold_account_queues(pending)]), "fits"
    )


def _find_hot_accounts(pending: DataFrame) -> DataFrame:
    max_rows = min(_MAX_FOLD_ROWS, get_max_rows_per_task(pending.sparkSession))
    return (
        pending.groupBy("account")
        .count()
        .filter(col("count") > max_rows)
        .select("account")
    )


def _fold_account_queues(pending: DataFrame) -> DataFrame:
    queue = sort_array(collect_list(struct("seq", "cents", "draws")))
    queues = pending.groupBy("account", "balance").agg(queue.alias("queue"))
    return queues.selectExpr(f"explode({_FOLD_EXPR}) AS seq")


def _settle_by_halving(pending: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve a prefix of each account's queue; return the accepted seqs and pending requests.

    Speculate that a request is accepted if and only if it is at most half the balance, then verify
    with a running sum. The result is correct up to the first mismatch: a small request that no
    longer fits, or a large one that does. Either way, less than half the balance remains after it.
    """
    assumed_debit = expr("IF(draws AND cents * 2 <= balance, cents, 0)")
    spent = running_sum(assumed_debit, including_self=False)
    speculative = with_running(pending, ["account"], ["seq"], spent=spent).withColumn(
        "fits", expr("cents <= balance - spent")
    )
    first_mismatches = (
        speculative.filter("draws AND fits <> (cents * 2 <= balance)")
        .groupBy("account")
        .agg(
            F.min("seq").alias("missed_at"),
            expr("min_by(balance - spent - IF(fits, cents, 0), seq) AS left_over"),
        )
    )
    is_after_mismatch = "coalesce(seq > missed_at, false)"
    evaluated = written(
        lookup_join(speculative, first_mismatches, "account")
        .filter(f"IF({is_after_mismatch}, cents <= left_over, fits)")
        .selectExpr(
            "account",
            "seq",
            "draws",
            "cents",
            "left_over AS balance",
            f"{is_after_mismatch} AS open",
        )
    )
    return evaluated.filter("NOT open").select("seq"), evaluated.filter("open").drop(
        "open"
    )
