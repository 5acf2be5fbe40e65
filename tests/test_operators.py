"""Tests that compare the operators with brute-force results on worst-case inputs."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate
from random import Random

from pyspark.sql.functions import col, lit

from innledger.operators import claims
from innledger.operators.balances import flag_within_balance
from innledger.operators.components import connected_components
from innledger.operators.first_come import resolve_first_come_winners
from innledger.operators.intervals import (
    flag_conflicts,
    join_days_to_ranges,
    find_overlapping_pairs,
)
from innledger.operators.mutations import build_insert_rows
from innledger.operators.ordering import (
    preceding_max,
    running_sum,
    with_asof_aggregates,
    with_new_ids,
    with_running,
)
from innledger.schema import TABLES
from tests.support import collect_ordered_by_seq, tuples


def test_running_totals_carry_across_partitions(spark, tiny_tasks):
    rows = [
        (key, n, n % 7 - 3)
        for key, size in ((None, 40), (1, 2), (2, 90))
        for n in range(size)
    ]
    df = spark.createDataFrame(rows, "key int, n int, value int")
    totals_df = with_running(df, ["key"], ["n"], total=running_sum(col("value")))
    expected = [
        total
        for key in (None, 1, 2)
        for total in accumulate(value for k, _, value in rows if k == key)
    ]
    assert [row[-1] for row in tuples(totals_df, "key", "n", "total")] == expected


def test_asof_join_matches_strictly_earlier_rows(spark, tiny_tasks):
    requests_df = spark.createDataFrame(
        [(1, n) for n in range(30)] + [(2, 30)], "key int, seq int"
    )
    history_df = spark.createDataFrame(
        [(1, 5, 50), (1, 20, 200)], "key int, seq int, price int"
    )
    joined_df = with_asof_aggregates(
        requests_df, history_df, ["key"], price=preceding_max(col("price"))
    )
    assert collect_ordered_by_seq(joined_df, "price") == [None] * 6 + [50] * 15 + [
        200
    ] * 9 + [None]


def test_new_ids_have_no_gaps(spark, tiny_tasks):
    df = spark.range(-50, 50).selectExpr(
        "id * id * id * 1000000 AS seq", "id % 3 = 0 AS chosen"
    )
    existing_df = spark.createDataFrame([(2**40,), (-1,)], "new_id bigint")
    numbered_df = with_new_ids(df, "new_id", existing_df, col("chosen"))
    assert collect_ordered_by_seq(numbered_df.filter("chosen"), "new_id") == list(
        range(2**40 + 1, 2**40 + 34)
    )
    assert set(collect_ordered_by_seq(numbered_df.filter("NOT chosen"), "new_id")) == {
        None
    }


def test_connected_components_on_long_chain_and_star_graph(spark, tiny_tasks):
    chain = Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, n) for n in range(1000, 1100)),
        (-1, -2),
        (9, 9),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    groups = [range(-2, 0), range(300), [*range(1000, 1100), 1500]]
    assert tuples(components_df) == [
        (node, group[0], len(group)) for group in groups for node in group
    ]


def test_first_come_winners_alternate_along_a_conflict_chain(spark, tiny_tasks):
    chained_requests = [(n, n // 2, (n + 1) // 2) for n in range(24)]
    hot_key_requests = [(n, n, 999) for n in range(100, 160)]
    requests_df = spark.createDataFrame(
        chained_requests + hot_key_requests, "seq bigint, a int, b int"
    )
    winners_df = resolve_first_come_winners(requests_df, [col("a"), col("b")])
    assert [seq for (seq,) in tuples(winners_df)] == [*range(0, 24, 2), 100]


def test_balance_check_with_alternating_small_and_just_over_balance_amounts(
    spark, tiny_tasks
):
    rng = Random(2)
    amounts_by_account = {
        1: [amount for n in range(40) for amount in (1, 100 - n)],
        2: [rng.randint(1, 30) for _ in range(150)],
        3: [60, 50, 30],
    }
    payments, expected = [], []
    for account, amounts in amounts_by_account.items():
        balance = 100
        for amount in amounts:
            is_debit = account != 2 or rng.random() < 0.7
            payments.append(
                (len(payments), account, Decimal(amount), is_debit, Decimal(100))
            )
            expected.append(amount <= balance)
            balance -= amount if is_debit and amount <= balance else 0
    schema = "seq long, invoice long, amount decimal(10,2), draws boolean, balance decimal(20,2)"
    flagged_df = flag_within_balance(spark.createDataFrame(payments, schema), "invoice")
    assert collect_ordered_by_seq(flagged_df, "fits") == expected


def test_overlaps_with_empty_reversed_and_very_long_ranges(spark):
    rng, holds = Random(3), []
    for stay_id in range(160):
        start = date(1969, 10, 1) + timedelta(rng.randrange(200))
        length = timedelta(rng.choice([-9, -1, 0, 1, 3, 17]))
        holds.append((stay_id % 4, stay_id, start, start + length))
    holds += [(0, 900, date(1900, 1, 1), date(9999, 12, 31)), (1, 901, *holds[1][2:])]
    expected = {
        (a[1], b[1])
        for a in holds
        for b in holds
        if a[0] == b[0] and a[1] < b[1] and a[2] < b[3] and b[2] < a[3]
    }
    schema = "room_id bigint, reservation_id bigint, check_in date, check_out date"
    holds_df = spark.createDataFrame(holds, schema)

    pairs_df = find_overlapping_pairs(holds_df, ["room_id"], "reservation_id")
    actual = [
        tuple(sorted(ids))
        for ids in tuples(pairs_df, "a.reservation_id", "b.reservation_id")
    ]
    assert sorted(actual) == sorted(expected)
    conflicts = tuples(
        flag_conflicts(holds_df, holds_df).filter("clashes"), "reservation_id"
    )
    assert {stay_id for (stay_id,) in conflicts} == {
        stay_id for pair in expected for stay_id in pair
    }


def test_range_join_emits_each_match_once_across_multiple_years(spark):
    days = range(-1500, 1500, 16)
    ranges = [
        (start, start + offset)
        for start in (-1400, -3, 4)
        for offset in (-1, 0, 511, 512, 2000)
    ]
    days_df = spark.createDataFrame([(1, day) for day in days], "key int, day int")
    ranges_df = spark.createDataFrame(
        [(1, *bounds) for bounds in ranges], "key int, low int, high int"
    )
    day, low, high = (f"date_from_unix_date({name})" for name in ("day", "low", "high"))
    joined_df = join_days_to_ranges(days_df, day, ranges_df, low, high, ["key"])
    expected = [
        (day, low, high) for day in days for low, high in ranges if low <= day <= high
    ]
    assert tuples(joined_df, "day", "low", "high") == expected


def test_only_claims_overlapping_a_different_date_range_are_scanned(spark, monkeypatch):
    requested_ranges = [
        (1, 1, 3),
        (1, 1, 3),
        (1, 3, 5),
        (2, 1, 4),
        (2, 3, 6),
        (2, 5, 8),
        (2, 20, 22),
    ]
    rows = [
        (room_id, None, date(2026, 9, start_day), date(2026, 9, end_day), seq, True)
        for seq, (room_id, start_day, end_day) in enumerate(requested_ranges)
    ]
    hold_schema = "room_id bigint, reservation_id bigint, check_in date, check_out date"
    claims_df = spark.createDataFrame(rows, f"{hold_schema}, seq bigint, takes boolean")
    captured_args = []
    original_scan = claims.scan_groups
    monkeypatch.setattr(
        claims,
        "scan_groups",
        lambda *args: captured_args.extend(args) or original_scan(*args),
    )
    flagged_df = claims.flag_blocked_claims(
        claims_df, spark.createDataFrame([], hold_schema)
    )
    assert collect_ordered_by_seq(flagged_df, "blocked") == [
        False,
        True,
        False,
        False,
        True,
        False,
        False,
    ]
    assert tuples(captured_args[0], "seq") == [(3,), (4,), (5,)]


def test_omitted_columns_get_defaults_and_explicit_nulls_are_preserved(spark):
    source_df = spark.createDataFrame([(5, None)], "invoice_id bigint, status string")
    row = build_insert_rows(TABLES["invoice"], source_df, customer_id=lit(1)).first()
    assert (row.customer_id, row.amount_paid, row.event_id, row.status) == (
        1,
        0,
        None,
        None,
    )
    assert row.issue_date is not None
