"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest

from innledger.plans import queries
from innledger.plans.estimates import QUANTILES
from tests.support import run_sql


@pytest.fixture(params=["large", "messy", "empty"])
def folder(request, data_dir):
    if request.param == "large":
        return f"{data_dir}/sf0.1"
    return request.getfixturevalue(f"{request.param}_folder")


def query_monthly_values(folder, time_col, value_col, source):
    rows = run_sql(
        folder,
        f"SELECT strftime({time_col}, '%Y-%m'), {value_col} FROM {source} ORDER BY 1",
    )
    values_by_month = defaultdict(list)
    for month, value in zip(*rows.to_pydict().values()):
        values_by_month[month].append(value)
    return values_by_month


def test_approx_monthly_guests(spark, folder):
    source = "reservation WHERE lower(status) <> 'cancelled'"
    exact = query_monthly_values(folder, "check_in_date", "customer_id", source)
    seen_ids = set()
    estimates = sorted(queries.approx_monthly_guests(spark, folder).collect())
    assert [row.arrival_month for row in estimates] == list(exact)
    for row, customer_ids in zip(estimates, exact.values()):
        seen_ids.update(customer_ids)
        assert row.stays == len(customer_ids)
        assert row.guests == pytest.approx(len(set(customer_ids)), rel=0.05, abs=2)
        assert row.guests_to_date == pytest.approx(len(seen_ids), rel=0.05, abs=2)


def test_approx_invoice_quantiles(spark, folder):
    exact = query_monthly_values(folder, "issue_date", "total_amount", "invoice")
    estimates = sorted(queries.approx_invoice_quantiles(spark, folder).collect())
    assert [row.billing_month for row in estimates] == list(exact)
    for row, totals in zip(estimates, exact.values()):
        assert row.invoices == len(totals)
        for column, quantile in QUANTILES.items():
            assert row[column] in totals
            assert sum(total < row[column] for total in totals) <= (
                quantile + 0.005
            ) * len(totals)
            assert sum(total <= row[column] for total in totals) >= (
                quantile - 0.005
            ) * len(totals)


def test_approx_most_wanted_rooms(spark, folder):
    from_clause = (
        "FROM desk_request WHERE kind IN ('probe', 'book') AND room_id IS NOT NULL"
    )
    exact = Counter(
        run_sql(folder, f"SELECT DISTINCT seq, room_id {from_clause}")[
            "room_id"
        ].to_pylist()
    )
    total = exact.total()
    estimates = queries.approx_most_wanted_rooms(spark, folder).collect()
    heavy_hitters = {
        room_id for room_id, count in exact.items() if count >= 0.005 * total
    }
    assert heavy_hitters <= {row.room_id for row in estimates}
    for row in estimates:
        assert row.all_requests == total
        assert exact[row.room_id] >= 0.004 * total
        assert row.requests == pytest.approx(
            exact[row.room_id], abs=max(1, 0.001 * total)
        )
