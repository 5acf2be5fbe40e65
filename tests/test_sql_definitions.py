"""Every query with a plain SQL definition returns exactly the same results as that SQL."""

import pytest

from innledger.definitions import load_sql_definitions
from innledger.jobs import queries as jobs
from innledger.plans import queries as plans
from tests.support import assert_matches_sql

SQL_DEFINITIONS = load_sql_definitions()
QUERIES = {
    name: getattr(module, name)
    for module in (plans, jobs)
    for name in sorted(SQL_DEFINITIONS)
    if hasattr(module, name)
}
# Queries with a separate code path for skewed groups (hot keys).
GROUP_SPLITTING_QUERIES = (
    "customer_statements",
    "double_booking_groups",
    "duplicate_guest_groups",
    "hall_revenue_rank",
    "hall_utilisation",
    "menu_sales",
    "create_logins",
    "create_reservations",
    "record_payments",
    "register_guests",
    "sync_room_status",
)


def make_sql_assertion(spark, folder):
    return lambda name: assert_matches_sql(
        QUERIES[name](spark, folder), folder, SQL_DEFINITIONS[name]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_messy_tables(spark, messy_folder, with_other_cases, name):
    with_other_cases(make_sql_assertion(spark, messy_folder))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(spark, sample_folder, with_other_cases, name):
    with_other_cases(make_sql_assertion(spark, sample_folder))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_folder, with_other_cases, name):
    with_other_cases(make_sql_assertion(spark, empty_folder))


@pytest.mark.parametrize("name", GROUP_SPLITTING_QUERIES)
def test_matches_sql_when_splitting_skewed_groups(
    spark, messy_folder, tiny_tasks, with_other_cases, name
):
    with_other_cases(make_sql_assertion(spark, messy_folder))
