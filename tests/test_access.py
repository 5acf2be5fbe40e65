"""Tests for custom access policies and per-role extracts."""

import os
from dataclasses import replace
from datetime import date

import pytest

from innledger import Hotel
from innledger.jobs import publishing
from innledger.jobs.publishing import count_output_rows, role_extract
from innledger.plans.access import Policy, access_audit, grant_usage
from tests.support import (
    collect_ordered_by_seq,
    make_hotel,
    make_requests,
    get_physical_plan,
    tuples,
)


@pytest.fixture
def policy(spark):
    role_grants = [
        ("Porter", "SELECT", "Room"),
        ("Porter", "*", "hall"),
        ("Night", "execute", "*"),
    ]
    direct_grants = [("kim", "select", "room")]
    members = [("Kim", "Porter"), ("kim", "Night")]
    return Policy(
        role_grants=spark.createDataFrame(role_grants, ["role", "action", "object"]),
        direct_grants=spark.createDataFrame(
            direct_grants, ["account", "action", "object"]
        ),
        members=spark.createDataFrame(members, ["account", "role"]),
    )


@pytest.fixture
def log(spark):
    rows = [
        ("KIM", "select", "ROOM"),
        ("kim", "delete", "hall"),
        ("kim", "*", "room"),
        ("kim", "execute", None),
        ("kim ", "select", "room"),
    ]
    columns = ("db_account", "db_action", "db_object")
    requests_df = make_requests(
        spark, "other", *(dict(zip(columns, row)) for row in rows)
    )
    return requests_df.union(requests_df)


def test_access_audit_combines_roles_direct_grants_and_wildcards(log, policy):
    assert collect_ordered_by_seq(access_audit(log, policy), "allowed") == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_grant_usage_includes_unused_grants(log, policy):
    assert tuples(grant_usage(log, policy)) == [
        ("kim", None, "select", "room", 1, 1),
        ("kim", "Night", "execute", "*", 0, None),
        ("kim", "Porter", "*", "hall", 1, 2),
        ("kim", "Porter", "select", "room", 1, 1),
    ]


def test_role_extract_contains_only_tables_with_select_grant(
    spark, messy_folder, policy, tmp_path
):
    hotel = Hotel.from_folder(spark, messy_folder)
    today = date(2026, 8, 7)
    role_extract(hotel, str(tmp_path), today, policy)
    assert sorted(os.listdir(tmp_path / "Porter")) == ["hall", "room"]

    restricted_policy = replace(
        policy, role_grants=policy.role_grants.filter("object <> 'hall'")
    )
    version = role_extract(hotel, str(tmp_path), today, restricted_policy)
    assert os.listdir(tmp_path / "Porter") == ["room"]
    published_df = spark.read.parquet(f"{tmp_path}/Porter/room")
    assert (
        tuples(published_df)
        == tuples(version.output("Porter/room"))
        == tuples(hotel["room"])
    )

    no_role_grants_policy = replace(policy, role_grants=policy.role_grants.limit(0))
    role_extract(hotel, str(tmp_path), today, no_role_grants_policy)
    assert os.listdir(tmp_path) == ["_history"]


def test_row_counts_use_parquet_footers_of_each_extract(
    spark, policy, tmp_path, monkeypatch
):
    plans = []
    original_row_counts = publishing.row_counts

    def spy_row_counts(frames, label):
        plans.append(get_physical_plan(original_row_counts(frames, label)))
        return original_row_counts(frames, label)

    grants = [
        (role, "select", table)
        for role in ("Day", "Night")
        for table in ("payment", "room")
    ]
    policy = replace(
        policy, role_grants=spark.createDataFrame(grants, policy.role_grants.schema)
    )
    hotel = make_hotel(spark, payment=[{}, {}, {"payment_id": None, "method": None}])
    version = role_extract(hotel, str(tmp_path), date(2026, 8, 7), policy)
    hotel["payment"].write.mode("append").parquet(f"{tmp_path}/Night/payment")

    monkeypatch.setattr(publishing, "row_counts", spy_row_counts)
    original_conf = spark.conf.getAll
    counts_df = count_output_rows(version, "name")
    assert tuples(counts_df) == [
        ("Day/payment", 2),
        ("Day/room", 0),
        ("Night/payment", 5),
        ("Night/room", 0),
    ]
    assert counts_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert plans[0].count("PushedAggregation: [COUNT(*)]") == 4


def test_role_extract_does_not_overwrite_unrelated_directory(
    spark, empty_folder, policy, tmp_path
):
    (tmp_path / "Porter" / "notes").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        role_extract(
            Hotel.from_folder(spark, empty_folder), str(tmp_path), date.today(), policy
        )
    assert os.listdir(tmp_path / "Porter") == ["notes"]
