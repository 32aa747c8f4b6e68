"""Batch changes against one-request-at-a-time loops.

Within one batch a registration sees the addresses claimed before it, a logout sees the tokens
closed before it, an update's last valid request wins and a deletion's first valid request wins;
authorization is judged on the snapshot at the start of the batch.
"""

import os

import pytest
from pyspark.sql import functions as F

from gatehouse.functions.text import is_integer_text, integer_value
from gatehouse.operators import access as A
from gatehouse.operators import changes as C
from gatehouse.sources import requests as R
from gatehouse.sources.tables import load_tables
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


def only(t, route):
    """The snapshot with a request log holding one route only."""
    requests = R.routed(t.raw("http_requests"), route).drop("route", "id_text", "resource", "action")
    return t.with_frames(http_requests=requests)


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_accounts_get_increasing_ids_and_the_default_role(spark, folder):
    t = only(load_tables(spark, os.path.join(data_root(), folder)), R.REGISTER)
    result = C.register_users(t, cost={"n": 2, "r": 1, "p": 1})
    created = result.outcomes.filter("outcome = 'created'")
    top = t.raw("accounts").agg(F.max("user_id")).first()[0] or 0
    ids = sorted(r.user_id for r in created.collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    accounts = result.tables["accounts"]
    assert accounts.join(created.select("user_id"), "user_id", "left_semi").filter(F.col("password_hash").startswith("scrypt$")).count() == len(ids)
    default = t.role_catalog.filter(F.col("role_name") == "user").count()
    # Stored memberships may already name ids above the high-water mark (orphans); count the added rows.
    added = result.tables["account_roles"].count() - t.raw("account_roles").distinct().count()
    assert added == len(ids) * default


@pytest.mark.parametrize("folder", FOLDERS)
def test_updates_keep_the_last_valid_request_per_account(spark, folder):
    t = load_tables(spark, os.path.join(data_root(), folder))
    result = C.update_users(t)
    rows = R.with_body(R.routed(t.http_requests, R.USER_UPDATE))
    decided = A.authorize(rows, t).select("request_id", "requested_at", F.col("outcome").alias("auth"), "id_text", "last_name", "first_name", "is_active")
    outcomes = {r.request_id: r for r in result.outcomes.collect()}
    last = {}
    for r in sorted(decided.collect(), key=lambda r: (r.requested_at, r.request_id)):
        o = outcomes[r.request_id]
        if r.auth != A.ALLOWED:
            assert o.outcome == r.auth
        if o.outcome == "updated":
            last[int(r.id_text)] = (r.last_name, r.first_name, r.is_active, r.requested_at)
    after = {r.user_id: (r.last_name, r.first_name, r.is_active, r.updated_at) for r in result.tables["accounts"].collect()}
    for uid, values in last.items():
        assert after[uid] == values
    before = {r.user_id: r for r in t.accounts.collect()}
    for uid, row in after.items():
        if uid not in last:
            assert (row[0], row[1], row[2], row[3]) == (before[uid].last_name, before[uid].first_name, before[uid].is_active, before[uid].updated_at)


@pytest.mark.parametrize("folder", FOLDERS)
def test_deletions_remove_each_account_once_with_its_rows(spark, folder):
    t = load_tables(spark, os.path.join(data_root(), folder))
    result = C.delete_users(t)
    rows = R.routed(t.http_requests, R.USER_DELETE)
    decided = A.authorize(rows, t).select(
        "request_id", "requested_at", F.col("outcome").alias("auth"), "auth_user_id", "id_text",
        is_integer_text("id_text").alias("int_ok"), integer_value("id_text").alias("target"),
    )
    outcomes = {r.request_id: r.outcome for r in result.outcomes.collect()}
    present = {r.user_id for r in t.accounts.collect()}
    gone = set()
    for r in sorted(decided.collect(), key=lambda r: (r.requested_at, r.request_id)):
        o = outcomes[r.request_id]
        if r.auth != A.ALLOWED:
            assert o == r.auth
        elif o == "deleted":
            assert r.target in present and r.target not in gone and r.target != r.auth_user_id
            gone.add(r.target)
        elif o == "not_found":
            assert not r.int_ok or r.target not in present or r.target in gone
    ids = spark.createDataFrame([(u,) for u in gone] or [(None,)], "user_id bigint")
    for name in ("accounts", "account_roles", "auth_sessions"):
        assert result.tables[name].join(ids, "user_id", "left_semi").count() == 0
    journal = result.tables["login_journal"]
    assert journal.count() == t.login_journal.count()
    assert journal.join(ids, "user_id", "left_semi").count() == 0
