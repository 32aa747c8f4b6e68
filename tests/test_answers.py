"""Request answers, SQL functions, new ids, body parsing and password hashes against direct
computations over the same rows."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from gatehouse.operators import access as A
from gatehouse.operators import answers as Ans
from gatehouse.operators import changes as C
from gatehouse.operators import reports as Rep
from gatehouse.plans import answers as P
from gatehouse.sources import requests as R
from gatehouse.sources.tables import DEFAULT_AS_OF, load_tables
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_list_pages_hold_the_ids_at_their_positions(spark, folder):
    t = load_tables(spark, os.path.join(data_root(), folder))
    got = Ans.answer_user_list_requests(t).collect()
    ids = sorted(r.user_id for r in t.accounts.select("user_id").distinct().collect())
    allowed = Ans.allowed_requests(t, R.USER_LIST).count()
    assert len(got) == allowed
    for r in got:
        if r.outcome != "ok":
            assert r.user_ids is None
            continue
        assert r.total == len(ids)
        assert r.total_pages == math.ceil(len(ids) / r.page_size)
        start = max(r.row_offset, 0)
        stop = max(r.row_offset + r.page_size, 0)
        assert r.user_ids == ids[start:stop]


@pytest.mark.parametrize("folder", FOLDERS)
def test_login_history_is_the_owners_newest_rows(spark, folder):
    t = load_tables(spark, os.path.join(data_root(), folder))
    got = Ans.answer_login_history_requests(t).collect()
    history = {}
    for r in Rep.recent_logins_per_user(t).collect():
        history.setdefault(r.user_id, set()).add(tuple(r))
    authed = A.authenticate(R.routed(t.http_requests, R.HISTORY), t).filter(F.col("auth_outcome") == A.OK)
    owners = {r.request_id: r.auth_user_id for r in authed.collect()}
    answered = {}
    for r in got:
        assert r.user_id == owners[r.request_id]
        answered.setdefault(r.request_id, set()).add((r.user_id, r.rank, r.log_id, *tuple(r)[4:]))
    for request_id, owner in owners.items():
        assert answered.get(request_id, set()) == history.get(owner, set())


@pytest.mark.parametrize("folder", FOLDERS)
def test_sql_functions_agree_with_the_dataframe_checks(spark, folder):
    path = os.path.join(data_root(), folder)
    t = load_tables(spark, path)
    got = {r.request_id: (r.token_valid, r.may_read_users) for r in P.sql_access_functions(spark, path).collect()}
    valid = {r.token: r.is_valid for r in A.validate_tokens_as_of(t, DEFAULT_AS_OF).collect()}
    owner = {r.token: r.owner for r in t.auth_sessions.groupBy("token").agg(F.min("user_id").alias("owner")).collect()}
    allowed = {(r.user_id, r.resource, r.action) for r in A.allowed_pairs(t).collect()}
    rows = t.http_requests.filter(F.col("path").startswith("/api/") & F.col("authorization").isNotNull()).collect()
    assert set(got) == {r.request_id for r in rows}
    for r in rows:
        want = (valid.get(r.authorization, False), (owner.get(r.authorization), "users", "read") in allowed)
        assert got[r.request_id] == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_journal_ids_follow_request_order(spark, folder):
    t = load_tables(spark, os.path.join(data_root(), folder))
    got = {r.request_id: r.log_id for r in C.assign_new_ids(t).collect()}
    rows = C.check_required(R.with_body(R.routed(t.http_requests, R.LOGIN)).filter(~F.col("malformed")))
    complete = rows.filter(~F.col("missing_email") & ~F.col("missing_password")).select("request_id", "requested_at").collect()
    top = t.raw("login_journal").agg(F.max("log_id")).first()[0] or 0
    order = sorted(complete, key=lambda r: (r.requested_at, r.request_id))
    assert got == {r.request_id: top + i for i, r in enumerate(order, start=1)}


def test_bodies_are_typed_and_defaults_fill_absent_columns(spark):
    # Made-up requests: a full body, a null name, a numeric e-mail, an empty password, a text
    # flag in capitals, and a body that is not JSON.
    at = dt.datetime(2025, 3, 1, 9, 30)
    bodies = [
        (1, '{"email":"a@x.io","password":"pw","nom":"N","prenom":"P"}'),
        (2, '{"email":"b@x.io","password":"pw","nom":null}'),
        (3, '{"email":5,"password":"pw"}'),
        (4, '{"email":"c@x.io","password":""}'),
        (5, '{"email":"d@x.io","password":"pw","actif":"FALSE"}'),
        (6, "not json"),
    ]
    requests = spark.createDataFrame(
        [(i, at, "POST", "/api/auth/register", None, body, None, None) for i, body in bodies],
        "request_id bigint, requested_at timestamp_ntz, method string, path string, authorization string, body string, client_ip string, user_agent string",
    )
    parsed = {r.request_id: r for r in R.parse_request_bodies(requests).collect()}
    assert (parsed[1].email, parsed[1].last_name, parsed[1].first_name, parsed[1].malformed) == ("a@x.io", "N", "P", False)
    assert parsed[2].last_name is None and parsed[3].email is None
    assert parsed[5].is_active is False and parsed[6].malformed is True
    t = load_tables(spark, os.path.join(data_root(), "sf0.001")).with_frames(http_requests=requests)
    flags = {r.request_id: (r.missing_email, r.missing_password) for r in C.check_required_fields(t).collect()}
    assert flags == {3: (True, False), 4: (False, True)}
    defaults = {r.request_id: r for r in C.apply_column_defaults(t).collect()}
    assert set(defaults) == {1, 2, 3, 4, 5}
    assert all(r.is_active is True and r.created_at == at and r.updated_at == at for r in defaults.values())
