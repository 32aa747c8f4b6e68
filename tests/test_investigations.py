"""Investigations of logins: reference SQL on stored tables, and made-up journals for borders and busy accounts."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gatehouse import schema as S
from gatehouse.operators import investigations as I
from gatehouse.plans import investigations as P
from gatehouse.sources.tables import AccessTables, load_tables
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    (P.failed_login_runs, I.FAILED_LOGIN_RUNS_SQL),
    (P.trace_guessed_logins, I.TRACE_GUESSED_LOGINS_SQL),
    (P.password_spraying, I.PASSWORD_SPRAYING_SQL),
    (P.reconcile_sessions_with_journal, I.RECONCILE_SESSIONS_WITH_JOURNAL_SQL),
    (P.permission_usage, I.PERMISSION_USAGE_SQL),
]
START = datetime(2025, 1, 1, 10, 50)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_investigation_matches_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    assert_matches(job(spark, path), path, sql)


def journal(spark, rows):
    """A made-up journal from (log_id, user_id, minutes after START, success, email, ip_address)."""
    full = [(i, u, e, START + timedelta(minutes=m), ip, None, ok, "login_ok" if ok else "wrong_password") for i, u, m, ok, e, ip in rows]
    return spark.createDataFrame(full, S.LOGIN_JOURNAL)


def test_a_run_goes_on_over_hours_and_silent_days(spark):
    rows = [(1, 7, 0, False), (2, 7, 5, False), (3, 7, 15, False), (4, 7, 4000, False), (5, 7, 4001, True), (6, 7, 4002, False), (7, 7, 4100, True), (8, 7, 4101, False), (9, 8, 3, False)]
    runs = I.failure_runs(journal(spark, [(i, u, m, ok, "a", None) for i, u, m, ok in rows])).collect()
    assert sorted((r.user_id, r.first_log_id, r.failures, r.ended_by) for r in runs) == [(7, 1, 4, 5), (7, 6, 1, 7), (7, 8, 1, None), (8, 9, 1, None)]
    assert max(r.last_failed_at - r.started_at for r in runs) == timedelta(minutes=4000)


def test_failures_of_all_runs_add_up(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    attempts = t.login_journal.filter("user_id is not null and message is distinct from 'logout' and not success").count()
    assert I.failed_login_runs(t).agg(F.sum("failures")).first()[0] == attempts


def test_the_widest_window_starts_as_early_as_it_can(spark):
    day = 24 * 60
    rows = [(1, 0, "a"), (2, 10, "b"), (3, 10, "b"), (4, day, "c"), (5, day + 5, "a"), (6, 3 * day, "a"), (7, 4 * day - 1, "b"), (8, 4 * day, "d")]
    found = I.sprayed_addresses(journal(spark, [(i, None, m, False, e, "192.0.2.1") for i, m, e in rows])).collect()
    # A window that starts with the first row ends just before `c`; the one from `b` on holds all three.
    assert [tuple(r) for r in found] == [("192.0.2.1", 3, START + timedelta(minutes=10), 4)]


def test_sessions_less_logins_equal_the_difference_of_the_inputs(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    found = I.reconcile_sessions_with_journal(t).agg(F.sum(F.col("sessions") - F.col("logins"))).first()[0]
    logins = t.login_journal.filter("message = 'login_ok' and user_id is not null").count()
    assert found == t.auth_sessions.count() - logins


def test_investigations_of_empty_tables_are_empty(spark):
    t = AccessTables(spark, frames={name: spark.createDataFrame([], schema) for name, schema in S.SCHEMAS.items()})
    for job in (I.failed_login_runs, I.trace_guessed_logins, I.password_spraying, I.reconcile_sessions_with_journal, I.permission_usage):
        assert job(t).count() == 0
