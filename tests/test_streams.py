"""Streaming jobs: a stream stopped part-way and restarted on its checkpoint ends with the batch
job's result, though later files deliver rows of earlier files a second time."""

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gatehouse.operators import access as A
from gatehouse.operators import changes as C
from gatehouse.operators import reports as Rep
from gatehouse.plans import streams
from gatehouse.sources.tables import load_tables
from gatehouse.streaming import journal as J
from gatehouse.streaming import requests as Q
from gatehouse.streaming.sources import folder_stream
from tests.conftest import data_root
from tests.oracle import assert_matches


def deliver(df, key: str, folder: str, parts: int, start: int, stop: int) -> None:
    """Appends files `start`..`stop - 1` of `parts` key ranges to `folder`, in key order. Each file
    after the first also repeats the last rows of the range before it."""
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    width = (hi - lo) // parts + 1
    for i in range(start, stop):
        own = (F.col(key) >= lo + i * width) & (F.col(key) < lo + (i + 1) * width)
        again = (F.col(key) >= lo + i * width - max(width // 5, 1)) & (F.col(key) < lo + i * width)
        rows = df.filter(own | again) if i else df.filter(own)
        rows.coalesce(1).write.mode("append").parquet(folder)


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def run_in_two_parts(spark, tmp_path, df, key, start_job):
    """Runs a stream over the first two of three files, stops, adds the third and restarts."""
    src, out, ck = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    deliver(df, key, src, 3, 0, 2)
    start_job(src, out, ck).awaitTermination()
    deliver(df, key, src, 3, 2, 3)
    start_job(src, out, ck).awaitTermination()
    return out


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_journal_ingest_restarts_without_loss_or_repeats(spark, tmp_path, folder):
    t = load_tables(spark, os.path.join(data_root(), folder))
    out = run_in_two_parts(
        spark, tmp_path, t.raw("login_journal"), "log_id",
        lambda src, out, ck: J.ingest_journal(folder_stream(spark, src, "login_journal", 1), out, ck),
    )
    got = J.read_ingested(spark, out)
    want = t.login_journal.withColumn("log_date", F.to_date("logged_at"))
    assert rows(got) == rows(want)
    assert got.groupBy("log_id").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_failed_logins_daily_counts_each_row_once(spark, tmp_path, folder):
    t = load_tables(spark, os.path.join(data_root(), folder))
    out = run_in_two_parts(
        spark, tmp_path, t.raw("login_journal"), "log_id",
        lambda src, out, ck: J.count_failed_daily(folder_stream(spark, src, "login_journal", 1), out, ck),
    )
    want = t.login_journal.filter(F.col("success") == F.lit(False)).groupBy(F.to_date("logged_at").alias("day")).count()
    assert rows(J.read_failed_daily(spark, out)) == rows(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_recent_logins_stream_matches_batch(spark, tmp_path, folder):
    t = load_tables(spark, os.path.join(data_root(), folder))
    out = run_in_two_parts(
        spark, tmp_path, t.raw("login_journal"), "log_id",
        lambda src, out, ck: J.keep_recent_logins(folder_stream(spark, src, "login_journal", 1), out, ck),
    )
    assert rows(J.read_recent_logins(spark, out)) == rows(Rep.recent_logins_per_user(t))


def test_recent_logins_keeps_the_newest_of_a_busy_account(spark, tmp_path):
    # Made-up journal: one account with 120 rows arriving out of time order, one with 3 rows.
    base = spark.createDataFrame(
        [(i, 7 if i <= 120 else 8, "a@x.io", f"2025-01-{1 + (i * 37) % 28:02d} {(i * 11) % 24:02d}:00:00", None, None, i % 3 == 0, "m") for i in range(1, 124)],
        "log_id bigint, user_id bigint, attempted_email string, t string, ip_address string, user_agent string, success boolean, message string",
    ).select("log_id", "user_id", "attempted_email", F.to_timestamp_ntz("t").alias("logged_at"), "ip_address", "user_agent", "success", "message")
    out = run_in_two_parts(
        spark, tmp_path, base, "log_id",
        lambda src, out, ck: J.keep_recent_logins(folder_stream(spark, src, "login_journal", 1), out, ck),
    )
    got = J.read_recent_logins(spark, out)
    assert rows(got) == rows(Rep.recent_logins(base))
    assert got.filter("user_id = 7").count() == 50


def test_recent_logins_hold_few_rows_of_many_accounts():
    taken = 0

    def chunks():
        nonlocal taken
        for at in range(0, 1000, 10):
            taken += 10
            yield pd.DataFrame({"user_id": range(at, at + 10), "log_id": range(at, at + 10), "logged_at": pd.Timestamp("2025-01-01")})

    sent = []
    for part in J._pre_reduce(50, compact_rows=100)(chunks()):
        sent += part["log_id"].tolist()
        assert taken - len(sent) <= 110 and len(part) <= 110
    assert sorted(sent) == list(range(1000))


@pytest.mark.parametrize("folder", FOLDERS)
def test_authorize_stream_decides_each_request_once(spark, tmp_path, folder):
    t = load_tables(spark, os.path.join(data_root(), folder))
    out = run_in_two_parts(
        spark, tmp_path, t.raw("http_requests"), "request_id",
        lambda src, out, ck: Q.authorize_stream(folder_stream(spark, src, "http_requests", 1), t, out, ck),
    )
    assert rows(Q.read_decisions(spark, out)) == rows(A.authorize_requests(t))


@pytest.mark.parametrize("folder", FOLDERS)
def test_login_stream_issues_one_session_and_journal_row_per_request(spark, tmp_path, folder):
    t = load_tables(spark, os.path.join(data_root(), folder))
    out = run_in_two_parts(
        spark, tmp_path, t.raw("http_requests"), "request_id",
        lambda src, out, ck: Q.process_login_stream(folder_stream(spark, src, "http_requests", 1), t, out, ck),
    )
    outcomes = Q.read_login_outcomes(spark, out)
    want = C.classify_logins(t).select("request_id", "outcome", "user_id")
    assert rows(outcomes) == rows(want)
    sessions = Q.read_issued(spark, out, "auth_sessions")
    journal = Q.read_issued(spark, out, "login_journal")
    ok = outcomes.filter("outcome = 'login_ok'").count()
    judged = outcomes.filter(F.col("outcome").isin(*C.JOURNALED)).count()
    assert sessions.count() == ok == sessions.select("session_id").distinct().count()
    assert journal.count() == judged == journal.select("log_id").distinct().count()
    top_session = t.raw("auth_sessions").agg(F.max("session_id")).first()[0] or 0
    top_log = t.raw("login_journal").agg(F.max("log_id")).first()[0] or 0
    assert sessions.filter(F.col("session_id") <= top_session).count() == 0
    assert journal.filter(F.col("log_id") <= top_log).count() == 0


@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.stream_failed_logins_daily, J.FAILED_LOGINS_PER_DAY_SQL),
        (streams.stream_journal_ingest, J.INGESTED_JOURNAL_SQL),
        (streams.stream_recent_logins, Rep.RECENT_LOGINS_PER_USER_SQL),
        (streams.stream_authorize_requests, A.AUTHORIZE_REQUESTS_SQL),
    ],
    ids=["failed_logins_daily", "journal_ingest", "recent_logins", "authorize_requests"],
)
def test_stream_jobs_match_sql(spark, sf_dir, job, sql):
    assert_matches(job(spark, sf_dir), sf_dir, sql)
