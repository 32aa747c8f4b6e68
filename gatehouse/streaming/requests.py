"""Streaming jobs over the request log: authorization decisions and login processing.

Requests arrive as a stream and are judged against the snapshot's tables as they stand; each
request is judged at its own `requested_at`, so a late arrival gets the decision it would have
had on time. Repeated deliveries are dropped on `request_id` before any decision is made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from gatehouse import schema as S
from gatehouse.operators import access as A
from gatehouse.operators import changes as C
from gatehouse.operators.ids import high_water_mark
from gatehouse.session import checkpointed, ship_package
from gatehouse.sources import requests as R
from gatehouse.sources.tables import AccessTables
from gatehouse.streaming import changelog
from gatehouse.streaming.journal import _start

DECISIONS = (
    StructType()
    .add("request_id", LongType())
    .add("outcome", StringType())
    .add("user_id", LongType())
    .add("resource", StringType())
    .add("action", StringType())
)


def authorize_stream(requests: DataFrame, t: AccessTables, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Decides each guarded request once and appends the decision to a Parquet table.

    The usable sessions by token and the allowed (account, resource, action) triples are computed once when the stream
    starts. A micro-batch writes its own folder, which it overwrites if it runs again after a failure.
    """
    sessions = checkpointed(A.usable_sessions(t))
    pairs = checkpointed(A.allowed_pairs(t))

    def decide(batch: DataFrame, batch_id: int) -> None:
        guarded = R.routed(batch, *R.GUARDED_ROUTES)
        fresh = changelog.first_deliveries(guarded, os.path.join(table, "delivered"), batch_id, "request_id", "requested_at")
        decided = A.authorize(fresh, t, sessions=sessions, pairs=pairs).withColumn("user_id", F.col("auth_user_id"))
        changelog.write_batch(decided.select(*DECISIONS.fieldNames()), os.path.join(table, "decisions"), batch_id)

    return _start(requests.writeStream.foreachBatch(decide), checkpoint, available_now)


def read_decisions(spark: SparkSession, table: str) -> DataFrame:
    return changelog.read_batches(spark, os.path.join(table, "decisions"), DECISIONS).select(*DECISIONS.fieldNames())


# ---- Logins --------------------------------------------------------------------------------------

OUTCOMES = StructType().add("request_id", LongType()).add("outcome", StringType()).add("user_id", LongType())
# The highest session and journal ids issued up to a micro-batch: the next batch numbers above them.
ISSUED = StructType().add("last_session_id", LongType()).add("last_log_id", LongType())


def process_login_stream(requests: DataFrame, t: AccessTables, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Judges each login request once, issuing sessions and journal rows as the batch job does.

    Each micro-batch is cut down to first deliveries, then judged
    like a batch of `process_logins`, and its outcomes, new sessions and new journal rows are
    written under `out_dir` as that batch's folders. Ids continue from the highest id of the
    stored tables and of the batches before it; a replayed batch reads the same ids and
    overwrites its own folders, so no session or journal row is ever added twice.
    """
    spark = requests.sparkSession
    ship_package(spark)
    # The accounts are fixed for the life of the stream: deduplicated and grouped by address
    # once, so a micro-batch only joins its few requests with them.
    t = t.frozen("accounts")
    by_email = checkpointed(C.login_accounts(t.accounts))
    base = (
        high_water_mark(t.raw("auth_sessions"), "session_id")
        .crossJoin(high_water_mark(t.raw("login_journal"), "log_id").withColumnRenamed("start", "log_start"))
        .first()
    )
    base_session, base_log = int(base["start"]), int(base["log_start"])
    logins = R.routed(requests, R.LOGIN).drop("route", "id_text", "resource", "action")
    folders = {name: os.path.join(out_dir, name) for name in ("outcomes", "auth_sessions", "login_journal", "issued", "delivered")}

    def decide(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = changelog.first_deliveries(batch, folders["delivered"], batch_id, "request_id", "requested_at")
        issued = changelog.latest_before(session, folders["issued"], ISSUED, batch_id).agg(
            F.max("last_session_id").alias("s"), F.max("last_log_id").alias("l")
        ).first()
        session_start = max(base_session, issued["s"] or 0)
        log_start = max(base_log, issued["l"] or 0)
        batch_tables = t.with_frames(http_requests=batch)
        classified = checkpointed(C.classify_logins(batch_tables, accounts=by_email))
        sessions = C.issue_sessions(classified, batch_tables, start=session_start)
        journal = C.record_logins(classified, batch_tables, start=log_start)
        changelog.write_batch(classified.select(*OUTCOMES.fieldNames()), folders["outcomes"], batch_id)
        changelog.write_batch(sessions, folders["auth_sessions"], batch_id)
        changelog.write_batch(journal, folders["login_journal"], batch_id)
        written_sessions = changelog.read_batches(session, folders["auth_sessions"], S.AUTH_SESSIONS).filter(F.col(changelog.BATCH) == batch_id)
        written_journal = changelog.read_batches(session, folders["login_journal"], S.LOGIN_JOURNAL).filter(F.col(changelog.BATCH) == batch_id)
        # Cumulative: the highest ids issued so far, so the next batch reads this folder only.
        last = written_sessions.agg(F.greatest(F.max("session_id"), F.lit(session_start)).alias("last_session_id")).crossJoin(
            written_journal.agg(F.greatest(F.max("log_id"), F.lit(log_start)).alias("last_log_id"))
        )
        changelog.write_batch(last, folders["issued"], batch_id)

    return _start(logins.writeStream.foreachBatch(decide), checkpoint, available_now)


def read_login_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.read_batches(spark, os.path.join(out_dir, "outcomes"), OUTCOMES).select(*OUTCOMES.fieldNames())


def read_issued(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The sessions or journal rows the stream issued, as rows of the stored table `name`."""
    return changelog.read_batches(spark, os.path.join(out_dir, name), S.SCHEMAS[name]).select(*S.SCHEMAS[name].fieldNames())
