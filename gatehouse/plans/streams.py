"""Streaming jobs over a snapshot folder: each takes (spark, path), runs to the end of its input and
returns the final result.

The journal or request log of the folder is read as a stream; every file present is processed
(`availableNow`) and the job stops. Outputs and checkpoints go to a new run folder under the
shared checkpoint folder; a long-running deployment calls the `gatehouse.streaming` functions
with its own folders and a processing-time trigger instead, and restarts on the same folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gatehouse.session import run_folder
from gatehouse.sources.tables import load_tables
from gatehouse.streaming import journal as J
from gatehouse.streaming import requests as Q
from gatehouse.streaming.sources import table_stream


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_folder(spark, job)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def stream_journal_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Journal rows appended once each to a table partitioned by log_date."""
    out, ck = _folders(spark, "stream_journal_ingest")
    J.ingest_journal(table_stream(spark, path, "login_journal"), out, ck).awaitTermination()
    return J.read_ingested(spark, out)


def stream_failed_logins_daily(spark: SparkSession, path: str) -> DataFrame:
    """Failed attempts per day of the whole journal stream, late rows on their own day."""
    out, ck = _folders(spark, "stream_failed_logins_daily")
    J.count_failed_daily(table_stream(spark, path, "login_journal"), out, ck).awaitTermination()
    return J.read_failed_daily(spark, out)


def stream_recent_logins(spark: SparkSession, path: str) -> DataFrame:
    """Each account's 50 newest journal rows, kept up to date from the journal stream."""
    out, ck = _folders(spark, "stream_recent_logins")
    J.keep_recent_logins(table_stream(spark, path, "login_journal"), out, ck).awaitTermination()
    return J.read_recent_logins(spark, out)


def stream_authorize_requests(spark: SparkSession, path: str) -> DataFrame:
    """Guarded requests decided once each as they arrive."""
    out, ck = _folders(spark, "stream_authorize_requests")
    t = load_tables(spark, path)
    Q.authorize_stream(table_stream(spark, path, "http_requests"), t, out, ck).awaitTermination()
    return Q.read_decisions(spark, out)


def stream_process_logins(spark: SparkSession, path: str) -> DataFrame:
    """Login requests judged once each as they arrive, with their sessions and journal rows."""
    out, ck = _folders(spark, "stream_process_logins")
    t = load_tables(spark, path)
    Q.process_login_stream(table_stream(spark, path, "http_requests"), t, out, ck).awaitTermination()
    return Q.read_login_outcomes(spark, out)
