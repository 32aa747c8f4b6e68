"""Streaming jobs over the login journal: ingest, failed-login counts and recent history.

Each job takes the journal as a stream (see `sources.table_stream`), counts repeated deliveries of a
`log_id` once, and keeps its progress in a checkpoint folder, so a stopped job restarted on the same
folder continues where it stopped without losing or repeating rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, BooleanType, DateType, IntegerType, LongType, StringType, StructType, TimestampNTZType

from gatehouse import schema as S
from gatehouse.operators.reports import JOURNAL_COLUMNS
from gatehouse.streaming import changelog


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---- Ingest --------------------------------------------------------------------------------------

INGEST_COLUMNS = (*JOURNAL_COLUMNS, "log_date")


def ingest_journal(journal: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends each log_id once to a Parquet table partitioned by `log_date`.

    A micro-batch writes its own folder, which it overwrites if it runs again after a failure.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = changelog.first_deliveries(batch, os.path.join(table, "delivered"), batch_id, "log_id", "logged_at")
        rows = fresh.select(*JOURNAL_COLUMNS, F.to_date("logged_at").alias("log_date"))
        changelog.write_batch(rows, os.path.join(table, "rows"), batch_id, "log_date")

    return _start(journal.writeStream.foreachBatch(write), checkpoint, available_now)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    schema = StructType([*S.LOGIN_JOURNAL.fields]).add("log_date", DateType())
    return changelog.read_batches(spark, os.path.join(table, "rows"), schema).select(*INGEST_COLUMNS)


# ---- Failed logins per day -----------------------------------------------------------------------

DAILY_COUNTS = StructType().add("day", DateType()).add("failed_attempts", LongType())


def count_failed_daily(journal: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Counts failed attempts per calendar day of `logged_at`, each log_id once.

    Each micro-batch writes what it adds to each day, so a row counts on its own day however late it comes.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = changelog.first_deliveries(batch, os.path.join(out_dir, "delivered"), batch_id, "log_id", "logged_at")
        failed = fresh.filter(F.col("success") == F.lit(False)).groupBy(F.to_date("logged_at").alias("day"))
        changelog.write_batch(failed.agg(F.count(F.lit(1)).alias("failed_attempts")), os.path.join(out_dir, "counts"), batch_id)

    return _start(journal.writeStream.foreachBatch(write), checkpoint, available_now)


def read_failed_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    added = changelog.read_batches(spark, os.path.join(out_dir, "counts"), DAILY_COUNTS)
    return added.groupBy("day").agg(F.sum("failed_attempts").alias("failed_attempts"))


# ---- Newest rows per account ---------------------------------------------------------------------

HISTORY_ROWS = (
    StructType()
    .add("user_id", LongType())
    .add("rank", IntegerType())
    .add("log_id", LongType())
    .add("attempted_email", StringType())
    .add("logged_at", TimestampNTZType())
    .add("ip_address", StringType())
    .add("user_agent", StringType())
    .add("success", BooleanType())
    .add("message", StringType())
    .add("version", LongType())
)

# The kept rows of one account, one array per column; times as microseconds.
HISTORY_STATE = (
    StructType()
    .add("version", LongType())
    .add("log_id", ArrayType(LongType()))
    .add("attempted_email", ArrayType(StringType()))
    .add("logged_at", ArrayType(LongType()))
    .add("ip_address", ArrayType(StringType()))
    .add("user_agent", ArrayType(StringType()))
    .add("success", ArrayType(BooleanType()))
    .add("message", ArrayType(StringType()))
)

_ORDER = ["logged_at", "log_id"]


def _newest(rows: pd.DataFrame, n: int, by: list[str] | None = None) -> pd.DataFrame:
    """The `n` newest rows (per `by` group when given), each log_id once."""
    rows = rows.drop_duplicates("log_id").sort_values(_ORDER, ascending=False, kind="mergesort")
    return rows.groupby(by, sort=False).head(n) if by else rows.head(n)


# Rows a pre-reducing task buffers before it compacts to each account's newest rows.
COMPACT_ROWS = 100_000


def _pre_reduce(n: int, compact_rows: int = COMPACT_ROWS):
    """Per input partition, keeps each account's `n` newest rows before the shuffle.

    A row outside an account's newest `n` within one partition is outside its newest `n` overall,
    so this is a map-side combine: an account with a large share of a batch sends few rows per
    task to the stateful step. Batches are buffered and compacted only when the buffer exceeds
    `compact_rows`. Rows of many accounts hardly get fewer that way; they are sent on, so memory
    stays bounded however many accounts a partition has.
    """

    def reduce_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, size = [], 0
        for chunk in chunks:
            chunk = chunk[chunk["user_id"].notna()]
            buffer.append(chunk)
            size += len(chunk)
            if size > compact_rows:
                kept = _newest(pd.concat(buffer, ignore_index=True), n, ["user_id"])
                buffer, size = [kept], len(kept)
                if size > compact_rows // 2:
                    yield kept
                    buffer, size = [], 0
        if size:
            yield _newest(pd.concat(buffer, ignore_index=True), n, ["user_id"])

    return reduce_partition


def _micros(values) -> np.ndarray:
    """Naive datetimes as int64 microseconds."""
    return np.asarray(values).astype("datetime64[us]").astype("int64")


def _keep_newest(n: int):
    """The state function: merges an account's kept rows with its new rows, keeps the `n` newest.

    Columns are handled as numpy arrays; building a pandas frame per account costs more than
    the merge itself when accounts have few rows each.
    """
    names = HISTORY_STATE.fieldNames()[1:]

    def update(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        parts = {c: [] for c in names}
        version = 0
        if state.exists:
            saved = state.get
            version = saved[0]
            for c, values in zip(names, saved[1:]):
                parts[c].append(np.asarray(values, dtype="int64" if c in ("log_id", "logged_at") else object))
        for chunk in chunks:
            for c in names:
                values = _micros(chunk[c]) if c == "logged_at" else chunk[c].to_numpy()
                parts[c].append(values.astype("int64") if c == "log_id" else values)
        if not any(len(p) for p in parts["log_id"]):
            return
        cols = {c: np.concatenate(parts[c]) for c in names}
        _, first = np.unique(cols["log_id"], return_index=True)
        # Newest first: logged_at descending, then log_id descending (lexsort's last key is primary).
        order = first[np.lexsort((-cols["log_id"][first], -cols["logged_at"][first]))][:n]
        kept = {c: cols[c][order] for c in names}
        version += 1
        state.update((version, *[kept[c].tolist() for c in names]))
        size = len(order)
        out = {"user_id": np.full(size, key[0], dtype="int64"), "rank": np.arange(1, size + 1, dtype="int32")}
        out.update({c: kept[c] for c in names})
        out["logged_at"] = kept["logged_at"].astype("datetime64[us]")
        out["version"] = np.full(size, version, dtype="int64")
        yield pd.DataFrame(out, copy=False)

    return update


def keep_recent_logins(journal: DataFrame, out_dir: str, checkpoint: str, n: int = S.HISTORY_LIMIT, available_now: bool = True) -> StreamingQuery:
    """Keeps each account's `n` newest journal rows (logged_at, then log_id, descending).

    The state per account is its current `n` rows, so it stays bounded whatever the journal's
    size. A repeated delivery cannot enter twice: the kept rows only get newer, so a row that
    was kept is matched by log_id and a row that was not kept never ranks high enough later.
    Each change of an account's rows is written with a per-account version; the highest version
    is the current list.
    """
    spark = journal.sparkSession
    from gatehouse.session import ship_package

    ship_package(spark)
    rows = journal.select(*JOURNAL_COLUMNS).filter(F.col("user_id").isNotNull())
    reduced = rows.mapInPandas(_pre_reduce(n), rows.schema)
    kept = reduced.groupBy("user_id").applyInPandasWithState(
        _keep_newest(n), HISTORY_ROWS, HISTORY_STATE, "append", GroupStateTimeout.NoTimeout
    )
    writer = kept.writeStream.format("parquet").outputMode("append").option("path", out_dir)
    return _start(writer, checkpoint, available_now)


def read_recent_logins(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current rows: per account, those of its highest version."""
    versions = spark.read.schema(HISTORY_ROWS).parquet(out_dir)
    latest = versions.groupBy("user_id").agg(F.max("version").alias("version"))
    return versions.join(latest, ["user_id", "version"], "left_semi").select(*[c for c in HISTORY_ROWS.fieldNames() if c != "version"])



# ---- Reference SQL (DuckDB over the raw tables as views) -----------------------------------------

# Failed attempts per calendar day over the whole journal, each log_id once.
FAILED_LOGINS_PER_DAY_SQL = """
SELECT CAST(logged_at AS DATE) AS day, COUNT(DISTINCT log_id)::BIGINT AS failed_attempts
FROM login_journal
WHERE success = false
GROUP BY 1
"""

# The journal with each log_id once and its day.
INGESTED_JOURNAL_SQL = """
SELECT DISTINCT log_id, user_id, attempted_email, logged_at, ip_address, user_agent, success, message,
       CAST(logged_at AS DATE) AS log_date
FROM login_journal
"""
