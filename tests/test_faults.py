"""Inputs that once lost rows, failed a job or slipped through: late rows, costly hashes, huge pages, trailing text."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from gatehouse import schema as S
from gatehouse.operators import reports as Rep
from gatehouse.sources import requests as R
from gatehouse.streaming import journal as J
from gatehouse.streaming.sources import folder_stream

# Made-up journal rows: the second is dated far ahead, and the third and fourth arrive long after their day.
LATE = [(1, "2025-01-10 10:00:00"), (2, "2026-01-01 00:00:00"), (3, "2025-01-10 11:00:00"), (4, "2024-12-01 09:00:00")]


def _journal(spark, rows):
    df = spark.createDataFrame(rows, "log_id bigint, t string").withColumns({"logged_at": F.to_timestamp_ntz("t"), "success": F.lit(False)})
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in S.LOGIN_JOURNAL.fields])


def test_streams_lose_no_late_row_across_a_restart(spark, tmp_path):
    source = str(tmp_path / "source")
    for part in (LATE[:2], LATE[2:] + LATE[:1]):
        _journal(spark, part).coalesce(1).write.mode("append").parquet(source)
        for job, name in ((J.ingest_journal, "rows"), (J.count_failed_daily, "days")):
            stream = folder_stream(spark, source, "login_journal", 1)
            job(stream, str(tmp_path / name), str(tmp_path / f"{name}-progress")).awaitTermination()
    assert sorted(r.log_id for r in J.read_ingested(spark, str(tmp_path / "rows")).collect()) == [1, 2, 3, 4]
    days = {str(r.day): r.failed_attempts for r in J.read_failed_daily(spark, str(tmp_path / "days")).collect()}
    assert days == {"2025-01-10": 2, "2026-01-01": 1, "2024-12-01": 1}


def test_a_huge_page_is_past_the_end(spark):
    pages = spark.createDataFrame([("9999999999", "9999999999"), ("2", "3")], "page_raw string, limit_raw string")
    parsed = pages.withColumns(Rep.parse_page(F.col("page_raw"), F.col("limit_raw")))
    rows = Rep.page_numbers(parsed, spark.createDataFrame([(7,)], "_total bigint")).collect()
    assert {r.page_raw: (r.outcome, r.row_offset) for r in rows} == {"9999999999": ("ok", (1 << 63) - 1), "2": ("ok", 3)}


def test_a_body_is_one_json_object_and_nothing_else(spark):
    bodies = {'{"email":"a"}': False, ' {"email":"a"}\n': False, '{"email":"a"} x': True, '{"a":1}{"b":1}': True, '{"a":1},{"b":1}': True, "[1]": True, "": True, "{}": False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.malformed for r in R.with_body(df).collect()} == bodies
