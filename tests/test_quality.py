import os

import pytest
from pyspark.sql import functions as F

from gatehouse.operators import quality as Q
from gatehouse.plans import audits as P
from tests.conftest import data_root
from tests.oracle import assert_matches, spark_rows

CASES = [
    (P.audit_email_format, Q.AUDIT_EMAIL_FORMAT_SQL),
    (P.audit_required_columns, Q.AUDIT_REQUIRED_COLUMNS_SQL),
    (P.audit_value_lengths, Q.AUDIT_VALUE_LENGTHS_SQL),
    (P.audit_duplicate_keys, Q.AUDIT_DUPLICATE_KEYS_SQL),
    (P.audit_orphan_references, Q.AUDIT_ORPHAN_REFERENCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    assert_matches(job(spark, path), path, sql)


def test_email_rule_edge_cases(spark):
    from gatehouse.functions.text import email_is_valid
    cases = {
        "a.b@example.com": True,
        "A+tag@Sub.Example.ORG": True,
        "x@y": True,
        "a at b.example": False,
        "a@b.example\n": False,
        " a@b.example": False,
        "a@-b.example": False,
        "a@b..example": False,
        "é@b.example": False,
        "a@" + "b" * 64 + ".example": False,
        "a@" + "b" * 63 + ".example": True,
    }
    df = spark.createDataFrame([(k,) for k in cases], "email string")
    got = {r.email: r.ok for r in df.select("email", email_is_valid("email").alias("ok")).collect()}
    assert got == cases


def test_audit_snapshot_quarantines_and_counts(spark, odd_dir, tmp_path):
    out = str(tmp_path / "audit")
    counts = {(r.table_name, r.rule, r.column_name): r.violations for r in P.audit_snapshot(spark, odd_dir, out).collect()}
    assert counts[("accounts", "unique", "user_id")] > 0
    assert ("permission_catalog", "unique", "resource,action") in counts
    assert len(counts) == 15 + 11 + 12 + 6 + 1
    bad = spark.read.parquet(os.path.join(out, "quarantine.parquet"))
    clean = spark.read.parquet(os.path.join(out, "clean", "accounts.parquet"))
    # A clean snapshot passes every row rule.
    assert clean.filter(Q.invalid_email()).count() == 0
    assert clean.filter("email IS NULL OR password_hash IS NULL").count() == 0
    assert bad.filter("table_name = 'accounts'").count() > 0
    # Rerunning into the same folder keeps the committed tables as they are.
    before = clean.count()
    P.audit_snapshot(spark, odd_dir, out)
    assert spark.read.parquet(os.path.join(out, "clean", "accounts.parquet")).count() == before


def test_write_snapshot_restarts_without_duplicates(spark, odd_dir, tmp_path):
    out = str(tmp_path / "snap")
    first = sorted(spark_rows(P.write_snapshot(spark, odd_dir, out)), key=str)
    again = sorted(spark_rows(P.write_snapshot(spark, odd_dir, out)), key=str)
    assert first == again
    journal = spark.read.parquet(os.path.join(out, "login_journal.parquet"))
    assert journal.count() == journal.distinct().count()
    assert "log_date" in journal.columns


def test_every_row_of_a_repeated_key_is_quarantined(spark, odd_dir, tmp_path):
    out = str(tmp_path / "audit")
    P.audit_snapshot(spark, odd_dir, out)
    bad = spark.read.parquet(os.path.join(out, "quarantine.parquet"))
    for name, key in (("accounts", "user_id"), ("login_journal", "log_id")):
        stored = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        sizes = [r["count"] for r in stored.filter(f"{key} is not null").groupBy(key).count().collect()]
        caught = bad.filter((bad.table_name == name) & F.array_contains("rules", f"unique:{key}")).count()
        assert caught == sum(n for n in sizes if n > 1) > 0
        clean = spark.read.parquet(os.path.join(out, "clean", f"{name}.parquet")).count()
        assert clean + bad.filter(bad.table_name == name).count() == stored.count()
