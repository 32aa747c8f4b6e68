"""Audit, load and write jobs over a snapshot folder: each takes (spark, path)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse import schema as S
from gatehouse.operators import quality as Q
from gatehouse.operators.exports import profile_documents
from gatehouse.session import checkpointed, run_folder
from gatehouse.sources import snapshot as W
from gatehouse.sources.tables import load_report, load_tables


def audit_email_format(spark: SparkSession, path: str) -> DataFrame:
    """Accounts whose address breaks the format rule."""
    return Q.audit_email_format(load_tables(spark, path))


def audit_required_columns(spark: SparkSession, path: str) -> DataFrame:
    """NULL counts of every required column."""
    return Q.audit_required_columns(load_tables(spark, path))


def audit_value_lengths(spark: SparkSession, path: str) -> DataFrame:
    """Stored values over their character limit."""
    return Q.audit_value_lengths(load_tables(spark, path))


def audit_duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    """Key values held by more than one stored row."""
    return Q.audit_duplicate_keys(load_tables(spark, path))


def audit_orphan_references(spark: SparkSession, path: str) -> DataFrame:
    """Foreign-key values without a parent row."""
    return Q.audit_orphan_references(load_tables(spark, path))


def audit_snapshot(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Counts violations per rule, writes failing rows to a quarantine table and the other rows
    to a clean snapshot, both under `out_dir` (a new run folder by default)."""
    t = load_tables(spark, path)
    out_dir = out_dir or run_folder(spark, "audit_snapshot")
    clean = {}
    quarantine = []
    for name in S.STORED_TABLES:
        flagged = Q.failed_rules(t, name)
        # Each table's flags are computed once and read twice (clean rows, quarantined rows).
        flagged = checkpointed(flagged)
        clean[name] = flagged.filter(F.size("rules") == 0).drop("rules")
        row = F.to_json(F.struct(*[c for c in flagged.columns if c != "rules"]), {"ignoreNullFields": "false"})
        quarantine.append(
            flagged.filter(F.size("rules") > 0).select(F.lit(name).alias("table_name"), "rules", row.alias("row"))
        )
    W.write_tables(clean, os.path.join(out_dir, "clean"))
    bad = quarantine[0]
    for part in quarantine[1:]:
        bad = bad.unionByName(part)
    W.commit_parquet(bad, os.path.join(out_dir, "quarantine.parquet"))
    return Q.rule_counts(t)


def load_access_tables(spark: SparkSession, path: str) -> DataFrame:
    """Rows read and distinct rows of the nine tables, each checked against its declared schema."""
    return load_report(load_tables(spark, path))


def write_snapshot(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Writes the deduplicated stored tables to a new snapshot, the journal by day."""
    out_dir = out_dir or run_folder(spark, "write_snapshot")
    return W.write_snapshot(load_tables(spark, path), out_dir)


def export_profiles_json(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Writes every profile as a JSON line and returns the documents as written."""
    out_dir = out_dir or os.path.join(run_folder(spark, "export_profiles_json"), "profiles.json")
    docs = profile_documents(load_tables(spark, path))
    W.export_json_lines(docs, out_dir)
    written = spark.read.text(out_dir).select(F.col("value").alias("document"))
    return written.select(F.get_json_object("document", "$.user_id").cast("bigint").alias("user_id"), "document")
