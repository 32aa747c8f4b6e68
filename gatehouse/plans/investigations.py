"""Jobs that look into logins and rights over a snapshot folder: each takes (spark, path)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import investigations as I
from gatehouse.sources.tables import load_tables


def failed_login_runs(spark: SparkSession, path: str) -> DataFrame:
    """Each account's runs of failed logins and what ended them, to spot guessed passwords and choose a lockout limit."""
    return I.failed_login_runs(load_tables(spark, path))


def trace_guessed_logins(spark: SparkSession, path: str) -> DataFrame:
    """What was done with sessions whose login ended a run of failures."""
    return I.trace_guessed_logins(load_tables(spark, path))


def password_spraying(spark: SparkSession, path: str) -> DataFrame:
    """Clients by the number of accounts that they failed to log in to within 24 hours."""
    return I.password_spraying(load_tables(spark, path))


def reconcile_sessions_with_journal(spark: SparkSession, path: str) -> DataFrame:
    """Sessions that no login explains, and logins that left no session."""
    return I.reconcile_sessions_with_journal(load_tables(spark, path))


def permission_usage(spark: SparkSession, path: str) -> DataFrame:
    """Which of their rights accounts use, to find those that can be withdrawn."""
    return I.permission_usage(load_tables(spark, path))
