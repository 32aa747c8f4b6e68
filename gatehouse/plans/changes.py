"""Batch-change and credential jobs over a snapshot folder: each takes (spark, path).

Jobs that change tables write the changed tables as a new snapshot under `out_dir` (by default a
new run folder under the shared checkpoint folder) and return the outcome rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import changes as C
from gatehouse.operators.imports import import_exported_tables as judge_import
from gatehouse.operators.seeds import seed_catalog as seed
from gatehouse.session import run_folder
from gatehouse.sources import snapshot as W
from gatehouse.sources.tables import load_tables


def _write(spark: SparkSession, job: str, result: C.BatchResult, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, job)
    W.write_tables(result.tables, out_dir)
    return result.outcomes


def register_accounts(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Decides sign-ups; writes accounts (hashed passwords) and default-role memberships."""
    result = C.register_users(load_tables(spark, path))
    # Outcomes are computed from the checkpointed ids, so writing first does not change them.
    return _write(spark, "register_accounts", result, out_dir)


def process_logins(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Judges logins; writes the issued sessions and the journal rows."""
    return _write(spark, "process_logins", C.process_logins(load_tables(spark, path)), out_dir)


def process_logouts(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Closes sessions for logout requests; writes sessions and journal."""
    return _write(spark, "process_logouts", C.logout_sessions(load_tables(spark, path)), out_dir)


def update_accounts(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Applies account updates; writes accounts."""
    return _write(spark, "update_accounts", C.update_users(load_tables(spark, path)), out_dir)


def delete_accounts(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Applies deletions with their cascades; writes accounts, memberships, sessions, journal."""
    return _write(spark, "delete_accounts", C.delete_users(load_tables(spark, path)), out_dir)


def apply_grant_rules(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """New grant pairs from the pending rules; writes role_grants and the unmatched rules."""
    return _write(spark, "apply_grant_rules", C.apply_grant_rules(load_tables(spark, path)), out_dir)


def cascade_catalog_delete(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Deletes the roles Admin and guest and the permission read_Users with their references."""
    return _write(spark, "cascade_catalog_delete", C.cascade_catalog_delete(load_tables(spark, path)), out_dir)


def import_exported_tables(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Loads exported tables into an empty store; writes what it takes and reports what it rejects or changes."""
    return _write(spark, "import_exported_tables", judge_import(load_tables(spark, path)), out_dir)


def seed_catalog(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """The default roles' grants; writes the role catalog with the missing default roles."""
    return _write(spark, "seed_catalog", seed(load_tables(spark, path)), out_dir)


def classify_login_attempts(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every login request; nothing is written."""
    return C.classify_logins(load_tables(spark, path)).select("request_id", "outcome", "user_id")


def verify_passwords(spark: SparkSession, path: str) -> DataFrame:
    """Password checks of the login requests against active accounts."""
    return C.verify_passwords(load_tables(spark, path))


def hash_passwords(spark: SparkSession, path: str) -> DataFrame:
    """Salted scrypt hashes of the sign-up passwords."""
    return C.hash_passwords(load_tables(spark, path))


def check_required_fields(spark: SparkSession, path: str) -> DataFrame:
    """Sign-up and login requests missing an e-mail or password."""
    return C.check_required_fields(load_tables(spark, path))


def apply_column_defaults(spark: SparkSession, path: str) -> DataFrame:
    """New account rows from sign-up bodies with column defaults filled."""
    return C.apply_column_defaults(load_tables(spark, path))


def assign_new_ids(spark: SparkSession, path: str) -> DataFrame:
    """Journal ids for complete login requests above the high-water mark."""
    return C.assign_new_ids(load_tables(spark, path))


def parse_request_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Typed fields of register, login and update bodies."""
    from gatehouse.sources.requests import parse_request_bodies as parse

    return parse(load_tables(spark, path).http_requests)


def replay_request_log(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Replays the whole request log in order; writes the resulting snapshot, returns outcomes."""
    from gatehouse.operators.replay import replay_request_log as replay

    return _write(spark, "replay_request_log", replay(load_tables(spark, path)), out_dir)


def replay_chained_requests(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Replays the log of clients that use the sessions their own logins opened; writes the snapshot, returns outcomes."""
    from gatehouse.operators.replay import replay_request_log as replay

    t = load_tables(spark, path)
    log = t.raw("chained_requests").withColumn("authorization", F.lit(None).cast("string"))
    return _write(spark, "replay_chained_requests", replay(t.with_frames(http_requests=log)), out_dir)
