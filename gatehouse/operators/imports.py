"""Loading exported tables into an empty store that enforces the schema's rules.

A database takes rows one at a time: a row must be complete and fit, its account must be there already, and its key must be
free. What becomes of a row thus depends on which others were loaded before it. Parents load first here, and of the rows that
share a key the one with the lowest id counts as the first, so every table is decided at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse import schema as S
from gatehouse.functions.text import char_length
from gatehouse.operators.changes import BatchResult
from gatehouse.operators.joins import broadcast_if_small, join_spread
from gatehouse.operators.quality import invalid_email
from gatehouse.session import checkpointed
from gatehouse.sources.tables import AccessTables


def row_fault(table: str) -> Column:
    """What is wrong with a row by itself, NULL for a sound one: missing_value, too_long or bad_email."""
    missing = F.lit(False)
    for name, column in S.REQUIRED_COLUMNS:
        if name == table:
            missing = missing | F.col(column).isNull()
    long = F.lit(False)
    for name, column, limit in S.LENGTH_LIMITS:
        if name == table:
            long = long | F.coalesce(char_length(column) > limit, F.lit(False))
    fault = F.when(missing, "missing_value").when(long, "too_long")
    return fault.when(invalid_email(), "bad_email") if table == "accounts" else fault


def judge_keys(rows: DataFrame, row_id: str, key: str) -> DataFrame:
    """Adds duplicate_key to the sound rows whose `key` another sound row with a lower id has.

    The holder of each key is found by a partial aggregate and joined back by the row's own id, so a key that many rows share
    meets no single task.
    """
    holders = rows.filter(F.col("reason").isNull()).groupBy(key).agg(F.min(row_id).alias("_holder")).select("_holder")
    judged = rows.join(holders, F.col(row_id) == F.col("_holder"), "left")
    reason = F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("_holder").isNull(), "duplicate_key")
    return judged.withColumn("reason", reason).drop("_holder")


def import_exported_tables(t: AccessTables) -> BatchResult:
    """Every row not loaded as it is, with the first reason that applies, and the loaded tables.

    Outcomes are `table_name`, `row_id`, `role_id` (of memberships) and `reason`: missing_value, too_long, bad_email, no_parent,
    duplicate_key, or detached for a journal row that is loaded without its unknown account. The role catalog is taken as
    given. Importing the loaded tables again reports nothing.
    """
    accounts = judge_keys(t.accounts.withColumn("reason", row_fault("accounts")), "user_id", "email")
    # The three other tables all ask which accounts were loaded.
    loaded = checkpointed(accounts.filter(F.col("reason").isNull()).select(F.col("user_id").alias("_account")))
    roles = broadcast_if_small(t.role_catalog.select(F.col("role_id").alias("_role")).distinct())

    members = t.raw("account_roles").groupBy("user_id", "role_id").agg(F.min("assigned_at").alias("assigned_at"))
    members = members.join(loaded, F.col("user_id") == F.col("_account"), "left").join(roles, F.col("role_id") == F.col("_role"), "left")
    orphan = F.when(F.col("_account").isNull() | F.col("_role").isNull(), "no_parent")
    members = members.withColumn("reason", F.coalesce(row_fault("account_roles"), orphan))

    sessions = join_spread(t.auth_sessions, loaded, "user_id", "_account", spread_by="session_id")
    sessions = sessions.withColumn("reason", F.coalesce(row_fault("auth_sessions"), F.when(F.col("_account").isNull(), "no_parent")))
    sessions = judge_keys(sessions, "session_id", "token")

    journal = join_spread(t.login_journal, loaded, "user_id", "_account", spread_by="log_id")
    unknown = F.col("user_id").isNotNull() & F.col("_account").isNull()
    journal = journal.withColumn("reason", F.coalesce(row_fault("login_journal"), F.when(unknown, "detached")))

    judged = {"accounts": accounts, "account_roles": members, "auth_sessions": sessions, "login_journal": journal}
    report, tables = None, {}
    for name, rows in judged.items():
        columns = S.SCHEMAS[name].fieldNames()
        role = F.col("role_id") if name == "account_roles" else F.lit(None).cast("bigint")
        told = rows.filter(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col(columns[0]).alias("row_id"), role.alias("role_id"), "reason"
        )
        report = told if report is None else report.unionByName(told)
        kept = rows.filter(F.col("reason").isNull() | (F.col("reason") == "detached"))
        tables[name] = kept.withColumn("user_id", F.when(F.col("reason").isNull(), F.col("user_id"))).select(*columns)
    return BatchResult(report, tables)


# ---- Reference SQL (DuckDB over the raw tables as views) -----------------------------------------

IMPORT_EXPORTED_TABLES_SQL = r"""
WITH a0 AS (
  SELECT *, CASE WHEN email IS NULL OR password_hash IS NULL THEN 'missing_value'
    WHEN length(email) > 255 OR length(password_hash) > 255 OR length(last_name) > 100 OR length(first_name) > 100 THEN 'too_long'
    WHEN NOT regexp_matches(email,
      '^[a-zA-Z0-9.!#$%&''*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*\z')
      THEN 'bad_email' END AS fault
  FROM (SELECT DISTINCT * FROM accounts)),
a AS (SELECT *, CASE WHEN fault IS NOT NULL THEN fault
    WHEN user_id > min(user_id) FILTER (fault IS NULL) OVER (PARTITION BY email) THEN 'duplicate_key' END AS reason FROM a0),
loaded AS (SELECT user_id FROM a WHERE reason IS NULL),
m AS (
  SELECT user_id, role_id, CASE WHEN user_id IS NULL OR role_id IS NULL THEN 'missing_value'
    WHEN user_id NOT IN (FROM loaded) OR role_id NOT IN (SELECT role_id FROM role_catalog) THEN 'no_parent' END AS reason
  FROM (SELECT DISTINCT user_id, role_id FROM account_roles)),
s0 AS (
  SELECT *, CASE WHEN user_id IS NULL OR token IS NULL OR expires_at IS NULL THEN 'missing_value'
    WHEN length(token) > 255 THEN 'too_long' WHEN user_id NOT IN (FROM loaded) THEN 'no_parent' END AS fault
  FROM (SELECT DISTINCT * FROM auth_sessions)),
s AS (SELECT *, CASE WHEN fault IS NOT NULL THEN fault
    WHEN session_id > min(session_id) FILTER (fault IS NULL) OVER (PARTITION BY token) THEN 'duplicate_key' END AS reason FROM s0),
j AS (
  SELECT log_id, CASE WHEN attempted_email IS NULL OR success IS NULL THEN 'missing_value'
    WHEN length(attempted_email) > 255 OR length(ip_address) > 45 THEN 'too_long'
    WHEN user_id NOT IN (FROM loaded) THEN 'detached' END AS reason
  FROM (SELECT DISTINCT * FROM login_journal))
SELECT 'accounts' AS table_name, user_id AS row_id, NULL::BIGINT AS role_id, reason FROM a WHERE reason IS NOT NULL
UNION ALL SELECT 'account_roles', user_id, role_id, reason FROM m WHERE reason IS NOT NULL
UNION ALL SELECT 'auth_sessions', session_id, NULL, reason FROM s WHERE reason IS NOT NULL
UNION ALL SELECT 'login_journal', log_id, NULL, reason FROM j WHERE reason IS NOT NULL
"""
