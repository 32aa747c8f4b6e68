"""Constraints as data-quality audits.

A database rejects one bad row at a time; these operators return every violation of the schema's
rules, so a caller can report or quarantine it. Counts are over the rows as stored, repeats
included, because a repeated row is itself a key violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse import schema as S
from gatehouse.functions.text import char_length, email_is_valid
from gatehouse.sources.tables import AccessTables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def invalid_email(c="email") -> Column:
    """True for a non-null address that breaks the format rule."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~email_is_valid(col)


def audit_email_format(t: AccessTables) -> DataFrame:
    """Distinct (user_id, email) of accounts whose address breaks the format rule."""
    return t.raw("accounts").filter(invalid_email()).select("user_id", "email").distinct()


def null_counts(t: AccessTables, rules=S.REQUIRED_COLUMNS) -> DataFrame:
    """(table_name, column_name, null_rows) for every required column, zeros included.

    One aggregate per table counts every required column in a single scan.
    """
    by_table: dict[str, list[str]] = {}
    for table, column in rules:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, columns in by_table.items():
        counts = t.raw(table).agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
        stack = ", ".join(f"'{c}', `{c}`" for c in columns)
        parts.append(
            counts.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, null_rows)").select(
                F.lit(table).alias("table_name"), "column_name", "null_rows"
            )
        )
    return _union(parts)


def audit_required_columns(t: AccessTables) -> DataFrame:
    return null_counts(t)


def overlong_values(t: AccessTables, rules=S.LENGTH_LIMITS) -> DataFrame:
    """(table_name, row_id, column_name, length, max_length): one row per distinct stored value over
    its limit, in characters. `row_id` is the table's first column."""
    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, column, limit in rules:
        by_table.setdefault(table, []).append((column, limit))
    parts = []
    for table, limits in by_table.items():
        raw = t.raw(table)
        first = raw.columns[0]
        checks = F.array(
            *[
                F.when(char_length(c) > n, F.struct(F.lit(c).alias("column_name"), char_length(c).alias("length"), F.lit(n).alias("max_length")))
                for c, n in limits
            ]
        )
        cond = reduce(lambda a, b: a | b, [char_length(c) > n for c, n in limits])
        parts.append(
            raw.filter(cond)
            .select(F.col(first).alias("row_id"), F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("v"))
            .select(F.lit(table).alias("table_name"), "row_id", "v.column_name", "v.length", "v.max_length")
            .distinct()
        )
    return _union(parts)


def audit_value_lengths(t: AccessTables) -> DataFrame:
    return overlong_values(t)


def repeated_keys(t: AccessTables, keys=S.UNIQUE_KEYS) -> DataFrame:
    """(table_name, key_columns, key_value, occurrences) for every key value on two or more stored
    rows; case-sensitive and untrimmed, NULL key parts ignored.

    Each key is one partial-then-final aggregate, so a hot value is pre-counted in every map task.
    """
    parts = []
    for table, cols in keys:
        raw = t.raw(table)
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        parts.append(
            raw.filter(present)
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                F.col("occurrences").cast("bigint").alias("occurrences"),
            )
        )
    return _union(parts)


def audit_duplicate_keys(t: AccessTables) -> DataFrame:
    return repeated_keys(t)


def orphans(t: AccessTables, refs=S.REFERENCES) -> DataFrame:
    """(child_table, child_column, missing_id, rows): non-null foreign-key values with no parent.

    Child values are counted per value before the anti join, so the join sees one row per value.
    """
    parts = []
    for child, column, parent, key in refs:
        values = t.raw(child).filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_id")).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows")
        )
        parents = t.raw(parent).select(F.col(key).alias("missing_id")).distinct()
        parts.append(
            values.join(parents, "missing_id", "left_anti").select(
                F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), "missing_id", "rows"
            )
        )
    return _union(parts)


def audit_orphan_references(t: AccessTables) -> DataFrame:
    return orphans(t)


# ---- Whole-snapshot audit with quarantine --------------------------------------------------------


def rule_counts(t: AccessTables) -> DataFrame:
    """(table_name, rule, column_name, violations) for every rule instance, zeros included."""
    not_null = null_counts(t).select(
        "table_name", F.lit("not_null").alias("rule"), "column_name", F.col("null_rows").alias("violations")
    )
    length_parts = []
    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, column, limit in S.LENGTH_LIMITS:
        by_table.setdefault(table, []).append((column, limit))
    for table, limits in by_table.items():
        counts = t.raw(table).agg(*[F.count_if(char_length(c) > n).cast("bigint").alias(c) for c, n in limits])
        stack = ", ".join(f"'{c}', `{c}`" for c, _ in limits)
        length_parts.append(
            counts.selectExpr(f"stack({len(limits)}, {stack}) AS (column_name, violations)").select(
                F.lit(table).alias("table_name"), F.lit("length").alias("rule"), "column_name", "violations"
            )
        )
    unique_parts = []
    for table, cols in S.UNIQUE_KEYS:
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        repeated = t.raw(table).filter(present).groupBy(*cols).count().filter(F.col("count") > 1)
        unique_parts.append(
            repeated.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit("unique").alias("rule"), F.lit(",".join(cols)).alias("column_name"), "violations"
            )
        )
    ref_parts = []
    for child, column, parent, key in S.REFERENCES:
        parents = t.raw(parent).select(F.col(key).alias("_k")).distinct()
        missing = t.raw(child).filter(F.col(column).isNotNull()).join(parents, F.col(column) == F.col("_k"), "left_anti")
        ref_parts.append(
            missing.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
                F.lit(child).alias("table_name"), F.lit("reference").alias("rule"), F.lit(column).alias("column_name"), "violations"
            )
        )
    email = t.raw("accounts").agg(F.count_if(invalid_email()).cast("bigint").alias("violations")).select(
        F.lit("accounts").alias("table_name"), F.lit("email_format").alias("rule"), F.lit("email").alias("column_name"), "violations"
    )
    return _union([not_null, *length_parts, *unique_parts, *ref_parts, email])


def failed_rules(t: AccessTables, table: str) -> DataFrame:
    """The table's rows as stored with `rules`, the array of rule names each row breaks.

    Row rules (not_null, length, email_format) are column tests. A unique key fails on every row
    sharing its value with another stored row, exact copies included. A
    reference fails on rows whose id has no parent; each reference is one left join on its key.
    """
    rows = t.raw(table)
    tags: list[Column] = []
    for tbl, column in S.REQUIRED_COLUMNS:
        if tbl == table:
            tags.append(F.when(F.col(column).isNull(), F.lit(f"not_null:{column}")))
    for tbl, column, limit in S.LENGTH_LIMITS:
        if tbl == table:
            tags.append(F.when(char_length(column) > limit, F.lit(f"length:{column}")))
    if table == "accounts":
        tags.append(F.when(invalid_email(), F.lit("email_format:email")))
    for tbl, cols in S.UNIQUE_KEYS:
        if tbl != table:
            continue
        name = ",".join(cols)
        flag = f"_u_{len(tags)}"
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        # Shared values are found by a partial aggregate, then joined back; a hot value is split
        # by the skew-join handling instead of landing whole in one window task.
        shared = (
            rows.filter(present)
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .select(*[F.col(c).alias(f"{flag}_{c}") for c in cols])
            .withColumn(flag, F.lit(True))
        )
        cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"{flag}_{c}") for c in cols])
        rows = rows.join(shared, cond, "left").drop(*[f"{flag}_{c}" for c in cols])
        rows = rows.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
        tags.append(F.when(F.col(flag), F.lit(f"unique:{name}")))
    for child, column, parent, key in S.REFERENCES:
        if child != table:
            continue
        flag = f"_r_{len(tags)}"
        parents = t.raw(parent).select(F.col(key).alias(flag + "_k")).distinct().withColumn(flag, F.lit(True))
        rows = rows.join(parents, F.col(column) == F.col(flag + "_k"), "left").drop(flag + "_k")
        rows = rows.withColumn(flag, F.col(column).isNotNull() & F.col(flag).isNull())
        tags.append(F.when(F.col(flag), F.lit(f"reference:{column}")))
    helper = [c for c in rows.columns if c.startswith("_u_") or c.startswith("_r_")]
    rules = F.filter(F.array(*tags), lambda x: x.isNotNull()) if tags else F.array().cast("array<string>")
    return rows.withColumn("rules", rules).drop(*helper)


# ---- Reference SQL (DuckDB over the raw tables as views) -----------------------------------------

AUDIT_EMAIL_FORMAT_SQL = r"""
SELECT DISTINCT user_id, email FROM accounts
WHERE email IS NOT NULL AND NOT regexp_matches(email,
  '^[a-zA-Z0-9.!#$%&''*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*\z')
"""

AUDIT_REQUIRED_COLUMNS_SQL = """
SELECT 'accounts' AS table_name, 'email' AS column_name, count_if(email IS NULL)::BIGINT AS null_rows FROM accounts
UNION ALL SELECT 'accounts', 'password_hash', count_if(password_hash IS NULL)::BIGINT FROM accounts
UNION ALL SELECT 'role_catalog', 'role_name', count_if(role_name IS NULL)::BIGINT FROM role_catalog
UNION ALL SELECT 'permission_catalog', 'permission_name', count_if(permission_name IS NULL)::BIGINT FROM permission_catalog
UNION ALL SELECT 'permission_catalog', 'resource', count_if(resource IS NULL)::BIGINT FROM permission_catalog
UNION ALL SELECT 'permission_catalog', 'action', count_if(action IS NULL)::BIGINT FROM permission_catalog
UNION ALL SELECT 'account_roles', 'user_id', count_if(user_id IS NULL)::BIGINT FROM account_roles
UNION ALL SELECT 'account_roles', 'role_id', count_if(role_id IS NULL)::BIGINT FROM account_roles
UNION ALL SELECT 'role_grants', 'role_id', count_if(role_id IS NULL)::BIGINT FROM role_grants
UNION ALL SELECT 'role_grants', 'permission_id', count_if(permission_id IS NULL)::BIGINT FROM role_grants
UNION ALL SELECT 'auth_sessions', 'user_id', count_if(user_id IS NULL)::BIGINT FROM auth_sessions
UNION ALL SELECT 'auth_sessions', 'token', count_if(token IS NULL)::BIGINT FROM auth_sessions
UNION ALL SELECT 'auth_sessions', 'expires_at', count_if(expires_at IS NULL)::BIGINT FROM auth_sessions
UNION ALL SELECT 'login_journal', 'attempted_email', count_if(attempted_email IS NULL)::BIGINT FROM login_journal
UNION ALL SELECT 'login_journal', 'success', count_if(success IS NULL)::BIGINT FROM login_journal
"""

AUDIT_VALUE_LENGTHS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS table_name, user_id AS row_id, 'email' AS column_name, length(email)::INTEGER AS length, 255 AS max_length FROM accounts WHERE length(email) > 255
  UNION ALL SELECT 'accounts', user_id, 'password_hash', length(password_hash)::INTEGER, 255 FROM accounts WHERE length(password_hash) > 255
  UNION ALL SELECT 'accounts', user_id, 'last_name', length(last_name)::INTEGER, 100 FROM accounts WHERE length(last_name) > 100
  UNION ALL SELECT 'accounts', user_id, 'first_name', length(first_name)::INTEGER, 100 FROM accounts WHERE length(first_name) > 100
  UNION ALL SELECT 'role_catalog', role_id, 'role_name', length(role_name)::INTEGER, 255 FROM role_catalog WHERE length(role_name) > 255
  UNION ALL SELECT 'permission_catalog', permission_id, 'permission_name', length(permission_name)::INTEGER, 255 FROM permission_catalog WHERE length(permission_name) > 255
  UNION ALL SELECT 'permission_catalog', permission_id, 'resource', length(resource)::INTEGER, 100 FROM permission_catalog WHERE length(resource) > 100
  UNION ALL SELECT 'permission_catalog', permission_id, 'action', length(action)::INTEGER, 50 FROM permission_catalog WHERE length(action) > 50
  UNION ALL SELECT 'auth_sessions', session_id, 'token', length(token)::INTEGER, 255 FROM auth_sessions WHERE length(token) > 255
  UNION ALL SELECT 'login_journal', log_id, 'attempted_email', length(attempted_email)::INTEGER, 255 FROM login_journal WHERE length(attempted_email) > 255
  UNION ALL SELECT 'login_journal', log_id, 'ip_address', length(ip_address)::INTEGER, 45 FROM login_journal WHERE length(ip_address) > 45
)
"""

AUDIT_DUPLICATE_KEYS_SQL = """
SELECT 'accounts' AS table_name, 'user_id' AS key_columns, CAST(user_id AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences FROM accounts WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'accounts', 'email', email, count(*)::BIGINT FROM accounts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'role_catalog', 'role_id', CAST(role_id AS VARCHAR), count(*)::BIGINT FROM role_catalog WHERE role_id IS NOT NULL GROUP BY role_id HAVING count(*) > 1
UNION ALL SELECT 'role_catalog', 'role_name', role_name, count(*)::BIGINT FROM role_catalog WHERE role_name IS NOT NULL GROUP BY role_name HAVING count(*) > 1
UNION ALL SELECT 'permission_catalog', 'permission_id', CAST(permission_id AS VARCHAR), count(*)::BIGINT FROM permission_catalog WHERE permission_id IS NOT NULL GROUP BY permission_id HAVING count(*) > 1
UNION ALL SELECT 'permission_catalog', 'permission_name', permission_name, count(*)::BIGINT FROM permission_catalog WHERE permission_name IS NOT NULL GROUP BY permission_name HAVING count(*) > 1
UNION ALL SELECT 'permission_catalog', 'resource,action', resource || ',' || action, count(*)::BIGINT FROM permission_catalog WHERE resource IS NOT NULL AND action IS NOT NULL GROUP BY resource, action HAVING count(*) > 1
UNION ALL SELECT 'account_roles', 'user_id,role_id', CAST(user_id AS VARCHAR) || ',' || CAST(role_id AS VARCHAR), count(*)::BIGINT FROM account_roles WHERE user_id IS NOT NULL AND role_id IS NOT NULL GROUP BY user_id, role_id HAVING count(*) > 1
UNION ALL SELECT 'role_grants', 'role_id,permission_id', CAST(role_id AS VARCHAR) || ',' || CAST(permission_id AS VARCHAR), count(*)::BIGINT FROM role_grants WHERE role_id IS NOT NULL AND permission_id IS NOT NULL GROUP BY role_id, permission_id HAVING count(*) > 1
UNION ALL SELECT 'auth_sessions', 'session_id', CAST(session_id AS VARCHAR), count(*)::BIGINT FROM auth_sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
UNION ALL SELECT 'auth_sessions', 'token', token, count(*)::BIGINT FROM auth_sessions WHERE token IS NOT NULL GROUP BY token HAVING count(*) > 1
UNION ALL SELECT 'login_journal', 'log_id', CAST(log_id AS VARCHAR), count(*)::BIGINT FROM login_journal WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1
"""

AUDIT_ORPHAN_REFERENCES_SQL = """
SELECT 'account_roles' AS child_table, 'user_id' AS child_column, user_id AS missing_id, count(*)::BIGINT AS rows FROM account_roles WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'account_roles', 'role_id', role_id, count(*)::BIGINT FROM account_roles WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT role_id FROM role_catalog WHERE role_id IS NOT NULL) GROUP BY role_id
UNION ALL SELECT 'role_grants', 'role_id', role_id, count(*)::BIGINT FROM role_grants WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT role_id FROM role_catalog WHERE role_id IS NOT NULL) GROUP BY role_id
UNION ALL SELECT 'role_grants', 'permission_id', permission_id, count(*)::BIGINT FROM role_grants WHERE permission_id IS NOT NULL AND permission_id NOT IN (SELECT permission_id FROM permission_catalog WHERE permission_id IS NOT NULL) GROUP BY permission_id
UNION ALL SELECT 'auth_sessions', 'user_id', user_id, count(*)::BIGINT FROM auth_sessions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'login_journal', 'user_id', user_id, count(*)::BIGINT FROM login_journal WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL) GROUP BY user_id
"""
