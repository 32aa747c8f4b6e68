"""Access reviews and login-activity reports over the snapshot.

Every aggregate here is keyed by a small key (day, address, account, permission) and computed as
a partial aggregate before its shuffle, so an account or address holding a large share of the
journal is pre-counted in every task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.scrypt import is_scrypt_hash
from gatehouse.operators.access import account_permissions, authorize, guarded_requests, is_true
from gatehouse.operators.joins import broadcast_if_small
from gatehouse.sources.tables import AccessTables


def permission_matrix(t: AccessTables) -> DataFrame:
    """Which role grants which permission, by name; unknown ids and repeats left out."""
    roles = t.role_catalog.select("role_id", "role_name")
    return (
        t.role_grants.join(roles, "role_id", "inner")
        .join(t.permission_catalog.select("permission_id", "permission_name", "resource", "action"), "permission_id", "inner")
        .select("role_name", "permission_name", "resource", "action")
    )


def inactive_users_with_grants(t: AccessTables) -> DataFrame:
    """Disabled accounts (false or NULL) that still hold permissions through their roles."""
    inactive = t.accounts.filter(~is_true("is_active")).select("user_id", "email", "is_active")
    perms = account_permissions(t, inactive).groupBy("user_id").agg(F.countDistinct("permission_id").alias("permission_count"))
    return inactive.join(perms, "user_id", "inner").select("user_id", "email", "is_active", F.col("permission_count").cast("bigint"))


def live_sessions(t: AccessTables, as_of: datetime) -> DataFrame:
    """Sessions valid at `as_of`: active, expiring strictly later, with an active owner."""
    active = t.accounts.filter(is_true("is_active")).select("user_id")
    return (
        t.filtered("auth_sessions", is_true("is_active") & (F.col("expires_at") > F.lit(as_of)))
        .join(active, "user_id", "left_semi")
    )


def live_sessions_per_user(t: AccessTables, as_of: datetime) -> DataFrame:
    return live_sessions(t, as_of).groupBy("user_id").agg(
        F.countDistinct("session_id").cast("bigint").alias("live_sessions"), F.max("expires_at").alias("latest_expiry")
    )


def sessions_of_inactive_owners(t: AccessTables, as_of: datetime) -> DataFrame:
    """Open, unexpired sessions whose owner is missing or disabled."""
    open_sessions = t.filtered("auth_sessions", is_true("is_active") & (F.col("expires_at") > F.lit(as_of)))
    owners = t.accounts.select(F.col("user_id").alias("_owner"), F.col("is_active").alias("_active"))
    joined = open_sessions.join(owners, F.col("user_id") == F.col("_owner"), "left")
    reason = F.when(F.col("_owner").isNull(), "no_account").when(~is_true("_active"), "inactive_account")
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select("session_id", "user_id", "reason")


def window_start(as_of: datetime, days: int) -> datetime:
    return datetime.combine(as_of.date() - timedelta(days=days), datetime.min.time())


def failed_logins_per_address(t: AccessTables, as_of: datetime, days: int = 7) -> DataFrame:
    """Failed attempts per attempted address since midnight `days` days before the clock."""
    failed = t.filtered("login_journal", (F.col("success") == F.lit(False)) & (F.col("logged_at") >= F.lit(window_start(as_of, days))))
    return failed.groupBy("attempted_email").agg(
        F.count(F.lit(1)).cast("bigint").alias("failed_attempts"), F.max("logged_at").alias("last_failed_at")
    )


def unknown_address_attempts(t: AccessTables) -> DataFrame:
    """Attempts with addresses that matched no account, per exact address."""
    rows = t.filtered("login_journal", F.col("message") == "unknown_email")
    return rows.groupBy("attempted_email").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"), F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at")
    )


def login_outcomes_daily(t: AccessTables) -> DataFrame:
    """Journal rows per calendar day of logged_at, message and success."""
    return t.login_journal.groupBy(F.to_date("logged_at").alias("day"), "message", "success").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def request_outcomes_daily(t: AccessTables) -> DataFrame:
    """Authorization outcomes per day and route template over the whole request log."""
    decided = authorize(guarded_requests(t), t)
    return decided.groupBy(F.to_date("requested_at").alias("day"), "route", "outcome").agg(
        F.countDistinct("request_id").cast("bigint").alias("requests")
    )


def users_without_roles(t: AccessTables) -> DataFrame:
    """Accounts with no membership in an existing role."""
    roles = broadcast_if_small(t.role_catalog.select("role_id"))
    held = t.memberships.join(roles, "role_id", "left_semi").select("user_id")
    return t.accounts.join(held, "user_id", "left_anti").select("user_id", "email", "is_active")


def session_lifetime_anomalies(t: AccessTables, lifetime_hours: int = 24, tolerance_seconds: int = 1) -> DataFrame:
    """Sessions whose lifetime is off the fixed lifetime by more than the tolerance."""
    seconds = (F.unix_micros(F.col("expires_at").cast("timestamp")) - F.unix_micros(F.col("created_at").cast("timestamp"))) / F.lit(1_000_000.0)
    target = lifetime_hours * 3600
    rows = t.auth_sessions.withColumn("lifetime_seconds", seconds)
    off = (F.col("lifetime_seconds") < target - tolerance_seconds) | (F.col("lifetime_seconds") > target + tolerance_seconds)
    return rows.filter(off).select("session_id", "user_id", F.col("lifetime_seconds").cast("double"))


def shared_emails_case_insensitive(t: AccessTables) -> DataFrame:
    """Addresses held by several accounts once case is ignored."""
    rows = t.accounts.filter(F.col("email").isNotNull()).select("user_id", "email", F.lower("email").alias("email_key"))
    grouped = rows.groupBy("email_key").agg(
        F.countDistinct("user_id").cast("bigint").alias("accounts"),
        F.countDistinct("email").cast("bigint").alias("spellings"),
        F.sort_array(F.collect_set("user_id")).alias("user_ids"),
    )
    return grouped.filter(F.col("accounts") >= 2)


def permission_holders(t: AccessTables) -> DataFrame:
    """Accounts holding each permission, and the active ones the access check would allow."""
    perms = account_permissions(t).join(t.accounts.select("user_id", "is_active"), "user_id", "inner")
    counts = perms.groupBy("permission_id").agg(
        F.countDistinct("user_id").alias("holders"),
        F.countDistinct(F.when(is_true("is_active"), F.col("user_id"))).alias("active_holders"),
    )
    return (
        t.permission_catalog.select("permission_id", "permission_name")
        .join(counts, "permission_id", "left")
        .select(
            "permission_name",
            F.coalesce("holders", F.lit(0)).cast("bigint").alias("holders"),
            F.coalesce("active_holders", F.lit(0)).cast("bigint").alias("active_holders"),
        )
    )


def legacy_hash_accounts(t: AccessTables) -> DataFrame:
    """Accounts whose stored hash cannot be verified, by scheme."""
    h = F.col("password_hash")
    scheme = (
        F.when(h.isNull(), "missing")
        .when(h.startswith("$2a$") | h.startswith("$2b$") | h.startswith("$2y$"), "bcrypt")
        .otherwise("other")
    )
    return t.accounts.filter(~is_scrypt_hash(h)).select("user_id", "email", scheme.alias("scheme"))


def account_login_summary(t: AccessTables) -> DataFrame:
    """Successes, failures, logouts and last success per account, zeros when none."""
    journal = t.login_journal.filter(F.col("user_id").isNotNull())
    per_user = journal.groupBy("user_id").agg(
        F.count_if(F.col("message") == "login_ok").alias("logins_ok"),
        F.count_if(F.col("success") == F.lit(False)).alias("failures"),
        F.count_if(F.col("message") == "logout").alias("logouts"),
        F.max(F.when(F.col("message") == "login_ok", F.col("logged_at"))).alias("last_login_at"),
    )
    joined = t.accounts.select("user_id").join(per_user, "user_id", "left")
    return joined.select(
        "user_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("logins_ok", "failures", "logouts")],
        "last_login_at",
    )


def accounts_never_logged_in(t: AccessTables) -> DataFrame:
    """Active accounts without a successful login in the journal."""
    ok = t.filtered("login_journal", (F.col("message") == "login_ok") & F.col("user_id").isNotNull()).select("user_id")
    return t.accounts.filter(is_true("is_active")).join(ok, "user_id", "left_anti").select("user_id", "email", "created_at")


def approx_distinct_addresses_daily(t: AccessTables, log_k: int = 14) -> DataFrame:
    """Distinct attempted addresses per day, estimated to within about 1 %.

    Every task keeps one small sketch per day (2^log_k registers), so only sketches are shuffled; days of few addresses
    are counted exactly.
    """
    journal = t.raw("login_journal").select(F.to_date("logged_at").alias("day"), "attempted_email")
    sketches = journal.groupBy("day").agg(F.hll_sketch_agg("attempted_email", F.lit(log_k)).alias("sketch"))
    return sketches.select("day", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_addresses"))


def top_failed_addresses(t: AccessTables, k: int = 20) -> DataFrame:
    """The `k` addresses with the most failed logins, with their counts.

    Counts are exact: a partial aggregate per address before the shuffle and a top-k merge after,
    which is within any stated error bound and costs one state per distinct address per task.
    Ties at the k-th place are broken by address.
    """
    failed = t.filtered("login_journal", F.col("success") == F.lit(False))
    counts = failed.groupBy("attempted_email").agg(F.count(F.lit(1)).cast("double").alias("failures"))
    return counts.orderBy(F.desc("failures"), "attempted_email").limit(k)


# ---- Reference SQL (DuckDB over the raw tables as views) -----------------------------------------

PERMISSION_MATRIX_SQL = """
SELECT DISTINCT r.role_name, p.permission_name, p.resource, p.action
FROM role_grants g JOIN role_catalog r ON r.role_id = g.role_id JOIN permission_catalog p ON p.permission_id = g.permission_id
"""

INACTIVE_USERS_WITH_GRANTS_SQL = """
WITH acc AS (SELECT DISTINCT user_id, email, is_active FROM accounts)
SELECT a.user_id, a.email, a.is_active, count(DISTINCT p.permission_id)::BIGINT AS permission_count
FROM acc a JOIN account_roles m ON m.user_id = a.user_id JOIN role_grants g ON g.role_id = m.role_id
JOIN permission_catalog p ON p.permission_id = g.permission_id
WHERE a.is_active IS NOT TRUE
GROUP BY a.user_id, a.email, a.is_active
"""

LIVE_SESSIONS_PER_USER_SQL = """
WITH acc AS (SELECT DISTINCT user_id, is_active FROM accounts)
SELECT s.user_id, count(DISTINCT s.session_id)::BIGINT AS live_sessions, max(s.expires_at) AS latest_expiry
FROM auth_sessions s JOIN acc a ON a.user_id = s.user_id
WHERE s.is_active AND s.expires_at > TIMESTAMP '2025-03-31 12:00:00' AND a.is_active
GROUP BY s.user_id
"""

SESSIONS_OF_INACTIVE_OWNERS_SQL = """
WITH acc AS (SELECT DISTINCT user_id, is_active FROM accounts),
     s AS (SELECT DISTINCT session_id, user_id FROM auth_sessions WHERE is_active AND expires_at > TIMESTAMP '2025-03-31 12:00:00')
SELECT s.session_id, s.user_id, CASE WHEN a.user_id IS NULL THEN 'no_account' ELSE 'inactive_account' END AS reason
FROM s LEFT JOIN acc a ON a.user_id = s.user_id
WHERE a.user_id IS NULL OR a.is_active IS NOT TRUE
"""

FAILED_LOGINS_PER_ADDRESS_SQL = """
WITH j AS (SELECT DISTINCT * FROM login_journal)
SELECT attempted_email, count(*)::BIGINT AS failed_attempts, max(logged_at) AS last_failed_at
FROM j WHERE success = false AND logged_at >= TIMESTAMP '2025-03-24 00:00:00'
GROUP BY attempted_email
"""

UNKNOWN_ADDRESS_ATTEMPTS_SQL = """
WITH j AS (SELECT DISTINCT * FROM login_journal)
SELECT attempted_email, count(*)::BIGINT AS attempts, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM j WHERE message = 'unknown_email' GROUP BY attempted_email
"""

LOGIN_OUTCOMES_DAILY_SQL = """
WITH j AS (SELECT DISTINCT * FROM login_journal)
SELECT CAST(logged_at AS DATE) AS day, message, success, count(*)::BIGINT AS rows FROM j GROUP BY ALL
"""

USERS_WITHOUT_ROLES_SQL = """
WITH acc AS (SELECT DISTINCT user_id, email, is_active FROM accounts)
SELECT a.user_id, a.email, a.is_active FROM acc a
WHERE NOT EXISTS (SELECT 1 FROM account_roles m JOIN role_catalog r ON r.role_id = m.role_id WHERE m.user_id = a.user_id)
"""

SESSION_LIFETIME_ANOMALIES_SQL = """
WITH s AS (SELECT DISTINCT session_id, user_id, created_at, expires_at FROM auth_sessions),
     d AS (SELECT session_id, user_id, (epoch_us(expires_at) - epoch_us(created_at)) / 1000000.0 AS lifetime_seconds FROM s)
SELECT session_id, user_id, CAST(lifetime_seconds AS DOUBLE) AS lifetime_seconds FROM d
WHERE lifetime_seconds < 86399 OR lifetime_seconds > 86401
"""

SHARED_EMAILS_CASE_INSENSITIVE_SQL = """
WITH acc AS (SELECT DISTINCT user_id, email FROM accounts WHERE email IS NOT NULL)
SELECT lower(email) AS email_key, count(DISTINCT user_id)::BIGINT AS accounts, count(DISTINCT email)::BIGINT AS spellings,
       list_sort(list(DISTINCT user_id)) AS user_ids
FROM acc GROUP BY lower(email) HAVING count(DISTINCT user_id) >= 2
"""

PERMISSION_HOLDERS_SQL = """
WITH acc AS (SELECT DISTINCT user_id, is_active FROM accounts),
     held AS (
       SELECT DISTINCT a.user_id, a.is_active, g.permission_id
       FROM acc a JOIN account_roles m ON m.user_id = a.user_id JOIN role_grants g ON g.role_id = m.role_id)
SELECT p.permission_name, count(DISTINCT h.user_id)::BIGINT AS holders,
       count(DISTINCT CASE WHEN h.is_active THEN h.user_id END)::BIGINT AS active_holders
FROM (SELECT DISTINCT permission_id, permission_name FROM permission_catalog) p
LEFT JOIN held h ON h.permission_id = p.permission_id
GROUP BY p.permission_id, p.permission_name
"""

LEGACY_HASH_ACCOUNTS_SQL = r"""
WITH acc AS (SELECT DISTINCT user_id, email, password_hash FROM accounts)
SELECT user_id, email,
  CASE WHEN password_hash IS NULL THEN 'missing'
       WHEN starts_with(password_hash, '$2a$') OR starts_with(password_hash, '$2b$') OR starts_with(password_hash, '$2y$') THEN 'bcrypt'
       ELSE 'other' END AS scheme
FROM acc
WHERE password_hash IS NULL OR NOT regexp_matches(password_hash,
  '^scrypt\$[0-9]+\$[0-9]+\$[0-9]+\$[A-Za-z0-9+/]+={0,2}\$[A-Za-z0-9+/]+={0,2}\z')
"""

ACCOUNT_LOGIN_SUMMARY_SQL = """
WITH acc AS (SELECT DISTINCT user_id FROM accounts),
     j AS (SELECT DISTINCT * FROM login_journal)
SELECT a.user_id,
  count(CASE WHEN j.message = 'login_ok' THEN 1 END)::BIGINT AS logins_ok,
  count(CASE WHEN j.success = false THEN 1 END)::BIGINT AS failures,
  count(CASE WHEN j.message = 'logout' THEN 1 END)::BIGINT AS logouts,
  max(CASE WHEN j.message = 'login_ok' THEN j.logged_at END) AS last_login_at
FROM acc a LEFT JOIN j ON j.user_id = a.user_id
GROUP BY a.user_id
"""

ACCOUNTS_NEVER_LOGGED_IN_SQL = """
WITH acc AS (SELECT DISTINCT user_id, email, created_at, is_active FROM accounts)
SELECT user_id, email, created_at FROM acc a
WHERE a.is_active AND NOT EXISTS (SELECT 1 FROM login_journal j WHERE j.user_id = a.user_id AND j.message = 'login_ok')
"""

