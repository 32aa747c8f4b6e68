"""Reports over one snapshot: profiles, permissions, role membership, login history, paging.

Where a single request answers for one account, these answer for every account at once; a filter on
`user_id` gives the single answer. Role names are collected per account on `user_id` alone, and
wide account columns are joined afterwards, so the aggregation shuffles only two narrow columns.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse import schema as S
from gatehouse.functions.text import integer_value, is_integer_text, leading_integer
from gatehouse.operators.access import account_permissions, is_true
from gatehouse.operators.joins import broadcast_if_small
from gatehouse.sources import requests as R
from gatehouse.sources.tables import AccessTables

PROFILE_COLUMNS = ("user_id", "email", "last_name", "first_name", "is_active", "created_at")


def role_names(t: AccessTables, members: DataFrame | None = None) -> DataFrame:
    """(user_id, roles): sorted names of each account's distinct memberships in existing roles.

    Accounts without such a membership are absent; callers left-join and default to [].
    """
    members = t.memberships if members is None else members
    roles = broadcast_if_small(t.role_catalog.select("role_id", "role_name"))
    return (
        members.join(roles, "role_id", "inner")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("role_name")).alias("roles"))
    )


def with_roles(accounts: DataFrame, t: AccessTables, members: DataFrame | None = None) -> DataFrame:
    """Attaches `roles` ([] when none) to accounts keyed by `user_id`."""
    if members is None:
        members = t.memberships.join(accounts.select("user_id"), "user_id", "left_semi")
    names = role_names(t, members)
    empty = F.array().cast("array<string>")
    return accounts.join(names, "user_id", "left").withColumn("roles", F.coalesce("roles", empty))


def user_profiles(t: AccessTables) -> DataFrame:
    """Every account with its roles, inactive ones and ones without roles included."""
    return with_roles(t.accounts.select(*PROFILE_COLUMNS), t).select(*PROFILE_COLUMNS, "roles")


def effective_permissions(t: AccessTables) -> DataFrame:
    """Every permission an existing account holds through its roles; activity is not tested."""
    perms = account_permissions(t)
    return perms.join(t.accounts.select("user_id", "email"), "user_id", "inner").select(
        "user_id", "email", "permission_name", "resource", "action", "description"
    )


def users_per_role(t: AccessTables) -> DataFrame:
    """Members per role, empty roles as 0; members counted whether or not their account exists.

    Distinct memberships are counted per role_id before the tiny catalog is joined, so the only
    large shuffle is the (user_id, role_id) deduplication.
    """
    counts = t.memberships.groupBy("role_id").agg(F.count(F.lit(1)).alias("user_count"))
    return (
        t.role_catalog.select("role_id", "role_name")
        .join(counts, "role_id", "left")
        .select("role_name", F.coalesce("user_count", F.lit(0)).cast("bigint").alias("user_count"))
        .orderBy(F.desc("user_count"), "role_name")
    )


def users_with_all_roles(t: AccessTables, names=("admin", "moderator")) -> DataFrame:
    """Relational division: existing accounts holding every named role (exact names)."""
    wanted = sorted(set(names))
    roles = broadcast_if_small(t.role_catalog.filter(F.col("role_name").isin(*wanted)).select("role_id", "role_name"))
    held = (
        t.memberships.join(roles, "role_id", "inner")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("role_name")).alias("roles"))
        .filter(F.size("roles") == len(wanted))
    )
    return held.join(t.accounts.select("user_id", "email"), "user_id", "inner").select("user_id", "email", "roles")


def failed_logins_daily(t: AccessTables, as_of: datetime, days: int = 7) -> DataFrame:
    """Failed attempts per calendar day from midnight `days` days before the clock's date.

    The cutoff is a literal on the raw `logged_at` column, so it reaches the Parquet scan as a
    pushed filter; there is no upper bound.
    """
    since = datetime.combine(as_of.date() - timedelta(days=days), datetime.min.time())
    failed = t.filtered("login_journal", (F.col("success") == F.lit(False)) & (F.col("logged_at") >= F.lit(since)))
    return (
        failed.groupBy(F.to_date("logged_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("failed_attempts"))
        .orderBy(F.desc("day"))
    )


JOURNAL_COLUMNS = ("log_id", "user_id", "attempted_email", "logged_at", "ip_address", "user_agent", "success", "message")


def newest_first() -> list[Column]:
    """Journal order of the history route: newest `logged_at` first, ties by higher log_id."""
    return [F.col("logged_at").desc_nulls_first(), F.col("log_id").desc()]


def recent_logins(journal: DataFrame, n: int = S.HISTORY_LIMIT) -> DataFrame:
    """Each user's newest `n` journal rows with their rank.

    Repeated stored rows share a rank and are dropped after the limit, on the partitioning that the ranks need anyway.
    A `rank <= n` filter on `dense_rank` becomes a WindowGroupLimit that keeps at most `n` ranks per
    user in each map task before the shuffle, so a user with a large share of the journal sends
    only `n` rows per task. Rows without a user are dropped first: they would all hash together.
    """
    w = Window.partitionBy("user_id").orderBy(*newest_first())
    return (
        journal.filter(F.col("user_id").isNotNull())
        .withColumn("rank", F.dense_rank().over(w))
        .filter(F.col("rank") <= n)
        .dropDuplicates(["user_id", "log_id"])
        .select("user_id", "rank", *[c for c in JOURNAL_COLUMNS if c != "user_id"])
    )


def recent_logins_per_user(t: AccessTables, n: int = S.HISTORY_LIMIT) -> DataFrame:
    return recent_logins(t.raw("login_journal"), n)


def accounts_by_email(accounts: DataFrame) -> DataFrame:
    """(_account_email, user_id, matches): the lowest id and the number of accounts per address."""
    return accounts.filter(F.col("email").isNotNull()).groupBy(F.col("email").alias("_account_email")).agg(
        F.min("user_id").alias("user_id"), F.countDistinct("user_id").alias("matches")
    )


def lookup_by_email(emails: DataFrame, accounts: DataFrame, email_col: str = "attempted_email", by_email: DataFrame | None = None) -> DataFrame:
    """Resolves each address to the lowest user_id whose email equals it exactly, with the count of
    matching accounts. Accounts are aggregated per email first, so the join is one-to-one;
    `by_email` may pass that aggregate computed once."""
    by_email = accounts_by_email(accounts) if by_email is None else by_email
    return (
        emails.join(by_email, F.col(email_col) == F.col("_account_email"), "left")
        .withColumn("matches", F.coalesce("matches", F.lit(0)).cast("bigint"))
        .drop("_account_email")
    )


def lookup_accounts_by_email(t: AccessTables) -> DataFrame:
    emails = t.raw("login_journal").select("attempted_email").distinct()
    return lookup_by_email(emails, t.accounts).select("attempted_email", "user_id", "matches")


def page_users(t: AccessTables, page: int = S.DEFAULT_PAGE, page_size: int = S.DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of profiles ordered by id.

    The page is cut from the accounts first (a top-k of `offset + size` per task, then a global
    merge), and roles are attached to those rows only.
    """
    offset = (page - 1) * page_size
    ids = t.accounts.select(*PROFILE_COLUMNS).orderBy("user_id").limit(offset + page_size).offset(offset)
    w = Window.orderBy("user_id")
    # The page holds at most `page_size` rows, so this window runs on a bounded input.
    paged = ids.withColumn("position", F.row_number().over(w))
    return with_roles(paged, t).select("position", *PROFILE_COLUMNS, "roles").orderBy("position")


def parse_page(page_raw, limit_raw) -> dict[str, Column]:
    """Page and size as the user list reads them: leading integers, with 0, missing or unreadable
    values replaced by the defaults; a negative value makes the request invalid."""
    page = F.coalesce(F.nullif(leading_integer(page_raw), F.lit(0)), F.lit(S.DEFAULT_PAGE)).cast("bigint")
    size = F.coalesce(F.nullif(leading_integer(limit_raw), F.lit(0)), F.lit(S.DEFAULT_PAGE_SIZE)).cast("bigint")
    return {"page": page, "page_size": size}


# An offset that does not fit its column reads as the greatest that does: far past the last row.
LAST_OFFSET = (1 << 63) - 1


def page_numbers(df: DataFrame, total: DataFrame) -> DataFrame:
    """Adds outcome, row_offset, total and total_pages to rows with `page` and `page_size`.

    `total` is a one-row frame (the account count); it is joined as a broadcast of one row.
    """
    ok = (F.col("page") >= 0) & (F.col("page_size") >= 0)
    out = df.crossJoin(F.broadcast(total))
    return out.withColumns(
        {
            "outcome": F.when(ok, "ok").otherwise("invalid"),
            "row_offset": F.when(ok, F.coalesce(F.try_multiply(F.col("page") - 1, F.col("page_size")), F.lit(LAST_OFFSET))),
            "total": F.when(ok, F.col("_total")),
            "total_pages": F.when(ok, F.ceil(F.col("_total") / F.col("page_size")).cast("bigint")),
        }
    ).drop("_total")


def account_total(t: AccessTables) -> DataFrame:
    return t.accounts.agg(F.countDistinct("user_id").cast("bigint").alias("_total"))


def page_info(t: AccessTables) -> DataFrame:
    """Every distinct (page, limit) pair sent to the user list, with offsets and page counts."""
    lists = R.page_params(t.requests_to(R.USER_LIST)).select("page_raw", "limit_raw").distinct()
    parsed = lists.withColumns(parse_page(F.col("page_raw"), F.col("limit_raw")))
    return page_numbers(parsed, account_total(t)).select(
        "page_raw", "limit_raw", "outcome", "page", "page_size", "row_offset", "total", "total_pages"
    )


def detail_columns(t: AccessTables, ids: DataFrame) -> DataFrame:
    """Profiles plus `updated_at` for the accounts whose ids appear in `ids.user_id`."""
    cols = (*PROFILE_COLUMNS, "updated_at")
    wanted = t.accounts.join(ids.select("user_id").distinct(), "user_id", "left_semi").select(*cols)
    return with_roles(wanted, t)


def user_details(t: AccessTables) -> DataFrame:
    """Each distinct id text of a detail request: ok with the account, not_found, or invalid."""
    texts = t.requests_to(R.USER_DETAIL).select("id_text").distinct()
    keyed = texts.withColumns({"id_ok": is_integer_text("id_text"), "user_id": integer_value("id_text")})
    found = detail_columns(t, keyed.filter(F.col("user_id").isNotNull()))
    return resolve_details(keyed, found).select(
        "id_text", "outcome", "user_id", "email", "last_name", "first_name", "is_active", "created_at", "updated_at", "roles"
    )


def resolve_details(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """Joins detail rows to keyed requests and sets outcome ok, not_found or invalid."""
    joined = keyed.join(found.withColumn("_found", F.lit(True)), "user_id", "left")
    outcome = (
        F.when(~F.col("id_ok"), "invalid").when(F.col("_found").isNull(), "not_found").otherwise("ok")
    )
    ok = outcome == "ok"
    cols = ["email", "last_name", "first_name", "is_active", "created_at", "updated_at", "roles"]
    return joined.withColumn("outcome", outcome).withColumns(
        {"user_id": F.when(ok, F.col("user_id")), **{c: F.when(ok, F.col(c)) for c in cols}}
    ).drop("_found", "id_ok")


# ---- Reference SQL (DuckDB or Spark SQL over the raw tables as views) ----------------------------

EFFECTIVE_PERMISSIONS_SQL = """
WITH acc AS (SELECT DISTINCT user_id, email FROM accounts),
     mem AS (SELECT DISTINCT user_id, role_id FROM account_roles)
SELECT DISTINCT a.user_id, a.email, p.permission_name, p.resource, p.action, p.description
FROM acc a
JOIN mem m ON m.user_id = a.user_id
JOIN role_grants g ON g.role_id = m.role_id
JOIN permission_catalog p ON p.permission_id = g.permission_id
"""

USER_PROFILES_SQL = """
WITH acc AS (SELECT DISTINCT user_id, email, last_name, first_name, is_active, created_at FROM accounts),
     mem AS (SELECT DISTINCT user_id, role_id FROM account_roles),
     names AS (
       SELECT m.user_id, list_sort(list(r.role_name)) AS roles
       FROM mem m JOIN role_catalog r ON r.role_id = m.role_id GROUP BY m.user_id)
SELECT a.user_id, a.email, a.last_name, a.first_name, a.is_active, a.created_at,
       coalesce(n.roles, []::VARCHAR[]) AS roles
FROM acc a LEFT JOIN names n ON n.user_id = a.user_id
"""

USERS_PER_ROLE_SQL = """
SELECT r.role_name, count(DISTINCT m.user_id)::BIGINT AS user_count
FROM role_catalog r LEFT JOIN account_roles m ON m.role_id = r.role_id
GROUP BY r.role_id, r.role_name
ORDER BY user_count DESC, role_name
"""

USERS_WITH_ALL_ROLES_SQL = """
WITH acc AS (SELECT DISTINCT user_id, email FROM accounts)
SELECT a.user_id, a.email, list_sort(list(DISTINCT r.role_name)) AS roles
FROM acc a
JOIN account_roles m ON m.user_id = a.user_id
JOIN role_catalog r ON r.role_id = m.role_id
WHERE r.role_name IN ('admin', 'moderator')
GROUP BY a.user_id, a.email
HAVING count(DISTINCT r.role_name) = 2
"""

FAILED_LOGINS_DAILY_SQL = """
WITH j AS (SELECT DISTINCT * FROM login_journal)
SELECT CAST(logged_at AS DATE) AS day, count(*)::BIGINT AS failed_attempts
FROM j
WHERE success = false AND logged_at >= TIMESTAMP '2025-03-24 00:00:00'
GROUP BY 1 ORDER BY 1 DESC
"""

RECENT_LOGINS_PER_USER_SQL = """
WITH j AS (SELECT DISTINCT * FROM login_journal WHERE user_id IS NOT NULL),
     ranked AS (
       SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY logged_at DESC NULLS FIRST, log_id DESC) AS rank
       FROM j)
SELECT user_id, CAST(rank AS INTEGER) AS rank, log_id, attempted_email, logged_at, ip_address, user_agent, success, message
FROM ranked WHERE rank <= 50
"""

LOOKUP_ACCOUNTS_BY_EMAIL_SQL = """
WITH e AS (SELECT DISTINCT attempted_email FROM login_journal)
SELECT e.attempted_email, min(a.user_id) AS user_id, count(DISTINCT a.user_id)::BIGINT AS matches
FROM e LEFT JOIN accounts a ON a.email = e.attempted_email
GROUP BY e.attempted_email
"""

PAGE_USERS_SQL = """
WITH acc AS (SELECT DISTINCT user_id, email, last_name, first_name, is_active, created_at FROM accounts),
     page AS (SELECT * FROM acc ORDER BY user_id LIMIT 10 OFFSET 0),
     mem AS (SELECT DISTINCT user_id, role_id FROM account_roles),
     names AS (
       SELECT m.user_id, list_sort(list(r.role_name)) AS roles
       FROM mem m JOIN role_catalog r ON r.role_id = m.role_id GROUP BY m.user_id)
SELECT CAST(row_number() OVER (ORDER BY p.user_id) AS INTEGER) AS position,
       p.user_id, p.email, p.last_name, p.first_name, p.is_active, p.created_at,
       coalesce(n.roles, []::VARCHAR[]) AS roles
FROM page p LEFT JOIN names n ON n.user_id = p.user_id
ORDER BY position
"""

PAGE_INFO_SQL = """
WITH lists AS (
  SELECT DISTINCT
    CASE WHEN regexp_matches(q, '(^|&)page=') THEN regexp_extract(q, '(^|&)page=([^&]*)', 2) END AS page_raw,
    CASE WHEN regexp_matches(q, '(^|&)limit=') THEN regexp_extract(q, '(^|&)limit=([^&]*)', 2) END AS limit_raw
  FROM (SELECT CASE WHEN strpos(path, '?') > 0 THEN substr(path, strpos(path, '?') + 1) END AS q
        FROM http_requests
        WHERE method = 'GET' AND split_part(path, '?', 1) = '/api/users')),
parsed AS (
  SELECT page_raw, limit_raw,
    coalesce(nullif(TRY_CAST(nullif(regexp_extract(page_raw, '^ *([+-]?[0-9]+)', 1), '') AS BIGINT), 0), 1) AS page,
    coalesce(nullif(TRY_CAST(nullif(regexp_extract(limit_raw, '^ *([+-]?[0-9]+)', 1), '') AS BIGINT), 0), 10) AS page_size
  FROM lists),
total AS (SELECT count(DISTINCT user_id)::BIGINT AS total FROM accounts)
SELECT page_raw, limit_raw,
  CASE WHEN page >= 0 AND page_size >= 0 THEN 'ok' ELSE 'invalid' END AS outcome,
  page, page_size,
  CASE WHEN page >= 0 AND page_size >= 0 THEN (page - 1) * page_size END AS row_offset,
  CASE WHEN page >= 0 AND page_size >= 0 THEN total END AS total,
  CASE WHEN page >= 0 AND page_size >= 0 THEN CAST(ceil(total / page_size) AS BIGINT) END AS total_pages
FROM parsed, total
"""

USER_DETAILS_SQL = """
WITH texts AS (
  SELECT DISTINCT regexp_extract(split_part(path, '?', 1), '^/api/users/([^/]+)$', 1) AS id_text
  FROM http_requests
  WHERE method = 'GET' AND regexp_matches(split_part(path, '?', 1), '^/api/users/[^/]+$')),
acc AS (SELECT DISTINCT * FROM accounts),
mem AS (SELECT DISTINCT user_id, role_id FROM account_roles),
names AS (
  SELECT m.user_id, list_sort(list(r.role_name)) AS roles
  FROM mem m JOIN role_catalog r ON r.role_id = m.role_id GROUP BY m.user_id),
keyed AS (
  SELECT id_text, regexp_matches(id_text, '^-?[0-9]+$') AS id_ok,
         CASE WHEN regexp_matches(id_text, '^-?[0-9]+$') THEN TRY_CAST(id_text AS BIGINT) END AS uid
  FROM texts)
SELECT k.id_text,
  CASE WHEN NOT k.id_ok THEN 'invalid' WHEN a.user_id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
  a.user_id, a.email, a.last_name, a.first_name, a.is_active, a.created_at, a.updated_at,
  CASE WHEN a.user_id IS NOT NULL THEN coalesce(n.roles, []::VARCHAR[]) END AS roles
FROM keyed k LEFT JOIN acc a ON a.user_id = k.uid AND k.id_ok
LEFT JOIN names n ON n.user_id = a.user_id
"""
