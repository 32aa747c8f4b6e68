"""Access decisions: token validity, authentication and permission checks for whole batches.

The permission graph has a fixed depth (account, role, permission), so every check is a join.
The grant side (role_grants joined with permission_catalog) is catalog-sized and broadcast behind
a size check; memberships, sessions and requests are large and meet on equi-joins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.joins import broadcast_if_small
from gatehouse.sources import requests as R
from gatehouse.sources.tables import AccessTables

MISSING_TOKEN = "missing_token"
INVALID_TOKEN = "invalid_token"
FORBIDDEN = "forbidden"
ALLOWED = "allowed"
OK = "ok"


def is_true(c) -> Column:
    """NULL counts as false: an unknown flag never grants access."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(False))


def grant_catalog(t: AccessTables) -> DataFrame:
    """(role_id, permission_id, permission_name, resource, action, description) of every grant whose
    permission exists. A role need not exist in role_catalog for its grants to count."""
    grants = t.role_grants.join(t.permission_catalog, "permission_id", "inner")
    return broadcast_if_small(grants)


def account_permissions(t: AccessTables, accounts: DataFrame | None = None) -> DataFrame:
    """Distinct (user_id, permission_id, permission_name, resource, action, description) reached from
    existing accounts through memberships and grants. Activity is not tested."""
    accounts = t.accounts if accounts is None else accounts
    members = t.memberships.join(accounts.select("user_id"), "user_id", "left_semi")
    return (
        members.join(grant_catalog(t), "role_id", "inner")
        .select("user_id", "permission_id", "permission_name", "resource", "action", "description")
        .dropDuplicates(["user_id", "permission_id"])
    )


def allowed_pairs(t: AccessTables) -> DataFrame:
    """Distinct (user_id, resource, action) that the permission check allows: active accounts only."""
    active = t.accounts.filter(is_true("is_active")).select("user_id")
    return (
        t.memberships.join(active, "user_id", "left_semi")
        .join(grant_catalog(t).select("role_id", "resource", "action"), "role_id", "inner")
        .select("user_id", "resource", "action")
        .distinct()
    )


def usable_sessions(t: AccessTables) -> DataFrame:
    """Per token, the active sessions whose owner account is active: the latest expiry and its owner.

    A token is valid at time `x` when some such session expires strictly after `x`, which is the
    latest expiry being after `x`. Grouping by token here places the sessions on the token
    partitioning that the join with the requests needs, so that join adds no shuffle of sessions.
    """
    active_owners = t.accounts.filter(is_true("is_active")).select("user_id")
    live = t.raw("auth_sessions").filter(is_true("is_active")).join(active_owners, "user_id", "left_semi")
    return live.groupBy("token").agg(
        F.max("expires_at").alias("latest_expiry"),
        F.max_by(F.struct("user_id", "session_id"), F.struct("expires_at", "session_id")).alias("owner"),
    ).select("token", "latest_expiry", F.col("owner.user_id").alias("owner_id"), F.col("owner.session_id").alias("owner_session_id"))


def check_tokens(tokens: DataFrame, t: AccessTables, as_of: datetime, token_col: str = "token") -> DataFrame:
    """Adds `is_valid` to each row: its token names an active session of an active owner that
    expires strictly after `as_of`. Never NULL; the token is matched verbatim."""
    sessions = usable_sessions(t)
    joined = tokens.join(
        sessions.withColumnRenamed("token", "_token"),
        F.col(token_col) == F.col("_token"),
        "left",
    )
    valid = is_true(F.col("latest_expiry") > F.lit(as_of))
    return joined.withColumn("is_valid", valid).drop("_token", "latest_expiry", "owner_id", "owner_session_id")


def authenticate(
    requests: DataFrame, t: AccessTables, token_col: str = "authorization", clock: str = "requested_at", sessions: DataFrame | None = None
) -> DataFrame:
    """Adds `auth_outcome` (missing_token, invalid_token, ok) and `auth_user_id` to each request, judged
    at the request's own clock. Requests without a token match no session; they are spread over the join by their
    time, so they form no hot key.

    `sessions` may pass `usable_sessions(t)` computed once, for callers that authenticate many batches.
    """
    token = F.col(token_col)
    present = token.isNotNull() & (token != "")
    sessions = (usable_sessions(t) if sessions is None else sessions).withColumnRenamed("token", "_token")
    candidates = requests.withColumn("_probe", F.when(present, token).otherwise(F.col(clock).cast("string")))
    joined = candidates.join(sessions, (F.col("_probe") == F.col("_token")) & present, "left")
    valid = is_true(F.col("latest_expiry") > F.col(clock))
    present = F.coalesce(present, F.lit(False))
    outcome = F.when(~present, MISSING_TOKEN).when(~valid, INVALID_TOKEN).otherwise(OK)
    return joined.withColumns(
        {
            "auth_outcome": outcome,
            "auth_user_id": F.when(valid & present, F.col("owner_id")),
            "auth_session_id": F.when(valid & present, F.col("owner_session_id")),
        }
    ).drop("_probe", "_token", "latest_expiry", "owner_id", "owner_session_id")


def has_permission(
    checks: DataFrame, t: AccessTables, user_col="user_id", resource_col="resource", action_col="action", pairs: DataFrame | None = None
) -> DataFrame:
    """Adds `allowed` to each (user, resource, action) row; one row out per row in, never NULL.

    `pairs` may pass `allowed_pairs(t)` computed once.
    """
    pairs = (allowed_pairs(t) if pairs is None else pairs).select(
        F.col("user_id").alias("_u"), F.col("resource").alias("_r"), F.col("action").alias("_a"), F.lit(True).alias("_hit")
    )
    cond = (F.col(user_col) == F.col("_u")) & (F.col(resource_col) == F.col("_r")) & (F.col(action_col) == F.col("_a"))
    return checks.join(pairs, cond, "left").withColumn("allowed", is_true("_hit")).drop("_u", "_r", "_a", "_hit")


def authorize(requests: DataFrame, t: AccessTables, sessions: DataFrame | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """Decides guarded requests: missing_token, invalid_token, forbidden or allowed.

    Expects the route columns of `with_routes`. The permission join matches on the owner and the needed pair. `sessions`
    and `pairs` may pass `usable_sessions(t)` and `allowed_pairs(t)` computed once.
    """
    authed = authenticate(requests, t, sessions=sessions)
    needs = (F.col("auth_outcome") == OK) & F.col("resource").isNotNull()
    # Requests that need no check ask for no permission, and are spread over the join by their time.
    probes = {"_check_user": F.when(needs, F.col("auth_user_id")).otherwise(F.xxhash64("requested_at")), "_check_resource": F.when(needs, F.col("resource"))}
    checked = has_permission(authed.withColumns(probes), t, user_col="_check_user", resource_col="_check_resource", pairs=pairs)
    outcome = (
        F.when(F.col("auth_outcome") != OK, F.col("auth_outcome"))
        .when(F.col("resource").isNotNull() & ~F.col("allowed"), FORBIDDEN)
        .otherwise(ALLOWED)
    )
    return checked.withColumn("outcome", outcome).drop("_check_user", "_check_resource", "allowed")


def guarded_requests(t: AccessTables) -> DataFrame:
    return t.requests_to(*R.GUARDED_ROUTES)


def authorize_requests(t: AccessTables) -> DataFrame:
    """Every guarded request with its outcome, the owner when authenticated and the needed permission."""
    return authorize(guarded_requests(t), t).select(
        "request_id", "outcome", F.col("auth_user_id").alias("user_id"), "resource", "action"
    )


def authenticate_requests(t: AccessTables) -> DataFrame:
    """Every guarded request with its authentication outcome and the owner's identity."""
    authed = authenticate(guarded_requests(t), t)
    owners = t.accounts.select(
        F.col("user_id").alias("auth_user_id"), "email", "last_name", "first_name", "is_active"
    )
    return authed.select("request_id", "auth_outcome", "auth_user_id").join(owners, "auth_user_id", "left").select(
        "request_id",
        F.col("auth_outcome").alias("outcome"),
        F.col("auth_user_id").alias("user_id"),
        "email",
        "last_name",
        "first_name",
        "is_active",
    )


def validate_tokens_as_of(t: AccessTables, as_of: datetime) -> DataFrame:
    """Each distinct presented token and whether it is valid at `as_of`."""
    tokens = t.raw("http_requests").select(F.col("authorization").alias("token")).filter(F.col("token").isNotNull()).distinct()
    return check_tokens(tokens, t, as_of).select("token", "is_valid")


def check_permissions(t: AccessTables) -> DataFrame:
    """Every account crossed with every catalog (resource, action), with `allowed`.

    The catalog side is a fixed, small table, broadcast behind its size check, so the product is
    linear in the number of accounts.
    """
    pairs = broadcast_if_small(t.permission_catalog.select("resource", "action").distinct())
    grid = t.accounts.select("user_id").crossJoin(pairs)
    return has_permission(grid, t).select("user_id", "resource", "action", "allowed")


# ---- Reference SQL (DuckDB over the raw tables as views) -----------------------------------------

# Guarded requests with their route template and the permission the route needs.
GUARDED_REQUESTS_SQL = """
req AS (SELECT DISTINCT * FROM http_requests),
routed AS (
  SELECT *, CASE
    WHEN method = 'POST' AND split_part(path, '?', 1) = '/api/auth/logout' THEN 'POST /api/auth/logout'
    WHEN method = 'GET' AND split_part(path, '?', 1) = '/api/auth/profile' THEN 'GET /api/auth/profile'
    WHEN method = 'GET' AND split_part(path, '?', 1) = '/api/auth/logs' THEN 'GET /api/auth/logs'
    WHEN method = 'GET' AND split_part(path, '?', 1) = '/api/users' THEN 'GET /api/users'
    WHEN method = 'GET' AND regexp_matches(split_part(path, '?', 1), '^/api/users/[^/]+/permissions$') THEN 'GET /api/users/{id}/permissions'
    WHEN method = 'GET' AND regexp_matches(split_part(path, '?', 1), '^/api/users/[^/]+$') THEN 'GET /api/users/{id}'
    WHEN method = 'PUT' AND regexp_matches(split_part(path, '?', 1), '^/api/users/[^/]+$') THEN 'PUT /api/users/{id}'
    WHEN method = 'DELETE' AND regexp_matches(split_part(path, '?', 1), '^/api/users/[^/]+$') THEN 'DELETE /api/users/{id}'
  END AS route
  FROM req),
guarded AS (
  SELECT *,
    CASE WHEN route IN ('GET /api/users', 'GET /api/users/{id}', 'PUT /api/users/{id}', 'DELETE /api/users/{id}') THEN 'users' END AS resource,
    CASE WHEN route IN ('GET /api/users', 'GET /api/users/{id}') THEN 'read'
         WHEN route = 'PUT /api/users/{id}' THEN 'write'
         WHEN route = 'DELETE /api/users/{id}' THEN 'delete' END AS action
  FROM routed WHERE route IS NOT NULL),
acc AS (SELECT DISTINCT * FROM accounts),
sess AS (SELECT DISTINCT * FROM auth_sessions),
authed AS (
  SELECT g.*,
    CASE WHEN g."authorization" IS NULL OR g."authorization" = '' THEN 'missing_token'
         WHEN v.user_id IS NULL THEN 'invalid_token' ELSE 'ok' END AS auth_outcome,
    CASE WHEN g."authorization" <> '' THEN v.user_id END AS auth_user_id
  FROM guarded g
  LEFT JOIN LATERAL (
    SELECT min(s.user_id) AS user_id FROM sess s JOIN acc a ON a.user_id = s.user_id
    WHERE s.token = g."authorization" AND s.is_active AND s.expires_at > g.requested_at AND a.is_active
  ) v ON true),
allowed AS (
  SELECT DISTINCT m.user_id, p.resource, p.action
  FROM account_roles m
  JOIN acc a ON a.user_id = m.user_id AND a.is_active
  JOIN role_grants g ON g.role_id = m.role_id
  JOIN permission_catalog p ON p.permission_id = g.permission_id),
decided AS (
  SELECT h.*,
    CASE WHEN h.auth_outcome <> 'ok' THEN h.auth_outcome
         WHEN h.resource IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM allowed x WHERE x.user_id = h.auth_user_id AND x.resource = h.resource AND x.action = h.action)
         THEN 'forbidden' ELSE 'allowed' END AS outcome
  FROM authed h)
"""

AUTHORIZE_REQUESTS_SQL = "WITH " + GUARDED_REQUESTS_SQL + """
SELECT request_id, outcome, auth_user_id AS user_id, resource, action FROM decided
"""

AUTHENTICATE_REQUESTS_SQL = "WITH " + GUARDED_REQUESTS_SQL + """
SELECT h.request_id, h.auth_outcome AS outcome, h.auth_user_id AS user_id,
       a.email, a.last_name, a.first_name, a.is_active
FROM authed h LEFT JOIN acc a ON a.user_id = h.auth_user_id
"""

VALIDATE_TOKENS_AS_OF_SQL = """
WITH acc AS (SELECT DISTINCT * FROM accounts),
     sess AS (SELECT DISTINCT * FROM auth_sessions),
     tokens AS (SELECT DISTINCT "authorization" AS token FROM http_requests WHERE "authorization" IS NOT NULL)
SELECT t.token, EXISTS (
  SELECT 1 FROM sess s JOIN acc a ON a.user_id = s.user_id
  WHERE s.token = t.token AND s.is_active AND s.expires_at > TIMESTAMP '2025-03-31 12:00:00' AND a.is_active
) AS is_valid
FROM tokens t
"""

CHECK_PERMISSIONS_SQL = """
WITH acc AS (SELECT DISTINCT * FROM accounts),
     pairs AS (SELECT DISTINCT resource, action FROM permission_catalog),
     allowed AS (
       SELECT DISTINCT m.user_id, p.resource, p.action
       FROM account_roles m
       JOIN acc a ON a.user_id = m.user_id AND a.is_active
       JOIN role_grants g ON g.role_id = m.role_id
       JOIN permission_catalog p ON p.permission_id = g.permission_id)
SELECT a.user_id, p.resource, p.action, (x.user_id IS NOT NULL) AS allowed
FROM (SELECT DISTINCT user_id FROM acc) a CROSS JOIN pairs p
LEFT JOIN allowed x ON x.user_id = a.user_id AND x.resource = p.resource AND x.action = p.action
"""

REQUEST_OUTCOMES_DAILY_SQL = "WITH " + GUARDED_REQUESTS_SQL + """
SELECT CAST(requested_at AS DATE) AS day, route, outcome, count(DISTINCT request_id)::BIGINT AS requests
FROM decided GROUP BY ALL
"""
