"""Looking into logins: runs of failures, guessed passwords, sprayed passwords, lost sessions and unused rights.

The journal is the largest table and a monitoring account or a busy client may own a large part of it. Each account's or
address's rows are therefore worked on in slices of an hour, and only what crosses a slice's border is put together afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.operators.access import ALLOWED, GUARDED_REQUESTS_SQL, account_permissions, authorize, guarded_requests, is_true
from gatehouse.sources import requests as R
from gatehouse.sources.tables import AccessTables

WINDOW = "INTERVAL 24 HOURS"


def hour_of(column: str) -> Column:
    return F.date_trunc("hour", F.col(column))


# ---- Runs of failed logins -----------------------------------------------------------------------


def failure_runs(journal: DataFrame) -> DataFrame:
    """Each account's runs of consecutive failed logins: `user_id`, `first_log_id`, `failures`, `started_at`, `last_failed_at`,
    `ended_by` and `ended_at` (log id and time of the success that ended the run, NULL while it is open).

    Rows without an account and logouts are no attempts. An account's rows follow each other by `logged_at`, ties by `log_id`.

    Within an hour the successes cut an account's rows into pieces: failures and the success after them. Only an hour's first
    piece can continue an earlier run and only its last can go on, so at most two pieces an hour meet in the second step.
    """
    attempts = journal.filter(F.col("user_id").isNotNull() & ~F.col("message").eqNullSafe("logout")).select(
        "user_id", "logged_at", "log_id", is_true("success").alias("ok"), hour_of("logged_at").alias("slice")
    )
    before = Window.partitionBy("user_id", "slice").orderBy("logged_at", "log_id").rowsBetween(Window.unboundedPreceding, -1)
    row = F.struct("logged_at", "log_id")
    pieces = (
        attempts.withColumn("piece", F.coalesce(F.count_if("ok").over(before), F.lit(0)))
        .groupBy("user_id", "slice", "piece")
        .agg(
            F.count_if(~F.col("ok")).alias("failures"),
            F.min(F.when(~F.col("ok"), row)).alias("first"),
            F.max(F.when(~F.col("ok"), F.col("logged_at"))).alias("last"),
            F.max(F.when(F.col("ok"), row)).alias("end"),
        )
    )
    at_border = (F.col("piece") == 0) | F.col("end").isNull()
    earlier = Window.partitionBy("user_id").orderBy("slice", "piece").rowsBetween(Window.unboundedPreceding, -1)
    crossing = (
        pieces.filter(at_border)
        .withColumn("run", F.coalesce(F.count("end").over(earlier), F.lit(0)))
        .groupBy("user_id", "run")
        .agg(F.sum("failures").alias("failures"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("end").alias("end"))
        .drop("run")
    )
    runs = pieces.filter(~at_border).select(*crossing.columns).unionByName(crossing)
    return runs.filter(F.col("failures") > 0).select(
        "user_id",
        F.col("first.log_id").alias("first_log_id"),
        "failures",
        F.col("first.logged_at").alias("started_at"),
        F.col("last").alias("last_failed_at"),
        F.col("end.log_id").alias("ended_by"),
        F.col("end.logged_at").alias("ended_at"),
    )


def failed_login_runs(t: AccessTables) -> DataFrame:
    return failure_runs(t.login_journal).drop("ended_at")


def trace_guessed_logins(t: AccessTables) -> DataFrame:
    """The guarded requests made with a session whose login ended a run of failures, each with its outcome and its run.

    A login writes its journal row and its session at the same time, so account and time lead from one to the other. Only
    requests that carry such a session's token are authorized.
    """
    runs = failure_runs(t.login_journal).filter(F.col("ended_by").isNotNull())
    ends = runs.select(F.col("user_id").alias("run_user_id"), "first_log_id", "failures", "ended_at")
    sessions = t.auth_sessions.select("user_id", "created_at", F.col("token").alias("run_token"))
    same = (F.col("user_id") == F.col("run_user_id")) & (F.col("created_at") == F.col("ended_at"))
    tokens = ends.join(sessions, same).select("run_token", "run_user_id", "first_log_id", "failures").distinct()
    traced = guarded_requests(t).join(tokens, F.col("authorization") == F.col("run_token"))
    return authorize(traced, t).select(
        "request_id", "first_log_id", "failures", F.col("run_user_id").alias("user_id"), "requested_at", "method", "path", "outcome"
    )


# ---- One client, many accounts -------------------------------------------------------------------


def running_total(df: DataFrame, key: str, order: str, value: str, slice_: Column) -> DataFrame:
    """Adds `total`, the sum of `value` over the key's rows up to this one by `order`, which is unique within a key.

    Every slice is summed by itself; the slices' totals, of which a key has few, give each its start.
    """
    sliced = df.withColumn("_slice", slice_)
    within = Window.partitionBy(key, "_slice").orderBy(order)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(key, "_slice").agg(F.sum(value).alias("_sum")).withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    return (
        sliced.withColumn("_within", F.sum(value).over(within))
        .join(starts.drop("_sum"), [key, "_slice"])
        .withColumn("total", F.col("_start") + F.col("_within"))
        .drop("_slice", "_within", "_start")
    )


def sprayed_addresses(failed: DataFrame) -> DataFrame:
    """For each `ip_address`, the most distinct `attempted_email` in any 24 hours, when the earliest such window starts, and its
    number of attempts.

    A window that starts at t holds an e-mail exactly if t lies in the 24 hours up to one of its attempts. So each e-mail
    covers some stretches of time, and the number of stretches over t is the number of e-mails. It grows only where a stretch
    begins, which a running total over the stretches' ends finds without looking at pairs of rows. Attempts on one e-mail
    within an hour cover one stretch, so they are put together first.
    """
    hours = failed.groupBy("ip_address", "attempted_email", hour_of("logged_at").alias("hour")).agg(
        F.min("logged_at").alias("first"), F.max("logged_at").alias("last")
    )
    same = Window.partitionBy("ip_address", "attempted_email").orderBy("hour")
    stretches = hours.select(
        "ip_address", F.greatest(F.lag("last").over(same), F.col("first") - F.expr(WINDOW)).alias("after"), F.col("last").alias("until")
    )
    # A window start counts from just after `after` up to and including `until`.
    steps = (
        stretches.select("ip_address", F.explode(F.array(F.struct(F.col("after").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))).alias("s"))
        .groupBy("ip_address", F.col("s.at").alias("at"))
        .agg(F.sum("s.step").alias("step"))
    )
    covered = running_total(steps, "ip_address", "at", "step", F.to_date("at"))
    best = covered.groupBy("ip_address").agg(F.max(F.col("total")).alias("emails_tried"), F.min_by("at", F.struct(-F.col("total"), F.col("at"))).alias("after"))
    rows = failed.select("ip_address", "logged_at")
    starts = rows.join(best, "ip_address").filter(F.col("logged_at") > F.col("after")).groupBy("ip_address", "emails_tried").agg(F.min("logged_at").alias("started_at"))
    inside = (F.col("logged_at") >= F.col("started_at")) & (F.col("logged_at") < F.col("started_at") + F.expr(WINDOW))
    return (
        rows.join(starts, "ip_address")
        .filter(inside)
        .groupBy("ip_address", "emails_tried", "started_at")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )


def password_spraying(t: AccessTables) -> DataFrame:
    return sprayed_addresses(t.filtered("login_journal", (F.col("success") == F.lit(False)) & F.col("ip_address").isNotNull()))


# ---- Sessions against the journal ----------------------------------------------------------------


def reconcile_sessions_with_journal(t: AccessTables) -> DataFrame:
    """Accounts and times at which the numbers of issued sessions and of journalled logins differ.

    Both tables are dealt out once, by account and time. Repeated rows share them, so they are dropped on the same partitions.
    """
    issued = t.raw("auth_sessions").select("user_id", F.col("created_at").alias("happened_at"), F.lit(True).alias("issued"), F.col("session_id").alias("id"))
    logins = t.raw("login_journal").filter((F.col("message") == "login_ok") & F.col("user_id").isNotNull()).select(
        "user_id", F.col("logged_at").alias("happened_at"), F.lit(False).alias("issued"), F.col("log_id").alias("id")
    )
    key = ["user_id", "happened_at"]
    once = issued.unionByName(logins).repartition(*key).distinct()
    counts = once.groupBy(*key).agg(F.count_if("issued").alias("sessions"), F.count_if(~F.col("issued")).alias("logins"))
    return counts.filter(F.col("sessions") != F.col("logins"))


# ---- Rights held and used ------------------------------------------------------------------------


def permission_usage(t: AccessTables) -> DataFrame:
    """The permissions that some route needs, for each account that holds them: how often its requests used them, and when last."""
    right = ["user_id", "resource", "action"]
    checked = [(F.col("resource") == resource) & (F.col("action") == action) for resource, action in sorted(set(R.ROUTE_PERMISSIONS.values()))]
    needed = checked[0]
    for condition in checked[1:]:
        needed = needed | condition
    held = account_permissions(t).filter(needed).select(*right).distinct()
    used = authorize(guarded_requests(t), t).filter((F.col("outcome") == ALLOWED) & F.col("resource").isNotNull())
    uses = used.groupBy(F.col("auth_user_id").alias("user_id"), "resource", "action").agg(
        F.count(F.lit(1)).alias("uses"), F.max("requested_at").alias("last_used_at")
    )
    return held.join(uses, right, "left").withColumn("uses", F.coalesce("uses", F.lit(0)))


# ---- Reference SQL (DuckDB over the raw tables as views) -----------------------------------------

RUNS_SQL = """
attempts AS (
  SELECT DISTINCT log_id, user_id, logged_at, success FROM login_journal
  WHERE user_id IS NOT NULL AND message IS DISTINCT FROM 'logout'),
placed AS (
  SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY user_id, success ORDER BY logged_at, log_id) AS island,
    lead(log_id) OVER w AS next_id
  FROM attempts WINDOW w AS (PARTITION BY user_id ORDER BY logged_at, log_id)),
runs AS (
  SELECT user_id, arg_min(log_id, (logged_at, log_id)) AS first_log_id, count(*)::BIGINT AS failures, min(logged_at) AS started_at,
    max(logged_at) AS last_failed_at, arg_max(coalesce(next_id, -1), (logged_at, log_id)) AS following
  FROM placed WHERE NOT success GROUP BY user_id, island)
"""

FAILED_LOGIN_RUNS_SQL = "WITH " + RUNS_SQL + """
SELECT user_id, first_log_id, failures, started_at, last_failed_at, nullif(following, -1) AS ended_by FROM runs
"""

TRACE_GUESSED_LOGINS_SQL = "WITH " + RUNS_SQL + "," + GUARDED_REQUESTS_SQL + """
SELECT DISTINCT d.request_id, r.first_log_id, r.failures, r.user_id, d.requested_at, d.method, d.path, d.outcome
FROM runs r
JOIN login_journal j ON j.log_id = r.following
JOIN auth_sessions s ON s.user_id = j.user_id AND s.created_at = j.logged_at
JOIN decided d ON d."authorization" = s.token
"""

PASSWORD_SPRAYING_SQL = """
WITH failed AS (
  SELECT DISTINCT log_id, ip_address, attempted_email, logged_at FROM login_journal WHERE NOT success AND ip_address IS NOT NULL),
windows AS (
  SELECT a.ip_address, a.logged_at AS started_at, count(DISTINCT b.attempted_email)::BIGINT AS emails_tried, count(DISTINCT b.log_id)::BIGINT AS attempts
  FROM failed a JOIN failed b ON b.ip_address = a.ip_address AND b.logged_at >= a.logged_at AND b.logged_at < a.logged_at + INTERVAL 24 HOURS
  GROUP BY a.ip_address, a.logged_at)
SELECT ip_address, emails_tried, started_at, attempts FROM windows
QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY emails_tried DESC, started_at) = 1
"""

RECONCILE_SESSIONS_WITH_JOURNAL_SQL = """
WITH s AS (
  SELECT user_id, created_at AS happened_at, count(DISTINCT session_id)::BIGINT AS sessions FROM auth_sessions GROUP BY ALL),
l AS (
  SELECT user_id, logged_at AS happened_at, count(DISTINCT log_id)::BIGINT AS logins FROM login_journal
  WHERE message = 'login_ok' AND user_id IS NOT NULL GROUP BY ALL)
SELECT user_id, happened_at, coalesce(sessions, 0), coalesce(logins, 0)
FROM s FULL JOIN l USING (user_id, happened_at) WHERE coalesce(sessions, 0) <> coalesce(logins, 0)
"""

PERMISSION_USAGE_SQL = "WITH " + GUARDED_REQUESTS_SQL + """,
held AS (
  SELECT DISTINCT m.user_id, p.resource, p.action
  FROM account_roles m JOIN acc a ON a.user_id = m.user_id
  JOIN role_grants g ON g.role_id = m.role_id JOIN permission_catalog p ON p.permission_id = g.permission_id
  WHERE p.resource = 'users' AND p.action IN ('read', 'write', 'delete'))
SELECT h.user_id, h.resource, h.action, count(DISTINCT d.request_id)::BIGINT AS uses, max(d.requested_at) AS last_used_at
FROM held h LEFT JOIN decided d
  ON d.outcome = 'allowed' AND d.auth_user_id = h.user_id AND d.resource = h.resource AND d.action = h.action
GROUP BY ALL
"""
