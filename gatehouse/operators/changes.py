"""Batch changes: registrations, logins, logouts, updates, deletions and catalog edits.

Each operator is a pure function from a batch of requests and a snapshot to one outcome row per
request plus the changed tables. Requests are taken in (requested_at, request_id) order. Where a
request must see the effect of earlier requests of the same batch (an e-mail claimed, a session
closed, an account deleted), the first winning request per key is found with one aggregate per
key (a partial aggregate, so a hot key is pre-reduced in every task) and joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse import schema as S
from gatehouse.functions.scrypt import is_scrypt_hash
from gatehouse.functions.text import char_length, email_is_valid, integer_value, is_blank, is_integer_text, leading_integer
from gatehouse.operators import access as A
from gatehouse.operators.credentials import hash_credentials, verify_credentials
from gatehouse.operators.ids import assign_ids, high_water_mark
from gatehouse.operators.joins import broadcast_if_small, join_spread
from gatehouse.operators.reports import lookup_by_email
from gatehouse.session import checkpointed
from gatehouse.sources import requests as R
from gatehouse.sources.tables import AccessTables

ORDER = ["requested_at", "request_id"]


def order_key() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


@dataclass
class BatchResult:
    """Outcomes of a batch and the tables it changed (only those)."""

    outcomes: DataFrame
    tables: dict[str, DataFrame]


# ---- Defaults and required fields ----------------------------------------------------------------

# Column defaults of the accounts table: an absent flag is true, absent times are the clock.
ACCOUNT_DEFAULTS = {"is_active": "true", "created_at": "clock", "updated_at": "clock"}


def apply_defaults(df: DataFrame, defaults: dict[str, str] = ACCOUNT_DEFAULTS, clock: str = "requested_at") -> DataFrame:
    """Adds each defaulted column the frame does not have. A column that is present, even holding
    NULL, is kept as it is: a default applies to an absent column, never to an explicit NULL."""
    fills = {}
    for column, default in defaults.items():
        if column in df.columns:
            continue
        fills[column] = F.col(clock) if default == "clock" else F.lit(default == "true")
    return df.withColumns(fills)


def signup_rows(t: AccessTables) -> DataFrame:
    """Register requests with parsed bodies."""
    return R.with_body(t.requests_to(R.REGISTER))


def apply_column_defaults(t: AccessTables) -> DataFrame:
    """New account rows built from register bodies, defaults filled."""
    rows = signup_rows(t).filter(~F.col("malformed")).select("request_id", "requested_at", "email", "last_name", "first_name")
    return apply_defaults(rows).select("request_id", "email", "last_name", "first_name", "is_active", "created_at", "updated_at")


def check_required(batch: DataFrame, cols=("email", "password")) -> DataFrame:
    """Adds `missing_<col>` flags: the field is absent, null, not a string, or empty. Nothing is trimmed."""
    return batch.withColumns({f"missing_{c}": is_blank(c) for c in cols})


def check_required_fields(t: AccessTables) -> DataFrame:
    rows = R.with_body(t.requests_to(R.REGISTER, R.LOGIN)).filter(~F.col("malformed"))
    flagged = check_required(rows).filter(F.col("missing_email") | F.col("missing_password"))
    route = F.when(F.col("route") == R.REGISTER, "register").otherwise("login")
    return flagged.select("request_id", route.alias("route"), "missing_email", "missing_password")


def assign_new_ids(t: AccessTables) -> DataFrame:
    """Journal ids for the complete login requests, above the journal's high-water mark."""
    rows = check_required(R.with_body(t.requests_to(R.LOGIN)).filter(~F.col("malformed")))
    complete = rows.filter(~F.col("missing_email") & ~F.col("missing_password")).select(*ORDER)
    start = high_water_mark(t.raw("login_journal"), "log_id")
    return assign_ids(complete, ORDER, start, "log_id").select("request_id", "log_id")


# ---- Registration --------------------------------------------------------------------------------


def valid_signup(email: Column, last_name: Column, first_name: Column) -> Column:
    long_name = F.coalesce(char_length(last_name) > 100, F.lit(False)) | F.coalesce(char_length(first_name) > 100, F.lit(False))
    return email_is_valid(email) & (char_length(email) <= 255) & ~long_name


def register_users(t: AccessTables, cost: dict | None = None) -> BatchResult:
    """Decides sign-ups and builds the new accounts and default-role memberships.

    Outcomes, first that applies: malformed_body, missing_field, duplicate_email (an existing
    address, or one created earlier in the batch), invalid (format or length), created. An invalid
    request does not claim its address; the first valid one does.
    """
    rows = check_required(signup_rows(t))
    complete = ~F.col("malformed") & ~F.col("missing_email") & ~F.col("missing_password")
    rows = rows.withColumns({"_complete": complete, "_valid": complete & F.coalesce(valid_signup(F.col("email"), F.col("last_name"), F.col("first_name")), F.lit(False))})
    existing = t.accounts.filter(F.col("email").isNotNull()).select(F.col("email").alias("_e")).distinct().withColumn("_taken", F.lit(True))
    claims = (
        rows.filter("_valid")
        .groupBy("email")
        .agg(F.min(order_key()).alias("_first"))
        .withColumnRenamed("email", "_ce")
    )
    judged = (
        rows.join(existing, F.col("email") == F.col("_e"), "left")
        .join(claims, F.col("email") == F.col("_ce"), "left")
    )
    outcome = (
        F.when(F.col("malformed"), "malformed_body")
        .when(~F.col("_complete"), "missing_field")
        .when(F.col("_taken").isNotNull(), "duplicate_email")
        .when(F.col("_first").isNotNull() & (order_key() > F.col("_first")), "duplicate_email")
        .when(~F.col("_valid"), "invalid")
        .otherwise("created")
    )
    judged = judged.withColumn("outcome", outcome).drop("_e", "_taken", "_ce", "_first")
    start = high_water_mark(t.raw("accounts"), "user_id")
    # Numbering stores its rows, so it gets no passwords: they come from the log again, to be hashed.
    accepted = judged.filter(F.col("outcome") == "created")
    numbered = assign_ids(accepted.select(*ORDER), ORDER, start, "user_id").select("request_id", "user_id")
    created = accepted.join(numbered, "request_id")
    outcomes = judged.select("request_id", "outcome").join(numbered, "request_id", "left")
    new_accounts = hash_credentials(created.select("user_id", "requested_at", "request_id", "email", "password", "last_name", "first_name"), cost=cost)
    new_accounts = apply_defaults(new_accounts).select(*S.ACCOUNTS.fieldNames())
    roles = assign_default_role(created.select("user_id", "requested_at"), t)
    return BatchResult(
        outcomes,
        {
            "accounts": t.accounts.unionByName(new_accounts),
            "account_roles": t.deduplicated("account_roles").unionByName(roles),
        },
    )


def assign_default_role(new_users: DataFrame, t: AccessTables, role: str = S.DEFAULT_ROLE) -> DataFrame:
    """One membership in the named role per new account, none when the role does not exist."""
    role_row = broadcast_if_small(t.role_catalog.filter(F.col("role_name") == role).select("role_id"))
    return new_users.crossJoin(role_row).select("user_id", "role_id", F.col("requested_at").alias("assigned_at"))


# ---- Login ---------------------------------------------------------------------------------------


def login_rows(t: AccessTables) -> DataFrame:
    return check_required(R.with_body(t.requests_to(R.LOGIN)))


def login_accounts(accounts: DataFrame) -> DataFrame:
    """(_account_email, user_id, password_hash, _active): the account that a login with each address reaches, the lowest id."""
    row = F.struct("user_id", "password_hash", A.is_true("is_active").alias("_active"))
    return accounts.filter(F.col("email").isNotNull()).groupBy(F.col("email").alias("_account_email")).agg(F.min_by(row, "user_id").alias("a")).select("_account_email", "a.*")


def classify_logins(t: AccessTables, accounts: DataFrame | None = None) -> DataFrame:
    """Every login request with `outcome`, the matched `user_id` and the attempted address.

    Outcomes, first that applies: malformed_body, missing_field, invalid (address over 255
    characters), unknown_email, account_disabled (false or NULL), invalid (hash not checkable),
    wrong_password, login_ok. Only attempts against an active account with a checkable hash are
    hashed. The log is read once and joined once, however many logins one address has.
    `accounts` may pass `login_accounts(t.accounts)` computed once.
    """
    rows = login_rows(t)
    fault = (
        F.when(F.col("malformed"), "malformed_body")
        .when(F.col("missing_email") | F.col("missing_password"), "missing_field")
        .when(char_length("email") > 255, "invalid")
    )
    rows = rows.select("request_id", "requested_at", "email", "password", fault.alias("fault"), F.when(fault.isNull(), F.col("email")).alias("_email"))
    matched = join_spread(rows, login_accounts(t.accounts) if accounts is None else accounts, "_email", "_account_email", spread_by="request_id")
    checkable = F.col("user_id").isNotNull() & F.col("_active") & is_scrypt_hash("password_hash")
    to_verify = matched.withColumns({c: F.when(checkable, F.col(c)) for c in ("password", "password_hash")})
    outcome = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("user_id").isNull(), "unknown_email")
        .when(~F.col("_active"), "account_disabled")
        .when(F.col("password_ok").isNull(), "invalid")
        .otherwise(F.when(F.col("password_ok"), "login_ok").otherwise("wrong_password"))
    )
    return verify_credentials(to_verify).select("request_id", outcome.alias("outcome"), "user_id", "requested_at", "email")


def verify_passwords(t: AccessTables) -> DataFrame:
    """password_ok of complete login requests against an active account (lowest id per address)."""
    rows = login_rows(t).filter(~F.col("malformed") & ~F.col("missing_email") & ~F.col("missing_password"))
    matched = lookup_by_email(rows, t.accounts, "email").filter(F.col("user_id").isNotNull()).drop("matches")
    accounts = t.accounts.filter(A.is_true("is_active")).select(F.col("user_id").alias("_uid"), "password_hash")
    active = matched.join(accounts, F.col("user_id") == F.col("_uid"), "inner")
    return verify_credentials(active.select("request_id", "user_id", "password", "password_hash")).select("request_id", "user_id", "password_ok")


def hash_passwords(t: AccessTables, cost: dict | None = None) -> DataFrame:
    """Hashes of the sign-up passwords; the plaintext is dropped."""
    rows = signup_rows(t).filter(~F.col("malformed") & ~is_blank("password"))
    return hash_credentials(rows.select("request_id", "password"), cost=cost).select("request_id", "password_hash")


JOURNALED = ("unknown_email", "account_disabled", "wrong_password", "login_ok")


def random_token() -> Column:
    """A random UUID per row and per evaluation: results holding it are written once before reuse."""
    return F.expr("reflect('java.util.UUID', 'randomUUID')")


def issue_sessions(classified: DataFrame, t: AccessTables, ttl_hours: int = S.SESSION_TTL_HOURS, start: int | None = None) -> DataFrame:
    """One active session per login_ok, expiring `ttl_hours` after the request.

    Ids continue above `start`, by default the highest stored session id.
    """
    ok = classified.filter(F.col("outcome") == "login_ok").select("request_id", "requested_at", "user_id")
    start = high_water_mark(t.raw("auth_sessions"), "session_id") if start is None else start
    numbered = assign_ids(ok, ORDER, start, "session_id")
    return numbered.select(
        "session_id",
        "user_id",
        random_token().alias("token"),
        F.col("requested_at").alias("created_at"),
        (F.col("requested_at") + F.expr(f"INTERVAL {ttl_hours} HOURS")).alias("expires_at"),
        F.lit(True).alias("is_active"),
    )


def record_logins(classified: DataFrame, t: AccessTables, start: int | None = None) -> DataFrame:
    """One journal row per judged attempt (not for malformed, missing or invalid requests).

    Ids continue above `start`, by default the highest stored log id.
    """
    judged = classified.filter(F.col("outcome").isin(*JOURNALED)).select("request_id", "requested_at", "user_id", "email", "outcome")
    start = high_water_mark(t.raw("login_journal"), "log_id") if start is None else start
    numbered = assign_ids(judged, ORDER, start, "log_id")
    return numbered.select(
        "log_id",
        F.when(F.col("outcome") != "unknown_email", F.col("user_id")).alias("user_id"),
        F.col("email").alias("attempted_email"),
        F.col("requested_at").alias("logged_at"),
        F.lit(None).cast("string").alias("ip_address"),
        F.lit(None).cast("string").alias("user_agent"),
        (F.col("outcome") == "login_ok").alias("success"),
        F.col("outcome").alias("message"),
    )


def process_logins(t: AccessTables) -> BatchResult:
    """Judges logins, issues sessions for the successful ones and journals every judged attempt.

    The classification is checkpointed: sessions, journal rows and outcomes all read it, and the
    password check is the expensive step.
    """
    classified = checkpointed(classify_logins(t))
    sessions = issue_sessions(classified, t)
    journal = record_logins(classified, t)
    return BatchResult(
        classified.select("request_id", "outcome", "user_id"),
        {
            "auth_sessions": t.auth_sessions.unionByName(sessions),
            "login_journal": t.login_journal.unionByName(journal),
        },
    )


# ---- Logout --------------------------------------------------------------------------------------


def logout_sessions(t: AccessTables) -> BatchResult:
    """Closes the session of each valid token, first request per token only, and journals it."""
    rows = t.requests_to(R.LOGOUT)
    authed = A.authenticate(rows, t)
    ok = authed.filter(F.col("auth_outcome") == A.OK)
    first = ok.groupBy("authorization").agg(F.min(order_key()).alias("_first")).withColumnRenamed("authorization", "_tok")
    judged = authed.join(first, F.col("authorization") == F.col("_tok"), "left")
    is_first = (F.col("auth_outcome") == A.OK) & (order_key() == F.col("_first"))
    outcome = F.when(F.col("auth_outcome") != A.OK, F.col("auth_outcome")).when(is_first, "logout").otherwise(A.INVALID_TOKEN)
    judged = judged.withColumn("outcome", outcome).withColumns(
        {
            "user_id": F.when(F.col("outcome") == "logout", F.col("auth_user_id")),
            "session_id": F.when(F.col("outcome") == "logout", F.col("auth_session_id")),
        }
    ).drop("_tok", "_first")
    judged = checkpointed(judged)
    closed = judged.filter(F.col("outcome") == "logout")
    tokens = closed.select(F.col("authorization").alias("_closed")).distinct()
    sessions = t.auth_sessions.join(tokens, F.col("token") == F.col("_closed"), "left").withColumn(
        "is_active", F.when(F.col("_closed").isNotNull(), F.lit(False)).otherwise(F.col("is_active"))
    ).drop("_closed")
    owners = t.accounts.select(F.col("user_id").alias("_owner"), F.col("email").alias("_email"))
    logged = closed.join(owners, F.col("user_id") == F.col("_owner"), "left")
    start = high_water_mark(t.raw("login_journal"), "log_id")
    journal = assign_ids(logged.select(*ORDER, "user_id", "_email"), ORDER, start, "log_id").select(
        "log_id",
        "user_id",
        F.col("_email").alias("attempted_email"),
        F.col("requested_at").alias("logged_at"),
        F.lit(None).cast("string").alias("ip_address"),
        F.lit(None).cast("string").alias("user_agent"),
        F.lit(True).alias("success"),
        F.lit("logout").alias("message"),
    )
    return BatchResult(
        judged.select("request_id", "outcome", "user_id", "session_id"),
        {"auth_sessions": sessions, "login_journal": t.login_journal.unionByName(journal)},
    )


# ---- Update --------------------------------------------------------------------------------------


def _flag_ok(kind: Column, text: Column) -> Column:
    """actif may be a JSON boolean, null, absent, or the text true or false in any case."""
    return kind.isNull() | kind.isin("BOOLEAN", "VOID") | ((kind == "STRING") & text.isin("true", "false"))


def update_users(t: AccessTables) -> BatchResult:
    """Overwrites names and the active flag; an omitted field becomes NULL. Last valid request per
    account wins and sets `updated_at` to its time."""
    rows = R.with_body(t.requests_to(R.USER_UPDATE))
    decided = A.authorize(rows, t)
    long_name = F.coalesce(char_length("last_name") > 100, F.lit(False)) | F.coalesce(char_length("first_name") > 100, F.lit(False))
    bad = ~is_integer_text("id_text") | long_name | ~_flag_ok(F.col("actif_kind"), F.col("actif_text"))
    target = integer_value("id_text")
    known = t.accounts.select(F.col("user_id").alias("_known")).withColumn("_exists", F.lit(True))
    judged = decided.withColumn("_target", target).join(known, F.col("_target") == F.col("_known"), "left")
    outcome = (
        F.when(F.col("outcome") != A.ALLOWED, F.col("outcome"))
        .when(F.col("malformed"), "malformed_body")
        .when(bad, "invalid")
        .when(F.col("_exists").isNull(), "not_found")
        .otherwise("updated")
    )
    # Outcomes and the new account rows both read the decisions: decide once.
    judged = checkpointed(judged.withColumn("outcome", outcome))
    done = F.col("outcome") == "updated"
    outcomes = judged.select(
        "request_id",
        "outcome",
        F.when(is_integer_text("id_text"), F.col("_target")).alias("user_id"),
        F.when(done, F.col("last_name")).alias("last_name"),
        F.when(done, F.col("first_name")).alias("first_name"),
        F.when(done, F.col("is_active")).alias("is_active"),
    )
    latest = (
        judged.filter(done)
        .groupBy(F.col("_target").alias("_uid"))
        .agg(F.max_by(F.struct("last_name", "first_name", "is_active", "requested_at"), order_key()).alias("_new"))
    )
    merged = t.accounts.join(latest, F.col("user_id") == F.col("_uid"), "left")
    hit = F.col("_uid").isNotNull()
    accounts = merged.withColumns(
        {
            "last_name": F.when(hit, F.col("_new.last_name")).otherwise(F.col("last_name")),
            "first_name": F.when(hit, F.col("_new.first_name")).otherwise(F.col("first_name")),
            "is_active": F.when(hit, F.col("_new.is_active")).otherwise(F.col("is_active")),
            "updated_at": F.when(hit, F.col("_new.requested_at")).otherwise(F.col("updated_at")),
        }
    ).select(*S.ACCOUNTS.fieldNames())
    return BatchResult(outcomes, {"accounts": accounts})


# ---- Delete --------------------------------------------------------------------------------------


def delete_users(t: AccessTables) -> BatchResult:
    """Removes accounts; their memberships and sessions go with them and their journal rows are
    kept with user_id set to NULL. Authorization is judged on the snapshot before the batch."""
    rows = t.requests_to(R.USER_DELETE)
    decided = A.authorize(rows, t)
    target = integer_value("id_text")
    known = t.accounts.select(F.col("user_id").alias("_known"), F.col("email").alias("_email"), F.col("last_name").alias("_last"), F.col("first_name").alias("_first_name"))
    judged = decided.withColumn("_target", target).join(known, F.col("_target") == F.col("_known"), "left")
    pre = (
        F.when(F.col("outcome") != A.ALLOWED, F.col("outcome"))
        .when(F.coalesce(leading_integer("id_text") == F.col("auth_user_id"), F.lit(False)), "self_delete")
        .when(~is_integer_text("id_text"), "invalid")
        .when(F.col("_known").isNull(), "not_found")
    )
    judged = judged.withColumn("_pre", pre)
    first = (
        judged.filter(F.col("_pre").isNull())
        .groupBy(F.col("_target").alias("_t"))
        .agg(F.min(order_key()).alias("_firstreq"))
    )
    judged = judged.join(first, F.col("_target") == F.col("_t"), "left")
    outcome = F.coalesce(F.col("_pre"), F.when(order_key() == F.col("_firstreq"), "deleted").otherwise("not_found"))
    # Outcomes and the four changed tables all read the decisions: decide once.
    judged = checkpointed(judged.withColumn("outcome", outcome))
    gone = F.col("outcome") == "deleted"
    outcomes = judged.select(
        "request_id",
        "outcome",
        F.when(gone, F.col("_target")).alias("user_id"),
        F.when(gone, F.col("_email")).alias("email"),
        F.when(gone, F.col("_last")).alias("last_name"),
        F.when(gone, F.col("_first_name")).alias("first_name"),
    )
    removed = judged.filter(gone).select(F.col("_target").alias("user_id")).distinct()
    return BatchResult(outcomes, cascade_user_delete(removed, t))


def cascade_user_delete(ids: DataFrame, t: AccessTables) -> dict[str, DataFrame]:
    """Removes the accounts, their memberships and sessions; detaches their journal rows."""
    return {
        "accounts": t.accounts.join(ids, "user_id", "left_anti"),
        "account_roles": t.deduplicated("account_roles").join(ids, "user_id", "left_anti"),
        "auth_sessions": t.auth_sessions.join(ids, "user_id", "left_anti"),
        "login_journal": detach_user_logs(ids, t.login_journal),
    }


def detach_user_logs(ids: DataFrame, journal: DataFrame) -> DataFrame:
    """Keeps the journal rows of removed accounts with user_id NULL; the attempted address stays."""
    gone = ids.select(F.col("user_id").alias("_gone")).withColumn("_hit", F.lit(True))
    return (
        journal.join(gone, F.col("user_id") == F.col("_gone"), "left")
        .withColumn("user_id", F.when(F.col("_hit").isNull(), F.col("user_id")))
        .select(*S.LOGIN_JOURNAL.fieldNames())
    )


# ---- Catalog -------------------------------------------------------------------------------------


def expand_grants(rules: DataFrame, roles: DataFrame, permissions: DataFrame) -> DataFrame:
    """(rule_id, role_id, permission_id) of each rule: a named permission, or all of them when the
    permission name is NULL. Names match exactly; a rule matching nothing yields no row."""
    named = rules.filter(F.col("permission_name").isNotNull()).join(
        roles.select("role_id", "role_name"), "role_name", "inner"
    ).join(permissions.select("permission_id", "permission_name"), "permission_name", "inner")
    every = (
        rules.filter(F.col("permission_name").isNull())
        .join(roles.select("role_id", "role_name"), "role_name", "inner")
        .crossJoin(broadcast_if_small(permissions.select("permission_id")))
    )
    cols = ["rule_id", "role_id", "permission_id"]
    return named.select(*cols).unionByName(every.select(*cols))


def apply_grant_rules(t: AccessTables) -> BatchResult:
    """New (role_id, permission_id) pairs from the pending rules, merged into role_grants; the
    rules that matched nothing are reported in `unmatched_rules`."""
    expanded = expand_grants(t.grant_rules, t.role_catalog, t.permission_catalog)
    pairs = expanded.select("role_id", "permission_id").distinct()
    new = pairs.join(t.role_grants, ["role_id", "permission_id"], "left_anti")
    merged = t.role_grants.unionByName(new)
    unmatched = t.grant_rules.join(expanded.select("rule_id").distinct(), "rule_id", "left_anti")
    return BatchResult(new, {"role_grants": merged, "unmatched_rules": unmatched})


def cascade_catalog_delete(t: AccessTables, role_names=("Admin", "guest"), permission_names=("read_Users",)) -> BatchResult:
    """Deletes named roles and permissions with every membership and grant referring to them."""
    roles = t.raw("role_catalog")
    perms = t.raw("permission_catalog")
    role_ids = roles.filter(F.col("role_name").isin(*role_names)).select(F.col("role_id").alias("_rid")).distinct()
    perm_ids = perms.filter(F.col("permission_name").isin(*permission_names)).select(F.col("permission_id").alias("_pid")).distinct()
    role_ids, perm_ids = broadcast_if_small(role_ids), broadcast_if_small(perm_ids)
    grants = t.raw("role_grants")
    members = t.raw("account_roles")
    g_flag = (
        grants.join(role_ids, F.col("role_id") == F.col("_rid"), "left")
        .join(perm_ids, F.col("permission_id") == F.col("_pid"), "left")
        .withColumn("_gone", F.col("_rid").isNotNull() | F.col("_pid").isNotNull())
    )
    m_flag = members.join(role_ids, F.col("role_id") == F.col("_rid"), "left").withColumn("_gone", F.col("_rid").isNotNull())
    r_flag = roles.withColumn("_gone", F.col("role_name").isin(*role_names))
    p_flag = perms.withColumn("_gone", F.col("permission_name").isin(*permission_names))

    def removed(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count_if("_gone").cast("bigint").alias("rows_removed")).select(F.lit(name).alias("table_name"), "rows_removed")

    report = (
        removed("role_catalog", r_flag)
        .unionByName(removed("permission_catalog", p_flag))
        .unionByName(removed("account_roles", m_flag))
        .unionByName(removed("role_grants", g_flag))
    )
    kept = {
        "role_catalog": r_flag.filter(~F.col("_gone")).select(*S.ROLE_CATALOG.fieldNames()),
        "permission_catalog": p_flag.filter(~F.col("_gone")).select(*S.PERMISSION_CATALOG.fieldNames()),
        "account_roles": m_flag.filter(~F.col("_gone")).select(*S.ACCOUNT_ROLES.fieldNames()),
        "role_grants": g_flag.filter(~F.col("_gone")).select(*S.ROLE_GRANTS.fieldNames()),
    }
    return BatchResult(report, kept)
