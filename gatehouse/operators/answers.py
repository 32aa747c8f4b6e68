"""Answers to the read routes of the API, for whole request logs at once.

Each answer is computed for the distinct parameters first (pages, ids) and joined back to the
requests, so a page or an account asked for by many requests is built once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse import schema as S
from gatehouse.functions.text import integer_value, is_integer_text
from gatehouse.operators import access as A
from gatehouse.operators import reports as Rep
from gatehouse.operators.access import account_permissions
from gatehouse.operators.ids import assign_ids
from gatehouse.sources import requests as R
from gatehouse.sources.tables import AccessTables


def allowed_requests(t: AccessTables, route: str) -> DataFrame:
    """Requests of one route whose authorization outcome is allowed."""
    decided = A.authorize(t.requests_to(route), t)
    return decided.filter(F.col("outcome") == A.ALLOWED).drop("outcome")


def id_positions(t: AccessTables) -> DataFrame:
    """(user_id, position): 1-based rank of every distinct account id, without a global window."""
    ids = t.accounts.select("user_id").distinct()
    return assign_ids(ids, ["user_id"], 0, "position")


def page_members(pages: DataFrame, positions: DataFrame) -> DataFrame:
    """(row_offset, page_size, user_ids) for each distinct page: the ids at positions
    row_offset + 1 to row_offset + page_size. Positions are clamped to the table's size, so a
    huge page size expands to at most the whole table."""
    total = positions.agg(F.count(F.lit(1)).alias("_n"))
    bounded = pages.crossJoin(F.broadcast(total)).withColumns(
        {
            "_lo": F.greatest(F.least("row_offset", "_n") + 1, F.lit(1)),
            "_hi": F.coalesce(F.least(F.try_add("row_offset", "page_size"), F.col("_n")), F.col("_n")),
        }
    )
    slots = bounded.filter(F.col("_lo") <= F.col("_hi")).select(
        "row_offset", "page_size", F.explode(F.sequence("_lo", "_hi")).alias("position")
    )
    members = slots.join(positions, "position", "inner").groupBy("row_offset", "page_size").agg(
        F.sort_array(F.collect_list("user_id")).alias("user_ids")
    )
    return pages.join(members, ["row_offset", "page_size"], "left").withColumn(
        "user_ids", F.coalesce("user_ids", F.array().cast("array<bigint>"))
    )


def answer_user_list_requests(t: AccessTables) -> DataFrame:
    rows = R.page_params(allowed_requests(t, R.USER_LIST))
    parsed = rows.withColumns(Rep.parse_page(F.col("page_raw"), F.col("limit_raw")))
    numbered = Rep.page_numbers(parsed, Rep.account_total(t))
    pages = numbered.filter(F.col("outcome") == "ok").select("row_offset", "page_size").distinct()
    members = page_members(pages, id_positions(t))
    out = numbered.join(members, ["row_offset", "page_size"], "left")
    return out.select(
        "request_id",
        "outcome",
        "page",
        "page_size",
        "row_offset",
        "total",
        "total_pages",
        F.when(F.col("outcome") == "ok", F.col("user_ids")).alias("user_ids"),
    )


def answer_user_detail_requests(t: AccessTables) -> DataFrame:
    rows = allowed_requests(t, R.USER_DETAIL).select("request_id", "id_text")
    keyed = rows.withColumns({"id_ok": is_integer_text("id_text"), "user_id": integer_value("id_text")})
    found = Rep.detail_columns(t, keyed.filter(F.col("user_id").isNotNull()))
    return Rep.resolve_details(keyed, found).select(
        "request_id", "outcome", "user_id", "email", "last_name", "first_name", "is_active", "created_at", "updated_at", "roles"
    )


def answer_permission_list_requests(t: AccessTables) -> DataFrame:
    rows = allowed_requests(t, R.USER_PERMISSIONS).select("request_id", "id_text")
    keyed = rows.withColumns({"id_ok": is_integer_text("id_text"), "user_id": integer_value("id_text")})
    wanted = keyed.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    perms = account_permissions(t, t.accounts.join(wanted, "user_id", "left_semi"))
    lists = perms.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("resource", "action", "permission_name"))).alias("_p")
    ).select("user_id", F.transform("_p", lambda x: x["permission_name"]).alias("permissions"))
    out = keyed.join(lists, "user_id", "left")
    ok = F.col("id_ok")
    return out.select(
        "request_id",
        F.when(ok, "ok").otherwise("invalid").alias("outcome"),
        F.when(ok, F.col("user_id")).alias("user_id"),
        F.when(ok, F.coalesce("permissions", F.array().cast("array<string>"))).alias("permissions"),
    )


def answer_profile_requests(t: AccessTables) -> DataFrame:
    authed = A.authenticate(t.requests_to(R.PROFILE), t).select("request_id", "auth_outcome", "auth_user_id")
    owners = authed.filter(F.col("auth_user_id").isNotNull()).select(F.col("auth_user_id").alias("user_id")).distinct()
    profiles = Rep.with_roles(t.accounts.join(owners, "user_id", "left_semi").select(*Rep.PROFILE_COLUMNS), t)
    out = authed.join(profiles, F.col("auth_user_id") == F.col("user_id"), "left")
    return out.select("request_id", F.col("auth_outcome").alias("outcome"), *Rep.PROFILE_COLUMNS, "roles")


def answer_login_history_requests(t: AccessTables, n: int = S.HISTORY_LIMIT) -> DataFrame:
    authed = A.authenticate(t.requests_to(R.HISTORY), t).filter(F.col("auth_outcome") == A.OK)
    owners = authed.select(F.col("auth_user_id").alias("user_id")).distinct()
    history = Rep.recent_logins(t.login_journal.join(owners, "user_id", "left_semi"), n)
    out = authed.select("request_id", F.col("auth_user_id").alias("user_id")).join(history, "user_id", "inner")
    return out.select("request_id", "rank", *Rep.JOURNAL_COLUMNS)
