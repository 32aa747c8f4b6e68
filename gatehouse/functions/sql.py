"""The permission and token checks as SQL functions.

`user_has_permission(p_user_id, p_resource, p_action)` and `token_is_valid(p_token)` are SQL
functions whose bodies are EXISTS subqueries over temporary views of the snapshot. Called on a
column, Spark decorrelates them into joins, so they run as set operations rather than one lookup
per row. The parameters keep their `p_` prefix: inside the subquery a column of the same name
would shadow an unprefixed parameter and make the test true for every caller.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from gatehouse.sources.tables import AccessTables

VIEW_PREFIX = "gatehouse_"


def register_views(t: AccessTables) -> dict[str, str]:
    """Temporary views of the deduplicated tables the functions read; returns their names.

    Each stored table becomes a view, and the function bodies read SQL views that drop exact
    repeated rows with DISTINCT, so the whole function body is analysed as SQL.
    """
    spark = t.spark
    views = {}
    for name in ("accounts", "account_roles", "role_grants", "permission_catalog", "auth_sessions"):
        raw = VIEW_PREFIX + "stored_" + name
        t.raw(name).createOrReplaceTempView(raw)
        view = VIEW_PREFIX + name
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT DISTINCT * FROM {raw}")
        views[name] = view
    return views


def register_access_functions(spark: SparkSession, t: AccessTables, as_of: datetime) -> None:
    """Creates the two temporary SQL functions over `t`, the token check at the clock `as_of`."""
    v = register_views(t)
    clock = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION user_has_permission(p_user_id BIGINT, p_resource STRING, p_action STRING)
        RETURNS BOOLEAN
        RETURN EXISTS (
          SELECT 1
          FROM {v['accounts']} u
          JOIN {v['account_roles']} m ON m.user_id = u.user_id
          JOIN {v['role_grants']} g ON g.role_id = m.role_id
          JOIN {v['permission_catalog']} p ON p.permission_id = g.permission_id
          WHERE u.user_id = p_user_id AND u.is_active = TRUE AND p.resource = p_resource AND p.action = p_action
        )
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION token_is_valid(p_token STRING)
        RETURNS BOOLEAN
        RETURN EXISTS (
          SELECT 1
          FROM {v['auth_sessions']} s
          JOIN {v['accounts']} u ON u.user_id = s.user_id
          WHERE s.token = p_token AND s.is_active = TRUE AND s.expires_at > TIMESTAMP_NTZ '{clock}' AND u.is_active = TRUE
        )
        """
    )
