"""Request-answering jobs over a snapshot folder: each takes (spark, path)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.functions.sql import register_access_functions, register_views
from gatehouse.operators import answers as Ans
from gatehouse.sources.tables import DEFAULT_AS_OF, load_tables


def answer_user_list_requests(spark: SparkSession, path: str) -> DataFrame:
    """Page numbers and member ids for every allowed user-list request."""
    return Ans.answer_user_list_requests(load_tables(spark, path))


def answer_user_detail_requests(spark: SparkSession, path: str) -> DataFrame:
    """Account details for every allowed detail request."""
    return Ans.answer_user_detail_requests(load_tables(spark, path))


def answer_permission_list_requests(spark: SparkSession, path: str) -> DataFrame:
    """Permission lists for every allowed permission-list request."""
    return Ans.answer_permission_list_requests(load_tables(spark, path))


def answer_profile_requests(spark: SparkSession, path: str) -> DataFrame:
    """The owner's profile for every profile request."""
    return Ans.answer_profile_requests(load_tables(spark, path))


def answer_login_history_requests(spark: SparkSession, path: str) -> DataFrame:
    """The owner's 50 newest journal rows for every valid history request."""
    return Ans.answer_login_history_requests(load_tables(spark, path))


def sql_access_functions(spark: SparkSession, path: str) -> DataFrame:
    """Applies the SQL functions token_is_valid and user_has_permission to every /api/ request
    that carries a token, at the report clock."""
    t = load_tables(spark, path)
    register_access_functions(spark, t, DEFAULT_AS_OF)
    views = register_views(t)
    t.http_requests.createOrReplaceTempView("gatehouse_http_requests")
    return spark.sql(
        f"""
        WITH owners AS (
          SELECT token, min(user_id) AS owner FROM {views['auth_sessions']} GROUP BY token
        )
        SELECT r.request_id,
               token_is_valid(r.authorization) AS token_valid,
               coalesce(user_has_permission(o.owner, 'users', 'read'), FALSE) AS may_read_users
        FROM gatehouse_http_requests r
        LEFT JOIN owners o ON o.token = r.authorization
        WHERE r.path LIKE '/api/%' AND r.authorization IS NOT NULL
        """
    )
