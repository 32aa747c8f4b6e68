"""Report jobs over a snapshot folder: each takes (spark, path) and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import access as A
from gatehouse.operators import reports as Rep
from gatehouse.sources.tables import DEFAULT_AS_OF, load_tables


def effective_permissions(spark: SparkSession, path: str) -> DataFrame:
    """Every permission each account holds through its roles."""
    return Rep.effective_permissions(load_tables(spark, path))


def user_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Every account with its sorted role names."""
    return Rep.user_profiles(load_tables(spark, path))


def users_per_role(spark: SparkSession, path: str) -> DataFrame:
    """Members of every role, empty roles included."""
    return Rep.users_per_role(load_tables(spark, path))


def users_with_all_roles(spark: SparkSession, path: str) -> DataFrame:
    """Accounts holding both admin and moderator."""
    return Rep.users_with_all_roles(load_tables(spark, path), ("admin", "moderator"))


def failed_logins_daily(spark: SparkSession, path: str) -> DataFrame:
    """Failed attempts per day over the last seven days and today, at the report clock."""
    return Rep.failed_logins_daily(load_tables(spark, path), DEFAULT_AS_OF, days=7)


def recent_logins_per_user(spark: SparkSession, path: str) -> DataFrame:
    """Each account's 50 newest journal rows."""
    return Rep.recent_logins_per_user(load_tables(spark, path))


def lookup_accounts_by_email(spark: SparkSession, path: str) -> DataFrame:
    """The account behind every attempted address, by exact match."""
    return Rep.lookup_accounts_by_email(load_tables(spark, path))


def page_users(spark: SparkSession, path: str) -> DataFrame:
    """The first page of ten profiles."""
    return Rep.page_users(load_tables(spark, path), page=1, page_size=10)


def page_info(spark: SparkSession, path: str) -> DataFrame:
    """Offsets and page counts of every page and limit pair sent to the user list."""
    return Rep.page_info(load_tables(spark, path))


def user_details(spark: SparkSession, path: str) -> DataFrame:
    """Details of every requested account id."""
    return Rep.user_details(load_tables(spark, path))


def authorize_requests(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every guarded request."""
    return A.authorize_requests(load_tables(spark, path))


def authenticate_requests(spark: SparkSession, path: str) -> DataFrame:
    """Authentication of every guarded request at its own time."""
    return A.authenticate_requests(load_tables(spark, path))


def validate_tokens_as_of(spark: SparkSession, path: str) -> DataFrame:
    """Validity of every presented token at the report clock."""
    return A.validate_tokens_as_of(load_tables(spark, path), DEFAULT_AS_OF)


def check_permissions(spark: SparkSession, path: str) -> DataFrame:
    """Every account against every catalog permission."""
    return A.check_permissions(load_tables(spark, path))
