"""Access-review and login-activity jobs over a snapshot folder: each takes (spark, path)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import activity as Act
from gatehouse.sources.tables import DEFAULT_AS_OF, load_tables


def permission_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Role-to-permission grants by name."""
    return Act.permission_matrix(load_tables(spark, path))


def inactive_users_with_grants(spark: SparkSession, path: str) -> DataFrame:
    """Disabled accounts that still hold permissions."""
    return Act.inactive_users_with_grants(load_tables(spark, path))


def live_sessions_per_user(spark: SparkSession, path: str) -> DataFrame:
    """Valid sessions per account at the report clock."""
    return Act.live_sessions_per_user(load_tables(spark, path), DEFAULT_AS_OF)


def sessions_of_inactive_owners(spark: SparkSession, path: str) -> DataFrame:
    """Open sessions of missing or disabled owners at the report clock."""
    return Act.sessions_of_inactive_owners(load_tables(spark, path), DEFAULT_AS_OF)


def failed_logins_per_address(spark: SparkSession, path: str) -> DataFrame:
    """Recent failed attempts per attempted address."""
    return Act.failed_logins_per_address(load_tables(spark, path), DEFAULT_AS_OF, days=7)


def unknown_address_attempts(spark: SparkSession, path: str) -> DataFrame:
    """Attempts with addresses that matched no account."""
    return Act.unknown_address_attempts(load_tables(spark, path))


def login_outcomes_daily(spark: SparkSession, path: str) -> DataFrame:
    """Journal rows per day, message and success."""
    return Act.login_outcomes_daily(load_tables(spark, path))


def request_outcomes_daily(spark: SparkSession, path: str) -> DataFrame:
    """Authorization outcomes per day and route."""
    return Act.request_outcomes_daily(load_tables(spark, path))


def users_without_roles(spark: SparkSession, path: str) -> DataFrame:
    """Accounts holding no existing role."""
    return Act.users_without_roles(load_tables(spark, path))


def session_lifetime_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Sessions whose lifetime is not 24 hours within a second."""
    return Act.session_lifetime_anomalies(load_tables(spark, path))


def shared_emails_case_insensitive(spark: SparkSession, path: str) -> DataFrame:
    """Addresses shared by accounts once case is ignored."""
    return Act.shared_emails_case_insensitive(load_tables(spark, path))


def permission_holders(spark: SparkSession, path: str) -> DataFrame:
    """Holders and active holders of every permission."""
    return Act.permission_holders(load_tables(spark, path))


def legacy_hash_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Accounts whose password hash cannot be verified."""
    return Act.legacy_hash_accounts(load_tables(spark, path))


def account_login_summary(spark: SparkSession, path: str) -> DataFrame:
    """Login activity per account."""
    return Act.account_login_summary(load_tables(spark, path))


def accounts_never_logged_in(spark: SparkSession, path: str) -> DataFrame:
    """Active accounts that never logged in successfully."""
    return Act.accounts_never_logged_in(load_tables(spark, path))


def approx_distinct_addresses_daily(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct attempted addresses per day."""
    return Act.approx_distinct_addresses_daily(load_tables(spark, path))


def approx_top_failed_addresses(spark: SparkSession, path: str) -> DataFrame:
    """The 20 addresses with the most failed logins."""
    return Act.top_failed_addresses(load_tables(spark, path), 20)
