"""Declared schemas of the identity and access tables, and the rules each table must obey.

Parquet stores no constraints, so the rules live here as plain data: the quality operators read
them to audit a snapshot, and the change operators read them to validate new rows.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _schema(
    ("user_id", LongType()),
    ("email", StringType()),
    ("password_hash", StringType()),
    ("last_name", StringType()),
    ("first_name", StringType()),
    ("is_active", BooleanType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)
ACCOUNT_ROLES = _schema(
    ("user_id", LongType()),
    ("role_id", LongType()),
    ("assigned_at", TimestampNTZType()),
)
ROLE_CATALOG = _schema(
    ("role_id", LongType()),
    ("role_name", StringType()),
    ("description", StringType()),
    ("created_at", TimestampNTZType()),
)
PERMISSION_CATALOG = _schema(
    ("permission_id", LongType()),
    ("permission_name", StringType()),
    ("resource", StringType()),
    ("action", StringType()),
    ("description", StringType()),
)
ROLE_GRANTS = _schema(
    ("role_id", LongType()),
    ("permission_id", LongType()),
)
GRANT_RULES = _schema(
    ("rule_id", LongType()),
    ("role_name", StringType()),
    ("permission_name", StringType()),
    ("requested_at", TimestampNTZType()),
)
LOGIN_JOURNAL = _schema(
    ("log_id", LongType()),
    ("user_id", LongType()),
    ("attempted_email", StringType()),
    ("logged_at", TimestampNTZType()),
    ("ip_address", StringType()),
    ("user_agent", StringType()),
    ("success", BooleanType()),
    ("message", StringType()),
)
AUTH_SESSIONS = _schema(
    ("session_id", LongType()),
    ("user_id", LongType()),
    ("token", StringType()),
    ("created_at", TimestampNTZType()),
    ("expires_at", TimestampNTZType()),
    ("is_active", BooleanType()),
)
HTTP_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("method", StringType()),
    ("path", StringType()),
    ("authorization", StringType()),
    ("body", StringType()),
    ("client_ip", StringType()),
    ("user_agent", StringType()),
)

# Requests of clients that use the session of an earlier login in the same log, which `login_id` names.
CHAINED_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("method", StringType()),
    ("path", StringType()),
    ("login_id", LongType()),
    ("body", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "accounts": ACCOUNTS,
    "account_roles": ACCOUNT_ROLES,
    "role_catalog": ROLE_CATALOG,
    "permission_catalog": PERMISSION_CATALOG,
    "role_grants": ROLE_GRANTS,
    "grant_rules": GRANT_RULES,
    "login_journal": LOGIN_JOURNAL,
    "auth_sessions": AUTH_SESSIONS,
    "http_requests": HTTP_REQUESTS,
}

# Tables that only some snapshots hold.
OPTIONAL_SCHEMAS = {"chained_requests": CHAINED_REQUESTS}

# The seven tables of the stored model; grant_rules and http_requests are inputs to batch jobs.
STORED_TABLES = (
    "accounts",
    "account_roles",
    "role_catalog",
    "permission_catalog",
    "role_grants",
    "auth_sessions",
    "login_journal",
)

# Row key of each table whose repeated rows are exact copies: one row is kept per key.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "accounts": ("user_id",),
    "role_catalog": ("role_id",),
    "permission_catalog": ("permission_id",),
    "grant_rules": ("rule_id",),
    "login_journal": ("log_id",),
    "auth_sessions": ("session_id",),
    "http_requests": ("request_id",),
    "chained_requests": ("request_id",),
}

# Columns declared NOT NULL, per table, in declaration order.
REQUIRED_COLUMNS: list[tuple[str, str]] = [
    ("accounts", "email"),
    ("accounts", "password_hash"),
    ("role_catalog", "role_name"),
    ("permission_catalog", "permission_name"),
    ("permission_catalog", "resource"),
    ("permission_catalog", "action"),
    ("account_roles", "user_id"),
    ("account_roles", "role_id"),
    ("role_grants", "role_id"),
    ("role_grants", "permission_id"),
    ("auth_sessions", "user_id"),
    ("auth_sessions", "token"),
    ("auth_sessions", "expires_at"),
    ("login_journal", "attempted_email"),
    ("login_journal", "success"),
]

# Character limits of the VARCHAR(n) columns.
LENGTH_LIMITS: list[tuple[str, str, int]] = [
    ("accounts", "email", 255),
    ("accounts", "password_hash", 255),
    ("accounts", "last_name", 100),
    ("accounts", "first_name", 100),
    ("role_catalog", "role_name", 255),
    ("permission_catalog", "permission_name", 255),
    ("permission_catalog", "resource", 100),
    ("permission_catalog", "action", 50),
    ("auth_sessions", "token", 255),
    ("login_journal", "attempted_email", 255),
    ("login_journal", "ip_address", 45),
]

# Primary and unique keys.
UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("accounts", ("user_id",)),
    ("accounts", ("email",)),
    ("role_catalog", ("role_id",)),
    ("role_catalog", ("role_name",)),
    ("permission_catalog", ("permission_id",)),
    ("permission_catalog", ("permission_name",)),
    ("permission_catalog", ("resource", "action")),
    ("account_roles", ("user_id", "role_id")),
    ("role_grants", ("role_id", "permission_id")),
    ("auth_sessions", ("session_id",)),
    ("auth_sessions", ("token",)),
    ("login_journal", ("log_id",)),
]

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES: list[tuple[str, str, str, str]] = [
    ("account_roles", "user_id", "accounts", "user_id"),
    ("account_roles", "role_id", "role_catalog", "role_id"),
    ("role_grants", "role_id", "role_catalog", "role_id"),
    ("role_grants", "permission_id", "permission_catalog", "permission_id"),
    ("auth_sessions", "user_id", "accounts", "user_id"),
    ("login_journal", "user_id", "accounts", "user_id"),
]

# Session lifetime given at login, and the per-user history length of the login-history route.
SESSION_TTL_HOURS = 24
HISTORY_LIMIT = 50
DEFAULT_PAGE = 1
DEFAULT_PAGE_SIZE = 10
DEFAULT_ROLE = "user"

# The catalog that a new system starts with: roles in the order of their ids with their descriptions, permissions as
# (resource, action), and the permissions that each role is granted.
DEFAULT_ROLES = {
    "admin": "Full administrative rights",
    "moderator": "Moderates posts and comments",
    "user": "Standard account",
}
DEFAULT_PERMISSIONS = [
    ("users", "read"),
    ("users", "write"),
    ("users", "delete"),
    ("posts", "read"),
    ("posts", "write"),
    ("posts", "delete"),
]
DEFAULT_GRANTS = {
    "admin": ["read_users", "write_users", "delete_users", "read_posts", "write_posts", "delete_posts"],
    "moderator": ["read_users", "read_posts", "write_posts", "delete_posts"],
    "user": ["read_posts", "write_posts"],
}
