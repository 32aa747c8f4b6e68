"""Account profiles as JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.reports import user_profiles
from gatehouse.sources.tables import AccessTables

# JSON options: NULL fields are written as null rather than dropped, and times as ISO-8601 text.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def profile_documents(t: AccessTables) -> DataFrame:
    """(user_id, document): one JSON object per account with its profile and roles.

    The document is built from an explicit column list, so `password_hash` cannot leak into it.
    """
    profiles = user_profiles(t)
    doc = F.to_json(
        F.struct("user_id", "email", "last_name", "first_name", "is_active", "created_at", "roles"),
        JSON_OPTIONS,
    )
    return profiles.select("user_id", doc.alias("document"))
