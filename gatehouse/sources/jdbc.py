"""Importing the access tables from the relational database they are kept in.

The operational database stores the tables under other names and with French column names. A
table is read with Spark's JDBC source, split into parallel range reads on its numeric key, and
its columns are renamed and cast to the declared schema of our table, so that every job reads
it like the Parquet snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse import schema as S
from gatehouse.sources.tables import SchemaMismatch

# Source table name -> (our table, {source column: our column}), as the database defines them.
SOURCE_TABLES: dict[str, tuple[str, dict[str, str]]] = {
    "utilisateurs": (
        "accounts",
        {
            "id": "user_id",
            "email": "email",
            "password_hash": "password_hash",
            "nom": "last_name",
            "prenom": "first_name",
            "actif": "is_active",
            "date_creation": "created_at",
            "date_modification": "updated_at",
        },
    ),
    "roles": ("role_catalog", {"id": "role_id", "nom": "role_name", "description": "description", "date_creation": "created_at"}),
    "permissions": (
        "permission_catalog",
        {"id": "permission_id", "nom": "permission_name", "ressource": "resource", "action": "action", "description": "description"},
    ),
    "utilisateur_roles": ("account_roles", {"utilisateur_id": "user_id", "role_id": "role_id", "date_assignation": "assigned_at"}),
    "role_permissions": ("role_grants", {"role_id": "role_id", "permission_id": "permission_id"}),
    "sessions": (
        "auth_sessions",
        {
            "id": "session_id",
            "utilisateur_id": "user_id",
            "token": "token",
            "date_creation": "created_at",
            "date_expiration": "expires_at",
            "actif": "is_active",
        },
    ),
    "logs_connexion": (
        "login_journal",
        {
            "id": "log_id",
            "utilisateur_id": "user_id",
            "email_tentative": "attempted_email",
            "date_heure": "logged_at",
            "adresse_ip": "ip_address",
            "user_agent": "user_agent",
            "succes": "success",
            "message": "message",
        },
    ),
}

# The numeric column each source table is split on for parallel reads.
SPLIT_COLUMNS = {
    "utilisateurs": "id",
    "roles": "id",
    "permissions": "id",
    "utilisateur_roles": "utilisateur_id",
    "role_permissions": "role_id",
    "sessions": "id",
    "logs_connexion": "id",
}


def rename_to_ours(df: DataFrame, source_table: str) -> DataFrame:
    """The rows of a source table under our table's column names and declared types.

    Column names match case-insensitively, as the database folds unquoted names. A source
    column that the mapping needs but the frame lacks is an error rather than a NULL column.
    """
    ours, mapping = SOURCE_TABLES[source_table]
    declared = S.SCHEMAS[ours]
    have = {c.lower(): c for c in df.columns}
    missing = [src for src in mapping if src.lower() not in have]
    if missing:
        raise SchemaMismatch(f"{source_table}: missing column(s) {', '.join(missing)}")
    by_ours = {dst: have[src.lower()] for src, dst in mapping.items()}
    return df.select(*[F.col(by_ours[f.name]).cast(f.dataType).alias(f.name) for f in declared.fields])


def import_jdbc_table(
    spark: SparkSession,
    url: str,
    source_table: str,
    options: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Reads `source_table` over JDBC and returns it as our table.

    With `num_partitions`, the read is split into that many range queries on the table's key,
    whose bounds are read first with one aggregate query; the bounds only shape the ranges, so
    rows outside them are still read by the first and last range.
    """
    options = dict(options or {})
    reader = spark.read.format("jdbc").option("url", url).options(**options)
    if num_partitions and num_partitions > 1:
        key = SPLIT_COLUMNS[source_table]
        bounds = (
            spark.read.format("jdbc").option("url", url).options(**options)
            .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source_table}")
            .load()
            .first()
        )
        if bounds is not None and bounds["lo"] is not None:
            reader = reader.options(
                partitionColumn=key, lowerBound=str(bounds["lo"]), upperBound=str(bounds["hi"]), numPartitions=str(num_partitions)
            )
    return rename_to_ours(reader.option("dbtable", source_table).load(), source_table)
