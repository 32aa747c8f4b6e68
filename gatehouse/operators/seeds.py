"""The catalog that a new system starts with, added to what is there already."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse import schema as S
from gatehouse.operators.changes import BatchResult
from gatehouse.sources.tables import AccessTables


def default_roles(t: AccessTables) -> DataFrame:
    """(place, role_name, description, role_id, is_new) of the default roles.

    A role keeps the lowest id that its name has in the catalog. Missing roles get the ids after the highest, in their order.
    """
    rows = [(i, name, text) for i, (name, text) in enumerate(S.DEFAULT_ROLES.items())]
    wanted = t.spark.createDataFrame(rows, "place int, role_name string, description string")
    known = t.role_catalog.filter(F.col("role_name").isin(*S.DEFAULT_ROLES)).groupBy("role_name").agg(F.min("role_id").alias("known_id"))
    highest = t.role_catalog.agg(F.coalesce(F.max("role_id"), F.lit(0)).alias("highest"))
    # These windows and joins are over the default roles alone.
    rank = F.row_number().over(Window.partitionBy(F.col("known_id").isNull()).orderBy("place"))
    return (
        wanted.join(F.broadcast(known), "role_name", "left")
        .crossJoin(F.broadcast(highest))
        .select("place", "role_name", "description", F.coalesce("known_id", F.col("highest") + rank).alias("role_id"), F.col("known_id").isNull().alias("is_new"))
    )


def seed_catalog(t: AccessTables) -> BatchResult:
    """The default roles' grants, with those that pending rules add, and the role catalog with the missing default roles.

    A rule counts if it names a default role and a default permission exactly, or no permission, which stands for all. Seeding a
    seeded catalog changes nothing.
    """
    permissions = [(f"{action}_{resource}", resource, action) for resource, action in S.DEFAULT_PERMISSIONS]
    catalog = F.broadcast(t.spark.createDataFrame(permissions, "permission_name string, resource string, action string"))
    pairs = [(role, permission) for role, granted in S.DEFAULT_GRANTS.items() for permission in granted]
    granted = t.spark.createDataFrame(pairs, "role_name string, permission_name string")
    rules = t.grant_rules.filter(F.col("role_name").isin(*S.DEFAULT_ROLES)).select("role_name", "permission_name")
    every = F.array(*[F.lit(name) for name, _, _ in permissions])
    added = rules.select("role_name", F.explode(F.when(F.col("permission_name").isNull(), every).otherwise(F.array("permission_name"))).alias("permission_name"))
    roles = default_roles(t)
    grants = (
        granted.unionByName(added)
        .distinct()
        .join(catalog, "permission_name")
        .join(F.broadcast(roles.select("role_name", "role_id")), "role_name")
        .select("role_id", "role_name", "permission_name", "resource", "action")
    )
    missing = roles.filter("is_new").select("role_id", "role_name", "description", F.lit(None).cast("timestamp_ntz").alias("created_at"))
    return BatchResult(grants, {"role_catalog": t.role_catalog.unionByName(missing)})


# ---- Reference SQL (DuckDB over the raw tables as views) -----------------------------------------

SEED_CATALOG_SQL = """
WITH roles AS (SELECT * FROM (VALUES (1, 'admin'), (2, 'moderator'), (3, 'user')) v(place, role_name)),
permissions AS (SELECT action || '_' || resource AS permission_name, resource, action
  FROM (VALUES ('users'), ('posts')) r(resource) CROSS JOIN (VALUES ('read'), ('write'), ('delete')) a(action)),
numbered AS (
  SELECT place, role_name, (SELECT min(role_id) FROM role_catalog c WHERE c.role_name = roles.role_name) AS known FROM roles),
ids AS (
  SELECT role_name, coalesce(known, (SELECT coalesce(max(role_id), 0) FROM role_catalog)
    + row_number() OVER (PARTITION BY known IS NULL ORDER BY place)) AS role_id FROM numbered)
SELECT DISTINCT i.role_id, i.role_name, p.permission_name, p.resource, p.action
FROM ids i CROSS JOIN permissions p
WHERE i.role_name = 'admin'
   OR (i.role_name = 'moderator' AND p.permission_name IN ('read_users', 'read_posts', 'write_posts', 'delete_posts'))
   OR (i.role_name = 'user' AND p.permission_name IN ('read_posts', 'write_posts'))
   OR EXISTS (SELECT 1 FROM grant_rules g WHERE g.role_name = i.role_name
              AND (g.permission_name IS NULL OR g.permission_name = p.permission_name))
"""
