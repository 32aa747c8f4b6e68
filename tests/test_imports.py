"""Loading exported tables and seeding the catalog, against reference SQL and run a second time."""

import os
from datetime import datetime

import pytest

from gatehouse import schema as S
from gatehouse.operators.imports import IMPORT_EXPORTED_TABLES_SQL, import_exported_tables
from gatehouse.operators.joins import heavy_keys, join_spread
from gatehouse.operators.seeds import SEED_CATALOG_SQL, seed_catalog
from gatehouse.plans import changes as P
from gatehouse.sources.tables import AccessTables, load_tables
from tests.conftest import data_root
from tests.oracle import assert_matches, spark_rows

FOLDERS = ["sf0.001", "odd"]


def test_a_free_key_goes_to_the_first_sound_row(spark):
    now = datetime(2025, 1, 1)
    # Made-up accounts: the first with this address has no hash, so the second one gets it.
    accounts = [(i, "a@x.example", h, None, None, True, now, now) for i, h in ((1, None), (2, "h"), (3, "h"))]
    sessions = [(1, 3, "t", now, now, True), (2, 2, "t", now, now, True), (3, 2, "t", now, now, True)]
    frames = {name: spark.createDataFrame([], schema) for name, schema in S.SCHEMAS.items()}
    frames |= {"accounts": spark.createDataFrame(accounts, S.ACCOUNTS), "auth_sessions": spark.createDataFrame(sessions, S.AUTH_SESSIONS)}
    found = import_exported_tables(AccessTables(spark, frames=frames)).outcomes
    assert {(r.table_name, r.row_id, r.reason) for r in found.collect()} == {
        ("accounts", 1, "missing_value"), ("accounts", 3, "duplicate_key"), ("auth_sessions", 1, "no_parent"), ("auth_sessions", 3, "duplicate_key")
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_seeding_matches_sql_and_changes_nothing_twice(spark, folder):
    path = os.path.join(data_root(), folder)
    t = load_tables(spark, path)
    assert_matches(P.seed_catalog(spark, path), path, SEED_CATALOG_SQL)
    missing = t.with_frames(role_catalog=t.role_catalog.filter("role_name not in ('admin', 'user')"))
    first = seed_catalog(missing)
    second = seed_catalog(missing.with_frames(**first.tables))
    assert sorted(spark_rows(first.outcomes)) == sorted(spark_rows(second.outcomes))
    assert set(spark_rows(first.tables["role_catalog"])) == set(spark_rows(second.tables["role_catalog"]))
    top = missing.role_catalog.agg({"role_id": "max"}).first()[0]
    assert {r.role_id for r in first.outcomes.collect() if r.role_name in ("admin", "user")} == {top + 1, top + 2}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_a_busy_key_is_dealt_over_the_partitions(spark, how):
    rows = spark.range(4000).selectExpr("id", "case when id % 2 = 0 then 1 when id % 5 = 0 then null else id end as k")
    lookup = spark.range(1, 3000, 2).selectExpr("id as lk", "id * 10 as v")
    assert heavy_keys(rows, "k") == [1]
    joined = join_spread(rows, lookup, "k", "lk", spread_by="id", how=how)
    plain = rows.join(lookup, rows.k == lookup.lk, how)
    assert sorted(map(str, joined.collect())) == sorted(map(str, plain.collect()))
