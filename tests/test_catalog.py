"""Grant rules, catalog deletions, profile export and table loading against direct computations."""

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from gatehouse.operators import changes as C
from gatehouse.plans import audits as P
from gatehouse.schema import SCHEMAS
from gatehouse.sources.tables import SchemaMismatch, load_tables, read_table
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_grant_rules_add_each_missing_pair_once(spark, folder):
    t = load_tables(spark, os.path.join(data_root(), folder))
    result = C.apply_grant_rules(t)
    roles = {}
    for r in t.role_catalog.collect():
        roles.setdefault(r.role_name, set()).add(r.role_id)
    perms = {}
    for p in t.permission_catalog.collect():
        perms.setdefault(p.permission_name, set()).add(p.permission_id)
    every = {p for ids in perms.values() for p in ids}
    existing = {(g.role_id, g.permission_id) for g in t.role_grants.collect()}
    produced, matched = set(), set()
    for rule in t.grant_rules.collect():
        targets = every if rule.permission_name is None else perms.get(rule.permission_name, set())
        pairs = {(r, p) for r in roles.get(rule.role_name, set()) for p in targets}
        if pairs:
            matched.add(rule.rule_id)
        produced |= pairs
    new = [tuple(r) for r in result.outcomes.collect()]
    assert len(new) == len(set(new)) and set(new) == produced - existing
    merged = [tuple(r) for r in result.tables["role_grants"].collect()]
    assert len(merged) == len(set(merged)) and set(merged) == existing | produced
    unmatched = {r.rule_id for r in result.tables["unmatched_rules"].collect()}
    assert unmatched == {r.rule_id for r in t.grant_rules.collect()} - matched


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_deletion_removes_every_reference(spark, folder):
    t = load_tables(spark, os.path.join(data_root(), folder))
    result = C.cascade_catalog_delete(t, role_names=("Admin", "guest"), permission_names=("read_Users",))
    role_ids = {r.role_id for r in t.raw("role_catalog").collect() if r.role_name in ("Admin", "guest")}
    perm_ids = {p.permission_id for p in t.raw("permission_catalog").collect() if p.permission_name == "read_Users"}
    removed = {r.table_name: r.rows_removed for r in result.outcomes.collect()}
    members = t.raw("account_roles").collect()
    grants = t.raw("role_grants").collect()
    assert removed["account_roles"] == sum(m.role_id in role_ids for m in members)
    assert removed["role_grants"] == sum(g.role_id in role_ids or g.permission_id in perm_ids for g in grants)
    kept = result.tables
    assert kept["account_roles"].filter(F.col("role_id").isin(*role_ids or [-1])).count() == 0
    assert kept["role_grants"].filter(F.col("role_id").isin(*role_ids or [-1]) | F.col("permission_id").isin(*perm_ids or [-1])).count() == 0
    for name in ("role_catalog", "permission_catalog", "account_roles", "role_grants"):
        assert kept[name].count() == t.raw(name).count() - removed[name]


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_documents_keep_nulls_and_roles_and_no_hash(spark, tmp_path, folder):
    path = os.path.join(data_root(), folder)
    docs = P.export_profiles_json(spark, path, str(tmp_path / "profiles.json")).collect()
    t = load_tables(spark, path)
    assert sorted(d.user_id for d in docs) == sorted(r.user_id for r in t.accounts.collect())
    for d in docs:
        body = json.loads(d.document)
        assert "password_hash" not in body and "password_hash" not in d.document
        assert {"user_id", "email", "last_name", "first_name", "is_active", "created_at", "roles"} <= set(body)
        assert isinstance(body["roles"], list)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_report_counts_rows_and_distinct_rows(spark, folder):
    path = os.path.join(data_root(), folder)
    got = {r.table_name: (r.rows_read, r.rows_distinct) for r in P.load_access_tables(spark, path).collect()}
    con = duckdb.connect()
    for name in SCHEMAS:
        location = os.path.join(path, f"{name}.parquet")
        read = con.execute(f"SELECT count(*) FROM read_parquet('{location}')").fetchone()[0]
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM read_parquet('{location}'))").fetchone()[0]
        assert got[name] == (read, distinct), name


def test_a_mistyped_table_is_rejected(spark, tmp_path):
    # A made-up accounts file whose user_id is stored as text.
    spark.createDataFrame([("1", "a@x.io")], "user_id string, email string").write.parquet(str(tmp_path / "accounts.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "accounts")
