"""Renaming rows read from the operational database to our tables."""

import datetime as dt

import pytest

from gatehouse import schema as S
from gatehouse.sources.jdbc import SOURCE_TABLES, rename_to_ours
from gatehouse.sources.tables import SchemaMismatch


def test_every_source_table_maps_onto_a_whole_declared_table():
    for source, (ours, mapping) in SOURCE_TABLES.items():
        assert sorted(mapping.values()) == sorted(S.SCHEMAS[ours].fieldNames()), source


def test_accounts_are_renamed_and_cast(spark):
    # Made-up rows in the database's column names, upper-cased as some drivers report them.
    rows = spark.createDataFrame(
        [(1, "a@x.io", "h", "Nom", None, True, dt.datetime(2025, 1, 1), None), (2, None, None, None, "P", None, None, None)],
        "ID int, EMAIL string, PASSWORD_HASH string, NOM string, PRENOM string, ACTIF boolean, DATE_CREATION timestamp_ntz, DATE_MODIFICATION timestamp_ntz",
    )
    out = rename_to_ours(rows, "utilisateurs")
    assert out.schema == S.ACCOUNTS
    assert [tuple(r) for r in out.orderBy("user_id").collect()] == [
        (1, "a@x.io", "h", "Nom", None, True, dt.datetime(2025, 1, 1), None),
        (2, None, None, None, "P", None, None, None),
    ]


def test_a_missing_source_column_is_rejected(spark):
    rows = spark.createDataFrame([(1, 2)], "utilisateur_id int, role_id int")
    with pytest.raises(SchemaMismatch):
        rename_to_ours(rows, "utilisateur_roles")
