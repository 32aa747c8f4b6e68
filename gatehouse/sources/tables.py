"""Reading the access tables with their declared schemas.

Each table is one Parquet dataset under a directory (`<dir>/<name>.parquet`). A file whose columns
are missing or of another type is rejected before any data is read: Spark would otherwise fill a
missing column with NULL or cast silently, and a wrong permission table must never load as an
empty one.
"""

from __future__ import annotations

import os
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse import schema as S
from gatehouse.session import checkpointed
from gatehouse.sources import requests as R

# The usual clock of reports over the snapshot.
DEFAULT_AS_OF = datetime(2025, 3, 31, 12, 0, 0)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(path: str, name: str) -> str:
    return os.path.join(path, f"{name}.parquet")


def check_schema(name: str, found, declared) -> None:
    """Raises SchemaMismatch unless every declared column is present with its declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Reads one table with its declared schema after checking the stored one.

    Only the Parquet footer is read for the check; the scan itself then uses the declared schema,
    so column pruning and filter pushdown work as usual.
    """
    declared = {**S.SCHEMAS, **S.OPTIONAL_SCHEMAS}[name]
    location = table_path(path, name)
    check_schema(name, spark.read.parquet(location).schema, declared)
    return spark.read.schema(declared).parquet(location)


def once_per_key(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """`df` with one row per row key.

    Rows meet by key before they are compared. Spark would otherwise compare them in every scan task first, which sorts all that the
    task reads: millions of rows of a large file, of which hardly any repeat.
    """
    return df.repartition(*key).dropDuplicates(list(key))


class AccessTables:
    """The identity and access tables of one snapshot, read lazily.

    `raw(name)` is the table as stored, repeats included; the attributes are the tables with exact
    repeated rows dropped, which is what every report and access decision reads. Tables whose
    repeats share a row key are deduplicated on that key, which costs one shuffle on the key that
    later joins use anyway.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.path = path
        self._frames = dict(frames or {})
        self._frozen: set[str] = set()

    def raw(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def filtered(self, name: str, condition) -> DataFrame:
        """Table `name` restricted to the rows meeting `condition`, repeated stored rows once.

        Stored repeats are exact copies, so filtering before deduplication keeps the same rows;
        the filter then reaches the Parquet scan, which it cannot do through a deduplication on
        the row key. Reports that need a slice of a large table read it this way.
        """
        key = S.ROW_KEYS.get(name)
        df = self.raw(name).filter(condition)
        return once_per_key(df, key) if key else df.distinct()

    def requests_to(self, *routes: str) -> DataFrame:
        """The requests of the given routes with their route columns, repeated stored rows once.

        Other requests are left out before the log is shuffled, so their bodies are never moved.
        """
        return R.with_routes(self.filtered("http_requests", R.on_routes(*routes)))

    def deduplicated(self, name: str) -> DataFrame:
        key = S.ROW_KEYS.get(name)
        df = self.raw(name)
        return once_per_key(df, key) if key else df.distinct()

    def frozen(self, *names: str) -> "AccessTables":
        """A copy in which the named tables are deduplicated and checkpointed once.

        For jobs that read the same tables again and again, such as every micro-batch of a
        stream: each read is then a scan of the checkpoint, not a new deduplication.
        """
        out = self.with_frames()
        for name in names:
            df = checkpointed(getattr(self, name))
            out._frames[name] = df
            out.__dict__[name] = df
            out._frozen.add(name)
        return out

    def with_frames(self, **frames: DataFrame) -> "AccessTables":
        """A copy in which the named tables are replaced, for jobs that chain changes."""
        merged = {**self._frames, **frames}
        out = AccessTables(self.spark, self.path, merged)
        for name in self._frozen - set(frames):
            out.__dict__[name] = self.__dict__[name]
            out._frozen.add(name)
        return out

    @cached_property
    def accounts(self) -> DataFrame:
        return self.deduplicated("accounts")

    @cached_property
    def account_roles(self) -> DataFrame:
        return self.raw("account_roles")

    @cached_property
    def memberships(self) -> DataFrame:
        """Distinct (user_id, role_id) pairs: a membership counts once however often it is stored."""
        return self.raw("account_roles").select("user_id", "role_id").distinct()

    @cached_property
    def role_catalog(self) -> DataFrame:
        return self.deduplicated("role_catalog")

    @cached_property
    def permission_catalog(self) -> DataFrame:
        return self.deduplicated("permission_catalog")

    @cached_property
    def role_grants(self) -> DataFrame:
        return self.raw("role_grants").select("role_id", "permission_id").distinct()

    @cached_property
    def grant_rules(self) -> DataFrame:
        return self.deduplicated("grant_rules")

    @cached_property
    def login_journal(self) -> DataFrame:
        return self.deduplicated("login_journal")

    @cached_property
    def auth_sessions(self) -> DataFrame:
        return self.deduplicated("auth_sessions")

    @cached_property
    def http_requests(self) -> DataFrame:
        return self.deduplicated("http_requests")


def load_tables(spark: SparkSession, path: str) -> AccessTables:
    """Opens the snapshot under `path`; each table is checked and read on first use."""
    return AccessTables(spark, path)


def load_report(tables: AccessTables, names=tuple(S.SCHEMAS)) -> DataFrame:
    """Rows read and distinct rows per table, every schema checked first.

    Each count is one aggregate job over its table; the distinct count compares whole rows with
    NULL equal to NULL, as `distinct()` does.
    """
    spark = tables.spark
    parts = []
    for name in names:
        raw = tables.raw(name)
        # One pass: group on every column (NULL equals NULL in grouping), then sum the group sizes.
        groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_read"),
                F.count(F.lit(1)).cast("bigint").alias("rows_distinct"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_distinct")
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, rows_read bigint, rows_distinct bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
