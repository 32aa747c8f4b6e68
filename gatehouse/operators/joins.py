"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalog-sized sides up to this many rows are broadcast; anything larger is left to the planner
# (sort-merge, or a broadcast that adaptive execution picks from runtime statistics).
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks `df` for broadcast when it has at most `max_rows` rows.

    The check reads at most `max_rows + 1` rows, so it stays cheap even when the side turns out to
    be large, and a large side is never shipped to every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def heavy_keys(df: DataFrame, key: str) -> list:
    """The values of `key` that alone hold about as many rows as an evenly filled partition, or more.

    There can be no more of them than partitions, so the list stays small however large `df` is. One pass estimates the counts
    in every task, without a shuffle of the keys.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = min(parts, 1000)
    found = df.agg(F.expr(f"approx_top_k(`{key}`, {most})").alias("top"), F.count(F.lit(1)).alias("total")).first()
    return [row["item"] for row in found["top"] if row["item"] is not None and row["count"] * parts > found["total"]]


def join_spread(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str, spread_by: str, how: str = "left") -> DataFrame:
    """`df` joined with `lookup` on `key = lookup_key`, without a task that gets all rows of one busy key.

    Rows of heavy keys, and rows without a key, are dealt over all partitions by a hash of `spread_by`; the lookup's rows of
    the heavy keys are repeated for each share. `lookup` needs few rows per key, and `how` is left, inner, left_semi or left_anti.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy = heavy_keys(df, key)
    share = F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")
    busy = F.col(key).isNull() | (F.col(key).isin(heavy) if heavy else F.lit(False))
    shares = F.explode(F.when(F.col(lookup_key).isin(heavy), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))) if heavy else F.lit(0)
    left = df.withColumn("_share", F.when(busy, share).otherwise(0))
    right = lookup.withColumn("_lookup_share", shares)
    joined = left.join(right, (F.col(key) == F.col(lookup_key)) & (F.col("_share") == F.col("_lookup_share")), how)
    return joined.drop("_share", "_lookup_share")
