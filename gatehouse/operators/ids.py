"""Gap-free increasing ids without a single-partition window.

A global `row_number()` moves every row into one task. Instead the rows are range-partitioned on
the order key, sorted within each partition, and numbered locally; the per-partition counts (one
row per partition) give each partition its offset. Range partitioning splits the key space by
sampled quantiles, so a busy stretch of the order is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.session import checkpointed

_LOCAL_BITS = 33


def assign_ids(df: DataFrame, order_by: list[str], start: int | DataFrame, id_col: str = "id") -> DataFrame:
    """Adds `id_col` = start + k for the k-th row in `order_by` order (k from 1).

    `order_by` must be unique per row. `start` is the high-water mark: an int, or a one-row frame
    with a column `start`. The numbered rows are checkpointed once, because they are read twice
    (for the counts and for the ids) and must not be renumbered when a task is recomputed.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    mid = F.monotonically_increasing_id()
    # The id holds the partition index in its upper bits and the row's place in its lower bits.
    numbered = ranged.withColumn("_mid", mid).withColumns(
        {"_pid": F.shiftright("_mid", _LOCAL_BITS), "_local": F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)}
    ).drop("_mid")
    numbered = checkpointed(numbered)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: this window is over `spark.sql.shuffle.partitions` rows at most.
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    out = numbered.join(F.broadcast(offsets), "_pid", "inner")
    base = F.lit(start) if isinstance(start, int) else F.col("_start")
    if not isinstance(start, int):
        out = out.crossJoin(F.broadcast(start.select(F.col("start").alias("_start"))))
    out = out.withColumn(id_col, (base + F.col("_offset") + F.col("_local") + 1).cast("bigint"))
    return out.drop("_pid", "_local", "_offset", "_start")


def high_water_mark(df: DataFrame, column: str) -> DataFrame:
    """One-row frame `start` = largest value of `column`, 0 for an empty table."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias("start"))
