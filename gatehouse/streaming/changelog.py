"""Per-micro-batch output folders that a replayed batch overwrites.

A stream that writes through `foreachBatch` writes batch `n` to `<root>/batch_id=n`, replacing
whatever a failed earlier attempt of the same batch left there. After a restart Spark replays the
last uncommitted batch with the same id and the same input, so every batch's rows are stored once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from gatehouse.session import checkpointed
from gatehouse.streaming.sources import path_exists

BATCH = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int, *partitions: str) -> None:
    df.write.mode("overwrite").partitionBy(*partitions).parquet(os.path.join(root, f"{BATCH}={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every batch written under `root`, with its `batch_id`; empty before the first batch."""
    full = StructType([*schema.fields, StructField(BATCH, LongType(), True)])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def before(spark: SparkSession, root: str, schema: StructType, batch_id: int) -> DataFrame:
    """The batches written before `batch_id`, so a replay of `batch_id` ignores its own leftovers."""
    return read_batches(spark, root, schema).filter(F.col(BATCH) < batch_id)


def latest_before(spark: SparkSession, root: str, schema: StructType, batch_id: int) -> DataFrame:
    """The folder of batch `batch_id - 1` when it exists, else every batch before `batch_id`.

    Batches run one after another, so the previous batch's folder is normally there and a
    cumulative record needs only that one folder instead of a listing of the whole history.
    """
    previous = os.path.join(root, f"{BATCH}={batch_id - 1}")
    if batch_id > 0 and path_exists(spark, previous):
        return spark.read.schema(schema).parquet(previous)
    return before(spark, root, schema, batch_id).select(*schema.fieldNames())


DELIVERED = StructType().add("key", LongType()).add("day", DateType())


def first_deliveries(batch: DataFrame, root: str, batch_id: int, key: str, time: str) -> DataFrame:
    """The rows of a micro-batch that no earlier one delivered, each key once, however late they come.

    Repeats are exact copies, so they share the day of `time`. The keys delivered so far are kept by day under `root`,
    and only the days that occur in this batch are read. Nothing is held in memory between batches.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.to_date(time), F.lit("1970-01-01").cast("date"))
    rows = batch.dropDuplicates([key]).withColumn("_day", day)
    days = [row[0] for row in rows.select("_day").distinct().collect()]
    earlier = before(spark, root, DELIVERED, batch_id).filter(F.col("day").isin(days)).select("key")
    # Only keys are stored: rows may hold passwords.
    keys = rows.select(F.col(key).alias("key"), F.col("_day").alias("day"))
    fresh = checkpointed(keys.join(earlier, F.equal_null(keys["key"], earlier["key"]), "left_anti"))
    write_batch(fresh, root, batch_id, "day")
    return rows.join(fresh.select(F.col("key").alias("_fresh")), F.equal_null(F.col(key), F.col("_fresh")), "left_semi").drop("_day")
