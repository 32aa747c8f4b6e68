"""Small steps that several corpus operators share: cutting lineage and scanning sorted runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gatehouse.session import checkpoint_root

# Rows of a few numbers each that make one file.
FILE_ROWS = 200_000
# Removes a query's shuffle files at its end; else they stay until the driver collects its garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialised(df: DataFrame) -> DataFrame:
    """`df` computed once into the shared checkpoint folder, where a lost executor cannot take it. Its shuffle files go at once."""
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        # The setting holds for frames that are made under it.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)


def compacted(df: DataFrame) -> DataFrame:
    """`df` like `materialised`, in as few files as its rows need. For rows of a few numbers.

    All partitions are computed side by side first. A local file system starts processes for every file that is written, and
    each shares the whole memory of its executor for a moment, so thousands of tiny files can seem to double that memory.
    """
    held = df.persist()
    try:
        return materialised(held.coalesce(held.count() // FILE_ROWS + 1))
    finally:
        held.unpersist()


def column(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """An Arrow column without nulls as numpy."""
    return np.asarray(batch.column(name))


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of so many rows."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, max(1, batch.num_rows), rows))


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows sorted by `keys`, each with whether its predecessor and its successor have the same keys.

    The last row of a batch waits for the next one, so a run may be of any length: only one row is held.
    """
    held, held_same = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        same = np.ones(batch.num_rows - 1, bool)
        for key in keys:
            values = column(batch, key)
            same &= values[1:] == values[:-1]
        before = np.concatenate([[held_same], same])
        yield batch.slice(0, batch.num_rows - 1), before[:-1], same
        held, held_same = batch.slice(batch.num_rows - 1), bool(before[-1])
    if held is not None:
        yield held, np.array([held_same]), np.array([False])
