"""Connected components of a table of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.tables import compacted


def connected_components(links: DataFrame) -> DataFrame:
    """The least id that each linked id can reach: columns `id` and `component`.

    `links` has integer columns `a` and `b`. Every round hangs all neighbours of an id, and the id itself,
    on the least of them: first those that are larger than the id, then the smaller ones. Long chains halve,
    and a hub's links are spread over its neighbours. It stops when a round changes nothing, which leaves
    each id linked to the least of its component. Ids without links, or only linked to themselves, are absent.
    """
    both = lambda df: df.unionByName(df.select(F.col("b").alias("a"), F.col("a").alias("b")))
    pairs = compacted(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        # Larger neighbours of each id hang on the least id around it.
        near = both(pairs)
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = near.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then the smaller neighbours of each id, and the id itself, hang on the least of them.
        floor = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(floor, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            floor.select("a", F.col("m").alias("b"))
        )
        pairs = compacted(small.filter("a <> b").distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
