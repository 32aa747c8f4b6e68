"""Exact top-k search by inner product with block-at-a-time pruning.

Documents are dealt out into ranges. Within a range they are sorted by their strongest term and cut into blocks; a block keeps
its vectors as a forward index, and for each term the greatest and the least value in it. For a query the terms' best values add
up to a bound that no document of the block can exceed. Blocks are visited from the highest bound down, and a query stops when
the bound falls below its k-th score so far. Queries travel in batches, so one task holds a range and a batch, never a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.session import ship_package

RANGE, BATCH, BLOCK = 16_384, 1_024, 128


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer vectors; shorter vectors are filled up with zeros."""
    lists = table.column("terms").combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), max(1, int(sizes.max(initial=0)))), np.float64)
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return table.column("vec_id").to_numpy(), out


def search_range(queries: pa.Table, documents: pa.Table, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's id with the ids and scores of its best k documents of the range, ties to smaller ids."""
    ids, vectors = _matrix(documents)
    query_ids, wanted = _matrix(queries)
    width = max(vectors.shape[1], wanted.shape[1])
    vectors, wanted = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, wanted))
    strongest = np.abs(vectors).argmax(1)
    order = np.lexsort((ids, vectors[np.arange(len(ids)), strongest], strongest))
    ids, vectors = ids[order], vectors[order]
    begins = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, begins), np.minimum.reduceat(vectors, begins)
    bounds = np.maximum(wanted, 0) @ high.T + np.minimum(wanted, 0) @ low.T
    for query, vector, bound in zip(query_ids.tolist(), wanted, bounds, strict=True):
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable").tolist():
            if len(best) == k and bound[block] < best[-1]:
                break
            part = slice(begins[block], begins[block] + BLOCK)
            found, scores = ids[part], vectors[part] @ vector
            keep = (found != query) & ((scores >= best[-1]) if len(best) == k else True)
            best_ids, best = np.append(best_ids, found[keep]), np.append(best, scores[keep])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        yield query, best_ids, best


def top_inner_products(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k highest inner products of every query vector with all other vectors: `query_id`, `rank`, `vec_id`, `score`.

    `embeddings` has an integer `vec_id` and `embedding`; `is_query` selects the rows that search. Components become
    floor(scale * x), and scores are exact integers. Ties go to the smaller `vec_id`. Rows with a null id, a null vector or one
    with null or non-finite components take no part. Of rows that share an id, the least vector counts. A shorter vector reads
    as if zeros followed. With fewer than k others, all are returned.
    """
    ship_package(embeddings.sparkSession)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = embeddings.filter("vec_id is not null and embedding is not null").filter(usable)
    rows = rows.withColumn("asks", is_query).groupBy("vec_id").agg(F.min(terms).alias("terms"), F.max("asks").alias("asks"))
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    ranges, batches = -(-counts[0] // RANGE) or 1, -(-counts[1] // BATCH) or 1
    part = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    documents = rows.select("vec_id", "terms", part(ranges, 1).alias("range"), numbers(batches).alias("batch"))
    queries = rows.filter("asks").select("vec_id", "terms", numbers(ranges).alias("range"), part(batches, 2).alias("batch"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(search_range(left, right, k)) if left.num_rows and right.num_rows else []
        return pa.table(
            {
                "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                "vec_id": pa.array(np.concatenate([i for _, i, _ in found]).astype(np.int64) if found else [], pa.int64()),
                "score": pa.array(np.concatenate([s for _, _, s in found]).astype(np.int64) if found else [], pa.int64()),
            }
        )

    cells = ["range", "batch"]
    found = queries.groupBy(*cells).cogroup(documents.groupBy(*cells)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
