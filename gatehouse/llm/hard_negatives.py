"""Hard negatives for contrastive training, by exact threshold joins on integer vectors.

An anchor's positives are the rows of its own label that are most like it. Its hard negatives are rows of other labels that come
close to a positive without reaching it: their scores lie in a window below the positive's. Both are found by joins with a falling
threshold. A join at threshold t first leaves out of the index, for each vector, the last dimensions whose norm times the anchor's
cannot reach t: whatever scores t or more has something in an indexed dimension. It then adds up partial scores dimension by
dimension, and drops vectors that the norms of their remaining dimensions cannot carry to t. What is left is scored in full. The
threshold starts high and falls, only for the anchors whose windows are not full yet.

Anchors and rows meet in cells of bounded size. Every cell fills the windows from its own rows, so the best of all cells together
are the best of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.session import ship_package

# Rows and anchors of one cell, anchors that are joined together, and dimensions that are added up together.
ROWS, ANCHORS, TOGETHER, STEP = 16_384, 8_192, 128, 8
FIRST_GAP = 1 / 8


def vectors(lists: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as a matrix; shorter ones are filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def tail_norms(matrix: np.ndarray) -> np.ndarray:
    """For every vector, the norm of its dimensions from each step on; the last is 0."""
    squares = np.add.reduceat(matrix**2, np.arange(0, matrix.shape[1], STEP), axis=1)
    return np.sqrt(np.concatenate([np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(matrix), 1))], axis=1))


def threshold_join(
    anchors: np.ndarray, anchor_tails: np.ndarray, rows: np.ndarray, row_tails: np.ndarray, least: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (anchor, row) that score `least` of the anchor or more, with their scores."""
    # Bounds are rounded numbers, scores are not: half a point keeps every pair on the safe side.
    least = least - 0.5
    norms = anchor_tails[:, 0]
    needed = np.min(np.where(norms > 0, least / np.maximum(norms, 1e-9), np.where(least > 0, np.inf, -np.inf)))
    indexed = (row_tails >= needed).sum(1)
    order = np.argsort(-indexed, kind="stable")
    order = order[indexed[order] > 0]
    indexed = np.minimum(indexed[order], row_tails.shape[1] - 1)
    partial = np.zeros((len(anchors), len(order)))
    for step in range(row_tails.shape[1] - 1):
        held = int(np.searchsorted(-indexed, -step, "left"))
        if not held:
            break
        part = slice(step * STEP, (step + 1) * STEP)
        partial[:, :held] += anchors[:, part] @ rows[order[:held], part].T
        may = (partial[:, :held] + np.outer(anchor_tails[:, step + 1], row_tails[order[:held], step + 1]) >= least[:, None]).any(0)
        if may.mean() < 0.7:
            keep = np.concatenate([may, np.ones(len(order) - held, bool)])
            order, indexed, partial = order[keep], indexed[keep], partial[:, keep]
    rest = anchor_tails[:, indexed] * row_tails[order, indexed]
    anchor, at = np.nonzero(partial + rest >= least[:, None])
    row = order[at]
    scores = np.concatenate([np.einsum("ij,ij->i", anchors[anchor[i : i + 65536]], rows[row[i : i + 65536]]) for i in range(0, len(row), 65536)] or [np.zeros(0)])
    enough = scores >= least[anchor]
    return anchor[enough], row[enough], scores[enough].astype(np.int64)


def fill_windows(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool, percent: int = 100) -> Iterator[pa.Table]:
    """For each window of each anchor, its k best rows of the same label, or of others, with low <= percent * score <= high."""
    if not anchors.num_rows or not rows.num_rows:
        return
    lists = [table.column("terms").combine_chunks() for table in (anchors, rows)]
    width = max(1, *(int(x.value_lengths().to_numpy().max()) for x in lists))
    wanted, found = (vectors(x, width) for x in lists)
    # Dimensions in which rows are large come first, so the tails are short.
    strong = np.argsort(-(found**2).sum(0), kind="stable")
    wanted, found = wanted[:, strong], found[:, strong]
    wanted_tails, found_tails = tail_norms(wanted), tail_norms(found)
    ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    own_ids, own_labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
    windows = anchors.column("windows").combine_chunks()
    owner = np.repeat(np.arange(len(windows)), windows.value_lengths().to_numpy())
    of, of_score, low, high = (windows.flatten().field(i).to_numpy() for i in range(4))
    top = found_tails[:, 0].max()
    for begin in range(0, len(wanted), TOGETHER):
        open_ = np.flatnonzero((owner >= begin) & (owner < begin + TOGETHER))
        gap = FIRST_GAP
        while len(open_):
            asking, place = np.unique(owner[open_], return_inverse=True)
            reach = wanted_tails[asking, 0] * top + 1
            highest, lowest = np.full(len(asking), np.inf), np.full(len(asking), np.inf)
            np.minimum.at(highest, place, high[open_] / percent)
            np.minimum.at(lowest, place, low[open_] / percent)
            least = np.maximum(np.minimum(highest, reach) - gap * reach, np.maximum(lowest, -reach))
            anchor, row, score = threshold_join(wanted[asking], wanted_tails[asking], found, found_tails, least)
            fits = (own_ids[asking[anchor]] != ids[row]) & ((own_labels[asking[anchor]] == labels[row]) == same_label)
            anchor, row, score = anchor[fits], row[fits], score[fits]
            order = np.lexsort((ids[row], -score, anchor))
            anchor, row, score = anchor[order], row[order], score[order]
            begins = np.searchsorted(anchor, np.arange(len(asking) + 1))
            full = least[place] <= np.maximum(low[open_] / percent, -reach[place])
            picked, count = [], np.zeros(len(open_), np.int64)
            for i, (window, a) in enumerate(zip(open_.tolist(), place.tolist(), strict=True)):
                scores = score[begins[a] : begins[a + 1]] * percent
                # Scores fall, so a window is one stretch of them.
                first, last = np.searchsorted(-scores, -high[window], "left"), np.searchsorted(-scores, -low[window], "right")
                picked.append(np.arange(first, min(last, first + k)) + begins[a])
                count[i] = len(picked[-1])
            done = full | (count >= k)
            take = [p for p, d in zip(picked, done.tolist(), strict=True) if d]
            if take:
                at, window = np.concatenate(take), np.repeat(open_[done], count[done])
                yield pa.table(
                    {
                        "anchor_id": own_ids[owner[window]],
                        "of": of[window],
                        "of_score": of_score[window],
                        "vec_id": ids[row[at]],
                        "score": score[at],
                    }
                )
            open_ = open_[~done]
            gap *= 2


def _best(anchors: DataFrame, rows: DataFrame, n_rows: int, k: int, same_label: bool, percent: int = 100) -> DataFrame:
    """The k best rows of each window over all cells, with their `rank`."""
    n_anchors = anchors.count()
    ranges, batches = -(-n_rows // ROWS) or 1, -(-n_anchors // ANCHORS) or 1
    part = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", numbers(ranges).alias("range"), part(batches, 2).alias("batch"))
    # New names keep the two sides' columns apart, which come from one table.
    own = [F.col(c).alias(c) for c in ("vec_id", "label", "terms")]
    right = rows.select(*own, part(ranges, 1).alias("range"), numbers(batches).alias("batch"))
    schema = "anchor_id long, of long, of_score long, vec_id long, score long"
    empty = pa.schema([(name, pa.int64()) for name in ("anchor_id", "of", "of_score", "vec_id", "score")]).empty_table()

    def search(asking: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.concat_tables([empty, *fill_windows(asking, candidates, k, same_label, percent)])

    cells = ["range", "batch"]
    found = left.groupBy(*cells).cogroup(right.groupBy(*cells)).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """Hard negatives of every anchor and positive: `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`.

    `embeddings` has an integer `vec_id` and `label`, and `embedding`; `is_anchor` selects the anchors. Components become
    floor(scale * x), and scores are exact inner products; ties go to the smaller `vec_id`. An anchor's positives are its best
    other rows of the same label, as many as there are up to `positives`. The negatives of a positive are the best rows of other
    labels whose score is `low` to `high` percent of the positive's, up to `negatives`; without any there is no row.

    Rows with a null id or label, a null vector or one with null or non-finite components take no part. Of rows that share an
    id, the least vector counts. A shorter vector reads as if zeros followed.
    """
    ship_package(embeddings.sparkSession)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    kept = embeddings.filter("vec_id is not null and label is not null and embedding is not null").filter(usable)
    row = F.min(F.struct(terms.alias("terms"), F.col("label").cast("long").alias("label"), is_anchor.alias("asks"))).alias("row")
    rows = kept.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row).select("vec_id", "row.*")
    n_rows = rows.count()
    asking = rows.filter("asks").drop("asks")
    whole = F.expr(f"array(named_struct('of', -1L, 'of_score', 0L, 'low', {-(2**62)}L, 'high', {2**62}L))")
    nearest = _best(asking.withColumn("windows", whole), rows, n_rows, positives, same_label=True)
    # Below zero the upper bound lies under the lower one, so such positives have no negatives.
    bounds = F.struct(F.col("vec_id").alias("of"), F.col("score").alias("of_score"), (F.col("score") * low).alias("low"), (F.col("score") * high).alias("high"))
    windows = nearest.filter("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(bounds).alias("windows"))
    found = _best(asking.join(windows, "vec_id"), rows, n_rows, negatives, same_label=False, percent=100)
    return found.select(
        "anchor_id",
        F.col("of").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("of_score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
