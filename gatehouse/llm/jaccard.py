"""Exact Jaccard join of documents on their word shingles, through pivots and regions.

Jaccard distance is a metric, but two documents that are not near copies share hardly a shingle, so almost
every distance is 1 and whole documents are useless as pivots: no triangle inequality tells them apart. Single
shingles are good pivots. A document is nearest to the pivots it contains, and the set sizes tell how many of
its pivots a document within the threshold must contain as well. The join therefore runs in these steps.

1. Documents with equal sets form one class; one document stands for it.
2. Every representative lists enough of its shingles, least hashes first, that two linked documents have a
   known number of them in common. Of those it drops that number less one, the commonest first: the rest still
   hold a common shingle of every linked pair, while passages that many documents quote drop out.
3. A shingle's region is all representatives that list it, named for the least of them, so shingles of one group
   of near copies share one region. Documents near a border lie in several regions.
4. Regions join recursively. In each round a few members become pivots, and every member that is not yet connected
   with a pivot is compared with it, exactly, unless their distances to the region's first pivot differ by more than the
   threshold, or the shingles that either has alone already keep them apart. Members that link fall together; only
   regions with several parts left go on, with more pivots.

Nothing enumerates the pairs of a group: near copies are settled by their first pivots, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.components import connected_components
from gatehouse.llm.tables import compacted, materialised
from gatehouse.llm.words import Block, WordHasher, mix, sequence_hashes, whole
from gatehouse.operators.joins import broadcast_if_small
from gatehouse.session import ship_package

SHINGLE = 5
PERCENT = 80
# A document lists at least so many shingles beyond those that may differ, if it has them.
SPARE = 24
# How many times more pivots each round takes from a region that is not settled.
GROWTH = 8
# Most ids of region members, or pairs of them, that are sent to every task; more are joined.
MEMBERS_SENT = 1_000_000


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, one after the other, and where each text's begin."""
    at = whole(block.bounds, size)
    owner = np.searchsorted(block.bounds, at, "right") - 1
    values = sequence_hashes(block.hashes, size)[at] if len(at) else np.zeros(0, np.uint64)
    counts = np.diff(block.bounds)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        short = sequence_hashes(block.hashes[block.bounds[i] : block.bounds[i + 1]], int(counts[i]), salt=int(counts[i]))
        owner, values = np.append(owner, i), np.append(values, short)
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    owner, values = owner[new], values[new]
    return values, np.searchsorted(owner, np.arange(len(block) + 1))


def differing(n: int, percent: int) -> int:
    """How many of its n shingles a document may not share with a linked one."""
    return n * (100 - percent) // 100


def spare(n: int, percent: int) -> int:
    """How many of the shingles that a document of n lists are also listed by any document it links with.

    Of the shingles in common, which are `must` at least, those with the least hashes are in both lists. The
    difference to `must` never falls as n grows, so the number holds for linked documents of any size.
    """
    must = n - differing(n, percent)
    return min(must, max(SPARE, must // 12))


def _profiles(size: int, percent: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            for block in hasher.blocks(batch.column("text")):
                values, begins = shingle_sets(block, size)
                counts = np.diff(begins)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values, salt))]) for salt in (11, 12)]
                marks = [(s[begins[1:]] - s[begins[:-1]]).view(np.int64) for s in sums]
                listed = np.array([differing(n, percent) + spare(n, percent) for n in counts.tolist()], np.int64)
                ends = np.concatenate([[0], np.cumsum(listed)])
                take = np.repeat(begins[:-1] - ends[:-1], listed) + np.arange(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, len(block)),
                        pa.array(counts),
                        *map(pa.array, marks),
                        pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(values[take].view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "mark_a", "mark_b", "listed"],
                )

    return profile


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            for block in hasher.blocks(batch.column("text")):
                values, begins = shingle_sets(block, size)
                lists = pa.ListArray.from_arrays(begins.astype(np.int32), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, len(block)), lists], ["doc", "shingles"])

    return sets


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The Jaccard distance of the two sets of each row, and whether they link."""
    for batch in batches:
        left, right = batch.column("shingles"), batch.column("pivot_shingles")
        shared = np.zeros(batch.num_rows, np.int64)
        for i in range(batch.num_rows):
            both = np.concatenate([left[i].values.to_numpy(), right[i].values.to_numpy()])
            both.sort()
            shared[i] = np.count_nonzero(both[1:] == both[:-1])
        union = (left.value_lengths().to_numpy() + right.value_lengths().to_numpy()) - shared
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("pivot"), pa.array(shared), pa.array(union.astype(np.int64))],
            ["doc", "pivot", "shared", "union"],
        )


def _distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(doc, pivot, shared, union) of each pair. Only the sets that the pairs name are moved."""
    pivots = broadcast_if_small(pairs.select(F.col("pivot").alias("doc")).distinct(), MEMBERS_SENT)
    of_pivots = sets.join(pivots, "doc").select(F.col("doc").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    both = sets.join(broadcast_if_small(pairs, MEMBERS_SENT), "doc").join(of_pivots, "pivot")
    return both.mapInArrow(_compare, "doc long, pivot long, shared long, union long")


def _members(representatives: DataFrame, percent: int) -> DataFrame:
    """(region, doc, n, weight): the documents of each region that has several.

    `weight` is high for documents whose shingles many others list: those in the middle of a group.
    """
    listed = representatives.select(F.explode("listed").alias("shingle"), F.col("doc_id").alias("doc"), F.col("n_shingles").cast("int").alias("n"))
    same = Window.partitionBy("shingle")
    found = (
        listed.withColumns({"df": F.count("*").over(same), "region": F.min("doc").over(same)})
        .filter("df > 1")
        .groupBy("doc", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "shingle", "region"))).alias("found"))
    )
    must = F.col("n") - F.floor(F.col("n") * (100 - percent) / 100)
    in_common = F.least(must, F.greatest(F.lit(SPARE), F.floor(must / 12)))
    kept = found.withColumn("keep", (F.size("found") - in_common + 1).cast("int")).filter("keep > 0")
    regions = F.array_distinct(F.transform(F.slice("found", 1, F.col("keep")), lambda x: x["region"]))
    weight = F.aggregate("found", F.lit(0).cast("long"), lambda sum_, x: sum_ + x["df"]) / F.col("n")
    members = compacted(kept.select(F.explode(regions).alias("region"), "doc", "n", weight.alias("weight")))
    several = members.groupBy("region").agg(F.count("*").alias("size")).filter("size > 1").select("region")
    return members.join(several, "region")


def _own_shingles(sets: DataFrame) -> DataFrame:
    """(doc, own): how many shingles of a document stand in no other one."""
    single = sets.select("doc", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("doc").alias("doc"), F.count("*").alias("df"))
    return single.filter("df = 1").groupBy("doc").agg(F.count("*").alias("own"))


def _bounds(percent: int) -> dict[str, Column]:
    """What a document adds to the least possible difference to another one, less what it adds to the allowed one.

    Documents x and y of n and m shingles link when (100 + percent) * d <= (100 - percent) * (n + m), where d counts the
    shingles that only one of them has. d is at least own(x) + own(y). With `apart` shingles between each and the
    region's first pivot, d is also apart(x) + apart(y) less twice the differences that both have, and own shingles are
    never among those: d >= apart(x) - apart(y) + 2 * own(y). So x and y cannot link if alone(x) + alone(y) > 0, or
    outer(x) + inner(y) > 0, or inner(x) + outer(y) > 0.
    """
    allowed = F.col("n") * (100 - percent)
    return {
        "alone": F.col("own") * (100 + percent) - allowed,
        "outer": F.col("apart") * (100 + percent) - allowed,
        "inner": (2 * F.col("own") - F.col("apart")) * (100 + percent) - allowed,
    }


def _join_regions(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """(id, component) of the documents that link with others, found region by region.

    `part` tells which members of a region are known to be connected. A member that has been a pivot has met all
    others of its region and leaves it, and so does a member that its bounds keep from all others. A region is settled when
    those left in it are in one part; until then its pivots come from outside its largest part, those in the middle of a
    group first: they link with most of it.
    """
    links, pivots, reach = None, 1, (100 - percent) / 100 + 1e-9
    own = F.coalesce("own", F.lit(0))
    left = members.join(_own_shingles(sets), "doc", "left").withColumns(
        {"own": own, "part": F.col("doc"), "far": F.lit(None).cast("double"), "apart": F.lit(None).cast("long")}
    )
    while True:
        left = left.withColumns(_bounds(percent))
        sizes = left.groupBy("region", "part").agg(
            F.count("*").alias("size"), F.min("alone").alias("least"), F.min("inner").alias("inmost"), F.count_if(F.col("apart").isNull()).alias("unknown")
        )
        main = sizes.groupBy("region").agg(
            F.max_by("part", F.struct("size", "part")).alias("main"),
            F.count("*").alias("parts"),
            F.min("least").alias("least"),
            F.when(F.sum("unknown") == 0, F.min("inmost")).alias("inmost"),
        )
        may_link = (F.col("alone") + F.col("least") <= 0) & F.coalesce(F.col("outer") + F.col("inmost") <= 0, F.lit(True))
        left = compacted(left.join(main.filter("parts > 1").drop("parts"), "region").filter(may_link).drop("least", "inmost"))
        order = Window.partitionBy("region").orderBy(F.desc("weight"), "doc")
        chosen = compacted(
            left.filter("part <> main")
            .withColumn("turn", F.row_number().over(order))
            .filter(F.col("turn") <= pivots)
            .select("region", F.col("doc").alias("pivot"), *[F.col(c).alias(f"pivot_{c}") for c in ("n", "part", "far", "alone", "outer", "inner")])
        )
        if chosen.isEmpty():
            return connected_components(links) if links is not None else None
        window = (
            (F.col("part") != F.col("pivot_part"))
            & (F.col("alone") + F.col("pivot_alone") <= 0)
            & F.coalesce(F.greatest(F.col("outer") + F.col("pivot_inner"), F.col("inner") + F.col("pivot_outer")) <= 0, F.lit(True))
            & (F.least("n", "pivot_n") * 100 >= F.greatest("n", "pivot_n") * percent)
            & (F.col("far").isNull() | F.col("pivot_far").isNull() | (F.abs(F.col("far") - F.col("pivot_far")) <= reach))
        )
        met = compacted(left.join(chosen, "region").filter(window).select("region", "doc", "part", "pivot", "pivot_part"))
        compared = compacted(_distances(compacted(met.select("doc", "pivot").distinct()), sets))
        linked = compared.filter(F.col("shared") * 100 >= F.col("union") * percent).select("doc", "pivot")
        found = linked.select(F.col("doc").alias("a"), F.col("pivot").alias("b"))
        links = found if links is None else links.unionByName(found)
        # Parts that a link joins take the lesser name; a longer chain of parts takes another round.
        joined = met.join(linked, ["doc", "pivot"]).select("region", "part", F.col("pivot_part").alias("other"))
        joined = joined.unionByName(joined.select("region", F.col("other").alias("part"), F.col("part").alias("other")))
        names = joined.groupBy("region", "part").agg(F.min("other").alias("other"))
        rest = left.drop("main").join(chosen.select("region", F.col("pivot").alias("doc")), ["region", "doc"], "left_anti")
        if pivots == 1:
            first = chosen.select("region", "pivot").join(
                compared.select(
                    "doc", "pivot", (1 - F.col("shared") / F.col("union")).alias("far"), (F.col("union") - F.col("shared")).alias("apart")
                ),
                "pivot",
            )
            rest = rest.drop("far", "apart").join(first.drop("pivot"), ["region", "doc"], "left")
        left = rest.join(names, ["region", "part"], "left").withColumn("part", F.least("part", "other")).drop("other")
        pivots *= GROWTH


def join_near_copies(documents: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Every document with its group of near copies: `doc_id`, `n_shingles`, `component_id`.

    `documents` has an integer `doc_id` and `text`. Texts are lower-cased (A-Z) and split at ASCII white space; a
    document's set holds its distinct sequences of `size` words, or its whole word sequence if it has fewer. Two
    documents link when their sets' intersection is at least `percent` of their union. `component_id` is the least id
    that links reach from a document, itself included. The result is exact.

    Null texts and texts without words have no shingles, link with nothing and stand alone. Rows with a null id are
    returned with a null component. Rows that repeat an id are returned as often as given.
    """
    ship_package(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, mark_a long, mark_b long, listed array<long>"
    profiles = materialised(docs.mapInArrow(_profiles(size, percent), schema))
    marks = ["mark_a", "mark_b", "n_shingles"]
    classes = compacted(profiles.filter("n_shingles > 0").groupBy(*marks).agg(F.min("doc_id").alias("class_id")))
    ids = classes.filter("class_id is not null").select(F.col("class_id").alias("doc_id"))
    members = _members(profiles.join(ids, "doc_id").dropDuplicates(["doc_id"]), percent)
    # Texts are read again for the members alone, without moving the others if the members' ids fit into every task.
    wanted = broadcast_if_small(members.select(F.col("doc").alias("doc_id")).distinct(), MEMBERS_SENT)
    sets = materialised(docs.join(wanted, "doc_id").mapInArrow(_sets(size), "doc long, shingles array<long>"))
    parts = _join_regions(members, sets, percent)
    joined = profiles.select("doc_id", *marks).join(classes, marks, "left")
    if parts is not None:
        joined = joined.join(parts.withColumnRenamed("id", "class_id"), "class_id", "left")
    else:
        joined = joined.withColumn("component", F.col("class_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"))
