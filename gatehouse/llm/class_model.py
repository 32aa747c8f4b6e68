"""A Brown class-based bigram model: classes follow classes, and each class emits its words.

Exchange clustering gives every training word its class. The commonest words are exchanged one at a time first, for a good start. Then
all words are judged at once, round by round: each goes to the class under which its neighbours in the training texts are
likeliest, until no word moves. The probability of a text is the product of its class transitions and of the words given their classes.

Which words follow each other, and how often, is a distributed table, packed by word. A round sends each task the words' classes, one
byte for each distinct word, and gets back the words that move. Word counts stay a distributed table as well: a task knows the
commonest words' counts and classes, and other words meet theirs in a join.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.tables import column, materialised
from gatehouse.llm.words import Block, WordHasher, mix
from gatehouse.operators.ids import assign_ids
from gatehouse.session import ship_package

CLASSES = 48
# Words that are exchanged one at a time before all are, and how often at most.
COMMON, SWEEPS = 1_000, 6
# Words whose counts every task knows.
HEAD = 100_000
PART_ROWS = 2_000_000
# Words whose neighbours are packed together.
SPAN = 2_048
# Stands for the end of a text among word hashes.
END = 0


def _sum_by(keys: np.ndarray, amounts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their numbers, or the sums of their amounts."""
    if amounts is None:
        return np.unique(keys, return_counts=True)
    distinct, back = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(back, amounts, len(distinct)).astype(np.int64)


def _counts(blocks: Iterator[np.ndarray], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Sums the keys of many arrays within a task and passes them on whenever they fill a part."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for block in blocks:
        waiting.append(_sum_by(block))
        if sum(len(k) for k, _ in waiting) > PART_ROWS:
            waiting.append((keys, counts))
            keys, counts = _sum_by(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
            waiting = []
            if len(keys) > PART_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names)
                keys, counts = keys[:0], counts[:0]
    waiting.append((keys, counts))
    keys, counts = _sum_by(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Block]]:
    hasher = WordHasher(fold_case=True)
    for batch in batches:
        for block in hasher.blocks(batch.column("text")):
            yield batch, block


def _place(words: np.ndarray, sorted_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands among the sorted ones, and whether it does."""
    if not len(sorted_words):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    place = np.minimum(np.searchsorted(sorted_words, words), len(sorted_words) - 1)
    return place, sorted_words[place] == words


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _counts((b.hashes.view(np.int64) for _, b in _blocks(batches)), ["word", "n"])


def _previous(tokens: np.ndarray, end: int) -> np.ndarray:
    """What stands before each token; the start of a text reads as the end of one."""
    return np.concatenate([[end], tokens[:-1]])


def _merged(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Word pairs (before, word, n) with the numbers of equal ones summed."""
    before, word, n = (np.concatenate(x) for x in zip(*parts, strict=True))
    _, first, back = np.unique(mix(before.view(np.uint64), 3) + word.view(np.uint64), return_index=True, return_inverse=True)
    return [before[first], word[first], np.bincount(back, n, len(first)).astype(np.int64)]


def _pairs(batches: Iterator[pa.RecordBatch], head: Broadcast, rare: bool) -> Iterator[pa.RecordBatch]:
    """Which word follows which, summed within a task until a part is full: pairs of common words by id, or all others by hash."""
    held, waiting, rows = [np.zeros(0, np.int64)] * 3, [], 0
    out = lambda pairs: pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["before", "word", "n"])
    hashes, ids = head.value
    for _, block in _blocks(batches):
        tokens = np.insert(block.hashes.view(np.int64), block.bounds[1:], END)
        place, known = _place(tokens, hashes)
        both = known & np.concatenate([[True], known[:-1]])
        if not rare:
            tokens = ids[place]
        pick = both != rare
        waiting.append([_previous(tokens, END if rare else ids[_place(np.array([END]), hashes)[0][0]])[pick], tokens[pick], np.ones(pick.sum(), np.int64)])
        rows += len(waiting[-1][0])
        if rows > PART_ROWS:
            held, waiting, rows = _merged([held, *waiting]), [], 0
            if len(held[0]) > PART_ROWS:
                yield out(held)
                held = [x[:0] for x in held]
    yield out(_merged([held, *waiting]))


def _planes(x: np.ndarray) -> np.ndarray:
    """Numbers by byte, lowest first, with as many bytes as the largest needs: small ones take little room and compress well."""
    width = (int(x.max()).bit_length() + 7) // 8 or 1
    return np.ascontiguousarray(x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T)


def _numbers(planes: np.ndarray) -> np.ndarray:
    kind = np.int32 if len(planes) < 4 else np.int64
    out = planes[0].astype(kind)
    for k, plane in enumerate(planes[1:], 1):
        out |= plane.astype(kind) << 8 * k
    return out


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of ids, dealt to both words and packed for each SPAN of them."""

    def packed(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        before, word, n = (np.concatenate([column(b, c) for b in waiting]) for c in ("before", "word", "n"))
        own, other, n = np.concatenate([before, word]), np.concatenate([word, before]), np.concatenate([n, n])
        keys = own // SPAN * 2 * SPAN + own % SPAN + np.repeat([0, SPAN], len(word))
        order = np.argsort(keys, kind="stable")
        part, place, other, n = keys[order] // (2 * SPAN), keys[order] % (2 * SPAN), other[order], n[order]
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        # Places are in order, so the steps between them say the same in less room.
        pieces = [
            pickle.dumps((_planes(np.diff(place[a:b], prepend=0)), _planes(other[a:b]), _planes(n[a:b])))
            for a, b in zip(cuts, np.append(cuts[1:], len(part)), strict=True)
        ]
        return pa.RecordBatch.from_arrays([pa.array(part[cuts]), pa.array(pieces, pa.binary())], ["part", "packed"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
        if sum(b.num_rows for b in waiting) > PART_ROWS:
            yield packed(waiting)
            waiting = []
    if waiting:
        yield packed(waiting)


def _pack(key: tuple, rows: pa.Table) -> pa.Table:
    """The neighbours of SPAN words: for each word those after it, then for each those before it, with their numbers."""
    pieces = [pickle.loads(x.as_py()) for x in rows.column("packed")]
    keys = np.concatenate([np.cumsum(_numbers(steps), dtype=np.int64) << 40 | _numbers(other) for steps, other, _ in pieces])
    keys, n = _sum_by(keys, np.concatenate([_numbers(n) for *_, n in pieces]))
    packed = pickle.dumps((np.searchsorted(keys >> 40, np.arange(2 * SPAN + 1)), _planes(keys & ((1 << 40) - 1)), _planes(n)))
    return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "packed": pa.array([packed], pa.binary())})


@dataclass
class Neighbours:
    """The neighbours of SPAN words from `base` on: those after each word stand at its place, those before it at its place + SPAN."""

    base: int
    bounds: np.ndarray
    packed: tuple[np.ndarray, np.ndarray]

    @cached_property
    def other(self) -> np.ndarray:
        return _numbers(self.packed[0])

    @cached_property
    def n(self) -> np.ndarray:
        return _numbers(self.packed[1])

    def of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The neighbours at these places: which of the places each belongs to, its id and its number."""
        sizes = self.bounds[places + 1] - self.bounds[places]
        at = np.arange(sizes.sum()) + np.repeat(self.bounds[places] - np.cumsum(sizes) + sizes, sizes)
        return np.repeat(np.arange(len(places)), sizes), self.other[at], self.n[at]


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[Neighbours]:
    for batch in batches:
        for part, packed in zip(batch.column("part").to_pylist(), batch.column("packed"), strict=True):
            bounds, other, n = pickle.loads(packed.as_py())
            yield Neighbours(part * SPAN, bounds, (other, n))


def word_neighbours(training: DataFrame, words: DataFrame, known: np.ndarray, ids: np.ndarray, end: int) -> DataFrame:
    """Both sides' neighbours of every word, packed. `words` has `word` and `id`; `end` is the id of the end of a text.

    Tasks know the ids of the commonest words, `known`; only pairs with a rarer word meet theirs in joins.
    """
    hashes, ids = np.append(known, END), np.append(ids, end)
    order = np.argsort(hashes)
    head = training.sparkSession.sparkContext.broadcast((hashes[order], ids[order]))
    pairs = training.mapInArrow(lambda batches: _pairs(batches, head, True), "before long, word long, n long")
    for name in ("word", "before"):
        found = words.select(F.col("word").alias(name), F.col("id").alias("found"))
        pairs = pairs.join(found, name, "left").withColumn(name, F.coalesce("found", F.lit(end))).drop("found")
    schema = "part long, packed binary"
    packs = training.mapInArrow(lambda batches: _packs(_pairs(batches, head, False)), schema).unionByName(pairs.mapInArrow(_packs, schema))
    return materialised(packs.groupBy("part").applyInArrow(_pack, schema))


def _transitions(neighbours: DataFrame, labels: np.ndarray, size: int, old: np.ndarray | None = None) -> np.ndarray:
    """How often a word of one label follows one of another; with `old` labels, by how much that has changed since them."""
    shared = neighbours.sparkSession.sparkContext.broadcast((labels, old))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, old = shared.value
        sums = np.zeros(size * size, np.int64)

        def add(before: np.ndarray, word: np.ndarray, n: np.ndarray) -> None:
            np.add.at(sums, labels[before].astype(np.int64) * size + labels[word], n)
            if old is not None:
                np.subtract.at(sums, old[before].astype(np.int64) * size + old[word], n)

        for pack in _unpack(batches):
            own = labels[pack.base : pack.base + SPAN]
            words = np.arange(len(own)) if old is None else np.flatnonzero(own != old[pack.base : pack.base + SPAN])
            if len(words):
                row, other, n = pack.of(words)
                add(pack.base + words[row], other, n)
                if old is not None:
                    # Pairs of two changed words are counted with the first.
                    row, other, n = pack.of(words + SPAN)
                    alone = labels[other] == old[other]
                    add(other[alone], pack.base + words[row[alone]], n[alone])
        pairs = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(sums[pairs])], ["pair", "n"])

    counted = neighbours.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    shared.destroy()
    pairs = np.zeros(size * size, np.int64)
    pairs[column(counted, "pair")] = column(counted, "n")
    return pairs.reshape(size, size)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each group, from the numbers of times that one follows another. The last group stays alone in class 0."""
    size = len(pairs)
    pairs = pairs.astype(float)
    order = np.argsort(-pairs.sum(0)[:-1], kind="stable")
    own = np.zeros(size, np.int64)
    own[order] = 1 + np.arange(size - 1) % (classes - 1)
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member
    table = member.T @ after
    gain = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        for g in order.tolist():
            old, loop = own[g], pairs[g, g]
            out, into = after[g].copy(), before[g].copy()
            out[old] -= loop
            into[old] -= loop
            # The table without the group, then its likelihood with the group in each class.
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= loop
            rows, columns, diagonal = table.sum(1), table.sum(0), np.diag(table)
            value = (gain(table + out) - gain(table)).sum(1) + (gain(table + into[:, None]) - gain(table)).sum(0)
            value += gain(diagonal + out + into + loop) - gain(diagonal + out) - gain(diagonal + into) + gain(diagonal)
            value -= gain(rows + out.sum() + loop + into) - gain(rows + into) + gain(columns + into.sum() + loop + out) - gain(columns + out)
            value[0] = -np.inf
            new = int(value.argmax())
            table[new] += out
            table[:, new] += into
            table[new, new] += loop
            if new != old:
                moved += 1
                own[g] = new
                after[:, old] -= pairs[:, g]
                after[:, new] += pairs[:, g]
                before[:, old] -= pairs[g]
                before[:, new] += pairs[g]
        if moved < size // 100:
            break
    return own


def _logs(table: np.ndarray) -> np.ndarray:
    """Logarithms; what never occurred is all but impossible."""
    return np.where(table > 0, np.log(np.maximum(table, 1)), -1e9)


def _likelihood(table: np.ndarray) -> float:
    """The part of the training texts' log likelihood that depends on the classes."""
    gain = lambda x: float((x * np.log(np.maximum(x, 1))).sum())
    return gain(table) - gain(table.sum(1)) - gain(table.sum(0))


def _moves(neighbours: DataFrame, classes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that are likelier in another class than in their own, and that class. Words of class CLASSES have none yet."""
    steps = _logs(table) - np.log(np.maximum(table.sum(1), 1))[:, None]
    sizes = np.log(np.maximum(table.sum(0), 1))
    # What each class is worth to a word that occurs once, by the classes before and after it.
    once = np.vstack([steps, np.zeros(CLASSES)])[:, None] + np.hstack([steps, np.zeros((CLASSES, 1))]).T - sizes
    once[..., 0] = -np.inf
    shared = neighbours.sparkSession.sparkContext.broadcast((classes, steps, sizes, once, once.argmax(2)))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, steps, sizes, once, best_once = shared.value

        def better(words: np.ndarray, own: np.ndarray, best: np.ndarray, value: np.ndarray, now: np.ndarray) -> pa.RecordBatch:
            moved = (own > 0) & (best != own) & (value > np.where(own < CLASSES, now, -np.inf) + 1e-6)
            return pa.RecordBatch.from_arrays([pa.array(words[moved]), pa.array(best[moved])], ["id", "class"])

        for pack in _unpack(batches):
            single = (np.diff(pack.bounds) == 1) & (pack.n[np.minimum(pack.bounds[:-1], len(pack.n) - 1)] == 1)
            single = (single[:SPAN] & single[SPAN:])[: len(classes) - pack.base]
            words = np.flatnonzero(single)
            own = classes[pack.base + words].astype(np.int64)
            after, before = (classes[pack.other[pack.bounds[words + side]]] for side in (0, SPAN))
            best, kept = best_once[before, after], np.minimum(own, CLASSES - 1)
            yield better(pack.base + words, own, best, once[before, after, best], once[before, after, kept])
            words = np.flatnonzero(~single)
            own, rows = classes[pack.base + words].astype(np.int64), np.arange(len(words))
            near, loops = [], np.zeros(len(words))
            for side in (0, SPAN):
                row, other, n = pack.of(words + side)
                near.append(np.bincount(row * (CLASSES + 1) + classes[other], n, len(words) * (CLASSES + 1)).astype(float).reshape(-1, CLASSES + 1))
                if not side:
                    itself = other == pack.base + words[row]
                    loops[row[itself]] = n[itself]
            after, before = near
            total = before.sum(1)
            # A word that follows itself takes that neighbour along.
            after[rows, own] -= loops
            before[rows, own] -= loops
            value = after[:, :CLASSES] @ steps.T + before[:, :CLASSES] @ steps + loops[:, None] * np.diag(steps) - total[:, None] * sizes
            value[:, 0] = -np.inf
            best = value.argmax(1)
            yield better(pack.base + words, own, best, value[rows, best], value[rows, np.minimum(own, CLASSES - 1)])

    found = neighbours.mapInArrow(move, "id long, class long").select("id", F.col("class").cast("byte").alias("class")).toArrow()
    shared.destroy()
    return column(found, "id"), column(found, "class")


def cluster_words(neighbours: DataFrame, common: np.ndarray, end: int) -> np.ndarray:
    """The class of every word by its id, with the end of a text alone in class 0.

    Words that move together can spoil each other's gain. If a round does not raise the likelihood, half of its words stay,
    and so on; a single word's move always raises it, so the search ends, and does so when no word moves.
    """
    labels = np.full(end + 1, len(common), np.int16)
    labels[common], labels[end] = np.arange(len(common)), len(common) + 1
    start = exchange_classes(_transitions(neighbours, labels, len(common) + 2))
    classes = np.full(end + 1, CLASSES, np.uint8)
    classes[common], classes[end] = start[: len(common)], 0
    table = _transitions(neighbours, classes, CLASSES + 1)[:CLASSES, :CLASSES]
    ids, new = _moves(neighbours, classes, table)
    classes[ids] = new
    table = _transitions(neighbours, classes, CLASSES)
    pick = np.random.default_rng(0)
    while True:
        ids, new = _moves(neighbours, classes, table)
        order = np.argsort(ids)
        ids, new = ids[order], new[order]
        while len(ids):
            trial = classes.copy()
            trial[ids] = new
            changed = table + _transitions(neighbours, trial, CLASSES, classes)
            if _likelihood(changed) > _likelihood(table):
                classes, table = trial, changed
                break
            some = pick.permutation(len(ids))[: len(ids) // 2]
            ids, new = ids[some], new[some]
        if not len(ids):
            return classes


@dataclass
class ClassModel:
    """What a task needs to score texts, but for the counts and classes of rarer words."""

    steps: np.ndarray  # log10 of each transition, less the emission's denominator
    head: np.ndarray
    head_counts: np.ndarray
    head_classes: np.ndarray

    def tokens(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The counts of the block's words, and the classes of its words and ends of texts; -1 is a rarer word's."""
        place, known = _place(block.hashes.view(np.int64), self.head)
        if not len(self.head):
            return known, place, np.insert(place - 1, block.bounds[1:], 0)
        return known, np.where(known, self.head_counts[place], 0), np.insert(np.where(known, self.head_classes[place], -1), block.bounds[1:], 0)


def _rare_words(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    """Each rarer word with its place in the text and the classes around it."""
    for batch, block in _blocks(batches):
        known, _, classes = model.value.tokens(block)
        owner, rare = block.owners(), np.flatnonzero(~known)
        at = rare + owner[rare]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (column(batch, "row")[block.first + owner[rare]], at, block.hashes.view(np.int64)[rare], _previous(classes, 0)[at], classes[at + 1])],
            ["row", "at", "word", "before", "after"],
        )


def _score(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    """Everything that a text's scores need but what its rarer words add."""
    m = model.value
    for batch, block in _blocks(batches):
        owner, n = block.owners(), len(block)
        _, counts, classes = m.tokens(block)
        before = _previous(classes, 0)
        ends = block.bounds[1:] + np.arange(1, n + 1)
        steps = np.where((before >= 0) & (classes >= 0), m.steps[before, classes], 0)
        yield pa.RecordBatch.from_arrays(
            [
                *(c.slice(block.first, n) for c in batch.drop_columns(["text"]).columns),
                pa.array(np.diff(block.bounds) + 1),
                pa.array(np.bincount(owner, counts > 0, n).astype(np.int64)),
                pa.array(np.bincount(owner, np.log10(counts + 1.0), n).astype(float)),
                pa.array(np.add.reduceat(steps, np.concatenate([[0], ends[:-1]]))),
            ],
            [*batch.drop_columns(["text"]).schema.names, "n_tokens", "n_head", "head_logs", "steps"],
        )


def unknown_classes(steps: np.ndarray, own: np.ndarray, emitted: np.ndarray) -> np.ndarray:
    """The likeliest class of an unknown word between two classes; CLASSES stands for a neighbour that is unknown as well."""
    before = np.vstack([steps, np.log10((own + 1) / (own + 1).sum()) - np.log10(emitted)])
    after = np.hstack([steps, np.zeros((CLASSES, 1))])
    return (before[:, 1:, None] + after[None, 1:]).argmax(1) + 1


def score_texts(documents: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Scores every text with a model learnt from those that are not held out.

    `documents` has `doc_id`, `text` and the boolean column `held_out`. Texts are lower-cased (A-Z) and split at ASCII white
    space; the end of a text is one more token. Returns `doc_id`, the held-out column, `n_tokens`, `n_known` (tokens that occur in
    training), `train_tokens`, `base_score` (log10 probability under add-one word frequencies) and `score` (under the class
    model, where each class reserves one count for unknown words, and those take the class that suits their neighbours best). Null
    texts are empty: one end. Repeated rows are scored one by one. Without training texts every token is unknown.
    """
    spark = documents.sparkSession
    ship_package(spark)
    share = spark.sparkContext.broadcast
    docs = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(held_out, F.lit(False)).alias(held_out), "text")
    training = docs.filter(~F.col(held_out)).select("text")
    words = training.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = assign_ids(words.filter("n > 0"), ["word"], -1, "id")
    texts = training.count()
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    end, tokens, distinct = totals[1], totals[0] + texts, totals[1] + (texts > 0)
    head = words.orderBy(F.desc("n"), "word").limit(HEAD).toArrow()
    known, numbers, ids = (column(head, c) for c in ("word", "n", "id"))
    classes, follows = np.zeros(1, np.uint8), np.zeros((CLASSES, CLASSES))
    if texts:
        neighbours = word_neighbours(training, words, known, ids, end)
        classes = cluster_words(neighbours, ids[:COMMON], end)
        follows = _transitions(neighbours, classes, CLASSES)
    # Each class's words: counts plus one for each distinct word and one for all unknown ones.
    own, kinds = follows.sum(0), np.bincount(classes, minlength=CLASSES)
    emitted = own + 1 + kinds
    smoothed = (follows + 0.5 * (own + 1) / (own + 1).sum() * CLASSES) / (follows.sum(1, keepdims=True) + 0.5 * CLASSES)
    steps = np.log10(smoothed) - np.log10(emitted)
    order = np.argsort(known)
    model = share(ClassModel(steps, known[order], numbers[order], classes[ids[order]].astype(np.int64)))
    scored = docs.mapInArrow(
        lambda batches: _score(batches, model), f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, {held_out} boolean, n_tokens long, n_head long, head_logs double, steps double"
    )
    rare = docs.select("row", "text").mapInArrow(lambda batches: _rare_words(batches, model), "row long, at long, word long, before long, after long")
    all_classes = share(classes)

    def classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = all_classes.value[column(batch, "id")].astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(own)], ["word", "n", "class"])

    met = rare.join(words.select("word", "n", "id").mapInArrow(classed, "word long, n long, class long"), "word", "left")
    order = Window.partitionBy("row").orderBy("at")
    near = lambda name, other: F.coalesce(F.when(F.col(name) < 0, other("class").over(order)).otherwise(F.col(name)), F.lit(CLASSES))
    guess = F.get(F.lit(unknown_classes(steps, own, emitted).ravel()), (near("before", F.lag) * (CLASSES + 1) + near("after", F.lead)).cast("int"))
    met = met.withColumn("class", F.coalesce("class", guess))
    # Of two rarer words in a row, the second counts the step between them.
    last = F.lag("class").over(order)
    table = F.lit(steps.ravel())
    step = lambda a, b: F.get(table, (a * CLASSES + b).cast("int"))
    met = met.withColumn("before", F.when(F.col("before") < 0, last).otherwise(F.col("before")))
    added = step(F.col("before"), F.col("class")) + F.when(F.col("after") >= 0, step(F.col("class"), F.col("after"))).otherwise(0.0)
    tail = met.groupBy("row").agg(F.count("n").alias("n_tail"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("tail_logs"), F.sum(added).alias("tail_steps"))
    logs = F.col("head_logs") + F.coalesce("tail_logs", F.lit(0.0)) + float(np.log10(texts + 1))
    return scored.join(tail, "row", "left").select(
        "doc_id", held_out, "n_tokens", (F.col("n_head") + F.coalesce("n_tail", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (logs + F.col("steps") + F.coalesce("tail_steps", F.lit(0.0))).alias("score"),
    )
