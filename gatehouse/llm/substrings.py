"""Removing passages that stand earlier in the corpus, found by doubling their length.

Two equal windows of words also agree in every shorter sequence inside them. So the search starts with
short sequences: of each window only the one with the least hash, which is the same in every copy of the
window and which neighbouring windows mostly share. Only windows whose short sequence occurs twice are
extended to twice the length, and so on up to the window itself. Unique text, nearly all of a corpus,
thus leaves the search after one row for every few words.

For a full window the first occurrence is what counts: it is one row for each distinct window however often
it is copied, and it goes back to its own document. A candidate that is not its window's first occurrence is
a repetition, and its words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.tables import column, materialised, runs
from gatehouse.llm.words import Block, WordHasher, mix, sequence_hashes, whole
from gatehouse.session import ship_package

WINDOW = 20
HIGHEST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _over(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """`pick` (minimum or maximum) over each `size` neighbouring values, by doubling."""
    reach, out = 1, values
    while reach * 2 <= size:
        out = pick(out[:-reach], out[reach:])
        reach *= 2
    rest = size - reach
    return pick(out[:-rest], out[rest:]) if rest else out


class Windows:
    """The windows of a block's texts, and the shorter sequences that stand for them."""

    def __init__(self, block: Block, window: int):
        self.block, self.window = block, window
        self.starts = whole(block.bounds, window)
        self.live = np.ones(len(self.starts), bool)

    def _least(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        short = sequence_hashes(self.block.hashes, length)
        return short, _over(short, self.window - length + 1, np.minimum)[self.starts]

    def anchors(self, length: int) -> np.ndarray:
        """Positions of the sequences that stand for the live windows, and their hashes."""
        if not self.live.any():
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        short, least = self._least(length)
        span = self.window - length
        wanted = np.zeros(len(short) + span, np.uint64)
        wanted[self.starts[self.live] + span] = least[self.live]
        at = np.flatnonzero(_over(wanted, span + 1, np.maximum) == short)
        return at, short[at]

    def keep(self, length: int, repeated: np.ndarray) -> None:
        """Leaves only the windows whose sequence of `length` words is among the repeated positions."""
        if not len(repeated):
            self.live[:] = False
        elif self.live.any():
            short, least = self._least(length)
            marked = np.full(len(short), HIGHEST)
            marked[repeated] = short[repeated]
            self.live &= _over(marked, self.window - length + 1, np.minimum)[self.starts] == least


def _lengths(window: int, first: int) -> list[int]:
    """`first` and its doubles below the window."""
    out = []
    while first < window:
        out.append(first)
        first *= 2
    return out


def _positions(lists: pa.Array, block: Block) -> np.ndarray:
    """The positions listed for the block's texts, as positions in the block."""
    part = lists.slice(block.first, len(block))
    sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return part.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(block.bounds[:-1], sizes)


def _live_windows(batch: pa.RecordBatch, window: int, lengths: list[int]) -> Iterator[tuple[Block, Windows]]:
    hasher = WordHasher()
    for block in hasher.blocks(batch.column("text")):
        windows = Windows(block, window)
        for length in lengths:
            windows.keep(length, _positions(batch.column(f"repeated_{length}"), block))
        yield block, windows


def _emit_anchors(window: int, lengths: list[int], length: int):
    """Rows (hash, doc_id, pos) of the sequences that stand for the windows still in the search."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for block, windows in _live_windows(batch, window, lengths):
                at, hashes = windows.anchors(length)
                owner = np.searchsorted(block.bounds, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[block.first + owner]), pa.array((at - block.bounds[owner]).astype(np.int32))],
                    ["hash", "doc_id", "pos"],
                )

    return emit


def _emit_windows(window: int, lengths: list[int]):
    """Rows (hash, check, doc_id, pos) of the candidate windows, each window's first in the batch only."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            parts = []
            for block, windows in _live_windows(batch, window, lengths):
                at = windows.starts[windows.live]
                hashes = sequence_hashes(block.hashes, window)[at] if len(at) else np.zeros(0, np.uint64)
                checks = sequence_hashes(block.hashes, window, salt=1)[at] if len(at) else hashes
                owner = np.searchsorted(block.bounds, at, "right") - 1
                parts.append((hashes, mix(checks) >> np.uint64(33), ids[block.first + owner], at - block.bounds[owner]))
            hashes, checks, docs, places = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else [np.zeros(0)] * 4
            order = np.lexsort((places, docs, checks, hashes))
            hashes, checks, docs, places = hashes[order], checks[order], docs[order], places[order]
            new = np.ones(len(order), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[new].astype(np.uint64).view(np.int64)),
                    pa.array(checks[new].astype(np.int32)),
                    pa.array(docs[new].astype(np.int64)),
                    pa.array(places[new].astype(np.int32)),
                ],
                ["hash", "check", "doc_id", "pos"],
            )

    return emit


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, before, after in runs(batches, ["hash"]):
        yield rows.filter(pa.array(before | after)).select(["doc_id", "pos"])


def _first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, before, _ in runs(batches, ["hash", "check"]):
        yield rows.filter(pa.array(~before)).select(["doc_id", "pos"])


def _remove(window: int, lengths: list[int]):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for block, windows in _live_windows(batch, window, lengths):
                again = np.zeros(len(block.hashes) + 1, np.int64)
                again[windows.starts[windows.live]] = 1
                again[_positions(batch.column("firsts"), block)] = 0
                at = np.flatnonzero(again)
                again[:] = 0
                np.add.at(again, at, 1)
                np.add.at(again, at + window, -1)
                drop = np.cumsum(again)[:-1] > 0
                counts = np.diff(np.concatenate([[0], np.cumsum(drop)])[block.bounds])
                n_words += np.diff(block.bounds).tolist()
                n_removed += counts.tolist()
                for i in range(len(block)):
                    words = block.text(i).split()
                    if counts[i]:
                        stay = np.flatnonzero(~drop[block.bounds[i] : block.bounds[i + 1]])
                        words = [words[k] for k in stay.tolist()]
                    kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return remove


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, first_length: int | None = None) -> DataFrame:
    """Every document without the passages of `window` or more words that stand earlier in the corpus.

    `documents` has an integer `doc_id` and `text`; other columns are ignored. Words are runs of anything but
    ASCII white space, compared as they are. A word is removed if any window of `window` consecutive words
    around it also starts earlier: in a document with a smaller id, or before it in the same one. All windows
    are judged on the given texts, not on what is left of them. The search starts with sequences of
    `first_length` words (half a window by default) and doubles it.

    Returns `doc_id`, `n_words`, `n_removed` and `kept_text`, the kept words joined by single spaces. Null
    and empty texts have no words. A row with a null id is compared with nothing and keeps all its words.
    Rows that share an id count as one document, so exact repeats of a row do not remove each other's words.
    """
    ship_package(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs
    lengths = _lengths(window, first_length or max(1, window // 2))
    for i, length in enumerate(lengths):
        emit = _emit_anchors(window, lengths[:i], length)
        source = known.filter("doc_id is not null") if not i else known
        anchors = source.mapInArrow(emit, "hash long, doc_id long, pos int").filter("doc_id is not null")
        again = anchors.repartition("hash").sortWithinPartitions("hash").mapInArrow(_repeated, "doc_id long, pos int")
        lists = materialised(again.groupBy("doc_id").agg(F.collect_set("pos").alias(f"repeated_{length}")))
        known = known.join(lists, "doc_id", "left")
    windows = known.mapInArrow(_emit_windows(window, lengths), "hash long, check int, doc_id long, pos int")
    ordered = windows.repartition("hash", "check").sortWithinPartitions("hash", "check", "doc_id", "pos")
    firsts = ordered.mapInArrow(_first, "doc_id long, pos int").groupBy("doc_id").agg(F.collect_set("pos").alias("firsts"))
    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    return known.join(firsts, "doc_id", "left").mapInArrow(_remove(window, lengths), schema)
