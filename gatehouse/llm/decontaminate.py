"""Finding and removing benchmark passages in a training corpus.

The test items, lower-cased and split into words, are put into one suffix automaton, which is small
and goes to every task. Each task streams its documents' words through it and follows the longest
stretch that matches any item. Where that reaches a window of `window` words, the stretch is a hit.
The corpus is read once and nothing is shuffled.

Most words never occur in a test item, and no match crosses such a word, nor two neighbouring words that
are never neighbours in an item. Documents are therefore cut into runs at those places; runs too short to
hold a window are skipped, the rest are read side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.automaton import SuffixAutomaton
from gatehouse.llm.words import NON_ALPHANUMERIC, Block, WordHasher
from gatehouse.session import ship_package

WINDOW = 10
# Test items are matched in parts of at most about so many words, each part with its own automaton,
# so what is sent to the tasks stays bounded however many items there are.
PART_WORDS = 500_000


class ItemIndex:
    """The automaton of some test items and, for every window in it, the items that hold it."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        hasher = WordHasher(NON_ALPHANUMERIC, fold_case=True)
        texts = pa.array([text for _, text in items], pa.string())
        rows = [b.hashes[b.bounds[i] : b.bounds[i + 1]] for b in hasher.blocks(texts) for i in range(len(b))]
        self.vocabulary = np.unique(np.concatenate(rows)) if rows else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.vocabulary >> np.uint64(48)).astype(np.int64)] = True
        self.names = [name for name, _ in items]
        sequences = [np.searchsorted(self.vocabulary, row) for row in rows]
        self.automaton = SuffixAutomaton()
        self.neighbours = np.zeros(1 << 20, bool)
        for sequence in sequences:
            self.automaton.add(sequence.tolist())
            self.neighbours[self._pair(sequence)] = True
        self.automaton.freeze(max(1, len(self.vocabulary)))
        # An item shorter than a window is one window by itself, so there can be several lengths.
        self.homes: dict[int, np.ndarray] = {}
        self.items: dict[tuple[int, int], set[int]] = {}
        for item, sequence in enumerate(sequences):
            if not len(sequence):
                continue
            size = min(window, len(sequence))
            if size not in self.homes:
                self.homes[size] = self.automaton.holding(size)
            whole = np.array([0]), np.array([len(sequence)])
            states, _ = self.automaton.longest_matches(sequence, *whole)
            for state in self.homes[size][states[size - 1 :]]:
                self.items.setdefault((size, int(state)), set()).add(item)
        self.accepted = {
            size: np.isin(home, [s for n, s in self.items if n == size]) for size, home in self.homes.items()
        }

    def _pair(self, tokens: np.ndarray) -> np.ndarray:
        """The bit that stands for each two neighbouring tokens; others may share it."""
        return (tokens[:-1] * len(self.vocabulary) + tokens[1:]) % len(self.neighbours)

    def hits(self, block: Block) -> tuple[np.ndarray, dict[int, set[int]]]:
        """Which words of the block lie in a window, and the items found in each of its texts."""
        hit = np.zeros(len(block.hashes) + 1, np.int64)
        found: dict[int, set[int]] = {}
        known = np.flatnonzero(self.maybe[(block.hashes >> np.uint64(48)).astype(np.int64)])
        if not len(known) or not self.homes:
            return hit[:-1] > 0, found
        place = np.minimum(np.searchsorted(self.vocabulary, block.hashes[known]), len(self.vocabulary) - 1)
        same = self.vocabulary[place] == block.hashes[known]
        known, token = known[same], place[same]
        if not len(known):
            return hit[:-1] > 0, found
        owner = np.searchsorted(block.bounds, known, "right") - 1
        parted = (np.diff(known) > 1) | (np.diff(owner) > 0) | ~self.neighbours[self._pair(token)]
        first = np.flatnonzero(np.concatenate([[True], parted]))
        sizes = np.diff(np.append(first, len(known)))
        enough = sizes >= min(self.homes)
        states, lengths = self.automaton.longest_matches(token, first[enough], sizes[enough])
        for size, home in self.homes.items():
            ends = np.flatnonzero((lengths >= size) & self.accepted[size][states])
            np.add.at(hit, known[ends] - size + 1, 1)
            np.add.at(hit, known[ends] + 1, -1)
            for text, state in np.unique(np.stack([owner[ends], home[states[ends]]]), axis=1).T.tolist():
                found.setdefault(text, set()).update(self.items[size, state])
        return np.cumsum(hit)[:-1] > 0, found


def without(block: Block, text: int, drop: np.ndarray) -> str:
    """The text without its dropped words; what stands before a kept word stays with it."""
    low, high = block.bounds[text], block.bounds[text + 1]
    begin = block.offsets[text]
    raw = block.text(text)
    change = np.diff(np.concatenate([[0], drop[low:high].astype(np.int8), [0]]))
    parts, at = [], 0
    for start, end in zip(np.flatnonzero(change > 0), np.flatnonzero(change < 0), strict=True):
        parts.append(raw[at : block.starts[low + start] - begin])
        at = (block.starts[low + end] if low + end < high else block.ends[low + end - 1]) - begin
    return b"".join([*parts, raw[at:]]).decode()


def _scan(window: int, indexes: list[Broadcast], with_text: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NON_ALPHANUMERIC, fold_case=True)
        for batch in batches:
            n_words, n_hit, items, texts = [], [], [], []
            for block in hasher.blocks(batch.column("text")):
                hit = np.zeros(len(block.hashes), bool)
                named: dict[int, set[str]] = {}
                for index in indexes:
                    part = index.value
                    more, found = part.hits(block)
                    hit |= more
                    for text, which in found.items():
                        named.setdefault(text, set()).update({part.names[i] for i in which} - {None})
                sums = np.concatenate([[0], np.cumsum(hit)])
                counts = np.diff(sums[block.bounds])
                n_words += np.diff(block.bounds).tolist()
                n_hit += counts.tolist()
                items += [sorted(named.get(i, ())) for i in range(len(block))]
                if with_text:
                    texts += [without(block, i, hit) if counts[i] else None for i in range(len(block))]
            out = batch.drop_columns(["text"]) if not with_text else batch
            columns = [*out.columns, pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string()))]
            names = [*out.schema.names, "n_words", "n_hit", "items"]
            if with_text:
                columns.append(pa.array(texts, pa.string()))
                names.append("clean_text")
            yield pa.RecordBatch.from_arrays(columns, names)

    return scan


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, with_text: bool = False) -> DataFrame:
    """Every document's `doc_id` with its words inside test items' windows.

    `documents` has `doc_id` and `text`, `benchmark` has `item_id` and `text`. Words are the runs of
    letters and digits, A-Z lower-cased. A window is `window` consecutive words of an item, or a whole
    item that has fewer. Returned columns: `doc_id`, `n_words`, `n_hit` (words inside any occurrence
    of a window), `items` (ids of the items found, as sorted strings) and, with `with_text`, `text` and
    `clean_text`, the text without those words (null where nothing was hit).

    A null or empty text has no words and no hits. Items without words match nothing. Repeated rows are
    judged one by one, repeated items count once, an item with a null id finds words but is not named.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    words = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    parts = int(words // PART_WORDS) + 1
    indexes = []
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        indexes.append(spark.sparkContext.broadcast(ItemIndex([tuple(row) for row in rows], window)))
    columns = documents.select("doc_id", "text")
    kind = columns.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + "text string, " * with_text + "n_words long, n_hit long, items array<string>"
    return columns.mapInArrow(_scan(window, indexes, with_text), schema + ", clean_text string" * with_text)
