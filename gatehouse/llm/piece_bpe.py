"""SentencePiece BPE encoding and decoding with numpy merge rounds.

The encoder repeats one step on many words at once: the symbols of all words lie in one flat array; every
neighbouring pair is looked up; each word merges its best pair wherever it stands, from the left; merged symbols are
compacted. It ends when no word has a pair left. This is the merge order of the library, so the ids are the same.

A text is first cut wherever no piece of the vocabulary holds the two characters side by side, so no merge can
cross. That gives short words, most of them seen before: a worker encodes each distinct word once and keeps its ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from gatehouse.llm.tables import slices
from gatehouse.session import ship_package

SPACE = "▁"
CACHED = 500_000
# Words that are encoded together; each takes several hundred bytes meanwhile.
TOGETHER = 20_000
# Words of more characters are cut first.
LONG = 24
# Documents whose words are encoded together.
BATCH = 500
# A word starts at a mark that follows anything else.
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceVocabulary:
    """The pieces of a model file's bytes, the merges they allow, and both directions of the encoding."""

    def __init__(self, model: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.unknown = model.unk_id()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        order = sorted(plain, key=lambda i: (-model.get_score(i), i))
        rank = {i: r for r, i in enumerate(order)}
        # Symbols are piece ids; characters that are no piece get numbers of their own above them.
        self.characters = {c: i for c, i in self.ids.items() if len(c) == 1}
        for piece in self.ids:
            for c in piece:
                self.characters.setdefault(c, size + len(self.characters))
        names = self.ids | self.characters
        self.other = size + len(self.characters)
        self.base = self.other + 1
        merges = []
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = names.get(piece[:cut]), names.get(piece[cut:])
                if left is not None and right is not None:
                    merges.append((left * self.base + right, rank[i], i))
        merges.sort()
        self.keys, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*merges, strict=True))
        self.symbol_of = np.full(0x110000, self.other, np.int64)
        for character, symbol in self.characters.items():
            self.symbol_of[ord(character)] = symbol
        self.digits = [str(i) for i in range(size)]
        self.surface = [p.replace(SPACE, " ") for p in self.pieces]
        for byte, i in self.bytes.items():
            self.surface[i] = chr(byte)
        # Ids that are no text by themselves: bytes of longer characters.
        self.partial = {i for byte, i in self.bytes.items() if byte >= 0x80} | {self.unknown}
        self.neighbours = {piece[k : k + 2] for piece in self.ids for k in range(len(piece) - 1)}

    def cut(self, word: str) -> list[str]:
        """The parts of a long word between which nothing can merge."""
        at = [0, *(k for k in range(1, len(word)) if word[k - 1 : k + 1] not in self.neighbours), len(word)]
        return [word[a:b] for a, b in zip(at, at[1:], strict=False)]

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair of symbols, the rank of its merge (beyond all others if it has none) and what it becomes."""
        key = left * self.base + right
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[place] == key, self.ranks[place], len(self.pieces)), self.merged[place]

    def _together(self, at: np.ndarray, word: np.ndarray, symbols: np.ndarray, rank: np.ndarray, merged: np.ndarray) -> np.ndarray:
        """Of the places of each word's best pair, those that merge in one round.

        Overlapping pairs merge from the left. A merge that makes a still better pair with a neighbour is its word's last in
        the round, as that pair comes before the places further right.
        """
        if len(at) < 2:
            return at
        number = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, number, 0))
        at = at[(number - run) % 2 == 0]
        followed = np.flatnonzero(word[at[1:]] == word[at[:-1]])
        if not len(followed):
            return at
        place = at[followed]
        # A following place is in the same word, so there is always a symbol on the right.
        better = self._pairs(merged[place], symbols[place + 2])[0] < rank[place]
        before = place - 1
        beside = (before >= 0) & (word[before] == word[place])
        adjoining = (followed > 0) & (at[followed - 1] == place - 2)
        left = np.where(adjoining, merged[place - 2], symbols[before])
        better |= beside & (self._pairs(left, merged[place])[0] < rank[place])
        last = np.zeros(len(at), np.int64)
        last[followed] = better
        earlier = np.cumsum(last) - last
        first = np.flatnonzero(np.diff(word[at], prepend=-1))
        return at[earlier == np.repeat(earlier[first], np.diff(np.append(first, len(at))))]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all words, one after the other, and where each word's begin."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols = self.symbol_of[letters]
        none, done = len(self.pieces), []
        rank, merged = (np.append(x, none) for x in self._pairs(symbols[:-1], symbols[1:]))
        rank[:-1][word[1:] != word[:-1]] = none
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.minimum.reduceat(rank, first)
            spread = np.repeat(best, np.diff(np.append(first, len(word))))
            # Words without a pair are complete and leave the arrays.
            live = spread < none
            done.append((word[~live], symbols[~live], letters[~live]))
            at = self._together(np.flatnonzero(live & (rank == spread)), word, symbols, rank, merged)
            symbols[at] = merged[at]
            live[at + 1] = False
            at = np.cumsum(live)[at] - 1
            symbols, word, letters, rank, merged = (x[live] for x in (symbols, word, letters, rank, merged))
            # Only pairs with a merged symbol have changed.
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[changed < len(symbols) - 1]
            rank[changed], merged[changed] = self._pairs(symbols[changed], symbols[changed + 1])
            rank[changed[word[changed] != word[changed + 1]]] = none
            rank[-1:] = none
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(words) + 1, np.int64)
        word, symbols, letters = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        word, symbols, letters = word[order], symbols[order], letters[order]
        # Characters without a piece are written as their UTF-8 bytes.
        rare = np.flatnonzero(symbols >= none)
        if len(rare):
            spelled = [[self.bytes[b] for b in chr(c).encode()] if self.bytes else [self.unknown] for c in letters[rare].tolist()]
            sizes = np.ones(len(symbols), np.int64)
            sizes[rare] = [len(x) for x in spelled]
            word, symbols = np.repeat(word, sizes), np.repeat(symbols, sizes)
            symbols[symbols >= none] = list(chain.from_iterable(spelled))
        return symbols, np.searchsorted(word, np.arange(len(words) + 1))

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, marks as spaces."""
        if self.partial.isdisjoint(ids):
            return "".join([self.surface[i] for i in ids])
        parts = []
        for i in ids:
            byte = self.byte_of.get(i)
            parts.append(bytes([byte]) if byte is not None else (" ⁇ " if i == self.unknown else self.surface[i]).encode())
        return b"".join(parts).decode(errors="replace")


class WordCodes(dict):
    """The words met so far, numbered, with the ids of all of them in one array."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.begins = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, words: set[str]) -> None:
        """Encodes the words that are new."""
        if len(self) > CACHED:
            self.forget()
        unseen = [word for word in words if word not in self]
        ids, begins = [self.ids], [self.begins]
        for i in range(0, len(unseen), TOGETHER):
            new = unseen[i : i + TOGETHER]
            found, ends = self._encoded(new)
            self.update(zip(new, range(len(self), len(self) + len(new)), strict=True))
            begins.append(ends + begins[-1][-1])
            ids.append(found)
        self.ids, self.begins = np.concatenate(ids), np.concatenate(begins)

    def _encoded(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and where each word's end."""
        parts = [self.vocabulary.cut(word) if len(word) > LONG else [word] for word in new]
        ids, begins = self.vocabulary.encode_words(list(chain.from_iterable(parts)))
        return ids.astype(np.int32), begins[np.cumsum([*map(len, parts)])]

    def encode(self, words: list[str]) -> np.ndarray:
        """The ids of a text of known words."""
        if not words:
            return self.ids[:0]
        number = np.array([self[word] for word in words])
        start = self.begins[number]
        sizes = self.begins[number + 1] - start
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(start - ends + sizes, sizes) + np.arange(ends[-1])]


@lru_cache(maxsize=1)
def _codes(model: bytes) -> WordCodes:
    """A worker's only one. The vocabulary is kept from task to task, the words are not: other jobs need the memory."""
    return WordCodes(PieceVocabulary(model))


def _coder(model: Broadcast, with_ids: bool):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _codes(model.value)
        for batch in slices(batches, BATCH):
            rows, digits = [], codes.vocabulary.digits
            texts = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in batch.column("text").to_pylist()]
            codes.learn(set(chain.from_iterable(texts)))
            for words in texts:
                ids = codes.encode(words).tolist()
                decoded = codes.vocabulary.decode(ids)[1:]
                written = ",".join([digits[i] for i in ids])
                digests = sha256(written.encode()).hexdigest(), sha256(decoded.encode()).hexdigest()
                rows.append((len(ids), *digests, *([ids, decoded] if with_ids else [])))
            columns = list(zip(*rows, strict=True)) or [[]] * (5 if with_ids else 3)
            kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=False))],
                [*rest.schema.names, *["n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"][: len(columns)]],
            )
        codes.forget()
        pa.default_memory_pool().release_unused()

    return code


def encode_and_decode(documents: DataFrame, model: bytes, with_ids: bool = False) -> DataFrame:
    """Every document encoded with a SentencePiece BPE model and decoded again.

    `model` holds the bytes of a model file with the identity normaliser and a dummy prefix. Returns the given columns but
    `text`, and `n_tokens`, `ids_sha256` (of the decimal ids joined by commas), `decoded_sha256` and, with `with_ids`, the
    `ids` and the `decoded` text. Null and empty texts have no ids and decode to the empty text. Ids and text equal the
    library's for the whole text, without begin or end ids.
    """
    spark = documents.sparkSession
    ship_package(spark)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields if f.name != "text")
    schema = f"{kept}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>, decoded string" * with_ids
    return documents.mapInArrow(_coder(spark.sparkContext.broadcast(model), with_ids), schema)
