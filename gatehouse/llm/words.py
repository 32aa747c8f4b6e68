"""Words of whole texts as 64-bit hashes, computed with numpy over Arrow string columns.

Text operators compare words and sequences of words, never their spelling, so a task turns a
column of texts into one flat array of word hashes plus each text's range in it. All work is on
arrays: one pass finds the word boundaries, one running sum gives every word's polynomial hash.
A text is never cut: blocks are split between texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but digits and letters; bytes of other characters always belong to words.
NON_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
BLOCK_BYTES = 1 << 20
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spreads 64-bit values over the whole range; a bijection for each salt."""
    x = values ^ U64((salt * 0xD6E8FEB86659FD93) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, U64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Block:
    """Consecutive texts: words `bounds[i]:bounds[i + 1]` belong to text `first + i`."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def owners(self) -> np.ndarray:
        """The text of every word, counted from the block's first."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


class WordHasher:
    """Splits texts at `separators` and hashes each word; `fold_case` makes A-Z equal a-z."""

    def __init__(self, separators: bytes = WHITESPACE, fold_case: bool = False):
        self.in_word = np.ones(256, bool)
        self.in_word[list(separators)] = False
        codes = np.arange(256, dtype=U64)
        if fold_case:
            self.in_word[65:91] = self.in_word[97:123]
            codes[65:91] = codes[97:123]
        self.values = mix(codes + U64(1), 7)

    def blocks(self, texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
        """The column's texts in order; null reads as empty."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        n = len(texts)
        if not n:
            return
        _, raw_offsets, raw = texts.buffers()
        offsets = np.frombuffer(raw_offsets, np.int64)[texts.offset : texts.offset + n + 1]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        first = 0
        while first < n:
            last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
            last = min(max(last, first + 1), n)
            part = offsets[first : last + 1]
            yield self._block(first, data[part[0] : part[-1]], part - part[0])
            first = last

    def _block(self, first: int, data: np.ndarray, offsets: np.ndarray) -> Block:
        size = len(data)
        if not size:
            none = np.zeros(0, np.int64)
            return Block(first, np.zeros(len(offsets), np.int64), none.astype(U64), none, none, data, offsets)
        word = self.in_word[data]
        # A word starts after a separator or at a text's first byte, and ends likewise.
        cut = np.zeros(size + 1, bool)
        cut[offsets] = True
        before = np.empty(size, bool)
        before[0] = False
        before[1:] = word[:-1]
        starts = np.flatnonzero(word & (~before | cut[:-1]))
        after = np.empty(size, bool)
        after[-1] = False
        after[:-1] = word[1:]
        ends = np.flatnonzero(word & (~after | cut[1:])) + 1
        up, down = _POWERS.upto(size + 1)
        sums = np.zeros(size + 1, U64)
        np.cumsum(self.values[data] * up[:size], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        return Block(first, np.searchsorted(starts, offsets), hashes, starts, ends, data, offsets)


def hash_word(hasher: WordHasher, word: str) -> int:
    """The hash that `hasher` gives this single word."""
    return int(next(hasher.blocks(pa.array([word]))).hashes[0])


def sequence_hashes(words: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """One hash for the `length` words that start at each position; the last positions have none.

    Built by doubling: the hash of 2k words joins those of two neighbouring sequences of k.
    """
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, U64)
    power, size, out, done = mix(words, salt + 1), 1, None, 0
    while True:
        if length & size:
            if out is None:
                out = power[:count] if size == length else power.copy()
            else:
                m = min(len(out), len(power) - done)
                out = mix(out[:m] * U64(0xC2B2AE3D27D4EB4F) + power[done : done + m], salt)
            done += size
        if done == length:
            return out[:count]
        power = mix(power[:-size] * U64(0x9FB21C651E98DF25) + power[size:], salt + 2)
        size *= 2


def whole(bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions at which `length` words of one text start, in order."""
    sizes = np.maximum(np.diff(bounds) - length + 1, 0)
    total = int(sizes.sum())
    return np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(total)
