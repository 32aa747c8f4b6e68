"""Aligning the tokens of two tokenizers: which tokens of one cover the same bytes as which of the other.

Models with different vocabularies can only be compared, distilled or merged where their tokens meet. Every token is an interval of
bytes. All tokens of both tokenizers are sorted by their start, and a running maximum of their ends tells where no token reaches
over a border: there a new group begins. Within the groups, tokens that overlap are linked. All of this runs on flat arrays over
many words at once, and only once for each word that a worker meets.

How good a link is depends on how often its two ids are linked in the whole corpus. A first pass writes each text's links, which are
counted over all texts. Then every link meets its count: tasks receive those of the commonest pairs, whose number is limited, and the
links of all other pairs are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gatehouse.llm.tables import slices
from gatehouse.session import run_folder, ship_package

# The split pattern of byte-level BPE tokenizers.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The faster library overflows its stack on longer white space.
LONG_SPACE = re.compile(r"\s{2000}")
# A space beside other white space, or at either end of a text, does not part two words.
ODD_SPACE = re.compile(r"\s\s|^\s|\s\Z")
TEXTS, TEXT_BYTES = 500, 1 << 20
# Words that are encoded together: the libraries take many times the memory of a text while they encode it.
TOGETHER = 8_000
# Links and words that a worker keeps.
CACHED = 6_000_000
# Pairs of ids whose counts every task receives.
FREQUENT = 1_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level BPE vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteLevel:
    """A byte-level BPE tokenizer whose special tokens are plain text, and the bytes of its tokens."""

    def __init__(self, definition: str):
        self.definition = definition
        letters, model = byte_letters(), json.loads(definition)
        special = {t["id"]: t["content"].encode() for t in model["added_tokens"]}
        ids = {i: bytes(letters[c] for c in token) for token, i in model["model"]["vocab"].items() if i not in special}
        known = ids | special
        self.bytes = [known.get(i, b"") for i in range(max(known) + 1)]
        ranks = {token: i for i, token in ids.items()}
        # The faster library takes a merge's rank from its id, so ids must follow the merges.
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        made = [model["model"]["vocab"][a + b] for a, b in merges]
        self.fast = tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}) if made == sorted(made) else None

    @cached_property
    def library(self) -> Tokenizer:
        """The tokenizer's own library, which only odd texts need."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if self.fast is None or LONG_SPACE.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.int64)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


class Pieces:
    """A SentencePiece model, which puts a space before every text, and the bytes of its tokens."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        name = self.library.id_to_piece
        self.bytes = [
            bytes([int(name(i)[3:5], 16)]) if self.library.is_byte(i) else name(i).replace("▁", " ").encode()
            for i in range(self.library.get_piece_size())
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1, add_bos=False, add_eos=False)


def align(starts: list[np.ndarray], ends: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The group of every token of both tokenizers, and the links as two arrays of token numbers.

    Starts and ends are offsets into the same bytes, in order. Groups are numbered from 0.
    """
    n = len(starts[0])
    start, end = np.concatenate(starts), np.concatenate(ends)
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    new = np.ones(len(order), bool)
    new[1:] = start[order][1:] >= reached[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    # Within a group a token overlaps the other side's tokens from the first that ends after its start.
    first, last = np.searchsorted(ends[1], starts[0], "right"), np.searchsorted(starts[1], ends[0], "left")
    counts = last - first
    left = np.repeat(np.arange(n), counts)
    right = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
    return [group[:n], group[n:]], left, right


class Aligner:
    """Both tokenizers, and the groups and links of the words that a worker has seen.

    Neither tokenizer has a token that reaches over a space between two words, so a text's groups are those of its words. Texts with
    other white space around their spaces, and all texts if a vocabulary has such tokens after all, are aligned as one word.
    """

    def __init__(self, definition: str, model: bytes):
        self.sides = ByteLevel(definition), Pieces(model)
        self.by_words = not any(re.search(r"\S ", token.decode(errors="replace")) for side in self.sides for token in side.bytes)
        self.sizes = [np.array([len(b) for b in side.bytes], np.int64) for side in self.sides]
        most = max(len(side.bytes) for side in self.sides)
        # Every id as digits with what may follow it: the next token, the other tokenizer's tokens, the next group or nothing.
        self.digits = np.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(most)], object)
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.written: list[str] = []
        self.pairs = np.zeros(0, np.int64)
        # Tokens of both sides, groups, links, and whether the tokens give back the word.
        self.counts = np.zeros((0, 5), np.int64)

    def encode(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Both sides' ids of all words, the number of the word that each belongs to, and which words they give back."""
        text = " ".join(words)
        flat = [self.sides[0].encode(" " + text), np.array(self.sides[1].encode([text])[0], np.int64)]
        raw = (" " + text).encode()
        if all(b"".join(map(side.bytes.__getitem__, ids.tolist())) == raw for side, ids in zip(self.sides, flat, strict=True)):
            ends = np.cumsum([len(word.encode()) + 1 for word in words])
            return flat, [np.searchsorted(ends, np.cumsum(size[ids]), "left") for size, ids in zip(self.sizes, flat, strict=True)], np.ones(len(words), bool)
        if len(words) == 1:
            return [np.zeros(0, np.int64)] * 2, [np.zeros(0, np.int64)] * 2, np.zeros(1, bool)
        half = len(words) // 2
        (a, at_a, sound_a), (b, at_b, sound_b) = self.encode(words[:half]), self.encode(words[half:])
        join = lambda x, y, add: [np.concatenate([i, j + add]) for i, j in zip(x, y, strict=True)]
        return join(a, b, 0), join(at_a, at_b, half), np.concatenate([sound_a, sound_b])

    def learn(self, words: list[str]) -> None:
        """Encodes and aligns new words, all that can stand side by side in one text."""
        odd = [word for word in words if word[:1].isspace() or word[-1:].isspace() or not word]
        plain = [word for word in words if word and not word[0].isspace() and not word[-1].isspace()]
        pairs, counted = [self.pairs], [self.counts]
        for some in [plain[i : i + TOGETHER] for i in range(0, len(plain), TOGETHER)] + [[word] for word in odd]:
            flat, owner, sound = self.encode(some)
            ends = [np.cumsum(size[x]) for size, x in zip(self.sizes, flat, strict=True)]
            starts = [end - size[x] for end, size, x in zip(ends, self.sizes, flat, strict=True)]
            groups, a, b = align(starts, ends)
            last = np.zeros(len(flat[0]), bool)
            last[np.flatnonzero(np.diff(groups[0], append=-1))] = True
            per_word = lambda x: np.bincount(x, minlength=len(some))
            counts = [per_word(x) for x in owner]
            self.number.update(zip(some, range(len(self.written), len(self.written) + len(some)), strict=True))
            self.written += self.write(flat, groups, last, *map(np.cumsum, counts))
            pairs.append(flat[0][a] * len(self.sizes[1]) + flat[1][b])
            counted.append(np.column_stack([*counts, per_word(owner[0][last]), per_word(owner[0][a]), sound]))
        self.pairs, self.counts = np.concatenate(pairs), np.concatenate(counted)

    def write(self, flat: list[np.ndarray], groups: list[np.ndarray], last: np.ndarray, *word_ends: np.ndarray) -> list[str]:
        """Each word's groups as `a1,a2|b1;a3|b2`."""
        # Group by group, first one side's tokens and then the other's.
        order = np.argsort(np.concatenate([groups[0] * 2, groups[1] * 2 + 1]), kind="stable")
        ends = np.zeros(len(flat[1]), np.int64)
        ends[np.flatnonzero(np.diff(groups[1], append=-1))] = 2
        ends[word_ends[1][word_ends[1] > 0] - 1] = 3
        codes = np.concatenate([flat[0] + last * self.most, flat[1] + ends * self.most])[order]
        marks = self.digits[codes].tolist()
        cuts = [0, *(word_ends[0] + word_ends[1]).tolist()]
        return ["".join(marks[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)]

    def links(self, texts: list[str], with_groups: bool) -> pa.RecordBatch:
        if len(self.pairs) + 20 * len(self.written) > CACHED:
            self.clear()
        words = [([text] if not self.by_words or ODD_SPACE.search(text) else text.split(" ")) if text else [] for text in texts]
        new = {word for own in words for word in own if word not in self.number}
        if new:
            self.learn(list(new))
        sizes = np.array([len(own) for own in words], np.int64)
        at = np.fromiter((self.number[word] for own in words for word in own), np.int64, int(sizes.sum()))
        ends = np.cumsum(sizes)
        sums = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(self.counts[at], axis=0)])
        totals = sums[ends] - sums[ends - sizes]
        sound = totals[:, 4] == sizes
        totals[~sound] = 0
        at = at[np.repeat(sound, sizes)]
        places, cuts = at.tolist(), [0, *np.cumsum(sizes * sound).tolist()]
        written = [";".join([self.written[i] for i in places[begin:end]]) for begin, end in zip(cuts, cuts[1:], strict=False)]
        digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in written]
        lengths = self.counts[at, 3]
        begins = (np.cumsum(self.counts[:, 3]) - self.counts[:, 3])[at]
        pairs = self.pairs[np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
        offsets = np.concatenate([[0], np.cumsum(totals[:, 3])]).astype(np.int32)
        columns = {name: pa.array(totals[:, i]) for i, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))}
        columns |= {"groups_sha256": pa.array(digests, pa.string()), "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs))}
        if with_groups:
            columns["groups"] = pa.array(written, pa.string())
        return pa.RecordBatch.from_pydict(columns)


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """A worker's only one, kept from task to task and from job to job while the tokenizers are the same."""
    return Aligner(definition, model)


def _linker(definition: Broadcast, model: Broadcast, with_groups: bool):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition.value, model.value)
        # Numbers that no other task gives; only those of the attempt that Spark keeps are written.
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, TEXTS):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            begin = 0
            while begin < len(texts):
                end, size = begin + 1, len(texts[begin])
                while end < len(texts) and size < TEXT_BYTES:
                    size += len(texts[end])
                    end += 1
                found = aligner.links(texts[begin:end], with_groups)
                ids = batch.column("doc_id").slice(begin, end - begin)
                rows = pa.array(np.arange(row, row + end - begin))
                yield pa.RecordBatch.from_arrays([rows, ids, *found.columns], ["row", "doc_id", *found.schema.names])
                row += end - begin
                begin = end
        aligner.clear()
        pa.default_memory_pool().release_unused()

    return link


def align_tokenizers(documents: DataFrame, tokenizer_json: str, piece_model: bytes, with_groups: bool = False) -> DataFrame:
    """How the tokens of a byte-level BPE tokenizer (A) and a SentencePiece model (B) meet in every text.

    `documents` has `doc_id` and `text`. A encodes a space and the text, B the text, before which it puts the space itself; special
    tokens are not added, and their strings in a text are plain text. Returns `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`,
    `n_best` (links whose pair of ids is linked as often in the corpus as any pair with the same B id), `count_sum` (the corpus
    counts of all links' pairs, added up) and `groups_sha256`, the digest of the groups as written by `with_groups`:
    `a1,a2|b1;a3|b2`. Texts that are null or empty, or whose tokens do not give back a space and the text, have no tokens, zeros
    and an empty digest. Repeated rows and null ids are returned as given, and all count.
    """
    spark = documents.sparkSession
    ship_package(spark)
    share = spark.sparkContext.broadcast
    kind = documents.schema["doc_id"].dataType.simpleString()
    kept = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    groups = ", groups string" if with_groups else ""
    linker = _linker(share(tokenizer_json), share(piece_model), with_groups)
    folder = run_folder(spark, "token-links")
    stored = lambda df, name: df.write.parquet(os.path.join(folder, name)) or spark.read.parquet(os.path.join(folder, name))
    links = stored(documents.select("doc_id", "text").mapInArrow(linker, f"row long, {kept}, pairs array<long>{groups}"), "links.parquet")

    # An id meets at most the other vocabulary, so these windows are bounded by it.
    most = F.max("times").over(Window.partitionBy(F.col("pair") % Pieces(piece_model).library.get_piece_size()))
    each = links.select("row", F.explode("pairs").alias("pair"))
    counts = stored(each.groupBy("pair").agg(F.count("*").alias("times")).withColumn("best", F.col("times") == most), "pairs.parquet")
    frequent = counts
    if counts.count() > FREQUENT:
        frequent = stored(counts.orderBy(F.desc("times"), "pair").limit(FREQUENT), "frequent.parquet")
    known = each.join(F.broadcast(frequent), "pair")
    if frequent is not counts:
        known = known.unionByName(each.join(F.broadcast(frequent), "pair", "left_anti").join(counts, "pair"))
    sums = known.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("times").alias("count_sum"))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", *(["groups"] if with_groups else [])]
    return links.drop("pairs").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(*columns)
