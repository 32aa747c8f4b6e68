"""Token counts of whole texts under a byte-level BPE tokenizer.

Such a tokenizer first splits a text into pre-tokens (a word with the space before it, a number, a run of signs)
and encodes each by itself, so a text's count is the sum of its pre-tokens' lengths. Few pre-tokens make up
most of a corpus: a first pass over all documents finds them, and every task receives a small table with their
lengths. Others are encoded where they occur and kept in the worker's own cache. No pre-token is ever shuffled
with its document.
"""

from __future__ import annotations

import heapq
import json
import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gatehouse.llm.tables import slices
from gatehouse.session import ship_package

# The split pattern of byte-level BPE tokenizers.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts in Latin letters alone, which the standard library splits in half the time.
BEYOND_LATIN = re.compile(r"[^\t\n\r -~¡-ʯ]")
LETTERS, NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ʯ", "0-9²³¹¼-¾"
LATIN_PRE_TOKEN = re.compile(
    rf" ?[{LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[{NUMBERS}]+| ?[^\s{LETTERS}{NUMBERS}]+|\s+(?!\S)|\s+"
)
# Entries of the table that every task receives, and of the summary that each task keeps of its documents.
FREQUENT = 20_000
SUMMARY = 100_000
# Pre-tokens in a worker's cache.
CACHED = 1_000_000
# Documents whose pre-tokens are looked up together.
BATCH = 500


def _frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The commonest space-separated words of a task's documents with their counts."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update((text or "").split(" "))
        if len(counts) > 4 * SUMMARY:
            counts = Counter(dict(heapq.nlargest(SUMMARY, counts.items(), key=lambda x: x[1])))
    best = heapq.nlargest(FREQUENT, counts.items(), key=lambda x: (x[1], x[0]))
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in best], pa.string()), pa.array([n for _, n in best], pa.int64())], ["word", "n"])


def pre_tokens(text: str) -> list[str]:
    return (PRE_TOKEN if BEYOND_LATIN.search(text) else LATIN_PRE_TOKEN).findall(text)


class PieceLengths(dict):
    """Token counts by pre-token: starts as the frequent ones and learns others from the texts."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def encode(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, pieces: set[str]) -> None:
        """Encodes the pre-tokens that are new.

        One with a character that Unicode gained lately counts as -infinity: libraries may split there differently.
        """
        new = [piece for piece in pieces if piece not in self]
        if len(self) + len(new) > CACHED:
            self.clear()
            self.update(self.frequent)
            new = [piece for piece in pieces if piece not in self]
        self.update(zip(new, self.encode(new), strict=True))
        for piece in new:
            if not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in piece):
                self[piece] = -math.inf


@cache
def _lengths(definition: str, frequent: Broadcast) -> PieceLengths:
    """One for each worker and tokenizer, kept from task to task."""
    return PieceLengths(Tokenizer.from_str(definition), frequent.value)


def _counter(tokenizer: Broadcast, frequent: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A special token's own string counts as one token wherever it stands in a text.
        special = [t["content"] for t in json.loads(tokenizer.value)["added_tokens"] if t["special"]]
        split = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        lengths = _lengths(tokenizer.value, frequent)
        for batch in slices(batches, BATCH):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            parts = [split.split(text) if split else [text] for text in texts]
            pieces = [[pre_tokens(part) for part in own] for own in parts]
            lengths.learn(set(chain.from_iterable(chain.from_iterable(pieces))))
            counts = [len(own) - 1 + sum([sum(map(lengths.__getitem__, part)) for part in own]) for own in pieces]
            counts = [n if n >= 0 else lengths.encode([text])[0] for n, text in zip(counts, texts, strict=True)]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(counts, pa.int64())], [*rest.schema.names, "n_tokens"])

    return count


def count_tokens(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Every document's `doc_id`, `n_bytes` (UTF-8) and `n_tokens` under a tokenizer.

    `tokenizer_json` is the definition of a byte-level BPE tokenizer, as text. Counts equal those of its own library
    for the whole text, without added begin or end tokens; special tokens' strings inside a text count as those tokens.
    Null texts count as empty. Repeated rows and null ids are returned as given.
    """
    spark = documents.sparkSession
    ship_package(spark)
    docs = documents.select("doc_id", F.coalesce(F.octet_length("text").cast("long"), F.lit(0)).alias("n_bytes"), "text")
    words = docs.select("text").mapInArrow(_frequent_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    best = words.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = PieceLengths(Tokenizer.from_str(tokenizer_json), {})
    frequent.learn({piece for row in best for start in (" ", "") for piece in pre_tokens(start + row.word)})
    share = spark.sparkContext.broadcast
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_counter(share(tokenizer_json), share(dict(frequent))), f"doc_id {kind}, n_bytes long, n_tokens long")
