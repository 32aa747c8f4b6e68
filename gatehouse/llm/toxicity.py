"""Toxicity scores from a subsequence string kernel, with a support vector machine on Nystroem landmarks.

Insults are bent, broken up and inflected, so words are compared by the letter triples they contain in order, with gaps: a
triple weighs less the further it is spread, and letters put in between only widen gaps. A word's kernel with a fixed set of
landmark words is its feature vector; the machine learns on these which words make a text toxic. Since kernel and machine are
both sums over triples, the trained model is one table with a weight for each triple, and that is all that the tasks need.

Labels belong to texts, not to words. Words that stand mostly in toxic texts are taken for insults, the others for harmless;
each further fit adds the harmless words that the last one took for insults. A text's score is that of its worst word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.tables import materialised
from gatehouse.llm.words import WordHasher
from gatehouse.session import ship_package

GAP, DECAY, LANDMARKS = 4, 0.7, 128
# Most labelled documents that the fits read, and most words of each kind in one fit: clean texts hold misspelt insults too, and
# with every harmless word a fit learns to overlook them.
LABELLED, INSULTS, HARMLESS = 20_000, 4_000, 20_000
FITS = 3
LETTERS = 28
EDGE = 27


def _letters() -> np.ndarray:
    """Bytes as letters: a to z are 1 to 26, accents fall away, digits stand for letters of their shape.

    Anything else is skipped (-1), so signs put between letters change nothing.
    """
    table = np.full(256, -1)
    for digit, letter in zip(b"013457", b"oieast", strict=True):
        table[digit] = letter - 96
    for i in range(26):
        table[65 + i] = table[97 + i] = i + 1
    for low in range(0x80, 0xC0):
        plain = unicodedata.normalize("NFD", chr(0xC0 + (low & 0x3F)))[0].lower()
        table[low] = ord(plain) - 96 if "a" <= plain <= "z" else -1
    return table


_TABLE = _letters()


def _triples(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words, each between two edge marks and followed by room for gaps, and where they begin."""
    sizes = ends - starts
    flat = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    letter, word = _TABLE[data[flat]], np.repeat(np.arange(len(sizes)), sizes)
    word, letter = word[letter >= 0], letter[letter >= 0]
    counts = np.bincount(word, minlength=len(sizes))
    begins = np.concatenate([[0], np.cumsum(counts + 2 + 2 * GAP)])
    out = np.zeros(begins[-1] + 2 * GAP, np.int64)
    out[begins[:-1]] = EDGE
    out[np.arange(len(letter)) + 1 + word * (2 + 2 * GAP)] = letter
    out[begins[:-1] + counts + 1] = EDGE
    return out, begins


def _sums(letters: np.ndarray, begins: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each word, the sum of its triples' weights, scaled to unit length of the triples."""
    n = int(begins[-1])
    if not n:
        return np.zeros((0, *weights.shape[1:]))
    total, norm = np.zeros((n, *weights.shape[1:]), np.float32), np.zeros(n, np.float32)
    for a in range(1, GAP + 1):
        for b in range(1, GAP + 1):
            x, y, z = letters[:n], letters[a : a + n], letters[a + b : a + b + n]
            decay = DECAY ** (a + b - 2)
            real = (x > 0) & (y > 0) & (z > 0)
            code = np.where(real, (x * LETTERS + y) * LETTERS + z, 0)
            total += weights[code] * np.float32(decay)
            norm += real * np.float32(decay * decay)
    summed = np.add.reduceat(total, begins[:-1], axis=0)
    length = np.sqrt(np.maximum(np.add.reduceat(norm, begins[:-1]), 1e-9))
    return summed / (length[:, None] if summed.ndim == 2 else length)


@dataclass
class ToxicityModel:
    """Weights of the letter triples, an offset, and the slope and offset that turn sums into scores."""

    weights: np.ndarray
    offset: float
    slope: float = 4.0
    shift: float = 0.0

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _sums(*_triples(data, starts, ends), self.weights) + self.offset

    def texts(self, texts: pa.Array) -> np.ndarray:
        """The sum of each text's worst word; the offset less one if it has none."""
        worst = []
        for block in WordHasher(fold_case=True).blocks(texts):
            out = np.full(len(block), self.offset - 1)
            if len(block.hashes):
                _, first, back = np.unique(block.hashes, return_index=True, return_inverse=True)
                values = self.words(block.data, block.starts[first], block.ends[first])[back]
                some = np.flatnonzero(np.diff(block.bounds))
                out[some] = np.maximum.reduceat(values, block.bounds[some])
            worst.append(out)
        return np.concatenate(worst) if worst else np.zeros(0)

    def score(self, sums: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * sums + self.shift, -30, 30)))


def _encode(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in raw])
    return np.frombuffer(b"".join(raw), np.uint8), ends - [len(w) for w in raw], ends


def _fit(found: dict[str, int], harmless: list[str]) -> ToxicityModel:
    """A linear machine with squared hinge loss on the landmarks' kernel features.

    `found` has the insults with the number of texts that hold each, which is their importance.
    """
    insults = list(found)
    marks = insults[:LANDMARKS]
    table = np.zeros((LETTERS**3, len(marks)), np.float32)
    for i, mark in enumerate(marks):
        letters, begins = _triples(*_encode([mark]))
        n = int(begins[-1])
        for a in range(1, GAP + 1):
            for b in range(1, GAP + 1):
                x, y, z = letters[:n], letters[a : a + n], letters[a + b : a + b + n]
                real = (x > 0) & (y > 0) & (z > 0)
                np.add.at(table[:, i], ((x * LETTERS + y) * LETTERS + z)[real], DECAY ** (a + b - 2))
        table[:, i] /= max(1e-9, np.linalg.norm(table[:, i]))
    words = insults + harmless
    kernel = np.concatenate([_sums(*_triples(*_encode(words[i : i + 2000])), table) for i in range(0, len(words), 2000)]).astype(float)
    values, vectors = np.linalg.eigh((table.T @ table).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-3))
    x = np.column_stack([kernel @ root, np.ones(len(words))])
    y = np.where(np.arange(len(words)) < len(insults), 1.0, -1.0)
    importance = np.ones(len(words))
    importance[: len(insults)] = np.array(list(found.values())) * len(harmless) / sum(found.values())
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        weighted = x[active] * importance[active, None]
        new = np.linalg.solve(weighted.T @ x[active] + 1e-2 * np.eye(len(w)), weighted.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return ToxicityModel((table @ (root @ w[:-1])).astype(np.float32), float(w[-1]))


def _word_values(model: Broadcast):
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            sums = model.value.words(*_encode(words)) if words else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(sums.astype(float))], ["word", "value"])

    return values


def labelled_texts(documents: DataFrame, labels: DataFrame, rows: int = LABELLED) -> DataFrame:
    """`text` and `toxic` (1 or 0) of at most `rows` labelled documents, those with the least hashes of their ids.

    So few ids reach every task, and no text of another document is moved. Copies of a text say nothing new and count once.
    """
    chosen = labels.filter("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = documents.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")
    return materialised(found.groupBy("text").agg(F.max("toxic").alias("toxic")))


def train(documents: DataFrame, labels: DataFrame, rows: int = LABELLED) -> ToxicityModel | None:
    """Fits a model to the labelled documents; None if one kind is missing. `labels` has `doc_id` and `toxic` (1 or 0).

    The fits read at most `rows` labelled documents. Words are counted and judged over all of them; each fit takes common and
    random harmless words, and those that the fit before it took for insults first.
    """
    ship_package(documents.sparkSession)
    spark = documents.sparkSession
    labelled = labelled_texts(documents, labels, rows)
    words = F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D.,;:!?()\"]+"))
    counts = (
        labelled.select(F.explode(words).alias("word"), "toxic")
        .filter("word <> ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    )
    rate = labelled.agg(F.avg("toxic")).first()[0]
    if not rate or rate == 1:
        return None
    # An insult stands in toxic texts far more often than chance allows.
    surprise = F.col("bad") * F.log(F.col("bad") / F.col("n") / rate)
    kinds = materialised(counts.withColumn("insult", (F.col("bad") >= 3) & (F.col("bad") >= 0.9 * F.col("n")) & (surprise > 16)))
    insults = {r.word: r.bad for r in kinds.filter("insult").orderBy(surprise.desc(), "word").limit(INSULTS).collect()}
    clean = kinds.filter("bad <= n * 0.5 and n - bad >= 1").select("word", "n")
    harmless = [r.word for r in clean.orderBy(F.desc("n"), "word").limit(HARMLESS // 2).collect()]
    harmless += [r.word for r in clean.orderBy(F.xxhash64("word"), "word").limit(HARMLESS // 2).collect()]
    if not insults or not harmless:
        return None
    model = _fit(insults, harmless)
    for _ in range(FITS - 1):
        judged = clean.select("word").mapInArrow(_word_values(spark.sparkContext.broadcast(model)), "word string, value double")
        hard = [r.word for r in judged.filter("value > -0.7").orderBy(F.desc("value"), "word").limit(HARMLESS // 2).collect()]
        harmless = sorted({*harmless, *hard})
        model = _fit(insults, harmless)
    shared = spark.sparkContext.broadcast(model)
    judged = labelled.mapInArrow(_text_values(shared), "toxic int, value double").toPandas()
    model.slope, model.shift = _calibrate(judged["value"].to_numpy(), judged["toxic"].to_numpy())
    return model


def _text_values(model: Broadcast):
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").cast(pa.int32()), pa.array(model.value.texts(batch.column("text")))], ["toxic", "value"]
            )

    return values


def _calibrate(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift that give the best cut between the kinds a score of 0.3."""
    order = np.argsort(values)
    values, toxic = values[order], toxic[order]
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum((1 - toxic)[::-1])[::-1], [0]])
    best = np.flatnonzero(wrong == wrong.min())
    at = best[len(best) // 2]
    cut = (values[max(0, at - 1)] + values[min(len(values) - 1, at)]) / 2
    return 4.0, float(np.log(0.3 / 0.7) - 4.0 * cut)


def _scorer(model: Broadcast):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.value.score(model.value.texts(batch.column("text")))
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(values)], [*rest.schema.names, "score"])

    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The given columns but `text`, and `score`: 0 to 1, higher for texts that are likelier toxic.

    Only the text counts. Null and empty texts get the least score. Without a model every score is 0.
    """
    if model is None:
        return documents.drop("text").withColumn("score", F.lit(0.0))
    ship_package(documents.sparkSession)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields if f.name != "text")
    return documents.mapInArrow(_scorer(documents.sparkSession.sparkContext.broadcast(model)), f"{kept}, score double")
