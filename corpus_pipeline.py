"""Cleans a corpus in five stages and encodes what is left.

Each stage takes the documents that the one before it kept and returns documents with the same columns; the last returns their
token ids. `run` writes every stage's result as Parquet under the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.decontaminate import find_benchmark_passages
from gatehouse.llm.jaccard import join_near_copies
from gatehouse.llm.piece_bpe import encode_and_decode
from gatehouse.llm.queries import TOXIC_FROM, table, tokenizer_file
from gatehouse.llm.substrings import remove_repeated_passages
from gatehouse.llm.toxicity import score_toxicity, train
from gatehouse.session import run_folder


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own, and its column's name: ids may be absent or repeated.

    The number is a document's place in its file, so it is the same whenever the documents are read, and no text is moved for it.
    """
    try:
        place = docs.metadataColumn("_metadata")
        docs.select(place.getField("row_index"))
    except AnalysisException:
        # Documents that do not come straight from files are stored first.
        folder = os.path.join(run_folder(spark, "corpus"), "documents")
        docs.write.parquet(folder)
        docs = spark.read.parquet(folder)
        place = docs.metadataColumn("_metadata")
    row = "row"
    while row in docs.columns:
        row += "_"
    path, number = f"{row}_path", f"{row}_file"
    placed = docs.withColumns({path: place.getField("file_path"), row: place.getField("row_index")})
    # One row for each file.
    files = placed.select(path).distinct().withColumn(number, F.row_number().over(Window.orderBy(path)).cast("long"))
    rows = placed.join(F.broadcast(files), path)
    return rows.withColumn(row, F.shiftleft(F.col(number), 36) + F.col(row)).drop(path, number), row


def _with_texts(changed: DataFrame, new: Column) -> DataFrame:
    """The documents with their new text where they have one; those that it leaves without words go.

    `changed` has each document as the struct `doc`.
    """
    text, length = F.coalesce(new, "doc.text"), F.length(new).cast(changed.schema["doc"].dataType["n_chars"].dataType)
    values = {"text": text, "n_chars": F.when(new.isNull(), F.col("doc.n_chars")).otherwise(length)}
    kept = changed.filter(new.isNull() | (F.trim(new) != ""))
    return kept.select(*[values.get(c, F.col("doc").getField(c)).alias(c) for c in changed.schema["doc"].dataType.names])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model, learnt from the labelled ones, does not take for toxic."""
    model = train(docs, table(spark, sf_dir, "labels"))
    # Whole documents travel beside their text, so no column of theirs meets one of the scores.
    scored = score_toxicity(docs.select(F.struct(*docs.columns).alias("doc"), "text"), model)
    return scored.filter(F.col("score") < TOXIC_FROM).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    rows, row = _numbered(spark, docs)
    groups = join_near_copies(rows.select(F.col(row).alias("doc_id"), "text"))
    first = groups.filter("component_id = doc_id").select(F.col("doc_id").alias(row))
    return rows.join(first, row, "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand earlier; those that had none keep their text as it is."""
    rows, row = _numbered(spark, docs)
    changed = remove_repeated_passages(rows.select(F.col(row).alias("doc_id"), "text")).filter("n_removed > 0")
    whole = rows.select(F.col(row).alias("id"), F.struct(*docs.columns).alias("doc"))
    return _with_texts(whole.join(changed.select(F.col("doc_id").alias("id"), "kept_text"), "id", "left"), F.col("kept_text"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with test items."""
    # Whole documents travel in place of the id, so each text stays with its own document.
    whole = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    found = find_benchmark_passages(whole, table(spark, sf_dir, "benchmark"), with_text=True)
    return _with_texts(found.select(F.col("doc_id").alias("doc"), "clean_text"), F.col("clean_text"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    coded = encode_and_decode(docs.select("doc_id", "lang", "source", "text"), tokenizer_file("piece_bpe_32k.model"), with_ids=True)
    return coded.select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_passages", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs, folder = table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        out = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
