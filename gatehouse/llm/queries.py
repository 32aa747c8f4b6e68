"""Corpus jobs over a folder of tables: each reads `<path>/<table>.parquet` whole and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.class_model import score_texts
from gatehouse.llm.decontaminate import find_benchmark_passages
from gatehouse.llm.jaccard import join_near_copies
from gatehouse.llm.main_text import extract_main_text
from gatehouse.llm.piece_bpe import encode_and_decode
from gatehouse.llm.substrings import remove_repeated_passages
from gatehouse.llm.token_counts import count_tokens
from gatehouse.llm.token_links import align_tokenizers
from gatehouse.llm.topk import top_inner_products
from gatehouse.llm.toxicity import score_toxicity, train
from gatehouse.llm.url_filter import judge_urls

TOKEN_LIMIT = 512
TOXIC_FROM = 0.3
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, f"{name}.parquet"))


def tokenizer_file(name: str) -> bytes:
    """A tokenizer's file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fold(folds: int) -> Column:
    """The fold of a document: the CRC of its id as text, so it never changes."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The five vectors most like every fiftieth one, by exact integer inner product."""
    return top_inner_products(table(spark, path, "embeddings"), F.col("vec_id") % 50 == 0)


def token_counts(spark: SparkSession, path: str) -> DataFrame:
    """The length of every document in bytes and tokens, and whether it exceeds a context of 512 tokens."""
    counted = count_tokens(table(spark, path, "documents"), tokenizer_file("byte_bpe_50k.json").decode())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_copies(spark: SparkSession, path: str) -> DataFrame:
    """Every document's group of near copies."""
    return join_near_copies(table(spark, path, "documents"))


def url_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Which pages a crawl may keep by their address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, path, "pages").select("page_id", "url"), rules)


def text_scores(spark: SparkSession, path: str) -> DataFrame:
    """How likely every document is under a language model of the others; one in seven documents is held out."""
    return score_texts(table(spark, path, "documents").withColumn("held_out", fold(7) == 2))


def piece_codes(spark: SparkSession, path: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    return encode_and_decode(table(spark, path, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_passages(spark: SparkSession, path: str) -> DataFrame:
    """Which documents hold passages of which test items."""
    found = find_benchmark_passages(table(spark, path, "documents"), table(spark, path, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels outside one fold of four."""
    documents = table(spark, path, "documents").select("doc_id", "text")
    labels = table(spark, path, "labels").filter(fold(4) != 2).select("doc_id", "toxic")
    scored = score_toxicity(documents, train(documents, labels))
    return scored.select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """How many words of every document stand earlier in the corpus, and a digest of what is left."""
    left = remove_repeated_passages(table(spark, path, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def main_texts(spark: SparkSession, path: str) -> DataFrame:
    """Every page's article without what stands around it."""
    return extract_main_text(table(spark, path, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_links(spark: SparkSession, path: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer meet in every document."""
    names = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    return align_tokenizers(table(spark, path, "documents"), *names)
