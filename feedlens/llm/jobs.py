"""The corpus operators as named jobs over a folder with ``documents.parquet``.

Each job runs one operator with its production settings over the whole table. Tokenizer
files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.bpe import round_trip
from feedlens.llm.exact_dedup import mark_duplicates
from feedlens.llm.language_model import score_texts
from feedlens.llm.line_rules import check_lines
from feedlens.llm.near_dedup import link_similar
from feedlens.llm.phrases import mine_phrases
from feedlens.llm.severity import grade_texts, train
from feedlens.llm.sharding import shard_by_bytes
from feedlens.llm.shuffles import small_tasks
from feedlens.llm.substring_dedup import remove_repeats
from feedlens.llm.tiling import benchmark_overlaps
from feedlens.llm.token_counts import count_tokens
from feedlens.llm.token_files import read_documents, write_tokens
from feedlens.session import new_work_dir

CONTEXT_TOKENS = 1024
END_ID = 2
SHARDS = 16


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is over the context length. Starts from an empty cache."""
    docs = documents(spark, folder).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    counted = count_tokens(docs, tokenizer("byte_bpe_50k.json"), new_work_dir(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in a store of token ids written anew and read back."""
    store = new_work_dir(spark, "token-store")
    write_tokens(documents(spark, folder), tokenizer("byte_bpe_50k.json"), store, END_ID)
    return read_documents(spark, store)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's BPE token ids, and of the bytes that they decode to."""
    code = round_trip(spark, tokenizer("byte_bpe_50k.tiktoken"))
    coded = small_tasks(documents(spark, folder).select("doc_id", "text")).select("doc_id", code("text").alias("code"))
    return coded.select(
        "doc_id", F.size("code.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("code.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("code.decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts, and whether it is the one that stays."""
    docs = documents(spark, folder).select("doc_id", "text")
    return mark_duplicates(docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of near equal bytes, and its place there."""
    docs = documents(spark, folder).select("doc_id", "text")
    placed = shard_by_bytes(docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")))), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of documents that share 85 % of their runs of four words."""
    return link_similar(documents(spark, folder).select("doc_id", "text"), words=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds most of a benchmark text, with that text and the share."""
    return benchmark_overlaps(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def label_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grades from the folder's labels: 0 is clean, 1 toxic, 2 toxic and of low quality as well."""
    grade = F.expr("if(toxic = 1, if(quality = 0, 2, 1), toxic)").alias("grade")
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", grade)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected severity, and whether it is toxic."""
    docs = documents(spark, folder).select("doc_id", "text")
    return grade_texts(docs, train(docs, label_grades(spark, folder))).drop("text")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model of six sevenths of them; the rest are held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    docs = documents(spark, folder).select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those removed as repeats of an earlier document, and a digest of the rest."""
    kept = remove_repeats(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule counts and verdict, after the lines that its source repeats are taken out."""
    return check_lines(documents(spark, folder).select("doc_id", "source", "text")).drop("source", "text", "clean_text")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of two or three words of each language."""
    return mine_phrases(documents(spark, folder))
