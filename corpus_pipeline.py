"""From raw documents to token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before has kept, as a table in the shared work folder, and
the folder with the corpus' other tables (labels and benchmark). All but the last
return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import jobs
from feedlens.llm.bpe import BATCH_ROWS, round_trip
from feedlens.llm.exact_dedup import drop_duplicates
from feedlens.llm.near_dedup import link_similar
from feedlens.llm.severity import grade_texts, train
from feedlens.llm.shuffles import small_tasks
from feedlens.llm.slots import without
from feedlens.llm.tiling import benchmark_overlaps
from feedlens.session import new_work_dir


def _key() -> Column:
    """The row's id. Rows without one are told apart by their texts; they come after all ids below 2^62."""
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("bigint"), by_text)


def _less(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``gone``."""
    keyed = docs.select(_key().alias("key"), F.struct("*").alias("row"))
    return without(keyed, gone, "key").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't more likely toxic than clean. Null texts stay."""
    model = train(docs, jobs.label_grades(spark, sf_dir))
    return grade_texts(docs, model).where("not toxic").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, the one with the largest id. Null texts count as empty."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that similarity of 0.8 or more in runs of five words holds together: the one of lowest id."""
    linked = link_similar(docs.select(_key().alias("doc_id"), "text"), words=5, percent=80)
    return _less(docs, linked.where("component_id != doc_id").select("doc_id"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold most of a benchmark text."""
    found = benchmark_overlaps(docs.select(_key().alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _less(docs, found.select("doc_id"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its very text. Null texts have no tokens."""
    code = round_trip(spark, jobs.tokenizer("byte_bpe_50k.tiktoken"))
    texts = small_tasks(docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text")))
    coded = texts.withColumn("code", code("text"))
    return coded.select("doc_id", "source", F.size("code.ids").alias("n_tokens"), F.col("code.ids").alias("token_ids"),
                        (F.col("code.decoded") == F.col("text").cast("binary")).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; what each returns is written, and read by the next.

    Python workers live on from stage to stage, so all stages send them texts in the small batches that encoding needs.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    folder = new_work_dir(spark, "corpus")
    docs = jobs.documents(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
