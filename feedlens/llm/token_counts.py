"""Token counts behind a cache keyed by content.

The cache is a Parquet table of (tokenizer, content, n_tokens): digests of a tokenizer
file and of a text, and the count. Only distinct texts that are not in it yet are encoded,
and their counts are appended, so a corpus that grows or is counted again costs
its new texts alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedlens.llm.columns import with_others
from feedlens.llm.vocab import encoder, read_tokenizer

CACHE_DDL = "content string, n_tokens bigint, tokenizer string"


def content_digest(text: Column) -> Column:
    """Digest of the normalised text. Tokenizers tell apart all texts but null and empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_tokens`` as the tokenizer's library gives it.

    Begin and end tokens are not added. A null text has no tokens. Every row is
    kept, repeated ones too. A column of ``docs`` named n_tokens is replaced. ``cache_dir`` is a
    shared folder, made if need be. A run that fails midway appends nothing; two runs at once
    may both append a text's count, which is then read once.
    """
    spark = docs.sparkSession
    file = read_tokenizer(tokenizer_path)
    sent = spark.sparkContext.broadcast(file)

    @arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encoder(*sent.value).encode(texts).first))

    def stored() -> DataFrame:
        table = spark.read.schema(CACHE_DDL).parquet(cache_dir).where(F.col("tokenizer") == file.digest)
        return table.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    none = spark.range(0).select(*(F.lit(None).cast(t).alias(c) for c, t in (x.split() for x in CACHE_DDL.split(", "))))
    none.write.partitionBy("tokenizer").mode("append").parquet(cache_dir)
    distinct = (docs.select(content_digest(F.col(text)).alias("content"), F.col(text).alias("text"))
                .dropDuplicates(["content"]))
    (distinct.join(stored(), "content", "left_anti")
     .select("content", n_tokens("text").alias("n_tokens"), F.lit(file.digest).alias("tokenizer"))
     .write.partitionBy("tokenizer").mode("append").parquet(cache_dir))

    def counted(given: DataFrame) -> DataFrame:
        keyed = given.withColumn("_content", content_digest(F.col(text))).drop(text)
        return keyed.join(stored().withColumnRenamed("content", "_content"), "_content", "left").drop("_content")

    return with_others(docs, [text], counted)
