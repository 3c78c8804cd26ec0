"""Severity of toxic texts by cumulative-link ordinal regression on words.

Grades are 0 (clean) to some highest. One weight for each telling word is shared by all thresholds between
grades: P(grade > k) = 1 / (1 + exp(threshold k - sum of weights)). The model is fitted on a bounded
number of labelled documents (``MOST_LABELLED``); every document is scored by all its words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedlens.llm.columns import with_others
from feedlens.llm.words import groups, release_memory, split_words
from feedlens.llm.words_in import Wanted
from feedlens.session import new_work_dir

MOST_LABELLED = 20_000
# How much likelier, as a logarithm, the grades of a word's documents must be under its own rate.
LEAST_EVIDENCE = 8.0


class Severity(NamedTuple):
    """words: hashes; weights: one each; thresholds: ascending, one between each two grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def fit(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_words: int, steps: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for texts whose words are given as pairs (row, column), by gradient steps (Adam)."""
    top = max(int(grades.max(initial=0)), 1)
    above = grades[:, None] > np.arange(top)
    rate = np.clip(above.mean(0), 1e-4, 1 - 1e-4)
    start = np.log((1 - rate) / rate)
    gaps = np.log(np.maximum(np.diff(start), 1e-2))
    values = np.concatenate([np.zeros(n_words), start[:1], gaps])
    mean, spread = np.zeros(len(values)), np.zeros(len(values))
    for t in range(1, steps + 1):
        weights, thresholds = values[:n_words], np.cumsum(np.append(values[n_words], np.exp(values[n_words + 1:])))
        score = np.bincount(rows, weights[columns], len(grades))
        over = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30)))
        error = (over - above) / len(grades)
        slope = np.bincount(columns, error.sum(1)[rows], n_words) + 1e-6 * weights
        by_threshold = -error.sum(0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([slope, later[:1], later[1:] * np.exp(values[n_words + 1:])])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values - 0.05 * mean / (1 - 0.9**t) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    return values[:n_words], np.cumsum(np.append(values[n_words], np.exp(values[n_words + 1:])))


def train(docs: DataFrame, grades: DataFrame, doc_id: str = "doc_id", text: str = "text", grade: str = "grade") -> Severity:
    """Fit on the documents that ``grades`` (id and grade) names, ``MOST_LABELLED`` at most, chosen by a hash of the id.

    Rows with a null id, text or grade are left out. Without labelled documents all are held to be clean.
    """
    chosen = (grades.select(F.col(doc_id).alias("_id"), F.col(grade).cast("int").alias("_grade")).dropna()
              .orderBy(F.xxhash64("_id"), "_id").limit(MOST_LABELLED))

    @arrow_udf("array<bigint>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        out = [np.unique(h).view(np.int64) for _, g in groups(texts)
               for w in [split_words(g, lower=True)] for h in np.split(w.hashes, w.first[1:-1])]
        release_memory()
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, out)]).astype(np.int32), np.concatenate([np.zeros(0, int), *out]))

    docs = docs.select(doc_id, text)
    sample = docs.join(F.broadcast(chosen), docs[doc_id] == F.col("_id")).where(F.col(text).isNotNull())
    # Written, so that the texts are read once, and by one worker for each task: the filter that Spark puts before explode would take another.
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "severity")
    bags = sample.select("_id", "_grade", distinct_words(bare(text)).alias("words"))
    bags.write.parquet(folder)
    bags = spark.read.schema(bags.schema).parquet(folder)
    grade_of = {r._id: r._grade for r in bags.select("_id", "_grade").distinct().collect()}
    ids = {i: n for n, i in enumerate(grade_of)}
    values = np.array(list(grade_of.values()), int)
    rate = min(max(float((values > 0).mean()), 1e-4), 1 - 1e-4) if len(values) else 0.5
    pairs = bags.select("_id", "_grade", F.explode("words").alias("word"))
    counts = pairs.groupBy("word").agg(F.sum((F.col("_grade") > 0).cast("double")).alias("bad"), F.count("*").alias("n"))
    own = F.greatest(F.least(F.expr("bad / n"), F.lit(1 - 1e-9)), F.lit(1e-9))
    evidence = F.col("bad") * F.log(own / rate) + (F.col("n") - F.col("bad")) * F.log((1 - own) / (1 - rate))
    telling = counts.where(evidence >= LEAST_EVIDENCE).select("word")
    found = pairs.join(telling, "word").select("_id", "word").distinct().toPandas()
    if not len(found):
        return Severity(np.zeros(0, np.uint64), np.zeros(0), np.array([30.0]))
    found = found.sort_values(["_id", "word"])
    words, place = np.unique(found["word"].to_numpy(np.int64), return_inverse=True)
    weights, thresholds = fit(found["_id"].map(ids).to_numpy(int), place, values, len(words))
    return Severity(words.view(np.uint64), weights, thresholds)


def bare(text: str):
    """The text with ASCII digits and signs as spaces, so that marks at a word don't hide it."""
    marks = "".join(map(chr, [*range(33, 65), *range(91, 97), *range(123, 127)]))
    return F.translate(F.col(text), marks, " " * len(marks))


def grade_texts(docs: DataFrame, model: Severity, text: str = "text") -> DataFrame:
    """``docs`` with ``severity``, the expected grade, and ``toxic``: whether a grade above 0 is likelier than not.

    Null and empty texts are graded like texts without telling words. Columns of ``docs`` with one of
    the two names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<double>")
    def above(texts: pa.Array) -> pa.Array:
        words, weights, thresholds = sent.value
        wanted = Wanted(words)
        scores = [np.zeros(0)]
        for _, group in groups(texts):
            found = split_words(group, lower=True)
            place = wanted.find(found.hashes) if len(words) else np.full(len(found.hashes), -1)
            hits = np.flatnonzero(place >= 0)
            row = np.searchsorted(found.first, hits, "right") - 1
            once = np.unique(row * len(weights) + place[hits]) if len(hits) else hits
            scores.append(np.bincount(once // max(len(weights), 1), weights[once % max(len(weights), 1)], len(group)))
        release_memory()
        chance = 1 / (1 + np.exp(np.clip(thresholds - np.concatenate(scores)[:, None], -30, 30)))
        return pa.ListArray.from_arrays(np.arange(len(chance) + 1, dtype=np.int32) * len(thresholds), chance.ravel())

    def graded(given: DataFrame) -> DataFrame:
        chances = given.withColumn("_above", above(bare(text)))
        return (chances.withColumn("severity", F.aggregate("_above", F.lit(0.0), lambda a, b: a + b))
                .withColumn("toxic", F.col("_above")[0] >= 0.5).drop("_above"))

    return with_others(docs, [text], graded)
