"""Quality rules for documents, and removal of the lines that a host repeats from document to document.

Menus, notices and footers stand in many documents of one host. Every line is reduced to a hash of its
words, the documents of each host that have it are counted, and lines in too large a share of them are
taken out. A document that loses most of its words that way is rejected, as is one that
fails the rules on its own text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from feedlens.llm.words import groups, mix, shingles, split_words, text_bytes
from feedlens.session import new_work_dir

FEWEST_WORDS = 10
REPEAT_WINDOW = 5
MOST_REPEATED = 20
# A line is taken out if more than this percentage of its host's documents have it, ten of them at least.
MOST_SHARED = 5
FEWEST_SHARING = 10
# A document is depleted if it keeps less than this percentage of its words.
LEAST_LEFT = 50
# Lines to take out go to all workers up to this size; beyond it, documents are joined with them by host.
BROADCAST_BYTES = 64 << 20
SYMBOLS = "#*$%&|<>"

RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RULES_TYPE = StructType([StructField(name, LongType()) for name in RULES])
LINES_TYPE = StructType([StructField("hashes", ArrayType(LongType())), StructField("words", ArrayType(IntegerType()))])

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text's stretch."""
    return np.diff(np.append(0, np.cumsum(flags))[offsets])


def _repeated_words(hashes: np.ndarray, whole: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Flags of the words in runs that occur twice or more in their text; ``hashes`` has one run for each word."""
    at = np.flatnonzero(whole)
    _, run, n = np.unique(mix(hashes[at] + mix(text[at])), return_inverse=True, return_counts=True)
    edges = np.zeros(len(hashes) + REPEAT_WINDOW, np.int64)
    twice = at[n[run] > 1]
    edges[twice] += 1
    edges[twice + REPEAT_WINDOW] -= 1
    return np.cumsum(edges)[:len(hashes)] > 0


def _split_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each text's lines begin, with the total at the end, and all lines; null texts have one empty line."""
    lines = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    return np.asarray(lines.offsets) - lines.offsets[0].as_py(), lines.flatten()


def _rules(texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.large_string()).fill_null("")
    words = split_words(texts)
    starts_char = (words.data & 0xC0) != 0x80
    before = np.append(0, np.cumsum(starts_char))
    word_chars = np.append(0, np.cumsum(before[words.ends] - before[words.starts]))
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    repeated = _repeated_words(*shingles(words, REPEAT_WINDOW), text)
    first, lines = _split_lines(texts)
    coded = lines.dictionary_encode()
    worded = np.asarray(pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]"))
    line, owner = np.asarray(coded.indices), np.repeat(np.arange(len(texts)), np.diff(first))
    seen = owner * len(coded.dictionary) + line
    again = np.ones(len(line), bool)
    again[np.unique(seen, return_index=True)[1]] = False
    return pa.StructArray.from_arrays(
        [np.diff(words.first), np.diff(word_chars[words.first]), _per_text(_SYMBOL[words.data], text_bytes(texts)[1]),
         _per_text(again & worded[line], first), _per_text(repeated, words.first)], RULES)


def _line_hashes(texts: pa.Array) -> pa.Array:
    """A hash of each line's words in order, and their number. Case and the digits of numbers don't matter; lines without words are null."""
    first, lines = _split_lines(texts)
    words = split_words(pc.replace_substring_regex(lines, "[0-9]+", "0"), lower=True)
    n = np.diff(words.first)
    line = np.repeat(np.arange(len(lines)), n)
    placed = mix(words.hashes + (np.arange(len(line)) - words.first[line]).astype(np.uint64))
    sums = np.zeros(len(lines), np.uint64)
    if len(line):
        sums[n > 0] = np.add.reduceat(placed, words.first[:-1][n > 0])
    hashes = pa.array(mix(sums).view(np.int64), mask=n == 0)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(first.astype(np.int32), hashes), pa.ListArray.from_arrays(first.astype(np.int32), n.astype(np.int32))],
        ["hashes", "words"])


def _in_groups(texts: pa.Array, of) -> pa.Array:
    return pa.concat_arrays([of(part) for _, part in groups(texts.fill_null(""))] or [of(texts)])


@arrow_udf(RULES_TYPE)
def text_rules(texts: pa.Array) -> pa.Array:
    """The counts that the rules on single texts need. Null texts have no words."""
    return _in_groups(texts, _rules)


@arrow_udf(LINES_TYPE)
def line_hashes(texts: pa.Array) -> pa.Array:
    """A hash of each line's content, null without words, and its number of words."""
    return _in_groups(texts, _line_hashes)


def shared_lines(docs: DataFrame, most_shared: int = MOST_SHARED) -> DataFrame:
    """``host`` and ``common``, the hashes of its lines that are in too many of its documents. Reads the columns host and text.

    Documents of equal text count once: copies are no sign that a line is a menu or a notice. A host's list is
    bounded by its documents' average number of lines, divided by the share.
    """
    spark = docs.sparkSession
    texts = docs.select("host", F.xxhash64("text").alias("digest"), line_hashes("text")["hashes"].alias("lines"))
    lines = texts.dropDuplicates(["host", "digest"]).select(
        # The null stands for the document itself.
        "host", F.explode(F.array_append(F.array_compact(F.array_distinct("lines")), F.lit(None))).alias("line"))
    counted = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST_SHARING)
    path = new_work_dir(spark, "lines")
    counted.write.parquet(path)
    counted = spark.read.parquet(path)
    hosts = counted.where("line is null").select("host", F.col("n").alias("documents"))
    common = counted.where("line is not null").join(hosts, "host").where(F.col("n") * 100 > F.col("documents") * most_shared)
    return common.groupBy("host").agg(F.collect_list("line").alias("common"))


def check_lines(docs: DataFrame, host: str = "source", most_shared: int = MOST_SHARED) -> DataFrame:
    """Every document with the counts of its rules, its text without its host's common lines, and the verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, n_line_words (words in the
    lines taken out), clean_text and kept; columns of these names are replaced, all others stay. ``host`` names the column that
    groups documents; null is a host like any other. A null text has no words and is rejected; repeated rows are judged
    alike, and a line's case, spacing and numbers don't matter.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                       F.coalesce("text", F.lit("")).alias("text"))
    path = new_work_dir(spark, "common-lines")
    shared_lines(rows, most_shared).write.parquet(path)
    common = spark.read.schema("host string, common array<bigint>").parquet(path)
    size = common.agg(F.sum(F.size("common") * 8 + F.octet_length("host") + 64)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        common = F.broadcast(common)
    judged = rows.join(common, "host", "left").withColumns({"rules": text_rules("text"), "lines": line_hashes("text")})
    judged = judged.withColumn("hits", F.coalesce(F.array_intersect("lines.hashes", "common"), F.array().cast("array<bigint>")))
    taken = F.transform("lines.hashes", lambda h: F.coalesce(F.array_contains("hits", h), F.lit(False)))
    judged = judged.withColumn("taken", taken)
    lost = F.aggregate(F.zip_with("lines.words", "taken", lambda n, out: F.when(out, n).otherwise(0)),
                       F.lit(0).cast("bigint"), lambda total, n: total + n)
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.get("taken", i))
    failed = (F.col("rules.n_words") < FEWEST_WORDS) | (F.col("rules.n_repeat_words") * 100 > F.col("rules.n_words") * MOST_REPEATED)
    out = judged.select("doc", "rules.*", failed.alias("base_failed"), lost.alias("n_line_words"),
                        F.array_join(left, "\n").alias("clean_text"))
    added = [*RULES, "base_failed", "n_line_words", "clean_text"]
    kept = ~F.col("base_failed") & ((F.col("n_words") - F.col("n_line_words")) * 100 >= F.col("n_words") * LEAST_LEFT)
    return out.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in {*added, "kept"}], *added, kept.alias("kept"))
