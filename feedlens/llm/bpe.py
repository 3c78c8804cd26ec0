"""Byte-level BPE: texts to token ids and back, as column expressions.

The split into pieces is a prefix scan over whole batches (see ``pretokens``), and merged
pieces are cached. Encoding keeps the byte offset of every token, so that decoding can put each
token's bytes in their place, and a span of tokens can be traced to its text.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from feedlens.llm.vocab import encoder, read_tokenizer
from feedlens.llm.words import groups, release_memory

ENCODED = "struct<ids: array<int>, offsets: array<int>>"
# Texts that are put together at once, so that the working arrays stay small.
DECODED_ROWS = 256
BATCH_ROWS = 1_000


@lru_cache(maxsize=1)
def token_bytes(ranks: bytes) -> pa.Array:
    """The bytes of each token id, all that decoding needs of a file of ranks."""
    pairs = sorted((int(i), base64.b64decode(token)) for token, i in map(bytes.split, ranks.splitlines()))
    tokens = [b""] * (pairs[-1][0] + 1)
    for i, token in pairs:
        tokens[i] = token
    return pa.array(tokens, pa.large_binary())


def encoding(spark: SparkSession, ranks_path: str) -> tuple[Callable[..., Column], Callable[..., Column]]:
    """``encode(text)`` and ``decode(ids, offsets)`` for a file of BPE ranks.

    encode gives a struct: the token ids, and the byte at which each token begins, followed by
    the text's length in bytes. A null text counts as empty. decode gives the bytes;
    null ids give null. Ids and offsets take several times the space of their text, so the session's batches
    for Python are set to ``BATCH_ROWS`` rows.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    file = spark.sparkContext.broadcast(read_tokenizer(ranks_path))

    def encoded(text: pa.Array) -> pa.Array:
        model = encoder(*file.value)
        ids, first = model.encode(text)
        ends = np.concatenate([[0], np.cumsum(model.lengths[ids], dtype=np.int64)])
        counts = np.diff(first) + 1
        # A text's offsets are one more than its ids: both neighbours hold the byte between them.
        at = np.arange(counts.sum()) - np.repeat(np.arange(len(counts)), counts)
        offsets = (ends[at] - np.repeat(ends[first[:-1]], counts)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(first.astype(np.int32), ids.view(np.int32)),
                 pa.ListArray.from_arrays(np.cumsum([0, *counts]).astype(np.int32), offsets)]
        return pa.StructArray.from_arrays(lists, ["ids", "offsets"])

    @arrow_udf(ENCODED)
    def encode(text: pa.Array) -> pa.Array:
        text = text.fill_null("")
        coded = pa.concat_arrays([encoded(part) for _, part in groups(text)] or [encoded(text)])
        release_memory()
        return coded

    def decoded(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        tokens = token_bytes(file.value.content).take(ids.flatten())
        data = tokens.buffers()[2] if len(tokens) else None
        last = np.cumsum(np.asarray(offsets.value_lengths().fill_null(0))) - 1
        sizes = np.zeros(len(ids), np.int64)
        there = np.asarray(ids.is_valid())
        sizes[there] = np.asarray(offsets.flatten())[last[there]]
        bounds = np.cumsum([0, *sizes]).astype(np.int32)
        if bounds[-1] != (data.size if data is not None else 0):
            raise ValueError("the offsets are not those of the ids")
        valid = None if there.all() else pa.array(there).buffers()[1]
        return pa.Array.from_buffers(pa.binary(), len(ids), [valid, pa.py_buffer(bounds), data or pa.py_buffer(b"")])

    @arrow_udf("binary")
    def decode(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        begins = range(0, max(len(ids), 1), DECODED_ROWS)
        texts = pa.concat_arrays([decoded(ids.slice(i, DECODED_ROWS), offsets.slice(i, DECODED_ROWS)) for i in begins])
        release_memory()
        return texts

    return encode, decode


def round_trip(spark: SparkSession, ranks_path: str) -> Callable[..., Column]:
    """``code(text)``: a struct of each text's token ids and the bytes that they decode to, by the two functions of ``encoding``.

    One worker does both. As two expressions they take two workers for each task, which live on with their memory.
    """
    encode, decode = (f.func for f in encoding(spark, ranks_path))

    @arrow_udf("struct<ids: array<int>, decoded: binary>")
    def code(text: pa.Array) -> pa.Array:
        ids, offsets = encode(text).flatten()
        return pa.StructArray.from_arrays([ids, decode(ids, offsets)], ["ids", "decoded"])

    return code
