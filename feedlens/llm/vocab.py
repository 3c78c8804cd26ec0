"""Public tokenizer files and encoders that keep the ids of pieces already met.

A file is read once where the job is planned and sent to the workers as bytes (one
or two megabytes), so executors need no copy of it. Byte-level BPE never
merges across pieces of the split rule; so the distinct pieces of a batch are encoded once,
kept in a bounded cache, and put together to whole texts.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlens.llm.pretokens import pieces
from feedlens.llm.words import groups

# Pieces whose ids a worker keeps; beyond this the cache starts anew.
CACHED_PIECES = 500_000


class TokenizerFile(NamedTuple):
    """A tokenizer's file: kind is json, model or tiktoken."""

    kind: str
    content: bytes

    @property
    def digest(self) -> str:
        """Names the tokenizer and the rules that this module applies to it."""
        return hashlib.sha256(self.kind.encode() + b"\0" + self.content).hexdigest()


def read_tokenizer(path: str) -> TokenizerFile:
    """The file at ``path``; its ending says which library it is for."""
    with open(path, "rb") as f:
        return TokenizerFile(path.rpartition(".")[2], f.read())


class Encoded(NamedTuple):
    """Ids of all texts one after the other; first: where each text's begin, with the total at the end."""

    ids: np.ndarray
    first: np.ndarray


def _joined(parts: list[Encoded]) -> Encoded:
    sizes = np.concatenate([[0], *(np.diff(p.first) for p in parts)])
    return Encoded(np.concatenate([np.zeros(0, np.uint32), *(p.ids for p in parts)]), np.cumsum(sizes).astype(np.int64))


def _with_room(values: np.ndarray, needed: int) -> np.ndarray:
    """The array itself if it is long enough, else a copy of at least twice its length."""
    return values if needed <= len(values) else np.append(values, np.zeros(max(needed - len(values), len(values)), values.dtype))


class PieceCache:
    """Encodes texts piece by piece; ``encode_new`` gives the ids of pieces not met before."""

    def __init__(self, encode_new: Callable[[list[bytes]], list[list[int]]]) -> None:
        self._encode_new = encode_new
        self._clear()

    def _clear(self) -> None:
        """Forgets all pieces: the place of each, all their ids one after the other, and where each one's begin.

        Both arrays have room to spare, so that they are seldom copied.
        """
        self._places: dict[bytes, int] = {}
        self._known = Encoded(np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64))

    def _places_of(self, distinct: list[bytes]) -> np.ndarray:
        if len(self._places) > CACHED_PIECES:
            self._clear()
        places = np.fromiter(map(self._places.get, distinct, repeat(-1)), np.int64, len(distinct))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new = [distinct[i] for i in missing.tolist()]
            ids = self._encode_new(new)
            n = len(self._places)
            begin = int(self._known.first[n])
            ends = begin + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
            self._known = Encoded(_with_room(self._known.ids, int(ends[-1])), _with_room(self._known.first, n + len(new) + 1))
            self._known.ids[begin:ends[-1]] = np.fromiter(chain.from_iterable(ids), np.uint32, int(ends[-1]) - begin)
            self._known.first[n + 1:n + len(new) + 1] = ends
            places[missing] = np.arange(n, n + len(new))
            self._places.update(zip(new, places[missing].tolist(), strict=True))
        return places

    def encode(self, texts: pa.Array) -> Encoded:
        out = []
        for _, group in groups(texts):
            values, first = pieces(group)
            coded = values.dictionary_encode()
            places = self._places_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
            # The distinct pieces' ids are taken first: they lie close together then, which makes it faster.
            lists = pa.LargeListArray.from_arrays(self._known.first[:len(self._places) + 1], self._known.ids).take(pa.array(places))
            taken = lists.take(coded.indices)
            ends = np.asarray(taken.offsets) if len(taken) else np.zeros(1, np.int64)
            out.append(Encoded(np.asarray(taken.flatten()), ends[first] - ends[0]))
        return _joined(out)


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Byte-pair encoding of one piece: the adjacent pair of lowest rank is merged, the leftmost
    of equals first, until none is in the vocabulary. Takes n log n steps for n bytes."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end = list(range(1, n + 1))  # of the part that begins at each byte; 0: merged into another
    before = list(range(-1, n - 1))
    heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two has changed since
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(piece[i:end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        if (k := before[i]) >= 0 and (rank := ranks.get(piece[k:stop])) is not None:
            heapq.heappush(heap, (rank, k, stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:end[i]]])
        i = end[i]
    return out


class RankEncoder(PieceCache):
    """Byte-level BPE by a table of ranks, without special tokens."""

    def __init__(self, content: bytes) -> None:
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
        super().__init__(lambda new: [merge_pairs(p, self.ranks) for p in new])
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(t) for t in tokens], np.int32)


class LibraryEncoder:
    """The ids that the file's own library gives, special strings in a text read as is its default."""

    def __init__(self, kind: str, content: bytes) -> None:
        self._by_piece = None
        self._special: list[str] = []
        if kind == "model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.size = model.vocab_size()
            self._whole = lambda texts: model.encode(texts, num_threads=1)
        elif kind == "json":
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(content.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.size = tokenizer.get_vocab_size()
            self._whole = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            rules = json.loads(content)
            self._special = [t["content"] for t in rules.get("added_tokens") or []]
            split = rules.get("pre_tokenizer") or {}
            if (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
                    and not rules.get("normalizer")):
                self._by_piece = PieceCache(lambda new: self._whole([p.decode() for p in new]))
        else:
            raise ValueError(f"no library for a .{kind} file")

    def _encode_whole(self, texts: pa.Array) -> Encoded:
        out = []
        for _, group in groups(texts):
            ids = self._whole(group.to_pylist())
            out.append(Encoded(np.array([i for x in ids for i in x], np.uint32), np.cumsum([0, *map(len, ids)])))
        return _joined(out)

    def encode(self, texts: pa.Array) -> Encoded:
        """Null texts count as empty. Texts with special strings go to the library whole."""
        texts = texts.fill_null("")
        if self._by_piece is None:
            return self._encode_whole(texts)
        special = np.zeros(len(texts), bool)
        for s in self._special:
            special |= pc.match_substring(texts, s).to_numpy(zero_copy_only=False)
        if not special.any():
            return self._by_piece.encode(texts)
        cuts = np.flatnonzero(np.diff(special.astype(np.int8))) + 1
        bounds = [0, *cuts.tolist(), len(texts)]
        return _joined([(self._encode_whole if special[a] else self._by_piece.encode)(texts.slice(a, b - a))
                        for a, b in zip(bounds, bounds[1:], strict=False)])


@lru_cache(maxsize=2)
def encoder(kind: str, content: bytes) -> RankEncoder | LibraryEncoder:
    """This worker's encoder for a tokenizer file."""
    return RankEncoder(content) if kind == "tiktoken" else LibraryEncoder(kind, content)
