"""Byte-level byte-pair encoding and decoding.

A text is split into pieces by the vocabulary's pattern.  Each piece starts as
single bytes, and the adjacent pair of lowest rank merges until no pair has a
rank.  Texts repeat most of their words, so a task merges the distinct new
pieces of a stretch of text all together, in arrays, and looks them up
afterwards.  Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from borehole.llm.common import beside, table, unpacked
from borehole.session import ship_package

#: How the rank files split a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Distinct pieces that a task remembers; beyond that it starts anew.
REMEMBERED = 200_000
#: Characters of text whose pieces are looked up together.
STRETCH = 4_000_000
#: Longer pieces, in bytes, are merged one by one.
LONG = 100

#: Unicode white space, as the pattern's ``\s`` has it.
SPACE = "\t-\r \x85\xa0  -     　"
#: The same split for the standard library, which is faster but takes numerals such as ½ and Ⅳ for letters.
PLAIN = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w{SPACE}]|_)+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
NUMERALS = frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("Nl", "No"))


def load_ranks(path: str) -> dict[bytes, int]:
    """Reads a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The pairs of tokens that merge, as sorted arrays."""

    never = np.iinfo(np.int32).max

    def __init__(self, ranks: dict[bytes, int]):
        pairs = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.ranks, (self.keys, merged) = ranks, np.array([*pairs, (1 << 62, self.never)], np.int64).T.copy()
        self.merged = merged.astype(np.int32)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair, which is also the id it merges to."""
        key = a.astype(np.int64) << 32 | b
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.merged[at], self.never)

    def merge(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each piece with its ids (int32 each).

        Pieces of equal token count form a matrix.  In every round a row
        either is finished or merges its lowest pair, the leftmost of equals,
        and so moves to the next smaller matrix.
        """
        by_length: dict[int, list[bytes]] = defaultdict(list)
        for piece in pieces:
            if piece in self.ranks:
                yield piece, self.ranks[piece].to_bytes(4, sys.byteorder)
            elif len(piece) > LONG:
                yield piece, np.array(_merge_long(piece, self.ranks), np.int32).tobytes()
            else:
                by_length[len(piece)].append(piece)
        length = max(by_length, default=0)
        names, ids, ranks = np.empty(0, object), np.empty((0, length), np.int32), np.empty((0, max(length - 1, 0)), np.int32)
        while length:
            if fresh := by_length.get(length):
                more = self.single[np.frombuffer(b"".join(fresh), np.uint8)].reshape(-1, length)
                names = np.concatenate([names, np.fromiter(fresh, object, len(fresh))])
                ids = np.concatenate([ids, more])
                ranks = np.concatenate([ranks, self.rank(more[:, :-1], more[:, 1:])])
            best = ranks.argmin(1) if length > 1 else np.zeros(len(ids), int)
            lowest = ranks[np.arange(len(ids)), best] if length > 1 else np.full(len(ids), self.never)
            done = lowest == self.never
            found, size = ids[done].tobytes(), 4 * length
            yield from zip(names[done], (found[i:i + size] for i in range(0, len(found), size)), strict=True)
            names, ids, ranks, best, lowest = (x[~done] for x in (names, ids, ranks, best, lowest))
            length -= 1
            if not length:
                break
            row = np.arange(len(ids))
            ids[row, best] = lowest
            stay = np.ones(ids.shape, bool)
            stay[row, best + 1] = False
            ids = ids[stay].reshape(-1, length)
            stay = np.ones(ranks.shape, bool)
            stay[row, best] = False
            ranks = ranks[stay].reshape(len(ids), length - 1)
            for at, side in ((best - 1, best > 0), (best, best < length - 1)):
                r, c = row[side], at[side]
                ranks[r, c] = self.rank(ids[r, c], ids[r, c + 1])


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for long pieces: a heap of pairs over a linked list keeps the time near linear."""
    from heapq import heapify, heappop, heappush

    end = len(piece)
    parts: list[bytes | None] = [piece[i:i + 1] for i in range(end)]
    left, right = list(range(-1, end - 1)), list(range(1, end + 1))
    heap = [(ranks[p], i, p) for i in range(end - 1) if (p := piece[i:i + 2]) in ranks]
    heapify(heap)
    while heap:
        _, i, pair = heappop(heap)
        j = right[i]
        if parts[i] is None or j >= end or parts[i] + parts[j] != pair:
            continue  # one side has merged meanwhile
        parts[i], parts[j], right[i] = pair, None, right[j]
        if right[i] < end:
            left[right[i]] = i
        for a in (left[i], i):
            if a >= 0 and right[a] < end and (p := parts[a] + parts[right[a]]) in ranks:
                heappush(heap, (ranks[p], a, p))
    return [ranks[p] for p in parts if p is not None]


class Encoder:
    """Turns texts into ids and remembers the pieces it has merged."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.merges, self.known, self.split_any = Merges(ranks), {}, regex.compile(PATTERN).findall

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids (int32 each) of every text."""
        split = [PLAIN.findall(t) if t.isascii() or NUMERALS.isdisjoint(t) else self.split_any(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [*set().union(*split).difference(self.known)]
        found = dict(self.merges.merge([piece.encode() for piece in new]))
        self.known.update((piece, found[piece.encode()]) for piece in new)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


def _stretches(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, a bounded number of characters at a time."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size > STRETCH:
            yield held
            held, size = [], 0
    yield held


_LOADED: dict[str, tuple] = {}


def _once(kind: str, shared: Broadcast, make: Callable):
    """What ``make`` builds from a broadcast, kept for the next tasks of this Python worker."""
    if _LOADED.get(kind, (None,))[0] is not shared:
        _LOADED[kind] = shared, make(shared.value)
    return _LOADED[kind][1]


def _encoded(texts: pa.Array, shared: Broadcast) -> pa.ListArray:
    found = _once("encoder", shared, Encoder)
    ids = [i for stretch in _stretches(texts) for i in found.encode(stretch)]
    found.known.clear()  # the worker lives on and may serve other work next
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _decoded(ids: pa.ListArray, shared: Broadcast) -> pa.Array:
    tokens = _once("decoder", shared, lambda ranks: {rank: token for token, rank in ranks.items()})
    flat, ends = ids.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
    return pa.array([b"".join(map(tokens.__getitem__, flat[a:b].tolist()))
                     for a, b in zip([0, *ends], ends, strict=False)], pa.binary())


def encoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[str | Column], Column]:
    """A column function from texts to arrays of token ids.

    A null text counts as an empty one, which has no ids.  Special tokens are
    ordinary text.  The ranks must hold every single byte.  They travel to the
    tasks as one broadcast, whose size is that of the vocabulary.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(texts, shared)

    return encode.asNondeterministic()  # so Spark encodes once, however many columns use the ids


def decoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[str | Column], Column]:
    """A column function from arrays of token ids to the bytes they stand for; null gives empty bytes."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decoded(ids, shared)

    return decode


def coder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[str | Column], Column]:
    """A column function from texts to their token ``ids`` and ``round_trip``, whether these decode to the text.

    It does the work of an encoder and a decoder in one Python worker per task, where the two
    in a row need one each, which stay in memory.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def code(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, shared)
        same = pc.equal(_decoded(ids, shared), pc.fill_null(texts.cast(pa.binary()), b""))
        return pa.StructArray.from_arrays([ids, same], ["ids", "round_trip"])

    return code.asNondeterministic()  # so Spark encodes once for both fields


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of the stored documents, with digests of their ids and of the decoded bytes.

    ``vocabulary`` is the path of a rank file; by default the multilingual one
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = load_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    coded = (table(spark, root, "documents")
             .select("doc_id", encoder(spark, ranks)("text").alias("ids"))
             .withColumn("decoded", decoder(spark, ranks)("ids")))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenised(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with its ``text`` as token ``ids``, and ``round_trip``: whether decoding them gives the text back.

    The two replace columns of these names.  A null text counts as an empty one, which has no ids.
    """
    spark = docs.sparkSession
    ranks = load_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    coded = beside(docs, coder(spark, ranks)("text").alias("coded"))
    return unpacked(coded, docs.drop("text", "ids", "round_trip"), ids=F.col("coded.ids"),
                    round_trip=F.col("coded.round_trip"))
