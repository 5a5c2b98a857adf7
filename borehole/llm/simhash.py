"""SimHash near-duplicates, found with Golay-code keys.

Each document gets a 64-bit fingerprint: the majority, bit by bit, of the
hashes of its word shingles.  Two documents are linked when their fingerprints
differ in few bits, and a document's group is everything it reaches over links.

Candidates come from fuzzy hashing.  A fingerprint is cut into segments of 23,
23 and 18 bits.  The binary Golay code is perfect: every 23-bit value lies
within three bits of exactly one codeword, whose 12-bit index serves as a key.
A value one bit away from another decodes to one of at most six indices, which
are all emitted, so values with one error always meet.  With three errors or
fewer over three segments, either one segment is equal and another has at most
one error, or each has exactly one; keys cover both cases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borehole.llm.common import beside, by_batch, stored, table, text_bytes, unpacked
from borehole.llm.components import connected_components
from borehole.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints of one key that a task compares at once; larger groups are split into pairs of blocks.
BLOCK = 2048
#: Fingerprints whose keys, some 65 each, are made together, and those that a task makes keys for.
KEYED = 1000
TASK = 10_000

#: (offset, width) of the segments.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b110001110101


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: ASCII letters in lower case, shingles of ``words`` words.

    Repeated shingles count each time.  A shorter text is one shingle; a text
    without words gives zero.
    """
    from xxhash import xxh64_intdigest

    found = text.lower().split()
    if not found:
        return 0
    width = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0).astype(np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a (signed) long, of every document."""
    def run(batch: pa.RecordBatch) -> dict:
        fps = np.fromiter((fingerprint(t.as_py(), words) for t in batch["text"]), np.uint64, len(batch))
        return {"doc_id": batch["doc_id"], "fp": fps.view(np.int64)}

    return by_batch(docs.select(F.col("doc_id").cast("long"), text_bytes()), run, "doc_id long, fp long")


def _syndrome(values: np.ndarray) -> np.ndarray:
    rest = values.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY << bit - 11, 0)
    return rest


@cache
def _errors() -> np.ndarray:
    """The error pattern of up to three bits that belongs to each syndrome."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    out = np.zeros(2048, np.int64)
    out[_syndrome(patterns)] = patterns
    return out


def codeword_index(values: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each 23-bit value."""
    return (values ^ _errors()[_syndrome(values)]) >> 11


def nearby_indices(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices that each value, or one with a single changed bit, decodes to.

    Returns an array with one row per value and a mask of the distinct ones.
    """
    flips = np.array([0, *(1 << b for b in range(width))])
    found = np.sort(codeword_index(values[:, None] ^ flips), axis=1)
    return found, np.diff(found, axis=1, prepend=-1) != 0


def candidate_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which fingerprints within three bits meet, as (position in ``fps``, key)."""
    values = fps.view(np.uint64)
    raw = [(values >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    home = [codeword_index(v) for v in raw]
    near = [nearby_indices(v, width) for v, (_, width) in zip(raw, SEGMENTS, strict=True)]
    rows, keys = [], []

    def emit(case: int, key: np.ndarray, mask: np.ndarray) -> None:
        keep = np.nonzero(mask)
        rows.append(keep[0])
        keys.append((case << 40) + key[keep])

    for case, (same, other) in enumerate(permutations(range(3), 2)):
        index, distinct = near[other]  # holds the value's own index, too
        emit(case, (raw[same][:, None] << 12) + index, distinct)
    own = home[0] << 24
    (first, distinct_0), (second, distinct_1), (third, distinct_2) = near
    emit(6, (first << 24) + ((home[1] << 12) + home[2])[:, None], distinct_0)
    both = (second[:, :, None] << 12) + third[:, None, :]
    emit(6, own[:, None, None] + both, distinct_1[:, :, None] & distinct_2[:, None, :])
    return np.concatenate(rows), np.concatenate(keys)


def _forest(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Search each set of fingerprints that hang together; yields its members and their root."""
    left = fps
    while len(left) > 1:
        root, front, left = int(left[0]), left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for at in range(0, len(front), 256):
                near |= (np.bitwise_count(front[at:at + 256, None] ^ left) <= max_bits).any(0)
            front, left = left[near], left[~near]
            if len(front):
                yield front, root


def _links(max_bits: int):
    """Streams rows sorted by group and yields a spanning set of links of each group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def group_links(groups: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.any(np.diff(groups[:, :3], axis=0, prepend=groups[:1, :3] - 1), axis=1))
            a, b = [], []
            fps = groups[:, 3].astype(np.int64).view(np.uint64)
            for begin, end in zip(starts, [*starts[1:], len(groups)], strict=True):
                if end - begin == 2:
                    x, y = int(fps[begin]), int(fps[begin + 1])
                    if x != y and (x ^ y).bit_count() <= max_bits:
                        a.append(np.array([x], np.uint64))
                        b.append(np.array([y], np.uint64))
                elif end - begin > 2:
                    for members, root in _forest(np.unique(fps[begin:end].view(np.int64)).view(np.uint64), max_bits):
                        a.append(members)
                        b.append(np.full(len(members), root, np.uint64))
            join = lambda parts: np.concatenate([*parts, np.empty(0, np.uint64)]).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(join(a)), pa.array(join(b))], ["a", "b"])

        for batch in batches:
            rows = np.stack([batch[i].to_numpy() for i in range(4)], axis=1)
            if not len(rows):
                continue
            rows = np.concatenate([*held, rows])
            last = np.flatnonzero(np.any(rows[:, :3] != rows[-1, :3], axis=1))
            cut = last[-1] + 1 if len(last) else 0
            held = [rows[cut:]]
            if cut:
                yield group_links(rows[:cut])
        if held:
            yield group_links(held[0])

    return run


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that hold together all within ``max_bits``.

    Links of a dense group are a spanning set: no pair within the bound ends
    up in different components, but not every pair is listed, and some may be
    listed twice.  The fingerprints under a key are compared in blocks, so a
    key shared by very many is spread over tasks.  Each fingerprint has some 65
    keys, far more than its table's size suggests, so they are joined by sorting
    and made by as many tasks as the number of fingerprints asks for.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find fingerprints that differ in up to 3 bits")

    def run(batch: pa.RecordBatch) -> dict:
        values = batch["fp"].to_numpy()
        rows, keys = candidate_keys(values)
        return {"key": keys, "fp": values[rows]}

    dealt = fps.select("fp").repartition(fps.count() // TASK + 1, "fp")
    keyed = by_batch(dealt, run, "key long, fp long", KEYED)
    shared = (keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("fp").alias("lo"), F.max("fp").alias("hi"))
              .where("lo < hi").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    spread = (keyed.join(shared.hint("merge"), "key").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", F.least("own", "other").cast("long").alias("x"),
                      F.greatest("own", "other").cast("long").alias("y"), "fp"))
    ship_package(fps.sparkSession)
    return (spread.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")
            .mapInArrow(_links(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included.  Null and empty texts, and those of white space
    only, have fingerprint zero and are linked like others.  Repeated rows stay
    repeated, other columns are ignored, and an empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, words), "simhash")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    placed = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    component = placed.join(smallest, "root").select("fp", "component_id")
    return marked.join(component, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the stored documents."""
    return near_duplicates(table(spark, root, "documents"))


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` leave one; rows without one all stay, and so
    do all columns.  An empty table stays empty.
    """
    others = near_duplicates(docs, words, max_bits).where("doc_id > component_id").select("doc_id").distinct()
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    rows = beside(docs, F.col("doc_id"), unnamed.alias("unnamed"))
    return unpacked(rows.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "unnamed"]), docs)
