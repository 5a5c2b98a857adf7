"""Document fingerprints from content-defined chunks.

A rolling gear hash over the bytes of a text picks the chunk boundaries, so
equal passages give equal chunks wherever they stand.  A fingerprint is the set
of chunk digests with their lengths; the length of what two sets share tells
how much of one text the other contains.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from borehole.session import ship_package

#: Chunk lengths in bytes.  Boundaries are rare before the normal length and frequent after it.
SHORTEST, NORMAL, LONGEST = 24, 64, 256
RARE, FREQUENT = 0xFE000000, 0xF8000000  # hash bits that are zero at a boundary: 7 and 5
DIGEST = 12


@cache
def _gear() -> np.ndarray:
    from xxhash import xxh32_intdigest

    return np.array([xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    rolled = _gear()[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8, 16):  # sums over windows of 2, 4, ... 32 bytes
        wider = rolled.copy()
        wider[shift:] += rolled[:-shift] << np.uint32(shift)
        rolled = wider
    frequent = np.flatnonzero(rolled & np.uint32(FREQUENT) == 0)
    rare = frequent[rolled[frequent] & np.uint32(RARE) == 0].tolist()
    frequent = frequent.tolist()
    ends, start, size = [], 0, len(data)
    while start < size:
        i = bisect_left(rare, start + SHORTEST)
        if i < len(rare) and rare[i] < start + NORMAL:
            start = rare[i] + 1
        else:
            i = bisect_left(frequent, start + NORMAL)
            start = min(frequent[i] + 1 if i < len(frequent) else size, start + LONGEST, size)
        ends.append(start)
    return ends


def chunk_set(data: bytes) -> str:
    """The distinct chunks as ``digest+length``, sorted and joined by spaces."""
    from xxhash import xxh64_hexdigest

    start, found = 0, set()
    for end in chunk_ends(data):
        found.add(f"{xxh64_hexdigest(data[start:end])[:DIGEST]}{end - start}")
        start = end
    return " ".join(sorted(found))


def chunk_fingerprint(spark: SparkSession, text: str | Column) -> Column:
    """Fingerprint of each text; a null text counts as an empty one, whose fingerprint is empty."""
    ship_package(spark)

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([chunk_set(t.as_py() or b"") for t in texts], pa.string())

    column = F.col(text) if isinstance(text, str) else text
    return fingerprint.asNondeterministic()(column.cast("binary"))  # so Spark computes it once


def containment(inner: str | Column, outer: str | Column) -> Column:
    """Share of the first fingerprint's length that the second holds, 0 to 1.

    Two empty fingerprints contain each other; otherwise an empty one shares nothing.
    """
    chunks = lambda column: F.filter(F.split(column, " "), lambda c: c != "")
    length = lambda found: F.aggregate(found, F.lit(0), lambda n, c: n + F.substring(c, DIGEST + 1, 9).cast("int"))
    own, other = chunks(inner), chunks(outer)
    return F.when(F.size(own) + F.size(other) == 0, 1.0).otherwise(
        F.coalesce(F.try_divide(length(F.array_intersect(own, other)), length(own)), F.lit(0.0)))
