"""Nearest neighbours by Euclidean distance, filtered by products of small integers.

Queries and candidates are dealt into blocks, and every block of queries meets
every block of candidates.  There each vector x is rounded to ``scale * codes``
with 8-bit codes.  One matrix product of the codes gives all distances between
rounded vectors; by the triangle inequality the true distance differs by no
more than the two rounding errors.  Only pairs whose lower bound does not
exceed the k-th smallest upper bound are computed again from the original
vectors, so the result is exact.  Heaps merge what the blocks found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borehole.llm.common import stored, table
from borehole.session import ship_package

#: Numbers (vectors x components) that a block of queries or candidates holds at most, about.
BLOCK_VALUES = 1 << 21
#: Vectors of each side that one matrix product covers.
TILE = 1024
#: Pairs that are computed again together.
PAIRS = 1 << 15


@dataclass(frozen=True)
class Rounded:
    """Vectors as 8-bit codes times a scale, with the length of what rounding changed."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray
    square: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Rounded:
        scale = np.abs(vectors).max(1, initial=0) / 127
        scale = np.where(scale > 0, scale, 1.0)
        codes = np.clip(np.rint(vectors / scale[:, None]), -127, 127).astype(np.int8)
        rounded = codes * scale[:, None]
        return cls(codes, scale, np.linalg.norm(vectors - rounded, axis=1), (rounded**2).sum(1))

    def __getitem__(self, part: slice) -> Rounded:
        return Rounded(self.codes[part], self.scale[part], self.error[part], self.square[part])


def distance_bounds(a: Rounded, b: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all distances between two sets of vectors."""
    # whole numbers below 2**24 are exact in single precision
    kind = np.float32 if a.codes.shape[1] * 127**2 < 1 << 24 else np.float64
    products = a.codes.astype(kind) @ b.codes.T.astype(kind)
    squares = a.square[:, None] + b.square - 2 * a.scale[:, None] * b.scale * products
    # the subtraction may cancel; its error is a tiny part of the larger terms
    slack = 1e-14 * a.codes.shape[1] * (a.square[:, None] + b.square)
    error = (a.error[:, None] + b.error) * (1 + 1e-9)
    lower = np.sqrt(np.maximum(squares - slack, 0)) - error
    return lower * (1 - 1e-12), (np.sqrt(np.maximum(squares, 0) + slack) + error) * (1 + 1e-12)


def _surviving(lower: np.ndarray, upper: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if upper.shape[1] > k:
        lower = np.where(lower <= np.partition(upper, k - 1, axis=1)[:, k - 1:k], lower, np.inf)
    return np.nonzero(np.isfinite(lower))


def block_winners(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(position of the query, id, distance)`` of each query's ``k`` nearest vectors of other ids."""
    asked, stored_ = Rounded.of(queries), Rounded.of(vectors)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for top in range(0, len(queries), TILE):
        rows, best_ids, best = (np.empty(0, kind) for kind in (np.int64, np.int64, np.float64))
        for left in range(0, len(vectors), TILE):
            lower, upper = distance_bounds(asked[top:top + TILE], stored_[left:left + TILE])
            own = query_ids[top:top + TILE, None] == ids[left:left + TILE]
            lower[own] = upper[own] = np.inf
            a, b = _surviving(lower, upper, k)
            a, b = a + top, b + left
            exact = [np.sqrt(((queries[a[i:i + PAIRS]] - vectors[b[i:i + PAIRS]])**2).sum(1))
                     for i in range(0, len(a), PAIRS)]
            rows, best_ids = np.concatenate([rows, a]), np.concatenate([best_ids, ids[b]])
            best = np.concatenate([best, *exact])
            order = np.lexsort((best_ids, best, rows))
            rows, best_ids, best = rows[order], best_ids[order], best[order]
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            rows, best_ids, best = rows[place < k], best_ids[place < k], best[place < k]
        found.append((rows, best_ids, best))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id, vector`` (doubles) of the rows that have an id, finite components and not only zeros."""
    x = F.col(column).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))
                         ).select(F.col("vec_id").cast("long"), x.alias("vector"))


def _merged(k: int):
    """Streams rows sorted by query through a heap that holds the query's ``k`` nearest so far."""
    def ranked(query: int | None, heap: list[tuple[float, int]]) -> Iterator[tuple[int, int, int, float]]:
        for rank, (distance, vec_id) in enumerate(sorted((-d, -i) for d, i in heap), 1):
            yield query, rank, vec_id, distance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, heap = None, []
        for batch in batches:
            rows = []
            for row, vec_id, distance in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row != query:
                    rows += ranked(query, heap)
                    query, heap = row, []
                entry = (-distance, -vec_id)  # the farthest is on top
                heappush(heap, entry) if len(heap) < k else heappushpop(heap, entry)
            yield _batch(rows)
        yield _batch([*ranked(query, heap)])

    return run


def _batch(rows: list[tuple[int, int, int, float]]) -> pa.RecordBatch:
    names, kinds = ("query_row", "rank", "vec_id", "score"), (pa.int64(), pa.int32(), pa.int64(), pa.float64())
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest candidates of every query.

    Both tables have ``vec_id`` (long) and ``vector`` (doubles, finite); other
    columns are ignored.  The score is the Euclidean distance in double
    precision, ties go to the smaller ``vec_id``, and candidates with the
    query's own id are left out.  Missing components of shorter vectors count
    as zero.  Repeated queries are answered once and repeated candidates may
    win twice.  Fewer candidates give fewer rows, an empty side gives none.
    """
    spark = queries.sparkSession
    ship_package(spark)
    size = lambda df: df.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    asked = stored(queries.select("vec_id", "vector").distinct()
                   .withColumn("query_row", F.monotonically_increasing_id()), "nearest-queries")
    (n_queries, query_width), (n, width) = size(asked), size(candidates)
    width = max(width, query_width, 1)
    parallel = spark.sparkContext.defaultParallelism
    rows = max(1, -(-n_queries * width // BLOCK_VALUES))
    columns = max(2 * parallel, -(-n * width // BLOCK_VALUES))
    dealt = lambda key, parts: F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    everywhere = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = (asked.withColumn("r", dealt("query_row", rows)).withColumn("c", everywhere(columns)))
    right = (candidates.select("vec_id", "vector").withColumn("c", dealt("vec_id", columns))
             .withColumn("r", everywhere(rows)))

    def compare(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = block_winners(ours["vec_id"].to_numpy(), _matrix(ours["vector"], width),
                              theirs["vec_id"].to_numpy(), _matrix(theirs["vector"], width), k)
        row = ours["query_row"].to_numpy()[found[0]]
        return pa.table({"query_row": row, "vec_id": found[1], "score": found[2]})

    parts = rows * columns
    found = (left.repartition(parts, "r", "c").groupBy("r", "c").cogroup(right.repartition(parts, "r", "c").groupBy("r", "c"))
             .applyInArrow(compare, "query_row long, vec_id long, score double"))
    best = (found.repartition("query_row").sortWithinPartitions("query_row")
            .mapInArrow(_merged(k), "query_row long, rank int, vec_id long, score double"))
    return best.join(asked.select("query_row", F.col("vec_id").alias("query_id")), "query_row").select(
        "query_id", "rank", "vec_id", "score")


def closest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten stored vectors nearest to every hundredth one."""
    vectors = stored(usable_vectors(table(spark, root, "embeddings")), "nearest")
    return nearest(vectors.where("vec_id % 100 = 0"), vectors)
