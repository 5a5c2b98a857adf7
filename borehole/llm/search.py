"""Exact top-k search by inner product over integer vectors.

Queries and candidates are dealt into blocks, and every block of queries meets
every block of candidates in one task.  It multiplies them tile by tile and
remembers each query's k-th best score so far, so that most tiles add little
more than the product itself.  Only the winners of whole blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from borehole.llm.common import stored, table
from borehole.session import ship_package

#: Numbers (vectors x components) that a block of queries or candidates holds at most, about.
BLOCK_VALUES = 1 << 22
#: Candidates and queries that one matrix product covers.
TILE = 2048
BLOCK = 256


def quantised(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, vector``: each component x as floor(scale * x), computed on doubles.

    Leaves out vectors without an id and those that are null or hold a null or non-finite component.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * float(scale))).alias("vector")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _exact_kind(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest type that holds all inner products, and all parts of their sums, exactly."""
    longest = [np.sqrt((x.astype(np.float64)**2).sum(1).max(initial=0)) for x in (a, b)]
    bound = longest[0] * longest[1] * (1 + 1e-9)
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


def _cut(rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The best ``k`` entries of each row, best first, ties to the smaller column."""
    order = np.lexsort((columns, -scores, rows))
    rows, columns, scores = rows[order], columns[order], scores[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], columns[kept], scores[kept]


def block_winners(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                  block: int = BLOCK, tile: int = TILE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query id, id, score)`` of the best ``k`` vectors for each query, ties to the smaller id, never its own."""
    kind = _exact_kind(queries, vectors)
    lowest = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
    order = np.argsort(ids, kind="stable")  # later columns lose ties
    ids, vectors, queries = ids[order], vectors[order].astype(kind), queries.astype(kind)
    own = np.searchsorted(ids, query_ids), np.searchsorted(ids, query_ids, "right")
    out = [(np.empty(0, np.int64),) * 3]
    for top in range(0, len(queries), block):
        asked = queries[top:top + block]
        first, last = (ends[top:top + block] for ends in own)
        bound = np.full(len(asked), lowest, kind)
        found, waiting = [], 0
        for left in range(0, len(vectors), tile):
            scores = asked @ vectors[left:left + tile].T
            for row in np.flatnonzero((first < last) & (first < left + tile) & (last > left)):
                scores[row, max(first[row] - left, 0):last[row] - left] = lowest
            if not left and scores.shape[1] > k:
                least = np.partition(scores, -k, axis=1)[:, -k]
                bound = np.where(least > lowest, least - 1, lowest).astype(kind)
            rows, columns = np.nonzero(scores > bound[:, None])
            found.append((rows, columns + left, scores[rows, columns].astype(np.int64)))
            waiting += len(rows)
            if waiting > k * len(asked):
                found, waiting = [_cut(*map(np.concatenate, zip(*found, strict=True)), k)], 0
                rows, _, best = found[0]
                full = np.flatnonzero(np.arange(len(rows)) - np.searchsorted(rows, rows) == k - 1)
                bound[rows[full]] = best[full]
        if found:
            rows, columns, best = _cut(*map(np.concatenate, zip(*found, strict=True)), k)
            out.append((query_ids[top:top + block][rows], ids[columns], best))
    return tuple(map(np.concatenate, zip(*out, strict=True)))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best candidates of every query.

    Both tables have ``vec_id`` and ``vector`` (integers).  The score is the
    inner product, missing components counting as zero; ties go to the
    smaller ``vec_id``; a candidate with the query's own id is left out.  Fewer
    candidates give fewer rows, an empty side gives none; a repeated candidate may win twice.  Scores must fit a long.
    """
    spark = queries.sparkSession
    ship_package(spark)
    queries = queries.select("vec_id", "vector").distinct()
    size = lambda df: df.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    (n_queries, query_width), (n, width) = size(queries), size(candidates)
    width = max(width, query_width, 1)
    rows = max(1, -(-n_queries * width // BLOCK_VALUES))
    columns = max(2 * spark.sparkContext.defaultParallelism, -(-n * width // BLOCK_VALUES))
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    everywhere = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = queries.withColumn("r", dealt(rows)).withColumn("c", everywhere(columns))
    right = candidates.select("vec_id", "vector").withColumn("c", dealt(columns)).withColumn("r", everywhere(rows))

    def compare(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = block_winners(ours["vec_id"].to_numpy(), _matrix(ours["vector"], width),
                              theirs["vec_id"].to_numpy(), _matrix(theirs["vector"], width), k, BLOCK, TILE)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    parts = rows * columns
    found = (left.repartition(parts, "r", "c").groupBy("r", "c").cogroup(right.repartition(parts, "r", "c").groupBy("r", "c"))
             .applyInArrow(compare, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest stored vectors of every hundredth one."""
    vectors = stored(quantised(table(spark, root, "embeddings")), "search")
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
