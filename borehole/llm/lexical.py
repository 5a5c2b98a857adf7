"""Ranked lexical search over a treap of term-document impacts.

A task lays the occurrences of all terms that the items ask for on a grid,
terms down and documents across, and packs the grid into a K2-treap: a
quadtree that keeps only cells with an occurrence, each with the highest
impact below it.  An item follows the row paths of its terms down the tree
together, over ranges of documents that halve at every level.  The sum of the
maxima bounds the score of each range, so the most promising ranges come first
and those that can't reach the best documents found so far are never opened.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from borehole.llm.common import by_batch, stored, table, text_bytes
from borehole.session import ship_package

#: Words are runs of ASCII letters and digits and of anything beyond ASCII; only A-Z lose their case.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Text of the items, in bytes, that is searched at once; its terms are held by every task.
ITEM_BYTES = 1 << 25
#: Ranges that are opened together, at first and at most.
FIRST, MOST = 32, 4096


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(LETTERS).split()


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of ``documents`` contain."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What each occurrence adds to a score: more for repetition, less in documents longer than the mean."""
    slope = 100 - 90 + 90 * lengths * documents // total
    return weights * (10**9 * counts // (1000 * counts + 8 * slope))


def _spread(x: np.ndarray) -> np.ndarray:
    """Puts a zero between the bits of numbers below 2**31."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


@dataclass(frozen=True)
class Treap:
    """A grid of positive values as a quadtree without its empty cells.

    ``top`` holds the highest value of each cell, cells of all levels in one
    array from the root down.  ``child`` says where a cell's children start,
    ``quadrants`` which of the four it has.
    """

    height: int
    top: np.ndarray
    child: np.ndarray
    quadrants: np.ndarray

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> Treap:
        """From one value for each ``(row, column)``."""
        height = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        codes = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(codes)
        codes, top = codes[order], values[order]
        levels = [(top, np.zeros(len(top), np.int64), np.zeros(len(top), np.uint8))]
        for _ in range(height):
            parents = codes >> np.uint64(2)
            starts = np.flatnonzero(np.diff(parents, prepend=parents[:1] + np.uint64(1)))
            bits = np.left_shift(1, (codes & np.uint64(3)).astype(np.uint8)).astype(np.uint8)
            top = np.maximum.reduceat(top, starts)
            levels.append((top, starts, np.bitwise_or.reduceat(bits, starts)))
            codes = parents[starts]
        levels.reverse()
        ends = np.cumsum([len(level[0]) for level in levels])
        child = [starts + end for (_, starts, _), end in zip(levels, ends, strict=True)]
        return cls(height, np.concatenate([t for t, _, _ in levels]), np.concatenate(child),
                   np.concatenate([q for _, _, q in levels]))

    def step(self, cells: np.ndarray, quadrant: np.ndarray) -> np.ndarray:
        """The child of each cell in a quadrant, -1 where the cell or the child is empty."""
        held = self.quadrants[cells]
        there = (cells >= 0) & (held >> quadrant & 1 == 1)
        before = np.bitwise_count(held & (np.left_shift(1, quadrant) - 1).astype(np.uint8))
        return np.where(there, self.child[cells] + before, -1)

    def bounds(self, cells: np.ndarray) -> np.ndarray:
        return np.where(cells >= 0, self.top[cells], 0).sum(0)


def best_columns(treap: Treap, rows: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` columns with the highest sums over ``rows``, and the sums.

    Highest first, ties to the lower column; columns below ``least`` are left out.
    """
    columns, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    cells = np.zeros((len(rows), 1), np.int64)  # by term and range
    bounds, level, first = treap.bounds(cells), np.zeros(1, np.int64), np.zeros(1, np.int64)
    if bounds[0] < least:
        return columns, scores
    width = FIRST
    while len(bounds):
        if len(bounds) > width:
            chosen = np.zeros(len(bounds), bool)
            chosen[np.argpartition(bounds, len(bounds) - width)[-width:]] = True
        else:
            chosen = np.ones(len(bounds), bool)
        width = min(2 * width, MOST)
        open_cells, open_level, open_first = cells[:, chosen], level[chosen], first[chosen]
        ready = open_level == treap.height
        if ready.any():
            columns = np.concatenate([columns, open_first[ready]])
            scores = np.concatenate([scores, bounds[chosen][ready]])
            order = np.lexsort((columns, -scores))[:k]
            columns, scores = columns[order], scores[order]
            if len(scores) == k:
                least = max(least, int(scores[-1]))
            open_cells, open_level, open_first = open_cells[:, ~ready], open_level[~ready], open_first[~ready]
        below = treap.height - 1 - open_level
        half = (rows[:, None] >> below & 1) << 1
        opened = [treap.step(open_cells, half | side) for side in (0, 1)]
        keep = ~chosen & (bounds >= least)
        new_cells = np.concatenate(opened, axis=1)
        new_bounds = treap.bounds(new_cells)
        new = new_bounds >= least
        new_first = np.concatenate([open_first, open_first + (1 << below)])
        cells = np.concatenate([cells[:, keep], new_cells[:, new]], axis=1)
        bounds = np.concatenate([bounds[keep], new_bounds[new]])
        level = np.concatenate([level[keep], np.tile(open_level + 1, 2)[new]])
        first = np.concatenate([first[keep], new_first[new]])
    return columns, scores


def _occurrences(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the ``length`` in terms, and places and counts of the asked terms of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def run(batch: pa.RecordBatch) -> dict:
        known, out = shared.value, {"doc_id": batch["doc_id"], "length": [], "terms": [], "counts": []}
        for text in batch["text"]:
            found = terms_of(text.as_py())
            asked = {known[t]: n for t, n in Counter(found).items() if t in known}
            for name, value in zip(("length", "terms", "counts"), (len(found), [*asked], [*asked.values()]), strict=True):
                out[name].append(value)
        return out

    return by_batch(docs.select(F.col("doc_id").cast("long"), text_bytes()), run,
                    "doc_id long, length long, terms array<int>, counts array<int>")


def _searcher(items: list[np.ndarray], weights: np.ndarray, documents: int, total: int, k: int):
    """Searches each batch of documents for every item and carries the best ones over to the next."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        for batch in batches:
            batch = batch.sort_by("doc_id")
            ids, lengths = batch["doc_id"].to_numpy(), batch["length"].to_numpy()
            sizes = batch["terms"].value_lengths().to_numpy()
            column, terms = np.repeat(np.arange(len(ids)), sizes), batch["terms"].flatten().to_numpy()
            values = impacts(weights[terms], batch["counts"].flatten().to_numpy().astype(np.int64), lengths[column],
                             documents, total)
            used = values > 0
            if not used.any():
                continue
            treap = Treap.build(terms[used], column[used], values[used])
            for i, rows in enumerate(items):
                held, scores = best[i]
                least = int(scores[-1]) if len(scores) == k else 1
                columns, sums = best_columns(treap, rows[rows < 1 << treap.height], k, least)
                held, scores = np.concatenate([held, ids[columns]]), np.concatenate([scores, sums])
                order = np.lexsort((held, -scores))[:k]
                best[i] = held[order], scores[order]
        place = np.repeat(np.arange(len(items)), [len(s) for _, s in best])
        held, scores = (np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*best, strict=True) if best else ([], [])))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(held), pa.array(scores)], ["item", "doc_id", "score"])

    return run


def _ranked_block(docs: DataFrame, asked: list[tuple[int | None, set[bytes]]], k: int) -> DataFrame:
    """``item_id, rank, doc_id, score`` for items that fit into memory together."""
    spark = docs.sparkSession
    places = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in asked))))}
    found = stored(_occurrences(docs, places), "lexical")
    documents, total = found.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(places), np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # asked terms only
        holding[term] = n
    weights = np.array([term_weight(documents, int(n)) for n in holding], np.int64)
    items = [np.array(sorted(places[t] for t in terms), np.int64) for _, terms in asked]
    winners = found.where("length > 0 and doc_id is not null").mapInArrow(_searcher(items, weights, documents, total, k),
                                                   "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(asked)], "item long, item_id long")
    return (winners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(names, "item").select("item_id", "rank", "doc_id", "score"))


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each item.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other
    columns are ignored.  An item asks for each of its terms once, and rows
    that share an ``item_id`` are one item.  Equal scores come in order of
    ``doc_id``; only scores above 0 count.  Null and empty texts hold no terms:
    such items find nothing.  Repeated documents are ranked one by one; those
    without an id count in the statistics but are not returned.  Items are
    taken in blocks of bounded text, and each block reads the documents.
    """
    ship_package(docs.sparkSession)
    items = items.select(F.col("item_id").cast("long"), text_bytes())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES)
    result = None
    for block in range(blocks):
        asked: dict[int | None, set[bytes]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            asked.setdefault(item, set()).update(terms_of(bytes(text)))
        if asked:
            found = _ranked_block(docs, [*asked.items()], k)
            result = found if result is None else result.unionByName(found)
    if result is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return result


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten stored documents that match each benchmark item best."""
    return ranked_search(table(spark, root, "documents"), table(spark, root, "benchmark"))
