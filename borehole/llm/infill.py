"""Fill-in-the-middle training texts, cut at token boundaries by a learned index.

A text is cut into prefix, middle and suffix, which are then put in an order
that lets a model learn to fill the gap.  Cuts are given as token ranks.  To
turn ranks into characters, straight segments are fitted to the offsets of all
boundaries of a stretch of texts.  A segment predicts the offset of a rank
within a fixed error, and a stored residual of one byte makes it exact, so the
index takes about one byte for a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from borehole.llm.common import table
from borehole.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Per cent of texts that stay plain, and of the others the per cent with the suffix first.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20

#: Boundaries that a segment covers at most, and how far its prediction may be off.
LONGEST_SEGMENT = 1024
LARGEST_ERROR = 127
#: Characters of texts that are indexed together.
STRETCH = 2_000_000


def token_starts(characters: np.ndarray) -> np.ndarray:
    """Mask of the code points that start a token: a run of ASCII letters, or any other character."""
    letter = (characters | 32) - np.uint32(97) < 26  # unsigned, so smaller ones wrap around
    starts = np.ones(len(characters), bool)
    starts[1:] = ~(letter[1:] & letter[:-1])
    return starts


@dataclass(frozen=True)
class RankIndex:
    """Ascending offsets as straight segments with one-byte residuals."""

    first: np.ndarray  # rank at which each segment starts
    base: np.ndarray
    slope: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray) -> RankIndex:
        """Segments run from their first to their last offset; those that miss by too much are halved."""
        rank, n = np.arange(len(offsets)), len(offsets)
        first = np.arange(0, n, LONGEST_SEGMENT)
        while True:
            last = np.append(first[1:], n) - 1
            base, slope = offsets[first], (offsets[last] - offsets[first]) / np.maximum(last - first, 1)
            segment = np.repeat(np.arange(len(first)), last - first + 1)
            missed = offsets - cls._predicted(base[segment], slope[segment], rank - first[segment])
            wrong = np.maximum.reduceat(np.abs(missed), first) > LARGEST_ERROR if n else np.zeros(0, bool)
            if not wrong.any():
                return cls(first, base, slope, missed.astype(np.int8))
            first = np.sort(np.concatenate([first, (first + (last - first + 1) // 2)[wrong]]))

    @staticmethod
    def _predicted(base: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
        return base + np.rint(slope * steps).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The offset of each rank: predicted, then corrected."""
        segment = np.searchsorted(self.first, ranks, side="right") - 1
        return self._predicted(self.base[segment], self.slope[segment], ranks - self.first[segment]) + self.residuals[ranks]


def cut_offsets(texts: list[str], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens of each text, and the characters before its two cuts.

    The two columns of ``draws`` pick one of the ``tokens + 1`` boundaries each.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.cumsum(sizes) - sizes
    starts = token_starts(np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32))
    starts[begin[sizes > 0]] = True
    offsets = np.append(np.flatnonzero(starts), len(starts))  # the last boundary ends the stretch
    origin = np.searchsorted(offsets, begin)  # rank of each text's first boundary
    tokens = np.searchsorted(offsets, begin + sizes) - origin
    ranks = origin[:, None] + np.sort(draws % (tokens + 1)[:, None], axis=1)
    return tokens, RankIndex.fit(offsets).offsets(ranks) - begin[:, None]


def _stretches(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Position of the first text and the texts, a bounded number of characters at a time."""
    held, size, at = [], 0, 0
    for i, text in enumerate(texts):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size > STRETCH:
            yield at, held
            held, size, at = [], 0, i + 1
    if held:
        yield at, held


def cuts(spark: SparkSession, text: str | Column, first: Column, second: Column) -> Column:
    """``tokens, prefix_end, middle_end`` of each text for two drawn numbers, in any order."""
    ship_package(spark)
    kinds = [("tokens", pa.int64()), ("prefix_end", pa.int64()), ("middle_end", pa.int64())]

    @F.arrow_udf("struct<tokens long, prefix_end long, middle_end long>")
    def cut(texts: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        draws = np.stack([a.to_numpy(zero_copy_only=False), b.to_numpy(zero_copy_only=False)], axis=1).astype(np.int64)
        out = [np.empty((0, 3), np.int64)]
        for at, part in _stretches(texts):
            tokens, ends = cut_offsets(part, draws[at:at + len(part)])
            out.append(np.column_stack([tokens, ends]))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(out).T.copy()], fields=[*map(pa.field, *zip(*kinds))])

    return cut.asNondeterministic()(text, first, second)  # so Spark computes it once


def _draw(doc_id: Column, number: int) -> Column:
    """One of eight numbers below 2**32 that a document's id fixes."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def infilled(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n, form, prefix_chars, middle_chars, output`` of every document.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``.  Texts that hold one of the markers stay plain, as do empty ones;
    a null text counts as empty.  The same id and text always give the same
    result; rows without an id share their draws.  Other columns are ignored.
    """
    doc_id, text = F.col("doc_id"), F.col("text")
    cut = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
           .withColumn("cut", cuts(docs.sparkSession, "text", _draw(doc_id, 1), _draw(doc_id, 2))))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (_draw(doc_id, 3) % 100 >= 100 - PLAIN_SHARE)
    form = F.when(plain, "plain").when(_draw(doc_id, 4) % 100 < SUFFIX_FIRST_SHARE, "spm").otherwise("psm")
    size = lambda column: F.when(F.col("form") != "plain", column)
    part = lambda start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
    a, b = F.col("cut.prefix_end"), F.col("cut.middle_end")
    prefix, middle, suffix = part(F.lit(0), a), part(a, b), part(b, F.length(text))
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    return cut.withColumn("form", form).select(
        "doc_id", "text", F.col("cut.tokens").alias("n"), "form", size(a).alias("prefix_chars"),
        size(b - a).alias("middle_chars"), output.alias("output"))


def restored(output: str | Column, form: str | Column) -> Column:
    """The original text, from an output and its form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>", -1)  # the first part, before the first marker, is empty
    order = lambda *places: F.concat(*(F.get(parts, F.lit(i)) for i in places))
    return F.when(form == "psm", order(1, 3, 2)).when(form == "spm", order(2, 3, 1)).otherwise(output)


def infill_digests(spark: SparkSession, root: str) -> DataFrame:
    """Cuts of the stored documents, with digests of the outputs and of the texts rebuilt from them."""
    made = infilled(table(spark, root, "documents"))
    digest = lambda column: F.sha2(column.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       digest(F.col("output")).alias("output_sha256"),
                       digest(restored("output", "form")).alias("restored_sha256"))
