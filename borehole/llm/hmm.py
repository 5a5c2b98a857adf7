"""A hidden Markov language model over a vocabulary without bounds.

Words fall into a fixed number of classes by their first and last letters.
Latent states emit classes, and a class emits its words by their smoothed
counts, so the model stays small while every distinct word of the corpus
counts.  Baum-Welch passes gather expected transitions and emissions from all
partitions; the scaled forward recursion then gives the exact likelihood of a
text, summed over all state sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from borehole.llm.common import by_batch, held_out_fold, stored, table, text_bytes
from borehole.session import ship_package

STATES = 5
PASSES = 4
#: Word classes; the last one holds the end of a text alone.
CLASSES = 4096
END = CLASSES - 1
#: Words whose counts every task holds; the counts of all others are joined.
FREQUENT = 100_000
#: Distinct words that a task counts before it hands them on.
COUNTED = 400_000
#: Tokens that one recursion handles side by side.
TOKENS = 400_000
#: Baum-Welch reads longer texts in pieces of this many tokens; scores never cut a text.
PIECE = 1024


def class_of(word: str | Column) -> Column:
    """Class of a word (UTF-8 bytes)."""
    return (F.crc32(F.concat(F.substring(word, 1, 2), F.substring(word, -1, 1))) % END).cast("int")


class Vocabulary:
    """The frequent words with their counts; other words only have a class."""

    def __init__(self, words: list[bytes], counts: np.ndarray):
        self.place = {word: i for i, word in enumerate(words)}
        self.letters: dict[bytes, int] = {}
        self.classes = np.array([*map(self._class, words), END], np.uint16)
        self.log_counts = np.log10(np.append(counts, 0.5) + 0.5)  # the last one, 0, stands for a count that isn't here

    def _class(self, word: bytes) -> int:
        letters = word[:2] + word[-1:]
        if letters not in self.letters:
            self.letters[letters] = crc32(letters) % END
        return self.letters[letters]

    def look_up(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Places of a text's words (-1: not frequent), classes of its tokens with the end, and its rare words."""
        words = text.lower().split()
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int32, len(words))
        classes = np.append(self.classes[places], np.uint16(END))
        at = np.flatnonzero(places < 0)
        rare = [words[i] for i in at.tolist()]
        classes[at] = [*map(self._class, rare)]
        return places, classes, rare


@dataclass(frozen=True)
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # class by state


class Parallel:
    """Sequences laid side by side, longest first, so that each step is one matrix operation."""

    def __init__(self, sequences: list[np.ndarray], model: Model):
        self.model = model
        lengths = np.array([len(s) for s in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        lengths = lengths[self.order]
        self.running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # sequences longer than t
        self.at = np.concatenate([[0], np.cumsum(self.running)])
        self.row = np.repeat(np.arange(len(lengths)), lengths)
        step = np.arange(len(self.row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        place = self.at[step] + self.row
        self.classes = np.empty(len(place), np.intp)
        self.classes[place] = np.concatenate([sequences[i] for i in self.order])
        self.sequence = np.empty(len(place), np.intp)
        self.sequence[place] = self.row
        self.emitted = model.emit[self.classes]

    def forward(self) -> np.ndarray:
        """Natural log likelihood of each sequence; keeps the scaled state probabilities."""
        self.alpha, self.scale = self.emitted.copy(), np.empty(len(self.classes))
        before = None
        for t, n in enumerate(self.running):
            now = self.alpha[self.at[t]:self.at[t] + n]
            now *= self.model.start if before is None else before[:n] @ self.model.move
            total = self.scale[self.at[t]:self.at[t] + n]
            np.sum(now, axis=1, out=total)
            now /= total[:, None]
            before = now
        found = np.empty(len(self.order))
        found[self.order] = np.bincount(self.sequence, np.log(self.scale), len(self.order))
        return found

    def expected(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, transitions and emissions."""
        self.forward()
        moves = np.zeros_like(self.model.move)
        weighted = self.emitted / self.scale[:, None]
        posterior, after = self.alpha, None
        for t in range(len(self.running) - 1, -1, -1):
            begin, n = self.at[t], self.running[t]
            now = self.alpha[begin:begin + n]
            beta = np.ones_like(now)
            if after is not None:
                moves += now[:len(after)].T @ after
                beta[:len(after)] = after @ self.model.move.T
            after = weighted[begin:begin + n] * beta
            now *= beta
        emissions = np.stack([np.bincount(self.classes, p, CLASSES) for p in posterior.T])
        return posterior[:self.running[0]].sum(0), moves * self.model.move, emissions


def side_by_side(sequences: list[np.ndarray]) -> Iterator[list[int]]:
    """Positions of sequences of similar length, a bounded number of tokens at a time."""
    group, tokens = [], 0
    for i in sorted(range(len(sequences)), key=lambda i: -len(sequences[i])):
        if group and tokens + len(sequences[i]) > TOKENS:
            yield group
            group, tokens = [], 0
        group.append(i)
        tokens += len(sequences[i])
    if group:
        yield group


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts, ASCII letters in lower case; words are UTF-8 bytes."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(text.as_py().lower().split())
                if len(counts) > COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select(text_bytes()).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT) -> Vocabulary:
    """The words from some count up, as many as stay within ``most``; only they reach the driver."""
    level = F.floor(F.log2("n") * 16)
    total, lowest = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), reverse=True):
        total += row.words
        if total > most:
            break
        lowest = row.level
    if lowest is None:
        return Vocabulary([], np.empty(0))
    found = counts.where(level >= lowest).toArrow()
    return Vocabulary(found["word"].to_pylist(), found["n"].to_numpy())


def train(docs: DataFrame, masses: np.ndarray, words: Broadcast, states: int = STATES, passes: int = PASSES) -> Model:
    """Baum-Welch over all of ``docs``; ``masses`` are the smoothed counts of the classes.

    The same documents give the same model up to rounding: the first guess comes
    from a fixed seed.  What reaches the driver has the size of the model.
    """
    def encode(batch: pa.RecordBatch) -> dict:
        return {"classes": [words.value.look_up(t.as_py())[1].tobytes() for t in batch["text"]]}

    coded = stored(by_batch(docs.select(text_bytes()), encode, "classes binary"), "hmm")
    share = masses / masses.sum()
    emit = share[:, None] * np.random.default_rng(7).uniform(0.5, 1.5, (CLASSES, states))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states),
                  emit / emit.sum(0))
    for _ in range(passes):
        model = _improved(coded, model, share, states)
    return model


def _improved(coded: DataFrame, model: Model, share: np.ndarray, states: int) -> Model:
    """One Baum-Welch pass: expected counts by partition, summed by Spark, then new probabilities."""
    size = states * (1 + states + CLASSES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            texts = (np.frombuffer(c.as_py(), np.uint16) for c in batch["classes"])
            pieces = [t[i:i + PIECE] for t in texts for i in range(0, len(t), PIECE)]
            for group in side_by_side(pieces):
                found = Parallel([pieces[i] for i in group], model).expected()
                total += np.concatenate([part.ravel() for part in found])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["i", "n"])

    total = np.zeros(size)
    for row in coded.mapInArrow(run, "i long, n double").groupBy("i").agg(F.sum("n").alias("n")).collect():
        total[row.i] = row.n
    start, move, emit = np.split(total, [states, states * (1 + states)])
    move = move.reshape(states, states) + 1 / states
    emit = emit.reshape(states, CLASSES).T + share[:, None] * 10  # no class becomes impossible in a state
    start = start + 1
    return Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def language_scores(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Log10 probability of every text of ``docs``, learnt from the rows where ``learn_from`` holds.

    Tokens are the words of a text, ASCII letters in lower case, and its end.
    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``:
    tokens seen in training, all training tokens, the score under smoothed word
    counts, and the score of the model.  Null and empty texts hold their end
    alone; repeated rows are scored each; without rows to learn from, the
    model falls back to even odds.
    """
    spark = docs.sparkSession
    ship_package(spark)
    learnt = docs.where(learn_from)
    counts = stored(word_counts(learnt), "hmm")
    by_class = counts.groupBy(class_of("word").alias("c")).agg(F.sum(F.col("n") + 0.5).alias("mass"), F.sum("n").alias("n"),
                                                               F.count("*").alias("words")).collect()
    ends = learnt.count()
    tokens, kinds = ends + sum(r.n for r in by_class), (ends > 0) + sum(r.words for r in by_class)
    masses = np.full(CLASSES, 0.5)  # for words not seen in training
    for r in by_class:
        masses[r.c] += r.mass
    masses[END] += ends
    words = spark.sparkContext.broadcast(frequent_words(counts))
    model, log_mass, log_end = train(learnt, masses, words), np.log10(masses), float(np.log10(ends + 0.5))

    def run(batch: pa.RecordBatch) -> dict:
        vocabulary, sequences = words.value, []
        out = {name: [] for name in ("n_tokens", "n_known", "log_counts", "rare")}
        for text in batch["text"]:
            places, classes, rare = vocabulary.look_up(text.as_py())
            sequences.append(classes)
            out["n_tokens"].append(len(classes))
            out["n_known"].append(len(places) - len(rare) + (ends > 0))
            out["log_counts"].append(float(vocabulary.log_counts[places].sum()) + log_end)
            out["rare"].append(rare)
        likelihood = np.empty(len(sequences))
        for group in side_by_side(sequences):
            likelihood[group] = Parallel([sequences[i] for i in group], model).forward()
        within = np.array([log_mass[s].sum() for s in sequences])
        return {"doc_id": batch["doc_id"], "row": batch["row"], **out, "by_class": likelihood / np.log(10) - within}

    numbered = docs.select(F.col("doc_id").cast("long"), text_bytes(), F.monotonically_increasing_id().alias("row"))
    read = stored(by_batch(numbered, run, "doc_id long, row long, n_tokens long, n_known long, log_counts double, "
                                          "rare array<binary>, by_class double"), "hmm")
    rare = (read.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs")))
    log_counts = F.col("log_counts") + F.coalesce("logs", F.lit(0.0))
    return read.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (kinds + 1)))).alias("base_score"),
        (log_counts + F.col("by_class")).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of the stored documents; a fold of them is held out from training."""
    held_out = held_out_fold(1)
    return language_scores(table(spark, root, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
