"""Log probability of texts under a hashed maximum-entropy language model.

The probability of a word is that of its class in the context, times that of the word in its
class. Classes go by a word's last two bytes, which follow its language and form. A softmax over
the classes adds up the weights of the context's features: the word before, the class before
that (a skip feature), and the pair of both classes. Inside a class, a second softmax chooses one
of its hash buckets by the word before and the classes of both words before. Words have their
add-one share of their bucket's training counts, with room for one unknown word.

Since features are hashed, the corpus holds a bounded number of different contexts. Spark sums
their counts over all training text, and each gradient step runs over those sums. The second
softmax falls into one small problem for each pair of neighbouring classes, which are fitted in
parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickforge.llm.folds import fold
from tickforge.llm.textbytes import Run, mix, text_runs
from tickforge.llm.worktables import stored
from tickforge.sources.files import read_table

CLASSES = 32
BUCKETS = 64            # hash buckets of the words of each class
CONTEXTS = CLASSES * BUCKETS * CLASSES
FEATURES = CLASSES * BUCKETS + CLASSES + CLASSES * CLASSES + 1
ACTIVE = 4              # features that are on in any context
STEPS = 10

# Cells of a pair of neighbouring classes, for counts and weights alike: the bucket of the word before
# with the class before that, with the bucket of the next word, and that class with the next bucket.
PARTS_OF_PAIR = (BUCKETS * CLASSES, BUCKETS * BUCKETS, CLASSES * BUCKETS)
PAIR_CELLS = sum(PARTS_OF_PAIR)
PULL = 1.0              # how strongly bucket weights are held near zero, in counts

# The most frequent words are looked up in each task; counts of the rest are joined.
FREQUENT_WORDS = 1 << 18
COUNT_RUNS = 16

# The token that ends every text, and stands before its first word. Class 0 is its own.
END = 0


def tokens(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Token keys of a run of lower-cased texts, each text closed by ``END``, and their bounds.
    The low five bits of a key are the word's class."""
    words = run.words()
    last = run.data[words.end - 1].astype(np.uint64)
    before = np.where(words.end - words.start > 1, run.data[words.end - 2], 0).astype(np.uint64)
    kind = mix(last * np.uint64(256) + before) % np.uint64(CLASSES - 1) + np.uint64(1)
    keys = (run.keys(words.start, words.end) & ~np.uint64(CLASSES - 1)) | kind
    bounds = words.bounds + np.arange(run.size + 1)
    out = np.full(bounds[-1], END, dtype=np.int64)
    out[np.arange(len(keys)) + words.text] = keys.view(np.int64)
    return out, bounds


def buckets(keys: np.ndarray) -> np.ndarray:
    """Number of each word's bucket, counted over all classes."""
    return (keys & (CLASSES - 1)) * BUCKETS + ((keys >> 5) & (BUCKETS - 1))


def contexts(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of each token's context: the hashed word before it and the class before that."""
    before, skipped = np.roll(keys, 1), np.roll(keys, 2) & (CLASSES - 1)
    first = bounds[:-1]
    before[first] = END
    skipped[first] = 0
    skipped[(first + 1)[first + 1 < bounds[1:]]] = 0
    return buckets(before) * CLASSES + skipped


def context_features(context: np.ndarray) -> np.ndarray:
    """The four features that are on in each context."""
    word, skipped = context // CLASSES, context % CLASSES
    pair = word // BUCKETS * CLASSES + skipped
    base = CLASSES * BUCKETS
    return np.column_stack([word, base + skipped, base + CLASSES + pair, np.full(len(context), FEATURES - 1)])


def pair_cells(context: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The three cells that each token and its context touch."""
    word, skipped = context // CLASSES, context % CLASSES
    before, after = word % BUCKETS, (keys >> 5) & (BUCKETS - 1)
    first = (word // BUCKETS * CLASSES + (keys & (CLASSES - 1))) * PAIR_CELLS
    second = first + PARTS_OF_PAIR[0]
    return first + before * CLASSES + skipped, second + before * BUCKETS + after, \
        second + PARTS_OF_PAIR[1] + skipped * BUCKETS + after


def class_log_chances(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Natural log probability of every class in each context."""
    total = weights[context_features(context)].sum(axis=1)
    total -= total.max(axis=1, keepdims=True)
    return total - np.log(np.exp(total).sum(axis=1, keepdims=True))


def word_counts(texts: DataFrame) -> DataFrame:
    """``key, n`` over all tokens of ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(parts: list[np.ndarray]) -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n.astype(np.int64))], names=["key", "n"])
        held: list[np.ndarray] = []
        for batch in batches:
            for run in text_runs(batch.column(0), lower=True):
                held.append(tokens(run)[0])
                if len(held) == COUNT_RUNS:
                    yield summed(held)
                    held = []
        if held:
            yield summed(held)
    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def cell_counts(texts: DataFrame) -> DataFrame:
    """``cell, n``: how often the tokens of ``texts`` touch each cell."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES * PAIR_CELLS, dtype=np.int64)
        for batch in batches:
            for run in text_runs(batch.column(0), lower=True):
                keys, bounds = tokens(run)
                for cells in pair_cells(contexts(keys, bounds), keys):
                    np.add.at(total, cells, 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["cell", "n"])
    return texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")) \
        .select(F.floor(F.col("cell") / PAIR_CELLS).alias("pair"), (F.col("cell") % PAIR_CELLS).alias("cell"), "n")


CLASS_COLUMNS = [f"class_{i}" for i in range(CLASSES)]


def context_counts(cells: DataFrame) -> DataFrame:
    """``context, class_0, ...``: how often each class follows each context."""
    before = F.floor(F.col("pair") / CLASSES)
    return cells.where(F.col("cell") < PARTS_OF_PAIR[0]) \
        .groupBy((before * PARTS_OF_PAIR[0] + F.col("cell")).alias("context")) \
        .agg(*(F.sum(F.when(F.col("pair") % CLASSES == i, F.col("n")).otherwise(0)).alias(c)
               for i, c in enumerate(CLASS_COLUMNS)))


def fit_buckets(cells: DataFrame, shares: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Log chance of a bucket in its class and context, as a sum over the token's three cells and
    the bucket's own log share in ``shares``.

    Each pair of neighbouring classes has its own weights and a fixed number of counts, so Spark
    fits all pairs in parallel. The first cell holds what makes the chances add up to one.
    """
    def fit_pair(counts: pd.DataFrame) -> pd.DataFrame:
        n = np.zeros(PAIR_CELLS)
        n[counts["cell"]] = counts["n"]
        seen, by_word, by_skip = np.split(n, np.cumsum(PARTS_OF_PAIR)[:2])
        seen, by_word, by_skip = seen.reshape(BUCKETS, CLASSES), by_word.reshape(BUCKETS, -1), by_skip.reshape(CLASSES, -1)
        pair = int(counts["pair"].iloc[0])
        own = shares[pair % CLASSES * BUCKETS:][:BUCKETS]
        of_word, of_skip = np.zeros(by_word.shape), np.zeros(by_skip.shape)

        def totals() -> tuple[np.ndarray, np.ndarray]:
            chance = np.exp((own + of_word)[:, None, :] + of_skip[None, :, :])
            return chance, chance.sum(axis=2)
        for _ in range(steps):
            chance, total = totals()
            chance *= (seen / total)[:, :, None]
            for weights, observed, expected in ((of_word, by_word, chance.sum(axis=1)), (of_skip, by_skip, chance.sum(axis=0))):
                weights += np.clip((observed - expected - PULL * weights) / (expected + PULL), -1, 1) / 2
        cells = np.concatenate([-np.log(totals()[1]).ravel(), of_word.ravel(), of_skip.ravel()])
        return pd.DataFrame({"pair": [pair], "cells": [cells.astype(np.float32).tobytes()]})

    weights = np.zeros((CLASSES * CLASSES, PAIR_CELLS), dtype=np.float32)
    for pair, fitted in cells.groupBy("pair").applyInPandas(fit_pair, "pair long, cells binary").collect():
        weights[pair] = np.frombuffer(fitted, dtype=np.float32)
    return weights.ravel()


def fit_classes(counts: DataFrame, steps: int = STEPS) -> np.ndarray:
    """Weights (features x classes) after ``steps`` gradient steps over the context counts.

    Each step sums observed minus expected counts of every feature in Spark. The driver holds
    only the weights, whose number is fixed. Steps are scaled by the expected counts, as in
    iterative scaling, so rare and frequent features learn at the same pace.
    """
    weights = np.zeros((FEATURES, CLASSES))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        observed, expected = np.zeros((FEATURES, CLASSES)), np.zeros((FEATURES, CLASSES))
        for batch in batches:
            context = batch.column(0).to_numpy()
            seen = np.column_stack([batch.column(i + 1).to_numpy() for i in range(CLASSES)]).astype(float)
            likely = np.exp(class_log_chances(weights, context)) * seen.sum(axis=1, keepdims=True)
            for feature in context_features(context).T:
                np.add.at(observed, feature, seen)
                np.add.at(expected, feature, likely)
        some = np.flatnonzero(observed.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), *(pa.array(total[some, i]) for total in (observed, expected) for i in range(CLASSES))],
            names=["feature", *CLASS_COLUMNS, *(f"expected_{c}" for c in CLASS_COLUMNS)])

    columns = [*CLASS_COLUMNS, *(f"expected_{c}" for c in CLASS_COLUMNS)]
    for _ in range(steps):
        rows = counts.mapInArrow(sums, "feature long, " + ", ".join(f"{c} double" for c in columns)) \
            .groupBy("feature").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
        if rows.empty:
            break
        observed, expected = np.split(rows[columns].to_numpy(), 2, axis=1)
        # One pseudo-count keeps classes that were never seen after a feature possible.
        weights[rows["feature"]] += np.clip((observed - expected) / (expected + 1), -1, 2) / ACTIVE
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """Weights, word counts, and the totals that turn counts into probabilities."""

    weights: np.ndarray          # of classes
    cells: np.ndarray            # of buckets, by cell
    counts: DataFrame            # key, n
    frequent: np.ndarray         # sorted keys of the most frequent words
    frequent_n: np.ndarray
    class_total: np.ndarray      # per class: sum of the totals of its buckets, tokens + distinct words + 1 each
    n_tokens: int
    n_words: int


def _frequent_from(counts: DataFrame) -> int:
    """The count from which on at most ``FREQUENT_WORDS`` words are that frequent, found from the
    number of words in each eighth of a doubling."""
    levels = counts.groupBy(F.floor(F.log2("n") * 8).alias("level")) \
        .agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).orderBy(F.desc("level")).collect()
    total, least = 0, 1 << 62
    for level in levels:
        total += level["words"]
        if total > FREQUENT_WORDS:
            break
        least = level["least"]
    return least


def fit(texts: DataFrame) -> LanguageModel:
    """Learn from all rows of ``texts`` (column ``text``)."""
    counts = stored(word_counts(texts), "word-counts")
    kind, bucket = F.col("key").bitwiseAND(CLASSES - 1), F.shiftright("key", 5).bitwiseAND(BUCKETS - 1)
    sums = counts.groupBy((kind * BUCKETS + bucket).alias("bucket")) \
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    totals = np.ones(CLASSES * BUCKETS)
    for bucket, n, words in sums:
        totals[bucket] += n + words
    class_total = totals.reshape(CLASSES, BUCKETS).sum(axis=1)
    frequent = counts.where(F.col("n") >= _frequent_from(counts)).toPandas().sort_values("key")
    cells = stored(cell_counts(texts), "cell-counts")
    return LanguageModel(
        fit_classes(stored(context_counts(cells), "context-counts")),
        fit_buckets(cells, np.log(totals / np.repeat(class_total, BUCKETS))),
        counts, frequent["key"].to_numpy(dtype=np.int64), frequent["n"].to_numpy(dtype=np.int64), class_total,
        sum(r["n"] for r in sums), sum(r["words"] for r in sums))


PARTS = "n_tokens long, n_known long, count_log double, class_log double, rare array<long>"


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score``, one row per document.

    ``score`` is the model's log10 probability of the text and its end, ``base_score`` that of
    add-one word frequencies alone. Null and empty texts hold the end token only. Repeated rows are
    scored alike, and a model of no text gives every word the same chance. Only ``doc_id`` and
    ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.frequent, model.frequent_n, model.cells))
    weights, class_log_total = model.weights, np.log10(model.class_total)

    def measure(column: pa.Array) -> pa.Array:
        frequent, frequent_n, cells = shared.value
        parts: list[list[np.ndarray]] = [[np.zeros(0)] for _ in range(4)]
        rare, rare_counts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for run in text_runs(column, lower=True):
            keys, bounds = tokens(run)
            owner = np.repeat(np.arange(run.size), np.diff(bounds))
            total = lambda values: np.bincount(owner, weights=values, minlength=run.size)
            place = np.minimum(np.searchsorted(frequent, keys), max(len(frequent) - 1, 0))
            held = frequent[place] == keys if len(frequent) else np.zeros(len(keys), dtype=bool)
            n = np.where(held, frequent_n[place], 0) if len(frequent) else np.zeros(len(keys))
            context, kind = contexts(keys, bounds), keys & (CLASSES - 1)
            seen, nth = np.unique(context, return_inverse=True)
            chance = class_log_chances(weights, seen)[nth, kind] + sum(cells[c] for c in pair_cells(context, keys))
            # A bucket's share in its class and a word's share in its bucket leave the class total only.
            chance = chance / np.log(10) - class_log_total[kind]
            for part, values in zip(parts, (np.diff(bounds), total(held), total(np.log10(n + 1)), total(chance))):
                part.append(values)
            rare.append(keys[~held])
            rare_counts.append(total(~held).astype(np.int64))
        columns = [np.concatenate(p) for p in parts]
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.concatenate(rare_counts))], pa.int32()),
                                         pa.array(np.concatenate(rare)))
        return pa.StructArray.from_arrays(
            [*(pa.array(c.astype(np.int64)) for c in columns[:2]), *(pa.array(c) for c in columns[2:]), lists],
            names=["n_tokens", "n_known", "count_log", "class_log", "rare"])

    parts = F.arrow_udf(measure, PARTS)
    rows = stored(docs.select("doc_id", parts(F.col("text")).alias("m"), F.monotonically_increasing_id().alias("row"))
                  .select("doc_id", "row", "m.*"), "scored")
    found = rows.select("row", F.explode("rare").alias("key")).join(model.counts, "key") \
        .groupBy("row").agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    counted = F.col("count_log") + F.coalesce("rare_log", F.lit(0.0))
    base = F.log10(F.lit(float(model.n_tokens + model.n_words + 1)))
    return rows.drop("rare").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (counted - F.col("n_tokens") * base).alias("base_score"), (counted + F.col("class_log")).alias("score"))


def document_log_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the ids is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    model = fit(docs.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
