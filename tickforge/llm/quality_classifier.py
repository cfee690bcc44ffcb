"""Text quality by positive-unlabelled learning.

Trusted good documents are known; the rest of the web text is a mixture of good and poor.
With the share of good text (the class prior) estimated, the loss on the unseen poor class
can be written with good and unlabelled texts alone. That estimate can fall below zero once
the model fits too closely, so it is held at zero or above (the non-negative risk of Kiryo
et al., 2017).

The model is additive: each surface measure of a text (share of symbols, capitals, repeated
words, ...) is cut into ranges and every range has its own weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickforge.llm.folds import fold
from tickforge.llm.textbytes import IS_SPACE, text_runs
from tickforge.llm.worktables import stored
from tickforge.sources.files import read_table

# The model is fitted on about this many of all documents, and on this many labelled ones at most.
SAMPLE_ROWS = 30_000
LABELLED_ROWS = 30_000
GOOD_FROM = 0.3
RANGES = 10


def _bytes_in(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


# Shares of a text's bytes.
BYTE_SHARES = {
    "upper": _bytes_in(bytes(range(65, 91))), "lower": _bytes_in(bytes(range(97, 123))),
    "digit": _bytes_in(b"0123456789"), "space": IS_SPACE, "line": _bytes_in(b"\n"),
    "stop": _bytes_in(b".,;:?"), "shout": _bytes_in(b"!"), "symbol": _bytes_in(b"#*$%&<>@^~=+{}[]\\"),
    "bar": _bytes_in(b"|"), "wide": _bytes_in(bytes(range(128, 256))),
}
MEASURES = [*BYTE_SHARES, "log_words", "word_bytes", "distinct", "echo", "pair_echo", "first_upper"]


def text_measures(column: pa.Array) -> np.ndarray:
    """One row of surface measures per text; null and empty texts give zeros."""
    parts = [np.zeros((0, len(MEASURES)))]
    for run in text_runs(column):
        words, size = run.words(), np.maximum(np.diff(run.offsets), 1)
        n, text = words.counts, words.text
        keys = run.keys(words.start, words.end) + text.astype(np.uint64)
        count = lambda flags, at: np.bincount(at, weights=flags, minlength=run.size)
        _, first = np.unique(keys, return_index=True)
        again = (keys[1:] == keys[:-1]) & (text[1:] == text[:-1])
        pairs = keys[:-1] * np.uint64(3) + keys[1:]
        pairs, owner = pairs[text[1:] == text[:-1]], text[1:][text[1:] == text[:-1]]
        _, first_pair = np.unique(pairs, return_index=True)
        some = np.maximum(n, 1)
        upper = BYTE_SHARES["upper"][run.data[words.start]]
        parts.append(np.column_stack([
            *(run.per_text(table[run.data]) / size for table in BYTE_SHARES.values()),
            np.log1p(n), count(words.end - words.start, text) / some, np.bincount(text[first], minlength=run.size) / some,
            count(again, text[1:]) / some, 1 - np.bincount(owner[first_pair], minlength=run.size) / some,
            count(upper, text) / some]))
    return np.concatenate(parts)


@dataclass(frozen=True)
class QualityModel:
    """Range borders (measures x borders), a weight for each range, and an intercept."""

    borders: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, measures: np.ndarray) -> np.ndarray:
        total = np.full(len(measures), self.intercept)
        for i, borders in enumerate(self.borders):
            total += self.weights[i][np.searchsorted(borders, measures[:, i], side="left")]
        return 1 / (1 + np.exp(-total))


def fit_non_negative(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500,
                     rate: float = 0.1, penalty: float = 1e-5) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss by gradient steps (Adam)."""
    borders = np.quantile(unlabelled, np.linspace(0, 1, RANGES + 1)[1:-1], axis=0).T
    # The outer tenth is cut finer: poor text is often extreme in one measure.
    borders = np.column_stack([np.quantile(unlabelled, [0.01, 0.03], axis=0).T, borders,
                               np.quantile(unlabelled, [0.93, 0.96, 0.99], axis=0).T])
    width = borders.shape[1] + 1
    size = len(MEASURES) * width + 1

    def ranges(rows: np.ndarray) -> np.ndarray:
        cells = [np.searchsorted(b, rows[:, i], side="left") + i * width for i, b in enumerate(borders)]
        return np.column_stack([*cells, np.full(len(rows), size - 1)])

    good_cells, other_cells = ranges(good), ranges(unlabelled)
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    sigmoid = lambda cells: 1 / (1 + np.exp(-weights[cells].sum(axis=1)))
    slope = lambda cells, by: np.bincount(cells.ravel(), np.repeat(by, cells.shape[1]), size) / len(cells)
    for step in range(1, steps + 1):
        p_good, p_other = sigmoid(good_cells), sigmoid(other_cells)
        poor_risk = -np.log1p(-np.minimum(p_other, 1 - 1e-12)).mean() \
            + prior * np.log1p(-np.minimum(p_good, 1 - 1e-12)).mean()
        poor_slope = slope(other_cells, p_other) - prior * slope(good_cells, p_good)
        gradient = prior * slope(good_cells, p_good - 1) + poor_slope if poor_risk >= 0 else -poor_slope
        gradient[:-1] += penalty * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(borders, weights[:-1].reshape(len(MEASURES), width), float(weights[-1]))


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among ``unlabelled``, estimated without labelled poor ones.

    Above any score, unlabelled texts hold at least that share of what good texts hold. The least
    such ratio is taken over scores that half of the good texts or more exceed. A first model, fitted
    on every other row, gives the scores of the rest.
    """
    if min(len(good), len(unlabelled)) < 2:
        return 0.5
    model = fit_non_negative(good[::2], unlabelled[::2], 0.5, steps=300)
    known, other = np.sort(model.scores(good[1::2])), np.sort(model.scores(unlabelled[1::2]))
    borders = np.quantile(known, np.linspace(0, 0.5, 26))
    above = lambda scores: 1 - np.searchsorted(scores, borders, side="left") / len(scores)
    return float(np.clip((above(other) / above(known)).min(), 0.01, 0.99))


def _sampled(rows: int, total: int, salt: str) -> Column:
    """Whether a hash of ``doc_id`` puts a row among about ``rows`` of ``total``."""
    share = min(1.0, rows / max(total, 1))
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000_000)) < int(share * 1_000_000_000 + 1)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                labelled_rows: int = LABELLED_ROWS) -> QualityModel | None:
    """Fit on two samples of ``docs``, both chosen by a hash of ``doc_id``.

    About ``sample_rows`` of all documents are the unlabelled text. The labelled documents, all of
    them or about ``labelled_rows``, give the trusted positives, so a few labels in a large corpus
    all count. Labelled poor texts are not needed: the class prior comes from the two samples. Where
    there are some, the share of good labels is its upper bound. Only measures reach the driver, never texts. Returns None when no
    good text is known.
    """
    marks = stored(labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
                   .groupBy("doc_id").agg(F.avg("quality").alias("quality"))
                   .join(docs.select("doc_id"), "doc_id", "left_semi"), "quality-labels")
    marks = marks.where(_sampled(labelled_rows, marks.count(), "label sample"))
    measures = F.arrow_udf(lambda text: pa.array(list(text_measures(text)), pa.list_(pa.float64())), "array<double>")
    rows = docs.select("doc_id", "text", _sampled(sample_rows, docs.count(), "quality sample").alias("chosen")) \
        .join(F.broadcast(marks), "doc_id", "left").where("chosen OR quality IS NOT NULL") \
        .select(measures(F.col("text")).alias("measures"), "chosen", "quality").toPandas()
    good, marked = (rows["quality"] > 0.5).to_numpy(), rows["quality"].notna().to_numpy()
    chosen = rows["chosen"].to_numpy(dtype=bool)
    if not good.any() or not chosen.any():
        return None
    every = np.stack(rows["measures"])
    prior = min(class_prior(every[good], every[chosen]), float(good.sum() / marked.sum()))
    return fit_non_negative(every[good], every[chosen], prior)


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """The chance that a text is good, from its whole text alone; 0.5 without a model."""
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(text_measures(column)) if model else np.full(len(column), 0.5), pa.float64())
    return F.arrow_udf(score, "double")(text)


def keep_good(docs: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """The documents scored at or above ``good_from``, with all their columns.

    Null and empty texts are scored like any other, repeated rows alike, and an empty table
    stays empty. Columns of ``docs`` may have any names.
    """
    model = fit_quality(docs, labels)
    return docs.where(quality_score(model, F.col("text")) >= good_from)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document. A fifth of the ids is held out: the model never
    learns from those documents or their labels, so they measure its accuracy."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    seen = fold(F.col("doc_id"), 5) != 0
    model = fit_quality(docs.where(seen), labels.where(seen))
    return docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                       quality_score(model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
