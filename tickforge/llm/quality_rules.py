"""Rules on a text's own repetition, found with a suffix array over its words.

The suffix array of a text sorts all its word suffixes; neighbours that share a prefix of
``l`` words bound an interval of suffixes that all start with the same ``l``-word string.
The deepest interval of each suffix gives the longest repeated string that starts there.
Together these spans cover exactly what the text says more than once, and the rules limit
the covered share of its words and the longest repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickforge.llm.textbytes import IS_SPACE, Run, Words, mix, struct_array, text_runs
from tickforge.sources.files import read_table

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_WINDOW_PERCENT = 20

# A repeat counts from this many words on: shorter ones are common in ordinary prose.
MIN_REPEAT_WORDS = 8
MAX_REPEAT_SHARE = 0.2
MAX_REPEAT_WORDS = 50

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

METRICS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "repeat_share": pa.float64(), "longest_repeat": pa.int64(),
}


def neighbour_prefixes(keys: np.ndarray, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word position, the length in words of the longest string starting there
    that also starts elsewhere in the same text.

    Prefix doubling sorts the suffixes: after round k, suffixes with equal rank share
    their first 2^k words, and only those are sorted again. Keeping each round's ranks
    lets all common prefixes be measured at once, from the longest step to the shortest.
    ``ends`` is the position after the last word of each position's text.
    """
    n = len(keys)
    longest = np.zeros(n, dtype=np.int64)
    if n < 2:
        return longest
    _, rank = np.unique(mix(keys + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True)
    order = np.argsort(rank, kind="stable")
    # Rank = place of the first suffix of its group, so later rounds refine it in place.
    ordered = rank[order]
    fresh = np.r_[True, ordered[1:] != ordered[:-1]]
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    ranks, step = [rank], 1
    single = fresh & np.r_[fresh[1:], True]
    places = np.flatnonzero(~single)
    while len(places):
        at = order[places]
        after = at + step
        follow = np.where(after < ends[at], rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.lexsort((follow, rank[at]))
        at, follow, group = at[by], follow[by], rank[at[by]]
        order[places] = at
        fresh = np.r_[True, (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])]
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(fresh, places, 0))
        ranks.append(rank)
        places = places[~(fresh & np.r_[fresh[1:], True])]
        step *= 2
    left, right = order[:-1], order[1:]
    same = np.flatnonzero(ranks[0][left] == ranks[0][right])
    left, right = left[same], right[same]
    a, b = left.copy(), right.copy()
    for k in range(len(ranks) - 1, -1, -1):
        inside = (a < ends[left]) & (b < ends[right])
        equal = inside & (ranks[k][np.minimum(a, n - 1)] == ranks[k][np.minimum(b, n - 1)])
        a[equal] += 1 << k
        b[equal] += 1 << k
    common = a - left
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def covered(length: np.ndarray, least: int) -> np.ndarray:
    """Words inside any span of at least ``least`` words that starts at its position."""
    starts = np.flatnonzero(length >= least)
    edges = np.zeros(len(length) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length[starts], -1)
    return np.cumsum(edges[:-1]) > 0


def _covered_windows(length: np.ndarray, size: int) -> np.ndarray:
    """Words inside any ``size``-word window that is found again in the text."""
    return covered(np.where(length >= size, size, 0), size)


def _duplicate_lines(run: Run, words: Words) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(run.data == 0x0A)
    start = np.union1d(run.offsets[:-1][np.diff(run.offsets) > 0], breaks + 1)
    start = start[start < len(run.data)]
    text = np.searchsorted(run.offsets, start, side="right") - 1
    nth = np.searchsorted(breaks, start)
    end = np.minimum(np.r_[breaks, len(run.data)][nth], run.offsets[text + 1])
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[worded], end[worded], text[worded]
    keys = mix(run.keys(start, end) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=run.size) - np.bincount(text[first], minlength=run.size)


def measure(column: pa.Array) -> pa.Array:
    """The metrics of each text; a null or empty text has zeros throughout."""
    parts: dict[str, list[np.ndarray]] = {name: [] for name in METRICS}
    for run in text_runs(column):
        words = run.words()
        n = words.counts
        length = neighbour_prefixes(run.keys(words.start, words.end), words.text, words.bounds[words.text + 1])
        # In UTF-8 a code point starts at every byte but those of the form 10xxxxxx.
        leads = (run.data & 0xC0) != 0x80
        count = lambda flags: np.bincount(words.text, weights=flags, minlength=run.size).astype(np.int64)
        longest = np.zeros(run.size, dtype=np.int64)
        np.maximum.at(longest, words.text, length)
        parts["n_words"].append(n)
        parts["word_chars"].append(run.per_text(leads & ~IS_SPACE[run.data]))
        parts["n_symbols"].append(run.per_text(SYMBOLS[run.data]))
        parts["n_dup_lines"].append(_duplicate_lines(run, words))
        parts["n_repeat_words"].append(count(_covered_windows(length, WINDOW_WORDS)))
        parts["repeat_share"].append(count(covered(length, MIN_REPEAT_WORDS)) / np.maximum(n, 1))
        parts["longest_repeat"].append(longest)
    return struct_array(parts, METRICS)


def repetition_rules(docs: DataFrame, max_share: float = MAX_REPEAT_SHARE,
                     max_repeat: int = MAX_REPEAT_WORDS) -> DataFrame:
    """One row per document with its metrics, ``base_failed`` and the verdict ``kept``.

    A document fails the base rules with fewer than 10 words or with over 20% of its words
    in repeated 5-word windows. It fails the repeat rules when repeats of 8 words or more
    cover over ``max_share`` of its words, or when one is longer than ``max_repeat`` words.
    Null and empty texts have no words and fail. Repeated rows are judged each on its own;
    only ``doc_id`` and ``text`` are read, so other columns cannot clash.
    """
    metrics = F.arrow_udf(measure, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                   "n_repeat_words long, repeat_share double, longest_repeat long")
    found = docs.select("doc_id", metrics(F.col("text")).alias("m")).select("doc_id", "m.*")
    base_failed = (F.col("n_words") < MIN_WORDS) \
        | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_WINDOW_PERCENT)
    repeats_ok = (F.col("repeat_share") <= max_share) & (F.col("longest_repeat") <= max_repeat)
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & repeats_ok).alias("kept"),
        "repeat_share", "longest_repeat")


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition metrics and verdict of every document."""
    return repetition_rules(read_table(spark, data_dir, "documents"))
