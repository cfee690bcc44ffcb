"""Removal of long strings that occur more than once anywhere in a corpus, byte for byte.

Sorting every suffix of a large corpus would move many times its size. A sparse suffix array
gives the same answer:

1. Of all short strings inside a 400-byte window, the one with the smallest hash is the window's
   anchor. Equal windows have equal anchors at equal places, so two copies of a window always
   meet at their anchors, and only one byte in about 180 is an anchor.
2. Around an anchor that occurs again, all windows of one block share a core of over 330 bytes.
   Occurrences of equal cores are sorted by the bytes that follow: a slice of the suffix array.
   A scan of its common prefixes with a stack walks the tree of prefix intervals from the deepest
   up. Where intervals meet, their occurrences differ on the right; comparing the bytes to the
   left then shows how far each repeat extends, for all occurrences and not only neighbours.
3. The extended repeats of each text are joined and cut out.

Occurrences with equal surroundings are counted before they are moved, so masses of exact copies
reach a task as one row. A core that occurs very often, as in a footer of many pages, would still
bring a row for each of its surroundings into one task. There every window around the core is
counted by its key instead, which gives the same repeats and spreads over tasks.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickforge.llm.textbytes import Run, mix, text_runs
from tickforge.llm.worktables import stored
from tickforge.sources.files import read_table

REPEAT_BYTES = 400
PACK_ROWS = 20_000
# Cores with more occurrences are not compared in one task.
CROWDED = 10_000
COMMON = 1_000


def _sizes(length: int) -> tuple[int, int]:
    """Bytes of an anchor string, and windows that share a core, for repeats of ``length``."""
    return max(1, length // 12), max(1, length // 6)


def anchors(run: Run, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions of a run's windows, with the first and last window start of each."""
    gram, _ = _sizes(length)
    n, width = len(run.data) - gram + 1, length - gram + 1
    none = np.zeros(0, dtype=np.int64)
    if len(run.data) < length:
        return none, none, none
    at = np.arange(n)
    # The hash decides; among equal strings the leftmost is the anchor.
    bits = np.uint64(n.bit_length())
    value = (run.keys(at, at + gram) >> bits << bits) | at.astype(np.uint64)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    padded[:n] = value
    cells = padded.reshape(-1, width)
    before = np.minimum.accumulate(cells, axis=1).ravel()
    after = np.minimum.accumulate(cells[:, ::-1], axis=1)[:, ::-1].ravel()
    start = np.arange(len(run.data) - length + 1)
    least = np.minimum(after[start], before[start + width - 1]) & np.uint64((1 << int(bits)) - 1)
    ends = np.repeat(run.offsets[1:], np.diff(run.offsets))
    inside = start + length <= ends[start]
    start, least = start[inside], least[inside].astype(np.int64)
    new = np.flatnonzero(np.r_[True, least[1:] != least[:-1]]) if len(least) else none
    last = np.r_[new[1:], len(least)] - 1 if len(least) else none
    return least[new], start[new], start[last]


def _lists(bounds: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def anchor_keys(text: Column, length: int) -> Column:
    """Array of ``key, at`` for the anchors of a text."""
    def find(column: pa.Array) -> pa.Array:
        keys, places, counts = [], [], []
        for run in text_runs(column):
            at, _, _ = anchors(run, length)
            owner = np.searchsorted(run.offsets, at, side="right") - 1
            keys.append(run.keys(at, at + _sizes(length)[0]).view(np.int64))
            places.append(at - run.offsets[owner])
            counts.append(np.bincount(owner, minlength=run.size))
        flat = lambda parts: np.concatenate([np.zeros(0, dtype=np.int64), *parts])
        values = pa.StructArray.from_arrays([pa.array(flat(keys)), pa.array(flat(places), pa.int32())], names=["key", "at"])
        return _lists(np.r_[0, np.cumsum(flat(counts))], values)
    return F.arrow_udf(find, "array<struct<key: long, at: int>>")(text)


def cores(text: Column, places: Column, length: int) -> Column:
    """For the anchors at ``places``, the cores around them: ``start``, a key of the core, a key of
    the core with its surroundings, and the surrounding bytes on either side."""
    gram, block = _sizes(length)
    core_bytes = length - block + 1

    def find(column: pa.Array, wanted: pa.Array) -> pa.Array:
        numbers, byte_parts, counts = [[], [], []], [[], []], []
        wanted = wanted.combine_chunks() if isinstance(wanted, pa.ChunkedArray) else wanted
        row, place = pa.compute.list_parent_indices(wanted).to_numpy(), wanted.flatten().to_numpy()
        for run in text_runs(column):
            at, first, last = anchors(run, length)
            of_run = (row >= run.first) & (row < run.last)
            chosen = np.isin(at, run.offsets[row[of_run] - run.first] + place[of_run])
            at, near, far = at[chosen], (at - last)[chosen] // block, (at - first)[chosen] // block
            blocks = far - near + 1
            at, nth = np.repeat(at, blocks), np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            nth += np.repeat(near, blocks)
            start = at - nth * block
            end = start + core_bytes
            owner = np.searchsorted(run.offsets, start, side="right") - 1
            low = np.maximum(start - block + 1, run.offsets[owner])
            high = np.minimum(end + block - 1, run.offsets[owner + 1])
            core = mix(run.keys(start, end) + nth.astype(np.uint64))
            whole = mix(core + mix(run.keys(low, high) + (start - low).astype(np.uint64)))
            for part, values in zip(numbers, (start - run.offsets[owner], core.view(np.int64), whole.view(np.int64))):
                part.append(values)
            data = run.data.tobytes()
            byte_parts[0].extend(data[a:b] for a, b in zip(low.tolist(), start.tolist()))
            byte_parts[1].extend(data[a:b] for a, b in zip(end.tolist(), high.tolist()))
            counts.append(np.bincount(owner, minlength=run.size))
        flat = lambda parts: np.concatenate([np.zeros(0, dtype=np.int64), *parts])
        values = pa.StructArray.from_arrays(
            [pa.array(flat(numbers[0]), pa.int32()), pa.array(flat(numbers[1])), pa.array(flat(numbers[2])),
             pa.array(byte_parts[0], pa.binary()), pa.array(byte_parts[1], pa.binary())],
            names=["start", "core", "whole", "left", "right"])
        return _lists(np.r_[0, np.cumsum(flat(counts))], values)

    return F.arrow_udf(find, "array<struct<start: int, core: long, whole: long, left: binary, right: binary>>")(text, places)


def extend(lefts: list[bytes], rights: list[bytes], need: int) -> list[tuple[int, int]]:
    """For each occurrence of a core, the furthest it extends to the left and to the right in a
    repeat that adds ``need`` bytes or more to the core; (-1, -1) where there is none."""
    n = len(lefts)
    width = max(map(len, lefts + rights), default=0)

    def common(a: bytes, b: bytes) -> int:
        differ = int.from_bytes(a.ljust(width, b"\0")) ^ int.from_bytes(b.ljust(width, b"\0"))
        return min(width - (differ.bit_length() + 7) // 8, len(a), len(b))

    back = [left[::-1] for left in lefts]
    by_left = sorted(range(n), key=back.__getitem__)
    rank = {i: place for place, i in enumerate(by_left)}
    suffixes = sorted(range(n), key=rights.__getitem__)
    best = [(-1, -1)] * n

    def join(interval: list[int], other: list[int], depth: int) -> list[int]:
        """Unite the occurrences of two intervals that share ``depth`` bytes to the right. Each
        list is sorted by what stands to the left, so the longest left extension is next to it."""
        if len(interval) < len(other):
            interval, other = other, interval
        for place in other:
            at = bisect_left(interval, place)
            for near in interval[max(at - 1, 0):at + 1]:
                i, j = by_left[place], by_left[near]
                left = common(back[i], back[j])
                if left + depth >= need:
                    for k in (i, j):
                        best[k] = (max(best[k][0], left), max(best[k][1], depth))
            interval.insert(at, place)
        return interval

    stack: list[tuple[int, list[int]]] = []
    for nth, i in enumerate(suffixes):
        depth = common(rights[i], rights[suffixes[nth + 1]]) if nth + 1 < n else -1
        interval = [rank[i]]
        while stack and stack[-1][0] >= depth:
            deeper, earlier = stack.pop()
            interval = join(earlier, interval, deeper)
        stack.append((depth, interval))
    return best


def _extended(need: int):
    def each_core(rows: pd.DataFrame) -> pd.DataFrame:
        """Extensions of every occurrence in a pack of cores; one with an exact copy extends fully."""
        rows = rows.sort_values("core", kind="stable")
        copied = rows["n"].to_numpy() > 1
        left, right = rows["left"].tolist(), rows["right"].tolist()
        grown = np.array([(len(a), len(b)) if c else (-1, -1) for a, b, c in zip(left, right, copied)]).reshape(-1, 2)
        core = rows["core"].to_numpy()
        starts = np.flatnonzero(np.r_[True, core[1:] != core[:-1]])
        for a, b in zip(starts, np.r_[starts[1:], len(core)]):
            if b - a > 1 and not copied[a:b].all():
                grown[a:b] = np.maximum(grown[a:b], extend(left[a:b], right[a:b], need))
        some = grown[:, 0] >= 0
        return pd.DataFrame({"whole": rows["whole"].to_numpy()[some], "back": grown[some, 0], "ahead": grown[some, 1]})
    return each_core


def _counted(distinct: DataFrame, need: int) -> DataFrame:
    """``whole, back, ahead`` like ``_extended``, from a count of every window around each core."""
    windows = distinct.withColumn("before", F.explode(F.expr(
        f"sequence(greatest(0, {need} - octet_length(right)), least({need}, octet_length(left)))"))) \
        .select("whole", "before", "n", F.xxhash64(
            "core", "before", F.expr("substring(left, octet_length(left) - before + 1, before)"),
            F.expr(f"substring(right, 1, {need} - before)")).alias("window"))
    again = windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    return windows.join(again, "window").groupBy("whole") \
        .agg(F.max("before").alias("back"), (F.lit(need) - F.min("before")).alias("ahead"))


def repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``text_key, repeat, start, end``: every occurrence, by byte, of strings of ``length`` bytes or
    more that start at two places or more. ``text_key`` is Spark's xxhash64 of the text."""
    _, block = _sizes(length)
    texts = docs.where(F.octet_length("text") >= length).select(F.xxhash64("text").alias("text_key"), "text")
    found = stored(texts.select("text_key", F.explode(anchor_keys(F.col("text"), length)).alias("anchor"))
                   .select("text_key", "anchor.*"), "anchors")
    again = stored(found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-anchors")
    # Each common key has more than a thousandth of all anchors, so there are under COMMON of them.
    common = F.broadcast(again.where(F.col("n") > found.count() / COMMON).select("key"))
    rest = found.join(common, "key", "left_anti").join(again.select("key"), "key", "left_semi")
    places = found.join(common, "key", "left_semi").union(rest).groupBy("text_key").agg(F.collect_set("at").alias("places"))
    around = stored(texts.join(places, "text_key")
                    .select("text_key", F.explode(cores(F.col("text"), F.col("places"), length)).alias("core"))
                    .select("text_key", "core.*"), "cores")
    crowded = stored(around.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED).select("core"),
                     "crowded-cores")
    distinct = lambda rows: rows.groupBy("core", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.first("left").alias("left"), F.first("right").alias("right"))
    some = not crowded.isEmpty()
    few = around.join(crowded, "core", "left_anti") if some else around
    packs = max(16, around.count() // PACK_ROWS)
    grown = distinct(few).withColumn("pack", F.pmod("core", F.lit(packs))).groupBy("pack") \
        .applyInPandas(_extended(block - 1), "whole long, back int, ahead int")
    if some:
        grown = grown.union(_counted(distinct(around.join(crowded, "core", "left_semi")), block - 1))
    return around.select("text_key", "start", "whole").join(grown, "whole") \
        .select("text_key", F.col("whole").alias("repeat"), (F.col("start") - F.col("back")).alias("start"),
                (F.col("start") + (length - block + 1) + F.col("ahead")).alias("end"))


def _cut(text: Column, spans: Column) -> Column:
    def cut(column: pa.Array, listed: pa.Array) -> pa.Array:
        removed, runs, kept = [], [], []
        for value, parts in zip(column.cast(pa.binary()).to_pylist(), listed.to_pylist()):
            value, end, n, gone, left = value or b"", 0, 0, 0, []
            for part in sorted((p["start"], p["end"]) for p in parts or ()):
                if part[0] > end or not n:
                    left.append(value[end:part[0]])
                    n, gone, end = n + 1, gone + part[1] - part[0], part[1]
                elif part[1] > end:
                    gone, end = gone + part[1] - end, part[1]
            removed.append(gone)
            runs.append(n)
            kept.append(b"".join([*left, value[end:]]))
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                                           pa.array(kept, pa.binary())], names=["n_removed", "n_spans", "kept"])
    return F.arrow_udf(cut, "struct<n_removed: long, n_spans: long, kept: binary>")(text, spans)


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: every document without the bytes of repeats.

    A string counts as repeated when it starts anywhere else, in the same text too, and all its
    occurrences go; exact copies of long texts thus lose everything. ``kept`` is binary, since a cut
    can fall inside a character. Null and empty texts have no bytes. Only ``doc_id`` and ``text``
    are read.
    """
    spans = repeats(docs, length).groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).join(spans, "text_key", "left") \
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                _cut(F.col("text"), F.col("spans")).alias("cut")).select("doc_id", "n_bytes", "cut.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document as repeats of 400 bytes or more, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
