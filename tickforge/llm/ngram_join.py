"""Join of documents whose 5-word shingles have a Jaccard similarity of 0.8 or more.

1. Every text gets a MinHash signature. Texts with equal shingle sets are one node from here on.
2. Bands of the signature propose candidates. Two texts at similarity 0.8 share none of the 24
   bands once in 300,000 times.
3. Signatures of nodes that share a band are compared step by step. After each step the posterior
   of the similarity (uniform prior, binomial matches) is looked up, and pairs that reach the
   threshold with a chance below ``TOLERANCE`` are dropped. Nodes that the remaining pairs connect
   form a neighbourhood, so texts that merely share a footer do not meet again.
4. Inside a neighbourhood, pairs that pass the same comparison are verified exactly on their
   shingle sets.

Neighbourhoods are compared in blocks of bounded size, and a block pair returns link counts and
a spanning forest only, never all its pairs.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickforge.llm.components import components
from tickforge.llm.textbytes import Run, mix, text_runs
from tickforge.llm.worktables import stored
from tickforge.sources.files import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
BANDS, BAND_ROWS = 24, 4
HASHES = BANDS * BAND_ROWS
STEP = 16
BLOCK = 256
BAND_BLOCK = 1024  # nodes with a common band that are compared in one group, at most twice as many
VOCABULARY_COLUMNS = 8192

_multipliers, _offsets = np.random.default_rng(11).integers(1, 2**31, (2, HASHES), dtype=np.uint32)
_multipliers = _multipliers * np.uint32(2) + np.uint32(1)


def shingles(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle keys of each text and their bounds. A text of one to four words has
    one shingle, all of it; a text without words has none."""
    words = run.words()
    keys, n = run.keys(words.start, words.end), words.counts
    size = np.minimum(n, SHINGLE_WORDS)[words.text]
    place = np.arange(len(keys)) - words.bounds[words.text]
    starts = np.flatnonzero(place + size <= n[words.text])
    total = size[starts].astype(np.uint64)
    for i in range(SHINGLE_WORDS):
        inside = i < size[starts]
        total[inside] = total[inside] * np.uint64(0xC2B2AE3D27D4EB4F) + keys[starts[inside] + i]
    total, text = mix(total), words.text[starts]
    order = np.lexsort((total, text))
    total, text = total[order], text[order]
    new = np.ones(len(total), dtype=bool)
    new[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    return total[new], np.searchsorted(text[new], np.arange(run.size + 1))


def signatures(column: pa.Array) -> pa.Array:
    """Per text: a key of its shingle set (null without words), and its MinHash values."""
    sets, rows = [], []
    for run in text_runs(column, lower=True):
        keys, bounds = shingles(run)
        low = (keys >> np.uint64(32)).astype(np.uint32)
        filled = np.flatnonzero(np.diff(bounds))
        least = np.zeros((run.size, HASHES), dtype=np.uint32)
        if len(filled):
            for i in range(HASHES):
                least[filled, i] = np.minimum.reduceat(low * _multipliers[i] + _offsets[i], bounds[filled])
        sums = np.zeros(len(keys) + 1, dtype=np.uint64)
        np.cumsum(mix(keys), out=sums[1:])
        of_set = (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)
        sets.append(pa.array(of_set, mask=np.diff(bounds) == 0))
        rows.extend(row.tobytes() for row in least)
    sets = pa.concat_arrays(sets) if sets else pa.array([], pa.int64())
    return pa.StructArray.from_arrays([sets, pa.array(rows, pa.binary())], names=["node", "signature"])


def band_keys(column: pa.Array) -> pa.Array:
    """One key for each band of each signature."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, BANDS, BAND_ROWS)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2]).copy()
    for i in range(BAND_ROWS):
        total = mix(total * np.uint64(0xC2B2AE3D27D4EB4F) + values[:, :, i])
    offsets = pa.array(np.arange(0, total.size + 1, BANDS), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(total.reshape(-1).view(np.int64)))


def shingle_sets(column: pa.Array) -> pa.Array:
    """The sorted distinct shingle keys of each text, as bytes."""
    sets = []
    for run in text_runs(column, lower=True):
        keys, bounds = shingles(run)
        sets.extend(keys[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:]))
    return pa.array(sets, pa.binary())


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After n compared values, the matches below which a similarity of ``threshold`` or more
    has a posterior chance under ``tolerance``. With a uniform prior and m matches the chance
    is that of at most m successes in n + 1 draws at ``threshold``."""
    found = {}
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        found[n] = m
    return found


def likely(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Indexes of the signatures in ``others`` that may reach the threshold with ``one``."""
    at, matches = np.arange(len(others)), 0
    for n, least in least_matches().items():
        matches = matches + (others[at, n - STEP:n] == one[n - STEP:n]).sum(axis=1)
        at, matches = at[matches >= least], matches[matches >= least]
    return at


def likely_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the nodes of each band as all its likely pairs would, one per node at most.

    Every node is first compared with the nodes that lead a group so far. A crowd of near copies thus
    costs one comparison per node; only nodes outside the largest group are compared with all others.
    """
    out = []
    for _, part in rows.groupby(["band", "low", "high"], sort=False):
        part = part.drop_duplicates("node").sort_values("node")
        nodes, values = part["node"].to_numpy(), np.frombuffer(b"".join(part["signature"]), dtype=np.uint32).reshape(len(part), HASHES)
        group, left = np.arange(len(part)), np.arange(len(part))
        while len(left):
            leader, left = left[0], left[1:]
            found = likely(values[leader], values[left])
            group[left[found]] = leader
            left = np.delete(left, found)
        largest = np.bincount(group).argmax()
        for i in np.flatnonzero(group != largest):
            for joined in np.setdiff1d(group[likely(values[i], values)], group[i]):
                group[group == joined] = group[i]
        out.append(pd.DataFrame({"node": nodes, "other": nodes[group]})[nodes != nodes[group]])
    return pd.concat(out) if out else pd.DataFrame({"node": [], "other": []})


def similar(left: np.ndarray, right: np.ndarray, left_sets: list[np.ndarray], right_sets: list[np.ndarray],
            threshold: float = THRESHOLD) -> np.ndarray:
    """Which pairs reach ``threshold``: pruned on the signatures, then verified on the sets."""
    matches = np.zeros((len(left), len(right)), dtype=np.int16)
    alive = np.ones_like(matches, dtype=bool)
    for n, least in least_matches(threshold).items():
        for i in range(n - STEP, n):
            matches += left[:, i, None] == right[None, :, i]
        alive &= matches >= least
        if not alive.any():
            return alive
    rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
    sides = [[left_sets[i] for i in rows], [right_sets[j] for j in columns]]
    # Only shingles on both sides can be shared; number those and multiply incidence blocks.
    common = np.intersect1d(*(np.unique(np.concatenate(side)) for side in sides))
    shared = np.zeros((len(rows), len(columns)), dtype=np.float32)
    cells = []
    for side in sides:
        owner, keys = np.repeat(np.arange(len(side)), [len(s) for s in side]), np.concatenate(side)
        place = np.minimum(np.searchsorted(common, keys), max(len(common) - 1, 0))
        held = common[place] == keys if len(common) else np.zeros(len(keys), dtype=bool)
        order = np.argsort(place[held], kind="stable")
        cells.append((owner[held][order], place[held][order]))
    for first in range(0, len(common), VOCABULARY_COLUMNS):
        width = min(VOCABULARY_COLUMNS, len(common) - first)
        blocks = []
        for (owner, place), side in zip(cells, sides):
            a, b = np.searchsorted(place, [first, first + width])
            block = np.zeros((len(side), width), dtype=np.float32)
            block[owner[a:b], place[a:b] - first] = 1
            blocks.append(block)
        shared += blocks[0] @ blocks[1].T
    sizes = [np.array([len(s) for s in side], dtype=np.float64) for side in sides]
    union = sizes[0][:, None] + sizes[1][None, :] - shared
    result = np.zeros_like(alive)
    result[np.ix_(rows, columns)] = shared >= threshold * union - 1e-9
    return result & alive


def _forest(linked: np.ndarray) -> np.ndarray:
    """The smallest index in each row's component of a symmetric link matrix."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label[None, :], len(linked)).min(axis=1, initial=len(linked))
        now = np.minimum(label, least)
        now = now[now]
        if (now == label).all():
            return label
        label = now


def link_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within each neighbourhood of ``rows`` between the blocks ``low`` and ``high``."""
    out = []
    for (_, low, high), part in rows.groupby(["neighbourhood", "low", "high"], sort=False):
        part = part.drop_duplicates("node").sort_values("node")
        values = np.frombuffer(b"".join(part["signature"]), dtype=np.uint32).reshape(len(part), HASHES)
        sets = [np.frombuffer(s, dtype=np.uint64) for s in part["shingles"]]
        nodes, texts, block = (part[c].to_numpy() for c in ("node", "texts", "block"))
        linked = np.zeros((len(part), len(part)), dtype=bool)
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found = similar(values[a], values[b], [sets[i] for i in a], [sets[i] for i in b])
        linked[np.ix_(a, b)] = found
        linked |= linked.T
        np.fill_diagonal(linked, False)
        some = linked.any(axis=1)
        out.append(pd.DataFrame({"node": nodes, "other": nodes[_forest(linked)], "links": linked @ texts})[some])
    return pd.concat(out) if out else pd.DataFrame({"node": [], "other": [], "links": []})


def _in_blocks(rows: DataFrame, group: str, packs: int) -> DataFrame:
    """Deal the nodes of each ``group`` to its ``blocks`` and give every pair of blocks, ``low`` and ``high``, a ``pack``.

    Small groups are handed to Python many at a time; a large one, block pair by block pair.
    """
    return rows.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")) \
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with")) \
        .withColumn("pack", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(group), F.lit(packs)))
                    .otherwise(F.xxhash64(group, "low", "high")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, class_node, n_links``, one row per document.

    ``class_node`` names the group of texts connected by links, and ``n_links`` counts the other
    texts that reach the similarity; copies of one text count once. ``text_hash`` (Spark's xxhash64
    of the text) tells rows apart whose ``doc_id`` repeats. Texts without words (null, empty or
    white space) have a null class: they resemble nothing. Only ``doc_id`` and ``text`` are read.
    """
    signed = F.arrow_udf(signatures, "node long, signature binary")
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), signed(F.col("text")).alias("s"))
                  .select("doc_id", "text_hash", "s.*"), "signatures")
    worded = rows.where("node IS NOT NULL")
    nodes = worded.groupBy("node", "text_hash").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")) \
        .groupBy("node").agg(F.count(F.lit(1)).alias("texts"), F.min(F.struct("text_hash", "doc_id")).alias("of"),
                             F.first("signature").alias("signature"))
    nodes = stored(nodes, "nodes")

    bands = nodes.select("node", F.explode(F.arrow_udf(band_keys, "array<long>")(F.col("signature"))).alias("band"))
    buckets = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("least"), F.max("node").alias("most"),
                                        F.bit_xor(F.xxhash64("node")).alias("mixed")).where("least <> most")
    # Near copies share many bands; bands with the same nodes are compared once.
    buckets = buckets.groupBy("n", "least", "most", "mixed").agg(F.min("band").alias("band")) \
        .select("band", F.ceil(F.col("n") / BAND_BLOCK).cast("int").alias("blocks"))
    shared = _in_blocks(bands.join(buckets, "band").join(nodes.select("node", "signature"), "node"), "band", max(16, nodes.count() // 4096))
    near = components(shared.select("pack", "band", "low", "high", "node", "signature").groupBy("pack")
                      .applyInPandas(likely_links, "node long, other long").select(F.col("node").alias("a"), F.col("other").alias("b")))
    blocks = near.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    near = stored(near.join(blocks, "component").join(nodes, "node")
                  .select("node", "texts", "signature", "blocks", F.col("component").alias("neighbourhood"),
                          F.col("of.doc_id").alias("of_doc"), F.col("of.text_hash").alias("of_text")), "candidates")

    sets = F.arrow_udf(shingle_sets, "binary")
    sought = near.select("node", "of_doc", "of_text")
    texts = docs.select("doc_id", "text").join(
        sought, F.xxhash64("text").eqNullSafe(F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("of_doc")))
    texts = texts.groupBy("node").agg(F.first("text").alias("text"))
    members = _in_blocks(near.join(texts.select("node", sets(F.col("text")).alias("shingles")), "node"), "neighbourhood",
                         max(16, near.count() // BLOCK))
    links = stored(members.select("pack", "neighbourhood", "low", "high", "block", "node", "texts", "signature", "shingles")
                   .groupBy("pack").applyInPandas(link_blocks, "node long, other long, links long"), "verified")

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = nodes.select("node", "texts").join(counts, "node", "left").join(classes, "node", "left") \
        .select("node", F.coalesce("component", "node").alias("class_node"),
                (F.coalesce("links", F.lit(0)) + F.col("texts") - 1).alias("n_links"))
    return rows.select("doc_id", "text_hash", "node").join(known, "node", "left") \
        .select("doc_id", "text_hash", "class_node", "n_links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all
    columns of ``docs``, whatever their names. Documents without words all stay."""
    found = stored(near_duplicates(docs).where("class_node IS NOT NULL"), "near-duplicates")
    first = found.groupBy("class_node").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
                                            .alias("first")).select("first.doc_id", "first.text_hash")
    repeats = found.groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("rows"))
    kept = first.join(repeats, first.doc_id.eqNullSafe(repeats.doc_id) & (first.text_hash == repeats.text_hash)) \
        .select(first.doc_id.alias("kept_id"), first.text_hash.alias("kept_hash"), "rows")
    text, doc_id = F.col("doc.text"), F.col("doc.doc_id")
    rows = docs.select(F.struct("*").alias("doc"))
    marked = rows.join(kept, (F.xxhash64(text) == F.col("kept_hash")) & doc_id.eqNullSafe(F.col("kept_id")), "left")
    worded = F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    single = marked.where((F.col("rows") == 1) | ~worded).select("doc")
    repeated = marked.where((F.col("rows") > 1) & worded).groupBy("kept_id", "kept_hash").agg(F.first("doc").alias("doc"))
    return single.unionByName(repeated.select("doc")).select("doc.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, named by the smallest id in it, and its links."""
    found = stored(near_duplicates(read_table(spark, data_dir, "documents")), "near-duplicates")
    names = found.where("class_node IS NOT NULL").groupBy("class_node").agg(F.min("doc_id").alias("class_id"))
    return found.join(names, "class_node", "left") \
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
