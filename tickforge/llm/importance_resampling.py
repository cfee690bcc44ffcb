"""Resampling of documents towards the word distribution of a target set.

1. Separators in a text are collapsed to single spaces. An overlapped regular-expression scan,
   held to word borders by a lookbehind, then gives the spans of all runs of 1 to ``MAX_WORDS``
   words, and their CRC-32 sorts them into ``BUCKETS`` hashed features.
2. The gain of a bucket is how much likelier it is in the target than in the documents (log
   ratio with add-one counts, in thousandths).
3. A document's weight is the mean gain of its features. Gumbel noise seeded by the document's id
   is added, and the highest scores are drawn: a weighted sample without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickforge.llm.numbering import numbered
from tickforge.llm.worktables import stored
from tickforge.sources.files import read_table

MAX_WORDS = 2
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
SCALE = 1000

# Word bytes stay (digits, letters, and all bytes of characters beyond ASCII), A-Z become small, the rest separates.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def run_pattern(words: int = MAX_WORDS) -> regex.Pattern:
    """Matches at every word: the word as group 1, and each further word of the run as a group of its own."""
    more = b""
    for _ in range(words - 1):
        more = b"(?:( [^ ]+)" + more + b")?"
    return regex.compile(b"(?<![^ ])([^ ]+)" + more)


def feature_buckets(text: bytes, pattern: regex.Pattern, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every run of words in a text, repeats included."""
    found = []
    for match in pattern.finditer(b" ".join(text.translate(_WORD_BYTES).split()), overlapped=True):
        key = 0
        for part in match.groups():
            if part is None:
                break
            # A CRC is continued from the shorter run to the longer one.
            key = crc32(part, key)
            found.append(key)
    return np.array(found, dtype=np.uint32) % np.uint32(buckets)


def _featurise(column: pa.Array) -> pa.Array:
    pattern, counts, rows = run_pattern(), [], []
    for value in column.cast(pa.large_binary()):
        found = feature_buckets(value.as_py() or b"", pattern)
        counts.append(len(found))
        rows.append(found.astype("<u2").tobytes())
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(rows, pa.binary())], names=["n_features", "buckets"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of a partition, at most one row per bucket."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for value in batch.column(0):
            total += np.bincount(np.frombuffer(value.as_py(), dtype="<u2"), minlength=BUCKETS)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held], pa.int64())], names=["bucket", "n"])


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all rows; the driver receives ``BUCKETS`` numbers at most."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in features.select("buckets").mapInArrow(_counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the target's share of each bucket to the source's, in thousandths, rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(SCALE * math.log((int(t) + 1) * all_source / ((int(s) + 1) * all_target)))
                     for s, t in zip(source, target)], dtype=np.int64)


def _weighed(gains: np.ndarray):
    def weigh(column: pa.Array) -> pa.Array:
        found = (np.frombuffer(value.as_py(), dtype="<u2") for value in column)
        return pa.array([int(gains[own].sum()) // len(own) if len(own) else 0 for own in found], pa.int64())
    return weigh


def gumbel(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths from a hash of the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0 ** 32)
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, text_hash, n_features, weight, score, rank`` of every document.

    ``rank`` is 1, 2, 3, ... for the drawn documents, ``percent`` of those with ``LEAST_WORDS`` words
    or more, and null for the others. Equal scores go to the smaller id. Null and empty texts have no
    features and weight 0; an empty target weighs all buckets by their rarity; long texts count in full.
    """
    featurise = F.arrow_udf(_featurise, "n_features long, buckets binary")
    columns = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), featurise(F.col("text")).alias("f"))
    features = stored(columns.select("doc_id", "text_hash", "f.*"), "run-features")
    gains = bucket_gains(bucket_counts(features), bucket_counts(target.select(featurise(F.col("text")).alias("f")).select("f.*")))
    weight = F.arrow_udf(_weighed(gains), "long")(F.col("buckets"))
    # w words hold w runs of one word and w - 1 of two, and so on.
    least = sum(LEAST_WORDS - i for i in range(MAX_WORDS))
    weighed = features.select("doc_id", "text_hash", "n_features", weight.alias("weight"),
                              (F.col("n_features") < least).alias("short"))
    scored = weighed.withColumn("score", F.col("weight") + gumbel(F.col("doc_id")))
    ranked = numbered(scored, "short", F.col("score").desc(), F.col("doc_id").asc_nulls_first(), "text_hash")
    drawn = features.where(F.col("n_features") >= least).count() * percent // 100
    return ranked.select("doc_id", "text_hash", "n_features", "weight", "score",
                         F.when(F.col("nth") < drawn, F.col("nth") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The drawn documents with all columns of ``docs``, whatever their names. Rows that are equal in
    id and text are drawn together if one of them is."""
    drawn = importance_ranks(docs, target, percent).where("rank IS NOT NULL") \
        .select(F.col("doc_id").alias("drawn_id"), "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("drawn_id")) & (F.xxhash64(F.col("doc.text")) == F.col("text_hash"))
    return rows.join(drawn, same, "left_semi").select("doc.*")


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, noisy score and rank of every document when a quarter is drawn towards the benchmark's language."""
    ranks = importance_ranks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")
