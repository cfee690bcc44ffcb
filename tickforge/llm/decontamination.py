"""Benchmark decontamination as a prefix-filtered set join, in built-in functions only.

A window is a run of 13 consecutive words of a benchmark item (or the whole of a shorter
item). A document contains a window only if it contains every word of it, so one word is
enough to look for: the rarest. Document words are joined with those rarest words, which
few positions pass; position and length bounds drop windows that would cross the ends of
the text, and the words around the position are then compared one for one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickforge.llm.worktables import stored
from tickforge.sources.files import read_table

WINDOW_WORDS = 13

# Windows per broadcast: each takes a few hundred bytes. Larger benchmarks are searched
# for in several blocks.
BLOCK_WINDOWS = 200_000
# Distinct benchmark words that are broadcast to count them; more are joined after counting.
BROADCAST_WORDS = 1_000_000

# Words of digits, letters and all characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """A text's words, case as written; null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, CAPITALS, SMALL)


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows with the ids of their items: ``window, length, items``."""
    item = benchmark.select(F.col("item_id").cast("string").alias("item"),
                            words(lower_ascii(F.col("text"))).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(size))
    starts = item.select("item", "words", length.alias("length"),
                         F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start"))
    return starts.groupBy(F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("window"),
                          "length").agg(F.collect_set("item").alias("items"))


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with its rarest word over all documents (``word``) and that word's place."""
    places = windows.select("window", F.posexplode(F.split("window", " ")).alias("place", "word"))
    sought = places.select(F.lower("word").alias("word")).distinct()
    seen = docs.select(F.explode_outer(words(F.col("text"))).alias("word")).select(F.lower("word").alias("word"))
    if sought.count() <= BROADCAST_WORDS:
        seen = seen.join(F.broadcast(sought), "word").groupBy("word").agg(F.count(F.lit(1)).alias("seen"))
    else:
        seen = seen.groupBy("word").agg(F.count(F.lit(1)).alias("seen")).join(sought, "word")
    ranked = places.withColumn("word", F.lower("word")).join(seen, "word", "left")
    first = F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "word", "place"))
    return windows.join(ranked.groupBy("window").agg(first.alias("first")), "window") \
        .select("window", "length", "items", "first.word", "first.place")


def _occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place where a window occurs: ``text_key, start, length, items``."""
    spread = docs.select(F.md5("text").alias("text_key"), words(F.col("text")).alias("words")) \
        .select("text_key", "words", F.posexplode_outer("words").alias("at", "found"))
    start = F.col("at") - F.col("place") + 1
    return spread.join(F.broadcast(windows), F.lower("found") == F.col("word")) \
        .where((start >= 1) & (start + F.col("length") - 1 <= F.size("words"))) \
        .where(lower_ascii(F.array_join(F.slice("words", start, F.col("length")), " ")) == F.col("window")) \
        .select("text_key", start.alias("start"), "length", "items")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per distinct text with a hit: ``text_key`` (its MD5), ``n_hit`` words inside
    occurrences, and the sorted ``items`` whose windows occur."""
    windows = stored(rarest_words(docs, benchmark_windows(benchmark, size)), "benchmark-windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    found = reduce(DataFrame.unionByName, (
        _occurrences(docs, windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block))
        for block in range(blocks)))
    spans = found.groupBy("text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    # Walk the spans by start and count what lies beyond the words already covered.
    union = F.aggregate(
        "spans", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda so_far, span: F.struct(
            (so_far.words + F.greatest(F.lit(0), span.start + span.length - F.greatest(span.start, so_far.end)))
            .alias("words"),
            F.greatest(so_far.end, span.start + span.length).alias("end")))
    return spans.select("text_key", union.words.cast("long").alias("n_hit"), "items")


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words lie inside benchmark windows."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns, whatever their names.

    Null and empty texts have no words and stay. Repeated rows share their text's verdict;
    repeated items count once; items without words match nothing; empty tables are fine.
    """
    hits = benchmark_hits(docs, benchmark).select(F.col("text_key").alias("hit_key"), "n_hit")
    rows = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc.text")
    marked = rows.join(hits, F.md5(text) == F.col("hit_key"), "left")
    hit = F.col("n_hit").isNotNull() & contaminated(F.col("n_hit"), F.size(words(text)))
    return marked.where(~hit).select("doc.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    hits = benchmark_hits(docs, benchmark)
    n_hit, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"),
                       F.md5("text").alias("text_key")) \
        .join(hits, "text_key", "left") \
        .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                contaminated(n_hit, F.col("n_words")).alias("contaminated"))
