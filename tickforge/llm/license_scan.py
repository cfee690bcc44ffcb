"""License notices in texts, in built-in functions only.

A notice is a template of word pairs. Texts are read in overlapping windows, twice as long as
the templates of a size class and half a window apart, so that every notice lies whole in one
of them. MinHash values of the windows retrieve templates: with 64 bands of one value each, a
window in which a template makes up a fifth of the known word pairs misses it about once in a
million times. The share of the template's pairs in the window is then checked exactly.

Long notices may differ by a few words, but not in those that tell licenses apart: the number
after "version", and most of what a template has over a similar one of another license.

Pairs that occur in no template cannot take part in a match. They are dropped by a join before
the windows are built, and windows with fewer pairs than any template needs are not hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickforge.llm.license_notices import NOTICES
from tickforge.llm.worktables import stored
from tickforge.sources.files import read_table

BANDS = 64
CONTAINMENT = 0.8
# Word pairs of all templates that are broadcast at once; more are searched for by a plain join.
BROADCAST_PAIRS = 200_000


TAG = "SPDX-License-Identifier:"
# A license of an expression up to the operator after it: after the tag, or where the last match ended.
OPERAND = rf"({TAG}|\G(?!^))([\s(]*[\w.+-]+(?:\s+WITH\s+[\w.-]+)?[)\s]*)\s(?:OR|AND)\s"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def spelled_out(text: Column) -> Column:
    """Texts in which every license of an expression such as ``MIT OR Apache-2.0`` has a tag of its own.
    ``License:`` reads as such a tag."""
    tagged = F.regexp_replace(text, r"\b[Ll]icense:", TAG)
    return F.when(F.contains(text, F.lit("icense:")) | F.contains(text, F.lit(TAG)),
                  F.regexp_replace(tagged, OPERAND, f"$1$2 {TAG} ")).otherwise(text)


def _pairs(df: DataFrame, *keep: str) -> DataFrame:
    """One row per pair of neighbouring words: ``place`` from 0, and ``pair`` in small letters."""
    after = F.get("words", F.col("place") + 1)
    return df.select(*keep, "words", F.posexplode_outer("words").alias("place", "word")) \
        .select(*keep, "place", F.lower(F.concat_ws(" ", "word", after)).alias("pair"), after.alias("after")) \
        .where("after IS NOT NULL").drop("after")


def _bands(pairs: str) -> Column:
    """One row per band, with the least hash of the pairs in it."""
    return F.explode(F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(
        band, F.array_min(F.transform(pairs, lambda pair: F.xxhash64(pair, band))))))


def _known(templates: DataFrame, containment: float) -> DataFrame:
    """Templates with their pairs, the number that a window must hold, and the pairs that set them
    apart from the most similar template of each other license."""
    listed = _pairs(templates.where("license IS NOT NULL").distinct()
                    .select("license", F.xxhash64("license", "text").alias("id"), words(F.col("text")).alias("words")),
                    "license", "id")
    known = listed.groupBy("license", "id").agg(F.collect_set("pair").alias("template"), F.max("place").alias("last"))
    # A changed word breaks two pairs. Where that is too much, none may be missing.
    spare = F.floor(F.size("template") * (1 - containment) + 1e-9)
    known = known.withColumn("least", F.size("template") - F.when(spare >= 2, spare).otherwise(0))
    # Size class: the least power of two that holds the template's pairs.
    known = stored(known.withColumn("span", F.pow(F.lit(2), F.ceil(F.log2(F.col("last") + 1))).cast("int")), "templates")
    pairs = known.select("license", "id", "least", F.explode("template").alias("pair"))
    other = pairs.select(F.col("license").alias("other_license"), F.col("id").alias("other"), "pair")
    similar = pairs.join(known.where(F.col("least") < F.size("template")).select("id"), "id", "left_semi").join(other, "pair") \
        .where("license != other_license").groupBy("id", "other_license", "other", "least").agg(F.count(F.lit(1)).alias("common")) \
        .where("common >= least").groupBy("id", "other_license").agg(F.max_by("other", F.struct("common", "other")).alias("other"))
    apart = similar.join(known.select("id", "template"), "id") \
        .join(known.select(F.col("id").alias("other"), F.col("template").alias("other_template")), "other") \
        .groupBy("id").agg(F.collect_set(F.array_except("template", "other_template")).alias("apart"))
    return stored(known.join(apart, "id", "left").withColumn("apart", F.coalesce("apart", F.array().cast("array<array<string>>")))
                  .withColumn("versions", F.filter("template", lambda pair: pair.rlike(r"^version \p{N}"))), "known-templates")


def license_matches(docs: DataFrame, templates: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``text_key, license, containment`` for each distinct text (by MD5) and each license with a
    template in ``templates`` (``license, text``) that the text holds to at least ``containment``.
    By default a notice of under 10 pairs must be complete, while a longer one may differ a little."""
    known = _known(templates, containment)
    sought = known.select("span", F.explode("template").alias("pair")).groupBy("pair").agg(F.collect_set("span").alias("spans"))
    small = sought.count() <= BROADCAST_PAIRS
    found = _pairs(docs.select(F.md5("text").alias("text_key"), words(spelled_out(F.col("text"))).alias("words")), "text_key") \
        .join(F.broadcast(sought) if small else sought, "pair")
    inside = found.select("text_key", "place", "pair", F.explode("spans").alias("span")) \
        .withColumn("half", F.floor(F.col("place") / F.col("span"))) \
        .withColumn("window", F.explode(F.array(F.col("half") - 1, "half")))
    fewest = known.groupBy("span").agg(F.min("least").alias("fewest"))
    windows = inside.groupBy("text_key", "span", "window").agg(F.collect_set("pair").alias("pairs")) \
        .join(F.broadcast(fewest), "span").where(F.size("pairs") >= F.col("fewest"))
    candidates = windows.select("text_key", "span", "pairs", _bands("pairs").alias("band")) \
        .join(known.select("license", "template", "least", "apart", "versions", "span", _bands("template").alias("band")),
              ["span", "band"])
    held = F.size(F.array_intersect("pairs", "template"))
    told_apart = F.forall("apart", lambda own: 2 * F.size(F.array_intersect("pairs", own)) >= F.size(own))
    return candidates.where((held >= F.col("least")) & (F.size(F.array_except("versions", "pairs")) == 0) & told_apart) \
        .groupBy("text_key", "license").agg(F.max(held / F.size("template")).alias("containment"))


def scan_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``doc_id, n_licenses, licenses``, one row per document, with the names sorted.

    Null and empty texts hold no notice; repeated rows get equal results; templates of fewer than
    two words match nothing, and a license may have any number of templates. An empty table gives none,
    and long texts are read in windows to their end. Only ``doc_id`` and
    ``text`` are read.
    """
    found = license_matches(docs, templates).groupBy("text_key").agg(F.array_sort(F.collect_set("license")).alias("licenses"))
    licenses = F.coalesce("licenses", F.array().cast("array<string>"))
    return docs.select("doc_id", F.md5("text").alias("text_key")).join(found, "text_key", "left") \
        .select("doc_id", F.size(licenses).cast("long").alias("n_licenses"), licenses.alias("licenses"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"),
                         spark.createDataFrame(NOTICES, "license string, text string"))
