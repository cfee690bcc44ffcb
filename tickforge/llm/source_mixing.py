"""Mixing sources to target weights by Poisson replication, in built-in functions only.

Each source gets a mean repetition rate that brings its bytes to the target share. A document
then appears as often as a Poisson draw with that mean says. The draw inverts the cumulative
distribution at a number hashed from the document, so a rerun repeats it exactly and each
document is decided alone, without seeing the rest of its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickforge.sources.files import read_table

# Target weight of a source = its bytes to this power: 1 keeps the mixture, 0 makes all equal.
SMOOTHING = 0.7


def source_bytes(docs: DataFrame) -> DataFrame:
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("bytes"))


def smoothed_targets(sizes: DataFrame, power: float = SMOOTHING) -> DataFrame:
    """Targets ``source, weight`` that lift small sources and lower large ones."""
    return sizes.select("source", F.pow(F.col("bytes").cast("double"), F.lit(power)).alias("weight"))


def repetition_rates(sizes: DataFrame, targets: DataFrame, epochs: float = 1.0) -> DataFrame:
    """``source, rate``: mean copies per document so that each source's bytes reach its share
    of ``epochs`` times the corpus. A source of empty texts has no bytes to scale: rate 1."""
    wanted = targets.groupBy(F.col("source").alias("wanted")).agg(F.sum("weight").alias("weight"))
    both = sizes.join(wanted, sizes.source.eqNullSafe(wanted.wanted), "left") \
        .select("source", "bytes", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    totals = both.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_bytes") * epochs / F.col("bytes")
    return both.join(F.broadcast(totals)) \
        .select("source", F.when((F.col("bytes") > 0) & (F.col("all_weight") > 0), rate).otherwise(1.0).alias("rate"))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """``source, steps``: the chance of at most k copies, for k from 0 to far beyond the mean."""
    k, rate = F.col("k"), F.col("rate")
    order = Window.partitionBy("source").orderBy("k")
    listed = rates.select("source", "rate", F.explode(F.sequence(
        F.lit(0), F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int"))).alias("k"))
    log_factorial = F.sum(F.log(F.greatest(k, F.lit(1)))).over(order)
    chance = F.when(rate > 0, F.exp(k * F.log(rate) - rate - log_factorial)).otherwise((k == 0).cast("double"))
    return listed.withColumn("chance", chance).withColumn("up_to", F.sum("chance").over(order)) \
        .groupBy("source").agg(F.array_sort(F.collect_list("up_to")).alias("steps"))


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, epochs: float = 1.0, seed: int = 0,
                copy_column: str | None = None) -> DataFrame:
    """Documents repeated to the target weights, in one global random order.

    All columns of ``docs`` are returned, whatever their names; ``copy_column`` adds the
    number of each copy, from 1. Null is a source of its own. A source without a target has
    weight 0 and is left out. Null and empty texts follow their source's rate. Rows that agree
    in ``doc_id`` and text share one draw. An empty table stays empty.
    """
    sizes = source_bytes(docs)
    steps = poisson_steps(repetition_rates(sizes, targets or smoothed_targets(sizes), epochs))
    steps = steps.select(F.col("source").alias("of"), "steps")
    rows = docs.select(F.struct("*").alias("doc"))
    drawn = F.shiftrightunsigned(F.xxhash64("doc.doc_id", "doc.text", F.lit(f"copies {seed}")), 11) / F.lit(2.0**53)
    copies = F.size(F.filter("steps", lambda up_to: up_to <= F.col("drawn")))
    repeated = rows.join(steps, F.col("doc.source").eqNullSafe(F.col("of"))) \
        .select("doc", "steps", drawn.alias("drawn")).select("doc", copies.alias("copies")) \
        .where(F.col("copies") > 0) \
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")) \
        .select("doc", "copy", F.xxhash64("doc.doc_id", "doc.text", "copy", F.lit(f"order {seed}")).alias("order"))
    shuffled = repeated.repartition(F.col("order")).sortWithinPartitions("order")
    return shuffled.select("doc.*", *([F.col("copy").alias(copy_column)] if copy_column else []))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that small sources gain and large ones lose weight."""
    return mix_sources(read_table(spark, data_dir, "documents"), copy_column="copy")
