"""Sharding by vector bin packing: bytes, tokens and rows are balanced together.

Documents with equal texts form a group and stay in one shard; only a group a tenth larger than a
whole shard is cut. The packer sees a bounded number of units, whatever the corpus holds: a group
above 1/8000 of the bytes or rows is a unit (there can be only 16,000 of those), and all smaller
groups are pooled by hash into 8,000 units. Units are placed from the largest down, each into the
shard where the dot product of its sizes with the shard's remaining capacity is highest, among those
that have room for its bytes; if none has, into the one with most room.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickforge.llm.worktables import stored
from tickforge.sources.files import read_table

SHARDS = 40
POOLS = 8_000
WHOLE_GROUP = 1.1     # shards that a group may fill before it is cut
PARTS_PER_SHARD = 10  # pieces of a group that is larger than a shard
SIZES = ("bytes", "tokens", "rows")
ROW_OVERHEAD = 16
SLOT_ROWS = 100_000


def pack(units: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unit; ``units`` has one row of sizes per unit, bytes first."""
    sizes = units / np.maximum(units.sum(axis=0), 1)
    room = np.full((shards, sizes.shape[1]), 1 / shards)
    placed = np.zeros(len(sizes), dtype=np.int64)
    for i in np.argsort(-sizes.max(axis=1), kind="stable"):
        fits = room[:, 0] >= sizes[i, 0]
        placed[i] = best = int(np.argmax(np.where(fits, room @ sizes[i], -np.inf) if fits.any() else room[:, 0]))
        room[best] -= sizes[i]
    return placed


def measured(docs: DataFrame) -> DataFrame:
    """Per document its id, group key and sizes, without the text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("group"),
                       (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("bytes"),
                       F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"),
                       F.lit(1).cast("long").alias("rows"), F.crc32(text).alias("text_crc32"))


def with_shards(rows: DataFrame, sizes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` to ``rows`` (which have ``doc_id`` and ``group``) as packed from ``sizes``."""
    total = sizes.agg(*(F.sum(s).alias(s) for s in SIZES)).first()
    total = {s: total[s] or 0 for s in SIZES}
    groups = sizes.groupBy("group").agg(*(F.sum(s).alias(s) for s in SIZES))
    share = F.greatest(*(F.col(s) / max(total[s], 1) for s in ("bytes", "rows")))
    in_shards = F.col("bytes") / max(total["bytes"], 1) * shards
    parts = F.when(in_shards > WHOLE_GROUP, F.ceil(in_shards * PARTS_PER_SHARD)).otherwise(1).cast("long")
    large = groups.where(share > 1 / POOLS).select("group", parts.alias("parts"))
    large = stored(large, "large-groups")

    def units(df: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.col("parts"))
        unit = F.when(F.col("parts").isNotNull(), F.struct(F.col("group").alias("key"), part.alias("part"))) \
            .otherwise(F.struct(F.pmod("group", F.lit(POOLS)).alias("key"), F.lit(-1).cast("long").alias("part")))
        return df.join(F.broadcast(large), "group", "left").withColumn("unit", unit).drop("parts")

    packed = units(sizes).groupBy("unit").agg(*(F.sum(s).alias(s) for s in SIZES)) \
        .select("unit.key", "unit.part", *SIZES).orderBy("key", "part").toPandas()
    packed["shard"] = pack(packed[list(SIZES)].to_numpy(dtype=float), shards)
    places = rows.sparkSession.createDataFrame(
        list(packed[["key", "part", "shard"]].itertuples(index=False, name=None)), "key long, part long, shard int")
    places = places.select(F.struct("key", "part").alias("unit"), "shard")
    return units(rows).join(F.broadcast(places), "unit").drop("unit")


def with_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``, from 0 without gaps in each shard.

    A shard is numbered in chunks of about ``SLOT_ROWS`` rows side by side, and each chunk
    starts where the ones before it end.
    """
    counts = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
    chunks = max(1, -(-(counts.agg(F.max("n")).first()[0] or 0) // SLOT_ROWS))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "group", F.lit("slot")), F.lit(chunks)))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n")) \
        .select("shard", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "group"))
    return rows.withColumn("nth", number - 1).join(offsets, ["shard", "chunk"]) \
        .withColumn("slot", F.col("nth") + F.col("before")).drop("nth", "before", "chunk")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``; columns of those names are replaced, others stay.

    Equal texts share a shard unless together they exceed one. Null and empty texts weigh their
    row overhead and form one group. Rows that agree in id and text may get any order among themselves. An empty
    table stays empty.
    """
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("group"), F.struct("*").alias("doc"))
    placed = with_slots(with_shards(rows, stored(measured(docs), "shard-sizes"), shards))
    return placed.select(*(F.col("doc")[name].alias(name) for name in docs.columns if name not in ("shard", "slot")),
                         "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shard sizes in bytes are near equal."""
    sizes = stored(measured(read_table(spark, data_dir, "documents")), "shard-sizes")
    placed = with_slots(stored(with_shards(sizes, sizes), "shards"))
    return placed.select("doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens")
