"""Which trades a watermarked bar stream drops when Silver is replayed in fixed micro-batches.

Trades are replayed in stored order, ``batch_rows`` per micro-batch. The
watermark of a batch is the greatest timestamp of the batches before it minus
the delay. A bar is emitted by the first batch whose watermark passes its end,
with that batch's own trades still counted, so a trade of batch ``k`` is
dropped when its window end is at most the watermark of batch ``k - 1``. The
running maximum over batches is a two-level scan (per block of batches, then
across blocks), so no task sees every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickforge.operators.bars import MINUTE, WATERMARK_DELAY
from tickforge.schemas import SILVER_SCHEMA

TRADE_COLUMNS = SILVER_SCHEMA.fieldNames()
BATCH_ROWS = 1000
BLOCK = 4096  # batches per block of the running-maximum scan


def stored_position(rows: DataFrame) -> DataFrame:
    """Add ``_pos``, the 0-based position of each row in stored order (files by path, rows by index).

    ``rows`` must carry ``_file`` and ``_row``.
    """
    sizes = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return rows.join(offsets, "_file").withColumn("_pos", F.col("_offset") + F.col("_row")).drop("_offset")


def running_max_before(values: DataFrame, index: str, value: str, block: int = BLOCK) -> DataFrame:
    """For each ``index``, the maximum ``value`` over all smaller indexes (null for the first)."""
    v = values.withColumn("_blk", F.floor(F.col(index) / block))
    block_max = v.groupBy("_blk").agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("_blk", F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy("_blk").orderBy(index).rowsBetween(Window.unboundedPreceding, -1)
    return (v.join(carried, "_blk")
            .select(index, F.greatest(F.col("_carry"), F.max(value).over(inside)).alias("max_before")))


def with_lateness(trades: DataFrame, batch_rows: int = BATCH_ROWS, delay: str = WATERMARK_DELAY,
                  interval: str = MINUTE) -> DataFrame:
    """Timed trade rows with ``window_start``, ``batch_index`` and whether a stream drops them as ``late``.

    ``trades`` must carry ``_file`` and ``_row`` (stored position).
    """
    placed = stored_position(trades).withColumn("batch_index", F.floor(F.col("_pos") / batch_rows).cast("bigint"))
    # A batch's timestamps count from the second batch after it.
    batch_max = (placed.groupBy("batch_index").agg(F.max("timestamp").alias("_tmax"))
                 .withColumn("batch_index", F.col("batch_index") + 1))
    marks = running_max_before(batch_max, "batch_index", "_tmax").select(
        "batch_index", (F.col("max_before") - F.expr(f"INTERVAL {delay}")).alias("_watermark"))
    window = F.window("timestamp", interval)
    return (placed.where(F.col("timestamp").isNotNull())
            .join(marks, "batch_index", "left")
            .select(*TRADE_COLUMNS, window.start.alias("window_start"), "batch_index",
                    F.coalesce(window.end <= F.col("_watermark"), F.lit(False)).alias("late")))


def late_drops(trades: DataFrame, **replay) -> DataFrame:
    """Trade rows dropped as too late, with their ``window_start`` and ``batch_index``."""
    return with_lateness(trades, **replay).where("late").drop("late")
