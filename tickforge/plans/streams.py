"""Streaming plans that read the folder's tables as streams and run to completion.

Each run works in a fresh folder below the session's checkpoint directory
(``spark.checkpoint.dir``): stream checkpoints and the tables the streams
write. A run ends when all input present at its start has been processed; the
same jobs run continuously in ``tickforge.streaming.pipeline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickforge.operators.late import late_drops, with_lateness
from tickforge.operators.restatement import as_gold, needs_restating, published_and_corrected
from tickforge.plans.bars import OHLCV_MINUTE_BARS_SQL
from tickforge.schemas import BAR_COLUMNS, GOLD_SCHEMA, SILVER_SCHEMA
from tickforge.session import materialize, new_work_path
from tickforge.sources.files import read_table, with_row_position
from tickforge.sources.versioned import VersionedTable
from tickforge.streaming.gold import GOLD_TRIGGER, start_gold_stream
from tickforge.streaming.silver import copy_stream, stream_table

AVAILABLE_NOW = {"availableNow": True}


def _trades_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "trades.parquet", SILVER_SCHEMA)


def silver_as_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Silver row, read as a stream (existing rows first) and appended to a copy."""
    work = new_work_path(spark, "silver-stream")
    copy_stream(_trades_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint",
                AVAILABLE_NOW).awaitTermination()
    return spark.read.schema(SILVER_SCHEMA).parquet(f"{work}/table")


def _gold_run(spark: SparkSession, data_dir: str, mode: str, name: str) -> VersionedTable:
    work = new_work_path(spark, name)
    table = VersionedTable.at(spark, f"{work}/gold")
    start_gold_stream(_trades_stream(spark, data_dir), table, f"{work}/checkpoint", mode, AVAILABLE_NOW,
                      state_partitions=2 * spark.sparkContext.defaultParallelism).awaitTermination()
    return table


def gold_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalised one-minute bars appended to a versioned Gold table, one micro-batch every 10 seconds."""
    work = new_work_path(spark, "gold-append")
    table = VersionedTable.at(spark, f"{work}/gold")
    stream = start_gold_stream(_trades_stream(spark, data_dir), table, f"{work}/checkpoint",
                               state_partitions=2 * spark.sparkContext.defaultParallelism)
    try:
        stream.processAllAvailable()
    finally:
        stream.stop()
    return table.snapshot().select(*BAR_COLUMNS)


def gold_backfill_available_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rebuilt from all Silver history in one run that stops when the input is used up."""
    return _gold_run(spark, data_dir, "append", "gold-backfill").snapshot().select(*BAR_COLUMNS)


def gold_stream_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last full snapshot written by the complete-mode bar stream."""
    return (_gold_run(spark, data_dir, "complete", "gold-complete").snapshot()
            .select("window", "symbol", "open", "high", "low", "close", "volume"))


def late_trade_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades a watermarked bar stream drops when Silver is replayed 1,000 rows per micro-batch."""
    return late_drops(with_row_position(read_table(spark, data_dir, "trades")))


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars a live stream got wrong, with published and corrected values.

    Gold gets the bars as published and then, as a version of its own, the corrected ones.
    """
    trades = with_lateness(with_row_position(read_table(spark, data_dir, "trades")))
    bars = materialize(published_and_corrected(trades))
    wrong = needs_restating(bars)
    gold = VersionedTable.at(spark, f"{new_work_path(spark, 'restatement')}/gold", GOLD_SCHEMA)
    for batch, rows in enumerate((as_gold(bars.where("published_trades > 0"), "published"), as_gold(wrong, "corrected"))):
        gold.commit_batch(rows, "restatement", batch, "Append", ("symbol",), (F.trunc("window_start", "month"),))
    return wrong.drop("published_trades")


# Late drops: batch k drops what ended before the watermark of batch k - 1.
_REPLAYED_SQL = """
WITH t AS (SELECT *, (row_number() OVER () - 1) // 1000 AS batch_index FROM trades),
b AS (SELECT batch_index, max("timestamp") AS m FROM t GROUP BY 1),
w AS (SELECT batch_index, max(m) OVER (ORDER BY batch_index ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
             - INTERVAL 10 SECOND AS wm FROM b),
x AS (SELECT t.*, make_timestamp(epoch_us(t."timestamp") - ((epoch_us(t."timestamp") % 60000000) + 60000000) % 60000000)
             AS ws, w.wm FROM t JOIN w USING (batch_index) WHERE t."timestamp" IS NOT NULL)"""

LATE_TRADE_DROPS_SQL = _REPLAYED_SQL + """
SELECT timezone('UTC', "timestamp") AS "timestamp", symbol, price, volume, m, trade_id, ws AS window_start, batch_index
FROM x WHERE ws + INTERVAL 60 SECOND <= timezone('UTC', wm)"""

_VALUES_SQL = """first(price ORDER BY "timestamp", trade_id NULLS LAST, price NULLS LAST) {f} AS {n}_open,
       max(price) {f} AS {n}_high, min(price) {f} AS {n}_low,
       last(price ORDER BY "timestamp", trade_id NULLS LAST, price NULLS LAST) {f} AS {n}_close,
       sum(volume) {f} AS {n}_volume"""

GOLD_RESTATEMENT_SQL = _REPLAYED_SQL + f""",
y AS (SELECT *, coalesce(ws + INTERVAL 60 SECOND <= timezone('UTC', wm), false) AS late,
             trade_id IS NULL OR row_number() OVER (PARTITION BY symbol, trade_id) = 1 AS once FROM x)
SELECT symbol, ws AS window_start, count(*) FILTER (late) AS late_trades, count(*) FILTER (NOT once) AS repeated_trades,
       {_VALUES_SQL.format(f='FILTER (NOT late)', n='published')},
       {_VALUES_SQL.format(f='FILTER (once)', n='corrected')}
FROM y GROUP BY symbol, ws
HAVING (late_trades > 0 OR repeated_trades > 0) AND ws + INTERVAL 60 SECOND
       <= (SELECT timezone('UTC', max("timestamp")) - INTERVAL 10 SECOND FROM trades)"""

SILVER_AS_STREAM_SQL = """
SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp") FROM trades"""

GOLD_STREAM_COMPLETE_SQL = f"""
WITH bars AS ({OHLCV_MINUTE_BARS_SQL})
SELECT {{'start': window_start, 'end': window_start + INTERVAL 60 SECOND}} AS "window", symbol,
       open, high, low, close, total_volume AS volume
FROM bars"""
