"""Declared schemas of the Bronze, Silver and Gold tables."""

from pyspark.sql import types as T

# Typed trades (Silver), append-only and unpartitioned.
SILVER_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("m", T.BooleanType()),
    T.StructField("trade_id", T.LongType()),
])

# One-minute OHLCV bars (Gold), partitioned by symbol.
GOLD_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
])

# Column added to Gold by a later commit.
TRADE_COUNT_FIELD = T.StructField("trade_count", T.LongType())

# Bars in the order most queries report them.
BAR_COLUMNS = ["symbol", "window_start", "open", "high", "low", "close", "total_volume"]

# Raw feed log (Bronze input).
FEED_SCHEMA = T.StructType([
    T.StructField("broker_partition", T.IntegerType()),
    T.StructField("broker_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Commit history of a versioned table.
COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("output_mode", T.StringType()),
    T.StructField("columns", T.StringType()),
    T.StructField("partition_by", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("writer", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("schema", T.StringType()),
])
