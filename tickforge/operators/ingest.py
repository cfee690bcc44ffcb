"""Bronze and Silver: unwrap feed messages, keep trades, parse them into typed rows.

Every step is a row-wise projection or filter (no shuffle), so ingest scales
with the number of input partitions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from tickforge.functions.json import LONG_NUMBERS, cut_data, is_object, member, parse, typed_value
from tickforge.functions.scalars import event_time, to_number

# Event type of trade payloads; matched exactly, case-sensitive.
TRADE_EVENT = "trade"

# Default symbol universe of the feed.
DEFAULT_SYMBOLS = ("btcusdt", "ethusdt", "solusdt")

TRADE, OTHER, MALFORMED = "trade", "other", "malformed"


# An object may repeat a key; the last value counts.
REPEATED_KEYS = ("spark.sql.variant.allowDuplicateKeys", "true")


def classify_messages(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``outcome`` (trade, other or malformed), ``event_type`` and ``payload``.

    The payload is the value of a top-level ``data`` key when that key exists,
    else the message itself. A message is malformed when it is not a JSON
    object or its payload is not one (``"data": null`` included); it is a trade
    when the payload's ``e`` is the JSON string ``trade``.

    Each step is its own column, so the message is parsed once and every
    variant lookup runs once per row.
    """
    feed.sparkSession.conf.set(*REPEATED_KEYS)
    staged = (feed.withColumn("_msg", parse(F.col(value_col).cast("string")))
              .withColumn("_data", member(F.col("_msg"), "data")))
    staged = staged.withColumn("payload", F.when(F.col("_data").isNotNull(), F.col("_data"))
                               .otherwise(F.col("_msg")))
    staged = (staged.withColumn("_ok", F.coalesce(is_object(F.col("_msg")) & is_object(F.col("payload")),
                                                  F.lit(False)))
              .withColumn("_e", member(F.col("payload"), "e")))
    staged = staged.withColumn("event_type", F.when(F.col("_ok"), typed_value(F.col("_e"), "string")))
    outcome = (F.when(~F.col("_ok"), F.lit(MALFORMED))
               .when(F.col("event_type") == TRADE_EVENT, F.lit(TRADE))
               .otherwise(F.lit(OTHER)))
    return staged.withColumn("outcome", outcome).drop("_msg", "_data", "_ok", "_e")


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows where ``condition`` holds, evaluated on the columns as computed.

    A plain filter on a column derived from JSON parsing is pushed below the
    projection and inlined, which parses every message again. Keeping rows
    through a generator (one copy when true, none otherwise) leaves the
    condition where it is, after the parse.
    """
    keep = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.select("*", keep.alias("_kept")).drop("_kept")


def triage(feed: DataFrame) -> DataFrame:
    """One row per message with its outcome, so rejected input can be counted."""
    return classify_messages(feed).select("broker_partition", "broker_offset", "outcome", "event_type")


def keep_trades(feed: DataFrame, timed: bool = False) -> DataFrame:
    """Published Bronze records: trade payloads as JSON text with their exact values, copies included.

    With ``timed`` their event time comes too, as ``timestamp``, without a second parse.
    """
    kept = rows_where(classify_messages(feed), F.col("outcome") == TRADE)
    # Spark writes numbers anew when it reads an object as text, so messages with numbers that a
    # double cannot hold are cut instead. Where a key is repeated, the last value counts.
    exact = F.when(F.col("value").rlike(LONG_NUMBERS), F.col("value"))
    payload = F.coalesce(F.arrow_udf(cut_data, "string")(exact), F.from_json("value", "data string")["data"], F.col("value"))
    time = [payload_time(F.col("payload")).alias("timestamp")] if timed else []
    return kept.select("broker_partition", "broker_offset", payload.alias("payload"), *time)


def payload_time(payload: Column) -> Column:
    """Event time of a trade payload variant: its integer ``E`` in epoch milliseconds."""
    return event_time(typed_value(member(payload, "E"), "integer"))


# Payload keys read into Silver, with their JSON kinds.
TRADE_KEYS = (("E", "integer"), ("s", "string"), ("p", "string"), ("q", "string"), ("m", "boolean"),
              ("t", "integer"))


def trades_from_payload(df: DataFrame, payload_col: str = "payload", keep: Iterable[str] = ()) -> DataFrame:
    """Silver rows read from a trade payload variant column, after the columns to ``keep``.

    ``E`` (integer epoch ms) becomes ``timestamp``, ``s`` the symbol as sent,
    ``p`` and ``q`` decimal strings become doubles, ``m`` and ``t`` pass
    through. A value of the wrong JSON type reads as null; keys are
    case-sensitive, so ``T`` and ``M`` are ignored.
    """
    keys = df.select(*keep, *[member(F.col(payload_col), k).alias(f"_{k}_") for k, _ in TRADE_KEYS])
    kind = dict(TRADE_KEYS)

    def typed(k: str) -> Column:
        return typed_value(F.col(f"_{k}_"), kind[k])
    return keys.select(
        *keep,
        event_time(typed("E")).alias("timestamp"),
        typed("s").alias("symbol"),
        to_number(typed("p")).alias("price"),
        to_number(typed("q")).alias("volume"),
        typed("m").alias("m"),
        typed("t").alias("trade_id"),
    )


def parse_trades(bronze: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Typed Silver trades from Bronze payload text."""
    bronze.sparkSession.conf.set(*REPEATED_KEYS)
    return trades_from_payload(bronze.select(parse(F.col(payload_col).cast("string")).alias("_payload")),
                               "_payload")


def feed_to_silver(feed: DataFrame, value_col: str = "value", keep: Iterable[str] = ()) -> DataFrame:
    """Feed messages straight to Silver rows: unwrap, keep trades, read their fields.

    Each message is parsed once; the payload variant feeds the field reads. Columns of the feed
    named in ``keep`` come first.
    """
    kept = rows_where(classify_messages(feed, value_col), F.col("outcome") == TRADE)
    return trades_from_payload(kept, keep=keep)


def select_symbols(trades: DataFrame, symbols: Iterable[str] = DEFAULT_SYMBOLS) -> DataFrame:
    """Keep trades whose stored symbol equals one upper-cased list entry exactly."""
    wanted = sorted({s.upper() for s in symbols})
    return trades.where(F.col("symbol").isin(wanted))
