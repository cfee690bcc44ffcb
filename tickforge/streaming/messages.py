"""Silver with the place of every message in the log, so that lost ones can be added and none enters twice.

The tables are versioned: a batch is visible as a whole or not at all. They have one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from tickforge.operators.ingest import feed_to_silver
from tickforge.operators.recovery import POSITION, lost_ranges, messages_in
from tickforge.operators.validation import ACCEPTED, judge_trades
from tickforge.schemas import FEED_SCHEMA, SILVER_SCHEMA
from tickforge.session import materialize
from tickforge.sources.versioned import VersionedTable
from tickforge.streaming.silver import SILVER_TRIGGER

PLACED = FEED_SCHEMA.fields[:2] + SILVER_SCHEMA.fields
PLACED_SCHEMA = T.StructType(PLACED + [T.StructField("recovered", T.BooleanType())])
VALIDATED_SCHEMA = T.StructType(PLACED)
QUARANTINE_SCHEMA = T.StructType(PLACED + [T.StructField("verdict", T.StringType()), T.StructField("value", T.StringType())])


def _placed_trades(messages: DataFrame, recovered: bool) -> DataFrame:
    return feed_to_silver(messages, keep=POSITION).withColumn("recovered", F.lit(recovered))


def start_message_stream(messages: DataFrame, silver: VersionedTable, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append the trades of a raw message log to Silver, with their place in the log."""
    owner = checkpoint.rstrip("/")

    def commit(batch: DataFrame, batch_id: int) -> None:
        silver.commit_batch(batch, owner, batch_id)
    return (_placed_trades(messages, False).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(commit).trigger(**(trigger or SILVER_TRIGGER)).start())


def _append(table: VersionedTable, rows: DataFrame, writer: str) -> None:
    if not rows.isEmpty():
        table.commit_batch(rows, writer, table.latest_version() + 1)


def recover_lost_messages(log: DataFrame, archive: DataFrame, silver: VersionedTable) -> DataFrame:
    """Append to Silver the trades that ``log`` lost and ``archive`` still has; return the lost ranges.

    Everything in ``log`` must be in Silver already. Trades recovered before are left out, so the
    recovery can be repeated. Offsets that the archive lacks too stay missing and are reported again.
    """
    lost = materialize(lost_ranges(log, archive))
    found = _placed_trades(messages_in(archive, lost), True)
    _append(silver, materialize(found.join(silver.snapshot().where("recovered").select(*POSITION), POSITION, "left_anti")),
            "recovery")
    return lost


def ingest_validated(feed: DataFrame, silver: VersionedTable, quarantine: VersionedTable) -> None:
    """Append every valid trade of ``feed`` to Silver once; put all other trade messages into quarantine.

    Messages that an earlier run stored are skipped. Silver is written first: after a stop between the
    two tables, the next run finds the accepted trades there and comes to the same verdicts.
    """
    accepted = silver.snapshot()
    stored = accepted.select(*POSITION).union(quarantine.snapshot().select(*POSITION))
    judged = judge_trades(feed.join(stored, POSITION, "left_anti"), accepted)
    judged = materialize(judged.withColumn("value", F.when(F.col("verdict") != ACCEPTED, F.col("value"))))
    _append(silver, judged.where(F.col("verdict") == ACCEPTED).select(*VALIDATED_SCHEMA.names), "validation")
    _append(quarantine, judged.where(F.col("verdict") != ACCEPTED).select(*QUARANTINE_SCHEMA.names), "validation")
