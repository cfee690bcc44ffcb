"""Dashboard polls against the newest Gold bar that was committed when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickforge.operators.asof import asof_join
from tickforge.operators.market import READY_BARS
from tickforge.operators.verdicts import bar_lives, moments

CURRENT, WRONG_PRICE, STALE, AHEAD = "current", "wrong_price", "stale", "ahead"


VERSIONS_PER_CHUNK = 1_000


def audit_polls(polls: DataFrame, rows: DataFrame, commits: DataFrame) -> DataFrame:
    """One row per poll: the version it could see, that version's newest bar, and whether the poll showed it.

    ``rows`` are the committed bar rows with their ``commit_version``. A poll is ``current``, shows a
    ``wrong_price`` for the right minute, is ``stale``, or ``ahead`` of Gold.
    """
    once = polls.dropDuplicates(["poll_id"]).select("poll_id", "symbol", "observed_at", "window_start", "close")
    # The newest version at each commit; the window holds the commit list only.
    timeline = Window.orderBy("committed_at").rowsBetween(Window.unboundedPreceding, 0)
    versions = commits.groupBy("committed_at").agg(F.max("version").alias("version")) \
        .select("committed_at", F.max("version").over(timeline).alias("version"))
    dated = asof_join(once, versions, [], "observed_at", "committed_at", lambda at: F.date_trunc("hour", at))
    newest = moments(bar_lives(rows)).where(F.col("n") >= READY_BARS).select(
        "symbol", "since", F.col("newest.window_start").alias("gold_window_start"), F.col("newest.price").alias("gold_close"))
    seen = asof_join(dated, newest, ["symbol"], "version", "since", lambda version: F.floor(version / VERSIONS_PER_CHUNK))
    same_minute = F.col("window_start").eqNullSafe(F.col("gold_window_start"))
    behind = F.col("window_start").isNull() | (F.col("window_start") < F.col("gold_window_start"))
    outcome = (F.when(same_minute & F.col("close").eqNullSafe(F.col("gold_close")), CURRENT)
               .when(same_minute, WRONG_PRICE).when(behind, STALE).otherwise(AHEAD))
    return seen.select("poll_id", "symbol", "observed_at", "version", "window_start", "close",
                       "gold_window_start", "gold_close", outcome.alias("outcome"))
