"""How well the isolation forest catches flash crashes in bars that it was not fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickforge.functions.scalars import plottable
from tickforge.operators import forest as FO
from tickforge.operators.ordered import sequence_within
from tickforge.session import materialize

TEST_SHARE = 5         # one bar in so many, the newest, is held out
CRASH_RATIO = 0.95     # a crash closes at or below this share of the close before it


def judge_held_out(bars: DataFrame, test_share: int = TEST_SHARE, crash_ratio: float = CRASH_RATIO) -> DataFrame:
    """The newest bars of every symbol with their score, whether it is flagged and whether they are a crash.

    Forest and threshold come from the older bars of the symbol, ``training_bars`` of them; symbols
    with fewer than 10 have no rows.
    """
    known = bars.where(F.col("symbol").isNotNull()).select("symbol", "window_start", *FO.FEATURES)
    sizes = known.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).select(
        "symbol", (F.col("n") - F.floor(F.col("n") / test_share)).alias("training_bars"))
    numbered = materialize(sequence_within(known, "symbol", [F.col("window_start")], F.to_date("window_start"))
                           .join(sizes.where(F.col("training_bars") >= FO.MIN_BARS), "symbol"))
    training = F.col("seq") <= F.col("training_bars")
    forest = materialize(FO.fit_forest(FO.bar_features(numbered.where(training))))
    scores = materialize(FO.score_bars(FO.bar_features(numbered), forest)
                         .join(numbered.select("symbol", "window_start", training.alias("training")),
                               ["symbol", "window_start"]))
    thresholds = FO.exact_thresholds(scores.where("training").drop("training"))
    flags = FO.flag(scores.where(~F.col("training")), thresholds)
    before = numbered.select("symbol", (F.col("seq") + 1).alias("seq"), F.col("close").alias("previous"))
    priced = plottable("close") & plottable("previous") & (F.col("close") > 0) & (F.col("previous") > 0)
    crash = F.coalesce(priced & (F.col("close") <= crash_ratio * F.col("previous")), F.lit(False))
    return (numbered.where(~training).join(before, ["symbol", "seq"]).join(flags, ["symbol", "window_start"])
            .select("symbol", "window_start", "training_bars", "close", "previous", "score", "flagged",
                    crash.alias("crash")))


def detector_quality(judged: DataFrame) -> DataFrame:
    """Crashes, flags and hits per symbol, with precision and recall (null where there is nothing to divide by)."""
    counts = judged.groupBy("symbol", "training_bars").agg(
        F.count(F.lit(1)).alias("test_bars"), F.count_if("crash").alias("crashes"),
        F.count_if("flagged").alias("flagged"), F.count_if(F.col("crash") & F.col("flagged")).alias("hits"))
    return counts.select("symbol", "training_bars", "test_bars", "crashes", "flagged", "hits",
                         F.try_divide("hits", "flagged").alias("precision"), F.try_divide("hits", "crashes").alias("recall"))
