"""Isolation Forest (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008) per symbol on Spark.

Fitting
  Each symbol's trees are grown on samples of at most ``sample_size`` bars,
  drawn without replacement. All randomness comes from hashes of
  ``(seed, symbol, tree, window_start)`` and of the tree's own nodes, so a tree depends
  on its sample only: not on partitioning, row order or the other trees. Each tree takes the ``sample_size`` bars with the
  smallest of its own hashes among all the symbol's bars. Bars that no tree
  can take are dropped before the shuffle, so the task that grows a symbol's
  trees receives a bounded number of bars however long its history is.

Scoring
  Bars are cut into ``(symbol, bucket)`` groups of bounded size and
  co-grouped with one packed row that holds the symbol's forest; the traversal runs
  vectorised in NumPy. The score is ``2 ** (-mean path length / c(k))``.

Flagging
  A bar is flagged when its score is strictly above its symbol's 95th
  percentile (linear interpolation). The exact percentile is found without
  collecting a symbol's scores: an approximate percentile brackets the two
  ranks needed, the bracket is verified by counting, and only the few
  distinct scores inside it are ranked. Where the estimate fails, the bracket
  is found in rounds of counting.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tickforge.session import materialize

FEATURES = ("close", "total_volume")
TREES = 100
SAMPLE_SIZE = 256
SEED = 42
MIN_BARS = 10
CONTAMINATION = 0.05
SCORE_BUCKET_ROWS = 50_000       # bars per scoring task at most (about)
PERCENTILE_ACCURACY = 10_000     # sketch accuracy used to bracket exact percentiles
EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = ("symbol string, tree int, node int, feature int, threshold double, left int, "
               "right int, size int, depth int, sample_size int")
SCORE_SCHEMA = "symbol string, window_start timestamp, score double"

_MASK53 = (1 << 53) - 1


def bar_features(bars: DataFrame) -> DataFrame:
    """Close and total volume of each bar with a non-null symbol; null and NaN become 0."""
    def zero(c: str) -> Column:
        return F.when(F.col(c).isNull() | F.isnan(c), F.lit(0.0)).otherwise(F.col(c)).alias(c)
    return bars.where(F.col("symbol").isNotNull()).select("symbol", "window_start", *[zero(c) for c in FEATURES])


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition the input of a CPU-heavy Python stage across the cluster's cores.

    Adaptive execution would merge these small shuffles into a few partitions
    and run the NumPy work serially; an explicit partition count keeps it parallel.
    """
    spark = df.sparkSession
    parts = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, *cols)


def average_path(n):
    """c(n): average path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a well-spread 64-bit hash of each unsigned value."""
    with np.errstate(over="ignore"):
        z = x + _GOLDEN
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def node_draws(seed: int, tree: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Two uniform numbers in [0, 1) for each node, from the symbol's seed, the tree and the node's number."""
    own = mix64(np.uint64(seed & 0xFFFFFFFFFFFFFFFF) ^ mix64(tree.astype(np.uint64)))
    numbers = mix64(own[:, None] ^ mix64(2 * node.astype(np.uint64)[:, None] + np.arange(2, dtype=np.uint64)))
    return (numbers >> np.uint64(11)) * 2.0 ** -53


def grow_forest(tree: np.ndarray, X: np.ndarray, seed: int, max_depth: int, numbers: np.ndarray | None = None) -> dict:
    """Grow many isolation trees at once, one tree level per step.

    ``tree`` gives each sample's tree, ``X`` its features. Nodes are numbered
    heap-style per tree (children of ``i`` are ``2i+1`` and ``2i+2``). A node
    splits a random non-constant feature at a uniform cut between the node's
    minimum and maximum; it is a leaf at ``max_depth``, with one sample, or
    when every feature is constant.

    A tree's random cuts depend on its id, or on ``numbers[id]`` where that is given: the same tree can
    then be grown on several samples at once.
    """
    order = np.argsort(tree, kind="stable")
    columns = [np.ascontiguousarray(X[order, j]) for j in range(X.shape[1])]
    trees, starts = np.unique(tree[order], return_index=True)
    count = np.diff(np.r_[starts, len(order)])
    node = np.zeros(len(trees), dtype=np.int64)
    parts = []
    for depth in range(max_depth + 1):
        # Samples stay sorted by tree and node; each node's begin at ``starts``.
        groups = np.arange(len(trees))
        lo = np.stack([np.minimum.reduceat(c, starts) for c in columns])
        hi = np.stack([np.maximum.reduceat(c, starts) for c in columns])
        usable = hi > lo
        n_usable = usable.sum(axis=0)
        split = (count > 1) & (n_usable > 0) & (depth < max_depth)
        draws = node_draws(seed, trees if numbers is None else numbers[trees], node)
        pick = np.minimum((draws[:, 0] * np.maximum(n_usable, 1)).astype(np.int64), np.maximum(n_usable - 1, 0))
        feature = np.argmax(usable & (np.cumsum(usable, axis=0) - 1 == pick), axis=0)
        flo, fhi = lo[feature, groups], hi[feature, groups]
        with np.errstate(invalid="ignore"):
            cut = flo + draws[:, 1] * (fhi - flo)
            cut = np.where(cut <= flo, np.nextafter(flo, fhi), cut)
        parts.append(dict(
            tree=trees.astype(np.int32), node=node.astype(np.int32),
            feature=np.where(split, feature, -1).astype(np.int32),
            threshold=np.where(split, cut, 0.0),
            left=np.where(split, 2 * node + 1, -1).astype(np.int32),
            right=np.where(split, 2 * node + 2, -1).astype(np.int32),
            size=count.astype(np.int32), depth=np.full(len(trees), depth, dtype=np.int32)))
        if not split.any():
            break
        goes = np.repeat(split, count)
        columns = [c[goes] for c in columns]
        trees, node, count, feature, cut = trees[split], node[split], count[split], feature[split], cut[split]
        value = columns[0]
        for j in range(1, len(columns)):
            value = np.where(np.repeat(feature == j, count), columns[j], value)
        right = ~(value < np.repeat(cut, count))
        # Small numbers sort in linear time.
        side = np.repeat(2 * np.arange(len(trees), dtype=np.min_scalar_type(2 * len(trees))), count) + right
        order = np.argsort(side, kind="stable")
        columns = [c[order] for c in columns]
        sides = np.bincount(side, minlength=2 * len(trees))
        filled = np.flatnonzero(sides)
        trees, node, count = trees[filled // 2], 2 * node[filled // 2] + 1 + filled % 2, sides[filled]
        starts = np.cumsum(count) - count
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


def depth_limit(samples: int) -> int:
    """The depth at which trees of that many samples end."""
    return math.ceil(math.log2(max(samples, 2)))


def tree_hashes(keys: np.ndarray, trees: int | np.ndarray = TREES) -> np.ndarray:
    """The sampling hash of every bar (column) in every tree (row); ``trees`` is their number or a list of them."""
    salts = (np.arange(trees) if isinstance(trees, int) else trees).astype(np.uint64)[:, None] * _GOLDEN + _GOLDEN
    return mix64(np.asarray(keys, dtype=np.int64).view(np.uint64)[None, :] ^ salts)


def possible_draws(keyed: DataFrame, trees: int = TREES, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """The bars that some tree may sample, from rows with a ``key`` and their symbol's bar count ``n``.

    A bar stays when one of its tree hashes lies in the lowest ``(k + 10 sqrt(k) + 100) / n`` of the
    hash range, where about ``k = sample_size`` bars and a margin of ten standard deviations lie;
    a tree finds too few bars there with a chance below 1e-30. At most about
    ``trees * 2 * sample_size`` bars of a symbol stay.
    """
    reach = sample_size + 10 * math.sqrt(sample_size) + 100

    @F.pandas_udf("boolean")
    def drawable(key: pd.Series, n: pd.Series) -> pd.Series:
        share = reach / n.to_numpy(dtype=float)
        kept = share >= 1
        rest = np.flatnonzero(~kept)
        kept[rest] = tree_hashes(key.to_numpy()[rest], trees).min(axis=0) < share[rest] * 2.0 ** 64
        return pd.Series(kept)
    return keyed.where(drawable("key", "n"))


def forest_from_pool(keys: np.ndarray, X: np.ndarray, symbol_seed: int, trees: int | np.ndarray = TREES,
                     sample_size: int = SAMPLE_SIZE) -> tuple[dict, int, np.ndarray]:
    """Grow trees of a symbol from the bars that its trees may sample.

    Each tree takes the ``sample_size`` bars with the smallest of its own hashes, a uniform sample
    without replacement. Returns the nodes, the sample size and the largest hash in each sample.
    """
    trees = np.arange(trees) if isinstance(trees, int) else trees
    k = min(sample_size, len(keys))
    hashes = tree_hashes(keys, trees)
    picks = np.argpartition(hashes, k - 1, axis=1)[:, :k]
    nodes = grow_forest(np.repeat(trees, k), X[picks.reshape(-1)], symbol_seed, depth_limit(k))
    return nodes, k, np.take_along_axis(hashes, picks, axis=1).max(axis=1)


def _fit_pool(pdf: pd.DataFrame, trees: int, sample_size: int) -> pd.DataFrame:
    """Grow one symbol's forest from its possible draws."""
    nodes, k, _ = forest_from_pool(pdf["key"].to_numpy(np.int64), pdf[list(FEATURES)].to_numpy(dtype=float),
                                   int(pdf["symbol_seed"].iloc[0]), trees, sample_size)
    out = pd.DataFrame(nodes)
    out.insert(0, "symbol", pdf["symbol"].iloc[0])
    out["sample_size"] = np.int32(k)
    return out[[c.split()[0] for c in NODE_SCHEMA.split(", ")]]


def bar_key(seed: int = SEED) -> Column:
    """The sampling hash of a bar: 64 bits from ``(seed, symbol, window_start)``, ordered unsigned."""
    return F.xxhash64(F.lit(seed), F.col("symbol"), F.col("window_start"))


def symbol_seed(seed: int = SEED) -> Column:
    return F.xxhash64(F.lit(seed), F.col("symbol"))


def fit_forest(features: DataFrame, trees: int = TREES, sample_size: int = SAMPLE_SIZE,
               seed: int = SEED, min_bars: int = MIN_BARS) -> DataFrame:
    """Node table of one forest per symbol with at least ``min_bars`` bars."""
    counts = features.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_bars)
    keyed = features.join(counts, "symbol").withColumn("key", bar_key(seed))
    pool = possible_draws(keyed, trees, sample_size).select(
        "symbol", "window_start", *FEATURES, "key", symbol_seed(seed).alias("symbol_seed"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_pool(pdf, trees, sample_size)
    return spread(pool, "symbol").groupBy("symbol").applyInPandas(fit, NODE_SCHEMA)


PATH_UNIT = 2 ** 20      # path lengths are whole multiples of 1 / PATH_UNIT, so that their sums are exact
CELLS_AT_ONCE = 2 ** 17  # places of rows in trees that are looked up together


def _numbered_cuts(nodes: dict, tree: np.ndarray, feature: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes that cut ``feature``, by tree and cut, each one's number in its tree from 1 on, and the trees' bounds."""
    found = np.flatnonzero(nodes["feature"] == feature)
    found = found[np.lexsort((nodes["threshold"][found], tree[found]))]
    bounds = np.searchsorted(tree[found], np.arange(tree.max() + 2))
    return found, np.arange(len(found)) - bounds[tree[found]] + 1, bounds


def _cells(values: np.ndarray, cuts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of its tree's cuts lie at or below each of the sorted ``values``, one row per tree."""
    n, trees = len(values), len(bounds) - 1
    own = np.diff(bounds)
    # A tree's cuts divide the values into runs; the run after its last cut ends with the values.
    ends = np.insert(np.searchsorted(values, cuts), bounds[1:] - bounds[0], n)
    starts = np.r_[0, ends[:-1]]
    first = np.cumsum(own + 1) - own - 1
    starts[first] = 0
    number = np.arange(len(ends)) - np.repeat(first, own + 1)
    return np.repeat(number.astype(np.int32), ends - starts).reshape(trees, n)


def path_lengths(nodes: dict, X: np.ndarray) -> np.ndarray:
    """Isolation path length of each row of ``X`` in each tree of ``nodes`` (ascending), in units of 1 / PATH_UNIT.

    The cuts of a tree divide the plane of the two features into a grid, on which each leaf is a
    rectangle. The leaves are drawn on the grid once, and each row is looked up in its cell.
    """
    trees, tree = np.unique(nodes["tree"], return_inverse=True)
    width = int(nodes["node"].max()) + 1
    at = tree * width + nodes["node"]
    (by_x, x_number, x_bounds), (by_y, y_number, y_bounds) = (_numbered_cuts(nodes, tree, f) for f in (0, 1))
    number = np.zeros(len(at), dtype=np.int64)
    number[by_x], number[by_y] = x_number, y_number
    # Each node's rectangle: first and end cell of both features.
    box = np.zeros((len(trees) * width, 4), dtype=np.int64)
    shape = int(np.diff(x_bounds).max()) + 2, int(np.diff(y_bounds).max()) + 2
    box[np.arange(len(trees)) * width] = 0, shape[0] - 1, 0, shape[1] - 1
    for depth in range(int(nodes["depth"].max())):
        inner = np.flatnonzero((nodes["depth"] == depth) & (nodes["feature"] >= 0))
        left, side = tree[inner] * width + nodes["left"][inner], 2 * nodes["feature"][inner]
        box[left] = box[left + 1] = box[at[inner]]      # the right child follows the left one
        box[left, side + 1] = box[left + 1, side] = number[inner]
    leaf = np.flatnonzero(nodes["feature"] < 0)
    length = np.rint((nodes["depth"][leaf] + average_path(nodes["size"][leaf])) * PATH_UNIT).astype(np.int64)
    x, x_end, y, y_end = box[at[leaf]].T
    grid = np.zeros((len(trees), *shape), dtype=np.int64)
    for i, j, change in ((x, y, length), (x_end, y, -length), (x, y_end, -length), (x_end, y_end, length)):
        np.add.at(grid, (tree[leaf], i, j), change)
    grid = grid.cumsum(axis=1).cumsum(axis=2).reshape(len(trees), -1)

    x_order, y_order = np.argsort(X[:, 0]), np.argsort(X[:, 1])
    y_rank = np.empty(len(X), dtype=np.int64)
    y_rank[y_order] = np.arange(len(X))
    y_rank = y_rank[x_order]
    xs, ys, x_cuts, y_cuts = X[x_order, 0], X[y_order, 1], nodes["threshold"][by_x], nodes["threshold"][by_y]
    out = np.empty((len(trees), len(X)), dtype=np.int64)
    step = max(1, CELLS_AT_ONCE // max(len(X), 1))
    for lo in range(0, len(trees), step):
        xb, yb = x_bounds[lo:lo + step + 1], y_bounds[lo:lo + step + 1]
        cell = _cells(xs, x_cuts[xb[0]:xb[-1]], xb) * np.int32(shape[1])
        cell += np.take(_cells(ys, y_cuts[yb[0]:yb[-1]], yb), y_rank, axis=1)
        for i, row in enumerate(cell, lo):
            out[i, x_order] = grid[i][row]
    return out.T


def isolation_scores(nodes: dict, X: np.ndarray, sample_size: int) -> np.ndarray:
    """Scores ``2 ** (-mean path length / c(sample_size))``."""
    lengths = path_lengths(nodes, X)
    return np.power(2.0, -lengths.sum(axis=1) / (PATH_UNIT * lengths.shape[1]) / average_path([sample_size])[0])


PACKED = np.dtype([("tree", "<i4"), ("node", "<i4"), ("feature", "<i4"), ("threshold", "<f8"), ("left", "<i4"),
                   ("size", "<i4"), ("depth", "<i4")])


def _packed_forest(nodes: pd.DataFrame) -> pd.DataFrame:
    """One row with all nodes of a symbol's forest."""
    rows = np.empty(len(nodes), dtype=PACKED)
    for name in PACKED.names:
        rows[name] = nodes[name]
    return pd.DataFrame({"symbol": [nodes["symbol"].iloc[0]], "forest": [rows.tobytes()], "sample_size": [nodes["sample_size"].iloc[0]]})


def _score_group(bars: pd.DataFrame, forest: pd.DataFrame) -> pd.DataFrame:
    if bars.empty or forest.empty:
        return pd.DataFrame({"symbol": pd.Series(dtype=object), "window_start": pd.Series(dtype="datetime64[us]"),
                             "score": pd.Series(dtype=float)})
    nodes = np.frombuffer(forest["forest"].iloc[0], dtype=PACKED)
    score = isolation_scores({name: nodes[name] for name in PACKED.names}, bars[list(FEATURES)].to_numpy(dtype=float),
                             int(forest["sample_size"].iloc[0]))
    return pd.DataFrame({"symbol": bars["symbol"].to_numpy(), "window_start": bars["window_start"].to_numpy(),
                         "score": score})


def score_bars(features: DataFrame, forest: DataFrame, bucket_rows: int = SCORE_BUCKET_ROWS) -> DataFrame:
    """Isolation score of every bar of a symbol that has a forest."""
    counts = (features.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
              .join(forest.select("symbol").distinct(), "symbol", "left_semi")
              .withColumn("buckets", F.ceil(F.col("n") / F.lit(bucket_rows)).cast("int")))
    bars = (features.join(counts, "symbol")
            .withColumn("bucket", F.pmod(F.xxhash64("window_start"), F.col("buckets")).cast("int"))
            .select("symbol", "bucket", "window_start", *FEATURES))
    packed = forest.groupBy("symbol").applyInPandas(_packed_forest, "symbol string, forest binary, sample_size int")
    copies = packed.join(counts.select("symbol", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1))
                                       .alias("bucket")), "symbol")
    return (spread(bars, "symbol", "bucket").groupBy("symbol", "bucket")
            .cogroup(spread(copies, "symbol", "bucket").groupBy("symbol", "bucket"))
            .applyInPandas(_score_group, SCORE_SCHEMA))


CELLS = [i / 64 for i in range(1, 64)]
RANKED_SCORES = 10_000   # distinct scores of a symbol that are ranked at most after rounds of counting


def bracket_by_counting(scores: DataFrame, ranks: DataFrame, most: int = RANKED_SCORES) -> DataFrame:
    """``symbol, lo, hi``: scores between which the ranks ``r_lo`` to ``r_hi`` (from 0) of each symbol in
    ``ranks`` lie, with at most ``most`` distinct scores from one to the other.

    Each round cuts a symbol's bracket into 64 cells of about equal counts, counts them, and goes on
    with the cells that hold the ranks.
    """
    found = None
    left = ranks.select("symbol", "r_lo", "r_hi", F.lit(float("-inf")).alias("lo"), F.lit(float("inf")).alias("hi"),
                        F.lit(0).cast("bigint").alias("below"))
    while True:
        inside = (F.col("score") >= F.col("lo")) & (F.col("score") <= F.col("hi"))
        cuts = scores.join(left, "symbol").where(inside).groupBy("symbol").agg(
            F.percentile_approx("score", CELLS).alias("cuts"), F.count_distinct("score").alias("distinct"))
        left = materialize(left.join(cuts, "symbol"))
        ready = left.where(F.col("distinct") <= most).select("symbol", "lo", "hi")
        found = ready if found is None else found.union(ready)
        left = left.where(F.col("distinct") > most)
        if left.isEmpty():
            return found
        cell = F.size(F.filter("cuts", lambda cut: cut <= F.col("score")))
        counted = scores.join(left, "symbol").where(inside).groupBy("symbol", "r_lo", "r_hi", "below", cell.alias("cell")).agg(
            F.count(F.lit(1)).alias("n"), F.min("score").alias("lo"), F.max("score").alias("hi"))
        upto = F.col("below") + F.sum("n").over(Window.partitionBy("symbol").orderBy("cell"))  # 64 cells
        left = (counted.withColumn("upto", upto).where((F.col("upto") > F.col("r_lo")) & (F.col("upto") - F.col("n") <= F.col("r_hi")))
                .groupBy("symbol", "r_lo", "r_hi").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                                                       F.min(F.col("upto") - F.col("n")).alias("below")))


def exact_thresholds(scores: DataFrame, contamination: float = CONTAMINATION,
                     accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per symbol, the exact ``1 - contamination`` percentile of its scores (linear interpolation)."""
    q = 1.0 - contamination
    slack = 3.0 / accuracy
    stats = (scores.groupBy("symbol")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx("score", [max(0.0, q - slack), min(1.0, q + slack)], accuracy).alias("_br"))
             .select("symbol", "n", F.col("_br")[0].alias("lo"), F.col("_br")[1].alias("hi"),
                     (F.lit(q) * (F.col("n") - 1)).alias("pos")))
    stats = stats.withColumns({"r_lo": F.floor("pos"), "r_hi": F.ceil("pos")})
    joined = scores.join(stats, "symbol")
    check = (joined.groupBy("symbol")
             .agg(F.sum((F.col("score") < F.col("lo")).cast("long")).alias("below"),
                  F.sum((F.col("score") <= F.col("hi")).cast("long")).alias("upto"),
                  F.first("r_lo").alias("r_lo"), F.first("r_hi").alias("r_hi")))
    missed = check.where((F.col("below") > F.col("r_lo")) | (F.col("upto") <= F.col("r_hi")))
    if not missed.isEmpty():
        counted = bracket_by_counting(scores, missed).select("symbol", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
        stats = (stats.join(counted, "symbol", "left").withColumn("lo", F.coalesce("_lo", "lo"))
                 .withColumn("hi", F.coalesce("_hi", "hi")).drop("_lo", "_hi"))
        joined = scores.join(stats, "symbol")
    below = joined.groupBy("symbol").agg(F.sum((F.col("score") < F.col("lo")).cast("long")).alias("below"))
    inside = (joined.where((F.col("score") >= F.col("lo")) & (F.col("score") <= F.col("hi")))
              .groupBy("symbol", "score").agg(F.count(F.lit(1)).alias("c")))
    upto = Window.partitionBy("symbol").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (inside.join(below, "symbol").join(stats.select("symbol", "pos", "r_lo", "r_hi"), "symbol")
              .withColumn("end", F.col("below") + F.sum("c").over(upto)))
    picked = (ranked.groupBy("symbol")
              .agg(F.min(F.when(F.col("end") > F.col("r_lo"), F.col("score"))).alias("v_lo"),
                   F.min(F.when(F.col("end") > F.col("r_hi"), F.col("score"))).alias("v_hi"),
                   F.first("pos").alias("pos"), F.first("r_lo").alias("r_lo")))
    return picked.select("symbol", (F.col("v_lo") + (F.col("pos") - F.col("r_lo")) *
                                    (F.col("v_hi") - F.col("v_lo"))).alias("threshold"))


def approx_thresholds(scores: DataFrame, contamination: float = CONTAMINATION,
                      accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per symbol, an approximate percentile (rank error at most n / accuracy)."""
    return scores.groupBy("symbol").agg(
        F.percentile_approx("score", 1.0 - contamination, accuracy).alias("threshold"))


def flag(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Mark scores strictly above their symbol's threshold."""
    return (scores.join(thresholds, "symbol")
            .select("symbol", "window_start", "score", (F.col("score") > F.col("threshold")).alias("flagged")))


def outlying(below: Column, n: Column, contamination: float = CONTAMINATION) -> Column:
    """Whether a score with ``below`` of its symbol's ``n`` scores under it exceeds their percentile.

    The percentile lies between the scores ranked just below and above it, so a score exceeds it
    exactly when it exceeds the lower of the two. Counting decides this without ranking anything.
    """
    return below > F.floor((n - 1) * (1.0 - contamination))


def anomaly_flags(features: DataFrame, exact: bool = True, **fit_options) -> DataFrame:
    """Fit, score and flag every bar of every symbol with enough bars."""
    forest = fit_forest(features, **fit_options)
    scores = score_bars(features, forest)
    thresholds = exact_thresholds(scores) if exact else approx_thresholds(scores)
    return flag(scores, thresholds)
