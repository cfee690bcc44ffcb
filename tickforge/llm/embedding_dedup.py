"""Near-duplicate vectors: all pairs with a cosine of ``COSINE`` or more, without comparing all pairs.

1. Balls. Vectors that lie within half the link angle of a common centre are all linked with each
   other, so they become one ball. A crowd of copies shrinks to a few balls, however large it is.
2. Shards. The balls are split around cluster centres until a shard fits one task; each ball goes
   to its nearest centres, so that shards overlap.
3. Graph. Every shard links each ball to a robustly pruned set of its neighbours: one is left out
   when it is closer to a neighbour taken before. The lists of all shards are united per ball.
4. Search. Each ball is sought in the graph from the shard's medoid and from its own place, always
   going on from the best balls seen. What lies in range is then expanded until nothing new is in range.
5. Verification. Bounds on the angles settle most pairs of balls for all their members; the members
   of the rest are compared one by one. Every link is true.
6. Audit. The links of ``AUDITED`` vectors are counted by comparing them with all vectors. If the
   search has missed more than it may, it is repeated with more overlap.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickforge.llm.components import components
from tickforge.llm.worktables import stored
from tickforge.sources.files import read_table

COSINE = 0.95
ANGLE = math.acos(COSINE)
ROUNDING = 1e-7          # angles closer to a bound than this are verified
CELLS, CELL_SAMPLE = 64, 8_192
CHUNK_ROWS = 2_048       # balls merged, or vectors compared, in one group at most (about)
SHARD_ROWS = 2_048
SPLIT = 48               # children of a shard that is too large, at most
DEGREE, POOL, SLACK = 24, 64, 1.2
BEAM = 8
OVERLAP, MOST_OVERLAP = 2, 5
AUDITED, LEAST_RECALL = 256, 0.98

BALL = "ball long, center binary, radius double, weight long"


def matrix(column) -> np.ndarray:
    """Packed vectors of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(column), dtype=np.float64).reshape(len(column), -1)


def packed(rows: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in np.ascontiguousarray(rows, dtype=np.float64)]


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-300)


def angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1.0, 1.0))


def unit_vectors(column: pa.Array) -> pa.Array:
    """Each vector at length 1, packed; null if it is null, zero or empty, or holds nulls or non-finite values."""
    out = []
    for value in column:
        row = np.array(value.values.to_numpy(zero_copy_only=False) if value.is_valid else [], dtype=np.float64)
        largest = np.abs(row).max(initial=0.0)
        out.append(unit(row / largest).tobytes() if 0 < largest < np.inf else None)  # NaN fails both comparisons
    return pa.array(out, pa.binary())


def cluster_centers(rows: np.ndarray, k: int, rounds: int = 6) -> np.ndarray:
    """Unit centres of ``k`` clusters by spherical k-means, the same for the same rows in the same order."""
    centers = rows[np.random.default_rng(5).choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centers.T).argmax(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, rows)
        held = np.linalg.norm(sums, axis=1) > 1e-9
        centers = np.where(held[:, None], unit(sums), centers)
    return centers


def merge_balls(rows: pd.DataFrame) -> pd.DataFrame:
    """Merge the balls of one group where a common centre holds them within half the link angle.

    Every ball is returned with the ball it now belongs to (``into``); the first member of a new
    ball carries its centre, radius and weight.
    """
    rows = rows.sort_values("ball", ignore_index=True)
    centers, radius, weight, balls = matrix(rows["center"]), rows["radius"].to_numpy(), rows["weight"].to_numpy(), rows["ball"].to_numpy()
    near = centers @ centers.T >= COSINE
    free, into = np.ones(len(rows), dtype=bool), np.arange(len(rows))
    new_centers, new_radius, new_weight = centers.copy(), radius.copy(), weight.copy()
    crowd = near.sum(axis=1)
    for i in np.argsort(-crowd, kind="stable"):
        if crowd[i] < 2:
            break
        group = np.flatnonzero(near[i] & free)
        if not free[i] or len(group) < 2:
            continue
        center = unit((centers[group] * weight[group, None]).sum(axis=0))
        reach = angles(centers[group] @ center) + radius[group]
        inside = reach <= ANGLE / 2 - ROUNDING
        if inside.sum() > 1:
            group = group[inside]
            free[group] = False
            into[group] = first = group[0]
            new_centers[first], new_radius[first], new_weight[first] = center, reach[inside].max(), weight[group].sum()
    heads = into == np.arange(len(rows))
    return pd.DataFrame({"ball": balls, "into": balls[into], "center": [c if h else None for c, h in zip(packed(new_centers), heads)],
                         "radius": new_radius, "weight": new_weight})


def _balls(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The balls of all vectors, and for each vector (``node``) its ``ball``."""
    sample = nodes.orderBy(F.xxhash64("node")).select("vector").limit(CELL_SAMPLE).toPandas()
    centers = cluster_centers(matrix(sample["vector"]), CELLS)
    cell = F.pandas_udf(lambda column: pd.Series((matrix(column) @ centers.T).argmax(axis=1)), "long")
    balls = nodes.select(F.col("node").alias("ball"), F.col("vector").alias("center"), F.lit(0.0).alias("radius"), F.col("copies").alias("weight"))
    members, count = nodes.select("node", F.col("node").alias("ball")), nodes.count()
    while True:
        placed = balls.withColumn("cell", cell("center"))
        chunks = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).alias("chunks"))
        merged = stored(placed.join(F.broadcast(chunks), "cell")  # one row per cell
                        .groupBy("cell", F.pmod(F.xxhash64("ball"), "chunks")).applyInPandas(merge_balls, "into long, " + BALL), "merged-balls")
        members = stored(members.join(merged.select("ball", "into"), "ball").select("node", F.col("into").alias("ball")), "ball-members")
        balls = merged.where("center IS NOT NULL").select("ball", "center", "radius", "weight")
        before, count = count, balls.count()
        if count > 0.9 * before:
            return balls, members


def _split_centers(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("ball")
    k = min(SPLIT, max(4, math.ceil(4 * rows["n"].iloc[0] / SHARD_ROWS)))
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "centers": [cluster_centers(matrix(rows["center"]), k).tobytes()]})


def _dealt(overlap: int):
    def deal(rows: pd.DataFrame, centers: pd.DataFrame) -> pd.DataFrame:
        points = matrix(rows["center"])
        closeness = points @ np.frombuffer(centers["centers"].iloc[0]).reshape(-1, points.shape[1]).T
        nearest = np.argsort(-closeness, axis=1, kind="stable")[:, :overlap]
        children = rows["shard"].to_numpy()[:, None] * (SPLIT + 1) + 1 + nearest
        return pd.DataFrame({"ball": np.repeat(rows["ball"].to_numpy(), nearest.shape[1]), "shard": children.ravel()})
    return deal


def _shards(balls: DataFrame, overlap: int) -> DataFrame:
    """``ball, shard``: overlapping shards of about ``SHARD_ROWS`` balls or fewer."""
    places = balls.select("ball", F.lit(0).cast("long").alias("shard"))
    for _ in range(10):
        sizes = places.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
        large = stored(sizes.where(F.col("n") > SHARD_ROWS).withColumn("pieces", F.ceil(F.col("n") / (8 * CHUNK_ROWS))), "large-shards")
        if large.isEmpty():
            break
        rows = places.join(large, "shard").join(balls.select("ball", "center"), "ball")
        centers = rows.where(F.pmod(F.xxhash64("ball", F.lit("sample")), "n") < 2 * CHUNK_ROWS).groupBy("shard") \
            .applyInPandas(_split_centers, "shard long, centers binary").join(large, "shard") \
            .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
        dealt = rows.withColumn("piece", F.pmod(F.xxhash64("ball"), "pieces")).groupBy("shard", "piece") \
            .cogroup(centers.groupBy("shard", "piece")).applyInPandas(_dealt(overlap), "ball long, shard long")
        places = stored(places.join(large, "shard", "left_anti").select("ball", "shard").union(dealt), "shards")
    return places


def pruned_graph(points: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each point: from its nearest ones, nearest first, those that no neighbour taken
    before is closer to by the factor ``SLACK``. Links count in both directions."""
    n, closeness = len(points), points @ points.T
    pool = np.argsort(-closeness, axis=1, kind="stable")[:, :POOL + 1]
    found = [set() for _ in range(n)]
    for i in range(n):
        near = pool[i][pool[i] != i]
        own, between = angles(closeness[i, near]), angles(closeness[np.ix_(near, near)])
        open_, taken = np.ones(len(near), dtype=bool), 0
        for j in range(len(near)):
            if open_[j]:
                found[i].add(int(near[j]))
                found[near[j]].add(i)
                taken += 1
                if taken == DEGREE:
                    break
                open_ &= SLACK * between[j] > own
    return [np.fromiter(sorted(own), dtype=np.int64, count=len(own)) for own in found]


def _linked(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("ball")
    balls = rows["ball"].to_numpy()
    return pd.DataFrame({"ball": balls, "neighbours": [balls[own] for own in pruned_graph(matrix(rows["center"]))]})


def search(points: np.ndarray, radius: np.ndarray, neighbours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of balls in range that the graph leads to, as two index arrays with the first below the second.

    ``neighbours`` has one row of indexes per ball, filled up with -1.
    """
    n, every = len(points), np.arange(len(points))
    seen = np.zeros((n, n + 1), dtype=bool)
    seen[:, n] = True
    medoid = int((points @ points.sum(axis=0)).argmax())

    def in_range(query: np.ndarray, found: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        return cosines >= np.cos(np.minimum(ANGLE + ROUNDING + radius[query] + radius[found], math.pi))

    def fresh(query: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Balls next to ``at`` that their query has not seen yet, with their cosines."""
        query, found = np.repeat(query, neighbours.shape[1]), neighbours[at].ravel()
        new = ~seen[query, found]
        key = np.unique(query[new] * (n + 1) + found[new])
        query, found = key // (n + 1), key % (n + 1)
        seen[query, found] = True
        return query, found, np.einsum("ij,ij->i", points[query], points[found])

    # Greedy part: each query keeps the best balls seen and expands the best one not expanded yet.
    beam = np.full((n, BEAM), -1)
    close = np.full((n, BEAM), -2.0)
    beam[:, 0], close[:, 0] = every, 1.0
    beam[:, 1], close[:, 1] = medoid, points @ points[medoid]
    beam[medoid, 1], close[medoid, 1] = -1, -2.0
    seen[every, every] = seen[:, medoid] = True
    done = beam < 0
    hits = [(every, np.full(n, medoid), close[:, 1])]
    while not done.all():
        query = np.flatnonzero(~done.all(axis=1))
        slot = np.where(done[query], -3.0, close[query]).argmax(axis=1)
        done[query, slot] = True
        query, found, cosines = fresh(query, beam[query, slot])
        hits.append((query, found, cosines))
        starts = np.searchsorted(query, every)
        width = np.diff(np.r_[starts, len(query)])
        place = np.arange(len(query)) - starts[query]
        more = np.full((n, width.max(initial=0)), -1)
        more_close = np.full(more.shape, -2.0)
        more[query, place], more_close[query, place] = found, cosines
        beam, close, done = np.hstack([beam, more]), np.hstack([close, more_close]), np.hstack([done, more < 0])
        best = np.argsort(-close, axis=1, kind="stable")[:, :BEAM]
        beam, close, done = (np.take_along_axis(values, best, axis=1) for values in (beam, close, done))

    # Range part: go on from everything in range, until nothing new is.
    query, found, cosines = (np.concatenate(parts) for parts in zip(*hits))
    pairs = []
    while len(query):
        inside = in_range(query, found, cosines) & (query != found)
        query, found = query[inside], found[inside]
        pairs.append(np.minimum(query, found) * n + np.maximum(query, found))
        query, found, cosines = fresh(query, found)
    pairs = np.unique(np.concatenate(pairs))
    return pairs // n, pairs % n


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Search one shard and settle the pairs that it owns, the first shard that holds both balls.

    ``links`` is the number of vectors in other balls that all members of ``ball`` are linked with,
    and ``other`` a ball in the same component. Pairs whose members must be compared have no ``links``.
    """
    rows = rows.sort_values("ball", ignore_index=True)
    balls, radius, weight, points = rows["ball"].to_numpy(), rows["radius"].to_numpy(), rows["weight"].to_numpy(), matrix(rows["center"])
    lists = [np.searchsorted(balls, own) for own in rows["neighbours"]]
    held = [at[balls[np.minimum(at, len(balls) - 1)] == own] for at, own in zip((np.minimum(x, len(balls) - 1) for x in lists), rows["neighbours"])]
    neighbours = np.full((len(rows), max(1, max(map(len, held)))), len(rows))
    for i, own in enumerate(held):
        neighbours[i, :len(own)] = own
    a, b = search(points, radius, neighbours)

    shards = np.full((len(rows), max(map(len, rows["shards"]))), np.iinfo(np.int64).max)
    for i, own in enumerate(rows["shards"]):
        shards[i, :len(own)] = own
    common = np.where((shards[a][:, :, None] == shards[b][:, None, :]).any(axis=2), shards[a], np.iinfo(np.int64).max)
    mine = common.min(axis=1, initial=np.iinfo(np.int64).max) == rows["shard"].iloc[0]
    a, b = a[mine], b[mine]

    cosines, reach = np.einsum("ij,ij->i", points[a], points[b]), radius[a] + radius[b]
    single, apart = reach == 0, angles(cosines)
    all_linked = np.where(single, cosines >= COSINE, apart + reach <= ANGLE - ROUNDING)
    unsure = ~single & ~all_linked & (apart - reach <= ANGLE + ROUNDING)
    links, least = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    a_linked, b_linked = a[all_linked], b[all_linked]
    np.add.at(links, a_linked, weight[b_linked])
    np.add.at(links, b_linked, weight[a_linked])
    while True:  # the smallest ball that links lead to
        now = least.copy()
        np.minimum.at(now, a_linked, least[b_linked])
        np.minimum.at(now, b_linked, least[a_linked])
        if (now == least).all():
            break
        least = now
    some = np.flatnonzero(links)
    return pd.DataFrame({"ball": np.r_[balls[some], balls[a[unsure]], balls[b[unsure]]],
                         "other": np.r_[balls[least[some]], balls[b[unsure]], balls[a[unsure]]],
                         "links": pd.array([*links[some], *[None] * (2 * int(unsure.sum()))], dtype="Int64")})


def _compared(asking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """For each asking vector, its links among some members of one ball."""
    if asking.empty or members.empty:
        return pd.DataFrame({"node": [], "ball": [], "other": [], "links": []}).astype("int64")
    linked = matrix(asking["sought"]) @ matrix(members["vector"]).T >= COSINE
    found = pd.DataFrame({"node": asking["asker"].to_numpy(), "ball": asking["from"].to_numpy(), "other": asking["ball"].to_numpy(),
                          "links": linked @ members["copies"].to_numpy()})
    return found[found["links"] > 0]


def _links(nodes: DataFrame, balls: DataFrame, members: DataFrame, overlap: int) -> DataFrame:
    """``node, component, links`` of every distinct vector; links within copies of it are left out."""
    places = _shards(balls, overlap)
    graph = places.join(balls.select("ball", "center"), "ball").groupBy("shard").applyInPandas(_linked, "ball long, neighbours array<long>")
    united = graph.groupBy("ball").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    lists = places.groupBy("ball").agg(F.collect_list("shard").alias("shards"))
    rows = places.join(balls, "ball").join(united, "ball").join(lists, "ball")
    settled = stored(rows.groupBy("shard").applyInPandas(settle, "ball long, other long, links long"), "ball-links")

    owned = members.join(nodes, "node")
    chunks = balls.select("ball", F.ceil(F.col("weight") / CHUNK_ROWS).alias("chunks"))
    asking = settled.where("links IS NULL").select(F.col("ball").alias("from"), F.col("other").alias("ball")).join(chunks, "ball") \
        .join(owned.select(F.col("ball").alias("from"), F.col("node").alias("asker"), F.col("vector").alias("sought")), "from") \
        .select("from", "ball", "asker", "sought", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
    asked = settled.where("links IS NULL").select("ball").distinct().join(chunks, "ball").join(owned, "ball") \
        .select("ball", "node", "vector", "copies", F.pmod(F.xxhash64("node"), "chunks").alias("chunk"))
    verified = stored(asking.groupBy("ball", "chunk").cogroup(asked.groupBy("ball", "chunk"))
                      .applyInPandas(_compared, "node long, ball long, other long, links long"), "verified-links")

    classes = components(settled.where("links IS NOT NULL").select(F.col("ball").alias("a"), F.col("other").alias("b"))
                         .union(verified.select("ball", "other")))
    of_ball = balls.select("ball", "weight").join(settled.groupBy("ball").agg(F.sum("links").alias("links")), "ball", "left") \
        .join(classes.withColumnRenamed("node", "ball"), "ball", "left") \
        .select("ball", F.coalesce("component", "ball").alias("component"), (F.col("weight") + F.coalesce("links", F.lit(0))).alias("in_reach"))
    of_node = verified.groupBy("node").agg(F.sum("links").alias("more"))
    return members.join(of_ball, "ball").join(of_node, "node", "left") \
        .select("node", "component", (F.col("in_reach") - 1 + F.coalesce("more", F.lit(0))).alias("links"))


def recall(nodes: DataFrame, links: DataFrame, audited: int = AUDITED) -> float:
    """Share of the true links of ``audited`` vectors that ``links`` counts; 1 if there are none."""
    asked = links.join(nodes, "node").orderBy(F.xxhash64("node", F.lit("audit"))).select("vector", "links").limit(audited).toPandas()
    queries = matrix(asked["vector"])

    def count(parts):
        total = np.zeros(len(queries), dtype=np.int64)
        for part in parts:
            total += (queries @ matrix(part["vector"]).T >= COSINE) @ part["copies"].to_numpy()
        yield pd.DataFrame({"query": np.arange(len(queries)), "n": total})
    true = nodes.select("vector", "copies").mapInPandas(count, "query long, n long").groupBy("query").agg(F.sum("n").alias("n")) \
        .orderBy("query").toPandas()["n"].to_numpy() - 1
    return float(np.minimum(asked["links"], true).sum() / true.sum()) if true.sum() else 1.0


def near_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept``, one row per row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts the other rows with a cosine of ``COSINE`` or more, ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the row with that id. Vectors that are null,
    zero or empty, hold nulls or non-finite values, or differ in length from most of the table link
    with nothing. Repeated rows are links of each other. Other columns are not read.
    """
    rows = stored(vectors.select("vec_id", F.arrow_udf(unit_vectors, "binary")(F.col("embedding")).alias("vector")), "unit-vectors")
    usual = rows.where("vector IS NOT NULL").groupBy(F.octet_length("vector").alias("bytes")).count().orderBy(F.desc("count"), "bytes").first()
    alone = F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    if usual is None:
        return rows.select("vec_id", *alone)
    held = F.octet_length("vector").eqNullSafe(F.lit(usual["bytes"]))
    node = F.xxhash64("vector").alias("node")
    nodes = stored(rows.where(held).groupBy("vector").agg(F.count(F.lit(1)).alias("copies")).select(node, "vector", "copies"), "vectors")
    balls, members = _balls(nodes)
    for overlap in range(OVERLAP, MOST_OVERLAP + 1):
        links = stored(_links(nodes, balls, members, overlap), "vector-links")
        if recall(nodes, links) >= LEAST_RECALL:
            break
    else:
        raise RuntimeError(f"the graph finds less than {LEAST_RECALL:.0%} of the links of audited vectors")
    found = rows.where(held).select("vec_id", node).join(links, "node")
    names = found.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = found.join(names, "component").select("vec_id", F.col("links").alias("n_links"), "component_id",
                                                  F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
    return linked.union(rows.where(~held).select("vec_id", *alone))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding, whatever its label."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
