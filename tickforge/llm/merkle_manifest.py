"""Merkle manifest of a dataset: one root hash, and a proof for every document.

Every document is a leaf. The leaves of a source, by ascending id, are hashed in runs of
``FAN`` into parents, these again, and so on up to the source's subroot; the subroots, ordered
by source, lead in the same way to the root.

A parent's hash is taken over its children one after the other, and the parent keeps a copy of
the hash state before each child. To see what the root becomes when one document changes, the
state before its slot is resumed with the new hash and the siblings to the right; nothing to the
left is hashed again.

Trees are built in blocks of ``FAN ** BLOCK_LEVELS`` nodes, one group each, so a source of any
size is spread over the cluster, and every round has 4,096 times fewer nodes than the one before.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickforge.llm.numbering import numbered
from tickforge.llm.worktables import stored
from tickforge.sources.files import read_table

FAN = 16
BLOCK_LEVELS = 3
BLOCK = FAN ** BLOCK_LEVELS
HEX = 64  # characters of a hash
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

NODE = "tree long, place long, hash string, count long"
PATH = "tree long, place long, hash string, subroot string, lefts array<string>, rights array<string>"
PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


class Step:
    """One level on the way up: the hash state after the left siblings, and the siblings themselves."""

    def __init__(self, left: str, right: str, state=None):
        self.left, self.right = left.encode(), right.encode()
        self.state = state or sha256(self.left)

    def fold(self, node: str) -> str:
        """The parent's hash with ``node`` in this slot."""
        state = self.state.copy()
        state.update(node.encode())
        state.update(self.right)
        return state.hexdigest()


def parent(children: list[str]) -> tuple[str, list[Step]]:
    """The hash of a run of nodes and the step up from each of them."""
    state, joined, steps = sha256(), "".join(children), []
    for i, child in enumerate(children):
        steps.append(Step(joined[:i * HEX], joined[(i + 1) * HEX:], state.copy()))
        state.update(child.encode())
    return state.hexdigest(), steps


def block_steps(nodes: list[str], count: int) -> tuple[str, list[list[Step]]]:
    """The hash on top of a block and, level by level, the step up from each node.

    ``count`` is how many nodes the whole tree has at the block's lowest level: a tree with a
    single node is finished, while a lone node of a larger tree is hashed again.
    """
    levels = []
    while count > 1 and len(levels) < BLOCK_LEVELS:
        runs = [parent(nodes[i:i + FAN]) for i in range(0, len(nodes), FAN)]
        levels.append([step for _, steps in runs for step in steps])
        nodes, count = [top for top, _ in runs], -(-count // FAN)
    return nodes[0], levels


def steps_from(levels: list[list[Step]], i: int) -> list[Step]:
    """The steps from node ``i`` of a block to its top."""
    return [level[i // FAN ** depth] for depth, level in enumerate(levels)]


def _tops(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    count = int(nodes["count"].iloc[0])
    top, _ = block_steps(list(nodes["hash"]), count)
    return pd.DataFrame({"tree": [nodes["tree"].iloc[0]], "place": [nodes["place"].iloc[0] // BLOCK], "hash": [top],
                         "count": [-(-count // BLOCK)]})


def _paths(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    nodes, top = nodes.sort_values("place"), above.iloc[0]
    _, levels = block_steps(list(nodes["hash"]), int(nodes["count"].iloc[0]))
    steps = [steps_from(levels, i) for i in range(len(nodes))]
    return pd.DataFrame({
        "tree": nodes["tree"], "place": nodes["place"], "hash": nodes["hash"], "subroot": top["subroot"],
        "lefts": [[s.left.decode() for s in own] + list(top["lefts"]) for own in steps],
        "rights": [[s.right.decode() for s in own] + list(top["rights"]) for own in steps]})


def _proofs(root: str):
    def proofs(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        leaves, top = leaves.sort_values("place"), above.iloc[0]
        _, levels = block_steps(list(leaves["hash"]), int(leaves["count"].iloc[0]))
        upper = [Step(left, right) for left, right in zip(top["lefts"], top["rights"])]
        siblings = b"".join(step.left + step.right for step in upper)
        proof, folded = [], []
        for i, node in enumerate(leaves["replacement"].where(leaves["replacement"].notna(), leaves["hash"])):
            own, state = steps_from(levels, i), sha256()
            for step in own:
                state.update(step.left)
                state.update(step.right)
            state.update(siblings)
            proof.append(state.hexdigest())
            for step in own + upper:
                node = step.fold(node)
            folded.append(node)
        return pd.DataFrame({"doc_id": leaves["doc_id"], "leaf": leaves["hash"], "subroot": top["subroot"], "root": root,
                             "proof_sha256": proof, "folded_root": folded, "verified": [node == root for node in folded]})
    return proofs


def _rounds(nodes: DataFrame, count: int) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, round by round, until every tree is a single node."""
    rounds = [nodes]
    while count > 1:
        blocks = rounds[-1].select("tree", "place", "hash", "count").groupBy("tree", F.floor(F.col("place") / BLOCK))
        rounds.append(stored(blocks.applyInPandas(_tops, NODE), "merkle-nodes"))
        count = -(-count // BLOCK)
    return rounds


def _with_block(nodes: DataFrame, above: DataFrame):
    """Each block of ``nodes`` beside the one row of ``above`` that belongs to its top."""
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK)).cogroup(above.groupBy("tree", "place"))


def leaf_hash(doc: dict[str, Column]) -> Column:
    """SHA-256 of a document's fields, each written as its byte count and value, or ``-`` if null."""
    def written(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*(written(doc[name]) for name in FIELDS)), 256)


def manifest_proofs(leaves: DataFrame) -> DataFrame:
    """The tree over ``leaves`` and, for every leaf, its proof and the root that its present hash leads to.

    ``leaves`` has ``source``, ``doc_id``, ``leaf`` (the hash when the manifest was made) and
    ``replacement`` (the hash now; null where nothing has changed). Null sources are a source of
    their own, null ids come first, and repeated ids follow each other by hash. An empty table gives no rows.
    """
    ordered = numbered(leaves.select("source", "doc_id", "leaf", "replacement"),
                       F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), "leaf")
    trees = ordered.groupBy("source").agg(F.min("nth").alias("first"), F.count(F.lit(1)).alias("count"))
    trees = stored(numbered(trees, "first", name="tree").withColumnRenamed("source", "of"), "merkle-sources")
    largest, sources = trees.agg(F.coalesce(F.max("count"), F.lit(0)), F.count(F.lit(1))).first()
    if not sources:
        return leaves.sparkSession.createDataFrame([], PROOF)
    placed = ordered.join(trees, F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("nth") - F.col("first")).alias("place"), F.col("leaf").alias("hash"), "count", "doc_id", "replacement")

    below = _rounds(placed, largest)
    subroots = stored(below[-1].select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("place"), "hash",
                                       F.lit(sources).cast("long").alias("count")), "merkle-nodes")
    upper = _rounds(subroots, sources)
    root = upper[-1].first()["hash"]

    none = F.array().cast("array<string>")
    above = upper[-1].select("tree", "place", "hash", F.lit(None).cast("string").alias("subroot"),
                             none.alias("lefts"), none.alias("rights"))
    for nodes in reversed(upper[:-1]):
        above = _with_block(nodes, above).applyInPandas(_paths, PATH)
    above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "hash",
                         F.col("hash").alias("subroot"), "lefts", "rights")
    for nodes in reversed(below[1:-1]):
        above = _with_block(nodes, above).applyInPandas(_paths, PATH)
    return _with_block(placed, above).applyInPandas(_proofs(root), PROOF)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents, checked against a copy in which the capital letters A to Z of
    every fifth document (by a hash of its id) were changed to small ones."""
    docs = read_table(spark, data_dir, "documents")
    fields = {name: F.col(name) for name in FIELDS}
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = fields | {"text": F.translate("text", capitals, capitals.lower())}
    touched = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return manifest_proofs(docs.select("source", "doc_id", leaf_hash(fields).alias("leaf"),
                                       F.when(touched, leaf_hash(altered)).alias("replacement")))
