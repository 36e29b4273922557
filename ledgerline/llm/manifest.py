"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row becomes a leaf of its group's tree, and the groups' roots become the
leaves of one tree above. Who holds the root can check a single row with the few
digests of its proof.

A tree grows by appended nodes. While a subtree is open, its members hold partial
witnesses; each run of siblings that completes extends them. Leaves are dealt in
aligned blocks, one task each, and the roots of the blocks are appended to a tree
of their own in the same way. So no task sees more than one block, however large
a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.staging import staged

#: Nodes that share a parent.
FAN_OUT = 16
#: Levels that one task completes: a block holds FAN_OUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 3
PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def row_digest(*values: Column) -> Column:
    """The SHA-256 of the values: each ``-`` if null, else its UTF-8 byte count, ``:`` and the value as text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``. It equals the manifest's root only for the row the proof was made for."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all siblings of a proof, from the leaf's upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


class OpenTree:
    """A tree of ``levels`` levels that grows by appended nodes.

    ``witnesses[i]`` holds, level by level, the siblings before and after the node
    on the way up from leaf ``i``, as far as their run is complete.
    """

    def __init__(self, levels: int):
        self.witnesses: list[list[tuple[str, str]]] = []
        self._open: list[list[tuple[str, list[int]]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str) -> None:
        """Add a leaf."""
        self.witnesses.append([])
        self._add(0, digest, [len(self.witnesses) - 1])

    def close(self) -> str:
        """Complete the open runs, from the lowest up, and return the root."""
        for level in range(len(self._open) - 1):
            if self._open[level]:
                self._complete(level)
        return self._open[-1][0][0]

    def _add(self, level: int, digest: str, members: list[int]) -> None:
        self._open[level].append((digest, members))
        if len(self._open[level]) == FAN_OUT and level < len(self._open) - 1:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        digests = [digest for digest, _ in run]
        for i, (_, members) in enumerate(run):
            siblings = "".join(digests[:i]), "".join(digests[i + 1:])
            for member in members:
                self.witnesses[member].append(siblings)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), [m for _, members in run for m in members])


def _block_tree(nodes: pa.Table) -> tuple[pa.Table, OpenTree]:
    """A block's nodes in their order, and the tree that holds them all."""
    nodes = nodes.sort_by("place")
    levels, left = 0, nodes["size"][0].as_py()
    while left > 1 and levels < BLOCK_LEVELS:
        levels, left = levels + 1, -(-left // FAN_OUT)
    tree = OpenTree(levels)
    for digest in nodes["digest"].to_pylist():
        tree.append(digest)
    return nodes, tree


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """The nodes with their ``place`` in their ``tree``, from 0, and the tree's ``size``.

    The rows are dealt by ranges of tree and order, so a large tree is ordered in many tasks.
    """
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = staged(dealt.withColumn("row", F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    runs = runs.select("tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    return rows.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN_OUT ** BLOCK_LEVELS))


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the roots of their blocks, the roots of blocks of those, and so on to one root per tree."""
    schema = "tree string, place bigint, size bigint, digest string"

    def root(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
        size = -(-nodes["size"][0].as_py() // FAN_OUT ** BLOCK_LEVELS)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [size], "digest": [_block_tree(nodes)[1].close()]})

    layers = [leaves]
    while len(layers) == 1 or not layers[-1].filter("size > 1").isEmpty():
        nodes = _in_blocks(layers[-1].select("tree", "place", "size", "digest"))
        layers.append(staged(nodes.groupBy("tree", "block").applyInArrow(root, schema), "roots"))
    return layers


def _extension(own: list[str], handed: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that extends the witnesses of a block's nodes by that of the block's root."""

    def extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, tree = _block_tree(nodes)
        tree.close()
        rest = [(level["before"], level["after"]) for level in above["proof"][0].as_py()]
        levels = [level for witness in tree.witnesses for level in (*witness, *rest)]
        each = len(levels) // len(nodes)
        siblings = pa.StructArray.from_arrays([pa.array([level[i] for level in levels], pa.string()) for i in (0, 1)], ["before", "after"])
        proof = pa.ListArray.from_arrays(pa.array([i * each for i in range(len(nodes) + 1)], pa.int32()), siblings)
        same = [pa.repeat(above[name][0], len(nodes)) for name in handed]
        return pa.table([*[nodes[name] for name in own], *same, proof], names=[*own, *handed, "proof"])

    return extend


def _proven(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest layer's rows with ``above``'s columns and their whole ``proof``.

    ``above`` has a row for each root of the top layer: ``tree, place, proof`` and columns to hand down.
    """
    for depth, nodes in reversed(list(enumerate(layers[:-1]))):
        handed = [f for f in above.schema.fields if f.name not in ("tree", "place", "proof")]
        own = [f for f in nodes.schema.fields if f.name != "size" and (depth == 0 or f.name != "digest")]
        schema = T.StructType([*own, *handed, T.StructField("proof", PROOF)])
        extend = _extension([f.name for f in own], [f.name for f in handed])
        blocks = above.withColumnRenamed("place", "block").groupBy("tree", "block")
        above = _in_blocks(nodes).groupBy("tree", "block").cogroup(blocks).applyInArrow(extend, schema)
    return above


def build_manifest(rows: DataFrame, columns: list[str], group_col: str, order_col: str, keep: list[str] | None = None) -> DataFrame:
    """A Merkle tree over all rows: ``order_col, leaf, subroot, root, proof`` per row, and the columns of ``keep``.

    A leaf is the ``row_digest`` of ``columns``. A group's leaves ascend by
    ``order_col``; while there are several nodes, each 16 consecutive ones, and
    what is left at the end, become the digest of their digests. What remains is
    the group's ``subroot``. The subroots, in the order of the group's UTF-8
    bytes, lead to ``root`` likewise. ``proof`` holds the siblings on the way from
    leaf to root, those before and those after the node; check it with ``folded_root``.

    Null is a group of its own, before all others, and rows with a null
    ``order_col`` come first. Rows with equal ``order_col`` are ordered by their
    leaves. Repeated rows are leaves of their own. An empty table has no root.
    """
    kept = {f"kept{i}": c for i, c in enumerate([order_col, *(keep or [])])}
    group = F.coalesce(F.concat(F.lit(":"), F.col(group_col).cast("string")), F.lit("-"))  # "-" comes before ":"
    leaves = staged(rows.select(group.alias("tree"), row_digest(*[F.col(c) for c in columns]).alias("digest"),
                                *[F.col(c).alias(name) for name, c in kept.items()]), "leaves")
    layers = _grown(_numbered(leaves, ["kept0", "digest"]))

    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    top = _grown(_numbered(subroots, ["group"]))
    root = top[-1].select("tree", "place", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    above = _proven(top, root).select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("place"),
                                      F.col("digest").alias("subroot"), "root", "proof")
    return _proven(layers, above).select(
        F.col("kept0").alias(order_col), F.col("digest").alias("leaf"), "subroot", "root", "proof",
        *[F.col(name).alias(c) for name, c in list(kept.items())[1:]])
