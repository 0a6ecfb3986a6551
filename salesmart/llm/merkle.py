"""A Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each.

Rows are leaves of a hash tree: each run of ``fanout`` neighbours is hashed into a parent
until one node is left.  Every group of rows, such as a language, has a tree of its own, and the
groups' roots are the leaves of a last tree.  A changed row can then be found without reading the
others, and a group can be replaced without hashing the rest again.

A parent keeps a copy of its running hash before each child's slot.  To see what the root would be with
another leaf, the hash is resumed at that slot, so only the new digest and the siblings to its right
are hashed again.

Trees are built in chunks of neighbouring nodes, which tasks work on independently; each chunk leaves one node
for the next round.  A round shrinks the tree by ``CHUNK_NODES``, so a thousand million rows take three.
Digests are SHA-256 in lower-case hex, also where they are hashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

CHUNK_NODES = 1024
NODES = "tree long, place long, height int, digest string"
PATHS = "tree long, place long, digest string, subroot string, root string, left array<string>, right array<string>"


def leaf_digest(*values: Column) -> Column:
    """The digest of some values in a row.

    Each value is preceded by its number of bytes, so that moving a character from one to the next changes
    the digest; a null counts as ``-`` and differs from an empty text.
    """
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class Chunk:
    """The part of a tree above some neighbouring nodes, with the parents' hash states before each child."""

    def __init__(self, nodes: list[bytes], height: int, fanout: int):
        self._fanout = fanout
        self._levels: list[list[bytes]] = []
        self._states: list[list] = []
        for _ in range(height):
            states, parents = [], []
            for start in range(0, len(nodes), fanout):
                state = hashlib.sha256()
                for child in nodes[start : start + fanout]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self._levels.append(nodes)
            self._states.append(states)
            nodes = parents
        self.top = nodes

    def siblings(self, node: int) -> list[tuple[bytes, bytes]]:
        """On each level, the digests to the left and to the right of a node's ancestor in its run."""
        found = []
        for level in self._levels:
            start = node - node % self._fanout
            found.append((b"".join(level[start:node]), b"".join(level[node + 1 : start + self._fanout])))
            node //= self._fanout
        return found

    def fold(self, node: int, digest: bytes) -> bytes:
        """The top of the chunk if ``node`` had this digest."""
        for level, states in zip(self._levels, self._states, strict=True):
            state = states[node].copy()
            end = node - node % self._fanout + self._fanout
            state.update(digest + b"".join(level[node + 1 : end]))
            digest, node = state.hexdigest().encode(), node // self._fanout
        return digest


def _sorted_chunk(table: pa.Table, levels: int, fanout: int) -> tuple[pa.Table, Chunk]:
    table = table.sort_by("place")
    nodes = [d.encode() for d in table["digest"].to_pylist()]
    return table, Chunk(nodes, min(levels, table["height"][0].as_py()), fanout)


def _levels_above(n: Column | int, fanout: int) -> Column:
    """How many levels of parents stand above ``n`` nodes."""
    powers = [fanout**k for k in range(63) if fanout**k < 1 << 63]
    return F.size(F.filter(F.array(*[F.lit(p).cast("long") for p in powers]), lambda p: p < n))


class _Forest:
    """Builds trees in rounds, and finds the nodes' ways to the roots on the way back."""

    def __init__(self, fanout: int):
        if fanout < 2:
            raise ValueError("a parent has two children or more")
        self.fanout = fanout
        self.levels = 1
        while fanout ** (self.levels + 1) <= CHUNK_NODES:
            self.levels += 1
        self._chunk = F.floor(F.col("place") / F.lit(fanout**self.levels)).alias("chunk")

    def rounds(self, nodes: DataFrame) -> list[DataFrame]:
        """``nodes`` and what each round leaves of them; the last table holds the roots."""
        levels, fanout = self.levels, self.fanout

        def shrink(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            table, chunk = _sorted_chunk(table, levels, fanout)
            left = max(0, table["height"][0].as_py() - levels)
            return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "height": pa.array([left], pa.int32()), "digest": [chunk.top[0].decode()]})

        tables = [nodes]
        height = nodes.agg(F.max("height")).first()[0] or 0
        while len(tables) == 1 or height > 0:
            chunks = tables[-1].select("tree", "place", "height", "digest").groupBy("tree", self._chunk)
            tables.append(stored(chunks.applyInArrow(shrink, NODES), "tree"))
            height -= levels
        return tables

    def ways(self, nodes: DataFrame, above: DataFrame) -> DataFrame:
        """For each node, the siblings on its way up, given the ways of the nodes one round above."""
        levels, fanout = self.levels, self.fanout

        def extend(table: pa.Table, parent: pa.Table) -> pa.Table:
            table, chunk = _sorted_chunk(table, levels, fanout)
            parent = parent.to_pylist()[0]
            steps = [chunk.siblings(i) for i in range(table.num_rows)]
            side = [[[s[k].decode() for s in way] + parent[name] for way in steps] for k, name in enumerate(("left", "right"))]
            same = [[parent[c]] * table.num_rows for c in ("subroot", "root")]
            columns = [table["tree"], table["place"], table["digest"], *[pa.array(c, pa.string()) for c in same]]
            columns += [pa.array(c, pa.list_(pa.string())) for c in side]
            return pa.table(columns, names=["tree", "place", "digest", "subroot", "root", "left", "right"])

        below = nodes.select("tree", "place", "height", "digest").groupBy("tree", self._chunk)
        return below.cogroup(above.groupBy("tree", "place")).applyInArrow(extend, PATHS)


def _in_order(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Leaves with their tree and place in it, and one row for each tree.

    Sorted partitions number their own rows; what the partitions before them hold is added.
    """
    order = ["group", "key", "digest", "claimed"]
    run = F.shiftright("_at", 33)  # the partition is in the upper bits
    leaves = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    leaves = stored(leaves.withColumn("_at", F.monotonically_increasing_id()), "leaves")
    runs = leaves.groupBy("group", run.alias("_run")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    trees = runs.groupBy("group").agg(F.sum("_n").alias("_all"))
    trees = stored(  # one row for each group
        trees.select(
            "group", (F.row_number().over(Window.orderBy("group")) - 1).cast("long").alias("tree"), _levels_above(F.col("_all"), fanout).alias("height")
        ),
        "trees",
    )
    earlier = Window.partitionBy("group").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).drop("_n", "_first")
    runs = runs.join(trees.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group"))).drop("_group")
    runs = runs.withColumnRenamed("group", "_group")
    placed = leaves.join(runs, F.col("group").eqNullSafe(F.col("_group")) & (run == F.col("_run")))
    return placed.select("key", "claimed", "tree", (F.col("_at") + F.col("_before")).alias("place"), "height", "digest"), trees


def check_rows(rows: DataFrame, key: str, group: str, recorded: Sequence[str], current: Sequence[str], fanout: int = 2) -> DataFrame:
    """Check that the ``current`` columns of ``rows`` still hold what the ``recorded`` ones did.

    The tree is built over ``recorded``.  Returns what ``check_leaves`` does, and ``verified``: whether the current
    values lead to the same root.
    """
    leaves = rows.select(
        F.col(group).alias("group"),
        F.col(key).alias("key"),
        leaf_digest(*map(F.col, recorded)).alias("digest"),
        leaf_digest(*map(F.col, current)).alias("claimed"),
    )
    found = check_leaves(stored(leaves, "digests"), fanout)  # the rows themselves are read once
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def check_leaves(leaves: DataFrame, fanout: int = 2) -> DataFrame:
    """Build the tree over all leaves, and see which of the claimed digests it confirms.

    ``leaves`` has the columns ``group``, ``key`` (orders the leaves of a group), ``digest`` (as recorded) and
    ``claimed`` (of the row as it is now).  Null groups are one group and come first, as do null keys.  Leaves that
    are equal in all columns are leaves of their own.  Returns ``key``, ``place`` (of the leaf in its group, from 0), ``digest``,
    ``subroot`` (of its group), ``root``, ``proof`` (on each level up to the root, the other digests of its run), and
    ``folded_root``: the root with ``claimed`` in the place of ``digest``, null where nothing is claimed.
    """
    forest = _Forest(fanout)
    placed, trees = _in_order(leaves, fanout)
    rounds = forest.rounds(stored(placed, "places"))
    subroots = rounds[-1].select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), _levels_above(trees.count(), fanout).alias("height"), "digest"
    )
    last = forest.rounds(subroots)
    none = F.array().cast("array<string>")
    ways = last[-1].select(
        "tree", "place", "digest", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), none.alias("left"), none.alias("right")
    )
    for nodes in reversed(last[:-1]):
        ways = forest.ways(nodes, ways)
    ways = ways.select(
        F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "digest", F.col("digest").alias("subroot"), "root", "left", "right"
    )
    for nodes in reversed(rounds[1:-1]):
        ways = forest.ways(nodes, ways)
    levels = forest.levels

    def check(table: pa.Table, parent: pa.Table) -> pa.Table:
        table, chunk = _sorted_chunk(table, levels, fanout)
        parent = parent.to_pylist()[0]
        states = [hashlib.sha256(left.encode()) for left in parent["left"]]
        right = [r.encode() for r in parent["right"]]
        upper = [a + b for a, b in zip(parent["left"], parent["right"], strict=True)]
        proofs, folded = [], []
        for i, claimed in enumerate(table["claimed"].to_pylist()):
            proofs.append([(a + b).decode() for a, b in chunk.siblings(i)] + upper)
            if claimed is not None:
                digest = chunk.fold(i, claimed.encode())
                for before, after in zip(states, right, strict=True):
                    state = before.copy()
                    state.update(digest + after)
                    digest = state.hexdigest().encode()
                claimed = digest.decode()
            folded.append(claimed)
        same = [pa.array([parent[c]] * table.num_rows, pa.string()) for c in ("subroot", "root")]
        columns = [table["key"], table["place"], table["digest"], *same, pa.array(proofs, pa.list_(pa.string())), pa.array(folded, pa.string())]
        return pa.table(columns, names=["key", "place", "digest", "subroot", "root", "proof", "folded_root"])

    key = leaves.schema["key"].dataType.simpleString()
    below = rounds[0].groupBy("tree", forest._chunk)
    return below.cogroup(ways.groupBy("tree", "place")).applyInArrow(
        check, f"key {key}, place long, digest string, subroot string, root string, proof array<string>, folded_root string"
    )
