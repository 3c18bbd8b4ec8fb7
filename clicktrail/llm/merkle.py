"""Merkle manifest: one digest that vouches for every row of a dataset.

The rows of each group are the leaves of a tree, and the roots of these trees
are the leaves of one more. Every node hashes up to ``FAN`` children.

The trees are processed time-forward: a node's label says when it is hashed,
children before parents, and a priority queue ordered by label hands each
digest to the node that needs it. A block of ``FAN ** LEVELS`` neighbours is
small, so its queue is kept in memory. What leaves a block goes through the
external part of the queue, a sorted shuffle, which Spark keeps on disk. The
same sweep backwards hands each node's proof down to its children.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.llm.tables import stored

FAN = 8
#: Levels that one task hashes between two shuffles.
LEVELS = 4
BLOCK = FAN**LEVELS

#: Rows that a task hands over at a time.
BATCH_ROWS = 4096

PROOF = "array<struct<before: string, after: string>>"

Row = dict[str, Any]
Runs = dict[tuple[int, int], list[str]]


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, ``:`` and itself,
    or ``-`` if null, so that different rows never read the same."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, digest, lambda own, step: F.sha2(F.concat(step.before, own, step.after), 256))


def proof_text(proof: Column) -> Column:
    """All sibling digests of a proof, from leaf to root."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "")


def hash_block(digests: list[str], levels: int) -> tuple[str, Runs]:
    """Hash ``levels`` levels above neighbouring nodes, down to one node.

    Returns its digest, and by label (level, index) what each node hashed.
    """
    queue = [(1, i // FAN, i, digest) for i, digest in enumerate(digests)] if levels else []
    runs: Runs = {}
    top = digests[0]
    while queue:
        level, index = queue[0][:2]
        run = []
        while queue and queue[0][:2] == (level, index):
            run.append(heappop(queue)[3])
        runs[level, index] = run
        top = hashlib.sha256("".join(run).encode()).hexdigest()
        if level < levels:
            heappush(queue, (level + 1, index // FAN, index, top))
    return top, runs


def hand_down(runs: Runs, levels: int, proof: list[Row]) -> list[list[Row]]:
    """The proofs of a block's nodes, given that of the node above them all."""
    proofs = {(levels, 0): proof}
    for level, index in reversed(runs):
        run, above = runs[level, index], proofs.pop((level, index))
        for i in range(len(run)):
            step = {"before": "".join(run[:i]), "after": "".join(run[i + 1 :])}
            proofs[level - 1, index * FAN + i] = [step, *above]
    return [proofs[0, i] for i in range(len(proofs))]


def _by_block(nodes: DataFrame, schema: T.StructType, sweep: Callable[[list[Row]], Iterable[Row]]) -> DataFrame:
    """Apply ``sweep`` to the rows of each block, in the order of their labels."""
    names = schema.fieldNames()

    def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types: list[pa.DataType] = []

        def rows() -> Iterator[Row]:
            for batch in batches:
                types[:] = [batch.schema.field(n).type for n in names]
                yield from batch.to_pylist()

        def made(waiting: list[Row]) -> pa.RecordBatch:
            arrays = [pa.array([r[n] for r in waiting], t) for n, t in zip(names, types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names)

        waiting: list[Row] = []
        for _, block in groupby(rows(), lambda r: (r["tree"], r["block"])):
            waiting += sweep(list(block))
            if len(waiting) >= BATCH_ROWS:
                yield made(waiting)
                waiting = []
        if waiting:
            yield made(waiting)

    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "index").mapInArrow(swept, schema)


def _numbered(leaves: DataFrame, job: str) -> DataFrame:
    """Add ``index``, a leaf's place in its tree, and ``height``, the levels above it.

    Leaves are sorted over many tasks. Each task counts its leaves by tree,
    and the counts say where the next task goes on.
    """
    order = ["tree", "place", "digest"]
    # Finding ranges takes a pass of its own, which mustn't hash the rows again.
    ranged = stored(leaves, job).repartitionByRange(*order).sortWithinPartitions(*order)
    laid = stored(ranged.withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()}), job)
    counts = laid.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("line").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    height = F.aggregate(  # exact, unlike a logarithm
        F.sequence(F.lit(1), F.lit(20)), F.lit(0), lambda h, i: h + F.when(F.pow(F.lit(FAN), i - 1) < F.col("size"), 1).otherwise(0)
    )
    starts = counts.select(
        F.col("tree").alias("_tree"), F.col("part").alias("_part"), (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    ).withColumn("height", height)
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part"))
    return laid.join(starts, same).select(*leaves.columns, (F.col("line") + F.col("shift")).alias("index"), "height")


def _with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("index") / BLOCK).cast("long"))


def _rise(leaves: DataFrame, job: str) -> list[DataFrame]:
    """Hash all trees upwards, block by block.

    Returns the nodes from which each sweep started, and at last the roots.
    ``height`` counts the levels that are still above a node.
    """
    sweeps = [leaves]
    height = leaves.agg(F.max("height")).first()[0] or 0

    def tops(block: list[Row]) -> Iterable[Row]:
        first, levels = block[0], min(LEVELS, block[0]["height"])
        top, _ = hash_block([r["digest"] for r in block], levels)
        yield first | {"index": first["block"], "height": first["height"] - levels, "digest": top}

    for _ in range(0, max(height, 1), LEVELS):
        nodes = _with_block(sweeps[-1].select("tree", "index", "height", "digest"))
        schema = T.StructType([nodes.schema[n] for n in ("tree", "index", "height", "digest")])
        sweeps.append(stored(_by_block(nodes, schema, tops), job))
    return sweeps


def _descend(sweeps: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Hand the proofs of all roots down to the leaves.

    proofs: ``tree``, ``index`` and what goes down, ``proof`` and the names of
    the roots. A proof is sorted before the nodes of the block that it is for.
    """
    passed = [c for c in proofs.columns if c not in ("tree", "index")]

    def down(block: list[Row]) -> Iterable[Row]:
        above, *nodes = block
        levels = min(LEVELS, nodes[0]["height"])
        _, runs = hash_block([r["digest"] for r in nodes], levels)
        for node, proof in zip(nodes, hand_down(runs, levels, above["proof"]), strict=True):
            yield node | {name: above[name] for name in passed} | {"proof": proof}

    for nodes in reversed(sweeps[:-1]):
        sent = proofs.select("tree", F.lit(-1).cast("long").alias("index"), F.col("index").alias("block"), *passed)
        schema = T.StructType([*nodes.schema, *[proofs.schema[c] for c in passed]])
        proofs = _by_block(_with_block(nodes).unionByName(sent, allowMissingColumns=True), schema, down)
    return proofs


def _roots(sweeps: list[DataFrame]) -> DataFrame:
    return sweeps[-1].select("tree", F.lit(0).cast("long").alias("index"), "digest")


def merkle_manifest(rows: DataFrame, tree: str, order: str, digest: str) -> DataFrame:
    """The root over all rows, and for each row the proof that it belongs to it.

    rows: any columns, among them the digest of each row (see ``row_digest``).
    Rows that share ``tree`` form one tree, with leaves by rising ``order``;
    the trees' roots are ordered by ``tree``. Null comes first and is a value
    like any other. Rows of equal order follow their digests.

    Returns the columns of ``rows`` (but for clashing names) and ``subroot``,
    ``root`` and ``proof``: for each level up to the root, the digests before
    and after the row's own. ``fold_proof`` leads from a row to its root. An
    empty table gives no rows. A block of neighbours is all that a task holds.
    """
    own = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = rows.select(
        F.col(tree).cast("string").alias("tree"), F.col(order).alias("place"), F.col(digest).alias("digest"), F.struct(*own).alias("row")
    )
    grown = _rise(_numbered(leaves, "manifest-leaves"), "manifest-nodes")
    subroots = _roots(grown)
    over = subroots.select(F.lit("all").alias("tree"), F.col("tree").alias("place"), "digest")
    joined = _rise(_numbered(over, "manifest-trees"), "manifest-nodes")
    root = _roots(joined).select("tree", "index", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    proofs = _descend(joined, root).select(
        F.col("place").alias("tree"), F.lit(0).cast("long").alias("index"), F.col("digest").alias("subroot"), "root", "proof"
    )
    return _descend(grown, proofs).select("row.*", "subroot", "root", "proof")
