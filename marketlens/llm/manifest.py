"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows of a group stand in order, and every two neighbours are hashed together
until one digest is left; the groups' digests are joined the same way.  The
tree is stored as records from a digest to the nodes ``DEPTH`` levels below
it.  Requests for all leaves descend from the root: the digits of a leaf's
rank choose its way from record to record, the nodes beside the way are its
siblings, and the segments of the way are put in order from leaf to root.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import written
from marketlens.operators.ranking import global_index

DEPTH = 12  # levels in a record, which has up to 2 ** DEPTH nodes below it
SLICE = 1024  # leaves whose ways leave a task together
MEMBERS = ["doc_id", "source", "lang", "n_chars", "text"]
STEPS = pa.list_(pa.struct({"sibling": pa.string(), "left": pa.bool_()}))
WAY = "way array<struct<sibling:string,left:boolean>>"


def leaf_digest(*values: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a row's values, each after its length, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def levels(nodes: list[str], height: int | None) -> list[list[str]]:
    """The nodes and the levels above them: ``height`` ones, or as many as lead to a single node."""
    found = [nodes]
    while len(found) <= height if height is not None else len(found[-1]) > 1:
        below = found[-1]
        found.append([sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return found


@dataclass
class Forest:
    """Stored trees: records from ``digest`` to ``children`` by ``layer``, and each tree's ``digest`` and top layer."""

    records: DataFrame
    roots: DataFrame
    layers: int


def build(nodes: DataFrame) -> Forest:
    """Join the nodes of every tree (``tree``, ``rank`` from 0, ``digest``) up to its root.

    A record holds at most ``2 ** DEPTH`` nodes, so no task ever holds a
    whole tree, and every layer of records has that many times fewer rows
    than the one below.
    """

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, heights = ([[n["digest"] for n in run] for run in batch.column("run").to_pylist()], batch.column("height").to_pylist())
            digests = [levels(run, height)[-1][0] for run, height in zip(runs, heights)]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("place"), pa.array(digests, pa.string()), pa.array(runs, pa.list_(pa.string())), batch.column("height")], ["tree", "place", "digest", "children", "height"])

    layers: list[DataFrame] = []
    while not layers or not nodes.isEmpty():
        sizes = nodes.groupBy(F.col("tree").alias("_tree")).agg(F.when(F.max("rank") >= 1 << DEPTH, DEPTH).alias("height"))
        runs = nodes.groupBy("tree", F.shiftright("rank", DEPTH).alias("place")).agg(F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("run"))
        made = (runs.join(sizes, F.col("tree").eqNullSafe(F.col("_tree"))).select("tree", "place", "run", "height")
                .mapInArrow(top, "tree string, place long, digest string, children array<string>, height int"))
        layers.append(written(made, "manifest").withColumn("layer", F.lit(len(layers))))
        nodes = layers[-1].where("height is not null").select("tree", F.col("place").alias("rank"), "digest")
    every = reduce(DataFrame.union, layers)
    records = every.groupBy("layer", "digest").agg(F.any_value("children").alias("children"), F.any_value("height").alias("height"))
    return Forest(records, every.where("height is null").select("tree", "layer", "digest"), len(layers))


def ways(forest: Forest, above: DataFrame) -> DataFrame:
    """The way from every leaf to the root: ``tree``, its digest ``top``, ``rank`` and ``way``, from the leaf upwards.

    ``above`` continues each tree (``tree``, ``layer``, ``digest``) with the
    steps from its own root upwards in ``way``.  A step names the sibling and
    whether it stands on the left; a node that has none has a null sibling.
    """

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, top, place, way, children, height in zip(*(c.to_pylist() for c in batch.columns)):
                inner = levels(children, height)[:-1]
                for start in range(0, len(children), SLICE):
                    ranks = range(start, min(start + SLICE, len(children)))
                    own = [[{"sibling": row[beside] if (beside := (r >> i) ^ 1) < len(row) else None, "left": bool(r >> i & 1)} for i, row in enumerate(inner)] + way for r in ranks]
                    same = lambda value: pa.array([value] * len(own), pa.string())
                    yield pa.RecordBatch.from_arrays([same(tree), same(top), pa.array([(place << DEPTH) + r for r in ranks], pa.int64()), pa.array([children[r] for r in ranks], pa.string()), pa.array(own, STEPS)],
                                                     ["tree", "top", "rank", "digest", "way"])

    requests = above.select("layer", "tree", F.col("digest").alias("top"), F.lit(0).cast("long").alias("rank"), "digest", "way")
    found = requests.where("false").drop("layer")
    for layer in reversed(range(forest.layers)):
        asked = found.union(requests.where(F.col("layer") == layer).drop("layer"))
        found = (asked.join(forest.records.where(F.col("layer") == layer), "digest")
                 .select("tree", "top", "rank", "way", "children", "height")
                 .mapInArrow(descend, f"tree string, top string, rank long, digest string, {WAY}"))
    return found


def ranked(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with the ``rank`` of each, from 0, among those of its ``tree``; nulls come first."""
    numbered = global_index(rows, [F.col(c).asc_nulls_first() for c in (tree, *order)], "_index")
    first = numbered.groupBy(F.col(tree).alias("_tree")).agg(F.min("_index").alias("_first"))
    return (numbered.join(first, F.col(tree).eqNullSafe(F.col("_tree")))
            .withColumn("rank", F.col("_index") - F.col("_first")).drop("_index", "_first", "_tree"))


def folded(leaf: Column, way: Column) -> Column:
    """The root that follows from a leaf's digest and its way."""

    def join(below: Column, step: Column) -> Column:
        both = F.when(step["left"], F.concat(step["sibling"], below)).otherwise(F.concat(below, step["sibling"]))
        return F.sha2(F.coalesce(both, below), 256)

    return F.aggregate(way, leaf, join)


def manifest(docs: DataFrame, **claims: Column) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``way`` of every document.

    A leaf is the digest of the columns ``MEMBERS``.  Every language is a
    tree in the order of ``doc_id``, rows without a language one of their
    own, the first.  Repeated rows are a leaf each, next to one another.
    ``claims`` are further expressions over the rows to keep beside the
    proofs.  Other columns are ignored; an empty table has an empty manifest.
    """
    leaves = ranked(docs.select("doc_id", "lang", leaf_digest(*map(F.col, MEMBERS)).alias("leaf"), *(c.alias(n) for n, c in claims.items())), "lang", "doc_id", "leaf")
    inner = build(leaves.select(F.col("lang").alias("tree"), "rank", F.col("leaf").alias("digest")))
    subroots = ranked(inner.roots.withColumn("whole", F.lit("")), "whole", "tree")
    outer = build(subroots.select(F.col("whole").alias("tree"), "rank", "digest"))
    root = outer.roots.first()
    up = ways(outer, outer.roots.withColumn("way", F.from_json(F.lit("[]"), WAY.split(" ")[1])))
    down = ways(inner, subroots.join(up.select("rank", "way"), "rank"))
    return (leaves.join(down.select(F.col("tree").alias("_tree"), F.col("rank").alias("_rank"), F.col("top").alias("subroot"), "way"), F.col("lang").eqNullSafe(F.col("_tree")) & (F.col("rank") == F.col("_rank")))
            .select("doc_id", "leaf", "subroot", F.lit(root and root.digest).cast("string").alias("root"), "way", *claims))
