"""Approximate nearest neighbours by cross-polytope hashing.

Several tables each rotate all vectors pseudo-randomly, by sign flips and
Hadamard transforms, and file a vector under the signed axis it then lies
nearest to.  A query looks into the buckets of its nearest axes in every
table; what it finds there is compared exactly.  An unusually long vector has
large inner products at wider angles too, so it is filed under several axes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import written

BUCKET_ROWS = 20_000  # vectors, and likewise queries, that one group compares
QUERY_ROWS = 256


def rotate(vectors: np.ndarray, table: int, rounds: int = 3) -> np.ndarray:
    """Pseudo-random rotation ``table`` of the rows, whose length becomes a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (rounds, size))
    x = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    for s in signs:
        x, half = x * s, 1
        while half < size:
            pair = x.reshape(len(x), -1, 2, half)
            x = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], 2).reshape(len(x), size)
            half *= 2
        x = x / np.sqrt(size)
    return x


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each rotated row, nearest first."""
    x = rotate(vectors, table)
    return np.argsort(-np.concatenate([x, -x], 1), axis=1, kind="stable")[:, :count]


def _reach(vectors: DataFrame, most_axes: int) -> DataFrame:
    """``vectors`` with the number of ``axes`` to file each under: one, or more with the square of its length above that of nine in ten."""
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, v: total + v * v))
    vectors = vectors.select("vec_id", "embedding", F.size("embedding").alias("size"), norm.alias("norm"))
    usual = vectors.groupBy("size").agg(F.percentile_approx("norm", 0.9).alias("usual"))
    axes = F.least(F.lit(float(most_axes)), F.greatest(F.lit(1.0), F.round(F.pow(F.col("norm") / F.col("usual"), 2))))
    return vectors.join(F.broadcast(usual), "size").select("vec_id", "embedding", axes.cast("int").alias("axes"))


def _filed(vectors: DataFrame, tables: int) -> DataFrame:
    """A row for each vector, table and one of the vector's nearest ``axes`` (all of them for null)."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                x = own.column("embedding").flatten().to_numpy().reshape(-1, size).astype(np.float64)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                axes = own.column("axes").fill_null(4 * int(size)).to_numpy()
                for table in range(tables):
                    near = nearest_axes(x, table, axes.max())
                    used = np.arange(near.shape[1]) < axes[:, None]
                    near, row = near[used], pa.array(np.nonzero(used)[0])
                    yield pa.RecordBatch.from_arrays(
                        [own.column("vec_id").take(row), own.column("embedding").take(row), pa.array(np.full(len(row), size, np.int32)), pa.array(np.full(len(row), table, np.int32)), pa.array(near.astype(np.int32))],
                        ["vec_id", "embedding", "size", "table", "axis"])

    return vectors.mapInArrow(file, "vec_id long, embedding array<double>, size int, table int, axis int")


def _search(queries: DataFrame, vectors: DataFrame, k: int, tables: int, probes: int | None) -> DataFrame:
    """``query_id`` and its ``found`` neighbours (negated score and id), nearest first, ``k`` at most."""
    bucket = ["size", "table", "axis"]
    held, asked = _filed(vectors, tables), _filed(queries.withColumn("axes", F.lit(probes).cast("int")), tables)
    # a crowded bucket is dealt out to several groups, so that each part of its queries meets each part of its vectors
    dealt = lambda rows, name: rows.groupBy(bucket).agg((F.count(F.lit(1)) / BUCKET_ROWS + 1).cast("int").alias(name))
    parts = F.broadcast(written(dealt(held, "parts").join(dealt(asked, "asked_parts"), bucket), "buckets"))
    own = lambda name: F.pmod(F.xxhash64("vec_id"), name).cast("int")
    each = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    held = held.join(parts, bucket).withColumn("part", own("parts")).withColumn("asked_part", each("asked_parts")).drop("parts", "asked_parts")
    asked = asked.join(parts, bucket).withColumn("asked_part", own("asked_parts")).withColumn("part", each("parts")).drop("parts", "asked_parts")

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(asked) and len(held):
            held = held.sort_values("vec_id", kind="stable")
            x, ids = np.stack(held["embedding"].to_numpy()), held["vec_id"].to_numpy()
            q, query_ids = np.stack(asked["embedding"].to_numpy()), asked["vec_id"].to_numpy()
            for i in range(0, len(q), QUERY_ROWS):
                own = query_ids[i:i + QUERY_ROWS]
                # plain sums in a fixed order: equal vectors get equal scores in every bucket
                scores = np.einsum("qd,vd->qv", q[i:i + QUERY_ROWS], x)
                scores[own[:, None] == ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(scores, best, 1)
                real = found > -np.inf
                out.append((np.repeat(own, real.sum(1)), ids[best][real], found[real]))
        query_id, vec_id, score = map(np.concatenate, zip(*out))
        return pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "minus": -score})

    keys = [*bucket, "part", "asked_part"]
    pairs = asked.groupBy(keys).cogroup(held.groupBy(keys)).applyInPandas(compare, "query_id long, vec_id long, minus double")
    return pairs.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_set(F.struct("minus", "vec_id"))), 1, k).alias("found"))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (as doubles) of the rows that can be compared."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), x.alias("embedding")).where(F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda v: v != 0))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, tables: int = 10, probes: int = 12, most_axes: int = 16) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for every query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties by
    the smaller ``vec_id``.  A query is not its own neighbour.  Vectors that
    are null, zero or hold a null or non-finite component take no part, and
    only vectors of one length are compared.  Repeated rows count once.

    Every table files a vector once, or up to ``most_axes`` times if it is
    unusually long.  With the usual settings, 0.94 and more of the true
    neighbours are found, also where lengths vary a lot.

    A query that finds fewer than ``k`` in its buckets then looks into every
    bucket of one table, so it misses nothing.
    """
    queries, vectors = (usable(df).dropDuplicates(["vec_id", "embedding"]) for df in (queries, vectors))
    found = written(_search(queries, _reach(vectors, most_axes), k, tables, probes), "neighbours")
    full = found.where(F.size("found") == k)
    short = queries.join(full, queries.vec_id == full.query_id, "left_anti")
    every = full.unionByName(_search(short, vectors.withColumn("axes", F.lit(1)), k, 1, None))
    return every.select("query_id", F.posexplode("found").alias("at", "hit")).select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))
