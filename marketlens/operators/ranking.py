"""Top-k, top-k per group and distributed global ranking.

Spark evaluates an unpartitioned window (``rank() over (order by x)``) in a
single task.  ``rank_tiers`` gives the same rank, dense rank and n-tile over
any number of rows without that bottleneck:

1. ``global_index`` numbers the rows in a total order: a range-partitioned
   sort (Spark samples the composite sort key, so one frequent value is
   spread over several partitions), a per-partition position, and the
   running row count of earlier partitions.  The per-partition count table
   has one row per partition, a proven size bound, so it is broadcast.
2. The rank of a value is the smallest index among its rows (a grouped
   minimum with map-side combine, so a hot value costs one row per
   partition); the dense rank is the index of the value among the distinct
   values, numbered the same way.
3. The n-tile follows from the index and the row count alone.

``with_successor`` uses the same numbering in place of ``lead()`` within a
key, so a key holding a large share of the rows is not sorted in one task.

The sorted, numbered rows are checkpointed so that a recomputation after an
executor loss cannot assign different partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.workspace import shared_folder

_PID, _POS, _START = "_part", "_pos", "_start"


def _order(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """First ``n`` rows in ``order``; Spark runs it as a per-partition top-k."""
    return df.orderBy(*_order(order)).limit(n)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int,
                    position: str = "position") -> DataFrame:
    """First ``n`` rows of each group in ``order``, numbered 1..n in ``position``.

    Spark pushes the ``row_number() <= n`` limit below the shuffle
    (``WindowGroupLimit``), so a group holding a large share of the rows
    sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*_order(order))
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def global_index(df: DataFrame, order: Sequence[Column | str], name: str = "row_index") -> DataFrame:
    """Number rows 1..N in ``order``, which must be a total order of the rows."""
    shared_folder(df.sparkSession)
    pid = F.spark_partition_id()
    numbered = (df.orderBy(*_order(order))
                .withColumn(_PID, pid)
                .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
                .checkpoint())
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    starts = (numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
              .select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_START)))
    return (numbered.join(F.broadcast(starts), _PID)
            .withColumn(name, F.col(_START) + F.col(_POS) + 1)
            .drop(_PID, _POS, _START))


def with_successor(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                   prefix: str = "next_") -> DataFrame:
    """Attach to every row the ``carry`` columns of the next row of the same ``key``.

    ``lead()`` over a window partitioned by ``key`` sorts each key inside one
    task, so a key holding a large share of the rows becomes one long task.
    Here the rows are numbered with ``global_index`` in the total order
    ``(key, *order)``, whose range sort splits even such a key over many
    partitions, and each row meets its successor through an equi-join on the
    number.  The attached columns (named ``prefix`` + column) are NULL for
    the last row of a key.
    """
    index = "_succ_i"
    numbered = global_index(df, [key, *order], index)
    following = numbered.select((F.col(index) - 1).alias(index), F.col(key).alias("_succ_key"),
                                *[F.col(c).alias(prefix + c) for c in carry])
    same = F.col("_succ_key") == F.col(key)
    return (numbered.join(following, index, "left")
            .select(*[F.col(c) for c in df.columns],
                    *[F.when(same, F.col(prefix + c)).alias(prefix + c) for c in carry]))


def ntile_of(index: Column, total: Column, tiles: int) -> Column:
    """Spark's ``ntile(tiles)`` from a 1-based row index and the row count."""
    q = F.call_function("div", total, F.lit(tiles))
    r = total % tiles
    big = r * (q + 1)
    first = F.call_function("div", index - 1, q + 1) + 1
    rest = r + F.call_function("div", index - 1 - big, F.nullif(q, F.lit(0))) + 1
    return F.when(index <= big, first).otherwise(rest).cast("int")


def rank_tiers(df: DataFrame, metric: str, key: str, *, tiles: int = 4, rank: str = "rank",
               dense: str = "dense_rank", tile: str = "tile") -> DataFrame:
    """Rank, dense rank and n-tile of every row by ``metric`` descending.

    Ties share a rank; the n-tile orders ties by ``key`` ascending (``key``
    must be unique).  Same values as Spark's global ``rank``, ``dense_rank``
    and ``ntile`` windows, computed without a single-task window.
    """
    indexed = global_index(df, [F.col(metric).desc(), F.col(key).asc()], "_i")
    firsts = indexed.groupBy(metric).agg(F.min("_i").alias(rank))
    values = global_index(firsts, [F.col(metric).desc()], dense)
    total = indexed.select(F.count(F.lit(1))).scalar()
    joined = indexed.join(values.withColumnRenamed(metric, "_v"),
                          F.col(metric).eqNullSafe(F.col("_v"))).drop("_v")
    return (joined.withColumn(tile, ntile_of(F.col("_i"), total, tiles))
            .withColumn(rank, F.col(rank).cast("int"))
            .withColumn(dense, F.col(dense).cast("int"))
            .drop("_i"))


def top_ranked(df: DataFrame, metric: str, key: str, n: int, *, tiles: int = 4,
               rank: str = "rank", dense: str = "dense_rank", tile: str = "tile") -> DataFrame:
    """The first ``n`` rows by ``metric`` descending, then ``key``, with their
    global rank, dense rank and n-tile.

    Rank and dense rank depend only on earlier rows, which are all among the
    first ``n``, so they are computed on those ``n`` rows alone; the n-tile
    also needs the total row count, a scalar subquery.
    """
    order = [F.col(metric).desc(), F.col(key).asc()]
    head = top_n(df, order, n)
    total = df.select(F.count(F.lit(1))).scalar()
    by_value = Window.orderBy(F.col(metric).desc())
    by_row = Window.orderBy(*order)
    return (head.withColumn(rank, F.rank().over(by_value))
            .withColumn(dense, F.dense_rank().over(by_value))
            .withColumn(tile, ntile_of(F.row_number().over(by_row), total, tiles)))


def exact_percentiles(df: DataFrame, group: Sequence[str], value: str, probs: Sequence[tuple[str, int, int]],
                      count: str = "rows") -> DataFrame:
    """Nearest-rank percentiles per group: for ``(name, a, b)`` the smallest
    value ``v`` such that at least ``a / b`` of the group's values are ``<= v``.

    The rows are numbered once in (group, value) order with ``global_index``;
    a group's first index comes from a grouped minimum, and the wanted rank
    ``ceil(a n / b)`` picks one row by an equi-join on the unique index.  No
    group is ever gathered into one task, however large it is.
    """
    order = [F.col(g).asc_nulls_first() for g in group] + [F.col(value).asc()]
    indexed = global_index(df.select(*group, value), order, "_i")
    bounds = indexed.groupBy(*group).agg(F.min("_i").alias("_first"), F.count(F.lit(1)).alias(count))
    out = bounds
    for name, a, b in probs:
        wanted = bounds.select((F.col("_first") - 1 + F.call_function(
            "div", F.col(count) * a + (b - 1), F.lit(b))).alias("_i"))
        picked = (indexed.join(wanted, "_i").select(*[F.col(g).alias(f"_g{k}") for k, g in enumerate(group)],
                                                    F.col(value).alias(name)))
        cond = [F.col(g).eqNullSafe(F.col(f"_g{k}")) for k, g in enumerate(group)]
        out = out.join(picked, cond, "left").drop(*[f"_g{k}" for k in range(len(group))])
    return out.drop("_first")
