"""As-of join: each row with the last event of its key at or before its own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import global_index

RUN_BITS = 16  # rows are carried forward in runs of 2 ** RUN_BITS


def as_of_join(rows: DataFrame, events: DataFrame, key: str, at: str, order: Sequence[str], carry: Sequence[str],
               run_bits: int = RUN_BITS) -> DataFrame:
    """``rows`` with the ``carry`` columns of the key's last event whose ``order[0]`` is at or before ``at``.

    Events of equal time follow each other by the rest of ``order``.  Rows
    whose key has no such event get NULLs.  Rows and events are numbered
    together in the order of key and time, the last event is carried forward
    inside runs of bounded length, and each run passes its last event on to
    the next.  So a key that holds a large share of all rows is spread over
    many tasks.
    """
    event = F.struct(F.col(key), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *carry)
    both = (events.select(F.col(key).alias("_key"), F.col(order[0]).alias("_at"), F.lit(0).alias("_side"), event.alias("_event"))
            .unionByName(rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_side"), F.struct(*rows.columns).alias("_row")), allowMissingColumns=True))
    numbered = global_index(both, ["_key", "_at", "_side", "_event"], "_i").withColumn("_run", F.shiftright("_i", run_bits))
    inside = Window.partitionBy("_run").orderBy("_i")
    ends = numbered.where("_side = 0").groupBy("_run").agg(F.max_by("_event", "_i").alias("_end"))
    runs = numbered.select("_run").distinct().join(ends, "_run", "left")
    before = runs.select("_run", F.last("_end", ignorenulls=True).over(Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    found = (numbered.withColumn("_last", F.last("_event", ignorenulls=True).over(inside)).where("_side = 1").join(before, "_run")
             .withColumn("_last", F.coalesce("_last", "_before")))
    return found.select("_row.*", *[F.when(F.col(f"_last.{key}") == F.col("_key"), F.col(f"_last.{c}")).alias(c) for c in carry])
