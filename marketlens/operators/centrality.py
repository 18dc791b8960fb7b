"""PageRank of items that are linked by sharing groups, without listing pairs.

Two items are linked with the number of groups that hold both as weight.  An
item hands each group it is in the same part of its score, so a group only
needs the sum of these parts: an iteration is linear in the memberships,
however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.workspace import shared_folder


def shared_group_rank(members: DataFrame, group: str, item: str, *, damping: float = 0.85, precision: float = 1e-5) -> DataFrame:
    """``item`` and its PageRank ``score``, each within the share ``precision`` of the exact solution.

    ``members`` has distinct rows of ``group`` and ``item``.  Items that share
    no group hand their score to all items evenly, which fixes their common
    score in advance; the others are solved for by Chebyshev's iteration.
    Links are mutual, so the eigenvalues are real, and the error shrinks to
    0.56 of itself in each iteration where plain PageRank reaches 0.85.  The
    scores add up to 1.

    The iteration ends when no score changes by more than ``precision`` times
    the score of an unlinked item.  Every score is a sum of such parts passed
    along links, so none is off by a larger share.
    """
    shared_folder(members.sparkSession)
    sizes = members.groupBy(group).agg((F.count(F.lit(1)) - 1).alias("others")).where("others > 0")
    links = members.join(sizes, group).select(F.col(group).alias("g"), F.col(item).alias("i"), "others").checkpoint()
    weights = links.groupBy("i").agg(F.sum("others").cast("double").alias("weight")).checkpoint()
    items = members.select(F.col(item).alias("i")).distinct()
    total = items.count()
    linked, weight = weights.agg(F.count(F.lit(1)), F.sum("weight")).first()
    if not total:
        return items.select(F.col("i").alias(item), F.lit(0.0).alias("score"))
    alone = (1 - damping) / total / (1 - damping * (total - linked) / total)
    if not linked:
        return items.select(F.col("i").alias(item), F.lit(alone).alias("score"))

    passed_on = damping * linked * alone / (1 - damping)
    state = weights.select("i", "weight", (F.lit(alone) + F.col("weight") * (passed_on / weight)).alias("score"), F.lit(0.0).alias("before"))
    step = 1.0
    while True:
        part = links.join(state.select("i", (F.col("score") / F.col("weight")).alias("part")), "i").select("g", "i", "part")
        sums = part.groupBy("g").agg(F.sum("part").alias("whole"))
        received = part.join(sums, "g").groupBy("i").agg(F.sum(F.col("whole") - F.col("part")).alias("received"))
        following = F.lit(alone) + damping * F.col("received")
        state = (state.join(received, "i")
                 .select("i", "weight", (step * (following - F.col("before")) + F.col("before")).alias("score"), F.col("score").alias("before"),
                         F.abs(following - F.col("score")).alias("change"))
                 .checkpoint())
        if state.agg(F.max("change")).first()[0] <= precision * alone:
            break
        step = 1 / (1 - damping ** 2 * step / (2 if step == 1.0 else 4))
    found = state.select("i", F.col("before").alias("score"))
    return items.join(found, "i", "left").select(F.col("i").alias(item), F.coalesce("score", F.lit(alone)).alias("score"))
