"""Mixing sources to target weights when documents can belong to several sources.

Documents with the same set of sources are interchangeable, so the flow from
documents to sources is solved on these sets alone.  Repeating documents
costs more with every further share of a copy; the cheapest flow that fills
the quotas therefore spreads repetition evenly.  Which documents fill a set's
share is decided by a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
SPARE = 4  # documents of each magnitude to choose from when a share is filled up
BUCKETS = 1 << 16


def quotas(sizes: dict[str | None, int], weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Target of every source: ``share`` times all sizes, split by weight.

    Sources take the weights in code-point order, null last, repeating.  No
    target exceeds ``most`` times its source's size; what is cut goes to the
    others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        for s in full or open_:
            out[s] = most * sizes[s] if full else unit * weight[s]
        if not full:
            break
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def route(sizes: dict[str, int], members: dict[str, list], targets: dict[str | None, float], copies: int = 2, steps: int = 8) -> dict[str, float]:
    """Words to take from each set of documents by the cheapest flow that fills the targets.

    ``sizes`` and ``members`` give each set's words and sources.  Capacity
    opens in ``steps`` layers for each copy, the cheapest first, and every
    layer is filled along augmenting paths, which may hand a source's words
    over to another set.
    """
    need, flow, taken = dict(targets), {}, dict.fromkeys(sizes, 0.0)
    inside: dict = {}
    for p, own in members.items():
        for s in own:
            inside.setdefault(s, []).append(p)
    for _ in range(copies * steps):
        for p in sorted(sizes):
            supply = sizes[p] / steps
            while supply > 1e-6:
                came: dict = {("set", p): None}
                queue, end = deque([("set", p)]), None
                while queue and end is None:
                    kind, node = at = queue.popleft()
                    if kind == "set":
                        onward = [("source", s) for s in members[node]]
                    elif need[node] > 1e-6:
                        end = at
                        break
                    else:
                        onward = [("set", q) for q in inside[node] if flow.get((q, node), 0) > 1e-6]
                    for x in onward:
                        if x not in came:
                            came[x] = at
                            queue.append(x)
                if end is None:
                    break
                path = [end]
                while came[path[-1]]:
                    path.append(came[path[-1]])
                path.reverse()
                given_back = [flow[path[i + 1][1], path[i][1]] for i in range(1, len(path) - 1, 2)]
                amount = min([supply, need[end[1]], *given_back])
                for i in range(0, len(path) - 1, 2):
                    flow[path[i][1], path[i + 1][1]] = flow.get((path[i][1], path[i + 1][1]), 0) + amount
                for i in range(1, len(path) - 1, 2):
                    flow[path[i + 1][1], path[i][1]] -= amount
                need[end[1]] -= amount
                taken[p] += amount
                supply -= amount
    return taken


def measured(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``sources`` and ``size`` (words, 0 for null) of every row, for documents with one ``source``."""
    return docs.select("doc_id", F.array("source").alias("sources"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *more)


def fill(parts: dict[int, int], room: float) -> tuple[int | None, float]:
    """The first part, in order, that no longer fits into ``room`` (none if all do), and the room left before it."""
    for part in sorted(parts):
        if parts[part] > room:
            return part, room
        room -= parts[part]
    return None, room


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, copies: int = 2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """How often to take each document, and the sources' targets.

    ``docs`` has ``doc_id``, ``sources`` (an array; null is a source like any
    other, also in place of the array) and ``size``.  Returns its rows with
    ``copies`` (0 to the given limit), and a table of ``source``,
    ``source_size`` and ``target``.

    The documents of a set of sources are dealt into 65,536 buckets by the
    seeded hash of their id.  Whole buckets are taken up to the set's share,
    then further documents that fit into what is left of it.  The last bucket
    is found in two steps, first among 256 runs of buckets and then within
    one, so 256 sums for each set are all that reaches the driver.  Rows with
    the same id are taken alike, and documents without words follow their
    bucket.
    """
    spark = docs.sparkSession
    sources = F.coalesce("sources", F.array(F.lit(None).cast("string")))
    draw = F.xxhash64("doc_id", F.lit(seed))
    rows = written(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.to_json(sources, {"ignoreNullFields": "false"}).alias("members"),
                               draw.alias("draw"), F.pmod(draw, F.lit(BUCKETS)).cast("int").alias("bucket")), "mix_documents")
    size, run = F.col("doc.size"), F.shiftright("bucket", 8)
    members, runs = {}, {}
    for r in rows.groupBy("members", F.col("doc.sources").alias("sources"), run.alias("run")).agg(F.sum(size).alias("size")).collect():
        members[r.members] = [None] if r.sources is None else sorted(set(r.sources), key=lambda s: (s is None, s or ""))
        own = runs.setdefault(r.members, {})
        own[r.run] = own.get(r.run, 0) + (r.size or 0)
    words = {m: sum(own.values()) for m, own in runs.items()}
    sizes: dict = {}
    for m, own in members.items():
        for s in own:
            sizes[s] = sizes.get(s, 0) + words[m]
    targets = quotas(sizes, weights, share * sum(words.values()) / (sum(sizes.values()) or 1), copies)
    taken = route(words, members, targets, copies)

    whole = {m: min(copies, int((taken[m] + 0.5) // n)) if n else 1 for m, n in words.items()}
    rest = {m: max(0.0, taken[m] - whole[m] * n) if whole[m] < copies else 0.0 for m, n in words.items()}
    edge = {m: fill(runs[m], rest[m]) if rest[m] else (0, 0.0) for m in words}
    split = spark.createDataFrame([(m, at) for m, (at, _) in edge.items() if rest[m] and at is not None], "members string, run int")
    buckets: dict = {}
    for r in rows.withColumn("run", run).join(F.broadcast(split), ["members", "run"]).groupBy("members", "bucket").agg(F.sum(size).alias("size")).collect():
        buckets.setdefault(r.members, {})[r.bucket] = r.size or 0
    for m, own in buckets.items():
        edge[m] = fill(own, edge[m][1])
    # buckets before "until" are taken once more, which leaves "open" words to further documents
    plan = F.broadcast(spark.createDataFrame([(m, whole[m], BUCKETS if until is None else until, float(open_)) for m, (until, open_) in edge.items()],
                                             "members string, whole int, until int, open double"))
    planned = rows.join(plan, "members")
    # a few documents of every magnitude: the largest that still fit are added, then one is exchanged for another so as to come closest
    used = F.col("bucket") < F.col("until")
    pool = (planned.where((F.col("open") > 0) & (size > 0))
            .groupBy("members", "open", used.alias("used"), F.floor(F.log2(size)).alias("magnitude"), F.pmod("draw", F.lit(SPARE)).alias("deal")).agg(F.min(F.struct("draw", size.alias("size"))).alias("one"))
            .groupBy("members", "open").agg(*[F.sort_array(F.collect_list(F.when(which, F.struct("one.size", "one.draw"))), asc=False).alias(name) for name, which in (("spare", ~F.col("used")), ("taken", F.col("used")))]))
    start = F.struct(F.col("open").alias("left"), F.array().cast("array<long>").alias("draws"))
    pool = pool.withColumn("fitted", F.aggregate("spare", start, lambda so_far, one: F.when(one["size"] <= so_far["left"], F.struct(
        (so_far["left"] - one["size"]).alias("left"), F.concat(so_far["draws"], F.array(one["draw"])).alias("draws"))).otherwise(so_far)))
    none = F.array(F.struct(F.lit(0).cast("long").alias("size"), F.lit(None).cast("long").alias("draw")))
    added = F.concat(F.filter("spare", lambda one: ~F.array_contains("fitted.draws", one["draw"])), none)
    swaps = F.flatten(F.transform(added, lambda x: F.transform(F.concat("taken", none), lambda y: F.struct(
        F.abs(F.col("fitted.left") - x["size"] + y["size"]).alias("off"), x["draw"].alias("more"), y["draw"].alias("less")))))
    more = (pool.withColumn("best", F.array_min(swaps))
            .select("members", F.array_compact(F.concat("fitted.draws", F.array("best.more"))).alias("extra"), "best.less"))
    again = (used & ~F.coalesce(F.col("draw") == F.col("less"), F.lit(False))) | F.coalesce(F.array_contains("extra", F.col("draw")), F.lit(False))
    table = spark.createDataFrame([(s, sizes[s], float(targets[s])) for s in sizes], "source string, source_size long, target double")
    return planned.join(F.broadcast(more), "members", "left").select("doc.*", (F.col("whole") + again.cast("int")).alias("copies")), table
