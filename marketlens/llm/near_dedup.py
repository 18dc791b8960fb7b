"""SimHash fingerprints and their near-duplicates, found by ball hashing.

Two fingerprints within a distance of 2r bits have a variant in common that
differs from each by r bits at most.  Every fingerprint therefore emits all
its variants within half the distance, and fingerprints that meet in a
variant are linked.  A variant is shuffled by its leading bits only: a
fingerprint goes once to every group that some variant of it belongs to, and
the group fills in the variants' other bits.  That is the same set of
variants with a small part of the rows.

All fingerprints that meet in a variant are linked to one of them rather than
to each other, so a large group of near copies yields no more links than
members and variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import written
from marketlens.operators.graph import connected_components

SEED = 42
VARIANTS = 1 << 21  # variants compared at once
GROUP = 512  # fingerprints that share their leading bits, on average
CROWD = 4  # a group so many times larger than usual is dealt out by further bits
STEP = 6  # so many bits at a time


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the shingles' XXH64: a bit is set if more than half of them set it; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist())), np.uint64, n)
    ones = sum(np.unpackbits(hashes[i:i + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64) for i in range(0, n, 65_536))
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of ``text``, as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.encode(), shingle) for t in (x.as_py() or "" for x in batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


@lru_cache(maxsize=None)
def masks(bits: range, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All ways to flip up to ``most`` of the given bits, and how many each flips."""
    found = [(sum(1 << b for b in own), n) for n in range(most + 1) for own in combinations(bits, n)]
    return np.array([m for m, _ in found], np.uint64), np.array([n for _, n in found], np.int64)


def meetings(prints: np.ndarray, flipped: np.ndarray, low_bits: int, distance: int) -> np.ndarray:
    """Pairs of positions in ``prints`` that link all fingerprints with a common variant.

    ``flipped`` counts the leading bits already changed.  With an odd
    distance only one side may go the longer way to the meeting point, so
    links start from a fingerprint that came the shorter way.  A group with
    very many variants is split by their next bit.
    """
    far, near = (distance + 1) // 2, distance // 2
    flips, cost = masks(range(low_bits), far)
    if low_bits > 1 and np.bincount(flipped, minlength=far + 1) @ [(cost <= far - n).sum() for n in range(far + 1)] > VARIANTS:
        found, bit = [], prints >> np.uint64(low_bits - 1) & np.uint64(1)
        for side in (0, 1):
            spent = flipped + (bit != side)
            own = np.flatnonzero(spent <= far)
            found.append(own[_forest(meetings(prints[own], spent[own], low_bits - 1, distance), len(own))])
        return np.unique(np.concatenate(found), axis=0)
    low = np.uint64((1 << low_bits) - 1)
    variants, owners, costs = [], [], []
    for spent in range(far + 1):
        own, usable = np.flatnonzero(flipped == spent), cost <= far - spent
        variants.append(((prints[own] & low)[:, None] ^ flips[usable]).ravel())
        owners.append(np.repeat(own, usable.sum()))
        costs.append(np.tile(cost[usable] + spent, len(own)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    ordered = np.sort(variant)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return np.empty((0, 2), np.int64)
    hit = shared[np.minimum(np.searchsorted(shared, variant), len(shared) - 1)] == variant
    variant, owner, late = variant[hit], owner[hit], np.concatenate(costs)[hit] > near
    order = np.lexsort((prints[owner], late, variant))
    variant, owner, late = variant[order], owner[order], late[order]
    first = np.diff(variant, prepend=variant[0] ^ np.uint64(1)) != 0
    centre = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    pairs = np.stack([owner[centre], owner], 1)[~first & ~late[centre]]
    pairs = np.unique(pairs, axis=0)
    return pairs[np.bitwise_count(prints[pairs[:, 0]] ^ prints[pairs[:, 1]]) <= distance]


def _spanning(pairs: np.ndarray, size: int) -> np.ndarray:
    """Each position linked to the smallest position that the pairs connect it with."""
    label = np.arange(size)
    while True:
        before = label.copy()
        low = np.minimum(label[pairs[:, 0]], label[pairs[:, 1]])
        np.minimum.at(label, pairs[:, 0], low)
        np.minimum.at(label, pairs[:, 1], low)
        label = label[label]
        if (label == before).all():
            break
    other = np.flatnonzero(label != np.arange(size))
    return np.stack([label[other], other], 1)


def _forest(pairs: np.ndarray, size: int) -> np.ndarray:
    """Those of the pairs that suffice to connect what all of them connect, fewer than ``size``."""
    label, left, kept = np.arange(size), np.arange(len(pairs)), []
    while True:
        ends = label[pairs[left]]
        apart = ends[:, 0] != ends[:, 1]
        left, ends = left[apart], ends[apart]
        if not len(left):
            return pairs[np.concatenate([*kept, left])]
        # every part takes its first pair that leads out of it
        first = np.full(size, len(pairs))
        np.minimum.at(first, ends.ravel(), np.repeat(left, 2))
        kept.append(np.unique(first[first < len(pairs)]))
        joined, merged = _spanning(label[pairs[kept[-1]]], size), np.arange(size)
        merged[joined[:, 1]] = joined[:, 0]
        label = merged[label]


def _flipped(prints: DataFrame, lead: int, bits: int, distance: int) -> DataFrame:
    """The rows with every way to flip some of the ``bits`` after the first ``lead``; ``cell`` takes these bits in."""
    far = (distance + 1) // 2
    ways = F.array(*(F.struct(F.lit(int(m)).cast("long").alias("mask"), F.lit(int(n)).alias("more")) for m, n in zip(*masks(range(bits), far))))
    own = F.shiftrightunsigned("fingerprint", 64 - lead - bits).bitwiseAND(F.lit((1 << bits) - 1))
    return (prints.select("cell", "fingerprint", "flipped", F.explode(ways).alias("way")).where(F.col("flipped") + F.col("way.more") <= far)
            .select(F.shiftleft("cell", bits).bitwiseOR(own.bitwiseXOR(F.col("way.mask"))).alias("cell"), "fingerprint", (F.col("flipped") + F.col("way.more")).alias("flipped")))


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints up to ``distance`` bits apart; ``prints`` are distinct."""
    lead = min(24, max(2, (prints.count() // GROUP).bit_length()))
    cells = _flipped(prints.select(F.lit(0).cast("long").alias("cell"), "fingerprint", F.lit(0).alias("flipped")), 0, lead, distance)
    most, found = CROWD * GROUP * len(masks(range(lead), (distance + 1) // 2)[0]), []
    while lead + STEP < 64:
        # a crowded cell is dealt out by its next bits, so that no task holds all of it
        crowded = written(cells.groupBy("cell").count().where(F.col("count") > most).select("cell"), "crowded_cells")
        if crowded.isEmpty():
            break
        found.append(_met(cells.join(crowded, "cell", "left_anti"), 64 - lead, distance))
        cells = written(_flipped(cells.join(crowded, "cell", "left_semi"), lead, STEP, distance), "crowded_fingerprints")
        lead += STEP
    return reduce(DataFrame.unionByName, [*found, _met(cells, 64 - lead, distance)]).distinct()


def _met(cells: DataFrame, low_bits: int, distance: int) -> DataFrame:
    """Links within each cell, whose fingerprints differ in their last ``low_bits`` bits."""

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        own = group["fingerprint"].to_numpy().view(np.uint64)
        pairs = _spanning(meetings(own, group["flipped"].to_numpy(), low_bits, distance), len(own))
        return pd.DataFrame({"a": own[pairs[:, 0]].view(np.int64), "b": own[pairs[:, 1]].view(np.int64)})

    return cells.groupBy("cell").applyInPandas(meet, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    A component holds all documents that links of at most ``distance``
    differing bits connect, and is named after its smallest ``doc_id``.
    Reads ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text has fingerprint 0 and links like any other; equal fingerprints always
    share a component, so repeated rows do.  Without any id in a component,
    its name is null.
    """
    docs = written(fingerprints(docs, shingle), "fingerprints")
    prints = written(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct_fingerprints")
    edges = written(links(prints.select("fingerprint"), distance), "fingerprint_links")
    linked = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    parts = connected_components(linked, edges).withColumnRenamed("node", "fingerprint")
    named = prints.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return docs.join(named.select("fingerprint", "component").join(names, "component"), "fingerprint").select("doc_id", "fingerprint", "component_id")
