"""Exact de-duplication of arriving documents against immutable snapshots.

Every snapshot of known texts has static binary fuse filters, one for each
shard of its digests.  An arriving batch is first grouped within itself; its
distinct digests are then screened by the filters.  Only those that a filter
lets through are joined with the snapshot's digests, where all 32 bytes are
compared, so a filter's rare false alarm costs a lookup and changes nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import written

WHITE_SPACE = " \t\n\x0b\x0c\r"
SHARD_KEYS = 250_000


class FuseFilter:
    """Binary fuse filter (Graf and Lemire, 2022) over unsigned 64-bit keys, built and read with numpy.

    A key owns one cell in each of three neighbouring segments; the cells of
    a stored key combine by XOR to its 16-bit mark.
    """

    def __init__(self, seed: int, segment: int, span: int, cells: np.ndarray) -> None:
        self.seed, self.segment, self.span, self.cells = seed, segment, span, cells

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = keys ^ np.uint64(self.seed * 0x9E3779B97F4A7C15 % 2**64)
        for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        low = np.uint64(self.segment - 1)
        first = ((h >> np.uint64(32)) * np.uint64(self.span)) >> np.uint64(32)
        places = np.stack([first, (first + np.uint64(self.segment)) ^ ((h >> np.uint64(18)) & low), (first + np.uint64(2 * self.segment)) ^ (h & low)])
        return places.astype(np.int64), (h ^ (h >> np.uint64(32))).astype(np.uint16)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        segment = 1 << max(2, int(np.log(max(len(keys), 2)) / np.log(3.33) + 2.25))
        room = len(keys) * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(len(keys), 3)))
        span = max(1, int(np.ceil(room / segment)) - 2) * segment
        seed = 0
        while True:
            seed += 1
            self = cls(seed, segment, span, np.zeros(span + 2 * segment, np.uint16))
            places, marks = self._places(keys)
            order = self._peel(places)
            if order is not None:
                for own, cell in reversed(order):
                    self.cells[cell] = marks[own] ^ np.bitwise_xor.reduce(self.cells[places[:, own]], axis=0)
                return self

    def _peel(self, places: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Keys with a cell of their own, then those that get one once the former are gone, and so on."""
        n = places.shape[1]
        count = np.bincount(places.ravel(), minlength=len(self.cells))
        owners = np.zeros(len(self.cells), np.int64)
        np.add.at(owners, places.ravel(), np.tile(np.arange(n), 3))
        order, left, cells = [], n, np.flatnonzero(count == 1)
        while len(cells):
            own, first = np.unique(owners[cells], return_index=True)
            order.append((own, cells[first]))
            left -= len(own)
            touched = places[:, own].ravel()
            np.subtract.at(count, touched, 1)
            np.subtract.at(owners, touched, np.tile(own, 3))
            touched = np.unique(touched)
            cells = touched[count[touched] == 1]
        return order if left == 0 else None

    def __contains__(self, key: int) -> bool:
        return bool(self.contains(np.array([key], np.uint64))[0])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        places, marks = self._places(keys)
        return np.bitwise_xor.reduce(self.cells[places], axis=0) == marks


def _keys(digests: pd.Series) -> np.ndarray:
    """The first eight bytes of each 32-byte digest."""
    return np.frombuffer(b"".join(digests), "<u8")[::4].astype(np.uint64)


def build_filters(snapshot: DataFrame, shards: int) -> DataFrame:
    """One filter for each shard of the snapshot's digests."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(_keys(group["digest"]))
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "seed": made.seed, "segment": made.segment, "span": made.span, "cells": [made.cells.tobytes()]})

    return _sharded(snapshot, shards).select("shard", "digest").groupBy("shard").applyInPandas(build, "shard int, seed int, segment int, span long, cells binary")


def _sharded(classes: DataFrame, shards: int) -> DataFrame:
    return classes.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))


def screen(arrived: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """``arrived`` (one row per digest) with ``known``: false if the snapshot surely lacks the digest."""
    columns = arrived.columns

    def look_up(group: pd.DataFrame, filter_: pd.DataFrame) -> pd.DataFrame:
        out = group[columns].copy()
        out["known"] = False
        if len(filter_) and len(group):
            row = filter_.iloc[0]
            made = FuseFilter(int(row.seed), int(row.segment), int(row.span), np.frombuffer(row.cells, np.uint16))
            out["known"] = made.contains(_keys(group["digest"]))
        return out

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in arrived.schema) + ", known boolean"
    return _sharded(arrived, shards).groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(look_up, schema)


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the digest of the text without white space, and the text's length in code points."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"), F.length(text).alias("n_points"))


def group_equal(docs: DataFrame) -> DataFrame:
    """One row per digest: its number of documents and the one that stays (longest, then smallest id)."""
    return docs.groupBy("digest").agg(F.count(F.lit(1)).alias("size"), F.max(F.struct("n_points", (-F.col("doc_id")).alias("minus_id"))).alias("best"))


def merge_arrival(snapshot: DataFrame, arrived: DataFrame) -> DataFrame:
    """The classes of equal texts after ``arrived`` joins ``snapshot``; both have one row per digest."""
    shards = snapshot.count() // SHARD_KEYS + 1
    screened = written(screen(arrived, build_filters(snapshot, shards), shards), "screened_digests")
    asked = screened.where("known").select("digest", F.col("size").alias("more"), F.col("best").alias("rival"))
    met = snapshot.join(asked, "digest", "full_outer").select(
        "digest", (F.coalesce("size", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("size"), F.greatest("best", "rival").alias("best"))
    return met.unionByName(screened.where("not known").drop("known"))


def deduplicate(docs: DataFrame, arrivals: int = 2) -> DataFrame:
    """Classes of documents whose texts are equal without white space.

    Returns one row per document: ``doc_id``, ``keep_id`` (the member that
    stays), ``group_size``, ``kept`` and ``digest``.  The documents come in as
    ``arrivals`` batches, each merged with the snapshot of those before.
    Reads ``doc_id`` and ``text`` only; a null text equals an empty one.  Rows
    that repeat both id and text are one document.  A document without an id
    stays only if its class has no other member of its length.
    """
    rows = written(text_digests(docs).dropDuplicates(["doc_id", "digest", "n_points"]), "text_digests")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(arrivals))
    classes = written(group_equal(rows.where(batch == 0)), "digest_snapshot")
    for i in range(1, arrivals):
        classes = written(merge_arrival(classes, group_equal(rows.where(batch == i))), "digest_snapshot")
    keep = -F.col("best.minus_id")
    return rows.join(classes, "digest").select("doc_id", keep.alias("keep_id"), F.col("size").alias("group_size"), keep.eqNullSafe(F.col("doc_id")).alias("kept"), "digest")
