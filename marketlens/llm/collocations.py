"""Phrases whose words belong together, counted exactly in tries of word ids.

Each task numbers the words it meets and keeps a shallow trie over them, with
hash tables of the words that follow.  Full tries are spilled as runs in the
order of their phrases, and the runs are summed by ranges of phrases, so a
common first word is cut into as many parts as it needs.  Only phrases of two
words are counted at first.  Those that are frequent burst: a second pass
gives them tables for a third and a fourth word, because a phrase is no more
frequent than any part of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import written

HELD = 1 << 20  # words that a trie takes before it is spilled
SLICE = 20_000  # phrases that leave a task together
BITS = 1 << 28  # of the filter of frequent pairs, 32 MB
BLOCK = 1 << 15  # bits in a row of Spark's bitmaps

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
GAP, END = 1, 2  # what parts words, and what ends a piece
KIND = np.zeros(256, np.uint8)
KIND[[*b"\t "]] = GAP
KIND[[*b".,;:!?\n\x0b\x0c\r"]] = END


def split(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of the texts, and the number of the piece and of the text that each stands in."""
    raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    kind = KIND[raw]
    inside = np.concatenate([[False], kind == 0, [False]])
    start, stop = (np.flatnonzero(np.diff(inside.astype(np.int8)) == way) for way in (1, -1))
    letters, edges = LOWER[raw[kind == 0]], np.concatenate([[0], np.cumsum(stop - start)])
    words = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(edges), pa.py_buffer(letters)])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return words, np.cumsum(kind == END)[start], np.searchsorted(ends, start, "right")


def pair_bits(left: np.ndarray, right: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """The filter's bit for a pair of words in a language, given their hashes."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15) ^ right) * np.uint64(0xC2B2AE3D27D4EB4F) + lang
    return ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0x165667B19E3779F9) >> np.uint64(36)).astype(np.int64)


def hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))


def children(parent: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The node of every word below its parent; one hash table serves all nodes of a level."""
    return pa.array(parent.astype(np.int64) << 32 | word).dictionary_encode().indices.to_numpy()


class Trie:
    """Counts the phrases of texts; ``burst`` is the filter of pairs that have tables for further words."""

    def __init__(self, burst: np.ndarray | None) -> None:
        self.burst = burst
        self.parts: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        self.size = self.pieces = 0

    def add(self, texts: list[bytes], langs: np.ndarray) -> None:
        words, piece, text = split(texts)
        self.parts.append((words, piece + self.pieces, langs[text]))
        self.size += len(words)
        self.pieces += int(piece[-1]) + 1 if len(piece) else 0

    def spill(self, langs: list[str]) -> Iterator[pa.RecordBatch]:
        """All phrases in order with their number ``n``; the trie is empty afterwards."""
        coded = pa.chunked_array([w for w, _, _ in self.parts], pa.large_string()).dictionary_encode().combine_chunks()
        piece, lang = (np.concatenate([p[i] for p in self.parts]) for i in (1, 2))
        self.parts, self.size = [], 0
        names, word = coded.dictionary, coded.indices.to_numpy()
        open_ = np.ones(len(word), bool)
        if self.burst is not None:
            own = hashes(names)[word]
            bit = pair_bits(own[:-1], own[1:], hashes(pa.array(langs))[lang[:-1]])
            open_[:-1] = self.burst[bit >> 3] >> (bit & 7).astype(np.uint8) & 1
        node = children(lang, word).copy()
        if self.burst is None:
            yield from self.run(names, word, lang, langs, np.arange(len(word)), node, 1)
        fits = np.ones(len(word), bool)
        for depth in (2,) if self.burst is None else (2, 3, 4):
            # the phrase one word shorter, its next pair, and the end of the piece
            last = depth - 1
            n = max(len(word) - last, 0)
            fits[n:] = False
            fits[:n] &= (piece[:n] == piece[last:]) & open_[last - 1:-1]
            at = np.flatnonzero(fits)
            node[at] = children(node[at], word[at + last])
            if self.burst is None or depth > 2:
                yield from self.run(names, word, lang, langs, at, node[at], depth)

    def run(self, names: pa.Array, word: np.ndarray, lang: np.ndarray, langs: list[str], at: np.ndarray, nodes: np.ndarray, depth: int) -> Iterator[pa.RecordBatch]:
        """The nodes of one depth as phrases, in order; ``at`` is where the phrase of each of ``nodes`` begins."""
        count = np.bincount(nodes)
        first = np.empty(len(count), np.int64)
        first[nodes] = at
        phrase = pc.binary_join_element_wise(*(names.take(pa.array(word[first + k])) for k in range(depth)), pa.scalar(" ", pa.large_string()))
        run = pa.table({"lang": pa.array(langs, pa.string()).take(pa.array(lang[first])), "phrase": phrase.cast(pa.string()), "n": pa.array(count)})
        yield from run.take(pc.sort_indices(run, [("lang", "ascending"), ("phrase", "ascending")])).combine_chunks().to_batches(SLICE)


def counted(docs: DataFrame, known: Broadcast | None) -> DataFrame:
    """Occurrences ``n`` of every phrase by ``lang``: of one and two words, or of three and four where ``known`` has their pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, langs = Trie(None if known is None else np.frombuffer(known.value, np.uint8)), {}
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, len(whole), 500)):
            trie.add([(t.as_py() or "").encode() for t in batch.column("text")], np.array([langs.setdefault(x, len(langs)) for x in batch.column("lang").to_pylist()]))
            if trie.size >= HELD:
                yield from trie.spill(list(langs))
        if trie.size:
            yield from trie.spill(list(langs))

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    runs = written(texts.mapInArrow(count, "lang string, phrase string, n long"), "phrase_runs")
    return runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).withColumn("words", F.size(F.split("phrase", " ")))


def pair_filter(pairs: DataFrame) -> bytes:
    """The bits of all pairs (``lang``, ``phrase``), packed."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = zip(*(p.split(" ") for p in batch.column("phrase").to_pylist())) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(pair_bits(hashes(pa.array(left, pa.string())), hashes(pa.array(right, pa.string())), hashes(batch.column("lang"))))], ["bit"])

    rows = (pairs.select("lang", "phrase").mapInArrow(bits, "bit long")
            .groupBy(F.shiftright("bit", 15).alias("block")).agg(F.bitmap_construct_agg(F.col("bit") % BLOCK).alias("bits")))
    table = np.zeros((BITS // BLOCK, BLOCK // 8), np.uint8)
    for row in rows.collect():  # at most the size of the filter
        table[row.block] = np.frombuffer(row.bits, np.uint8)
    return table.tobytes()


def collocations(docs: DataFrame, least: int = 30, longest_share: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of every language by how firmly their parts are bound.

    Texts are cut into pieces at ``.,;:!?`` and line ends and into words at
    spaces and tabs, A-Z in lower case.  A phrase that occurs ``a`` times,
    ``least`` at least, is scored 2000000 a / (l + r), rounded down, where
    its parts occur ``l`` and ``r`` times and the cut is the one with the
    lowest score, then the first.  Phrases that lie in a longer one which has
    ``longest_share`` percent of their occurrences are left out.  ``n`` counts all
    words of the language.  Rows without a language are ``und``; null and
    empty texts have no words; every repeated row counts.
    """
    short = counted(docs, None)
    short = written(short.where((F.col("n") >= least) | (F.col("words") == 1)), "phrases")
    totals = short.where("words = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = short.where(F.col("n") >= least)
    known = docs.sparkSession.sparkContext.broadcast(pair_filter(frequent.where("words = 2")))
    long = written(counted(docs, known).where(F.col("n") >= least), "phrases")
    phrases = frequent.unionByName(long)

    part = lambda start, length: F.array_join(F.slice(F.split("phrase", " "), start, length), " ")
    asked = phrases.where("words > 1")
    cuts = asked.select("lang", "phrase", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), F.col("n").alias("a"), "words")
    cuts = (cuts.withColumn("left", part(F.lit(1), F.col("k"))).withColumn("right", part(F.col("k") + 1, F.col("words") - F.col("k")))
            .join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    score = F.call_function("div", wide("a") * 2_000_000, wide("l") + wide("r"))
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "words", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = asked.where("words > 2").select("lang", "n", "words", F.split("phrase", " ").alias("w"))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda m: F.transform(F.sequence(F.lit(1), F.col("words") - m + 1), lambda i: F.array_join(F.slice("w", i, m), " "))))
    longer = inner.select("lang", "n", F.explode(spans).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * longest_share))

    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (best.join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), F.col("cut.score").cast("long").alias("score")))
