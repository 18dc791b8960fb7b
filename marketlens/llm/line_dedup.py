"""Lines that repeat across documents, found with two Bloom filters.

One filter holds the hashes of lines seen in some document, the other those
seen in a second one.  Tasks send the few bits that their lines set, the
second filter is merged from them bit by bit, and only lines that it knows
are shuffled: they are compared exactly, and the first document that holds a
line keeps it.  A filter has a fixed size, so a corpus of any size broadcasts
the same; the more lines it holds, the more lines are compared in vain, and
the result stays exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import written

BITS = 1 << 28  # usual size of a filter, 32 MB
SEGMENT = 1 << 16  # bits that are merged together
HELD = 1 << 21  # lines whose bits a task holds before it sends them
SLICE = 500  # documents whose rows leave a task together
WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"
NO_ID = 2**63 - 1


def line_key(line: bytes, shortest: int) -> bytes | None:
    """The line without white space around it, A-Z in lower case; None if it has fewer than ``shortest`` characters."""
    key = line.strip(WHITE).lower()
    return key if len(key) >= shortest and (len(key) >= 4 * shortest or len(key.decode()) >= shortest) else None


def places(keys: list[bytes], size: int) -> np.ndarray:
    """The two bits of every key in a filter of ``size`` bits, one row each."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    return np.stack([hashes % np.uint64(size), (hashes >> np.uint64(32)) % np.uint64(size)], 1).astype(np.int64)


def twice_seen(docs: DataFrame, shortest: int, size: int) -> DataFrame:
    """The filter of lines seen in two rows of ``docs``, as ``segment`` and its packed, compressed ``bits``."""

    def segments(once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
        rows = np.union1d(once // SEGMENT, twice // SEGMENT)
        cut = lambda bits: [part.tobytes() for part in np.split((bits % SEGMENT).astype("<u2"), np.searchsorted(bits // SEGMENT, rows[1:]))]
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(cut(once), pa.binary()), pa.array(cut(twice), pa.binary())], ["segment", "once", "twice"])

    def sight(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []

        def bits() -> pa.RecordBatch:
            found, count = np.unique(places(held, size), return_counts=True)
            held.clear()
            return segments(found, found[count > 1])

        for batch in batches:
            for text in batch.column("text"):
                lines = (text.as_py() or "").encode().split(b"\n")
                held.extend({k for k in (line_key(line, shortest) for line in lines) if k is not None})
                if len(held) >= HELD:
                    yield bits()
        if held:
            yield bits()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments arrive in order; a bit set in two rows was seen twice."""
        now, once, twice = None, np.zeros(SEGMENT, bool), np.zeros(SEGMENT, bool)

        def done() -> Iterator[pa.RecordBatch]:
            if twice.any():
                yield pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([zlib.compress(np.packbits(twice), 1)], pa.binary())], ["segment", "bits"])

        for batch in batches:
            for segment, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                if segment != now:
                    yield from done()
                    now = segment
                    once[:] = twice[:] = False
                a = np.frombuffer(a, "<u2")
                twice[a[once[a]]] = True
                twice[np.frombuffer(b, "<u2")] = True
                once[a] = True
        yield from done()

    sent = docs.select("text").mapInArrow(sight, "segment int, once binary, twice binary")
    return sent.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment int, bits binary")


def drop_repeated_lines(docs: DataFrame, shortest: int = 10, size: int = BITS) -> DataFrame:
    """Every row's ``doc_id``, its ``text`` without repeated lines, ``n_lines`` before and ``n_dropped``.

    Lines are compared without white space around them and with A-Z in lower
    case.  Of lines with at least ``shortest`` characters that stand in two
    documents, only those of the smallest ``doc_id`` stay, repeats inside it
    included.  A null or empty text is one empty line.  Rows with one
    ``doc_id`` are one document; rows without an id are one too, the last.
    Other columns are ignored, and an empty table gives an empty one.  ``size``
    is the number of bits in a filter, a multiple of ``SEGMENT``.
    """
    parts = twice_seen(docs, shortest, size).collect()  # at most the size of a filter
    known = docs.sparkSession.sparkContext.broadcast([(r.segment, bytes(r.bits)) for r in parts])

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with the keys and numbers of the lines that the filter knows."""
        table = np.zeros(size // 8, np.uint8)
        for segment, bits in known.value:
            table[segment * SEGMENT // 8:(segment + 1) * SEGMENT // 8] = np.frombuffer(zlib.decompress(bits), np.uint8)
        for batch in (whole.slice(at, SLICE) for whole in batches for at in range(0, len(whole), SLICE)):
            keys, sizes, n_lines = [], [], []
            for text in batch.column("text"):
                lines = (text.as_py() or "").encode().split(b"\n")
                n_lines.append(len(lines))
                own = [(k, i) for i, k in enumerate(line_key(line, shortest) for line in lines) if k is not None]
                keys.extend(own)
                sizes.append(len(own))
            at = places([k for k, _ in keys], size)
            seen = (table[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(1)
            home = np.repeat(np.arange(len(sizes)), sizes)[seen]
            edges = pa.array(np.searchsorted(home, np.arange(len(sizes) + 1)), pa.int32())
            hits = [keys[i] for i in np.flatnonzero(seen)]
            lists = [pa.ListArray.from_arrays(edges, pa.array([h[c] for h in hits], kind)) for c, kind in enumerate((pa.binary(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), batch.column("text"), pa.array(n_lines, pa.int64()), *lists], ["row", "doc_id", "text", "n_lines", "keys", "lines"])

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, SLICE) for whole in batches for at in range(0, len(whole), SLICE)):
            texts, dropped = [], []
            for text, gone in zip(batch.column("text"), batch.column("gone").to_pylist()):
                gone = set(gone or ())
                dropped.append(len(gone))
                texts.append("\n".join(line for i, line in enumerate(text.as_py().split("\n")) if i not in gone) if gone else text.as_py())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("n_lines"), pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = written(rows.mapInArrow(suspect, "row long, doc_id long, text string, n_lines long, keys array<binary>, lines array<int>"), "suspected_lines")
    suspected = F.size("keys") > 0
    lines = (rows.where(suspected).select("row", F.coalesce("doc_id", F.lit(NO_ID)).alias("holder"), F.inline(F.arrays_zip("keys", "lines")))
             .withColumnsRenamed({"keys": "key", "lines": "line"}))
    repeated = lines.groupBy("key").agg(F.min("holder").alias("first"), F.max("holder").alias("last")).where(F.col("first") < F.col("last"))
    repeated = written(repeated, "repeated_lines")  # so that the join can deal out the rows of a very common line
    gone = lines.join(repeated, "key").where(F.col("holder") > F.col("first")).groupBy("row").agg(F.collect_list("line").alias("gone"))
    changed = rows.where(suspected).select("row", "doc_id", "text", "n_lines").join(gone, "row", "left").drop("row")
    columns = "doc_id long, text string, n_lines long, n_dropped long"
    return rows.where(~suspected).select("doc_id", "text", "n_lines", F.lit(0).cast("long").alias("n_dropped")).union(changed.mapInArrow(rebuild, columns))
