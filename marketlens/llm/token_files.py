"""Token ids of a corpus in fixed-width, bit-packed blocks.

Layout of a written folder:

* ``blocks``: rows of whole documents in ascending id order.  ``payload``
  holds their token ids at ``bits`` bits each, lowest bit first; ``start`` is
  the position of the block's first id within its part; ``doc_ids`` and
  ``lengths`` list the documents.
* ``parts``: the position of each part's first id in the whole corpus.

All ids have one width, so any id or document can be cut out of its block by
arithmetic, and a block unpacks in one numpy call.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.merging import ragged, split_words, word_encoder

BLOCK_IDS = 1 << 18

BLOCKS = "part int, start long, n_ids long, bits int, doc_ids array<long>, lengths array<long>, payload binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids' lowest ``bits`` bits, one after another."""
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(raw, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of a packed block, as little-endian unsigned 32-bit integers."""
    first = start * bits // 8
    raw = np.frombuffer(payload, np.uint8)[first:((start + count) * bits + 7) // 8]
    skip = start * bits - first * 8
    flat = np.unpackbits(raw, bitorder="little")[skip:skip + count * bits].reshape(count, bits)
    return np.packbits(np.pad(flat, ((0, 0), (0, 32 - bits))), axis=1, bitorder="little").view("<u4").ravel()


def write_token_files(docs: DataFrame, vocabulary_json: str, end_id: int, path: str) -> None:
    """Encode ``text`` of every row, append ``end_id`` and write the ids under ``path`` in ``doc_id`` order.

    A null or empty text is written as the end id alone.  Rows without a
    ``doc_id`` come first; rows that share one are ordered by text.  Other
    columns are ignored.  Documents are sorted by a range shuffle, never in
    one task, and a block holds whole documents, so a document longer than
    the block size has a block to itself.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary_json)
        bits = max(encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id, 1).bit_length()
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            codes, numbers, words = split_words(batch.column("text"))
            ids, tokens = encoder.encode([*words])
            # the end id is one more "word" after each document's own
            places = np.cumsum(numbers)
            codes = np.insert(codes, places, len(words))
            ids, tokens = np.append(ids, end_id).astype(np.uint32), np.append(tokens, 1)
            firsts = np.cumsum(tokens) - tokens
            upto = np.concatenate([[0], np.cumsum(tokens[codes])])
            ends = places + np.arange(1, len(places) + 1)
            lengths = np.diff(upto[ends], prepend=0)
            doc_ids = batch.column("doc_id")
            a = 0
            while a < len(lengths):
                before = upto[ends[a - 1]] if a else 0
                b = max(a + 1, int(np.searchsorted(upto[ends], before + BLOCK_IDS, "right")))
                own = codes[ends[a - 1] if a else 0:ends[b - 1]]
                block = ids[ragged(tokens[own], firsts[own])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([len(block)], pa.int64()), pa.array([bits], pa.int32()),
                     pa.array([doc_ids[a:b].to_pylist()], pa.list_(pa.int64())), pa.array([lengths[a:b]], pa.list_(pa.int64())), pa.array([pack(block, bits)], pa.binary())],
                    ["part", "start", "n_ids", "bits", "doc_ids", "lengths", "payload"])
                start += len(block)
                a = b

    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks")
    # one row for each writing task
    sizes = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id")).coalesce(1).write.parquet(f"{path}/parts")


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with ``start`` counted from the first id of the corpus."""
    parts = spark.read.schema("part int, first_id long").parquet(f"{path}/parts")
    return (spark.read.schema(BLOCKS).parquet(f"{path}/blocks").join(F.broadcast(parts), "part")
            .withColumn("start", F.col("start") + F.col("first_id")).drop("part", "first_id"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` (little-endian unsigned 32-bit) of every written document."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["payload"], row["bits"], 0, row["n_ids"])
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                raw = [ids[e - n:e].tobytes() for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(raw, pa.binary())], ["doc_id", "start", "ids"])

    return _blocks(spark, path).mapInArrow(split, "doc_id long, start long, ids binary")


def read_range(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """The ids at positions ``start`` to ``start + count - 1`` of the corpus; opens only the blocks that hold them."""
    held = _blocks(spark, path).where((F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start))
    out = []
    for row in held.select("start", "n_ids", "bits", "payload").orderBy("start").toLocalIterator():
        a, b = max(start, row.start), min(start + count, row.start + row.n_ids)
        out.append(unpack(bytes(row.payload), row.bits, a - row.start, b - a))
    return np.concatenate(out) if out else np.empty(0, np.uint32)
