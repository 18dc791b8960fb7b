"""Byte-level BPE through a table of distinct words.

Texts are cut where white space follows a word, which no token crosses.
Every block of documents sends its distinct words, dealt by spelling, to the
tasks that encode them, so each word of the corpus is encoded once.  The ids
come back to the block and take their places in its documents.  Decoding
looks every id up in the id-to-piece table, whose size is that of the
vocabulary, and joins the pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.merging import byte_alphabet, ragged

BLOCK = 16 << 20  # bytes of text after which documents no longer share a list of distinct words
CALL = 2000  # words that the tokenizer encodes at once
PREFIX = 12  # bytes of a word that decide, with its length, where it is encoded
SLICE = 500  # documents whose text is cut or joined at once
ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
WIDE_SPACE = np.array([int.from_bytes(c.encode()) for c in "\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"])


def cut(texts: pa.Array) -> tuple[np.ndarray, pa.StringArray]:
    """All texts as words that keep the white space before them, and each text's number of words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:ends[-1]]
    space = ASCII_SPACE[raw]
    start = np.zeros(len(raw) + 1, bool)
    start[1:-1] = space[1:] & ~space[:-1]
    # no cut after other white space, which is part of the same run
    after = np.flatnonzero(start)
    after = after[raw[after - 1] >= 128]
    code = raw[after - 1].astype(np.int64) | raw[after - 2].astype(np.int64) << 8
    start[after[np.isin(code, WIDE_SPACE) | np.isin(code | raw[after - 3].astype(np.int64) << 16, WIDE_SPACE)]] = False
    start[ends] = True
    start[:ends[0]] = False
    at = np.flatnonzero(start)
    words = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), texts.buffers()[2]])
    return np.diff(np.searchsorted(at, ends)), words


def spelling(words: pa.Array) -> np.ndarray:
    """A number for every word of a large string array, the same for equal words."""
    edges = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    raw = np.frombuffer(words.buffers()[2] or b"\0", np.uint8)
    found = np.diff(edges).astype(np.uint32)
    for at in range(PREFIX):
        place = edges[:-1] + at
        found = found * np.uint32(0x01000193) ^ np.where(place < edges[1:], raw[np.minimum(place, len(raw) - 1)], 0).astype(np.uint32)
    return found ^ found >> np.uint32(15)


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive documents with about ``BLOCK`` bytes of text, a single one if it is longer."""
    for whole in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(whole.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK)) + 1), len(whole)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield whole.slice(a, b - a)


def by_block(make: Callable[[int, pa.RecordBatch], pa.RecordBatch | None]) -> Callable:
    """A task that makes a result of every block and keeps nothing of it in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(blocks_of(batches)):
            made = make(i, batch)
            pa.default_memory_pool().release_unused()
            if made is not None:
                yield made

    return run


def _packed(**columns: pa.Array) -> bytes:
    """Columns of one length as a compressed Arrow batch."""
    batch, sink = pa.record_batch(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()


def _rows(rows: list[tuple], *names: str) -> pa.RecordBatch:
    kinds = {"block": pa.int64(), "bucket": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.binary())) for c, n in zip(zip(*rows), names)], list(names))


def encode(docs: DataFrame, vocabulary_json: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids as little-endian unsigned 32-bit integers) of every row.

    Reads ``doc_id`` and ``text`` and ignores other columns.  A null or empty
    text has no ids; repeated rows are encoded each.  ``docs`` is read twice
    and must come in the same order each time, as a stored table does; a
    block is named by its content, and the job fails if one isn't found again.
    With ``decoded``, the ids are decoded where they are put together, into ``text``.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def block(i: int, batch: pa.RecordBatch) -> tuple:
        """A block of documents: its name, numbers of words, words as codes, distinct words, and their order and edges by bucket."""
        parts = [cut(batch.column("text").slice(at, SLICE)) for at in range(0, len(batch), SLICE)]
        coded = pa.chunked_array([w for _, w in parts], pa.large_string()).dictionary_encode().combine_chunks()
        name = xxhash.xxh64(coded.indices.to_numpy(), seed=TaskContext.get().partitionId() << 32 | i)
        name.update(coded.dictionary.buffers()[2] or b"")
        bucket = spelling(coded.dictionary) % np.uint32(buckets)
        order = np.argsort(bucket, kind="stable").astype(np.int32)
        return np.uint64(name.intdigest()).astype(np.int64), np.concatenate([n for n, _ in parts]), coded.indices, coded.dictionary, order, np.searchsorted(bucket[order], np.arange(buckets + 1))

    def send_words(i: int, batch: pa.RecordBatch) -> pa.RecordBatch | None:
        name, _, _, distinct, order, edges = block(i, batch)
        dealt = distinct.take(pa.array(order))
        rows = [(name, b, _packed(word=dealt.slice(x, y - x))) for b, (x, y) in enumerate(zip(edges, edges[1:])) if y > x]
        return _rows(rows, "block", "bucket", "words") if rows else None

    def keep_places(i: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        name, numbers, codes, _, order, _ = block(i, batch)
        return _rows([(name, _packed(doc_id=batch.column("doc_id"), n_words=pa.array(numbers)), _packed(code=codes), _packed(at=pa.array(order)))], "block", "docs", "codes", "places")

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal words of all blocks come to one task, which encodes each when it first meets it."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(vocabulary_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[str, bytes] = {}
        for batch in batches:
            for block, bucket, payload in zip(*(c.to_pylist() for c in batch.columns)):
                words = _unpacked(payload).column("word").to_pylist()
                new = [w for w in words if w not in known]
                for part in (new[i:i + CALL] for i in range(0, len(new), CALL)):
                    known.update((w, np.array(e.ids, "<i4").tobytes()) for w, e in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)))
                found = [known[w] for w in words]
                sizes = np.fromiter(map(len, found), np.int32, len(found)) // 4
                yield _rows([(block, bucket, _packed(n_ids=pa.array(sizes)), _packed(id=pa.array(np.frombuffer(b"".join(found), "<i4"))))], "block", "bucket", "sizes", "ids")

    def put_back(left: pa.Table, right: pa.Table) -> pa.Table:
        """Ids of one block's documents, from the ids of its words."""
        pa.default_memory_pool().release_unused()
        doc_ids, out = [], []
        for row in left.to_pylist():
            docs, codes, at = _unpacked(row["docs"]), _unpacked(row["codes"]).column("code").to_numpy(), _unpacked(row["places"]).column("at").to_numpy()
            own = right.sort_by("bucket")
            sizes, flat = (np.concatenate([np.empty(0, np.int32), *(_unpacked(x.as_py()).column(0).to_numpy() for x in own.column(c))]) for c in ("sizes", "ids"))
            if len(sizes) != len(at):
                raise RuntimeError("the documents came in another order when read again; store them first")
            lengths, firsts = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
            lengths[at], firsts[at] = sizes, np.cumsum(sizes) - sizes
            ends = np.cumsum(docs.column("n_words").to_numpy())
            for doc_id, a, b in zip(docs.column("doc_id").to_pylist(), [0, *ends], ends):
                words = codes[a:b]
                out.append(flat[ragged(lengths[words], firsts[words])].astype("<u4").tobytes())
                doc_ids.append(doc_id)
        columns = {"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.array(out, pa.binary())}
        return pa.table(columns | {"text": joined(columns["ids"], pieces(vocabulary_json))} if decoded else columns)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sent = texts.mapInArrow(by_block(send_words), "block long, bucket int, words binary").repartition(buckets, "bucket")
    encoded = sent.mapInArrow(encode_words, "block long, bucket int, sizes binary, ids binary")
    kept = texts.mapInArrow(by_block(keep_places), "block long, docs binary, codes binary, places binary")
    return kept.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(put_back, "doc_id long, ids binary" + ", text string" * decoded)


@lru_cache(maxsize=1)
def pieces(vocabulary_json: str) -> pa.Array:
    """The bytes that each token id stands for, in id order; ids without a token stand for none."""
    tokenizer = Tokenizer.from_str(vocabulary_json)
    special = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    alphabet = byte_alphabet()
    table = [b""] * (max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1)
    for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
        table[i] = special[i].encode() if i in special else bytes(map(alphabet.__getitem__, token))
    return pa.array(table, pa.large_binary())


def joined(ids: pa.Array, table: pa.Array) -> pa.Array:
    """The text of every row of token ids, joined from the pieces in ``table``."""
    texts = []
    for row in ids:
        found = table.take(pa.array(np.frombuffer(row.as_buffer(), "<u4")))
        ends = np.frombuffer(found.buffers()[1], np.int64)
        # the pieces lie one after another in the result's own buffer
        texts.append(found.buffers()[2].to_pybytes()[:ends[len(found)]].decode("utf-8", "replace") if len(found) else "")
    return pa.array(texts, pa.string())


def decode(encoded: DataFrame, vocabulary_json: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the decoded ``text`` of every row."""

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, SLICE) for whole in batches for at in range(0, len(whole), SLICE)):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), joined(batch.column("ids"), pieces(vocabulary_json))], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(join_pieces, "doc_id long, ids binary, text string")
