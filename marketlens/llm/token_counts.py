"""Exact token counts of documents, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.merging import split_words, word_encoder


def count_tokens(docs: DataFrame, vocabulary_json: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    Reads the columns ``doc_id`` and ``text`` and ignores others.  A null or
    empty text has no bytes and no tokens; repeated rows are counted each.
    Each Arrow batch encodes its distinct words once, on ragged arrays, and
    adds up their counts by document, so nothing is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary_json)
        for batch in batches:
            codes, numbers, words = split_words(batch.column("text"))
            _, tokens = encoder.encode(words)
            total = np.concatenate([[0], np.cumsum(tokens[codes])]).astype(np.int64)
            ends = np.cumsum(numbers)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(total[ends] - total[ends - numbers])],
                ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
