"""From raw documents to the token ids of a training mix, stage by stage.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns tokens.  Inside a stage
every row has a number of its own, so null or repeated ids, repeated rows and
extra columns of any name pass through unharmed.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import exact_dedup, mixing, near_dedup, toxicity, word_table
from marketlens.llm.queries import held_out, vocabulary
from marketlens.llm.tables import read, written


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows as ``row`` and ``doc``, written so that the numbers hold, and the view that operators take."""
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")), "stage_input")
    return rows, rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source")


def _kept(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose row number is the ``doc_id`` of ``ids``.

    Row numbers are unique, so each task hashes its even share of them and
    the texts pass by unsorted.
    """
    return rows.join(ids.select(F.col("doc_id").alias("row")).hint("shuffle_hash"), "row", "left_semi").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    net = toxicity.fit(docs, read(spark, sf_dir, "labels").where(~held_out()))
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return toxicity.score(whole, net, "doc").where("score < 0.5").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The longest of all documents that differ in white space only, the first of equally long ones."""
    rows, texts = _numbered(docs)
    return _kept(rows, exact_dedup.deduplicate(texts).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every near-duplicate component."""
    rows, texts = _numbered(docs)
    return _kept(rows, near_dedup.near_duplicates(texts, shingle=4, distance=4).where("doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    rows, texts = _numbered(docs)
    plan, _ = mixing.mix(mixing.measured(texts))
    taken = plan.where("copies > 0").select(F.col("doc_id").alias("row"), F.explode(F.sequence(F.lit(1), "copies")))
    return rows.join(taken.select("row").hint("shuffle_hash"), "row").select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, token ``ids`` (little-endian unsigned 32-bit) and the ``text`` they decode to, for every row."""
    return word_table.encode(docs, vocabulary("byte_bpe_50k.json"), decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
