"""The jobs of this package on a folder of tables, with their usual settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import collocations, exact_dedup, line_dedup, manifest, mixing, near_dedup, neighbours, secrets, token_counts, token_files, toxicity, url_rules, word_table
from marketlens.llm.tables import read
from marketlens.sources.workspace import run_folder


def vocabulary(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out() -> Column:
    """Documents whose labels are kept for testing: a fifth, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    docs = read(spark, folder, "documents")
    net = toxicity.fit(docs, read(spark, folder, "labels").where(~held_out()))
    return toxicity.score(docs, net).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on each page's address, and its verdict."""
    return url_rules.judge(read(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    settings = vocabulary("byte_bpe_50k.json")
    decoded = word_table.encode(read(spark, folder, "documents"), settings, decoded=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as bit-packed token ids and report each document's place, as read back."""
    path = run_folder(spark, "token_files")
    token_files.write_token_files(read(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), 2, path)
    return token_files.read_documents(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text but for white space, and which of them stays."""
    found = exact_dedup.deduplicate(read(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.count_tokens(read(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when the sources are mixed 3 : 1 : 2, repeating at most once."""
    docs, targets = mixing.mix(mixing.measured(read(spark, folder, "documents"), "source"))
    return (docs.alias("d").join(F.broadcast(targets).alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    found = secrets.find_secrets(read(spark, folder, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE]
    return found.select("doc_id", *counts, F.sha2(secrets.listed(of(*secrets.BASE)), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_dedup.near_duplicates(read(spark, folder, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because an earlier one has them, and the digest of the rest."""
    found = line_dedup.drop_repeated_lines(read(spark, folder, "documents"), shortest=10)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most firmly bound phrases of every language."""
    return collocations.collocations(read(spark, folder, "documents"), least=30, top=2000)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof of membership, tried on rows of which every seventh was altered."""
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    claim = manifest.leaf_digest(*(altered if c == "n_chars" else F.col(c) for c in manifest.MEMBERS))
    found = manifest.manifest(read(spark, folder, "documents"), claim=claim)
    found = found.withColumn("folded_root", manifest.folded(F.col("claim"), F.col("way")))
    siblings = F.array_join(F.filter(F.col("way.sibling"), lambda s: s.isNotNull()), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
