"""Every stage of the corpus pipeline takes effect, keeps the columns and survives odd rows."""

import zlib

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row long, doc string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents and labels; 'vileword' marks the toxic ones."""
    words = ["river", "stone", "table", "green", "walks", "under", "cloud", "paper"]
    text = lambda i: " ".join(words[zlib.crc32(f"{i} {k}".encode()) % 8] for k in range(90))
    rows = [(i, text(i).replace("stone", "vileword") if i % 4 == 0 else text(i)) for i in range(400)]
    rows += [(1000, "  " + text(1)), (1001, text(2) + " more"), (1002, None), (1003, ""), (None, "no id"), (1004, text(3)), (1004, text(3))]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(d, t, "en", ["a", "b", None][i % 3], len(t or ""), 1, "x") for i, (d, t) in enumerate(rows)], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept[name] = [r.doc_id for r in docs.collect()]
        if name != "bpe":
            assert docs.columns == before.columns and not docs.distinct().exceptAll(before).count()
    toxic = lambda ids: [i for i in ids if i is not None and i < 400 and i % 4 == 0]
    assert len(toxic(kept["toxicity"])) <= 5 and len([i for i in kept["toxicity"] if i is not None and i < 400]) >= 290
    exact = kept["exact_dedup"]
    assert 1000 in exact and 1 not in exact and 1004 not in exact and {1002, 1003} - set(exact)
    near = kept["simhash_near_dedup"]
    assert set(near) <= set(exact) and len(near) == len(set(near)) and not {2, 1001} <= set(near)
    assert set(kept["source_mixing"]) <= set(near) and max(map(kept["source_mixing"].count, near)) <= 2
    assert sorted(map(str, kept["bpe"])) == sorted(map(str, kept["source_mixing"]))


def test_stages_of_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
