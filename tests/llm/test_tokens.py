"""Token operators against the tokenizer itself, over odd texts."""

import os

import numpy as np
from tokenizers import Tokenizer

from marketlens.llm import token_counts, token_files, word_table
from marketlens.llm.queries import vocabulary

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


def expected(docs, name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer, {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}


def test_counts(docs):
    _, ids = expected(docs, WORDS)
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, vocabulary(WORDS), limit=100).collect()}
    assert {d: r.n_tokens for d, r in found.items()} == {d: len(i) for d, i in ids.items()}
    assert found[10].over_limit and not found[0].over_limit and found[1].n_bytes == 0


def test_round_trip(docs):
    tokenizer, ids = expected(docs, BYTES)
    rows = word_table.decode(word_table.encode(docs, vocabulary(BYTES)), vocabulary(BYTES)).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == ids
    assert {r.doc_id: r.text for r in rows} == {r.doc_id: r.text or "" for r in docs.collect()}
    assert sorted(map(tuple, rows)) == sorted(map(tuple, word_table.encode(docs, vocabulary(BYTES), decoded=True).collect()))


def test_files_in_order_and_by_range(spark, docs, tmp_path):
    _, ids = expected(docs, WORDS)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, vocabulary(WORDS), 2, path)
    whole = [i for d in sorted(ids) for i in [*ids[d], 2]]
    for r in token_files.read_documents(spark, path).collect():
        own = np.frombuffer(r.ids, "<u4").tolist()
        assert own == [*ids[r.doc_id], 2] and whole[r.start:r.start + len(own)] == own
    assert token_files.read_range(spark, path, 3, 50).tolist() == whole[3:53]


def test_packing_every_width():
    rng = np.random.default_rng(1)
    for bits in range(1, 33):
        ids = rng.integers(0, 2**bits, 77).astype(np.uint32)
        assert (token_files.unpack(token_files.pack(ids, bits), bits, 5, 60) == ids[5:65]).all()


def test_empty_table(docs):
    none = docs.where("false")
    assert token_counts.count_tokens(none, vocabulary(WORDS)).count() == 0
    assert word_table.encode(none, vocabulary(BYTES)).count() == 0
