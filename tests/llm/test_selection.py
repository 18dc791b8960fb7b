"""URL rules, mixing, secrets, neighbours and toxicity on small made-up rows."""

import numpy as np

from marketlens.llm import mixing, neighbours, secrets, toxicity, url_rules


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow")], "rule string, verdict string")
    urls = ["http://A.Example.NET/en/x?q", "http://example.net/de", "http://badexample.net/en/", "http://net", "x.net/", None, "ftp://example.org/"]
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    none = (None, "allow")
    assert found == {0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: ("net/", "block"), 3: none, 4: none, 5: none, 6: none}


def test_flow_reroutes_overlapping_sources():
    # the shared set must leave source a, which has documents of its own, to b
    taken = mixing.route({"a": 10, "ab": 10}, {"a": ["a"], "ab": ["a", "b"]}, {"a": 10, "b": 10}, copies=1)
    assert {k: round(v) for k, v in taken.items()} == {"a": 10, "ab": 10}


def test_mix_meets_targets(spark):
    rows = spark.createDataFrame([(i, ["x" if i % 3 else None], i % 7) for i in range(900)], "doc_id long, sources array<string>, size long")
    docs, targets = mixing.mix(rows)
    want, got = {r.source: r.target for r in targets.collect()}, {}
    for r in docs.collect():
        assert 0 <= r.copies <= 2
        got[r.sources[0]] = got.get(r.sources[0], 0) + r.copies * r.size
    assert all(abs(got[s] - want[s]) <= 0.01 * want[s] for s in want)


def test_small_sources_are_filled_up(spark):
    # few documents of very different sizes: whole buckets alone would miss the targets by far
    rng = np.random.default_rng(4)
    rows = [(i, [f"s{i % 5}"], int(2 ** rng.uniform(3, 11))) for i in range(150)]
    docs, targets = mixing.mix(spark.createDataFrame(rows, "doc_id long, sources array<string>, size long"))
    want, got = {r.source: r.target for r in targets.collect()}, dict.fromkeys([f"s{i}" for i in range(5)], 0)
    for r in docs.collect():
        got[r.sources[0]] += r.copies * r.size
    assert all(abs(got[s] - want[s]) <= 0.01 * want[s] for s in want)


def test_mix_of_odd_rows(spark):
    schema = "doc_id long, sources array<string>, size long, bucket string, members int"
    odd = [(None, None, 5, "b", 1), (1, [None], 0, None, None), (1, [None], 0, None, None), (2, ["x", "y"], 1_000_000, "", 2), (3, ["y"], 7, "", 3), (4, [], 3, "", 4)]
    docs, _ = mixing.mix(spark.createDataFrame(odd, schema))
    assert docs.columns == ["doc_id", "sources", "size", "bucket", "members", "copies"]
    assert sorted(map(str, (tuple(r)[:5] for r in docs.collect()))) == sorted(map(str, odd))
    assert mixing.mix(spark.createDataFrame([], schema))[0].count() == 0


def test_linked_credentials(spark):
    # all credentials are made up for the test
    access, key = "AKIA" + "Q7" * 8, "aB3/" * 10
    texts = [f"id {access} key {key} at https://s3.example.org", f"{key} at https://s3.example.org", "token=token: abcdefghijklmnop", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in secrets.find_secrets(rows).collect()}
    assert found == {0: ["access", "key", "endpoint"], 1: [], 2: [], 3: []}


def test_key_right_after_equals_sign(spark):
    # both credentials are made up for the test
    access, key = "AKIA" + "Q7" * 8, "aB3/" * 10
    text = f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}\nENDPOINT=https://s3.example.org\n"
    (row,) = secrets.find_secrets(spark.createDataFrame([(0, text)], "doc_id long, text string")).collect()
    assert [(s.kind, text[s.start:s.end]) for s in row.spans] == [("access", access), ("key", key), ("endpoint", "https://s3.example.org")]


def test_neighbours_recall_and_odd_vectors(spark):
    x = np.random.default_rng(1).standard_normal((400, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table.where("vec_id % 20 = 0"), table, k=5).collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    best = {i: [j for j in np.argsort(-(x @ x[i])) if j != i][:5] for i in range(0, 400, 20)}
    assert found.keys() == best.keys()
    assert sum(len(set(found[i]) & set(best[i])) for i in best) >= 0.9 * 5 * len(best)


def test_neighbours_of_mixed_lengths(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((1500, 64)) * np.exp(2 * rng.standard_normal((1500, 1)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table.where("vec_id % 20 = 0"), table).collect()}
    best = {(i, int(j)) for i in range(0, 1500, 20) for j in [j for j in np.argsort(-(x @ x[i])) if j != i][:20]}
    assert len(found & best) >= 0.95 * len(best)


def test_neighbours_in_one_crowded_bucket(spark, monkeypatch):
    """Vectors of one direction share all buckets; ties, repeated rows and columns of any name change nothing."""
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 7)
    direction = np.random.default_rng(5).standard_normal(32)
    rows = [(i, (direction * (1 + i % 9)).tolist(), 0, "x") for i in range(120)]
    table = spark.createDataFrame(rows + rows[:30], "vec_id long, embedding array<double>, part int, size string")
    found = [tuple(r) for r in neighbours.nearest(table.where("vec_id % 4 = 0"), table, k=10).orderBy("query_id", "rank").collect()]
    order = sorted(range(120), key=lambda i: (-(i % 9), i))
    assert [r[:3] for r in found] == [(q, at + 1, i) for q in range(0, 120, 4) for at, i in enumerate([i for i in order if i != q][:10])]
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(2)
    plain = [" ".join(rng.choice(["river", "stone", "table", "green", "walks", "under"], 80)) for _ in range(400)]
    rows = [(i, t.replace("stone", "vileword", 2) if i % 4 == 0 else t) for i, t in enumerate(plain)] + [(1000, ""), (1001, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    net = toxicity.fit(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int"))
    found = {r.doc_id: r.score for r in toxicity.score(docs, net).collect()}
    assert np.mean([(found[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]) > 0.95 and 0 <= found[1001] == found[1000] <= 1


def test_toxicity_learns_from_one_row_per_document(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: seen.extend(zip(texts, toxic)))
    docs = spark.createDataFrame([(1, "river stone " * 200)] * 300 + [(2, "green table")], "doc_id long, text string")
    toxicity.fit(docs, spark.createDataFrame([(1, 0)] * 5 + [(2, 1)], "doc_id long, toxic int"))
    assert [(text.as_py(), toxic) for text, toxic in seen] == [("river stone " * 200, 0), ("green table", 1)]


def test_toxicity_finds_one_passage_late_in_long_texts(spark):
    # only the last of some twenty windows tells the classes apart, in texts learnt from and in others
    rng = np.random.default_rng(5)
    texts = [" ".join([*rng.choice(["river", "stone", "table", "green", "walks", "under"], 1000), *["vileword" if i % 2 else "stone"] * 3]) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    net = toxicity.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int"))
    found = {r.doc_id: r.score for r in toxicity.score(docs.where("doc_id >= 300"), net).collect()}
    assert np.mean([(score >= 0.5) == i % 2 for i, score in found.items()]) > 0.95


def test_toxicity_gradients_equal_differences_of_the_loss():
    net, rng = toxicity.Network(3), np.random.default_rng(3)
    for name in ("words", "grams"):
        net.w[name] *= 50  # far enough from zero to matter
    features = toxicity.word_inputs(["river", "stone", "a", "greenish", ""])
    ids, target = rng.integers(0, 6, (7, 12)), rng.integers(0, 2, 7)
    ids[:2, 8:] = 0

    def loss() -> float:
        x = net.inputs(*features)
        logit = net.logits((net.gates(x, "f"), net.gates(x, "b")), ids).astype(float)
        return float(np.mean(np.logaddexp(0, logit) - target * logit))

    for name, slope in net.gradients(features, ids, target).items():
        start, way = net.w[name], (slope / np.linalg.norm(slope)).astype(np.float32)
        ends = []
        for step in (0.01, -0.01):
            net.w[name] = start + np.float32(step) * way
            ends.append(loss())
        net.w[name] = start
        assert np.isclose((ends[0] - ends[1]) / 0.02, np.linalg.norm(slope), rtol=0.03, atol=1e-4), name


def test_toxicity_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.score(docs, toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
