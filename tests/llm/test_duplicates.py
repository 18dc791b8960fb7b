"""Exact and near duplicates against brute force."""

import re

import numpy as np
import pytest

from marketlens.llm import exact_dedup, near_dedup


def test_filter_knows_its_keys():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    made = exact_dedup.FuseFilter.build(keys[:10_000])
    assert made.contains(keys[:10_000]).all() and made.contains(keys[10_000:]).mean() < 0.001


def test_exact_classes(docs):
    more = docs.unionByName(docs.selectExpr("doc_id + 100 as doc_id", "text", "source", "score"))
    groups = {}
    for r in more.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), []).append((-len(r.text or ""), r.doc_id))
    want = {(d, min(g)[1], len(g)) for g in groups.values() for _, d in g}
    found = exact_dedup.deduplicate(more).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == want and sum(r.kept for r in found) == len(groups)
    assert exact_dedup.deduplicate(docs.where("false")).count() == 0


@pytest.mark.parametrize("distance", [3, 4])
@pytest.mark.parametrize("variants", [1 << 21, 5000])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, distance, variants):
    monkeypatch.setattr(near_dedup, "VARIANTS", variants)
    rng = np.random.default_rng(distance)
    base = rng.integers(0, 2**63, 12).astype(np.uint64)
    prints = np.unique([b ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64), initial=np.uint64(0)) for b in base for n in rng.integers(0, 5, 12)])
    near = np.bitwise_count(prints[:, None] ^ prints) <= distance
    pairs = near_dedup.meetings(prints, np.zeros(len(prints), np.int64), 64, distance)
    assert near[pairs[:, 0], pairs[:, 1]].all()
    linked = np.eye(len(prints), dtype=bool)
    linked[pairs[:, 0], pairs[:, 1]] = linked[pairs[:, 1], pairs[:, 0]] = True
    for _ in range(8):
        near, linked = near @ near, linked @ linked
    assert (near == linked).all()


def test_crowded_cells_are_dealt_out(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # made-up fingerprints that all share their first 20 bits
    base = rng.integers(0, 2**44, 150).astype(np.uint64)
    prints = np.unique(np.concatenate([base, base ^ np.uint64(0b1111), base ^ np.uint64(1 << 43 | 1 << 30 | 1 << 2)]))
    crowded, met = [], near_dedup._met
    monkeypatch.setattr(near_dedup, "GROUP", 25)
    monkeypatch.setattr(near_dedup, "CROWD", 0.25)

    def counted(cells, low_bits, distance):
        crowded.append(cells.groupBy("cell").count().where("count > 100").count())
        return met(cells, low_bits, distance)

    monkeypatch.setattr(near_dedup, "_met", counted)
    found = near_dedup.links(spark.createDataFrame([(int(p),) for p in prints], "fingerprint long"), 4).collect()
    at = {int(p): i for i, p in enumerate(prints)}
    near, linked = np.bitwise_count(prints[:, None] ^ prints) <= 4, np.eye(len(prints), dtype=bool)
    for r in found:
        linked[at[r.a], at[r.b]] = linked[at[r.b], at[r.a]] = True
    for _ in range(8):
        near, linked = near @ near, linked @ linked
    assert (near == linked).all() and len(crowded) > 1 and not any(crowded)


def test_near_components(docs):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert found[0].fingerprint == found[1].fingerprint == 0 and found[1].component_id == 0
    assert found[9].component_id == 8 and found[4].component_id == 4
