"""Repeated lines, collocations and manifests against plain versions of the same work."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketlens.llm import collocations, line_dedup, manifest


def lines_kept(rows, shortest):
    key = lambda line: re.sub(r"[A-Z]+", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    last = 2**63 - 1
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(last if doc_id is None else doc_id)
    gone = lambda doc_id, line: len(key(line)) >= shortest and min(holders[key(line)]) < (last if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not gone(doc_id, line)]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


LINES = [(5, "Shared line of text\nown line number five\nShared line of text"), (3, "  SHARED line of text \r\nshort\n\nélan élan é"), (9, "short\nÉlan élan é\nélan élan é\nshared line of text"),
         (1, None), (2, ""), (7, "\n\n"), (8, "only in eight, twice\nonly in eight, twice"), (4, "copied row here"), (4, "copied row here"), (None, "copied row here\nno id at all"), (None, "no id at all"),
         (10, "x" * 2_000_000 + "\nshared line of text\n" + "many short lines\n" * 20_000), (11, "Many short lines"), (12, "shared line of text")]


@pytest.mark.parametrize("size", [1 << 28, 1 << 16])
def test_repeated_lines(spark, size):
    docs = spark.createDataFrame([(*r, 1, "k") for r in LINES], "doc_id long, text string, line int, key string").repartition(3)
    found = line_dedup.drop_repeated_lines(docs, size=size)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(lines_kept(LINES, 10), key=repr)
    assert line_dedup.drop_repeated_lines(docs.where("false")).count() == 0


def plain_collocations(rows, least, top):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub(r"[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts.setdefault(lang, Counter()).update(tuple(w[i:i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        scored = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and b >= least and 100 * b >= 80 * a and inside(q) for q, b in f.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def texts_of_phrases():
    texts = [("en", "Deep blue sea, deep blue sea. the deep end of the road; the end"), ("en", "the end of the road: deep blue sea is\tdeep  blue"), (None, "the end of the end"), ("und", "the end\x00 of\x01 the end of the"),
             ("fr", "à la carte du jour! à la carte"), ("fr", None), ("fr", ""), ("de", "..."), ("en", "a a a a a a a")]
    return texts * 3 + [("en", "the deep blue " * 5000)]


@pytest.mark.parametrize("held", [1 << 20, 7])
def test_collocations(spark, monkeypatch, held):
    monkeypatch.setattr(collocations, "HELD", held)
    rows = texts_of_phrases()[:-1] if held == 7 else texts_of_phrases()
    docs = spark.createDataFrame([(*r, i, "p") for i, r in enumerate(rows)], "lang string, text string, n long, phrase string").repartition(3)
    for top in (4, 2000):
        found = collocations.collocations(docs, least=3, top=top)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 3, top)
    assert collocations.collocations(docs.where("false")).count() == 0


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for every node its siblings from the leaf upwards."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, own in enumerate(members):
            if (i ^ 1) < len(nodes):
                for leaf in own:
                    paths[leaf].append(nodes[i ^ 1])
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        members = [sum(members[i:i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("depth", [12, 2])
def test_manifest(spark, monkeypatch, depth):
    monkeypatch.setattr(manifest, "DEPTH", depth)
    rows = [(i * 7 % 41, "s" if i % 3 else None, ["en", "fr", None, "de", ""][min(i % 7, 3)], None if i % 5 == 0 else i, "é" * i) for i in range(41)]
    rows += [(500, None, "xx", None, None), rows[3], (None, "s", "en", 1, "no id"), (None, None, None, None, "x" * 3_000_000)]
    docs = spark.createDataFrame([(*r, "w") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, way string").repartition(5)
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, digest(*map(part, r))))
    order = sorted(groups, key=lambda lang: (lang is not None, lang or ""))
    trees = {lang: plain_tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in order}
    root, upper = plain_tree([trees[lang][0] for lang in order])
    want = sorted((leaf, trees[lang][0], root, tuple(way + above)) for lang, above in zip(order, upper) for (*_, leaf), way in zip(sorted(groups[lang]), trees[lang][1]))
    found = manifest.manifest(docs, claim=F.sha2("text", 256)).withColumn("again", manifest.folded(F.col("leaf"), F.col("way"))).withColumn("false", manifest.folded(F.col("claim"), F.col("way"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(s.sibling for s in r.way if s.sibling)) for r in found) == want
    assert all(r.again == root != r.false for r in found)
    assert manifest.manifest(docs.where("false")).count() == 0
