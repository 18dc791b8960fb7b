"""Secrets in texts, with the parts of split credentials linked by distance.

Assignments of passwords and keys, cloud access identifiers and long
hexadecimal strings are secrets by their form.  A bare 40-character key or a
service address is not: each is reported only where its counterparts stand
nearby.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import written

# kind: pattern, group that is measured, its least length; listed in report order
BASE = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    "endpoint": (r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?", 0, 1),
}
KINDS = [*BASE, *WEAK]
SCOPE = 400


def _hits(text: Column, kind: str) -> Column:
    """Per match of a kind: the length of the text before it, its own length, and whether it is long enough."""
    pattern, group, least = (BASE | WEAK)[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    hits = F.zip_with(F.zip_with(gaps, found, lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("length"))), parts,
                      lambda x, p: F.struct(x["gap"].alias("gap"), x["length"].alias("length"), (F.length(p) >= least).alias("ok")))
    return F.when(text.rlike(pattern), hits)


def _near(weak: DataFrame, other: DataFrame) -> DataFrame:
    """Rows of ``weak`` with a row of ``other`` starting within the scope, in the same document."""
    cell = (F.col("start") / SCOPE).cast("long")
    around = other.select("row", F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"), F.col("start").alias("at"))
    weak = weak.withColumn("cell", cell).alias("w")
    same = (F.col("w.row") == F.col("o.row")) & (F.col("w.cell") == F.col("o.cell")) & (F.abs(F.col("w.start") - F.col("o.at")) <= SCOPE)
    return weak.join(around.alias("o"), same, "left_semi").drop("cell")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, start and end (exclusive) in code points, by start.

    Reads ``doc_id`` and ``text``; other columns are ignored, a null text is
    empty, and repeated rows are reported each.  Matches of one kind don't
    overlap; matches that are too short are dropped.  A bare key needs an
    access identifier within 400 code points, an address both an identifier
    and a bare or assigned key.
    """
    text = F.coalesce("text", F.lit(""))
    access = text.contains("AKIA")
    columns = [_hits(text, kind) if kind in BASE else F.when(access, _hits(text, kind)) for kind in KINDS]
    scanned = written(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", *(c.alias(kind) for kind, c in zip(KINDS, columns))), "secret_scan")
    kinds = F.array(*(F.struct(F.lit(i).alias("rank"), F.lit(kind).alias("kind"), F.col(kind).alias("hits")) for i, kind in enumerate(KINDS)))
    hits = (scanned.select("row", F.explode(F.filter(kinds, lambda k: F.size(k["hits"]) > 0)).alias("k"))
            .select("row", "k.rank", "k.kind", F.posexplode("k.hits").alias("at", "hit")))
    upto = F.sum(F.col("hit.gap") + F.col("hit.length")).over(Window.partitionBy("row", "kind").orderBy("at"))
    spans = written(hits.withColumn("end", upto).where("hit.ok").select("row", "rank", "kind", (F.col("end") - F.col("hit.length")).alias("start"), "end"), "secret_spans")
    of = lambda *names: spans.where(F.col("kind").isin(*names))
    keys = _near(of("key"), of("access"))
    addresses = _near(_near(of("endpoint"), of("access")), of("assign").unionByName(keys))
    merged = (of(*BASE).unionByName(keys).unionByName(addresses).groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("found")))
    ordered = F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return scanned.select("row", "doc_id").join(merged, "row", "left").select("doc_id", F.coalesce(ordered, none).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
