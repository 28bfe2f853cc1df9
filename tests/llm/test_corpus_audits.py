"""Manifest, source divergence and quality scores against plain Python.  The small tables are made up for the tests."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from salarium.llm import dataset_manifest, quality_classifier, source_divergence
from salarium.llm.ordering import numbered

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string"
ROWS = [
    (5, None, "en", 3, "a\nb", "x"), (5, None, "en", 3, "a\nb", "x"), (4, "", None, None, None, None), (2, "b", "en", 0, "", "x"),
    (None, "b", "en", 4, "é\n\nü", "x"), *((i, "b", "de", 1, f"row {i}\n", "y") for i in range(10, 31)),
]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    texts = [None if v is None else str(v) for v in values]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def tree(nodes):
    """Root of the nodes, and for each its siblings as (left, right), level by level."""
    proofs, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for i, at in enumerate(own):
            run = runs[at // 3]
            proofs[i].append(("".join(run[: at % 3]), "".join(run[at % 3 + 1 :])))
        nodes, own = [digest(*run) for run in runs], [at // 3 for at in own]
    return nodes[0], proofs


def manifest(leaves):
    """{(source, leaf): [(subroot, root, proof)]} of (source, doc_id, leaf)."""
    sources = defaultdict(list)
    for source, doc_id, own in sorted(leaves, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2])):
        sources[source].append(own)
    below = {s: tree(own) for s, own in sources.items()}
    root, above = tree([subroot for subroot, _ in below.values()])
    found = Counter()
    for (source, (subroot, proofs)), outer in zip(below.items(), above, strict=True):
        for own, proof in zip(sources[source], proofs, strict=True):
            found[own, subroot, root, "".join(f"{a}/{b};" for a, b in proof + outer)] += 1
    return found


def proved(df):
    return Counter((r["leaf"], r["subroot"], r["root"], r["proof"]) for r in df.collect())


def test_manifest_matches_plain_python(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    own = dataset_manifest.row_digest(*columns)
    leaves = docs.select("*", own.alias("leaf"), F.when(F.col("doc_id") % 2 == 0, F.lit("0" * 64)).otherwise(own).alias("claim"))
    found = dataset_manifest.prove_rows(leaves)
    assert proved(found) == manifest([(r[1], r[0], leaf(*r[:5])) for r in ROWS])
    for r in found.collect():
        assert (r["folded"] == r["root"]) == (r["doc_id"] is None or r["doc_id"] % 2 == 1)
    assert dataset_manifest.prove_rows(leaves.limit(0)).count() == 0
    single = dataset_manifest.prove_rows(leaves.filter("doc_id = 4")).first()
    assert single["leaf"] == single["subroot"] == single["root"] and single["proof"] == ""


def test_manifest_of_a_source_of_several_superblocks(spark):
    n = 2 * 3**7 + 5
    rows = spark.range(n).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 1, "a").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    found = proved(dataset_manifest.prove_rows(rows.withColumn("claim", F.col("leaf"))))
    assert found == manifest([("a" if i > 1 else None, i, digest(str(i))) for i in range(n)])


def test_places_of_a_large_group(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("g"), (F.col("id") * 7919 % 5000).alias("v"))
    found = numbered(rows, "g", "v").collect()
    for g in "ab":
        own = sorted((r["place"], r["v"], r["size"]) for r in found if r["g"] == g)
        assert [(p, s) for p, _, s in own] == [(i, len(own)) for i in range(len(own))]
        assert [v for _, v, _ in own] == sorted(v for _, v, _ in own)


def divergence(rows, least, top):
    """The report by its definition, from (text, lang, source)."""
    counts, seen, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", a or "", s or "") for t, a, s in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        seen[lang].update(set(terms))
        sources[lang].add(source)
    found = set()
    for lang, own in sources.items():
        kept = [t for t, n in seen[lang].items() if n >= least]
        p = {}
        for source in [*own, None]:
            total = sum(counts[lang, source][t] for t in kept)
            p[source] = {t: 1 + 10**9 * (counts[lang, source][t] + 2) // (total + 2 * len(kept)) for t in kept}
        gap = lambda a, b, t: (p[a][t] - p[b][t]) ** 2 // (p[a][t] + p[b][t])
        for source in own:
            pairs = [(-sum(gap(source, other, t) for t in kept), other.encode(), other) for other in own - {source}]
            terms = [(-gap(source, None, t), t.encode(), t) for t in kept if counts[lang, source][t] and p[source][t] > p[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return found


ODD_TEXTS = [
    ("Ünder the ÉTÉ the", "en", "a"), ("the été THE", "en", "b"), ("the the Zoo", "en", "b"), (None, "en", "c"), ("", None, None),
    ("1 2 3", None, "a"), ("solo", "xx", "a"), ("", "xx", "b"), ("zoo zoo Ünder " * 5000, "en", None),
]


@pytest.mark.parametrize("stretch", [2, 4096])
def test_divergence_of_odd_texts(spark, monkeypatch, stretch):
    monkeypatch.setattr(source_divergence, "STRETCH", stretch)
    docs = spark.createDataFrame(ODD_TEXTS, "text string, lang string, source string").withColumn("term", F.lit(1)).repartition(4)
    found = [tuple(r) for r in source_divergence.audit_sources(docs, least_documents=2).collect()]
    assert len(found) == len(set(found)) and set(found) == divergence(ODD_TEXTS, 2, 10)
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0


def test_divergence_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = [tuple(r) for r in source_divergence.document_divergence(spark, small_dir).collect()]
    expected = divergence([tuple(r) for r in docs.select("text", "lang", "source").collect()], 10, 10)
    assert len(found) == len(set(found)) and set(found) == expected


def test_shares_are_exact_for_huge_counts(spark):
    n, total, terms = 3_999_999_999_999, 10**14 + 7, 10**9
    column = source_divergence.probability(*(F.lit(v) for v in (n, total, terms)))
    assert spark.range(1).select(column).first()[0] == 1 + 10**9 * (n + 2) // (total + 2 * terms)


def test_quality_of_unseen_documents(spark, small_dir):
    tables = small_dir.replace("sf0.001", "sf0.01")
    found = {r["doc_id"]: r for r in quality_classifier.document_quality(spark, tables).collect()}
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    assert len(found) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for i, r in found.items())
    own = [found[i]["predicted"] == quality for i, quality in labels.items() if found[i]["held_out"] and quality is not None]
    assert len(own) > 100 and sum(own) / len(own) > 0.9


def test_quality_of_odd_texts(spark):
    texts = ["good words in a calm order " * 3, "BUY!! NOW!! " * 9, "", None, "é" * 50_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = [(0, 1, 0), (0, 1, 0), (1, 0, 0), (2, 1, 0), (3, 0, 0), (9, 0, 0), (None, 1, 0), (4, None, 0), (4, 7, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, text int")
    for known in (labels, labels.limit(0)):
        model = quality_classifier.train_quality_model(docs, known)
        found = quality_classifier.score_quality(docs, model)
        assert found.columns == docs.columns
        scores = {r["doc_id"]: r["score"] for r in found.collect()}
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores.values()) and scores[2] == scores[3]
    assert set(scores.values()) == {0.5}
    assert quality_classifier.score_quality(docs.limit(0), model).count() == 0
