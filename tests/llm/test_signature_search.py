"""The search for similar fingerprints against a comparison of all pairs, on texts made up for the tests."""

import random
from collections import Counter

import pytest
from salarium.llm import signature_search
from salarium.llm.signature_search import filed_members, length_starts, similar_fingerprints
from salarium.llm.spot_signatures import likeness, signatures


def all_pairs(texts, least):
    """doc_id -> (class_id, n_links) of the documents that are like another one."""
    found = {i: tuple(signatures(t)) for i, t in texts.items() if t and signatures(t)}
    distinct = set(found.values())
    links = {a: [b for b in distinct if a != b and likeness(list(a), list(b)) >= least] for a in distinct}
    n_docs, out = Counter(found.values()), {}
    for doc_id, own in found.items():
        group, waiting = {own}, [own]
        while waiting:
            new = set(links[waiting.pop()]) - group
            group |= new
            waiting += new
        if links[own] or n_docs[own] > 1:
            out[doc_id] = (min(i for i, f in found.items() if f in group), len(links[own]))
    return out


def searched(df, least):
    return {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_fingerprints(df, signatures, least).collect()}


@pytest.fixture(scope="module")
def texts():
    """Near copies of three originals with lengths far apart, exact copies, repeated words, empty and null texts."""
    pick, out = random.Random(3), {}
    for size in (40, 300, 340):
        original = [pick.choice(["the", "of", f"w{pick.randrange(900)}", f"v{pick.randrange(900)}"]) for _ in range(size)]
        for copy in range(40):
            own = list(original)
            for place in pick.sample(range(size), pick.randrange(1 + size // 25)):
                own[place] = f"new{copy}"
            out[len(out)] = " ".join(own[: size - pick.randrange(size // 4)])
    for text in (None, "", " . ", "the", "the", "la la " * 300, "la la " * 290, "la la " * 90, out[5], out[50]):
        out[len(out)] = text
    return out


@pytest.mark.parametrize(("least", "in_block"), [(0.8, 2000), (0.8, 7), (0.5, 2000), (0.5, 11), (1.0, 2000)])
def test_search_equals_all_pairs(spark, monkeypatch, texts, least, in_block):
    monkeypatch.setattr(signature_search, "BLOCK_TEXTS", in_block)
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, member string").repartition(3)
    expected = all_pairs(texts, least)
    assert searched(df, least) == expected
    assert least == 1.0 or max(n for _, n in expected.values()) > 10


def test_search_of_documents(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in df.select("doc_id", "text").collect()}
    assert searched(df, 0.8) == all_pairs(texts, 0.8)


def test_repeated_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "red sun the sea"), (1, "red sun the sea"), (1, "one more"), (None, "one more"), (4, "one more")], "doc_id long, text string")
    assert searched(df, 0.8) == {1: (1, 0), 4: (1, 0)}
    assert searched(df.limit(0), 0.8) == {}


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8, 0.9])
def test_lengths_that_can_be_alike_are_in_neighbouring_partitions(least):
    starts = length_starts(least, 5000).tolist()
    part = {n: sum(s <= n for s in starts) for n in range(1, 2000)}
    for n in range(1, 1000):
        longest = max(m for m in range(n, min(2000, 4 * n + 1)) if n / m >= least)
        assert part[longest] - part[n] <= 1
        assert n - filed_members(n, least) + 1 >= least * n - 1e-6
