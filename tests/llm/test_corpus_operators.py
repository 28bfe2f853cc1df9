"""Corpus operators against brute force, on small texts made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from salarium.llm import (
    decontamination,
    language_id,
    license_scan,
    near_duplicates,
    passage_dedup,
    personal_data,
    source_mix,
    spot_signatures,
    string_dedup,
    url_reputation,
)


def words(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}x" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, shared passages, repeated words, empty, null and long texts, and a clashing extra column."""
    base = words(1, 300)
    texts = [
        " ".join(base),
        " ".join(base),
        " ".join([*words(2, 40), *base[100:180], *words(3, 40)]),
        " ".join([*words(4, 10), *base[130:185], *words(5, 200)]),
        " ".join([*base[:150], "changed", *base[151:]]),
        "the " * 400,
        "the " * 300 + "end",
        "a", "a", "", None, "é" * 200, " ".join(words(6, 20_000, 5_000)),
        " ".join([*words(7, 60), *words(7, 60), *words(8, 5)]),
    ]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, anchor long").repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def by_id(df):
    rows = [r.asDict() for r in df.collect()]
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def test_passages_match_brute_force(docs, texts):
    size, first, expected = passage_dedup.PASSAGE_WORDS, {}, {}
    for doc_id in sorted(texts):
        own = texts[doc_id].encode().split()
        gone = set()
        for i in range(len(own) - size + 1):
            if first.setdefault(tuple(own[i : i + size]), doc_id) < doc_id:
                gone.update(range(i, i + size))
        expected[doc_id] = (len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode())
    got = by_id(passage_dedup.drop_repeated_passages(docs))
    assert {k: (r["n_words"], r["n_removed"], r["text"]) for k, r in got.items()} == expected
    assert expected[1][1] == 300 and expected[2][1] == 80 and expected[13][1] == 0


def test_words_with_one_checksum_are_no_repeat(spark):
    """"plumless" and "buckeroo" have the same CRC32."""
    rest = words(21, 59)
    rows = [(1, " ".join([*rest[:30], "plumless", *rest[30:]])), (2, " ".join([*rest[:30], "buckeroo", *rest[30:]]))]
    got = by_id(passage_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: (r["n_removed"], r["text"]) for i, r in got.items()} == {i: (0, text) for i, text in rows}


def test_repeated_rows_keep_their_text(spark):
    text = " ".join(words(22, 50))
    rows = [(1, text), (1, text), (2, text), (3, text[:150] + "!" * 300)]
    got = string_dedup.drop_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r["doc_id"], bytes(r["kept"]).decode()) for r in got) == [(1, text), (1, text), (2, ""), (3, "!")]


def test_strings_match_brute_force(docs, texts):
    size, seen, expected = string_dedup.STRING_BYTES, set(), {}
    for doc_id in sorted(texts):
        own = texts[doc_id].encode()
        gone = set()
        for i in range(len(own) - size + 1):
            if own[i : i + size] in seen:
                gone.update(range(i, i + size))
            seen.add(own[i : i + size])
        runs = sum(i - 1 not in gone for i in gone)
        expected[doc_id] = (len(own), len(gone), runs, bytes(b for i, b in enumerate(own) if i not in gone))
    got = by_id(string_dedup.drop_repeated_strings(docs))
    assert {k: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for k, r in got.items()} == expected


def test_suffix_array_sorts_suffixes():
    pick = random.Random(3)
    for _ in range(400):
        symbols = [pick.randrange(pick.choice([1, 2, 5])) for _ in range(pick.randrange(1, 40))]
        assert string_dedup.suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_automaton_knows_every_substring():
    automaton = passage_dedup.SuffixAutomaton()
    parts = [[1, 2, 1, 2, 3], [2, 1, 2, 2], [1, 2, 1]]
    for part in parts:
        automaton.add(part)
    probe = [2, 1, 2, 3, 1, 2, 2, 9, 1]
    known = {tuple(p[i:j]) for p in parts for i in range(len(p)) for j in range(i + 1, len(p) + 1)}
    longest = [max((n for n in range(1, e + 1) if tuple(probe[e - n : e]) in known), default=0) for e in range(1, len(probe) + 1)]
    assert automaton.matching_lengths(probe) == longest


def test_near_duplicates_lose_no_link(docs, texts):
    sets = {i: set(near_duplicates.ngram_set(t).tolist()) for i, t in texts.items()}
    got = by_id(near_duplicates.near_duplicate_classes(docs))
    assert set(got) == set(texts)
    for a in sets:
        for b in sets:
            alike = a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
            assert not alike or got[a]["class_id"] == got[b]["class_id"]
    assert got[4]["class_id"] == 0 and got[9]["class_id"] == 9 and got[10]["class_id"] == 10 and got[12]["class_id"] == 12


def test_large_group_around_one_original_is_one_class(spark):
    original = words(11, 200)
    pick, rows = random.Random(5), [(0, " ".join(original))]
    for i in range(1, 120):  # copies differ from the original in two words, from each other in four
        copy = list(original)
        for place in pick.sample(range(200), 2):
            copy[place] = f"new{i}"
        rows.append((i, " ".join(copy)))
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["class_id"] for r in got.collect()} == {0}


def test_large_buckets_lose_no_link_between_copies_of_different_originals(spark, monkeypatch):
    """A common beginning puts texts of many small groups into the same buckets."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 15)
    common, rows = words(21, 260), []
    for group in range(40):
        own = words(100 + group, 90)
        for copy in range(3):
            rows.append((len(rows), " ".join([*common, *own[: 88 + copy], f"end{copy}"])))
    got = by_id(near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")))
    sets = {i: set(near_duplicates.ngram_set(t).tolist()) for i, t in rows}
    assert all(len(sets[0] & sets[i]) < 0.8 * len(sets[0] | sets[i]) for i in range(3, len(rows)))
    assert {i: r["class_id"] for i, r in got.items()} == {i: i - i % 3 for i in sets}


@pytest.mark.parametrize(("texts_in_block", "grams_in_block"), [(2000, 2_000_000), (9, 2_000_000), (2000, 900), (2000, 400)])
def test_every_link_counts_once(spark, monkeypatch, texts_in_block, grams_in_block):
    """Texts share small and large buckets, in one block or in several, some of them empty."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", texts_in_block)
    monkeypatch.setattr(near_duplicates, "BLOCK_GRAMS", grams_in_block)
    pick, rows = random.Random(9), []
    for original in (words(31, 150), words(32, 150)):
        for _ in range(45):
            copy = list(original)
            for place in pick.sample(range(150), pick.randrange(5)):
                copy[place] = f"new{len(rows)}"
            rows.append((len(rows), " ".join(copy)))
    got = by_id(near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)))
    sets = {i: set(near_duplicates.ngram_set(t).tolist()) for i, t in rows}
    alike = lambda a, b: len(a & b) / len(a | b) >= 0.8
    expected = {i: sum(alike(sets[i], s) for s in {frozenset(s) for s in sets.values()} if s != sets[i]) for i in sets}
    assert {i: r["n_links"] for i, r in got.items()} == expected
    assert 10 < max(expected.values()) < 45


def test_mix_reaches_targets_and_does_not_depend_on_partitions(docs, texts):
    mixed = by_id(source_mix.mix_sources(docs))
    assert mixed == by_id(source_mix.mix_sources(docs.repartition(1)))
    assert all(0 <= r["copies"] <= 2 and r["size"] == len(texts[i].encode().split()) for i, r in mixed.items())
    assert source_mix.word_target([100, 100, 0], [5, 1, 1], 1.5, 2) == pytest.approx([200, 100, 0])


def test_mix_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK_ROWS", 40)
    monkeypatch.setattr(source_mix, "TREE_WIDTH", 3)
    docs = spark.range(900).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', cast(1 + id % 9 as int))").alias("text"), F.expr("concat('s', id % 2)").alias("source")
    )
    rows = source_mix.mix_sources(docs).collect()
    assert len(rows) == 900
    taken, target = {}, {}
    for r in rows:
        taken[r["source_size"], r["target"]] = taken.get((r["source_size"], r["target"]), 0) + r["copies"] * r["size"]
    assert all(abs(n - key[1]) <= 9 for key, n in taken.items()), (taken, target)


def test_leaks_are_found_with_other_values_and_accidents_are_not(spark):
    item = "A train leaves Boston at 30 km per hour and meets another train from Boston after 5 hours near the old bridge"
    texts = [
        f"well {item} ok",
        f"well {item.replace('Boston', 'Berlin').replace('30', '70')} ok",
        f"well {item.replace('Boston', 'Berlin', 1)} ok",  # the rest is word for word
        "nothing of the kind", "", None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(docs, items)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(0, 1), (1, 1), (2, 1)]
    assert decontamination.find_leaks(docs, items.limit(0)).isEmpty()


def leaks(spark, item, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    return sorted(r["doc_id"] for r in found.collect())


def test_leaks_are_found_in_any_letter_case_and_line_width(spark):
    item = "A train leaves Boston at 30 km per hour and meets Ann and Bob from Berlin after 5 hours near the old bridge"
    assert leaks(spark, item, item.upper(), item.lower(), item.replace(" ", "\n"), item.title()) == [0, 1, 2, 3]


def test_equal_numbers_may_become_different_ones(spark):
    item = "A basket holds 5 apples and 5 pears and we take some of them home so how many are left"
    assert leaks(spark, item, item.replace("5 apples", "7 apples").replace("5 pears", "9 pears")) == [0]


def test_one_stray_name_does_not_hide_a_leak_but_random_names_do(spark):
    item = "we saw Ann buy bread and then Ann sold it while Ann was away and later Ann came back and Ann ate all"
    mostly = item.replace("Ann", "Kim").replace("Kim", "Tom", 1)
    mixed = item
    for name in ("Kim", "Tom", "Eve", "Max", "Pia"):
        mixed = mixed.replace("Ann", name, 1)
    assert leaks(spark, item, mostly, mixed) == [0]


def test_names_that_begin_sentences_may_be_exchanged(spark):
    item = "Ann has 5 apples. Ann buys 3 more apples. Ann gives 2 apples to Bob. How many apples are left now?"
    assert leaks(spark, item, item.replace("Ann", "Kim"), item.replace("Ann", "Élise").replace("5", "8")) == [0, 1]


def test_personal_data():
    tagger = personal_data.trained_tagger(personal_data.LABELLED_LINES)
    text = "x a.b@mail.example.com 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111, +1 (212) 555-0188 or (212) 555-0188 v2.0"
    (base, every), = personal_data.find_spans([text], tagger)
    pieces = lambda spans: {k: [text[a:b] for a, b in v] for k, v in spans.items()}
    assert pieces(base) == {
        "email": ["a.b@mail.example.com"], "ip": ["10.0.0.25"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (212) 555-0188"],
    }
    assert "(212) 555-0188" in pieces(every)["phone"]
    assert personal_data.pattern_spans("1" * 200_000 + "@" + "a" * 100_000)["email"] == []


def test_redaction_keeps_other_columns(docs):
    clean = personal_data.redact(docs)
    assert clean.columns == docs.columns and clean.filter("text IS NULL").count() == 1


def test_license_templates():
    n, places, base, labels = license_scan.scan_text("Licensed under the Apache License, Version 2.0. All rights reserved, all rights reserved")
    assert (n, places, base, labels) == (14, [8, 11], ["reserved"], ["apache-2.0"])
    assert license_scan.scan_text("Copyright (c) 2020 Ann Lee. All rights reserved")[3] == ["copyright-notice"]
    assert license_scan.scan_text("licensed under the apache licence 2.0")[3] == []
    assert license_scan.scan_text(None) == (0, [], [], [])


def test_url_rules_and_empty_urls(spark):
    urls = ["http://a.example.org/en/12?x", "HTTP://Example.ORG/es/", "https://x.com/de/1", "x.com/de/", None, "http://b.net#/q", "http://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(5, 1)], "page_id long, good int")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in url_reputation.judge_urls(pages, outcomes).collect()}
    assert got == {
        0: ("a.example.org", "/en/12", "example.org/en/1"), 1: ("example.org", "/es/", "example.org/es/"),
        2: ("x.com", "/de/1", "com/de/"), 3: ("", "", None), 4: ("", "", None), 5: ("b.net", "", None), 6: ("org", "", None),
    }


def test_fingerprints_follow_the_edit(docs, texts):
    got = by_id(spot_signatures.fingerprint_documents(docs))
    ids = sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        cut = len(texts[i]) // 4
        edited = texts[i][: len(texts[i]) - cut] + texts[following][:cut]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0]["fingerprint"] == got[1]["fingerprint"] and got[0]["near_next"] == 1.0
    assert got[12]["near_edited"] > 0.5 > got[12]["near_next"]
    assert [got[i]["class_id"] for i in ids] == [0, 0, 2, 3, 0, 5, 6, 7, 7, 9, 10, 11, 12, 13]


def test_language_on_held_out_documents(spark):
    alphabet = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    pick = random.Random(2)
    rows = [
        (i, " ".join("".join(pick.choices(letters, k=5)) for _ in range(30)), lang)
        for i, (lang, letters) in enumerate(list(alphabet.items()) * 60)
    ] + [(900, None, "aa"), (901, "12 34² ½", "bb"), (902, "abcde abcde", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.filter(~language_id.is_held_out()))
    got = language_id.identify_languages(docs, model).collect()
    assert sum(r["lang"] != r["lang_pred"] for r in got if r["doc_id"] < 900) == 0
    assert {r["doc_id"]: r["lang_pred"] for r in got if r["doc_id"] >= 900} == {900: "und", 901: "und", 902: "aa"}


def test_licences_by_their_whole_text():
    labels = lambda text: license_scan.scan_text(text)[3]
    plain = lambda text: text.replace("[[", "").replace("]]", "").replace("{{12}}", "the University of Nowhere")
    mit, bsd2, bsd3 = (plain(next(t for label, t in reversed(license_scan.LICENSE_TEMPLATES) if label == own)) for own in ("mit", "bsd-2-clause", "bsd-3-clause"))
    assert labels(f"Copyright (c) 2020 Ann Lee\n{mit}") == ["mit"] and labels(mit.upper()) == ["mit"]
    assert labels(bsd2) == ["bsd-2-clause"] and labels(bsd3) == ["bsd-3-clause"]
    assert labels(mit.replace("without restriction", "except that commercial use is forbidden")) == []
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version."
    )
    assert labels(notice) == ["gpl-3.0"] and labels(notice.replace("version 3", "version 2")) == ["gpl-2.0"]


def test_secrets_are_found_and_removed(spark):
    """The tokens are made up for the test."""
    pick = random.Random(8)
    tokens = ["".join(pick.choices("0123456789abcdef", k=n)) for n in (32, 40, 40, 64)]
    rows = [(i, f'Zoë says: token = "{t}"!') for i, t in enumerate(tokens)] + [(9, "id 123e4567-e89b-12d3-a456-426614174000")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(docs))
    assert [found[i]["spans"] for i in (0, 1, 2, 3, 9)] == [f"secret:19:{19 + len(t)}" for t in tokens] + [""]
    assert all(r["base_spans"] == "" for r in found.values())
    assert {r["text"] for r in personal_data.redact(docs).collect()} == {'Zoë says: token = "[SECRET]"!', rows[-1][1]}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert source_mix.mix_sources(none).isEmpty() and spot_signatures.fingerprint_documents(none).isEmpty()
    assert near_duplicates.near_duplicate_classes(none).isEmpty() and passage_dedup.drop_repeated_passages(none).isEmpty()
    assert language_id.train_language_model(none).languages == [] and personal_data.find_personal_data(none).isEmpty()
    assert url_reputation.judge_urls(
        spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "page_id long, good int")
    ).isEmpty()
