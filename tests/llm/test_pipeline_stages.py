"""Each stage of the corpus pipeline on a small table made up for the test: nulls, repeated rows, odd columns."""

import random

import corpus_pipeline as stages
import pytest
from pyspark.sql import functions as F

ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    pick = random.Random(1)
    letters = {"aa": "abcde", "bb": "fghij"}
    text = lambda lang, n=60: " ".join("".join(pick.choices(letters[lang], k=5)) for _ in range(n))
    rows = [(i, text(lang), lang, f"s{i % 3}" if i % 4 else None) for i, lang in enumerate(["aa", "bb"] * 40)]
    rows += [rows[5], (100, rows[7][1], "bb", "s1"), (101, None, "aa", None), (102, "", None, "s1"), (103, "12 34", "aa", "s2")]
    rows += [(104, f"{text('aa', 9)} {ITEM}", "aa", "s0"), (105, f"{text('bb', 9)} ann@example.com", "bb", "s0")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    odd = [F.lit("x").alias(c) for c in ("taken_id", "taken_copies", "class_id", "score", "copies", "item_id")]
    return frame.select("*", F.length("text").cast("long").alias("n_chars"), *odd).repartition(3)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(df):
    return sorted(r["doc_id"] for r in df.collect())


def test_stages(spark, docs, tables_dir):
    everything = kept(docs)
    found = {name: stage(spark, docs, tables_dir) for name, stage in stages.STAGES}
    assert all(df.columns == docs.columns for name, df in found.items() if name != "source_mix")
    assert kept(found["language"]) == [i for i in everything if i not in (101, 102, 103)]
    assert kept(found["near_duplicates"]) == [i for i in everything if i != 100]
    assert kept(found["decontamination"]) == [i for i in everything if i != 104]
    clean = found["personal_data"]
    assert kept(clean) == everything and clean.where("doc_id = 105").first()["text"].endswith("[EMAIL]")
    assert clean.where("n_chars <> length(text)").isEmpty()
    mixed = found["source_mix"]
    assert mixed.columns == [*docs.columns, "copy_no"] and set(kept(mixed)) <= set(everything)
    assert mixed.agg(F.max("copy_no")).first()[0] <= 2


def test_empty_tables_stay_empty(spark, docs, tables_dir):
    for name, stage in stages.STAGES:
        assert stage(spark, docs.limit(0), tables_dir).isEmpty(), name
