"""Stored tables, the CSV sink and scans, and the workspace helpers."""

import collections
import json
import os

import pytest
from pyspark.sql import functions as F

from salarium.plans import database
from salarium.sources import store
from salarium.sources.csv_files import csv_scan_text, csv_scan_typed, read_csv_text, write_csv
from salarium.streaming import harvest_ingest
from salarium.workspace import checkpointed, new_dir


def test_replace_keeps_old_versions_and_reads_newest(spark):
    path = new_dir(spark, "store_test")
    first = store.replace_table(spark.createDataFrame([(1,), (2,)], "x int"), path)
    second = store.replace_table(spark.createDataFrame([(3,)], "x int"), path)
    assert first != second
    assert sorted(r["x"] for r in store.read_stored(spark, path).collect()) == [3]
    assert sorted(r["x"] for r in spark.read.parquet(first).collect()) == [1, 2]


def test_partitioned_replace_reads_back(spark):
    path = new_dir(spark, "store_test")
    df = spark.createDataFrame([("a", 2020), ("b", 2021), ("c", None)], "name string, year int")
    store.replace_table(df, path, partition_by=("year",))
    back = store.read_stored(spark, path, "name string, year int")
    assert sorted((r["name"], r["year"]) for r in back.collect()) == [("a", 2020), ("b", 2021), ("c", None)]


def test_append_accumulates(spark):
    path = new_dir(spark, "store_test")
    df = spark.createDataFrame([(1,)], "x int")
    store.append_table(df, path)
    store.append_table(df, path)
    assert spark.read.parquet(path).count() == 2


def test_bound_parameters_are_literal(spark):
    df = spark.createDataFrame([("O'Brien",), ("x' OR '1'='1",)], "name string")
    out = store.run_query(spark, "SELECT name FROM people WHERE name = :n", {"people": df}, {"n": "x' OR '1'='1"})
    assert [r["name"] for r in out.collect()] == ["x' OR '1'='1"]


# Made-up rows with the awkward text a CSV must carry.
AWKWARD = [
    ("  padded  ", 125, "Москва", "2019-01-01T00:00:00+0300"),
    ('say "hi"', None, None, "2019-02"),
    ("two\nlines", 0, "", None),
    ("", -5, "a,b", "x"),
    (None, 7, " nbsp ", "y"),
]


def test_csv_sink_round_trip(spark):
    df = spark.createDataFrame(AWKWARD, "name string, salary long, area_name string, published_at string")
    path = new_dir(spark, "csv_test")
    write_csv(df, path, overwrite=True)
    back = read_csv_text(spark, path).select(
        "name", F.col("salary").cast("long").alias("salary"), "area_name", "published_at"
    )
    got = collections.Counter(tuple(r) for r in back.collect())
    # Empty text reads back as null: the sink writes null as an empty cell.
    want = collections.Counter(tuple(None if v == "" else v for v in row) for row in AWKWARD)
    assert got == want


def test_typed_scan_binds_by_name(spark):
    path = new_dir(spark, "csv_test")
    df = spark.createDataFrame([("2019-01", "125.0", "Москва", "Программист"), ("2019-02", "NA", None, "x")],
                               "published_at string, salary string, area_name string, name string")
    write_csv(df, path, overwrite=True)
    out = csv_scan_typed(spark, path, {"name": "string", "salary": "bigint", "area_name": "string", "published_at": "string"})
    assert out.dtypes[1] == ("salary", "bigint")
    assert sorted(tuple(r) for r in out.collect()) == [("x", None, None, "2019-02"), ("Программист", 125, "Москва", "2019-01")]


# Made-up records: line breaks, quotes and commas in cells, quotes within plain cells, empty lines, too few and too many cells.
RECORDS = [
    '"1","two\nlines","x"', '2,5" pipe,"a ""b"", c"', '3,,""', '"4","\n\n""\n"",""\n","\r"', "", "5,short", '6,a,b,"too\nmany"',
    '"7","' + "long\n" * 60 + '",","', '8,  padded  ,"кириллица\r\n"', '"9","""","\n"""',
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_a_csv_file_read_in_splits_has_the_same_rows(spark, tmp_path, line_end):
    folder = tmp_path / "a, b"
    folder.mkdir()
    for name, records in (("a", RECORDS * 3), ("b", RECORDS[::-1]), ("c", [])):
        text = line_end.join(['"id","first\nname",c', *records]) if line_end == "\n" else line_end.join(["id,name,c", *records])
        (folder / f"{name}.csv").write_bytes(("\ufeff" + text).encode())
    whole = csv_scan_text(spark, str(folder))
    want = collections.Counter(map(tuple, whole.collect()))
    assert want.total() == 4 * (len(RECORDS) - 1)
    for split_bytes in (30, 120):
        got = csv_scan_text(spark, str(folder), split_bytes)
        assert got.columns == whole.columns
        assert collections.Counter(map(tuple, got.collect())) == want
        assert line_end == "\r" or got.rdd.getNumPartitions() > 3


def test_checkpoint_keeps_rows(spark):
    df = spark.range(100).select(F.col("id"), (F.col("id") % 7).alias("k"))
    kept = checkpointed(df.groupBy("k").count())
    assert kept.agg(F.sum("count")).first()[0] == 100


def test_new_dirs_are_fresh(spark):
    a, b = new_dir(spark, "x"), new_dir(spark, "x")
    assert a != b and not os.path.exists(a.removeprefix("file:"))


def test_a_query_of_a_stored_table_stores_nothing(spark, small_dir, monkeypatch):
    path = new_dir(spark, "vacancies_test")
    store.replace_table(database._stored(spark, small_dir), path, partition_by=("year",))
    first = database.table_query(spark, small_dir)
    monkeypatch.setattr(store, "replace_table", None)
    assert sorted(map(tuple, database.table_query(spark, small_dir, path=path).collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)


def test_quarantined_pages_are_those_without_a_good_body(spark, small_dir, tmp_path):
    """Two of the pages are spoilt for the test: an error and a body cut off."""
    landed = spark.read.parquet(f"{small_dir}/api_pages.parquet")
    error, cut = landed.limit(1).withColumns({"fetch_id": F.lit(-1), "http_status": F.lit(403)}), landed.limit(1)
    cut = cut.withColumns({"fetch_id": F.lit(-2), "body": F.substring("body", 1, 50)})
    pages = landed.unionByName(error).unionByName(cut)
    pages.write.parquet(f"{tmp_path}/landing")
    harvest_ingest.start_harvest_ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/progress").awaitTermination()
    found = {r["fetch_id"] for r in harvest_ingest.quarantined_pages(spark, f"{tmp_path}/table").collect()}

    def good(row):
        try:
            return row["http_status"] == 200 and isinstance(json.loads(row["body"]), dict)
        except ValueError:
            return False

    assert found and found == {r["fetch_id"] for r in pages.collect() if not good(r)}
