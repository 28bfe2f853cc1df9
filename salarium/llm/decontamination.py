"""Finding benchmark passages in documents, also with other numbers and names.

Numbers, units and names become typed placeholders, so a question keeps its
template when its values are exchanged.  Windows of template words are
matched by hash, and so are windows of the plain lower-cased words.  Where windows line up, the names behind the placeholders
are compared: windows in which a name of the benchmark stands for another
name than elsewhere do not count, unless they repeat the benchmark word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.llm.tables import read_table

#: Template words in a window, how many of them must be words proper, and the
#: matching windows that make a leak (13 words in a row have six).
WINDOW, LEAST_PROPER, LEAST_WINDOWS = 8, 4, 6

#: Windows of the benchmark that are sent to every task; more are joined by shuffle.
BROADCAST_WINDOWS = 1_000_000

UNITS = (
    "%", "$", "€", "£", "cent", "cents", "cm", "day", "days", "dollar", "dollars", "euro", "euros", "feet", "foot",
    "g", "gram", "grams", "hour", "hours", "inch", "inches", "kg", "kilograms", "kilometers", "km", "liter", "liters",
    "m", "meter", "meters", "mile", "miles", "minute", "minutes", "ml", "mm", "month", "months", "percent", "pound",
    "pounds", "second", "seconds", "week", "weeks", "year", "years",
)

#: A word; one space before it marks a capitalised word that does not begin a sentence.
_WORD = r"(?:(?<=[\p{L}\p{N},;:]) (?=\p{Lu}))?[\p{L}\p{N}]+(?:[.,][0-9]+)*|[%$€£]"


def marked_words(text: Column) -> Column:
    """Words of the text; those that look like names carry a mark."""
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def _plain(word: Column) -> Column:
    return F.lower(F.ltrim(word))


def _is_name(word: Column) -> Column:
    """Whether the word is capitalised, also at the start of a sentence."""
    first = F.substring(F.ltrim(word), 1, 1)
    return word.startswith(" ") | (((word < "a") | (word > "~")) & (F.lower(first) != first))


def _bound(value: Column, result) -> Column:
    """``result(value)`` with ``value`` computed once, though a lambda reads it often."""
    return F.element_at(F.transform(F.array(value), result), 1)


def _readings(words: Column, result) -> Column:
    """``result`` of three readings of the words, each an array of a code for every word.

    The plain reading finds copies in any letter case.  In the second, numbers,
    units and marked names are placeholders; in the third, so is every
    capitalised word, since a name may begin a sentence.
    """
    code = lambda word: F.xxhash64(F.lit(word))
    name, number, unit = (code(f"<{kind}>") for kind in ("name", "number", "unit"))

    def template(word: Column, plain: Column) -> Column:
        return (
            F.when(word.startswith(" "), name)
            .when((word >= "0") & (word < ":"), number)
            .when(plain.isin(*map(code, UNITS)), unit)
            .otherwise(plain)
        )

    def read(words: Column) -> Column:
        plain = F.transform(words, lambda w: F.xxhash64(_plain(w)))
        marked = lambda plain: F.transform(words, lambda w, i: template(w, F.get(plain, i)))
        every = lambda marked: F.transform(words, lambda w, i: F.when(_is_name(w), name).otherwise(F.get(marked, i)))
        return _bound(plain, lambda p: _bound(marked(p), lambda m: _bound(every(m), lambda e: result(p, m, e))))

    return _bound(words, read)


def _starts(codes: Column) -> Column:
    """First places of the windows."""
    return F.when(F.size(codes) >= WINDOW, F.sequence(F.lit(0), F.size(codes) - WINDOW))


def _window(codes: Column, start: Column) -> Column:
    """Hash of a window; its codes are read one by one, as ``slice`` copies the whole array each time."""
    return F.xxhash64(*(F.get(codes, start + k) for k in range(WINDOW)))


def _windows(*readings: Column) -> Column:
    """For every window, in order, its distinct hashes in the readings."""
    hashes = lambda i: F.array_distinct(F.array(*(_window(r, i) for r in readings)))
    return F.transform(_starts(readings[0]), hashes)


def _benchmark_windows(items: DataFrame) -> DataFrame:
    """Rows (window, item_id, item_place, needed): windows of each reading, and how many must match.

    Where a reading has placeholders, a window needs enough proper words.
    """

    def windows(*readings: Column) -> Column:
        proper = lambda r, i: sum((F.get(r, i + k) == F.get(readings[0], i + k)).cast("int") for k in range(WINDOW))
        return F.transform(_starts(readings[0]), lambda i: F.array(*(
            F.when(F.lit(r is readings[0]) | (proper(r, i) >= LEAST_PROPER), _window(r, i)) for r in readings
        )))

    return (
        items.select("item_id", F.posexplode(_readings(F.col("words"), windows)).alias("item_place", "hashes"))
        .select("item_id", "item_place", F.posexplode("hashes").alias("reading", "window"))
        .filter("window IS NOT NULL")
        .withColumn("needed", F.least(F.count("*").over(Window.partitionBy("item_id", "reading")), F.lit(LEAST_WINDOWS)))
        .groupBy("window", "item_id", "item_place").agg(F.min("needed").alias("needed"))
    )


def _agreeing(places: Column, begin: Column, aligned: Column) -> Column:
    """Places of the matching windows whose names agree with the rest of the match.

    ``aligned`` has the words (item, doc) from the place ``begin``.  A name of
    the item must stand for the name that it mostly stands for; equal numbers
    and units may become different ones.  A window in the item's own words
    always counts.
    """
    covers = lambda place, at: (at >= place) & (at < place + WINDOW)
    words = F.transform(aligned, lambda p, i: F.struct(
        (begin + i).alias("at"), _plain(p["item"]).alias("item"), _plain(p["doc"]).alias("doc"),
        (_is_name(p["item"]) & _is_name(p["doc"])).alias("name"),
    ))
    rank = lambda t: F.struct(t["n"], t["item"] != t["doc"], t["doc"])

    def judged(words: Column, names: Column, tally: Column) -> Column:
        usual = F.filter(tally, lambda t: ~F.exists(tally, lambda o: (o["item"] == t["item"]) & (rank(o) > rank(t))))
        strays = lambda usual: F.filter(
            names, lambda s: ~F.exists(usual, lambda u: (u["item"] == s["item"]) & (u["doc"] == s["doc"]))
        )
        return _bound(_bound(usual, strays), lambda strays: F.filter(places, lambda place: (
            ~F.exists(strays, lambda s: covers(place, s["at"]))
            | ~F.exists(words, lambda w: covers(place, w["at"]) & (w["item"] != w["doc"]))
        )))

    def tallied(names: Column) -> Column:
        pairs = F.transform(names, lambda s: F.struct(s["item"].alias("item"), s["doc"].alias("doc")))
        return _bound(pairs, lambda pairs: F.transform(F.array_distinct(pairs), lambda v: F.struct(
            v["item"].alias("item"), v["doc"].alias("doc"), F.size(F.filter(pairs, lambda p: p == v)).alias("n")
        )))

    matched = lambda s: s["name"] & F.exists(places, lambda place: covers(place, s["at"]))
    return _bound(words, lambda words: _bound(F.filter(words, matched), lambda names: _bound(
        tallied(names), lambda tally: judged(words, names, tally)
    )))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item or a re-parameterised copy of it.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  Returns doc_id, item_id, n_windows (that match) and
    place (word of the document where the match begins), one row for each
    pair.  Repeated rows give one result; null texts and items shorter than a
    window match nothing; either table may be empty.
    """
    items = benchmark.filter("text IS NOT NULL").select("item_id", marked_words(F.col("text")).alias("words")).distinct()
    windows = _benchmark_windows(items)
    if windows.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    texts = docs.filter("text IS NOT NULL").select("doc_id", "text")
    runs = (
        texts.select("doc_id", F.posexplode(_readings(marked_words(F.col("text")), _windows)).alias("doc_place", "hashes"))
        .select("doc_id", "doc_place", F.explode("hashes").alias("window"))
        .join(windows, "window")
        .groupBy("doc_id", "item_id", (F.col("doc_place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set("item_place").alias("places"), F.min("needed").alias("needed"))
        .withColumns({"begin": F.array_min("places"), "end": F.array_max("places") + WINDOW})
    )
    sides = runs.join(items.withColumnRenamed("words", "item_words"), "item_id").join(texts, "doc_id")
    piece = lambda words, start: F.slice(words, start + 1, F.col("end") - F.col("begin"))
    aligned = F.arrays_zip(
        piece(F.col("item_words"), F.col("begin")).alias("item"),
        piece(marked_words(F.col("text")), F.col("begin") + F.col("shift")).alias("doc"),
    )
    return (
        sides.withColumn("places", _agreeing(F.col("places"), F.col("begin"), aligned))
        .filter(F.size("places") > 0)
        .groupBy("doc_id", "item_id")
        .agg(
            F.sum(F.size("places")).alias("n_windows"),
            F.min(F.array_min("places") + F.col("shift")).alias("place"),
            F.min("needed").alias("needed"),
        )
        .filter("n_windows >= needed")
        .select("doc_id", "item_id", "n_windows", "place")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a row of ``documents`` and an item of ``benchmark`` that it holds."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
