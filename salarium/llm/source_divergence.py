"""How far the sources of a language differ in the words they use.

Each (language, source) group has a column: its count of every kept term.
The vocabulary is reordered so that terms with equal counts stand together,
and cut into stretches.  In a stretch each column shrinks to runs of equal
probability.  Two columns are compared once for each piece between their run
boundaries, and the difference counts as often as the piece has terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.llm.ordering import numbered
from salarium.llm.tables import read_table
from salarium.workspace import checkpointed

#: Documents of a language that a term must occur in, and terms reported for each group.
LEAST_DOCUMENTS, TOP_TERMS = 10, 10

#: Terms of a stretch of the vocabulary, and entries counted in a task before they are passed on.
STRETCH, _HELD = 4096, 200_000

#: Probabilities are whole billionths.
UNIT = 1_000_000_000

# ASCII letters become lower case, all other ASCII characters spaces; the bytes of other characters stay.
_LETTERS = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalpha() else c if c > 127 else 32 for c in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of letters and non-ASCII characters; only A to Z are lower-cased."""
    return text.encode().translate(_LETTERS).split(b" ")


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences, and documents with the term, summed within tasks."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def flush(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, seen) in found.items():
            n.pop(b"", None)
            terms = list(n)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                pa.array([t.decode() for t in terms], pa.string()),
                pa.array(n.values(), pa.int64()), pa.array([seen[t] for t in terms], pa.int64()),
            ], schema=schema)
        found.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                n, seen = found.setdefault((lang, source), (Counter(), Counter()))
                own = Counter(terms_of(text))
                n.update(own)
                seen.update(own.keys())
            if sum(len(n) for n, _ in found.values()) > _HELD:
                yield from flush(found)
        yield from flush(found)

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")


def probability(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, from its count, that of all terms and their number; exact for any count."""
    wide = lambda c: c.cast("decimal(20,0)")
    share = F.call_function("div", wide(n + 2) * F.lit(UNIT).cast("decimal(10,0)"), wide(total + 2 * terms))
    return F.when(terms > 0, share + 1).otherwise(0)


def gap(p: Column, q: Column) -> Column:
    """Whole part of (p - q)**2 / (p + q)."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def runs(places: np.ndarray, values: np.ndarray, rest: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and values of the runs of a column of ``length`` that has ``values`` at ``places`` and else ``rest``."""
    column = np.full(length, rest, dtype=np.int64)
    column[places] = values
    starts = np.flatnonzero(np.diff(column, prepend=-1))
    return starts, column[starts]


def run_distance(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], length: int) -> int:
    """Sum of the gaps of two columns, each computed once for a piece between run boundaries."""
    starts = np.union1d(a[0], b[0])
    p, q = (values[np.searchsorted(own, starts, "right") - 1] for own, values in (a, b))
    return int(((p - q) ** 2 // (p + q) * np.diff(starts, append=length)).sum())


def _pair_distances(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, a, b, value) for all two sources of each language, a before b.

    ``entries`` (lang, place, source, p) has the probabilities of terms that
    occur, ``groups`` (lang, source, terms, p0) those of terms that don't.
    """

    def compare(own: pd.DataFrame, all_groups: pd.DataFrame) -> pd.DataFrame:
        first = all_groups.iloc[0]
        length = int(min(STRETCH, first["terms"] - first["stretch"] * STRETCH))
        by_source = {source: (e["place"].to_numpy() % STRETCH, e["p"].to_numpy()) for source, e in own.groupby("source")}
        none = (np.array([], dtype=np.int64),) * 2
        names, rest = all_groups["source"].tolist(), all_groups["p0"].tolist()
        columns = [runs(*by_source.get(name, none), p0, length) for name, p0 in zip(names, rest, strict=True)]
        pairs = [
            (*sorted((names[i], names[j])), run_distance(columns[i], columns[j], length))
            for i in range(len(names)) for j in range(i)
        ]
        return pd.DataFrame(pairs, columns=["a", "b", "value"]).assign(lang=first["lang"])

    stretch = F.expr(f"place div {STRETCH}")
    last = F.greatest(F.expr(f"(terms - 1) div {STRETCH}"), F.lit(0))
    cut = entries.withColumn("stretch", stretch).groupBy("lang", "stretch")
    everywhere = groups.withColumn("stretch", F.explode(F.sequence(F.lit(0).cast("long"), last))).groupBy("lang", "stretch")
    parts = cut.cogroup(everywhere).applyInPandas(compare, "lang string, a string, b string, value long")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language: (lang, source, part, item, value, rank).

    Part ``pair`` has the distance of a source from each other one of its
    language.  Part ``term`` has the ``top_terms`` terms that set it apart from
    the whole language by being more frequent.  A null text, language or
    source reads as an empty one.  Terms in fewer than ``least_documents``
    documents of the language are left out; a source without any other is
    compared all the same, and a language without any has distances of 0.
    Repeated rows count each time.  An empty table gives no row.  Columns other
    than text, lang and source play no part.
    """
    plain = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    in_source = count_terms(plain).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )
    # Terms with equal counts in all sources have the same n and alike, and so neighbouring places.
    vocabulary = checkpointed(
        in_source.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
        .filter(F.col("docs") >= least_documents)
        .select("lang", "term", "n", "counts", F.xxhash64("counts").alias("alike"), F.xxhash64("term").alias("last"))
    )
    placed = numbered(vocabulary, "lang", "n", "alike", "last")
    entries = placed.select("lang", "term", "place", F.col("n").alias("all_n"), F.inline("counts"))
    in_lang = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("all_total"))
    totals = vocabulary.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = checkpointed(
        plain.select("lang", "source").distinct().join(in_lang, "lang", "left").join(totals, ["lang", "source"], "left")
        .fillna(0, ["terms", "all_total", "total"])
        .withColumn("p0", probability(F.lit(0), F.col("total"), F.col("terms")))
    )
    priced = entries.join(groups, ["lang", "source"]).withColumn("p", probability(F.col("n"), F.col("total"), F.col("terms")))
    pairs = _pair_distances(priced.select("lang", "place", "source", "p"), groups.select("lang", "source", "terms", "p0"))
    both = pairs.select("lang", F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))
    )).alias("_pair"), "value").select("lang", "_pair.source", F.lit("pair").alias("part"), "_pair.item", "value")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    overall = probability(F.col("all_n"), F.col("all_total"), F.col("terms"))
    terms = (
        priced.withColumn("q", overall).filter("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top_terms)
    )
    return both.withColumn("rank", F.row_number().over(best)).unionByName(terms)


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the sources of ``documents``, language by language."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
