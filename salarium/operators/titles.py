"""Every title tried as a search term, by a hash join of title parts with terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions.text import trim_white
from salarium.operators.year_stats import floored_mean
from salarium.settings import BROADCAST_MAX_ROWS
from salarium.workspace import checkpointed

#: Lengths of the beginnings by which terms and places in titles find each other.
HEADS = (1, 4, 16, 64, 256)


def contained_terms(titles: DataFrame, terms: DataFrame) -> DataFrame:
    """(name, term) for each title of ``titles`` (name, distinct) and each of ``terms`` (term, distinct) that it contains.

    Matches are literal and may stand anywhere.  A term is looked up by its
    head, the longest beginning of a length in ``HEADS``.  Where a head stands
    in a title, the title is cut to the lengths of the terms that begin like
    that, and the parts are joined with the terms.  So long terms meet only
    where much of them agrees, and no title is tried against every term.
    Places and heads move as hashes; a collision costs a comparison, no more.
    """
    length = F.length("term")
    head = F.substring("term", F.lit(1), F.greatest(F.lit(1), *(F.when(length >= n, n) for n in HEADS)))
    lengths = checkpointed(terms.where("term <> ''").groupBy(F.xxhash64(head).alias("head")).agg(F.collect_set(length).alias("lengths")))
    # A title has hundreds of places, so titles are dealt to more tasks than their own size asks for.
    dealt = titles.where("name <> ''").repartition(int(titles.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    places = dealt.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place"))
    sized = places.select("name", "place", F.explode(F.array(*map(F.lit, HEADS))).alias("n")).where("place + n - 1 <= length(name)")
    heads = sized.select(F.xxhash64("name").alias("title"), "place", F.xxhash64(F.substring("name", F.col("place"), F.col("n"))).alias("head"))
    # Spark takes the places for as few as their titles: left to itself, it may broadcast them.
    found = heads.join(lengths.hint("broadcast" if lengths.count() <= BROADCAST_MAX_ROWS else "merge"), "head")
    begun = found.join(titles.select("name", F.xxhash64("name").alias("title")), "title")
    parts = begun.select("name", "place", F.explode("lengths").alias("length")).where("place + length - 1 <= length(name)")
    cut = parts.select("name", F.substring("name", F.col("place"), F.col("length")).alias("term"))
    return cut.join(terms.select("term"), "term").select("name", "term").distinct()


def title_directory(rows: DataFrame) -> DataFrame:
    """(term, titled, vacancies, avg_salary) for every title of ``rows`` (name, salary).

    A term is a title without outer white space.  ``vacancies`` are the rows
    whose title contains it, ``titled`` those whose title is the term itself;
    a missing salary counts as 0 in the mean.  Rows are summed by title before
    any is searched.
    """
    titles = checkpointed(rows.where("name IS NOT NULL").groupBy("name").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("salary"), F.lit(0)).alias("pay")
    ))
    terms = checkpointed(titles.groupBy(trim_white(F.col("name")).alias("term")).agg(F.sum("n").alias("titled")).where("term <> ''"))
    found = contained_terms(titles, terms).join(titles, "name").groupBy("term").agg(F.sum("n").alias("vacancies"), F.sum("pay").alias("pay"))
    return terms.join(found, "term").select("term", "titled", "vacancies", floored_mean(F.col("pay"), F.col("vacancies")).alias("avg_salary"))
