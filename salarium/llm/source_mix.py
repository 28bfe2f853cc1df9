"""Mixing sources to target weights by dependent rounding.

Every document of a source should be taken the same fractional number of
times.  The fractions are rounded to whole copies in pairs: mass moves at
random from one document to the other until one of the two is whole, and the
words taken by the pair stay the same.  What is left of a block of documents
is one fraction, which meets those of other blocks in a reduction tree.  So
each source's words end within one document of its target, and each document
keeps its expected number of copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.tables import read_table
from salarium.workspace import checkpointed

#: Weights of the sources in code point order, repeated as often as needed.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)

#: Documents rounded together in one task, and leftovers that meet in one node of the tree.
BLOCK_ROWS, TREE_WIDTH = 20_000, 64

_WORD = r"[^ \t\n\x0B\f\r]+"


def word_target(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take from each source.

    ``share`` times all words is dealt out by weight; no source gives more
    than ``most`` times its own words, and what it can't give is dealt out
    among the others.
    """
    targets = [0.0] * len(sizes)
    left = share * sum(sizes)
    free = [i for i, size in enumerate(sizes) if size > 0]
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit > most * sizes[i]]
        for i in full or free:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in set(full)]
    return targets


def round_in_pairs(sizes: np.ndarray, chances: np.ndarray, random: np.ndarray) -> np.ndarray:
    """``chances`` after pairing: all 0 or 1 but for one at most.

    The sum of size times chance stays the same, and so does the expected
    value of each chance.  ``random`` has one number of [0, 1) for each row.
    """
    out = chances.astype(float).copy()
    open_row = -1
    for i in np.flatnonzero((out > 0) & (out < 1)):
        if open_row < 0:
            open_row = i
            continue
        p, q, ratio = out[open_row], out[i], sizes[open_row] / sizes[i]
        up, down = min(1 - p, q / ratio), min(p, (1 - q) / ratio)
        move = up if random[i] * (up + down) < down else -down
        p, q = p + move, q - move * ratio
        # One of the two has reached 0 or 1, up to the last digits.
        p, q = (round(x) if min(abs(x), abs(1 - x)) < 1e-9 else x for x in (p, q))
        out[open_row], out[i] = p, q
        open_row = open_row if 0 < p < 1 else i if 0 < q < 1 else -1
    return out


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has doc_id, source and text; other columns are ignored.  A
    repeated row is a document of its own, a null text has no words, and the
    null source counts as one source.  Returns doc_id, size (words),
    source_size, target (of its source) and copies.  The result depends on
    the rows and ``seed`` alone, not on how they are partitioned.

    The totals are gathered as one row for each source, as many as there are
    weights to choose.
    """
    sized = checkpointed(docs.select("doc_id", "source", _n_words().alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8")))
    sizes = [r["size"] for r in totals]
    targets = word_target(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    blocks = [max(1, -(-r["rows"] // BLOCK_ROWS)) for r in totals]
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], n, t, b, i) for i, (r, n, t, b) in enumerate(zip(totals, sizes, targets, blocks, strict=True))],
        "name string, source_size long, target double, blocks int, source_no int",
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("rate", rate)
        .select(
            "doc_id", "size", "source_size", "target", "source_no",
            F.floor("rate").cast("int").alias("whole"),
            F.when(F.col("size") > 0, F.col("rate") - F.floor("rate")).otherwise(0.0).alias("chance"),
            F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block"),
        )
    )
    finished = []
    most_blocks = max(blocks, default=1)
    while True:
        last = most_blocks == 1
        rounded = rows.groupBy("source_no", "block").applyInPandas(_rounder(seed, last), rows.schema)
        if last:
            finished.append(rounded)
            break
        rounded = checkpointed(rounded)
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        finished.append(rounded.filter(~is_open))
        rows = rounded.filter(is_open).withColumn("block", F.floor(F.col("block") / TREE_WIDTH).cast("int"))
        most_blocks = -(-most_blocks // TREE_WIDTH)
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select(
        "doc_id", "size", "source_size", "target",
        (F.col("whole") + F.col("chance").cast("int")).alias("copies"),
    )


def _n_words():
    return F.coalesce(F.length(F.regexp_replace(F.regexp_replace("text", _WORD, "w"), r"[^w]+", "")), F.lit(0)).cast("long")


def _rounder(seed: int, last: bool):
    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        # Long documents first, so that what stays open at the end is short.
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        key = [seed, int(rows["source_no"][0]), int(rows["block"][0]), len(rows)]
        random = np.random.default_rng(key).random(len(rows))
        chance = round_in_pairs(rows["size"].to_numpy(float), rows["chance"].to_numpy(), random)
        if last:  # the source's only fraction left goes to the nearer side
            chance = np.round(chance)
        return rows.assign(chance=chance)

    return rounded


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every row of ``documents``."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
