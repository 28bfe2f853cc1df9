"""Near-duplicate documents by the Jaccard likeness of their word n-grams.

Each text becomes the set of its n-grams.  MinHash values of the set are cut
into bands, as many and as long as the wanted recall needs, and texts that
share a band are compared on their full sets.  Texts with equal sets are one
text from the start.  In a small bucket the pairs are listed and compared.
The texts of a large one meet in blocks that hold their sets; a block counts
the links of each text and says which texts belong together, so what leaves it
grows with the texts and not with the pairs.
"""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.components import connected_components
from salarium.llm.tables import map_rows, read_table
from salarium.workspace import checkpointed

#: Words in an n-gram, least likeness, and the share of such pairs that must meet in a band.
NGRAM_WORDS, LEAST_LIKENESS, TARGET_RECALL = 5, 0.8, 0.9999

#: MinHash values of a text at most; texts in a bucket whose pairs are listed;
#: texts and n-grams in a block of a larger bucket.
MOST_HASHES, SMALL_BUCKET, BLOCK_TEXTS, BLOCK_GRAMS = 80, 12, 2000, 2_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def band_shape(least: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows of a band): the longest bands with which a pair of
    likeness ``least`` meets with probability ``recall``."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - least)), 1)
    for rows in range(2, 20):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - least**rows))
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def ngram_set(text: str | None, n: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of the lower-cased text.

    A shorter text is one n-gram; a text without words has none.
    """
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    codes = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    size = min(n, len(words))
    grams = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        grams = (grams ^ codes[i : len(codes) - size + 1 + i]) * _MIX
        grams ^= grams >> np.uint64(31)
    return np.unique(grams)


class BandHasher:
    """MinHash values of n-gram sets, and the hashes of their bands."""

    def __init__(self, bands: int, rows: int, seed: int = 7) -> None:
        self.bands, self.rows = bands, rows
        random = np.random.default_rng(seed)
        self.factors = random.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.offsets = random.integers(0, 2**63, bands * rows, dtype=np.uint64)

    def values(self, grams: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), np.iinfo(np.uint64).max, dtype=np.uint64)
        for part in range(0, len(grams), 4096):
            values = grams[part : part + 4096, None] * self.factors + self.offsets
            np.minimum(least, (values ^ (values >> np.uint64(32))).min(axis=0), out=least)
        return least

    def band_hashes(self, least: np.ndarray) -> np.ndarray:
        out = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in least.reshape(self.bands, self.rows).T:
            out = (out ^ row) * _MIX
            out ^= out >> np.uint64(29)
        return out.view(np.int64)


def _listed_pairs(small: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), a < b, of texts that share a small bucket."""
    return (
        small.groupBy("band").agg(F.collect_list("text_id").alias("texts"))
        .select("texts", F.explode("texts").alias("a")).select("a", F.explode("texts").alias("b"))
        .filter("a < b").distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose n-gram sets are alike."""
    side = lambda name: sets.select(F.col("text_id").alias(name), F.col("grams").alias(f"{name}_grams"))

    def compare(batch: dict) -> list:
        alike = []
        for a, b in zip(batch["a_grams"], batch["b_grams"], strict=True):
            a, b = np.frombuffer(a, dtype=np.uint32), np.frombuffer(b, dtype=np.uint32)
            both = len(np.intersect1d(a, b, assume_unique=True)) if min(len(a), len(b)) >= least * max(len(a), len(b)) else 0
            alike.append(both / (len(a) + len(b) - both) >= least)
        return [batch["a"], batch["b"], alike]

    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_grams", "b_grams")
    return map_rows(joined, "a long, b long, alike boolean", compare).filter("alike").select("a", "b")


def links_in_block(
    sets: list[np.ndarray], bands: np.ndarray, listed: np.ndarray, place: int, blocks: np.ndarray, across: bool, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """(links of each text, first text of its group) among the texts of a block pair.

    ``bands`` has a row of band hashes for each text, and ``listed`` says which
    of them belong to small buckets.  A pair counts only in the first large
    bucket that it shares, here that of band ``place``, and not if it shares a
    small one.  With ``across``, the texts of two different blocks are compared
    across them only; if one of the blocks is empty, there is nothing to compare.
    """
    links, group = np.zeros(len(sets), dtype=np.int64), np.arange(len(sets))
    if across and blocks.min() == blocks.max():
        return links, group
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.zeros(codes.max() + 1, dtype=np.uint8)
    for i in range(len(sets) - 1):
        mine = codes[starts[i] : starts[i] + sizes[i]]
        own[mine] = 1
        both = np.add.reduceat(own[codes[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1], dtype=np.int64)
        own[mine] = 0
        alike = i + 1 + np.flatnonzero(both / (sizes[i] + sizes[i + 1 :] - both) >= least)
        if across:
            alike = alike[blocks[alike] != blocks[i]]
        shared = bands[alike] == bands[i]
        alike = alike[(shared.argmax(axis=1) == place) & ~(shared & listed[i]).any(axis=1)] if len(alike) else alike
        if len(alike):
            links[i] += len(alike)
            links[alike] += 1
            joined = np.zeros(len(sets), dtype=bool)
            joined[group[alike]] = joined[group[i]] = True
            group[joined[group]] = np.flatnonzero(joined)[0]
    return links, group


def _block_links(large: DataFrame, sketches: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Rows (a, b, n): text a has n links in a block, by which it belongs to text b.

    ``large`` has the rows (place, band, text_id) of large buckets, ``sketches``
    the bands of their texts and which of these are listed.  A bucket is dealt
    into blocks of bounded size, and every two blocks meet in a task.
    """
    members = large.join(sketches, "text_id").join(sets, "text_id")
    sizes = (
        large.join(sets.select("text_id", F.length("grams").alias("size")), "text_id").groupBy("place", "band")
        .agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / (4 * BLOCK_GRAMS))).alias("blocks"))
    )
    dealt = (
        members.join(sizes, ["place", "band"]).withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "place", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "block", "text_id", "bands", "listed", "grams",
        )
    )
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])

    def meet(block: pa.Table) -> pa.Table:
        ids = block["text_id"].to_numpy()
        matrix = lambda name: np.array(block[name].to_pylist())
        grams = [np.frombuffer(g, dtype=np.uint32) for g in block["grams"].to_pylist()]
        place, low, high = (block[name][0].as_py() for name in ("place", "low", "high"))
        links, group = links_in_block(
            grams, matrix("bands"), matrix("listed"), place, block["block"].to_numpy(), low != high, least
        )
        found = np.flatnonzero(links)
        return pa.Table.from_arrays([pa.array(c) for c in (ids[found], ids[group[found]], links[found])], schema=schema)

    return dealt.groupBy("place", "band", "low", "high").applyInArrow(meet, "a long, b long, n long")


def near_duplicate_classes(
    docs: DataFrame, least: float = LEAST_LIKENESS, recall: float = TARGET_RECALL, n: int = NGRAM_WORDS
) -> DataFrame:
    """Class of every document: those linked to it directly or through others.

    ``docs`` has doc_id and text; other columns are ignored, and so are rows
    without an id.
    Returns doc_id, class_id (smallest id of the class), text_id (smallest
    id with the same n-gram set) and n_links (the compared texts that are alike; of
    a large group not all pairs are compared, only as many as show its class).
    Rows with the same id and text give one row.  A text without words is
    alike to nothing, not even to another one.
    """
    hasher = BandHasher(*band_shape(least, recall))

    def sketch(batch: dict) -> list:
        out: list[list] = [[], []]
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            grams = ngram_set(text, n)
            key = grams.tobytes() if len(grams) else b"empty %d" % doc_id
            out[0].append(hashlib.blake2b(key, digest_size=16).digest())
            out[1].append(hasher.band_hashes(hasher.values(grams)) if len(grams) else [])
        return [batch["doc_id"], *out]

    def gram_bytes(batch: dict) -> list:
        return [batch["doc_id"], [np.unique(ngram_set(t, n).astype(np.uint32)).tobytes() for t in batch["text"]]]

    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    sketched = checkpointed(map_rows(docs, "doc_id long, digest binary, bands array<long>", sketch))
    texts = checkpointed(sketched.groupBy("digest").agg(F.min("doc_id").alias("text_id")))
    sketches = sketched.join(texts, "digest").filter("doc_id = text_id").dropDuplicates(["text_id"]).select("text_id", "bands")
    entries = checkpointed(sketches.select("text_id", F.posexplode("bands").alias("place", "band")))
    sizes = entries.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    shared = checkpointed(entries.join(sizes, "band"))
    small, large = shared.filter(F.col("n") <= SMALL_BUCKET), shared.filter(F.col("n") > SMALL_BUCKET).drop("n")

    wanted = shared.select(F.col("text_id").alias("doc_id")).distinct()
    sets = map_rows(docs.join(wanted, "doc_id", "left_semi"), "text_id long, grams binary", gram_bytes)
    sets = checkpointed(sets.dropDuplicates(["text_id"]))
    crowded = shared.groupBy("text_id").agg(
        F.max(F.col("n") > SMALL_BUCKET).alias("crowded"), F.collect_list(F.when(F.col("n") <= SMALL_BUCKET, F.col("band"))).alias("small")
    ).filter("crowded")
    placed = sketches.join(crowded, "text_id").select(
        "text_id", "bands", F.transform("bands", lambda band: F.array_contains("small", band)).alias("listed")
    )
    pairs = _verified(_listed_pairs(small), sets, least)
    both_ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link")
    links = checkpointed(
        pairs.select(both_ways).select("link.a", "link.b", F.lit(1).cast("long").alias("n"))
        .union(_block_links(large, placed, sets, least))
    )
    classes = connected_components(links).join(
        links.groupBy(F.col("a").alias("text_id")).agg(F.sum("n").alias("n_links")), F.col("node") == F.col("text_id")
    ).select("text_id", "component", "n_links")
    return (
        sketched.select("doc_id", "digest").distinct().join(texts, "digest").join(classes, "text_id", "left")
        .select(
            "doc_id", F.coalesce("component", "text_id").alias("class_id"), "text_id", F.coalesce("n_links", F.lit(0)).alias("n_links")
        )
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
