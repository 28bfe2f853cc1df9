"""Which fingerprints of a corpus are alike, found without comparing all of them.

A fingerprint is a multiset of signatures.  Two of them can only be alike if
their lengths are, so they are partitioned by length, and a fingerprint meets
those of its own and the next longer partition.  Inside a partition it is
filed under its rarest signatures alone, so many that two fingerprints that
are alike share one of these.  Those filed together are ordered by length,
and each is compared up to the length that its likeness allows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.llm.components import connected_components
from salarium.llm.tables import map_rows
from salarium.workspace import checkpointed

#: Fingerprints and signatures that are compared in one block.
BLOCK_TEXTS, BLOCK_SIGNATURES = 2000, 1_000_000

#: Counters of how often signatures occur; those with the same upper 16 bits share one.
_COUNTERS = 1 << 16


def length_starts(least: float, longest: int = 2**31) -> np.ndarray:
    """Shortest length of each partition; no likeness of ``least`` skips a partition."""
    starts = [1]
    while starts[-1] < longest:
        starts.append(math.floor(starts[-1] / min(least, 0.9) + 1e-9) + 1)  # wider partitions lose nothing
    return np.array(starts)


def ordered_members(signatures: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The sorted signatures as distinct numbers, rare ones first.

    The second, third, ... occurrence of a signature is a member of its own.
    """
    repeats = np.arange(len(signatures)) - np.searchsorted(signatures, signatures)
    codes = signatures.astype(np.uint64)
    return np.sort((rarity[signatures >> 16].astype(np.uint64) << np.uint64(56)) | (repeats.astype(np.uint64) << np.uint64(32)) | codes)


def filed_members(length: int, least: float) -> int:
    """How many of its first members a fingerprint is filed under."""
    return length - math.ceil(least * length - 1e-9) + 1


def _rarity(texts: DataFrame) -> np.ndarray:
    """Binary magnitude of every counter over all fingerprints."""
    schema = pa.schema([("counter", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(_COUNTERS, dtype=np.int64)
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.uint32)
            seen += np.bincount(found >> 16, minlength=_COUNTERS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(seen[used])], schema=schema)

    out = np.zeros(_COUNTERS, dtype=np.uint8)
    counted = texts.select("signatures").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    for counter, n in counted.collect():  # _COUNTERS rows at most
        out[counter] = n.bit_length()
    return out


def links_in_block(
    sets: list[np.ndarray], longer: np.ndarray, blocks: np.ndarray, member: int, across: bool, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """(links of each set, first set of its group) among sets ordered by length.

    All sets are filed under ``member``; a pair counts only where that is the
    first member they share.  Two sets of the ``longer`` partition meet
    elsewhere, and with ``across`` so do two of one block.
    """
    links, group = np.zeros(len(sets), dtype=np.int64), np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    # Shared members are counted in the lower half of a number, those before ``member`` in the upper half too.
    weights = np.where(values < np.uint64(member), 1 + (1 << 32), 1)
    own = np.zeros(len(values), dtype=np.int64)
    ends = np.searchsorted(sizes, np.floor(sizes / least + 1e-9), side="right")
    for i, end in enumerate(ends):
        if end <= i + 1 or longer[i]:  # whatever follows a longer set is longer too
            continue
        mine = codes[starts[i] : starts[i] + sizes[i]]
        own[mine] = weights[mine]
        stop = starts[end - 1] + sizes[end - 1]
        shared = np.add.reduceat(own[codes[starts[i + 1] : stop]], starts[i + 1 : end] - starts[i + 1])
        own[mine] = 0
        alike = (shared < 1 << 32) & (shared / (sizes[i] + sizes[i + 1 : end] - shared) >= least)
        if across:
            alike &= blocks[i + 1 : end] != blocks[i]
        found = i + 1 + np.flatnonzero(alike)
        if len(found):
            links[i] += len(found)
            links[found] += 1
            joined = np.zeros(len(sets), dtype=bool)
            joined[group[found]] = joined[group[i]] = True
            group[joined[group]] = np.flatnonzero(joined)[0]
    return links, group


def _links(filed: DataFrame, texts: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """Rows (a, b, n): fingerprint a has n links in a block, by which it belongs to b."""
    key = ["member", "part"]
    # Of buckets with the same fingerprints only that of the first member can count a pair.
    content = [F.bit_xor("text_id").alias("xor"), F.bit_xor(F.xxhash64("text_id")).alias("xor_hash")]
    buckets = (
        filed.groupBy(key).agg(F.count("*").alias("n"), F.count_if(~F.col("longer")).alias("own"), F.sum("size").alias("size"), *content)
        .filter("n > 1 AND own > 0")
        .groupBy("part", "n", "size", "xor", "xor_hash").agg(F.min("member").alias("member"))
        .select(*key, F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("size") / BLOCK_SIGNATURES)).alias("blocks"))
    )
    block_key = [*key, "low", "high"]
    parts = int(filed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (
        filed.join(buckets, key).withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks"))
        .join(texts.select("text_id", "signatures"), "text_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            *key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "size", "text_id", "longer", "block", "signatures",
        )
        .repartition(parts, *block_key).sortWithinPartitions(*block_key, "size", "text_id")
    )
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])

    def linked(key: tuple, rows: list[tuple]) -> Iterator[tuple[int, int, int]]:
        ids, longer, blocks, signatures = zip(*rows, strict=True)
        sets = [ordered_members(np.frombuffer(s, dtype=np.uint32), rarity) for s in signatures]
        member, _, low, high = key
        links, group = links_in_block(sets, np.array(longer), np.array(blocks), member & (2**64 - 1), low != high, least)
        return ((ids[i], ids[group[i]], int(links[i])) for i in np.flatnonzero(links))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, out = None, [], []
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in (*block_key, "text_id", "longer", "block", "signatures")]
            for *key, text_id, longer, block, signatures in zip(*columns, strict=True):
                if key != current:
                    out += linked(current, rows) if len(rows) > 1 else []
                    current, rows = key, []
                rows.append((text_id, longer, block, signatures))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], schema=schema)
                out = []
        if len(rows) > 1 and (out := list(linked(current, rows))):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], schema=schema)

    return dealt.mapInArrow(run, "a long, b long, n long")


def similar_fingerprints(docs: DataFrame, signatures: Callable[[str], list[int]], least: float = 0.8) -> DataFrame:
    """Documents whose fingerprint another document has or is like.

    ``docs`` has doc_id and text; other columns are ignored, and so are rows
    without an id.  ``signatures`` gives the sorted 32-bit signatures of a
    text; a text that has none, such as an empty or null one, is like no
    other.  Returns doc_id, class_id (smallest id among the documents linked
    to it directly or through others) and n_links (how many different
    fingerprints have a Jaccard likeness of at least ``least`` to its own).
    Documents that are like no other have no row.  Rows with one id give one
    row, that of the smallest class.
    """
    starts = length_starts(least)

    def sketch(batch: dict) -> list:
        found = [np.array(signatures(text), dtype=np.uint32).tobytes() for text in batch["text"]]
        return [batch["doc_id"], [hashlib.blake2b(f, digest_size=16).digest() for f in found], found]

    known = docs.filter("doc_id IS NOT NULL AND text <> ''").select("doc_id", "text")
    sketched = checkpointed(map_rows(known, "doc_id long, digest binary, signatures binary", sketch).filter("length(signatures) > 0"))
    # The smallest id may stand for two fingerprints if an id is repeated, so they are numbered by their digest.
    texts = checkpointed(
        sketched.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_docs"), F.any_value("signatures").alias("signatures"))
        .withColumn("text_id", F.xxhash64("digest"))
    )
    rarity = _rarity(texts)

    def file(batch: dict) -> list:
        out: list[list] = [[], [], [], []]
        for text_id, found in zip(batch["text_id"], batch["signatures"], strict=True):
            members = ordered_members(np.frombuffer(found, dtype=np.uint32), rarity)
            size = len(members)
            own = members[: filed_members(size, least)].view(np.int64)
            part = int(np.searchsorted(starts, size, side="right"))
            for column, value in zip(out, (own, *([x] * len(own) for x in (part, text_id, size))), strict=True):
                column.extend(value)
        return out

    entries = checkpointed(map_rows(texts.select("text_id", "signatures"), "member long, part int, text_id long, size int", file))
    shared = entries.groupBy("member").agg(F.count("*").alias("n")).filter("n > 1").select("member")
    places = F.array(F.struct(F.col("part"), F.lit(False).alias("longer")), F.struct((F.col("part") - 1).alias("part"), F.lit(True).alias("longer")))
    filed = checkpointed(entries.join(shared, "member")).select("member", F.explode(places).alias("place"), "text_id", "size")
    links = checkpointed(_links(filed.select("member", "place.*", "text_id", "size"), texts, rarity, least))
    counted = links.groupBy(F.col("a").alias("text_id")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(links).withColumnRenamed("node", "text_id").join(counted, "text_id")
    placed = checkpointed(texts.drop("signatures").join(groups, "text_id", "left").filter("n_docs > 1 OR component IS NOT NULL"))
    named = placed.filter("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("class_id"))
    classes = placed.join(named, "component", "left").select(
        "digest", F.coalesce("class_id", "first_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    return (
        sketched.select("doc_id", "digest").join(classes, "digest").groupBy("doc_id")
        .agg(F.min(F.struct("class_id", "n_links")).alias("found")).select("doc_id", "found.*")
    )
