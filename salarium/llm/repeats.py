"""Which windows of a text also occur earlier in the corpus, found without
comparing all texts.

A text is a sequence of symbols (bytes or words).  Every window has an
anchor: the short run inside it whose hash is smallest.  Equal windows have
equal anchors, so only windows whose anchor occurs twice can repeat.  Around
each such anchor the text is cut out (its context), contexts of one anchor
meet in one task, and an index over them decides window by window.  Copies
within a batch are settled before the shuffle, so text that very many
documents share does not pile up where its anchor is judged.  Whole texts that
an earlier document has need no anchors at all.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.llm.tables import map_rows

_STEP, _MIX, _HIGH = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class Context:
    """Text around an anchor: the windows that start at ``first`` to ``last`` of a document.

    ``at`` is where the anchor stands in ``symbols``, the text of the context.
    """

    doc_id: int
    first: int
    last: int
    at: int
    symbols: bytes


#: From a text to the function that cuts its symbols from one place up to another out of it.
Cutter = Callable[[str], Callable[[int, int], bytes]]

#: From the contexts of one anchor to ranges of repeated windows: (doc_id, first, last).
Resolver = Callable[[list[Context]], list[tuple[int, int, int]]]


def anchors(symbols: np.ndarray, window: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, spot) of every anchor of a text.

    A spot packs the first window of the anchor (upper bits), how many more
    windows have it (8 bits) and where it stands in the first (8 bits).
    """
    if len(symbols) < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    codes = symbols.astype(np.uint64) + np.uint64(1)
    size, hashes = 1, codes * _MIX
    hashes ^= hashes >> np.uint64(32)
    parts, done, rest = None, 0, run
    while rest:  # runs are put together from runs of 1, 2, 4, ... symbols
        if rest & 1:
            shifted = hashes[done:]
            parts = shifted if parts is None else (parts[: len(shifted)] * _STEP + shifted) * _MIX
            parts = parts ^ (parts >> np.uint64(31))
            done += size
        rest >>= 1
        if rest:
            hashes = (hashes[:-size] * _STEP + hashes[size:]) * _MIX
            hashes ^= hashes >> np.uint64(29)
            size *= 2
    grams = parts[: len(symbols) - run + 1]
    least, width, size = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64), window - run + 1, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[: size - width], least[width - size :])
    places = (least & ~_HIGH).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
    more = np.diff(np.append(first, len(places))) - 1
    return grams[places[first]].view(np.int64), (first << 16) | (more << 8) | (places[first] - first)


def first_holders(texts: DataFrame) -> DataFrame:
    """Ids of the documents with a text that no document of a smaller id has."""
    digests = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    return digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()


def repeated_windows(
    texts: DataFrame, holders: DataFrame, symbols: Callable[[str], np.ndarray], cutter: Cutter, window: int, run: int, resolve: Resolver
) -> DataFrame:
    """Rows (doc_id, first, last): windows that start there occur earlier too.

    ``texts`` has doc_id and text without nulls; only documents of ``holders``
    are searched.  ``symbols`` turns a text into an array of numbers, equal
    ones for equal symbols; they find the anchors, while ``resolve`` sees the
    symbols themselves.
    """

    def found(batch: dict) -> list:
        out = [(doc_id, *anchors(symbols(text), window, run)) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)]
        counts = [len(spots) for _, _, spots in out]
        return [
            np.concatenate([a for _, a, _ in out]),
            np.repeat(np.array([d for d, _, _ in out], dtype=np.int64), counts),
            np.concatenate([s for _, _, s in out]),
        ]

    # Not a semi-join: that would move below the shuffle of the texts and need one of its own.
    placed = map_rows(texts.join(holders, "doc_id"), "anchor long, doc_id long, spot long", found)
    shared = placed.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    wanted = placed.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("spot").alias("spots"))

    def cut(batch: dict) -> list:
        """Contexts of a batch.  One that an earlier text of the batch has as
        well is a repeat for certain; it goes on without symbols and anywhere."""
        out: list[list] = [[], [], [], []]
        known: dict[bytes, int] = {}
        texts = sorted(zip(batch["doc_id"], batch["text"], batch["spots"], strict=True), key=lambda row: row[0])
        for doc_id, text, spots in texts:
            codes, part = symbols(text), cutter(text)
            for spot in sorted(spots):
                first = spot >> 16
                own = part(first, first + ((spot >> 8) & 255) + window)
                if known.setdefault(own, doc_id) < doc_id:
                    row = (hash((doc_id, spot)), doc_id, spot, b"")
                else:
                    at = first + (spot & 255)
                    found = codes[at : at + run].tobytes()
                    row = ((zlib.crc32(found) << 31) ^ zlib.adler32(found), doc_id, spot, own)
                for column, value in zip(out, row, strict=True):
                    column.append(value)
        return out

    contexts = map_rows(texts.join(wanted, "doc_id"), "anchor long, doc_id long, spot long, symbols binary", cut)
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = contexts.repartition(parts, "anchor").sortWithinPartitions("anchor", "doc_id", "spot")
    schema = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])

    def resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group, out = None, [], []
        for batch in batches:
            for anchor, doc_id, spot, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                first = spot >> 16
                last = first + ((spot >> 8) & 255)
                if not own:
                    out.append((doc_id, first, last))
                    continue
                if anchor != current:
                    out += _joined(resolve(group)) if len(group) > 1 else []
                    current, group = anchor, []
                group.append(Context(doc_id, first, last, spot & 255, own))
            if out:
                yield _ranges(out, schema)
                out = []
        if len(group) > 1 and (out := _joined(resolve(group))):
            yield _ranges(out, schema)

    return dealt.mapInArrow(resolved, "doc_id long, first long, last long")


def _joined(ranges: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The same windows in as few ranges as possible."""
    out: list[tuple[int, int, int]] = []
    for doc_id, first, last in sorted(ranges):
        if out and out[-1][0] == doc_id and first <= out[-1][2] + 1:
            out[-1] = (doc_id, out[-1][1], max(out[-1][2], last))
        else:
            out.append((doc_id, first, last))
    return out


def _ranges(rows: list[tuple[int, int, int]], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in zip(*rows, strict=True)], schema=schema)


def covered(ranges: list[tuple[int, int]], window: int) -> list[tuple[int, int]]:
    """Maximal runs (start, end) of symbols that the windows of the ranges cover."""
    out: list[list[int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last + window)
        else:
            out.append([first, last + window])
    return [(a, b) for a, b in out]


def remove_repeats(
    docs: DataFrame,
    symbols: Callable[[str], np.ndarray],
    cutter: Cutter,
    window: int,
    run: int,
    resolve: Resolver,
    schema: str,
    remove: Callable[[str, list[tuple[int, int]]], tuple],
) -> DataFrame:
    """A row for each document: doc_id and what ``remove`` makes of its text and the runs to remove."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One shuffle of the texts serves every step that reads them.
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartition(parts, "doc_id")
    holders = first_holders(texts)
    spans = (
        repeated_windows(texts, holders, symbols, cutter, window, run, resolve).groupBy("doc_id")
        .agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    )
    judged = texts.join(holders.withColumn("holder", F.lit(True)), "doc_id", "left").join(spans, "doc_id", "left")

    def runs(text: str, holder: bool | None, firsts: list[int] | None, lasts: list[int] | None) -> list[tuple[int, int]]:
        if holder:
            return covered(list(zip(firsts or [], lasts or [], strict=True)), window)
        size = len(symbols(text))  # a copy goes as a whole, unless it is shorter than a window
        return [(0, size)] if size >= window else []

    def rows(batch: dict) -> list:
        out = [
            (doc_id, *remove(text, runs(text, *found)))
            for doc_id, text, *found in zip(*(batch[c] for c in ("doc_id", "text", "holder", "firsts", "lasts")), strict=True)
        ]
        return [list(c) for c in zip(*out, strict=True)]

    return map_rows(judged, f"doc_id long, {schema}", rows)
