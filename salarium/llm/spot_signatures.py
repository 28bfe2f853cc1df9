"""Fingerprints of texts from chains of content words behind common words.

Wherever a common word (an anchor) occurs, the next content words form one
signature; the signatures together are the fingerprint.  Menus and lists hold
few common words, so running text dominates the fingerprint.  Fingerprints
are compared by Jaccard likeness.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.signature_search import similar_fingerprints
from salarium.llm.tables import map_rows, read_table

#: Words behind which a chain starts, in English, German, French and Spanish.
ANCHOR_WORDS = frozenset(
    "the is was are that der die das ist war und le les est une que el los es por del".split()
)
#: Other common words; chains leave them out, as they do the anchors.
COMMON_WORDS = frozenset(
    "a an and as at be by for from in it of on or this to with "
    "auf den dem des ein eine für im in mit nicht sich von zu "
    "au avec dans de des du en et la par pour qui sur un "
    "con de en la las no se su un una y".split()
)
CHAIN_WORDS, LONGEST_GAP = 3, 8

#: Least likeness of documents of one class.
LEAST_LIKENESS = 0.8

_WORD = re.compile(r"\w+")


def signatures(text: str) -> list[int]:
    """Hashed chains of the text in order, repeated ones as often as they occur.

    The beginning of the text counts as an anchor, and so does every
    ``LONGEST_GAP``-th content word since the last common word, so that lists
    and tables have signatures too.  A text of common words alone is taken as
    content; only a text without words has no signature.
    """
    words = _WORD.findall(text.lower())
    content: list[str] = []
    starts = [0]
    for word in words:
        if word in ANCHOR_WORDS:
            if starts[-1] != len(content):
                starts.append(len(content))
        elif word not in COMMON_WORDS:
            content.append(word)
            if len(content) - starts[-1] == LONGEST_GAP:
                starts.append(len(content))
    if not content:
        content, starts = words, list(range(0, len(words), LONGEST_GAP))
    chains = (content[start : start + CHAIN_WORDS] for start in starts)
    return sorted(zlib.crc32(" ".join(chain).encode("utf-8", "surrogatepass")) for chain in chains if chain)


def likeness(a: list[int], b: list[int]) -> float:
    """Jaccard likeness of two fingerprints, repeated signatures counted; 1 for two empty ones."""
    if a == b:
        return 1.0
    both = (Counter(a) & Counter(b)).total()
    return both / (len(a) + len(b) - both)


def fingerprint_text(found: list[int]) -> str:
    """The signatures in order, eight hexadecimal digits each."""
    return np.array(found, dtype=">u4").tobytes().hex()


def _packed(batch: dict) -> list:
    """The batch's ids and compressed texts."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return [batch["doc_id"], [compress((text or "").encode()) for text in batch["text"]]]


def _with_next_text(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows (bucket, is_copy, doc_id, packed, class_id, n_links) sorted so that each text is followed by the next.

    Documents are dealt into buckets by ranges of their id.  The first
    document of every bucket is also copied to the end of the bucket before
    it (that of the first to the last), so no bucket needs another.  A row of
    ``classes`` comes right before its document, with a null text.  Texts are
    packed before they move, which takes a third off the shuffle.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce("doc_id", F.lit(-(2**63)))
    ids = docs.select(place.alias("place"), place.cast("double").alias("spot"))
    shares = [i / (4 * parts) for i in range(1, 4 * parts)]
    edges = sorted(set(ids.agg(F.percentile_approx("spot", shares, 10_000)).first()[0] or [0.0]))
    ranges = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="spot", outputCol="bucket")
    firsts = ranges.transform(ids).groupBy("bucket").agg(F.min("place").alias("place")).orderBy("bucket").collect()  # a row a bucket
    copies = spark.createDataFrame([(row["place"], firsts[i - 1]["bucket"]) for i, row in enumerate(firsts)], "place long, before double")
    spots = F.array(F.struct("bucket", F.lit(False).alias("is_copy")), F.struct(F.col("before").alias("bucket"), F.lit(True).alias("is_copy")))
    packed = map_rows(docs.select("doc_id", "text"), "doc_id long, packed binary", _packed)
    dealt = (
        ranges.transform(packed.withColumn("place", place).withColumn("spot", place.cast("double")))
        .join(F.broadcast(copies), "place", "left")
        .select(F.explode(spots).alias("spot"), "place", "doc_id", "packed").filter("spot.bucket IS NOT NULL")
        .select("spot.*", "place", "doc_id", "packed", F.lit(None).cast("long").alias("class_id"), F.lit(None).cast("long").alias("n_links"))
    )
    marks = ranges.transform(classes.withColumn("spot", F.col("doc_id").cast("double"))).select(
        "bucket", F.lit(False).alias("is_copy"), F.col("doc_id").alias("place"), "doc_id", F.lit(None).cast("binary").alias("packed"), "class_id", "n_links"
    )
    return dealt.union(marks).repartition(parts, "bucket").sortWithinPartitions("bucket", "is_copy", "place", "packed").drop("place")


def fingerprint_documents(docs: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """Every text's fingerprint, the documents that are like it, and how it holds up against an edit.

    The edited text has its last quarter replaced by the beginning of the
    next document's text (by id; the last is followed by the first).  ``docs``
    has doc_id and text; other columns are ignored, a null text counts as
    empty, and rows of one id come in an order that their texts fix.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next
    (likeness to the edited and to the next text), class_id (smallest id among
    the documents of similar fingerprints, null without an id) and n_links
    (how many different fingerprints are alike to its own).
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
        ("class_id", pa.int64()), ("n_links", pa.int64()),
    ])

    def compared(doc_id: int, text: str, found: list[int], following: str, next_found: list[int]) -> tuple:
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        edited_found = found if edited == text else signatures(edited)
        return (
            doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            fingerprint_text(found), fingerprint_text(edited_found), likeness(found, edited_found), likeness(found, next_found),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        waiting = None  # the latest document, until its successor comes
        mark = (None, None, 0)  # the latest document known to be like others, its class and links
        for batch in batches:
            out = []
            columns = (batch.column(name).to_pylist() for name in ("is_copy", "doc_id", "packed", "class_id", "n_links"))
            for is_copy, doc_id, packed, *found_class in zip(*columns, strict=True):
                if packed is None:
                    mark = (doc_id, *found_class)
                    continue
                if is_copy and waiting is None:
                    continue  # of several rows with the first id, the first is the successor
                text = unpack(packed).decode()
                found = signatures(text)
                if waiting:
                    out.append((*compared(*waiting, text, found), *own_class))
                waiting = None if is_copy else (doc_id, text, found)
                own_class = mark[1:] if mark[0] == doc_id else (doc_id, 0)
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema
                )

    return _with_next_text(docs, similar_fingerprints(docs, signatures, least)).mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, class_id long, n_links long",
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every row of ``documents``."""
    return fingerprint_documents(read_table(spark, tables_dir, "documents"))
