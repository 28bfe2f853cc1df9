"""Quality of a text by how well it compresses beside good and bad examples.

One Zstandard dictionary is built from texts labelled good and one from texts
labelled bad.  A text is cut into short pieces, each compressed with both; the
difference of the two total sizes, over their sum, tells which examples it
resembles.  A logistic curve fitted on other labelled texts turns it into a
probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.tables import map_rows, read_table, with_text_results

#: Labelled documents of each class that a model learns from, and the characters taken of each for the dictionaries.
DOCS_PER_CLASS, EXCERPT = 4000, 8192

#: Bytes of a dictionary, of the pieces a text is compressed in, and the compression level.
DICTIONARY, PIECE, LEVEL = 112_640, 512, 3


@dataclass
class QualityModel:
    """A dictionary for each class (bad, good), and the slope and level of the curve."""

    dictionaries: tuple[bytes, bytes]
    slope: float = 0.0
    level: float = 0.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}  # these can't be sent to executors

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        found = []
        for content in self.dictionaries:
            kind = zstandard.DICT_TYPE_AUTO if content.startswith(b"\x37\xa4\x30\xec") else zstandard.DICT_TYPE_RAWCONTENT
            words = zstandard.ZstdCompressionDict(content, dict_type=kind)
            words.precompute_compress(level=LEVEL)
            found.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False))
        return found

    def size_gap(self, text: str | None) -> float:
        """Size beside bad examples less that beside good ones, over their sum; 0 for an empty text."""
        content = (text or "").encode()
        pieces = [content[i : i + PIECE] for i in range(0, len(content), PIECE)]
        bad, good = (sum(len(c.compress(piece)) for piece in pieces) for c in self._compressors)
        return (bad - good) / max(1, bad + good)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.size_gap(text) + self.level, -30, 30))))


def build_dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the texts themselves if they are too few to train one."""
    samples = [t.encode() for t in texts if t]
    try:
        return zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(samples)[-DICTIONARY:]


def fit_curve(gaps: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and level of the logistic curve that explains the labels best, by Newton's method.

    A slight penalty on the slope keeps it finite when the classes part cleanly.
    """
    x = np.stack([gaps * 100, np.ones(len(gaps))], axis=1)
    weights, penalty = np.zeros(2), np.array([1e-2, 1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - good) + penalty * weights
        weights -= np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope), -2, 2)
    return float(weights[0] * 100), float(weights[1])


def _chosen(labels: DataFrame, docs_per_class: int) -> DataFrame:
    """(doc_id, quality, fold) of about ``docs_per_class`` labelled ids of each quality, chosen by a hash of the id.

    Fold 0 is for the dictionaries, fold 1 for the curve.
    """
    counts = {r["quality"]: r["n"] for r in labels.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    parts, place = 1 << 30, F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 30))
    wanted = F.lit(False)
    for quality, n in counts.items():
        wanted = wanted | ((F.col("quality") == quality) & (place < min(parts, parts * docs_per_class // n)))
    return labels.filter(wanted).select("doc_id", "quality", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2).alias("fold"))


def train_quality_model(docs: DataFrame, labels: DataFrame, docs_per_class: int = DOCS_PER_CLASS) -> QualityModel:
    """Model of ``labels`` (doc_id, quality: 1 good, 0 bad) over the texts of ``docs``.

    About ``docs_per_class`` documents of each class are enough: half of them
    give an excerpt of ``EXCERPT`` characters each for the dictionaries, half
    fit the curve.  Labels other than 0 and 1, and ids without a text, are left
    out.  Without a usable label every text scores 0.5.
    """
    usable = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    chosen = F.broadcast(_chosen(usable, docs_per_class))  # about 2 * docs_per_class short rows
    texts = docs.select("doc_id", "text").filter("text <> ''").join(chosen, "doc_id")
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - EXCERPT, F.lit(1))).cast("int") + 1
    excerpts = texts.filter("fold = 0").select("doc_id", "quality", F.substr("text", start, F.lit(EXCERPT)).alias("part")).collect()
    excerpts.sort(key=lambda r: (r["doc_id"], r["part"]))
    model = QualityModel(tuple(build_dictionary([r["part"] for r in excerpts if r["quality"] == q]) for q in (0, 1)))

    def gaps(batch: dict) -> list:
        return [batch["quality"], [model.size_gap(text) for text in batch["text"]]]

    found = map_rows(texts.filter("fold = 1").select("quality", "text"), "quality int, gap double", gaps).collect()
    if found:
        found.sort()
        good, gap = np.array([tuple(r) for r in found], dtype=float).T
        model.slope, model.level = fit_curve(gap, good)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with score, the probability that a text is good, which replaces a column of this name.

    Only the text counts, all of it.  A null or empty text scores as one that
    resembles both kinds of examples alike.
    """
    return with_text_results(docs, "score double", lambda texts: [[model.score(text) for text in texts]])


def is_held_out() -> Column:
    """Whether a document is kept out of training: the checksum of its id leaves 1 on division by 3."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every row of ``documents``; labels of a third of them are never learned."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = train_quality_model(docs, labels.filter(~is_held_out()))
    scored = score_quality(docs.select("doc_id", "text", is_held_out().alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
