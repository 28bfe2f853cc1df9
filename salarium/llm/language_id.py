"""Language of a text from its character n-grams.

A sparse multinomial logistic regression on TF-IDF weighted n-grams, trained
by follow-the-regularised-leader with an elastic-net penalty.  Document
frequencies cover every training document; the regression is fitted on a
bounded number of documents of each language.  A part of those is held back
to calibrate the probabilities with a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.llm.tables import map_rows, read_table, with_text_results

#: Hashed n-grams, their lengths, and training documents of each language.
N_FEATURES, GRAM_LENGTHS, DOCS_PER_LANGUAGE = 1 << 16, (1, 2, 3), 600

#: Label of a text that has no letters.
UNDETERMINED = "und"

#: Brings the shares of n-grams in a text to the size that the learning rate expects.
_SCALE = 10.0

_LETTER = regex.compile(r"\p{L}")
# Of ASCII characters only letters stay; all others become spaces.
_ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], dtype=np.uint64)
_STEP, _SPREAD, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(48)


def gram_features(text: str) -> np.ndarray:
    """Feature number of every n-gram of the lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(codes < 128, _ASCII[np.minimum(codes, 127)], codes)
    codes = codes[(codes != 32) | (np.roll(codes, 1) != 32)]  # runs of spaces count once
    found, gram = [], np.zeros(len(codes), dtype=np.uint64)
    for length in range(1, max(GRAM_LENGTHS) + 1):
        gram = (gram[: len(codes) - length + 1] + codes[length - 1 :] + np.uint64(length)) * _STEP
        if length in GRAM_LENGTHS:
            found.append(((gram ^ (gram >> np.uint64(29))) * _SPREAD) >> _SHIFT)
    return np.concatenate(found).astype(np.int32)


@dataclass
class LanguageModel:
    """Weights (feature by language, IDF included) and a temperature."""

    languages: list[str]
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; undetermined, with 0, without letters."""
        if text is None or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        scores = self.weights[gram_features(text)].mean(axis=0, dtype=np.float64) / self.temperature
        chances = np.exp(scores - scores.max())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    n_languages: int,
    epochs: int = 4,
    alpha: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.02,
) -> np.ndarray:
    """Weights (feature by language) for rows of features, values and language.

    FTRL-Proximal: each weight has its own learning rate, and ``l1`` keeps
    weights without clear use at exactly zero.
    """
    z, n = np.zeros((N_FEATURES, n_languages)), np.zeros((N_FEATURES, n_languages))

    def current(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for features, values, language in rows:
            own_z, own_n = z[features], n[features]
            weights = current(own_z, own_n)
            scores = values @ weights
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[language] -= 1
            slope = values[:, None] * error
            square = slope * slope
            z[features] = own_z + slope - (np.sqrt(own_n + square) - np.sqrt(own_n)) / alpha * weights
            n[features] = own_n + square
    return current(z, n)


def best_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """Temperature under which the scores explain the languages best."""
    if not len(scores):
        return 1.0
    options = np.geomspace(0.1, 10, 81)

    def loss(t: float) -> float:
        s = scores / t
        s = s - s.max(axis=1, keepdims=True)
        return float((np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), languages]).mean())

    return float(min(options, key=loss))


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each n-gram occurs, and the number of texts."""
    schema = pa.schema([("feature", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(N_FEATURES + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                occurs = np.zeros(N_FEATURES + 1, dtype=bool)
                occurs[gram_features(text)] = True
                occurs[-1] = True
                seen += occurs
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(seen[used])], schema=schema)

    counted = docs.select("text").mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    out = np.zeros(N_FEATURES + 1)
    for feature, n in counted.collect():  # N_FEATURES rows at most
        out[feature] = n
    return out[:-1], int(out[-1])


def train_language_model(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Model of the languages in ``docs`` (doc_id, text, lang).

    Rows without text or language are left out; without any others the model
    knows no language.  ``docs_per_language`` documents of each language,
    chosen by a hash of their id, are enough to fit the regression.
    """
    usable = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    seen, total = _document_frequencies(usable)
    idf = np.log((1 + total) / (1 + seen)) + 1
    # The documents with the smallest hashes are chosen.  All others but about as many again
    # are left out before the ranking, so it stays small however many documents there are.
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"))
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        usable.select("doc_id", "lang").join(F.broadcast(sizes), "lang")
        .filter(place * F.col("n") <= 2 * docs_per_language + 100).withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= docs_per_language).select("doc_id", "rank")
    )

    def features(batch: dict) -> list:
        found = [np.unique(gram_features(text), return_counts=True) for text in batch["text"]]
        return [
            batch["lang"], batch["rank"],
            [f.astype(np.int32).tobytes() for f, _ in found],
            [(n / max(1, n.sum())).astype(np.float32).tobytes() for _, n in found],
        ]

    # At most docs_per_language rows for each language come to the driver.
    sample = map_rows(
        usable.join(F.broadcast(chosen), "doc_id"), "lang string, rank int, features binary, shares binary", features
    ).collect()
    sample.sort(key=lambda r: (r["rank"], r["lang"]))
    languages = sorted({r["lang"] for r in sample})
    rows = []
    for r in sample:
        own = np.frombuffer(r["features"], dtype=np.int32)
        rows.append((own, _SCALE * np.frombuffer(r["shares"], dtype=np.float32) * idf[own], languages.index(r["lang"])))
    train = [row for i, row in enumerate(rows) if i % 5]
    kept = rows[::5]
    weights = fit_ftrl(train, len(languages))
    scores = np.array([values @ weights[own] for own, values, _ in kept]).reshape(len(kept), len(languages))
    temperature = best_temperature(scores, np.array([language for *_, language in kept], dtype=int))
    return LanguageModel(languages, (_SCALE * idf[:, None] * weights).astype(np.float32), temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (its probability), which replace columns of these names.

    The prediction sees the text alone.  A null text and one without a letter
    are undetermined with score 0.
    """

    def results(texts: list) -> list:
        found = [model.predict(text) for text in texts]
        return [[lang for lang, _ in found], [score for _, score in found]]

    return with_text_results(docs, "lang_pred string, score double", results)


def is_held_out() -> Column:
    """Whether a document is kept out of training: the checksum of its id leaves 2 on division by 4."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every row of ``documents``; a quarter of them is never trained on."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out()))
    found = identify_languages(docs.select("doc_id", "text", is_held_out().alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
