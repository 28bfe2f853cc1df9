"""Raw documents to a training corpus: language, near-duplicates, benchmark
leaks, personal data and the mix of sources, one stage after the other.

Each stage is a function of (spark, docs, tables_dir), where ``docs`` has the
columns of ``documents`` and ``tables_dir`` holds the tables beside it.  All
but the last return the same columns.  An empty table stays empty at every
stage, and columns that the stages don't know pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm import decontamination, language_id, near_duplicates, personal_data, source_mix
from salarium.workspace import new_dir

#: Least probability of a document's language.
LEAST_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; those without text or letters go.

    The model learns from the documents' own labels.  If none has a label,
    every document with a letter stays.  Repeated rows stay or go together.
    """
    model = language_id.train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    probe = docs.select(F.struct(*docs.columns).alias("document"), "text")
    found = language_id.identify_languages(probe, model)
    return found.filter(F.col("score") >= LEAST_LANGUAGE_SCORE).select("document.*")


def one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.

    Documents without text resemble no other, so they stay.
    """
    classes = near_duplicates.near_duplicate_classes(docs)
    return docs.join(classes.filter("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, in its own or other numbers and names.

    Documents without text stay, and all do if there is no item.
    """
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    leaks = decontamination.find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data and secrets in their texts replaced by their kind; n_chars follows the text.

    A null text stays null.
    """
    clean = personal_data.redact(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; copy_no counts a document's copies from 1."""
    copies = source_mix.mix_sources(docs).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("n"))
    taken = copies.select(F.col("doc_id").alias("taken_id"), F.sequence(F.lit(1), F.col("n")).alias("taken_copies"))
    own = docs.drop("copy_no").alias("own")
    both = own.join(taken.alias("taken"), F.col("own.doc_id").eqNullSafe(F.col("taken.taken_id")))
    return both.select("own.*", F.explode("taken.taken_copies").alias("copy_no"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_class),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("source_mix", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stages applied to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
