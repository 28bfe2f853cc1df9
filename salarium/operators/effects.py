"""What each trait of a row adds to its pay, all traits weighed at once."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.functions.dates import local_year
from salarium.functions.text import single_spaced
from salarium.workspace import checkpointed


#: The most traits that are solved for directly: a task then holds a square of this side.
DIRECT_TRAITS = 2000


def trait(kind: str, value: Column) -> Column:
    """The trait ``value`` of a kind, as text; null if the value is."""
    return F.concat(F.lit(f"{kind}="), value.cast("string"))


def posting_traits() -> Column:
    """Title, city and year of a posting; those that it lacks are left out."""
    title, year = single_spaced(F.lower("name")), local_year(F.col("published_at"))
    return F.array_compact(F.array(trait("title", title), trait("city", F.col("area_name")), trait("year", year)))


def estimate_errors(judged: DataFrame, learned: DataFrame) -> DataFrame:
    """One row (vacancies, error, plain_error): mean distance of the logarithms of estimate and salary.

    ``judged`` has name, salary and estimate, ``learned`` the name and salary of
    other postings.  The plain guess is their median salary under exactly the
    same name, or that of all where there is none.
    """
    medians = learned.groupBy("name").agg(F.median("salary").alias("_same"))
    overall = learned.agg(F.median("salary").alias("_all"))
    guessed = judged.where("salary > 0").join(medians, "name", "left").join(F.broadcast(overall))
    distance = lambda guess: F.avg(F.abs(F.ln(guess / F.col("salary"))))
    return guessed.agg(
        F.count("*").alias("vacancies"), distance(F.col("estimate")).alias("error"), distance(F.coalesce("_same", "_all")).alias("plain_error")
    )


@dataclass(frozen=True)
class PayModel:
    """A constant and an effect for each trait, in logarithms of pay."""

    traits: CountVectorizerModel
    weights: LinearRegressionModel

    def expected_pay(self, rows: DataFrame) -> DataFrame:
        """``rows`` (traits, ...) with ``expected``; a trait that was never seen adds nothing."""
        found = self.weights.transform(self.traits.transform(rows))
        return found.withColumn("expected", F.exp("prediction")).drop("prediction", "_counts")

    def factors(self) -> list[tuple[str, float]]:
        """(trait, e to the power of its effect): one for each distinct trait, as the model itself has."""
        effects = self.weights.coefficients.toArray()
        return [(name, math.exp(effect)) for name, effect in zip(self.traits.vocabulary, effects, strict=True)]


def fit_pay(rows: DataFrame) -> PayModel:
    """Fit the logarithm of ``pay`` by a constant and an effect for each of ``traits`` (an array of texts).

    Minimises the squared errors plus the squared effects, so rare traits stay
    near no effect, and traits that always come together share theirs.
    """
    rows = checkpointed(rows.select(F.array_distinct(F.array_compact("traits")).alias("traits"), F.ln("pay").alias("label")))
    distinct = rows.select(F.explode("traits")).distinct().count()
    if not distinct:
        raise ValueError("there are no rows with traits and pay to learn from")
    traits = CountVectorizer(inputCol="traits", outputCol="_counts", vocabSize=distinct, minDF=1, binary=True).fit(rows)
    # Few traits are solved for directly, many step by step.  Both ways divide the squared errors by twice their
    # number and the penalty by the labels' deviation, each by its own kind of deviation.
    direct = distinct <= DIRECT_TRAITS
    n, deviation = rows.agg(F.count("*"), F.stddev_pop("label") if direct else F.stddev("label")).first()
    solver = LinearRegression(
        featuresCol="_counts", regParam=(deviation or 0.0) / n, standardization=False, solver="normal" if direct else "l-bfgs",
        tol=1e-12, maxIter=1000,
    )
    return PayModel(traits, solver.fit(traits.transform(rows)))
