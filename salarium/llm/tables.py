"""Reading the corpus tables, and Arrow helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def map_rows(df: DataFrame, schema: str, rows: Callable[[dict], list]) -> DataFrame:
    """``df`` mapped by a function from a batch's columns to a list of columns.

    ``rows`` gets the batch as a dict of Python lists and returns the output
    columns in the order of ``schema``.  One Arrow batch is held at a time,
    so memory does not depend on the size of a partition.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = rows(batch.to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, arrow_schema, strict=True)],
                    schema=arrow_schema,
                )

    return df.mapInArrow(run, schema)


def with_text_results(df: DataFrame, schema: str, results: Callable[[list], list]) -> DataFrame:
    """``df`` with columns computed from the column ``text``.

    ``results`` gets the texts of a batch and returns the columns of
    ``schema``.  They replace columns of the same names; all others pass
    through untouched.
    """
    new = StructType.fromDDL(schema)
    kept = [f for f in df.schema if f.name not in new.names or f.name == "text"]
    fields = [next((n for n in new if n.name == f.name), f) for f in kept]
    fields += [n for n in new if n.name not in {f.name for f in kept}]
    arrow_schema = to_arrow_schema(StructType(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = dict(zip(new.names, results(batch.column("text").to_pylist()), strict=True))
            columns = [pa.array(made[f.name], type=f.type) if f.name in made else batch.column(f.name) for f in arrow_schema]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.select([f.name for f in kept]).mapInArrow(run, StructType(fields))
