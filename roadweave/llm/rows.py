"""Shared plumbing: columns added to text rows batch by batch, and tables
written once to the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadweave.llm.text_arrays import row_runs
from roadweave.session import shared_table as shared_table

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a thousand rows at a time, unless the session sets a
    size itself: ten thousand whole texts, held by both sides, fill an executor."""
    if spark.conf.get(_BATCH_ROWS) == "10000":  # Spark's default, made for rows of numbers
        spark.conf.set(_BATCH_ROWS, "1000")


def with_text_columns(
    rows: DataFrame,
    text: str,
    new: str | T.StructType,
    compute: Callable[[pa.Array], Sequence[pa.Array | list]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns ``new`` that ``compute`` derives from a column of text.

    ``compute`` gets the texts of a few megabytes of rows and returns one array
    or list for each new column.  ``keep`` names the columns to carry along
    (default: all); one with the name of a new column gives way to it.
    """
    small_batches(rows.sparkSession)
    new = T._parse_datatype_string(new) if isinstance(new, str) else new
    taken = {f.name.lower() for f in new}
    keep = [c for c in (rows.columns if keep is None else keep) if c.lower() not in taken]
    schema = T.StructType([rows.schema[c] for c in keep] + list(new.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds = to_arrow_schema(new)
        for batch in batches:
            texts = batch.column(0)
            for start, stop in row_runs(texts):
                made = compute(texts.slice(start, stop - start))
                made = [
                    m if isinstance(m, pa.Array) else pa.array(m, kind.type) for m, kind in zip(made, kinds, strict=True)
                ]
                old = [c.slice(start, stop - start) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays(old + made, names=[f.name for f in schema])
            pa.default_memory_pool().release_unused()  # the JVM shares the executor's memory

    source = rows.select(F.col(text).alias("__text"), *[F.col(c) for c in keep])
    return source.mapInArrow(run, schema)
