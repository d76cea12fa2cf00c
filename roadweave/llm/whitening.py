"""Whitening of embeddings with distributed block matrices.

Vectors are rounded down to steps of 1/256, so that sums over any number of them are
exact.  Every distinct vector counts once for the fit: its centred rows form a block
matrix A, the scatter is A' A, and the local eigenvectors of the covariance, scaled by
their standard deviations, whiten every row in a second block multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from roadweave.llm.rows import shared_table

#: Rows of a block.
BLOCK_ROWS = 1024


class Whitening(NamedTuple):
    """What was fitted, in steps of the rounded vectors."""

    n: int
    sums: np.ndarray
    """Sum of the fitted vectors for each dimension."""
    variances: np.ndarray
    """Eigenvalues of the covariance, falling."""
    matrix: np.ndarray
    """One column for each component: its unit eigenvector over its standard deviation."""


def usable_vectors(rows: DataFrame, vector: str, steps: int) -> tuple[DataFrame, int]:
    """The rows that can be whitened, with ``x``, the vector in whole steps, and its length:
    those without null or non-finite entries whose length is the one that most rows have (of
    several, the longest)."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    rows = rows.withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))
    rows = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite))
    common = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    dimensions = common["d"] if common else 0
    return rows.where(F.size("x") == dimensions), dimensions


def _blocks(rows: DataFrame, dimensions: int, name: str) -> DataFrame:
    """The rows (``id``, ``x``), written as one row for each block: its number from 0 without
    gaps, the ids, and all entries, vector by vector.  The last block of a file may be short."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: pa.Table) -> pa.RecordBatch:
            columns = [rows["id"].combine_chunks(), rows["x"].combine_chunks().flatten()]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
            return pa.RecordBatch.from_arrays(lists, ["ids", "entries"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= BLOCK_ROWS:
                rows = pa.Table.from_batches(held)
                yield block(rows.slice(0, BLOCK_ROWS))
                held = rows.slice(BLOCK_ROWS).to_batches()
        if sum(map(len, held)):
            yield block(pa.Table.from_batches(held))

    kind = rows.schema["id"].dataType.simpleString()
    blocks = rows.select("id", "x").mapInArrow(gather, f"ids array<{kind}>, entries array<long>")
    blocks = shared_table(blocks.withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33)
    sizes = blocks.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()  # one for each file
    shifts, total = [], 0
    for row in sizes:
        shifts.append((row["part"], total - (row["part"] << 33)))
        total += row["n"]
    shifts = rows.sparkSession.createDataFrame(shifts or [(0, 0)], "part long, shift long")
    blocks = blocks.join(F.broadcast(shifts), part == F.col("part"))
    return blocks.select((F.col("at") + F.col("shift")).alias("block"), "ids", "entries")


def _block_matrix(blocks: DataFrame, mean: np.ndarray) -> BlockMatrix:
    """The vectors less the mean, as rows of a distributed matrix."""

    def centred(row: Row) -> tuple[tuple[int, int], DenseMatrix]:
        entries = np.array(row["entries"], dtype=np.int64).reshape(-1, len(mean)) - mean
        return (row["block"], 0), DenseMatrix(*entries.shape, entries.ravel(), isTransposed=True)

    matrix = BlockMatrix(blocks.select("block", "entries").rdd.map(centred), BLOCK_ROWS, len(mean))
    return matrix.persist(StorageLevel.MEMORY_AND_DISK)  # a multiplication reads it several times


def _product(left: BlockMatrix, right: BlockMatrix, tasks: int) -> BlockMatrix:
    """The product, its inner dimension dealt out to ``tasks`` tasks.  A product of few
    blocks would otherwise be made by as few tasks; PySpark's own method has no such parameter."""
    made = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(made, left.rowsPerBlock, right.colsPerBlock)


def _count_and_sums(blocks: DataFrame, dimensions: int) -> tuple[int, np.ndarray]:
    """Number of vectors and their exact sum for each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dimensions + 1, dtype=np.int64)
        for batch in batches:
            entries = batch.column(0).flatten().to_numpy().reshape(-1, dimensions)
            total += np.append(entries.sum(axis=0), len(entries))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions + 1)), pa.array(total)], ["of", "total"])

    parts = blocks.select("entries").mapInArrow(add, "of long, total long")
    totals = [row["total"] for row in parts.groupBy("of").agg(F.sum("total").alias("total")).orderBy("of").collect()]
    return totals[-1], np.array(totals[:-1], dtype=np.int64)


def fit_whitening(vectors: DataFrame, dimensions: int, components: int) -> Whitening:
    """Fit to every distinct vector ``x`` once.  Components without any variance are left out."""
    distinct = vectors.select("x").distinct().withColumn("id", F.lit(None).cast("long"))
    blocks = _blocks(distinct, dimensions, "distinct-vectors")
    n, sums = _count_and_sums(blocks, dimensions)
    rows = _block_matrix(blocks, sums / n)
    tasks = min(-(-n // BLOCK_ROWS), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    scatter = _product(rows.transpose(), rows, tasks).toLocalMatrix().toArray()
    values, axes = np.linalg.eigh((scatter + scatter.T) / (2 * n))
    values, axes = np.maximum(values[::-1], 0.0), axes[:, ::-1]
    kept = min(components, int((values > values[0] * dimensions * np.finfo(float).eps).sum()))
    return Whitening(n, sums, values, axes[:, :kept] / np.sqrt(values[:kept]))


def whiten(
    rows: DataFrame, row_id: str = "vec_id", vector: str = "embedding", components: int = 4, steps: int = 256
) -> tuple[DataFrame, Whitening | None]:
    """Project every usable vector on the first ``components`` whitened axes.

    Returns a table of ``id``, ``x`` (the vector in whole steps) and ``whitened``, whose
    entries have mean 0 and covariance 1 over the distinct vectors, and the fit.  Vectors that
    are null, hold null or non-finite entries, or differ in length from most others are left
    out.  Repeated rows all stay, with equal results.  If all vectors are equal, no axis has any
    variance and ``whitened`` is empty.  Without any usable vector the table is empty and the fit
    None.  Other columns are left out.
    """
    spark, kind = rows.sparkSession, rows.schema[row_id].dataType.simpleString()
    usable, dimensions = usable_vectors(rows.select(F.col(row_id).alias("id"), F.col(vector).alias("v")), "v", steps)
    result = f"id {kind}, x array<long>, whitened array<double>"
    if not dimensions:
        return spark.createDataFrame([], result), None
    fit = fit_whitening(usable, dimensions, components)
    blocks, kept = _blocks(usable, dimensions, "rounded-vectors"), fit.matrix.shape[1]
    if kept:
        axes = DenseMatrix(dimensions, kept, fit.matrix.T.ravel())
        axes = BlockMatrix(spark.sparkContext.parallelize([((0, 0), axes)], 1), dimensions, kept)
        projected = _block_matrix(blocks, fit.sums / fit.n).multiply(axes).blocks
        projected = projected.map(lambda b: (b[0][0], b[1].toArray().ravel().tolist()))
        blocks = blocks.join(spark.createDataFrame(projected, "block long, whitened array<double>"), "block")
    else:
        blocks = blocks.withColumn("whitened", F.array().cast("array<double>"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                ids, *lists = [c.slice(k, 1).flatten() for c in batch.columns]
                columns = [
                    pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * width), c)
                    for c, width in zip(lists, (dimensions, kept), strict=True)
                ]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["id", "x", "whitened"])

    return blocks.select("ids", "entries", "whitened").mapInArrow(unpack, result), fit
