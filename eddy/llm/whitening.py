"""Whiten embeddings with distributed block matrices.

The centred vectors form a Spark MLlib ``BlockMatrix``. Its transpose times itself
is the scatter matrix, as wide as one vector, whose eigenvectors are found on the
driver; a second block multiplication projects every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.storage import bound_batches, stored
from eddy.llm.vectors import padded, sound
from eddy.sources.tables import load

SCALE = 1024
SHIFT = 100_000
#: Bytes of one block of a matrix, and blocks that one task multiplies.
BLOCK_BYTES = 2 << 20
BLOCKS_PER_TASK = 16
_LONG = 2**63 - 1


def _wide(x: np.ndarray, factor: int) -> np.ndarray:
    """``x`` as Python integers if ``factor`` times its values could exceed a long."""
    return x.astype(object) if len(x) and int(np.abs(x).max()) * factor >= _LONG else x


def _blocks(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """Rows (``index`` from 0, ``vector`` array<double>) as a block matrix."""
    rows = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("vector").alias("vector")), "vector")
    return IndexedRowMatrix(rows, n, width).toBlockMatrix(max(1, BLOCK_BYTES // (8 * width)), width)


def _scatter(a: BlockMatrix) -> np.ndarray:
    """a' a. All products of blocks add up to one block, so the multiplication is
    split along the rows; Python's ``multiply`` has no argument for that."""
    left, right = a.transpose()._java_matrix_wrapper, a._java_matrix_wrapper._java_model
    splits = -(-a.numRows() // (a.rowsPerBlock * BLOCKS_PER_TASK))
    parts = max(splits, min(a.numRowBlocks, a.blocks.context.defaultParallelism))
    return BlockMatrix(left.call("multiply", right, parts), a.colsPerBlock, a.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """Coordinates of every vector on the first principal components, scaled to
    variance one: a row per vector and component.

    An entry c enters as the whole number x = floor(1024 c) + 100000. Returned are
    the id, ``component`` (from 1, by falling variance), ``n`` (vectors fitted),
    ``deviation`` (sum over x of (n x - sum of x)^2, exact; null beyond a long),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest departure of the result's covariance from identity).

    Vectors that are null or hold null or non-finite entries are left out. A vector
    shorter than the longest one ends in zeros. Repeated rows all count. A component
    without variance has a null ``whitened``. An empty table gives an empty result;
    other columns are not read.
    """
    spark = vectors.sparkSession
    key = vectors.schema[id].dataType.simpleString()
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(sound("v"))
    limit = float(2**62)
    scaled = F.transform("v", lambda c: F.floor(F.greatest(F.least(c * SCALE, F.lit(limit)), F.lit(-limit))) + SHIFT)
    # Numbering rows while they are written keeps the numbers when later passes
    # split the table in another way.
    at = F.monotonically_increasing_id()
    rows = stored(
        bound_batches(rows).select("id", F.shiftright(at, 33).alias("part"), at.bitwiseAND((1 << 33) - 1).alias("pos"), scaled.alias("x")),
        "whole-numbers",
    )
    parts = rows.groupBy("part").agg(F.count("*").alias("n"), F.max(F.size("x")).alias("width")).orderBy("part").collect()
    n, width = sum(p.n for p in parts), max((p.width for p in parts), default=0)
    out = (
        f"`{id}` {key}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if not n or not width:
        return spark.createDataFrame([], out)
    starts = dict(zip([p.part for p in parts], np.cumsum([0, *(p.n for p in parts)]).tolist()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, object)
        for batch in batches:
            total += _wide(padded(batch.column("x"), width, SHIFT), len(batch)).sum(0)
        values = pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), values], ["i", "s"])

    sums = rows.select("x").mapInArrow(add, "i int, s decimal(38,0)").groupBy("i").agg(F.sum("s").alias("s")).collect()
    total = np.array([int(r.s) for r in sorted(sums)], object)

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = int(np.abs(total).max())
        for batch in batches:
            x = _wide(padded(batch.column("x"), width, SHIFT), 2 * n)
            away = n * x - (total if x.dtype == object or most >= _LONG // 2 else total.astype(np.int64))
            squares = (_wide(away, width * max(1, int(np.abs(away).max()))) ** 2).sum(1)
            part, pos = batch.column("part").to_pylist(), batch.column("pos").to_numpy()
            centred = (away / n).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(np.array([starts[p] for p in part]) + pos),
                    pa.array([int(s) if s <= _LONG else None for s in squares], pa.int64()),
                    pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * width, centred.ravel()),
                ],
                ["id", "index", "deviation", "vector"],
            )

    centred = stored(rows.mapInArrow(centre, f"id {key}, index long, deviation long, vector array<double>"), "centred")
    a = _blocks(centred, n, width)
    covariance = _scatter(a) / n
    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    known = variance > max(variance[0], 0) * width * np.finfo(float).eps
    scale = np.where(known, 1 / np.sqrt(np.where(known, variance, 1)), 0)
    kept, size = len(variance), a.rowsPerBlock
    whitening = BlockMatrix(
        spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, kept, (axes * scale).ravel("F")))], 1), width, kept
    )
    projected = a.multiply(whitening).blocks.flatMap(
        lambda block: ((block[0][0] * size + i, row) for i, row in enumerate(block[1].toArray().tolist()))
    )
    projected = stored(spark.createDataFrame(projected, "index long, vector array<double>", verifySchema=False), "whitened")

    means = projected.select(F.posexplode("vector").alias("i", "z")).groupBy("i").agg(F.avg("z").alias("m")).orderBy("i").collect()
    mean = F.array(*[F.lit(m.m) for m in means])
    around = projected.select("index", F.zip_with("vector", mean, lambda z, m: z - m).alias("vector"))
    error = np.abs(_scatter(_blocks(around, n, kept)) / n - np.eye(kept))[np.ix_(known, known)]
    trace = float(np.trace(covariance))
    facts = F.array(*[
        F.struct(F.lit(bool(k)).alias("known"), F.lit(max(float(v), 0.0) / trace if trace > 0 else None).cast("double").alias("explained"))
        for k, v in zip(known, variance)
    ])
    return (
        centred.select("id", "index", "deviation").join(projected, "index")
        .select("id", "deviation", F.posexplode(F.arrays_zip("vector", facts.alias("facts"))).alias("i", "c"))
        .select(
            F.col("id").alias(id), (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
            F.when(F.col("c.facts.known"), F.col("c.vector")).alias("whitened"), F.col("c.facts.explained").alias("explained"),
            F.lit(float(error.max()) if error.size else None).cast("double").alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored embedding on the first eight whitened components."""
    return whiten(load(spark, data_dir, "embeddings", "vec_id", "embedding"))
