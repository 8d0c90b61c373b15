"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Entries are first put on a grid of whole numbers, so that their sums are exact
and reruns agree. Each task centres its rows on their own mean and reduces
them to one triangular factor by QR. Factors are merged a few at a time, each
merge adding a row for the difference of the two means, until one factor holds
the scatter of all rows. Its singular values and vectors give the components.
No product of the data with itself is formed, so weak components keep their
accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bidiagonal import right_singular_vectors
from tillroll.llm.tables import read_table
from tillroll.session import stored

COMPONENTS = 8
#: Grid steps in a unit, and what is added so that entries are positive.
STEPS, OFFSET = 1024, 100_000
#: So many triangular factors are merged in one task.
MERGED = 16

_FACTOR = "place long, n long, sums array<long>, factor array<double>"


@dataclass
class Whitening:
    """Directions that whiten vectors, and how much of the variance each explains."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # a column for each component, already divided by its deviation
    explained: np.ndarray


def grid_vectors(embeddings: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``, the entries as whole numbers of grid steps.

    Vectors that are null, empty or hold a null or non-finite entry are left
    out, and so are those of another length than most.
    """
    entries = F.col(embedding).cast("array<double>")
    finite = F.forall(entries, lambda x: x.isNotNull() & (x > float("-inf")) & (x < float("inf")))
    usable = embeddings.select(F.col(vec_id).alias("vec_id"), entries.alias("entries")).where(finite & (F.size("entries") > 0))
    lengths = usable.groupBy(F.size("entries").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    on_grid = F.transform("entries", lambda x: F.floor(x * STEPS) + OFFSET)
    return usable.where(F.size("entries") == (lengths["length"] if lengths else 0)).select("vec_id", on_grid.alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _merge(ours: tuple, theirs: tuple) -> tuple:
    """Rows, sums and triangular factor of two sets of rows together."""
    (n, sums, factor), (m, more, other) = ours, theirs
    apart = (sums // n - more // m) + (sums % n / n - more % m / m)
    rows = np.vstack([factor, other, apart * np.sqrt(n / (n + m) * m)])
    return n + m, sums + more, np.linalg.qr(rows, "r")


def _merged(parts: Iterator[tuple]) -> tuple | None:
    whole = None
    for part in parts:
        whole = part if whole is None else _merge(whole, part)
    return whole


def _factor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One triangular factor for all rows of a task."""

    def parts():
        for batch in batches:
            if len(batch):
                place[0], vectors = batch.column(0)[0].as_py(), _matrix(batch.column(1))
                sums = vectors.sum(axis=0)
                padded = np.zeros((max(vectors.shape), vectors.shape[1]))
                padded[: len(vectors)] = (len(vectors) * vectors - sums) / len(vectors)
                yield len(vectors), sums, np.linalg.qr(padded, "r")

    place = [0]
    whole = _merged(parts())
    if whole is not None:
        n, sums, factor = whole
        yield pa.RecordBatch.from_arrays(
            [pa.array([place[0]], pa.int64()), pa.array([n], pa.int64()), pa.array([sums], pa.list_(pa.int64())), pa.array([factor.ravel()], pa.list_(pa.float64()))],
            names=["place", "n", "sums", "factor"],
        )


def _merge_group(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("place")
    size = len(group["sums"].iloc[0])
    n, sums, factor = _merged(zip(map(int, group["n"]), group["sums"], (np.reshape(x, (size, size)) for x in group["factor"])))
    return pd.DataFrame({"place": [group["place"].iloc[0] // MERGED], "n": [n], "sums": [sums], "factor": [factor.ravel()]})


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The strongest components of all ``vector`` values; None if there are none.

    There are fewer components than asked for if the vectors are shorter or
    lie in fewer dimensions.
    """
    factors = stored(vectors.select(F.spark_partition_id().cast("long").alias("place"), "vector").mapInArrow(_factor_batches, _FACTOR))
    while factors.agg(F.max("place")).first()[0]:
        factors = stored(factors.groupBy(F.expr(f"place div {MERGED}")).applyInPandas(_merge_group, _FACTOR))
    whole = factors.first()
    if whole is None:
        return None
    size = len(whole["sums"])
    squares, directions = right_singular_vectors(np.reshape(whole["factor"], (size, size)), components)
    own = squares[: directions.shape[1]]
    return Whitening(whole["n"], np.array(whole["sums"]), directions * np.sqrt(whole["n"] / own), own / squares.sum() if len(own) else own)


def _deviations(model: Whitening, column: pa.Array) -> np.ndarray:
    """n times each vector, less the sums: exact whole numbers."""
    return model.n * _matrix(column) - model.sums


def _squares(deviations: np.ndarray) -> np.ndarray:
    """Sum of the squares of each row; a sum that a long can't hold is masked."""
    about = (deviations.astype(float) ** 2).sum(axis=1)
    return np.ma.masked_array((deviations**2).sum(axis=1), about > 2**63 * (1 - 1e-9))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry, in size, of the whitened vectors' covariance less the identity."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = model.directions.shape[1]
        total = np.zeros((size, size))
        for batch in batches:
            white = _deviations(model, batch.column(0)) / model.n @ model.directions
            total += white.T @ white
        row, column = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(row.ravel(), pa.int32()), pa.array(column.ravel(), pa.int32()), pa.array(total.ravel())], names=["a", "b", "total"])

    entries = vectors.select("vector").mapInArrow(products, "a int, b int, total double").groupBy("a", "b").agg(F.sum("total").alias("total"))
    return entries.agg(F.max(F.abs(F.col("total") / model.n - (F.col("a") == F.col("b")).cast("double")))).first()[0]


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row for each vector and component, numbered from 1.

    ``deviation`` is the exact squared distance of n times the vector from the
    sum of all, or null where a long can't hold it. ``whitened`` is the
    vector's value on the component, ``explained`` the component's share of
    the variance.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = model.directions.shape[1]
        for batch in batches:
            if not len(batch):
                continue
            apart, count = _deviations(model, batch.column(1)), len(batch)
            squares = _squares(apart)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(count), size))), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), count)),
                    pa.array(np.repeat(squares.data, size), mask=np.repeat(np.ma.getmaskarray(squares), size)),
                    pa.array((apart / model.n @ model.directions).ravel()), pa.array(np.tile(model.explained, count)),
                ],
                names=["vec_id", "component", "deviation", "whitened", "explained"],
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(rows, f"vec_id {kind}, component int, deviation long, whitened double, explained double")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable row of ``embeddings`` on the eight strongest components.

    Repeated rows count as often as they stand there. A table without usable
    or with only equal vectors has no components and gives no rows.
    """
    vectors = grid_vectors(read_table(spark, source_dir, "embeddings"))
    model = fit_whitening(vectors)
    if model is None or not model.directions.shape[1]:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = F.lit(identity_error(vectors, model))
    return whiten(vectors, model).select("vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained", error.alias("identity_error"))
