"""Whitening of embeddings: principal components scaled to unit variance.

Embeddings repeat as often as the texts they were made from. Entries are first
rounded to whole numbers, which makes equal vectors identical, so each distinct
vector is kept once with its count. The covariance is fitted to the distinct
vectors, weighted by one or by their counts, and each is whitened once; the rows
get their result back by a join. The driver sees only sums over dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.llm.common import python_ready
from cadlake.operators.common import materialize

#: Steps between two whole numbers of an embedding's entries.
SCALE = 256

LONG = 2**63 - 1


def _pack(vector: np.ndarray) -> bytes:
    """One text of bytes for each vector of whole numbers: bytes an entry, then the entries without zeros at the end."""
    used = np.flatnonzero(vector)
    vector = vector[: used[-1] + 1] if len(used) else vector[:0]
    low, high = int(vector.min(initial=0)), int(vector.max(initial=0))
    width = next(w for w in (2, 4, 8) if -(2 ** (8 * w - 1)) <= low and high < 2 ** (8 * w - 1))
    return bytes([width]) + vector.astype(f"<i{width}").tobytes()


def _unpack(packed: pa.Array, dimensions: int) -> np.ndarray:
    out = np.zeros((len(packed), dimensions), dtype=np.int64)
    for row, value in zip(out, packed.to_pylist(), strict=True):
        entries = np.frombuffer(value, f"<i{value[0]}", offset=1)
        row[: len(entries)] = entries
    return out


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, embedding) as (row, packed, dimensions), without unusable vectors."""
    for batch in batches:
        batch = batch.filter(batch.column(1).is_valid())
        vectors = batch.column(1)
        sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        unusable = np.append(0, np.cumsum(~np.isfinite(entries)))
        good = np.flatnonzero(unusable[ends] == unusable[ends - sizes])
        with np.errstate(invalid="ignore", over="ignore"):
            floor = np.floor(SCALE * entries)
            whole = np.where(floor >= 2.0**63, LONG, np.where(floor < -(2.0**63), -LONG - 1, floor.astype(np.int64)))
        packed = [_pack(whole[ends[i] - sizes[i] : ends[i]]) for i in good]
        columns = [batch.column(0).take(pa.array(good)), pa.array(packed, pa.binary()), pa.array(sizes[good], pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["row", "packed", "dimensions"])


def _exact_sums(vectors: np.ndarray, weights: np.ndarray) -> list[int]:
    largest = max(abs(int(vectors.min(initial=0))), int(vectors.max(initial=0))) * int(weights.max(initial=0))
    if largest * max(1, len(vectors)) > LONG:
        vectors, weights = vectors.astype(object), weights.astype(object)
    return [int(s) for s in weights @ vectors]


def _summer(dimensions: int) -> Callable:
    """Sums of (packed, weight) for each dimension."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [0] * dimensions
        for batch in batches:
            sums = _exact_sums(_unpack(batch.column(0), dimensions), batch.column(1).to_numpy())
            totals = [a + b for a, b in zip(totals, sums, strict=True)]
        values = pa.array([Decimal(t) for t in totals], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(dimensions), pa.int32()), values], ["at", "total"])

    return add_up


def _products(centre: np.ndarray, read: Callable[[pa.Array], np.ndarray]) -> Callable:
    """Sums of the weighted products of every two dimensions, after centring; one row for each cell and task."""

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            centred = read(batch.column(0)) - centre
            total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        cells = np.flatnonzero(np.triu(np.ones_like(total)))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

    return multiply


def _covariance(rows: DataFrame, centre: np.ndarray, read: Callable[[pa.Array], np.ndarray], n: int) -> np.ndarray:
    """Covariance of the vectors in ``rows`` (vector, weight), summed in Spark; the driver gets the cells of one matrix."""
    size = len(centre)
    cells = rows.mapInArrow(_products(centre, read), "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    table, out = cells.toArrow(), np.zeros(size * size)
    out[table["cell"].to_numpy()] = table["total"].to_numpy()
    out = out.reshape(size, size) / n
    return out + np.triu(out, 1).T


@dataclass
class Whitening:
    """Total weight, sums for each dimension, and the leading components with their variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact squared distance of each vector from the mean, both times ``n``; None beyond the range of a long."""
        reach = self.n * max(abs(int(vectors.min(initial=0))), int(vectors.max(initial=0))) + max(map(abs, self.sums))
        small = reach * reach * len(self.sums) <= LONG
        kind = np.int64 if small else object
        distance = self.n * vectors.astype(kind) - np.array(self.sums, dtype=kind)
        return [int(d) if d <= LONG else None for d in (distance * distance).sum(axis=1)]


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """Whitening fitted to the stored table (packed, weight, dimensions), or None if its vectors don't vary."""
    n, dimensions = distinct.agg(F.sum("weight"), F.max("dimensions")).first()
    if not dimensions:
        return None
    rows = distinct.select("packed", "weight")
    sums = rows.mapInArrow(_summer(dimensions), "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    sums = [int(r.total) for r in sums.orderBy("at").collect()]
    mean = np.array([s / n for s in sums])
    covariance = _covariance(rows, mean, lambda packed: _unpack(packed, dimensions), n)
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1], vectors.T[::-1]
    kept = min(components, int((variances > variances[0] * dimensions * np.finfo(float).eps).sum()))
    if not kept:
        return None
    return Whitening(n, sums, vectors[:kept], variances[:kept], float(np.trace(covariance)))


def _whitener(model: Whitening) -> Callable:
    def whiten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unpack(batch.column(0), len(model.sums))
            whitened = pa.array(list(model.apply(vectors)), pa.list_(pa.float64()))
            deviations = pa.array(model.deviations(vectors), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, deviations, whitened], ["packed", "weight", "deviation", "whitened"])

    return whiten


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


RESULT = "{row} {type}, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(
    embeddings: DataFrame, row: str = "vec_id", vector: str = "embedding", components: int = 4, by_count: bool = False
) -> DataFrame:
    """The leading whitened components of every usable row, one row for each component.

    Entries become whole steps of 1/256, rounded down. Each distinct vector has
    weight one in the fit, or with ``by_count`` the number of its rows.
    ``deviation`` is the exact squared distance from the mean, both times the
    total weight ``n``; ``explained`` is the component's share of the variance,
    and ``identity_error`` how far the covariance of the result is from the
    identity at most.

    Rows whose vector is missing or holds missing or infinite entries are left
    out. Vectors shorter than the longest count as ending in zeros, entries
    beyond the range of a long as its end. A deviation beyond that range is
    null. Components without variance can't be scaled and are left out, so a
    table of equal vectors, or an empty one, gives no rows. Rows that repeat
    an id are each returned.
    """
    spark = embeddings.sparkSession
    python_ready(spark)
    kind = dict(embeddings.dtypes)[row]
    rows = embeddings.select(embeddings[row].alias("row"), embeddings[vector].alias("vector"))
    rows = materialize(rows.mapInArrow(_packed, f"row {kind}, packed binary, dimensions int"))
    weight = F.count("*") if by_count else F.lit(1).cast("long")
    distinct = materialize(rows.groupBy("packed").agg(weight.alias("weight"), F.max("dimensions").alias("dimensions")))
    model = fit(distinct, components)
    if model is None:
        return spark.createDataFrame([], RESULT.format(row=row, type=kind))

    schema = "packed binary, weight long, deviation long, whitened array<double>"
    whitened = materialize(distinct.select("packed", "weight").mapInArrow(_whitener(model), schema))
    share = F.sum(F.col("value") * F.col("weight")) / F.lit(model.n)
    means = whitened.select("weight", F.posexplode("whitened").alias("at", "value")).groupBy("at").agg(share.alias("mean"))
    centre = np.array([r["mean"] for r in means.orderBy("at").collect()])
    covariance = _covariance(whitened.select("whitened", "weight"), centre, _as_matrix, model.n)
    error = float(np.abs(covariance - np.eye(len(centre))).max())

    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    joined = rows.join(whitened, "packed").select("row", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return joined.select(
        F.col("row").alias(row), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
