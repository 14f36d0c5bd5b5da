"""Exact integer k-means over embeddings, with most distances ruled out by a rotated short form.

The vectors are rotated onto their principal axes once, and the table keeps the leading coordinates
and the length of what is left, the residual. For a vector v and a centroid c,

    |v - c|^2  >=  |lead(v) - lead(c)|^2 + (|rest(v)| - |rest(c)|)^2

so a centroid whose bound exceeds a distance already found cannot be the nearest. The others are
compared in whole numbers. The result is therefore that of a full search, on any machine and in any
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.llm.tables import map_batches, stored

CLUSTERS = 8
ROUNDS = 10
#: A component x counts as floor(SCALE * x).
SCALE = 1024
#: Components stay below this, so that squared distances fit 64 bits with up to 4,096 of them.
LARGEST = 1 << 24
#: Rotated coordinates that are kept.
LEADING = 16
#: Distances that one vectorised step computes.
STEP = 1 << 20


def integer_vectors(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, vectors): the sound rows of a column of float lists, and their whole-number vectors.

    A row is sound if it has exactly `dimensions` components, none of them null, infinite, not a
    number or too large for exact distances.
    """
    right_size = pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False)
    rows = np.flatnonzero(right_size.to_numpy(zero_copy_only=False))
    flat = pc.list_flatten(column.take(pa.array(rows))).cast(pa.float64())
    # nulls become NaN
    values = np.floor(flat.to_numpy(zero_copy_only=False).reshape(len(rows), dimensions) * SCALE)
    sound = (np.abs(values) < LARGEST).all(axis=1)
    return rows[sound], values[sound].astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, STEP // width)
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)


def _moments(embeddings: DataFrame, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of all sound vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total, products = 0, np.zeros(dimensions), np.zeros((dimensions, dimensions))
        for part in _slices(batches, dimensions):
            _, found = integer_vectors(part.column("embedding"), dimensions)
            values = found.astype(np.float64)
            count, total, products = count + len(values), total + values.sum(axis=0), products + values.T @ values
        if count:
            row = np.concatenate([[count], total, products.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(row))), pa.array(row)], names=["place", "value"])

    parts = map_batches(embeddings.select("embedding"), run, "place bigint, value double")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    if not len(sums):
        return np.zeros(dimensions), np.eye(dimensions)
    row = sums.sort_values("place").value.to_numpy()
    mean = row[1 : dimensions + 1] / row[0]
    return mean, row[dimensions + 1 :].reshape(dimensions, dimensions) / row[0] - np.outer(mean, mean)


class Rotation:
    """The leading principal axes of a table of vectors."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray, leading: int = LEADING):
        self.mean = mean
        # eigenvalues ascend
        self.axes = np.linalg.eigh(covariance)[1][:, ::-1][:, :leading]

    def short_form(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates, and the length of what they leave out."""
        centred = vectors - self.mean
        leading = centred @ self.axes
        return leading, np.linalg.norm(centred - leading @ self.axes.T, axis=1)


def nearest(
    vectors: np.ndarray, leading: np.ndarray, residual: np.ndarray, centroids: np.ndarray, rotation: Rotation
) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smallest of equally near ones, and the
    squared distance."""
    centre, rest = rotation.short_form(centroids.astype(np.float64))
    products = leading @ centre.T
    squares = (leading**2).sum(axis=1)[:, None] + (centre**2).sum(axis=1)
    bound = squares - 2 * products + (residual[:, None] - rest) ** 2
    # far more than the rounding of the terms above
    bound -= 1e-9 * (squares + residual[:, None] ** 2 + rest**2) + 1e-6
    rows = np.arange(len(vectors))
    first = bound.argmin(axis=1)
    found = np.full(bound.shape, np.iinfo(np.int64).max)
    found[rows, first] = ((vectors - centroids[first]) ** 2).sum(axis=1)
    survives = bound <= found[rows, first][:, None]
    survives[rows, first] = False
    row, number = np.nonzero(survives)
    step = max(1, STEP // vectors.shape[1])
    for low in range(0, len(row), step):
        i, j = row[low : low + step], number[low : low + step]
        found[i, j] = ((vectors[i] - centroids[j]) ** 2).sum(axis=1)
    best = found.argmin(axis=1)
    return best, found[rows, best]


def _rotated(embeddings: DataFrame, rotation: Rotation, dimensions: int) -> DataFrame:
    """Stores each sound vector with its short form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, dimensions):
            rows, vectors = integer_vectors(part.column("embedding"), dimensions)
            leading, residual = rotation.short_form(vectors)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("vec_id").take(pa.array(rows)),
                    _binary(vectors.astype("<i4")),
                    _binary(leading.astype("<f8")),
                    pa.array(residual),
                ],
                names=["vec_id", "vector", "leading", "residual"],
            )

    schema = "vec_id bigint, vector binary, leading binary, residual double"
    return stored(map_batches(embeddings.select("vec_id", "embedding"), run, schema), "rotated-vectors")


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _matrix(column: pa.Array, dtype: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), width)


def _assigned(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, rotation: Rotation
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Batches with their vectors, nearest centroids and squared distances."""
    for part in _slices(batches, max(centroids.shape)):
        vectors = _matrix(part.column("vector"), "<i4", centroids.shape[1]).astype(np.int64)
        leading = _matrix(part.column("leading"), "<f8", rotation.axes.shape[1])
        residual = part.column("residual").to_numpy()
        yield part, vectors, *nearest(vectors, leading, residual, centroids, rotation)


def _moved(table: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean; empty clusters stay."""
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # one row per cluster: its count, then the sum of each component
        sums = np.zeros((k, dimensions + 1), dtype=np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids, rotation):
            np.add.at(sums[:, 1:], cluster, vectors)
            sums[:, 0] += np.bincount(cluster, minlength=k)
        place = np.flatnonzero(np.repeat(sums[:, 0] > 0, dimensions + 1))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], names=["place", "value"])

    parts = map_batches(table.select("vector", "leading", "residual"), run, "place bigint, value bigint")
    # decimals, as the sum over all vectors may pass 64 bits
    rows = parts.groupBy("place").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("value")).collect()
    sums = {r.place: int(r.value) for r in rows}
    new = centroids.copy()
    for number in range(k):
        start = number * (dimensions + 1)
        if count := sums.get(start):
            new[number] = [sums[start + 1 + i] // count for i in range(dimensions)]
    return new


def cluster_vectors(
    embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3, dimensions: int = 64
) -> DataFrame:
    """Clusters vectors by a fixed number of k-means rounds in whole numbers.

    `embeddings` has vec_id and embedding, a list of floats; other columns are ignored. The first
    centroids are the vectors with the smallest SHA-256 of "seed:vec_id". Rows whose embedding is
    null, has another length, or a null, non-finite or huge component (LARGEST) are left out. Rows
    that share a vec_id or a vector are all kept; a null vec_id is hashed as empty text. Fewer
    vectors than clusters give as many clusters as vectors, and no vectors give no rows.

    Returns vec_id, cluster, distance (squared, to the centroid), cluster_inertia and inertia (sums
    of the distances over the cluster and over all) and centroid (its components).
    """
    rotation = Rotation(*_moments(embeddings, dimensions))
    table = _rotated(embeddings, rotation, dimensions)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = table.select("vector").orderBy(F.sha2(name, 256), "vector").limit(clusters).collect()
    result = "vec_id bigint, cluster int, distance bigint"
    if not first:
        empty = "cluster_inertia bigint, inertia bigint, centroid array<bigint>"
        return embeddings.sparkSession.createDataFrame([], f"{result}, {empty}")
    centroids = np.stack([np.frombuffer(r.vector, "<i4") for r in first]).astype(np.int64)
    for _ in range(rounds):
        new = _moved(table, centroids, rotation)
        if (new == centroids).all():
            # further rounds would change nothing
            break
        centroids = new

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in _assigned(batches, centroids, rotation):
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                names=["vec_id", "cluster", "distance"],
            )

    rows = stored(map_batches(table, run, result), "clustered-vectors")
    # as many rows as clusters
    sums = {r.cluster: r.n for r in rows.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    facts = [(c, n, sum(sums.values()), centroids[c].tolist()) for c, n in sums.items()]
    facts = rows.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
    )
    return rows.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each embedding, with a digest of the cluster's centroid."""
    rows = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return rows.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256")
    )
