"""Clustering vectors around centroids, in whole numbers and with lookup tables.

Components are turned into integers first, so few different values occur and every
result is exact and the same on any machine.  In each round a task tabulates the
squared difference of each occurring value and each centroid, dimension by
dimension; the distances of all its vectors are then sums of table entries.  Tasks
add up the vectors of each cluster before anything is shuffled, so large clusters
cost no more than small ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import stored
from clickstar.sources.tables import read_table

DIMENSIONS, CLUSTERS, ROUNDS = 64, 40, 5

#: Components become ``floor(SCALE * x)``, and at most LARGEST either way, so that no distance leaves 64 bits.
SCALE, LARGEST = 256, 1 << 27

#: Vectors looked up at a time.
BLOCK = 2048


def whole_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", dimensions: int = DIMENSIONS) -> DataFrame:
    """``(vec_id, whole)``: vectors of the right length with finite components only, as integers."""
    x = F.col(vector)
    usable = (F.size(x) == dimensions) & F.forall(x, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    near = lambda c: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), F.floor(SCALE * c.cast("double")).cast("double")))
    return vectors.where(usable).select(F.col(vec_id).alias("vec_id"), F.transform(x, lambda c: near(c).cast("int")).alias("whole"))


def first_centroids(whole: DataFrame, clusters: int = CLUSTERS, seed: int = 2) -> np.ndarray:
    """The vectors whose ``<seed>:<vec_id>`` has the smallest sha256, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = whole.orderBy(drawn, "whole").limit(clusters).collect()
    return np.array([r.whole for r in rows], np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones) and its squared distance."""
    distances = np.zeros((len(vectors), len(centroids)), np.int64)
    for values, places in zip(vectors.T, centroids.T):
        occurring, code = np.unique(values, return_inverse=True)
        distances += ((occurring[:, None] - places) ** 2)[code]
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(best)), best]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Arrow batches joined to tables of about ``BLOCK`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def moved(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of the vectors nearest to it; without any it stays."""
    clusters, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64)
        for table in _blocks(batches):
            vectors = _matrix(table.column("whole").combine_chunks())
            cluster, _ = nearest(vectors, centroids)
            np.add.at(sums, cluster, vectors)
            counts += np.bincount(cluster, minlength=clusters)
        used = np.flatnonzero(counts)
        at = np.arange(len(used) * dimensions)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[at // dimensions].astype(np.int32)), pa.array((at % dimensions).astype(np.int32)), pa.array(sums[used].ravel()),
             pa.array(counts[used][at // dimensions])], ["cluster", "dimension", "total", "n"])

    parts = whole.select("whole").mapInArrow(add_up, "cluster int, dimension int, total long, n long")
    totals = parts.groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    out = centroids.copy()
    for row in totals.collect():
        out[row.cluster, row.dimension] = int(row.total) // row.n
    return out


def cluster_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
    dimensions: int = DIMENSIONS, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` of every usable vector, and the final centroids.

    Vectors that are null, of another length, or have a null, infinite or NaN
    component are left out.  Repeated rows count as often as they stand there; ids may
    be null or repeated.  With fewer vectors than ``clusters`` there are fewer
    centroids, and with none no rows.  Components beyond 2^27 / 256 in size count as that.
    """
    whole = stored(whole_vectors(vectors, vec_id, vector, dimensions), "whole-vectors")
    centroids = first_centroids(whole, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(whole, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches):
            cluster, distance = nearest(_matrix(table.column("whole").combine_chunks()), centroids)
            yield pa.RecordBatch.from_arrays(
                [table.column("vec_id").combine_chunks(), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = whole.schema["vec_id"].dataType.simpleString()
    return stored(whole.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters"), centroids


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector of ``embeddings`` with its cluster:
    ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``."""
    assigned, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    # One row for each of the few clusters.
    totals = {row.cluster: int(row.total) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    most = (1 << 63) - 1
    known = spark.createDataFrame(
        [(k, min(n, most), min(sum(totals.values()), most), ",".join(map(str, centroids[k].tolist()))) for k, n in totals.items()],
        "cluster int, cluster_inertia long, inertia long, centroid string")
    known = known.withColumn("centroid_sha256", F.sha2("centroid", 256))
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
