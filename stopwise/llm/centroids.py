"""Exact k-means on whole-number vectors, by popcounts of bit planes.

Components become whole numbers, and bit b of all 64 components of a vector is
packed into one 64-bit word, its plane b.  The dot product of two vectors is
then a weighted sum over pairs of planes::

    v . c = sum over i, j of  w_i * w_j * popcount(v_i & c_j)

where w_b is 2^b, and negative for the highest plane (two's complement).  All
sums are of whole numbers, so assignments, centroids and distances are exact
and the same on any number of machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.session import settle

SIZE = 64
#: Components of at most this many bits keep every squared distance within 63 bits.
MOST_BITS = 28


@dataclass
class Clusters:
    """``rows(vec_id, cluster, distance)`` with squared distances, and the final centroids in order."""

    rows: DataFrame
    centroids: list[list[int]]


def weights(bits: int) -> np.ndarray:
    """What each plane counts for in two's complement."""
    w = 1 << np.arange(bits, dtype=np.int64)
    w[-1] = -w[-1]
    return w


def to_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Planes ``(bits, n)`` of whole numbers ``(n, 64)``."""
    planes = [np.packbits((values >> b & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8")[:, 0] for b in range(bits)]
    return np.stack(planes)


def dot_products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Dot products ``(k, n)`` of ``n`` vectors with ``k`` others, both given as planes."""
    total = np.zeros((others.shape[1], planes.shape[1]), dtype=np.int64)
    w = weights(len(planes))
    for i, plane in enumerate(planes):
        part = np.zeros_like(total)
        for j, other in enumerate(others):
            if other.any():
                part += w[j] * np.bitwise_count(plane & other[:, None]).astype(np.int64)
        total += w[i] * part
    return total


def _planes_in(column: pa.Array, bits: int) -> np.ndarray:
    """Planes ``(bits, n)`` of a binary column that holds one vector a row."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u8").reshape(-1, bits).T.copy()


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the vectors to cluster: 64 components, none null or not finite."""
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where((F.size("embedding") == SIZE) & fits)


def _pack(rows: DataFrame, scale: int, bits: int) -> DataFrame:
    """``(vec_id, planes, norm)`` with the squared length of each vector."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
            whole = np.floor(scale * values).astype(np.int64)
            words = to_planes(whole, bits).T.astype("<u8")
            packed = pa.array([row.tobytes() for row in words], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), packed, pa.array((whole * whole).sum(axis=1))], names=["vec_id", "planes", "norm"])

    return rows.mapInArrow(pack, "vec_id bigint, planes binary, norm bigint")


def _nearest(planes: np.ndarray, norm: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest of equal ones) and the squared distance to it."""
    lengths = (centroids * centroids).sum(axis=1)
    distances = norm + lengths[:, None] - 2 * dot_products(planes, to_planes(centroids, len(planes)))
    best = distances.argmin(axis=0)
    return best, distances[best, np.arange(len(best))]


def _sums(packed: DataFrame, centroids: np.ndarray, bits: int) -> list:
    """Size and sum of the vectors nearest to each centroid; a task sends one row for each."""
    k = len(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total = np.zeros(k, dtype=np.int64), np.zeros((k, SIZE), dtype=np.int64)
        for batch in batches:
            planes = _planes_in(batch.column("planes"), bits)
            best, _ = _nearest(planes, batch.column("norm").to_numpy(), centroids)
            for c in np.unique(best):
                chosen = np.ascontiguousarray(planes[:, best == c]).astype("<u8")
                ones = np.unpackbits(chosen.view(np.uint8).reshape(bits, -1, 8), axis=2, bitorder="little").sum(axis=1, dtype=np.int64)
                total[c] += weights(bits) @ ones
                size[c] += chosen.shape[1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(size), pa.array(list(total), pa.list_(pa.int64()))], names=["c", "n", "total"])

    parts = packed.select("planes", "norm").mapInArrow(add, "c bigint, n bigint, total array<bigint>")
    exact = [F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(SIZE)]
    return parts.groupBy("c").agg(F.sum("n").alias("n"), F.array(*exact).alias("total")).where("n > 0").collect()


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024) -> Clusters:
    """Cluster ``vectors(vec_id, embedding)`` around ``k`` centroids.

    A vector takes part if it has 64 components, none null, infinite or NaN;
    each component x counts as floor(scale * x).  The first centroids are the
    vectors whose ``<seed>:<vec_id>`` have the smallest SHA-256 digests, fewer
    than ``k`` if there are fewer vectors.  Each round assigns every vector to
    the nearest centroid, the first of equally near ones, and moves each
    centroid to the floor of its vectors' mean; one without vectors stays.
    Other columns of ``vectors`` are ignored.  Components of more than 28 bits
    raise an error, since distances would not fit 64 bits.
    """
    kept = whole_vectors(vectors)
    largest = kept.agg(F.max(F.array_max("embedding")), F.min(F.array_min("embedding"))).first()
    ends = [int(np.floor(scale * x)) for x in largest if x is not None]
    bits = 1 + max([1, *(max(x, -x - 1).bit_length() for x in ends)])
    if bits > MOST_BITS:
        raise ValueError(f"components of {bits} bits are too large for exact distances")
    packed = settle(_pack(kept, scale, bits))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(digest, "planes").limit(k).collect()
    w = weights(bits)
    planes = [np.frombuffer(r["planes"], dtype="<u8").astype("<u8") for r in first]
    centroids = np.array([w @ np.unpackbits(p.view(np.uint8).reshape(bits, 8), axis=1, bitorder="little") for p in planes], dtype=np.int64)
    centroids = centroids.reshape(-1, SIZE)
    for _ in range(rounds if len(centroids) else 0):
        for row in _sums(packed, centroids, bits):
            centroids[row["c"]] = [int(x) // row["n"] for x in row["total"]]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = _nearest(_planes_in(batch.column("planes"), bits), batch.column("norm").to_numpy(), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return Clusters(settle(packed.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")), centroids.tolist())
