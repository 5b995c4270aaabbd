"""Clusters equal plain k-means in Python whole numbers, ties and odd rows included."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from stopwise.llm import centroids, jobs


def plain_clusters(rows, k, rounds, seed=3):
    """The same k-means on lists of Python's own whole numbers."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    centres = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((apart(v, c), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for v in whole.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centres[n] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return {i: (nearest(v)[1], nearest(v)[0]) for i, v in whole.items()}, centres


def embeddings(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id bigint, embedding array<float>, cluster string")


def odd_rows():
    rnd = random.Random(5)
    small = lambda: [rnd.randint(-40, 40) / 16 for _ in range(64)]
    rows = [(i, small()) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(40)] + [(300, [0.0] * 64), (301, [-90.5] + [300.25] * 63)]
    rows += [(400, None), (401, []), (402, [0.5] * 63), (403, [None] + [0.5] * 63), (404, [float("nan")] + [0.5] * 63), (405, [float("-inf")] + [0.5] * 63)]
    return rows


def test_equals_plain_k_means(spark):
    rows = odd_rows()
    want, centres = plain_clusters(rows, 8, 4)
    got = centroids.cluster(embeddings(spark, rows).repartition(5), k=8, rounds=4)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.rows.collect()} == want
    assert got.centroids == centres


def test_job_reports_inertia_and_digests(spark, tmp_path):
    rows = odd_rows()
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    want, centres = plain_clusters(rows, 8, 10)
    got = jobs.embedding_clusters(spark, str(tmp_path)).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.cluster, r.distance) == want[r.vec_id]
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in want.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_few_vectors_and_none(spark, tmp_path):
    few = centroids.cluster(embeddings(spark, [(1, [1.0] * 64), (2, [1.0] * 64), (3, [2.0] * 64)]), k=8)
    assert {r.distance for r in few.rows.collect()} == {0} and len(few.centroids) == 3
    embeddings(spark, [(1, None)]).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.embedding_clusters(spark, str(tmp_path)).count() == 0


def test_values_too_large_for_exact_distances_are_refused(spark):
    with pytest.raises(ValueError):
        centroids.cluster(embeddings(spark, [(1, [1e9] * 64)]))
