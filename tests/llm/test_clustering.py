from hashlib import sha256

import numpy as np
import pytest

from cohortloom.llm.clustering import CellGrid, Clustering, cluster_vectors
from tests.llm.support import EMBEDDING_SCHEMA, listed, make_invalid_vector_rows, table


def brute_force_kmeans(rows: list[tuple], config: Clustering) -> tuple[list, list]:
    """Return the assignments and centroids from a reference k-means that computes all distances."""
    ids = [row[0] for row in rows]
    vectors = np.floor(
        np.float32([row[1] for row in rows]).astype(float) * config.scale
    )
    sort_keys = [
        (n is None, sha256(f"{config.seed}:{n}".encode()).hexdigest()) for n in ids
    ]
    sampled = sorted(zip(sort_keys, vectors.tolist()))[: config.clusters]
    centroids = np.array([vector for _, vector in sampled])
    for step in range(config.steps + 1):
        distances = np.square(vectors[:, None] - centroids).sum(axis=2).astype(int)
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if step < config.steps else ():
            centroids[cluster] = vectors[nearest == cluster].sum(axis=0) // sum(
                nearest == cluster
            )
    members = zip(ids, nearest.tolist(), distances.min(axis=1).tolist())
    return listed(list(members)), centroids.tolist()


def make_blobs(count: int, dimensions: int, spread: float) -> list[tuple]:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(6, dimensions))[rng.integers(6, size=count)]
    return list(enumerate((centres + spread * rng.normal(size=centres.shape)).tolist()))


@pytest.mark.parametrize(
    ("clustering", "count"),
    [
        (Clustering(7, clusters=9, steps=4, scale=10_000, cell_bits=3), 600),
        (Clustering(2, clusters=30, scale=1, seed=5, cell_bits=1), 200),
        (Clustering(3, cell_bits=8), 4),
    ],
    ids=["wide range", "ties and empty clusters", "fewer vectors than clusters"],
)
def test_matches_brute_force_kmeans(spark, clustering, count):
    rows = make_blobs(count, clustering.dimensions, 0.7)
    vector = rows[0][1]
    rows += [*[rows[1]] * (count // 2), (2, vector), (None, vector)]
    invalid_rows = [
        *make_invalid_vector_rows(5_000, vector),
        (6_000, []),
        (6_001, vector * 5_000),
    ]
    result = cluster_vectors(
        table(spark, rows + invalid_rows, EMBEDDING_SCHEMA), clustering
    )
    members, centroids = brute_force_kmeans(rows, clustering)
    assert listed(result.members, "vec_id", "cluster", "distance") == members
    cluster_distances = [
        [member[2] for member in members if member[1] == n]
        for n in range(len(centroids))
    ]
    expected = [
        (n, centroids[n], len(distances), sum(distances))
        for n, distances in enumerate(cluster_distances)
    ]
    assert listed(result.centroids) == listed(expected) and result.inertia == sum(
        map(sum, cluster_distances)
    )


def test_well_separated_clusters_avoid_fetching_most_vectors(spark):
    embeddings = table(spark, make_blobs(2_000, 16, 0.2), EMBEDDING_SCHEMA)
    result = cluster_vectors(embeddings, Clustering(16, clusters=5, steps=1))
    assert result.members.filter("fetched").count() < 0.2 * result.members.count()


@pytest.mark.parametrize("bits", [1, 5])
def test_intervals_bound_exact_distances(spark, bits):
    matrix = (500 * np.random.default_rng(1).standard_t(2, size=(300, 5))).astype(
        np.int64
    )
    vectors = spark.createDataFrame(
        [(row,) for row in matrix.tolist()], "vector array<int>"
    )
    grid = CellGrid.fitted(vectors, 5, bits)
    packed = grid.encode(matrix)
    norms = np.square(matrix).sum(axis=1)
    lower, upper = grid.intervals(packed, norms, grid.lookup_table(matrix[:9]))
    distances = np.square(matrix[:, None] - matrix[:9]).sum(axis=2)
    assert packed.shape == (300, -(-5 * bits // 8))
    assert (lower <= distances).all() and (distances <= upper).all()


def test_no_valid_vectors_overflow_and_invalid_config(spark):
    result = cluster_vectors(
        table(spark, make_invalid_vector_rows(0, [1.0, 2.0]), EMBEDDING_SCHEMA),
        Clustering(2),
    )
    assert (
        result.members.isEmpty() and result.centroids.isEmpty() and result.inertia == 0
    )
    with pytest.raises(Exception, match="too long for exact sums"):
        cluster_vectors(
            table(spark, [(1, [1e30, 0.0])], EMBEDDING_SCHEMA), Clustering(2)
        )
    with pytest.raises(ValueError, match="cell_bits"):
        Clustering(2, cell_bits=9)
