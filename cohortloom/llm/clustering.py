"""Exact k-means with nearest-centroid search on a VA-file (Weber, Schek and Blott, 1998).

Each vector is approximated by its grid cell in each dimension, using a few bits per dimension. A
lookup table of per-cell distance contributions gives lower and upper bounds on the distance to each
centroid. If one centroid's interval is below all others, the vector is assigned from its
approximation alone. Otherwise, the full vector is fetched and exact distances are computed for the
remaining candidate centroids only.

Approximations are stored in the same table as their vectors, so neither is ever shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import (
    lengths_to_offsets,
    pack_binary_column,
    unpack_binary_column,
)
from cohortloom.llm.frames import scratch_tables
from cohortloom.llm.vectors import as_matrix, is_finite, quantize
from cohortloom.sources.workspace import materialize

# Components are binned by this many leading bits, which bounds the histogram size at any scale.
HISTOGRAM_BITS = 6

# Number of (vector, centroid) pairs whose distance bounds are computed at a time.
BOUNDED_PAIRS = 1 << 16


@dataclass(frozen=True)
class Clustering:
    """Settings to fit `clusters` centroids in `steps` iterations to vectors of length `dimensions`.

    Components are multiplied by `scale` and rounded down. `seed` determines the initial centroids.
    `cell_bits` is the approximation size per dimension; it affects performance but not the clusters.
    """

    dimensions: int
    clusters: int = 16
    steps: int = 3
    scale: int = 64
    seed: int = 1
    cell_bits: int = 5

    def __post_init__(self):
        if min(self.dimensions, self.clusters) < 1 or not 1 <= self.cell_bits <= 8:
            raise ValueError(
                "dimensions and clusters must be positive, and cell_bits 1 to 8."
            )


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments, centroids and total inertia.

    `members` has `vec_id`, `cluster`, the squared `distance` and `fetched` (whether assignment
    needed the full vector). `centroids` has `cluster`, `centroid`, `size` and `inertia` (the sum of
    squared distances). `inertia` is the total across all clusters.
    """

    members: DataFrame
    centroids: DataFrame
    inertia: int


def cluster_vectors(embeddings_df: DataFrame, config: Clustering) -> ClusteringResult:
    """Run k-means on `embeddings_df` (vec_id, embedding), deterministically on any Spark cluster.

    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`. Each
    iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster ID, and
    updates the centroid of each non-empty cluster to its mean, rounded down. A final assignment
    pass follows the last iteration.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are
    dropped. The number of clusters is capped at the number of vectors, and empty input returns no
    rows. Duplicate rows are counted separately. During initialization, null IDs sort last and equal
    IDs are ordered by vector. Other columns are ignored.
    """
    embedding = F.col("embedding")
    spark = embeddings_df.sparkSession
    valid_df = embeddings_df.filter(
        is_finite(embedding) & (F.size(embedding) == config.dimensions)
    )
    vector = quantize(embedding, config.scale).alias("vector")
    with scratch_tables(spark) as save_scratch:
        vectors_df = save_scratch(valid_df.select(F.col("vec_id").cast("long"), vector))
        centroids = _init_centroids(vectors_df, config)
        grid = CellGrid.fitted(vectors_df, config.dimensions, config.cell_bits)
        va_file_df = save_scratch(
            vectors_df.withColumn("approximation", grid.approximation(F.col("vector")))
        )
        for _ in range(config.steps):
            centroids = _update_centroids(
                assign(va_file_df, grid, centroids), centroids
            )
        members_df = materialize(
            _with_distances(assign(va_file_df, grid, centroids), centroids)
        )

    sizes, inertias = np.zeros((2, len(centroids)), np.int64)
    totals_df = members_df.groupBy("cluster").agg(F.count("*"), F.sum("distance"))
    for cluster, size, inertia in totals_df.collect():
        sizes[cluster], inertias[cluster] = size, inertia
    centroid_data = {
        "cluster": np.arange(len(centroids), dtype=np.int32),
        "centroid": pa.array(list(centroids), pa.list_(pa.int64())),
        "size": sizes,
        "inertia": inertias,
    }
    return ClusteringResult(
        members_df,
        spark.createDataFrame(pa.table(centroid_data)),
        sum(inertias.tolist()),
    )


@dataclass(frozen=True)
class CellGrid:
    """Minimum and maximum component value of each grid cell, indexed by dimension and cell."""

    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fitted(cls, vectors_df: DataFrame, dimensions: int, bits: int) -> "CellGrid":
        """Fit a grid covering all vectors from their histogram, with narrower cells where dense."""
        value = F.col("value")
        dropped_bits = F.greatest(
            F.length(F.bin(F.abs(value))) - HISTOGRAM_BITS, F.lit(0)
        )
        components_df = vectors_df.select(
            F.posexplode("vector").alias("dimension", "value")
        )
        value_counts_df = components_df.groupBy("dimension", value).count()
        grouped_by_bin = value_counts_df.groupBy(
            "dimension", dropped_bits, F.floor(value / F.pow(2, dropped_bits))
        )
        bin_stats = F.array(F.min(value), F.max(value), F.sum("count")).alias("bin")
        histograms_df = (
            grouped_by_bin.agg(bin_stats)
            .groupBy("dimension")
            .agg(F.collect_list("bin"))
        )
        cells = np.zeros((dimensions, 1 << bits, 3), np.int64)
        for dimension, bins in histograms_df.collect():
            merged = _merge_bins(np.array(sorted(bins)), 1 << bits)
            cells[dimension] = np.pad(
                merged, ((0, (1 << bits) - len(merged)), (0, 0)), "edge"
            )
        return cls(cells[..., 0], cells[..., 1])

    @property
    def bits(self) -> int:
        """Number of bits in a cell index."""
        return self.lows.shape[1].bit_length() - 1

    def approximation(self, vector: Column) -> Column:
        """Return a struct of a vector's packed cell indices (`cells`) and squared norm (`norm`)."""

        @F.arrow_udf("cells binary, norm long")
        def approximate(vectors: pa.Array) -> pa.Array:
            matrix = as_matrix(vectors, len(self.lows))
            packed = self.encode(matrix)
            cells = pack_binary_column(
                packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
            )
            norms = pa.array((matrix * matrix).sum(axis=1))
            return pa.StructArray.from_arrays([cells, norms], ["cells", "norm"])

        return approximate(vector)

    def encode(self, matrix: np.ndarray) -> np.ndarray:
        """Encode each row of `matrix` as bit-packed cell indices."""
        cells = np.stack(
            list(map(np.searchsorted, self.highs, matrix.T)), axis=1
        ).astype(np.uint8)
        bits = np.unpackbits(
            cells[..., None], axis=2, count=self.bits, bitorder="little"
        )
        return np.packbits(bits.reshape(len(matrix), -1), axis=1)

    def intervals(
        self, packed: np.ndarray, norms: np.ndarray, table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each encoded vector's squared distance to each centroid."""
        bits = np.unpackbits(packed, axis=1, count=len(self.lows) * self.bits)
        cells = bits.reshape(len(packed), -1, self.bits) @ (
            1 << np.arange(self.bits, dtype="u1")
        )
        bounds = (
            np.zeros((len(packed), *table.shape[2:]), np.int64) + norms[:, None, None]
        )
        for bounds_by_cell, cell_ids in zip(table, cells.T):
            bounds += bounds_by_cell[cell_ids]
        return bounds[:, 0], bounds[:, 1]

    def lookup_table(self, centroids: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum of c^2 - 2xc for each dimension, cell and centroid c.

        The squared norm of x is known exactly, which keeps wide cells from loosening the bounds.
        """
        centroid_coords = centroids.T[:, None, None, :]
        cell_edges = np.stack([self.lows, self.highs], axis=2)[..., None]
        return np.sort(
            centroid_coords * centroid_coords - 2 * cell_edges * centroid_coords, axis=2
        )


def assign(va_file_df: DataFrame, grid: CellGrid, centroids: np.ndarray) -> DataFrame:
    """Add each vector's nearest `cluster` and a `fetched` flag, set if the full vector was needed."""

    @F.arrow_udf("array<int>")
    def find_candidates(cells: pa.Array, norms: pa.Array) -> pa.Array:
        packed = unpack_binary_column(cells)[0].reshape(len(cells), -1)
        table = grid.lookup_table(centroids)
        chunk_size = BOUNDED_PAIRS // len(centroids) + 1
        counts = []
        cluster_ids = []
        for start in range(0, len(packed), chunk_size):
            chunk = slice(start, start + chunk_size)
            lower, upper = grid.intervals(packed[chunk], norms[chunk].to_numpy(), table)
            is_candidate = lower <= upper.min(axis=1, keepdims=True)
            counts.append(is_candidate.sum(axis=1))
            cluster_ids.append(is_candidate.nonzero()[1].astype(np.int32))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(counts)), np.concatenate(cluster_ids)
        )

    @F.arrow_udf("int")
    def find_nearest(candidates: pa.Array, vectors: pa.Array) -> pa.Array:
        counts = candidates.value_lengths().to_numpy()
        cluster_ids = candidates.flatten().to_numpy()
        row_ids = np.repeat(np.arange(len(counts)), counts)
        matrix = as_matrix(vectors, len(grid.lows))
        ambiguous = np.flatnonzero(counts[row_ids] > 1)
        distances = np.zeros(len(row_ids), np.int64)
        for chunk in np.array_split(ambiguous, len(ambiguous) // len(counts) + 1):
            distances[chunk] = np.square(
                matrix[row_ids[chunk]] - centroids[cluster_ids[chunk]]
            ).sum(axis=1)
        return pa.array(
            cluster_ids[
                np.lexsort((distances, row_ids))[lengths_to_offsets(counts)[:-1]]
            ]
        )

    candidates_df = va_file_df.withColumn(
        "shortlist", find_candidates("approximation.cells", "approximation.norm")
    )
    needs_fetch = F.size("shortlist") > 1
    cluster = find_nearest("shortlist", F.when(needs_fetch, F.col("vector")))
    return candidates_df.withColumns({"cluster": cluster, "fetched": needs_fetch}).drop(
        "shortlist"
    )


def _init_centroids(vectors_df: DataFrame, config: Clustering) -> np.ndarray:
    sample_key = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    )
    sorted_df = vectors_df.withColumn("lot", sample_key).orderBy(
        F.asc_nulls_last("lot"), "vector"
    )
    sampled_vectors = [row.vector for row in sorted_df.limit(config.clusters).collect()]
    return np.array(sampled_vectors, np.int64).reshape(-1, config.dimensions)


def _update_centroids(assigned_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return each cluster's mean, rounded down. Empty clusters keep their previous centroid."""
    components_df = assigned_df.select(
        "cluster", F.posexplode("vector").alias("dimension", "value")
    )
    totals = (
        components_df.groupBy("cluster", "dimension")
        .agg(F.sum("value"), F.count("*"))
        .toArrow()
    )
    cluster, dimension, total, count = (column.to_numpy() for column in totals.columns)
    new_centroids = centroids.copy()
    new_centroids[cluster, dimension] = total // count
    return new_centroids


def _with_distances(assigned_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    @F.arrow_udf("long")
    def squared_distance(vectors: pa.Array, cluster_ids: pa.Array) -> pa.Array:
        residuals = (
            as_matrix(vectors, centroids.shape[1]) - centroids[cluster_ids.to_numpy()]
        )
        return pa.array(np.square(residuals).sum(axis=1))

    distance = squared_distance("vector", "cluster").alias("distance")
    return assigned_df.select("vec_id", "cluster", distance, "fetched")


def _merge_bins(bins: np.ndarray, max_bins: int) -> np.ndarray:
    """Greedily merge adjacent (low, high, count) bins, minimizing the added count-weighted width."""
    while len(bins) > max_bins:
        lows, highs, counts = bins.T.astype(float)
        weighted_widths = counts * (highs - lows)
        merge_costs = (
            (counts[:-1] + counts[1:]) * (highs[1:] - lows[:-1])
            - weighted_widths[:-1]
            - weighted_widths[1:]
        )
        left = merge_costs.argmin()
        bins[left, 1:] = bins[left + 1, 1], bins[left, 2] + bins[left + 1, 2]
        bins = np.delete(bins, left + 1, axis=0)
    return bins
