"""Integer quantization of embeddings, which makes sums exact and independent of order."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Squared norms up to this limit keep distances, inner products and their margins within 64 bits.
MAX_SQUARED_NORM = 2.0**55


def is_finite(embedding: Column) -> Column:
    """Return whether `embedding` is non-null and has no null, infinite or NaN components."""

    def is_finite_component(component: Column) -> Column:
        return F.coalesce(F.abs(component.cast("double")) < float("inf"), F.lit(False))

    return embedding.isNotNull() & F.forall(embedding, is_finite_component)


def quantize(embedding: Column, scale: int) -> Column:
    """Each component times `scale`, rounded down. A vector too long for exact sums is an error."""
    scaled = F.transform(embedding, lambda component: component.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    quantized = F.transform(scaled, lambda component: F.floor(component).cast("int"))
    overflow_error = F.raise_error(
        f"A vector times {scale} is too long for exact sums; lower the scale."
    )
    return F.when(squared_norm > MAX_SQUARED_NORM, overflow_error).otherwise(quantized)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of vectors to a matrix, truncating or zero-padding each row to `width`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    indices = (np.cumsum(lengths) - lengths)[:, None] + np.arange(width)
    values = np.append(vectors.flatten().to_numpy(), 0).astype(np.int64)
    return values[np.where(np.arange(width) < lengths[:, None], indices, -1)]
