"""Latent semantic analysis of TF-IDF passage vectors using distributed randomised SVD.

Each text is an array of 32-bit word hashes, split into sliding windows (passages) with 50% overlap.
A passage's vector holds the IDF of each distinct term, computed over passages, and is L2-normalised.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from cohortloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    sum_over_partitions,
    unpack_binary_column,
)

PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2

# Words are hashed into this many terms. One extra term is reserved for padding and has zero weight.
NUM_TERMS = 1 << 15
PADDING_TERM = NUM_TERMS

OVERSAMPLING = 8

# Gather table rows in batches of this size so that they stay in the CPU cache.
GATHER_BATCH_ROWS = 1_024


@dataclass(frozen=True)
class Passages:
    """Each passage's distinct `terms`, source text `row` and `start` offset within that text."""

    terms: np.ndarray
    row: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, offsets: np.ndarray) -> "Passages":
        """Split texts into passages covering every word, with the last aligned to the text's end.

        A non-empty text shorter than one window yields a single padded passage.
        """
        text_lengths = np.diff(offsets)
        last_start = np.maximum(text_lengths - PASSAGE_WORDS, 0)
        passage_counts = np.where(text_lengths > 0, -(-last_start // STRIDE) + 1, 0)
        row = np.repeat(np.arange(len(text_lengths)), passage_counts)
        start = np.minimum(
            concat_ranges(0 * passage_counts, passage_counts, STRIDE), last_start[row]
        )

        padded = np.pad(words % NUM_TERMS, (0, PASSAGE_WORDS))
        terms = sliding_window_view(padded, PASSAGE_WORDS)[offsets[row] + start]
        short_passages = np.flatnonzero(text_lengths[row] < PASSAGE_WORDS)
        valid_mask = np.arange(PASSAGE_WORDS) < text_lengths[row[short_passages], None]
        terms[short_passages] = np.where(
            valid_mask, terms[short_passages], PADDING_TERM
        )
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = PADDING_TERM
        return cls(terms.astype(np.uint16), row, start)

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each unnormalised passage vector, as a column vector."""
        return np.sqrt((idf * idf).take(self.terms).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class LatentSpace:
    """Each term's `idf` and `loadings` (its latent coordinates scaled by its IDF)."""

    idf: np.ndarray
    loadings: np.ndarray

    @classmethod
    def spanned_by(cls, idf: np.ndarray, basis: np.ndarray) -> "LatentSpace":
        """Build the latent space spanned by the columns of `basis`."""
        return cls(idf, np.ascontiguousarray(idf[:, None] * basis, np.float32))

    def embed(self, passages: Passages) -> np.ndarray:
        """Project the normalised passage vectors into the latent space."""
        return _sum_rows(self.loadings, passages.terms) / passages.norms(self.idf)


def fit_latent_space(texts: DataFrame, rank: int, seed: int = 0) -> LatentSpace:
    """Fit the top `rank` right singular vectors of the passage matrix of `texts` (part, words).

    Parts 0 and 1 get equal total weight regardless of their passage counts. This follows Halko,
    Martinsson and Tropp (2011): given the passage matrix A and a random matrix R, one pass computes
    A'AR, which is orthonormalised into a basis Q. A second computes (AQ)'(AQ), whose eigenvectors
    rotate Q into the singular vectors. Only terms-by-rank arrays are broadcast or collected.
    """
    sc = texts.sparkSession.sparkContext
    sketch_size = rank + OVERSAMPLING

    def accumulate_counts(batches: Batches, counts: np.ndarray) -> None:
        for passages, part in _read(batches):
            counts[:-2] += np.bincount(passages.terms.ravel(), minlength=NUM_TERMS + 1)
            counts[-2:] += np.bincount(part, minlength=2)

    doc_freq, part_sizes = np.split(
        sum_over_partitions(texts, accumulate_counts, (NUM_TERMS + 3,), np.int64),
        [NUM_TERMS + 1],
    )
    idf = np.log((part_sizes.sum() + 2) / (doc_freq + 1)).astype(np.float32)
    idf[PADDING_TERM] = 0
    part_weights = (1 / np.maximum(part_sizes, 1)).astype(np.float32)

    def accumulate_sketch(batches: Batches, acc: np.ndarray) -> None:
        random_matrix = np.random.default_rng(seed).standard_normal(
            acc.shape, np.float32
        )
        space = LatentSpace.spanned_by(idf, random_matrix)
        for passages, part in _read(batches):
            scaled = space.embed(passages) * (
                part_weights[part, None] / passages.norms(idf)
            )
            _add_by_term(acc, passages.terms, scaled)

    sketch = idf[:, None] * sum_over_partitions(
        texts, accumulate_sketch, (NUM_TERMS + 1, sketch_size), np.float32
    )
    basis = np.linalg.qr(sketch)[0]
    broadcast_loadings = sc.broadcast(LatentSpace.spanned_by(idf, basis).loadings)

    def accumulate_gram(batches: Batches, acc: np.ndarray) -> None:
        space = LatentSpace(idf, broadcast_loadings.value)
        for passages, part in _read(batches):
            embeddings = space.embed(passages)
            acc += embeddings.T @ (embeddings * part_weights[part, None])

    gram = sum_over_partitions(
        texts, accumulate_gram, (sketch_size, sketch_size), np.float64
    )
    broadcast_loadings.destroy()
    return LatentSpace.spanned_by(
        idf, basis @ np.linalg.eigh(gram)[1][:, ::-1][:, :rank]
    )


def _read(batches: Batches) -> Iterator[tuple[Passages, np.ndarray]]:
    for batch in slice_batches(batches, "words"):
        passages = Passages.of(*unpack_binary_column(batch["words"], np.uint32))
        yield passages, batch["part"].to_numpy()[passages.row]


def _sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of `table` selected by each row of `indices`."""
    sums = np.empty((len(indices), table.shape[1]), table.dtype)
    batch_size = max(GATHER_BATCH_ROWS // indices.shape[1], 1)
    ones = np.ones(indices.shape[1], table.dtype)
    for start in range(0, len(indices), batch_size):
        gathered = table.take(indices[start : start + batch_size].T, axis=0)
        np.dot(
            ones,
            gathered.reshape(len(ones), -1),
            out=sums[start : start + batch_size].ravel(),
        )
    return sums


def _add_by_term(acc: np.ndarray, terms: np.ndarray, vectors: np.ndarray) -> None:
    """Scatter-add each passage's vector into the rows of `acc` for its terms.

    Terms that occur in the same number of passages are batched into one rectangular index array.
    """
    counts = np.bincount(terms.ravel(), minlength=NUM_TERMS + 1)[:PADDING_TERM]
    passage_indices = np.argsort(terms.ravel(), kind="stable") // PASSAGE_WORDS
    offsets = lengths_to_offsets(counts)
    terms_by_count = np.argsort(counts, kind="stable")
    for term_group in np.split(
        terms_by_count, np.flatnonzero(np.diff(counts[terms_by_count])) + 1
    ):
        if count := counts[term_group[0]]:
            acc[term_group] += _sum_rows(
                vectors, passage_indices[offsets[term_group, None] + np.arange(count)]
            )
