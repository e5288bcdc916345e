"""Represent documents as sets of hashed word shingles and select their rarest shingles."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import (
    Batches,
    hash_words,
    map_batches,
    mix_hash64,
    slice_batches,
    sum_over_partitions,
)

PARITY_WORDS = 8

# By default, the shingle count table has one cell per this many bytes of text. Its size is capped
# because every task holds the whole table in memory.
BYTES_PER_CELL = 256
LEAST_COUNT_BITS, MOST_COUNT_BITS = 16, 24

_KEY_SCHEMA = "key struct<doc_id: long, digest: long>"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    ASCII letters are lowercased. A text with fewer than `width` words has one shingle, and a text
    with no words has none.
    """
    word_hashes, offsets = hash_words(pc.ascii_lower(texts), _is_white_space)
    ngram_hashes = [mix_hash64(word_hashes)]
    for length in range(1, width):
        ngram_hashes.append(mix_hash64(ngram_hashes[-1][:-1] + word_hashes[length:]))
    for start, count in zip(offsets.tolist(), np.diff(offsets).tolist()):
        length = max(min(count, width), 1)
        sorted_hashes = np.sort(
            ngram_hashes[length - 1][start : start + count - length + 1].view(np.int64)
        )
        is_first = np.ones(len(sorted_hashes), bool)
        np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
        yield sorted_hashes[is_first]


def choose_count_table_bits(texts: DataFrame) -> int:
    """Return the number of index bits for a shingle count table sized for `texts`."""
    cells = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_CELL
    return min(max(cells.bit_length(), LEAST_COUNT_BITS), MOST_COUNT_BITS)


def count_shingles(texts: DataFrame, width: int, bits: int) -> np.ndarray:
    """Return shingle document frequencies in `texts`, summed by the low `bits` bits of the hash."""

    def accumulate_counts(batches: Batches, counts: np.ndarray) -> None:
        for batch in slice_batches(batches, "text"):
            shingles = np.concatenate(list(shingle_sets(batch["text"], width)))
            np.add.at(counts, shingles & (len(counts) - 1), 1)

    return sum_over_partitions(
        texts.select("text"), accumulate_counts, (1 << bits,), np.int64
    )


def compute_signatures(
    texts: DataFrame,
    width: int,
    counts: np.ndarray,
    prefix_length: Callable[[int], int],
) -> DataFrame:
    """Compute the shingle set's `size`, 128-bit `fingerprint` and `prefix` for each (key, text).

    The prefix holds the set's first shingles under a global ordering: by `counts`, then by hash.
    """
    ranks = np.unique(counts, return_inverse=True)[1]
    compact_ranks = ranks.astype(np.min_scalar_type(ranks.max()))
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(compact_ranks)

    def build_signatures(batches: Batches) -> Batches:
        rank_table = broadcast_ranks.value
        for batch in slice_batches(batches, "text"):
            sets = list(shingle_sets(batch["text"], width))
            orders = (
                np.argsort(rank_table[shingles & (len(rank_table) - 1)], kind="stable")
                for shingles in sets
            )
            prefixes = [
                shingles[order[: prefix_length(len(shingles))]]
                for shingles, order in zip(sets, orders)
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": pa.array(map(len, sets), pa.int64()),
                    "fingerprint": pa.array(
                        map(xxhash.xxh3_128_hexdigest, sets), pa.string()
                    ),
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                }
            )

    return map_batches(
        texts,
        build_signatures,
        f"{_KEY_SCHEMA}, size long, fingerprint string, prefix array<long>",
    )


def compute_full_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute the full set of `shingles` and its `parity` bitmap for each (node, text).

    Each shingle flips one bit of the bitmap, so the Hamming distance between two bitmaps is a lower
    bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    bits = 64 * PARITY_WORDS
    long_array_type = pa.list_(pa.int64())

    def compute_parity(shingles: np.ndarray) -> np.ndarray:
        return np.packbits(np.bincount(shingles % bits, minlength=bits) & 1).view(
            np.int64
        )

    def build_shingle_sets(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            sets = list(shingle_sets(batch["text"], width))
            columns = [
                batch["node"],
                pa.array(sets, long_array_type),
                pa.array(map(compute_parity, sets), long_array_type),
            ]
            yield pa.record_batch(columns, ["node", "shingles", "parity"])

    return map_batches(
        texts, build_shingle_sets, "node long, shingles array<long>, parity array<long>"
    )


def _is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
