"""Vectorized canonical, length-limited Huffman coding of token ids."""

import numpy as np

from cohortloom.llm.batches import lengths_to_offsets, concat_ranges

# Bounds the decoding table, which has 2 ** n entries when the longest code is n bits.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length of each id, limited to `max_bits`. Unused ids get 0.

    Uses package-merge (Larmore and Hirschberg, 1990). Each level merges the ids, sorted by count,
    with pairs from the previous level. An id's code length is the number of levels that select it.
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and fit {len(used_ids)} ids."
        )
    weights = counts[used_ids].astype(np.int64)
    packages, levels = weights[:0], []
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(weights))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given `lengths`, with codes ordered by length, then by id.

    Each sequence is byte-aligned and written most significant bit first. A checkpoint is the bit
    offset of a block of `block_size` ids, relative to the start of its sequence.
    """

    def __init__(self, lengths: np.ndarray, block_size: int):
        self._lengths = np.asarray(lengths, np.uint8)
        self._block_size = block_size
        self._longest = int(self._lengths.max(initial=1))
        used_ids = np.flatnonzero(self._lengths)
        used_ids = used_ids[np.argsort(self._lengths[used_ids], kind="stable")]
        spans = 1 << (self._longest - self._lengths[used_ids].astype(np.int64))

        # Codes are left-aligned in 64-bit words. Each table entry packs an id and its code length.
        self._codes = np.zeros(len(self._lengths), np.uint64)
        self._codes[used_ids] = lengths_to_offsets(spans)[:-1].view(np.uint64) << (
            64 - self._longest
        )
        self._table = np.repeat(
            (used_ids << 8 | self._lengths[used_ids]).astype(np.uint32), spans
        )

    def block_counts(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of blocks for each sequence length in `sizes`."""
        return -(-sizes // self._block_size)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode the non-empty sequences of `ids` delimited by `offsets`.

        Returns the encoded bytes, the byte offsets of the sequences and the block checkpoints.
        """
        ids = ids.astype(np.intp)
        bit_widths = self._lengths.take(ids)
        if not bit_widths.all():
            raise ValueError("An id has no code.")
        sequence_bits = np.add.reduceat(bit_widths, offsets[:-1], dtype=np.int64)
        bit_widths[offsets[1:] - 1] += (-sequence_bits % 8).astype(np.uint8)
        bit_offsets = lengths_to_offsets(bit_widths)

        # A code plus its padding is under 32 bits, so every 32-bit word except possibly the last
        # contains the start of a code, and no code spans more than two words.
        shifts = bit_offsets[:-1].astype(np.uint8) & 31
        word_starts = np.flatnonzero(np.append(True, shifts[1:] < shifts[:-1]))
        word_pairs = np.add.reduceat(self._codes.take(ids) >> shifts, word_starts)
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)

        num_blocks = self.block_counts(np.diff(offsets))
        block_starts = bit_offsets[
            concat_ranges(offsets[:-1], num_blocks, self._block_size)
        ]
        checkpoints = block_starts - np.repeat(bit_offsets[offsets[:-1]], num_blocks)
        return (
            words.astype(">u4").view(np.uint8),
            bit_offsets[offsets] // 8,
            checkpoints,
        )

    def decode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        checkpoints: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of `encode` into ids. `sizes` is the number of ids in each sequence.

        Blocks are independent, so they are decoded in lockstep, with one table lookup per id.
        """
        num_blocks = self.block_counts(sizes)
        block_size = self._block_size
        block_lengths = np.minimum(
            np.repeat(sizes, num_blocks)
            - concat_ranges(0 * sizes, num_blocks, block_size),
            block_size,
        )
        order = np.argsort(-block_lengths, kind="stable")
        bit_offsets = (checkpoints + 8 * np.repeat(offsets[:-1], num_blocks))[order]
        active_counts = np.searchsorted(
            -block_lengths[order], -np.arange(block_lengths.max(initial=0))
        )

        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
        ids = np.empty(sizes.sum(), np.uint32)
        output_offsets = lengths_to_offsets(block_lengths)[order]
        for step, num_active in enumerate(active_counts.tolist()):
            cursors = bit_offsets[:num_active]
            lookahead = windows.take(cursors >> 3) << (cursors.astype(np.uint32) & 7)
            entries = self._table.take(lookahead >> (32 - self._longest))
            ids[step:][output_offsets[:num_active]] = entries >> 8
            cursors += entries & 0xFF
        return ids
