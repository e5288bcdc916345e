"""Batch tokenization with a word-level cache, so the tokenizer only runs on cache misses."""

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cohortloom.llm.batches import (
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    mix_hash64,
    unpack_binary_column,
)

# The cache holds one text segment of up to KEY_BYTES bytes per slot, and is cleared when full.
KEY_BYTES = 24
SLOTS = 1 << 21
REMEMBERED_IDS = 1 << 24

# A cache key is a segment padded with 0xFF, which never occurs in UTF-8, then bitwise inverted.
_KEY_MASKS = (np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8) * 0xFF).view(np.uint64)
_MARKS = b".,!?"


class BatchEncoder:
    """Caching encoder that produces the same ids as the tokenizer in the JSON `definition`.

    A byte-level BPE tokenizer splits text into words before merging bytes, so a text's token ids
    are the concatenation of its segments' ids, which can be cached per segment. Any other kind of
    tokenizer receives whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.min_scalar_type(self.vocabulary_size - 1)
        self._by_word = _supports_word_splitting(json.loads(definition))
        self._keys = np.zeros((SLOTS, KEY_BYTES // 8), np.uint64)
        self._places = np.zeros((SLOTS, 2), np.int32)
        self._ids = np.empty(REMEMBERED_IDS, self.dtype)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. No special tokens are added."""
        data, offsets = unpack_binary_column(texts)
        padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = _find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries)

        windows = np.ndarray(len(data), f"V{KEY_BYTES}", padded, strides=(1,))
        keys = ~windows[boundaries[:-1]].view(np.uint64).reshape(-1, KEY_BYTES // 8)
        keys &= _KEY_MASKS.take(lengths, axis=0, mode="clip")
        slots = mix_hash64(keys[:, 0] + 3 * keys[:, 1] + 5 * keys[:, 2]).view(
            np.int64
        ) & (SLOTS - 1)
        if self._used > REMEMBERED_IDS:
            self._keys[:], self._used = 0, 0
        spans = self._places.take(slots, axis=0)
        diff0, diff1, diff2 = (self._keys.take(slots, axis=0) ^ keys).T
        misses = np.flatnonzero(((diff0 | diff1 | diff2) != 0) | (lengths > KEY_BYTES))

        spans[misses] = self._learn(pack_binary_column(data, boundaries).take(misses))
        cacheable = misses[lengths[misses] <= KEY_BYTES]
        inserts = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._keys[slots[inserts]], self._places[slots[inserts]] = (
            keys[inserts],
            spans[inserts],
        )

        starts, counts = spans.T
        ids = self._ids.take(concat_ranges(starts, counts))
        return ids, lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]

    def _learn(self, segments: pa.Array) -> np.ndarray:
        """Tokenize `segments` into the id buffer and return a (start, count) span for each."""
        dict_encoded = segments.dictionary_encode()
        unique_texts = (
            dict_encoded.dictionary.cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids, counts = [], []
        for encoding in self._tokenizer.encode_batch_fast(
            unique_texts, add_special_tokens=False
        ):
            ids += encoding.ids
            counts.append(len(encoding))
        offsets = self._used + lengths_to_offsets(np.array(counts, np.int64))
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[self._used : offsets[-1]], self._used = ids, offsets[-1]
        return np.column_stack([offsets[:-1], np.diff(offsets)])[
            dict_encoded.indices.to_numpy()
        ]


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether splitting a text at `_find_word_boundaries` leaves its token ids unchanged."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not is_context_sensitive and not set(token["content"].encode()) & set(
            b" \n" + _MARKS
        )

    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(map(is_split_safe, definition.get("added_tokens") or []))
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over `data[1:]` of the bytes where a byte-level tokenizer always starts a word.

    Boundaries fall at whitespace after a visible character, at punctuation after a letter, and
    after a single newline between visible characters. Omitting other boundaries is safe.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    # Characters with lead byte 0xC3 are accented letters, or the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_visible = is_letter | (data == 0xC3) | ((data > ord(" ")) & (data <= ord("~")))
    next_bytes = data[1:]
    is_punct = np.logical_or.reduce([next_bytes == punct for punct in _MARKS])
    is_newline = is_visible[:-1] & (next_bytes == ord("\n"))
    is_boundary = (
        is_newline
        | (is_visible[:-1] & (next_bytes == ord(" ")))
        | (is_letter[:-1] & is_punct)
    )
    is_boundary[1:] |= is_newline[:-1] & is_visible[2:]
    return is_boundary
