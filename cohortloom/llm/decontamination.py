"""Detect benchmark contamination in a corpus, including paraphrased items.

Corpus and benchmark passages are embedded in a shared latent space. A corpus passage with high
cosine similarity to an item's passage is a candidate. A short quotation barely changes a passage's
embedding, so exact n-gram matches are candidates too. If the window around a candidate contains
enough of the item's words, it is verified by computing its longest common subsequence (LCS) with
the item and checking whether it contains the item's answer.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import (
    Batches,
    hash_words,
    map_batches,
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    slice_batches,
    unpack_binary_column,
)
from cohortloom.llm.columns import text_or_empty
from cohortloom.llm.frames import (
    document_key,
    join_lookup,
    with_prefix_sum,
    scratch_tables,
    filter_by_document_keys,
)
from cohortloom.llm.latent import (
    PASSAGE_WORDS,
    STRIDE,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from cohortloom.sources.workspace import materialize

# Number of trailing words used as the answer when an item has none.
CLOSING_WORDS = 4

# Benchmark words per latent dimension for the default rank. Random cosine similarity shrinks with
# the square root of the rank, and at the maximum rank it is far below any match threshold.
WORDS_PER_DIMENSION = 128
LEAST_RANK, MOST_RANK = 64, 512

# Number of passage pairs or n-gram matches processed per chunk.
SCORED_PAIRS = 1 << 18

# Must be odd so that every word of an n-gram contributes to its hash.
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_LEAK_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for candidate generation and leak verification.

    A passage is a candidate if its cosine similarity to an item passage's projection in the
    `rank`-dimensional latent space is at least `relative_cosine` times that of a verbatim copy.
    Any `quoted_words` consecutive words of an item, or a shorter item quoted in full, is also a
    candidate regardless of similarity. By default, the rank scales with the benchmark size to keep
    items distinguishable.

    A candidate is a leak if its window contains a `copy_overlap` fraction of the item's words in
    order, a `paraphrase_overlap` fraction plus the answer, or `quoted_words` consecutive words.
    Matches shorter than `least_words` can occur by chance, so they count only if the entire item
    appears verbatim.

    The benchmark is split into blocks of about `block_words` words, with one corpus scan per block.
    """

    rank: int | None = None
    relative_cosine: float = 0.35
    copy_overlap: float = 0.65
    paraphrase_overlap: float = 0.5
    quoted_words: int = 13
    least_words: int = 8
    block_words: int = 1_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return key (doc_id, digest), item_id, overlap and has_answer per document and leaked item.

    `docs` needs doc_id and text. `benchmark` needs item_id, text and optionally `answer`. Matching
    ignores case and punctuation. `overlap` is the fraction of the item's words found in order.

    Documents and items that are null or have no words never match. Duplicate rows and items are
    deduplicated, ids may be null, and other columns are ignored. The result is empty if either
    input is empty.
    """
    answer = text_or_empty("answer") if "answer" in benchmark.columns else F.lit("")
    item_cols = [
        F.col("item_id").cast("long"),
        text_or_empty().alias("words"),
        answer.alias("answer"),
    ]
    texts_df = docs.select(document_key().alias("key"), text_or_empty().alias("words"))
    with scratch_tables(docs.sparkSession) as store:
        corpus_df = store(_hash_texts(texts_df, ["words"]))
        items_df = store(
            _hash_texts(benchmark.select(*item_cols).distinct(), ["words", "answer"])
        )
        combined_df = corpus_df.select(F.lit(0), "words").union(
            items_df.select(F.lit(1), "words")
        )
        space = fit_latent_space(
            combined_df.toDF("part", "words"), config.rank or _choose_rank(items_df)
        )

        item_size = (F.length("words") + F.length("answer")) / 4 + STRIDE
        prefix_sum_df = with_prefix_sum(
            items_df, item_size, ["item_id", "words", "answer"]
        )
        items_df = store(
            prefix_sum_df.withColumn(
                "block", F.floor(F.col("before") / config.block_words)
            )
        )
        leaks_df = None
        for block in range((items_df.agg(F.max("block")).first()[0] or 0) + 1):
            block_items = items_df.filter(F.col("block") == block).toArrow()
            broadcast = docs.sparkSession.sparkContext.broadcast(
                (block_items, space.idf, space.loadings)
            )
            block_leaks_df = store(_search(corpus_df, broadcast, config))
            broadcast.destroy()
            leaks_df = (
                block_leaks_df if leaks_df is None else leaks_df.union(block_leaks_df)
            )
        max_aggs = (F.max(name).alias(name) for name in ("overlap", "has_answer"))
        return materialize(leaks_df.groupBy("key", "item_id").agg(*max_aggs))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return doc_id, contaminated, n_items and the best match's item_id and overlap for each row.

    Ties on overlap are broken by the highest item_id. Duplicate rows are preserved, and text that
    is null or has no words is never flagged. See `find_leaks`.
    """
    best_match = F.max(F.struct("overlap", "item_id")).alias("closest")
    by_document = find_leaks(docs, benchmark, config).groupBy(
        F.col("key").alias("listed")
    )
    leaks_df = by_document.agg(F.count("*").alias("n"), best_match)
    keys_df = docs.select(document_key().alias("key"))
    doc_key = F.col("key")
    leak_key = F.col("listed")
    return join_lookup(
        keys_df,
        leaks_df,
        doc_key == leak_key,
        (doc_key.doc_id, leak_key.doc_id),
        "left",
        inf,
    ).select(
        "key.doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        "closest.item_id",
        F.coalesce("closest.overlap", F.lit(0.0)).alias("overlap"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of `docs` with no match in `find_leaks`, preserving all columns."""
    return filter_by_document_keys(
        docs, find_leaks(docs, benchmark, config), "left_anti"
    )


class BenchmarkItem:
    """A benchmark item's word hashes, preprocessed for matching against text windows."""

    def __init__(self, words: list[int], answer: list[int]):
        self.words = words
        self._answer = answer or words[-CLOSING_WORDS:]
        self._places = defaultdict(int)
        for position, word in enumerate(words):
            self._places[word] |= 1 << position

    def common_subsequence(self, text: Sequence[int]) -> int:
        """Return the LCS length, using the bit-parallel algorithm of Hyyrö (2004)."""
        full_mask = unmatched = (1 << len(self.words)) - 1
        for position_mask in filter(None, map(self._places.get, text)):
            matched = unmatched & position_mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return len(self.words) - unmatched.bit_count()

    def leak(
        self, text: list[int], config: LeakSearchConfig
    ) -> tuple[float, bool] | None:
        """Return (overlap, has_answer) if `text` leaks the item, otherwise None."""
        lcs_length = self.common_subsequence(text)
        if lcs_length < min(config.least_words, len(self.words)):
            return None
        overlap = lcs_length / len(self.words)
        has_answer = _has_common_ngram(text, self._answer)
        if lcs_length < config.least_words:
            is_leak = _has_common_ngram(text, self.words)
        elif overlap >= (
            config.paraphrase_overlap if has_answer else config.copy_overlap
        ):
            is_leak = True
        else:
            ngram_size = config.quoted_words
            is_leak = lcs_length >= ngram_size and _has_common_ngram(
                text, self.words, ngram_size
            )
        return (overlap, has_answer) if is_leak else None


class NgramIndex:
    """Hash index of the n-grams in a block of items. Items shorter than n are indexed whole."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, max_ngram_size: int):
        item_sizes = np.diff(offsets)
        ngram_sizes = np.minimum(item_sizes, max_ngram_size)
        # Prefilter on the low hash bits so that most n-grams of a text skip the binary search.
        self._mask = (1 << min((16 * len(words)).bit_length(), 24)) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._runs = {}
        for ngram_size, hashes in _hash_ngrams(words, set(ngram_sizes.tolist())):
            items = np.flatnonzero(ngram_sizes == ngram_size)
            counts = item_sizes[items] - ngram_size + 1
            item_hashes = hashes[concat_ranges(offsets[items], counts)]
            self._occupied[item_hashes & self._mask] = True
            pairs = np.unique(
                item_hashes.astype(np.int64) * len(item_sizes)
                + np.repeat(items, counts)
            )
            self._runs[ngram_size] = np.divmod(pairs, len(item_sizes))

    def matches(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (row, start, item) arrays for the n-grams whose hash matches an item's n-gram."""
        for ngram_size, hashes in _hash_ngrams(words, set(self._runs)):
            indexed_hashes, indexed_items = self._runs[ngram_size]
            positions = np.flatnonzero(self._occupied.take(hashes & self._mask))
            lower_bounds = np.searchsorted(indexed_hashes, hashes[positions])
            counts = (
                np.searchsorted(indexed_hashes, hashes[positions], "right")
                - lower_bounds
            )
            rows = np.searchsorted(offsets, positions, "right") - 1
            hits = np.flatnonzero(
                (counts > 0) & (positions + ngram_size <= offsets[rows + 1])
            )
            chunk_size = SCORED_PAIRS // counts.max(initial=1) + 1
            for chunk_start in range(0, len(hits), chunk_size):
                chunk = hits[chunk_start : chunk_start + chunk_size]
                exploded = np.repeat(chunk, counts[chunk])
                items = indexed_items[concat_ranges(lower_bounds[chunk], counts[chunk])]
                yield rows[exploded], positions[exploded] - offsets[
                    rows[exploded]
                ], items


class ItemIndex:
    """Search index over a block of items, combining passage embeddings and exact n-grams."""

    def __init__(self, items: pa.Table, space: LatentSpace, config: LeakSearchConfig):
        self._table = items
        self._space = space
        self._search = config
        self._prepared = {}
        words, offsets = unpack_binary_column(
            items["words"].combine_chunks(), np.uint32
        )
        passages = Passages.of(words, offsets)
        self._words, self._offsets = words, offsets
        self._sizes = np.diff(offsets)
        self._owners = passages.row
        self._runs = NgramIndex(words, offsets, config.quoted_words)
        embeddings = space.embed(passages)
        self_similarity = np.linalg.norm(embeddings, axis=1)
        self._directions = (embeddings / np.maximum(self_similarity, 1e-30)[:, None]).T

        # Lower the threshold for short items, which cover only part of a passage that quotes them.
        coverage = np.minimum(self._sizes[passages.row] / PASSAGE_WORDS, 1)
        self._least = (
            config.relative_cosine * self_similarity * np.sqrt(coverage)
        ).astype(np.float32)

    def leaks(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (row, item_id, overlap, has_answer) for each window verified as a leak."""
        for row, item_idx, start, end in self.candidates(words, offsets):
            text = words[offsets[row] : offsets[row + 1]][start:end].tolist()
            if leak := self._item(item_idx).leak(text, self._search):
                yield row, self._table["item_id"][item_idx].as_py(), *leak

    def candidates(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (row, item, start, end) for the windows around similarity and n-gram matches."""
        ngram_windows = (
            self._around(*matches) for matches in self._runs.matches(words, offsets)
        )
        for windows in chain(self.resembling(words, offsets), ngram_windows):
            yield from windows.T.tolist()

    def resembling(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (row, item, start, end) arrays for the windows that may paraphrase an item.

        The number of an item's words present in a window is an upper bound on their LCS length.
        It is computed in bulk with a sparse hash table, where collisions can only overcount.
        """
        min_overlap = min(self._search.paraphrase_overlap, self._search.copy_overlap)
        for matches in self._similar(Passages.of(words, offsets)):
            windows = self._around(*matches)
            num_chunks = (windows[3] - windows[2]).sum() // SCORED_PAIRS + 1
            for chunk in np.array_split(
                windows, min(num_chunks, windows.shape[1]), axis=1
            ):
                rows, items, starts, ends = chunk
                item_sizes = self._sizes[items]
                starts = offsets[rows] + starts
                lengths = np.minimum(offsets[rows] + ends, offsets[rows + 1]) - starts
                is_present = np.zeros(16 << int(lengths.sum()).bit_length(), bool)
                is_present[
                    _hash_table_slots(words, starts, lengths, len(is_present))
                ] = True
                item_slots = _hash_table_slots(
                    self._words, self._offsets[items], item_sizes, len(is_present)
                )
                hit_counts = np.add.reduceat(
                    is_present[item_slots],
                    lengths_to_offsets(item_sizes)[:-1],
                    dtype=int,
                )
                yield chunk[:, hit_counts / item_sizes >= min_overlap]

    def _around(
        self, rows: np.ndarray, positions: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        item_sizes = self._sizes[items]
        # Bucket nearby positions into one window, padded by the item length on each side.
        # A text's last passage can start anywhere in its bucket and must fit entirely in the window.
        bucket_sizes = np.maximum(item_sizes // 2, STRIDE)
        bucket_starts = positions // bucket_sizes * bucket_sizes
        starts = np.maximum(bucket_starts - item_sizes, 0)
        ends = bucket_starts + bucket_sizes + PASSAGE_WORDS + item_sizes
        windows = np.stack([rows, items, starts, ends])[
            :, np.lexsort((ends, items, rows))
        ]
        return windows[:, np.diff(windows, prepend=-1).any(axis=0)]

    def _similar(self, passages: Passages) -> Iterator[tuple]:
        """Yield (row, start, item) arrays for the passages that meet the similarity threshold."""
        embeddings = self._space.embed(passages)
        chunk_size = SCORED_PAIRS // max(len(self._owners), 1) + 1
        for chunk_start in range(0, len(embeddings), chunk_size):
            is_similar = (
                embeddings[chunk_start : chunk_start + chunk_size] @ self._directions
                >= self._least
            )
            passage_idx, item_passage_idx = np.divmod(
                np.flatnonzero(is_similar), is_similar.shape[1]
            )
            if len(passage_idx := passage_idx + chunk_start):
                yield passages.row[passage_idx], passages.start[
                    passage_idx
                ], self._owners[item_passage_idx]

    def _item(self, item_idx: int) -> BenchmarkItem:
        if item_idx not in self._prepared:
            buffers = (
                self._table[name][item_idx].as_py() for name in ("words", "answer")
            )
            words, answer = (
                np.frombuffer(buffer, np.uint32).tolist() for buffer in buffers
            )
            self._prepared[item_idx] = BenchmarkItem(words, answer)
        return self._prepared[item_idx]


def _choose_rank(items_df: DataFrame) -> int:
    num_words = (items_df.agg(F.sum(F.length("words"))).first()[0] or 0) // 4
    return min(max(num_words // WORDS_PER_DIMENSION, LEAST_RANK), MOST_RANK)


def _search(
    corpus_df: DataFrame, broadcast: Broadcast, config: LeakSearchConfig
) -> DataFrame:
    def scan_partition(batches: Batches) -> Batches:
        block_items, idf, loadings = broadcast.value
        index = ItemIndex(block_items, LatentSpace(idf, loadings), config)
        for batch in slice_batches(batches, "words"):
            if leaks := list(
                index.leaks(*unpack_binary_column(batch["words"], np.uint32))
            ):
                leak_batch = pa.record_batch(list(map(list, zip(*leaks))), _LEAK_SCHEMA)
                yield leak_batch.set_column(
                    0, "key", batch["key"].take(leak_batch["row"])
                )

    key_type = corpus_df.schema["key"].dataType.simpleString()
    return map_batches(
        corpus_df,
        scan_partition,
        f"key {key_type}, item_id long, overlap double, has_answer boolean",
    )


def _hash_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the text in `columns` with packed 32-bit word hashes."""

    def hash_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, columns[0]):
            for name in columns:
                casefolded = pc.replace_substring(pc.utf8_lower(batch[name]), "ß", "ss")
                hashes, offsets = hash_words(casefolded, _is_separator)
                packed = pack_binary_column(hashes.astype(np.uint32), offsets)
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, packed
                )
            yield batch

    schema_fields = (
        f"{name} {'binary' if name in columns else dtype}" for name, dtype in df.dtypes
    )
    return map_batches(df, hash_batches, ", ".join(schema_fields))


def _is_separator(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that separate words.

    Separators are Latin-1 and general punctuation, and all ASCII except lowercase letters and digits.
    """
    mask = (data < 0x80) & (data - ord("a") >= 26) & (data - ord("0") >= 10)
    latin_idx = np.flatnonzero(data == 0xC2)
    general_idx = np.flatnonzero(data == 0xE2)
    general_idx = general_idx[data[general_idx + 1] == 0x80]
    mask[
        np.concatenate(
            [latin_idx, latin_idx + 1, general_idx, general_idx + 1, general_idx + 2]
        )
    ] = True
    return mask


def _hash_table_slots(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, table_size: int
) -> np.ndarray:
    """Return the hash table slot of each word in the given ranges, salted with the range index."""
    return (
        words[concat_ranges(starts, lengths)]
        + np.repeat(np.arange(len(starts)), lengths)
    ) & table_size - 1


def _hash_ngrams(
    words: np.ndarray, ngram_sizes: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each nonzero size in `ngram_sizes` with the n-gram hash at every start position."""
    hashes = words
    for ngram_size in range(1, max(ngram_sizes, default=0) + 1):
        if ngram_size > 1:
            hashes = hashes[:-1] * _NGRAM_HASH_MULTIPLIER + words[ngram_size - 1 :]
        if ngram_size in ngram_sizes:
            yield ngram_size, hashes


def _has_common_ngram(
    text: list[int], words: list[int], ngram_size: int | None = None
) -> bool:
    """Return whether `text` and `words` share an n-gram. `ngram_size` defaults to `len(words)`."""

    def iter_ngrams(values: list[int]) -> Iterator[tuple]:
        return zip(*(values[shift:] for shift in range(ngram_size or len(words))))

    return not set(iter_ngrams(words)).isdisjoint(iter_ngrams(text))
