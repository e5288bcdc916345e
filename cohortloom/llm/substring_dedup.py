"""Deduplicate long substrings, keeping first occurrences, using longest previous factor arrays.

Sorting one suffix array for a whole corpus would take many times the corpus size. However, suffixes
with the same long prefix have the same anchor (minimizer hash), so the array can be partitioned
into buckets that are sorted independently. Consecutive suffixes are shuffled to their bucket as a
single piece of text. A piece whose anchor occurs nowhere else has no match, so its bytes are never
extracted from the document.

Hashes are only used to assign buckets. Matches are found by comparing bytes, so the result is exact.
"""

from collections.abc import Iterator
from functools import reduce
from math import inf

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    slice_batches,
    unpack_binary_column,
)
from cohortloom.llm.columns import let, text_or_empty, unique_column_name
from cohortloom.llm.frames import (
    Materializer,
    document_key,
    freed_shuffles,
    join_lookup,
    scratch_tables,
)
from cohortloom.llm.suffixes import split_by_anchor, longest_previous_factors
from cohortloom.sources.workspace import materialize

REPEAT_BYTES = 100

# An anchor with more pieces than this is skewed, and is salted into buckets of about this size.
BUCKET_PIECES = 2_000

# Small buckets are sorted together, in blocks of about this many pieces.
BLOCK_PIECES = 500

_PLACE = ["doc_id", "digest", "start"]
_RUN = "doc_id long, digest long, start int, count int"


def find_duplicate_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Return `key` (doc_id, digest) and `spans` for each (doc_id, text) row with duplicate content.

    A byte of UTF-8 text is a duplicate if it lies in a `length`-byte substring that also starts
    earlier: in a smaller doc_id, or at a lower offset in the same text, including overlaps. Matches
    never cross document boundaries. `spans` are the maximal [start, end) ranges of duplicate bytes.

    Texts that are null, empty or shorter than `length` have no duplicates. Null ids sort last, and
    different texts with the same id are ordered by digest. Identical rows count as one document.
    Other columns are ignored, and empty input produces empty output.
    """
    if length < 1:
        raise ValueError("length must be at least 1.")
    spark = docs.sparkSession
    width = min(length // 3 + 1, 32)
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    with scratch_tables(spark) as store, freed_shuffles(spark):
        candidates = store(_find_candidate_pieces(texts, length, width))
        pieces, runs = (
            _fetch_piece_bytes(texts, _assign_buckets(candidates, store), length),
            [],
        )
        while True:
            # A skewed anchor is a frequent substring. Widen it to split its pieces by context.
            width = length - (length - width) // 3
            results = store(_judge(pieces, length, width))
            runs.append(results.filter(F.col("anchor").isNull()))
            unresolved = results.filter(F.col("anchor").isNotNull())
            if unresolved.isEmpty():
                return materialize(
                    _merge_runs_into_spans(reduce(DataFrame.union, runs), length)
                )
            pieces = _assign_buckets(unresolved, store)


def remove_duplicate_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Return all rows of `docs` with the spans from `find_duplicate_spans` removed from `text`.

    Adds `spans` and `kept_bytes`, replacing any existing columns with those names. If a span splits
    a multi-byte character, the leftover bytes remain in `kept_bytes` but are dropped from `text`.
    Null text becomes an empty string.
    """
    key_name = unique_column_name(docs, "key")
    doc_key = document_key()
    lookup_key = F.col(key_name)
    duplicates = find_duplicate_spans(docs, length).toDF(key_name, "spans")
    skew_keys = doc_key.doc_id, lookup_key.doc_id
    joined = join_lookup(
        docs.drop("spans"),
        duplicates,
        doc_key == lookup_key,
        skew_keys,
        "left",
        size=inf,
    )
    spans = F.coalesce("spans", F.array().cast(duplicates.schema["spans"].dataType))

    def extract_kept_parts(data: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return F.substring(data, start + 1, end - start).cast("string")

        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.length(data))
        return F.zip_with(starts, ends, slice_bytes)

    def trim_partial_chars(part: Column) -> Column:
        trimmed = F.btrim(F.make_valid_utf8(part), F.lit("\N{REPLACEMENT CHARACTER}"))
        return F.when(F.is_valid_utf8(part), part).otherwise(trimmed)

    parts = let(text_or_empty().cast("binary"), extract_kept_parts)
    columns = {
        "text": F.array_join(F.transform(parts, trim_partial_chars), ""),
        "spans": spans,
        "kept_bytes": F.array_join(parts, "").cast("binary"),
    }
    return joined.withColumns(columns).drop(key_name)


def _find_candidate_pieces(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Return the positions and anchors of pieces that may match another piece or themselves.

    Pieces that share an anchor within a batch slice are detected locally. Only the first of them
    needs to be grouped with those of other slices, which keeps frequent anchors from skewing a task.
    """

    def locate_pieces(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "bytes"):
            pieces = split_by_anchor(
                *unpack_binary_column(batch["bytes"]), length, width
            )
            _, first_indices, anchor_ids, anchor_counts = np.unique_all(pieces.anchor)
            salt = np.arange(1, len(anchor_ids) + 1, dtype=np.int32)
            salt[first_indices] = 0
            is_local_candidate = pieces.periodic | (anchor_counts[anchor_ids] > 1)
            yield _runs(
                batch,
                *pieces[:3],
                anchor=pieces.anchor,
                later=salt,
                known=is_local_candidate,
            )

    schema = f"{_RUN}, anchor long, later int, known boolean"
    positions = map_batches(texts.select("key.*", "bytes"), locate_pieces, schema)
    with_counts = positions.withColumn(
        "met", F.count("*").over(Window.partitionBy("anchor", "later"))
    )
    return with_counts.filter(F.col("known") | (F.col("met") > 1)).drop(
        "later", "known", "met"
    )


def _assign_buckets(pieces: DataFrame, store: Materializer) -> DataFrame:
    """Assign each piece a `bucket` by anchor. Skewed anchors are salted and flagged as `crowded`."""
    anchor_counts = pieces.groupBy(F.col("anchor").alias("crowd")).agg(
        F.count("*").alias("pieces")
    )
    skewed_df = store(anchor_counts.filter(F.col("pieces") > BUCKET_PIECES))
    anchor = F.col("anchor")
    skewed_anchor = F.col("crowd")
    salt = F.pmod(F.xxhash64(*_PLACE), F.ceil(F.col("pieces") / BUCKET_PIECES))
    bucketed = join_lookup(
        pieces, skewed_df, anchor == skewed_anchor, (anchor, skewed_anchor), "left"
    ).withColumns(
        {"bucket": F.xxhash64(anchor, salt), "crowded": skewed_anchor.isNotNull()}
    )
    return bucketed.drop("anchor", "crowd", "pieces")


def _fetch_piece_bytes(texts: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """Join pieces to their source documents and extract each piece's `bytes`."""
    piece_struct = F.struct("start", "count", "bucket", "crowded")
    doc_key = F.col("key")
    lookup_key = F.col("listed")
    pieces_by_doc = pieces.groupBy(F.struct("doc_id", "digest").alias("listed"))
    pieces_by_doc = pieces_by_doc.agg(F.collect_set(piece_struct).alias("pieces"))
    joined = join_lookup(
        texts,
        pieces_by_doc,
        doc_key == lookup_key,
        (doc_key.doc_id, lookup_key.doc_id),
        size=inf,
    )

    def extract_pieces(batches: Batches) -> Batches:
        for batch in slice_batches(_deduplicate_rows(batches), "bytes"):
            rows = np.repeat(np.arange(len(batch)), batch["pieces"].value_lengths())
            starts, counts, buckets, is_skewed = batch["pieces"].flatten().flatten()
            run = rows, starts.to_numpy(), counts.to_numpy()
            prefixes = _extract_run_prefixes(batch["bytes"], *run, length)
            yield _runs(batch, *run, bytes=prefixes, bucket=buckets, crowded=is_skewed)

    schema = f"{_RUN}, bytes binary, bucket long, crowded boolean"
    return map_batches(
        joined.select("key.*", "bytes", "pieces"), extract_pieces, schema
    )


def _judge(pieces: DataFrame, length: int, next_width: int) -> DataFrame:
    """Return the runs of suffixes that have an earlier match in their bucket, with a null `anchor`.

    Unmatched suffixes of a skewed anchor may still match in another of its salted buckets. They are
    returned as new pieces, with anchors recomputed over `next_width` bytes.
    """

    def match_buckets(batches: Batches) -> Batches:
        for block in _iter_bucket_blocks(batches):
            starts = block["start"].to_numpy()
            is_skewed = block["crowded"].to_numpy(False)
            rows, offsets, counts, matched = _find_matched_runs(block, length)
            run = (
                rows[matched],
                starts[rows[matched]] + offsets[matched],
                counts[matched],
            )
            size = len(run[0])
            yield _runs(
                block,
                *run,
                bytes=pa.nulls(size, "binary"),
                anchor=pa.nulls(size, "int64"),
            )
            if (unresolved := is_skewed[rows] & ~matched).any():
                rows = rows[unresolved]
                offsets = offsets[unresolved]
                unresolved_bytes = _extract_run_prefixes(
                    block["bytes"], rows, offsets, counts[unresolved], length
                )
                new_pieces = split_by_anchor(
                    *unpack_binary_column(unresolved_bytes), length, next_width
                )
                run = (
                    rows[new_pieces.row],
                    (starts[rows] + offsets)[new_pieces.row] + new_pieces.start,
                    new_pieces.count,
                )
                yield _runs(
                    block,
                    *run,
                    bytes=_extract_run_prefixes(
                        unresolved_bytes, *new_pieces[:3], length
                    ),
                    anchor=new_pieces.anchor,
                )

    by_bucket = pieces.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(by_bucket, match_buckets, f"{_RUN}, bytes binary, anchor long")


def _find_matched_runs(block: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Return (row, offset, count, matched) arrays for runs of matched or unmatched suffixes.

    Identical pieces are added to the suffix array only once, since every suffix of a later copy
    has an earlier match in the first.
    """
    counts = block["count"].to_numpy()
    data, offsets = unpack_binary_column(block["bytes"])
    unique_rows = np.unique_all(
        block["bytes"].dictionary_encode().indices.to_numpy()
    ).indices
    bounds = lengths_to_offsets(counts)
    factors = np.full(bounds[-1], length)
    starts = concat_ranges(offsets[unique_rows], counts[unique_rows])
    factors[concat_ranges(bounds[unique_rows], counts[unique_rows])] = (
        longest_previous_factors(data, starts, length)
    )

    matched = factors >= length
    is_run_start = np.append(True, matched[1:] != matched[:-1])
    is_run_start[bounds[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(bounds, run_starts, "right") - 1
    return (
        rows,
        run_starts - bounds[rows],
        np.diff(run_starts, append=bounds[-1]),
        matched[run_starts],
    )


def _merge_runs_into_spans(runs: DataFrame, length: int) -> DataFrame:
    """Merge each document's overlapping or adjacent run byte ranges into `spans`."""
    byte_range = F.struct(
        "start", (F.col("start") + F.col("count") + length - 1).alias("end")
    )
    by_document = runs.groupBy(F.struct("doc_id", "digest").alias("key"))
    sorted_runs = by_document.agg(
        F.sort_array(F.collect_list(byte_range)).alias("runs")
    )

    def has_gap(earlier: Column, later: Column) -> Column:
        return F.coalesce(earlier.end < later.start, F.lit(True))

    starts = F.filter("runs", lambda run, i: has_gap(F.get("runs", i - 1), run)).start
    ends = F.filter("runs", lambda run, i: has_gap(run, F.get("runs", i + 1))).end
    spans = F.arrays_zip(starts.alias("start"), ends.alias("end"))
    return sorted_runs.select("key", spans.alias("spans"))


def _iter_bucket_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup bucket-sorted `batches` into blocks of whole buckets, deduplicated and in corpus order."""

    def deduplicate_and_sort(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        distinct = table.group_by(table.column_names, use_threads=False).aggregate([])
        ordered = distinct.sort_by([(name, "ascending") for name in _PLACE])
        return ordered.combine_chunks().to_batches()[0]

    buffered = []
    for batch in batches:
        buckets, start = batch["bucket"].to_numpy(), 0
        for end in np.unique(np.searchsorted(buckets, buckets[::-BLOCK_PIECES])):
            if end > 0:
                yield deduplicate_and_sort([*buffered, batch[start:end]])
                buffered, start = [], end
        buffered.append(batch[start:])
    if buffered:
        yield deduplicate_and_sort(buffered)


def _deduplicate_rows(batches: Batches) -> Batches:
    seen = set()
    for batch in batches:
        keys = zip(batch["doc_id"].to_pylist(), batch["digest"].to_pylist())
        new_rows = {key: row for row, key in enumerate(keys) if key not in seen}
        seen.update(new_rows)
        yield (
            batch
            if len(new_rows) == len(batch)
            else batch.take(pa.array(new_rows.values(), pa.int64()))
        )


def _extract_run_prefixes(
    texts: pa.Array,
    rows: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    length: int,
) -> pa.Array:
    """For each run in `texts`, extract the bytes covering the `length`-byte prefixes of its suffixes."""
    data, offsets = unpack_binary_column(texts)
    sizes = counts + (length - 1)
    max_size = sizes.max(initial=1)
    padded = sliding_window_view(np.pad(data, (0, max_size)), max_size)[
        offsets[rows] + starts
    ]
    return pack_binary_column(
        padded[np.arange(max_size) < sizes[:, None]], lengths_to_offsets(sizes)
    )


def _runs(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    **more,
) -> pa.RecordBatch:
    """Build a record batch of suffix runs for `rows` of `batch`, with extra columns from `more`."""
    key_columns = {name: batch[name].take(rows) for name in ("doc_id", "digest")}
    range_columns = {"start": starts.astype(np.int32), "count": counts.astype(np.int32)}
    return pa.record_batch(key_columns | range_columns | more)
