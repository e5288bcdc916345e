"""Storage for token ids, compressed with a single corpus-wide Huffman code.

A token folder contains shards sorted by doc_id, plus `_code.json` with the code length of each
token id, which is enough to rebuild a canonical Huffman code. Each shard is an uncompressed Parquet
file with one record per document:

    place        sort key that increases with record order across all shards
    doc_id
    n_tokens     number of tokens, including the end-of-document token
    checkpoints  bit offset in `payload` at which each block of tokens starts
    payload      Huffman-encoded token ids

The codebook is written after Spark commits the shards, so it also serves as a completion marker.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    pack_binary_column,
    slice_batches,
    sum_over_partitions,
    unpack_binary_column,
)
from cohortloom.llm.columns import text_or_empty
from cohortloom.llm.frames import with_prefix_sum, scratch_tables
from cohortloom.llm.huffman import HuffmanCode, code_lengths
from cohortloom.llm.tokenizing import BatchEncoder
from cohortloom.sources.files import (
    read_json_metadata,
    safe_overwrite_writer,
    write_note,
)
from cohortloom.sources.workspace import materialize

CODEBOOK_FILE = "_code.json"
RECORD_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, payload binary"

# Encoding allocates several machine words per token, so it uses smaller batches.
ENCODE_BATCH_BYTES = 1 << 17

# Approximate number of doc ids sampled per shard to estimate the shard boundaries.
SAMPLED_IDS = 100


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    max_bits: int = 20,
    block_size: int = 256,
) -> None:
    """Tokenize each document's full text, append `end_id`, and write the token ids to `folder`.

    `tokenizer_file` is a `tokenizers` JSON file that only needs to be readable on the driver. One
    shard is written per shuffle partition, and any existing output in `folder` is overwritten.

    Null or empty text produces only `end_id`. Null doc ids sort first. Rows with duplicate doc ids
    are all written, ordered by a hash of their tokens. Extra columns are ignored, and empty input
    produces a folder that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = BatchEncoder(definition)
    vocabulary_size = encoder.vocabulary_size
    dtype = encoder.dtype
    if not 0 <= end_id < vocabulary_size or block_size < 1:
        raise ValueError("end_id must be in the vocabulary, and block_size at least 1.")

    def count_tokens(batches: Batches, counts: np.ndarray) -> None:
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                unpack_binary_column(batch["ids"], dtype)[0], minlength=vocabulary_size
            )

    with scratch_tables(spark, compression="zstd") as store:
        tokens = store(_tokenize(docs, definition, end_id))
        counts = sum_over_partitions(
            tokens.select("ids"), count_tokens, (vocabulary_size,), np.int64
        )
        lengths = code_lengths(counts, max_bits)
        shards = _encode_and_shard(tokens, dtype, lengths, block_size)
        indexed = shards.select(F.monotonically_increasing_id().alias("place"), "*")
        safe_overwrite_writer(indexed, folder).parquet(folder, compression="none")
    codebook = {"lengths": lengths.tolist(), "block_size": block_size}
    write_note(spark, f"{folder}/{CODEBOOK_FILE}", codebook)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as place, doc_id, n_tokens and `ids` (packed little-endian uint32)."""
    codebook = read_json_metadata(spark, f"{folder}/{CODEBOOK_FILE}")
    if not codebook:
        raise FileNotFoundError(
            f"{folder} is no complete token folder: it lacks {CODEBOOK_FILE}"
        )

    def decode(batches: Batches) -> Batches:
        code = HuffmanCode(**codebook)
        for batch in slice_batches(batches, "payload"):
            token_counts = batch["n_tokens"].to_numpy()
            checkpoints = batch["checkpoints"].flatten().to_numpy()
            ids = code.decode(
                *unpack_binary_column(batch["payload"]), checkpoints, token_counts
            )
            packed = pack_binary_column(
                ids.astype("<u4", copy=False), lengths_to_offsets(token_counts)
            )
            yield batch.select(["place", "doc_id", "n_tokens"]).append_column(
                "ids", packed
            )

    records = spark.read.schema(f"place long, {RECORD_SCHEMA}").parquet(folder)
    return map_batches(
        records, decode, "place long, doc_id long, n_tokens long, ids binary"
    )


def with_start_offsets(records: DataFrame) -> DataFrame:
    """Add `start`, the token count of all earlier records, to a narrow `read_tokens` projection."""
    with_offsets = with_prefix_sum(materialize(records), F.col("n_tokens"), ["place"])
    return with_offsets.withColumnRenamed("before", "start")


def _tokenize(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    # Python workers keep broadcast values between tasks, so the encoder's cache is reused too.
    worker_state = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize(batches: Batches) -> Batches:
        if "encoder" not in worker_state.value:
            # Each task has one core, but the library would start one thread per machine core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state.value["encoder"] = BatchEncoder(
                worker_state.value["definition"]
            )
        for batch in slice_batches(batches, "text"):
            ids, offsets = worker_state.value["encoder"].encode(batch["text"])
            packed = pack_binary_column(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(texts, tokenize, "doc_id long, ids binary")


def _encode_and_shard(
    tokens: DataFrame, dtype, lengths: np.ndarray, block_size: int
) -> DataFrame:
    """Encode, range-partition and sort records, encoding first to shuffle only compressed bytes."""
    num_shards = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _compute_shard_bounds(tokens, num_shards)

    def encode(batches: Batches) -> Batches:
        code = HuffmanCode(lengths, block_size)
        for batch in slice_batches(batches, "ids", ENCODE_BATCH_BYTES):
            ids, offsets = unpack_binary_column(batch["ids"], dtype)
            payload, payload_offsets, checkpoints = code.encode(ids, offsets)
            block_offsets = lengths_to_offsets(
                code.block_counts(np.diff(offsets))
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "shard": _assign_shards(
                        batch["doc_id"], batch["lot"].to_numpy(), bounds
                    ),
                    "lot": batch["lot"],
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "checkpoints": pa.ListArray.from_arrays(block_offsets, checkpoints),
                    "payload": pack_binary_column(payload, payload_offsets),
                }
            )

    salted = tokens.withColumn("lot", F.hash("ids"))
    records = map_batches(salted, encode, f"shard int, lot int, {RECORD_SCHEMA}")
    sharded = records.repartitionById(num_shards, "shard")
    return sharded.sortWithinPartitions("doc_id", "lot", "payload").drop("shard", "lot")


def _compute_shard_bounds(tokens: DataFrame, num_shards: int) -> pa.Array:
    """Return the boundary doc ids between shards, nulls first. A hot key appears several times."""
    fraction = min(1.0, SAMPLED_IDS * num_shards / max(tokens.count(), 1))
    sample = (
        tokens.select("doc_id")
        .sample(fraction, seed=0)
        .toArrow()["doc_id"]
        .combine_chunks()
    )
    split_indices = (
        np.arange(1, num_shards if len(sample) else 1) * len(sample) // num_shards
    )
    return sample.sort(null_placement="at_start").take(split_indices)


def _assign_shards(
    doc_ids: pa.Array, salts: np.ndarray, bounds: pa.Array
) -> np.ndarray:
    """Return each row's shard. A boundary id is spread over the shards it spans by 32-bit salt."""
    ids = doc_ids.fill_null(0).to_numpy()
    is_valid = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    null_count = bounds.null_count
    non_null_bounds = bounds.drop_null().to_numpy()
    first = np.where(
        is_valid, null_count + np.searchsorted(non_null_bounds, ids, "left"), 0
    )
    last = np.where(
        is_valid,
        null_count + np.searchsorted(non_null_bounds, ids, "right"),
        null_count,
    )
    return (
        first + ((salts.astype(np.int64) + 2**31) * (last - first + 1) >> 32)
    ).astype(np.int32)
