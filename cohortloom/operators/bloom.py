"""Bloom filter pruning of rows with no join match, applied before any shuffle.

The other side's join keys are inserted into a split-block Bloom filter (Putze, Sanders and Singler,
2007): each key hashes to one block and sets one bit in each of its words. The filter is a DataFrame
with one row per block, built by an aggregation and applied by a broadcast join, so it needs no
Python UDFs.
"""

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.skew import exceeds_broadcast_threshold
from cohortloom.sources.workspace import materialize

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS

# False positive rate: about 1 in 250 at 12 bits per key; below 4 bits, a third, too high to help.
BITS_PER_KEY, LEAST_BITS_PER_KEY = 12, 4

# Cap the broadcast filter at 64 MB, which supports up to 130 million keys.
MOST_BLOCKS = 1 << 20


def bloom_prefilter(
    rows: DataFrame, key: str, other_df: DataFrame, other_key: str = ""
) -> DataFrame:
    """Keep `rows` whose `key` is in `other_df`, plus false positives; an exact join must follow.

    Returns `rows` unchanged if it is too small to benefit, if `other_df` has too many keys for the
    maximum filter size, or if the key columns have different types and would hash differently.
    """
    keys = other_df.select(other_key or key).toDF("key").dropna()
    if keys.schema["key"].dataType != rows.schema[
        key
    ].dataType or not exceeds_broadcast_threshold(rows):
        return rows
    num_keys = keys.agg(F.approx_count_distinct("key")).first()[0]
    num_blocks = min(ceil(max(num_keys, 1) * BITS_PER_KEY / BLOCK_BITS), MOST_BLOCKS)
    if num_blocks * BLOCK_BITS < num_keys * LEAST_BITS_PER_KEY:
        return rows

    word_cols = [f"_word_{i}" for i in range(BLOCK_WORDS)]
    block, bits = _bloom_block_and_bits(F.col("key"), num_blocks)
    word_aggs = (F.bit_or(bit).alias(word) for bit, word in zip(bits, word_cols))
    bloom_filter = materialize(keys.groupBy(block.alias("_block")).agg(*word_aggs))

    block, bits = _bloom_block_and_bits(F.col(key), num_blocks)
    bit_checks = (
        F.col(word).bitwiseAND(bit) != 0 for bit, word in zip(bits, word_cols)
    )
    might_contain = reduce(and_, bit_checks, block == F.col("_block"))
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _bloom_block_and_bits(key: Column, num_blocks: int) -> tuple[Column, list[Column]]:
    """Return the key's block index and its bit mask for each word of that block."""
    bit_hash = F.xxhash64(key, F.lit(1))
    shifts = (F.shiftright(bit_hash, 6 * i).bitwiseAND(63) for i in range(BLOCK_WORDS))
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, shift.cast("int")) for shift in shifts]
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)), bits
