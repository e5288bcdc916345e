"""Deduplicate lines that appear in many documents, such as menus and disclaimers.

Only line hashes are sorted, and the results are returned as bitmaps. A bitmap maps the index of
each 64-line block to a 64-bit mask, with a bit set for each line to keep. All-ones masks are
omitted, as are documents that keep every line.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.columns import WHITE_SPACE, ascii_lower, text_or_empty
from cohortloom.llm.frames import document_key, join_lookup, scratch_tables
from cohortloom.operators.skew import find_hot_keys, min_hot_key_splits, null_safe_isin
from cohortloom.sources.workspace import materialize

# Lines are keyed by two 64-bit hashes, which makes collisions negligible at any practical scale.
_LINE_KEY_COLUMNS = ["hash", "check"]


def build_keep_bitmaps(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep_last: bool = True,
) -> DataFrame:
    """Return the `key` (doc_id, text digest) and `keep` bitmap of each document with lines to drop.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least
    `min_length` code points that occurs in at least `min_documents` documents is kept only in the
    one with the largest id, or the smallest if `keep_last` is false. That document keeps every
    occurrence.

    Rows with the same id count as one document. So do all rows with a null id, which sorts last.
    Null text is treated as one empty line. Other columns are ignored; empty input returns no rows.
    """
    exploded = F.posexplode(F.split(text_or_empty(), "\n")).alias("position", "line")
    lines = docs.select(document_key().alias("key"), "text").select("key", exploded)
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    lines = lines.filter(F.length("line") >= min_length)
    hashed = lines.withColumn("line", ascii_lower(F.col("line"))).select(
        F.xxhash64("line").alias("hash"),
        F.xxhash64(F.lit(1), "line").alias("check"),
        "key",
        "position",
    )
    with scratch_tables(docs.sparkSession) as store:
        duplicates = _find_duplicate_lines(store(hashed), min_documents, keep_last)
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.col("position") % 64
        )
        blocks = duplicates.repartition("key").groupBy(
            "key", F.shiftright("position", 6).alias("run")
        )
        masks = blocks.agg(F.bitwise_not(F.bit_or(bit)).alias("mask"))
        bitmap = F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("run", "mask")))
        )
        return materialize(masks.groupBy("key").agg(bitmap.alias("keep")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return doc_id, n_lines, n_dropped and the remaining `text` for every row of `docs`.

    A row without a bitmap keeps all its lines, and null text is treated as one empty line.
    Duplicate rows and null ids join to their bitmaps like any other row. Other columns are ignored,
    and empty input returns no rows.
    """
    num_masks = bitmaps.agg(F.sum(F.size("keep"))).first()[0] or 0
    keyed = docs.select(
        "doc_id", text_or_empty().alias("text"), document_key().alias("own")
    )
    doc_key, bitmap_key = F.col("own"), F.col("key")
    joined = join_lookup(
        keyed,
        bitmaps,
        doc_key == bitmap_key,
        (doc_key.doc_id, bitmap_key.doc_id),
        "left",
        num_masks,
    )
    with_lines = joined.select("doc_id", "keep", F.split("text", "\n").alias("lines"))

    def should_keep(_, position):
        mask = F.try_element_at("keep", F.shiftright(position, 6))
        return mask.isNull() | (F.getbit(mask, position % 64) == 1)

    return with_lines.withColumn("kept", F.filter("lines", should_keep)).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("text"),
    )


def _find_duplicate_lines(
    lines: DataFrame, min_documents: int, keep_last: bool
) -> DataFrame:
    """Return the occurrences of frequent lines, except those in each line's first-ranked document.

    Hot lines are salted by document to avoid skew. Their first document and document count come
    from a separate aggregate instead, which has one row per hot line and is therefore bounded.
    """
    doc_id = F.col("key.doc_id")
    is_hot = null_safe_isin("hash", find_hot_keys(lines, "hash"))
    salt = F.when(
        is_hot, F.pmod(F.xxhash64("key"), F.lit(min_hot_key_splits(lines)))
    ).otherwise(0)
    order = [
        doc_id.desc_nulls_last() if keep_last else doc_id.asc_nulls_last(),
        "position",
    ]
    window = Window.partitionBy(*_LINE_KEY_COLUMNS, "slice").orderBy(*order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    partitioned = lines.withColumn("slice", salt).repartitionByRange(
        *_LINE_KEY_COLUMNS, "slice"
    )
    is_new_doc = (F.row_number().over(window) == 1) | ~F.lag(doc_id).over(
        window
    ).eqNullSafe(doc_id)
    windowed = partitioned.withColumns(
        {"first": F.first(doc_id).over(window), "enters": is_new_doc}
    )
    windowed = windowed.withColumn("spread", F.count_if("enters").over(full_window))

    hot_stats = lines.filter(is_hot).groupBy(*_LINE_KEY_COLUMNS)
    hot_stats = hot_stats.agg(
        (F.max if keep_last else F.min)(doc_id).alias("hot_first"),
        F.count_distinct(F.struct(doc_id)).alias("hot_spread"),
    )
    is_frequent = F.coalesce("hot_spread", "spread") >= min_documents
    is_duplicate = ~doc_id.eqNullSafe(F.coalesce("hot_first", "first"))
    joined = windowed.join(F.broadcast(hot_stats), _LINE_KEY_COLUMNS, "left")
    return joined.filter(is_frequent & is_duplicate).select("key", "position")
