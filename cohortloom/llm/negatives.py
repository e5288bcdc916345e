"""Mine hard negatives for contrastive training using exact inner product search.

The number of anchors grows with the data, so neither anchors nor vectors are broadcast. Both are
partitioned into blocks of bounded size, and each pair of blocks is searched using segment
summaries. The summaries are computed in the task that searches the block, which is cheaper than
shuffling them. Only each block's top-k matches per anchor are shuffled again.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.frames import scratch_tables
from cohortloom.llm.segments import HIGHEST, LOWEST, SummarisedVectors, ScoreRangeSearch
from cohortloom.llm.vectors import as_matrix, is_finite, quantize
from cohortloom.sources.workspace import materialize

_VECTOR_COLUMNS = ["vec_id", "label", "vector"]
_MATCH_SCHEMA = "anchor long, slot long, match_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each anchor gets `positives` rows with the same label, and each positive gets `negatives` rows
    with a different label. A negative must score between `least_percent` and `most_percent` of its
    positive's score: lower ones are too easy to be useful, and higher ones are often mislabeled.
    Components are quantized by multiplying by `scale` and rounding down. A task holds about
    `block_rows` anchors and as many vectors; this affects only performance.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    block_rows: int = 32_768

    def __post_init__(self):
        if min(self.positives, self.negatives, self.block_rows) < 1:
            raise ValueError("positives, negatives and block_rows must be at least 1.")
        if not 0 <= self.least_percent <= self.most_percent <= 200:
            raise ValueError("The percentages must be in order, and from 0 to 200.")


def mine_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from `embeddings`.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    `embeddings` has vec_id, embedding and label, and `is_anchor` is a predicate on its rows. A
    row's score is its inner product with the anchor. Positives and negatives are the top-scoring
    eligible rows, or all of them if there are too few, with ties broken by the smaller id. `rank`
    numbers each positive's negatives from 1.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter
    vectors are zero-padded. Duplicate rows count once. Distinct rows with the same id are all used,
    but never match each other. Other columns are ignored, and empty input returns no rows.
    """
    embedding = F.col("embedding")
    valid = embeddings.dropna(subset=["vec_id", "label"]).filter(is_finite(embedding))
    vector = quantize(embedding, config.scale).alias("vector")
    grouped = valid.groupBy(
        F.col("vec_id").cast("long").alias("vec_id"), "label", vector
    )
    deduped = grouped.agg(F.bool_or(is_anchor).alias("chosen"))
    with scratch_tables(embeddings.sparkSession) as store:
        deduped = store(deduped.withColumn("anchor", F.monotonically_increasing_id()))
        anchors = deduped.filter("chosen").select("anchor", *_VECTOR_COLUMNS)
        vectors = deduped.select(*_VECTOR_COLUMNS)
        grid = BlockGrid(anchors.count(), vectors, config.block_rows)

        unbounded_range = {
            "floors": F.array(F.lit(LOWEST)),
            "ceilings": F.array(F.lit(HIGHEST)),
        }
        positives = grid.best(
            anchors.withColumns(unbounded_range), True, config.positives
        )
        positive_list = F.sort_array(
            F.collect_list(F.struct("rank", "match_id", "score"))
        )
        queries = store(
            anchors.join(
                positives.groupBy("anchor").agg(positive_list.alias("own")), "anchor"
            )
        )

        score_ranges = {
            "floors": F.transform(
                "own", lambda p: -_percent_of(-p.score, config.least_percent)
            ),
            "ceilings": F.transform(
                "own", lambda p: _percent_of(p.score, config.most_percent)
            ),
        }
        negatives = grid.best(
            queries.withColumns(score_ranges).drop("own"), False, config.negatives
        )
        positive = F.get("own", F.col("slot").cast("int"))
        triplets = negatives.join(queries, "anchor").select(
            F.col("vec_id").alias("anchor_id"),
            positive.match_id.alias("positive_id"),
            "rank",
            F.col("match_id").alias("negative_id"),
            positive.score.alias("positive_score"),
            F.col("score").alias("negative_score"),
        )
        return materialize(triplets)


class BlockGrid:
    """A grid of anchor blocks by vector blocks, sized by `block_rows`, with at least one cell per core."""

    def __init__(self, num_anchors: int, vectors: DataFrame, block_rows: int):
        num_cores = vectors.sparkSession.sparkContext.defaultParallelism
        self._vectors = vectors
        self._height = max(ceil(num_anchors / block_rows), 1)
        self._width = max(
            ceil(vectors.count() / block_rows), ceil(num_cores / self._height)
        )
        # Assign cells round-robin. Hash partitioning would give some tasks several and others none.
        num_partitions = int(
            vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._tasks = min(self._height * self._width, max(num_partitions, num_cores))

    def best(self, anchors: DataFrame, same_label: bool, top_k: int) -> DataFrame:
        """Return anchor, slot, match_id, score and rank of the `top_k` matches in each score range.

        `anchors` must have `floors` and `ceilings` array columns; `slot` is an index into them.
        """

        def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return _search_blocks(queries, candidates, same_label, top_k)

        def hash_to_block(num_blocks: int) -> Column:
            return F.pmod(F.hash(*_VECTOR_COLUMNS), F.lit(num_blocks))

        def replicate_to_blocks(num_blocks: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

        def group_by_cell(df: DataFrame, grid_row: Column, grid_col: Column):
            assigned = df.withColumn("down", grid_row).withColumn("across", grid_col)
            cell = F.col("down").cast("long") * self._width + F.col("across")
            assigned = assigned.withColumns(
                {"cell": cell, "task": (cell % self._tasks).cast("int")}
            )
            return assigned.repartitionById(self._tasks, "task").groupBy("task", "cell")

        queries = group_by_cell(
            anchors, hash_to_block(self._height), replicate_to_blocks(self._width)
        )
        candidates = group_by_cell(
            self._vectors, replicate_to_blocks(self._height), hash_to_block(self._width)
        )
        matches = queries.cogroup(candidates).applyInArrow(search_cell, _MATCH_SCHEMA)
        rank_window = Window.partitionBy("anchor", "slot").orderBy(
            F.desc("score"), "match_id"
        )
        ranked = matches.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= top_k)


def _search_blocks(
    queries: pa.Table, candidates: pa.Table, same_label: bool, top_k: int
) -> pa.Table:
    column_names = ["anchor", "slot", "match_id", "score"]
    if not (len(queries) and len(candidates)):
        return pa.table([pa.array([], pa.int64())] * len(column_names), column_names)

    def list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
        return pc.list_value_length(lists).to_numpy()

    dim = min(
        list_lengths(table["vector"]).max(initial=1) for table in (queries, candidates)
    )
    labels = pa.concat_arrays([*queries["label"].chunks, *candidates["label"].chunks])
    label_codes = np.split(
        labels.dictionary_encode().indices.to_numpy(), [len(queries)]
    )
    anchors, vectors = (
        SummarisedVectors(
            table["vec_id"].to_numpy(), codes, as_matrix(table["vector"], dim)
        )
        for table, codes in zip((queries, candidates), label_codes)
    )
    range_counts = list_lengths(queries["floors"])
    is_padding = np.arange(range_counts.max()) >= range_counts[:, None]
    floors = np.where(
        is_padding, HIGHEST, as_matrix(queries["floors"], range_counts.max())
    )
    ceilings = np.where(
        is_padding, LOWEST, as_matrix(queries["ceilings"], range_counts.max())
    )

    search = ScoreRangeSearch(anchors, vectors, same_label, top_k)
    anchor_idx, slots, match_idx, scores = search.best(floors, ceilings).T
    return pa.table(
        [queries["anchor"].take(anchor_idx), slots, vectors.ids[match_idx], scores],
        column_names,
    )


def _percent_of(score: Column, percent: int) -> Column:
    """Return `percent` percent of `score`, rounded down using integer arithmetic."""
    scaled = score * percent
    return F.call_function("div", scaled - F.pmod(scaled, F.lit(100)), F.lit(100))
