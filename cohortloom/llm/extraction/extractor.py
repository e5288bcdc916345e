"""Train the DOM node classifier on labelled pages and use it to extract main text.

Boosted trees predict the log odds that each node contains main text. Extraction then selects the
highest-scoring set of nodes in which every selected node's parent is also selected.
"""

from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.batches import (
    Batches,
    map_batches,
    pack_binary_column,
    slice_batches,
    unpack_binary_column,
)
from cohortloom.llm.columns import text_or_empty
from cohortloom.llm.extraction.boosting import BoostedTrees, fit_boosted_trees
from cohortloom.llm.extraction.dom import Forest, Page, get_block_text
from cohortloom.llm.extraction.features import Tree, node_features
from cohortloom.llm.extraction.layouts import compose_page
from cohortloom.llm.frames import scratch_tables
from cohortloom.sources.files import read_json_metadata, write_note

# Keep slices small: for dense markup, features use about 50x the memory of the HTML.
SLICE_BYTES = 1 << 19


def generate_synthetic_pages(
    spark: SparkSession, count: int = 3_000, first_seed: int = 0
) -> DataFrame:
    """Generate `count` random-layout pages (page_id, html, text) to train without manual labels."""

    def generate_batches(batches: Batches) -> Batches:
        for batch in batches:
            html, text = zip(*map(compose_page, batch["id"].to_pylist()))
            yield pa.record_batch(
                {"page_id": batch["id"], "html": list(html), "text": list(text)}
            )

    seeds_df = spark.range(first_seed, first_seed + count)
    return seeds_df.mapInArrow(
        generate_batches, "page_id long, html string, text string"
    )


def train_extractor(
    labelled_df: DataFrame,
    sample_size: int = 200_000,
    trees: int = 100,
    depth: int = 6,
    nodes_per_tree: int = 8_000,
) -> BoostedTrees:
    """Fit the model to pages (html, text), where `text` is the main text with one block per line.

    All pages are parsed on the executors, and about `sample_size` nodes are collected for training.
    Sampling is hash-based, so the same pages always produce the same model. Each tree is trained on
    about `nodes_per_tree` nodes.
    """

    def featurize_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html", SLICE_BYTES):
            forest, tree, pages = _parse_pages(batch["html"].to_pylist())
            is_main, node_positions = [], []
            for page, text in zip(pages, batch["text"].to_pylist()):
                is_main += _label_nodes(forest, page, set(text.split("\n")))
                node_positions += range(len(page.nodes))
            features = np.ascontiguousarray(node_features(forest, tree).T)
            yield pa.record_batch(
                {
                    "page": np.repeat(
                        batch["page"].to_numpy(), [len(page.nodes) for page in pages]
                    ),
                    "place": node_positions,
                    "label": tree.over_subtree(tree.is_text & is_main, np.logical_or),
                    "features": pack_binary_column(
                        features, np.arange(len(node_positions) + 1) * features.shape[1]
                    ),
                }
            )

    html = text_or_empty("html")
    pages_df = labelled_df.select(F.xxhash64(html), html, text_or_empty()).toDF(
        "page", "html", "text"
    )
    schema = "page long, place long, label boolean, features binary"
    with scratch_tables(labelled_df.sparkSession) as store:
        nodes_df = store(
            map_batches(pages_df.dropDuplicates(["page"]), featurize_batches, schema)
        )
        num_nodes = nodes_df.count()
        if not num_nodes:
            raise ValueError("Training needs at least one labelled page.")
        sampled_df = nodes_df.filter(
            F.pmod(F.xxhash64("page", "place"), F.lit(num_nodes)) < sample_size
        )
        sample = sampled_df.orderBy("page", "place").toArrow()
    chunks = sample["features"].chunks
    flat_features = np.concatenate(
        [unpack_binary_column(chunk, np.float32)[0] for chunk in chunks]
    )
    features = flat_features.reshape(len(sample), -1).T
    labels = sample["label"].to_numpy()
    return fit_boosted_trees(features, labels, trees, depth, nodes_per_tree)


def save_extractor(spark: SparkSession, model: BoostedTrees, file: str) -> None:
    """Write a model to a small JSON file on any file system that Spark can access."""
    arrays = {name: values.tolist() for name, values in asdict(model).items()}
    write_note(spark, file, {"features": _feature_count(), "trees": arrays})


def load_extractor(spark: SparkSession, file: str) -> BoostedTrees | None:
    """Load a model from `file`, or return None if the file does not exist."""
    if not (saved := read_json_metadata(spark, file)):
        return None
    if saved.get("features") != _feature_count():
        raise ValueError(f"{file} is not a model for the features of this version.")
    return BoostedTrees(
        **{name: np.array(values) for name, values in saved["trees"].items()}
    )


def extract_main_text(pages_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return page_id, url and the main `text` for each page (page_id, url, html).

    The full HTML is parsed. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined with newlines in document order. Null or empty HTML produces
    empty text, and unclosed or unmatched tags are repaired. Each row is processed independently,
    regardless of its id and URL. Other columns are ignored, and empty input gives an empty result.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html", SLICE_BYTES):
            texts = pa.array(main_texts(batch["html"].to_pylist(), model), pa.string())
            yield batch.select(["page_id", "url"]).append_column("text", texts)

    id_cols = (F.col("page_id").cast("long"), F.col("url").cast("string"))
    html_df = pages_df.select(*id_cols, text_or_empty("html").alias("html"))
    return map_batches(
        html_df, extract_batches, "page_id long, url string, text string"
    )


def main_texts(htmls: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page in a small in-memory batch."""
    forest, tree, pages = _parse_pages(htmls)
    scores = model.log_odds(node_features(forest, tree))
    is_selected = select_best_subtree(tree, scores).tolist()
    return [page.text(is_selected.__getitem__) for page in pages]


def select_best_subtree(tree: Tree, scores: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total score, where selecting a node requires its parent.

    A bottom-up pass adds each child's subtree score to its parent if it is positive. A top-down
    pass then selects each node whose subtree score is positive and whose parent is selected.
    """
    subtree_scores = scores.astype(float)
    for nodes in reversed(tree.levels):
        np.add.at(
            subtree_scores, tree.parent[nodes], np.maximum(subtree_scores[nodes], 0)
        )
    return tree.over_ancestors(subtree_scores > 0, np.logical_and)


def _label_nodes(forest: Forest, page: Page, main_lines: set[str]) -> list[bool]:
    """Return whether each node's own text, or the full text of its block, is in `main_lines`."""
    matched_leaves = {
        leaf
        for block in page.blocks
        if get_block_text(block) in main_lines
        for leaf, _ in block
    }
    return [
        node in matched_leaves or forest.content[node] in main_lines
        for node in page.nodes
    ]


def _feature_count() -> int:
    return len(node_features(*_parse_pages([""])[:2]))


def _parse_pages(htmls: Sequence[str]) -> tuple[Forest, Tree, list[Page]]:
    forest = Forest()
    pages = [forest.add_page(html) for html in htmls]
    return forest, Tree(forest), pages
