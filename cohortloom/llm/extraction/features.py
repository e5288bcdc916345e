"""Compute model features from each DOM node's markup, subtree, ancestors and siblings."""

import numpy as np

from cohortloom.llm.extraction.dom import TEXT, Forest
from cohortloom.llm.extraction.markup import MARGINAL, FLAG_COUNT, NAME_BITS, TAG_BITS


class Tree:
    """Array representation of a forest's structure, with subtree and ancestor aggregations."""

    def __init__(self, forest: Forest):
        self.parent = np.array(forest.parent)
        self.depth = np.array(forest.depth)
        self.is_text = np.array([tag == TEXT for tag in forest.tag])
        self.root = np.maximum.accumulate(np.where(self.depth == 0, self.parent, 0))
        by_depth = np.argsort(self.depth, kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(self.depth))[:-1])[1:]

    def over_subtree(
        self, values: np.ndarray, agg_func: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate `values` over each node and its descendants."""
        totals = values.copy()
        for nodes in reversed(self.levels):
            agg_func.at(totals, self.parent[nodes], totals[nodes])
        return totals

    def over_ancestors(self, values: np.ndarray, agg_func: np.ufunc) -> np.ndarray:
        """Aggregate `values` over each node and its ancestors."""
        totals = values.copy()
        for nodes in self.levels:
            totals[nodes] = agg_func(totals[nodes], totals[self.parent[nodes]])
        return totals


def node_features(forest: Forest, tree: Tree) -> np.ndarray:
    """Return a (num_features, num_nodes) matrix of language-independent features."""
    nodes = np.arange(len(tree.parent))
    signature_to_id, signature_ids = {}, []
    for tag, content in zip(forest.tag, forest.content):
        signature_ids.append(
            signature_to_id.setdefault(
                (tag, "" if tag == TEXT else content), len(signature_to_id)
            )
        )
    signature_ids = np.array(signature_ids)
    flags = np.array(forest.marks)
    texts = [
        text if tag == TEXT else "" for tag, text in zip(forest.tag, forest.content)
    ]
    own_length = np.array(list(map(len, texts)), float)
    own_link_length = np.array(forest.linked, float)
    ends_sentence = np.array(
        [text.endswith((".", "!", "?", "。")) for text in texts], float
    )

    length = tree.over_subtree(own_length)
    block_count = tree.over_subtree(tree.is_text * 1.0)
    element_count = tree.over_subtree(1.0 - tree.is_text)
    link_density = _safe_divide(tree.over_subtree(own_link_length), length)
    inherited_flags = tree.over_ancestors(flags, np.bitwise_or)
    subtree_flags = tree.over_subtree(flags, np.bitwise_or)

    # A text node maps to its parent element, and its content score goes to that element's container.
    element = np.where(tree.is_text, tree.parent, nodes)
    container = tree.parent[element]
    own_content_score = (own_length - own_link_length) * np.where(
        inherited_flags & MARGINAL, 0.01, 1
    )
    content_score = tree.over_subtree(own_content_score)
    container_score = np.bincount(container, own_content_score, len(nodes))
    container_score = _safe_divide(
        container_score, tree.over_subtree(container_score, np.maximum)[tree.root]
    )

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[tree.root]

    def distance_to_ancestor(is_match: np.ndarray) -> np.ndarray:
        nearest_depth = tree.over_ancestors(
            np.where(is_match, tree.depth, -1), np.maximum
        )
        return np.where(nearest_depth < 0, np.inf, tree.depth[element] - nearest_depth)

    h1_bit, article_bit, main_bit = (TAG_BITS[tag] for tag in ("h1", "article", "main"))
    content_mask = article_bit | main_bit | NAME_BITS["content"]
    landmark_masks = (
        h1_bit,
        article_bit,
        main_bit,
        NAME_BITS["content"],
        TAG_BITS["p"],
        MARGINAL,
    )
    ancestor_with_h1 = tree.over_ancestors(
        np.where(subtree_flags & h1_bit, nodes, tree.root), np.maximum
    )
    sibling_groups = np.unique(
        tree.parent * len(signature_to_id) + signature_ids,
        return_inverse=True,
        return_counts=True,
    )
    similar_sibling_count = sibling_groups[2][sibling_groups[1]]
    prev_sibling, next_sibling = _get_adjacent_siblings(tree)

    features = [
        *((flags[element] >> bit) & 1 for bit in range(FLAG_COUNT)),
        *((inherited_flags >> bit) & 1 for bit in range(FLAG_COUNT)),
        *(
            subtree_flags & mask > 0
            for mask in (*landmark_masks, TAG_BITS["button"], TAG_BITS["h2"])
        ),
        *(subtree_flags[container] & mask > 0 for mask in (h1_bit, TAG_BITS["button"])),
        *(subtree_flags[tree.root] & mask > 0 for mask in landmark_masks),
        *(distance_to_ancestor(flags & mask > 0) for mask in (content_mask, MARGINAL)),
        distance_to_ancestor(flags & content_mask > 0)
        < distance_to_ancestor(flags & MARGINAL > 0),
        distance_to_ancestor(subtree_flags & h1_bit > 0),
        distance_to_ancestor(
            (flags & MARGINAL > 0) & (subtree_flags & (h1_bit | main_bit) == 0)
        ),
        distance_to_ancestor(
            (subtree_flags & TAG_BITS["button"] > 0)
            & (length < 0.3 * length[tree.root])
        ),
        *(flags[idx] & content_mask > 0 for idx in (container, tree.parent[container])),
        np.bincount(tree.parent, own_length, len(nodes))[container],
        tree.is_text,
        tree.depth,
        length,
        block_count,
        _safe_divide(length, element_count),
        _safe_divide(length, block_count),
        _safe_divide(length, block_count)[container],
        _safe_divide(tree.over_subtree(ends_sentence), block_count),
        *(
            link_density[idx]
            for idx in (nodes, container, tree.parent[container], ancestor_with_h1)
        ),
        *(
            _safe_divide(length[idx], length[tree.root])
            for idx in (nodes, container, ancestor_with_h1)
        ),
        *(
            _safe_divide(content_score[idx], content_score[tree.root])
            for idx in (nodes, container)
        ),
        _safe_divide(length, length[tree.parent]),
        container_score[container],
        tree.over_subtree(container_score, np.maximum),
        tree.over_ancestors(container_score, np.maximum),
        _safe_divide(sum_preceding(own_length), length[tree.root]),
        sum_preceding(tree.is_text * 1),
        block_count[tree.root] - sum_preceding(tree.is_text * 1) - block_count,
        sum_preceding((flags & h1_bit > 0) * 1),
        np.bincount(tree.parent, minlength=len(nodes))[container],
        *(
            similar_sibling_count[idx]
            for idx in (element, container, tree.parent[container])
        ),
        *(
            np.append(values, -1)[sibling[element]]
            for values in (
                length,
                link_density,
                subtree_flags & h1_bit > 0,
                flags & TAG_BITS["p"] > 0,
            )
            for sibling in (prev_sibling, next_sibling)
        ),
    ]
    return np.array(features, np.float32)


def _get_adjacent_siblings(tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each node's previous and next sibling, or -1 if there is none."""
    children = np.flatnonzero(tree.depth > 0)
    children = children[np.argsort(tree.parent[children], kind="stable")]
    adjacent = np.flatnonzero(np.diff(tree.parent[children]) == 0)
    prev_sibling, next_sibling = np.full((2, len(tree.parent)), -1)
    prev_sibling[children[adjacent + 1]] = children[adjacent]
    next_sibling[children[adjacent]] = children[adjacent + 1]
    return prev_sibling, next_sibling


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, 1)
