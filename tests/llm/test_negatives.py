from math import floor

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from cohortloom.llm.negatives import MiningConfig, mine_negatives
from cohortloom.llm.segments import HIGHEST, LOWEST, SummarisedVectors, ScoreRangeSearch
from tests.llm.support import EMBEDDING_SCHEMA, listed, make_invalid_vector_rows, table


def brute_force_triplets(
    rows: list[tuple], anchor_stride: int, config: MiningConfig
) -> list[tuple]:
    quantized_rows = {
        (
            vec_id,
            tuple(floor(config.scale * float(x)) for x in np.float32(vector)),
            label,
        )
        for vec_id, vector, label in rows
    }
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in quantized_rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (sum(map(int.__mul__, anchor, vector)), vec_id, label)
            for vec_id, vector, label in quantized_rows
        ]
        ranked = sorted(
            (row for row in scored if row[1] != anchor_id), key=lambda r: (-r[0], r[1])
        )
        for positive_score, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label
        ][: config.positives]:
            lower, upper = (
                config.least_percent * positive_score,
                config.most_percent * positive_score,
            )
            hard_negatives = [
                row
                for row in ranked
                if row[2] != anchor_label and lower <= 100 * row[0] <= upper
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                hard_negatives[: config.negatives], 1
            ):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return listed(triplets)


@pytest.mark.parametrize(
    ("dimensions", "mining"),
    [
        (37, MiningConfig()),
        (
            4,
            MiningConfig(
                3, 4, least_percent=0, most_percent=100, scale=1, block_rows=20
            ),
        ),
    ],
    ids=["fine scores", "ties in many blocks"],
)
def test_matches_brute_force(spark, dimensions, mining):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, dimensions)).tolist()
    rows = [(n, vector, int(rng.geometric(0.4))) for n, vector in enumerate(vectors)]
    rows += [(n, vectors[0], n % 2) for n in range(400, 600)]
    rows += [
        *[rows[7]] * 50,
        (14, vectors[1], 1),
        (700, [], 1),
        (707, vectors[2][:3], 2),
    ]
    rows += [
        (714, vectors[3] * 300, 1),
        (721, vectors[4], 50),
        (722, [-x for x in vectors[4]], 50),
    ]
    invalid_rows = [
        *make_invalid_vector_rows(1_001, vectors[0]),
        (None, vectors[0], 1),
        (1_400, vectors[0], None),
    ]
    embeddings_df = table(spark, rows + invalid_rows, EMBEDDING_SCHEMA)
    triplets_df = mine_negatives(embeddings_df, F.col("vec_id") % 7 == 0, mining)
    expected = brute_force_triplets(rows, 7, mining)
    assert listed(triplets_df) == expected and len(expected) > 500


def test_empty_input_no_anchors_and_invalid_config(spark):
    for rows in ([], [(1, [1.0], 1), (2, [1.0], 1)]):
        assert mine_negatives(
            table(spark, rows, EMBEDDING_SCHEMA), F.col("vec_id") == 0
        ).isEmpty()
    with pytest.raises(ValueError, match="percentages"):
        MiningConfig(least_percent=96)


def make_window_search(
    matrix: np.ndarray, num_anchors: int, top_k: int
) -> ScoreRangeSearch:
    ids = np.arange(len(matrix))
    labels = np.zeros(len(matrix), int)
    vector_sets = (
        SummarisedVectors(indices, labels[indices], matrix[indices])
        for indices in np.split(ids, [num_anchors])
    )
    return ScoreRangeSearch(*vector_sets, True, top_k)


@settings(deadline=None, database=None)
@given(
    arrays(np.int64, (2, 21), elements=st.integers(-(2**25), 2**25)), st.integers(1, 21)
)
def test_score_bounds_contain_exact_score_at_every_level(matrix, dimensions):
    matrix = matrix[:, :dimensions]
    indices = np.array([0])
    score = np.array([matrix[0] @ matrix[1]])
    assert (
        len(
            make_window_search(matrix, 1, 1).open_pairs(indices, indices, score, score)[
                0
            ]
        )
        == 1
    )


def test_summaries_prune_most_pairs_of_smooth_vectors():
    random_walks = np.random.default_rng(2).normal(size=(8_020, 64)).cumsum(axis=1)
    matrix = (
        256 * random_walks / np.linalg.norm(random_walks, axis=1, keepdims=True)
    ).astype(np.int64)
    search = make_window_search(matrix, 20, 3)
    actual = search.best(np.full((20, 1), LOWEST), np.full((20, 1), HIGHEST))
    expected = np.argsort(-matrix[:20] @ matrix[20:].T, axis=1, kind="stable")[:, :3]
    assert (
        actual[:, 2].tolist() == expected.ravel().tolist()
        and search.scored < 0.05 * 20 * 8_000
    )
