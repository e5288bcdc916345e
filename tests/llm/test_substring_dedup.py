import re
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm import substring_dedup, suffixes
from cohortloom.llm.batches import unpack_binary_column
from cohortloom.llm.frames import document_key
from cohortloom.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from cohortloom.llm.suffixes import split_by_anchor, longest_previous_factors
from tests.llm.support import listed, make_edge_case_rows, generate_words, table


def dedup_with_brute_force(docs_df, length: int) -> list[tuple]:
    """Return (doc_id, duplicate spans, kept bytes) for each row by tracking all previously seen substrings."""
    rows = docs_df.select(document_key().alias("key"), "text").collect()
    seen, results = set(), {}
    for key, text in sorted(
        set(rows), key=lambda row: (row.key.doc_id is None, *row.key)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[key] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes
    return listed([(row.key.doc_id, *results[row.key]) for row in rows])


def dedup_with_suffix_arrays(docs_df, length: int) -> list[tuple]:
    rows = (
        remove_duplicate_spans(docs_df, length)
        .select("doc_id", "spans", "kept_bytes")
        .collect()
    )
    return listed(
        [
            (doc_id, list(map(tuple, spans)), bytes(kept_bytes))
            for doc_id, spans, kept_bytes in rows
        ]
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return rows with substrings of varying length duplicated within and across documents."""
    rng = Random(0)
    texts = [" ".join(generate_words(0, 300))]
    for seed in range(1, 150):
        text = " ".join(generate_words(seed, rng.randint(0, 40)))
        for _ in range(rng.randint(0, 4)):
            source = rng.choice([text, texts[0], *texts[-5:]])
            start = rng.randint(0, len(source))
            text += source[start : start + rng.randint(90, 130)] + rng.choice(
                ["", "é", "\0"]
            )
        texts.append(text)
    long_text = " ".join(generate_words(500, 40_000))
    texts += [
        long_text + long_text[1_000:60_000],
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "éñ" * 5_000,
        "\0" * 300,
    ]
    texts += ["d" * 60, "d" * 60, "abcdefg" * 16]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(1_000, " ".join(generate_words(501, 50))),
    ]


@pytest.mark.parametrize(("length", "bucket_pieces"), [(100, 2_000), (100, 8), (5, 40)])
def test_matches_brute_force(spark, monkeypatch, rows, length, bucket_pieces):
    monkeypatch.setattr(substring_dedup, "BUCKET_PIECES", bucket_pieces)
    docs_df = table(spark, rows)
    assert dedup_with_suffix_arrays(docs_df, length) == dedup_with_brute_force(
        docs_df, length
    )


def test_common_line_and_duplicate_rows_do_not_skew_buckets(spark, monkeypatch):
    original_judge = substring_dedup._judge
    max_bucket_sizes = []

    def record_max_bucket_size(pieces_df, *args):
        max_bucket_sizes.append(
            max(size for _, size in pieces_df.groupBy("bucket").count().collect())
        )
        return original_judge(pieces_df, *args)

    monkeypatch.setattr(substring_dedup, "_judge", record_max_bucket_size)
    monkeypatch.setattr(substring_dedup, "BUCKET_PIECES", 200)
    common_line = " ".join(generate_words(0, 14))
    texts = [
        " ".join([*generate_words(n % 500, 6), common_line, *generate_words(-n, 6)])
        for n in range(1, 3_000)
    ]
    docs_df = table(spark, [*enumerate(texts), *[(7, texts[7])] * 4_000])
    assert dedup_with_suffix_arrays(docs_df, 100) == dedup_with_brute_force(
        docs_df, 100
    )
    assert len(max_bucket_sizes) > 1 and max(max_bucket_sizes) < 300


def test_keeps_first_occurrence_and_respects_utf8_boundaries(spark):
    docs_df = table(
        spark, [(2, "äé repeated é!", "b"), (1, "èĩ repeated è", "a"), (3, None)]
    )
    deduplicated_df = remove_duplicate_spans(docs_df, 8)
    assert set(deduplicated_df.columns) == set(docs_df.columns)
    assert listed(deduplicated_df, "doc_id", "text", "source", "kept_bytes") == [
        (1, "èĩ repeated è", "a", "èĩ repeated è".encode()),
        (2, "ä!", "b", b"\xc3\xa4\xc3\xa9!"),
        (3, "", None, b""),
    ]


def test_empty_input_and_invalid_length(spark):
    assert remove_duplicate_spans(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="length"):
        find_duplicate_spans(table(spark, []), 0)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 255]), min_size=9), st.integers(1, 9))
def test_longest_previous_factors(data, depth):
    prefixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    expected = [
        max(
            (len(commonprefix([prefix, previous])) for previous in prefixes[:start]),
            default=0,
        )
        for start, prefix in enumerate(prefixes)
    ]
    actual = longest_previous_factors(
        np.array(data, np.uint8), np.arange(len(prefixes)), depth
    )
    assert actual.tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=60), min_size=1),
    st.integers(1, 12),
    st.integers(0, 8),
)
def test_split_covers_each_suffix_once_and_equal_prefixes_share_anchor(
    texts, width, extra_depth
):
    depth = width + extra_depth
    anchor_by_prefix = {}
    positions = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffixes, "CHUNK_SUFFIXES", 7)
        patch.setattr(suffixes, "PIECE_SUFFIXES", 10)
        pieces = split_by_anchor(*unpack_binary_column(pa.array(texts)), depth, width)
    for row, offset, count, anchor, is_periodic in zip(*pieces):
        prefixes = [
            texts[row][start : start + depth] for start in range(offset, offset + count)
        ]
        assert all(
            anchor_by_prefix.setdefault(prefix, anchor) == anchor for prefix in prefixes
        )
        assert is_periodic or len(set(prefixes)) == len(prefixes)
        positions += [(row, start) for start in range(offset, offset + count)]
    assert positions == [
        (n, start)
        for n, text in enumerate(texts)
        for start in range(len(text) - depth + 1)
    ]
