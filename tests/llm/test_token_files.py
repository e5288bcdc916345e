import os
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortloom.llm import tokenizing
from cohortloom.llm.batches import lengths_to_offsets
from cohortloom.llm.huffman import HuffmanCode, code_lengths
from cohortloom.llm.jobs import TOKENIZER_NAME, export_tokens
from cohortloom.llm.token_files import _assign_shards, read_tokens
from tests.llm.support import listed, make_edge_case_rows, generate_words, table

TEXT_FRAGMENTS = [
    *"aZ7.,!?'s \n\r\té×÷ß\xa0\x85 中😀\0",
    " ",
    "\n",
    "word" * 6,
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "SLOTS", 64)
    monkeypatch.setattr(tokenizing, "REMEMBERED_IDS", 500)
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = tokenizing.BatchEncoder(read_tokenizer_definition(name))

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
            min_size=1,
        )
    )
    def check_matches_reference(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        actual = [sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    check_matches_reference()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1_000), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    def satisfies_kraft_inequality(lengths) -> bool:
        return sum(0.5 ** int(length) for length in lengths) <= 1

    candidates = filter(
        satisfies_kraft_inequality, product(range(1, max_bits + 1), repeat=len(counts))
    )
    *lengths, unused_symbol_length = code_lengths(
        np.array([*counts, 0]), max_bits
    ).tolist()
    assert (
        satisfies_kraft_inequality(lengths)
        and max(lengths) <= max_bits
        and unused_symbol_length == 0
    )
    assert np.dot(lengths, counts) == min(
        np.dot(candidate, counts) for candidate in candidates
    )


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode([2, 1, 3, 3], block_size=2)
    data, offsets, checkpoints = code.encode(
        np.array([0, 1, 2, 3, 1]), np.array([0, 5])
    )
    assert data[: offsets[-1]].tolist() == [0b10_0_110_11, 0b1_0_000000]
    assert checkpoints.tolist() == [0, 3, 9]
    assert code.decode(data, offsets, checkpoints[1:2], np.array([2])).tolist() == [
        2,
        3,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 39), min_size=1), min_size=1), st.integers(1, 9)
)
def test_round_trip_with_max_length_codes(sequences, block_size):
    lengths = code_lengths(2 ** np.arange(40), 18)
    code = HuffmanCode(lengths, block_size)
    token_ids = np.concatenate(sequences)
    sizes = np.array(list(map(len, sequences)))
    assert lengths.max() == 18
    assert (
        code.decode(*code.encode(token_ids, lengths_to_offsets(sizes)), sizes).tolist()
        == token_ids.tolist()
    )


def test_export_writes_all_documents_in_id_order(spark, tmp_path):
    texts = [" ".join(generate_words(n, 50 * n)) for n in range(30)] + [
        " ".join(generate_words(0, 500_000))
    ]
    rows = [
        *zip(range(2**62, 2**62 - 31, -1), texts),
        *make_edge_case_rows(-5, "Twice over."),
    ]
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_definition(TOKENIZER_NAME))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        expected.append((doc_id, len(token_ids), zlib.crc32(token_ids)))

    index_rows = (
        export_tokens(table(spark, rows), str(tmp_path)).orderBy("start").collect()
    )
    assert listed(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in index_rows]
    ) == listed(expected)
    assert [row.start for row in index_rows] == [
        0,
        *accumulate(row.n_tokens for row in index_rows[:-1]),
    ]
    shards = pa.concat_tables(map(pq.read_table, sorted(tmp_path.glob("part-*"))))
    sorted_doc_ids = [None, *sorted(doc_id for doc_id, _ in rows[:-1])]
    assert (
        shards["doc_id"].to_pylist()
        == [row.doc_id for row in index_rows]
        == sorted_doc_ids
    )
    assert sum(map(len, shards["payload"].to_pylist())) < 1.25 * sum(
        row.n_tokens for row in index_rows
    )


def test_skewed_and_null_ids_span_multiple_shards_in_order():
    doc_ids = pa.array([None, None, None, -(2**63), 7, 7, 7, 8], pa.int64())
    min_salt, max_salt = -(2**31), 2**31 - 1
    salts = np.array(
        [min_salt, 0, max_salt, min_salt, min_salt, 0, max_salt, max_salt], np.int32
    )
    shard_bounds = pa.array([None, None, 7, 7], pa.int64())
    assert _assign_shards(doc_ids, salts, shard_bounds).tolist() == [
        0,
        1,
        2,
        2,
        2,
        3,
        4,
        4,
    ]


def test_empty_input_and_incomplete_export_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))
    assert export_tokens(table(spark, []), str(tmp_path)).isEmpty()
