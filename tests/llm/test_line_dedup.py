from collections import defaultdict

import pytest

from cohortloom.llm import frames
from cohortloom.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.support import listed, make_edge_case_rows, table

FOOTER_NOTICE = "This notice stands at the foot of nearly every page."


def brute_force_line_dedup(rows: list[tuple], select_doc_id) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 40
            or len(doc_ids) < 5
            or doc_id == select_doc_id(doc_ids - {None})
        )

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


@pytest.mark.parametrize(("keep_last", "broadcast_rows"), [(True, 10_000), (False, 0)])
def test_matches_brute_force(spark, configure, monkeypatch, keep_last, broadcast_rows):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    texts = [f"page {page_number}\n{FOOTER_NOTICE}" for page_number in range(4_000)]
    texts += ["😀" * 39 + "\n" + "😀" * 40 + "\n"] * 5
    texts += ["\n".join(["in only four documents, but several times in each"] * 3)] * 4
    texts += ["É" * 40] * 3 + ["é" * 40] * 3
    texts += [
        "\n".join(
            f" \t{FOOTER_NOTICE.upper()}\r" if n % 3 else str(n) for n in range(5_000)
        )
    ] * 2
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(-100, f"{FOOTER_NOTICE}\n\n{FOOTER_NOTICE}"),
    ]
    docs_df = table(spark, rows)
    deduplicated_df = apply_bitmaps(
        docs_df, build_keep_bitmaps(docs_df, keep_last=keep_last)
    )
    assert listed(deduplicated_df) == listed(
        brute_force_line_dedup(rows, max if keep_last else min)
    )


def test_bitmaps_store_only_64_bit_words_with_removed_lines(spark):
    docs_df = table(
        spark, [(1, "own\n" * 129 + FOOTER_NOTICE), (2, FOOTER_NOTICE), (3, "own")]
    )
    assert listed(
        build_keep_bitmaps(docs_df, min_documents=2), "key.doc_id", "keep"
    ) == [(1, {2: ~0b10})]


def test_empty_input(spark):
    docs_df = table(spark, [])
    assert apply_bitmaps(docs_df, build_keep_bitmaps(docs_df)).isEmpty()
