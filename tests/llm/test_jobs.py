import hashlib

import pytest

import corpus_pipeline
from cohortloom.llm import __main__ as command_line
from cohortloom.llm import jobs, jobs_sql
from cohortloom.llm.frames import read_input, scratch_tables
from cohortloom.sources.files import list_folder
from cohortloom.sources.workspace import get_shared_folder
from tests.llm.support import (
    listed,
    make_edge_case_rows,
    generate_words,
    run_corpus_sql,
    table,
)
from tests.llm.test_decontamination import BENCHMARK_ITEM_SCHEMA


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.deduplicated_lines, jobs_sql.DEDUPLICATED_LINES),
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES),
        (jobs.deduplicated_substrings, jobs_sql.DEDUPLICATED_SUBSTRINGS),
        (jobs.vector_clusters, jobs_sql.VECTOR_CLUSTERS),
        (jobs.hard_negatives, jobs_sql.HARD_NEGATIVES),
    ],
    ids=["lines", "near_duplicates", "substrings", "clusters", "negatives"],
)
def test_jobs_match_reference_sql(spark, sample, job, statement):
    assert listed(job(spark, sample)) == run_corpus_sql(statement, sample)


def test_quality_verdicts_match_labels(spark, sample):
    labels_df = read_input(spark, sample, "labels")
    rows = jobs.quality_verdicts(spark, sample).join(labels_df, "doc_id").collect()
    assert not any(row.kept for row in rows if row.base_failed)
    assert all(row.kept for row in rows if row.quality and not row.base_failed)
    assert sum(row.kept for row in rows if not row.quality) <= 0.01 * len(rows)


def test_secret_findings_digest_covers_only_base_rules(spark, tmp_path, monkeypatch):
    # Both credentials are fake test values.
    docs_df = table(spark, [(1, "token=" + "a" * 32 + " ftp://me:madeup@host")])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    base_findings = "assign:0:38,hex:6:38"
    digest = hashlib.sha256(base_findings.encode()).hexdigest()
    expected = (1, 1, 0, 1, digest, f"{base_findings},url_password:42:55")
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["secret_findings", "--data", str(tmp_path), "--save", f"{tmp_path}/found"]
    )
    assert listed(spark.read.parquet(f"{tmp_path}/found")) == [expected]


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    texts = [" ".join(generate_words(seed, 200)) for seed in range(5)]
    benchmark_text = " ".join(generate_words(9, 30))
    rows = [(1, texts[0], "a"), (2, texts[1], "b"), (3, texts[0] + " more", "b")]
    rows += [
        (4, f"{texts[2]} {benchmark_text}", "a"),
        (5, "spam " * 50, "a"),
        *make_edge_case_rows(10, texts[3]),
    ]
    table(spark, [(1, benchmark_text)], BENCHMARK_ITEM_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = input_df = table(spark, rows)
    ids_by_stage = []
    with scratch_tables(spark) as materialize:
        for _, stage in corpus_pipeline.STAGES:
            assert docs_df.dtypes == input_df.dtypes
            docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
            ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    # Of the 600-word budget, source "a" gets 375, "b" 150 and the null source 75.
    mixed_ids = [1, 1, 2, 10]
    assert ids_by_stage == [
        [0, 1, 2, 3, 4, 10, 10, 11],
        [1, 2, 4, 10],
        [1, 2, 10],
        mixed_ids,
        mixed_ids,
    ]


def test_every_stage_handles_edge_case_rows_and_long_text(spark, tmp_path):
    table(
        spark, [(1, " ".join(generate_words(9, 30)))], BENCHMARK_ITEM_SCHEMA
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [
        (1, " ".join(generate_words(1, 100_000))),
        *make_edge_case_rows(10, " ".join(generate_words(2, 50))),
    ]
    docs_df = table(spark, rows)
    all_ids = sorted(doc_id or 0 for doc_id, _ in rows)
    ids_by_stage = [
        sorted(
            row.doc_id or 0 for row in stage(spark, docs_df, str(tmp_path)).collect()
        )
        for _, stage in corpus_pipeline.STAGES
    ]
    ids_with_words = [0, 1, 10, 10, 11, 11, 16, 17]
    assert ids_by_stage == [
        [0, 1, 10, 10, 11],
        [1, *range(10, 18)],
        all_ids,
        ids_with_words,
        all_ids,
    ]


def test_pipeline_cleans_up_scratch_tables_on_empty_input(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], BENCHMARK_ITEM_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert not any(
        name.startswith("scratch")
        for name in list_folder(spark, get_shared_folder(spark))
    )
