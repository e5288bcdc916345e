"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Texts are
never truncated, and empty input produces empty output. All stages but the last pass extra columns
through unchanged, regardless of their names. Stages that run in Python first release the memory
held by earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.llm.decontamination import drop_contaminated
from cohortloom.llm.frames import read_input, scratch_tables
from cohortloom.llm.jaccard import drop_near_duplicates
from cohortloom.llm.jobs import SOURCE_WEIGHTS, export_tokens
from cohortloom.llm.memory import release_memory
from cohortloom.llm.mixing import mix_sources
from cohortloom.llm.quality import filter_quality
from cohortloom.sources.workspace import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Rows are evaluated independently, so duplicate rows and null IDs are preserved.
    """
    return filter_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (five-word shingles, Jaccard threshold 0.8).

    Duplicate rows are collapsed, and a null ID is kept only if its group has no other ID. Distinct
    texts that tie for the lowest ID are all kept. A null or blank text forms its own group.
    """
    release_memory(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase an item from the benchmark in `sf_dir`.

    Null and empty texts are kept, and an empty benchmark drops nothing. Matching ignores IDs, so
    duplicate rows are kept or dropped together.
    """
    release_memory(spark)
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents repeat with the same ID.

    A null source is treated as a separate source and sorts last. Null and blank texts have no words
    and are dropped. Duplicate rows count individually, and rows that tie in the sampling order are
    selected consecutively.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory and return one row per record written.

    Each input row becomes one record; a null or empty text yields only the end-of-text token. See
    `write_tokens` for the ordering of duplicate and null IDs.
    """
    release_memory(spark)
    return export_tokens(docs)


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output."""
    docs = read_input(spark, sf_dir, "documents")
    with scratch_tables(spark) as checkpoint:
        for _, stage in STAGES:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(docs)
