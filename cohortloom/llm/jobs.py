"""Jobs that run each operator on a corpus folder with its production settings.

The folder contains the Parquet tables `documents` (doc_id, text, source), `pages` (page_id, url,
html), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding, label).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm import (
    clustering,
    decontamination,
    jaccard,
    licenses,
    line_dedup,
    mixing,
    negatives,
    quality,
    secret_scan,
    substring_dedup,
    token_files,
    url_filter,
)
from cohortloom.llm.extraction import extractor
from cohortloom.llm.frames import read_input
from cohortloom.sources.workspace import resolve_output_folder

ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")
SOURCE_WEIGHTS = (5, 2, 1)
NEAR_DUPLICATE_CONFIG = jaccard.Similarity(width=4, threshold=0.85)
TOPIC_CLUSTERING_CONFIG = clustering.Clustering(dimensions=64)
ANCHOR_SPACING = 50
TOKENIZER_NAME = "byte_bpe_50k.json"
REPORTED_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to its URL aliases."""
    rules = url_filter.build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    return url_filter.evaluate_urls(read_input(spark, folder, "pages"), rules)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    plan = mixing.plan_mix(read_input(spark, folder, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "epochs"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    groups = jaccard.near_duplicate_groups(
        read_input(spark, folder, "documents"), NEAR_DUPLICATE_CONFIG
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def main_texts(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Extract the main text of each page using a model trained on synthetic pages.

    If `model_file` is given, load the model from it, or train and save one if it does not exist.
    """
    model = model_file and extractor.load_extractor(spark, model_file)
    if not model:
        model = extractor.train_extractor(extractor.generate_synthetic_pages(spark))
        if model_file:
            extractor.save_extractor(spark, model, model_file)
    texts = extractor.extract_main_text(read_input(spark, folder, "pages"), model)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and return an index of the output."""
    return export_tokens(read_input(spark, folder, "documents"))


def export_tokens(
    docs: DataFrame, output_folder: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's start offset, token count and checksum.

    `output_folder` defaults to a new subfolder of the shared folder. `tokenizer_file` defaults to
    the byte-level tokenizer in the folder set by the TOKENIZER_DIR environment variable.
    """
    output_folder = resolve_output_folder(docs.sparkSession, output_folder, "tokens")
    if not (tokenizer_file or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}."
        )
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    token_files.write_tokens(docs, output_folder, tokenizer_file)
    records = token_files.read_tokens(docs.sparkSession, output_folder)
    index = token_files.with_start_offsets(
        records.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return index.select("doc_id", "start", "n_tokens", "ids_crc32")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    docs = read_input(spark, folder, "documents")
    deduplicated = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a hash of the base rule matches."""
    findings = secret_scan.scan_secrets(read_input(spark, folder, "documents"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination and report the closest benchmark item for each document."""
    docs, benchmark = (
        read_input(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality signals and whether it passes the quality rules.

    `base_failed` flags documents that are too short or have too many repeated passages.
    """
    docs = read_input(spark, folder, "documents")
    evaluated = quality.evaluate_quality(docs, report=REPORTED_SIGNALS)
    too_short = quality.TOO_SHORT.rejects(REPORTED_SIGNALS)
    base_failed = too_short | quality.REPEATED_PASSAGES.rejects(REPORTED_SIGNALS)
    return evaluated.select(
        "doc_id", *REPORTED_SIGNALS, base_failed.alias("base_failed"), "kept"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licences and the reuse category of the most restrictive."""
    findings = licenses.scan_licenses(read_input(spark, folder, "documents"))
    serialized_cols = (
        F.array_join(name, ",").alias(name) for name in ("licenses", "sentence_ids")
    )
    return findings.select("doc_id", "category", *serialized_cols)


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of bytes duplicating earlier text and a hash of the remainder."""
    deduplicated = substring_dedup.remove_duplicate_spans(
        read_input(spark, folder, "documents")
    )
    removed_bytes = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        (F.length("kept_bytes") + removed_bytes).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's cluster, the cluster and total inertia, and a hash of the centroid."""
    result = clustering.cluster_vectors(
        read_input(spark, folder, "embeddings"), TOPIC_CLUSTERING_CONFIG
    )
    cluster_stats = result.centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(result.inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    joined = result.members.join(F.broadcast(cluster_stats), "cluster")
    return joined.select("vec_id", "cluster", "distance", *cluster_stats.columns[1:])


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine (anchor, positive, hard negative) training triplets for every 50th embedding."""
    return spaced_triplets(read_input(spark, folder, "embeddings"))


def spaced_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine triplets from all rows for the anchors whose id is a multiple of `ANCHOR_SPACING`."""
    return negatives.mine_negatives(embeddings, F.col("vec_id") % ANCHOR_SPACING == 0)


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        main_texts,
        quality_verdicts,
        deduplicated_lines,
        deduplicated_substrings,
        near_duplicates,
        benchmark_leaks,
        secret_findings,
        document_licenses,
        source_mix,
        token_index,
        vector_clusters,
        hard_negatives,
    )
}
