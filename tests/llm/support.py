"""Helpers for building small test corpora. All text is synthetic."""

from math import inf, nan
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """key size count before draw cut copy node group component_id n_words kept rule verdict
host path spans line position target taken licenses sequence words ids start item_id digest bytes
anchor kept_bytes vector cluster distance rank score""".split()

EDGE_CASE_TEXTS = [None, "", " \t\r\n\v\f", "\n", "x", "İSTANBUL ſ K Éé    😀 \0 end"]


def table(spark, rows, schema: pa.Schema = DOCUMENT_SCHEMA) -> DataFrame:
    """Build a DataFrame from `rows`, padding with nulls and adding `CONFLICTING_COLUMN_NAMES`."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    }
    return spark.createDataFrame(arrow_table).withColumns(extra_columns)


def make_edge_case_rows(first_id: int, text: str) -> list[tuple]:
    """Return rows covering edge-case texts, a duplicate row, an ID with two texts and a null ID."""
    rows = [
        (first_id + 2 + index, edge_text)
        for index, edge_text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_id_rows = [
        (first_id, text),
        (first_id, text),
        (first_id + 1, text),
        (first_id + 1, "other"),
    ]
    return [*rows, *duplicate_id_rows, (None, text)]


def make_invalid_vector_rows(first_id: int, vector: list[float]) -> list[tuple]:
    """Return rows whose vector is null or has a null or non-finite component."""
    invalid_vectors = [[*vector[1:], component] for component in (None, nan, inf, -inf)]
    return [
        (first_id + index, embedding, 0)
        for index, embedding in enumerate([None, *invalid_vectors])
    ]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate `count` words with a Zipf-like distribution: a few are common and most are rare."""
    rng = Random(seed)
    word_ids = (int(50_000 ** rng.random()) for _ in range(count))
    return [
        "".join("etaoinshrd"[int(digit)] for digit in str(word_id)) + "u"
        for word_id in word_ids
    ]


def listed(rows: DataFrame | list, *columns: str) -> list[tuple]:
    """Return rows as deterministically sorted tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or rows.columns).collect()
    return sorted(map(tuple, rows), key=repr)


def run_corpus_sql(statement: str, folder: str) -> list[tuple]:
    """Run DuckDB SQL over a corpus's documents and embeddings and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return listed(connection.sql(statement).fetchall())
