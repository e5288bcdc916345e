"""Normalize names that are equal under a database collation to one canonical spelling on read.

The collation is applied only to the distinct spellings. Downstream joins and aggregations then use
plain string keys, with no collation overhead.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.labels import normalize_key
from cohortloom.operators.skew import BROADCAST_BYTES, salted_join
from cohortloom.sources.schemas import named
from cohortloom.sources.workspace import materialize

# The Spark collation that ignores case, accents and trailing spaces.
LOOSE_COLLATION = "UNICODE_CI_AI_RTRIM"

# Overhead in bytes of a row with two string columns, excluding the string data.
ROW_BYTES = 32


class NameNormalizer:
    """Map each name in a column to its canonical spelling: the lowercase minimum by code point.

    A name that matches one in `reserved` takes the reserved spelling instead.
    """

    def __init__(
        self, rows: DataFrame, column: str, collation: str, reserved: Iterable[str] = ()
    ):
        self._column, self._collation = column, collation
        self._found = materialize(self._distinct(rows))
        canonical = F.min("spelling")
        for name in reserved:
            is_reserved = self._key(canonical) == self._key(F.lit(name))
            canonical = F.when(is_reserved, normalize_key(F.lit(name))).otherwise(
                canonical
            )
        by_name = self._found.groupBy(self._key(F.col("spelling")))
        self._usual = materialize(
            by_name.agg(canonical.alias("_usual")).select("_usual")
        )

    def respell(self, rows: DataFrame) -> DataFrame:
        """Normalize the names in any subset of the rows this normalizer was built from."""
        return self._replace(rows, self._found)

    def respell_others(self, rows: DataFrame) -> DataFrame:
        """Normalize the names in another table. Unmatched names keep their own spelling."""
        return self._replace(rows, self._distinct(rows))

    def spelled(self, names: Iterable[str]) -> list[str]:
        """Return the canonical spellings of the `names` that occur in the data."""
        lookup_keys = [self._key(F.lit(name)) for name in names]
        matched_df = self._usual.filter(self._key(F.col("_usual")).isin(lookup_keys))
        return [canonical for (canonical,) in matched_df.collect()]

    def _replace(self, rows: DataFrame, spellings_df: DataFrame) -> DataFrame:
        spelling = F.col("spelling")
        canonical = F.col("_usual")
        matched_df = spellings_df.join(
            self._usual, self._key(spelling) == self._key(canonical)
        )
        mapping_df = materialize(matched_df.filter(spelling != canonical)).toDF(
            self._column, "_usual"
        )
        size_bytes = F.sum(
            F.octet_length(self._column) + F.octet_length(canonical) + ROW_BYTES
        )
        normalized_df = rows.withColumn(self._column, normalize_key(self._column))
        if (mapping_df.agg(size_bytes).first()[0] or 0) <= BROADCAST_BYTES:
            joined_df = normalized_df.join(
                F.broadcast(mapping_df), self._column, "left"
            )
        else:
            joined_df = salted_join(normalized_df, mapping_df, self._column, "left")
        canonical_df = joined_df.withColumn(
            self._column, F.coalesce(canonical, self._column)
        )
        return canonical_df.select(*map(named, rows.columns))

    def _distinct(self, rows: DataFrame) -> DataFrame:
        raw_names_df = rows.select(self._column).dropna().distinct()
        return raw_names_df.select(
            normalize_key(self._column).alias("spelling")
        ).distinct()

    def _key(self, name: Column) -> Column:
        return F.collate(normalize_key(name), self._collation)
