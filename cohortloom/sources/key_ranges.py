"""Range partitioning of database tables into evenly sized, index-friendly key ranges."""

from collections.abc import Iterator, Sequence
from math import ceil

from cohortloom.sources.statements import NUMBER_TYPES, Connection, text_literal

# Sample several quantiles per partition to detect skewed values that fill a partition on their own.
QUANTILES_PER_PARTITION = 16

# A quoted column name with its JDBC type code.
PartitionKey = tuple[str, int]


def build_range_predicates(
    connection: Connection,
    table: str,
    keys: Sequence[PartitionKey],
    num_partitions: int,
    where: str = "1 = 1",
) -> list[str]:
    """Build predicates that split the rows matching `where` into about `num_partitions` ranges.

    The bounds are quantiles of the first key, which the database computes in one pass using its own
    sort order, so sparse or clustered IDs and string collation have no effect. A skewed value that
    fills a partition on its own, including null, is split further by the next key. The first and
    last ranges are unbounded and nulls are covered separately, so every row matches exactly one
    predicate, even if it is inserted later.
    """
    if num_partitions < 2 or not keys:
        return [where]
    (column, _), *remaining_keys = keys
    counts = connection.ask(
        f"SELECT COUNT(*), COUNT({column}) FROM {table} WHERE {where}"
    )
    total_count, non_null_count = map(int, counts[0])
    target_size = max(total_count / num_partitions, 1)

    def split_by_next_key(predicate: str, row_count: int) -> list[str]:
        return build_range_predicates(
            connection,
            table,
            remaining_keys,
            ceil(row_count / target_size),
            f"{where} AND {predicate}",
        )

    predicates = split_by_next_key(f"{column} IS NULL", total_count - non_null_count)
    open_range = f"{where} AND {column} IS NOT NULL"
    range_size = 0
    for value, row_count in _fetch_quantiles(
        connection, table, keys[0], ceil(target_size / QUANTILES_PER_PARTITION), where
    ):
        range_size += row_count
        if row_count >= target_size:
            predicates += [f"{open_range} AND {column} < {value}"]
            predicates += split_by_next_key(f"{column} = {value}", row_count)
        elif range_size >= target_size:
            predicates += [f"{open_range} AND {column} <= {value}"]
        else:
            continue
        open_range = f"{where} AND {column} > {value}"
        range_size = 0
    return [*predicates, open_range]


def _fetch_quantiles(
    connection: Connection, table: str, key: PartitionKey, step: int, where: str
) -> Iterator[tuple[str, int]]:
    """Yield every `step`-th sorted value as a SQL literal, with the row count it represents."""
    column, jdbc_type = key
    values_sql = (
        f"SELECT {column} AS bound FROM {table} WHERE {where} AND {column} IS NOT NULL"
    )
    row_number_sql = connection.dialect.row_number.format("bound")
    numbered_sql = f"SELECT {row_number_sql} AS place, bound FROM ({values_sql} ORDER BY {column}) ordered"
    quantiles_sql = f"SELECT bound, COUNT(*) FROM ({numbered_sql}) numbered WHERE MOD(place, {step}) = 0"
    row_count = 0
    for value, sample_count in connection.ask(
        f"{quantiles_sql} GROUP BY bound ORDER BY bound"
    ):
        row_count += int(sample_count) * step
        if literal := value if jdbc_type in NUMBER_TYPES else text_literal(value):
            yield literal, row_count
            row_count = 0
