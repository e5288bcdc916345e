"""Helpers for building test input tables. All rows and names are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortloom.sources.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(8,2)": pa.decimal128(8, 2),
}

HOT_ID = 2**40
HOT_VISIT = 2**41

PRODUCTS = ["moon_tips"] * 6 + [
    "MOON_Tips",
    "Quiz",
    "quiz",
    "quiz ",
    "ЗВЁЗДЫ",
    "звёзды",
]
PRODUCTS += ["007", "7"]
EDGE_CASE_PRODUCTS = [
    "",
    None,
    "###TEMP###",
    "###temp### ",
    'a;"b" <&>',
    "two\nlines",
    "null",
    "😀",
]
SOURCES = ["adlorvix"] * 5 + [
    "ADLORVIX",
    "banqueli",
    "Banqueli",
    "mobrukia ",
    "Ñet",
    "ñet",
]
EDGE_CASE_SOURCES = [
    "",
    " ",
    "\t",
    " \r\n",
    "\xa0",
    "unknown",
    "null",
    None,
    'x;"y"\n',
    "z" * 2100,
]


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_calendar_rows(skipping=()) -> list[tuple]:
    days = (date(2014, 1, 1) + timedelta(days=day) for day in range(1096))
    return [
        (day, day - timedelta(days=day.weekday()))
        for day in days
        if day not in skipping
    ]


def write_rows(file: Path, table: str, rows) -> None:
    """Write an input table's `rows` to Parquet, omitting trailing columns that the rows lack."""
    columns = list(INPUT_SCHEMAS[table].items())[: len(rows[0]) if rows else None]
    arrays = {
        name: pa.array([row[index] for row in rows], ARROW_TYPES[dtype])
        for index, (name, dtype) in enumerate(columns)
    }
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), file)


def write_extract(folder: Path, **tables) -> str:
    """Write each input table as a directory. Omitted tables are empty, except for the calendar."""
    for table in INPUT_SCHEMAS:
        rows = tables.get(
            table, make_calendar_rows() if table == "calendar_days" else []
        )
        append_table_file(folder, table, rows)
    return str(folder)


def append_table_file(folder: Path | str, table: str, rows) -> None:
    """Append a Parquet part file to a table in an extract."""
    table_dir = Path(folder) / f"{table}.parquet"
    write_rows(
        table_dir / f"part-{len(list(table_dir.glob('*'))):03}.parquet", table, rows
    )


def generate_edge_case_rows(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate rows for every table, sampling from small domains to force collisions and ties."""
    rng = random.Random(seed)
    ids = [HOT_ID, -5, 0, *range(1, 220)]
    boundary_times = [
        *map(
            at, ["2015-10-25 23:59:59.999999", "2015-10-26", "2015-10-19", "2015-09-21"]
        ),
        *map(at, ["2015-10-29", "2015-11-03 08:00", "2015-09-28"]),
        *map(at, ["2015-01-19", "2015-01-18 23:59"]),
        # Nonexistent and ambiguous local times at New York's DST transitions.
        *map(at, ["2015-03-08 02:30", "2015-11-01 01:30"]),
    ]

    def maybe_replace(default, *alternatives, probability=0.04):
        return rng.choice(alternatives) if rng.random() < probability else default

    def random_timestamp() -> datetime:
        # A 12-hour grid makes gaps of exactly one, two, seven and fourteen days common.
        jitter = maybe_replace(0, -1, 1, 999_999, probability=0.2)
        offset = timedelta(hours=12 * rng.randrange(290), microseconds=jitter)
        return maybe_replace(
            at("2015-06-15") + offset, *boundary_times, probability=0.08
        )

    def random_arrival_time(event_time: datetime | None) -> datetime:
        delay = timedelta(days=maybe_replace(0, 3, 20, 45, -2, probability=0.2))
        return maybe_replace(
            (event_time or random_timestamp()) + delay,
            at("2015-10-22"),
            at("2015-10-12"),
        )

    def make_signup(request_id: int | None) -> tuple:
        product = maybe_replace(
            rng.choice(PRODUCTS), *EDGE_CASE_PRODUCTS, probability=0.2
        )
        start = maybe_replace(random_timestamp(), None, at("2013-12-31"))
        status = maybe_replace(rng.randrange(3), -1, None, probability=0.1)
        return request_id, product, start, status, random_arrival_time(start)

    def make_payment(index: int, request_id: int | None) -> tuple:
        event_time = maybe_replace(
            random_timestamp(),
            None,
            None,
            at("2013-12-01"),
            at("2017-01-02"),
            probability=0.01,
        )
        status = rng.choice([2, 2, 2, 2, 1, 1, 3, None])
        return (
            10**12 - 7 * index,
            request_id,
            event_time,
            status,
            random_arrival_time(event_time),
        )

    def make_transaction(request_id: int | None, visit_id: int | None) -> tuple:
        return (
            request_id,
            visit_id,
            maybe_replace(rng.choice(SOURCES), *EDGE_CASE_SOURCES, probability=0.25),
        )

    def make_cohort_size() -> tuple:
        cohort = maybe_replace(
            date(2015, 6, 15) + timedelta(weeks=rng.randrange(24)), None
        )
        product = maybe_replace(
            rng.choice(PRODUCTS), *EDGE_CASE_PRODUCTS, probability=0.1
        )
        return (
            product,
            cohort,
            make_transaction(0, 0)[2],
            maybe_replace(rng.randrange(9), 0, None, probability=0.3),
        )

    def random_request_id() -> int | None:
        return maybe_replace(rng.choice(ids), None, 999)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    payer_ids = [random_request_id() for _ in range(3_500)] + [HOT_ID] * 7_000
    transactions = [
        make_transaction(random_request_id(), maybe_replace(rng.randrange(420), None))
        for _ in range(420)
    ]
    hot_visit_rows = [
        make_transaction(10_000 + index, HOT_VISIT) for index in range(3_500)
    ]
    payouts = [None, Decimal("0"), Decimal("2.40"), Decimal("4.80"), Decimal("7.21")]
    return {
        "subscriptions": add_duplicates(
            [make_signup(random_request_id()) for _ in range(380)]
        )
        + [(HOT_ID, "quiz", at("2015-07-01"), 1, at("2015-10-25"))],
        "payments": add_duplicates(
            [make_payment(*indexed_id) for indexed_id in enumerate(payer_ids)]
        ),
        "signup_transactions": add_duplicates(
            transactions + hot_visit_rows + [make_transaction(3, HOT_VISIT)]
        ),
        "entrances": [(HOT_VISIT, 1)]
        + [
            (visit_id, maybe_replace(rng.randrange(26), None))
            for visit_id in range(400)
        ],
        "traffic_rates": [
            (
                rate_id,
                make_transaction(0, 0)[2],
                rng.choice([1, 1, 0, 2, None]),
                rng.choice(payouts),
            )
            for rate_id in [*range(24), 99]
        ],
        "calendar_days": make_calendar_rows(
            skipping={date(2015, 8, 4), date(2015, 9, 14)}
        ),
        "stored_cohort_sizes": add_duplicates([make_cohort_size() for _ in range(260)]),
    }
