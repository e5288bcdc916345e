"""The views of the input tables that most jobs start from."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.labels import is_success
from cohortloom.functions.periods import Grain, current_week_start, start_of_day
from cohortloom.operators.attribution import (
    Attribution,
    declared_sources,
    join_signups_to_deals,
    get_tracked_sources,
)
from cohortloom.operators.bloom import bloom_prefilter
from cohortloom.operators.charges import (
    count_payments,
    count_payments_by_period,
    get_attempts_with_period,
    get_successes_with_period,
)
from cohortloom.operators.filters import (
    exclude_open_week,
    filter_products,
    filter_sources,
    paid_before,
    filter_paid_since,
    filter_subscribed_since,
    filter_successful_payments,
)
from cohortloom.operators.matrix import (
    PartitioningSpec,
    partition_members_and_payments,
    aggregate_cell_payments,
    merge_partial_cells,
)
from cohortloom.operators.members import (
    MEMBER_KEY,
    get_cohort_members,
    get_cohort_signups,
)
from cohortloom.operators.skew import (
    exceeds_broadcast_threshold,
    sample_for_hot_keys,
    find_hot_keys_in_sample,
    estimate_partition_count,
    salted_join,
)
from cohortloom.sources.tables import Tables
from cohortloom.sources.workspace import materialize

# The table that names the sources of each attribution.
SOURCE_TABLES = {
    Attribution.DECLARED: "signup_transactions",
    Attribution.TRACKED: "traffic_rates",
}


def load_calendar(tables: Tables, grain: Grain) -> DataFrame | None:
    """The calendar, which only weekly jobs read."""
    return tables.calendar if grain == Grain.WEEK else None


def scan_since(
    tables: Tables, name: str, since: date | None, grain: Grain
) -> DataFrame:
    """A fact table without the partitions and files that have no period from `since` on."""
    return (
        tables.scan_in_calendar(name, since)
        if grain == Grain.WEEK
        else tables.scan(name, since)
    )


def normalize_size_table_names(
    tables: Tables, sizes: DataFrame, attribution: Attribution
) -> DataFrame:
    """A size table with its names spelled as the members' are under the collation, if any."""
    if tables.collation:
        for name in filter(None, ["subscriptions", SOURCE_TABLES.get(attribution)]):
            sizes = tables.spellings(name).respell_others(sizes)
    return sizes


def load_signup_deals(tables: Tables) -> DataFrame:
    """Each subscription id's sign-up steps with the deals they lead to, repeats included."""
    return join_signups_to_deals(tables.transactions, tables.entrances, tables.rates)


def find_hot_subscription_ids(*tables: DataFrame | None) -> tuple[dict, ...]:
    """The `hot_keys` among the subscription ids of each table, from at most one job.

    A table that is None, or too small to crowd a task, has none.
    """
    samples = [
        sample_for_hot_keys(rows.select(F.lit(place).alias("place"), "request_id2"))
        for place, rows in enumerate(tables)
        if rows is not None and exceeds_broadcast_threshold(rows.select("request_id2"))
    ]
    found = tuple({} for _ in tables)
    if samples:
        known = reduce(DataFrame.union, samples).filter(
            F.col("request_id2").isNotNull()
        )
        for (place, request), rows in find_hot_keys_in_sample(
            known, "place", "request_id2"
        ).items():
            found[place][request] = rows
    return found


def load_members(
    tables: Tables,
    attribution: Attribution = Attribution.NONE,
    *,
    grain: Grain = Grain.WEEK,
    products: Sequence[str] | None = None,
    sources: Sequence[str] | None = None,
    subscribed_from: date | None = None,
    through: date | None = None,
    known_before: date | None = None,
    hot: Mapping | None = None,
) -> DataFrame:
    """The members of the cohorts up to `through`, once under each source of their attribution.

    `known_before` leaves out the sign-ups recorded from that day on. Pass the `hot` ids of the
    sign-up steps if they are known already. More rows make more tasks, not larger ones.
    """
    signups = scan_since(tables, "subscriptions", subscribed_from, grain)
    signups = filter_subscribed_since(signups, subscribed_from)
    if known_before is not None:
        signups = signups.filter(F.col("recorded_at") < start_of_day(known_before))
    chosen = filter_products(signups, tables.spelled("subscriptions", products))
    growing = (
        [signups] if attribution == Attribution.NONE else [signups, tables.transactions]
    )
    partitions = None if tables.is_bucketed else estimate_partition_count(*growing)
    (hot_signups,) = find_hot_subscription_ids(signups if partitions else None)
    members = get_cohort_members(
        chosen, load_calendar(tables, grain), grain, partitions, hot_signups
    )
    if through is not None:
        members = members.filter(F.col("cohort") <= through)
    if attribution == Attribution.NONE:
        if sources is not None:
            raise ValueError("A list of sources needs declared or tracked attribution.")
        return members
    sources = tables.spelled(SOURCE_TABLES[attribution], sources)
    steps = tables.transactions
    if (products is not None or subscribed_from) and not tables.is_bucketed:
        steps = bloom_prefilter(steps, "request_id2", chosen)
    hot = find_hot_subscription_ids(tables.transactions)[0] if hot is None else hot
    if attribution == Attribution.DECLARED:
        sourced = declared_sources(steps, partitions, hot)
    else:
        visits = tables.entrances
        rates = filter_sources(tables.rates, sources)
        if sources is not None:
            visits = bloom_prefilter(visits, "trafficrateid", rates, "id")
        sourced = get_tracked_sources(
            join_signups_to_deals(steps, visits, rates, partitions), partitions, hot
        )
    # Both sides lie in their partitions by id already, so only salts call for another shuffle.
    sourced = filter_sources(sourced, sources)
    salted_partitions = partitions if hot else None
    joined = salted_join(
        sourced, members, "request_id2", hot=hot, partitions=salted_partitions
    )
    return joined.select(*dict.fromkeys([*members.columns, *sourced.columns]))


def load_matrix_inputs(
    tables: Tables,
    attribution: Attribution,
    as_of: date,
    grain: Grain = Grain.WEEK,
    paid_from: date | None = None,
    **choice,
) -> tuple[DataFrame, DataFrame, PartitioningSpec]:
    """The `members_of` a `choice` and the successes that a matrix shows, and their `Spread`."""
    payments = filter_paid_since(
        scan_since(tables, "payments", paid_from, grain), paid_from, grain
    )
    steps = None if attribution == Attribution.NONE else tables.transactions
    if tables.is_bucketed:
        spread = PartitioningSpec({}, {})
    else:
        spread = PartitioningSpec(
            *find_hot_subscription_ids(steps, payments),
            estimate_partition_count(payments),
        )
    members = load_members(
        tables, attribution, grain=grain, hot=spread.hot_members, **choice
    )
    successes = get_successes_with_period(payments, load_calendar(tables, grain), grain)
    if grain == Grain.WEEK:
        members = exclude_open_week(members, "cohort", as_of)
        successes = exclude_open_week(successes, "payWeek", as_of)
    return members, successes, spread


def load_cells_and_members(
    tables: Tables,
    attribution: Attribution,
    as_of: date,
    grain: Grain = Grain.WEEK,
    paid_from: date | None = None,
    **choice,
) -> tuple[DataFrame, DataFrame]:
    """The cells of the `matrix_inputs` with their payments, and their members.

    Bucketed tables are joined where they lie. Elsewhere the payments are shuffled once, and if the
    `choice` has an allow-list, the payments of all other members are dropped before that.
    """
    is_selective = any(
        choice.get(listed) is not None for listed in ("products", "sources")
    )
    cells, all_members = [], []
    for part in tables.parts():
        members, paid, spread = load_matrix_inputs(
            part, attribution, as_of, grain, paid_from, **choice
        )
        if part.is_bucketed:
            cells.append(
                aggregate_cell_payments(members, count_payments(paid, "payWeek"))
            )
        else:
            if is_selective and exceeds_broadcast_threshold(part.payments):
                members = materialize(members)
                paid = bloom_prefilter(paid, "request_id2", members)
            cells.append(
                aggregate_cell_payments(
                    *partition_members_and_payments(members, paid, *spread)
                )
            )
        all_members.append(members)
    summed = (
        cells[0]
        if len(cells) == 1
        else merge_partial_cells(reduce(DataFrame.union, cells))
    )
    return summed, reduce(DataFrame.union, all_members)


def load_member_arrivals(tables: Tables) -> DataFrame:
    """Each member with the `recorded_at` of the first row that made it."""
    signups = get_cohort_signups(tables.subscriptions, tables.calendar)
    return signups.groupBy(*MEMBER_KEY).agg(F.min("recorded_at").alias("recorded_at"))


def load_closed_attempts(tables: Tables, as_of: date) -> DataFrame:
    """The charge attempts of the weeks complete on `as_of`, with `payWeek`; repeats included."""
    end = current_week_start(as_of)
    return get_attempts_with_period(
        paid_before(tables.scan("payments", before=end), end), tables.calendar
    )


def load_closed_successes(tables: Tables, as_of: date) -> DataFrame:
    """The successful `closed_attempts`."""
    return filter_successful_payments(load_closed_attempts(tables, as_of))


def load_closed_paid_weeks(tables: Tables, as_of: date) -> DataFrame:
    """One row per subscription id and complete week with a success, with its `payments`."""
    return count_payments(load_closed_successes(tables, as_of), "payWeek")


def load_closed_attempt_weeks(tables: Tables, as_of: date) -> DataFrame:
    """One row per subscription id and complete week with an attempt, and if any `succeeded`."""
    weeks = load_closed_attempts(tables, as_of).groupBy("request_id2", "payWeek")
    return weeks.agg(F.bool_or(is_success()).alias("succeeded"))


def load_reported_paid_weeks(tables: Tables, as_of: date) -> DataFrame:
    """Each subscription id's `payments` per week, for every week but the open one."""
    return exclude_open_week(
        count_payments_by_period(tables.payments, tables.calendar), "payWeek", as_of
    )


def build_weekly_cells(tables: Tables, members: DataFrame, as_of: date) -> DataFrame:
    """The cells of the weekly matrix of `members` with their payments, but no sizes."""
    reported = exclude_open_week(members, "cohort", as_of)
    return aggregate_cell_payments(reported, load_reported_paid_weeks(tables, as_of))
