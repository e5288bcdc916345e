"""Model members as a Markov chain with three weekly states.

A member's state in a week is paid if a charge succeeded, failing if all charges failed, and silent
if none was attempted.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.functions.periods import last_complete_week, periods_between
from cohortloom.operators.matrix import join_payments
from cohortloom.plans.inputs import load_closed_attempt_weeks, load_members
from cohortloom.settings import AS_OF
from cohortloom.sources.tables import Location, Tables

__all__ = ["payer_state_projection"]

ACTIVE_STATES = ("paid", "failing")
STATES = (*ACTIVE_STATES, "silent")


def payer_state_projection(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF, weeks: int = 26
) -> DataFrame:
    """Project how many of each product's current members will be paid, failing and silent.

    Transition probabilities are estimated from history and assumed constant. A state with no
    observed outgoing transitions is treated as absorbing.
    """

    def transition_probability(from_state: str, to_state: str) -> Column:
        total_outgoing = sum(F.col(f"{from_state}_to_{state}") for state in STATES)
        observed_rate = F.try_divide(f"{from_state}_to_{to_state}", total_outgoing)
        return F.coalesce(observed_rate, F.lit(float(from_state == to_state)))

    def project_next_count(counts: Column, to_state: str) -> Column:
        return sum(
            counts[state] * transition_probability(state, to_state) for state in STATES
        ).alias(to_state)

    projected_counts = F.aggregate(
        F.array_repeat(F.lit(0), "weeks_ahead"),
        F.struct(
            *(F.col(f"{state}_now").cast("double").alias(state) for state in STATES)
        ),
        lambda counts, _: F.struct(
            *(project_next_count(counts, state) for state in STATES)
        ),
    )
    transitions = _count_state_transitions(Tables(spark, data), as_of)
    product_weeks = transitions.withColumn(
        "weeks_ahead", F.explode(F.sequence(F.lit(0), F.lit(weeks)))
    )
    return product_weeks.select(
        "product", "weeks_ahead", F.inline(F.array(projected_counts))
    )


def _count_state_transitions(tables: Tables, as_of: date) -> DataFrame:
    """Count current members per state (`x_now`) and past transitions (`x_to_y`) for each product.

    Most member-weeks are silent and have no input row. Only weeks with attempts are processed;
    transitions from the silent state are derived from the totals.
    """
    horizon = last_complete_week(as_of)
    window = Window.partitionBy("request_id2").orderBy("payWeek")
    state = F.when(F.col("succeeded"), "paid").otherwise("failing")
    is_active_next_week = (
        periods_between("payWeek", F.lead("payWeek").over(window)) == 1
    )
    next_state = F.when(is_active_next_week, F.lead(state).over(window)).otherwise(
        "silent"
    )
    active_weeks = load_closed_attempt_weeks(tables, as_of).withColumn(
        "next_state", next_state
    )

    is_latest_week = F.col("payWeek") == horizon
    conditions = {}
    for from_state in ACTIVE_STATES:
        is_in_state = state == from_state
        conditions[f"{from_state}_now"] = is_in_state & is_latest_week
        conditions[f"into_{from_state}"] = is_in_state & (F.col("age") > 1)
        for to_state in STATES:
            conditions[f"{from_state}_to_{to_state}"] = (
                is_in_state & ~is_latest_week & (F.col("next_state") == to_state)
            )
    members = load_members(tables, through=horizon)
    active_counts = (
        join_payments(members, active_weeks)
        .filter(F.col("age") >= 1)
        .groupBy("product")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    totals = members.groupBy("product").agg(
        F.count("*").alias("members"),
        F.sum(periods_between("cohort", F.lit(horizon))).alias("moves"),
    )

    def count_from_active(to_state: str) -> Column:
        return sum(F.col(f"{from_state}_to_{to_state}") for from_state in ACTIVE_STATES)

    into_silent = F.col("moves") - F.col("into_paid") - F.col("into_failing")
    silent_cols = {
        "silent_now": F.col("members") - F.col("paid_now") - F.col("failing_now"),
        "silent_to_silent": into_silent - count_from_active("silent"),
        **{
            f"silent_to_{to_state}": F.col(f"into_{to_state}")
            - count_from_active(to_state)
            for to_state in ACTIVE_STATES
        },
    }
    return (
        totals.join(active_counts, "product", "left").fillna(0).withColumns(silent_cols)
    )
