"""Models of payment behaviour by cohort age."""

from datetime import date

import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.periods import (
    last_complete_week,
    periods_between,
    latest_mature_cohort,
)
from cohortloom.models.fitting import fit_beta_geometric, fit_proportional_effects
from cohortloom.operators.attribution import Attribution
from cohortloom.operators.matrix import join_payments, count_payers_by_age
from cohortloom.operators.members import COHORT_KEY, count_members
from cohortloom.plans.inputs import load_closed_paid_weeks, load_members
from cohortloom.plans.retention import compute_payer_lifetimes
from cohortloom.settings import AS_OF
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import materialize

__all__ = ["age_and_week_effects", "churn_curve_fit", "source_curve_clusters"]

EFFECTS_SCHEMA = (
    "product string, cohort date, payWeek date, members bigint, paying_members bigint, "
    "age_effect double, week_effect double, expected double"
)
CHURN_SCHEMA = (
    "product string, members bigint, churned bigint, alpha double, beta double, "
    "log_likelihood double"
)


def age_and_week_effects(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Decompose each cohort's weekly payer counts into an age effect and a calendar week effect.

    The week effect absorbs outages and holidays, so `expected` is a fair baseline for a cohort.
    With very few payers the two effects are not identifiable, and only `expected` is meaningful.
    Each product is fitted in a single task, on a grid of at most weeks x weeks cells.
    """
    tables = Tables(spark, data)
    horizon = last_complete_week(as_of)
    members = load_members(tables, through=horizon)
    cell_key = [*COHORT_KEY, "payWeek"]
    member_payments = join_payments(members, load_closed_paid_weeks(tables, as_of))
    weeks = F.sequence("cohort", F.lit(horizon), F.make_dt_interval(F.lit(7)))
    grid = (
        count_members(members, COHORT_KEY)
        .withColumn("payWeek", F.explode(weeks))
        .join(
            count_members(member_payments, cell_key, "paying_members"), cell_key, "left"
        )
        .fillna(0)
        .withColumn("age", periods_between("cohort", "payWeek"))
    )

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        age_effect, week_effect = fit_proportional_effects(
            cells["members"],
            cells["paying_members"],
            cells.pop("age"),
            cells["payWeek"],
        )
        expected = cells["members"] * age_effect * week_effect
        return cells.assign(
            age_effect=age_effect, week_effect=week_effect, expected=expected
        )

    return grid.groupBy("product").applyInPandas(fit, EFFECTS_SCHEMA)


def churn_curve_fit(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Fit a shifted beta-geometric lifetime curve to each product's payers.

    `alpha` and `beta` can be used to extrapolate retention beyond the observed weeks. Each product
    is fitted in a single task, on one row per lifetime.
    """

    def fit(key: tuple, lifetimes: pd.DataFrame) -> pd.DataFrame:
        churned = lifetimes["churned"]
        censored = lifetimes["censored"]
        fit_result = fit_beta_geometric(lifetimes["lifetime"], churned, censored)
        return pd.DataFrame(
            [(*key, churned.sum() + censored.sum(), churned.sum(), *fit_result)]
        )

    by_product = compute_payer_lifetimes(Tables(spark, data), as_of).groupBy("product")
    return by_product.applyInPandas(fit, CHURN_SCHEMA)


def source_curve_clusters(
    spark: SparkSession,
    data: Location,
    *,
    as_of: date = AS_OF,
    weeks: int = 8,
    clusters: int = 4,
    min_members: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Cluster (product, declared source) pairs by the shape of their early payment curve.

    A curve is the share of members paying at each age. Clusters are found with k-means and are
    numbered from the lowest-paying to the highest-paying.
    """
    tables = Tables(spark, data)
    group_cols = ["product", "source"]
    members = load_members(
        tables, Attribution.DECLARED, through=latest_mature_cohort(weeks, as_of)
    )
    payers = count_payers_by_age(
        members, load_closed_paid_weeks(tables, as_of), group_cols, weeks
    )
    member_count = F.col("members")
    shares = {
        f"share_{age}": F.col(f"payers_{age}") / member_count
        for age in range(1, weeks + 1)
    }
    eligible = payers.filter(member_count >= min_members).withColumns(shares)
    # K-means picks its initial centroids by row position, so sort to make reruns deterministic.
    curves = materialize(eligible.select(*group_cols, *shares).orderBy(*group_cols))
    if curves.isEmpty():
        return curves.withColumn("cluster", F.lit(0))

    features = VectorAssembler(inputCols=list(shares), outputCol="features").transform(
        curves
    )
    model = KMeans(k=clusters, seed=seed).fit(features)
    sort_keys = [
        (float(centroid.sum()), i) for i, centroid in enumerate(model.clusterCenters())
    ]
    cluster_ranks = F.lit([sorted(sort_keys).index(key) for key in sort_keys])
    cluster = cluster_ranks[F.col("prediction")].alias("cluster")
    return model.transform(features).select(*curves.columns, cluster)
