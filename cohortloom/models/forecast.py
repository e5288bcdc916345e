"""Forecast weekly paying subscribers per product."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.functions.periods import (
    last_complete_week,
    start_of_day,
    add_periods,
    latest_mature_cohort,
)
from cohortloom.operators.members import SUBSCRIBER_KEY, get_eligible_signups
from cohortloom.operators.spine import fill_missing_periods
from cohortloom.plans.inputs import load_closed_paid_weeks
from cohortloom.settings import AS_OF
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import materialize

__all__ = ["weekly_payer_forecast"]

# Features use the last week and the means of two consecutive windows of this many weeks.
LEVEL_WEEKS = 4
PREDICTORS = ["ahead", "last_week", "trend"]

# Regularize the fit with one synthetic no-change example and a small L2 penalty on the slopes.
PRIOR = {"level": 1.0, "ahead": 0, "last_week": 1.0, "trend": 0.0, "label": 1.0}
SHRINKAGE = 1e-3


def weekly_payer_forecast(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF, weeks: int = 4
) -> DataFrame:
    """Forecast each product's payers for the last `weeks` complete weeks using only earlier data.

    Each forecast is returned with its actual value. A single regression is pooled across products,
    so small and new products benefit from the data of large ones. It is trained on all earlier
    forecast origins to predict a future week's payers from the recent level and trend. With no
    training history, the forecast equals the recent level.
    """
    tables = Tables(spark, data)
    cutoff = latest_mature_cohort(weeks, as_of)
    origin = cutoff - timedelta(weeks=1)
    was_known = F.coalesce(F.col("substartdate") < start_of_day(cutoff), F.lit(True))
    signups = get_eligible_signups(tables.subscriptions)
    subscribers = signups.groupBy(*SUBSCRIBER_KEY).agg(
        F.bool_or(was_known).alias("was_known")
    )
    weekly_payers = (
        subscribers.join(load_closed_paid_weeks(tables, as_of), "request_id2")
        .groupBy("product", "payWeek")
        .agg(
            F.count("*").alias("payers"), F.count_if("was_known").alias("known_payers")
        )
    )
    history = fill_missing_periods(
        weekly_payers, ["product"], "payWeek", last_complete_week(as_of)
    )
    examples = materialize(
        _build_training_examples(history, weeks).filter(F.col("origin") <= origin)
    )

    prior = spark.range(1, numPartitions=1).select(*map(F.lit, PRIOR.values()))
    train_df = examples.filter(
        (F.col("payWeek") < cutoff) & (F.col("level") > 0)
    ).select(*PRIOR)
    assemble_features = VectorAssembler(
        inputCols=PREDICTORS, outputCol="features"
    ).transform
    # Weight by level because the ratios of larger products have lower variance.
    regression = LinearRegression(
        weightCol="level", solver="normal", regParam=SHRINKAGE
    )
    model = regression.fit(assemble_features(train_df.union(prior)))
    predictions = model.transform(
        assemble_features(examples.filter(F.col("origin") == origin))
    )
    forecast = F.col("level") * F.greatest("prediction", F.lit(0.0))
    return predictions.select(
        "product", "payWeek", "actual", forecast.alias("forecast")
    )


def _build_training_examples(history: DataFrame, weeks: int) -> DataFrame:
    """Return features and a label for each product, `origin` week and later `payWeek`.

    Payer counts in both are divided by `level`, the moving average of payers at the origin.
    """
    window = Window.partitionBy("product").orderBy("payWeek")
    # Exclude the weeks before a product's first known payer from its moving average.
    has_started = F.max("known_payers").over(window) > 0
    history = history.withColumn(
        "known_payers", F.when(has_started, F.col("known_payers"))
    )
    level = F.avg("known_payers").over(window.rowsBetween(1 - LEVEL_WEEKS, 0))
    previous_level = F.avg("known_payers").over(
        window.rowsBetween(1 - 2 * LEVEL_WEEKS, -LEVEL_WEEKS)
    )
    future_weeks = F.collect_list(F.struct("payers", "known_payers")).over(
        window.rowsBetween(1, weeks)
    )
    origins = history.select(
        "product",
        F.col("payWeek").alias("origin"),
        "known_payers",
        F.coalesce(level, F.lit(0.0)).alias("level"),
        (level - previous_level).alias("change"),
        future_weeks.alias("coming"),
    )

    def divide_by_level(col_name: str) -> Column:
        return F.coalesce(F.try_divide(col_name, "level"), F.lit(0.0))

    weeks_ahead = F.col("place") + 1
    return origins.select("*", F.posexplode("coming").alias("place", "then")).select(
        "product",
        "origin",
        add_periods("origin", weeks_ahead).alias("payWeek"),
        "level",
        weeks_ahead.alias("ahead"),
        divide_by_level("known_payers").alias("last_week"),
        (divide_by_level("change") * weeks_ahead).alias("trend"),
        divide_by_level("then.known_payers").alias("label"),
        F.col("then.payers").alias("actual"),
    )
