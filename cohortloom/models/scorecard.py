"""Logistic regression on categorical features, trained on their counts and saved for scoring."""

import warnings
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from cohortloom.sources.files import list_folder
from cohortloom.sources.workspace import materialize

# Feature hashing avoids the need for a vocabulary of free-text sources and new products.
NUM_HASHED_FEATURES = 2**13

# A Gaussian prior shrinks the weights of rare features toward 0; its effect fades with more data.
PRIOR_PRECISION = 4.0
MAX_ITERATIONS = 100
TOLERANCE = 1e-3


def traits(**features: Column | str) -> Column:
    """Build the `traits` struct of scorecard features. Each distinct value is a separate category.

    An array is treated as a multi-valued feature, with one category per element.
    """
    columns = (
        F.col(value) if isinstance(value, str) else value for value in features.values()
    )
    return F.struct(
        *(column.alias(name) for name, column in zip(features, columns))
    ).alias("traits")


def band(value: Column, edges: Sequence[float]) -> Column:
    """Bucketize `value` by counting the ascending `edges` at or below it; null maps to -1."""
    bucket = sum((value >= edge).cast("int") for edge in edges)
    return F.coalesce(bucket, F.lit(-1))


def fit_scorecard(
    examples: DataFrame,
    positives: Column,
    trials: Column | int,
    model_path: str,
    hashed_traits: int = NUM_HASHED_FEATURES,
    most_iterations: int = MAX_ITERATIONS,
) -> None:
    """Fit a logistic regression on the `traits` of `examples` and save it to `model_path`.

    Each example has `positives` out of `trials`. Examples with the same features are aggregated
    into one weighted row per label, so the solver iterates over distinct feature combinations
    instead of raw rows. A featureless pseudo-count of 0.5 per label keeps the fit defined when a
    label never occurs. Categories are hashed into `hashed_traits` buckets. Warns if the fit does
    not converge within `most_iterations`.
    """
    spark = examples.sparkSession
    if unexpected_entries := set(list_folder(spark, model_path)) - {
        "metadata",
        "stages",
    }:
        raise FileExistsError(
            f"{model_path} is not an earlier model: it holds {min(unexpected_entries)}"
        )

    prior = spark.range(1, numPartitions=1).select(F.lit([0.5, 0.5]).alias("outcomes"))
    counts = examples.groupBy("traits").agg(
        F.array(F.sum(trials - positives), F.sum(positives)).alias("outcomes")
    )
    outcomes = counts.unionByName(prior, allowMissingColumns=True).select(
        _categorical_features(examples),
        F.posexplode("outcomes").alias("label", "weight"),
    )
    train_df = materialize(outcomes.filter(F.col("weight") > 0))

    hasher = HashingTF(
        inputCol="categories", outputCol="features", numFeatures=hashed_traits
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_PRECISION / train_df.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=most_iterations,
        tol=TOLERANCE,
    )
    model = Pipeline(stages=[hasher, regression]).fit(train_df)
    if model.stages[-1].summary.totalIterations >= most_iterations:
        warnings.warn(
            f"The fit has not converged in {most_iterations} iterations.",
            RuntimeWarning,
        )
    model.write().overwrite().save(model_path)


def apply_scorecard(df: DataFrame, model_path: str) -> DataFrame:
    """Score `traits` with the saved model and add the positive-class probability as `chance`."""
    scored = PipelineModel.load(model_path).transform(
        df.select("*", _categorical_features(df))
    )
    return scored.select(*df.columns, vector_to_array("probability")[1].alias("chance"))


def _categorical_features(df: DataFrame) -> Column:
    """Encode the non-null values of `traits` as an array of `name=value` strings."""

    def encode_feature(field: StructField) -> Column:
        value = F.col("traits")[field.name]
        values = value if isinstance(field.dataType, ArrayType) else F.array(value)
        strings = F.coalesce(values.cast("array<string>"), F.array())
        return F.transform(strings, lambda x: F.concat(F.lit(f"{field.name}="), x))

    tokens = F.concat(*map(encode_feature, df.schema["traits"].dataType))
    return F.array_compact(tokens).alias("categories")
