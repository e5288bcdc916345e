"""Registry of jobs by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortloom.models import (
    anomalies,
    curves,
    forecast,
    intervals,
    predictions,
    states,
)
from cohortloom.plans import (
    audits,
    billing,
    close,
    estimates,
    exports,
    fraud,
    ingest,
    lateness,
    layout,
    matrices,
    merge,
    publish,
    reports,
    retention,
    revenue,
    series,
    sizes,
    steps,
    traffic,
)
from cohortloom.streaming import charges, cohorts, subscribers

REPORTING_MODULES = (
    reports,
    close,
    matrices,
    exports,
    publish,
    sizes,
    merge,
    ingest,
    layout,
)
VALIDATION_MODULES = (steps, series, audits, lateness)
ANALYSIS_MODULES = (retention, traffic, revenue, billing, estimates, fraud)
STREAMING_MODULES = (charges, cohorts, subscribers)
MODELLING_MODULES = (curves, states, predictions, forecast, intervals, anomalies)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (
        *REPORTING_MODULES,
        *VALIDATION_MODULES,
        *ANALYSIS_MODULES,
        *STREAMING_MODULES,
        *MODELLING_MODULES,
    )
    for name in module.__all__
}
