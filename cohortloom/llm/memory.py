"""Release unused executor memory between operators."""

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.batches import Batches


def release_memory(spark: SparkSession) -> None:
    """Ask the executors and their Python workers to release unused memory.

    The JVM retains heap allocated for a shuffle, and a Python worker retains the pages of its
    largest batch. Both count against the executor's memory limit, so each operator in a pipeline
    would otherwise inherit the peak usage of those before it. Runs one short task per core on a
    best-effort basis; missing an executor does not affect results.
    """

    def trim_worker_memory(batches: Batches) -> Batches:
        yield from batches
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    num_cores = spark.sparkContext.defaultParallelism
    gc_call = F.java_method(F.lit("java.lang.System"), F.lit("gc")).alias("collected")
    tasks = spark.range(num_cores, numPartitions=num_cores).select(gc_call)
    tasks.mapInArrow(trim_worker_memory, tasks.schema).collect()
