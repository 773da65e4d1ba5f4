"""The analysis dashboard: all nineteen catalogue questions answered in one run.

Each answer is written as its own table under the output folder, named after
the analysis; the job returns one row per analysis with the number of rows it
wrote, read back from the written tables.  A re-run skips answers already
written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.analyses import ALL_ANALYSES
from quire.plans.harvest import write_once


# Analyses written at the same time; each is its own Spark job.
CONCURRENT_WRITES = 4


def write_dashboard(spark: SparkSession, books: DataFrame, out: str) -> DataFrame:
    """Write every analysis of ``books`` under ``out``; return (analysis, rows) per answer.

    The answers are independent jobs, submitted from a few threads so that
    small ones share the cluster instead of queueing behind each other.
    """

    def write(analysis) -> DataFrame:
        name = analysis.__name__
        written = write_once(spark, analysis(books), f"{out}/{name}")
        return written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("analysis"), "rows")

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        summaries = list(pool.map(write, ALL_ANALYSES))
    return reduce(DataFrame.unionByName, summaries)
