"""Intermediate tables and bounded samples shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    This cuts the lineage, survives lost executors, and gives the planner the table's true size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def in_fold(key: str | Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the key's text falls in ``fold`` of ``folds``; NULL keys are in none."""
    column = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(column.cast("string")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """At most ``size`` rows, chosen by the hash of ``key``: the same rows on every run.

    A hash threshold keeps about 1.2 times ``size`` rows in the tasks, so no task holds more than
    its share; the limit then fixes the number.
    """
    total = rows.count()
    share = min(1.0, 1.2 * size / max(total, 1))
    draw = F.pmod(F.xxhash64(F.lit(11), F.col(key)), F.lit(1 << 30))
    return rows.where(draw < int(share * (1 << 30))).orderBy(draw, key).limit(size)


def shared_object(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast an object of this package; the result returns it inside a task.

    Each Python worker unpickles it once and keeps it between tasks, with what it has remembered.
    """
    held = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get() -> object:
        state = held.value
        if "value" not in state:
            state["value"] = cloudpickle.loads(state.pop("pickled"))
        return state["value"]

    return get
