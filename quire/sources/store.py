"""The books store on Parquet: a table with versions.

Every change makes a new version and writes only what it adds; nothing written is ever changed or deleted.  A store
folder holds three tables:

* ``rows``: stored books with the ``version`` that added them, in one ``part`` per change and hash buckets of the
  search key below it, so that a collection's rows lie together;
* ``collections``: for every collection a version touched, its number of rows from then on, and how many older
  rows were removed from it;
* ``versions``: one row per version.

A stored row is in a version if that version or an earlier one added it and no later one, up to the version
asked for, removed its collection.  Readers look at the parts that ``versions`` names only.  Its file is written
last and appears at once, so a change is seen whole or not at all, and what a stopped job left behind is
never read.  A change that was applied is known by its name and not applied again.  One that was prepared from
a version that is no longer the latest is refused, so no change undoes another.

Old rows make reading slower in time.  ``compact_store`` writes the latest version anew for later readers.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators.store import collection_key, later_removals
from quire.schema import BOOK_COLUMNS, BOOKS_SCHEMA
from quire.sources.tables import path_exists

# Default number of buckets of a part; choose about one per gigabyte of books.
DEFAULT_BUCKETS = 16
# The change that made version 0.
START = "start"

_ROWS = BOOKS_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ") + ", version bigint"
_COLLECTIONS = "key string, version bigint, rows bigint, removed bigint"
_VERSIONS = ("version bigint, change string, command_id bigint, issued_at timestamp, rows_removed bigint, "
             "rows_added bigint, store_rows bigint, collections bigint, part string, compacted boolean")


class OutdatedVersion(RuntimeError):
    """A change was prepared from a version of the store that is no longer the latest."""


def bucket_of(key: Column, buckets: int) -> Column:
    """The bucket of a collection key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def _log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_VERSIONS).parquet(f"{path}/versions")


def store_versions(spark: SparkSession, path: str) -> DataFrame:
    """One row per version: the change and command that made it, rows removed and added, rows and collections then."""
    made = (F.col("change") == START) | (F.col("rows_removed") + F.col("rows_added") > 0)
    return _log(spark, path).where(made & ~F.col("compacted")).drop("part", "compacted")


def _changes(spark: SparkSession, path: str) -> list:
    """One small row per applied change: its part, first and last version, rows removed and added, totals after it."""
    totals = F.max_by(F.struct("store_rows", "collections"), "version")
    return _log(spark, path).coalesce(1).groupBy("change", "part", "compacted").agg(
        F.min("version").alias("first"), F.max("version").alias("last"), F.sum("rows_removed").alias("removed"),
        F.sum("rows_added").alias("added"), totals.alias("totals")).collect()


def latest_version(spark: SparkSession, path: str) -> int:
    """The number of the store's latest version."""
    return max(c["last"] for c in _changes(spark, path))


def is_applied(spark: SparkSession, path: str, change: str) -> bool:
    """Whether the store has taken the change of this name."""
    return any(c["change"] == change for c in _changes(spark, path))


def _parts(changes: list, version: int) -> list:
    """The changes that make up a version: those since the store was last compacted."""
    changes = [c for c in changes if c["first"] <= version]
    start = max((c["first"] for c in changes if c["compacted"]), default=-1)
    return [c for c in changes if c["first"] > start or c["first"] == start and c["compacted"]]


def read_part_table(spark: SparkSession, path: str, table: str, parts: list[str], schema: str) -> DataFrame:
    """The rows that the named parts have in one of the store's tables."""
    if not parts:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/{table}/part={part}" for part in parts]
    return spark.read.schema(schema).option("basePath", f"{path}/{table}").parquet(*folders)


def _collections(spark: SparkSession, path: str, parts: list, version: int) -> DataFrame:
    own = [c["part"] for c in parts if c["removed"] + c["added"] > 0]
    return read_part_table(spark, path, "collections", own, _COLLECTIONS).where(F.col("version") <= version)


def read_store(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The stored books (25 columns) as of ``version``, by default the latest."""
    changes = _changes(spark, path)
    version = max(c["last"] for c in changes) if version is None else version
    parts = _parts(changes, version)
    rows = read_part_table(spark, path, "rows", [c["part"] for c in parts if c["added"]], _ROWS)
    rows = rows.where(F.col("version") <= version)
    if any(c["removed"] for c in parts):
        removals = _collections(spark, path, parts, version).where("removed > 0").select(
            "key", F.col("version").alias("_pos"))
        rows = later_removals(rows.withColumnRenamed("version", "_pos"), removals)
    return rows.select(*BOOK_COLUMNS)


def changed_collections(spark: SparkSession, path: str, since: int, changes: Column) -> DataFrame:
    """Collections (``key``) that versions after ``since`` touched, of the changes selected from the version log."""
    own = _log(spark, path).where(changes & (F.col("version") > since) & (F.col("rows_removed") + F.col("rows_added") > 0))
    parts = [row[0] for row in own.where(~F.col("compacted")).select("part").distinct().collect()]
    found = read_part_table(spark, path, "collections", parts, _COLLECTIONS)
    return found.where(F.col("version") > since).select("key").distinct()


def _collection_rows(spark: SparkSession, path: str, changes: list, version: int) -> DataFrame:
    counts = _collections(spark, path, _parts(changes, version), version)
    return counts.groupBy("key").agg(F.max_by("rows", "version").alias("rows")).where("rows > 0")


def collection_rows(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Rows per stored collection (``key``, ``rows``), from the counts kept with every version: no book is read."""
    changes = _changes(spark, path)
    return _collection_rows(spark, path, changes, max(c["last"] for c in changes) if version is None else version)


def _write_rows(rows: DataFrame, path: str, part: str, buckets: int) -> None:
    """Write books with their version; adaptive execution splits large buckets and joins small ones."""
    rows.select(*BOOK_COLUMNS, "version", bucket_of(collection_key(), buckets).alias("bucket")).hint(
        "rebalance", "bucket").write.partitionBy("bucket").parquet(f"{path}/rows/part={part}")


def _commit(log: DataFrame, path: str) -> None:
    """Make a part visible: one file, which appears whole."""
    log.coalesce(1).write.mode("append").parquet(f"{path}/versions")


def _whole(rows: DataFrame, path: str, change: str, version: int, buckets: int, compacted: bool) -> None:
    """Write all of a version's books as a part of its own."""
    spark, part = rows.sparkSession, f"c{uuid.uuid4().hex}"
    _write_rows(rows.withColumn("version", F.lit(version).cast("bigint")), path, part, buckets)
    written = read_part_table(spark, path, "rows", [part], _ROWS)
    counts = written.groupBy(collection_key().alias("key")).agg(
        F.lit(version).cast("bigint").alias("version"), F.count("*").alias("rows"), F.lit(0).cast("bigint").alias("removed"))
    counts.write.parquet(f"{path}/collections/part={part}")
    total = F.coalesce(F.sum("rows"), F.lit(0))
    _commit(read_part_table(spark, path, "collections", [part], _COLLECTIONS).agg(
        F.lit(version).cast("bigint").alias("version"), F.lit(change).alias("change"),
        F.lit(None).cast("bigint").alias("command_id"), F.lit(None).cast("timestamp").alias("issued_at"),
        F.lit(0).cast("bigint").alias("rows_removed"), total.alias("rows_added"), total.alias("store_rows"),
        F.count("*").alias("collections"), F.lit(part).alias("part"), F.lit(compacted).alias("compacted")), path)


def create_store(spark: SparkSession, books: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Write ``books`` as version 0 of a new store at ``path``, unless there is a store already."""
    if not is_complete(spark, f"{path}/versions"):
        _whole(books, path, START, 0, buckets, compacted=False)


def compact_store(spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Write the latest version anew, so that reading it leaves removed rows out; older versions stay readable."""
    changes = _changes(spark, path)
    version = max(c["last"] for c in changes)
    if not any(c["compacted"] and c["last"] == version for c in changes):
        _whole(read_store(spark, path, version), path, f"compact-{version}", version, buckets, compacted=True)


def _timeline(removals: DataFrame, additions: DataFrame, stored: DataFrame) -> DataFrame:
    """What every step of a change does to every collection: ``removed``, ``added`` and rows ``before`` and ``after``.

    A step removes before it adds.  Rows are counted per step first, so a key has a row for each step that names it.
    """
    added = additions.groupBy(collection_key().alias("key"), "_pos").agg(F.count("*").alias("added"))
    events = removals.select("key", "_pos", F.lit(1).alias("removes"), F.lit(0).cast("bigint").alias("added")).unionByName(
        added.withColumn("removes", F.lit(0))).groupBy("key", "_pos").agg(
        F.max("removes").alias("removes"), F.sum("added").alias("added"))
    start = F.coalesce("rows", F.lit(0))
    steps = Window.partitionBy("key").orderBy("_pos")
    events = events.join(stored, "key", "left").withColumn("cleared", F.sum("removes").over(steps))
    since = Window.partitionBy("key", "cleared").orderBy("_pos")
    after = F.sum("added").over(since) + F.when(F.col("cleared") == 0, start).otherwise(0)
    events = events.withColumn("after", after).withColumn("before", F.coalesce(F.lag("after").over(steps), start))
    removed = F.when(F.col("removes") == 1, F.col("before")).otherwise(0)
    return events.withColumn("removed", removed).where("removed > 0 OR added > 0").select(
        "key", "_pos", "removed", "added", "before", "after")


def apply_change(spark: SparkSession, path: str, change: str, removals: DataFrame, additions: DataFrame,
                 built_on: int | None = None, every_step: bool = False, notes: dict[str, DataFrame] | None = None,
                 buckets: int = DEFAULT_BUCKETS) -> bool:
    """Apply one named change to the store exactly once; returns whether it was applied now.

    ``removals`` (``key``, ``_pos``) and ``additions`` (25 columns, ``_pos``) follow ``quire.operators.store``.  The
    change makes one version, which removes first and then adds all rows.  With ``every_step`` it makes one version
    for each position that removes or adds a row.  ``built_on`` is
    the version from which the change was worked out, by default the latest.  If another change comes
    first, this one is refused with ``OutdatedVersion``; run it again.  ``notes`` are tables to keep with the
    change, each in a folder of its name: they become visible with it (see ``read_notes``).
    """
    changes = _changes(spark, path)
    if any(c["change"] == change for c in changes):
        return False
    latest = max(changes, key=lambda c: c["last"])
    built_on = latest["last"] if built_on is None else built_on
    part = f"c{uuid.uuid4().hex}"
    if not every_step:
        one = F.struct(F.lit(0).alias("step"))
        _write_rows(additions.withColumn("version", F.lit(built_on + 1).cast("bigint")), path, part, buckets)
        additions = read_part_table(spark, path, "rows", [part], _ROWS).withColumn("_pos", one)
        removals = removals.select("key").distinct().withColumn("_pos", one)
    removals = removals.persist(StorageLevel.DISK_ONLY)
    touched = removals.select("key").unionByName(additions.select(collection_key().alias("key")))
    stored = _collection_rows(spark, path, changes, built_on).join(touched, "key", "left_semi")
    timeline = _timeline(removals, additions, stored).persist(StorageLevel.DISK_ONLY)
    grown = F.sum((F.col("after") > 0).cast("int") - (F.col("before") > 0).cast("int"))
    sums = [F.sum("removed").alias("rows_removed"), F.sum("added").alias("rows_added"), grown.alias("grown")]
    totals = latest["totals"]
    try:
        found = timeline.agg(*sums).first()
        several = every_step and found["rows_removed"] is not None
        if several:
            so_far = Window.orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
            steps = timeline.groupBy("_pos").agg(*sums).withColumn(
                "version", (F.lit(built_on) + F.row_number().over(Window.orderBy("_pos"))).cast("bigint"))
            effects = timeline.join(steps.select("_pos", "version"), "_pos")
            additions = additions.join(steps.select("_pos", "version"), "_pos")
            fields = removals.schema["_pos"].dataType.fieldNames()
        else:
            # A change that removes and adds nothing makes no version, but is noted with the one it found.
            so_far = Window.rowsBetween(Window.unboundedPreceding, 0)
            effects = timeline.withColumn("version", F.lit(built_on + 1).cast("bigint"))
            fields = []
            steps = spark.range(1).select(
                F.lit(built_on + (found["rows_removed"] is not None)).cast("bigint").alias("version"),
                *[F.lit(found[name] or 0).cast("bigint").alias(name) for name in ("rows_removed", "rows_added", "grown")])
        command = {name: F.col("_pos")[name] if name in fields else F.lit(None) for name in ("command_id", "issued_at")}
        log = steps.select(
            "version", F.lit(change).alias("change"), command["command_id"].cast("bigint").alias("command_id"),
            command["issued_at"].cast("timestamp").alias("issued_at"), "rows_removed", "rows_added",
            (F.lit(totals["store_rows"]) + F.sum(F.col("rows_added") - F.col("rows_removed")).over(so_far)).alias("store_rows"),
            (F.lit(totals["collections"]) + F.sum("grown").over(so_far)).alias("collections"),
            F.lit(part).alias("part"), F.lit(False).alias("compacted"))
        effects.select("key", "version", F.col("after").alias("rows"), "removed").write.parquet(
            f"{path}/collections/part={part}")
        if several:
            _write_rows(additions, path, part, buckets)
        for name, table in (notes or {}).items():
            table.write.parquet(f"{path}/{name}/part={part}")
        if latest_version(spark, path) != built_on:
            raise OutdatedVersion(f"{change} was worked out from version {built_on}, which is no longer the latest")
        _commit(log, path)
    finally:
        timeline.unpersist()
        removals.unpersist()
    return True


def read_notes(spark: SparkSession, path: str, name: str, schema: str, changes: Column) -> DataFrame:
    """The tables ``name`` that were kept with the applied changes that ``changes`` selects from the version log."""
    parts = [row[0] for row in _log(spark, path).where(changes).select("part").distinct().collect()]
    return read_part_table(spark, path, name, parts, schema)
