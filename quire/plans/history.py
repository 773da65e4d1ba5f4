"""Jobs over repeated harvests: monthly store runs, history, the current catalogue and publisher growth.

All take the batches of both landing routes, written once per job folder.  A job that was stopped goes on when it is
run again with the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import editions, history, progress, search
from quire.operators.ingest import page_answers
from quire.operators.store import collection_key, content_change, in_collections, repaired_rows
from quire.plans.harvest import write_once
from quire.sources.store import apply_change, create_store, is_applied, is_complete, latest_version, read_notes, read_store

RUN_REPORT = "search_key string, rows_before bigint, rows_after bigint, added bigint, removed bigint, kept bigint, run_month date"


def write_batches(spark: SparkSession, requests: DataFrame, result_pages: DataFrame, volume_records: DataFrame,
                  out: str) -> DataFrame:
    """The batch of every request, written under ``out/batches`` (see ``history.landed_batches``)."""
    return write_once(spark, history.landed_batches(result_pages, requests, volume_records), f"{out}/batches")


def monthly_store_runs(spark: SparkSession, books: DataFrame, batches: DataFrame, out: str) -> DataFrame:
    """Refresh one lasting store month by month; returns what each run changed in each collection.

    A run replaces each collection with the last non-empty batch of its month and keeps its report in the store,
    visible with the change itself.  So a finished month is never run again, whether the job was stopped
    or new months have come.
    """
    path = f"{out}/store"
    create_store(spark, books, path)
    months = sorted(row[0] for row in batches.select(history.month_of()).distinct().collect())
    for month in months:
        if is_applied(spark, path, f"month-{month}"):
            continue
        version = latest_version(spark, path)
        last = history.last_batches(batches.where(history.month_of() == F.lit(month)))
        removals, additions = content_change(last.select(F.col("search_key").alias("key")), batches.join(
            last.select("request_id"), "request_id", "left_semi"))
        stored = in_collections(read_store(spark, path, version), removals)
        report = history.run_report(stored, additions).withColumn("run_month", F.lit(month))
        apply_change(spark, path, f"month-{month}", removals, additions, version, notes={"reports": report})
    return read_notes(spark, path, "reports", RUN_REPORT, F.col("change").startswith("month-")).select(
        "run_month", "search_key", "rows_before", "rows_after", "added", "removed", "kept")


def update_stored_volumes(spark: SparkSession, books: DataFrame, batches: DataFrame, out: str,
                          change: str = "update") -> DataFrame:
    """Every stored copy of a harvested volume takes its latest record; only collections that hold one are written."""
    path = f"{out}/store"
    create_store(spark, books, path)
    version = latest_version(spark, path)
    if not is_applied(spark, path, change):
        stored = read_store(spark, path, version)
        harvested = batches.select("book_id").distinct()
        keys = stored.join(harvested, "book_id", "left_semi").select(F.col("search_key").alias("stored_key"))
        keys = keys.select(collection_key("stored_key").alias("key")).distinct()
        removals, additions = content_change(keys, history.updated_books(in_collections(stored, keys), batches))
        apply_change(spark, path, change, removals, additions, version)
    return read_store(spark, path)


def record_history(spark: SparkSession, batches: DataFrame, out: str, harvest: str = "all") -> DataFrame:
    """Take a harvest's batches into the written history of stays and return it.

    Harvests must come in order of time.  ``harvest`` names one: its history lies at ``out/history/harvest=<name>``, and ``out/latest``
    lists those taken in so far, so that each counts once.
    """
    taken, schema = f"{out}/taken", "place bigint, harvest string"
    done = {r["harvest"]: r["place"] for r in spark.read.schema(schema).parquet(taken).collect()} if is_complete(
        spark, taken) else {}
    last = max(done, key=done.get, default=None)
    if harvest not in done:
        earlier = None if last is None else spark.read.schema(history.HISTORY).parquet(f"{out}/history/harvest={last}")
        write_once(spark, history.collection_history(batches, earlier), f"{out}/history/harvest={harvest}")
        entry = spark.range(1).select(F.lit(len(done)).cast("bigint").alias("place"), F.lit(harvest).alias("harvest"))
        entry.write.mode("append").parquet(taken)
        last = harvest
    return spark.read.schema(history.HISTORY).parquet(f"{out}/history/harvest={last}")


def publisher_growth(spark: SparkSession, batches: DataFrame, out: str) -> DataFrame:
    """Estimated volumes and authors of every publisher, month by month, from sketches kept per month.

    Months whose sketches are written are not read again; a new month adds a folder of its own.
    """
    months = sorted(row[0] for row in batches.select(history.month_of()).distinct().collect())
    kept = [write_once(spark, history.publisher_sketches(batches.where(history.month_of() == F.lit(month))),
                       f"{out}/sketches/{month}") for month in months]
    sketches = kept[0] if kept else history.publisher_sketches(batches)
    for more in kept[1:]:
        sketches = sketches.unionByName(more)
    return history.publisher_growth(sketches)


def resumable_harvest(spark: SparkSession, requests: DataFrame, result_pages: DataFrame, out: str) -> DataFrame:
    """Harvest in runs that end at each failure; returns every request's runs.

    Writes the pages got in every run (``out/pages``: request_id, run, start_index, n_items) and the requests
    that stayed cut short, with the offset to go on from (``out/cut_short``).
    """
    asks = write_once(spark, progress.harvest_asks(result_pages, requests), f"{out}/asks")
    write_once(spark, asks.where(F.col("n_items").isNotNull()), f"{out}/pages")
    state = progress.next_pages(page_answers(result_pages), requests)
    write_once(spark, state.where(F.col("next_offset").isNotNull()), f"{out}/cut_short")
    return progress.harvest_runs(asks)


def repair_store(spark: SparkSession, books: DataFrame, out: str, change: str = "repair") -> DataFrame:
    """The store with trimmed keys, no blank ones, and one row per collection and volume.

    Rows taken out are written to ``out/set_aside`` with the reason and their number.  Only
    collections with such rows or padded keys are written anew.
    """
    path = f"{out}/store"
    create_store(spark, books, path)
    version = latest_version(spark, path)
    if not is_applied(spark, path, change):
        kept, aside = repaired_rows(read_store(spark, path, version))
        aside = write_once(spark, aside, f"{out}/set_aside")
        padded = read_store(spark, path, version).where(F.col("search_key") != collection_key())
        keys = aside.select(collection_key().alias("key")).unionByName(padded.select(collection_key().alias("key"))).distinct()
        apply_change(spark, path, change, *content_change(keys, in_collections(kept, keys)), version)
    return read_store(spark, path)


def search_catalogue(spark: SparkSession, requests: DataFrame, batches: DataFrame, out: str) -> DataFrame:
    """Every request's best matches among the volumes harvested so far; the catalogue is written to ``out/catalogue``."""
    catalogue = write_once(spark, history.unified_catalogue(batches), f"{out}/catalogue")
    return search.search_catalogue(catalogue, requests)


def group_editions(spark: SparkSession, catalogue: DataFrame, out: str) -> DataFrame:
    """Group the volumes of the catalogue by work; ``work_id`` is the work's smallest ``book_id``.

    Works are joined in rounds until none changes.  Each round is a written table, so a stopped job goes on with it.
    """
    keys = write_once(spark, editions.edition_keys(catalogue), f"{out}/edition-keys")
    works, done = write_once(spark, editions.first_works(keys), f"{out}/works-0"), 0
    while not works.where("moved").isEmpty():
        done += 1
        works = write_once(spark, editions.joined_works(keys, works), f"{out}/works-{done}")
    return editions.with_works(catalogue, works)
