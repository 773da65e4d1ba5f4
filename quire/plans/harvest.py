"""Harvest jobs: landed pages or decoded volumes to written batch tables, and store refreshes.

Every output is written once into a job folder and read back from there; a
step whose output already committed is skipped, so a job stopped part way is
resumed by running it again with the same folder, without duplicate output.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import ingest
from quire.operators.store import replace_change
from quire.sources.store import apply_change, create_store, is_complete, read_store


def write_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless a committed copy is there; return the written table."""
    schema = df.schema
    if not is_complete(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def harvest_pages(spark: SparkSession, requests: DataFrame, result_pages: DataFrame, out: str) -> DataFrame:
    """Landed pages to one flat, de-duplicated batch per request, written under ``out``.

    Writes ``rejected_requests`` (blank term or no count, with reason),
    ``unparsed_pages`` (status 200 whose body is not a JSON object),
    ``rejects`` (volumes missing a required field, with reason) and
    ``batches`` (request_id, seq and the 25 store columns).  Returns the batches.
    """
    _, rejected_requests = ingest.split_requests(requests)
    unparsed = ingest.parse_pages(result_pages).where((F.col("status") == 200) & ~F.col("parsed"))
    kept = ingest.within_limit(ingest.used_volumes(result_pages, requests))
    # The two small side outputs are independent jobs, submitted alongside the batch pipeline.
    with ThreadPoolExecutor(max_workers=2) as pool:
        side = [
            pool.submit(write_once, spark, rejected_requests, f"{out}/rejected_requests"),
            pool.submit(write_once, spark, unparsed.drop("n_items"), f"{out}/unparsed_pages"),
        ]
        # Rejects and batches both come from the kept volumes: decode the pages once.
        tagged = kept.withColumn("reason", ingest.reject_reason()).persist(StorageLevel.DISK_ONLY)
        try:
            valid, rejects = ingest.split_tagged(tagged)
            write_once(spark, rejects, f"{out}/rejects")
            batches = write_once(spark, ingest.first_copies(ingest.flatten(valid)), f"{out}/batches")
        finally:
            tagged.unpersist()
        for future in side:
            future.result()
    return batches


def harvest_volume_records(spark: SparkSession, requests: DataFrame, volume_records: DataFrame,
                           out: str) -> DataFrame:
    """Volumes landed already decoded to the same batches, written under ``out``.

    Writes ``rejects`` and ``batches`` as ``harvest_pages`` does; returns the batches.
    """
    valid, rejects = ingest.split_volumes(ingest.decoded_volumes(volume_records, requests))
    write_once(spark, rejects, f"{out}/rejects")
    return write_once(spark, ingest.first_copies(ingest.flatten(valid)), f"{out}/batches")


def refresh_store(spark: SparkSession, books: DataFrame, requests: DataFrame, result_pages: DataFrame,
                  out: str, change: str = "refresh") -> DataFrame:
    """Refresh a store from a harvest: each term's latest non-empty batch replaces its collection.

    The store lives at ``out/store`` and starts as a copy of ``books``; only rows of refreshed
    collections are written.
    Requests apply in ``requested_at`` order, then id.  Running the job again
    gives the same store.  ``change`` names the refresh: a later harvest with a new name refreshes the same
    store again.
    """
    batches = harvest_pages(spark, requests, result_pages, f"{out}/harvest/{change}")
    create_store(spark, books, f"{out}/store")
    ordered = batches.join(requests.select("request_id", "requested_at"), "request_id")
    removals, additions = replace_change(ordered, F.struct("requested_at", "request_id"))
    apply_change(spark, f"{out}/store", change, removals, additions)
    return read_store(spark, f"{out}/store")


def land_pages(spark: SparkSession, requests: DataFrame, fetch, out: str, **options) -> DataFrame:
    """Fetch every valid request's pages live and land them once under ``out/pages``.

    A live source is not repeatable (each evaluation asks the service again),
    so its pages are written once and every later step reads what landed.
    ``options`` go to ``quire.sources.harvest.fetch_pages``.
    """
    from quire.sources.harvest import fetch_pages

    return write_once(spark, fetch_pages(requests, fetch, **options), f"{out}/pages")
