"""Streaming jobs: page monitoring, exactly-once volume landing, reject counts and store upkeep.

Each job reads a landing table as a stream, runs until the available input is
processed (``availableNow``; a long-running deployment uses a processing-time
trigger instead) and returns its result as a batch DataFrame read from what it
wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from quire.operators import ingest, progress
from quire.operators import store as store_ops
from quire.plans.harvest import harvest_pages
from quire.plans.store_jobs import apply_command_log
from quire.schema import COPY_KEYS, TABLES
from quire.sources.store import apply_change, create_store, read_store
from quire.sources.tables import locate_table, path_exists


def stream_table(spark: SparkSession, root: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` as a file stream with its declared schema.

    A folder is watched for new files; a single ``<name>.parquet`` file is
    matched through a glob, since a file stream needs a folder or pattern.
    ``files_per_trigger`` caps the new files one micro-batch takes.
    """
    path, single_file = locate_table(spark, root, name)
    if single_file:
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


# Microseconds in one hour.
_HOUR_MICROS = 3_600_000_000


def utc_hour(c: str) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(F.col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS)))


def _run(writer: DataStreamWriter, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# Hash buckets of the request id under which landed pages are kept.
LANDING_BUCKETS = 64


def request_bucket(c: str = "request_id") -> Column:
    """The landing bucket of a request."""
    return F.pmod(F.xxhash64(F.col(c)), F.lit(LANDING_BUCKETS)).cast("int")


def _epoch_writer(path: str, bucket: Column | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``path/[bucket=<b>/]epoch=<id>``.

    The epoch partitions are overwritten dynamically, so a retried micro-batch
    replaces its own output instead of adding to it.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        columns = ["epoch"]
        if bucket is not None:
            rows = rows.withColumn("bucket", bucket)
            columns = ["bucket", "epoch"]
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*columns)
            .parquet(path)
        )

    return write


def _written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What the micro-batches wrote; no rows if there were none."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def page_status_hourly(spark: SparkSession, root: str, out: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages per UTC hour and status class, counting each distinct landed row once.

    The stream de-duplicates rows on their copy key and keeps a running count
    per (hour, status class, request); each micro-batch writes the counts it
    changed.  The hourly view sums the latest count of every request and
    counts the requests.
    """
    pages = stream_table(spark, root, "result_pages", files_per_trigger)
    status = F.col("status")
    status_class = (
        F.when((status >= 200) & (status <= 299), "2xx")
        .when((status >= 400) & (status <= 499), "4xx")
        .when((status >= 500) & (status <= 599), "5xx")
        .otherwise("other")
    )
    counts = (
        pages.dropDuplicates(COPY_KEYS["result_pages"])
        .groupBy(
            utc_hour("fetched_at").alias("window_start"),
            status_class.alias("status_class"),
            "request_id",
        )
        .agg(F.count(F.lit(1)).alias("pages"))
    )
    updates = f"{out}/updates"
    _run(counts.writeStream.outputMode("update").foreachBatch(_epoch_writer(updates)), f"{out}/checkpoint")
    latest = (
        _written(spark, updates, counts.schema)
        .groupBy("window_start", "status_class", "request_id")
        .agg(F.max("pages").alias("pages"))
    )
    return latest.groupBy("window_start", "status_class").agg(
        F.sum("pages").cast("bigint").alias("pages"),
        F.count(F.lit(1)).alias("requests"),
    )


def next_pages(spark: SparkSession, root: str, requests: DataFrame, out: str,
               files_per_trigger: int | None = None) -> DataFrame:
    """Which offset each harvest must ask for next, or that it is finished, while pages land.

    The stream keeps one narrow row of state per request and offset: how many distinct rows landed there and the earliest
    valid answer.  A micro-batch writes the offsets that it changed, so its work follows its new pages;
    reading the result plans each request over its latest rows.
    """
    pages = ingest.parse_pages(stream_table(spark, root, "result_pages", files_per_trigger))
    first = F.min(F.when(F.col("parsed"), F.struct("fetched_at", "n_items"))).alias("first")
    answers = pages.groupBy("request_id", "start_index").agg(F.count("*").alias("landed"), first)
    updates = f"{out}/updates"
    _run(answers.writeStream.outputMode("update").foreachBatch(_epoch_writer(updates)), f"{out}/checkpoint")
    latest = _written(spark, updates, answers.schema).groupBy("request_id", "start_index").agg(
        F.max("landed").alias("landed"), F.min("first").alias("first"))
    answered = latest.select("request_id", "start_index", "landed", F.col("first").isNotNull().alias("answered"), "first.*")
    attempts = F.when(F.col("answered"), 1)
    state = progress.next_pages(answered.withColumn("attempts", attempts).drop("answered"), requests)
    return state.select("request_id", "search_key", "pages", "items", "next_offset", "failed_tries")


def volume_dedupe(spark: SparkSession, root: str, out: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Decoded volume records landed once each, however often they are re-delivered."""
    records = stream_table(spark, root, "volume_records", files_per_trigger)
    landed = records.dropDuplicates(COPY_KEYS["volume_records"]).select(
        "request_id", "seq", "search_key", "id", "landed_at"
    )
    _run(landed.writeStream.format("parquet").option("path", f"{out}/volumes"), f"{out}/checkpoint")
    return spark.read.schema(landed.schema).parquet(f"{out}/volumes")


def reject_counts(spark: SparkSession, root: str, requests: DataFrame, out: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Rejected decoded volumes per trimmed term and reason, kept as running counts."""
    records = stream_table(spark, root, "volume_records", files_per_trigger)
    records = records.dropDuplicates(COPY_KEYS["volume_records"])
    _, rejects = ingest.split_volumes(ingest.decoded_volumes(records, requests))
    counts = rejects.groupBy("search_key", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    updates = f"{out}/updates"
    _run(counts.writeStream.outputMode("update").foreachBatch(_epoch_writer(updates)), f"{out}/checkpoint")
    written = _written(spark, updates, counts.schema)
    return written.groupBy("search_key", "reason").agg(F.max("rejected").alias("rejected"))


def store_commands(spark: SparkSession, root: str, books: DataFrame, book_batches: DataFrame,
                   out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Apply store commands to the store as they arrive, in issue order whatever the arrival order.

    Each micro-batch lands its commands (``out/commands/epoch=<id>``) and applies those that are new to the
    store.  Re-issued commands (same id) apply once, and a command that arrives late takes its place in the
    order: its collections are worked out anew (see ``apply_command_log``).  After the whole log has landed
    the store equals a batch replay of it.
    """
    store_path, landed_path = f"{out}/store", f"{out}/commands"
    create_store(spark, books, store_path)
    commands = stream_table(spark, root, "store_commands", files_per_trigger)
    land = _epoch_writer(landed_path)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        land(batch, epoch_id)
        apply_command_log(spark, store_path, _written(spark, landed_path, TABLES["store_commands"]), book_batches)

    _run(commands.writeStream.foreachBatch(apply), f"{out}/checkpoint")
    return read_store(spark, store_path)


def pages_to_store(spark: SparkSession, root: str, books: DataFrame, requests: DataFrame,
                   out: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Keep the store refreshed from result pages as they land.

    Each micro-batch first lands its pages (``out/pages/bucket=<b>/epoch=<id>``,
    bucketed by request).  The requests of every term it touched are then
    re-harvested from all pages landed for them so far (the bucket filter reads
    only their buckets), and each touched term's collection becomes its latest
    non-empty batch (by ``requested_at``, then id), or its starting rows if there is none.  After the last page has
    landed, in any order, the store equals a batch refresh over all pages.
    """
    store_path, landed_path = f"{out}/store", f"{out}/pages"
    create_store(spark, books, store_path)
    terms = ingest.clean_requests(requests).select("request_id", "search_key", "requested_at")
    pages = stream_table(spark, root, "result_pages", files_per_trigger)
    land = _epoch_writer(landed_path, request_bucket())

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        land(batch, epoch_id)
        touched = batch.select("request_id").distinct().join(terms, "request_id").select("search_key")
        related = terms.join(touched.distinct(), "search_key", "left_semi")
        # At most LANDING_BUCKETS small integers: prunes the landed pages to the related requests.
        buckets = [r[0] for r in related.select(request_bucket()).distinct().collect()]
        landed = (
            _written(spark, landed_path, T.StructType([*TABLES["result_pages"], T.StructField("bucket", T.IntegerType())]))
            .where(F.col("bucket").isin(buckets))
            .select(*TABLES["result_pages"].fieldNames())
            .join(related.select("request_id"), "request_id", "left_semi")
        )
        batches = harvest_pages(spark, requests, landed, f"{out}/harvest/epoch={epoch_id}")
        ordered = batches.join(related.select("request_id", "requested_at"), "request_id")
        # From the starting rows: a late page can empty a batch that was stored before.
        keys = related.select(F.col("search_key").alias("key")).distinct()
        content = store_ops.replace_with_last(
            store_ops.in_collections(books, keys), ordered, F.struct("requested_at", "request_id"))
        removals, additions = store_ops.content_change(keys, content)
        apply_change(spark, store_path, f"epoch-{epoch_id}", removals, additions)

    _run(pages.writeStream.foreachBatch(refresh), f"{out}/checkpoint")
    return read_store(spark, store_path)
