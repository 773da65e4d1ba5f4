"""Streaming jobs against their batch equivalents, with re-delivered and late input."""

from __future__ import annotations

import datetime
import json
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from quire import streaming
from quire.operators import ingest
from quire.schema import BOOK_COLUMNS, TABLES
from quire.sources.tables import read_table
from tests.helpers import bag


def _land_in_parts(spark, source_root, name, target_root, parts=3, redeliver=True):
    """Copy a table into several files, the last one re-delivering some rows out of order."""
    df = read_table(spark, source_root, name)
    path = f"{target_root}/{name}.parquet"
    chunks = df.randomSplit([1.0] * parts, seed=7)
    for chunk in chunks:
        chunk.write.mode("append").parquet(path)
    if redeliver:
        df.sample(fraction=0.3, seed=3).orderBy(F.rand(5)).write.mode("append").parquet(path)
    return path


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    source = f"{data_dir}/odd"
    target = tempfile.mkdtemp(prefix="quire-stream-src-")
    for name in ("result_pages", "volume_records", "store_commands"):
        _land_in_parts(spark, source, name, target, redeliver=(name != "store_commands"))
    for name in ("books", "harvest_requests", "book_batches"):
        read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")
    return {"source": source, "root": target}


def test_volume_dedupe_lands_each_record_once(spark, landed):
    out = tempfile.mkdtemp(prefix="quire-stream-")
    got = streaming.volume_dedupe(spark, landed["root"], out)
    records = read_table(spark, landed["source"], "volume_records")
    assert got.count() == records.select("request_id", "seq").distinct().count()
    # Restart on the same folder: nothing new, nothing repeated.
    again = streaming.volume_dedupe(spark, landed["root"], out)
    assert again.count() == got.count()


def test_page_status_hourly_matches_batch(spark, landed):
    out = tempfile.mkdtemp(prefix="quire-stream-")
    got = streaming.page_status_hourly(spark, landed["root"], out)
    pages = read_table(spark, landed["source"], "result_pages").dropDuplicates(
        ["request_id", "start_index", "fetched_at"]
    )
    s = F.col("status")
    cls = (F.when((s >= 200) & (s < 300), "2xx").when((s >= 400) & (s < 500), "4xx")
           .when((s >= 500) & (s < 600), "5xx").otherwise("other"))
    want = pages.groupBy(F.date_trunc("hour", "fetched_at").alias("w"), cls.alias("c")).agg(
        F.count(F.lit(1)), F.count_distinct("request_id")
    )
    assert bag(got.collect()) == bag(want.collect())
    again = streaming.page_status_hourly(spark, landed["root"], out)
    assert bag(again.collect()) == bag(want.collect())


def test_reject_counts_match_batch(spark, landed):
    out = tempfile.mkdtemp(prefix="quire-stream-")
    requests = read_table(spark, landed["source"], "harvest_requests")
    got = streaming.reject_counts(spark, landed["root"], requests, out)
    records = read_table(spark, landed["source"], "volume_records")
    want = (
        ingest.volume_record_rejects(records, requests)
        .groupBy("search_key", "reason")
        .agg(F.count(F.lit(1)))
    )
    assert bag(got.collect()) == bag(want.collect())


def test_a_late_page_that_empties_a_batch_brings_the_starting_rows_back(spark, tmp_path):
    # Made-up pages: the second file holds an earlier answer without volumes.
    volume = {"id": "v1", "volumeInfo": {"title": "t", "readingModes": {"text": True}}, "saleInfo": {"country": "IN"}}
    day = datetime.datetime(2026, 1, 5)
    for hours, items in ((5, [volume]), (1, [])):
        row = (1, "k", 0, 200, json.dumps({"items": items}), day + datetime.timedelta(hours=hours))
        spark.createDataFrame([row], TABLES["result_pages"]).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/in/result_pages")
        time.sleep(1.1)
    books = spark.createDataFrame([("old", "k", *[None] * (len(BOOK_COLUMNS) - 2))], TABLES["books"])
    requests = spark.createDataFrame([(1, "k", 5.0, day)], TABLES["harvest_requests"])
    store = streaming.pages_to_store(spark, f"{tmp_path}/in", books, requests, f"{tmp_path}/out", files_per_trigger=1)
    assert [r["book_id"] for r in store.collect()] == ["old"]


def test_an_empty_stream_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], TABLES["result_pages"]).write.parquet(f"{tmp_path}/in/result_pages")
    assert streaming.page_status_hourly(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect() == []
