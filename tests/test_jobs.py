"""Written jobs: the store layout, restarts and exactly-once application."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from quire.operators import ingest
from quire.plans import harvest
from quire.schema import BOOK_COLUMNS, TABLES
from quire.sources.store import create_store, read_store
from quire.sources.tables import read_table
from tests.helpers import bag


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="quire-test-")


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    root = f"{data_dir}/odd"
    return {name: read_table(spark, root, name) for name in
            ("books", "book_batches", "store_commands", "harvest_requests", "result_pages")}


def test_store_round_trips_awkward_keys(spark, out):
    keys = ["007", "c/d: e", "café", " padded ", "a=b", "x%y"]
    rows = [tuple([f"id{i}", k] + [None] * (len(BOOK_COLUMNS) - 2)) for i, k in enumerate(keys)]
    books = spark.createDataFrame(rows, TABLES["books"])
    create_store(spark, books, f"{out}/store")
    got = sorted(r["search_key"] for r in read_store(spark, f"{out}/store").collect())
    assert got == sorted(keys)


def test_harvest_job_rerun_writes_no_duplicates(spark, odd, out):
    one = harvest.harvest_pages(spark, odd["harvest_requests"], odd["result_pages"], out).count()
    two = harvest.harvest_pages(spark, odd["harvest_requests"], odd["result_pages"], out).count()
    assert one == two == ingest.dedupe_batch(odd["result_pages"], odd["harvest_requests"]).count()
    rejects = spark.read.parquet(f"{out}/rejects").count()
    assert rejects == ingest.validate_volumes(odd["result_pages"], odd["harvest_requests"]).count()


def test_dashboard_writes_every_answer(spark, odd, out):
    from quire.operators import analyses
    from quire.plans import dashboard

    summary = {r["analysis"]: r["rows"] for r in dashboard.write_dashboard(spark, odd["books"], out).collect()}
    assert set(summary) == {fn.__name__ for fn in analyses.ALL_ANALYSES}
    for fn in analyses.ALL_ANALYSES:
        written = spark.read.parquet(f"{out}/{fn.__name__}")
        assert bag(written.collect()) == bag(fn(odd["books"]).collect())
        assert summary[fn.__name__] == written.count()


def _files(spark, path: str) -> dict[str, set[str]]:
    """The store's data files by the search key that they hold."""
    rows = spark.read.parquet(f"{path}/rows").select("search_key", F.input_file_name().alias("file"))
    found: dict[str, set[str]] = {}
    for row in rows.distinct().collect():
        found.setdefault(row["search_key"], set()).add(row["file"])
    return found
