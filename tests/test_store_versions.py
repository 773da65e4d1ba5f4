"""The versioned store: every version readable, changes whole, no change undone by another."""

from __future__ import annotations

import datetime
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from quire.schema import BOOK_COLUMNS, TABLES
from quire.sources import store
from quire.sources.tables import read_table

DAY = datetime.datetime(2026, 1, 5)


@pytest.fixture()
def path():
    return tempfile.mkdtemp(prefix="quire-test-") + "/store"


def _books(spark, pairs):
    """Made-up stored rows from (book_id, search_key) pairs."""
    return spark.createDataFrame([(*p, *[None] * (len(BOOK_COLUMNS) - 2)) for p in pairs], TABLES["books"])


def _change(spark, keys, pairs):
    one = F.struct(F.lit(0).alias("step"))
    removals = spark.createDataFrame([(k,) for k in keys], "key string").withColumn("_pos", one)
    return removals, _books(spark, pairs).withColumn("_pos", one)


def _ids(df):
    return sorted(r["book_id"] for r in df.collect())


def test_versions_stay_readable_and_counts_are_kept(spark, path):
    store.create_store(spark, _books(spark, [("a1", "a"), ("a2", " a"), ("b1", "b")]), path)
    store.apply_change(spark, path, "one", *_change(spark, ["a"], [("a3", "a")]))
    store.apply_change(spark, path, "two", *_change(spark, [], [("a3", "a"), ("c1", "c")]))
    store.apply_change(spark, path, "three", *_change(spark, ["b", "none"], []))
    versions = [["a1", "a2", "b1"], ["a3", "b1"], ["a3", "a3", "b1", "c1"], ["a3", "a3", "c1"]]
    for compacted in (False, True):
        for version, want in enumerate(versions):
            assert _ids(store.read_store(spark, path, version)) == want
            counts = {r["key"]: r["rows"] for r in store.collection_rows(spark, path, version).collect()}
            assert counts == Counter(r["search_key"].strip() for r in store.read_store(spark, path, version).collect())
        log = store.store_versions(spark, path).orderBy("version").collect()
        assert [(r["rows_removed"], r["rows_added"], r["store_rows"], r["collections"]) for r in log] == [
            (0, 3, 3, 2), (2, 1, 2, 2), (0, 2, 4, 3), (1, 0, 3, 2)]
        store.compact_store(spark, path)
    # A change after compaction builds on what it wrote.
    store.apply_change(spark, path, "four", *_change(spark, ["a"], [("a9", "a")]))
    assert _ids(store.read_store(spark, path)) == ["a9", "c1"] and _ids(store.read_store(spark, path, 1)) == versions[1]


@pytest.mark.parametrize("stop_at", ["_write_rows", "latest_version", "_commit"])
def test_a_stopped_change_leaves_no_trace_and_undoes_nothing(spark, path, stop_at, monkeypatch):
    store.create_store(spark, _books(spark, [("a1", "a"), ("b1", "b")]), path)
    first, second = _change(spark, ["a"], [("a2", "a")]), _change(spark, ["b"], [("b2", "b")])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        def stop(*_):
            raise KeyboardInterrupt
        patch.setattr(store, stop_at, stop)
        store.apply_change(spark, path, "first", *first, built_on=0)
    assert _ids(store.read_store(spark, path)) == ["a1", "b1"]
    assert store.apply_change(spark, path, "second", *second)
    assert store.apply_change(spark, path, "first", *first)
    assert not store.apply_change(spark, path, "second", *second)
    assert _ids(store.read_store(spark, path)) == ["a2", "b2"]


def test_a_change_built_on_an_old_version_is_refused(spark, path):
    store.create_store(spark, _books(spark, [("a1", "a")]), path)
    store.apply_change(spark, path, "first", *_change(spark, ["a"], [("a2", "a")]))
    with pytest.raises(store.OutdatedVersion):
        store.apply_change(spark, path, "late", *_change(spark, ["a"], [("a3", "a")]), built_on=0)
    assert _ids(store.read_store(spark, path)) == ["a2"]


def test_a_change_without_effect_makes_no_version(spark, path):
    store.create_store(spark, _books(spark, [("a1", "a")]), path)
    assert store.apply_change(spark, path, "none", *_change(spark, ["x"], []))
    assert store.store_versions(spark, path).count() == 1
    store.apply_change(spark, path, "x", *_change(spark, [], [("x1", "x")]))
    # Applied once already, when there was nothing to delete.
    assert not store.apply_change(spark, path, "none", *_change(spark, ["x"], []))
    assert _ids(store.read_store(spark, path)) == ["a1", "x1"]
