"""Ingest operators against a literal replay of the harvest loop."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from quire.operators import ingest
from quire.sources.tables import read_table
from tests import harvest_model as model
from tests.helpers import bag

SETS = ["odd", "sf0.01", "sf0.1"]


@pytest.fixture(scope="module", params=SETS)
def landed(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    requests = model.rows_of(root, "harvest_requests")
    pages = model.rows_of(root, "result_pages")
    fetch_rows, cut_rows, volumes = model.replay(requests, pages)
    return {
        "root": root,
        "requests": read_table(spark, root, "harvest_requests"),
        "pages": read_table(spark, root, "result_pages"),
        "fetch_rows": fetch_rows,
        "cut_rows": cut_rows,
        "volumes": volumes,
        "raw_requests": requests,
        "raw_pages": pages,
    }


def test_clean_requests(landed):
    got = ingest.clean_requests(landed["requests"]).select(
        "request_id", "search_key", "requested", "item_limit"
    )
    want = [
        (r["request_id"], r["search_key"], r["requested"], r["item_limit"])
        for r in model.clean_requests(landed["raw_requests"]).values()
    ]
    assert bag(got.collect()) == bag(want)


def test_parse_pages_counts_items(landed):
    got = ingest.parse_pages(landed["pages"]).select(
        "request_id", "start_index", "fetched_at", "parsed", "n_items"
    )
    distinct = {(p["request_id"], p["start_index"], p["fetched_at"]): p for p in landed["raw_pages"]}
    want = []
    for (rid, start, at), row in distinct.items():
        body = model.decode(row)
        n = None if body is None else len(body.get("items") or [])
        want.append((rid, start, at, body is not None, n))
    assert bag(got.collect()) == bag(want)


def test_cut_pages(landed):
    got = ingest.cut_pages(landed["pages"], landed["requests"])
    assert bag(got.collect()) == bag(landed["cut_rows"])


def test_fetch_loop(landed):
    got = ingest.harvest_fetch_loop(landed["pages"], landed["requests"])
    assert bag(got.collect()) == bag(landed["fetch_rows"])


def test_limit_per_request(landed):
    got = ingest.limit_per_request(landed["pages"], landed["requests"])
    want = [
        (rid, key, seq, item.get("id"), (item.get("volumeInfo") or {}).get("title"))
        for rid, key, seq, item in landed["volumes"]
    ]
    assert bag(got.collect()) == bag(want)


def test_validate_and_flatten(landed):
    flat, rejects, first = model.batches(landed["volumes"])
    assert bag(ingest.validate_volumes(landed["pages"], landed["requests"]).collect()) == bag(rejects)
    assert bag(ingest.flatten_volumes(landed["pages"], landed["requests"]).collect()) == bag(flat)
    assert bag(ingest.dedupe_batch(landed["pages"], landed["requests"]).collect()) == bag(first)


def test_dedupe_keeps_one_row_per_request_and_volume(landed):
    out = ingest.dedupe_batch(landed["pages"], landed["requests"])
    assert out.count() == out.select("request_id", "book_id").distinct().count()


def _volume_json(**fields):
    base = {"id": "v1", "volumeInfo": {"title": "T", "readingModes": {}}, "saleInfo": {}}
    for path, value in fields.items():
        target = base
        *parents, leaf = path.split("__")
        for p in parents:
            target = target[p]
        target[leaf] = value
    return base


FLATTEN_CASES = [
    ({}, {"book_authors": "", "categories": "NA", "publisher": "NA", "publish_year": "NA",
          "pageCount": 0, "averageRating": 0.0, "isEbook": None, "text_readingModes": None}),
    ({"volumeInfo__authors": ["Gus, Jr.", "Hal"]}, {"book_authors": "Gus, Jr.,Hal"}),
    ({"volumeInfo__categories": ["Art", "Sci"]}, {"categories": "Art, Sci"}),
    ({"volumeInfo__categories": []}, {"categories": ""}),
    ({"volumeInfo__industryIdentifiers": []}, {"industryIdentifiers": "NA"}),
    ({"volumeInfo__industryIdentifiers": [{"type": "ISBN_10", "identifier": "1"}, {"type": "ISBN_13"}]},
     {"industryIdentifiers": "ISBN_10"}),
    ({"volumeInfo__imageLinks": {"thumbnail": "t"}}, {"imageLinks": "t"}),
    ({"volumeInfo__imageLinks": {"thumbnail": "t", "smallThumbnail": "s"}}, {"imageLinks": "s"}),
    ({"saleInfo__listPrice": {"amount": 5}},
     {"amount_listPrice": 5.0, "currencyCode_listPrice": "NA", "amount_retailPrice": 0.0}),
    ({"volumeInfo__subtitle": None}, {"book_subtitle": "NA"}),
]


@pytest.mark.parametrize("fields,expected", FLATTEN_CASES)
def test_flatten_defaults(spark, fields, expected):
    body = json.dumps({"items": [_volume_json(**fields)]})
    pages = spark.createDataFrame(
        [(1, "k", 0, 200, body, "2026-01-01 00:00:00")],
        "request_id bigint, search_key string, start_index int, status int, body string, fetched_at string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    requests = spark.createDataFrame(
        [(1, " k ", 10.0)], "request_id bigint, search_key string, requested double"
    ).withColumn("requested_at", F.current_timestamp())
    row = ingest.flatten_volumes(pages, requests).collect()[0].asDict()
    assert row["search_key"] == "k"
    for name, value in expected.items():
        assert row[name] == value, name


@pytest.mark.parametrize("missing", ["id", "volumeInfo", "volumeInfo__title",
                                     "volumeInfo__readingModes", "saleInfo"])
def test_missing_field_gives_one_reject(spark, missing):
    volume = _volume_json()
    *parents, leaf = missing.split("__")
    target = volume
    for p in parents:
        target = target[p]
    del target[leaf]
    pages = spark.createDataFrame(
        [(1, "k", 0, 200, json.dumps({"items": [volume]}))],
        "request_id bigint, search_key string, start_index int, status int, body string",
    ).withColumn("fetched_at", F.current_timestamp())
    requests = spark.createDataFrame(
        [(1, "k", 5.0)], "request_id bigint, search_key string, requested double"
    ).withColumn("requested_at", F.current_timestamp())
    assert ingest.flatten_volumes(pages, requests).count() == 0
    rejects = ingest.validate_volumes(pages, requests).collect()
    assert len(rejects) == 1
    assert rejects[0]["reason"] == model.reason(volume)


PAGING_CASES = [
    ([40, 40, 40], 50, 50),
    ([40, 39, 40], 120, 79),
    ([40, 0, 40], 120, 40),
    ([40, None, 40], 120, 40),
    ([0], 10, 0),
]


@pytest.mark.parametrize("sizes,requested,kept", PAGING_CASES)
def test_paging_stops(spark, sizes, requested, kept):
    rows = []
    for i, size in enumerate(sizes):
        if size is None:
            rows.append((1, "k", 40 * i, 503, None))
            continue
        items = [{"id": f"v{40 * i + j}", "volumeInfo": {"title": "t", "readingModes": {}},
                  "saleInfo": {}} for j in range(size)]
        rows.append((1, "k", 40 * i, 200, json.dumps({"items": items} if size else {})))
    pages = spark.createDataFrame(
        rows, "request_id bigint, search_key string, start_index int, status int, body string"
    ).withColumn("fetched_at", F.current_timestamp())
    requests = spark.createDataFrame(
        [(1, "k", float(requested))], "request_id bigint, search_key string, requested double"
    ).withColumn("requested_at", F.current_timestamp())
    assert ingest.limit_per_request(pages, requests).count() == kept


def test_explode_volumes(landed):
    items = model.replay_all_items(landed["raw_requests"], landed["raw_pages"])
    want = [(rid, key, seq, it.get("id"), (it.get("volumeInfo") or {}).get("title"))
            for rid, key, seq, it in items]
    got = ingest.explode_volumes(landed["pages"], landed["requests"])
    assert bag(got.collect()) == bag(want)


def test_harvest_report(landed):
    flat, rejects, first = model.batches(landed["volumes"])
    distinct = {(p["request_id"], p["start_index"], p["fetched_at"]) for p in landed["raw_pages"]}
    keys = {r["request_id"]: r["search_key"].strip(model.WS) for r in landed["raw_requests"]}
    want = []
    for rid in {k[0] for k in distinct}:
        cut = [c for c in landed["cut_rows"] if c[0] == rid]
        kept = [v for v in landed["volumes"] if v[0] == rid]
        rej = [r for r in rejects if r[0] == rid]
        out = [f for f in first if f[0] == rid]
        dropped = len(kept) - len(rej) - len(out)
        want.append((rid, keys.get(rid), sum(1 for k in distinct if k[0] == rid), len(cut),
                     sum(c[3] for c in cut), len(kept), len(rej), dropped, len(out)))
    got = ingest.harvest_report(landed["pages"], landed["requests"])
    assert bag(got.collect()) == bag(want)


def test_decoded_route_and_reject_summary(spark, landed):
    records = read_table(spark, landed["root"], "volume_records")
    kept = model.decoded_route(landed["raw_requests"], model.rows_of(landed["root"], "volume_records"))
    _, rejects, first = model.batches(kept)
    got = ingest.flatten_volume_records(records, landed["requests"])
    assert bag(got.collect()) == bag(first)
    _, page_rejects, _ = model.batches(landed["volumes"])
    counts = {}
    for r in page_rejects + rejects:
        counts[(r[1], r[4])] = counts.get((r[1], r[4]), 0) + 1
    summary = ingest.reject_reason_summary(landed["pages"], landed["requests"], records)
    assert bag(summary.collect()) == bag((k[0], k[1], n) for k, n in counts.items())


def test_rejected_requests_have_reasons(spark):
    # Made-up requests covering each rejection reason.
    requests = spark.createDataFrame(
        [(1, " \t", 5.0), (2, "art", 0.0), (3, "  ", -1.0), (4, " Art\n", 37.9), (5, "x", 0.5)],
        "request_id bigint, search_key string, requested double",
    ).withColumn("requested_at", F.current_timestamp())
    clean, rejected = ingest.split_requests(requests)
    assert {r["request_id"]: r["reason"] for r in rejected.collect()} == {
        1: "blank_key", 2: "no_count", 3: "blank_key"}
    assert {r["request_id"]: (r["search_key"], r["item_limit"]) for r in clean.collect()} == {
        4: ("Art", 37), 5: ("x", 0)}


def test_paging_scan_across_blocks(landed, monkeypatch):
    """Tiny scan blocks, so a request's running count crosses many block boundaries."""
    monkeypatch.setattr(ingest, "SCAN_BLOCK_PAGES", 2)
    got = ingest.cut_pages(landed["pages"], landed["requests"])
    assert bag(got.collect()) == bag(landed["cut_rows"])
    loop = ingest.harvest_fetch_loop(landed["pages"], landed["requests"])
    assert bag(loop.collect()) == bag(landed["fetch_rows"])


def test_flatten_can_keep_lists(spark):
    body = json.dumps({"items": [_volume_json(volumeInfo__authors=["Gus, Jr.", "Hal"],
                                              volumeInfo__categories=["Art"])]})
    pages = spark.createDataFrame(
        [(1, "k", 0, 200, body)],
        "request_id bigint, search_key string, start_index int, status int, body string",
    ).withColumn("fetched_at", F.current_timestamp())
    requests = spark.createDataFrame(
        [(1, "k", 5.0)], "request_id bigint, search_key string, requested double"
    ).withColumn("requested_at", F.current_timestamp())
    volumes = ingest.within_limit(ingest.used_volumes(pages, requests))
    row = ingest.flatten(volumes, keep_arrays=True).collect()[0]
    assert row["authors_list"] == ["Gus, Jr.", "Hal"] and row["book_authors"] == "Gus, Jr.,Hal"
    assert row["categories_list"] == ["Art"]


def test_collection_freshness(spark, landed):
    from collections import Counter

    books_raw = model.rows_of(landed["root"], "books")
    clean = model.clean_requests(landed["raw_requests"])
    _, _, first = model.batches(landed["volumes"])
    per_request = {}
    for row in first:
        per_request.setdefault(row[0], []).append(row[2])
    want = []
    for term in {r["search_key"] for r in clean.values()}:
        reqs = [r for r in clean.values() if r["search_key"] == term]
        filled = [r for r in reqs if per_request.get(r["request_id"])]
        last = max(filled, key=lambda r: (r["requested_at"], r["request_id"])) if filled else None
        batch = Counter(per_request[last["request_id"]]) if last else Counter()
        stored = Counter(b["book_id"] for b in books_raw if b["search_key"].strip(model.WS) == term)
        want.append((term, len(reqs), max(r["requested_at"] for r in reqs),
                     last["request_id"] if last else None, sum(batch.values()), sum(stored.values()),
                     last is not None and batch == stored))
    books = read_table(spark, landed["root"], "books")
    got = ingest.collection_freshness(landed["pages"], landed["requests"], books)
    assert bag(got.collect()) == bag(want)
