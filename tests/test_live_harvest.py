"""The live paging source against a made-up in-process search service."""

from __future__ import annotations

import datetime
import json
import tempfile

import pytest

from quire.operators import ingest
from quire.plans.harvest import land_pages
from quire.schema import RESULT_PAGES
from quire.sources.harvest import harvest_term
from quire.sources.tables import read_table
from tests import harvest_model as model
from tests.helpers import bag


def _service(pages: list[dict]):
    """A stand-in service made up for the test: answers each (term, offset) from landed pages."""
    answers = {}
    distinct = {(p["request_id"], p["start_index"], p["fetched_at"]): p for p in pages}
    for p in sorted(distinct.values(), key=lambda p: p["fetched_at"]):
        answers.setdefault((p["search_key"].strip(model.WS), p["start_index"]), []).append(
            (p["status"], p["body"])
        )
    calls = {}

    def fetch(term, start, size):
        queue = answers.get((term, start), [])
        i = calls.get((term, start), 0)
        calls[(term, start)] = i + 1
        return queue[i] if i < len(queue) else (404, None)

    return fetch


def test_harvest_term_stops_and_retries():
    # Made-up service: a retryable failure, then a full page, then a short page.
    full = json.dumps({"items": [{"id": str(i)} for i in range(40)]})
    short = json.dumps({"items": [{"id": "x"}]})
    replies = {0: [(503, None), (200, full)], 40: [(200, short)]}
    seen = {}

    def fetch(term, start, size):
        n = seen.get(start, 0)
        seen[start] = n + 1
        return replies[start][n]

    landed = harvest_term(1, "t", 100.0, fetch, backoff_seconds=0)
    assert [(r["start_index"], r["status"]) for r in landed] == [(0, 503), (0, 200), (40, 200)]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_live_pages_feed_the_pipeline(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    requests = read_table(spark, root, "harvest_requests")
    raw_requests = model.rows_of(root, "harvest_requests")
    # One request per term, so the service's answer queues are not shared.
    first = {}
    for r in sorted(raw_requests, key=lambda r: r["request_id"]):
        first.setdefault(r["search_key"].strip(model.WS), r["request_id"])
    chosen = set(first.values())
    raw_pages = [p for p in model.rows_of(root, "result_pages") if p["request_id"] in chosen]
    subset = requests.where(requests.request_id.isin(sorted(chosen)))
    out = tempfile.mkdtemp(prefix="quire-live-")
    landed = land_pages(spark, subset, _service(raw_pages), out, max_attempts=100,
                        backoff_seconds=0, partitions=4)
    batches = ingest.dedupe_batch(landed, subset)
    _, _, volumes = model.replay([r for r in raw_requests if r["request_id"] in chosen], raw_pages)
    _, _, want = model.batches(volumes)
    assert bag(batches.collect()) == bag(want)


def test_a_failing_service_neither_stops_nor_loses_rows():
    # Made-up service: one full page, then no answer.
    full = json.dumps({"items": [{"id": str(i)} for i in range(40)]})

    def fetch(term, start, size):
        if start:
            raise ConnectionError
        return 200, full

    landed = harvest_term(1, "t", 100.0, fetch, max_attempts=2, backoff_seconds=0)
    assert [(r["start_index"], r["status"]) for r in landed] == [(0, 200), (40, 0), (40, 0)]


def test_unfinished_requests(spark):
    # Made-up pages: request 1 ends with a short page, request 2 with a failed one.
    day = datetime.datetime(2026, 1, 5)
    short = json.dumps({"items": [{"id": "x"}]})
    pages = [(1, "a", 0, 503, None, day), (1, "a", 0, 200, short, day + datetime.timedelta(1)),
             (2, "b", 0, 200, short, day), (2, "b", 40, 0, None, day)]
    found = ingest.unfinished_requests(spark.createDataFrame(pages, RESULT_PAGES))
    assert [r[0] for r in found.collect()] == [2]


@pytest.mark.parametrize("body, parsed", [
    ('{"items":[]}', True), (' {} \n', True), ('{"items":[]} xyz', False), ('{"items":[]}}', False),
    ('{"items":[]},{"a":1}', False), ("[]", False), ("null", False), ("", False), (None, False)])
def test_only_whole_json_objects_are_parsed(spark, body, parsed):
    page = spark.createDataFrame([(1, "a", 0, 200, body, datetime.datetime(2026, 1, 5))], RESULT_PAGES)
    assert ingest.parse_pages(page).first()["parsed"] is parsed


def test_coverage_accounts_for_every_requested_volume(spark, data_dir):
    root = f"{data_dir}/odd"
    pages, requests, records = (
        read_table(spark, root, name) for name in ("result_pages", "harvest_requests", "volume_records"))
    rows = ingest.harvest_coverage(pages, requests, records).collect()
    assert len(rows) == ingest.clean_requests(requests).count()
    for r in rows:
        losses = [r[f"lost_{k}"] for k in ("short", "failed", "limit", "rejects", "copies")]
        assert min(losses) >= 0 and r["requested"] == pytest.approx(r["in_batch"] + sum(losses))
        assert (r["main_loss"] is None) == (max(losses) == 0)
    in_batch = {r["request_id"]: r["in_batch"] for r in rows}
    batches = ingest.dedupe_batch(pages, requests).groupBy("request_id").count().collect()
    assert all(in_batch[r["request_id"]] == r["count"] for r in batches)
