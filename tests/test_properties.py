"""Generated command logs and page landings against the sequential models."""

from __future__ import annotations

import datetime
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from quire.operators import ingest
from quire.schema import BOOK_COLUMNS, TABLES
from tests import harvest_model as model
from tests.helpers import bag

T0 = datetime.datetime(2026, 1, 5, tzinfo=datetime.timezone.utc)
KEYS = st.sampled_from(["a", " a", "a\t", "A", "b", "c", " "])


def _book(book_id: str, key: str) -> dict:
    row = {c: None for c in BOOK_COLUMNS}
    row.update(book_id=book_id, search_key=key, book_title=book_id)
    return row


@st.composite
def store_logs(draw):
    books = [_book(f"s{i}", draw(KEYS)) for i in range(draw(st.integers(0, 6)))]
    batches = []
    for b in range(draw(st.integers(0, 4))):
        key = draw(KEYS)
        for seq in range(draw(st.integers(0, 4))):
            row = _book(f"v{draw(st.integers(0, 3))}", key)
            row.update(batch_id=b, seq=seq, staged_at=T0 + datetime.timedelta(hours=b))
            batches.append(row)
            if draw(st.booleans()):
                batches.append(dict(row))
    commands = []
    for cid in range(draw(st.integers(0, 8))):
        action = draw(st.sampled_from(["replace", "append", "delete"]))
        command = {
            "command_id": cid, "action": action, "search_key": draw(KEYS),
            "batch_id": None if action == "delete" else draw(st.integers(0, 5)),
            "issued_at": T0 + datetime.timedelta(minutes=draw(st.integers(0, 5))),
        }
        commands.append(command)
        if draw(st.booleans()):
            commands.append(dict(command))
    return books, commands, batches


def _frame(spark, rows, name):
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in rows], schema)


@st.composite
def landings(draw):
    requests, pages = [], []
    for rid in range(1, draw(st.integers(1, 3)) + 1):
        requests.append({"request_id": rid, "search_key": draw(st.sampled_from(["t", " t ", "u"])),
                         "requested": float(draw(st.sampled_from([0, 10, 40, 41, 80, 95.5, 200]))),
                         "requested_at": T0})
        for page in range(draw(st.integers(0, 6))):
            for attempt in range(draw(st.integers(1, 3))):
                kind = draw(st.sampled_from(["full", "full", "short", "empty", "fail", "broken"]))
                n = {"full": 40, "short": draw(st.integers(1, 39)), "empty": 0}.get(kind, 0)
                items = [{"id": f"v{draw(st.integers(0, 60))}", "volumeInfo": {"title": "x", "readingModes": {}},
                          "saleInfo": {}} for _ in range(n)]
                body = json.dumps({"items": items} if kind != "empty" else {})
                status = 200
                if kind == "fail":
                    status, body = 503, None
                elif kind == "broken":
                    body = body[: max(1, len(body) // 2)]
                pages.append({"request_id": rid, "search_key": requests[-1]["search_key"],
                              "start_index": 40 * page, "status": status, "body": body,
                              "fetched_at": T0 + datetime.timedelta(seconds=10 * page + attempt)})
    return requests, pages


@settings(max_examples=12, deadline=None)
@given(landings())
def test_paging_plan_matches_loop(spark, monkeypatch_blocks, landing):
    requests, pages = landing
    req_df, page_df = _frame(spark, requests, "harvest_requests"), _frame(spark, pages, "result_pages")
    fetch_rows, cut_rows, volumes = model.replay(requests, pages)
    assert bag(ingest.cut_pages(page_df, req_df).collect()) == bag(cut_rows)
    assert bag(ingest.harvest_fetch_loop(page_df, req_df).collect()) == bag(fetch_rows)
    _, _, first = model.batches(volumes)
    assert bag(ingest.dedupe_batch(page_df, req_df).collect()) == bag(first)


ABSENT = object()


def _maybe(strategy):
    return st.one_of(st.just(ABSENT), st.none(), strategy)


TEXTS = st.sampled_from(["", "x", "Ærø, Jr.", "a,b", "NA", " y "])


@st.composite
def volumes(draw):
    def put(target, key, strategy):
        value = draw(_maybe(strategy))
        if value is not ABSENT:
            target[key] = value

    info, sale = {}, {}
    for key in ("title", "subtitle", "description", "language", "publisher", "publishedDate"):
        put(info, key, TEXTS)
    put(info, "authors", st.lists(TEXTS, max_size=3))
    put(info, "categories", st.lists(TEXTS, max_size=3))
    put(info, "industryIdentifiers", st.lists(st.fixed_dictionaries({"type": TEXTS}), max_size=2))
    put(info, "readingModes", st.fixed_dictionaries({}, optional={"text": st.booleans(), "image": st.booleans()}))
    put(info, "imageLinks", st.fixed_dictionaries({}, optional={"smallThumbnail": TEXTS, "thumbnail": TEXTS}))
    for key in ("pageCount", "ratingsCount"):
        put(info, key, st.integers(0, 5000))
    put(info, "averageRating", st.sampled_from([0.0, 1.5, 4.0, 5.0]))
    for key in ("country", "saleability", "buyLink"):
        put(sale, key, TEXTS)
    put(sale, "isEbook", st.booleans())
    for key in ("listPrice", "retailPrice"):
        put(sale, key, st.fixed_dictionaries({}, optional={"amount": st.sampled_from([0.0, 1.1, 9.99]),
                                                           "currencyCode": st.sampled_from(["USD", "INR"])}))
    volume = {}
    put(volume, "id", st.sampled_from(["v1", "v2", "v3"]))
    if draw(st.booleans()):
        volume["volumeInfo"] = info
    if draw(st.booleans()):
        volume["saleInfo"] = sale
    return volume


@settings(max_examples=10, deadline=None)
@given(st.lists(volumes(), min_size=1, max_size=12))
def test_flatten_matches_model(spark, items):
    body = json.dumps({"items": items})
    pages = [{"request_id": 1, "search_key": "k", "start_index": 0, "status": 200, "body": body, "fetched_at": T0}]
    requests = [{"request_id": 1, "search_key": " k ", "requested": 40.0, "requested_at": T0}]
    page_df, req_df = _frame(spark, pages, "result_pages"), _frame(spark, requests, "harvest_requests")
    _, _, kept = model.replay(requests, pages)
    flat, rejects, first = model.batches(kept)
    assert bag(ingest.validate_volumes(page_df, req_df).collect()) == bag(rejects)
    assert bag(ingest.flatten_volumes(page_df, req_df).collect()) == bag(flat)
    assert bag(ingest.dedupe_batch(page_df, req_df).collect()) == bag(first)
