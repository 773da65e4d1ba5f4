"""Jobs over repeated harvests against step-by-step Python versions on the tables with odd rows."""

from __future__ import annotations

import datetime
import json
import math
import random
import tempfile
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quire import streaming
from quire.functions.columns import fold_one
from quire.operators import history as ops
from quire.operators import ingest, progress, search
from quire.plans import history
from quire.schema import BOOK_COLUMNS, TABLES
from quire.sources import store
from quire.sources.tables import read_table
from tests import harvest_model as model
from tests.helpers import bag

STEP = datetime.timedelta(days=1)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def tables(spark, root):
    return {name: read_table(spark, root, name) for name in ("books", "harvest_requests", "result_pages", "volume_records")}


@pytest.fixture(scope="module")
def batches(spark, tables):
    return history.write_batches(spark, tables["harvest_requests"], tables["result_pages"], tables["volume_records"],
                                 tempfile.mkdtemp(prefix="quire-test-"))


@pytest.fixture(scope="module")
def replay(batches):
    """Batches in order of time: (request_id, time, term, rows)."""
    found = defaultdict(list)
    for r in batches.collect():
        found[r["requested_at"], r["request_id"], r["search_key"]].append(r)
    return [(request, at, term, rows) for (at, request, term), rows in sorted(found.items())]


def test_batches_of_both_routes(tables, batches):
    pages, requests, records = (tables[n] for n in ("result_pages", "harvest_requests", "volume_records"))
    landed = {r[0] for r in pages.select("request_id").distinct().collect()}
    want = bag(ingest.dedupe_batch(pages, requests).collect())
    want += [r for r in bag(ingest.flatten_volume_records(records, requests).collect()) if r[0] not in landed]
    assert bag(batches.select("request_id", "seq", *BOOK_COLUMNS).collect()) == sorted(want, key=repr)


def test_monthly_runs_change_one_store(spark, tables, batches, replay, monkeypatch):
    out = tempfile.mkdtemp(prefix="quire-test-")
    # Stop in the third month, then run again.
    real, seen = history.apply_change, []

    def stops_once(spark, path, change, *rest, **more):
        if len(seen) == 2:
            seen.append("stopped")
            raise KeyboardInterrupt
        seen.append(change)
        return real(spark, path, change, *rest, **more)

    monkeypatch.setattr(history, "apply_change", stops_once)
    with pytest.raises(KeyboardInterrupt):
        history.monthly_store_runs(spark, tables["books"], batches, out)
    found = bag(history.monthly_store_runs(spark, tables["books"], batches, out).collect())
    assert len(seen) == len(set(seen)) > 3
    stored = defaultdict(list)
    for r in tables["books"].collect():
        stored[r["search_key"].strip(model.WS)].append(r["book_id"])
    want = []
    for month in sorted({at.strftime("%Y-%m") for _, at, *_ in replay}):
        last = {term: [r["book_id"] for r in rows] for _, at, term, rows in replay if at.strftime("%Y-%m") == month}
        for term, new in last.items():
            old, stored[term] = stored[term], new
            first = datetime.date.fromisoformat(f"{month}-01")
            want.append((first, term, len(old), len(new), len({*new} - {*old}), len({*old} - {*new}), len({*new} & {*old})))
    assert found == bag(want)
    final = Counter(r["search_key"].strip(model.WS) for r in store.read_store(spark, f"{out}/store").collect())
    assert final == {term: len(ids) for term, ids in stored.items()}
    versions = store.latest_version(spark, f"{out}/store")
    assert bag(history.monthly_store_runs(spark, tables["books"], batches, out).collect()) == found
    assert store.latest_version(spark, f"{out}/store") == versions


def _stays(replay):
    held, want = defaultdict(dict), []
    for request, at, term, rows in replay:
        ids = {r["book_id"] for r in rows}
        for book in set(held[term]) - ids:
            first, since, n = held[term].pop(book)
            want.append((term, book, first, since, at, n))
        for book in ids:
            first, since, n = held[term].get(book, (request, at, 0))
            held[term][book] = (first, since, n + 1)
    return want + [(t, b, first, since, None, n) for t, own in held.items() for b, (first, since, n) in own.items()]


def test_history_in_one_pass_and_harvest_by_harvest(spark, batches, replay):
    want = bag(_stays(replay))
    assert bag(ops.collection_history(batches).collect()) == want
    out = tempfile.mkdtemp(prefix="quire-test-")
    times = [at for _, at, *_ in replay]
    cuts = [times[0], times[len(times) // 3], times[len(times) // 2], times[-1] + STEP]
    for _ in range(2):
        for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
            part = batches.where((F.col("requested_at") >= low) & (F.col("requested_at") < high))
            found = history.record_history(spark, part, out, f"part{i}")
    assert bag(found.collect()) == want


def test_price_changes(batches, replay):
    last, want = {}, []
    for request, at, _, rows in replay:
        for r in rows:
            price, currency = r["amount_retailPrice"], r["currencyCode_retailPrice"]
            if not price or price <= 0 or currency in (None, "NA"):
                continue
            old = last.get((r["book_id"], currency))
            last[r["book_id"], currency] = price
            if old is not None and old != price:
                want.append((r["book_id"], currency, request, r["book_title"], at, old, price, 100 * (price - old) / old))
    assert want and bag(ops.price_changes(batches).collect()) == bag(want)


def test_unified_catalogue_and_updated_store(spark, tables, batches, replay):
    latest, terms, times = {}, defaultdict(set), defaultdict(list)
    for _, at, term, rows in replay:
        for r in rows:
            latest[r["book_id"]] = r
            terms[r["book_id"]].add(term)
            times[r["book_id"]].append(at)
    found = {r["book_id"]: r for r in ops.unified_catalogue(batches).collect()}
    assert found.keys() == latest.keys() and any("," in name for r in found.values() for name in r["authors"])
    for book, r in found.items():
        row = latest[book]
        assert (r["authors"], r["categories"]) == (row["authors_list"] or [], row["categories_list"] or [])
        assert r["search_keys"] == sorted(terms[book], key=str.encode)
        assert (r["harvests"], r["first_seen"], r["last_seen"]) == (len(times[book]), min(times[book]), max(times[book]))
        assert all(r[c] == row[c] for c in BOOK_COLUMNS if c not in ("search_key", "book_authors", "categories"))
    out = tempfile.mkdtemp(prefix="quire-test-")
    want = []
    for r in tables["books"].collect():
        new = latest.get(r["book_id"], r)
        want.append(tuple(r[c] if c == "search_key" else new[c] for c in BOOK_COLUMNS))
    for _ in range(2):
        assert bag(history.update_stored_volumes(spark, tables["books"], batches, out).collect()) == bag(want)


def _same_work(rows):
    """Volumes by work, found by comparing all pairs until nothing changes."""
    keys = {r["book_id"]: {(fold_one(r["book_title"]), fold_one(a)) for a in r["authors"] if r["book_title"] and a} for r in rows}
    keys = {book: {k for k in own if all(part.strip() for part in k)} for book, own in keys.items()}
    work, moved = {book: book for book in keys}, True
    while moved:
        moved = False
        lowest = {}
        for book, own in keys.items():
            for k in own:
                lowest[k] = min(lowest.get(k, work[book]), work[book])
        for book, own in keys.items():
            low = min([work[book], *(lowest[k] for k in own)])
            moved, work[book] = moved or low != work[book], low
    return work


def test_group_editions(spark, batches):
    columns = ["book_id", "book_title", "authors", "isEbook", "amount_retailPrice", "currencyCode_retailPrice"]
    # Made-up volumes: a chain of shared authors, other case and accents, blanks, nulls and one very common pair.
    made_up = [(f"c{i:02}", " Émile", [f"a{i}", f"A{i + 1} "], True, 1.0, "EUR") for i in range(20)] + [
        (f"h{i:03}", "Hot", ["One", None], None, None, None) for i in range(200)] + [
        ("x1", "emile", ["a7"], False, 2.0, "EUR"), ("x2", "Emile", ["z"], False, 2.0, "EUR"), ("x3", "", ["a7"], None, 0.0, "NA"),
        ("x4", "", ["a7"], None, 0.0, "NA"), ("x5", None, [" "], None, 0.0, "NA"), ("x6", "T", [" "], None, 0.0, "NA"),
        ("x7", "T", [" "], None, 0.0, "NA"), ("x8", "T", [], None, 0.0, "NA")]
    small = spark.createDataFrame(made_up, "book_id string, book_title string, authors array<string>, isEbook boolean, "
                                           "amount_retailPrice double, currencyCode_retailPrice string")
    for catalogue in (small, small.limit(0), ops.unified_catalogue(batches).select(*columns)):
        rows = catalogue.collect()
        work = _same_work(rows)
        editions = Counter(work.values())
        out = tempfile.mkdtemp(prefix="quire-test-")
        want = [(r["book_id"], work[r["book_id"]], editions[work[r["book_id"]]], r["book_title"], *r[3:]) for r in rows]
        assert bag(history.group_editions(spark, catalogue, out).collect()) == bag(want)
    sizes = Counter(_same_work(small.collect()).values())
    assert (sizes["c00"], sizes["h000"], sizes["x7"]) == (21, 200, 1)


def test_publisher_growth_reads_each_month_once(spark, batches, replay):
    out = tempfile.mkdtemp(prefix="quire-test-")
    half = replay[len(replay) // 2][1].replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    early = {tuple(r) for r in history.publisher_growth(spark, batches.where(F.col("requested_at") < half), out).collect()}
    found = {tuple(r) for r in history.publisher_growth(spark, batches, out).collect()}
    assert early and early < found
    books, authors, want = defaultdict(set), defaultdict(set), {}
    for _, at, _, rows in replay:
        for r in rows:
            books[r["publisher"]].add(r["book_id"])
            authors[r["publisher"]] |= {a.strip() for a in r["book_authors"].split(",") if a.strip()}
            want[at.date().replace(day=1), r["publisher"]] = (len(books[r["publisher"]]), len(authors[r["publisher"]]))
    assert {r[:2] for r in found} == want.keys()
    for month, publisher, *estimates in found:
        for estimate, exact in zip(estimates, want[month, publisher]):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def _failing_pages(spark):
    """Made-up pages of a service that often fails, with repeated rows, missing offsets and useless late answers."""
    rng = random.Random(3)
    start, rows = datetime.datetime(2026, 1, 5), []
    for request in range(40):
        for offset in range(0, 40 * rng.randint(1, 9), 40):
            for attempt in range(rng.choice([0, 2, 3, 4, 5, 5, 5])):
                n = rng.choice([40] * 4 + [None] * 5 + [7])
                body = None if n is None else json.dumps({"items": [{"id": str(i)} for i in range(n)]})
                rows.append((request, "t", offset, 200 if n else 503, body, start + attempt * STEP))
    requests = [(request, " t", float(rng.choice([1, 80, 90.5, 1000])), start) for request in range(45)]
    return {"result_pages": spark.createDataFrame(rows + rows[::5], TABLES["result_pages"]),
            "harvest_requests": spark.createDataFrame(requests, TABLES["harvest_requests"])}


def _runs(tables):
    """Ask the stand-in service run by run."""
    answers = defaultdict(list)
    parsed = {tuple(r[c] for c in ("request_id", "start_index", "fetched_at")): r
              for r in ingest.parse_pages(tables["result_pages"]).collect()}
    for (request, offset, _), r in sorted(parsed.items()):
        answers[request, offset].append(r["n_items"] if r["parsed"] else None)
    landed, runs = {request for request, _ in answers}, []
    for r in ingest.clean_requests(tables["harvest_requests"]).collect():
        if r["request_id"] not in landed:
            continue
        offset = items = 0
        for run in range(1, 1000):
            start, pages, got, outcome = offset, 0, 0, "complete"
            while items < r["requested"]:
                queue = answers[r["request_id"], offset]
                n = queue.pop(0) if queue else None
                if n is None:
                    outcome = "error"
                    break
                pages, got, items, offset = pages + 1, got + n, items + n, offset + 40
                if n < 40:
                    break
            runs.append((r["request_id"], run, start, pages, got, outcome))
            if outcome == "complete" or not answers[r["request_id"], offset]:
                break
    return runs


@pytest.mark.parametrize("made_up", [False, True])
def test_harvest_runs_and_next_pages(spark, tables, monkeypatch, made_up):
    monkeypatch.setattr(progress, "SCAN_BLOCK_PAGES", 2)
    tables = _failing_pages(spark) if made_up else tables
    want = _runs(tables)
    out = tempfile.mkdtemp(prefix="quire-test-")
    found = history.resumable_harvest(spark, tables["harvest_requests"], tables["result_pages"], out)
    assert bag(found.collect()) == bag(want)
    assert {r[5] for r in want} == {"error", "complete"} and (max(r[1] for r in want) > 3 or not made_up)
    last = {r[0]: r for r in want}
    pages = ingest.cut_pages(tables["result_pages"], tables["harvest_requests"]).groupBy("request_id").agg(
        F.count("*").alias("pages"), F.sum("n_items").alias("items")).collect()
    state = {r["request_id"]: r for r in progress.next_pages(
        ingest.page_answers(tables["result_pages"]), tables["harvest_requests"]).collect()}
    assert state.keys() == last.keys()
    assert {(r["request_id"], r["pages"], r["items"]) for r in pages} == {
        (k, r["pages"], r["items"]) for k, r in state.items() if r["pages"]}
    for request, r in state.items():
        assert (r["next_offset"] is None) == (last[request][5] == "complete")
        assert r["next_offset"] in (None, 40 * r["pages"])


def test_next_pages_while_pages_land(spark):
    # The pages arrive in many files, in no order of time.
    tables = _failing_pages(spark)
    root = tempfile.mkdtemp(prefix="quire-test-")
    tables["result_pages"].repartition(4).write.parquet(f"{root}/result_pages")
    found = streaming.next_pages(spark, root, tables["harvest_requests"], f"{root}/out", files_per_trigger=1)
    want = progress.next_pages(ingest.page_answers(tables["result_pages"]), tables["harvest_requests"])
    assert found.count() > 30 and bag(found.collect()) == bag(want.drop("requested").collect())


def test_repair_store(spark, tables):
    out = tempfile.mkdtemp(prefix="quire-test-")
    # Made-up faults: blank keys beside what the table has.
    blank = tables["books"].limit(3).withColumn("search_key", F.lit(" \t"))
    books = tables["books"].unionByName(blank).unionByName(tables["books"].limit(5))
    found = [tuple(r) for r in history.repair_store(spark, books, out).collect()]
    rows, where = books.collect(), BOOK_COLUMNS.index("search_key")
    stored = {(r["search_key"].strip(model.WS), tuple(v for i, v in enumerate(r) if i != where)) for r in rows}
    pairs = {(key, rest[0]) for key, rest in stored if key}
    assert len(found) == len(pairs) and {(r[where], r[0]) for r in found} == pairs
    assert all((r[where], tuple(v for i, v in enumerate(r) if i != where)) in stored for r in found)
    aside = spark.read.parquet(f"{out}/set_aside").groupBy("reason").agg(F.sum("copies")).collect()
    assert dict(map(tuple, aside)) == {"blank_key": 3, "repeat": len(rows) - len(found) - 3}
    again = history.repair_store(spark, history.repair_store(spark, books, out), f"{out}/again")
    assert bag(again.collect()) == bag(found)


def _words(text):
    kept = [c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text.lower()]
    return "".join(kept).split()


def test_search_catalogue(spark, tables, batches):
    out = tempfile.mkdtemp(prefix="quire-test-")
    found = history.search_catalogue(spark, tables["harvest_requests"], batches, out).collect()
    volumes = {}
    for r in spark.read.parquet(f"{out}/catalogue").collect():
        parts = [r["book_title"], *(r[c] for c in ("book_subtitle", "book_description") if r[c] != "NA")]
        volumes[r["book_id"]] = Counter(_words(" ".join(p for p in [*parts, *r["authors"], *r["categories"]] if p)))
    mean = sum(c.total() for c in volumes.values()) / len(volumes)
    holding = Counter(w for c in volumes.values() for w in c)
    want = []
    for r in ingest.clean_requests(tables["harvest_requests"]).collect():
        scores = Counter()
        for word in set(_words(r["search_key"])):
            rarity = math.log(1 + (len(volumes) - holding[word] + 0.5) / (holding[word] + 0.5))
            for book, c in volumes.items():
                if c[word]:
                    scores[book] += rarity * 2.2 * c[word] / (c[word] + 0.3 + 0.9 * c.total() / mean)
        best = sorted(scores, key=lambda b: (-round(scores[b], 6), b.encode()))[:r["item_limit"]]
        want += [(r["request_id"], i, b, pytest.approx(scores[b], abs=1e-6)) for i, b in enumerate(best, 1)]
    found = {(r["request_id"], r["rank"]): (r["request_id"], r["rank"], r["book_id"], r["score"]) for r in found}
    assert want and len(found) == len(want) and all(found[w[:2]] == w for w in want)


def test_requests_with_the_same_words_are_ranked_once(spark):
    # Made-up volumes and requests.
    volumes = [(f"b{i:02}", "red fox" if i % 3 else "red", "NA", "NA", ["A"], ["C"]) for i in range(40)]
    catalogue = spark.createDataFrame(volumes, "book_id string, book_title string, book_subtitle string, "
                                      "book_description string, authors array<string>, categories array<string>")
    day = datetime.datetime(2026, 1, 5)
    asked = [(1, "red fox", 3.0, day), (2, "Fox, RED", 30.0, day), (3, "red fox", 1.0, day), (4, "owl", 5.0, day)]
    found = search.search_catalogue(catalogue, spark.createDataFrame(asked, TABLES["harvest_requests"]))
    best = [v[0] for v in volumes if v[1] == "red fox"] + [v[0] for v in volumes if v[1] == "red"]
    rows = sorted((r["request_id"], r["rank"], r["book_id"]) for r in found.collect())
    assert rows == [(k, i, b) for k, n in ((1, 3), (2, 30), (3, 1)) for i, b in enumerate(best[:n], 1)]
    # Tasks drop all but their best matches before the shuffle.
    assert "WindowGroupLimit" in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("written, pages", [("300.0", 300), ("300", 300), ("null", 0)])
def test_counts_written_as_decimals(spark, written, pages):
    body = ('{"items":[{"id":"a","volumeInfo":{"title":"t","readingModes":{},"pageCount":%s},"saleInfo":{}}]}' % written)
    day = datetime.datetime(2026, 1, 5)
    landed = spark.createDataFrame([(1, "t", 0, 200, body, day)], TABLES["result_pages"])
    requests = spark.createDataFrame([(1, "t", 5.0, day)], TABLES["harvest_requests"])
    assert ingest.flatten_volumes(landed, requests).first()["pageCount"] == pages
