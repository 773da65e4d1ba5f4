"""A plain-Python harvest loop over landed pages, used as the brute-force model in tests.

It replays the loop literally: per request it asks offsets 0, 40, 80, ...,
tries each offset's landed rows in fetch order, stops after a short page, a
failed offset or once it holds the requested number of volumes, keeps the
first ``int(requested)`` volumes, flattens them and keeps the first copy of
each volume id.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq

WS = " \t\n\r\x0b\x0c"
REASONS = ("missing_id", "missing_volume_info", "missing_title", "missing_reading_modes",
           "missing_sale_info")


def rows_of(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def clean_requests(requests: list[dict]) -> dict[int, dict]:
    out = {}
    for r in requests:
        key = r["search_key"].strip(WS)
        if key == "" or not (r["requested"] > 0):
            continue
        out[r["request_id"]] = {**r, "search_key": key, "item_limit": math.floor(r["requested"])}
    return out


def decode(row: dict):
    """The body as a dict when the row is a good answer, else None."""
    if row["status"] != 200 or row["body"] is None:
        return None
    try:
        body = json.loads(row["body"])
    except ValueError:
        return None
    return body if isinstance(body, dict) else None


def replay(requests: list[dict], pages: list[dict]):
    """Run the loop; returns fetch-loop rows, cut rows and kept volumes per request."""
    distinct = {(p["request_id"], p["start_index"], p["fetched_at"]): p for p in pages}
    by_offset = defaultdict(list)
    for p in distinct.values():
        by_offset[(p["request_id"], p["start_index"])].append(p)
    landed_requests = {p["request_id"] for p in distinct.values()}
    fetch_rows, cut_rows, volumes = [], [], []
    for rid, req in clean_requests(requests).items():
        items_so_far, offset, found = 0, 0, []
        while items_so_far < req["requested"]:
            attempts, answer = 0, None
            for row in sorted(by_offset.get((rid, offset), []), key=lambda r: r["fetched_at"]):
                attempts += 1
                body = decode(row)
                if body is not None:
                    answer = (row, body)
                    break
            if answer is None:
                if rid in landed_requests:
                    fetch_rows.append((rid, offset, attempts, None))
                break
            row, body = answer
            items = body.get("items") or []
            fetch_rows.append((rid, offset, attempts, len(items)))
            cut_rows.append((rid, offset, row["fetched_at"], len(items)))
            found.extend((offset + i, item) for i, item in enumerate(items))
            items_so_far += len(items)
            if len(items) < 40:
                break
            offset += 40
        for seq, item in found[: req["item_limit"]]:
            volumes.append((rid, req["search_key"], seq, item))
    return fetch_rows, cut_rows, volumes


def reason(volume: dict):
    info = volume.get("volumeInfo")
    if volume.get("id") is None:
        return REASONS[0]
    if info is None:
        return REASONS[1]
    if info.get("title") is None:
        return REASONS[2]
    if info.get("readingModes") is None:
        return REASONS[3]
    if volume.get("saleInfo") is None:
        return REASONS[4]
    return None


def _or(value, default):
    return default if value is None else value


def flatten(search_key: str, volume: dict) -> tuple:
    """The 25 store columns of one valid volume."""
    v, s = volume["volumeInfo"], volume["saleInfo"]
    ids = v.get("industryIdentifiers") or []
    links = v.get("imageLinks") or {}
    modes = v.get("readingModes") or {}
    list_price = s.get("listPrice") or {}
    retail_price = s.get("retailPrice") or {}
    categories = v.get("categories")
    return (
        volume["id"], search_key, v["title"], _or(v.get("subtitle"), "NA"),
        ",".join(_or(v.get("authors"), [])), _or(v.get("description"), "NA"),
        _or(ids[0].get("type"), "NA") if ids else "NA",
        modes.get("text"), modes.get("image"), _or(v.get("pageCount"), 0),
        "NA" if categories is None else ", ".join(categories),
        _or(v.get("language"), "NA"),
        _or(links.get("smallThumbnail"), _or(links.get("thumbnail"), "NA")),
        _or(v.get("ratingsCount"), 0), float(_or(v.get("averageRating"), 0.0)),
        _or(s.get("country"), "NA"), _or(s.get("saleability"), "NA"), s.get("isEbook"),
        float(_or(list_price.get("amount"), 0.0)), _or(list_price.get("currencyCode"), "NA"),
        float(_or(retail_price.get("amount"), 0.0)), _or(retail_price.get("currencyCode"), "NA"),
        _or(s.get("buyLink"), "NA"), _or(v.get("publishedDate"), "NA"),
        _or(v.get("publisher"), "NA"),
    )


def batches(volumes):
    """Flattened volumes, rejects and first copies per (request, volume id)."""
    flat, rejects, first = [], [], {}
    for rid, key, seq, item in volumes:
        why = reason(item)
        if why is not None:
            rejects.append((rid, key, seq, item.get("id"), why))
            continue
        row = (rid, seq) + flatten(key, item)
        flat.append(row)
        k = (rid, item["id"])
        if k not in first or first[k][1] > seq:
            first[k] = row
    return flat, rejects, list(first.values())


def replay_all_items(requests: list[dict], pages: list[dict]):
    """Every volume of every page the loop takes, before the item limit."""
    distinct = {(p["request_id"], p["start_index"], p["fetched_at"]): p for p in pages}
    _, cut_rows, _ = replay(requests, pages)
    clean = clean_requests(requests)
    out = []
    for rid, offset, fetched_at, _ in cut_rows:
        body = decode(distinct[(rid, offset, fetched_at)])
        for i, item in enumerate(body.get("items") or []):
            out.append((rid, clean[rid]["search_key"], offset + i, item))
    return out


def decoded_route(requests: list[dict], records: list[dict]):
    """Volumes landed already decoded: kept rows (copies once, within the whole limit)."""
    clean = clean_requests(requests)
    distinct = {(r["request_id"], r["seq"]): r for r in records}
    kept = []
    for (rid, seq), r in distinct.items():
        req = clean.get(rid)
        if req is None or seq >= req["item_limit"]:
            continue
        volume = {"id": r["id"], "volumeInfo": r["volumeInfo"], "saleInfo": r["saleInfo"]}
        kept.append((rid, req["search_key"], seq, volume))
    return kept
