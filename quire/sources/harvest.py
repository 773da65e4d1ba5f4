"""Live harvest source: page through a search service for every requested term.

``fetch_pages`` runs the paging loop for each valid request against a
caller-supplied ``fetch(term, start_index, page_size) -> (status, body)``.
Requests are hash-partitioned, so terms are fetched in parallel across tasks
while each term's pages are fetched in order within one task, as the loop
needs.  The output has the schema of the landed ``result_pages`` table; land
it once (write it) and run the batch pipeline over what landed, so retries of
a Spark task never repeat the traffic of a finished harvest.
"""

from __future__ import annotations

import datetime
import json
import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from quire.operators.ingest import PAGE_SIZE, clean_requests
from quire.schema import RESULT_PAGES

# Functions of this module run inside Python workers; ship them by value so the
# workers need not have the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Status of an attempt that raised instead of answering.
NO_ANSWER = 0

Fetch = Callable[[str, int, int], tuple[int, "str | None"]]


def _item_count(body: str | None) -> int | None:
    """Volumes on a page, or None when the body is not a JSON object."""
    if body is None:
        return None
    try:
        decoded = json.loads(body)
    except ValueError:
        return None
    if not isinstance(decoded, dict):
        return None
    return len(decoded.get("items") or [])


def harvest_term(request_id: int, term: str, requested: float, fetch: Fetch,
                 page_size: int = PAGE_SIZE, max_attempts: int = 3,
                 backoff_seconds: float = 1.0) -> list[dict]:
    """Every response of one term's paging loop, in the order received.

    An offset without a valid page after ``max_attempts`` ends the term; its failed attempts have landed too,
    so ``ingest.unfinished_requests`` finds such terms.
    """
    landed, items, start = [], 0, 0
    while items < requested:
        count = None
        for attempt in range(max_attempts):
            try:
                status, body = fetch(term, start, page_size)
            except Exception:
                # The service gave no answer; what has landed so far stays.
                status, body = NO_ANSWER, None
            landed.append({
                "request_id": request_id, "search_key": term, "start_index": start,
                "status": status, "body": body,
                "fetched_at": datetime.datetime.now(datetime.timezone.utc),
            })
            count = _item_count(body) if status == 200 else None
            if count is not None:
                break
            if attempt + 1 < max_attempts:
                time.sleep(backoff_seconds * 2 ** attempt)
        if count is None:
            break
        items += count
        if count < page_size:
            break
        start += page_size
    return landed


def fetch_pages(requests: DataFrame, fetch: Fetch, page_size: int = PAGE_SIZE,
                max_attempts: int = 3, backoff_seconds: float = 1.0,
                partitions: int | None = None) -> DataFrame:
    """Landed result pages for every valid request, fetched live.

    ``partitions`` caps how many terms are fetched at once (the number of
    concurrent tasks), which is how the load on the service is limited.
    """
    valid = clean_requests(requests).select("request_id", "search_key", "requested")
    spread = valid.repartition(partitions, "request_id") if partitions else valid.repartition("request_id")
    columns = RESULT_PAGES.fieldNames()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                landed = harvest_term(int(row.request_id), row.search_key, float(row.requested),
                                      fetch, page_size, max_attempts, backoff_seconds)
                if landed:
                    yield pd.DataFrame(landed, columns=columns)

    return spread.mapInPandas(run, RESULT_PAGES)
