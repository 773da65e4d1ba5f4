"""Structured Streaming jobs over the landing tables.

Every job keeps its progress and operator state in a checkpoint folder under
its output folder, so a stopped job restarted on the same folder continues
where it stopped without losing or repeating input.  Re-delivered records are
removed by streaming de-duplication on their copy key; no watermark drops late
rows, because every landed row must count however late it arrives (the
de-duplication state therefore grows with the distinct keys - keep it in the
RocksDB state store on large clusters).

Sinks are idempotent per micro-batch: file sinks commit through their own log,
and ``foreachBatch`` sinks write a partition named by the epoch (a retried
epoch overwrites itself) or apply a store change named by the epoch (applied
once).
"""

from quire.streaming.jobs import (
    next_pages,
    page_status_hourly,
    pages_to_store,
    reject_counts,
    store_commands,
    volume_dedupe,
)

__all__ = [
    "next_pages",
    "page_status_hourly",
    "pages_to_store",
    "reject_counts",
    "store_commands",
    "volume_dedupe",
]
