"""How far harvests have come: which offset each must ask for next, and the runs a failing service cuts them into."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.ingest import PAGE_SIZE, SCAN_BLOCK_PAGES, clean_requests, harvest_fetch_loop, plan_pages


def next_pages(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """Per valid request with landed pages: pages and items it has, and the offset to ask for next.

    ``next_offset`` is the offset whose page failed or never landed, and ``failed_tries`` the distinct rows landed
    for it.  Both are NULL once the harvest is finished: after a short page, or with enough items.  ``answers`` are
    those of ``ingest.page_answers``, or kept by a stream.
    """
    taken = plan_pages(None, requests, answers).groupBy("request_id").agg(
        F.count("*").alias("pages"), F.sum("n_items").alias("items"), F.max_by("n_items", "start_index").alias("last"))
    valid = clean_requests(requests).join(answers.select("request_id").distinct(), "request_id", "left_semi")
    pages, items = F.coalesce("pages", F.lit(0)), F.coalesce("items", F.lit(0))
    finished = (pages > 0) & ((F.col("last") < PAGE_SIZE) | (items >= F.col("requested")))
    state = valid.join(taken, "request_id", "left").select(
        "request_id", "search_key", "requested", pages.alias("pages"), items.alias("items"),
        F.when(~finished, pages * PAGE_SIZE).alias("next_offset"))
    tries = answers.select("request_id", F.col("start_index").cast("bigint").alias("next_offset"), "landed")
    return state.join(tries, ["request_id", "next_offset"], "left").select(
        "request_id", "search_key", "requested", "pages", "items", "next_offset",
        F.when(F.col("next_offset").isNotNull(), F.coalesce("landed", F.lit(0))).alias("failed_tries"))


def harvest_asks(result_pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Every question a harvest asks, with the run it belongs to, when an error ends a run.

    The service answers an offset with its distinct landed rows, one per question, and a failed one ends the run of
    that request; the next run asks the same offset again while it has an answer left.  So a question's run
    is one more than the failures before it.  Columns: request_id, run, start_index and ``n_items``,
    NULL for a failed question.  Failures are summed in blocks of offsets first, so that a request with very many pages is
    spread over many tasks.
    """
    offsets = harvest_fetch_loop(result_pages, requests).withColumns({
        # An offset that never succeeds is asked once, even with nothing landed there.
        "asked": F.greatest("attempts", F.lit(1)),
        "failed": F.greatest("attempts", F.lit(1)) - F.col("n_items").isNotNull().cast("int"),
        "block": F.floor(F.col("start_index") / (PAGE_SIZE * SCAN_BLOCK_PAGES)),
    })
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = offsets.groupBy("request_id", "block").agg(F.sum("failed").alias("in_block"))
    blocks = blocks.select("request_id", "block", F.coalesce(
        F.sum("in_block").over(before.partitionBy("request_id").orderBy("block")), F.lit(0)).alias("earlier"))
    here = F.coalesce(F.sum("failed").over(before.partitionBy("request_id", "block").orderBy("start_index")), F.lit(0))
    placed = offsets.withColumn("here", here).join(blocks, ["request_id", "block"])
    asks = placed.select("request_id", "start_index", "n_items", "asked", (F.col("earlier") + F.col("here")).alias("failures"),
                         F.explode(F.sequence(F.lit(1), F.col("asked"))).alias("ask"))
    return asks.select("request_id", (F.col("failures") + F.col("ask")).cast("int").alias("run"), "start_index",
                       F.when(F.col("ask") == F.col("asked"), F.col("n_items")).alias("n_items"))


def harvest_runs(asks: DataFrame) -> DataFrame:
    """Per request and run: the first offset asked, pages and items got, and whether it ended in an error."""
    return asks.groupBy("request_id", "run").agg(
        F.min("start_index").alias("start_index"), F.count("n_items").alias("pages"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("items"),
        F.when(F.max(F.col("n_items").isNull()), "error").otherwise("complete").alias("outcome"))
