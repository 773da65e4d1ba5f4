"""Ingest: from search requests and landed result pages to flat, de-duplicated batches.

The harvest loop asked the search service for offsets 0, 40, 80, ... of each
request, stopped after a short page, after a failed page or once it held the
requested number of volumes, kept the first ``int(requested)`` volumes,
flattened each to the 25 store columns and kept the first copy of each volume.
Here that loop is expressed over landed pages as joins, aggregations and windows:

1. ``parse_pages``: every landed row is decoded far enough to validate its
   JSON and count its volumes, in the map stage; copies collapse there and
   only narrow rows are shuffled.
2. ``page_answers``: per (request, offset), the earliest valid answer and the
   number of attempts it took.
3. ``plan_pages``: which offsets the loop takes, by a two-level running count
   over each request's narrow answers (block totals, then within blocks).
4. ``used_volumes``: status-200 bodies, their copies collapsed map-side, are
   joined to the taken pages on their copy key (the only shuffle of bodies),
   and the volumes are exploded in result order.
5. ``limit_per_request``, ``validate_volumes``, ``flatten_volumes`` and
   ``dedupe_batch``.

Page bodies are never grouped per request, so a request with very many pages
spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions import trim_outer
from quire.schema import BOOK_COLUMNS, COPY_KEYS, CORRUPT_BODY, PAGE_BODY

# Volumes per result page; a shorter page means the results are exhausted.
PAGE_SIZE = 40
# Offsets per block of the two-level running count over one request's pages.
SCAN_BLOCK_PAGES = 1024

# Reasons a volume cannot be flattened, in the order they are checked.
REJECT_REASONS = (
    "missing_id",
    "missing_volume_info",
    "missing_title",
    "missing_reading_modes",
    "missing_sale_info",
)

# Narrow body schema: enough to validate the JSON and count the items.
_COUNT_BODY = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
    T.StructField(CORRUPT_BODY, T.StringType()),
])
_END_MARKED = T.ArrayType(T.StructType([T.StructField("_end", T.BooleanType())]))
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_BODY}


# ---------------------------------------------------------------------------
# Requests


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid requests and rejected ones with a reason.

    A valid request has a non-blank term after trimming outer white space and a
    positive count.  ``search_key`` becomes the trimmed term; ``item_limit`` is
    the count truncated to a whole number.  Rejects keep the raw term and get
    ``reason`` ``'blank_key'`` (checked first) or ``'no_count'``.
    """
    key = trim_outer("search_key")
    reason = F.when(key == "", F.lit("blank_key")).when(
        ~(F.col("requested") > 0), F.lit("no_count")
    )
    tagged = requests.withColumns({"_key": key, "reason": reason})
    clean = tagged.where(F.col("reason").isNull()).select(
        "request_id",
        F.col("_key").alias("search_key"),
        "requested",
        F.floor("requested").cast("bigint").alias("item_limit"),
        "requested_at",
    )
    rejected = tagged.where(F.col("reason").isNotNull()).select(
        "request_id", "search_key", "requested", "requested_at", "reason"
    )
    return clean, rejected


def clean_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with trimmed terms and whole item limits (see ``split_requests``)."""
    return split_requests(requests)[0]


# ---------------------------------------------------------------------------
# Pages


def _is_whole_json(body: str) -> Column:
    """Whether nothing follows the JSON object in a body.

    Spark's parser stops at the end of the first value.  Put between brackets with an end mark behind it,
    a whole body is one of exactly two elements.
    """
    marked = F.from_json(F.concat(F.lit("["), F.col(body), F.lit(',{"_end":true}]')), _END_MARKED)
    return F.coalesce((F.size(marked) == 2) & marked[0].isNotNull() & marked[1]["_end"], F.lit(False))


def _is_parsed(body: Column) -> Column:
    return (F.col("status") == 200) & body.isNotNull() & body[CORRUPT_BODY].isNull()


def parse_pages(result_pages: DataFrame) -> DataFrame:
    """One row per distinct landed page: whether its body decoded and how many volumes it holds.

    ``parsed`` is true for status 200 with a body that is a JSON object;
    ``n_items`` is the length of ``items`` (0 when absent) for parsed pages and
    NULL otherwise.  Bodies are decoded only far enough to count items, in the
    map stage, and copies are collapsed there too (partial aggregation), so
    the shuffle carries a few narrow columns per distinct page, however many
    copies of one page landed.
    """
    body = F.from_json("body", _COUNT_BODY, _JSON_OPTIONS)
    parsed = _is_parsed(F.col("_b")) & F.col("_whole")
    narrow = result_pages.select(
        "request_id", "start_index", "status", "fetched_at", body.alias("_b"), _is_whole_json("body").alias("_whole")
    ).select(
        "request_id",
        "start_index",
        "status",
        "fetched_at",
        parsed.alias("parsed"),
        F.when(parsed, F.coalesce(F.size("_b.items"), F.lit(0))).cast("int").alias("n_items"),
    )
    return narrow.dropDuplicates(COPY_KEYS["result_pages"])


def page_answers(result_pages: DataFrame) -> DataFrame:
    """Per (request, offset): how the stand-in service answers it.

    The service returns an offset's distinct landed rows one per attempt, in
    ``fetched_at`` order; an attempt succeeds on a parsed page.  Columns:
    ``landed`` (rows at the offset), ``attempts`` (1-based attempt of the first
    success, NULL if none), ``fetched_at`` and ``n_items`` of that success.
    """
    w = Window.partitionBy("request_id", "start_index").orderBy("fetched_at")
    ranked = parse_pages(result_pages).withColumn("_attempt", F.row_number().over(w))
    success = F.when(F.col("parsed"), F.col("_attempt"))
    return ranked.groupBy("request_id", "start_index").agg(
        F.count(F.lit(1)).alias("landed"),
        F.min(success).alias("attempts"),
        F.min_by("fetched_at", success).alias("fetched_at"),
        F.min_by("n_items", success).alias("n_items"),
    )


def plan_pages(result_pages: DataFrame, requests: DataFrame,
               answers: DataFrame | None = None) -> DataFrame:
    """The pages the harvest loop takes, one row per (request, offset) taken.

    For a valid request the loop asks offsets 0, 40, 80, ...; it takes an
    offset's answer while every earlier offset gave a full page and the items
    so far are fewer than requested, and stops at a failed or missing offset.
    So an answered offset ``s`` is taken exactly when the answered offsets
    before it are ``s / 40`` full pages whose items sum to less than
    ``requested``.  Columns: request_id, start_index, fetched_at, n_items,
    attempts, search_key (trimmed), requested, item_limit.

    The running counts are a two-level scan, so no task holds all pages of one
    request: per (request, block of ``SCAN_BLOCK_PAGES`` offsets) totals, a
    prefix over each request's few block totals, then a window inside each block.
    ``answers`` may pass in ``page_answers(result_pages)`` computed already.
    """
    answers = page_answers(result_pages) if answers is None else answers
    answered = answers.where(
        F.col("attempts").isNotNull()
        & (F.col("start_index") >= 0)
        & (F.col("start_index") % PAGE_SIZE == 0)
    )
    valid = clean_requests(requests).select("request_id", "search_key", "requested", "item_limit")
    full = (F.col("n_items") >= PAGE_SIZE).cast("bigint")
    staged = answered.join(valid, "request_id").withColumns({
        "_block": F.floor(F.col("start_index") / (PAGE_SIZE * SCAN_BLOCK_PAGES)),
        "_full": full,
    })
    totals = staged.groupBy("request_id", "_block").agg(
        F.sum("_full").alias("_block_full"), F.sum("n_items").alias("_block_items")
    )
    earlier_blocks = (
        Window.partitionBy("request_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        "request_id",
        "_block",
        F.coalesce(F.sum("_block_full").over(earlier_blocks), F.lit(0)).alias("_full_blocks"),
        F.coalesce(F.sum("_block_items").over(earlier_blocks), F.lit(0)).alias("_items_blocks"),
    )
    earlier_pages = (
        Window.partitionBy("request_id", "_block")
        .orderBy("start_index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned = staged.join(offsets, ["request_id", "_block"]).withColumns({
        "_full_before": F.col("_full_blocks")
        + F.coalesce(F.sum("_full").over(earlier_pages), F.lit(0)),
        "_items_before": F.col("_items_blocks")
        + F.coalesce(F.sum("n_items").over(earlier_pages), F.lit(0)),
    })
    return scanned.where(
        (F.col("_full_before") * PAGE_SIZE == F.col("start_index"))
        & (F.col("_items_before") < F.col("requested"))
    ).drop("_block", "_full", "_full_blocks", "_items_blocks", "_full_before", "_items_before", "landed")


def cut_pages(result_pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, exactly the pages the harvest loop uses, with their chosen row."""
    return plan_pages(result_pages, requests).select(
        "request_id", "start_index", "fetched_at", "n_items"
    )


def harvest_fetch_loop(result_pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Every offset the harvest loop asks, with the attempts it spent and the items it got.

    Taken pages report their successful attempt.  When the loop has not
    stopped after its last taken page (none taken, or a full page with fewer
    items than requested), it asks one more offset, which has no success: its
    attempts are all the rows landed there (0 if none) and ``n_items`` is NULL.
    Only requests with at least one landed row take part.
    """
    taken = plan_pages(result_pages, requests)
    landed_requests = result_pages.select("request_id").distinct()
    valid = clean_requests(requests).join(landed_requests, "request_id", "left_semi")
    per_request = taken.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_pages"),
        F.sum("n_items").alias("_items"),
        F.max_by("n_items", "start_index").alias("_last"),
    )
    pages = F.coalesce(F.col("_pages"), F.lit(0))
    continues = (pages == 0) | (
        (F.col("_last") >= PAGE_SIZE) & (F.col("_items") < F.col("requested"))
    )
    failed = (
        valid.join(per_request, "request_id", "left")
        .where(continues)
        .select("request_id", (pages * PAGE_SIZE).cast("int").alias("start_index"))
        .join(
            page_answers(result_pages).select("request_id", "start_index", "landed"),
            ["request_id", "start_index"],
            "left",
        )
        .select(
            "request_id",
            "start_index",
            F.coalesce(F.col("landed"), F.lit(0)).cast("int").alias("attempts"),
            F.lit(None).cast("int").alias("n_items"),
        )
    )
    succeeded = taken.select(
        "request_id", "start_index", F.col("attempts").cast("int"), F.col("n_items").cast("int")
    )
    return succeeded.unionByName(failed)


# ---------------------------------------------------------------------------
# Volumes


def used_volumes(result_pages: DataFrame, requests: DataFrame,
                 plan: DataFrame | None = None) -> DataFrame:
    """One row per volume of every taken page, in result order.

    Columns: request_id, search_key (trimmed request term), seq (page offset
    plus position), item_limit, and the decoded volume's ``id``, ``volumeInfo``
    and ``saleInfo``.  The taken pages are joined back to the landed rows on
    their copy key; copies collapse on the join output, which is already
    clustered and sorted by that key.  ``plan`` may pass in
    ``plan_pages(result_pages, requests)`` computed already.
    """
    keys = COPY_KEYS["result_pages"]
    plan = plan_pages(result_pages, requests) if plan is None else plan
    plan = plan.select(*keys, "search_key", "item_limit")
    # Copies collapse before the shuffle (partial aggregation in each map task),
    # and the join reuses the resulting partitioning on the copy key.
    bodies = result_pages.where(F.col("status") == 200).select(*keys, "body").dropDuplicates(keys)
    pages = (
        bodies.join(plan, keys)
        .select(
            *keys,
            "search_key",
            "item_limit",
            F.from_json("body", PAGE_BODY, _JSON_OPTIONS).alias("_b"),
        )
    )
    return pages.select(
        "request_id",
        "search_key",
        "item_limit",
        "start_index",
        F.posexplode("_b.items").alias("_pos", "_v"),
    ).select(
        "request_id",
        "search_key",
        (F.col("start_index") + F.col("_pos")).cast("int").alias("seq"),
        "item_limit",
        F.col("_v.id").alias("id"),
        F.col("_v.volumeInfo").alias("volumeInfo"),
        F.col("_v.saleInfo").alias("saleInfo"),
    )


def explode_volumes(result_pages: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per volume of the used pages: request, trimmed term, position, id and title."""
    return used_volumes(result_pages, requests).select(
        "request_id",
        "search_key",
        "seq",
        F.col("id").alias("book_id"),
        F.col("volumeInfo.title").alias("book_title"),
    )


def within_limit(volumes: DataFrame) -> DataFrame:
    """Volumes whose position is below their request's whole item limit."""
    return volumes.where(F.col("seq") < F.col("item_limit"))


def limit_per_request(result_pages: DataFrame, requests: DataFrame) -> DataFrame:
    """The first ``int(requested)`` volumes of each request, before validation and de-duplication."""
    return within_limit(used_volumes(result_pages, requests)).select(
        "request_id",
        "search_key",
        "seq",
        F.col("id").alias("book_id"),
        F.col("volumeInfo.title").alias("book_title"),
    )


def reject_reason() -> Column:
    """First missing required field of a decoded volume, or NULL when it can be flattened.

    An empty object counts as present; an absent field and a JSON null are both missing.
    """
    info = F.col("volumeInfo")
    return (
        F.when(F.col("id").isNull(), F.lit(REJECT_REASONS[0]))
        .when(info.isNull(), F.lit(REJECT_REASONS[1]))
        .when(info["title"].isNull(), F.lit(REJECT_REASONS[2]))
        .when(info["readingModes"].isNull(), F.lit(REJECT_REASONS[3]))
        .when(F.col("saleInfo").isNull(), F.lit(REJECT_REASONS[4]))
    )


def split_volumes(volumes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Volumes that can be flattened, and rejects (request_id, search_key, seq, book_id, reason)."""
    return split_tagged(volumes.withColumn("reason", reject_reason()))


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Volumes carrying a ``reason`` column split into flattenable ones and rejects."""
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejects = tagged.where(F.col("reason").isNotNull()).select(
        "request_id", "search_key", "seq", F.col("id").alias("book_id"), "reason"
    )
    return valid, rejects


def validate_volumes(result_pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Kept volumes that lack a required field, with the first reason."""
    return split_volumes(within_limit(used_volumes(result_pages, requests)))[1]


def book_columns() -> list[Column]:
    """The 25 store columns of a decoded volume, with the store's sentinels for missing values."""
    v, s = F.col("volumeInfo"), F.col("saleInfo")

    def text(c: Column) -> Column:
        return F.coalesce(c, F.lit("NA"))

    exprs = {
        "book_id": F.col("id"),
        "search_key": F.col("search_key"),
        "book_title": v["title"],
        "book_subtitle": text(v["subtitle"]),
        "book_authors": F.concat_ws(",", v["authors"]),
        "book_description": text(v["description"]),
        "industryIdentifiers": text(F.get(v["industryIdentifiers"], 0)["type"]),
        "text_readingModes": v["readingModes"]["text"],
        "image_readingModes": v["readingModes"]["image"],
        "pageCount": F.coalesce(v["pageCount"], F.lit(0)).cast("bigint"),
        "categories": text(F.array_join(v["categories"], ", ")),
        "book_language": text(v["language"]),
        "imageLinks": F.coalesce(
            v["imageLinks"]["smallThumbnail"], v["imageLinks"]["thumbnail"], F.lit("NA")
        ),
        "ratingsCount": F.coalesce(v["ratingsCount"], F.lit(0)).cast("bigint"),
        "averageRating": F.coalesce(v["averageRating"], F.lit(0.0)).cast("double"),
        "country": text(s["country"]),
        "saleability": text(s["saleability"]),
        "isEbook": s["isEbook"],
        "amount_listPrice": F.coalesce(s["listPrice"]["amount"], F.lit(0.0)).cast("double"),
        "currencyCode_listPrice": text(s["listPrice"]["currencyCode"]),
        "amount_retailPrice": F.coalesce(s["retailPrice"]["amount"], F.lit(0.0)).cast("double"),
        "currencyCode_retailPrice": text(s["retailPrice"]["currencyCode"]),
        "buyLink": text(s["buyLink"]),
        "publish_year": text(v["publishedDate"]),
        "publisher": text(v["publisher"]),
    }
    return [exprs[name].alias(name) for name in BOOK_COLUMNS]


def flatten(volumes: DataFrame, keep_arrays: bool = False) -> DataFrame:
    """Valid decoded volumes as request_id, seq and the 25 store columns.

    Joining names with commas loses their boundaries (``'Gus, Jr.'``); with
    ``keep_arrays`` the author and category lists are kept as well, as
    ``authors_list`` and ``categories_list``.
    """
    columns = ["request_id", "seq", *book_columns()]
    if keep_arrays:
        columns += [
            F.col("volumeInfo.authors").alias("authors_list"),
            F.col("volumeInfo.categories").alias("categories_list"),
        ]
    return volumes.select(*columns)


def flatten_volumes(result_pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Every kept, valid volume of the landed pages, flattened to the store columns."""
    return flatten(split_volumes(within_limit(used_volumes(result_pages, requests)))[0])


def first_copies(flat: DataFrame) -> DataFrame:
    """Per (request, volume id) only the row with the smallest position.

    Rows are clustered by (request_id, book_id), so one request with many
    volumes spreads over many tasks, and Spark keeps only the first row per key
    on the map side before shuffling.
    """
    w = Window.partitionBy("request_id", "book_id").orderBy("seq")
    return flat.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def dedupe_batch(result_pages: DataFrame, requests: DataFrame) -> DataFrame:
    """The flattened volumes of each request with only the first copy of every volume."""
    return first_copies(flatten_volumes(result_pages, requests))


# ---------------------------------------------------------------------------
# Volumes landed already decoded


def decoded_volumes(volume_records: DataFrame, requests: DataFrame) -> DataFrame:
    """Decoded volume rows (copies once) within their valid request's whole item limit."""
    valid = clean_requests(requests).select("request_id", "search_key", "item_limit")
    records = volume_records.dropDuplicates(COPY_KEYS["volume_records"]).drop("search_key")
    return within_limit(records.join(valid, "request_id")).select(
        "request_id", "search_key", "seq", "item_limit", "id", "volumeInfo", "saleInfo"
    )


def flatten_volume_records(volume_records: DataFrame, requests: DataFrame) -> DataFrame:
    """Decoded volumes validated, flattened and de-duplicated like landed pages."""
    valid, _ = split_volumes(decoded_volumes(volume_records, requests))
    return first_copies(flatten(valid))


def volume_record_rejects(volume_records: DataFrame, requests: DataFrame) -> DataFrame:
    """Decoded volumes set aside for a missing required field."""
    return split_volumes(decoded_volumes(volume_records, requests))[1]


# ---------------------------------------------------------------------------
# Accounting


def _volume_counts(volumes: DataFrame) -> DataFrame:
    """Per request: volumes kept by the limit, rejected ones and distinct valid ones."""
    reason = reject_reason()
    per_volume = volumes.groupBy("request_id", F.when(reason.isNull(), F.col("id")).alias("_valid_id")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(reason.isNotNull()).alias("_rejected"))
    return per_volume.groupBy("request_id").agg(
        F.sum("_n").alias("items_kept"),
        F.sum("_rejected").alias("rejected"),
        F.count("_valid_id").alias("books_out"),
    )


def unfinished_requests(result_pages: DataFrame) -> DataFrame:
    """Requests whose harvest ended at an offset that never gave a valid page (column ``request_id``)."""
    last = page_answers(result_pages).groupBy("request_id").agg(
        F.max_by(F.col("attempts").isNull(), "start_index").alias("_failed"))
    return last.where("_failed").select("request_id")


def harvest_coverage(result_pages: DataFrame, requests: DataFrame, volume_records: DataFrame) -> DataFrame:
    """Per valid request: the share of the requested count in its batch, and where the rest was lost.

    A request's batch comes from its landed pages, or from its decoded volumes if no page landed.  The
    requested count is ``in_batch`` plus five losses: ``lost_limit`` (its fraction), ``lost_rejects``,
    ``lost_copies``, and what never arrived.  That is ``lost_short`` if the results ran out, and
    ``lost_failed`` if a page failed or is missing, or if nothing landed.  ``main_loss`` names the largest.
    """
    plan = plan_pages(result_pages, requests)
    last = plan.groupBy("request_id").agg(F.max_by("n_items", "start_index").alias("_last_items"))
    from_pages = _volume_counts(within_limit(used_volumes(result_pages, requests, plan)))
    landed = result_pages.select("request_id").distinct()
    decoded = volume_records.join(landed, "request_id", "left_anti")
    from_records = _volume_counts(decoded_volumes(decoded, requests)).withColumn("_last_items", F.lit(0))
    counts = from_pages.join(last, "request_id", "full").unionByName(from_records)

    def number(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    missing = F.col("item_limit") - number("items_kept")
    ran_out = F.coalesce(F.col("_last_items") < PAGE_SIZE, F.lit(False))
    rows = clean_requests(requests).join(counts, "request_id", "left").select(
        "request_id", "search_key", "requested", number("books_out").alias("in_batch"),
        (number("books_out") / F.col("requested")).alias("coverage"),
        F.when(ran_out, F.lit(0)).otherwise(missing).cast("bigint").alias("lost_failed"),
        F.when(ran_out, missing).otherwise(F.lit(0)).cast("bigint").alias("lost_short"),
        (F.col("requested") - F.col("item_limit")).alias("lost_limit"),
        number("rejected").alias("lost_rejects"),
        (number("items_kept") - number("rejected") - number("books_out")).alias("lost_copies"),
    )
    losses = ["short", "failed", "limit", "rejects", "copies"]
    largest = F.greatest(*[F.col(f"lost_{name}").cast("double") for name in losses])
    main = F.coalesce(*[F.when(F.col(f"lost_{name}") == largest, F.lit(name)) for name in losses])
    return rows.withColumn("main_loss", F.when(largest > 0, main))


def harvest_report(result_pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Per landed request: pages and volumes from arrival to batch.

    ``items_kept = rejected + duplicates_dropped + books_out`` holds by
    construction: kept volumes are either rejected, or flattened and then
    either the first copy of their id (``books_out``) or a later copy.
    """
    answers = page_answers(result_pages)
    plan = plan_pages(result_pages, requests, answers)
    landed = answers.groupBy("request_id").agg(F.sum("landed").cast("bigint").alias("pages_landed"))
    terms = requests.select("request_id", trim_outer("search_key").alias("search_key"))
    used = plan.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("pages_used"), F.sum("n_items").cast("bigint").alias("items_seen")
    )
    kept = _volume_counts(within_limit(used_volumes(result_pages, requests, plan)))

    def zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)

    return (
        landed.join(terms, "request_id", "left")
        .join(used, "request_id", "left")
        .join(kept, "request_id", "left")
        .select(
            "request_id",
            "search_key",
            "pages_landed",
            zero("pages_used"),
            zero("items_seen"),
            zero("items_kept"),
            zero("rejected"),
            (
                F.coalesce(F.col("items_kept"), F.lit(0))
                - F.coalesce(F.col("rejected"), F.lit(0))
                - F.coalesce(F.col("books_out"), F.lit(0))
            ).cast("bigint").alias("duplicates_dropped"),
            zero("books_out"),
        )
    )


def reject_reason_summary(result_pages: DataFrame, requests: DataFrame,
                          volume_records: DataFrame) -> DataFrame:
    """Rejected volumes per trimmed term and reason, over landed pages and decoded volumes."""
    from_pages = validate_volumes(result_pages, requests).select("search_key", "reason")
    from_records = volume_record_rejects(volume_records, requests).select("search_key", "reason")
    return (
        from_pages.unionByName(from_records)
        .groupBy("search_key", "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def collection_freshness(result_pages: DataFrame, requests: DataFrame, books: DataFrame) -> DataFrame:
    """Per harvested term: its latest harvest and whether the stored collection is that harvest.

    One row per trimmed term with a valid request: ``requests`` (valid
    requests), ``last_requested_at``, ``last_filled_request`` (the latest
    request, by ``requested_at`` then id, whose batch has rows; NULL if none),
    ``batch_rows`` (rows of that batch), ``stored_rows`` (stored rows whose
    trimmed key is the term) and ``matches_batch`` (whether the stored rows
    hold exactly the batch's volumes, as a multiset of ids).  Every step is an
    aggregation or a join keyed by term.
    """
    valid = clean_requests(requests)
    per_term = valid.groupBy("search_key").agg(
        F.count(F.lit(1)).alias("requests"), F.max("requested_at").alias("last_requested_at")
    )
    batches = dedupe_batch(result_pages, requests).select("request_id", "search_key", "book_id")
    filled = batches.select("request_id").distinct().join(valid, "request_id")
    latest = filled.groupBy("search_key").agg(
        F.max_by("request_id", F.struct("requested_at", "request_id")).alias("last_filled_request")
    )
    batch_ids = batches.join(
        latest.withColumnRenamed("last_filled_request", "request_id"), ["search_key", "request_id"], "left_semi"
    ).groupBy("search_key", "book_id").agg(F.count(F.lit(1)).alias("_in_batch"))
    stored_ids = (
        books.select(trim_outer("search_key").alias("search_key"), "book_id")
        .join(per_term.select("search_key"), "search_key", "left_semi")
        .groupBy("search_key", "book_id")
        .agg(F.count(F.lit(1)).alias("_in_store"))
    )
    compared = (
        batch_ids.join(stored_ids, ["search_key", "book_id"], "full_outer")
        .groupBy("search_key")
        .agg(
            F.sum(F.coalesce("_in_batch", F.lit(0))).alias("batch_rows"),
            F.sum(F.coalesce("_in_store", F.lit(0))).alias("stored_rows"),
            F.max((F.coalesce("_in_batch", F.lit(0)) != F.coalesce("_in_store", F.lit(0))).cast("int")).alias("_diff"),
        )
    )
    return (
        per_term.join(latest, "search_key", "left")
        .join(compared, "search_key", "left")
        .select(
            "search_key",
            "requests",
            "last_requested_at",
            "last_filled_request",
            F.coalesce("batch_rows", F.lit(0)).cast("bigint").alias("batch_rows"),
            F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
            (F.col("last_filled_request").isNotNull() & (F.coalesce("_diff", F.lit(0)) == 0)).alias("matches_batch"),
        )
    )
