"""What repeated harvests say over time: stays in collections, price changes and the current catalogue.

All of these read *batches*: the flat, de-duplicated volumes of every request, whichever way they landed, with the
request's time (``landed_batches``).  Batches are in order by ``requested_at``, then ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import author_names
from quire.operators import ingest
from quire.operators.store import collection_key
from quire.schema import BOOK_COLUMNS

HISTORY = ("search_key string, book_id string, first_request_id bigint, valid_from timestamp, valid_to timestamp, "
           "harvests bigint")


def landed_batches(result_pages: DataFrame, requests: DataFrame, volume_records: DataFrame) -> DataFrame:
    """The batch of every request: from its landed pages, or from its decoded volumes if no page landed.

    Columns: request_id, requested_at, seq, the 25 store columns, and the record's own lists of authors and
    categories (``authors_list``, ``categories_list``).
    """
    pages = ingest.split_volumes(ingest.within_limit(ingest.used_volumes(result_pages, requests)))[0]
    decoded = volume_records.join(result_pages.select("request_id").distinct(), "request_id", "left_anti")
    records = ingest.split_volumes(ingest.decoded_volumes(decoded, requests))[0]
    flat = ingest.flatten(pages, keep_arrays=True).unionByName(ingest.flatten(records, keep_arrays=True))
    return ingest.first_copies(flat).join(requests.select("request_id", "requested_at"), "request_id")


def _order() -> Column:
    return F.struct("requested_at", "request_id")


def last_batches(batches: DataFrame) -> DataFrame:
    """The last non-empty batch of every term: ``search_key`` and ``request_id``."""
    return batches.groupBy("search_key").agg(F.max(_order()).alias("_last")).select("search_key", "_last.request_id")


def latest_records(batches: DataFrame) -> DataFrame:
    """Every volume's row in the latest batch that holds it, taken as a whole."""
    row = F.struct(*[F.col(c) for c in batches.columns])
    return batches.groupBy("book_id").agg(F.max_by(row, _order()).alias("_row")).select("_row.*")


def unified_catalogue(batches: DataFrame) -> DataFrame:
    """One row per volume: its latest record, the terms that found it, and when and how often it was harvested.

    ``authors`` and ``categories`` are the lists of that record, so a name holding a comma stays one name.  A value that the
    latest record lacks is not filled from older ones.  Rows are aggregated before they are
    shuffled, so a volume found by every request is no burden.
    """
    record = F.struct(*[F.col(c) for c in batches.columns if c not in ("request_id", "requested_at", "seq", "book_id")])
    found = batches.groupBy("book_id").agg(
        F.max_by(record, _order()).alias("latest"), F.array_sort(F.collect_set("search_key")).alias("search_keys"),
        F.count("*").alias("harvests"), F.min("requested_at").alias("first_seen"), F.max("requested_at").alias("last_seen"))

    def names(column: str) -> Column:
        return F.coalesce(F.col(f"latest.{column}_list"), F.array().cast("array<string>")).alias(column)

    lists = {"book_authors": names("authors"), "categories": names("categories")}
    columns = [lists.get(c, F.col(f"latest.{c}")) for c in BOOK_COLUMNS if c not in ("book_id", "search_key")]
    return found.select("book_id", *columns, "search_keys", "harvests", "first_seen", "last_seen")


def updated_books(books: DataFrame, batches: DataFrame) -> DataFrame:
    """The stored rows with every column but ``search_key`` from their volume's latest harvested record, if there is one."""
    record = F.struct(*[F.col(c) for c in BOOK_COLUMNS if c != "search_key"])
    latest = latest_records(batches).select(F.col("book_id").alias("_id"), record.alias("_new"))
    joined = books.join(latest, books["book_id"] == latest["_id"], "left")
    known = F.col("_id").isNotNull()
    return joined.select(*[
        F.col(c) if c == "search_key" else F.when(known, F.col("_new")[c]).otherwise(F.col(c)).alias(c) for c in BOOK_COLUMNS])


def collection_history(batches: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """One row per unbroken stay of a volume in a term's collection, which every non-empty batch replaces.

    A stay is a stretch of the term's batches without a gap, so a batch's number less the volume's own count of batches
    is the same within it.  ``valid_to`` is the time of the next batch without the volume.  ``earlier`` is the
    history of older harvests: its open stays count as the batch before the first one, and the result is the
    whole history.
    """
    terms = batches.select("search_key", "request_id", "requested_at").distinct()
    in_turn = Window.partitionBy("search_key").orderBy("requested_at", "request_id")
    terms = terms.select("search_key", "request_id", F.row_number().over(in_turn).alias("no"))
    ends = batches.select("search_key", "request_id", F.col("requested_at").alias("valid_to")).distinct().join(
        terms, ["search_key", "request_id"]).select("search_key", "valid_to", (F.col("no") - 1).alias("last"))
    member = batches.select("search_key", "book_id", "request_id", "requested_at").join(
        terms.select("request_id", "no"), "request_id").select(
        "search_key", "book_id", F.col("request_id").alias("first_request_id"),
        F.col("requested_at").alias("valid_from"), F.lit(1).cast("bigint").alias("harvests"), "no")
    settled = None
    if earlier is not None:
        replaced = terms.select("search_key").distinct()
        open_stays = earlier.where("valid_to IS NULL").join(replaced, "search_key", "left_semi")
        settled = earlier.where("valid_to IS NOT NULL").unionByName(
            earlier.where("valid_to IS NULL").join(replaced, "search_key", "left_anti"))
        member = member.unionByName(open_stays.drop("valid_to").withColumn("no", F.lit(0)))
    own = Window.partitionBy("search_key", "book_id").orderBy("no")
    stays = member.withColumn("stay", F.col("no") - F.row_number().over(own)).groupBy("search_key", "book_id", "stay").agg(
        F.min_by("first_request_id", "no").alias("first_request_id"), F.min_by("valid_from", "no").alias("valid_from"),
        F.sum("harvests").alias("harvests"), F.max("no").alias("last"))
    found = stays.join(ends, ["search_key", "last"], "left").select(
        "search_key", "book_id", "first_request_id", "valid_from", "valid_to", "harvests")
    return found if settled is None else settled.unionByName(found)


def price_changes(batches: DataFrame) -> DataFrame:
    """Every retail price that differs from the same volume's previous price in the same currency.

    The prices of a volume are compared day by day: within a day with the price before, and a day's first price with the
    last one of the latest day that had any.  So a volume found by very many requests is split over many
    tasks.  Rows without a price or currency are skipped.  ``change_pct`` is negative for a drop.
    """
    prices = batches.where((F.col("amount_retailPrice") > 0) & (F.col("currencyCode_retailPrice") != "NA")).select(
        "book_id", F.col("currencyCode_retailPrice").alias("currency"), "request_id", "book_title",
        F.col("requested_at").alias("changed_at"), F.col("amount_retailPrice").alias("new_price"),
        F.floor(F.unix_micros("requested_at") / 86_400_000_000).alias("day"))
    series, day = ["book_id", "currency"], ["book_id", "currency", "day"]
    closing = prices.groupBy(*day).agg(F.max_by("new_price", F.struct("changed_at", "request_id")).alias("closing"))
    carried = F.lag("closing").over(Window.partitionBy(*series).orderBy("day"))
    opening = closing.select(*day, carried.alias("carried"))
    before = F.lag("new_price").over(Window.partitionBy(*day).orderBy("changed_at", "request_id"))
    compared = prices.withColumn("before", before).join(opening, day).withColumn(
        "old_price", F.coalesce("before", "carried"))
    return compared.where("old_price <> new_price").select(
        *series, "request_id", "book_title", "changed_at", "old_price", "new_price",
        (100 * (F.col("new_price") - F.col("old_price")) / F.col("old_price")).alias("change_pct"))


def month_of(c: str = "requested_at") -> Column:
    """The first day of a timestamp's month in UTC, whatever the session's time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(c) / 86_400_000_000).cast("int"))
    return F.trunc(day, "month")


def publisher_sketches(batches: DataFrame, precision: int = 14) -> DataFrame:
    """Per month and publisher, HyperLogLog sketches of its volumes and author names (``books``, ``authors``).

    Sketches of different months can be merged, so a month's harvests are read once.
    """
    rows = batches.select(month_of().alias("month"), "publisher", "book_id", author_names("book_authors").alias("names"))
    authors = rows.select("month", "publisher", F.explode("names").alias("name")).groupBy("month", "publisher").agg(
        F.hll_sketch_agg("name", precision).alias("authors"))
    books = rows.groupBy("month", "publisher").agg(F.hll_sketch_agg("book_id", precision).alias("books"))
    same = (books["month"] == authors["month"]) & books["publisher"].eqNullSafe(authors["publisher"])
    return books.join(authors, same, "left").select(books["month"], books["publisher"], "books", "authors")


def publisher_growth(sketches: DataFrame) -> DataFrame:
    """Estimated distinct volumes and authors of each publisher up to and including each of its months."""
    so_far = Window.partitionBy("publisher").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)

    def estimate(column: str) -> Column:
        merged = F.hll_union_agg(column).over(so_far)
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("bigint")

    return sketches.select("month", "publisher", estimate("books").alias("distinct_books"),
                           estimate("authors").alias("distinct_authors"))


def run_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per collection in ``after``: rows before and after, and volumes added, removed and kept.

    ``before`` and ``after`` are stored rows of the same collections; rows are counted per volume first.
    """
    def volumes(books: DataFrame, name: str) -> DataFrame:
        return books.groupBy(collection_key().alias("search_key"), "book_id").agg(F.count("*").alias(name))

    both = volumes(before, "rows_before").join(volumes(after, "rows_after"), ["search_key", "book_id"], "full")
    was, now = F.col("rows_before").isNotNull(), F.col("rows_after").isNotNull()
    return both.groupBy("search_key").agg(
        F.coalesce(F.sum("rows_before"), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("rows_after"), F.lit(0)).alias("rows_after"),
        F.count_if(~was & now).alias("added"), F.count_if(was & ~now).alias("removed"), F.count_if(was & now).alias("kept"))
