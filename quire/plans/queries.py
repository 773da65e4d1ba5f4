"""Query entry points: each reads its tables from ``root`` and returns a DataFrame.

``root`` is a folder holding the landing tables (see ``quire.sources.tables``).
Jobs that must write (batches, rejects, the store) return what they wrote, read back.  They write
into ``job_folder``, where a stopped job goes on when it is called again, or into a fresh folder under the
session's checkpoint folder.  ``change`` names a change of the store in that folder: each name applies once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import analyses, collections, ingest, shapers, sketches, titled
from quire.operators import history as history_ops
from quire import streaming
from quire.plans import dashboard, harvest, history
from quire.session import scratch_path
from quire.sources.tables import read_table


def _books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "books")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "harvest_requests")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "result_pages")


# The nineteen analyses -------------------------------------------------------

def format_availability(spark: SparkSession, root: str) -> DataFrame:
    return analyses.format_availability(_books(spark, root))


def top_publisher(spark: SparkSession, root: str) -> DataFrame:
    return analyses.top_publisher(_books(spark, root))


def five_star_books(spark: SparkSession, root: str) -> DataFrame:
    return analyses.five_star_books(_books(spark, root))


def most_expensive_books(spark: SparkSession, root: str) -> DataFrame:
    return analyses.most_expensive_books(_books(spark, root))


def long_recent_books(spark: SparkSession, root: str) -> DataFrame:
    return analyses.long_recent_books(_books(spark, root))


def discounted_books(spark: SparkSession, root: str) -> DataFrame:
    return analyses.discounted_books(_books(spark, root))


def pages_by_format(spark: SparkSession, root: str) -> DataFrame:
    return analyses.pages_by_format(_books(spark, root))


def top_author_strings(spark: SparkSession, root: str) -> DataFrame:
    return analyses.top_author_strings(_books(spark, root))


def prolific_publishers(spark: SparkSession, root: str) -> DataFrame:
    return analyses.prolific_publishers(_books(spark, root))


def pages_by_category_string(spark: SparkSession, root: str) -> DataFrame:
    return analyses.pages_by_category_string(_books(spark, root))


def many_author_books(spark: SparkSession, root: str) -> DataFrame:
    return analyses.many_author_books(_books(spark, root))


def ratings_count_above_rating(spark: SparkSession, root: str) -> DataFrame:
    return analyses.ratings_count_above_rating(_books(spark, root))


def same_author_same_date(spark: SparkSession, root: str) -> DataFrame:
    return analyses.same_author_same_date(_books(spark, root))


def priciest_publish_date(spark: SparkSession, root: str) -> DataFrame:
    return analyses.priciest_publish_date(_books(spark, root))


def consecutive_year_authors(spark: SparkSession, root: str) -> DataFrame:
    return analyses.consecutive_year_authors(_books(spark, root))


def multi_publisher_author_years(spark: SparkSession, root: str) -> DataFrame:
    return analyses.multi_publisher_author_years(_books(spark, root))


def list_price_by_format(spark: SparkSession, root: str) -> DataFrame:
    return analyses.list_price_by_format(_books(spark, root))


def rating_outliers(spark: SparkSession, root: str) -> DataFrame:
    return analyses.rating_outliers(_books(spark, root))


def best_large_publishers(spark: SparkSession, root: str) -> DataFrame:
    return analyses.best_large_publishers(_books(spark, root))


# The questions as their titles ask them --------------------------------------

def best_mean_rated_publisher(spark: SparkSession, root: str) -> DataFrame:
    return titled.best_mean_rated_publisher(_books(spark, root))


def best_mean_rated_large_publishers(spark: SparkSession, root: str) -> DataFrame:
    return titled.best_mean_rated_large_publishers(_books(spark, root))


def long_recent_books_inclusive(spark: SparkSession, root: str) -> DataFrame:
    return titled.long_recent_books_inclusive(_books(spark, root))


def top_individual_authors(spark: SparkSession, root: str) -> DataFrame:
    return titled.top_individual_authors(_books(spark, root))


def pages_by_each_category(spark: SparkSession, root: str) -> DataFrame:
    return titled.pages_by_each_category(_books(spark, root))


def books_by_author_count(spark: SparkSession, root: str) -> DataFrame:
    return titled.books_by_author_count(read_table(spark, root, "volume_records"))


def ratings_count_above_mean(spark: SparkSession, root: str) -> DataFrame:
    return titled.ratings_count_above_mean(_books(spark, root))


def same_author_same_year(spark: SparkSession, root: str) -> DataFrame:
    return titled.same_author_same_year(_books(spark, root))


def priciest_publish_year(spark: SparkSession, root: str) -> DataFrame:
    return titled.priciest_publish_year(_books(spark, root))


def three_year_run_authors(spark: SparkSession, root: str) -> DataFrame:
    return titled.three_year_run_authors(_books(spark, root))


def authors_several_publishers_year(spark: SparkSession, root: str) -> DataFrame:
    return titled.authors_several_publishers_year(_books(spark, root))


def retail_price_by_format(spark: SparkSession, root: str) -> DataFrame:
    return titled.retail_price_by_format(_books(spark, root))


# Chart series ------------------------------------------------------------------

def sorted_expensive_books(spark: SparkSession, root: str) -> DataFrame:
    return shapers.sorted_expensive_books(_books(spark, root))


def sorted_prolific_publishers(spark: SparkSession, root: str) -> DataFrame:
    return shapers.sorted_prolific_publishers(_books(spark, root))


def author_count_totals(spark: SparkSession, root: str) -> DataFrame:
    return shapers.author_count_totals(_books(spark, root))


def list_price_by_format_rows(spark: SparkSession, root: str) -> DataFrame:
    return shapers.list_price_by_format_rows(_books(spark, root))


def author_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    return shapers.author_share_of_total(_books(spark, root))


def category_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    return shapers.category_share_of_total(_books(spark, root))


# Collections, audits and folded names ------------------------------------------

def collection_counts(spark: SparkSession, root: str) -> DataFrame:
    return collections.collection_counts(_books(spark, root))


def format_availability_by_collection(spark: SparkSession, root: str) -> DataFrame:
    return collections.format_availability_by_collection(_books(spark, root))


def most_expensive_by_collection(spark: SparkSession, root: str) -> DataFrame:
    return collections.most_expensive_by_collection(_books(spark, root))


def top_publisher_by_collection(spark: SparkSession, root: str) -> DataFrame:
    return collections.top_publisher_by_collection(_books(spark, root))


def books_in_several_collections(spark: SparkSession, root: str) -> DataFrame:
    return collections.books_in_several_collections(_books(spark, root))


def store_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    return collections.store_duplicate_audit(_books(spark, root))


def top_publisher_folded(spark: SparkSession, root: str) -> DataFrame:
    return collections.top_publisher_folded(_books(spark, root))


def prolific_publishers_folded(spark: SparkSession, root: str) -> DataFrame:
    return collections.prolific_publishers_folded(_books(spark, root))


# Sketches ------------------------------------------------------------------------

def approx_distinct_authors_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_authors_by_publisher(_books(spark, root))


def approx_top_individual_authors(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_individual_authors(_books(spark, root))


def approx_page_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_page_count_quantiles(_books(spark, root))


def approx_distinct_books_by_collection(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_books_by_collection(_books(spark, root))


# Ingest --------------------------------------------------------------------------

def clean_requests(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests; the job writes the rejected ones with their reason beside them."""
    out = scratch_path(spark, "requests")
    clean, rejected = ingest.split_requests(_requests(spark, root))
    harvest.write_once(spark, rejected, f"{out}/rejected_requests")
    return harvest.write_once(spark, clean, f"{out}/requests")


def parse_pages(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_pages(_pages(spark, root)).select(
        "request_id", "start_index", "status", "fetched_at", "parsed", "n_items"
    )


def cut_pages(spark: SparkSession, root: str) -> DataFrame:
    return ingest.cut_pages(_pages(spark, root), _requests(spark, root))


def harvest_fetch_loop(spark: SparkSession, root: str) -> DataFrame:
    return ingest.harvest_fetch_loop(_pages(spark, root), _requests(spark, root))


def explode_volumes(spark: SparkSession, root: str) -> DataFrame:
    return ingest.explode_volumes(_pages(spark, root), _requests(spark, root))


def limit_per_request(spark: SparkSession, root: str) -> DataFrame:
    return ingest.limit_per_request(_pages(spark, root), _requests(spark, root))


def validate_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Rejected volumes with their reasons, written as the harvest job writes them."""
    out = scratch_path(spark, "rejects")
    rejects = ingest.validate_volumes(_pages(spark, root), _requests(spark, root))
    return harvest.write_once(spark, rejects, f"{out}/rejects")


def flatten_volumes(spark: SparkSession, root: str) -> DataFrame:
    return ingest.flatten_volumes(_pages(spark, root), _requests(spark, root))


def dedupe_batch(spark: SparkSession, root: str) -> DataFrame:
    return ingest.dedupe_batch(_pages(spark, root), _requests(spark, root))


def harvest_to_batches(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    out = job_folder or scratch_path(spark, "harvest")
    return harvest.harvest_pages(spark, _requests(spark, root), _pages(spark, root), out)


def flatten_volume_records(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    out = job_folder or scratch_path(spark, "decoded")
    records = read_table(spark, root, "volume_records")
    return harvest.harvest_volume_records(spark, _requests(spark, root), records, out)


def harvest_report(spark: SparkSession, root: str) -> DataFrame:
    return ingest.harvest_report(_pages(spark, root), _requests(spark, root))


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.reject_reason_summary(
        _pages(spark, root), _requests(spark, root), read_table(spark, root, "volume_records")
    )


# Store ---------------------------------------------------------------------------


def refresh_store_from_harvest(spark: SparkSession, root: str, job_folder: str | None = None,
                               change: str = "refresh") -> DataFrame:
    out = job_folder or scratch_path(spark, "refresh")
    return harvest.refresh_store(
        spark, _books(spark, root), _requests(spark, root), _pages(spark, root), out, change
    )


def analysis_dashboard(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    out = job_folder or scratch_path(spark, "dashboard")
    return dashboard.write_dashboard(spark, _books(spark, root), out)


# Streams -----------------------------------------------------------------------

def stream_page_status_hourly(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    return streaming.page_status_hourly(spark, root, job_folder or scratch_path(spark, "page-status"))


def stream_volume_dedupe(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    return streaming.volume_dedupe(spark, root, job_folder or scratch_path(spark, "volume-dedupe"))


def stream_reject_counts(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    return streaming.reject_counts(
        spark, root, _requests(spark, root), job_folder or scratch_path(spark, "reject-counts")
    )


def stream_store_commands(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    return streaming.store_commands(
        spark,
        root,
        _books(spark, root),
        read_table(spark, root, "book_batches"),
        job_folder or scratch_path(spark, "store-commands"),
    )


def stream_pages_to_store(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    return streaming.pages_to_store(
        spark, root, _books(spark, root), _requests(spark, root), job_folder or scratch_path(spark, "pages-to-store")
    )


def stream_next_pages(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    return streaming.next_pages(spark, root, _requests(spark, root), job_folder or scratch_path(spark, "next-pages"))


# Catalogue audits ----------------------------------------------------------------

def publisher_spellings(spark: SparkSession, root: str) -> DataFrame:
    return collections.publisher_spellings(_books(spark, root))


def price_by_currency(spark: SparkSession, root: str) -> DataFrame:
    return collections.price_by_currency(_books(spark, root))


def collection_freshness(spark: SparkSession, root: str) -> DataFrame:
    return ingest.collection_freshness(_pages(spark, root), _requests(spark, root), _books(spark, root))


def harvest_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ingest.harvest_coverage(
        _pages(spark, root), _requests(spark, root), read_table(spark, root, "volume_records"))


# Repeated harvests ---------------------------------------------------------------

def _batches(spark: SparkSession, root: str, out: str) -> DataFrame:
    return history.write_batches(
        spark, _requests(spark, root), _pages(spark, root), read_table(spark, root, "volume_records"), out)


def monthly_store_runs(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    out = job_folder or scratch_path(spark, "monthly")
    return history.monthly_store_runs(spark, _books(spark, root), _batches(spark, root, out), out)


def resumable_harvest(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    out = job_folder or scratch_path(spark, "harvest-runs")
    return history.resumable_harvest(spark, _requests(spark, root), _pages(spark, root), out)


def collection_history(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    out = job_folder or scratch_path(spark, "history")
    return history.record_history(spark, _batches(spark, root, out), out)


def price_changes(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    out = job_folder or scratch_path(spark, "prices")
    return history_ops.price_changes(_batches(spark, root, out))


def unified_catalogue(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    out = job_folder or scratch_path(spark, "catalogue")
    return harvest.write_once(spark, history_ops.unified_catalogue(_batches(spark, root, out)), f"{out}/catalogue")


def group_editions(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    out = job_folder or scratch_path(spark, "editions")
    return history.group_editions(spark, unified_catalogue(spark, root, out), out)


def update_stored_volumes(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    out = job_folder or scratch_path(spark, "update")
    return history.update_stored_volumes(spark, _books(spark, root), _batches(spark, root, out), out)


def publisher_growth(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    out = job_folder or scratch_path(spark, "growth")
    return history.publisher_growth(spark, _batches(spark, root, out), out)


def repair_store(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    return history.repair_store(spark, _books(spark, root), job_folder or scratch_path(spark, "repair"))


def search_catalogue(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    out = job_folder or scratch_path(spark, "search")
    return history.search_catalogue(spark, _requests(spark, root), _batches(spark, root, out), out)
