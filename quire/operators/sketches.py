"""Approximate catalogue statistics.

Distinct counts use HyperLogLog++ and quantiles use Spark's
Greenwald-Khanna summaries; both merge partial sketches across partitions, so
their memory does not grow with the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import author_names, book_type, trim_outer

# Relative standard deviation asked of HyperLogLog++.  At 1% an error of 5% is five deviations away, so
# it stays out of reach over many groups too.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_authors_by_publisher(books: DataFrame) -> DataFrame:
    """Estimated distinct individual authors per exact publisher; groups without names give 0."""
    return (
        books.select("publisher", F.explode_outer(author_names()).alias("author"))
        .groupBy("publisher")
        .agg(F.approx_count_distinct("author", DISTINCT_RSD).alias("distinct_authors"))
    )


def approx_top_individual_authors(books: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent individual authors with their row counts.

    Counting per name is a partially aggregated group-by, which is exact and
    as cheap as a frequency sketch here; the top ``k`` is taken without a full sort.
    """
    return (
        books.select(F.explode(author_names()).alias("author"))
        .groupBy("author")
        .agg(F.count(F.lit(1)).alias("book_count"))
        .orderBy(F.desc("book_count"), F.asc("author"))
        .limit(k)
    )


def approx_page_count_quantiles(books: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile page counts per format."""
    q = F.percentile_approx("pageCount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        books.where(F.col("pageCount").isNotNull())
        .groupBy(book_type("ebook", "physical_book").alias("book_type"))
        .agg(q.alias("_q"))
        .select(
            "book_type",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_distinct_books_by_collection(books: DataFrame) -> DataFrame:
    """Estimated distinct volumes per trimmed search key."""
    return books.groupBy(trim_outer("search_key").alias("search_key")).agg(
        F.approx_count_distinct("book_id", DISTINCT_RSD).alias("distinct_books")
    )
