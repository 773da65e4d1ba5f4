"""Per-collection reports and store audits.

A collection is every stored row of one search term.  Keys compare after
trimming outer white space, with case kept, because the same term was often
typed with stray spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import book_type, fold_text, trim_outer
from quire.operators.analyses import SQL_WHITESPACE, rows_of_keys
from quire.schema import BOOK_COLUMNS


def collection_counts(books: DataFrame) -> DataFrame:
    """Rows stored per exact search key, as listed before a store."""
    return books.groupBy(F.col("search_key").alias("category")).agg(
        F.count(F.lit(1)).alias("record_count")
    )


COLLECTION_COUNTS_SQL = """
SELECT search_key AS category, count(*) AS record_count FROM books GROUP BY search_key
"""


def format_availability_by_collection(books: DataFrame) -> DataFrame:
    """Per trimmed search key and format: rows and rows for sale."""
    return books.groupBy(
        trim_outer("search_key").alias("search_key"), book_type().alias("book_type")
    ).agg(
        F.count(F.lit(1)).alias("total_books"),
        F.count_if(F.col("saleability") == "FOR_SALE").alias("availability"),
    )


FORMAT_AVAILABILITY_BY_COLLECTION_SQL = f"""
SELECT trim(search_key, {SQL_WHITESPACE}) AS search_key,
       CASE WHEN isEbook THEN 'ebook' ELSE 'physical book' END AS book_type,
       count(*) AS total_books, count(*) FILTER (WHERE saleability = 'FOR_SALE') AS availability
FROM books GROUP BY 1, 2
"""


def most_expensive_by_collection(books: DataFrame, k: int = 5) -> DataFrame:
    """Per trimmed search key, the ``k`` rows with the highest retail price.

    ``row_number() <= k`` lets Spark cut each key to ``k`` rows on the map side
    before the shuffle, so a collection holding a large share of the store
    sends only ``k`` rows per input partition.
    """
    w = Window.partitionBy("search_key").orderBy(
        F.desc_nulls_last("amount_retailPrice"),
        F.asc_nulls_first("book_title"),
        F.asc_nulls_first("book_id"),
    )
    return (
        books.select(
            trim_outer("search_key").alias("search_key"),
            "book_id",
            "book_title",
            "amount_retailPrice",
        )
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("search_key", "rank", "book_id", "book_title", "amount_retailPrice")
    )


MOST_EXPENSIVE_BY_COLLECTION_SQL = f"""
SELECT * FROM (
  SELECT trim(search_key, {SQL_WHITESPACE}) AS search_key,
         CAST(row_number() OVER (PARTITION BY trim(search_key, {SQL_WHITESPACE})
              ORDER BY amount_retailPrice DESC NULLS LAST, book_title ASC NULLS FIRST, book_id ASC) AS INTEGER) AS rank,
         book_id, book_title, amount_retailPrice
  FROM books) WHERE rank <= 5
"""


def top_publisher_by_collection(books: DataFrame) -> DataFrame:
    """Per trimmed search key, the publisher with the most rows (``'NA'`` and NULL left out)."""
    counts = (
        books.where(F.col("publisher") != "NA")
        .groupBy(trim_outer("search_key").alias("search_key"), "publisher")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("search_key").orderBy(F.desc("count"), F.asc("publisher"))
    return (
        counts.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("search_key", "publisher", "count")
    )


TOP_PUBLISHER_BY_COLLECTION_SQL = f"""
SELECT search_key, publisher, count FROM (
  SELECT trim(search_key, {SQL_WHITESPACE}) AS search_key, publisher, count(*) AS count,
         row_number() OVER (PARTITION BY trim(search_key, {SQL_WHITESPACE}) ORDER BY count(*) DESC, publisher ASC) AS r
  FROM books WHERE publisher <> 'NA' GROUP BY 1, 2) WHERE r = 1
"""


def books_in_several_collections(books: DataFrame) -> DataFrame:
    """Volumes stored under at least two distinct trimmed search keys, with those keys sorted."""
    pairs = books.select("book_id", trim_outer("search_key").alias("key")).distinct()
    return (
        pairs.groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("collection_count"), F.sort_array(F.collect_list("key")).alias("search_keys"))
        .where(F.col("collection_count") >= 2)
    )


BOOKS_IN_SEVERAL_COLLECTIONS_SQL = f"""
SELECT book_id, count(*) AS collection_count, list_sort(list(k)) AS search_keys FROM (
  SELECT DISTINCT book_id, trim(search_key, {SQL_WHITESPACE}) AS k FROM books)
GROUP BY book_id HAVING count(*) >= 2
"""


def store_duplicate_audit(books: DataFrame) -> DataFrame:
    """Volumes stored more than once under the same exact key, with the number of distinct versions.

    Rows are counted by key and id first.  Only rows of repeated ones are then compared in all 25 columns:
    identical rows collapse (partially on the map side), and what is left are the versions.
    """
    present = books.where("search_key IS NOT NULL AND book_id IS NOT NULL")
    counts = present.groupBy("search_key", "book_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = rows_of_keys(present, counts, F.col("n") > 1, ["search_key", "book_id"])
    versions = repeated.groupBy(*BOOK_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("search_key", "book_id")
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("version_count"))
        .where(F.col("row_count") > 1)
    )


STORE_DUPLICATE_AUDIT_SQL = """
SELECT search_key, book_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count FROM (
  SELECT *, count(*) AS n FROM books GROUP BY ALL)
GROUP BY search_key, book_id HAVING sum(n) > 1
"""


def _folded_publisher_counts(books: DataFrame) -> DataFrame:
    """Row counts per folded publisher.

    Rows are counted per exact publisher first, so the Python fold runs once
    per distinct spelling rather than once per row.
    """
    exact = books.groupBy("publisher").agg(F.count(F.lit(1)).alias("_n"))
    return (
        exact.select(fold_text("publisher").alias("publisher_key"), "_n")
        .groupBy("publisher_key")
        .agg(F.sum("_n").cast("bigint").alias("book_count"))
    )


def top_publisher_folded(books: DataFrame) -> DataFrame:
    """The publisher with the most rows when case, accents and outer spaces are ignored."""
    return (
        _folded_publisher_counts(books.where(F.col("publisher").isNotNull()))
        .where(F.col("publisher_key") != "na")
        .orderBy(F.desc("book_count"), F.asc("publisher_key"))
        .limit(1)
        .select("publisher_key", F.col("book_count").alias("count"))
    )


def prolific_publishers_folded(books: DataFrame, more_than: int = 10) -> DataFrame:
    """Folded publishers with more than ``more_than`` rows; NULL publishers form one group."""
    return _folded_publisher_counts(books).where(F.col("book_count") > more_than)


def publisher_spellings(books: DataFrame) -> DataFrame:
    """Folded publisher names stored under more than one exact spelling, with those spellings.

    An audit of the case- and accent-insensitive reports: which stored
    spellings were counted together, and how many rows they hold in all.
    """
    exact = books.where(F.col("publisher").isNotNull()).groupBy("publisher").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        exact.select(fold_text("publisher").alias("publisher_key"), "publisher", "_n")
        .groupBy("publisher_key")
        .agg(
            F.sort_array(F.collect_list("publisher")).alias("spellings"),
            F.count(F.lit(1)).alias("spelling_count"),
            F.sum("_n").cast("bigint").alias("book_count"),
        )
        .where(F.col("spelling_count") > 1)
    )


def price_by_currency(books: DataFrame) -> DataFrame:
    """Mean list and retail price per retail currency and format.

    Prices are stored in their own currency and never converted, so means are
    only meaningful within one currency.  Unpriced rows (0) are counted in
    ``books`` and the means, and separately excluded in ``priced_books``.
    """
    return books.groupBy(
        F.col("currencyCode_retailPrice").alias("currency"),
        book_type("ebook", "physical_book").alias("book_type"),
    ).agg(
        F.count(F.lit(1)).alias("books"),
        F.count_if(F.col("amount_retailPrice") > 0).alias("priced_books"),
        F.avg("amount_listPrice").alias("avg_list_price"),
        F.avg("amount_retailPrice").alias("avg_retail_price"),
    )


PRICE_BY_CURRENCY_SQL = """
SELECT currencyCode_retailPrice AS currency,
       CASE WHEN isEbook THEN 'ebook' ELSE 'physical_book' END AS book_type,
       count(*) AS books, count(*) FILTER (WHERE amount_retailPrice > 0) AS priced_books,
       avg(amount_listPrice) AS avg_list_price, avg(amount_retailPrice) AS avg_retail_price
FROM books GROUP BY 1, 2
"""
