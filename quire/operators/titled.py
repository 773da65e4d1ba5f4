"""Analyses that answer the catalogue questions as they are worded.

The established definitions of several questions (``quire.operators.analyses``)
compute something narrower than their wording.  These variants answer the
wording: they split author and category lists into individual names, use the
numeric year, exclude sentinels where a question implies real values, and
take means where a question says "average".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import author_names, category_names, lead_year
from quire.operators.analyses import (
    SQL_AUTHOR_NAMES,
    SQL_WHITESPACE,
    SQL_YEAR,
    _price_by_format,
    long_recent_books,
    rows_of_keys,
)

# Relative tolerance under which two means count as tied.
MEAN_TIE_TOLERANCE = 1e-9


def _keep_top_mean(groups: DataFrame, value: str) -> DataFrame:
    """Rows of ``groups`` whose ``value`` equals the global maximum within the tie tolerance.

    The maximum is one global row, so broadcasting it is bounded.
    """
    top = groups.agg(F.max(value).alias("_top"))
    v, t = F.col(value), F.col("_top")
    return (
        groups.crossJoin(F.broadcast(top))
        .where(v >= t - F.abs(t) * MEAN_TIE_TOLERANCE)
        .drop("_top")
    )


def best_mean_rated_publisher(books: DataFrame) -> DataFrame:
    """Named publishers with the highest mean rating over their rated (non-zero) rows."""
    groups = (
        books.where((F.col("publisher") != "NA") & (F.col("averageRating") > 0))
        .groupBy("publisher")
        .agg(F.avg("averageRating").alias("avg_rating"), F.count(F.lit(1)).alias("rated_books"))
    )
    return _keep_top_mean(groups, "avg_rating")


BEST_MEAN_RATED_PUBLISHER_SQL = """
WITH g AS (SELECT publisher, avg(averageRating) AS avg_rating, count(*) AS rated_books FROM books
           WHERE publisher <> 'NA' AND averageRating > 0 GROUP BY publisher)
SELECT * FROM g WHERE avg_rating >= (SELECT max(avg_rating) FROM g) * (1 - 1e-9)
"""


def best_mean_rated_large_publishers(books: DataFrame, more_than: int = 10) -> DataFrame:
    """Among named publishers with more than ``more_than`` rows, those with the highest mean rating of rated rows."""
    rating = F.col("averageRating")
    groups = (
        books.where(F.col("publisher") != "NA")
        .groupBy("publisher")
        .agg(
            F.avg(F.when(rating > 0, rating)).alias("avg_rating"),
            F.count(F.lit(1)).alias("book_count"),
        )
        .where((F.col("book_count") > more_than) & F.col("avg_rating").isNotNull())
    )
    return _keep_top_mean(groups, "avg_rating").withColumn("ranks", F.lit(1).cast("bigint"))


BEST_MEAN_RATED_LARGE_PUBLISHERS_SQL = """
WITH g AS (SELECT publisher, avg(CASE WHEN averageRating > 0 THEN averageRating END) AS avg_rating,
                  count(*) AS book_count FROM books
           WHERE publisher <> 'NA' GROUP BY publisher HAVING count(*) > 10)
SELECT publisher, avg_rating, book_count, CAST(1 AS BIGINT) AS ranks FROM g
WHERE avg_rating IS NOT NULL AND avg_rating >= (SELECT max(avg_rating) FROM g) * (1 - 1e-9)
"""


def long_recent_books_inclusive(books: DataFrame) -> DataFrame:
    """Rows published after 2010 with at least 500 pages."""
    return long_recent_books(books, inclusive=True)


LONG_RECENT_BOOKS_INCLUSIVE_SQL = f"""
SELECT book_title, publish_year, pageCount FROM books
WHERE ({SQL_YEAR}) > 2010 AND pageCount >= 500
"""


def _author_rows(books: DataFrame, *cols) -> DataFrame:
    return books.select(*cols, F.explode(author_names()).alias("author"))


def top_individual_authors(books: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` individual authors named by the most rows; ties by name."""
    return (
        _author_rows(books)
        .groupBy("author")
        .agg(F.count(F.lit(1)).alias("book_count"))
        .orderBy(F.desc("book_count"), F.asc("author"))
        .limit(k)
    )


TOP_INDIVIDUAL_AUTHORS_SQL = f"""
SELECT author, count(*) AS book_count FROM (
  SELECT unnest({SQL_AUTHOR_NAMES}) AS author FROM books)
GROUP BY author ORDER BY book_count DESC, author ASC LIMIT 3
"""


def pages_by_each_category(books: DataFrame) -> DataFrame:
    """Mean page count per individual category; a row counts in each category it lists."""
    return (
        books.select(F.explode(category_names()).alias("category"), "pageCount")
        .groupBy("category")
        .agg(F.avg("pageCount").alias("page_count"))
    )


PAGES_BY_EACH_CATEGORY_SQL = f"""
SELECT category, avg(pageCount) AS page_count FROM (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(categories, ','),
           lambda x: trim(x, {SQL_WHITESPACE})), lambda x: x <> ''))) AS category, pageCount
  FROM books WHERE categories NOT IN ('NA', ''))
GROUP BY category
"""


def books_by_author_count(volume_records: DataFrame, more_than: int = 3) -> DataFrame:
    """Decoded volumes with more than ``more_than`` authors, counted from the author list itself."""
    authors = F.col("volumeInfo.authors")
    return (
        volume_records.dropDuplicates(["request_id", "seq"])
        .select(
            "request_id",
            "seq",
            F.col("id").alias("book_id"),
            F.col("volumeInfo.title").alias("book_title"),
            F.when(authors.isNull(), F.lit(0)).otherwise(F.size(authors)).cast("int").alias("author_count"),
        )
        .where(F.col("author_count") > more_than)
    )


BOOKS_BY_AUTHOR_COUNT_SQL = """
SELECT DISTINCT request_id, seq, id AS book_id, volumeInfo.title AS book_title,
       CAST(coalesce(len(volumeInfo.authors), 0) AS INTEGER) AS author_count
FROM volume_records WHERE coalesce(len(volumeInfo.authors), 0) > 3
"""


def ratings_count_above_mean(books: DataFrame) -> DataFrame:
    """Rows with more ratings than the mean ratings count of all rows (one broadcast global row)."""
    mean = books.agg(F.avg("ratingsCount").alias("_m"))
    return (
        books.crossJoin(F.broadcast(mean))
        .where(F.col("ratingsCount") > F.col("_m"))
        .select("book_title", "ratingsCount")
    )


RATINGS_COUNT_ABOVE_MEAN_SQL = """
SELECT book_title, ratingsCount FROM books
WHERE ratingsCount > (SELECT avg(ratingsCount) FROM books)
"""


def same_author_same_year(books: DataFrame) -> DataFrame:
    """One row per (row, individual author) whose (author, year) pair occurs in at least two rows.

    A pair with a large share of the rows is matched without a shuffle, see ``rows_of_keys``.
    """
    rows = _author_rows(books, "book_title", lead_year("publish_year").alias("year")).where(
        F.col("year") > 0
    )
    counts = rows.groupBy("author", "year").agg(F.count(F.lit(1)).alias("n"))
    return rows_of_keys(rows, counts, F.col("n") >= 2, ["author", "year"]).select("book_title", "author", "year")


SAME_AUTHOR_SAME_YEAR_SQL = f"""
WITH r AS (SELECT book_title, unnest({SQL_AUTHOR_NAMES}) AS author, {SQL_YEAR} AS year FROM books)
SELECT book_title, author, year FROM r
WHERE year > 0 AND (author, year) IN (
  SELECT (author, year) FROM r WHERE year > 0 GROUP BY author, year HAVING count(*) >= 2)
"""


def priciest_publish_year(books: DataFrame) -> DataFrame:
    """The numeric publication year with the highest mean retail price; ties to the earlier year."""
    return (
        books.select(lead_year("publish_year").alias("year"), "amount_retailPrice")
        .where(F.col("year") > 0)
        .groupBy("year")
        .agg(F.avg("amount_retailPrice").alias("avg_price"))
        .orderBy(F.desc_nulls_last("avg_price"), F.asc("year"))
        .limit(1)
    )


PRICIEST_PUBLISH_YEAR_SQL = f"""
SELECT year, avg(amount_retailPrice) AS avg_price FROM (
  SELECT {SQL_YEAR} AS year, amount_retailPrice FROM books) WHERE year > 0
GROUP BY year ORDER BY avg_price DESC NULLS LAST, year ASC LIMIT 1
"""


def three_year_run_authors(books: DataFrame) -> DataFrame:
    """Count individual authors with rows in three consecutive years (any number per year).

    After reducing to distinct (author, year) pairs each author's window holds
    at most one row per four-digit year.
    """
    pairs = (
        _author_rows(books, lead_year("publish_year").alias("y"))
        .where(F.col("y") > 0)
        .select("author", "y")
        .distinct()
    )
    w = Window.partitionBy("author").orderBy("y")
    y = F.col("y")
    runs = pairs.withColumns({"_prev": F.lag(y).over(w), "_next": F.lead(y).over(w)}).where(
        (F.col("_prev") == y - 1) & (F.col("_next") == y + 1)
    )
    return runs.agg(F.count_distinct("author").alias("author_count"))


THREE_YEAR_RUN_AUTHORS_SQL = f"""
WITH p AS (SELECT DISTINCT author, y FROM (
  SELECT unnest({SQL_AUTHOR_NAMES}) AS author, {SQL_YEAR} AS y FROM books) WHERE y > 0)
SELECT count(DISTINCT a.author) AS author_count FROM p a
JOIN p b ON b.author = a.author AND b.y = a.y - 1
JOIN p c ON c.author = a.author AND c.y = a.y + 1
"""


def authors_several_publishers_year(books: DataFrame) -> DataFrame:
    """Individual authors with at least two distinct named publishers in one numeric year.

    Counting goes through (author, year, publisher) first, so each step is a
    plain partially aggregated group-by.
    """
    rows = _author_rows(
        books.where(F.col("publisher") != "NA"),
        lead_year("publish_year").alias("year"),
        "publisher",
    ).where(F.col("year") > 0)
    per_publisher = rows.groupBy("author", "year", "publisher").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_publisher.groupBy("author", "year")
        .agg(F.sum("n").alias("book_count"), F.count(F.lit(1)).alias("publisher_count"))
        .where(F.col("publisher_count") >= 2)
    )


AUTHORS_SEVERAL_PUBLISHERS_YEAR_SQL = f"""
SELECT author, year, count(*) AS book_count, count(DISTINCT publisher) AS publisher_count FROM (
  SELECT unnest({SQL_AUTHOR_NAMES}) AS author, {SQL_YEAR} AS year, publisher FROM books
  WHERE publisher <> 'NA') WHERE year > 0
GROUP BY author, year HAVING count(DISTINCT publisher) >= 2
"""


def retail_price_by_format(books: DataFrame) -> DataFrame:
    """One row: mean retail price of physical books and of ebooks, 0.0 for an absent format."""
    return _price_by_format(books, "amount_retailPrice")


RETAIL_PRICE_BY_FORMAT_SQL = """
SELECT coalesce(avg(CASE WHEN isEbook THEN NULL ELSE amount_retailPrice END), 0.0) AS avg_physical_price,
       coalesce(avg(CASE WHEN isEbook THEN amount_retailPrice END), 0.0) AS avg_ebook_price
FROM books
"""
