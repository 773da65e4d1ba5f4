"""The nineteen catalogue analyses over the flat books table.

Each function takes the books DataFrame and returns a lazy DataFrame with the
columns the analysis has always reported.  The analyses keep the catalogue's
established definitions, which in a few places are narrower than the wording
of the question; ``quire.operators.titled`` answers the questions as worded.

Shared rules: every stored row counts, repeats included; strings compare
exactly; NULLs fail comparisons, are skipped by means and extremes and form one
group as a key.  Missing values in the store are sentinels (``'NA'``, ``''``, 0)
and take part in groups and means like any other value.

Each analysis has a DuckDB statement beside it (``*_SQL``) that states the same
result over a view named ``books``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import book_type, lead_year

# Shared SQL fragments for the DuckDB statements.
SQL_YEAR = (
    "CASE WHEN publish_year IS NULL THEN NULL "
    "ELSE coalesce(TRY_CAST(regexp_extract(publish_year, '^([0-9]{1,4})', 1) AS BIGINT), 0) END"
)
SQL_WHITESPACE = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
SQL_AUTHOR_NAMES = (
    "list_distinct(list_filter(list_transform(string_split(book_authors, ','), "
    f"lambda x: trim(x, {SQL_WHITESPACE})), lambda x: x <> ''))"
)


def format_availability(books: DataFrame) -> DataFrame:
    """Books per format (ebook or physical) and how many of them are for sale."""
    return books.groupBy(book_type().alias("book_type")).agg(
        F.count(F.lit(1)).alias("total_books"),
        F.count_if(F.col("saleability") == "FOR_SALE").alias("availability"),
    )


FORMAT_AVAILABILITY_SQL = """
SELECT CASE WHEN isEbook THEN 'ebook' ELSE 'physical book' END AS book_type,
       count(*) AS total_books,
       count(*) FILTER (WHERE saleability = 'FOR_SALE') AS availability
FROM books GROUP BY 1
"""


def _publisher(collation: str | None):
    """The publisher column, compared under ``collation`` when one is given.

    With a collation such as ``'UNICODE_CI_AI'`` (case- and accent-insensitive)
    spellings that compare equal form one group, shown by one of its spellings.
    """
    if collation is None:
        return F.col("publisher")
    return F.collate("publisher", collation).alias("publisher")


def _plain(df: DataFrame, collation: str | None) -> DataFrame:
    if collation is None:
        return df
    return df.withColumn("publisher", F.col("publisher").cast("string"))


def top_publisher(books: DataFrame, k: int = 1, collation: str | None = None) -> DataFrame:
    """The publisher with the most stored rows, ``'NA'`` and NULL left out; ties to the smaller name."""
    return _plain(
        books.where(F.col("publisher") != "NA")
        .groupBy(_publisher(collation))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("publisher"))
        .limit(k),
        collation,
    )


TOP_PUBLISHER_SQL = """
SELECT publisher, count(*) AS count FROM books WHERE publisher <> 'NA'
GROUP BY publisher ORDER BY count DESC, publisher ASC LIMIT 1
"""


def five_star_books(books: DataFrame, rating: float = 5.0) -> DataFrame:
    """The publisher of every row rated exactly ``rating``; nothing is aggregated."""
    return books.where(F.col("averageRating") == rating).select("publisher", "averageRating")


FIVE_STAR_BOOKS_SQL = "SELECT publisher, averageRating FROM books WHERE averageRating = 5.0"


def most_expensive_books(books: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest retail price; ties by title, NULL title first."""
    return (
        books.select(F.col("book_title").alias("books"), "amount_retailPrice")
        .orderBy(F.desc_nulls_last("amount_retailPrice"), F.asc_nulls_first("books"))
        .limit(k)
    )


MOST_EXPENSIVE_BOOKS_SQL = """
SELECT book_title AS books, amount_retailPrice FROM books
ORDER BY amount_retailPrice DESC NULLS LAST, books ASC NULLS FIRST LIMIT 5
"""


def long_recent_books(books: DataFrame, after: int = 2010, pages: int = 500,
                      inclusive: bool = False) -> DataFrame:
    """Rows published after ``after`` with more than ``pages`` pages (at least, if ``inclusive``)."""
    page_test = F.col("pageCount") >= pages if inclusive else F.col("pageCount") > pages
    return books.where((lead_year("publish_year") > after) & page_test).select(
        "book_title", "publish_year", "pageCount"
    )


LONG_RECENT_BOOKS_SQL = f"""
SELECT book_title, publish_year, pageCount FROM books
WHERE ({SQL_YEAR}) > 2010 AND pageCount > 500
"""


def discounted_books(books: DataFrame, pct: float = 20.0) -> DataFrame:
    """Rows whose retail price is more than ``pct`` percent below the list price.

    The percentage is ``((list - retail) / list) * 100`` in that order; a zero
    list price gives NULL and drops out, an unpriced (0) retail reads as 100% off.
    """
    list_price = F.col("amount_listPrice")
    pct_off = F.try_divide(list_price - F.col("amount_retailPrice"), list_price) * 100
    return books.select("book_title", pct_off.alias("discount_percentage")).where(
        F.col("discount_percentage") > pct
    )


DISCOUNTED_BOOKS_SQL = """
SELECT * FROM (
  SELECT book_title,
         ((amount_listPrice - amount_retailPrice) / NULLIF(amount_listPrice, 0)) * 100 AS discount_percentage
  FROM books) WHERE discount_percentage > 20
"""


def pages_by_format(books: DataFrame) -> DataFrame:
    """Mean page count per format, zero (unknown) page counts included."""
    return books.groupBy(book_type("ebook", "physical_book").alias("book_type")).agg(
        F.avg("pageCount").alias("avg_page_count")
    )


PAGES_BY_FORMAT_SQL = """
SELECT CASE WHEN isEbook THEN 'ebook' ELSE 'physical_book' END AS book_type,
       avg(pageCount) AS avg_page_count
FROM books GROUP BY 1
"""


def top_author_strings(books: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent whole author strings; co-author lists and ``''`` are values too."""
    return (
        books.groupBy("book_authors")
        .agg(F.count(F.lit(1)).alias("book_count"))
        .orderBy(F.desc("book_count"), F.asc_nulls_first("book_authors"))
        .limit(k)
    )


TOP_AUTHOR_STRINGS_SQL = """
SELECT book_authors, count(*) AS book_count FROM books GROUP BY book_authors
ORDER BY book_count DESC, book_authors ASC NULLS FIRST LIMIT 3
"""


def prolific_publishers(books: DataFrame, more_than: int = 10,
                        collation: str | None = None) -> DataFrame:
    """Publishers (exact strings, ``'NA'`` and NULL included) with more than ``more_than`` rows."""
    return _plain(
        books.groupBy(_publisher(collation))
        .agg(F.count(F.lit(1)).alias("book_count"))
        .where(F.col("book_count") > more_than),
        collation,
    )


PROLIFIC_PUBLISHERS_SQL = """
SELECT publisher, count(*) AS book_count FROM books GROUP BY publisher HAVING count(*) > 10
"""


def pages_by_category_string(books: DataFrame) -> DataFrame:
    """Mean page count per whole category string, ``'NA'`` and NULL left out."""
    return (
        books.where(F.col("categories") != "NA")
        .groupBy("categories")
        .agg(F.avg("pageCount").alias("page_count"))
    )


PAGES_BY_CATEGORY_STRING_SQL = """
SELECT categories, avg(pageCount) AS page_count FROM books
WHERE categories <> 'NA' GROUP BY categories
"""


def author_count_by_commas(c: str = "book_authors"):
    """Number of ``','`` in the author string plus one (a comma inside a name counts)."""
    col = F.col(c)
    return (F.length(col) - F.length(F.replace(col, F.lit(","), F.lit(""))) + 1).cast("bigint")


def many_author_books(books: DataFrame, more_than: int = 3) -> DataFrame:
    """Rows whose author string holds more than ``more_than`` names, counted by commas."""
    return books.select("book_title", author_count_by_commas().alias("author_count")).where(
        F.col("author_count") > more_than
    )


def ratings_count_above_rating(books: DataFrame) -> DataFrame:
    """Rows whose ratings count exceeds the same row's star rating."""
    return books.where(F.col("ratingsCount") > F.col("averageRating")).select(
        "book_title", "ratingsCount"
    )


RATINGS_COUNT_ABOVE_RATING_SQL = """
SELECT book_title, ratingsCount FROM books WHERE ratingsCount > averageRating
"""


# A key is common if it holds more than one in this many rows; there are at most as many such keys.
COMMON_KEY_SHARE = 1000


def rows_of_keys(rows: DataFrame, counts: DataFrame, wanted: Column, keys: list[str]) -> DataFrame:
    """Rows whose key satisfies ``wanted``, a condition on ``counts`` (the keys and their rows ``n``).

    Common keys are few by definition, so they are broadcast and their rows stay where they are.  Only
    the rows of other keys are shuffled to their key.
    """
    total = counts.agg(F.sum("n").alias("_total"))
    shares = counts.crossJoin(F.broadcast(total)).withColumn("_common", F.col("n") * COMMON_KEY_SHARE > F.col("_total"))
    common = shares.where("_common").select(*keys, wanted.alias("_wanted"))
    rare = shares.where(~F.col("_common") & wanted).select(*keys)
    tagged = rows.join(F.broadcast(common), keys, "left")
    matched = tagged.where("_wanted").select(*rows.columns)
    return matched.unionByName(
        tagged.where("_wanted IS NULL").select(*rows.columns).join(rare, keys, "left_semi"))


def same_author_same_date(books: DataFrame) -> DataFrame:
    """Rows sharing their whole author string and whole date string with another row.

    The repeated pairs come from a partially aggregated count.  A pair holding a large share of the
    rows (for example no author and no date) is matched without a shuffle, see ``rows_of_keys``.  The sort
    carries the title as a tie breaker so range partitioning can spread one large pair over several
    output partitions.
    """
    keys = ["book_authors", "publish_year"]
    present = books.select("book_title", *keys).where(
        F.col("book_authors").isNotNull() & F.col("publish_year").isNotNull())
    counts = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return rows_of_keys(present, counts, F.col("n") > 1, keys).orderBy(
        "book_authors", "publish_year", F.asc_nulls_first("book_title"))


SAME_AUTHOR_SAME_DATE_SQL = """
SELECT book_title, book_authors, publish_year FROM books
WHERE (book_authors, publish_year) IN (
  SELECT (book_authors, publish_year) FROM books
  WHERE book_authors IS NOT NULL AND publish_year IS NOT NULL
  GROUP BY book_authors, publish_year HAVING count(*) > 1)
ORDER BY book_authors, publish_year
"""


def priciest_publish_date(books: DataFrame) -> DataFrame:
    """The whole date string with the highest mean retail price, shown by its first four characters."""
    return (
        books.groupBy("publish_year")
        .agg(F.avg("amount_retailPrice").alias("avg_price"))
        .orderBy(F.desc_nulls_last("avg_price"), F.asc_nulls_first("publish_year"))
        .limit(1)
        .select(F.substring("publish_year", 1, 4).alias("year"), "avg_price")
    )


PRICIEST_PUBLISH_DATE_SQL = """
SELECT substring(publish_year, 1, 4) AS year, avg_price FROM (
  SELECT publish_year, avg(amount_retailPrice) AS avg_price FROM books GROUP BY publish_year
  ORDER BY avg_price DESC NULLS LAST, publish_year ASC NULLS FIRST LIMIT 1)
"""


def consecutive_year_authors(books: DataFrame) -> DataFrame:
    """Count author strings with a year of exactly one row flanked by rows a year before and after.

    Rows are first reduced to one row per (author string, year) with its count;
    years are at most four digits, so each author's window partition is bounded
    however many rows one author string holds.
    """
    year = lead_year("publish_year")
    per_year = (
        books.where(F.col("book_authors").isNotNull() & year.isNotNull())
        .groupBy("book_authors", year.alias("y"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("book_authors").orderBy("y")
    y = F.col("y")
    runs = per_year.withColumns({"_prev": F.lag(y).over(w), "_next": F.lead(y).over(w)}).where(
        (F.col("n") == 1) & (F.col("_prev") == y - 1) & (F.col("_next") == y + 1)
    )
    return runs.agg(F.count_distinct("book_authors").alias("author_count"))


CONSECUTIVE_YEAR_AUTHORS_SQL = f"""
WITH t AS (
  SELECT book_authors AS a, {SQL_YEAR} AS y, count(*) AS n FROM books
  WHERE book_authors IS NOT NULL AND publish_year IS NOT NULL GROUP BY 1, 2)
SELECT count(DISTINCT a) AS author_count FROM t t1
WHERE n = 1
  AND EXISTS (SELECT 1 FROM t t2 WHERE t2.a = t1.a AND t2.y = t1.y - 1)
  AND EXISTS (SELECT 1 FROM t t3 WHERE t3.a = t1.a AND t3.y = t1.y + 1)
"""


def multi_publisher_author_years(books: DataFrame) -> DataFrame:
    """Author-string years whose rows name more than one distinct publisher (``'NA'`` counts).

    "More than one distinct non-NULL publisher" is tested as ``min < max``,
    which aggregates partially on the map side without a distinct expansion.
    """
    return (
        books.groupBy("book_authors", lead_year("publish_year").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("book_count"),
            F.min("publisher").alias("_lo"),
            F.max("publisher").alias("_hi"),
        )
        .where(F.col("_lo") < F.col("_hi"))
        .select("book_authors", "year", "book_count")
    )


MULTI_PUBLISHER_AUTHOR_YEARS_SQL = f"""
SELECT book_authors, {SQL_YEAR} AS year, count(*) AS book_count FROM books
GROUP BY 1, 2 HAVING count(DISTINCT publisher) > 1
"""


def _price_by_format(books: DataFrame, price: str) -> DataFrame:
    ebook = F.col("isEbook")
    return books.agg(
        F.coalesce(F.avg(F.when(ebook, F.lit(None)).otherwise(F.col(price))), F.lit(0.0)).alias(
            "avg_physical_price"
        ),
        F.coalesce(F.avg(F.when(ebook, F.col(price))), F.lit(0.0)).alias("avg_ebook_price"),
    )


def list_price_by_format(books: DataFrame) -> DataFrame:
    """One row: mean list price of physical books and of ebooks, 0.0 for an absent format."""
    return _price_by_format(books, "amount_listPrice")


LIST_PRICE_BY_FORMAT_SQL = """
SELECT coalesce(avg(CASE WHEN isEbook THEN NULL ELSE amount_listPrice END), 0.0) AS avg_physical_price,
       coalesce(avg(CASE WHEN isEbook THEN amount_listPrice END), 0.0) AS avg_ebook_price
FROM books
"""


def rating_outliers(books: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Rows whose rating lies strictly beyond ``sigmas`` population deviations from the mean.

    The statistics are one global row, so the broadcast side has a fixed size.
    """
    stats = books.agg(
        F.avg("averageRating").alias("_m"), F.stddev_pop("averageRating").alias("_sd")
    )
    r, m, sd = F.col("averageRating"), F.col("_m"), F.col("_sd")
    return (
        books.crossJoin(F.broadcast(stats))
        .where((r < m - sigmas * sd) | (r > m + sigmas * sd))
        .select("book_title", "averageRating", "ratingsCount")
    )


RATING_OUTLIERS_SQL = """
WITH s AS (SELECT avg(averageRating) AS m, stddev_pop(averageRating) AS sd FROM books)
SELECT book_title, averageRating, ratingsCount FROM books, s
WHERE averageRating > m + 2 * sd OR averageRating < m - 2 * sd
"""


def best_large_publishers(books: DataFrame, more_than: int = 10) -> DataFrame:
    """Among publishers with more than ``more_than`` rows, all tied for the highest maximum rating.

    ``avg_rating`` keeps its historical name although it is the maximum.  All leaders share
    rank 1, so each publisher is compared with the one global maximum; no task sees them all.
    """
    groups = (
        books.where(F.col("publisher").isNotNull())
        .groupBy("publisher")
        .agg(F.max("averageRating").alias("avg_rating"), F.count(F.lit(1)).alias("book_count"))
        .where(F.col("book_count") > more_than)
    )
    top = groups.agg(F.max("avg_rating").alias("_top"))
    leaders = groups.crossJoin(F.broadcast(top)).where(F.col("avg_rating").eqNullSafe(F.col("_top")))
    return leaders.drop("_top").withColumn("ranks", F.lit(1).cast("bigint"))


BEST_LARGE_PUBLISHERS_SQL = """
SELECT * FROM (
  SELECT publisher, max(averageRating) AS avg_rating, count(*) AS book_count,
         CAST(rank() OVER (ORDER BY max(averageRating) DESC NULLS LAST) AS BIGINT) AS ranks
  FROM books WHERE publisher IS NOT NULL GROUP BY publisher HAVING count(*) > 10)
WHERE ranks = 1
"""


ALL_ANALYSES = (
    format_availability,
    top_publisher,
    five_star_books,
    most_expensive_books,
    long_recent_books,
    discounted_books,
    pages_by_format,
    top_author_strings,
    prolific_publishers,
    pages_by_category_string,
    many_author_books,
    ratings_count_above_rating,
    same_author_same_date,
    priciest_publish_date,
    consecutive_year_authors,
    multi_publisher_author_years,
    list_price_by_format,
    rating_outliers,
    best_large_publishers,
)
