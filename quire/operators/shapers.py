"""Result shapers: turn analysis results into the series a chart draws.

Drawing itself is left to the caller; these functions produce the ordered,
grouped or normalised rows that a bar or pie chart of an analysis needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators import analyses
from quire.session import scratch_path

# monotonically_increasing_id puts the partition index in the upper 31 bits and
# the record number within the partition in the lower 33 bits.
_PARTITION_SHIFT = 33


def number_rows(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` without funnelling all rows through one task.

    The frame is range-partitioned and sorted; every row gets its index within
    its partition, and the partition offsets come from a per-partition count
    (one small row per partition) turned into a running sum.  The sorted rows are
    written once with their partition and index, so both uses see the same ones.
    """
    path = scratch_path(df.sparkSession, "numbered")
    marked = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    marked.write.parquet(path)
    ordered = df.sparkSession.read.schema(marked.schema).parquet(path)
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _PARTITION_SHIFT))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + local + 1).cast("int")
    )
    return numbered.drop("_mid", "_part", "_offset")


def ordered_series(df: DataFrame, label: str, value: str) -> DataFrame:
    """Number rows by ``value`` ascending, ties by ``label`` (NULL first), as a bar series."""
    numbered = number_rows(df.select(label, value), F.asc(value), F.asc_nulls_first(label))
    return numbered.select("position", label, value)


def sorted_expensive_books(books: DataFrame) -> DataFrame:
    """The five most expensive rows, numbered cheapest first."""
    top = analyses.most_expensive_books(books)
    w = Window.orderBy(F.asc("amount_retailPrice"), F.asc_nulls_first("books"))
    # At most five rows, so a single ordered window is bounded.
    return top.select(F.row_number().over(w).alias("position"), "books", "amount_retailPrice")


SORTED_EXPENSIVE_BOOKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY amount_retailPrice ASC, books ASC NULLS FIRST) AS INTEGER) AS position,
       books, amount_retailPrice
FROM ({analyses.MOST_EXPENSIVE_BOOKS_SQL})
"""


def sorted_prolific_publishers(books: DataFrame) -> DataFrame:
    """Publishers with more than ten rows, numbered by row count ascending."""
    return ordered_series(analyses.prolific_publishers(books), "publisher", "book_count")


SORTED_PROLIFIC_PUBLISHERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY book_count ASC, publisher ASC NULLS FIRST) AS INTEGER) AS position,
       publisher, book_count
FROM ({analyses.PROLIFIC_PUBLISHERS_SQL})
"""


def label_totals(df: DataFrame, label: str, value: str) -> DataFrame:
    """One bar per label; repeated labels stack their values."""
    return df.groupBy(label).agg(F.sum(value).cast("bigint").alias(value))


def author_count_totals(books: DataFrame) -> DataFrame:
    """Author counts of the many-author rows summed per title."""
    return label_totals(analyses.many_author_books(books), "book_title", "author_count")


AUTHOR_COUNT_TOTALS_SQL = f"""
SELECT book_title, CAST(sum(author_count) AS BIGINT) AS author_count
FROM (SELECT book_title, len(string_split(book_authors, ',')) AS author_count FROM books)
WHERE author_count > 3 GROUP BY book_title
"""


def comparison_rows(one_row: DataFrame) -> DataFrame:
    """The one-row price comparison as one row per format."""
    return one_row.select(
        F.inline(
            F.array(
                F.struct(F.lit("physical_book").alias("book_type"),
                         F.col("avg_physical_price").alias("avg_price")),
                F.struct(F.lit("ebook").alias("book_type"),
                         F.col("avg_ebook_price").alias("avg_price")),
            )
        )
    )


def list_price_by_format_rows(books: DataFrame) -> DataFrame:
    """Mean list price per format, one row per format."""
    return comparison_rows(analyses.list_price_by_format(books))


LIST_PRICE_BY_FORMAT_ROWS_SQL = """
SELECT 'physical_book' AS book_type,
       coalesce(avg(CASE WHEN isEbook THEN NULL ELSE amount_listPrice END), 0.0) AS avg_price FROM books
UNION ALL
SELECT 'ebook', coalesce(avg(CASE WHEN isEbook THEN amount_listPrice END), 0.0) FROM books
"""


def share_of_total(df: DataFrame, value: str) -> DataFrame:
    """Keep rows with a positive ``value`` and add each one's percentage of their sum.

    The total is one global row, broadcast to every partition.
    """
    kept = df.where(F.col(value) > 0)
    total = kept.agg(F.sum(value).alias("_total"))
    return kept.crossJoin(F.broadcast(total)).withColumn(
        "share", F.round(100.0 * F.col(value) / F.col("_total"), 1)
    ).drop("_total")


def author_share_of_total(books: DataFrame) -> DataFrame:
    """Share of each of the three most frequent author strings among themselves."""
    return share_of_total(analyses.top_author_strings(books), "book_count")


def category_share_of_total(books: DataFrame) -> DataFrame:
    """Share of each category string's mean page count in the sum of those means."""
    return share_of_total(analyses.pages_by_category_string(books), "page_count")
