"""Volumes that are editions of one work: the same title and an author in common, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import fold_text

_KEY = ["title", "author"]


def edition_keys(catalogue: DataFrame) -> DataFrame:
    """The folded (title, author) pairs of every volume that another volume has too.

    ``catalogue`` has one row per ``book_id`` with ``book_title`` and the list ``authors``.  Blank and NULL titles and
    names give no pair.  Volumes are counted per pair before the shuffle, so a very common pair is no burden.
    """
    named = catalogue.select("book_id", fold_text("book_title").alias("title"), F.explode("authors").alias("name"))
    keys = named.select("book_id", "title", fold_text("name").alias("author")).where(
        "trim(title) <> '' AND trim(author) <> ''").distinct()
    shared = keys.groupBy(*_KEY).agg(F.count("*").alias("volumes")).where("volumes > 1")
    return keys.join(shared, _KEY, "left_semi")


def first_works(keys: DataFrame) -> DataFrame:
    """Every volume as a work of its own (``book_id``, ``work_id``)."""
    return keys.select("book_id", F.col("book_id").alias("work_id")).distinct().withColumn("moved", F.lit(True))


def joined_works(keys: DataFrame, works: DataFrame) -> DataFrame:
    """Give each volume the smallest work among the volumes it shares a pair with, then that work's own.

    The second step halves long chains.  ``moved`` tells whether the volume's work changed.
    """
    lowest = keys.join(works, "book_id").groupBy(*_KEY).agg(F.min("work_id").alias("low"))
    near = keys.join(lowest, _KEY).groupBy("book_id").agg(F.min("low").alias("near"))
    far = works.select(F.col("book_id").alias("near"), F.col("work_id").alias("far"))
    work = F.least("near", "far")
    return works.join(near, "book_id").join(far, "near").select(
        "book_id", work.alias("work_id"), (work != F.col("work_id")).alias("moved"))


def with_works(catalogue: DataFrame, works: DataFrame) -> DataFrame:
    """One row per volume with its work, the work's number of volumes, and the format and price to compare."""
    sizes = works.groupBy("work_id").agg(F.count("*").alias("editions"))
    found = works.join(sizes, "work_id").select("book_id", "work_id", "editions")
    return catalogue.join(found, "book_id", "left").select(
        "book_id", F.coalesce("work_id", "book_id").alias("work_id"), F.coalesce("editions", F.lit(1)).alias("editions"),
        "book_title", "isEbook", "amount_retailPrice", "currencyCode_retailPrice")
