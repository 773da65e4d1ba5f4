"""Answer search terms from the harvested catalogue, ranked by BM25."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.ingest import clean_requests

# How fast repeated words stop adding to a score, and how much long records are held back.
K1, B = 1.2, 0.75


def words(text: Column) -> Column:
    """Runs of letters, marks and digits of any script, lower-cased; accents stay."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def search_catalogue(catalogue: DataFrame, requests: DataFrame) -> DataFrame:
    """Per valid request, its best matches among the volumes, at most as many as it asked for.

    A volume is searched by its title, subtitle, description, authors and categories, and matches if it holds at least
    one word of the term.  Rare words count more, repeated words ever less, and long records are held back (BM25).
    Words of the catalogue are counted per volume first, and only those that some request names are
    joined.  Equal scores rank by ``book_id``.

    Requests with the same words are answered once, with as many matches as the largest of them asks for.  All words of
    a volume stay together, so its score is summed in place and only each part's best matches are shuffled.
    """
    def known(column: str) -> Column:
        return F.when(F.col(column) != "NA", F.col(column))

    text = F.concat_ws(" ", "book_title", known("book_subtitle"), known("book_description"),
                       F.array_join("authors", " "), F.array_join("categories", " "))
    volumes = catalogue.select("book_id", words(text).alias("words")).withColumn("len", F.size("words"))
    totals = volumes.agg(F.count("*").alias("volumes"), F.avg("len").alias("avg_len"))
    asked = clean_requests(requests).select(
        "request_id", "item_limit", F.array_sort(F.array_distinct(words(F.col("search_key")))).alias("term"))
    terms = asked.groupBy("term").agg(F.min("request_id").alias("term_id"), F.max("item_limit").alias("most"))
    named = terms.select("term_id", "most", F.explode("term").alias("word"))
    uses = volumes.select("book_id", "len", F.explode("words").alias("word")).join(
        named.select("word").distinct(), "word", "left_semi").repartition("book_id").groupBy(
        "book_id", "len", "word").agg(F.count("*").alias("f"))
    holding = uses.groupBy("word").agg(F.count("*").alias("n"))
    # One row of totals.
    weighed = uses.join(named.join(holding, "word"), "word").crossJoin(F.broadcast(totals))
    n, f = F.col("n"), F.col("f")
    rarity = F.log(1 + (F.col("volumes") - n + 0.5) / (n + 0.5))
    held_back = K1 * (1 - B) + K1 * B * F.col("len") / F.col("avg_len")
    matches = weighed.groupBy("book_id", "term_id", "most").agg(
        F.round(F.sum(rarity * (K1 + 1) * f / (f + held_back)), 6).alias("score"))
    order = Window.partitionBy("term_id").orderBy(F.desc("score"), "book_id")
    # A fixed limit lets every task drop all but its own best matches before they are shuffled.
    largest = terms.agg(F.max("most")).first()[0] or 0
    best = matches.withColumn("rank", F.row_number().over(order)).where(
        (F.col("rank") <= F.lit(int(largest))) & (F.col("rank") <= F.col("most")))
    titled = best.join(catalogue.select("book_id", "book_title"), "book_id").select(
        "term_id", F.col("rank").cast("bigint").alias("rank"), "book_id", "book_title", "score")
    return asked.join(terms.select("term", "term_id"), "term").join(titled, "term_id").where(
        F.col("rank") <= F.col("item_limit")).select("request_id", "rank", "book_id", "book_title", "score")
