"""Benchmark decontamination by winnowing, in DataFrame functions only.

Every text is a sequence of words.  A run of ``WORDS`` words that a benchmark item and a document share is
what counts as contamination.  Looking up every run of every document would be wasteful, so
both sides are winnowed: of the hashes of every ``GRAM`` consecutive words, only the smallest in each sliding
window is kept.  Window and gram together span ``WORDS`` words, so each shared run leaves the same
fingerprint on both sides.  The fingerprints are joined, and around each hit the full runs
are compared, which settles what is really shared.

An item with fewer words than a run counts as one run of its own length.  Those are compared at every
position, once for each such length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.tables import stored

WORDS = 10
GRAM = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: str) -> Column:
    """Words of a text column: runs of ASCII letters (A-Z folded), digits and other characters."""
    parts = F.split(F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER), _BETWEEN)
    return F.filter(parts, lambda word: word != "")


def _fingerprints(words: str, gram: int, window: int) -> Column:
    """The gram hashes that winnowing keeps of an array of words.

    That is the smallest hash of every ``window`` neighbouring grams.  The one-element arrays only name a
    value, so that it is computed once.
    """
    return F.expr(f"""
        transform(
            array(transform({words}, w -> xxhash64(w))),
            h -> transform(
                array(if(size(h) < {gram}, cast(array() as array<bigint>),
                    transform(sequence(0, greatest(size(h) - {gram}, 0)), i -> xxhash64(slice(h, i + 1, {gram}))))),
                g -> array_distinct(transform(
                    if(size(g) = 0, cast(array() as array<int>), sequence(0, greatest(size(g) - {window}, 0))),
                    i -> array_min(slice(g, i + 1, {window}))))))[0][0]""")


def _run(words: str, start: Column | str, length: int) -> Column:
    """The ``length`` words from position ``start``, as one string."""
    return F.array_join(F.slice(F.col(words), start + 1, F.lit(length)), " ")


def _runs(texts: DataFrame, key: str, length: int) -> DataFrame:
    """Every run of ``length`` words with its position: ``key``, ``start``, ``run``."""
    return (
        texts.where(F.size("words") >= length)
        .select(key, "words", F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("start"))
        .select(key, "start", _run("words", F.col("start"), length).alias("run"))
    )


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of each document also stand in a benchmark item.

    ``documents`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and ``text``.  Returns one row per
    document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any shared run of ten), ``items`` (ids of the items
    with a shared run, as strings in string order) and ``contaminated``.  A NULL text has no words and an
    item without words is ignored, as is a NULL item_id.  Rows without a doc_id are left out.  Rows that
    repeat a doc_id are one document: their hits are taken together.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    items = stored(
        benchmark.where("item_id IS NOT NULL")
        .select(F.col("item_id").cast("string").alias("item_id"), text_words("text").alias("words"))
        .where(F.size("words") > 0), "benchmark-words")
    # Lengths below a full run that occur among the items: nine at most.
    short = [row[0] for row in items.where(F.size("words") < WORDS).select(F.size("words")).distinct().collect()]

    window = WORDS - GRAM + 1
    marks = stored(
        items.where(F.size("words") >= WORDS)
        .select(F.explode(_fingerprints("words", GRAM, window)).alias("mark")).distinct(), "benchmark-marks")
    worded = texts.select("doc_id", text_words("text").alias("words"))
    hits = stored(
        worded.select("doc_id", F.explode(_fingerprints("words", GRAM, window)).alias("mark"))
        .join(marks, "mark", "left_semi").groupBy("doc_id").agg(F.collect_set("mark").alias("marks")), "mark-hits")

    # Only documents with a hit are read again; around every hit the runs that contain the gram are compared.
    touched = texts.join(hits, "doc_id").select("doc_id", "marks", text_words("text").alias("words"))
    grams = F.expr(f"""transform(array(transform(words, w -> xxhash64(w))), h ->
        transform(sequence(0, greatest(size(h) - {GRAM}, 0)), i -> xxhash64(slice(h, i + 1, {GRAM}))))[0]""")
    near = F.expr(f"""array_distinct(flatten(transform(
        filter(sequence(0, size(grams) - 1), i -> array_contains(marks, grams[i])),
        i -> sequence(greatest(i - {WORDS - GRAM}, 0), i))))""")
    doc_runs = (
        touched.select("doc_id", "words", "marks", grams.alias("grams"))
        .select("doc_id", "words", F.explode(near).alias("start"))
        .where(F.col("start") + WORDS <= F.size("words"))
        .select("doc_id", "start", F.lit(WORDS).alias("length"), _run("words", F.col("start"), WORDS).alias("run"))
    )
    item_runs = _runs(items, "item_id", WORDS).select("item_id", F.lit(WORDS).alias("length"), "run")
    for length in short:
        doc_runs = doc_runs.unionByName(
            _runs(worded, "doc_id", length).select("doc_id", "start", F.lit(length).alias("length"), "run"))
        item_runs = item_runs.unionByName(
            items.where(F.size("words") == length)
            .select("item_id", F.lit(length).alias("length"), F.array_join("words", " ").alias("run")))
    shared = stored(doc_runs.join(item_runs.distinct(), ["length", "run"]).select(
        "doc_id", "start", "length", "item_id"), "shared-runs")

    # Words covered by a run and not by an earlier one, summed, are the words hit.
    ends = shared.groupBy("doc_id", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    earlier = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    n_hit = ends.withColumn("new", F.greatest(F.col("end") - reached, F.lit(0))).groupBy("doc_id").agg(
        F.sum("new").alias("n_hit"))
    found = n_hit.join(
        shared.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items")), "doc_id")
    found = stored(found, "overlaps")
    n_words = texts.select("doc_id", F.size(text_words("text")).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return n_words.join(found, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"))
