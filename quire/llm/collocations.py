"""Phrases of two to four words whose parts belong together, mined for every language.

A phrase scores high if its two parts, wherever it is cut, seldom occur without each other.  That needs
the counts of all word sequences of one to four words.  They come from one count: at every word only
the longest window is counted, the word with the next three, padded where the piece of text ends.  As every shorter
sequence is the beginning of the windows that start where it starts, a ROLLUP over the four
word columns adds its counts up.

Most long windows are seen once and are no use, since phrases must be frequent.  So pairs of neighbouring words,
and then triples made of frequent pairs, are first counted by their hash, and a window ends where it would take in one
that is too rare for any phrase.  The frequent hashes are passed on as bitmaps; a bit that two of them
share keeps a window too long, which changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.tables import stored
from quire.llm.vocabulary import CodedWords, byte_set, coded_words, counted
from quire.llm.words import WORD_BASE, hash_spans, mix, slices, text_buffer

MIN_COUNT = 30
TOP_PHRASES = 2000
# A phrase gives way to a longer one that has this percentage of its occurrences.
CONTAINED_PERCENT = 80
LONGEST = 4
COLUMNS = [f"w{k}" for k in range(1, LONGEST + 1)]
# Texts of one slice, whose words are held with their hashes and windows.
SLICE_BYTES = 2 << 20
# A bitmap has at least 32 bits for each frequent run, but never more than 64 MB.
MAX_BITMAP_BITS = 1 << 29

_SPACES, _BREAKS = byte_set(" \t"), byte_set(".,;:!?\n\x0b\x0c\r")


def _next(values: np.ndarray, steps: int = 1) -> np.ndarray:
    """Every word's value ``steps`` words further on; 0 behind the last."""
    out = np.zeros_like(values)
    out[:max(len(values) - steps, 0)] = values[steps:]
    return out


def _runs(found: CodedWords, tables: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """At which words runs of 2, 3, ... words start that may be frequent, and hashes of the longest runs.

    ``tables`` are the bitmaps of frequent pairs, triples and so on.  The last runs are one word longer than those of the
    last table: all their shorter runs may be frequent.
    """
    data, bounds = text_buffer(found.words)
    words = hash_spans(data, bounds[:-1], bounds[1:])[found.codes]
    starts = [found.pieces == _next(found.pieces + 1) - 1]
    hashes = mix(words * np.uint64(WORD_BASE) + _next(words))
    for k, table in enumerate(tables, 2):
        starts[-1] &= _holds(table, hashes)
        starts.append(starts[-1] & _next(starts[-1]))
        hashes = mix(hashes * np.uint64(WORD_BASE) + _next(words, k))
    return starts, hashes


def _frequent(texts: DataFrame, tables: list[np.ndarray], min_count: int) -> np.ndarray:
    """The bitmap of frequent runs that are one word longer than those of the last of ``tables``."""
    shared = texts.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES):
                starts, hashes = _runs(coded_words(part.column("text"), _SPACES, _BREAKS), shared.value)
                values, n = np.unique(hashes[starts[-1]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], names=["run", "n"])

    counts = texts.select("text").mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    return _bitmap(stored(counts.where(F.col("n") >= min_count).select("run"), "frequent-runs"))


def _bitmap(runs: DataFrame) -> np.ndarray:
    """A bit for every hash in ``runs``, placed by its highest bits, in 64-bit words."""
    size = min(MAX_BITMAP_BITS, 1 << max(16, (32 * runs.count()).bit_length()))
    place = F.shiftrightunsigned("run", 65 - size.bit_length())
    words = runs.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toArrow()
    table = np.zeros(size // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def _holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes >> np.uint64(64 - (64 * len(table)).bit_length() + 1)).astype(np.int64)
    return (table[place >> 6] >> (place & 63)) & 1 == 1


def _longest_windows(texts: DataFrame, tables: list[np.ndarray]) -> DataFrame:
    """Every word with the words that follow it up to a break or a rare run: ``lang``, ``w1`` to ``w4``, ``n``."""
    shared = texts.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES):
                found = coded_words(part.column("text"), _SPACES, _BREAKS)
                if not len(found.codes):
                    continue
                starts, _ = _runs(found, shared.value)
                langs = part.column("lang").dictionary_encode()
                columns = {"lang": langs.indices.to_numpy(zero_copy_only=False)[found.texts]}
                for k, name in enumerate(COLUMNS):
                    lead = _next(found.codes, k)
                    columns[name] = np.where(starts[k - 1], lead, len(found.words)) if k else lead
                counts = counted(columns)
                words = pa.concat_arrays([found.words, pa.array([""], pa.large_string())]).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(counts["lang"])), *[words.take(pa.array(counts[c])) for c in COLUMNS],
                     pa.array(counts["n"])], names=["lang", *COLUMNS, "n"])

    return texts.mapInArrow(run, f"lang string, {', '.join(f'{c} string' for c in COLUMNS)}, n long")


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES,
                 contained_percent: int = CONTAINED_PERCENT) -> DataFrame:
    """The ``top`` phrases of every language by how firmly their parts belong together.

    ``documents`` needs ``text`` and ``lang`` (NULL: ``und``).  A-Z are lower-cased, texts are cut into pieces at
    ``. , ; : ! ?`` and line breaks, and pieces into words at spaces and tabs.  Phrases are the sequences of two to
    four words with at least ``min_count`` occurrences.  Returns ``lang``, ``rank``, ``phrase``, its count ``a``, and ``l``
    and ``r``, the counts of its two parts at the cut with the lowest ``score``, 2,000,000 * a / (l + r) rounded
    down.  Of equal cuts the first counts.  ``n`` is the number of words in the language.  A phrase inside a longer one that has
    ``contained_percent`` of its occurrences is left out.  Ranks go by score, then count, then phrase.  Repeated
    rows count as often as they occur; NULL and empty texts have no words; an empty table gives no rows.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce("text", F.lit("")).alias("text"))
    tables = []
    while len(tables) < LONGEST - 2:
        tables.append(_frequent(texts, tables, min_count))
    windows = _longest_windows(texts, tables).groupBy("lang", *COLUMNS).agg(F.sum("n").alias("n"))

    # In a rolled-up row the words left out are NULL, while padding is ''.
    last = F.coalesce(*reversed(COLUMNS))
    sums = windows.rollup("lang", *COLUMNS).agg(F.sum("n").alias("n")).where(
        F.col("lang").isNotNull() & (F.col("w1").isNull() | (last != "")))
    sums = stored(sums.where(F.col("w1").isNull() | (F.col("n") >= min_count)).select(
        "lang", F.filter(F.array(*COLUMNS), lambda w: w.isNotNull()).alias("words"),
        F.concat_ws(" ", *COLUMNS).alias("phrase"), "n"), "sequences")
    found = sums.where(F.size("words") > 1).withColumnRenamed("n", "a")

    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("rest"))
    part = sums.select("lang", "phrase", "n")
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    twice = F.lit(2_000_000).cast("decimal(10,0)") * F.col("a").cast("decimal(20,0)")
    score = F.call_function("div", twice, (F.col("l") + F.col("r")).cast("decimal(20,0)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at")).select("lang", "phrase", "a", "at.*")

    # The largest count of a longer phrase around each phrase.
    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), k ->
        transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))""")
    around = found.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    contained = F.coalesce(F.col("longer"), F.lit(0)).cast("decimal(20,0)") * 100 >= (
        F.col("a").cast("decimal(20,0)") * contained_percent)
    kept = scored.join(around, ["lang", "phrase"], "left").where(~contained)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    words = sums.where(F.size("words") == 0).select("lang", F.col("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
