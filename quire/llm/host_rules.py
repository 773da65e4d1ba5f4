"""Quality rules judged per document and per host.

A document's figures (lengths, symbols, repeated lines and phrases) decide simple rules.  Rule failures
are then summed by host.  A host with few documents says little, so its failure rate is shrunk towards
the rate of all hosts with a beta prior, whose strength is estimated from how much the hosts differ.
Hosts whose shrunk rate is too high lose all their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import stored
from quire.llm.words import covered, hash_spans, mix, slices, split_words, text_buffer, window_hashes, window_positions

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# At most one symbol for every ten letters, and one repeated line in two.
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINE_PERCENT = 50
# A host is refused when more than this share of its documents is expected to fail.
MAX_HOST_FAILURES = 0.5

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_FIGURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _sum_by_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many bytes or words of each text are flagged."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[bounds])


def _repeated(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of several texts: which occur more than once in their text, and each one's first place."""
    keys = mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, place, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return counts[place] > 1, first


def text_figures(texts: pa.Array) -> dict[str, np.ndarray]:
    """The figures of every text that the rules need."""
    words = split_words(texts)
    data, bounds = text_buffer(texts)
    n = len(bounds) - 1
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[words.starts] += 1
    in_word[words.ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8) > 0

    # Lines start with the text or after a newline, and end before the next one; only lines with a word count.
    starts = np.union1d(bounds[:-1], np.flatnonzero(data == 10) + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts, len(data))[1:]
    ends = ends - (data[ends - 1] == 10)
    starts, ends = starts[starts < ends], ends[starts < ends]
    has_word = np.append(0, np.cumsum(in_word))
    full = has_word[ends] > has_word[starts]
    starts, ends = starts[full], ends[full]
    line_text = np.searchsorted(bounds, starts, "right") - 1
    _, first_lines = _repeated(hash_spans(data, starts, ends), line_text)
    n_lines = np.bincount(line_text, minlength=n)

    positions, of_text = window_positions(words, 3)
    phrases = window_hashes(words.hashes, 3)[positions] if len(positions) else np.zeros(0, np.uint64)
    found = np.zeros(len(words.hashes), bool)
    found[positions[_repeated(phrases, of_text)[0]]] = True
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": _sum_by_text(in_word & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _sum_by_text(_SYMBOLS[data], bounds),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(line_text[first_lines], minlength=n),
        "n_repeat_words": _sum_by_text(covered(found, 3), words.offsets),
    }


def _figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            figures = text_figures(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("host")]
                + [pa.array(figures[k].astype(np.int64)) for k in _FIGURES], names=["doc_id", "host", *_FIGURES])


def host_verdicts(figures: DataFrame, failed: str = "failed", max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Every host's document count, shrunk failure rate and verdict.

    The beta prior's mean is the failure rate of all documents.  Its strength follows from the spread
    of the hosts' rates beyond what chance alone gives (method of moments).
    """
    hosts = stored(
        figures.where("host IS NOT NULL").groupBy("host").agg(
            F.count("*").alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed")), "hosts")
    rate = F.col("n_failed") / F.col("n_docs")
    totals = hosts.agg(F.sum("n_failed").alias("failed"), F.sum("n_docs").alias("docs"), F.count("*").alias("hosts"),
                       F.sum(F.col("n_failed") * rate).alias("squares")).first()
    docs = totals["docs"] or 0
    # Half a failure more or less keeps the mean inside (0, 1).
    mean = ((totals["failed"] or 0) + 0.5) / (docs + 1)
    spread = (totals["squares"] or 0.0) / docs - mean**2 if docs else 0.0
    by_chance = mean * (1 - mean) * totals["hosts"] / docs if docs else 0.0
    between = min(max(spread - by_chance, 1e-4 * mean * (1 - mean)), mean * (1 - mean) * 0.99)
    strength = mean * (1 - mean) / between - 1
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.select("host", "n_docs", shrunk.alias("failure_rate"), (shrunk <= max_failures).alias("host_kept"))


def host_rules(documents: DataFrame, host: str = "source") -> DataFrame:
    """Judge every document by its own figures and by its host's record.

    ``documents`` needs ``doc_id``, ``text`` and the column named by ``host``.  Returns one row per input
    row: ``doc_id``, the figures, ``base_failed`` (under 50 words, or more than half of the words in
    phrases of three that repeat), ``failed`` (that, or too many symbols or repeated lines),
    ``failure_rate`` of the host and ``kept``.  A document is kept if neither it nor its host failed.
    A NULL text has no words.  A document without a host is judged by its own figures alone.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.col(host).cast("string").alias("host"))
    base = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    failed = (
        F.col("base_failed") | (F.col("n_symbols") * 100 > F.col("word_chars") * MAX_SYMBOL_PERCENT)
        | (F.col("n_dup_lines") * 100 > F.col("n_lines") * MAX_DUP_LINE_PERCENT))
    figures = stored(
        rows.mapInArrow(_figures, "doc_id long, host string, " + ", ".join(f"{k} long" for k in _FIGURES))
        .withColumn("base_failed", base).withColumn("failed", failed), "figures")
    verdicts = stored(host_verdicts(figures).select("host", "failure_rate", "host_kept"), "host-verdicts")
    return figures.join(verdicts, "host", "left").select(
        "doc_id", *_FIGURES, "base_failed", "failed", "failure_rate",
        (~F.col("failed") & F.coalesce("host_kept", F.lit(True))).alias("kept"))
