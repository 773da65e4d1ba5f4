"""How far the sources of a language differ in the terms they use.

Every source of a language gives each common term a share: its smoothed number of occurrences, in parts of a
billion.  Two sources lie apart by the sum of the differences of these shares over all terms.

A source's share of a term depends only on how often the term occurs there, its level.  So two
sources need not be compared term by term: a table of how many terms have level x in one and level y in the
other is enough, and each cell is priced once.  The tables of all pairs of sources come from one matrix product.
Terms are rows, every (source, level) is an indicator column, and the transpose times the matrix counts the terms
that each two columns share.  Terms are worked off in blocks whose matrices stay small, and counts stay far
below the size where 32-bit floats round, so the products are exact.

Only levels above 0 get a column.  What a pair would have if no term occurred in both sources follows from each
source's own levels; the products add the difference that common terms make.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.tables import stored
from quire.llm.vocabulary import coded_words, counted
from quire.llm.words import slices

MIN_DOCUMENTS = 30
TOP_TERMS = 50
# Weight of one unit of share, and what smoothing adds to every count.
UNIT = 1_000_000_000
ADDED = 5
# Columns of one block's matrix, and columns that are multiplied at once.
BLOCK_COLUMNS = 1024
SLICE_BYTES = 8 << 20

# Everything in ASCII but letters separates terms.
_NO_LETTERS = np.zeros(256, bool)
_NO_LETTERS[[c for c in range(128) if not chr(c).isalpha()]] = True


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term per (lang, source), added up within slices of the input."""
    for batch in batches:
        for part in slices(batch, max_bytes=SLICE_BYTES):
            found = coded_words(part.column("text"), _NO_LETTERS)
            groups = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
            rows = groups.to_pylist()
            numbers = {key: i for i, key in enumerate(dict.fromkeys((r["lang"], r["source"]) for r in rows))}
            group = np.array([numbers[r["lang"], r["source"]] for r in rows], np.int64)
            in_texts = counted({"text": found.texts, "term": found.codes})
            table = pa.table({"group": group[in_texts["text"]], "term": in_texts["term"], "n": in_texts["n"]})
            sums = table.group_by(["group", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
            keys = list(numbers)
            yield pa.RecordBatch.from_arrays([
                pa.array([k[0] for k in keys], pa.string()).take(sums.column("group").combine_chunks()),
                pa.array([k[1] for k in keys], pa.string()).take(sums.column("group").combine_chunks()),
                found.words.take(sums.column("term").combine_chunks()).cast(pa.string()),
                sums.column("n_sum").combine_chunks().cast(pa.int64()),
                sums.column("n_count").combine_chunks().cast(pa.int64()),
            ], names=["lang", "source", "term", "n", "docs"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, as a whole number from 1; exact for any size of counts."""
    scaled = (count + ADDED).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", scaled, (total + ADDED * terms).cast("decimal(20,0)")) + 1


def _blocks(terms: np.ndarray, columns: np.ndarray, order: np.ndarray) -> Iterator[np.ndarray]:
    """Runs of entries, whole terms in the given order, that have about ``BLOCK_COLUMNS`` columns each."""
    ends = np.append(np.flatnonzero(np.diff(terms[order])) + 1, len(order))
    begin, seen = 0, set()
    last = 0
    for end in ends:
        own = set(columns[order[last:end]].tolist())
        if last > begin and len(seen | own) > BLOCK_COLUMNS:
            yield order[begin:last]
            begin, seen = last, set()
        seen |= own
        last = end
    if last > begin:
        yield order[begin:last]


def _price(rows: np.ndarray, sources: np.ndarray, shares: np.ndarray, least: np.ndarray) -> Iterator[tuple]:
    """Priced joint tables of one block: pairs of sources and what their common terms add to the distance.

    Entries are (term, source, share of the term there, share of a term that the source lacks).
    """
    columns, column = np.unique(np.stack([sources, shares, least]), axis=1, return_inverse=True)
    _, row = np.unique(rows, return_inverse=True)
    column = column.ravel()
    tiles = range(0, columns.shape[1], BLOCK_COLUMNS)
    matrices = []
    for at in tiles:
        own = (column >= at) & (column < at + BLOCK_COLUMNS)
        matrix = np.zeros((row.max() + 1, min(BLOCK_COLUMNS, columns.shape[1] - at)), np.float32)
        matrix[row[own], column[own] - at] = 1
        matrices.append(matrix)
    for i, left in zip(tiles, matrices):
        for j, right in zip(tiles, matrices):
            joint = (left.T @ right).astype(np.int64)
            one, p, p0 = columns[:, i:i + BLOCK_COLUMNS, None]
            other, q, q0 = columns[:, None, j:j + BLOCK_COLUMNS]
            joint *= np.abs(p - q) - np.abs(p - q0) - np.abs(p0 - q) + np.abs(p0 - q0)
            one, first = np.unique(one.ravel(), return_index=True)
            other, second = np.unique(other.ravel(), return_index=True)
            sums = np.add.reduceat(np.add.reduceat(joint, first, 0), second, 1)
            a, b = np.nonzero(sums)
            yield one[a], other[b], sums[a, b]


def _common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two sources share add to their distance, in parts to be summed."""
    for batch in batches:
        lists = batch.column("shares")
        entries = lists.flatten()
        terms = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        sources = entries.field("source").dictionary_encode()
        source = sources.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        share, least = (entries.field(name).to_numpy(zero_copy_only=False) for name in ("share", "least"))
        langs = batch.column("lang").dictionary_encode()
        lang = langs.indices.to_numpy(zero_copy_only=False)[terms]
        # Terms with like counts stand together, so that a block has few columns.
        top = np.zeros(len(lists), np.int64)
        np.maximum.at(top, terms, share)
        _, columns = np.unique(np.stack([source, share]), axis=1, return_inverse=True)
        for k, name in enumerate(langs.dictionary):
            own = np.flatnonzero(lang == k)
            own = own[np.lexsort((terms[own], top[terms[own]]))]
            for block in _blocks(terms, columns.ravel(), own):
                for one, other, sums in _price(terms[block], source[block], share[block], least[block]):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([name.as_py()] * len(one), pa.string()),
                        sources.dictionary.take(pa.array(one)), sources.dictionary.take(pa.array(other)),
                        pa.array(sums)], names=["lang", "source", "item", "value"])


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source favours.

    ``documents`` needs ``text``, ``lang`` and ``source``; NULL counts as ''.  Terms are runs of letters (ASCII letters,
    lower-cased, and all other non-ASCII characters).  A language keeps the terms found in at least
    ``min_documents`` of its documents.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: one row for every other source of the language, ``value`` being the summed difference of shares
      (0 where the language keeps no term), the most distant first;
    * part ``term``: the ``top_terms`` terms whose share in the source exceeds their share in the
      language most, ``value`` being the excess.

    Ranks count from 1; equal values stand in the order of ``item``.  Repeated rows count as often as they
    occur, and a source whose texts are empty still has its pairs.  An empty table gives no rows.
    """
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    rows = documents.select(filled("lang"), filled("source"), filled("text"))
    counts = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # One row per term, with at most one entry per source of the language.
    kept = stored(
        counts.groupBy("lang", "term").agg(
            F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .where(F.col("docs") >= min_documents).drop("docs"), "common-terms")

    uses = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("uses"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    sources = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
    total, n_terms = F.coalesce("total", F.lit(0)).cast("long"), F.coalesce("terms", F.lit(0)).cast("long")
    sources = stored(sources.select(
        "lang", "source", total.alias("total"), n_terms.alias("terms"), "lang_total",
        F.when(n_terms > 0, _share(F.lit(0), total, n_terms)).otherwise(0).alias("least")), "sources")

    shares = uses.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "least", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"))
    shares = stored(shares, "term-shares")

    def ranked(found: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                            F.row_number().over(order).alias("rank"))

    excess = F.col("share") - F.col("lang_share")
    favoured = ranked(
        shares.select("lang", "source", F.col("term").alias("item"), excess.alias("value")).where("value > 0"), "term")

    # Every pair's distance if no term occurred in both: from the sources' own levels.
    levels = shares.groupBy("lang", "source", "least", "share").agg(F.count("*").alias("n"))
    others = sources.select("lang", F.col("source").alias("item"), F.col("least").alias("other"))
    apart = F.abs(F.col("share") - F.col("other")) - F.abs(F.col("least") - F.col("other"))
    own_levels = levels.join(others, "lang").where("source <> item").groupBy("lang", "source", "item").agg(
        F.sum(F.col("n") * apart).alias("value"))
    missing = sources.join(others, "lang").where("source <> item").select(
        "lang", "source", "item", (F.col("terms") * F.abs(F.col("least") - F.col("other"))).alias("value"))
    common = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "least")).alias("shares"))
    common = common.select("lang", "shares").mapInArrow(
        _common_terms, "lang string, source string, item string, value long").where("source <> item")
    mirrored = own_levels.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = missing.unionByName(own_levels).unionByName(mirrored).unionByName(common).groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))
    return ranked(pairs, "pair").unionByName(favoured.where(F.col("rank") <= top_terms))
