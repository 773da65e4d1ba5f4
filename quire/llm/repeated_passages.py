"""Repeated passages by exact look-up of all phrases.

Each phrase of ``window`` consecutive words is hashed and looked up among the phrases of all documents, which
are split into blocks by hash.  A word is repeated if it lies in a phrase that an earlier document has.
Neighbouring phrases may come from different documents; sources and positions of the matches are not kept.

Three steps do this on Spark:

1. ``_phrases`` hashes the phrases of a run of documents.  Within the run, only the earliest document's
   copy of a phrase goes on; the others are already known to be repeats.  A passage that a
   third of all documents share therefore shrinks before the shuffle.
2. ``_look_up`` finds, block by block, which phrases an earlier document has.
3. ``_parse`` brings the answers to the texts and cuts the repeated words out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.words import (
    Words,
    covered,
    ranges,
    slices,
    split_words,
    text_buffer,
    window_hashes,
    window_positions,
)

# Text bytes for one index block and for one group of documents: both then fit a task's memory.
BLOCK_BYTES = 8 << 20

_ANSWERS = "part int, block int, docs binary, counts binary, flags binary"


def _block_of(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """The index block of each phrase, from the upper half of its hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _phrases_by_block(words: Words, window: int, blocks: int):
    """The phrases of a batch ordered by (block, text, position): positions, texts, hashes, blocks."""
    positions, texts = window_positions(words, window)
    hashes = window_hashes(words.hashes, window)[positions] if len(positions) else np.zeros(0, np.uint64)
    block = _block_of(hashes, blocks)
    order = np.argsort(block.astype(np.uint16) if blocks <= 1 << 16 else block, kind="stable")
    # One after the other, so that only one of them is held twice.
    positions = positions[order]
    texts = texts[order]
    hashes = hashes[order]
    return positions, texts, hashes, block[order]


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Start of every run of equal neighbours, and the total length at the end."""
    if not len(keys[0]):
        return np.zeros(1, np.int64)
    change = np.zeros(len(keys[0]), bool)
    change[0] = True
    for key in keys:
        change[1:] |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(change), len(change))


def _repeats(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For every phrase, whether a document with a smaller id among these has it."""
    order = np.argsort(hashes)
    bounds = _runs(hashes[order])
    if len(bounds) < 2:
        return np.zeros(0, bool)
    sorted_docs = docs[order]
    lowest = np.minimum.reduceat(sorted_docs, bounds[:-1])
    out = np.empty(len(docs), bool)
    out[order] = sorted_docs > np.repeat(lowest, np.diff(bounds))
    return out


def _phrases(window: int, blocks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=BLOCK_BYTES):
                ids = part.column("doc_id").to_numpy()
                texts, hashes, block = _phrases_by_block(split_words(part.column("text")), window, blocks)[1:]
                known = _repeats(hashes, ids[texts])
                bounds = _runs(block)
                rows = {"block": [], "docs": [], "counts": [], "known": [], "hashes": []}
                for start, end in zip(bounds[:-1], bounds[1:]):
                    of_text = _runs(texts[start:end])
                    rows["block"].append(int(block[start]))
                    rows["docs"].append(ids[texts[start + of_text[:-1]]].tobytes())
                    rows["counts"].append(np.diff(of_text).astype(np.uint32).tobytes())
                    rows["known"].append(np.packbits(known[start:end]).tobytes())
                    rows["hashes"].append(hashes[start:end][~known[start:end]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["block"], pa.int32())]
                    + [pa.array(rows[k], pa.binary()) for k in ("docs", "counts", "known", "hashes")],
                    names=list(rows))

    return run


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all binary values of a column, end to end."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _bits(packed: list[bytes], counts: np.ndarray) -> np.ndarray:
    """Unpack bit strings of the given lengths into one array."""
    parts = [np.unpackbits(np.frombuffer(p, np.uint8), count=int(n)) for p, n in zip(packed, counts)]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)


def _look_up(parts: int):
    def run(table: pa.Table) -> pa.Table:
        docs, counts = _joined(table["docs"], np.int64), _joined(table["counts"], np.uint32)
        ends = np.cumsum([len(x) // 8 for x in table["docs"].to_pylist()])
        sizes = np.diff(np.append(0, np.append(0, np.cumsum(counts, dtype=np.int64))[ends]))
        flags = _bits(table["known"].to_pylist(), sizes)
        flags[~flags] = _repeats(_joined(table["hashes"], np.uint64), np.repeat(docs, counts)[~flags])
        starts = np.cumsum(counts, dtype=np.int64) - counts
        hit = np.flatnonzero(np.add.reduceat(flags.astype(np.int64), starts)) if len(starts) else starts
        part = docs[hit] % parts
        order = np.argsort(part, kind="stable")
        hit, part = hit[order], part[order]
        bounds = _runs(part)
        rows = {"part": [], "block": [], "docs": [], "counts": [], "flags": []}
        block = table["block"][0].as_py()
        for start, end in zip(bounds[:-1], bounds[1:]):
            own = hit[start:end]
            rows["part"].append(int(part[start]))
            rows["block"].append(block)
            rows["docs"].append(docs[own].tobytes())
            rows["counts"].append(counts[own].tobytes())
            rows["flags"].append(np.packbits(flags[ranges(starts[own], counts[own])]).tobytes())
        return pa.table([pa.array(rows["part"], pa.int32()), pa.array(rows["block"], pa.int32())]
                        + [pa.array(rows[k], pa.binary()) for k in ("docs", "counts", "flags")], names=list(rows))

    return run


def _cut(words: Words, bounds: np.ndarray, removed: np.ndarray) -> pa.Array:
    """The texts without the removed words and the white space after each of them."""
    following = np.append(words.starts[1:], len(words.data))
    last = words.offsets[1:][np.diff(words.offsets) > 0] - 1
    following[last] = bounds[1:][np.diff(words.offsets) > 0]
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts[removed]] += 1
    edges[following[removed]] -= 1
    keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
    lengths = np.append(0, np.cumsum(keep))[bounds]
    return pa.Array.from_buffers(
        pa.large_string(), len(bounds) - 1,
        [None, pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(words.data[keep])]).cast(pa.string())


def _parse(window: int, blocks: int):
    def run(documents: pa.Table, answers: pa.Table) -> pa.Table:
        sizes = [len(x) // 8 for x in answers["docs"].to_pylist()]
        docs, counts = _joined(answers["docs"], np.int64), _joined(answers["counts"], np.uint32).astype(np.int64)
        totals = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(sizes, dtype=np.int64))]
        flags = _bits(answers["flags"].to_pylist(), np.diff(totals))
        starts = np.cumsum(counts) - counts
        known = np.unique(docs)
        key = np.searchsorted(known, docs) * blocks + np.repeat(answers["block"].to_numpy(), sizes)
        order = np.argsort(key, kind="stable")
        key, starts, counts = key[order], starts[order], counts[order]
        out = []
        for batch in documents.combine_chunks().to_batches():
            for part in slices(batch):
                words = split_words(part.column("text"))
                _, bounds = text_buffer(part.column("text"))
                positions, texts, _, block = _phrases_by_block(words, window, blocks)
                runs = _runs(block, texts)
                found = np.zeros(len(words.hashes), bool)
                if len(runs) > 1 and len(key):
                    ids = part.column("doc_id").to_numpy()[texts[runs[:-1]]]
                    place = np.minimum(np.searchsorted(known, ids), len(known) - 1)
                    wanted = place * blocks + block[runs[:-1]]
                    at = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
                    same = (known[place] == ids) & (key[at] == wanted) & (counts[at] == np.diff(runs))
                    own = positions[ranges(runs[:-1][same], np.diff(runs)[same])]
                    found[own] = flags[ranges(starts[at[same]], counts[at[same]])]
                removed = covered(found, window)
                per_text = np.append(0, np.cumsum(removed))[words.offsets]
                n_words = np.diff(words.offsets)
                kept = _cut(words, bounds, removed)
                columns = [part.column("doc_id"), part.column("carried"), pa.array(n_words),
                           pa.array(np.diff(per_text)), kept]
                out.append(pa.table(columns, names=["doc_id", "carried", "n_words", "n_removed", "kept_text"]))
        return pa.concat_tables(out)

    return run


def repeated_passages(documents: DataFrame, window: int = 13, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut out of every document the passages of ``window`` words or more that an earlier one has.

    ``documents`` needs ``doc_id`` (integer; smaller is earlier) and ``text``.  Returns one row per
    document: ``doc_id``, ``carried`` (a struct of the columns named in ``carry``, unchanged), ``n_words``,
    ``n_removed`` and ``kept_text``.  Words are maximal runs without white space and compare exactly.
    A removed word takes the white space after it along; nothing else of the text changes.  All
    phrases are judged on the input, not on what is left.  A NULL text becomes an empty one.  Rows
    without a doc_id are left out.  A repeated row is no earlier document than itself, so it stays whole.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(None).cast("boolean")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", carried.alias("carried")).where(
        "doc_id IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    phrases = rows.select("doc_id", "text").mapInArrow(
        _phrases(window, blocks), "block int, docs binary, counts binary, known binary, hashes binary")
    answers = phrases.groupBy("block").applyInArrow(_look_up(blocks), _ANSWERS)
    parts = rows.withColumn("part", F.pmod("doc_id", F.lit(blocks)).cast("int"))
    kind = rows.schema["carried"].dataType.simpleString()
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        _parse(window, blocks), f"doc_id long, carried {kind}, n_words long, n_removed long, kept_text string")
