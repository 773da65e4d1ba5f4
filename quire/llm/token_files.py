"""Token ids of a corpus in compact files, in document order.

Ids are packed with Simple-8b coding: a 64-bit word holds a 4-bit selector and as many ids as fit in the
other 60 bits at one width, from 60 ids of one bit to a single wide id, the escape for an id that
fits nowhere else.  Every block of 1,024 ids starts a new word and the word offset of each block is stored,
so blocks are packed and unpacked side by side with numpy.

The files are a Parquet table, which Spark commits as a whole and any of its file systems can hold.  One row
is a run of documents: its shard (the task that wrote it), the ids before it in the shard, the documents
with their lengths, the block offsets and the packed words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.byte_bpe import binary_array
from quire.llm.pretokens import PieceEncoder
from quire.llm.tables import shared_object
from quire.llm.words import ranges, slices

BLOCK_IDS = 1024
# Ids in a word and bits of each, by selector.
WORD_IDS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ID_BITS = 60 // WORD_IDS

# Bits of every 16-bit number.
_BITS = np.frexp(np.arange(1 << 16, dtype=np.float64))[1].astype(np.uint8)

_ROW = ("shard int, before long, n_ids long, doc_ids array<long>, lengths array<long>, "
        "block_words array<int>, words binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of the ids, and each block's offset in them."""
    blocks = -(-len(ids) // BLOCK_IDS)
    # Zeros behind the last id and behind each block's end fit any width.
    table = np.zeros((blocks, BLOCK_IDS + WORD_IDS[-1]), np.uint32)
    full = np.zeros(blocks * BLOCK_IDS, np.uint32)
    full[:len(ids)] = ids
    table[:, :BLOCK_IDS] = full.reshape(blocks, BLOCK_IDS)
    low, high = _BITS[table & 0xFFFF], table >> 16
    widest, reach = np.where(high > 0, _BITS[high] + 16, low).astype(np.uint8) if high.any() else low, 1
    best = np.zeros((blocks, BLOCK_IDS), np.uint8)
    for selector, (count, width) in enumerate(zip(WORD_IDS, ID_BITS)):
        while reach < count:
            step = min(reach, count - reach)
            longer = widest.copy()
            np.maximum(widest[:, :-step], widest[:, step:], out=longer[:, :-step])
            widest, reach = longer, reach + step
        np.copyto(best, selector, where=widest[:, :BLOCK_IDS] <= width)
    position, row, taken = np.zeros(blocks, np.int64), np.arange(blocks), []
    lengths = np.minimum(len(ids) - row * BLOCK_IDS, BLOCK_IDS)
    while len(row):
        selector = best[row, position[row]]
        taken.append((row, position[row], selector))
        position[row] += WORD_IDS[selector]
        row = row[position[row] < lengths[row]]
    if not taken:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rows, starts, selectors = (np.concatenate(x) for x in zip(*taken))
    # The words of a block come in order already.
    order = np.argsort(rows.astype(np.uint16) if blocks <= 1 << 16 else rows, kind="stable")
    rows, starts, selectors = rows[order], starts[order], selectors[order].astype(np.int64)
    words = selectors.astype(np.uint64) << np.uint64(60)
    for k in range(WORD_IDS[-1]):
        at = np.flatnonzero(WORD_IDS[selectors] > k)
        if not len(at):
            break
        words[at] |= table[rows[at], starts[at] + k].astype(np.uint64) << (k * ID_BITS[selectors[at]]).astype(np.uint64)
    return words, np.searchsorted(rows, np.arange(blocks))


def unpack(words: np.ndarray, block_words: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids of packed words, all blocks at once."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = WORD_IDS[selectors]
    in_block = np.cumsum(counts) - counts
    in_block -= np.repeat(in_block[block_words], np.diff(np.append(block_words, len(words))))
    # The last word of a block may have room to spare.
    counts = np.minimum(counts, BLOCK_IDS - in_block)
    within = ranges(np.zeros(len(words), np.int64), counts)
    width = np.repeat(ID_BITS[selectors], counts)
    ids = np.repeat(words, counts) >> (within * width).astype(np.uint64)
    return (ids & ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1))).astype(np.uint32)[:n_ids]


class TokenizerPieces:
    """Encodes pieces with a tokenizer given as the text of its JSON file."""

    def __init__(self, definition: str):
        self.definition, self.tokenizer = definition, None

    def __call__(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self.tokenizer is None:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.encode_special_tokens = True
        found = []
        for i in range(0, len(pieces), 4096):
            texts = [p.decode("utf-8", "replace") for p in pieces[i:i + 4096]]
            found += [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        offsets = np.append(0, np.cumsum([len(ids) for ids in found], dtype=np.int64))
        return np.array([i for ids in found for i in ids], np.uint32), offsets


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text and write the ids to ``path`` in ascending doc_id order.

    ``documents`` needs ``doc_id`` and ``text``; ``tokenizer`` is the content of the tokenizer's JSON file
    (byte-level BPE).  ``end_id`` follows every document.  A NULL or empty text has only the end id.
    Repeated rows are written as often as they occur; rows without a doc_id come first.
    """
    encoder = shared_object(documents.sparkSession, PieceEncoder(TokenizerPieces(tokenizer)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch):
                ids, offsets = encoder()(part.column("text"))
                ids = np.insert(ids, offsets[1:], end_id)
                words, block_words = pack(ids)
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "before": before, "n_ids": len(ids), "doc_ids": part.column("doc_id").to_pylist(),
                    "lengths": np.diff(offsets) + 1, "block_words": block_words.astype(np.int32),
                    "words": words.astype("<u8").tobytes(),
                }], schema=pa.schema([
                    ("shard", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("block_words", pa.list_(pa.int32())), ("words", pa.binary())]))
                before += len(ids)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # The texts are dealt out by range before encoding, so each task writes one stretch of the order.
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, _ROW).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            words = np.frombuffer(row["words"], "<u8").astype(np.uint64)
            ids = unpack(words, np.array(row["block_words"], np.int64), row["n_ids"]).astype("<u4")
            offsets = np.append(0, np.cumsum(np.array(row["lengths"], np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(offsets[:-1] + row["before"] + row["shard_start"]),
                 binary_array(ids, offsets * 4)], names=["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(_ROW).parquet(path)
    # One row per writing task, so both the window and the broadcast are bounded by their number.
    totals = files.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))
    return files.join(F.broadcast(starts), "shard").mapInArrow(_documents, "doc_id long, start long, ids binary")
