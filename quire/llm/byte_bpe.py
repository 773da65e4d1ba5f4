"""Byte-level BPE encoding and decoding by a two-tier lookup.

A pre-token that is itself a vocabulary entry is resolved by a minimal perfect hash: one displacement
and one slot, compared with the stored key.  Any other pre-token is merged from its bytes, which are
linked in a list, with a heap that yields the pair of lowest rank.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.pretokens import PATTERN, PieceEncoder
from quire.llm.tables import shared_object
from quire.llm.words import hash_spans, mix, ranges, slices


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _hash_all(tokens: list[bytes]) -> np.ndarray:
    """Hashes of byte strings, as ``hash_spans`` gives them within a text."""
    ends = np.cumsum([len(t) for t in tokens], dtype=np.int64)
    data = np.frombuffer(b"".join(tokens), np.uint8)
    return hash_spans(data, np.append(0, ends)[:-1], ends)


class PerfectHash:
    """A minimal perfect hash of fixed keys: n keys in n slots, found with one displacement each.

    Keys fall into small buckets.  The largest buckets choose first: each takes the first
    displacement that sends all its keys to free slots.  Buckets of one key take a free slot directly.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        n = len(keys)
        self.buckets = n // 4 + 1
        self.shifts = np.zeros(self.buckets, np.int64)
        self.keys, self.values = np.zeros(n, np.uint64), np.zeros(n, np.uint32)
        bucket = (keys % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        taken = np.zeros(n, bool)
        tries = np.arange(256, dtype=np.uint64)
        for group in sorted((g for g in groups if len(g) > 1), key=len, reverse=True):
            base = 0
            while True:
                slots = np.sort(self._slots(keys[group], (tries + np.uint64(base))[:, None]), axis=1)
                fits = ~taken[slots].any(1) & (np.diff(slots, axis=1) > 0).all(1)
                if fits.any():
                    break
                base += len(tries)
            shift = base + int(np.argmax(fits))
            slots = self._slots(keys[group], np.uint64(shift))
            taken[slots] = True
            self.shifts[bucket[group[0]]] = shift
            self.keys[slots], self.values[slots] = keys[group], values[group]
        single = np.array([g[0] for g in groups if len(g) == 1], np.int64)
        free = np.flatnonzero(~taken)
        self.shifts[bucket[single]] = -1 - free
        self.keys[free], self.values[free] = keys[single], values[single]

    def _slots(self, keys: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return (mix(keys + (np.atleast_1d(shifts) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)) % np.uint64(len(self.keys))).astype(
            np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every key whether it is in the table, and its value there."""
        shifts = self.shifts[(keys % np.uint64(self.buckets)).astype(np.int64)]
        slots = np.where(shifts < 0, -1 - shifts, self._slots(keys, np.maximum(shifts, 0).astype(np.uint64)))
        return self.keys[slots] == keys, self.values[slots]


def merge_bytes(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge a pre-token's bytes, always the pair of lowest rank (the leftmost of equal ones) first."""
    n = len(token)
    after, before, end = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(token[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = after[i]
        # A merge on either side since then has changed this pair.
        if end[i] == 0 or j >= n or end[j] != stop:
            continue
        end[i], end[j] = stop, 0
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (rank := ranks.get(token[i:end[k]])) is not None:
                heapq.heappush(heap, (rank, i, end[k]))
        h = before[i]
        if h >= 0 and (rank := ranks.get(token[h:stop])) is not None:
            heapq.heappush(heap, (rank, h, stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[token[i:end[i]]])
        i = after[i]
    return out


class Vocabulary:
    """Both tiers of the lookup, and the bytes of every id for decoding."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = list(ranks)
        self.whole = PerfectHash(_hash_all(tokens), np.array(list(ranks.values()), np.uint32))
        by_id = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        self.lengths = np.array([len(t) for t in by_id], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(by_id), np.uint8)
        self.encode = PieceEncoder(self._encode_pieces)

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        split = regex.compile(PATTERN).findall
        found = [split(p.decode("utf-8", "replace")) for p in pieces]
        place: dict[str, int] = {}
        order = [place.setdefault(token, len(place)) for tokens in found for token in tokens]
        tokens = [token.encode() for token in place]
        known, values = self.whole.find(_hash_all(tokens)) if tokens else (np.zeros(0, bool), np.zeros(0, np.uint32))
        merged = [[v] if k else merge_bytes(t, self.ranks) for t, k, v in zip(tokens, known.tolist(), values.tolist())]
        counts = np.array([len(m) for m in merged], np.int64)
        flat = np.array([i for m in merged for i in m], np.uint32)
        starts, order = np.cumsum(counts) - counts, np.array(order, np.int64)
        ids = flat[ranges(starts[order], counts[order])]
        per_piece = np.append(0, np.cumsum([len(tokens) for tokens in found], dtype=np.int64))
        return ids, np.append(0, np.cumsum(counts[order]))[per_piece]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, end to end."""
        return self.data[ranges(self.starts[ids], self.lengths[ids])]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary array over one buffer."""
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def encode_texts(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Byte-level BPE ids of every text.

    ``documents`` needs ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id`` and ``ids``, the
    ids as little-endian unsigned 32-bit integers.  A NULL or empty text has no ids.  Strings that look
    like special tokens are ordinary text.
    """
    vocabulary = shared_object(documents.sparkSession, Vocabulary(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary().encode
        for batch in batches:
            for part in slices(batch):
                ids, offsets = encode(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), binary_array(ids.astype("<u4"), offsets * 4)], names=["doc_id", "ids"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The bytes of encoded texts: ``doc_id``, ``ids`` and ``decoded`` for every row of ``encoded``.

    A NULL ``ids`` decodes to no bytes.
    """
    shared = shared_object(encoded.sparkSession, Vocabulary(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared()
        for batch in batches:
            for part in slices(batch, "ids"):
                column = part.column("ids")
                sizes = np.array([len(x) // 4 if x else 0 for x in column.to_pylist()], np.int64)
                ids = np.frombuffer(b"".join(x or b"" for x in column.to_pylist()), "<u4")
                ends = np.append(0, np.cumsum(vocabulary.lengths[ids]))[np.append(0, np.cumsum(sizes))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), column, binary_array(vocabulary.decode(ids), ends)],
                    names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
