"""Words of whole text batches as flat numpy arrays.

A batch of texts is handled as one byte buffer, so splitting and hashing cost a few vectorised
passes instead of a Python object per word.  Words are maximal runs without ASCII white space
(``[^\\x20\\x09-\\x0D]+``).  Hashes are 64-bit and depend only on the word's bytes, so they agree
between tasks, machines and runs.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd multipliers of the polynomial hashes of bytes within words and of words within windows.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
_MASK = (1 << 64) - 1
# Bytes hashed in one vectorised piece, which bounds the 8-byte intermediates.
PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

# ASCII characters other than letters and digits, for words without punctuation.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[c for c in range(128) if not chr(c).isalnum()]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))
FOLDED_CODES = _BYTE_CODES.copy()
FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, remembered up to one piece."""
    kept = _POWERS.get(base)
    if kept is None or len(kept) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base & _MASK, np.uint64)
        steps[0] = 1
        kept = np.cumprod(steps, dtype=np.uint64)
        if n <= PIECE_BYTES + 1:
            _POWERS[base] = kept
    return kept[:n]


def spans_hash(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``codes[start:end]`` for each span, from one running sum."""
    n = len(codes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * powers(base, n), out=sums[1:], dtype=np.uint64)
    inverse = pow(base, -1, 1 << 64)
    return (sums[ends] - sums[starts]) * powers(inverse, n + 1)[starts]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """64-bit hashes of byte spans given in text order, worked off in pieces to bound memory."""
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE_BYTES, "right")))
        low = starts[i]
        piece = codes[data[low:ends[j - 1]]]
        hashes[i:j] = spans_hash(piece, starts[i:j] - low, ends[i:j] - low, BYTE_BASE)
        i = j
    return mix(hashes + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a batch: byte spans in ``data``, 64-bit hashes and each text's word range."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def texts(self) -> np.ndarray:
        """For every word, the index of its text in the batch."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and each text's offsets in them; NULL is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, fold_case: bool = False, separators: np.ndarray = _SPACE) -> Words:
    """Split and hash every text of an Arrow string array; ``fold_case`` hashes A-Z as a-z.

    ``separators`` flags the bytes that no word contains.
    """
    data, bounds = text_buffer(texts)
    inside = ~separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = hash_spans(data, starts, ends, FOLDED_CODES if fold_case else _BYTE_CODES)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words at every word position of the batch.

    The last ``size - 1`` positions of a text run into the next text; callers leave them out.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= np.uint64(WORD_BASE)
        total += hashes[k:k + n]
    return mix(total)


def window_positions(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions at which a window of ``size`` words of one text starts, and their texts."""
    counts = np.maximum(np.diff(words.offsets) - size + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(texts)) - before[texts] + words.offsets[:-1][texts], texts


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All of ``start, start + 1, ...`` for each start, ``count`` numbers each."""
    counts = counts.astype(np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def covered(found: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a window of ``window`` words that starts at a ``found`` word."""
    edges = np.zeros(len(found) + window, np.int32)
    starts = np.flatnonzero(found)
    edges[starts] += 1
    edges[starts + window] -= 1
    return np.cumsum(edges)[:len(found)] > 0


def give_back() -> None:
    """Return memory that is no longer used to the system.

    Python workers live on between tasks, and allocators would keep what the largest batch once took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, text: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows of about ``max_bytes`` of text, to bound memory.

    A text longer than that forms a run of its own; no text is cut.  After the last run, free memory goes back
    to the system.
    """
    _, bounds = text_buffer(batch.column(text))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + max_bytes, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j
    give_back()
