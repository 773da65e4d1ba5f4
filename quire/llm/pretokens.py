"""Pieces of text that byte-level BPE encodes on their own, each distinct piece encoded once.

Byte-level BPE splits a text by a fixed pattern before merging, and never merges across those splits.
A run of ASCII white space always ends a piece; a single space before a word belongs to the word.
So a text is cut there first, with numpy, and only the distinct pieces of a batch go
through the pattern and the merges.  Pieces met before come from a bounded memory.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from quire.llm.words import hash_spans, ranges, split_words, text_buffer

# The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces remembered between batches, and the longest piece worth remembering.
REMEMBERED = 1 << 20
REMEMBERED_BYTES = 64

# 1 for ASCII letters and digits, 2 for ASCII punctuation but the apostrophe, which may begin "'s".
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
_KINDS[[c for c in range(33, 127) if not _KINDS[c] and c != 39]] = 2

Encode = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def _other_white_space(data: np.ndarray) -> np.ndarray:
    """Positions of white space outside the six ASCII characters that words are split at."""
    after = np.append(data[1:], 0)
    after2 = np.append(data[2:], [0, 0])[:len(data)]
    control = (data >= 0x1C) & (data <= 0x1F)
    latin = (data == 0xC2) & ((after == 0x85) | (after == 0xA0))
    ogham = (data == 0xE1) & (after == 0x9A) & (after2 == 0x80)
    general = (data == 0xE2) & (
        ((after == 0x80) & ((after2 <= 0x8A) | (after2 == 0xA8) | (after2 == 0xA9) | (after2 == 0xAF)))
        | ((after == 0x81) & (after2 == 0x9F)))
    wide = (data == 0xE3) & (after == 0x80) & (after2 == 0x80)
    return np.flatnonzero(control | latin | ogham | general | wide)


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces: the bytes, piece starts (and the end), and each text's piece offsets.

    A text with unusual white space stays in one piece, as the pattern may join it with its neighbours.
    """
    words = split_words(texts)
    data, bounds = text_buffer(texts)
    begin = np.zeros(len(data) + 1, bool)
    before = np.maximum(words.starts - 1, 0)
    first = np.isin(words.starts, bounds)
    spaced = ~first & (data[before] == 32) if len(data) else first
    begin[words.starts - spaced] = True
    begin[words.ends] = True
    # White space other than a single space stands alone before the word.
    begin[before[~first & ~spaced]] = True
    # Between an ASCII letter or digit and ASCII punctuation the pattern always splits.
    kinds = _KINDS[data]
    begin[1:len(data)] |= kinds[1:] * kinds[:-1] == 2
    odd = np.unique(np.searchsorted(bounds, _other_white_space(data), "right") - 1)
    begin[ranges(bounds[odd], bounds[odd + 1] - bounds[odd])] = False
    begin[bounds] = True
    begin[len(data)] = False
    starts = np.flatnonzero(begin)
    return data, np.append(starts, len(data)), np.searchsorted(starts, bounds), bounds


class PieceEncoder:
    """Encodes text batches with ``encode``, which turns distinct pieces into ids and their offsets."""

    def __init__(self, encode: Encode):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._ids, self._starts, self._counts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's offsets in them."""
        data, starts, offsets, _ = pieces(texts)
        hashes = hash_spans(data, starts[:-1], starts[1:])
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self._hashes, distinct), max(len(self._hashes) - 1, 0))
        known = self._hashes[at] == distinct if len(self._hashes) else np.zeros(len(distinct), bool)
        new = np.flatnonzero(~known)
        lows, highs = starts[first[new]], starts[first[new] + 1]
        raw = data.tobytes()
        fresh, fresh_offsets = self._encode([raw[a:b] for a, b in zip(lows.tolist(), highs.tolist())])
        table = np.concatenate([self._ids, fresh])
        begin, count = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        begin[known], count[known] = self._starts[at[known]], self._counts[at[known]]
        begin[new], count[new] = fresh_offsets[:-1] + len(self._ids), np.diff(fresh_offsets)
        ids = table[ranges(begin[place], count[place])]
        ends = np.append(0, np.cumsum(count[place]))[offsets]
        self._remember(distinct, new[highs - lows <= REMEMBERED_BYTES], table, begin, count)
        return ids, ends

    def _remember(self, distinct, new, table, begin, count) -> None:
        if len(self._hashes) + len(new) > REMEMBERED:
            self._forget()
            return
        hashes = np.concatenate([self._hashes, distinct[new]])
        counts = np.concatenate([self._counts, count[new]])
        ids = np.concatenate([self._ids, table[ranges(begin[new], count[new])]])
        starts = np.append(self._starts, len(self._ids) + np.cumsum(count[new]) - count[new])
        order = np.argsort(hashes)
        self._hashes, self._starts, self._counts, self._ids = hashes[order], starts[order], counts[order], ids
