"""Words of text batches as codes into a dictionary, to count them exactly before anything is shuffled."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quire.llm.words import text_buffer

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


def byte_set(characters: str) -> np.ndarray:
    """A table that flags the bytes of ASCII ``characters``."""
    flags = np.zeros(256, bool)
    flags[list(characters.encode("ascii"))] = True
    return flags


@dataclass
class CodedWords:
    """Every word of a batch: its code in ``words``, the text it stands in and the piece of text.

    Two neighbours with the same ``piece`` have nothing but separators between them that are no breaks.
    """

    words: pa.Array
    codes: np.ndarray
    texts: np.ndarray
    pieces: np.ndarray


def coded_words(texts: pa.Array, separators: np.ndarray, breaks: np.ndarray | None = None) -> CodedWords:
    """Split texts, with A-Z lower-cased, at bytes flagged in ``separators`` or ``breaks``; NULL has no words.

    Both tables may flag ASCII characters only, so that words stay whole characters.
    """
    data, bounds = text_buffer(texts)
    ends_piece = np.zeros(len(data), bool) if breaks is None else breaks[data]
    inside = ~(separators[data] | ends_piece)
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    starts = np.flatnonzero(begins)
    # Word bytes moved together are the data of a string array.
    before = np.cumsum(inside) - inside
    offsets = np.append(before[starts], inside.sum()).astype(np.int64)
    strings = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(_FOLDED[data[inside]])])
    coded = strings.dictionary_encode()
    numbers = np.searchsorted(bounds, starts, "right") - 1
    pieces = np.cumsum(ends_piece)[starts] + numbers
    words = coded.dictionary.cast(pa.large_string())
    return CodedWords(words, coded.indices.to_numpy(zero_copy_only=False), numbers, pieces)


def counted(codes: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Distinct rows of equally long integer columns, with how often each occurs as ``n``."""
    table = pa.table(codes).group_by(list(codes), use_threads=False).aggregate([([], "count_all")])
    return {name: table.column(name).to_numpy() for name in codes} | {"n": table.column("count_all").to_numpy()}
