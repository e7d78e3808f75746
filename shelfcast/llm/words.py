"""Words of whole texts as 64-bit hashes, computed on the bytes of an Arrow column.

No Python object is made per word, so a pass over a corpus costs a few
nanoseconds a byte. A hash is a sum of random products of byte and place,
mixed; two different words share one with a chance of about 2 ** -64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_random = np.random.default_rng(7)
_PLACE = _random.integers(0, 2**63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EXACT = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]

# Kinds of bytes; a word is a run of one kind, and kind 0 parts words.
SPACED = np.ones(256, np.uint8)
SPACED[[0x20, 9, 10, 11, 12, 13]] = 0
SYMBOLS_APART = SPACED.copy()
SYMBOLS_APART[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2


# Bytes of text to work on at a time where each byte takes hundreds of bytes of memory.
SHORT = 1 << 19


class Words(NamedTuple):
    hashes: np.ndarray  # uint64, one per word
    first: np.ndarray  # words of text i are first[i] to first[i + 1]
    start: np.ndarray  # byte offsets into data
    stop: np.ndarray
    data: np.ndarray  # UTF-8 bytes of all texts


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def pieces(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Slices of whole texts of about ``size`` bytes, each with the place of its first text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def split(texts: pa.Array, kinds: np.ndarray = SPACED, fold: bool = False) -> Words:
    """Words of every text; ``fold`` ignores the case of A to Z. A null text has no words."""
    flat = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = flat.buffers()
    offsets = np.frombuffer(offsets, np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(flat) + 1, np.int64), none, none, data)
    kind = kinds[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    cut = np.flatnonzero(edge)
    begin = cut[:-1]
    place = np.arange(len(data), dtype=np.int32) - np.repeat(begin.astype(np.int32), np.diff(cut))
    values = (_FOLDED if fold else _EXACT)[data] * _PLACE[place & 1023]
    far = np.flatnonzero(place > 1023)  # in a long word, each stretch of 1024 bytes has factors of its own
    values[far] *= mixed(place[far].astype(np.uint64) >> np.uint64(10)) | np.uint64(1)
    word = kind[begin] > 0
    start = begin[word]
    hashes = mixed(np.add.reduceat(values, begin)[word])
    return Words(hashes, np.searchsorted(start, offsets), start, cut[1:][word], data)
