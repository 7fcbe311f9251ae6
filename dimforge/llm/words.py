"""Words of many texts at once, as numpy arrays.

Texts are joined into one byte buffer, so that splitting into words and hashing
them are a few array operations per batch instead of a Python loop per word.  A
word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return; in UTF-8 these separators are single bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# Odd multipliers: their powers have inverses modulo 2**64.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


#: Of each base, the longest powers computed so far.
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**0, base**1, ... and their inverses, modulo 2**64."""
    if base not in _POWERS or len(_POWERS[base][0]) < size:
        _POWERS.pop(base, None)
        up = np.full(size, base, dtype=np.uint64)
        down = np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)
        up[0] = down[0] = 1
        _POWERS[base] = np.cumprod(up, out=up), np.cumprod(down, out=down)
    return _POWERS[base]


def _range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A polynomial hash of values[start:end] for each pair, whatever its place."""
    up, down = _powers(base, 1 << max(16, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of a list of texts: hashes, byte ranges in ``data``, and for text
    ``i`` its words ``first[i]:first[i + 1]``."""

    data: bytes
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def grams(self, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` consecutive words within one text, and
        for text ``i`` its runs ``at[i]:at[i + 1]``.  With ``short``, a text of
        fewer words is one run."""
        words = np.diff(self.first)
        counts = np.maximum(words - n + 1, words > 0 if short else 0)
        at = np.concatenate(([0], np.cumsum(counts)))
        begin = np.arange(at[-1]) + np.repeat(self.first[:-1] - at[:-1], counts)
        end = np.minimum(begin + n, np.repeat(self.first[1:], counts))
        return _range_hashes(self.hashes, begin, end, _WORD_BASE), at


def split_words(texts: Iterable[str | None], lower: bool = False) -> Words:
    """Split texts into words; a null text has none.  ``lower`` folds A-Z."""
    parts = [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]
    data = b" ".join([b"", *parts, b""])
    raw = np.frombuffer(data, dtype=np.uint8)
    if lower:
        raw = _LOWER[raw]
        data = raw.tobytes()
    edge = np.flatnonzero(np.diff(_SEPARATOR[raw])) + 1
    start, end = edge[::2], edge[1::2]
    opens = np.cumsum([1, *(len(p) + 1 for p in parts)])
    first = np.searchsorted(start, opens)
    hashes = _range_hashes(raw.astype(np.uint64) + np.uint64(1), start, end, _BYTE_BASE)
    return Words(data, hashes, start, end, first)


def words_so_far(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each byte a hash of all before it since the last word began, with A-Z folded:
    within a word its beginning, and at a word's first byte the word before.  Nothing
    before the last of the places ``begins`` counts."""
    low = _LOWER[data]
    gap = _SEPARATOR[low]
    opens = np.append(True, gap[:-1]) & ~gap
    opens[begins] = True
    start = np.maximum.accumulate(np.where(opens, np.arange(len(data)), 0))
    start = np.append(0, start[:-1])
    return _range_hashes(low.astype(np.uint64) + np.uint64(1), start, np.arange(len(data)), _WORD_BASE)


def slices(batches: Iterable[pd.DataFrame], column: str = "text",
           max_chars: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Cut batches so that each part holds about ``max_chars`` characters of
    ``column`` at most (a longer text stands alone), which bounds memory."""
    for batch in batches:
        if len(batch):
            sizes = batch[column].map(lambda t: len(t) if isinstance(t, str) else 0)
            group = (sizes.cumsum() - 1).clip(lower=0) // max_chars
            for _, part in batch.groupby(group.to_numpy(), sort=True):
                yield part.reset_index(drop=True)
