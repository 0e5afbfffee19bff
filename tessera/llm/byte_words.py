"""Words of many texts at once, as 64-bit numbers, without a Python object per word.

Both word definitions of this package end words at ASCII characters, so words can
be found in the UTF-8 bytes. Each word gets a polynomial hash from running sums
over the bytes; equal words have equal numbers in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space ends (space and U+0009 to U+000D).
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of letters and digits; every character beyond ASCII counts as a letter.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[48:58] = LETTERS[97:123] = LETTERS[65:91] = LETTERS[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return x ^ (x >> _U64(32))


_BYTE_CODE = mix(np.arange(1, 257, dtype=_U64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, dtype=_U64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@dataclass
class Words:
    """The words of several texts; those of text ``i`` are at ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  #: bytes of all texts (lower-cased on request), each followed by a line feed
    starts: np.ndarray  #: byte position at which each word starts
    ends: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray  #: byte position at which each text starts, and the end of the last
    _sums: np.ndarray

    def hashes(self, size: int | None = None) -> np.ndarray:
        """One number per word, or per its first ``size`` bytes (the whole word where it is shorter)."""
        ends = self.ends if size is None else np.minimum(self.ends, self.starts + size)
        _, inverse = _powers(_table_size(len(self.data) + 1))
        return mix((self._sums[ends] - self._sums[self.starts]) * inverse[self.starts])


def _table_size(n: int) -> int:
    return 1 << max(20, (n - 1).bit_length())


def words_of(texts: list[bytes], kind: np.ndarray, lower: bool = True) -> Words:
    """Finds the words of UTF-8 ``texts``; ``kind`` is ``SPACED`` or ``LETTERS``; A-Z count as a-z if ``lower``."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    data = LOWER[data] if lower else data
    text_starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=text_starts[1:])
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = kind[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    powers, _ = _powers(_table_size(len(data) + 1))
    sums = np.zeros(len(data) + 1, dtype=_U64)
    np.cumsum(_BYTE_CODE[data] * powers[: len(data)], out=sums[1:])
    return Words(data, starts, ends, np.searchsorted(starts, text_starts), text_starts, sums)


def text_blocks(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Cuts a column of texts into runs of about ``most_bytes`` (row of the first text, texts).

    Nulls become empty texts. A longer text forms a run of its own, so memory
    follows the longest text, not the batch.
    """
    first, size, held = 0, 0, []
    for row, text in enumerate(column.cast(pa.large_binary())):
        value = text.as_py() or b""
        if held and size + len(value) > most_bytes:
            yield first, held
            first, size, held = row, 0, []
        held.append(value)
        size += len(value) + 1
    if held:
        yield first, held
