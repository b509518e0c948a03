"""Words of a text and hashes of word runs, computed per document with NumPy."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def words_of(text: str | None) -> list[bytes]:
    """Maximal runs of characters other than space, tab, \\n, \\v, \\f and \\r, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    if count:
        powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class RunHasher:
    """Hashes of all runs of consecutive words of one document.

    A run's hash depends only on its words, wherever it stands. It comes from
    two prefix sums, so runs of any length cost the same.
    """

    def __init__(self, words: list[bytes]):
        hashes = word_hashes(words)
        self.n_words = len(hashes)
        self._back = _powers(_STEP_INVERSE, self.n_words)
        self._sums = np.zeros(self.n_words + 1, np.uint64)
        np.cumsum(hashes * _powers(_STEP, self.n_words), dtype=np.uint64, out=self._sums[1:])

    def runs(self, length: int, starts: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the runs of `length` words at `starts` (default: every start)."""
        if starts is None:
            count = max(0, self.n_words - length + 1)
            sums, back = self._sums[length:length + count] - self._sums[:count], self._back[:count]
        else:
            sums, back = self._sums[starts + length] - self._sums[starts], self._back[starts]
        return mix(sums * back)
