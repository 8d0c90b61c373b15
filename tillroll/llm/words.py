"""The words of a batch of texts as NumPy arrays.

Texts arrive in Arrow batches, whose string buffer is one run of UTF-8 bytes.
Word bounds and word hashes are computed over that buffer as a whole, so a
task never loops over words in Python. Words are separated by the ASCII white
space characters (space and U+0009 to U+000D).

Two word sequences count as equal when their 64-bit hashes are: with n
windows in a corpus, a window meets a false partner with probability n / 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in runs of about this many bytes, which bounds a task's
#: memory; a longer text forms a run of its own.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with fold_case, A-Z take those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_EXACT, _FOLDED = _byte_values(False), _byte_values(True)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Every ASCII character but digits and letters; words between these hold no punctuation.
PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])

_powers = {_BASE: np.ones(1, dtype=np.uint64), _BASE_INVERSE: np.ones(1, dtype=np.uint64)}


def _power(base: int, count: int) -> np.ndarray:
    """The first powers of a base modulo 2^64, kept for the next call."""
    if len(_powers[base]) < count:
        grown = np.full(max(count, RUN_BYTES + 1), base, dtype=np.uint64)
        grown[0] = 1
        _powers[base] = np.cumprod(grown)
    return _powers[base][:count]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running hash, from which span_hashes takes that of any span."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end), equal for equal content anywhere."""
    return mix((prefix[end] - prefix[start]) * _power(_BASE_INVERSE, len(prefix))[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts, in order. Text i has the words first[i] to first[i + 1]."""

    data: np.ndarray  # the texts' bytes, one after another
    offsets: np.ndarray  # where each text starts in data, and the end
    start: np.ndarray  # where each word starts in data
    end: np.ndarray
    text: np.ndarray  # the text each word is in
    first: np.ndarray
    prefix: np.ndarray  # running hash of data

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        return span_hashes(self.prefix, self.start, self.end)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of so many words that lies in one text."""
        begin = np.flatnonzero(self.text[size - 1 :] == self.text[: max(len(self.text) - size + 1, 0)])
        return begin, span_hashes(prefix_hashes(self.hashes() if hashes is None else hashes), begin, begin + size)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes of each text a boolean array over data marks."""
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return np.diff(total[self.offsets])


def hash_words(phrase: str) -> np.ndarray:
    """Hashes of the words of a phrase, with A-Z as a-z and without punctuation."""
    _, words = next(runs_of_words(pa.array([phrase]), fold_case=True, separators=PUNCTUATION))
    return words.hashes()


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column; a null reads as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, separators: np.ndarray = _IS_SPACE) -> Words:
    """Find and hash the words of the texts that lie in data at the given offsets."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    opens[edges] = inside[edges + 1]
    closes[edges[1:] - 1] = inside[edges[1:]]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, start, end, text, first, prefix_hashes((_FOLDED if fold_case else _EXACT)[data]))


def runs_of_words(column: pa.Array, fold_case: bool = False, separators: np.ndarray = _IS_SPACE) -> Iterator[tuple[int, Words]]:
    """Cut a text column into runs of rows; yield each run's first row and its words."""
    data, offsets = bytes_of(column)
    row = 0
    while row < len(column):
        stop = max(int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, side="right")) - 1, row + 1)
        own = offsets[row : stop + 1]
        yield row, words_of(data[own[0] : own[-1]], own - own[0], fold_case, separators)
        row = stop
