"""Words of many texts at once, as NumPy arrays over Arrow's own string buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Hashes are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def byte_table(as_space: bytes = b"", lower: bool = False) -> np.ndarray:
    """A byte-to-byte table that turns the bytes of `as_space` into spaces and may lower A-Z."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(SPACES + as_space)] = 32
    return table


PLAIN = byte_table()


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `limit` bytes of text (one longer text stays whole)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of a column of texts: 64-bit hashes, and where each text's words begin and end."""

    def __init__(self, texts: pa.Array, table: np.ndarray = PLAIN):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        size = int(offsets[-1] - offsets[0])
        data = np.full(size + 8, 32, dtype=np.uint8)
        if size:
            data[:size] = table[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]]
        self.data, self.offsets = data, offsets - offsets[0]
        solid = data[:size] != 32
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < size)]
        begins[edges] = solid[edges]
        ends[edges - 1] = solid[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.lengths = np.flatnonzero(ends) + 1 - self.starts
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        eight = np.lib.stride_tricks.as_strided(self.data[:8].view(np.uint64), (len(self.data) - 7,), (1,))
        left = self.lengths
        # The length tells words apart that differ only in zero bytes at their ends.
        h = mix((eight[self.starts] & _TAIL[np.minimum(left, 8)]) + _MULTIPLIER * left.astype(np.uint64))
        more, done = np.flatnonzero(left > 8), 8
        while len(more):
            x = eight[self.starts[more] + done] & _TAIL[np.minimum(left[more] - done, 8)]
            h[more] = mix((h[more] * _MULTIPLIER) ^ x)
            done += 8
            more = more[left[more] > done]
        return h

    def __len__(self) -> int:
        return len(self.starts)

    def text_of_word(self) -> np.ndarray:
        """Row number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


class Sequences:
    """Hashes of any stretch of consecutive words, each in constant time."""

    _powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        if len(Sequences._powers[0]) <= n:
            Sequences._powers = tuple(
                np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n + n // 4, m, np.uint64))])
                for m in (_MULTIPLIER, _INVERSE)
            )
        self.up, down = Sequences._powers
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * down[:n], dtype=np.uint64)])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """The hash of `length` words from word `start`; equal words give equal hashes anywhere."""
        size = np.uint64(length) if isinstance(length, int) else length.astype(np.uint64)
        return mix((self.sums[start + length] - self.sums[start]) * self.up[start] + size * _MIX[1])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    reach, out = 1, values
    while reach < width:
        step = min(reach, width - reach)
        out = np.minimum(out[:-step], out[step:])
        reach += step
    return out
