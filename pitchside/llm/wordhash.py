"""Vectorised word and shingle hashing of whole Arrow text columns.

Words are maximal runs of bytes other than ASCII white space. Every word gets a
64-bit hash from a polynomial over random byte values, computed for a block of
texts at once with NumPy; shingles combine the hashes of consecutive words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[_SPACES] = 0
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[_SPACES] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + BLOCK_BYTES // 4)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class WordBlock:
    """Words of consecutive texts: byte spans in ``data``, hashes, and per-text word ranges."""

    first_row: int
    data: np.ndarray
    text_starts: np.ndarray  # byte position of each text, and the end of the last
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    word_starts: np.ndarray  # first word of each text, and the end of the last

    def texts(self) -> int:
        return len(self.word_starts) - 1


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text column as one byte array with each text's start; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data, offsets


def word_blocks(texts: pa.Array, lower: bool = True) -> Iterator[WordBlock]:
    """The column's words, in blocks of whole texts of about ``BLOCK_BYTES`` together.

    ``lower`` folds A-Z to a-z first; other letters keep their case.
    """
    if not len(texts):
        return
    data, offsets = column_bytes(pc.ascii_lower(texts) if lower else texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield _block(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], row)
        row = stop


def _block(data: np.ndarray, text_starts: np.ndarray, first_row: int) -> WordBlock:
    inside = ~_IS_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = text_starts[1:-1]
    borders = borders[borders < len(data)]
    opens[borders] = inside[borders]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    borders = borders[borders > 0]
    closes[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if len(starts):
        up, down = _power_tables(len(data))
        hashes = mix(np.add.reduceat(_BYTE_VALUES[data] * up[: len(data)], starts) * down[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return WordBlock(first_row, data, text_starts, starts, ends, hashes, np.searchsorted(starts, text_starts))


def window_hashes(block: WordBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a text, with each text's range of them.

    The second array has the first run of each text, and the end of the last.
    """
    counts = np.maximum(np.diff(block.word_starts) - width + 1, 0)
    runs = np.concatenate(([0], np.cumsum(counts)))
    if not runs[-1]:
        return np.zeros(0, np.uint64), runs
    n = len(block.hashes) - width + 1
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += block.hashes[k : k + n] * np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 2**64))
    at = np.arange(runs[-1]) + np.repeat(block.word_starts[:-1] - runs[:-1], counts)
    return mix(total[at]), runs


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct word shingles as 64-bit hashes.

    A text of fewer than ``width`` words has its whole word sequence as the only
    shingle; one without words has none.
    """
    for block in word_blocks(texts):
        hashes, runs = window_hashes(block, width)
        for k in range(block.texts()):
            if runs[k + 1] > runs[k]:
                yield np.unique(hashes[runs[k] : runs[k + 1]])
                continue
            own = block.hashes[block.word_starts[k] : block.word_starts[k + 1]]
            whole = np.uint64(len(own))
            for h in own:
                whole = mix(np.array([whole ^ h], np.uint64))[0]
            yield np.array([whole] if len(own) else [], np.uint64)
