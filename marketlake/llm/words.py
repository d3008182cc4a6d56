"""Word and shingle hashes of whole texts, for use inside Arrow batches.

Words are runs of bytes outside the ASCII white space (space and 0x09-0x0D),
with A-Z lower-cased, so they do not depend on locale or Unicode version.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes | None) -> np.ndarray:
    words = (text or b"").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; none when there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _MULTIPLIER + words[i : i + n]
    return mix(out)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles of a text. A
    shorter text is one shingle; a text without words has none."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(size, len(words)) or 1))


def rows_of(batches: Iterator[pa.RecordBatch], step: int = 256) -> Iterator[dict[str, list]]:
    """The columns of the batches as Python lists, a few rows at a time, so
    that memory does not hold a second copy of a whole batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step).to_pydict()
