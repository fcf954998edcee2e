"""Words and their 64-bit hashes, shared by the text operators of this package.

The helpers run inside Arrow batches on executors. Hashes are the same in every process
and on every machine, so a lost task can be run again anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def slices(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that a task holds the results of few texts at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows].copy()  # does not keep the rest of its batch
        del batch  # before the next one is read
        pa.default_memory_pool().release_unused()


class WordHashes(dict):
    """Hash of each word, remembered up to a fixed number of words."""

    def __init__(self, most: int = 100_000) -> None:
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case; none for a null text."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """As `spaced_words`, with ASCII punctuation taken as white space too."""
    return text.encode("utf-8", "replace").translate(_PLAIN).lower().split() if text else []


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of `size` consecutive words; a shorter text is one run."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    out = hashes[:count]
    for k in range(1, size):
        out = out * _GOLDEN + hashes[k:k + count]
    return mix(out + np.uint64(size))
