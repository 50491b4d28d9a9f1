"""Vectorised 64-bit hashes of words and of word sequences, for batches of texts inside a task."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
# All of ASCII but letters and digits.
NO_LETTER = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])


def _pieces(texts: Iterable[bytes]) -> Iterator[tuple[bytes, list[int], list[int]]]:
    """Joined texts of about a megabyte, with the number of each text and its end in the piece."""
    parts, numbers, ends, size = [], [], [], 0
    for number, text in enumerate(texts):
        at = 0
        while at < len(text) or at == 0:
            stop = len(text)
            if stop - at > PIECE_BYTES:
                space = _SPACE.search(text, at + PIECE_BYTES)
                stop = space.start() if space else stop
            parts.append(text[at:stop])
            size += stop - at + 1
            numbers.append(number)
            ends.append(size)
            at = max(stop, 1)
            if size > PIECE_BYTES:
                yield b"\n".join([*parts, b""]), numbers, ends
                parts, numbers, ends, size = [], [], [], 0
    if parts:
        yield b"\n".join([*parts, b""]), numbers, ends


def word_hashes(texts: list[bytes], lower: bool = False, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text. ``lower`` ignores the case of A-Z.

    ``between`` tells for every byte whether it separates words; white space always must.
    """
    table = _LOWER if lower else _BYTES
    counts = np.zeros(len(texts), dtype=np.int64)
    found = [np.zeros(0, dtype=np.uint64)]
    for data, numbers, ends in _pieces(texts):
        codes = np.frombuffer(data, dtype=np.uint8)
        space = between[codes]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edges = np.concatenate([[0], edges])
        starts, stops = edges[::2], edges[1::2]
        if not len(starts):
            continue
        lengths = stops - starts
        letters = table[codes[~space]]
        first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        within = np.arange(len(letters)) - np.repeat(first, lengths)
        powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, dtype=np.uint64))
        found.append(mix(np.add.reduceat(letters * powers[within], first)))
        np.add.at(counts, numbers, np.diff(np.searchsorted(starts, ends), prepend=0))
    return np.concatenate(found), counts


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of each ``length`` consecutive elements, wherever they begin."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out = out * np.uint64(0xD1342543DE82EF95) + words[i : i + n]
    return mix(out)


def texts_of(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
