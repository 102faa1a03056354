"""Hashes of words and word n-grams for whole Arrow columns of text at once.

A word is a longest run without white space (space, tab and line ends). The hashing works
on the UTF-8 bytes of many texts together, in pieces of bounded size, so its memory does
not depend on how long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 19  # bytes hashed at a time
_BASE = 0x9E3779B97F4A7C15 | 1
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's bounds in them; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def _pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut data at row ends, or at white space within a long row."""
    start = 0
    while start < len(data):
        end = start + PIECE
        if end >= len(data):
            end = len(data)
        else:
            row_end = int(bounds[np.searchsorted(bounds, end, "right") - 1])
            if row_end > start:
                end = row_end
            else:
                row_end = int(bounds[np.searchsorted(bounds, start, "right")])
                while end < row_end and not _IS_SPACE[data[end]]:
                    end += 1
        yield start, end
        start = end


def word_hashes(data: np.ndarray, bounds: np.ndarray,
                separators: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and row of every word, in order."""
    hashes, places = [], []
    for start, end in _pieces(data, bounds):
        part = data[start:end]
        edge = np.zeros(len(part) + 1, dtype=bool)
        inner = bounds[np.searchsorted(bounds, start):np.searchsorted(bounds, end, "right")] - start
        edge[inner] = True
        edge[0] = edge[-1] = True
        solid = ~separators[part]
        gap = np.ones(len(part) + 1, dtype=bool)
        gap[1:] = ~solid
        first = np.flatnonzero(solid & (gap[:-1] | edge[:-1]))
        gap[:-1], gap[-1] = ~solid, True
        last = np.flatnonzero(solid & (gap[1:] | edge[1:]))
        up, down = _power_tables(max(PIECE, len(part)) + 1)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part + np.uint64(1)) * up[:len(part)], out=total[1:])
        hashes.append(mix((total[last + 1] - total[first]) * down[first]))
        places.append(first + start)
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    place = np.concatenate(places)
    return np.concatenate(hashes), place, np.searchsorted(bounds, place, "right") - 1


def ngram_hashes(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of n words of a row.

    A row with fewer than n words, but at least one, has one n-gram: all of its words.
    """
    if len(words) == 0:
        return words, rows
    size = max(len(words) - n + 1, 0)
    grams = words[:size].copy()
    for k in range(1, n):
        grams = grams * np.uint64(_BASE) + words[k:size + k]
    whole = rows[:size] == rows[n - 1:size + n - 1] if size else np.empty(0, bool)
    grams, owner = mix(grams[whole]), rows[:size][whole]
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    count = np.diff(first, append=len(rows))
    short = [(rows[i], hash_run(words[i:i + c])) for i, c in zip(first[count < n], count[count < n])]
    if short:
        owner = np.concatenate([owner, [r for r, _ in short]])
        grams = np.concatenate([grams, np.array([h for _, h in short], dtype=np.uint64)])
        order = np.argsort(owner, kind="stable")
        owner, grams = owner[order], grams[order]
    return grams, owner


def hash_run(words: np.ndarray) -> int:
    value = len(words)
    for w in words.tolist():
        value = (value * _BASE + w) % (1 << 64)
    return value


def row_groups(batch: pa.RecordBatch, column: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """batch in slices whose texts hold about size bytes, or one longer text."""
    _, bounds = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1, start + 1)
        yield batch.slice(start, end - start)
        start = end
