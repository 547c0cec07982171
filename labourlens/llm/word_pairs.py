"""Counts of neighbouring words, packed so that hundreds of thousands of pairs travel in one row.

A pair is the numbers of its two words in one integer. Sorted pairs are kept as
differences, byte by byte, which leaves about three bytes a pair once compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from labourlens.llm.words import mixed

#: Bits of a word number.
WORD_BITS = 21
LAST = (1 << WORD_BITS) - 1
#: The pairs that a task has counted and that belong to one bucket, with the texts holding them.
COUNTS = "bucket int, size long, pairs binary, target binary, background binary, holders binary, entries long, texts binary, times binary, rows binary, n_rows long"


def packed(values: np.ndarray) -> bytes:
    """Integers as bytes of equal weight side by side, led by how many bytes a value takes."""
    values = values.astype("<u8")
    width = -(-int(values.max()).bit_length() // 8) if len(values) else 0
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes, size: int) -> np.ndarray:
    """The ``size`` integers that ``packed`` was given."""
    wide = np.zeros((size, 8), np.uint8)
    wide[:, : data[0]] = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], size).T
    return wide.view("<u8")[:, 0].astype(np.int64)


def starts(*sorted_values: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.zeros(len(sorted_values[0]), bool)
    new[:1] = True
    for values in sorted_values:
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def count_pairs(pairs: np.ndarray, text: np.ndarray, rows: np.ndarray, listed: np.ndarray, buckets: int, counted: np.ndarray) -> Iterator[tuple]:
    """Rows of ``COUNTS`` for the pairs of some texts.

    ``text`` is the position in ``rows`` of the text that each pair stands in, ascending.
    The texts holding a pair are kept where ``listed`` says so. ``counted`` tells for each
    of the two models which texts count in it.
    """
    # Few arrays of all pairs exist at a time: tasks on one machine share its memory.
    pairs = (mixed(pairs.view(np.uint64)) % np.uint64(buckets)).view(np.int64) << (2 * WORD_BITS) | pairs
    order = np.argsort(pairs, kind="stable")
    pairs, text, listed = pairs[order], text[order], listed[order]
    del order
    first = starts(pairs)
    counts = [np.add.reduceat(some[text], first, dtype=np.int64) if len(first) else first for some in counted]
    entry = starts(pairs, text)
    times = np.diff(np.append(entry, len(pairs)))
    stay = listed[entry]
    entry, times = entry[stay], times[stay]
    holders = np.diff(np.append(np.searchsorted(entry, first), len(entry)))
    numbers = packed(np.diff(rows, prepend=0))
    n_pairs, found = len(pairs), pairs[first]
    bucket, pairs = found >> (2 * WORD_BITS), found & ((1 << (2 * WORD_BITS)) - 1)
    cuts = starts(bucket)
    for a, b in zip(cuts, np.append(cuts[1:], len(first))[: len(cuts)], strict=True):
        c, d = np.searchsorted(entry, [first[a], first[b] if b < len(first) else n_pairs])
        yield (
            int(bucket[a]), int(b - a), packed(np.diff(pairs[a:b], prepend=0)), *(packed(n[a:b]) for n in counts), packed(holders[a:b]),
            int(d - c), packed(text[entry[c:d]]), packed(times[c:d]), numbers, len(rows),
        )
