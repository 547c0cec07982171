"""Compact exact counters of word sequences: counting quotient filters.

A sequence of word numbers is packed into two integers, left and right, which are permuted
invertibly. Its place in the filter tells the upper bits of the left one (the quotient),
and the filter keeps all the other bits (the remainder), so nothing is lost: the
words can be read back. Filters are sorted, so those of many tasks merge in one pass, and
the permutation spreads frequent words evenly over them.
"""

from __future__ import annotations

import numpy as np

from labourlens.llm.words import mixed

#: Bits of a word number at most: five words then fit two 64-bit integers.
WORD_BITS = 25
_ONE = np.uint64(1)
_KEYS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0], np.uint64)
#: Columns of a filter.
FILTER = "size long, quotients binary, lefts binary, rights binary, counts binary, more binary"


def widths(n: int, bits: int) -> tuple[int, int]:
    """Bits of the left and the right integer for sequences of ``n`` words; an odd middle word is cut in two."""
    half = bits // 2
    return n // 2 * bits + n % 2 * (bits - half), n // 2 * bits + n % 2 * half


def pack(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of word numbers as pairs of integers."""
    n, half = words.shape[1], bits // 2
    left = right = np.zeros(len(words), np.uint64)
    for i in range(n // 2):
        left = left << np.uint64(bits) | words[:, i]
        right = right << np.uint64(bits) | words[:, n - 1 - i]
    if n % 2:
        middle = words[:, n // 2]
        left = left << np.uint64(bits - half) | middle >> np.uint64(half)
        right = right << np.uint64(half) | middle & _ones(half)
    return left, right


def unpack(left: np.ndarray, right: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The rows of word numbers that ``pack`` was given."""
    words, half = np.zeros((len(left), n), np.uint64), bits // 2
    if n % 2:
        words[:, n // 2] = (left & _ones(bits - half)) << np.uint64(half) | right & _ones(half)
        left, right = left >> np.uint64(bits - half), right >> np.uint64(half)
    for i in reversed(range(n // 2)):
        words[:, i], words[:, n - 1 - i] = left & _ones(bits), right & _ones(bits)
        left, right = left >> np.uint64(bits), right >> np.uint64(bits)
    return words


def _ones(bits: int) -> np.uint64:
    return (_ONE << np.uint64(bits)) - _ONE


def permute(left: np.ndarray, right: np.ndarray, wide: tuple[int, int], back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Exchange pairs of integers one to one; ``back`` undoes it."""
    shift = [np.uint64(64 - w) for w in wide]
    for step in (2, 1, 0) if back else (0, 1, 2):
        if step % 2:
            left = left ^ mixed(right ^ _KEYS[step]) >> shift[0]
        else:
            right = right ^ mixed(left ^ _KEYS[step]) >> shift[1]
    return left, right


def summed(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, with the sums of their counts."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))[: len(left)])
    return left[first], right[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _to_bytes(values: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` of each value, in whole bytes."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)].tobytes()


def _from_bytes(data: bytes, size: int, bits: int) -> np.ndarray:
    wide = np.zeros((size, 8), np.uint8)
    wide[:, : -(-bits // 8)] = np.frombuffer(data, np.uint8).reshape(size, -(-bits // 8))
    return wide.view("<u8")[:, 0].astype(np.uint64)


def _quotient_bits(size: int, left_bits: int) -> int:
    return min(left_bits, size.bit_length())


def filter_of(left: np.ndarray, right: np.ndarray, counts: np.ndarray, wide: tuple[int, int]) -> tuple:
    """The filter (``FILTER``) of distinct sorted pairs and their counts.

    Quotients are kept as one bit string, in which the i-th entry's one stands at its
    quotient plus i. Counts beyond a byte go to a list of their own.
    """
    low = wide[0] - _quotient_bits(len(left), wide[0])
    quotient = (left >> np.uint64(low)).astype(np.int64)
    ones = np.zeros(int(quotient[-1]) + len(left), bool)
    ones[quotient + np.arange(len(left))] = True
    large = counts > 254
    return (
        len(left), np.packbits(ones).tobytes(), _to_bytes(left & _ones(low), low), _to_bytes(right, wide[1]),
        np.where(large, 255, counts).astype(np.uint8).tobytes(), counts[large].astype(np.int64).tobytes(),
    )


def entries_of(size: int, quotients: bytes, lefts: bytes, rights: bytes, counts: bytes, more: bytes, wide: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs and counts that ``filter_of`` was given."""
    low = wide[0] - _quotient_bits(size, wide[0])
    quotient = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8))) - np.arange(size)
    left = quotient.astype(np.uint64) << np.uint64(low) | _from_bytes(lefts, size, low)
    n = np.frombuffer(counts, np.uint8).astype(np.int64)
    n[n == 255] = np.frombuffer(more, np.int64)
    return left, _from_bytes(rights, size, wide[1]), n
