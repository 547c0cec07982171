"""Benchmark passages inside documents: SimHash finds them, weighted shingles confirm them.

Every benchmark item and every window of an item's length in a document has a 64-bit
SimHash of its words. Fingerprints are cut into eight blocks of a byte, and an index
sorts the items by each block: two fingerprints that differ in at most 23 bits agree in
some block up to two bits, so looking up each block's value and its neighbours finds every
item within that radius. The shingles of a window found this way are then compared with
the item's, each weighted by its occurrences. Of windows that reach the wanted similarity,
fewer than one in a thousand lie outside the radius.

A window cannot be similar to an item unless most of its shingles are those of items, so
only such windows are fingerprinted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlens.llm.membership import without_ids
from labourlens.llm.tables import stored
from labourlens.llm.words import WordHashes, hash_words, shingle_hashes

RADIUS = 23
#: Characters of benchmark items that one pass over the documents looks for, about.
PASS_CHARS = 16_000_000
#: Words that are fingerprinted at a time.
STRETCH = 8_192
#: Up to this many items of one length are compared one by one, which finds the same as the index and is faster.
FEW = 50
_BLOCKS = 8
#: What a block's value may differ by.
_NEAR = np.array([x for x in range(256) if x.bit_count() <= RADIUS // _BLOCKS], np.uint8)
_SEPARATORS = re.compile(r"[\W_]+")


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words of letters and digits, without punctuation."""
    return _SEPARATORS.sub(" ", text.lower()).encode("utf-8", "surrogatepass").split() if isinstance(text, str) else []


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums, from 0 words on, of +1 and -1 for each bit of the words' hashes."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits.astype(np.int32) * 2 - 1, axis=0, out=sums[1:])
    return sums


def window_prints(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the windows of ``length`` words, as eight bytes each."""
    return np.packbits(sums[starts + length] > sums[starts], axis=1)


def block_index(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each block, the fingerprints in the order of its values, and where each value starts."""
    orders = [np.argsort(prints[:, block], kind="stable") for block in range(_BLOCKS)]
    return [(order, np.searchsorted(prints[order, block], np.arange(257))) for block, order in enumerate(orders)]


class Items:
    """Benchmark items by length, ready to be looked for."""

    def __init__(self, items: list[tuple[int, str]], words: int):
        known = WordHashes()
        self.words = words
        by_length: dict[int, list[tuple[int, Counter[int], np.ndarray]]] = {}
        shared: dict[int, list[np.ndarray]] = {}
        for item, text in items:
            hashes = hash_words(plain_words(text), known)
            if not len(hashes):
                continue
            shingles = shingle_hashes(hashes, words)
            shared.setdefault(min(words, len(hashes)), []).append(shingles)
            print_ = window_prints(bit_sums(hashes), np.array([0]), len(hashes))[0]
            by_length.setdefault(len(hashes), []).append((item, Counter(shingles.tolist()), print_))
        self.shared = {size: np.unique(np.concatenate(x)) for size, x in shared.items()}
        self.by_length = {n: ([x[:2] for x in found], np.array([x[2] for x in found])) for n, found in by_length.items()}
        self.index = {n: block_index(prints) for n, (_, prints) in self.by_length.items()}
        self.longest = max(by_length, default=0)

    def candidates(self, prints: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
        """Pairs of window and item whose fingerprints differ in at most ``RADIUS`` bits."""
        own, pairs = self.by_length[length][1], []
        if len(own) <= FEW:
            window, item = np.nonzero(np.bitwise_count(prints.view(np.uint64) ^ own.view(np.uint64).T) <= RADIUS)
            return zip(window.tolist(), item.tolist(), strict=True)
        for block, (order, start) in enumerate(self.index[length]):
            value = prints[:, block, None] ^ _NEAR
            first, times = start[value].ravel(), (start[value + np.int64(1)] - start[value]).ravel()
            window = np.repeat(np.arange(len(prints)), times.reshape(value.shape).sum(1))
            place = np.arange(len(window)) + np.repeat(first - np.cumsum(times) + times, times)
            pairs.append(window * len(own) + order[place])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(own))
        apart = np.bitwise_count(prints[window] ^ own[item]).sum(1)
        close = apart <= RADIUS
        return zip(window[close].tolist(), item[close].tolist(), strict=True)

    def find(self, text: str | None, percent: int, known: WordHashes) -> list[tuple[int, float, int, int]]:
        """Each item in the text with its best similarity, and that window's first word and length."""
        hashes = hash_words(plain_words(text), known)
        best: dict[int, tuple[float, int, int]] = {}
        for size, wanted in self.shared.items():
            if len(hashes) < size:
                continue
            shingles = shingle_hashes(hashes, size)
            at = np.minimum(np.searchsorted(wanted, shingles), len(wanted) - 1)
            every = hits = np.flatnonzero(wanted[at] == shingles)
            while len(hits):
                # A stretch of the text around shared shingles, wide enough for every window over them.
                first = max(0, int(hits[0]) - self.longest)
                inside = hits[hits < first + self.longest + STRETCH]
                last = min(len(hashes), int(inside[-1]) + size + self.longest)
                near = every[np.searchsorted(every, first) : np.searchsorted(every, last - size, "right")]
                self._scan(hashes[first:last], first, near - first, size, percent, best)
                hits = hits[len(inside) :]
        return [(item, *found) for item, found in best.items()]

    def _scan(self, hashes: np.ndarray, first: int, hits: np.ndarray, size: int, percent: int, best: dict) -> None:
        sums = bit_sums(hashes)
        shared = np.zeros(len(hashes) + 1, np.int64)
        shared[hits + 1] = 1
        shared = np.cumsum(shared)
        for length, (items, _) in self.by_length.items():
            if min(self.words, length) != size or length > len(hashes):
                continue
            # A similar window shares most of its shingles with the item, so at least as many with all items.
            runs = length - size + 1
            starts = np.flatnonzero(100 * (shared[runs:] - shared[:-runs])[: len(hashes) - length + 1] >= percent * runs)
            if not len(starts):
                continue
            for window, item in self.candidates(window_prints(sums, starts, length), length):
                start = int(starts[window])
                name, wanted = items[item]
                have = Counter(shingle_hashes(hashes[start : start + length], self.words).tolist())
                both = (have & wanted).total()
                alike = both / (have.total() + wanted.total() - both)
                if 100 * alike >= percent and alike > best.get(name, (0.0,))[0]:
                    best[name] = (alike, first + start, length)


def find_passages(docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every benchmark item that a document contains, exactly or nearly.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Case and punctuation do not count. An item is found if some window of its length has
    a weighted Jaccard similarity of ``percent`` or more over shingles of ``words`` words;
    an item of fewer words is one shingle. Returns ``doc_id``, ``item_id``,
    ``similarity``, ``first_word`` and ``n_words`` of the best window. Null and empty
    texts and items match nothing.

    Items are sent to all executors in portions of bounded size, each with a pass over the documents.
    """
    items = benchmark.select("item_id", "text").dropna().distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // PASS_CHARS) or 1
    found = None
    for turn in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).orderBy("item_id", "text")
        looked_for = Items([tuple(row) for row in part.toLocalIterator()], words)
        one = docs.select("doc_id", "text").mapInPandas(_finder(looked_for, percent), "doc_id long, item_id long, similarity double, first_word long, n_words long")
        found = one if found is None else found.union(one)
    return found


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    found = stored(find_passages(docs, benchmark).select(F.col("doc_id").alias("found_id")).distinct(), "contaminated")
    return without_ids(docs, found)


def _finder(items: Items, percent: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            rows = [(doc, *hit) for doc, text in zip(batch["doc_id"], batch["text"], strict=True) for hit in items.find(text, percent, known)]
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return find
