"""Words and word shingles as 64-bit hashes, for the operators that compare texts.

A word is a run of characters other than ASCII white space; A-Z are lower-cased.
Hashes are stable across processes, so sets made on different executors compare.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def word_hash(word: bytes) -> int:
    """The 64-bit hash of a word."""
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


class WordHashes(dict):
    """Word (bytes) to 64-bit hash, remembered up to a fixed number of words."""

    LIMIT = 250_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = word_hash(word)
        return value


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for a null text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if isinstance(text, str) else []


def hash_words(words: list[bytes], known: WordHashes) -> np.ndarray:
    """One hash per word, in order."""
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the distinct words of some texts, each word's place among them, and how many words each text has."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(pc.binary_length(texts), 0), None, texts))
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten().dictionary_encode()
    del texts, lists
    digests = [hashlib.blake2b(word, digest_size=8).digest() for word in words.dictionary.cast(pa.binary()).to_pylist()]
    return np.frombuffer(b"".join(digests), "<u8"), words.indices.to_numpy(), sizes


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit depends on all input bits."""
    values = (values ^ (values >> _SHIFT)) * _FOLD
    return (values ^ (values >> _SHIFT)) * _FOLD


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, in order; of the whole sequence if it is shorter."""
    if not len(hashes):
        return hashes
    length = min(length, len(hashes))
    runs = len(hashes) - length + 1
    total = np.full(runs, length, np.uint64)
    for i in range(length):
        total = total * _MIX + hashes[i : i + runs]
    return mixed(total)


def shingle_set(text: str | None, length: int, known: WordHashes) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; empty without words."""
    return np.unique(shingle_hashes(hash_words(words_of(text), known), length))
