"""Documents scored by how much better a target model predicts them than a background model.

Both are bigram models over one vocabulary, counted and smoothed alike, so that the
difference of their losses per word shows what is typical of the target texts rather
than what is easy to predict. All words and word pairs count, however many there are.

A word's loss after another is the sum of three parts: one for the word, one for the word
before it, and a gain if the model has seen the pair more than once. The first two come
from tables of words. Only the gains need the pairs, which are counted in packed form:

1. Words are counted, and the texts are stored once as word numbers. Frequent words get
   short numbers that every task knows; all others keep their hashes. A text says in which
   models it counts, so one that counts in both is read, stored and dealt out once.
2. Tasks count the pairs of their texts. Merged by pair, the counts give each pair's gain,
   which is summed per text at once. Pairs of two very frequent words stand in most texts;
   there are few of them, so their gains go to the texts instead.
3. Pairs with a word outside the short numbers are counted and joined as plain rows. No such
   pair is frequent, so none gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourlens.llm.membership import IdFilter, ListedIds
from labourlens.llm.tables import stored
from labourlens.llm.word_pairs import COUNTS, LAST, WORD_BITS, count_pairs, starts, unpacked
from labourlens.llm.words import distinct_words, word_hash

#: Occurrences from which a word pair counts in a model. Rarer ones tell of a single text.
LEAST = 2
#: Weight of the single-word model against seen pairs, in occurrences.
SMOOTHING = 20.0
#: Stands before the first word of a text.
EDGE = np.uint64(word_hash(b""))
#: Words with short numbers, at most.
VOCABULARY = 1_000_000
#: A word is very frequent from this share of all words: at most a thousand are.
FREQUENT = 0.001
#: Words handled at a time, and words whose pairs are merged at a time, about.
PORTION, BUCKET = 2_000_000, 4_000_000
#: Bytes of text split into words at a time, about.
TEXT_BYTES = 1 << 21
MODELS = ("target", "background")
#: What a sum belongs to: a text, the word before, or a pair of very frequent words.
TEXT, BEFORE, PAIR = range(3)
SUMS = "kind int, key long, target double, background double"


def _parts(batches: Iterator[pa.RecordBatch], own: ListedIds | None) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The same rows with texts of about ``TEXT_BYTES`` at a time, and which of them count in each model."""
    for batch in batches:
        place = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // TEXT_BYTES
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(place)) + 1), len(batch)]):
            part = batch.slice(start, end - start)
            counted = [part.column(m).to_numpy(zero_copy_only=False) for m in MODELS]
            if own:
                ids = part.column("doc_id")
                counted[0] = own.has(ids.fill_null(0).to_numpy()) & ids.is_valid().to_numpy(zero_copy_only=False)
            yield part, counted


def _word_counts(texts: DataFrame, own: ListedIds | None) -> DataFrame:
    """Occurrences of each ``word`` (its hash) in the texts of each model, summed within tasks only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, counted in _parts(batches, own):
            hashes, place, sizes = distinct_words(part.column("text"))
            sums = [np.bincount(place[np.repeat(some, sizes)], minlength=len(hashes)) for some in counted]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (hashes.view(np.int64), *sums)], ["word", *MODELS])

    return texts.mapInArrow(count, "word long, target long, background long")


class _Vocabulary:
    """All words with their counts (``words``), and the numbers of the frequent ones."""

    def __init__(self, texts: DataFrame, own: ListedIds | None, most: int):
        edge = texts.sparkSession.range(1).select(F.lit(int(EDGE.view(np.int64))).alias("word"), F.lit(0).cast("long").alias("target"), F.lit(0).cast("long").alias("background"))
        self.words = stored(_word_counts(texts, own).groupBy("word").agg(*(F.sum(m).alias(m) for m in MODELS)).union(edge), "words")
        size, *self.totals = self.words.agg(F.count("*"), *(F.sum(m) for m in MODELS)).first()
        self.spread = [max(total + size - 1, 1) for total in self.totals]
        # Levels double the occurrences in a model; the edge has none and is always among the frequent words.
        # On the first two levels a word occurs once in a model, so none of its pairs is seen again.
        level = F.coalesce(F.floor(F.log2(F.greatest(*MODELS))) + (F.col("target") + F.col("background") > 1).cast("int"), F.lit(64))
        sizes = {row.level: row["count"] for row in self.words.groupBy(level.alias("level")).count().collect()}
        least = min((x for x in range(1, 65) if sum(n for at, n in sizes.items() if at >= x) <= most), default=64)
        self.is_numbered = level >= least
        self.has_rare = any(1 < at < least for at in sizes)
        table = self.numbered(self.words, *MODELS)
        self.hashes = table["word"].to_numpy(np.int64).view(np.uint64)
        self.alone = np.stack([(table[m].to_numpy() + 1) / total for m, total in zip(MODELS, self.spread, strict=True)])
        self.frequent = np.append((table["background"] >= FREQUENT * max(self.totals[1], 1)) | (self.hashes == EDGE), False)
        self.edge = int(np.searchsorted(self.hashes, EDGE))

    def numbered(self, words: DataFrame, *columns: Column | str) -> pd.DataFrame:
        """Columns of the numbered words, in the order of their numbers."""
        table = words.where(self.is_numbered).select("word", *columns).toArrow().to_pandas()
        return table.iloc[np.argsort(table["word"].to_numpy(np.int64).view(np.uint64))]

    def alone_in(self, model: str) -> Column:
        """A word's probability by itself."""
        return (F.col(model) + 1) / F.lit(float(self.spread[MODELS.index(model)]))


def _numbered_texts(texts: DataFrame, own: ListedIds | None, hashes: np.ndarray) -> DataFrame:
    """Each text as word numbers of three bytes (``codes``); words without one are ``LAST``, with their hashes in ``others``."""

    def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """One binary value a text from the rows of bytes of all their words."""
        ends = np.append(0, np.cumsum(sizes)) * values.shape[1]
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values.tobytes())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, counted in _parts(batches, own):
            words, place, sizes = distinct_words(part.column("text"))
            code = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
            code[hashes[code] != words] = LAST
            codes = code.astype("<u4")[place]
            other = codes == LAST
            n_others = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[other], minlength=len(sizes))
            found = lists(codes.view(np.uint8).reshape(-1, 4)[:, :3], sizes), lists(words[place[other]].view(np.uint8).reshape(-1, 8), n_others)
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), *map(pa.array, counted), *found], ["row", "doc_id", *MODELS, "codes", "others"])

    rows = texts.select(F.monotonically_increasing_id().alias("row"), "*")
    return stored(rows.mapInArrow(encode, "row long, doc_id long, target boolean, background boolean, codes binary, others binary"), "numbered-texts", compression="zstd")


def _portions(batches: Iterator[pd.DataFrame], edge: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of about ``PORTION`` words with, for all their words, the word before, the word, and the text's position."""
    parts, size = [], 0

    def together() -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
        table = pd.concat(parts, ignore_index=True)
        sizes = table["codes"].map(len).to_numpy(np.int64) // 3
        wide = np.zeros((sizes.sum(), 4), np.uint8)
        wide[:, :3] = np.frombuffer(b"".join(table["codes"]), np.uint8).reshape(-1, 3)
        word = wide.view("<i4")[:, 0]
        before = np.roll(word, 1)
        before[(np.cumsum(sizes) - sizes)[sizes > 0]] = edge
        return table, before, word, np.repeat(np.arange(len(table), dtype=np.int32), sizes)

    for batch in batches:
        for start in range(0, len(batch), 1000):
            parts.append(batch.iloc[start : start + 1000])
            size += parts[-1]["codes"].map(len).sum() // 3
            if size > PORTION:
                yield together()
                parts, size = [], 0
    if parts:
        yield together()


def _pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before.astype(np.int64) << WORD_BITS | word


def _packed_counts(texts: DataFrame, frequent: np.ndarray, edge: int, buckets: int) -> DataFrame:
    """The pairs of numbered words in the texts, as rows of ``COUNTS``."""
    columns = [part.split()[0] for part in COUNTS.split(", ")]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table, before, word, text in _portions(batches, edge):
            use = (before != LAST) & (word != LAST)
            before, word, text = before[use], word[use], text[use]
            often = frequent[np.minimum(before, len(frequent) - 1)] & frequent[np.minimum(word, len(frequent) - 1)]
            counted = table[list(MODELS)].to_numpy(bool).T
            listed, pairs = ~often & counted[1][text], _pairs(before, word)
            del before, word, use, often
            yield pd.DataFrame(count_pairs(pairs, text, table["row"].to_numpy(np.int64), listed, buckets, counted), columns=columns)

    return texts.select("row", *MODELS, "codes").mapInPandas(count, COUNTS)


def _gains(counts: DataFrame, buckets: int, hashes: np.ndarray, alone: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """Rows of ``SUMS``: gains per text and per pair of frequent words, and how often seen pairs follow each word."""

    def sums(kind: int, keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        some = values.any(axis=0)
        return pd.DataFrame({"kind": kind, "key": keys[some], "target": values[0, some], "background": values[1, some]})

    def merge(table: pd.DataFrame) -> pd.DataFrame:
        blobs = list(table.itertuples(index=False))
        sizes = [blob.size for blob in blobs]
        keys = np.concatenate([np.cumsum(unpacked(blob.pairs, blob.size)) for blob in blobs])
        pairs, at = np.unique(keys, return_inverse=True)
        del keys
        seen = np.stack([np.bincount(at, np.concatenate([unpacked(getattr(blob, m), blob.size) for blob in blobs]), len(pairs)) for m in MODELS])
        seen[seen < LEAST] = 0
        before, word = pairs >> WORD_BITS, pairs & LAST
        gain = np.stack([np.log1p(n / (SMOOTHING * p[word])) for n, p in zip(seen, alone, strict=True)])
        first = starts(before)
        often = frequent[before] & frequent[word]
        found = [sums(BEFORE, hashes[before[first]].view(np.int64), np.add.reduceat(seen, first, axis=1)), sums(PAIR, pairs[often], gain[:, often])]
        del pairs, seen, before, word
        for blob, places in zip(blobs, np.split(at, np.cumsum(sizes)[:-1]), strict=True):
            if blob.entries:
                each = np.repeat(places, unpacked(blob.holders, blob.size))
                text, times = unpacked(blob.texts, blob.entries), unpacked(blob.times, blob.entries)
                total = np.stack([np.bincount(text, times * g[each], blob.n_rows) for g in gain])
                found.append(sums(TEXT, np.cumsum(unpacked(blob.rows, blob.n_rows)), total))
        return pd.concat(found, ignore_index=True)

    # A task merges several buckets, one after another, and sums up their gains before they move on.
    return counts.repartition(1 + buckets // 2, "bucket").groupBy("bucket").applyInPandas(merge, SUMS)


def _rare_pairs(texts: DataFrame, hashes: np.ndarray, edge: int, repeated: IdFilter) -> DataFrame:
    """Pairs (``before``, ``word``, by hash) with a word that has no number, where it may occur more than once; with ``row`` and whether it counts in each model."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table, before, word, text in _portions(batches, edge):
            full = hashes[np.minimum(word, len(hashes) - 1)]
            full[word == LAST] = np.frombuffer(b"".join(table["others"]), np.uint64)
            known = (word != LAST) | repeated.may_have(full.view(np.int64))
            previous, known_before = np.roll(full, 1), np.roll(known, 1)
            previous[before == edge], known_before[before == edge] = EDGE, True
            use = ((word == LAST) | (before == LAST)) & known & known_before
            found = table[["row", *MODELS]].iloc[text[use]]
            yield found.assign(before=previous[use].view(np.int64), word=full[use].view(np.int64))

    return texts.select("row", *MODELS, "codes", "others").mapInPandas(find, "row long, target boolean, background boolean, before long, word long")


def _rare_gains(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """What ``_gains`` gives, for the pairs with a word that has no number."""
    repeated = IdFilter(vocabulary.words.where(~vocabulary.is_numbered & (F.greatest(*MODELS) >= LEAST)))
    pairs = stored(_rare_pairs(texts, vocabulary.hashes, vocabulary.edge, repeated), "rare-pairs")
    # Most pairs stand in one text only, so they are dealt out once, for both models together.
    seen = pairs.groupBy("before", "word").agg(*(F.count_if(m).alias(m) for m in MODELS)).where(F.greatest(*MODELS) >= LEAST)
    seen, pair = stored(seen, "seen-pairs"), F.xxhash64("before", "word")
    may_be_seen = IdFilter(seen.select(pair.alias("pair"))).column()
    alone = vocabulary.words.select("word", *(vocabulary.alone_in(m).alias(f"{m}_alone") for m in MODELS))
    kept = {m: F.when(F.col(m) >= LEAST, F.col(m)).otherwise(0) for m in MODELS}
    gains = seen.join(alone, "word").select("before", "word", *(F.log1p(kept[m] / (SMOOTHING * F.col(f"{m}_alone"))).alias(m) for m in MODELS))
    # Pairs without a gain stay where they are.
    per_text = pairs.where("background").select("row", "before", "word").where(may_be_seen(pair)).join(gains, ["before", "word"]).select(F.lit(TEXT).alias("kind"), F.col("row").alias("key"), *MODELS)
    return per_text.union(seen.select(F.lit(BEFORE), "before", *(kept[m].cast("double") for m in MODELS)))


def _word_losses(texts: DataFrame, values: np.ndarray, edge: int, pairs: pd.DataFrame) -> DataFrame:
    """Per text, the losses of its numbered words, less the gains of frequent pairs."""
    pairs = pairs.sort_values("key")
    keys, gains = np.append(pairs["key"].to_numpy(np.int64), -1), np.append(pairs[list(MODELS)].to_numpy(float).T, np.zeros((2, 1)), axis=1)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table, before, word, text in _portions(batches, edge):
            pairs = _pairs(before, word)
            place = np.searchsorted(keys[:-1], pairs)
            place[keys[place] != pairs] = len(keys) - 1
            before, word = (np.minimum(x, values.shape[1] - 1) for x in (before, word))
            sums = [np.bincount(text, values[i][word] + values[2 + i][before] - gains[i][place], len(table)) for i in range(2)]
            yield table[["row", "doc_id"]].astype({"doc_id": "Int64"}).assign(n_words=np.bincount(text, minlength=len(table)), target=sums[0], background=sums[1])

    return texts.select("row", "doc_id", "codes").mapInPandas(add, "row long, doc_id long, n_words long, target double, background double")


def _other_words(texts: DataFrame, edge: int) -> DataFrame:
    """The words without a number: ``row``, ``word``, and whether another word follows (``leads``)."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table, before, word, text in _portions(batches, edge):
            other = word == LAST
            leads = np.append(before[1:] != edge, False)[: len(word)]
            yield pd.DataFrame({"row": table["row"].to_numpy()[text[other]], "word": np.frombuffer(b"".join(table["others"]), np.int64), "leads": leads[other]})

    return texts.select("row", "codes", "others").mapInPandas(find, "row long, word long, leads boolean")


def score_against_target(docs: DataFrame, target: DataFrame, vocabulary: int = VOCABULARY) -> DataFrame:
    """Every document's loss per word under both models, and their difference.

    ``docs`` needs ``doc_id`` and ``text``; ``target`` needs ``text`` and holds texts of
    the wanted kind. The background model is that of all ``docs``. Returns ``doc_id``,
    ``n_words``, ``target_loss``, ``background_loss`` and ``difference`` (target less
    background: the lower, the more like the target). Without words, the losses are
    null. Without target texts, the target model takes all words as equally likely.
    One row is returned per input row. ``vocabulary`` bounds how many words every task
    holds in memory; it does not change the result.
    """
    return _scores(_scored(docs).union(target.select(F.lit(None).cast("long"), "text", F.lit(True), F.lit(False))), None, vocabulary)


def score_against_own(docs: DataFrame, ids: DataFrame, vocabulary: int = VOCABULARY) -> DataFrame:
    """``score_against_target`` for target texts that are among ``docs``: those whose ``doc_id`` is in the first column of ``ids``."""
    return _scores(_scored(docs), ListedIds(docs, ids), vocabulary)


def _scored(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(False).alias("target"), F.lit(True).alias("background"))


def _scores(texts: DataFrame, own: ListedIds | None, vocabulary: int) -> DataFrame:
    """The scores of the ``background`` texts. Those in ``own``, or else the ``target`` texts, make the target model."""
    known = _Vocabulary(texts, own, min(vocabulary, VOCABULARY))
    texts = _numbered_texts(texts, own, known.hashes)
    buckets = 16 + sum(known.totals) // BUCKET
    gains = _gains(_packed_counts(texts, known.frequent, known.edge, buckets), buckets, known.hashes, known.alone, known.frequent)
    if known.has_rare:
        gains = gains.union(_rare_gains(texts, known))
    gains = stored(gains.groupBy("kind", "key").agg(*(F.sum(m).alias(m) for m in MODELS)), "pair-gains")
    texts = texts.where("background")

    follow = gains.where(F.col("kind") == BEFORE).select(F.col("key").alias("word"), *(F.col(m).alias(f"{m}_follow") for m in MODELS))
    losses = known.words.join(follow, "word", "left").select(
        "word", *MODELS,
        *((-F.log(SMOOTHING * known.alone_in(m))).alias(f"{m}_alone") for m in MODELS),
        *(F.log(F.coalesce(f"{m}_follow", F.lit(0.0)) + SMOOTHING).alias(f"{m}_before") for m in MODELS),
    )
    parts = [f"{m}_{part}" for part in ("alone", "before") for m in MODELS]
    values = np.append(known.numbered(losses, *(F.col(part).cast("float") for part in parts))[parts].to_numpy().T, np.zeros((4, 1), np.float32), axis=1)
    found = _word_losses(texts, values, known.edge, gains.where(F.col("kind") == PAIR).toArrow().to_pandas())
    nothing = (F.lit(None).cast("long"), F.lit(0).cast("long"))
    others = _other_words(texts, known.edge).join(losses.where(~known.is_numbered).select("word", *parts), "word")
    found = found.union(others.select("row", *nothing, *(F.col(f"{m}_alone") + F.when(F.col("leads"), F.col(f"{m}_before")).otherwise(0) for m in MODELS)))
    found = found.union(gains.where(F.col("kind") == TEXT).select("key", *nothing, *(-F.col(m) for m in MODELS)))
    sums = found.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("n_words").alias("n_words"), *(F.sum(m).alias(m) for m in MODELS))
    means = sums.select("doc_id", "n_words", *(F.when(F.col("n_words") > 0, F.col(m) / F.col("n_words")).alias(f"{m}_loss") for m in MODELS))
    return means.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
