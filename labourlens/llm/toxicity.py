"""Toxicity scores on restored text: disguised spellings are undone before words are judged.

A written token is read as a noisy copy of a word: digits and signs may stand for
letters ("1d10t"), letters may be repeated ("idioooot") or spelled out with spaces or
signs between them ("i d i o t"). The possible readings form a lattice of characters, in
which the breaks between neighbouring short tokens may be kept or dropped;
Viterbi decoding picks the reading that a character model of the whole corpus finds
likeliest. Words and word beginnings of the restored text then feed a linear classifier.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: What digits and signs stand for in disguised words.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Log-probability of leaving out a sign between or after letters, and of a repeated letter.
DROP, REPEAT = -3.0, -1.0
#: The same for dropping a break next to a longer token, and between single characters, where breaks tell little.
JOIN, JOIN_SINGLE = -3.0, -1.0
#: Longest token whose breaks to neighbours of that length may be dropped.
SHORT = 2
#: Labelled rows that the classifier is fitted on, at most.
SAMPLE = 8_000
#: Least association with the toxic label (likelihood ratio) for a feature, and the longest word beginning used.
ASSOCIATION, PREFIX = 25.0, 8
_OTHER, _EDGE, _SIZE = 26, 27, 28
_TWICE = re.compile(r"(.)\1", re.DOTALL)


class CharacterModel:
    """Trigram model over a-z, one symbol for all other letters, and the edges of words."""

    def __init__(self, counts: np.ndarray):
        smooth = counts.reshape(_SIZE, _SIZE, _SIZE).astype(float) + 0.1
        self.table = np.log(smooth / smooth.sum(2, keepdims=True)).tolist()

    def after(self, first: int, second: int, third: int) -> float:
        return self.table[first][second][third]


def symbol(char: str) -> int:
    """The model's number of a character."""
    at = ord(char) - 97
    return at if 0 <= at < 26 else _OTHER if char.isalpha() else _EDGE


def restore(token: str, model: CharacterModel) -> str:
    """The likeliest plain spelling of a lower-cased token; "" if it has no letter.

    Several tokens with a space between them are read together, and may come back as fewer words.
    """
    bare = token.strip("\"'`.,;:?()[]{}<>*#%&~^=/\\-_")
    if bare.isalpha() and not _TWICE.search(bare):
        return bare
    if not any(c.isalpha() for c in bare):
        return ""
    runs: list[tuple[str, int]] = []
    for char in bare:
        if runs and runs[-1][0] == char:
            runs[-1] = (char, runs[-1][1] + 1)
        else:
            runs.append((char, 1))
    # For each pair of last symbols: the best score, and the reading as a chain of (rest, letters).
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(_EDGE, _EDGE): (0.0, None)}
    after: dict[tuple[int, int], tuple[float, tuple | None]]
    place = 0
    for char, times in runs:
        place += times
        if char == " ":
            single = bare[max(0, place - 3) : place - 2].strip() == "" and bare[place + 1 : place + 2].strip() == ""
            after = {}
            for (one, two), (score, chain) in best.items():
                for state, value, found in (
                    ((two, _EDGE), score + model.after(one, two, _EDGE), (chain, " ")),
                    ((one, two), score + (JOIN_SINGLE if single else JOIN), chain),
                ):
                    if value > after.get(state, (-1e300,))[0]:
                        after[state] = (value, found)
            best = after
            continue
        reads = [char] if char.isalpha() else list(STANDS_FOR.get(char, ""))
        after = {}
        for (one, two), (score, chain) in best.items():
            options = [] if char.isalpha() else [(one, two, score + DROP, chain)]
            for letter in reads:
                third = symbol(letter)
                once = score + model.after(one, two, third)
                options.append((two, third, once + REPEAT * (times > 1), (chain, letter)))
                if times > 1:
                    options.append((third, third, once + model.after(two, third, third), (chain, letter * 2)))
            for one_, two_, value, found in options:
                if value > after.get((one_, two_), (-1e300,))[0]:
                    after[one_, two_] = (value, found)
        best = after
    chain = max(((score + model.after(*pair, _EDGE), chain) for pair, (score, chain) in best.items()), key=lambda x: x[0])[1]
    parts = []
    while chain:
        chain, letters = chain
        parts.append(letters)
    return "".join(reversed(parts))


def restored_words(text: str | None, model: CharacterModel) -> list[str]:
    """The words of a text in plain spelling."""
    return [word for token in grouped_tokens((text or "").lower().split()) for word in restore(token, model).split()]


def grouped_tokens(tokens: list[str]) -> list[str]:
    """Tokens, with neighbouring short ones put together, a space between them."""
    out: list[str] = []
    run: list[str] = []
    for token in [*tokens, ""]:
        if 0 < len(token) <= SHORT:
            run.append(token)
            continue
        if run:
            out.append(" ".join(run))
            run = []
        if token:
            out.append(token)
    return out


def features(word: str) -> list[str]:
    """A word and its beginnings."""
    return [word, *("^" + word[:n] for n in range(3, min(len(word) - 1, PREFIX) + 1))]


def character_model(docs: DataFrame) -> CharacterModel:
    """The character model of all texts in ``docs``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = np.array([symbol(chr(c)) for c in range(256)], np.int32)
        total = np.zeros(_SIZE**3, np.int64)
        for batch in batches:
            for text in batch["text"].dropna():
                at = lookup[np.frombuffer(f"  {text.lower()}  ".encode("latin-1", "replace"), np.uint8)]
                total += np.bincount((at[:-2] * _SIZE + at[1:-1]) * _SIZE + at[2:], minlength=len(total))
        code = np.flatnonzero(total)
        yield pd.DataFrame({"code": code, "n": total[code]})

    counts = np.zeros(_SIZE**3, np.int64)
    for code, n in docs.select("text").mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n")).toLocalIterator():
        counts[code] = n
    return CharacterModel(counts)


class Classifier:
    """Weights of the features that go with the toxic label."""

    def __init__(self, names: list[str], weights: np.ndarray, bias: float):
        self.number = {name: i for i, name in enumerate(names)}
        self.weights, self.bias = weights, bias


class _TokenFeatures(dict):
    """Token, or short tokens with spaces between them, to the number of its feature list; 0 for none."""

    LIMIT = 250_000

    def __init__(self, number: dict[str, int], model: CharacterModel):
        self.wanted, self.model = number, model
        # All features of a word start with its first three letters, so most words need no further look.
        self.begins = {name.removeprefix("^")[:3] for name in number}
        self.lists: list[tuple[int, ...]] = [()]
        self.known: dict[tuple[int, ...], int] = {(): 0}

    def __missing__(self, token: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[token] = self.found(token)
        return value

    def found(self, token: str) -> int:
        if " " in token and not self.may_tell(token):
            return 0
        words = [word for word in restore(token, self.model).split() if word[:3] in self.begins]
        got = tuple(self.wanted[x] for word in words for x in features(word) if x in self.wanted)
        if got not in self.known:
            self.known[got] = len(self.lists)
            self.lists.append(got)
        return self.known[got]

    def may_tell(self, group: str) -> bool:
        """Whether any reading of short tokens can have a feature; signs and doubled letters have several readings."""
        letters = group.replace(" ", "")
        if not letters.isalpha() or _TWICE.search(letters):
            return True
        return any(letters[i : i + n] in self.begins for n in (1, 2, 3) for i in range(len(letters) - n + 1))

    def rates(self, text: str | None) -> dict[int, float]:
        """The text's features with log(1 + occurrences in 100 words)."""
        tokens = grouped_tokens((text or "").lower().split())
        at = np.fromiter(map(self.__getitem__, tokens), np.int32, len(tokens))
        times: Counter[int] = Counter()
        for number in at[at > 0].tolist():
            times.update(self.lists[number])
        return {i: log(1 + 100 * n / len(tokens)) for i, n in times.items()}


def fit(docs: DataFrame, labels: DataFrame, model: CharacterModel) -> Classifier:
    """A classifier from at most ``SAMPLE`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1, nulls are left out). Without
    both labels among the documents, every text gets the share of toxic labels.
    """
    chosen = labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int")).dropna().orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(SAMPLE)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("toxic", "text")

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: tuple[Counter[str], Counter[str]] = Counter(), Counter()
        for batch in batches:
            for toxic, text in batch.itertuples(index=False, name=None):
                counts[toxic != 0].update({f for word in set(restored_words(text, model)) for f in features(word)} | {""})
        names = list(counts[0] | counts[1])
        yield pd.DataFrame({"feature": pd.Series(names, dtype=object), "clean": [counts[0][x] for x in names], "toxic": [counts[1][x] for x in names]})

    tallied = sample.mapInPandas(tally, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # A feature in few toxic documents cannot reach the least association.
    rows = tallied.where("feature = '' OR toxic >= 4").toPandas()
    all_rows = rows[rows["feature"] == ""]
    clean, toxic = (int(all_rows[x].sum()) for x in ("clean", "toxic"))
    if not clean or not toxic:
        return Classifier([], np.zeros(0), 20.0 if toxic else -20.0)
    rows = rows[rows["feature"] != ""]
    seen = rows["clean"] + rows["toxic"]
    share = toxic / (clean + toxic)
    ratio = 2 * (rows["toxic"] * np.log(rows["toxic"] / (seen * share)) + rows["clean"] * np.log(np.maximum(rows["clean"], 1e-9) / (seen * (1 - share))))
    picked = rows[(ratio > ASSOCIATION) & (rows["toxic"] > seen * share)]
    names = sorted(picked["feature"])
    number = {name: i for i, name in enumerate(names)}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = _TokenFeatures(number, model)
        for batch in batches:
            found = [read.rates(text) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "at": [list(x) for x in found], "rate": [list(x.values()) for x in found]})

    measured = sample.mapInPandas(measure, "toxic int, at array<int>, rate array<double>").toPandas()
    inputs = np.zeros((len(measured), len(names) + 1), np.float32)
    inputs[:, -1] = 1
    for row, (at, rate) in enumerate(zip(measured["at"], measured["rate"], strict=True)):
        inputs[row, at] = rate
    weights = _logistic(inputs[order := np.lexsort(inputs.T)], (measured["toxic"] != 0).to_numpy(float)[order])
    return Classifier(names, weights[:-1], float(weights[-1]))


def _logistic(inputs: np.ndarray, wanted: np.ndarray, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression, by Adam over all rows."""
    inputs = inputs.astype(float)
    weights = np.zeros(inputs.shape[1])
    mean = square = np.zeros_like(weights)
    for step in range(1, steps + 1):
        given = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (given - wanted) / len(wanted) + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[str], Column]:
    """A function of a text column that gives its toxicity, learned from ``docs`` and ``labels``.

    The score lies between 0 and 1, higher for texts that are likelier toxic. Texts are
    read in their whole length; null and empty ones get the score of a text without any
    telling word.
    """
    model = character_model(docs)
    learned = fit(docs, labels, model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = _TokenFeatures(learned.number, model)
        for texts in batches:
            sums = np.array([learned.bias + sum(learned.weights[i] * x for i, x in read.rates(text).items()) for text in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's toxicity: ``doc_id`` and ``score``, a row per input row.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.
    """
    return docs.select("doc_id", toxicity_scorer(docs, labels)("text").alias("score"))


def without_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``least`` or more."""
    return docs.where(toxicity_scorer(docs, labels)("text") < least)
