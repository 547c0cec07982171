"""Line removal, phrases and ranked search against plain versions, on texts made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from labourlens.llm import collocations as phrases
from labourlens.llm import line_dedup, phrase_counts, ranked_search
from labourlens.llm.collocations import collocations
from labourlens.llm.line_dedup import drop_shared_lines
from labourlens.llm.ranked_search import rank_documents

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
#: Extra columns bear names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, n string, term string, gone string, rank int"


def corpus(rows: int, words: int, seed: int) -> list[tuple]:
    """Documents of few different words, with shared lines, odd white space and punctuation, long and empty ones."""
    pick = random.Random(seed)
    known = ["Été", "été", "x1", "A\x00b", *(a + b for a in "bcdfgB" for b in ("a", "e", "ist", "Ö"))]
    shared = ["\t Shared LINE of a menu that many have ", "another shared line with Ä in it, rather long", "short"]
    docs = []
    for i in range(rows):
        text = "".join(pick.choice(known) + pick.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n", "\n"]) for _ in range(pick.randrange(words)))
        docs.append([i, "\n".join([text, *pick.sample(shared, pick.randrange(4)), text[: pick.randrange(80)]]), pick.choice(["en", "en", None])])
    docs += [[rows, None, "de"], [rows + 1, "", None], [rows + 2, "\n\n", "en"], [rows + 3, docs[0][1] * 300, "en"], [-5, docs[1][1], "en"], [rows + 5, shared[0].upper(), "en"]]
    return [(*doc, "x", "y", "z", 7) for doc in docs]


def test_shared_lines(spark, monkeypatch):
    rows = corpus(60, 40, 1)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    held = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            held[line.strip(line_dedup.WHITE_SPACE).translate(LOWER)].add(i)
    want = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        keys = [line.strip(line_dedup.WHITE_SPACE).translate(LOWER) for line in lines]
        stay = [line for line, key in zip(lines, keys, strict=True) if len(key) < 20 or len(held[key]) < 4 or max(held[key]) == i]
        want[i] = ("\n".join(stay), len(lines), len(lines) - len(stay))
    assert sum(n for _, _, n in want.values()) > 20
    for few in (line_dedup.FEW, 0):
        monkeypatch.setattr(line_dedup, "FEW", few)
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(docs, 20, 4).collect()} == want
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_shared_lines_of_repeated_rows(spark):
    line = "the same line in all of these rows"
    docs = spark.createDataFrame([(1, line), (3, line), (3, line), (None, line), (None, line)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_dropped) for r in drop_shared_lines(docs, 10, 5).collect()) == [(0, 1), (0, 1), (1, 1), (3, 0), (3, 0)]


def plain_phrases(rows, least, share, top):
    found, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            piece = re.findall(r"[^ \t]+", piece)
            words[lang] += len(piece)
            found[lang].update(tuple(piece[i : i + n]) for n in range(1, 6) for i in range(len(piece) - n + 1))
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        rated = []
        for p, a in frequent.items():
            if not longer[p] or 100 * longer[p] < share * a:
                score, k = min((1000 * a * words[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p), counts[p[:k]], counts[p[k:]]))
        out += [(lang, rank, p, -a, left, right, words[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(rated)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("vocabulary", [phrases.VOCABULARY, 0])
def test_phrases(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(phrases, "VOCABULARY", vocabulary)
    monkeypatch.setattr(phrases, "PORTION", 3000)  # several counters to merge
    rows = corpus(120, 120, 2)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = plain_phrases(rows, 12, 60, 50)
    assert len({len(row[2].split()) for row in want}) > 2
    assert sorted(map(tuple, collocations(docs, 12, 60, 50).collect())) == want
    assert collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [2, 3, 4, 5])
@pytest.mark.parametrize("bits", [2, 7, 25])
def test_counters_lose_nothing(n, bits):
    draw = np.random.default_rng(n)
    words = draw.integers(0, 2**bits, (5000, n), np.uint64)
    wide = phrase_counts.widths(n, bits)
    pairs = phrase_counts.permute(*phrase_counts.pack(words, bits), wide)
    left, right, counts = phrase_counts.summed(*pairs, draw.choice([1, 2, 254, 255, 10**12], 5000))
    again = phrase_counts.entries_of(*phrase_counts.filter_of(left, right, counts, wide), wide)
    assert all((a == b).all() for a, b in zip(again, (left, right, counts), strict=True))
    back = phrase_counts.unpack(*phrase_counts.permute(*pairs, wide, back=True), n, bits)
    assert (back == words).all() and len(left) == len(np.unique(words, axis=0))


def plain_search(docs, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    found = [(i, Counter(term.findall((text or "").translate(LOWER)))) for i, text, *_ in docs]
    n_docs, n_terms = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    held = Counter(word for _, c in found for word in c)
    out = []
    for item, text in items:
        scores = Counter()
        for word, times in Counter(term.findall((text or "").translate(LOWER))).items():
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[word] + 1)))
            for i, c in found:
                length = 75 + 25 * sum(c.values()) * n_docs // n_terms
                scores[i] += times * weight * (10**9 * c[word] // (1000 * c[word] + 12 * length))
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:k]
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


def test_ranked_search(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUNDLE", 4)
    rows = corpus(150, 60, 3) + [(1000 + i, f"rare{i % 7} word{i % 3} Été", "en", "", "", "", 0) for i in range(30)]
    items = [(i, rows[7 * i][1]) for i in range(9)] + [(20, None), (21, ""), (22, "unknown"), (23, "rare1 RARE1 word2"), (24, "rare2, rare3")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    asked = spark.createDataFrame([(*item, "x") for item in items + items[:2]], "item_id long, text string, doc_id string")
    assert sorted(map(tuple, rank_documents(docs, asked, 5).collect())) == plain_search(rows, items, 5)
    assert rank_documents(docs.limit(0), asked).count() == rank_documents(docs, asked.limit(0)).count() == 0


def test_ranked_search_without_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (2, "one three"), (2, "one three"), (5, "four"), (6, "five"), (7, "six")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one"), (None, "four")], "item_id long, text string")
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in rank_documents(docs, items).collect()) == [(0, 1, 5), (1, 1, 2), (1, 2, 2)]
