"""Operators on document texts, on small tables with odd rows."""

import math
import random
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from labourlens.llm import decontamination, language_model, queries
from labourlens.llm.decontamination import Items, find_passages, without_passages
from labourlens.llm.language_model import score_against_own, score_against_target
from labourlens.llm.licence_texts import MIT, full_texts
from labourlens.llm.licences import find_licences, known_licences
from labourlens.llm.mixing import mix_sources, mixed
from labourlens.llm.near_duplicates import near_duplicates, spanning_links, without_near_duplicates
from labourlens.llm.personal_data import find_personal_data, mask_personal_data, pattern_spans, train_tagger
from labourlens.llm.tables import stored
from labourlens.llm.toxicity import character_model, restore, restored_words, score_toxicity, without_toxic
from labourlens.llm.words import WordHashes

SCHEMA = "doc_id long, text string, source string, component_id long, taken string"
WORDS = [a + b for a in ("ba", "de", "fi", "go", "lu", "mi", "no", "pe", "ra", "su") for b in ("k", "l", "m", "nt", "r", "s", "t", "x", "st", "ck")]


def prose(seed: int, n: int) -> str:
    """Made-up words for the test."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null and blank texts, a null id, copies, a near copy, one very long text, extra columns."""
    base = prose(1, 80)
    rows = [
        (1, base, "b", 9, "x"), (2, base.upper(), "a", 9, "x"), (3, base + " end", None, 9, "x"), (4, prose(2, 80), "b", 9, "x"),
        (5, None, "a", 9, None), (6, "", "a", None, None), (7, " \n ", None, None, None), (8, prose(3, 60_000), "c", 1, ""),
        (None, prose(4, 30), "b", 1, ""), (9, "one two", "b", 1, ""), (10, "one  TWO", "b", 1, ""), (4, prose(2, 80), "b", 9, "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates(spark, docs):
    rows = near_duplicates(docs, 3, 85).collect()
    found = {r.doc_id: (r.component_id, r.kept) for r in rows}
    assert len(rows) == 12
    assert [found[i] for i in (1, 2, 3, 4)] == [(1, True), (1, False), (1, False), (4, True)]
    assert [found[i] for i in (5, 6, 7, 8)] == [(i, True) for i in (5, 6, 7, 8)]
    assert (found[9], found[10], found[None]) == ((9, True), (9, False), (None, True))
    assert {r.n_shingles for r in rows if r.doc_id in (5, 6, 7)} == {0} and next(r.n_shingles for r in rows if r.doc_id == 9) == 1
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 4, 5, 6, 7, 8, 9, None}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_no_similar_passage_is_missed():
    pick = random.Random(3)
    for length in (14, 23, 32, 41, 50, 95) * 200:
        item = [f"w{pick.randrange(3000)}" for _ in range(length)]
        shingles, changed = length - 4, 0
        while 100 * (shingles - changed - 1) >= 80 * (shingles + changed + 1):
            changed += 1
        start = pick.randrange(changed + 1)  # words changed at both ends, as many as 80 per cent allow
        near = ["x"] * start + item[start : length - changed + start] + ["y"] * (changed - start)
        found = Items([(1, " ".join(item))], 5).find(f"{prose(length, 9)} {' '.join(near)} {prose(length, 9)}", 80, WordHashes())
        assert found and found[0][1] >= 0.8


def test_index_finds_what_comparing_finds(monkeypatch):
    items = Items([(i, prose(i, 30)) for i in range(200)], 5)
    prints = items.by_length[30][1]
    found = sorted(items.candidates(prints, 30))
    monkeypatch.setattr(decontamination, "FEW", 1000)
    assert found == sorted(items.candidates(prints, 30)) and len(found) > 200


def test_links_span_what_similar_pairs_connect():
    import numpy as np

    chain = [np.arange(i, i + 20, dtype=np.uint64) for i in range(5)] + [np.arange(100, 120, dtype=np.uint64)]
    assert {a for a, _ in spanning_links(tuple(range(6)), tuple(chain), 85)} == {1, 2, 3, 4}
    assert spanning_links((0, 1), (chain[0], chain[5]), 85) == []


def test_find_passages(spark, docs):
    item = prose(50, 40)
    changed = item.split()
    changed[1] = "other"
    rows = [(20, f"{prose(5, 70)} {item.upper().replace(' ', ', ')} {prose(6, 9)}", "a", 1, ""), (21, prose(7, 33) + " " + " ".join(changed), "a", 1, ""), (22, item[: len(item) // 2], "a", 1, "")]
    table = docs.union(spark.createDataFrame(rows, SCHEMA))
    benchmark = spark.createDataFrame([(1, item), (2, prose(51, 12)), (3, None), (4, ""), (None, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_passages(table, benchmark).collect()}
    assert set(found) == {(20, 1), (21, 1)}
    assert found[20, 1].similarity == 1.0 and found[20, 1].first_word == 70 and 0.8 <= found[21, 1].similarity < 1
    assert without_passages(table, benchmark).count() == table.count() - 2
    assert find_passages(table, benchmark.limit(0)).count() == 0


def test_mix(spark, docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == 12
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
    for (size, target), taken in by_source.items():
        assert target <= 3 * size + 1e-6 and abs(sum(taken) - target) <= 16 + 0.001 * target
    assert sum(target for _, target in by_source) == pytest.approx(sum(r.size for r in rows))
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    assert mixed(docs).columns == ["doc_id", "text", "source", "component_id", "taken"]
    assert mix_sources(docs.limit(0)).count() == 0


def test_licences(spark):
    mit = next(r.text for r in known_licences(spark).collect() if r.licence == "MIT")
    rows = [(1, "Copyright (c) 2020 Somebody\n" + mit.replace("\n", "  \n").upper()), (2, "Text.\nreleased under the MIT licence\nmore"), (3, "about the MIT License"), (4, None), (5, "")]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string"), known_licences(spark)).collect()
    assert {(r.doc_id, r.licence, r.entire) for r in found} == {(1, "MIT", True), (2, "MIT", False)}


def test_entire_licence_texts(spark):
    texts = dict(full_texts())
    wrapped = {name: "\n".join(textwrap.wrap(text, 60, break_long_words=False, break_on_hyphens=False)) for name, text in texts.items()}
    bsd = texts["BSD-3-Clause"].replace("The Regents of the University of California", "2020, Somebody").replace("the University", "the copyright holder")
    bsd = bsd.replace("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND").replace("THE REGENTS OR", "THE COPYRIGHT HOLDER OR").replace("``AS IS''", '"AS IS"')
    rows = [(name, text) for name, text in texts.items()] + [(name, " ".join(text.split())) for name, text in texts.items()]
    rows += [("BSD-3-Clause", bsd), ("Apache-2.0", wrapped["Apache-2.0"]), ("Apache-2.0", texts["Apache-2.0"].partition("APPENDIX")[0])]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {(r.doc_id, r.licence) for r in find_licences(table, known_licences(spark)).where("entire").collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(rows)}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(texts)


def test_licence_after_a_copyright_clause(spark):
    mit = " ".join(MIT.split())
    rows = [
        (1, "text\n(c) 2020 Example. Licensed under CC BY 4.0.\nmore", "CC-BY-4.0", False), (2, "Copyright (c) 2020 Somebody " + mit, "MIT", True),
        (3, "MIT License Copyright (c) 2020 J. Doe, Example Inc. " + mit, "MIT", True), (4, "© 2020 Example Inc. All rights reserved.\n" + MIT, "MIT", True),
        (5, "Copyright 2019-2020 J. R. Doe\n" + MIT, "MIT", True), (6, "Copyright (c) 2020 Somebody. All rights reserved.", None, None),
    ]
    table = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    found = {(r.doc_id, r.licence, r.entire) for r in find_licences(table, known_licences(spark)).collect()}
    assert {(i, name) for i, name, _ in found} == {(i, name) for i, _, name, _ in rows if name}
    assert {i for i, _, entire in found if entire} == {i for i, _, _, entire in rows if entire}


def test_toxicity_learns_words_and_undoes_disguise(spark):
    # Made-up texts: one word marks the labelled ones.
    rows = [(i, prose(i, 40) + (" grumbix" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(150)]
    odd = [(900, "you grumb1x " + prose(900, 9), None), (901, prose(901, 9), None), (902, None, None), (903, "", 0)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int")
    score = {r.doc_id: r.score for r in score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic")).collect()}
    assert all((score[i] >= 0.5) == (i % 3 == 0) for i in range(150))
    assert score[900] >= 0.5 > score[901] and score[902] == score[903] < 0.5
    assert without_toxic(table, table.select("doc_id", "toxic")).count() == len(rows + odd) - 51
    assert score_toxicity(table.limit(0).drop("toxic"), table.select("doc_id", "toxic")).count() == 0
    model = character_model(table)
    assert [restore(x, model) for x in ("plain,", "123", "grummmbix", "***")] == ["plain", "", "grumbix", ""]


def test_spaced_and_doubled_spellings(spark):
    # Made-up texts for the test: plain sentences with the words that are disguised below.
    table = spark.createDataFrame([(i, "you are not a moron and no idiot, this is trash on the way to an ass or so") for i in range(30)], "doc_id long, text string")
    model = character_model(table)
    spellings = {
        "a m o r o n": ["a", "moron"], "y o u i d i o t": ["you", "idiot"], "id io t": ["idiot"], "a s s": ["ass"],
        "mmoronn": ["moron"], "ttrash": ["trash"], "this is a way": ["this", "is", "a", "way"], "i d 1 o t": ["idiot"],
    }
    assert {text: restored_words(text, model) for text in spellings} == spellings


def test_pattern_spans():
    text = "a.b@c.org 1.2.3.4 999.1.1.1 4111 1111 1111 1111 4111111111111112 +1 (017) 555-7713 x@y @z.de"
    assert [(kind, text[a:b]) for a, kind, b in pattern_spans(text)] == [(0, "a.b@c.org"), (1, "1.2.3.4"), (3, "+1 (017) 555-7713")]
    assert [text_[a:b] for text_ in ("pay 4111 1111 1111 1111.",) for a, _, b in pattern_spans(text_)] == ["4111 1111 1111 1111"]
    assert pattern_spans(None) == pattern_spans("") == []
    assert pattern_spans("1" * 300_000 + "a" * 300_000 + "@") == []


def test_personal_data_counts_are_those_of_the_patterns(spark, scratch_dir, monkeypatch):
    """What the tagger adds stands in the spans, not in the counts."""
    spark.range(1).write.parquet(f"{scratch_dir}/documents.parquet")
    found = spark.createDataFrame([(1, "email:0:5", "email:0:5,phone:9:21")], "doc_id long, pattern_spans string, spans string")
    monkeypatch.setattr(queries.personal_data, "find_personal_data", lambda docs: found)
    row = queries.personal_data_spans(spark, scratch_dir).first()
    assert (row.n_email, row.n_phone, row.spans) == (1, 0, "email:0:5,phone:9:21")


def test_personal_data(spark, docs):
    # Made-up addresses and numbers.
    rows = [(i, f"{prose(i, 30)} user{i}@mail.example.com {prose(i, 5)} 10.0.{i}.7 end", "a", 1, "") for i in range(30, 60)]
    table = docs.union(spark.createDataFrame(rows, SCHEMA))
    found = {r.doc_id: r for r in find_personal_data(table).collect()}
    for i, text, *_ in rows:
        base = found[i].pattern_spans.split(",")
        assert [text[int(a) : int(b)] for _, a, b in (x.split(":") for x in base)] == [f"user{i}@mail.example.com", f"10.0.{i}.7"]
        assert set(base) <= set(found[i].spans.split(","))
    assert found[5].spans == found[6].spans == found[4].spans == ""
    masked = {r.doc_id: r.text for r in mask_personal_data(table).collect()}
    assert "<email>" in masked[30] and "<ip>" in masked[30] and "@" not in masked[30] and masked[5] is None


def test_tagger_adds_what_patterns_miss(spark):
    # Made-up numbers, none of them in the texts that the tagger learns from.
    learned = [(i, f"{prose(i, 30)} user{i}@mail.example.com {prose(i, 5)} {4000 + i} end") for i in range(60)]
    wanted = [
        ["4111111111111111", "5500005555555559"], ["4111 1111 1111 1111", "5500 0055 5555 5559"], ["(212) 555-0187"], ["212-555-0187"], ["212.555.0187"],
        ["0212 555 0187"], ["0212/5550187"], ["(212) 555-0187", "(212) 555-0199"], ["+1 (212) 555-0187", "10.20.30.40"],
    ]
    plain = ["2024-03-17", "17.03.2024", "2024-03-17 12:30:45", "1,234,567", "4111111111111112", "1990-1995", "12345678"]
    texts = [(seed, numbers) for seed in range(10) for numbers in wanted]
    rows = [(1000 + i, f"{prose(seed, 12)} {' '.join(numbers)} {prose(seed + 50, 12)}") for i, (seed, numbers) in enumerate(texts)]
    rows += [(5000 + i, f"{prose(i, 12)} {number} {prose(i + 50, 12)}") for i, number in enumerate(plain * 10)]
    schema = "doc_id long, text string"
    tagger = train_tagger(spark.createDataFrame(learned, schema))
    found = {r.doc_id: [x.split(":")[1:] for x in r.spans.split(",") if x] for r in find_personal_data(spark.createDataFrame(rows, schema), tagger).collect()}
    right = [[text[int(a) : int(b)] for a, b in found[i]] == numbers for (i, text), (_, numbers) in zip(rows, texts, strict=False)]
    assert sum(right) >= 0.9 * len(right)
    assert sum(bool(found[i]) for i, _ in rows[len(texts) :]) <= 0.05 * 10 * len(plain)


def test_language_model(spark, docs):
    target = spark.createDataFrame([(prose(1, 80),)] * 3, "text string")
    rows = {r.doc_id: r for r in score_against_target(docs, target).collect()}
    assert rows[1].difference < rows[4].difference
    assert rows[5].n_words == 0 and rows[8].n_words == 60_000
    assert score_against_target(docs, target.limit(0)).count() == 12
    assert score_against_target(docs.limit(0), target).count() == 0


def test_language_model_keeps_rare_pairs(spark):
    # One text is repeated until the pairs of the others are below a millionth of all words.
    schema = "doc_id long, text string"
    rare = [(i, "wanted phrase here") for i in range(2)]
    table = spark.createDataFrame([*rare, (2, None)], schema).union(spark.range(10, 50).selectExpr("id", "repeat('much the same ', 30000)"))
    losses = {r.doc_id: r for r in score_against_target(table, spark.createDataFrame(rare, schema)).collect()}
    # After "wanted" comes "phrase" in both models: two occurrences of two, smoothed by 20 of the single words.
    size, total = 6, 40 * 90_000 + 6
    edge = {"target": (2, 2, 6), "background": (2, 42, total)}
    for model, (n, texts, words) in edge.items():
        alone = (n + 1) / (words + size)
        wanted = -math.log((n + 20 * alone) / (texts + 20)) - 2 * math.log((n + 20 * alone) / (n + 20))
        assert losses[0][f"{model}_loss"] == pytest.approx(wanted / 3)
    assert len(losses) == 43 and losses[2].n_words == 0 and losses[2].difference is None


def test_language_model_does_not_move_texts(spark, monkeypatch):
    # Made-up texts; ids repeat and are missing. Tables are too large to be sent to all tasks.
    monkeypatch.setattr(language_model, "stored", lambda df, purpose, **_: plans.append((purpose, df)) or stored(df, purpose))
    plans, before = [], spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(None if i == 5 else i % 50, prose(i % 40, 30)) for i in range(60)], "doc_id long, text string")
        good = spark.createDataFrame([(i,) for i in (*range(0, 60, 4), 4, None)], "doc_id long")
        found = score_against_own(docs, good).collect()
        moved = {purpose: df._jdf.queryExecution().optimizedPlan().toString().count("Join") for purpose, df in plans}
        want = score_against_target(docs, docs.join(good, "doc_id", "left_semi")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert moved["words"] == moved["numbered-texts"] == 0
    found, want = (sorted((r.doc_id or -1, round(r.target_loss, 9), round(r.background_loss, 9)) for r in rows) for rows in (found, want))
    assert found == want


@pytest.mark.parametrize("vocabulary", [1_000_000, 40, 1])
def test_language_model_equals_plain_counts(spark, vocabulary):
    # Made-up texts: repeated rows, missing texts and ids, and words from very frequent to unique.
    texts = [f"{prose(i % 70, 40)} {prose(i % 7, 5)} unique{i} end" for i in range(200)] + ["", None, "unique3 unique4", "the the the"]
    rows = [(None if i == 5 else i, text) for i, text in enumerate(texts)]
    target = [(text,) for text in texts[:30]]
    counts = {}
    for model, part in (("target", texts[:30]), ("background", texts)):
        pairs = Counter(pair for text in part for pair in pairwise(["", *(text or "").lower().split()]))
        words, follow = Counter(), Counter()
        for (before, word), n in pairs.items():
            words[word] += n
            follow[before] += n if n > 1 else 0
        counts[model] = pairs, words, follow
    size = len(counts["background"][1])

    def loss(model, text):
        pairs, words, follow = counts[model]
        steps = list(pairwise(["", *text.lower().split()]))
        alone = {w: (words[w] + 1) / (words.total() + size) for _, w in steps}
        return -sum(math.log(((pairs[v, w] if pairs[v, w] > 1 else 0) + 20 * alone[w]) / (follow[v] + 20)) for v, w in steps) / len(steps)

    found = score_against_target(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(target, "text string"), vocabulary).collect()
    assert len(found) == len(rows)
    found = {row.doc_id: row for row in found}
    for doc, text in rows:
        for model in counts:
            assert found[doc][f"{model}_loss"] == (pytest.approx(loss(model, text)) if text else None)
