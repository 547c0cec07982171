"""Vector search, URL rules and archives against plain versions."""

import gzip
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from labourlens.llm.captures import RECORD, assemble_captures, read_archives, records_in, write_archives
from labourlens.llm.membership import IdFilter, ListedIds
from labourlens.llm.url_rules import judge_urls
from labourlens.llm import membership, vector_search
from labourlens.llm.vector_search import search, whole_components


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(0, 0.3, (300, 12)).round(2)
    vectors[50:90] = vectors[50]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    got = sorted(tuple(r) for r in search(table, table.where("vec_id % 10 = 0"), 5).collect())
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for q in range(0, 300, 10):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        want += [(q, rank, int(i), int(score[i])) for rank, i in enumerate(best, 1)]
    assert got == want
    assert search(table.limit(0), table.limit(0)).count() == 0
    assert search(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2


def test_search_moves_few_candidates(spark):
    """However many vectors are alike, each tile gives a query no more than k of them."""
    vectors = spark.range(3000).select(F.col("id").alias("vec_id"), F.array(F.lit(100) + F.col("id") % 7, F.lit(100) + F.col("id") % 11, F.col("id")).alias("vector"))
    queries = vectors.where("vec_id < 20").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.lit(0).cast("long").alias("cutoff"))
    tiles = vector_search._packed(vectors, "vec_id", "vector", 1000, 3, "tile")
    assert 1 < tiles.count() <= 3
    assert vector_search._visit(tiles, queries, 3, 5).count() == 20 * 5 * tiles.count()


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("b.com", "/en/", "block"), ("x.b.com", "/en/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://B.com/en/1?q", "https://a.b.com/en/", "https://y.x.b.com/en/2#f", "http://b.com/fr", "http://ab.com/en/", "http://b.com", "http://b.org/en/", "b.com/en/", None, ""]
    rows = spark.createDataFrame([(i, url, "extra") for i, url in enumerate(urls)] * 2, "page_id long, url string, rule string")
    got = {(r.page_id, r.rule, r.verdict) for r in judge_urls(rows, rules).collect()}
    want = ["b.com/en/", "b.com/en/", "x.b.com/en/", "com/", "com/", None, None, None, None, None]
    assert got == {(i, rule, "block" if rule == "b.com/en/" else "allow") for i, rule in enumerate(want)}
    assert judge_urls(rows, rules).count() == 20 and judge_urls(rows, rules.limit(0)).count() == 20


def test_archives_round_trip_and_captures(spark, scratch_dir):
    body = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n\x00\xffWARC/1.1\r\n\r\n"
    rows = [
        ("<r1>", "response", "http://a/", None, [], None, None, "application/http", body),
        ("<q1>", "request", "http://a/", None, ["<r1>"], None, None, "application/http", b"GET / HTTP/1.1\r\n\r\n"),
        ("<m1>", "metadata", None, None, ["<q1>"], None, None, "text/plain", b"x"),
        ("<r2>", "revisit", None, None, ["<q2>"], "<r1>", None, None, None),
        ("<q2>", "request", None, None, [], None, None, None, b""),
        ("<q3>", "request", None, None, ["<lost>"], None, None, None, b""),
    ]
    path = f"{scratch_dir}/archives"
    write_archives(spark.createDataFrame(rows, f"{RECORD}, block binary"), path)
    records = read_archives(spark, path)
    assert {r.record_id: bytes(r.payload) for r in records.collect()}["<r1>"] == b"\x00\xffWARC/1.1\r\n\r\n"
    got = {r.capture_id: (r.main and r.main.type, [x.record_id for x in r.requests or []], [x.record_id for x in r.metadata or []]) for r in assemble_captures(records).collect()}
    assert got == {"<r1>": ("response", ["<q1>"], ["<m1>"]), "<r2>": ("revisit", ["<q2>"], []), "<q3>": (None, ["<q3>"], [])}


def test_cut_off_archive_keeps_whole_records():
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert len(list(records_in(record * 2 + record[:-6]))) == 2
    assert len(list(records_in(gzip.compress(record) + gzip.compress(record)))) == 2
    assert list(records_in(b"")) == list(records_in(b"no archive")) == []


def test_id_filter_takes_little_memory(spark):
    tracemalloc.start()
    try:
        known = IdFilter(spark.range(200_000))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert known.may_have(np.arange(200_000)).all()
    assert known.may_have(np.arange(1_000_000, 1_200_000)).mean() < 0.1
    assert peak < 20_000_000


def test_listed_ids_are_told_exactly(spark, monkeypatch):
    # Tables of 1,024 bits take many ids for listed ones by mistake; ids repeat and are missing.
    monkeypatch.setattr(membership, "MOST", 10)
    docs = spark.createDataFrame([(i % 900 if i % 7 else None,) for i in range(2000)], "doc_id long")
    ids = spark.createDataFrame([(i,) for i in [*range(0, 1200, 3), 3, None]], "id long")
    assert (ListedIds(docs, ids).has(np.arange(900)) == (np.arange(900) % 3 == 0)).all()
