"""Builders for small landed-file tables used by the tests.

All postings, companies and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime
import json

LANDED = datetime.datetime(2026, 6, 1, 12, 0, 0)


def page(results, count=None, **extra) -> str:
    doc = dict(extra)
    if count is not None:
        doc["count"] = count
    doc["results"] = results
    return json.dumps(doc, indent=2, ensure_ascii=False)


def files_df(spark, files):
    """A landed-files table from (file_name, content) pairs or (file_name, content, landed_at) triples."""
    rows = []
    for f in files:
        if len(f) == 2:
            rows.append((f[0], f[1], LANDED))
        else:
            rows.append(tuple(f))
    return spark.createDataFrame(rows, "file_name string, content string, landed_at timestamp")


def rates_df(spark, rates=None):
    rates = rates if rates is not None else {"gb": 1.17, "fr": 1.0, "de": 1.0, "it": 1.0, "es": 1.0, "nl": 1.0}
    return spark.createDataFrame(list(rates.items()), "country string, rate_to_eur double")


def posting(pid, title="Analyst", description="", **fields):
    p = {"id": pid, "title": title, "description": description}
    p.update(fields)
    return p
