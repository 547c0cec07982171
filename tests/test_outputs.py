"""CSV feeds, table replacement, the one-pager and plan shape."""

from __future__ import annotations

import glob
import os

import pytest
from labourlens.plans import publish as Pub
from labourlens.plans import transform as T
from tests.conftest import data_dir
from tests.pages import page, posting, rates_df


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transform_without_postings_leaves_tables_alone(spark, scratch_dir):
    raw, out = f"{scratch_dir}/raw", f"{scratch_dir}/out"
    os.makedirs(raw)

    def land(name, content):
        with open(f"{raw}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(content)

    land("gb_a_p1.json", page([posting("1", description="two\r\nlines")]))
    land("notes.json", "{}")
    assert [r.description for r in Pub.transform_folder(rates_df(spark), raw, out).jobs.collect()] == ["two\r\nlines"]
    assert [r.file_name for r in spark.read.parquet(f"{out}/skipped").collect()] == ["notes.json"]
    land("gb_a_p1.json", page([]))
    with pytest.raises(ValueError, match="nothing to load"):
        Pub.transform_folder(rates_df(spark), raw, out)
    assert spark.read.parquet(f"{out}/jobs").count() == 1
