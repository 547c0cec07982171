"""The Spark queries against the reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from labourlens import queries as Q
from labourlens.plans import reference_sql as R
from tests.conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_table(spark, folder):
    from labourlens.plans.transform import jobs_table

    d = data_dir(folder)
    got = jobs_table(Q.tagged_jobs(spark, d))
    assert_same_rows(got, duck_for(d).sql(R.TRANSFORM_PAGES_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tag_rows(spark, folder):
    from labourlens.plans.transform import skills_table

    d = data_dir(folder)
    got = skills_table(Q.tagged_jobs(spark, d))
    assert_same_rows(got, duck_for(d).sql(R.TAG_SKILLS_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_explode_results(spark, folder):
    d = data_dir(folder)
    got = Q.explode_results(spark, d)
    assert_same_rows(got, duck_for(d).sql(R.EXPLODE_RESULTS_SQL).fetchall())
