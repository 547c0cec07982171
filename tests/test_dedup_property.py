"""The jobs transform keeps, per id, the copy a brute-force scan in file-name order keeps."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from labourlens.plans import transform as T
from tests.pages import files_df, rates_df

NAMES = [
    "de_data_analyst_p1.json", "de_data_analyst_p10.json", "de_data_analyst_p2.json",
    "gb_business_analyst_p1.json", "gb_data_analyst_p1.json", "it_data_analyst_p3.json",
]

posting = st.fixed_dictionaries({
    "id": st.one_of(st.none(), st.sampled_from(["1", "2", "3", "4", ""])),
    "title": st.sampled_from(["Junior Analyst", "Analyst", "Data Entry", "Reposted Role", ""]),
    "salary_min": st.one_of(st.none(), st.integers(0, 90000)),
})
landing = st.lists(st.tuples(st.sampled_from(NAMES), st.lists(posting, max_size=4)), min_size=1, max_size=8)


def brute_force(files):
    seen = {}
    for name, results in {n: r for n, r in files}.items():
        country = name.split("_")[0]
        for pos, p in enumerate(results):
            if p["id"] is None:
                continue
            key = (name, pos)
            if p["id"] not in seen or key < seen[p["id"]][0]:
                seen[p["id"]] = (key, country, p["title"])
    return {i: (v[1], v[2]) for i, v in seen.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(landing)
def test_kept_copy_matches_brute_force(spark, files):
    # Made-up pages; a file name listed twice stands for a repeated landing of the same file.
    unique = {}
    for name, results in files:
        unique.setdefault(name, results)
    rows = [(name, json.dumps({"results": unique[name]})) for name, _ in files]
    jobs = T.build_tagged_jobs(files_df(spark, rows), rates_df(spark))
    got = {r["id"]: (r["country"], r["title"]) for r in jobs.select("id", "country", "title").collect()}
    assert got == brute_force(list(unique.items()))
