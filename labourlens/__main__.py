"""Command line: take in landed JSON files, run the scheduled jobs, or print any query.

    python -m labourlens ingest <json_dir> <data_dir> [--rate gb=1.17 ...]
    python -m labourlens transform <data_dir> <target>
    python -m labourlens publish <data_dir> <target>
    python -m labourlens resume <data_dir> <target>
    python -m labourlens onepager <data_dir>
    python -m labourlens query <name> <data_dir> [--rows N]
    python -m labourlens list

``data_dir`` holds the ``page_files``, ``currency_rates`` and ``search_grid`` Parquet
tables. ``ingest`` makes the first two from a folder of ``*.json`` files and the given
euro rates; countries without a rate are taken to pay in euros. Without a configured master the session runs locally on all cores.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from labourlens import queries as Q
from labourlens.plans import publish as Pub
from labourlens.sources.landing import ingest_json, read_table


def _query_names() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(Q, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if (fn.__module__ == Q.__name__ and params == ["spark", "data_dir"]
                and name not in Q.INPUT_HELPERS and not name.startswith("_")):
            out.append(name)
    return sorted(out)


def _rate(text: str) -> tuple[str, float]:
    country, _, euros = text.partition("=")
    return country, float(euros)


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("labourlens").config("spark.sql.adaptive.enabled", "true")
    if not SparkSession.getActiveSession():
        builder = builder.config("spark.ui.enabled", "false")
    try:
        from pyspark import SparkConf

        if not SparkConf().contains("spark.master"):
            builder = builder.master("local[*]")
    except Exception:
        builder = builder.master("local[*]")
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="labourlens")
    sub = parser.add_subparsers(dest="command", required=True)
    t = sub.add_parser("transform", help="pages to jobs and job_skills tables, with checks and CSV copies")
    t.add_argument("data_dir")
    t.add_argument("target")
    p = sub.add_parser("publish", help="write the jobs, long skills and skill premium CSV feeds")
    p.add_argument("data_dir")
    p.add_argument("target")
    i = sub.add_parser("ingest", help="add a folder of landed JSON files to the tables of data_dir")
    i.add_argument("json_dir")
    i.add_argument("data_dir")
    i.add_argument("--rate", action="append", type=_rate, default=[], metavar="COUNTRY=EUROS", help="euros per unit of a country's currency")
    r = sub.add_parser("resume", help="write the page audit and the list of pages still to request")
    r.add_argument("data_dir")
    r.add_argument("target")
    o = sub.add_parser("onepager", help="publish the feeds and the one-pager's pivots; print its headline figures")
    o.add_argument("data_dir")
    q = sub.add_parser("query", help="print a query's result")
    q.add_argument("name", choices=_query_names())
    q.add_argument("data_dir")
    q.add_argument("--rows", type=int, default=50)
    sub.add_parser("list", help="list query names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_query_names()))
        return 0
    spark = _session()
    if args.command == "ingest":
        ingest_json(spark, args.json_dir, args.data_dir, dict(args.rate))
        return 0
    if args.command == "resume":
        Pub.write_resume_plan(read_table(spark, args.data_dir, "search_grid"), Q.page_files(spark, args.data_dir), args.target).show(50, truncate=False)
        return 0
    if args.command == "onepager":
        Q.build_onepager(spark, args.data_dir).show(truncate=False)
        return 0
    if args.command == "transform":
        result = Pub.run_transform(Q.page_files(spark, args.data_dir), Q.currency_rates(spark, args.data_dir), args.target)
        print(result.sanity)
        return 1 if result.below_coverage else 0
    if args.command == "publish":
        Pub.publish_exports(Q.tagged_jobs(spark, args.data_dir), args.target)
        return 0
    getattr(Q, args.name)(spark, args.data_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
