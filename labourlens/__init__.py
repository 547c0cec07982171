"""labourlens: job-posting analytics on Apache Spark.

Landed search-result pages (one JSON document per file) are parsed, deduplicated,
cleaned, converted to euros and tagged with skills, then analysed with DataFrame
operators: skill demand, exact salary medians, the salary premium of each skill,
city, employer and contract breakdowns, headline figures and data-quality checks.

Modules:

- ``labourlens.functions``: column expressions (JSON field access, text matching,
  rounding helpers, the tag dictionary).
- ``labourlens.sources``: reading landed pages and reference tables, CSV and Parquet
  outputs.
- ``labourlens.operators``: generic relational building blocks (ordered dedup,
  grouped counts and shares, exact medians, top-k).
- ``labourlens.plans``: the jobs transform and every analysis, report and check.
- ``labourlens.streaming``: incremental maintenance while page files land.
- ``labourlens.queries``: one function per named query, taking a Spark session and
  the folder that holds the input tables.
"""

__version__ = "0.1.0"
