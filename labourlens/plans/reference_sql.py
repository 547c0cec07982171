"""Reference SQL (DuckDB dialect) for the transform and the analyses.

These statements restate what each query returns in plain SQL over the same input
tables (registered as views ``page_files``, ``currency_rates``, ``search_grid``).
The test suite runs them in DuckDB and compares the results with the Spark
operators. They are written independently of the Spark code: JSON is read with
DuckDB's JSON functions and patterns use RE2 with consuming word-boundary groups
instead of look-arounds.
"""

# White space accepted by Python's str.isspace, as an RE2 character class.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_B = r"(^|[^\p{L}\p{N}_])"
_E = r"($|[^\p{L}\p{N}_])"
_J = "(" + _WS + "|-)?"


def _words(*terms: str) -> str:
    return "(?i)" + _B + "(" + "|".join(terms) + ")" + _E


# The skill dictionary in RE2 form, tag name first.
_SKILLS = [
    ("sql", _words("sql", "postgresql", "postgres", "mysql", "t-sql", "tsql")),
    ("python", _words("python")),
    ("power bi", _words("power" + _J + "bi")),
    ("tableau", _words("tableau")),
    ("excel", _words("excel")),
    ("r", "|".join([
        _B + "R" + _WS + "+(programming|language|studio|stats|shiny)" + _E,
        "(^|[^a-zA-Z])R" + _WS + "?[,/).]",
        "[,/(]R($|[^a-zA-Z])",
    ])),
    ("sas", _words("sas")),
    ("looker", _words("looker")),
    ("qlik", _words("qlik")),
    ("dax", _words("dax")),
    ("snowflake", _words("snowflake")),
    ("bigquery", _words("big" + _J + "query")),
    ("aws", _words("aws")),
    ("azure", _words("azure")),
    ("gcp", _words("gcp")),
    ("spark", _words("spark")),
    ("pandas", _words("pandas")),
    ("git", _words("git")),
    ("powerpoint", _words("power" + _J + "point")),
    ("vba", _words("vba")),
    ("google sheets", _words("google sheets")),
    ("matplotlib", _words("matplotlib")),
    ("numpy", _words("numpy")),
    ("english", _words("english")),
    ("italian", _words("italian")),
]

_JUNIOR = _words("junior", "intern", "graduate", "entry", "trainee", "stage", "werkstudent",
                 "praktik", "stagista", "becario")
_REMOTE = _words("remote", "hybrid", "smart working", "home office", "t[ée]l[ée]travail", "teletrabajo")
_STRIP = "'" + (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
) + "'"
_CREATED = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
    r"(Z|[+-]([01][0-9]|2[0-3])(:?[0-5][0-9])?)?)?"
)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TAG_UNION = "\n    UNION ALL ".join(
    f"SELECT id AS job_id, {_q(name)} AS skill, {i} AS ord FROM jobs_text WHERE regexp_matches(text, {_q(p)})"
    for i, (name, p) in enumerate(_SKILLS)
)

# Raw postings: one row per results element of accepted, valid page files (repeated file rows once).
EXPLODE_RESULTS_CTE = f"""
files AS (
    SELECT DISTINCT file_name, content FROM page_files
),
named AS (
    SELECT file_name, content,
           regexp_extract(file_name, '^([a-z]+)_(.+)_p([0-9]+)\\.json$', 1) AS country,
           replace(regexp_extract(file_name, '^([a-z]+)_(.+)_p([0-9]+)\\.json$', 2), '_', ' ') AS search_query,
           try_cast(regexp_extract(file_name, '^([a-z]+)_(.+)_p([0-9]+)\\.json$', 3) AS BIGINT) AS page
    FROM files
    WHERE regexp_full_match(file_name, '[a-z]+_.+_p[0-9]+\\.json')
),
valid AS (
    SELECT *, CAST(json_extract(content, '$.results') AS JSON[]) AS results
    FROM named WHERE json_valid(content) AND json_type(content, '$.results') = 'ARRAY'
),
elements AS (
    SELECT file_name, country, search_query, page,
           unnest(results) AS e, unnest(range(len(results))) AS pos
    FROM valid
),
explode_results AS (
    SELECT file_name, country, search_query, page, CAST(pos AS BIGINT) AS pos,
        CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS id,
        CASE WHEN json_type(e, '$.title') = 'VARCHAR' THEN json_extract_string(e, '$.title') END AS title,
        CASE WHEN json_type(e, '$.description') = 'VARCHAR' THEN json_extract_string(e, '$.description') END AS description,
        CASE WHEN json_type(e, '$.created') = 'VARCHAR' THEN json_extract_string(e, '$.created') END AS created,
        CASE WHEN json_type(e, '$.company') = 'OBJECT' AND json_type(e, '$.company.display_name') = 'VARCHAR'
             THEN json_extract_string(e, '$.company.display_name') END AS company_name,
        CASE WHEN json_type(e, '$.salary_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN nullif(CAST(json_extract(e, '$.salary_min') AS DOUBLE), 'nan'::DOUBLE) END AS salary_min,
        CASE WHEN json_type(e, '$.salary_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN nullif(CAST(json_extract(e, '$.salary_max') AS DOUBLE), 'nan'::DOUBLE) END AS salary_max,
        CASE WHEN json_type(e, '$.salary_is_predicted') = 'VARCHAR' THEN json_extract_string(e, '$.salary_is_predicted')
             WHEN json_type(e, '$.salary_is_predicted') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(e, '$.salary_is_predicted') AS VARCHAR) END AS salary_is_predicted,
        CASE WHEN json_type(e, '$.contract_time') = 'VARCHAR' THEN json_extract_string(e, '$.contract_time') END AS contract_time,
        CASE WHEN json_type(e, '$.redirect_url') = 'VARCHAR' THEN json_extract_string(e, '$.redirect_url') END AS redirect_url,
        CASE WHEN json_type(e, '$.location') = 'OBJECT' THEN coalesce(
            CASE WHEN json_type(e, '$.location.area') = 'ARRAY' AND json_type(e, '$.location.area[#-1]') = 'VARCHAR'
                 THEN nullif(trim(json_extract_string(e, '$.location.area[#-1]'), {_STRIP}), '') END,
            CASE WHEN json_type(e, '$.location.display_name') = 'VARCHAR'
                 THEN nullif(trim(json_extract_string(e, '$.location.display_name'), {_STRIP}), '') END
        ) END AS city,
        CASE WHEN json_type(e, '$.salary_is_predicted') = 'VARCHAR' THEN
                 CASE WHEN regexp_full_match(json_extract_string(e, '$.salary_is_predicted'), '{_WS}*[+-]?[0-9]+{_WS}*')
                      THEN regexp_matches(json_extract_string(e, '$.salary_is_predicted'), '[1-9]') END
             WHEN json_type(e, '$.salary_is_predicted') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN abs(CAST(json_extract(e, '$.salary_is_predicted') AS DOUBLE)) >= 1 END AS predicted
    FROM elements
)"""

# The deduplicated jobs table, its search text and its tag rows.
JOBS_CTE = EXPLODE_RESULTS_CTE + f""",
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name, pos) AS rn
    FROM explode_results WHERE id IS NOT NULL
),
kept AS (
    SELECT r.*, CASE WHEN salary_min IS NOT NULL AND salary_max IS NOT NULL THEN (salary_min + salary_max) / 2
                     ELSE coalesce(salary_min, salary_max) END AS salary_mid
    FROM ranked r WHERE rn = 1
),
jobs AS (
    SELECT k.id, coalesce(k.title, '') AS title, k.company_name AS company, k.country, k.city,
           CASE WHEN regexp_full_match(k.created, '{_CREATED}') THEN try_cast(substr(k.created, 1, 10) AS DATE) END AS created,
           coalesce(k.description, '') AS description, k.salary_min, k.salary_max,
           k.predicted AS salary_is_predicted, k.contract_time, k.redirect_url AS url, k.search_query,
           k.salary_mid, k.salary_mid * coalesce(r.rate_to_eur, 1.0) AS salary_eur,
           regexp_matches(coalesce(k.title, ''), '{_JUNIOR}') AS is_junior,
           regexp_matches(coalesce(k.title, '') || ' ' || coalesce(k.description, ''), '{_REMOTE}') AS is_remote
    FROM kept k LEFT JOIN currency_rates r ON r.country = k.country
),
jobs_text AS (
    SELECT id, country, search_query, title || ' ' || description AS text FROM jobs
),
job_skills AS (
    {_TAG_UNION}
)"""


def with_jobs(select: str) -> str:
    """A full statement: the jobs CTEs followed by ``select``."""
    return "WITH " + JOBS_CTE + "\n" + select


def with_postings(select: str) -> str:
    """A full statement: the raw-postings CTEs followed by ``select``."""
    return "WITH " + EXPLODE_RESULTS_CTE + "\n" + select


def _pct(n: str, d: str) -> str:
    return f"CASE WHEN ({d}) <> 0 THEN CAST((2000 * ({n}) + ({d})) // (2 * ({d})) AS DOUBLE) / 10 END"


def _whole(x: str) -> str:
    return f"CAST(round(CAST(printf('%.14e', {x}) AS DECIMAL(38, 6)), 0) AS BIGINT)"


TRANSFORM_PAGES_SQL = with_jobs("SELECT * FROM jobs")

TAG_SKILLS_SQL = with_jobs("SELECT job_id, skill FROM job_skills")

EXPLODE_RESULTS_SQL = with_postings(
    "SELECT file_name, country, search_query, page, pos, id, title, description, created, company_name, "
    "salary_min, salary_max, salary_is_predicted, contract_time, redirect_url FROM explode_results"
)

COUNTRY_OVERVIEW_SQL = with_jobs(f"""
SELECT country, count(*) AS total_jobs,
       {_pct("count(*) FILTER (WHERE is_junior)", "count(*)")} AS pct_junior,
       {_pct("count(*) FILTER (WHERE is_remote)", "count(*)")} AS pct_remote,
       {_pct("count(*) FILTER (WHERE salary_mid IS NOT NULL)", "count(*)")} AS pct_with_salary
FROM jobs GROUP BY country ORDER BY total_jobs DESC, country""")

SALARY_MEDIANS_SQL = with_jobs(f"""
SELECT country,
       {_whole("median(salary_eur)")} AS median_salary_eur_all,
       {_whole("median(salary_eur) FILTER (WHERE is_junior)")} AS median_salary_eur_junior,
       {_whole("median(salary_eur) FILTER (WHERE salary_is_predicted = false)")} AS median_salary_eur_non_predicted,
       count(salary_eur) AS n_with_salary,
       count(salary_eur) FILTER (WHERE salary_is_predicted = false) AS n_non_predicted
FROM jobs GROUP BY country ORDER BY median_salary_eur_all DESC NULLS LAST, country""")

SKILL_DEMAND_SQL = with_jobs(f"""
SELECT j.country, s.skill, count(*) AS skill_job_count, t.n AS country_job_count,
       {_pct("count(*)", "t.n")} AS pct_of_country_postings
FROM job_skills s JOIN jobs j ON j.id = s.job_id
JOIN (SELECT country, count(*) AS n FROM jobs GROUP BY country) t ON t.country = j.country
GROUP BY j.country, s.skill, t.n
ORDER BY j.country, pct_of_country_postings DESC, s.skill""")

SKILL_PREMIUM_SQL = "WITH " + JOBS_CTE + f"""
, freq AS (
    SELECT skill, count(DISTINCT job_id) AS n FROM job_skills GROUP BY skill HAVING count(DISTINCT job_id) >= 50
),
with_s AS (
    SELECT f.skill, count(*) AS n_postings_with_skill, count(j.salary_eur) AS n_with_salary, median(j.salary_eur) AS m
    FROM freq f JOIN job_skills s ON s.skill = f.skill JOIN jobs j ON j.id = s.job_id GROUP BY f.skill
),
without_s AS (
    SELECT f.skill, count(*) AS n, median(j.salary_eur) AS m
    FROM freq f, jobs j
    WHERE NOT EXISTS (SELECT 1 FROM job_skills s WHERE s.skill = f.skill AND s.job_id = j.id)
    GROUP BY f.skill
)
SELECT w.skill, w.n_postings_with_skill, w.n_with_salary,
       {_whole("w.m")} AS median_salary_eur_with_skill,
       {_whole("o.m")} AS median_salary_eur_without_skill,
       {_whole("w.m - o.m")} AS diff_eur
FROM with_s w JOIN without_s o ON o.skill = w.skill
ORDER BY diff_eur DESC NULLS LAST, w.skill"""


COUNTRY_OVERVIEW_BY_PHRASE_SQL = with_jobs(f"""
SELECT country, search_query, count(*) AS total_jobs,
       {_pct("count(*) FILTER (WHERE is_junior)", "count(*)")} AS pct_junior,
       {_pct("count(*) FILTER (WHERE is_remote)", "count(*)")} AS pct_remote,
       {_pct("count(*) FILTER (WHERE salary_mid IS NOT NULL)", "count(*)")} AS pct_with_salary
FROM jobs GROUP BY country, search_query ORDER BY country, total_jobs DESC, search_query""")

SALARY_MEDIANS_BY_PHRASE_SQL = with_jobs(f"""
SELECT search_query,
       {_whole("median(salary_eur)")} AS median_salary_eur_all,
       {_whole("median(salary_eur) FILTER (WHERE is_junior)")} AS median_salary_eur_junior,
       {_whole("median(salary_eur) FILTER (WHERE salary_is_predicted = false)")} AS median_salary_eur_non_predicted,
       count(salary_eur) AS n_with_salary,
       count(salary_eur) FILTER (WHERE salary_is_predicted = false) AS n_non_predicted
FROM jobs GROUP BY search_query ORDER BY median_salary_eur_all DESC NULLS LAST, search_query""")

SKILL_DEMAND_BY_PHRASE_SQL = with_jobs(f"""
SELECT j.search_query, s.skill, count(*) AS skill_job_count, t.n AS phrase_job_count,
       {_pct("count(*)", "t.n")} AS pct_of_phrase_postings
FROM job_skills s JOIN jobs j ON j.id = s.job_id
JOIN (SELECT search_query, count(*) AS n FROM jobs GROUP BY search_query) t ON t.search_query = j.search_query
GROUP BY j.search_query, s.skill, t.n
ORDER BY j.search_query, pct_of_phrase_postings DESC, s.skill""")

CITY_BREAKDOWN_SQL = with_jobs(f"""
SELECT city, count(*) AS total_jobs, {_pct("count(*) FILTER (WHERE is_remote)", "count(*)")} AS pct_remote
FROM jobs WHERE country = 'it' GROUP BY city ORDER BY total_jobs DESC, city NULLS LAST""")

CITY_BREAKDOWN_PER_COUNTRY_SQL = with_jobs(f"""
SELECT country, city, count(*) AS total_jobs, {_pct("count(*) FILTER (WHERE is_remote)", "count(*)")} AS pct_remote
FROM jobs GROUP BY country, city ORDER BY country, total_jobs DESC, city NULLS LAST""")

SEGMENT_SKILL_DEMAND_SQL = with_jobs(f"""
SELECT s.skill, count(*) AS n_postings,
       {_pct("count(*)", "(SELECT count(*) FROM jobs WHERE country = 'it')")} AS pct_of_it_postings
FROM job_skills s JOIN jobs j ON j.id = s.job_id WHERE j.country = 'it'
GROUP BY s.skill ORDER BY n_postings DESC, s.skill""")

TOP_COMPANIES_SQL = with_jobs("""
SELECT company, count(*) AS n_postings FROM jobs WHERE country = 'it' AND company IS NOT NULL
GROUP BY company ORDER BY n_postings DESC, company LIMIT 20""")

TOP_COMPANIES_PER_COUNTRY_SQL = with_jobs("""
SELECT country, rank, company, n_postings FROM (
    SELECT country, company, count(*) AS n_postings,
           row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, company) AS rank
    FROM jobs WHERE company IS NOT NULL GROUP BY country, company
) WHERE rank <= 20 ORDER BY country, rank""")

SEGMENT_REMOTE_SHARE_SQL = with_jobs(f"""
SELECT {_pct("count(*) FILTER (WHERE is_remote)", "count(*)")} AS pct_remote_italy FROM jobs WHERE country = 'it'""")

CONTRACT_MIX_SQL = with_jobs(f"""
SELECT country, contract_time, n_postings,
       {_pct("n_postings", "sum(n_postings) OVER (PARTITION BY country)")} AS pct_within_country
FROM (SELECT country, contract_time, count(*) AS n_postings FROM jobs WHERE contract_time IS NOT NULL
      GROUP BY country, contract_time)
ORDER BY country, pct_within_country DESC, contract_time""")

FREQUENT_SKILLS_SQL = with_jobs("""
SELECT skill, count(DISTINCT job_id) AS n_postings FROM job_skills GROUP BY skill
HAVING count(DISTINCT job_id) >= 50 ORDER BY n_postings DESC, skill""")

JOBS_WITHOUT_SKILL_SQL = "WITH " + JOBS_CTE + """
, freq AS (SELECT skill FROM job_skills GROUP BY skill HAVING count(DISTINCT job_id) >= 50)
SELECT f.skill, j.id AS job_id FROM freq f, jobs j
WHERE NOT EXISTS (SELECT 1 FROM job_skills s WHERE s.skill = f.skill AND s.job_id = j.id)"""

SKILL_PREMIUM_BY_COUNTRY_SQL = "WITH " + JOBS_CTE + f"""
, tagged AS (SELECT s.skill, j.* FROM job_skills s JOIN jobs j ON j.id = s.job_id),
freq AS (
    SELECT country, skill, count(*) AS n FROM tagged GROUP BY country, skill HAVING count(*) >= 50
),
with_s AS (
    SELECT f.country, f.skill, count(*) AS n_postings_with_skill, count(t.salary_eur) AS n_with_salary,
           median(t.salary_eur) AS m
    FROM freq f JOIN tagged t ON t.country = f.country AND t.skill = f.skill GROUP BY f.country, f.skill
),
without_s AS (
    SELECT f.country, f.skill, count(*) AS n, median(j.salary_eur) AS m
    FROM freq f JOIN jobs j ON j.country = f.country
    WHERE NOT EXISTS (SELECT 1 FROM job_skills s WHERE s.skill = f.skill AND s.job_id = j.id)
    GROUP BY f.country, f.skill
)
SELECT w.country, w.skill, w.n_postings_with_skill, w.n_with_salary,
       {_whole("w.m")} AS median_salary_eur_with_skill,
       {_whole("o.m")} AS median_salary_eur_without_skill,
       {_whole("w.m - o.m")} AS diff_eur
FROM with_s w JOIN without_s o ON o.country = w.country AND o.skill = w.skill
ORDER BY w.country, diff_eur DESC NULLS LAST, w.skill"""

_NAME = "'^([a-z]+)_(.+)_p([0-9]+)\\.json$'"

PAGE_METADATA_SQL = f"""
SELECT file_name, regexp_full_match(file_name, '[a-z]+_.+_p[0-9]+\\.json') AS name_ok,
       CASE WHEN regexp_full_match(file_name, '[a-z]+_.+_p[0-9]+\\.json') THEN regexp_extract(file_name, {_NAME}, 1) END AS country,
       CASE WHEN regexp_full_match(file_name, '[a-z]+_.+_p[0-9]+\\.json')
            THEN replace(regexp_extract(file_name, {_NAME}, 2), '_', ' ') END AS search_query,
       CASE WHEN regexp_full_match(file_name, '[a-z]+_.+_p[0-9]+\\.json')
            THEN try_cast(regexp_extract(file_name, {_NAME}, 3) AS BIGINT) END AS page
FROM (SELECT DISTINCT file_name FROM page_files)"""

SPLIT_CORRUPT_PAGES_SQL = with_postings("""
SELECT file_name, country, search_query, page, CAST(length(content) AS BIGINT) AS content_length
FROM named WHERE NOT coalesce(json_valid(content), false)""")

_PAGE_STATS_CTE = """
, stats AS (
    SELECT file_name, country, search_query, page,
           CASE WHEN json_type(content, '$.results') = 'ARRAY' THEN json_array_length(content, '$.results') ELSE 0 END AS n_results,
           CASE WHEN json_type(content, '$.count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(json_extract(content, '$.count') AS BIGINT) END AS count_estimate
    FROM named WHERE json_valid(content)
)"""

PAGE_AUDIT_SQL = "WITH " + EXPLODE_RESULTS_CTE + _PAGE_STATS_CTE + """
SELECT country, search_query, count(*) AS files_landed, CAST(sum(n_results) AS BIGINT) AS records,
       max(count_estimate) AS count_estimate, min(page) FILTER (WHERE n_results < 50) AS first_short_page
FROM stats GROUP BY country, search_query"""

PLAN_FETCH_RESUME_SQL = """
WITH grid AS (
    SELECT country, search_query, results_per_page, CAST(p AS BIGINT) AS page,
           country || '_' || trim(regexp_replace(lower(search_query), '[^a-z0-9]+', '_', 'g'), '_')
               || '_p' || CAST(p AS VARCHAR) || '.json' AS file_name
    FROM search_grid, range(1, max_pages + 1) t(p)
),
landed AS (
    SELECT file_name,
           max(CASE WHEN json_valid(content) THEN
                    CASE WHEN json_type(content, '$.results') = 'ARRAY' THEN json_array_length(content, '$.results') ELSE 0 END
               END) AS n_results
    FROM page_files GROUP BY file_name
),
ends AS (
    SELECT g.country, g.search_query, min(g.page) AS end_page
    FROM grid g JOIN landed l ON l.file_name = g.file_name
    WHERE l.n_results IS NOT NULL AND l.n_results < g.results_per_page
    GROUP BY g.country, g.search_query
)
SELECT g.country, g.search_query, g.page, g.file_name
FROM grid g LEFT JOIN ends e ON e.country = g.country AND e.search_query = g.search_query
WHERE g.file_name NOT IN (SELECT file_name FROM landed)
  AND (e.end_page IS NULL OR g.page <= e.end_page)
ORDER BY g.country, g.search_query, g.page"""

DEDUP_POSTINGS_SQL = "WITH " + EXPLODE_RESULTS_CTE + """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name, pos) AS rn FROM explode_results WHERE id IS NOT NULL
)
SELECT r.id, r.file_name AS kept_file_name, r.pos AS kept_pos, r.country AS kept_country,
       r.search_query AS kept_search_query, s.n_copies, s.n_files, s.n_countries, s.n_search_queries
FROM ranked r JOIN (
    SELECT id, count(*) AS n_copies, count(DISTINCT file_name) AS n_files, count(DISTINCT country) AS n_countries,
           count(DISTINCT search_query) AS n_search_queries
    FROM explode_results WHERE id IS NOT NULL GROUP BY id
) s ON s.id = r.id WHERE r.rn = 1"""

NULL_ID_POSTINGS_SQL = with_postings(
    "SELECT file_name, pos, country, search_query, title FROM explode_results WHERE id IS NULL"
)
RESOLVE_CITY_SQL = with_postings("SELECT file_name, pos, city FROM explode_results")
PARSE_CREATED_SQL = with_postings(
    f"SELECT file_name, pos, CASE WHEN regexp_full_match(created, '{_CREATED}') "
    "THEN try_cast(substr(created, 1, 10) AS DATE) END AS created FROM explode_results"
)
PREDICTED_FLAG_SQL = with_postings("SELECT file_name, pos, predicted AS salary_is_predicted FROM explode_results")
SALARY_TO_EUR_SQL = with_postings("""
SELECT e.file_name, e.pos, e.salary_min, e.salary_max, m.mid AS salary_mid, m.mid * coalesce(r.rate_to_eur, 1.0) AS salary_eur
FROM explode_results e
CROSS JOIN LATERAL (SELECT CASE WHEN e.salary_min IS NOT NULL AND e.salary_max IS NOT NULL
                               THEN (e.salary_min + e.salary_max) / 2 ELSE coalesce(e.salary_min, e.salary_max) END AS mid) m
LEFT JOIN currency_rates r ON r.country = e.country""")
FLAG_JUNIOR_SQL = with_postings(
    f"SELECT file_name, pos, regexp_matches(coalesce(title, ''), '{_JUNIOR}') AS is_junior FROM explode_results"
)
FLAG_REMOTE_SQL = with_postings(
    f"SELECT file_name, pos, regexp_matches(coalesce(title, '') || ' ' || coalesce(description, ''), '{_REMOTE}') "
    "AS is_remote FROM explode_results"
)
TAG_R_LANGUAGE_SQL = with_jobs(
    "SELECT j.id, EXISTS (SELECT 1 FROM job_skills s WHERE s.job_id = j.id AND s.skill = 'r') AS has_r FROM jobs j"
)
EXPORT_JOBS_SQL = with_jobs("""
SELECT id, title, company, country, city, created, salary_min, salary_max, salary_is_predicted, salary_mid,
       salary_eur, contract_time, is_junior, is_remote, search_query FROM jobs""")
PUBLISH_EXPORTS_SQL = with_jobs(
    "SELECT s.job_id, s.skill, j.country FROM job_skills s JOIN jobs j ON j.id = s.job_id"
)
POSTINGS_BY_COUNTRY_SQL = with_jobs(
    "SELECT upper(country) AS country, count(*) AS postings FROM jobs GROUP BY country ORDER BY upper(country)"
)
COUNTRY_PIVOT_SQL = with_jobs("""
SELECT upper(country) AS country, count(*) AS postings, median(salary_eur) AS median_salary_eur
FROM jobs GROUP BY country ORDER BY upper(country)""")
SKILL_PIVOT_SQL = with_jobs("""
SELECT skill, count(*) AS mentions FROM job_skills GROUP BY skill ORDER BY mentions DESC, skill LIMIT 15""")
COUNTRY_SHARE_SQL = with_jobs(f"""
SELECT country, count(*) AS postings, {_pct("count(*)", "(SELECT count(*) FROM jobs)")} AS pct_of_all
FROM jobs GROUP BY country ORDER BY postings DESC, country""")
JUNIOR_DISCOUNT_SQL = with_jobs("""
SELECT country, median(salary_eur) AS median_all, median(salary_eur) FILTER (WHERE is_junior) AS median_junior,
       count(salary_eur) FILTER (WHERE is_junior) AS n_junior_with_salary,
       CASE WHEN median(salary_eur) <> 0
            THEN 1 - (median(salary_eur) FILTER (WHERE is_junior)) / median(salary_eur) END AS junior_discount
FROM jobs GROUP BY country ORDER BY country""")
SKILL_COVERAGE_SQL = with_jobs(f"""
SELECT (SELECT count(DISTINCT job_id) FROM job_skills) AS postings_with_tag, count(*) AS total_jobs,
       {_pct("(SELECT count(DISTINCT job_id) FROM job_skills)", "count(*)")} AS pct_with_tag
FROM jobs""")
PREDICTED_SALARY_SHARE_SQL = with_jobs(f"""
SELECT country, count(*) AS postings, count(*) FILTER (WHERE salary_is_predicted) AS n_predicted,
       {_pct("count(*) FILTER (WHERE salary_is_predicted)", "count(*)")} AS pct_predicted
FROM jobs GROUP BY country ORDER BY country""")
COVERAGE_GATE_SQL = with_jobs("""
SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(salary_mid) / count(*) END AS pct_with_salary,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(salary_mid) / count(*) END < 20 AS below_threshold
FROM jobs""")
DEDUP_REPORT_SQL = with_jobs("""
SELECT (SELECT count(*) FROM explode_results) AS rows_before, (SELECT count(*) FROM jobs) AS rows_after,
       (SELECT count(*) FROM explode_results) - (SELECT count(*) FROM jobs) AS removed,
       (SELECT count(*) FROM explode_results WHERE id IS NULL) AS null_ids""")
KEY_VIOLATIONS_SQL = with_jobs("""
SELECT (SELECT count(*) - count(DISTINCT id) FROM jobs) AS duplicate_ids,
       (SELECT count(*) FROM jobs WHERE id IS NULL) AS null_ids,
       (SELECT count(*) FROM job_skills s WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.id = s.job_id)) AS orphan_skill_rows,
       (SELECT count(*) - count(DISTINCT (job_id, skill)) FROM job_skills) AS duplicate_skill_rows""")
SANITY_REPORT_SQL = "WITH " + JOBS_CTE + """
, top AS (SELECT skill, count(*) AS n FROM job_skills GROUP BY skill)
SELECT count(*) AS total_jobs, count(salary_mid) AS with_salary,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(salary_mid) / count(*) END AS pct_with_salary,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE is_junior) / count(*) END AS pct_junior,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE is_remote) / count(*) END AS pct_remote,
       (SELECT count(*) FROM job_skills) AS skill_rows,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (SELECT count(*) FROM job_skills) / count(*) END AS tags_per_job,
       coalesce((SELECT list(skill ORDER BY n DESC, skill)[1:5] FROM top), []) AS top_skills,
       count(*) - count(DISTINCT id) AS duplicate_ids
FROM jobs"""
BUILD_ONEPAGER_SQL = with_jobs("""
SELECT count(*) FILTER (WHERE country IS NOT NULL AND country <> '') AS total_postings,
       CASE WHEN count(*) FILTER (WHERE country IS NOT NULL AND country <> '') = 0 THEN NULL
            ELSE (count(salary_eur) FILTER (WHERE country IS NOT NULL AND country <> ''))
                 / (count(*) FILTER (WHERE country IS NOT NULL AND country <> '')) END AS share_with_salary,
       median(salary_eur) FILTER (WHERE country = 'gb') AS median_salary_eur_gb,
       median(salary_eur) FILTER (WHERE country = 'fr') AS median_salary_eur_fr,
       (SELECT skill FROM job_skills GROUP BY skill ORDER BY count(*) DESC, skill LIMIT 1) AS top_skill
FROM jobs""")

SALARY_BANDS_SQL = with_jobs(f"""
SELECT country, band_start, n_jobs, {_pct("n_jobs", "sum(n_jobs) OVER (PARTITION BY country)")} AS pct_of_country_salaried
FROM (SELECT country, CAST(floor(salary_eur / 10000) * 10000 AS BIGINT) AS band_start, count(*) AS n_jobs
      FROM jobs WHERE salary_eur IS NOT NULL GROUP BY ALL)
ORDER BY country, band_start""")

EMPLOYER_VARIANTS_SQL = with_jobs(f"""
SELECT employer_key, count(*) AS n_spellings, sum(n) AS n_postings, arg_min(company, (-n, company)) AS top_spelling
FROM (SELECT lower(trim(company, {_STRIP})) AS employer_key, company, count(*) AS n
      FROM jobs WHERE company IS NOT NULL GROUP BY ALL)
GROUP BY employer_key HAVING count(*) > 1
ORDER BY n_postings DESC, employer_key""")
