"""Defaults shared by the transform and the analyses.

Every threshold below is a default only; each operator takes it as a parameter.
"""

# Page size of the search API: a page with fewer results ends its list.
DEFAULT_PAGE_SIZE = 50

# Highest page number requested per (country, phrase) when the grid gives none.
DEFAULT_MAX_PAGES = 20

# Requests that the search API answers per day.
CALLS_A_DAY = 250

# A skill enters the premium analysis when at least this many postings carry it.
MIN_POSTINGS_FOR_PREMIUM = 50

# Salary coverage (percent of postings with a salary) below which a run is held for review.
MIN_SALARY_COVERAGE_PCT = 20.0

# Country used by the single-country segment queries.
DEFAULT_SEGMENT_COUNTRY = "it"

# Number of employers reported per country.
TOP_COMPANIES = 20

# Number of skills in the one-pager's skill pivot.
TOP_SKILLS_PIVOT = 15

# Number of skills listed in the sanity report.
TOP_SKILLS_REPORT = 5

# Countries whose medians appear on the one-pager.
ONEPAGER_COUNTRIES = ("gb", "fr")

# Fixed GBP to EUR rate used when no currency table is given.
DEFAULT_RATES = {"gb": 1.17}

# File name of a landed page: country, search-phrase slug, page number.
PAGE_FILE_NAME = r"^([a-z]+)_(.+)_p([0-9]+)\.json\z"
