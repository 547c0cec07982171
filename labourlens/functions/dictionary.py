"""Term lists for the junior and remote flags and the skill tags.

Each entry is a Java regex fragment matched as a whole word (see
``labourlens.functions.text``), ignoring case unless stated. The order of the skill
dictionary is the order in which tags are listed for a posting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labourlens.functions.text import WS, WORD_END, WORD_START, whole_words

# Title words that mark an entry-level role (several languages).
JUNIOR_TERMS = (
    "junior", "intern", "graduate", "entry", "trainee",
    "stage", "werkstudent", "praktik", "stagista", "becario",
)

# Words and phrases that mark remote or hybrid work; each é of télétravail may also be e.
REMOTE_TERMS = (
    "remote", "hybrid", "smart working", "home office", "t[ée]l[ée]travail", "teletrabajo",
)

# Joiner between the two halves of power bi, big query and power point: nothing,
# one white-space character or one hyphen.
_JOIN = "(?:" + WS + "|-)?"

# Skill tags: tag name -> whole-word alternatives, in dictionary order.
# "r" is not here: it follows its own case-sensitive context rule (R_LANGUAGE_PATTERN).
SKILL_TERMS = {
    "sql": ("sql", "postgresql", "postgres", "mysql", "t-sql", "tsql"),
    "python": ("python",),
    "power bi": ("power" + _JOIN + "bi",),
    "tableau": ("tableau",),
    "excel": ("excel",),
    "r": None,
    "sas": ("sas",),
    "looker": ("looker",),
    "qlik": ("qlik",),
    "dax": ("dax",),
    "snowflake": ("snowflake",),
    "bigquery": ("big" + _JOIN + "query",),
    "aws": ("aws",),
    "azure": ("azure",),
    "gcp": ("gcp",),
    "spark": ("spark",),
    "pandas": ("pandas",),
    "git": ("git",),
    "powerpoint": ("power" + _JOIN + "point",),
    "vba": ("vba",),
    "google sheets": ("google sheets",),
    "matplotlib": ("matplotlib",),
    "numpy": ("numpy",),
    # Spoken languages, tagged like tools.
    "english": ("english",),
    "italian": ("italian",),
}

# Words that, after a capital R and white space, name the R language.
R_CONTEXT_WORDS = ("programming", "language", "studio", "stats", "shiny")

# Capital R (case matters) as the R language, in any of three contexts:
#   1. at a word start, then white space and one of R_CONTEXT_WORDS as a whole word;
#   2. not after an ASCII letter, then at most one white-space character and , / ) or .;
#   3. right after , / or (, and not followed by an ASCII letter.
# The R is matched first and its left neighbour checked by a look-behind over both
# characters, so the engine only does work where a capital R occurs.
R_LANGUAGE_PATTERN = "R(?:" + "|".join([
    "(?<![\\p{L}\\p{N}_]R)" + WS + "+(?:" + "|".join(R_CONTEXT_WORDS) + ")" + WORD_END,
    "(?<![a-zA-Z]R)(?=" + WS + "?[,/).])",
    "(?<=[,/(]R)(?![a-zA-Z])",
]) + ")"

JUNIOR_PATTERN = whole_words(JUNIOR_TERMS)
REMOTE_PATTERN = whole_words(REMOTE_TERMS)


def skill_patterns() -> dict[str, str]:
    """Tag name -> Java regex, in dictionary order."""
    out = {}
    for name, terms in SKILL_TERMS.items():
        out[name] = R_LANGUAGE_PATTERN if terms is None else whole_words(terms)
    return out


SKILL_NAMES = tuple(SKILL_TERMS)


def has_r(text: Column) -> Column:
    """True when ``text`` mentions the R language by the context rule."""
    return F.coalesce(text.rlike(R_LANGUAGE_PATTERN), F.lit(False))


def is_junior(title: Column) -> Column:
    """Whole-word junior terms in the title; never null."""
    return F.coalesce(title.rlike(JUNIOR_PATTERN), F.lit(False))


def is_remote(text: Column) -> Column:
    """Whole-word remote terms in the text; never null."""
    return F.coalesce(text.rlike(REMOTE_PATTERN), F.lit(False))


def _scan_pattern() -> str:
    """One pattern for a single scan of a text.

    It matches any dictionary term or remote term as a whole word (ignoring case),
    or a capital R by the case-sensitive R rule. No two of these can overlap in a
    text: the parts of multi-word terms are not terms, and an R match is never next
    to a letter that a term could share. A leftmost, non-overlapping scan therefore
    finds at least one occurrence of every tag and flag that the separate patterns
    would find.
    """
    words = [a for terms in SKILL_TERMS.values() if terms for a in terms] + list(REMOTE_TERMS)
    # Every term starts with a plain letter; checking it first skips most word starts cheaply.
    first = "[" + "".join(sorted({w[0] for w in words})) + "]"
    terms = WORD_START + "(?=" + first + ")(?:" + "|".join(words) + ")" + WORD_END
    return "(?iu)(?:" + terms + "|(?-i:" + R_LANGUAGE_PATTERN + "))"


# Separator between extracted terms; not a letter, digit or underscore, so each term stays a whole word.
_TERM_SEPARATOR = "\u0001"

# An extracted element that is an R-rule match: a capital R alone or followed by white space.
_R_ELEMENT = "(?:^|\u0001)R(?:$|\u0001|" + WS + ")"


def skill_array_per_tag(text: Column, patterns: dict[str, str] | None = None) -> Column:
    """The tags whose pattern matches ``text``: one full scan of the text per tag."""
    patterns = patterns or skill_patterns()
    hits = [F.when(text.rlike(p), F.lit(name)) for name, p in patterns.items()]
    return F.array_compact(F.array(*hits))


def scanned_terms(text: Column) -> Column:
    """Every term, remote term and R-rule match in ``text``, joined by a separator (one scan)."""
    return F.array_join(F.regexp_extract_all(text, F.lit(_scan_pattern()), 0), _TERM_SEPARATOR)


def skills_from_terms(terms: Column) -> Column:
    """The tags, each once, in dictionary order, from ``scanned_terms`` of a text.

    The per-tag patterns run on the few extracted matches instead of the whole text.
    """
    hits = []
    for name, p in skill_patterns().items():
        hits.append(F.when(terms.rlike(_R_ELEMENT if name == "r" else p), F.lit(name)))
    return F.array_compact(F.array(*hits))


def remote_from_terms(terms: Column) -> Column:
    """The remote flag from ``scanned_terms`` of a text; never null."""
    return F.coalesce(terms.rlike(REMOTE_PATTERN), F.lit(False))


def with_flags_and_tags(df, title: str, text: Column, skills: str = "skills"):
    """Add ``is_junior`` (title), ``is_remote`` and the tag array to ``df``.

    The text is scanned once, by a one-row generator: the optimizer would otherwise copy
    the scan into every filter on the tags (exploding them adds one), once for each tag of
    the dictionary. The junior flag scans the (short) title.
    """
    staged = df.select("*", F.inline(F.array(F.struct(scanned_terms(text).alias("_terms")))))
    return staged.select(
        *[c for c in df.columns],
        is_junior(F.col(title)).alias("is_junior"),
        remote_from_terms(F.col("_terms")).alias("is_remote"),
        skills_from_terms(F.col("_terms")).alias(skills),
    )
