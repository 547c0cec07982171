"""Text matching on multilingual posting text.

All matching runs inside the JVM through ``rlike`` and ``regexp_replace``. Word
boundaries are written out explicitly, because Java's ``\\b`` and ``\\s`` differ
from Unicode-aware engines on accented letters and no-break spaces:

- a term starts and ends a word when the character just before and just after it
  is not a letter, digit or underscore (any script), or is the start or end of text;
- white space is any character Python's ``str.isspace`` accepts, no-break spaces
  included;
- case is ignored with Unicode case folding (``(?iu)``) unless a rule says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters (the set Python's str.isspace accepts), as a Java regex class body.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000"
)
WS = "[" + WHITESPACE_CLASS + "]"

# The same characters as a literal string, for trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

WORD_CHAR = "[\\p{L}\\p{N}_]"
WORD_START = "(?<!" + WORD_CHAR + ")"
WORD_END = "(?!" + WORD_CHAR + ")"


def whole_words(alternatives: list[str] | tuple[str, ...], ignore_case: bool = True) -> str:
    """A Java regex matching any of ``alternatives`` (regex fragments) as a whole word."""
    flags = "(?iu)" if ignore_case else ""
    return flags + WORD_START + "(?:" + "|".join(alternatives) + ")" + WORD_END


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode, no-break space included)."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def blank_to_null(c: Column) -> Column:
    """Strip white space and turn an empty result into null."""
    s = strip_ws(c)
    return F.when(F.length(s) > 0, s)


def slug(c: Column) -> Column:
    """Search phrase as written in file names: lower case, runs outside a-z0-9 to one ``_``, outer ``_`` removed."""
    return F.btrim(F.regexp_replace(F.lower(c), "[^a-z0-9]+", "_"), F.lit("_"))
