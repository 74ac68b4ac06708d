"""Text expressions with the collector's Python semantics, as JVM regexes.

Java's ``\\s`` differs from Python's: with ``(?U)`` it follows Unicode
White_Space, and Python also counts U+001C-U+001F as white space. ``(?d)`` makes
``.`` stop only at ``\\n``, as Python's does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"\s\x{1c}-\x{1f}"
# Letters that have case (Python's "cased" characters).
CASED = r"\p{Lu}\p{Ll}\p{Lt}"
WS_RUN = rf"(?U)[{WS}]+"
NON_WS_RUN = rf"[^{WS}]+"

# Link patterns. Cleaning before scoring: 'http' or 'www' plus any one
# character, then non-white-space, case-sensitive (the dot is not escaped, so
# 'awwww so cute' loses 'www so'). Keyword tokens: 'www.' with a literal dot,
# applied after lower-casing.
CLEAN_URL = rf"(?Ud)http{NON_WS_RUN}|www.{NON_WS_RUN}"
TOKEN_URL = rf"(?U)http{NON_WS_RUN}|www\.{NON_WS_RUN}"
TOKEN_RUN = r"[a-z']{3,}"

# Stopwords of the keyword counter, only those of three or more characters
# (shorter ones can never form a token).
DEFAULT_STOPWORDS = (
    "and are but cant didnt doesnt dont for from has have her his its not our out she than that "
    "the their them then there they this was were what when where which who why will with wont "
    "you your").split()


def strip_ws(c: Column) -> Column:
    """Python ``str.strip()``: remove white space at both ends."""
    return F.regexp_replace(c, rf"(?U)^[{WS}]+|[{WS}]+$", "")


def clean_text_expr(c: Column) -> Column:
    """Delete links, collapse white-space runs to one space, strip both ends.

    Case, punctuation, emoji and accents are kept. NULL stays NULL.
    """
    no_links = F.regexp_replace(c, CLEAN_URL, "")
    return F.trim(F.regexp_replace(no_links, WS_RUN, " "))


def keyword_runs(c: Column) -> Column:
    """Lower-cased runs of three or more ASCII letters or apostrophes, links blanked first.

    Stopwords are still in; NULL gives NULL.
    """
    blanked = F.regexp_replace(F.lower(c), TOKEN_URL, " ")
    return F.regexp_extract_all(blanked, F.lit(TOKEN_RUN), 0)


def is_stopword(c: Column, stopwords: list[str] | None = None) -> Column:
    """Membership in the stopword list (a hash-set lookup)."""
    words = DEFAULT_STOPWORDS if stopwords is None else stopwords
    return c.isin(list(words)) if words else F.lit(False)


def keyword_tokens(c: Column, stopwords: list[str] | None = None) -> Column:
    """Lower-cased runs of three or more ASCII letters or apostrophes, in order.

    Links are blanked first, repeats are kept, stopwords dropped; NULL gives [].
    Counting jobs explode ``keyword_runs`` and drop stopwords per row instead.
    """
    runs = keyword_runs(c)
    kept = F.filter(runs, lambda t: ~is_stopword(t, stopwords)) if stopwords != [] else runs
    return F.coalesce(kept, F.array().cast("array<string>"))


# Case-ignorable characters (Unicode): marks, format characters, modifier
# letters and symbols, and the apostrophes, colons and full stops that may sit
# inside a word.
CASE_IGNORABLE = (r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'.:\u00b7\u0387\u055f\u05f4\u2018\u2019"
                  r"\u2024\u2027\ufe13\ufe52\ufe55\uff07\uff0e\uff1a")


def title_case(c: Column) -> Column:
    """Python ``str.title()``: a character after a cased one is lower-cased, any other is title-cased.

    ``ash_hollow`` becomes ``Ash_Hollow`` and ``rivermark2go`` ``Rivermark2Go``,
    where Spark's ``initcap`` only splits at spaces. Like Python, a sharp s
    that starts a word becomes ``Ss``, and a lowered capital sigma takes its
    final form unless a cased letter follows (case-ignorable characters skipped).
    """
    # initcap starts a word only after a space: original spaces are set aside
    # as a private-use mark and a space follows every uncased character; both
    # are undone after initcap. Lowered sigmas are decided on the original
    # text and held as two more marks, which do not end a word.
    space_mark, medial_mark, final_mark = "\ue000", "\ue001", "\ue002"
    text = F.regexp_replace(c, rf"(?<![{CASED}])\u00df", "Ss")
    text = F.regexp_replace(text, rf"(?<=[{CASED}])\u03a3(?=[{CASE_IGNORABLE}]*[{CASED}])", medial_mark)
    text = F.regexp_replace(text, rf"(?<=[{CASED}\ue001])\u03a3", final_mark)
    spaced = F.regexp_replace(F.translate(text, " ", space_mark), rf"([^{CASED}\ue001\ue002])", "$1 ")
    titled = F.replace(F.initcap(spaced), F.lit(" "), F.lit(""))
    return F.translate(titled, space_mark + medial_mark + final_mark, " \u03c3\u03c2")


def unicode_keyword_match(c: Column, pattern: str) -> Column:
    """Case-insensitive regex search with Unicode case folding (Java syntax).

    NULL text never matches; an invalid pattern fails the job.
    """
    return F.coalesce(c.rlike("(?iU)" + pattern), F.lit(False))
