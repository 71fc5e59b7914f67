"""Title and location clean-up, and keyword exclusion, before reporting.

Rules (applied with Spark string functions, row by row, no shuffle):

* title: bracketed notes such as "(Remote)" or "[Req 123]" are removed, runs
  of Unicode whitespace become one space, and the ends are trimmed;
* location: whitespace is collapsed and trimmed, and a two-letter region code
  after the last comma is upper-cased ("springfield,  il" -> "springfield, IL");
* exclusion: a posting is dropped when its cleaned title contains one of the
  excluded keywords as a whole word, ignoring case (the tracker follows
  entry-level roles, so senior and management titles are left out).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.text import WHITESPACE

# Title words that mark a posting as above entry level.
EXCLUDED_TITLE_WORDS = ["senior", "sr", "staff", "principal", "lead", "manager", "director", "head", "vp", "chief"]

# Short forms that titles write in capitals.
ABBREVIATIONS = ["AI", "BI", "HR", "II", "III", "IT", "ML", "QA", "SQL", "UX"]

_BRACKETED = r"\([^)]*\)|\[[^\]]*\]"


def _collapse(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, f"{WHITESPACE}+", " "), r"^ | $", "")


def clean_title(title: Column) -> Column:
    return _collapse(F.regexp_replace(title, _BRACKETED, " "))


def clean_location(location: Column) -> Column:
    collapsed = _collapse(location)
    region = F.regexp_extract(collapsed, r",\s*(\p{L}{2})$", 1)
    return F.when(region != "", F.concat(F.regexp_replace(collapsed, r"\p{L}{2}$", ""), F.upper(region))).otherwise(collapsed)


def _one_case(text: Column) -> Column:
    """Capitalise words of a text that is all in upper or all in lower case, after hyphens too."""
    capital = F.regexp_replace(F.initcap(F.regexp_replace(text, "-", "-\u0001 ")), "-\u0001 ", "-")
    return F.when((text == F.upper(text)) | (text == F.lower(text)), capital).otherwise(text)


def typed_title(title: Column) -> Column:
    """A title typed by hand: cleaned, in usual case, with abbreviations in capitals; blank ones are NULL."""
    cleaned = _one_case(clean_title(title))
    for word in ABBREVIATIONS:
        cleaned = F.regexp_replace(cleaned, rf"(?i)(?<![\p{{L}}\p{{N}}_]){word}(?![\p{{L}}\p{{N}}_])", word)
    return F.nullif(cleaned, F.lit(""))


def typed_location(location: Column) -> Column:
    """A place typed by hand: one space after each comma, in usual case, with its region code in capitals; blank ones are NULL."""
    spaced = F.regexp_replace(_collapse(location), r" ?, ?", ", ")
    return F.nullif(clean_location(_one_case(spaced)), F.lit(""))


def excluded_title(title: Column, words: list[str] = EXCLUDED_TITLE_WORDS) -> Column:
    pattern = r"(?iu)(?<![\p{L}\p{N}_])(?:" + "|".join(words) + r")(?![\p{L}\p{N}_])"
    return F.coalesce(title.rlike(pattern), F.lit(False))


def normalize_titles_locations(store: DataFrame, excluded: list[str] = EXCLUDED_TITLE_WORDS) -> DataFrame:
    """(id, search_query, title, location) of kept postings, cleaned."""
    cleaned = store.select("id", "search_query", clean_title(F.col("title")).alias("title"), clean_location(F.col("location")).alias("location"))
    return cleaned.where(~excluded_title(F.col("title"), excluded))


def board_titles_locations(board: DataFrame, excluded: list[str] = EXCLUDED_TITLE_WORDS) -> DataFrame:
    """(id, title, location) of postings that employers typed themselves, so that equal ones read the same.

    Titles above entry level are left out, as in `normalize_titles_locations`.
    """
    cleaned = board.select("id", typed_title(F.col("title")).alias("title"), typed_location(F.col("location")).alias("location"))
    return cleaned.where(~excluded_title(F.col("title"), excluded))
