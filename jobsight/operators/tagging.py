"""Tagging: which vocabulary skills each posting's best text mentions.

Best text is full_description when not NULL (an empty string counts), else
the API snippet.  "Tagged" means "has a skill row": postings with text and no
skill row are the worklist, so a posting scanned before without a match is
scanned again, and one tagged from its snippet is not re-tagged after
enrichment.  Matching is map-only column work; the only shuffle is the
anti-join that finds untagged postings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.skills import folded, matched_skill_entries, matched_skills, skill_categories_sql, skill_list_sql
from jobsight.sources.tables import STORE_SQL
from jobsight.vocabulary import SKILLS


def best_descriptions(store: DataFrame, keep=()) -> DataFrame:
    """(id, text, *keep) for every posting with page text or a snippet."""
    text = F.coalesce(F.col("full_description"), F.col("description"))
    return store.select("id", text.alias("text"), *keep).where(F.col("text").isNotNull())


def unprocessed_postings(store: DataFrame, skills: DataFrame, keep=()) -> DataFrame:
    """(id, text, *keep) of postings with best text and no skill row."""
    tagged = skills.select(F.col("posting_id").alias("id")).where(F.col("id").isNotNull())
    return best_descriptions(store, keep).join(tagged, on="id", how="left_anti")


def _with_folded(texts: DataFrame) -> DataFrame:
    return texts.withColumn("_folded", folded(F.col("text")))


def extract_skills(texts: DataFrame, vocabulary=SKILLS) -> DataFrame:
    """(id, skills): matching canonical names in vocabulary order, [] when none."""
    return _with_folded(texts).select("id", matched_skills(F.col("text"), F.col("_folded"), vocabulary).alias("skills"))


def tag_texts(texts: DataFrame, vocabulary=SKILLS, keep=()) -> DataFrame:
    """(id, entries, *keep): array of (skill, category) structs per text."""
    return _with_folded(texts).select(
        "id", matched_skill_entries(F.col("text"), F.col("_folded"), vocabulary).alias("entries"), *keep
    )


def skill_rows_from(tagged: DataFrame, run_date: dt.date | Column, keep=()) -> DataFrame:
    """One (posting_id, skill, category, extracted_date, *keep) row per match.

    explode_outer plus a filter on the generated column: a plain explode lets
    the optimizer infer `size(entries) > 0` and push it below the repartition,
    which would run the whole matching twice.
    """
    exploded = tagged.select(F.col("id").alias("posting_id"), F.explode_outer("entries").alias("e"), *keep)
    return exploded.where(F.col("e").isNotNull()).select(
        "posting_id",
        F.col("e.skill").alias("skill"),
        F.col("e.category").alias("category"),
        F.lit(run_date).cast("date").alias("extracted_date"),
        *keep,
    )


def extract_run_stats_from(tagged: DataFrame) -> DataFrame:
    return tagged.agg(
        F.count(F.lit(1)).cast("long").alias("scanned"),
        F.coalesce(F.sum(F.size("entries")), F.lit(0)).cast("long").alias("skill_rows"),
        F.count_if(F.size("entries") > 0).cast("long").alias("tagged"),
    )


def tag_untagged(store: DataFrame, skills: DataFrame, run_date: dt.date, vocabulary=SKILLS) -> DataFrame:
    """Skill rows for postings that have text and no skill row yet."""
    return skill_rows_from(tag_texts(unprocessed_postings(store, skills), vocabulary), run_date)


def extract_run_stats(store: DataFrame, skills: DataFrame, vocabulary=SKILLS) -> DataFrame:
    return extract_run_stats_from(tag_texts(unprocessed_postings(store, skills), vocabulary))


def retag_all(store: DataFrame, run_date: dt.date, vocabulary=SKILLS) -> DataFrame:
    """Skill rows for every posting with best text, ignoring existing rows."""
    return skill_rows_from(tag_texts(best_descriptions(store), vocabulary), run_date)


# --- reference SQL (DuckDB), used by the tests to check the operators above ---


def texts_sql(source: str = "store") -> str:
    """CTEs texts (best text of `source`) and todo (those without a skill row)."""
    return f"""
texts AS (
    SELECT id, coalesce(full_description, description) AS text FROM {source}
    WHERE coalesce(full_description, description) IS NOT NULL
),
todo AS (
    SELECT * FROM texts t
    WHERE NOT EXISTS (SELECT 1 FROM stored_skills k WHERE k.posting_id = t.id)
)"""


def skill_rows_sql(source: str, run_date_sql: str) -> str:
    """Tail of a query: skill rows of the texts in CTE `source`, dated `run_date_sql`."""
    return f""",
{skill_categories_sql()},
tagged AS (SELECT id, {skill_list_sql('text')} AS skills FROM {source})
SELECT t.id AS posting_id, v.skill, v.category, {run_date_sql} AS extracted_date
FROM (SELECT id, unnest(skills) AS skill FROM tagged) t JOIN vocab v ON v.skill = t.skill
"""


BEST_DESCRIPTIONS_SQL = "WITH " + STORE_SQL + "," + texts_sql() + "\nSELECT id, text FROM texts"

UNPROCESSED_POSTINGS_SQL = "WITH " + STORE_SQL + "," + texts_sql() + "\nSELECT id, text FROM todo"

EXTRACT_SKILLS_SQL = "WITH " + STORE_SQL + "," + texts_sql() + f"\nSELECT id, {skill_list_sql('text')} AS skills FROM texts"

EXTRACT_RUN_STATS_SQL = "WITH " + STORE_SQL + "," + texts_sql() + f""",
tagged AS (SELECT id, {skill_list_sql('text')} AS skills FROM todo)
SELECT CAST(count(*) AS BIGINT) AS scanned,
       CAST(coalesce(sum(len(skills)), 0) AS BIGINT) AS skill_rows,
       CAST(count(*) FILTER (WHERE len(skills) > 0) AS BIGINT) AS tagged
FROM tagged
"""

# The run date of these jobs is the newest pull date in the store.
TAG_UNTAGGED_POSTINGS_SQL = "WITH " + STORE_SQL + "," + texts_sql() + skill_rows_sql(
    "todo", "(SELECT max(pulled_date) FROM store)"
)

RETAG_ALL_POSTINGS_SQL = "WITH " + STORE_SQL + "," + texts_sql() + skill_rows_sql(
    "texts", "(SELECT max(pulled_date) FROM store)"
)
