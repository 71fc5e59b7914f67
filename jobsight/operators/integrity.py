"""Checks of the store against its declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_skills(skills: DataFrame, posting_ids: DataFrame) -> DataFrame:
    """(id, posting_id, skill) of skill rows whose set posting_id matches no posting."""
    known = posting_ids.select(F.col("id").alias("posting_id"))
    return (
        skills.where(F.col("posting_id").isNotNull())
        .join(known, on="posting_id", how="left_anti")
        .select("id", "posting_id", "skill")
    )


def duplicate_skill_rows(skills: DataFrame) -> DataFrame:
    """(posting_id, skill, rows) for pairs stored more than once."""
    return (
        skills.where(F.col("posting_id").isNotNull())
        .groupBy("posting_id", "skill")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def store_integrity_violations(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """(check, value, n): duplicate ids, duplicate source ids and orphan skill rows.

    `postings` is every posting row of both layouts (id, source_id), not yet
    deduplicated.
    """
    dup_ids = (
        postings.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("duplicate_id").alias("check"), F.col("id").cast("string").alias("value"), "n")
    )
    dup_sources = (
        postings.where(F.col("source_id").isNotNull())
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("duplicate_source_id").alias("check"), F.col("source_id").alias("value"), "n")
    )
    orphans = (
        orphan_skills(skills, postings.select("id"))
        .groupBy("posting_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("orphan_skill").alias("check"), F.col("posting_id").cast("string").alias("value"), "n")
    )
    return dup_ids.unionByName(dup_sources).unionByName(orphans)


# --- reference SQL (DuckDB), used by the tests to check the operators above ---

_POSTING_IDS_SQL = "(SELECT id FROM stored_postings UNION ALL SELECT id FROM legacy_postings)"

ORPHAN_SKILLS_SQL = f"""
SELECT id, posting_id, skill FROM stored_skills
WHERE posting_id IS NOT NULL AND posting_id NOT IN {_POSTING_IDS_SQL}
"""

DUPLICATE_SKILL_ROWS_SQL = """
SELECT posting_id, skill, count(*) AS rows FROM stored_skills
WHERE posting_id IS NOT NULL GROUP BY posting_id, skill HAVING count(*) > 1
"""

STORE_INTEGRITY_VIOLATIONS_SQL = f"""
WITH postings AS (
    SELECT id, source_id FROM stored_postings UNION ALL SELECT id, source_id FROM legacy_postings
)
SELECT 'duplicate_id' AS "check", CAST(id AS VARCHAR) AS value, count(*) AS n
FROM postings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_source_id', source_id, count(*)
FROM postings WHERE source_id IS NOT NULL GROUP BY source_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan_skill', CAST(posting_id AS VARCHAR), count(*)
FROM stored_skills WHERE posting_id IS NOT NULL AND posting_id NOT IN (SELECT id FROM postings)
GROUP BY posting_id
"""
