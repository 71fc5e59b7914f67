"""What the job market pays, which skills it wants together, and how long postings last."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions.dates import iso_date_prefix
from jobsight.functions.text import WHITESPACE
from jobsight.operators.ingest import SIGHTINGS_SQL
from jobsight.operators.options import with_role_option
from jobsight.operators.reports import distinct_posting_skills, skills_with_postings
from jobsight.sources.tables import STORE_SQL


def employer_profiles(skills: DataFrame, store: DataFrame) -> DataFrame:
    """One row per employer: its usual name, postings, roles, active period and most wanted skill.

    Spellings that differ only in white space and case are one employer; postings
    without a company are left out. Equal counts go to the smaller name.
    """
    tidy = F.trim(F.regexp_replace("company", f"{WHITESPACE}+", " "))
    own = store.select("id", "search_query", "pulled_date", tidy.alias("name")).where("name <> ''").withColumn("employer", F.lower("name"))
    spelled = own.groupBy("employer", "name", "search_query").agg(
        F.count("*").alias("n"), F.min("pulled_date").alias("first_pull"), F.max("pulled_date").alias("last_pull")
    )
    spelled = spelled.groupBy("employer", "name").agg(
        F.sum("n").alias("n"), F.min("first_pull").alias("first_pull"), F.max("last_pull").alias("last_pull"), F.collect_list("search_query").alias("roles")
    )
    profiles = spelled.groupBy("employer").agg(
        F.min(F.struct(-F.col("n"), "name")).alias("usual"),
        F.sum("n").alias("postings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("roles")))).cast("long").alias("roles"),
        F.min("first_pull").alias("first_pull"),
        F.max("last_pull").alias("last_pull"),
    )
    wanted = skills.select(F.col("posting_id").alias("id"), "skill").distinct().join(own.select("id", "employer"), "id")
    wanted = wanted.groupBy("employer", "skill").agg(F.count("*").alias("n")).groupBy("employer").agg(F.min(F.struct(-F.col("n"), "skill")).alias("best"))
    return profiles.join(wanted, "employer", "left").select(
        "employer", "usual.name", "postings", "roles", "first_pull", "last_pull", F.col("best.skill").alias("top_skill")
    )


def salary_by_skill(skills: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct postings and median advertised salary bounds per role option and skill.

    Missing salaries are left out. The medians are exact; Spark keeps one count
    per distinct salary of a group, so memory follows the number of different
    salaries, not of postings.
    """
    pairs = distinct_posting_skills(skills_with_postings(skills, store)).select("posting_id", "skill")
    salary = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    paid = store.select(F.col("id").alias("posting_id"), "search_query", salary("salary_min"), salary("salary_max"))
    return with_role_option(pairs.join(paid, "posting_id")).groupBy("role_option", "skill").agg(
        F.count("*").alias("postings"), F.median("salary_min").alias("median_min"), F.median("salary_max").alias("median_max")
    )


def skills_wanted_together(skills: DataFrame, store: DataFrame) -> DataFrame:
    """For each ordered pair of skills: postings wanting both, that share of the first skill's, and the lift.

    Pairs are formed within a posting, whose skills the vocabulary bounds.
    """
    wanted = distinct_posting_skills(skills_with_postings(skills, store)).groupBy("posting_id")
    wanted = wanted.agg(F.collect_list("skill").alias("skills"))
    pairs = wanted.select(F.explode("skills").alias("skill"), "skills").select("skill", F.explode("skills").alias("other"))
    counts = pairs.groupBy("skill", "other").agg(F.count("*").alias("together"))
    single = counts.where("skill = other")
    total = wanted.select(F.count("*")).scalar()
    joined = counts.where("skill <> other").join(single.select("skill", F.col("together").alias("of_skill")), "skill")
    joined = joined.join(single.select("other", F.col("together").alias("of_other")), "other")
    share = F.col("together") / F.col("of_skill")
    return joined.select("skill", "other", "together", share.alias("share"), (share / (F.col("of_other") / total)).alias("lift"))


def posting_lifespans(stored: DataFrame, sights: DataFrame) -> DataFrame:
    """First and last pull of every posting, days since its posting date, and whether it is still open.

    ``stored`` and ``sights`` have ``source_id``, ``posted_date`` and
    ``pulled_date``. Results without an id are left out.
    """
    columns = ["source_id", iso_date_prefix(F.col("posted_date")).alias("posted_day"), "pulled_date"]
    records = stored.select(*columns).unionByName(sights.select(*columns)).where("source_id <> 'None'")
    spans = records.groupBy("source_id").agg(
        F.min("posted_day").alias("posted_day"), F.min("pulled_date").alias("first_pull"), F.max("pulled_date").alias("last_pull")
    )
    newest = records.select(F.max("pulled_date")).scalar()
    return spans.where("last_pull IS NOT NULL").select(
        "*", F.datediff("last_pull", "posted_day").alias("days"), (F.col("last_pull") == newest).alias("open")
    )


SALARY_BY_SKILL_SQL = "WITH " + STORE_SQL + """,
pairs AS (SELECT DISTINCT posting_id, skill FROM stored_skills),
paid AS (
    SELECT p.skill, s.search_query, CASE WHEN NOT isnan(s.salary_min) THEN s.salary_min END AS low,
           CASE WHEN NOT isnan(s.salary_max) THEN s.salary_max END AS high
    FROM pairs p JOIN store s ON s.id = p.posting_id
),
optioned AS (
    SELECT 'All roles' AS role_option, * FROM paid
    UNION ALL SELECT search_query, * FROM paid WHERE search_query IS NOT NULL
)
SELECT role_option, skill, count(*) AS postings, median(low) AS median_min, median(high) AS median_max
FROM optioned GROUP BY role_option, skill
"""

SKILLS_WANTED_TOGETHER_SQL = "WITH " + STORE_SQL + """,
wants AS (SELECT DISTINCT posting_id, skill FROM stored_skills WHERE posting_id IN (SELECT id FROM store)),
single AS (SELECT skill, count(*) AS n FROM wants GROUP BY skill),
pairs AS (
    SELECT a.skill, b.skill AS other, count(*) AS together
    FROM wants a JOIN wants b ON a.posting_id = b.posting_id AND a.skill <> b.skill GROUP BY a.skill, b.skill
)
SELECT p.skill, p.other, p.together, p.together / s.n AS share,
       p.together / s.n / (o.n / (SELECT count(DISTINCT posting_id) FROM wants)) AS lift
FROM pairs p JOIN single s ON s.skill = p.skill JOIN single o ON o.skill = p.other
"""

POSTING_LIFESPANS_SQL = "WITH " + SIGHTINGS_SQL.lstrip(", \n") + """,
records AS (
    SELECT source_id, posted_date, pulled_date FROM stored_postings
    UNION ALL SELECT source_id, posted_date, CASE WHEN regexp_full_match(pulled_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(pulled_date, '%Y-%m-%d') AS DATE) END FROM legacy_postings
    UNION ALL SELECT source_id, posted_date, pulled_date FROM sightings
),
dated AS (
    SELECT source_id, pulled_date, CASE WHEN regexp_full_match(left(posted_date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(left(posted_date, 10), '%Y-%m-%d') AS DATE) END AS day
    FROM records WHERE source_id <> 'None'
),
spans AS (
    SELECT source_id, min(day) AS posted_day, min(pulled_date) AS first_pull, max(pulled_date) AS last_pull
    FROM dated GROUP BY source_id HAVING max(pulled_date) IS NOT NULL
)
SELECT *, CAST(last_pull - posted_day AS INTEGER) AS days, last_pull = (SELECT max(last_pull) FROM spans) AS open FROM spans
"""

EMPLOYER_PROFILES_SQL = "WITH " + STORE_SQL + f""",
own AS (
    SELECT id, search_query, pulled_date, name, lower(name) AS employer
    FROM (SELECT *, trim(regexp_replace(company, '{WHITESPACE}+', ' ', 'g')) AS name FROM store) WHERE name <> ''
),
names AS (
    SELECT employer, name, count(*) AS n FROM own GROUP BY employer, name
    QUALIFY row_number() OVER (PARTITION BY employer ORDER BY count(*) DESC, name) = 1
),
wanted AS (
    SELECT o.employer, k.skill FROM own o JOIN stored_skills k ON k.posting_id = o.id GROUP BY o.employer, k.skill
    QUALIFY row_number() OVER (PARTITION BY o.employer ORDER BY count(DISTINCT o.id) DESC, k.skill) = 1
)
SELECT o.employer, any_value(n.name) AS name, count(*) AS postings, count(DISTINCT o.search_query) AS roles,
       min(o.pulled_date) AS first_pull, max(o.pulled_date) AS last_pull, any_value(w.skill) AS top_skill
FROM own o JOIN names n ON n.employer = o.employer LEFT JOIN wanted w ON w.employer = o.employer GROUP BY o.employer
"""
