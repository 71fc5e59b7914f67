"""Skill and posting reports over the store and the skill table.

Two counting conventions coexist on purpose: the console reports count skill
rows (a repeated (posting, skill) row counts twice), the dashboard reports
count distinct postings.  Ties at every cut-off are broken by name ascending
in code-point order.  All per-group top-k cuts run on aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.dates import display_date, iso_date_prefix
from jobsight.functions.labels import role_label
from jobsight.operators.options import ALL_ROLES, option_names, role_options, with_role_option
from jobsight.sources.tables import OPTIONS_SQL, SKILL_POSTINGS_SQL, STORE_SQL

NO_SKILL = "—"  # em dash shown when an option has no skill rows
TOP_SKILLS_OVERALL = 20
TOP_SKILLS_PER_ROLE = 5
TOP_SKILLS_PER_CATEGORY = 3
HEATMAP_SKILLS = 25
TOP_COMPANIES = 10
BAR_CHART_SIZES = (10, 15, 20, 25, 30)
DEFAULT_BAR_CHART_SIZE = 20


def ranked(df: DataFrame, partition: list[str], order: list, limit: int, name: str = "rank") -> DataFrame:
    """Keep the first `limit` rows per partition, numbered from 1."""
    window = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(window).cast("int")).where(F.col(name) <= limit)


# --- shared inputs -----------------------------------------------------------


def skills_with_postings(skills: DataFrame, store: DataFrame) -> DataFrame:
    """Skill rows with their posting's role and pull date; orphans drop out."""
    postings = store.select(F.col("id").alias("posting_id"), "search_query", "pulled_date")
    return skills.join(postings, on="posting_id", how="inner").select(
        "id", "posting_id", "skill", "category", "search_query", "pulled_date"
    )


def distinct_posting_skills(joined: DataFrame, extra: list[str] = ()) -> DataFrame:
    """One row per (posting, skill[, extra]) so plain counts are distinct postings."""
    return joined.dropDuplicates(["posting_id", "skill", *extra])


# --- row-count reports -------------------------------------------------------


def count_postings(store: DataFrame) -> DataFrame:
    return store.agg(F.count(F.lit(1)).alias("postings"))


def role_skill_counts(skills: DataFrame, store: DataFrame) -> DataFrame:
    return skills_with_postings(skills, store).groupBy("search_query", "skill").agg(F.count(F.lit(1)).alias("postings"))


def category_skill_counts(skills: DataFrame) -> DataFrame:
    return skills.groupBy("category", "skill").agg(F.count(F.lit(1)).alias("postings"))


def top_skills(skills: DataFrame, k: int = TOP_SKILLS_OVERALL) -> DataFrame:
    counts = skills.groupBy("skill").agg(F.min("category").alias("category"), F.count(F.lit(1)).alias("postings"))
    return ranked(counts, [], [F.desc("postings"), "skill"], k).select("rank", "skill", "category", "postings")


def top_skills_per_role(skills: DataFrame, store: DataFrame, k: int = TOP_SKILLS_PER_ROLE) -> DataFrame:
    counts = role_skill_counts(skills, store).where(F.col("search_query").isNotNull())
    return ranked(counts, ["search_query"], [F.desc("postings"), "skill"], k).select(
        "search_query", "rank", "skill", "postings"
    )


def top_skills_per_category(skills: DataFrame, k: int = TOP_SKILLS_PER_CATEGORY) -> DataFrame:
    return ranked(category_skill_counts(skills), ["category"], [F.desc("postings"), "skill"], k).select(
        "category", "rank", "skill", "postings"
    )


def skills_console_report(skills: DataFrame, store: DataFrame) -> DataFrame:
    """Top 20 overall, top 5 per role and top 3 per category, as one table."""
    overall = top_skills(skills).select(
        F.lit("overall").alias("section"), F.lit(None).cast("string").alias("grp"), "rank", "skill", "category", "postings"
    )
    by_role = top_skills_per_role(skills, store).select(
        F.lit("role").alias("section"),
        F.col("search_query").alias("grp"),
        "rank",
        "skill",
        F.lit(None).cast("string").alias("category"),
        "postings",
    )
    by_category = top_skills_per_category(skills).select(
        F.lit("category").alias("section"), F.col("category").alias("grp"), "rank", "skill", "category", "postings"
    )
    return overall.unionByName(by_role).unionByName(by_category)


# --- header and labels -------------------------------------------------------


def dataset_summary(store: DataFrame) -> DataFrame:
    summary = store.agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("search_query").alias("roles"),
        F.max("pulled_date").alias("last_pull"),
    )
    return summary.select("postings", "roles", "last_pull", display_date(F.col("last_pull")).alias("last_pull_text"))


def role_labels(store: DataFrame) -> DataFrame:
    roles = store.where(F.col("search_query").isNotNull()).select(F.col("search_query").alias("role")).distinct()
    return roles.select("role", role_label(F.col("role")).alias("label"))


# --- distinct-posting reports per role option ---------------------------------


def shared_skill_counts(skills: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct postings per role and skill, per role, skill and category, and per role and category.

    One join of skills and postings answers for all reports on both.  `level` names
    the columns that a row counts by; the others are NULL.
    """
    levels = [("skill",), ("skill", "category"), ("category",)]
    column = lambda name, level: (F.col(name) if name in level else F.lit(None).cast("string")).alias(name)
    entries = [F.struct(F.lit("+".join(level)).alias("level"), column("skill", level), column("category", level)) for level in levels]
    rows = skills_with_postings(skills, store).select("posting_id", "search_query", F.explode(F.array(*entries)).alias("e"))
    rows = rows.select("posting_id", "search_query", "e.*").distinct()
    return rows.groupBy("level", "search_query", "skill", "category").agg(F.count(F.lit(1)).alias("postings"))


def option_skill_postings(skills: DataFrame, store: DataFrame, by: list[str] = ("skill",), counts: DataFrame | None = None) -> DataFrame:
    """Distinct postings per (role_option, *by) among joined skill rows; `counts` are `shared_skill_counts`, if made already."""
    by = list(by)
    if counts is not None:
        # A posting has one role, so the roles add up to all postings.
        own = with_role_option(counts.where(F.col("level") == "+".join(by)))
        return own.groupBy("role_option", *by).agg(F.sum("postings").alias("postings"))
    pairs = skills_with_postings(skills, store).select("posting_id", "search_query", *by).dropDuplicates(["posting_id", *by])
    return with_role_option(pairs).groupBy("role_option", *by).agg(F.count(F.lit(1)).alias("postings"))


def top_skill(skills: DataFrame, store: DataFrame) -> DataFrame:
    """The skill with most distinct postings per option ('—' and NULL when none)."""
    counts = option_skill_postings(skills, store)
    best = counts.groupBy("role_option").agg(F.min(F.struct((-F.col("postings")).alias("neg_postings"), F.col("skill").alias("skill"))).alias("best"))
    return option_names(store).join(best, on="role_option", how="left").select(
        "role_option",
        F.coalesce(F.col("best.skill"), F.lit(NO_SKILL)).alias("skill"),
        (-F.col("best.neg_postings")).alias("postings"),
    )


def kpi_summary(skills: DataFrame, store: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    # Postings per (option, company), then per option: the sum is the option's
    # postings and the non-NULL groups are its distinct companies.
    optioned = with_role_option(store.select("search_query", "company"))
    per_company = optioned.groupBy("role_option", "company").agg(F.count(F.lit(1)).alias("n"))
    # Every option has postings, but for 'All roles' of an empty store.
    none = store.sparkSession.createDataFrame([(ALL_ROLES, None, 0)], "role_option string, company string, n long")
    totals = per_company.unionByName(none).groupBy("role_option").agg(
        F.sum("n").alias("total_postings"), F.count("company").alias("unique_companies")
    )
    counts = option_skill_postings(skills, store, counts=counts)
    skill_side = counts.groupBy("role_option").agg(
        F.count(F.lit(1)).alias("skills_tracked"),
        F.min(F.struct((-F.col("postings")).alias("neg_postings"), F.col("skill").alias("skill"))).alias("best"),
    )
    return totals.join(skill_side, "role_option", "left").select(
        "role_option",
        "total_postings",
        "unique_companies",
        F.coalesce(F.col("skills_tracked"), F.lit(0)).cast("long").alias("skills_tracked"),
        F.coalesce(F.col("best.skill"), F.lit(NO_SKILL)).alias("top_skill"),
    )


def top_skills_for_role(skills: DataFrame, store: DataFrame, n: int = DEFAULT_BAR_CHART_SIZE, counts: DataFrame | None = None) -> DataFrame:
    if n not in BAR_CHART_SIZES:
        raise ValueError(f"n must be one of {BAR_CHART_SIZES}")
    counts = option_skill_postings(skills, store, by=["skill", "category"], counts=counts)
    return ranked(counts, ["role_option"], [F.desc("postings"), "skill", "category"], n).select(
        "role_option", "rank", "skill", "category", "postings"
    )


def category_breakdown(skills: DataFrame, store: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    counts = option_skill_postings(skills, store, by=["category"], counts=counts)
    total = F.sum("postings").over(Window.partitionBy("role_option"))
    return counts.select("role_option", "category", "postings", (F.col("postings") / total).alias("share"))


def top_companies(store: DataFrame, k: int = TOP_COMPANIES) -> DataFrame:
    optioned = with_role_option(store.where(F.col("company").isNotNull()).select("search_query", "company"))
    counts = optioned.groupBy("role_option", "company").agg(F.count(F.lit(1)).alias("postings"))
    return ranked(counts, ["role_option"], [F.desc("postings"), "company"], k).select(
        "role_option", "rank", "company", "postings"
    )


# --- heatmap ------------------------------------------------------------------


def skill_distinct_postings(skills: DataFrame, store: DataFrame) -> DataFrame:
    pairs = skills_with_postings(skills, store).select("posting_id", "skill").distinct()
    return pairs.groupBy("skill").agg(F.count(F.lit(1)).alias("postings"))


def top_skill_names(skills: DataFrame, store: DataFrame, k: int = HEATMAP_SKILLS) -> DataFrame:
    return ranked(skill_distinct_postings(skills, store), [], [F.desc("postings"), "skill"], k).select(
        "rank", "skill", "postings"
    )


def role_skill_heatmap(skills: DataFrame, store: DataFrame, k: int = HEATMAP_SKILLS, counts: DataFrame | None = None) -> DataFrame:
    """Distinct postings per (role, top skill), zero-filled, in long form.

    Skills meet postings once.  Each skill's counts by role then become a map, the k
    skills with the most postings stay, and their maps are read out over all roles.
    """
    if counts is None:
        pairs = skills_with_postings(skills, store).select("posting_id", "search_query", "skill").distinct()
        counts = pairs.groupBy("search_query", "skill").agg(F.count(F.lit(1)).alias("postings"))
    else:
        counts = counts.where(F.col("level") == "skill")
    cell = F.when(F.col("search_query").isNotNull(), F.struct("search_query", "postings"))
    per_skill = counts.groupBy("skill").agg(F.sum("postings").alias("total"), F.map_from_entries(F.collect_list(cell)).alias("cells"))
    top = ranked(per_skill, [], [F.desc("total"), "skill"], k)
    roles = F.array_distinct(F.flatten(F.collect_list(F.map_keys("cells"))))
    table = top.agg(roles.alias("roles"), F.collect_list(F.struct("skill", "cells")).alias("skills"))
    cells = table.select(F.explode("roles").alias("role"), "skills").select("role", F.explode("skills").alias("s"))
    postings = F.coalesce(F.col("s.cells")[F.col("role")], F.lit(0).cast("long"))
    return cells.select("role", role_label(F.col("role")).alias("label"), "s.skill", postings.alias("postings"))


def role_skill_heatmap_wide(skills: DataFrame, store: DataFrame, k: int = HEATMAP_SKILLS) -> DataFrame:
    """The heatmap as a matrix: label and role, then one column per top skill in name order.

    Pivoting needs the column names up front; they are the k top skill names,
    a bounded list, so collecting them is safe.
    """
    long = role_skill_heatmap(skills, store, k)
    names = sorted(r.skill for r in top_skill_names(skills, store, k).select("skill").collect())
    wide = long.groupBy("label", "role").pivot("skill", names).agg(F.first("postings"))
    return wide.fillna(0, subset=names) if names else wide


# --- trends --------------------------------------------------------------------


def postings_per_pull(store: DataFrame) -> DataFrame:
    dated = store.where(F.col("pulled_date").isNotNull() & F.col("search_query").isNotNull()).select(
        "pulled_date", "search_query"
    )
    return with_role_option(dated).groupBy("role_option", "pulled_date", "search_query").agg(
        F.count(F.lit(1)).alias("postings")
    )


def cumulative_postings(store: DataFrame) -> DataFrame:
    per_pull = postings_per_pull(store)
    running = Window.partitionBy("role_option", "search_query").orderBy("pulled_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_pull.select("role_option", "pulled_date", "search_query", F.sum("postings").over(running).alias("postings"))


def trend_available(store: DataFrame) -> DataFrame:
    dates = postings_per_pull(store).groupBy("role_option").agg(F.count_distinct("pulled_date").alias("dates"))
    return option_names(store).join(dates, "role_option", "left").select(
        "role_option", (F.coalesce(F.col("dates"), F.lit(0)) > 1).alias("available")
    )


def weekly_skill_demand(skills: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct postings per (pull week, skill), zero-filled over weeks x skills.

    Skills are a bounded list (the vocabulary's names) read as a scalar
    subquery; each week's counts are a map read out over it, so no cross join.
    """
    joined = skills_with_postings(skills, store)
    names = joined.select(F.array_sort(F.collect_set("skill"))).scalar()
    pairs = joined.where(F.col("pulled_date").isNotNull()).select("posting_id", "skill", "pulled_date").distinct()
    counts = pairs.groupBy("pulled_date", "skill").agg(F.count(F.lit(1)).alias("postings"))
    per_week = counts.groupBy("pulled_date").agg(
        F.map_from_entries(F.collect_list(F.struct("skill", "postings"))).alias("cells")
    ).withColumn("names", names)
    cells = per_week.select(
        "pulled_date",
        F.explode(
            F.transform(
                F.col("names"),
                lambda s: F.struct(s.alias("skill"), F.coalesce(F.col("cells")[s], F.lit(0).cast("long")).alias("postings")),
            )
        ).alias("cell"),
    )
    return cells.select("pulled_date", "cell.skill", "cell.postings")


def rising_skills(skills: DataFrame, store: DataFrame) -> DataFrame:
    weekly = weekly_skill_demand(skills, store)
    previous = F.lag("postings").over(Window.partitionBy("skill").orderBy("pulled_date"))
    return (
        weekly.withColumn("previous", previous)
        .where(F.col("previous").isNotNull())
        .select("pulled_date", "skill", "postings", "previous", (F.col("postings") - F.col("previous")).alias("change"))
    )


def location_concentration(store: DataFrame) -> DataFrame:
    """Postings per location and their share of postings with a location.

    The total is a scalar subquery, so the share needs no window over every
    location (which would put them all in one task).
    """
    located = store.where(F.col("location").isNotNull())
    counts = located.groupBy("location").agg(F.count(F.lit(1)).alias("postings"))
    total = located.select(F.count(F.lit(1))).scalar()
    return counts.select("location", "postings", (F.col("postings") / total).alias("share"))


def time_on_market(store: DataFrame) -> DataFrame:
    posted = iso_date_prefix(F.col("posted_date"))
    return (
        store.select("id", "search_query", "pulled_date", posted.alias("posted_day"))
        .where(F.col("posted_day").isNotNull() & F.col("pulled_date").isNotNull())
        .select("id", "search_query", F.datediff("pulled_date", "posted_day").cast("int").alias("days"))
    )


# --- exports and approximations -------------------------------------------------


def posting_skill_lists(skills: DataFrame, store: DataFrame) -> DataFrame:
    """One row per posting with its distinct skill names in code-point order."""
    lists = (
        skills.where(F.col("posting_id").isNotNull())
        .groupBy("posting_id")
        .agg(F.array_sort(F.collect_set("skill")).alias("skills"))
    )
    postings = store.select("id", "search_query")
    return postings.join(lists, postings["id"] == lists["posting_id"], "left").select(
        "id", "search_query", F.coalesce(F.col("skills"), F.array().cast("array<string>")).alias("skills")
    )


def approx_distinct_companies(store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct companies per option (within a few rsd)."""
    optioned = with_role_option(store.select("search_query", "company"))
    estimates = optioned.groupBy("role_option").agg(F.approx_count_distinct("company", rsd).alias("n"))
    return option_names(store).join(estimates, "role_option", "left").select(
        "role_option", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("unique_companies")
    )


def approx_role_skill_postings(skills: DataFrame, store: DataFrame, rsd: float = 0.01) -> DataFrame:
    joined = skills_with_postings(skills, store).where(F.col("search_query").isNotNull())
    return joined.groupBy("search_query", "skill").agg(
        F.approx_count_distinct("posting_id", rsd).cast("double").alias("postings")
    )



# --- reference SQL (DuckDB), used by the tests to check the reports above ---

_STORE = "WITH " + STORE_SQL
_JOINED = _STORE + "," + SKILL_POSTINGS_SQL
# Rows of `source` expanded to their role options.
_OPTIONED = """
{name} AS (
    SELECT 'All roles' AS role_option, * FROM {source}
    UNION ALL
    SELECT search_query AS role_option, * FROM {source} WHERE search_query IS NOT NULL
)"""

COUNT_POSTINGS_SQL = _STORE + "\nSELECT CAST(count(*) AS BIGINT) AS postings FROM store"

SKILLS_WITH_POSTINGS_SQL = _JOINED + "\nSELECT * FROM joined"

ROLE_SKILL_COUNTS_SQL = _JOINED + """
SELECT search_query, skill, count(*) AS postings FROM joined GROUP BY search_query, skill
"""

CATEGORY_SKILL_COUNTS_SQL = "SELECT category, skill, count(*) AS postings FROM stored_skills GROUP BY category, skill"

TOP_SKILLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, skill) AS INTEGER) AS rank,
       skill, min(category) AS category, count(*) AS postings
FROM stored_skills GROUP BY skill
QUALIFY rank <= 20
"""

TOP_SKILLS_PER_ROLE_SQL = _JOINED + """
SELECT search_query, CAST(row_number() OVER (PARTITION BY search_query ORDER BY count(*) DESC, skill) AS INTEGER) AS rank,
       skill, count(*) AS postings
FROM joined WHERE search_query IS NOT NULL GROUP BY search_query, skill
QUALIFY rank <= 5
"""

TOP_SKILLS_PER_CATEGORY_SQL = """
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, skill) AS INTEGER) AS rank,
       skill, count(*) AS postings
FROM stored_skills GROUP BY category, skill
QUALIFY rank <= 3
"""

SKILLS_CONSOLE_REPORT_SQL = _JOINED + """,
overall AS (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, skill) AS INTEGER) AS rank,
           skill, min(category) AS category, count(*) AS postings
    FROM stored_skills GROUP BY skill QUALIFY rank <= 20
),
by_role AS (
    SELECT search_query, CAST(row_number() OVER (PARTITION BY search_query ORDER BY count(*) DESC, skill) AS INTEGER) AS rank,
           skill, count(*) AS postings
    FROM joined WHERE search_query IS NOT NULL GROUP BY search_query, skill QUALIFY rank <= 5
),
by_category AS (
    SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, skill) AS INTEGER) AS rank,
           skill, count(*) AS postings
    FROM stored_skills GROUP BY category, skill QUALIFY rank <= 3
)
SELECT 'overall' AS section, CAST(NULL AS VARCHAR) AS grp, rank, skill, category, postings FROM overall
UNION ALL SELECT 'role', search_query, rank, skill, CAST(NULL AS VARCHAR), postings FROM by_role
UNION ALL SELECT 'category', category, rank, skill, category, postings FROM by_category
"""

ROLE_OPTIONS_SQL = _STORE + """
SELECT 0 AS position, 'All roles' AS role
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY role) AS INTEGER), role
FROM (SELECT DISTINCT search_query AS role FROM store WHERE search_query IS NOT NULL)
"""

DATASET_SUMMARY_SQL = _STORE + """
SELECT CAST(count(*) AS BIGINT) AS postings, CAST(count(DISTINCT search_query) AS BIGINT) AS roles,
       max(pulled_date) AS last_pull, strftime(max(pulled_date), '%b %d, %Y') AS last_pull_text
FROM store
"""

# Title case: capitalise the first letter of each run of letters.
_LABEL_SQL = (
    "array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(regexp_replace({role}, "
    "'(?i)entry level|junior', '', 'g'), '^[\\t-\\r\\x1c-\\x20\\x85\\p{{Z}}]+|[\\t-\\r\\x1c-\\x20\\x85\\p{{Z}}]+$', '', 'g')), "
    "'(\\pL+|\\PL+)'), lambda p: upper(p[1]) || p[2:]), '')"
)

ROLE_LABELS_SQL = _STORE + f"""
SELECT role, {_LABEL_SQL.format(role='role')} AS label
FROM (SELECT DISTINCT search_query AS role FROM store WHERE search_query IS NOT NULL)
"""

_OPTION_SKILLS = _JOINED + "," + OPTIONS_SQL + "," + _OPTIONED.format(name="opt_joined", source="joined") + """,
skill_counts AS (
    SELECT role_option, skill, count(DISTINCT posting_id) AS postings FROM opt_joined GROUP BY role_option, skill
),
best AS (
    SELECT role_option, skill, postings FROM skill_counts
    QUALIFY row_number() OVER (PARTITION BY role_option ORDER BY postings DESC, skill) = 1
)"""

TOP_SKILL_SQL = _OPTION_SKILLS + """
SELECT o.role_option, coalesce(b.skill, '—') AS skill, b.postings
FROM options o LEFT JOIN best b ON b.role_option = o.role_option
"""

KPI_SUMMARY_SQL = _OPTION_SKILLS + "," + _OPTIONED.format(name="opt_store", source="store") + """,
posts AS (
    SELECT role_option, count(*) AS total_postings, count(DISTINCT company) AS unique_companies
    FROM opt_store GROUP BY role_option
),
tracked AS (SELECT role_option, count(*) AS skills_tracked FROM skill_counts GROUP BY role_option)
SELECT o.role_option,
       CAST(coalesce(p.total_postings, 0) AS BIGINT) AS total_postings,
       CAST(coalesce(p.unique_companies, 0) AS BIGINT) AS unique_companies,
       CAST(coalesce(t.skills_tracked, 0) AS BIGINT) AS skills_tracked,
       coalesce(b.skill, '—') AS top_skill
FROM options o
LEFT JOIN posts p ON p.role_option = o.role_option
LEFT JOIN tracked t ON t.role_option = o.role_option
LEFT JOIN best b ON b.role_option = o.role_option
"""

TOP_SKILLS_FOR_ROLE_SQL = _JOINED + "," + _OPTIONED.format(name="opt_joined", source="joined") + """
SELECT role_option,
       CAST(row_number() OVER (PARTITION BY role_option ORDER BY count(DISTINCT posting_id) DESC, skill, category) AS INTEGER)
           AS rank,
       skill, category, count(DISTINCT posting_id) AS postings
FROM opt_joined GROUP BY role_option, skill, category
QUALIFY rank <= 20
"""

_TOP_NAMES = """,
top_names AS (
    SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT posting_id) DESC, skill) AS INTEGER) AS rank,
           skill, count(DISTINCT posting_id) AS postings
    FROM joined GROUP BY skill QUALIFY rank <= 25
)"""

TOP_SKILL_NAMES_SQL = _JOINED + _TOP_NAMES + "\nSELECT rank, skill, postings FROM top_names"

ROLE_SKILL_HEATMAP_SQL = _JOINED + _TOP_NAMES + f""",
roles AS (
    SELECT DISTINCT j.search_query AS role FROM joined j JOIN top_names t ON t.skill = j.skill
    WHERE j.search_query IS NOT NULL
),
cells AS (
    SELECT j.search_query AS role, j.skill, count(DISTINCT j.posting_id) AS postings
    FROM joined j JOIN top_names t ON t.skill = j.skill
    WHERE j.search_query IS NOT NULL GROUP BY j.search_query, j.skill
)
SELECT r.role, {_LABEL_SQL.format(role='r.role')} AS label, t.skill, CAST(coalesce(c.postings, 0) AS BIGINT) AS postings
FROM roles r CROSS JOIN top_names t
LEFT JOIN cells c ON c.role = r.role AND c.skill = t.skill
"""

CATEGORY_BREAKDOWN_SQL = _JOINED + "," + _OPTIONED.format(name="opt_joined", source="joined") + """,
counts AS (
    SELECT role_option, category, count(DISTINCT posting_id) AS postings FROM opt_joined GROUP BY role_option, category
)
SELECT role_option, category, postings, postings / sum(postings) OVER (PARTITION BY role_option) AS share
FROM counts
"""

TOP_COMPANIES_SQL = _STORE + "," + _OPTIONED.format(name="opt_store", source="store") + """
SELECT role_option,
       CAST(row_number() OVER (PARTITION BY role_option ORDER BY count(*) DESC, company) AS INTEGER) AS rank,
       company, count(*) AS postings
FROM opt_store WHERE company IS NOT NULL GROUP BY role_option, company
QUALIFY rank <= 10
"""

_PER_PULL = _STORE + "," + _OPTIONED.format(name="opt_store", source="store") + """,
per_pull AS (
    SELECT role_option, pulled_date, search_query, count(*) AS postings FROM opt_store
    WHERE pulled_date IS NOT NULL AND search_query IS NOT NULL
    GROUP BY role_option, pulled_date, search_query
)"""

POSTINGS_PER_PULL_SQL = _PER_PULL + "\nSELECT * FROM per_pull"

CUMULATIVE_POSTINGS_SQL = _PER_PULL + """
SELECT role_option, pulled_date, search_query,
       CAST(sum(postings) OVER (PARTITION BY role_option, search_query ORDER BY pulled_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS postings
FROM per_pull
"""

TREND_AVAILABLE_SQL = _PER_PULL + "," + OPTIONS_SQL + """
SELECT o.role_option, coalesce((SELECT count(DISTINCT pulled_date) FROM per_pull p WHERE p.role_option = o.role_option), 0) > 1
    AS available
FROM options o
"""

_WEEKLY = _JOINED + """,
weeks AS (SELECT DISTINCT pulled_date FROM joined WHERE pulled_date IS NOT NULL),
skills AS (SELECT DISTINCT skill FROM joined),
cells AS (
    SELECT pulled_date, skill, count(DISTINCT posting_id) AS postings FROM joined
    WHERE pulled_date IS NOT NULL GROUP BY pulled_date, skill
),
weekly AS (
    SELECT w.pulled_date, s.skill, CAST(coalesce(c.postings, 0) AS BIGINT) AS postings
    FROM weeks w CROSS JOIN skills s LEFT JOIN cells c ON c.pulled_date = w.pulled_date AND c.skill = s.skill
)"""

WEEKLY_SKILL_DEMAND_SQL = _WEEKLY + "\nSELECT * FROM weekly"

RISING_SKILLS_SQL = _WEEKLY + """
SELECT pulled_date, skill, postings, previous, postings - previous AS change
FROM (SELECT *, lag(postings) OVER (PARTITION BY skill ORDER BY pulled_date) AS previous FROM weekly)
WHERE previous IS NOT NULL
"""

LOCATION_CONCENTRATION_SQL = _STORE + """
SELECT location, count(*) AS postings, count(*) / sum(count(*)) OVER () AS share
FROM store WHERE location IS NOT NULL GROUP BY location
"""

TIME_ON_MARKET_SQL = _STORE + """
SELECT id, search_query, CAST(pulled_date - posted_day AS INTEGER) AS days
FROM (
    SELECT id, search_query, pulled_date,
           CASE WHEN regexp_full_match(substring(posted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substring(posted_date, 1, 10), '%Y-%m-%d') AS DATE) END AS posted_day
    FROM store
)
WHERE posted_day IS NOT NULL AND pulled_date IS NOT NULL
"""

POSTING_SKILL_LISTS_SQL = _STORE + """
SELECT s.id, s.search_query, coalesce(l.skills, []) AS skills
FROM store s LEFT JOIN (
    SELECT posting_id, list_sort(list_distinct(list(skill))) AS skills FROM stored_skills
    WHERE posting_id IS NOT NULL GROUP BY posting_id
) l ON l.posting_id = s.id
"""
