"""All dashboard panels for every role option in one long table.

One row per panel entry: panel, role_option (NULL for the header; the role
for heatmap cells), rank (for ranked panels), item (what the entry is about),
detail (a secondary label), value and share.  Refreshing every option at once
lets a dashboard serve any selection from one small precomputed table.  Skills
meet postings once; the panels on both share the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.config import written
from jobsight.operators import reports

PANEL_COLUMNS = ["panel", "role_option", "rank", "item", "detail", "value", "share"]


def _panel(df: DataFrame, panel: str, role_option=None, rank=None, item=None, detail=None, value=None, share=None) -> DataFrame:
    def col(c, kind):
        if isinstance(c, str):
            return F.col(c).cast(kind)
        return (c if c is not None and not isinstance(c, (int, float)) else F.lit(c)).cast(kind)

    return df.select(
        F.lit(panel).alias("panel"),
        col(role_option, "string").alias("role_option"),
        col(rank, "int").alias("rank"),
        col(item, "string").alias("item"),
        col(detail, "string").alias("detail"),
        col(value, "double").alias("value"),
        col(share, "double").alias("share"),
    )


def dashboard_panels(skills: DataFrame, store: DataFrame, top_n: int = reports.DEFAULT_BAR_CHART_SIZE) -> DataFrame:
    summary = reports.dataset_summary(store)
    header = (
        _panel(summary.withColumn("item", F.lit("postings")), "header", item="item", value="postings")
        .unionByName(_panel(summary.withColumn("item", F.lit("roles")), "header", item="item", value="roles"))
        .unionByName(_panel(summary.withColumn("item", F.lit("last_pull")), "header", item="item", detail="last_pull_text"))
    )
    counts = written(reports.shared_skill_counts(skills, store), "skill-counts")
    kpi = reports.kpi_summary(skills, store, counts)
    kpis = None
    for metric in ("total_postings", "unique_companies", "skills_tracked"):
        part = _panel(kpi.withColumn("item", F.lit(metric)), "kpi", role_option="role_option", item="item", value=metric)
        kpis = part if kpis is None else kpis.unionByName(part)
    kpis = kpis.unionByName(
        _panel(kpi.withColumn("item", F.lit("top_skill")), "kpi", role_option="role_option", item="item", detail="top_skill")
    )
    bars = _panel(
        reports.top_skills_for_role(skills, store, top_n, counts),
        "top_skills",
        role_option="role_option",
        rank="rank",
        item="skill",
        detail="category",
        value="postings",
    )
    heatmap = _panel(
        reports.role_skill_heatmap(skills, store, counts=counts), "heatmap", role_option="role", item="skill", detail="label", value="postings"
    )
    categories = _panel(
        reports.category_breakdown(skills, store, counts), "categories", role_option="role_option", item="category", value="postings", share="share"
    )
    companies = _panel(
        reports.top_companies(store), "companies", role_option="role_option", rank="rank", item="company", value="postings"
    )
    trend = _panel(
        reports.cumulative_postings(store).withColumn("day", F.col("pulled_date").cast("string")),
        "trend",
        role_option="role_option",
        item="search_query",
        detail="day",
        value="postings",
    )
    available = _panel(
        reports.trend_available(store).withColumn("item", F.lit("trend_available")),
        "trend_available",
        role_option="role_option",
        item="item",
        value=F.col("available").cast("int"),
    )
    return header.unionByName(kpis).unionByName(bars).unionByName(heatmap).unionByName(categories).unionByName(
        companies
    ).unionByName(trend).unionByName(available)
