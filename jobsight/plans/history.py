"""What each weekly run changed: one store version per pull date, and headline figures per version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.config import written
from jobsight.operators.options import ALL_ROLES
from jobsight.operators.reports import kpi_summary
from jobsight.plans.runs import refresh_runs
from jobsight.sources.responses import SUPERSEDED, decode_responses
from jobsight.sources.store import PostingStore, StoreState

VERSION_FIGURES_SCHEMA = (
    "version int, pulled_date date, total_postings bigint, new_postings bigint, unique_companies bigint, "
    "skills_tracked bigint, top_skill string, full_texts bigint, skill_rows bigint"
)


def refresh_per_pull_date(spark: SparkSession, store: PostingStore, responses: DataFrame, crawl: DataFrame) -> StoreState:
    """One weekly refresh per pull date of `responses`, in date order, each committed as one version.

    A run reads only its date's responses and all of `crawl`.  A run that adds or
    fills no posting and adds no skill row commits nothing.  A response counts
    once, by its earliest usable landing, whatever pull date its other landings
    carry; responses without a pull date belong to no run.
    """
    state = store.state(spark)
    decoded = decode_responses(responses, store.processed_at(spark, state) if state.processed else None).drop("body")
    decoded = decoded.where(~F.col("reason").eqNullSafe(SUPERSEDED) & F.col("pulled_date").isNotNull())
    decoded = written(decoded, "decoded-responses")
    days = sorted(r.pulled_date for r in decoded.select("pulled_date").distinct().collect())
    run = F.array_position(F.array(*map(F.lit, days)), F.col("pulled_date")) if days else F.lit(0)
    return refresh_runs(spark, store, decoded.withColumn("run", run.cast("int")), crawl, F.lit(1), days)[0]


def version_figures(spark: SparkSession, store: PostingStore) -> DataFrame:
    """Headline figures of version 0, the seed, and of every committed version: one row each.

    `new_postings` is the growth since the version before.  `pulled_date` is that
    of the run which committed the version, NULL if it was no such run.
    """
    rows, before = [], None
    for version in [0, *store.versions(spark)]:
        state = store.state(spark, version)
        postings, skills = store.postings_at(spark, state), store.skills_at(spark, state)
        headline = kpi_summary(skills, postings).where(F.col("role_option") == ALL_ROLES)
        texts = postings.agg(F.count("full_description").alias("full_texts"))
        row = headline.join(texts).join(skills.agg(F.count(F.lit(1)).alias("skill_rows"))).first()
        day = dt.date.fromisoformat(state.run_date) if state.run_date else None
        new = None if before is None else row.total_postings - before
        rows.append((version, day, row.total_postings, new, row.unique_companies, row.skills_tracked, row.top_skill, row.full_texts, row.skill_rows))
        before = row.total_postings
    return spark.createDataFrame(rows, VERSION_FIGURES_SCHEMA)
