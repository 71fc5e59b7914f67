"""Every report and job as a function of (spark, root).

`root` is a folder holding the input tables as `<name>.parquet`:
search_responses, crawl_pages, stored_postings, legacy_postings and
stored_skills.  Reports on postings and skills also take a `PostingStore` and
then read its newest version.  Read-only reports return lazy DataFrames.  Jobs that change
the store run against a fresh store seeded from `root` (the seed tables are
only read) under the session's shared checkpoint folder, commit there, and
return what they committed, read back.

Run dates: the jobs tag with the date of the newest pull they see
(the Monday of that run) so that results do not depend on the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.config import new_work_folder
from jobsight.operators import enrich as enrich_ops
from jobsight.operators import ingest as ingest_ops
from jobsight.operators import cleaning, integrity, labelled, market, reports, skill_model, tagging
from jobsight.operators.options import with_role_option
from jobsight.plans import history, jobs
from jobsight.plans.dashboard import dashboard_panels as _dashboard_panels
from jobsight.sources import tables
from jobsight.sources.responses import sightings
from jobsight.sources.store import PostingStore
from jobsight.streaming import landed as streams


def _store(spark: SparkSession, root: str | PostingStore) -> DataFrame:
    if isinstance(root, PostingStore):
        return root.current_postings(spark)
    return tables.load_store(spark, root)


def _skills(spark: SparkSession, root: str | PostingStore) -> DataFrame:
    if isinstance(root, PostingStore):
        return root.current_skills(spark)
    return tables.read_stored_skills(spark, root)


def _fresh_store(spark: SparkSession, root: str, purpose: str) -> PostingStore:
    return PostingStore(new_work_folder(spark, purpose), seed=root)


def _latest(df: DataFrame, column: str) -> dt.date:
    """Newest date in `column` (one aggregate row), or a fixed early day when there is none."""
    return df.agg(F.max(column)).first()[0] or dt.date(1970, 1, 1)


# --- enrichment -------------------------------------------------------------------


def unenriched_postings(spark: SparkSession, root: str) -> DataFrame:
    """The enrichment worklist: postings with a page address and no full text."""
    return enrich_ops.worklist(_store(spark, root))


def attach_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every worklist posting paired with each crawl fetch of its page address."""
    return enrich_ops.attach_pages(_store(spark, root), tables.read_crawl_pages(spark, root))


def html_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Plain text of every fetched page, as enrichment extracts it."""
    return enrich_ops.page_texts(tables.read_crawl_pages(spark, root))


def usable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetches that loaded and whose text is long enough to replace a snippet."""
    return enrich_ops.usable_pages(tables.read_crawl_pages(spark, root))


def apply_full_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """The full-text updates an enrichment run writes, one per enriched posting."""
    return enrich_ops.apply_full_descriptions(_store(spark, root), tables.read_crawl_pages(spark, root))


def enrich_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Worklist postings an enrichment run would enrich and skip."""
    return enrich_ops.enrich_run_stats(_store(spark, root), tables.read_crawl_pages(spark, root))


def enrich_from_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Run enrichment, commit the new store snapshot and return it."""
    store = _fresh_store(spark, root, "enrich")
    outcome = jobs.enrich_job(spark, store, tables.read_crawl_pages(spark, root))
    return store.postings_at(spark, outcome.state)


# --- tagging ------------------------------------------------------------------------


def best_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """The text each posting is tagged from: page text, else the API snippet."""
    return tagging.best_descriptions(_store(spark, root))


def unprocessed_postings(spark: SparkSession, root: str) -> DataFrame:
    """The tagging worklist: postings with text and no skill row yet."""
    return tagging.unprocessed_postings(_store(spark, root), _skills(spark, root))


def extract_skills(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary skills each posting's best text mentions."""
    return tagging.extract_skills(tagging.best_descriptions(_store(spark, root)))


def extract_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Postings a tagging run scans, skill rows it writes and postings it tags."""
    return tagging.extract_run_stats(_store(spark, root), _skills(spark, root))


def tag_untagged_postings(spark: SparkSession, root: str) -> DataFrame:
    """Tag untagged postings, append the rows as one committed batch, return them."""
    store = _fresh_store(spark, root, "tag")
    run_date = _latest(store.current_postings(spark), "pulled_date")
    outcome = jobs.tag_job(spark, store, run_date)
    return spark.read.parquet(outcome.state.skills[-1]).select("posting_id", "skill", "category", "extracted_date")


def retag_all_postings(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the skill table from every posting's best text and return it."""
    store = _fresh_store(spark, root, "retag")
    run_date = _latest(store.current_postings(spark), "pulled_date")
    outcome = jobs.retag_job(spark, store, run_date)
    return store.skills_at(spark, outcome.state).select("posting_id", "skill", "category", "extracted_date")


def retag_enriched_postings(spark: SparkSession, root: str) -> DataFrame:
    """Enrich, replace the skill rows of enriched postings and return the skill table."""
    store = _fresh_store(spark, root, "retag-enriched")
    run_date = _latest(store.current_postings(spark), "pulled_date")
    outcome = jobs.retag_enriched_job(spark, store, tables.read_crawl_pages(spark, root), run_date)
    return store.skills_at(spark, outcome.state).select("posting_id", "skill", "category", "extracted_date")


def skill_tagging_quality(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the skill patterns, against what human readers noted."""
    return labelled.skill_tagging_quality(_store(spark, root), tables.read_labelled_postings(spark, root))


def vocabulary_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Words that give away a skill where the patterns miss it."""
    return labelled.vocabulary_gaps(_store(spark, root), tables.read_labelled_postings(spark, root))


def model_skill_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Skills of every posting by a tagger trained on what human readers noted."""
    return skill_model.model_skill_extraction(_store(spark, root), tables.read_labelled_postings(spark, root))


def skill_model_quality(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the trained tagger and of the patterns on held-out postings."""
    return skill_model.skill_model_quality(_store(spark, root), tables.read_labelled_postings(spark, root))


# --- ingest ---------------------------------------------------------------------------


def flatten_search_results(spark: SparkSession, root: str) -> DataFrame:
    """Every result of every usable landed response as one candidate row."""
    return ingest_ops.flatten_search_results(tables.read_landed_responses(spark, root))


def quarantined_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses that yield nothing, with the reason; written to the quarantine table."""
    store = _fresh_store(spark, root, "quarantine")
    outcome = jobs.quarantine_job(spark, store, tables.read_landed_responses(spark, root))
    return store.quarantine_at(spark, outcome.state)


def new_postings(spark: SparkSession, root: str) -> DataFrame:
    """The postings an ingest run creates from source ids the store lacks."""
    return ingest_ops.new_postings(tables.read_landed_responses(spark, root), _store(spark, root))


def backfill_redirect_urls(spark: SparkSession, root: str) -> DataFrame:
    """Stored postings whose missing URL an ingest run fills from a sighting."""
    return ingest_ops.backfill_redirect_urls(tables.read_landed_responses(spark, root), _store(spark, root))


def ingest_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Results fetched and postings created, per search query and in total."""
    return ingest_ops.ingest_run_stats(tables.read_landed_responses(spark, root), _store(spark, root))


def sightings_per_posting(spark: SparkSession, root: str) -> DataFrame:
    """How often each source id was seen, by how many roles, and which sighting won."""
    return ingest_ops.sightings_per_posting(tables.read_landed_responses(spark, root), _store(spark, root))


def ingest_landed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all landed responses, commit the new store snapshot and return it."""
    store = _fresh_store(spark, root, "ingest")
    outcome = jobs.ingest_job(spark, store, tables.read_landed_responses(spark, root))
    return store.postings_at(spark, outcome.state)


def weekly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, enrich and tag in order, committing each stage; one counters row."""
    store = _fresh_store(spark, root, "weekly")
    responses = tables.read_landed_responses(spark, root)
    run_date = _latest(responses, "pulled_date")
    _, counters = jobs.weekly_refresh(spark, store, responses, tables.read_crawl_pages(spark, root), run_date)
    return jobs.counters_frame(spark, [counters], jobs.WEEKLY_COUNTERS)


def refresh_and_report(spark: SparkSession, root: str) -> DataFrame:
    """The weekly refresh, then the headline figures per role option of the store it wrote."""
    store = _fresh_store(spark, root, "refresh")
    responses = tables.read_landed_responses(spark, root)
    before = store.state(spark)
    jobs.weekly_refresh(spark, store, responses, tables.read_crawl_pages(spark, root), _latest(responses, "pulled_date"))
    created = store.current_postings(spark).join(store.postings_at(spark, before).select("id"), "id", "left_anti")
    created = with_role_option(created.select("search_query")).groupBy("role_option").agg(F.count("*").alias("new_postings"))
    figures = kpi_summary(spark, store).join(created, "role_option", "left")
    return figures.withColumn("new_postings", F.coalesce("new_postings", F.lit(0)))


def replay_weekly_history(spark: SparkSession, root: str) -> DataFrame:
    """Replay the weekly refresh once per pull week in order; counters per week."""
    store = _fresh_store(spark, root, "replay")
    return jobs.replay_weekly_history(
        spark, store, tables.read_landed_responses(spark, root), tables.read_crawl_pages(spark, root)
    )


def report_store_history(spark: SparkSession, root: str) -> DataFrame:
    """One refresh per pull date, then the headline figures of every store version that they left."""
    store = _fresh_store(spark, root, "history")
    history.refresh_per_pull_date(spark, store, tables.read_landed_responses(spark, root), tables.read_crawl_pages(spark, root))
    return history.version_figures(spark, store)


# --- streaming ------------------------------------------------------------------------------


def stream_ingest_postings(spark: SparkSession, root: str) -> DataFrame:
    """Ingest landed responses as a stream into the store; the final store."""
    store = _fresh_store(spark, root, "stream-ingest")
    source = streams.read_landed_stream(spark, *tables.stream_location(spark, root, "search_responses"))
    streams.run_stream(source, streams.landed_batch_writer(store, "ingest"), f"{store.root}/_checkpoint")
    return streams.stream_postings_result(spark, store)


def stream_landed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed responses through ingest, enrichment and tagging per batch."""
    store = _fresh_store(spark, root, "stream-refresh")
    responses = tables.read_landed_responses(spark, root)
    run_date = _latest(responses, "pulled_date")
    source = streams.read_landed_stream(spark, *tables.stream_location(spark, root, "search_responses"))
    writer = streams.landed_batch_writer(store, "refresh", crawl=tables.read_crawl_pages(spark, root), run_date=run_date)
    streams.run_stream(source, writer, f"{store.root}/_checkpoint")
    return streams.stream_postings_result(
        spark, store, ["id", "source_id", "search_query", "redirect_url", "full_description"]
    )


def stream_crawl_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Apply crawl fetches to the store as they arrive; final (id, full_description)."""
    store = _fresh_store(spark, root, "stream-crawl")
    source = streams.read_crawl_stream(spark, *tables.stream_location(spark, root, "crawl_pages"))
    streams.run_stream(source, streams.crawl_batch_writer(store, "crawl"), f"{store.root}/_checkpoint")
    return streams.stream_postings_result(spark, store, ["id", "full_description"])


# --- store maintenance ---------------------------------------------------------------------


def parse_pulled_dates(spark: SparkSession, root: str) -> DataFrame:
    """Legacy text pull dates as dates; unreadable values become NULL."""
    from jobsight.functions.dates import strict_iso_date

    legacy = tables.read_legacy_postings(spark, root)
    return legacy.select("id", F.col("pulled_date").alias("pulled_text"), strict_iso_date(F.col("pulled_date")).alias("pulled_date"))


def migrate_legacy_postings(spark: SparkSession, root: str) -> DataFrame:
    """Combine stored and migrated legacy postings into one committed snapshot."""
    store = _fresh_store(spark, root, "migrate")
    outcome = jobs.migrate_job(spark, store)
    return store.postings_at(spark, outcome.state)


def orphan_skills(spark: SparkSession, root: str) -> DataFrame:
    """Skill rows whose posting id is set but matches no posting."""
    return integrity.orphan_skills(_skills(spark, root), tables.all_posting_ids(spark, root))


def store_integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate posting ids, duplicate source ids and orphan skill rows."""
    postings = tables.read_stored_postings(spark, root).select("id", "source_id").unionByName(
        tables.read_legacy_postings(spark, root).select("id", "source_id")
    )
    return integrity.store_integrity_violations(postings, _skills(spark, root))


def duplicate_skill_rows(spark: SparkSession, root: str) -> DataFrame:
    """(posting, skill) pairs stored more than once."""
    return integrity.duplicate_skill_rows(_skills(spark, root))


# --- reports -----------------------------------------------------------------------------------


def count_postings(spark: SparkSession, root: str) -> DataFrame:
    """Number of postings in the store."""
    return reports.count_postings(_store(spark, root))


def skills_with_postings(spark: SparkSession, root: str) -> DataFrame:
    """Skill rows with their posting's role and pull date."""
    return reports.skills_with_postings(_skills(spark, root), _store(spark, root))


def role_skill_counts(spark: SparkSession, root: str) -> DataFrame:
    """Skill rows per role and skill."""
    return reports.role_skill_counts(_skills(spark, root), _store(spark, root))


def category_skill_counts(spark: SparkSession, root: str) -> DataFrame:
    """Skill rows per skill category and skill."""
    return reports.category_skill_counts(_skills(spark, root))


def top_skills(spark: SparkSession, root: str) -> DataFrame:
    """The 20 skills with the most skill rows."""
    return reports.top_skills(_skills(spark, root))


def top_skills_per_role(spark: SparkSession, root: str) -> DataFrame:
    """The five skills with the most skill rows within each role."""
    return reports.top_skills_per_role(_skills(spark, root), _store(spark, root))


def top_skills_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The three skills with the most skill rows within each category."""
    return reports.top_skills_per_category(_skills(spark, root))


def skills_console_report(spark: SparkSession, root: str) -> DataFrame:
    """The console report: top 20 overall, top 5 per role, top 3 per category."""
    return reports.skills_console_report(_skills(spark, root), _store(spark, root))


def role_options(spark: SparkSession, root: str) -> DataFrame:
    """'All roles' and then every distinct role, in code-point order."""
    return reports.role_options(_store(spark, root))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Postings, distinct roles and the latest pull date."""
    return reports.dataset_summary(_store(spark, root))


def role_labels(spark: SparkSession, root: str) -> DataFrame:
    """Short display labels of roles."""
    return reports.role_labels(_store(spark, root))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Postings, companies, skills seen and the top skill per role option."""
    return reports.kpi_summary(_skills(spark, root), _store(spark, root))


def top_skill(spark: SparkSession, root: str) -> DataFrame:
    """The most wanted skill per role option, by distinct postings."""
    return reports.top_skill(_skills(spark, root), _store(spark, root))


def top_skills_for_role(spark: SparkSession, root: str) -> DataFrame:
    """The top 20 skills by distinct postings per role option."""
    return reports.top_skills_for_role(_skills(spark, root), _store(spark, root))


def top_skill_names(spark: SparkSession, root: str) -> DataFrame:
    """The 25 skills with the most distinct postings: the heatmap's columns."""
    return reports.top_skill_names(_skills(spark, root), _store(spark, root))


def role_skill_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct postings per role and top-25 skill, zero-filled, long form."""
    return reports.role_skill_heatmap(_skills(spark, root), _store(spark, root))


def role_skill_heatmap_wide(spark: SparkSession, root: str) -> DataFrame:
    """The heatmap as a role-by-skill matrix."""
    return reports.role_skill_heatmap_wide(_skills(spark, root), _store(spark, root))


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Distinct postings per skill category and role option, with shares."""
    return reports.category_breakdown(_skills(spark, root), _store(spark, root))


def top_companies(spark: SparkSession, root: str) -> DataFrame:
    """The ten companies with the most postings per role option."""
    return reports.top_companies(_store(spark, root))


def postings_per_pull(spark: SparkSession, root: str) -> DataFrame:
    """New postings per pull date and role, per role option."""
    return reports.postings_per_pull(_store(spark, root))


def cumulative_postings(spark: SparkSession, root: str) -> DataFrame:
    """Running total of postings per role over pull dates: the trend line."""
    return reports.cumulative_postings(_store(spark, root))


def trend_available(spark: SparkSession, root: str) -> DataFrame:
    """Whether each role option's trend covers more than one pull date."""
    return reports.trend_available(_store(spark, root))


def weekly_skill_demand(spark: SparkSession, root: str) -> DataFrame:
    """Distinct postings per pull week and skill, zero-filled."""
    return reports.weekly_skill_demand(_skills(spark, root), _store(spark, root))


def rising_skills(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week change in distinct postings per skill."""
    return reports.rising_skills(_skills(spark, root), _store(spark, root))


def location_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Postings and share of postings per location."""
    return reports.location_concentration(_store(spark, root))


def time_on_market(spark: SparkSession, root: str) -> DataFrame:
    """Days from the site's posting date to the pull that first found it."""
    return reports.time_on_market(_store(spark, root))


def posting_skill_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each posting with its sorted distinct skill names."""
    return reports.posting_skill_lists(_skills(spark, root), _store(spark, root))


def approx_distinct_companies(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct companies per role option."""
    return reports.approx_distinct_companies(_store(spark, root))


def approx_role_skill_postings(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct postings per role and skill."""
    return reports.approx_role_skill_postings(_skills(spark, root), _store(spark, root))


def normalize_titles_locations(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned titles and locations of postings, senior and management titles left out."""
    return cleaning.normalize_titles_locations(_store(spark, root))


def board_titles_locations(spark: SparkSession, root: str) -> DataFrame:
    """Titles and places of the second board's postings, which employers typed, in one form."""
    return cleaning.board_titles_locations(tables.read_board_postings(spark, root))


def dashboard_panels(spark: SparkSession, root: str) -> DataFrame:
    """Every dashboard panel for every role option, in one long table."""
    return _dashboard_panels(_skills(spark, root), _store(spark, root))


# --- the market ------------------------------------------------------------------------------


def pages_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    """The crawler's next batch: addresses whose postings still wait for full text."""
    return enrich_ops.pages_to_fetch(_store(spark, root), tables.read_crawl_pages(spark, root))


def employer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Who is hiring: one profile per employer, with the spellings of its name merged."""
    return market.employer_profiles(_skills(spark, root), _store(spark, root))


def salary_by_skill(spark: SparkSession, root: str) -> DataFrame:
    """Median advertised salary bounds per role option and skill."""
    return market.salary_by_skill(_skills(spark, root), _store(spark, root))


def skills_wanted_together(spark: SparkSession, root: str) -> DataFrame:
    """Which skills employers ask for together, with share and lift."""
    return market.skills_wanted_together(_skills(spark, root), _store(spark, root))


def posting_lifespans(spark: SparkSession, root: str) -> DataFrame:
    """How long each posting stayed on the market and whether it is still open."""
    stored = tables.read_stored_postings(spark, root).select("source_id", "posted_date", "pulled_date")
    legacy = tables.legacy_in_current_layout(tables.read_legacy_postings(spark, root)).select(*stored.columns)
    return market.posting_lifespans(stored.unionByName(legacy), sightings(tables.read_landed_responses(spark, root)))
