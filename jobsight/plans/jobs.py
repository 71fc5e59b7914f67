"""The store-changing jobs: ingest, enrich, tag, and the weekly refresh.

Each job reads one committed store version, writes its output to fresh
folders and commits the next version; a job that fails before its commit
leaves the store as it was.  Counters are computed from immutable inputs or
from the folders just written, never from the store being replaced.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.config import written
from jobsight.operators.enrich import enrich_store, filled_rows, page_table_texts, stripped_pages, worklist
from jobsight.operators.ingest import (
    BATCH_ORDER,
    first_sightings,
    ingest_run_stats_from,
    new_postings_from,
    url_fills,
    with_ingested,
)
from jobsight.operators.tagging import retag_all, skill_rows_from, tag_texts, unprocessed_postings
from jobsight.plans.runs import refresh_runs, run_by_time
from jobsight.sources.responses import decode_responses, quarantined, sightings, used_responses
from jobsight.schemas import SKILL_SCHEMA
from jobsight.sources.store import PostingStore, StoreState, changed_partitions
from jobsight.sources.tables import STORE_SQL
from jobsight.functions.skills import skill_categories_sql, skill_list_sql
from jobsight.operators.enrich import enriched_sql, pages_sql
from jobsight.operators.ingest import SIGHTINGS_SQL, ingested_sql
from jobsight.operators.tagging import texts_sql
from jobsight.vocabulary import SKILLS


@dataclass
class JobOutcome:
    state: StoreState
    stats: dict


def decoded_batch(spark: SparkSession, store: PostingStore, state: StoreState, responses: DataFrame) -> DataFrame:
    """Decoded responses in memory, each used by one landing over all runs of the store."""
    decoded = decode_responses(responses, store.processed_at(spark, state) if state.processed else None)
    decoded = decoded.drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    decoded.count()  # fill the cache once, before concurrent stages need it
    return decoded


def response_records(spark: SparkSession, store: PostingStore, state: StoreState, decoded: DataFrame) -> dict[str, tuple[str, ...]]:
    """The quarantine and processed tables after a run over `decoded`, as changes to commit."""
    set_aside = store.write_quarantine(store.not_yet_recorded(spark, "quarantine", state, quarantined(decoded, decoded=True)))
    used = used_responses(decoded, decoded=True).select("response_seq", "landed_at").distinct()
    used = store.write_processed(store.not_yet_recorded(spark, "processed", state, used))
    return {
        "quarantine": store.appended(spark, "quarantine", state.quarantine, set_aside),
        "processed": store.appended(spark, "processed", state.processed, used),
    }


def add_pages(spark: SparkSession, store: PostingStore, state: StoreState, crawl: DataFrame) -> tuple[str, ...]:
    """Folders of the page table after adding the fetches of `crawl` that it lacks.

    New fetches are found by id alone, and their range is pushed into the scan.
    Where old ones lie between them, their texts are dropped after stripping, so
    that no markup is shuffled.
    """
    known = store.pages_at(spark, state).select("fetch_id")
    low, high = crawl.select("fetch_id").join(known, "fetch_id", "left_anti").agg(F.min("fetch_id"), F.max("fetch_id")).first()
    if low is None:
        return state.pages
    between = F.col("fetch_id").between(low, high)
    texts, old = stripped_pages(crawl.where(between)), known.where(between)
    folder = store.new_folder("pages")
    if old.isEmpty():
        texts.write.mode("errorifexists").parquet(folder)
    else:
        texts = texts.persist(StorageLevel.MEMORY_AND_DISK)
        texts.join(old, "fetch_id", "left_anti").select(texts.columns).write.mode("errorifexists").parquet(folder)
        texts.unpersist()
    return store.appended(spark, "pages", state.pages, folder)


def ingest_job(spark: SparkSession, store: PostingStore, responses: DataFrame, state: StoreState | None = None, order=BATCH_ORDER) -> JobOutcome:
    """Flatten, keep first sightings, backfill URLs, assign ids, commit a new snapshot.

    Failed and undecodable responses are written to the quarantine table, and the
    landings that were used to the processed table, so that a response landing
    again later counts for nothing.  Of the stored postings, all partitions are
    searched for ids but only those that change are read whole.
    stats: fetched, new_postings and `per_query` rows (search_query, fetched, new).
    """
    state = state or store.state(spark)
    base = store.postings_at(spark, state)
    # Payloads are parsed once; sightings, counters and quarantine share them.
    decoded = decoded_batch(spark, store, state, responses)
    firsts = first_sightings(sightings(decoded, decoded=True), order).persist(StorageLevel.MEMORY_AND_DISK)
    fills = url_fills(firsts, base).persist(StorageLevel.MEMORY_AND_DISK)
    fresh = new_postings_from(firsts, base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_query = [r.asDict() for r in ingest_run_stats_from(decoded, fresh, decoded=True).collect()]
        if state.postings is not None:
            changed = changed_partitions(fills.select("pulled_date").unionByName(fresh.select("pulled_date")))
            base = store.postings_at(spark, state, only=changed)
        written = store.write_postings(with_ingested(base, fills, fresh))
        records = response_records(spark, store, state, decoded)
    finally:
        for cached in (fresh, fills, firsts, decoded):
            cached.unpersist()
    new_state = store.commit(spark, state, postings=store.postings_after(state, written), **records)
    total = next(r for r in per_query if r["search_query"] is None)
    return JobOutcome(new_state, {"fetched": total["fetched"], "new_postings": total["new"], "per_query": per_query})


def enriched_state(spark: SparkSession, store: PostingStore, crawl: DataFrame, state: StoreState) -> StoreState:
    """`state` with full text filled from the crawl history, written but not committed.

    The crawl's new fetches join the store's page table first; texts come from there.
    """
    base = store.postings_at(spark, state)
    page_folders = add_pages(spark, store, state, crawl)
    pages = page_table_texts(store.pages_at(spark, replace(state, pages=page_folders)), worklist(base)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changing = base
        if state.postings is not None:
            changing = store.postings_at(spark, state, only=changed_partitions(filled_rows(base, pages)))
        parts = store.write_postings(enrich_store(changing, pages))
    finally:
        pages.unpersist()
    return replace(state, postings=store.postings_after(state, parts), pages=page_folders)


def enrich_job(spark: SparkSession, store: PostingStore, crawl: DataFrame, state: StoreState | None = None) -> JobOutcome:
    """Fill full text of worklist postings from the crawl history and commit.

    stats: enriched (worklist postings that got text) and skipped (the rest,
    which stay on the worklist).
    """
    state = state or store.state(spark)
    after = enriched_state(spark, store, crawl, state)
    base, written = store.postings_at(spark, state), store.postings_at(spark, after)
    # Both worklist sizes in one job.
    sizes = dict(
        worklist(base).select(F.lit("before").alias("k")).unionByName(worklist(written).select(F.lit("after").alias("k")))
        .groupBy("k").count().collect()
    )
    before, remaining = sizes.get("before", 0), sizes.get("after", 0)
    new_state = store.commit(spark, state, postings=after.postings, pages=after.pages)
    return JobOutcome(new_state, {"enriched": before - remaining, "skipped": remaining})


def tag_job(spark: SparkSession, store: PostingStore, run_date: dt.date, state: StoreState | None = None, vocabulary=SKILLS) -> JobOutcome:
    """Tag postings with text and no skill row; append the rows as one batch.

    stats: scanned (postings on the worklist), skill_rows and tagged.
    """
    state = state or store.state(spark)
    postings = store.postings_at(spark, state)
    skills = store.skills_at(spark, state)
    todo = unprocessed_postings(postings, skills)
    folder = store.write_skills(skill_rows_from(tag_texts(todo, vocabulary), run_date))
    written = spark.read.parquet(folder)
    # Rows, tagged postings and scanned postings in one job.
    counts = (
        written.select(F.lit("row").alias("k"), "posting_id")
        .unionByName(todo.select(F.lit("scan").alias("k"), F.col("id").alias("posting_id")))
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("posting_id").alias("d"))
        .collect()
    )
    by_kind = {r["k"]: r for r in counts}
    scanned = by_kind["scan"]["n"] if "scan" in by_kind else 0
    rows, tagged = (by_kind["row"]["n"], by_kind["row"]["d"]) if "row" in by_kind else (0, 0)
    new_state = store.commit(spark, state, skills=store.appended(spark, "skills", state.skills, folder))
    return JobOutcome(new_state, {"scanned": scanned, "skill_rows": rows, "tagged": tagged})


def retag_job(spark: SparkSession, store: PostingStore, run_date: dt.date, state: StoreState | None = None, vocabulary=SKILLS) -> JobOutcome:
    """Replace the whole skill table with a fresh tagging of every posting."""
    state = state or store.state(spark)
    folder = store.write_skills(retag_all(store.postings_at(spark, state), run_date, vocabulary))
    new_state = store.commit(spark, state, skills=(folder,), seed_skills=False)
    return JobOutcome(new_state, {"skill_rows": spark.read.parquet(folder).count()})


def retag_enriched_job(
    spark: SparkSession, store: PostingStore, crawl: DataFrame, run_date: dt.date, state: StoreState | None = None, vocabulary=SKILLS
) -> JobOutcome:
    """Enrich, and replace the skill rows that enriched postings had from their snippets.

    Texts and skill rows are committed together: after a failed run, the same
    postings are still on the worklist with their old rows.
    """
    state = state or store.state(spark)
    after = enriched_state(spark, store, crawl, state)
    filled = store.postings_at(spark, after).where("full_description IS NOT NULL").join(worklist(store.postings_at(spark, state)).select("id"), "id", "left_semi")
    skills = store.skills_at(spark, state).select("posting_id", "skill", "category", "extracted_date")
    kept = skills.join(filled.select(F.col("id").alias("posting_id")), "posting_id", "left_anti")
    folder = store.write_skills(kept.unionByName(retag_all(filled, run_date, vocabulary)))
    new_state = store.commit(spark, state, postings=after.postings, pages=after.pages, skills=(folder,), seed_skills=False)
    return JobOutcome(new_state, {"skill_rows": spark.read.parquet(folder).count()})


def compact_skills_job(spark: SparkSession, store: PostingStore, state: StoreState | None = None) -> JobOutcome:
    """Rewrite the appended skill batches as one folder (same rows) and commit.

    Streaming appends one batch per micro-batch; compacting keeps reads of the
    skill table to a few folders.  The seed's rows are left where they are.
    """
    state = state or store.state(spark)
    if len(state.skills) < 2:
        return JobOutcome(state, {"batches": len(state.skills)})
    appended = spark.read.schema(SKILL_SCHEMA).parquet(*state.skills)
    folder = store.new_folder("skills")
    appended.write.mode("errorifexists").parquet(folder)
    new_state = store.commit(spark, state, skills=(folder,))
    return JobOutcome(new_state, {"batches": len(state.skills)})


def migrate_job(spark: SparkSession, store: PostingStore, state: StoreState | None = None) -> JobOutcome:
    """Write the combined (stored + migrated legacy) postings as one snapshot."""
    state = state or store.state(spark)
    parts = store.write_postings(store.postings_at(spark, state))
    return JobOutcome(store.commit(spark, state, postings=parts), {})


def quarantine_job(spark: SparkSession, store: PostingStore, responses: DataFrame, state: StoreState | None = None) -> JobOutcome:
    """Write responses that yield nothing to the quarantine table."""
    state = state or store.state(spark)
    folder = store.write_quarantine(store.not_yet_recorded(spark, "quarantine", state, quarantined(responses)))
    return JobOutcome(store.commit(spark, state, quarantine=store.appended(spark, "quarantine", state.quarantine, folder)), {})


WEEKLY_COUNTERS = ["fetched", "new_postings", "enriched", "skipped", "scanned", "skill_rows", "tagged"]


def weekly_refresh(
    spark: SparkSession, store: PostingStore, responses: DataFrame, crawl: DataFrame, run_date: dt.date, state: StoreState | None = None
) -> tuple[StoreState, dict]:
    """Ingest, then enrich, then tag; each stage commits before the next starts."""
    ingest = ingest_job(spark, store, responses, state)
    enrich = enrich_job(spark, store, crawl, ingest.state)
    tag = tag_job(spark, store, run_date, enrich.state)
    counters = {
        "fetched": ingest.stats["fetched"],
        "new_postings": ingest.stats["new_postings"],
        **enrich.stats,
        **tag.stats,
    }
    return tag.state, counters


def counters_frame(spark: SparkSession, rows: list[dict], columns: list[str], extra: list[tuple[str, str]] = ()) -> DataFrame:
    """A small DataFrame of job counters (one row per run)."""
    schema = ", ".join([f"{name} {kind}" for name, kind in extra] + [f"{c} bigint" for c in columns])
    return spark.createDataFrame([tuple(r[n] for n, _ in extra) + tuple(int(r[c]) for c in columns) for r in rows], schema)


def replay_weekly_history(
    spark: SparkSession, store: PostingStore, responses: DataFrame, crawl: DataFrame
) -> DataFrame:
    """Run the weekly refresh once per pull week, in date order.

    The run for pull week W happens on Monday W and sees what had arrived
    before the next run: responses that landed before W + 7 days and fetches
    made before then (the last run sees everything left).  Each run tags with
    run date W, so tagging only sees the text that run would have had.  All
    runs are worked out together, and each commits one version.
    Returns one counters row per week.
    """
    weeks = sorted(r.pulled_date for r in responses.select("pulled_date").distinct().collect() if r.pulled_date)
    cuts = [dt.datetime.combine(week + dt.timedelta(days=7), dt.time(), tzinfo=dt.timezone.utc) for week in weeks[:-1]]
    state = store.state(spark)
    decoded = decode_responses(responses, store.processed_at(spark, state) if state.processed else None).drop("body")
    decoded = written(decoded.withColumn("run", run_by_time("landed_at", cuts)), "decoded-responses")
    _, counters = refresh_runs(spark, store, decoded, crawl, run_by_time("fetched_at", cuts), weeks, idle=True)
    rows = [{"pull_week": week, **counted} for week, counted in zip(weeks, counters, strict=True)]
    return counters_frame(spark, rows, WEEKLY_COUNTERS, extra=[("pull_week", "date")])


# --- reference SQL (DuckDB) for the jobs above ---

RETAG_ENRICHED_POSTINGS_SQL = (
    "WITH "
    + STORE_SQL
    + ","
    + pages_sql()
    + f""",
filled AS (SELECT w.id, b.text FROM work w JOIN best b ON b.url = w.redirect_url),
{skill_categories_sql()},
tagged AS (SELECT id, unnest({skill_list_sql('text')}) AS skill FROM filled)
SELECT posting_id, skill, category, extracted_date FROM stored_skills
WHERE posting_id IS NULL OR posting_id NOT IN (SELECT id FROM filled)
UNION ALL
SELECT t.id, v.skill, v.category, (SELECT max(pulled_date) FROM store) FROM tagged t JOIN vocab v ON v.skill = t.skill
"""
)

# The run date is the newest pull date among the landed responses.
WEEKLY_REFRESH_SQL = (
    "WITH "
    + STORE_SQL
    + ","
    + SIGHTINGS_SQL
    + ingested_sql()
    + ","
    + pages_sql("ingested")
    + enriched_sql("ingested")
    + ","
    + texts_sql("enriched")
    + f""",
tagged AS (SELECT id, {skill_list_sql('text')} AS skills FROM todo),
matched AS (SELECT count(b.url) AS enriched, count(*) - count(b.url) AS skipped
            FROM work w LEFT JOIN best b ON b.url = w.redirect_url)
SELECT
    (SELECT CAST(coalesce(sum(coalesce(json_array_length(body, '$.results'), 0)), 0) AS BIGINT) FROM used) AS fetched,
    (SELECT CAST(count(*) AS BIGINT) FROM fresh) AS new_postings,
    (SELECT CAST(enriched AS BIGINT) FROM matched) AS enriched,
    (SELECT CAST(skipped AS BIGINT) FROM matched) AS skipped,
    (SELECT CAST(count(*) AS BIGINT) FROM tagged) AS scanned,
    (SELECT CAST(coalesce(sum(len(skills)), 0) AS BIGINT) FROM tagged) AS skill_rows,
    (SELECT CAST(count(*) FILTER (WHERE len(skills) > 0) AS BIGINT) FROM tagged) AS tagged
"""
)
