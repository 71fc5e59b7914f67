"""Several weekly runs at once: the store versions that refreshing run by run leaves.

What a run changes follows from when its inputs arrived.  A posting enters with
the run of its first sighting, gets its URL with the first run that saw one, and
its full text with the run by which it has a URL and that URL's earliest usable
page was fetched.  It is tagged in the first run whose text for it names a skill.
So each table is worked through once for all runs, and a posting is stored once
for each change, with the runs between which that row was current.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.config import written
from jobsight.operators.enrich import page_table_texts, stripped_pages, worklist
from jobsight.operators.ingest import BATCH_ORDER, first_sightings, new_postings_from
from jobsight.operators.tagging import skill_rows_from, tag_texts, unprocessed_postings
from jobsight.schemas import POSTING_COLUMNS
from jobsight.sources.responses import quarantined, result_counts, sightings, used_responses
from jobsight.sources.store import PostingStore, StoreState


def run_by_time(column: str, cuts: list[dt.datetime]) -> Column:
    """The run, from 1, that first sees what happened at `column`; run i sees what came before cut i, the last one all."""
    if not cuts:
        return F.lit(1)
    return (F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(column))) + 1).cast("int")


def _dated_postings(base: DataFrame, decoded: DataFrame) -> DataFrame:
    """Stored and new postings with their URLs, and the runs they `arrived` and got the URL in (`url_run`); 0: stored so."""
    firsts = written(first_sightings(sightings(decoded, keep=("run",), decoded=True), ["run", *BATCH_ORDER]), "first-sightings")
    seen = firsts.select("source_id", F.col("first.run").alias("seen"), F.col("first_url.run").alias("url_seen"), F.col("first_url.url").alias("url"))
    stored = base.select(*POSTING_COLUMNS, F.lit(0).alias("arrived"))
    fresh = new_postings_from(firsts, base).withColumn("arrived", F.lit(None).cast("int"))
    had_url = F.col("arrived").isNotNull() & F.col("redirect_url").isNotNull()
    return stored.unionByName(fresh).join(seen, "source_id", "left").select(
        *[F.coalesce("redirect_url", "url").alias(c) if c == "redirect_url" else F.col(c) for c in POSTING_COLUMNS],
        F.coalesce("arrived", "seen").alias("arrived"),
        F.when(had_url, F.lit(0)).otherwise(F.col("url_seen")).alias("url_run"),
    )


def _with_texts(postings: DataFrame, texts: DataFrame) -> DataFrame:
    """`postings` with the full text that `texts` (url, text, run) has for them, and the run they got it in (`text_run`)."""
    waiting = F.col("redirect_url").isNotNull() & F.col("full_description").isNull()
    others = postings.where(~waiting).withColumn("text_run", F.when(F.col("full_description").isNotNull(), F.lit(0)))
    work = postings.where(waiting).join(texts, F.col("redirect_url") == F.col("url"), "left")
    filled = F.when(F.col("text").isNotNull(), F.greatest("arrived", "url_run", "run", F.lit(1)))
    return others.unionByName(work.withColumn("full_description", F.col("text")).withColumn("text_run", filled).select(others.columns))


def _posting_rows(dated: DataFrame) -> DataFrame:
    """One row per posting and change, as it was from run `valid_from` until before `valid_to` (NULL: to the end)."""
    changes = F.array_sort(F.array_distinct(F.array_compact(F.array("arrived", "url_run", "text_run"))))
    rows = dated.withColumn("changes", changes).select("*", F.posexplode("changes").alias("at", "valid_from"))
    return rows.withColumn("valid_to", F.get("changes", F.col("at") + 1)).withColumns(
        {
            "redirect_url": F.when(F.col("url_run") <= F.col("valid_from"), F.col("redirect_url")),
            "full_description": F.when(F.col("text_run") <= F.col("valid_from"), F.col("full_description")),
        }
    )


def _skill_rows(rows: DataFrame, skills: DataFrame, days: list[dt.date]) -> DataFrame:
    """Skill rows by `run`: those of the first run in which the text that an untagged posting had then names a skill."""
    run = F.greatest("valid_from", F.lit(1))
    shown = rows.where("valid_to IS NULL OR valid_to > 1").withColumn("run", run)
    # A row that only brings a URL has the text of the one before.
    shown = shown.where((F.col("run") == F.greatest("arrived", F.lit(1))) | (F.col("run") == F.col("text_run")))
    tagged = tag_texts(unprocessed_postings(shown, skills, keep=("run",)), keep=("run",))
    found = written(skill_rows_from(tagged, F.get(F.array(*map(F.lit, days)), F.col("run") - 1), keep=("run",)), "skill-rows")
    return found.join(found.groupBy("posting_id").agg(F.min("run").alias("run")), ["posting_id", "run"], "left_semi")


def _run_counts(dated: DataFrame, decoded: DataFrame, skills: DataFrame, found: DataFrame, count: int) -> list[dict]:
    """The counters of each run, and whether it changed anything (`changed`)."""
    start = F.greatest("arrived", F.lit(1))
    text_start = F.when(F.col("description").isNotNull(), start).otherwise(F.greatest("text_run", start))
    text_start = F.when(F.coalesce("full_description", "description").isNotNull(), text_start)
    before = skills.select(F.col("posting_id").alias("id"), F.lit(0).alias("run"))
    tagged = before.union(found.select("posting_id", "run")).groupBy("id").agg(F.min("run").alias("tagged"))
    rows = dated.select("id", "arrived", "url_run", "text_run", text_start.alias("text_start")).join(tagged, "id", "left")
    scanned = F.col("text_start").isNotNull() & (F.col("tagged").isNull() | (F.col("tagged") >= F.col("text_start")))
    events = {
        "new_postings": F.col("arrived"),
        "urls": F.when(F.col("url_run") > F.col("arrived"), F.col("url_run")),
        "enriched": F.col("text_run"),
        "waiting": F.when(F.col("url_run").isNotNull() & ~F.col("text_run").eqNullSafe(0), F.greatest("url_run", start)),
        "scan_starts": F.when(scanned, F.col("text_start")),
        "scan_ends": F.when(scanned, F.col("tagged") + 1),
    }
    happened = rows.select(F.explode(F.array(*[F.struct(F.lit(k).alias("what"), run.alias("run")) for k, run in events.items()])).alias("e")).select("e.*")
    counts = happened.where("run > 0").groupBy("what", "run").agg(F.count("*").alias("n"))
    fetched = result_counts(decoded, decoded=True, by=("run",)).groupBy("run").agg(F.sum("results").alias("n"))
    tags = found.groupBy("run").agg(F.count("*").alias("skill_rows"), F.count_distinct("posting_id").alias("tagged"))
    counts = counts.unionByName(fetched.withColumn("what", F.lit("fetched")))
    for name in ("skill_rows", "tagged"):
        counts = counts.unionByName(tags.select(F.lit(name).alias("what"), "run", F.col(name).alias("n")))
    known = {(r.what, r.run): r.n for r in counts.collect()}
    each = lambda what: [known.get((what, run), 0) for run in range(1, count + 1)]
    total = lambda what: accumulate(each(what))
    plain = {name: each(name) for name in ("fetched", "new_postings", "enriched", "skill_rows", "tagged")}
    plain["skipped"] = [a - b for a, b in zip(total("waiting"), total("enriched"), strict=True)]
    plain["scanned"] = [a - b for a, b in zip(total("scan_starts"), total("scan_ends"), strict=True)]
    plain["changed"] = [any(c) for c in zip(*map(each, ("new_postings", "urls", "enriched", "skill_rows")), strict=True)]
    return [dict(zip(plain, values, strict=True)) for values in zip(*plain.values(), strict=True)]


def refresh_runs(
    spark: SparkSession, store: PostingStore, decoded: DataFrame, crawl: DataFrame, fetch_run: Column, days: list[dt.date], idle: bool = False
) -> tuple[StoreState, list[dict]]:
    """Ingest, enrich and tag for the runs of `days`, in order; each run that changes something (with `idle`, every one) commits a version.

    `decoded` are decoded responses with the `run` (from 1) that reads them, and
    `fetch_run` is the run that first sees a fetch.  Returns the last state and
    the counters of each run.
    """
    state = store.state(spark)
    if not days:
        return state, []
    base, skills = store.postings_at(spark, state), store.skills_at(spark, state)
    fetches = stripped_pages(crawl)
    if state.pages:
        fetches = fetches.join(store.pages_at(spark, state).select("fetch_id"), "fetch_id", "left_anti")
    folders = {"pages": store.write_by_run("pages", fetches.withColumn("run", fetch_run))}

    postings = written(_dated_postings(base, decoded), "dated-postings")
    pages = store.pages_at(spark, replace(state, pages=(*state.pages, *folders["pages"].values())))
    texts = written(page_table_texts(pages, worklist(postings)).withColumn("run", fetch_run), "page-texts")
    dated = written(_with_texts(postings, texts), "dated-texts")
    rows = _posting_rows(dated)
    partitions = store.write_postings(rows)
    found = written(_skill_rows(rows, skills, days), "first-skill-rows")

    set_aside = quarantined(decoded, decoded=True, by=("run",)).groupBy("response_seq").agg(F.min(F.struct("run", "landed_at", "status", "reason")).alias("first"))
    used = used_responses(decoded, decoded=True).groupBy("response_seq", "landed_at").agg(F.min("run").alias("run"))
    folders["skills"] = store.write_by_run("skills", found.withColumn("id", F.lit(None).cast("long")))
    folders["quarantine"] = store.write_by_run("quarantine", store.not_yet_recorded(spark, "quarantine", state, set_aside.select("response_seq", "first.*")))
    folders["processed"] = store.write_by_run("processed", store.not_yet_recorded(spark, "processed", state, used))

    counters = _run_counts(dated, decoded, skills, found, len(days))
    for run, (day, counted) in enumerate(zip(days, counters, strict=True), 1):
        added = {kind: store.appended(spark, kind, getattr(state, kind), by_run[run]) for kind, by_run in folders.items() if run in by_run}
        state = replace(state, postings=partitions, as_of=run, **added)
        if counted.pop("changed") or idle:
            state = store.commit(spark, state, run_date=day.isoformat())
    return state, counters
