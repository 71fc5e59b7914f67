"""Streaming refresh of the posting store.

Landed responses (or crawl fetches) are read incrementally with a fixed
schema.  Each micro-batch runs the same operators as the batch jobs against
the newest committed store version and commits the next version from inside
`foreachBatch`.  The commit records the micro-batch id per stream, so when
Spark replays a batch after a failure (foreachBatch is at-least-once) the
replay finds its batch already committed and does nothing; a batch that died
before committing left only unreferenced folders and is simply redone.  The
query checkpoint makes a restart resume after the last committed batch.

Arrival order is (landed_at, response_seq, position): a posting is created
from its first-arriving result, a NULL redirect_url takes the first later
sighting with one, a response landing after its postings were stored loses to
them, and a later landing of a response that was used already counts for nothing
(the landings used are kept in the store, so they survive restarts and never
expire the way watermark state would).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from jobsight.operators.enrich import enrich_store, filled_rows, page_table_texts, worklist
from jobsight.operators.ingest import STREAM_ORDER, first_sightings, new_postings_from, url_fills, with_ingested
from jobsight.operators.tagging import skill_rows_from, tag_texts, unprocessed_postings
from jobsight.schemas import CRAWL_SCHEMA, LANDED_RESPONSE_SCHEMA, POSTING_COLUMNS
from jobsight.plans.jobs import add_pages, decoded_batch, response_records
from jobsight.sources.responses import sightings
from jobsight.sources.store import PostingStore, changed_partitions
from jobsight.sources.tables import STORE_SQL
from jobsight.operators.enrich import enriched_sql, pages_sql
from jobsight.operators.ingest import SIGHTINGS_SQL, STREAM_ORDER_SQL, ingested_sql


def read_landed_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files: int | None = None, recursive: bool = False
) -> DataFrame:
    """Landed responses as a stream; `recursive` reads files in subfolders (one per drop)."""
    reader = spark.readStream.schema(LANDED_RESPONSE_SCHEMA).option("recursiveFileLookup", str(recursive).lower())
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def read_crawl_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files: int | None = None, recursive: bool = False
) -> DataFrame:
    """Crawl fetches as a stream; `recursive` reads files in subfolders."""
    reader = spark.readStream.schema(CRAWL_SCHEMA).option("recursiveFileLookup", str(recursive).lower())
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def landed_batch_writer(
    store: PostingStore,
    stream_name: str,
    crawl: DataFrame | None = None,
    run_date: dt.date | None = None,
):
    """foreachBatch function: ingest (then enrich and tag when asked) and commit.

    `stream_name` identifies one streaming query, i.e. one checkpoint: batch
    ids restart at 0 with a new checkpoint, so a new checkpoint needs a new
    name.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = store.state(spark)
        if state.streams.get(stream_name, -1) >= batch_id:
            return
        decoded = decoded_batch(spark, store, state, batch)
        base = store.postings_at(spark, state)
        firsts = first_sightings(sightings(decoded, decoded=True), STREAM_ORDER).persist()
        fills, fresh = url_fills(firsts, base).persist(), new_postings_from(firsts, base).persist()
        changes = {"streams": {**state.streams, stream_name: batch_id}}
        changed, pages = fills.select("pulled_date").unionByName(fresh.select("pulled_date")), None
        if crawl is not None:
            # Enrichment reads the ingested rows lazily: one store write per batch.
            ingested = with_ingested(base, fills, fresh)
            changes["pages"] = add_pages(spark, store, state, crawl)
            pages = page_table_texts(store.pages_at(spark, replace(state, pages=changes["pages"])), worklist(ingested)).persist()
            changed = changed.unionByName(filled_rows(ingested, pages).select("pulled_date"))
        if state.postings is not None:
            base = store.postings_at(spark, state, only=changed_partitions(changed))
        postings = with_ingested(base, fills, fresh)
        written = store.write_postings(postings if pages is None else enrich_store(postings, pages))
        postings_map = store.postings_after(state, written)
        changes |= response_records(spark, store, state, decoded)
        for cached in (firsts, fills, fresh, pages, decoded):
            if cached is not None:
                cached.unpersist()
        if run_date is not None:
            enriched = store.postings_at(spark, replace(state, postings=postings_map))
            todo = unprocessed_postings(enriched, store.skills_at(spark, state))
            skills_folder = store.write_skills(skill_rows_from(tag_texts(todo), run_date))
            changes["skills"] = store.appended(spark, "skills", state.skills, skills_folder)
        store.commit(spark, state, postings=postings_map, **changes)

    return process


def crawl_batch_writer(store: PostingStore, stream_name: str):
    """foreachBatch function: fill still-empty full text from this batch's fetches."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = store.state(spark)
        if state.streams.get(stream_name, -1) >= batch_id:
            return
        base = store.postings_at(spark, state)
        streams = {**state.streams, stream_name: batch_id}
        page_folders = add_pages(spark, store, state, batch)
        pages = page_table_texts(store.pages_at(spark, replace(state, pages=page_folders)), worklist(base)).persist()
        filled = filled_rows(base, pages)
        if filled.isEmpty():
            # Nothing to fill: record the batch without rewriting the store.
            pages.unpersist()
            store.commit(spark, state, pages=page_folders, streams=streams)
            return
        if state.postings is not None:
            base = store.postings_at(spark, state, only=changed_partitions(filled))
        written = store.write_postings(enrich_store(base, pages))
        pages.unpersist()
        store.commit(spark, state, postings=store.postings_after(state, written), pages=page_folders, streams=streams)

    return process


def run_stream(source: DataFrame, process, checkpoint: str, available_now: bool = True):
    """Start the foreachBatch query; with available_now, run it to the end of the input."""
    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_postings_result(spark: SparkSession, store: PostingStore, columns=POSTING_COLUMNS) -> DataFrame:
    return store.current_postings(spark).select(*columns)


# --- reference SQL (DuckDB) for the final state of the streaming jobs ---

STREAM_INGEST_POSTINGS_SQL = "WITH " + STORE_SQL + "," + SIGHTINGS_SQL + ingested_sql(STREAM_ORDER_SQL) + "\nSELECT * FROM ingested"

STREAM_LANDED_RESPONSES_SQL = (
    "WITH "
    + STORE_SQL
    + ","
    + SIGHTINGS_SQL
    + ingested_sql(STREAM_ORDER_SQL)
    + ","
    + pages_sql("ingested")
    + enriched_sql("ingested")
    + "\nSELECT id, source_id, search_query, redirect_url, full_description FROM enriched"
)
