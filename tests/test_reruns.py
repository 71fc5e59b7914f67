"""Ingest runs on bad weeks, repeated runs, and tables stored as folders."""

import datetime as dt
import os

import pytest

from jobsight import catalog
from jobsight.config import new_work_folder
from jobsight.operators import ingest
from jobsight.plans.jobs import enrich_job, ingest_job
from jobsight.sources.responses import decode_responses
from jobsight.sources.store import CommitConflict, PostingStore
from jobsight.streaming.landed import landed_batch_writer
from tests.builders import LONG_PAGE, fetch, response, responses_df, result


def fresh(spark):
    return PostingStore(new_work_folder(spark, "reruns"))


def test_a_run_of_failed_responses_commits_and_reports_zero(spark):
    store = fresh(spark)
    outcome = ingest_job(spark, store, responses_df(spark, [response(1, status=500, body=None), response(2, body="{")]))
    assert (outcome.stats["fetched"], outcome.stats["new_postings"]) == (0, 0)
    assert store.state(spark).version == 1


def test_reruns_quarantine_a_response_once(spark):
    store, failed = fresh(spark), responses_df(spark, [response(1, status=500, body=None)])
    for _ in range(3):
        ingest_job(spark, store, failed)
    assert store.quarantine_at(spark, store.state(spark)).count() == 1


def test_a_good_copy_after_a_failed_one_is_used(spark):
    good, bad = response(1, [result("a", "http://x")]), response(1, status=429, body=None)
    for batches in ([[bad, good]], [[bad], [good]]):
        store = fresh(spark)
        write = landed_batch_writer(store, "s")
        for number, rows in enumerate(batches):
            write(responses_df(spark, rows), number)
        assert [r.source_id for r in store.current_postings(spark).collect()] == ["a"]


def test_only_a_single_whole_object_is_decoded(spark):
    bodies = ['{"results": []}', ' {"a": 1} ', '{"a": 1} junk', '{"a": 1}}', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', "[]", "3", "", '{"a": 1', '{"results": [' + ",".join(["{}"] * 1001) + "]}"]
    rows = [response(i, body=b) for i, b in enumerate(bodies)]
    found = {r.response_seq: r.reason for r in decode_responses(responses_df(spark, rows)).collect()}
    assert [found[i] for i in range(len(bodies))] == [None, None] + ["undecodable"] * 8 + ["too_many_results"]


def test_a_version_is_committed_once_and_drafts_are_ignored(spark):
    store = fresh(spark)
    base = store.state(spark)
    store.commit(spark, base, streams={"a": 1})
    with pytest.raises(CommitConflict):
        store.commit(spark, base, streams={"a": 2})
    assert store.state(spark).streams == {"a": 1}


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    single = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = str(tmp_path)
    for name in os.listdir(single):
        if name.startswith(("search_", "crawl_", "stored_", "legacy_")):
            spark.read.parquet(f"{single}/{name}").repartition(8).write.parquet(f"{folder}/{name}")
    for query in (catalog.stream_ingest_postings, catalog.stream_crawl_enrichment):
        assert sorted(map(str, query(spark, folder).collect())) == sorted(map(str, query(spark, single).collect()))
    with pytest.raises(FileNotFoundError):
        catalog.stream_ingest_postings(spark, str(tmp_path / "nothing"))


def test_reports_read_the_store_that_a_run_wrote(spark):
    store = fresh(spark)
    ingest_job(spark, store, responses_df(spark, [response(1, [result("a"), result("b")])]))
    assert catalog.count_postings(spark, store).first()[0] == 2
    assert {r.role_option: r.total_postings for r in catalog.kpi_summary(spark, store).collect()}["All roles"] == 2


def landings():
    """One response that landed three times with different results, and its exact copy."""
    day = dt.datetime(2025, 1, 6, 14, 0)
    first = response(1, [result("a", "http://a")], landed=day)
    second = response(1, [result("b"), result("c")], landed=day + dt.timedelta(hours=1))
    third = response(1, status=500, body=None, landed=day - dt.timedelta(hours=1))
    return first, second, third


def test_only_the_earliest_usable_landing_of_a_response_is_used(spark):
    first, second, third = landings()
    rows, store = responses_df(spark, [second, third, first, first]), fresh(spark)
    assert [(r.id, r.source_id) for r in ingest.new_postings(rows, store.current_postings(spark)).collect()] == [(1000, "a")]
    assert [(r.seq, r.source_id) for r in ingest.flatten_search_results(rows).collect()] == [(1000, "a")]
    assert [(r.source_id, r.sightings) for r in ingest.sightings_per_posting(rows, store.current_postings(spark)).collect()] == [("a", 1)]
    outcome = ingest_job(spark, store, rows)
    assert (outcome.stats["fetched"], outcome.stats["new_postings"]) == (1, 1)
    assert store.quarantine_at(spark, outcome.state).count() == 0


@pytest.mark.parametrize("streamed", [False, True])
def test_later_landings_of_a_used_response_count_for_nothing(spark, streamed):
    first, second, third = landings()
    store = fresh(spark)
    write = landed_batch_writer(store, "s")
    for number, rows in enumerate([[third], [first], [second], [first, second]]):
        write(responses_df(spark, rows), number) if streamed else ingest_job(spark, store, responses_df(spark, rows))
        # A failed landing is set aside until a good one is used.
        assert store.quarantine_at(spark, store.state(spark)).count() == (number == 0)
    assert [(r.id, r.source_id) for r in store.current_postings(spark).collect()] == [(1000, "a")]


def test_each_fetch_is_stripped_once(spark):
    store = fresh(spark)
    ingest_job(spark, store, responses_df(spark, [response(1, [result(c, f"http://{c}") for c in "abc"])]))
    schema = "fetch_id long, url string, fetched_at timestamp, status int, html string"
    crawls = [[fetch(1, "http://a", LONG_PAGE), fetch(5, "http://b", "<p>short</p>")], [fetch(7, "http://b", LONG_PAGE)], [fetch(3, "http://c", LONG_PAGE), fetch(8, "http://c", None)]]
    seen, held = [], []
    for new in crawls:
        seen += new
        outcome = enrich_job(spark, store, spark.createDataFrame(seen, schema))
        held.append(spark.read.parquet(outcome.state.pages[-1]).count())
    assert held == [2, 1, 2] and outcome.stats == {"enriched": 1, "skipped": 0}
    again = enrich_job(spark, store, spark.createDataFrame(seen, schema))
    assert again.state.pages == outcome.state.pages
    assert store.pages_at(spark, again.state).where("usable").count() == 3
    assert all(r.full_description for r in store.current_postings(spark).collect())


def test_a_later_run_opens_only_the_partitions_it_changes(spark, monkeypatch):
    store, opened = fresh(spark), []
    weeks = [dt.date(2025, 1, 6) + dt.timedelta(days=7 * i) for i in range(3)]
    ingest_job(spark, store, responses_df(spark, [response(i, [result(f"p{i}")], pulled=week) for i, week in enumerate(weeks)]))
    write = PostingStore.write_postings

    def watched(self, df):
        opened.extend({f.rsplit("/", 2)[1] for f in df.inputFiles()})
        return write(self, df)

    monkeypatch.setattr(PostingStore, "write_postings", watched)
    outcome = ingest_job(spark, store, responses_df(spark, [response(9, [result("p1", "http://late"), result("new")], pulled=weeks[2])]))
    assert sorted(opened) == ["pull_partition=2025-01-13", "pull_partition=2025-01-20"]
    assert sorted(r.source_id for r in store.postings_at(spark, outcome.state).collect()) == ["new", "p0", "p1", "p2"]


def test_appended_tables_stay_few_folders(spark):
    store = fresh(spark)
    for i in range(20):
        state = store.state(spark)
        folder = store.write_processed(responses_df(spark, [response(i)]))
        store.commit(spark, state, processed=store.appended(spark, "processed", state.processed, folder))
    state = store.state(spark)
    assert len(state.processed) == 2 + 4
    assert sorted(r.response_seq for r in store.processed_at(spark, state).collect()) == list(range(20))
    unused = store.unused_folders(spark, keep_versions=1)
    assert len(unused) == 16 and not set(unused) & set(state.processed)
    # The folder that completes a set of eight is merged before any version names it.
    assert len(store.unused_folders(spark, keep_versions=20)) == 2
