"""Store commits, job reruns, enrichment rules and streaming restarts (rows are made up)."""

import datetime as dt
import os

import pytest

from jobsight.operators import enrich
from jobsight.operators.ingest import STREAM_ORDER, apply_ingest, first_sightings
from jobsight.plans import jobs
from jobsight.sources.responses import sightings
from jobsight.sources.store import CommitConflict, PostingStore
from jobsight.sources.tables import load_store, read_crawl_pages, read_landed_responses
from jobsight.streaming import landed
from tests.builders import LONG_PAGE, fetch, posting, response, responses_df, result, write_seed


def test_commit_is_first_writer_wins(spark, tmp_path):
    store = PostingStore(str(tmp_path / "store"))
    base = store.state(spark)
    store.commit(spark, base)
    with pytest.raises(CommitConflict):
        store.commit(spark, base)
    assert store.state(spark).version == 1


def test_enrichment_rules(spark, tmp_path):
    text_199 = "<p>" + "x" * 199 + "</p>"
    text_200 = "<p>" + "y" * 200 + "</p>"
    crawl = spark.createDataFrame(
        [
            fetch(1, "http://a", LONG_PAGE, status=404),
            fetch(2, "http://a", LONG_PAGE.replace("Python", "Scala")),
            fetch(3, "http://a", LONG_PAGE),
            fetch(4, "http://b", text_199),
            fetch(5, "http://c", text_200),
            fetch(6, "http://d", None, status=0),
            fetch(7, "http://e", LONG_PAGE, status=301),
        ],
        "fetch_id long, url string, fetched_at timestamp, status int, html string",
    )
    seed = write_seed(
        spark,
        str(tmp_path / "seed"),
        postings=[
            posting(1, "a", url="http://a"),
            posting(2, "a2", url="http://a"),
            posting(3, "b", url="http://b"),
            posting(4, "c", url="http://c"),
            posting(5, "d", url="http://d"),
            posting(6, "e", url="http://e", full=""),
            posting(7, "f", url="http://e"),
        ],
    )
    store = load_store(spark, seed)
    got = {r.id: r.full_description for r in enrich.apply_full_descriptions(store, crawl).collect()}
    assert set(got) == {1, 2, 4, 7}
    assert "Scala" in got[1] and got[1] == got[2] and got[4] == "y" * 200
    stats = enrich.enrich_run_stats(store, crawl).first()
    assert (stats.enriched, stats.skipped) == (4, 2)


def test_weekly_refresh_second_run(spark, sf001):
    store = PostingStore(os.path.join(str(spark.conf.get("spark.checkpoint.dir")), "tests", os.urandom(6).hex()), seed=sf001)
    responses, crawl = read_landed_responses(spark, sf001), read_crawl_pages(spark, sf001)
    _, first = jobs.weekly_refresh(spark, store, responses, crawl, dt.date(2025, 9, 29))
    _, second = jobs.weekly_refresh(spark, store, responses, crawl, dt.date(2025, 9, 29))
    assert first["new_postings"] > 0 and first["enriched"] > 0 and first["skill_rows"] > 0
    assert (second["new_postings"], second["enriched"], second["skill_rows"], second["tagged"]) == (0, 0, 0, 0)
    assert (second["fetched"], second["skipped"]) == (first["fetched"], first["skipped"])
    assert second["scanned"] == first["scanned"] - first["tagged"]


def test_tag_job_rerun_appends_nothing(spark, tmp_path):
    seed = write_seed(spark, str(tmp_path / "seed"), postings=[posting(1, "a", description="Python and SQL"), posting(2, "b", description="nothing")])
    store = PostingStore(str(tmp_path / "store"), seed=seed)
    first = jobs.tag_job(spark, store, dt.date(2025, 1, 6))
    second = jobs.tag_job(spark, store, dt.date(2025, 1, 6))
    assert (first.stats["scanned"], first.stats["skill_rows"], first.stats["tagged"]) == (2, 2, 1)
    assert (second.stats["scanned"], second.stats["skill_rows"]) == (1, 0)


def _landing(spark, folder, batches):
    for i, rows in enumerate(batches):
        responses_df(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))


def test_stream_ingest_survives_restart_and_replay(spark, tmp_path):
    seed = write_seed(spark, str(tmp_path / "seed"), postings=[posting(1, "old")])
    t0 = dt.datetime(2025, 1, 6, 14, 0)
    early = [
        response(5000, [result("k"), result("old", url="http://o")], landed=t0),
        response(5001, [result("k", url="http://k"), result("n1")], landed=t0 + dt.timedelta(hours=1)),
    ]
    late = [
        response(4000, [result("k", url="http://late"), result("n2")], landed=t0 + dt.timedelta(days=9)),
        response(5001, [result("k", url="http://k"), result("n1")], landed=t0 + dt.timedelta(days=10)),
        response(5002, status=500, body=None, landed=t0 + dt.timedelta(days=10)),
    ]
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    store = PostingStore(str(tmp_path / "store"), seed=seed)
    checkpoint = str(tmp_path / "checkpoint")
    writer = landed.landed_batch_writer(store, "ingest")

    _landing(spark, inbox, [early])
    landed.run_stream(landed.read_landed_stream(spark, inbox, recursive=True), writer, checkpoint)
    after_first = store.state(spark)

    # A replayed micro-batch that already committed changes nothing.
    writer(responses_df(spark, early), after_first.streams["ingest"])
    assert store.state(spark).version == after_first.version

    _landing(spark, os.path.join(inbox, "later"), [late])
    # A second streaming query (its own checkpoint) over another folder has its own name.
    later_writer = landed.landed_batch_writer(store, "ingest-later")
    landed.run_stream(landed.read_landed_stream(spark, inbox + "/later", recursive=True), later_writer, str(tmp_path / "checkpoint2"))
    final = {r.source_id: r for r in store.current_postings(spark).collect()}
    assert set(final) == {"old", "k", "n1", "n2"}
    assert final["k"].id == 5000000 and final["k"].redirect_url == "http://k"
    assert final["old"].redirect_url == "http://o"
    assert final["n2"].id == 4000001

    # The same responses in one batch, in arrival order, give the same store.
    all_rows = responses_df(spark, early + late)
    batch = apply_ingest(load_store(spark, seed), first_sightings(sightings(all_rows), STREAM_ORDER))
    assert sorted(tuple(r) for r in batch.collect()) == sorted(tuple(r) for r in store.current_postings(spark).collect())


def test_stream_restart_resumes_from_checkpoint(spark, tmp_path):
    seed = write_seed(spark, str(tmp_path / "seed"), postings=[posting(1, "old")])
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    store = PostingStore(str(tmp_path / "store"), seed=seed)
    checkpoint = str(tmp_path / "checkpoint")
    writer = landed.landed_batch_writer(store, "ingest")
    _landing(spark, inbox, [[response(6000, [result("a")])]])
    landed.run_stream(landed.read_landed_stream(spark, inbox, max_files=1, recursive=True), writer, checkpoint)
    version = store.state(spark).version
    responses_df(spark, [response(6001, [result("b")])]).coalesce(1).write.parquet(os.path.join(inbox, "part-1"))
    landed.run_stream(landed.read_landed_stream(spark, inbox, max_files=1, recursive=True), writer, checkpoint)
    state = store.state(spark)
    assert state.version == version + 1
    assert sorted(r.source_id for r in store.current_postings(spark).collect()) == ["a", "b", "old"]
    assert store.processed_at(spark, state).count() == 2


def test_replay_adds_up_to_one_batch_run(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = PostingStore(os.path.join(str(spark.conf.get("spark.checkpoint.dir")), "tests", os.urandom(6).hex()), seed=root)
    responses, crawl = read_landed_responses(spark, root), read_crawl_pages(spark, root)
    weeks = jobs.replay_weekly_history(spark, store, responses, crawl).collect()
    assert [r.pull_week for r in weeks] == sorted(r.pull_week for r in weeks)
    once = PostingStore(os.path.join(str(spark.conf.get("spark.checkpoint.dir")), "tests", os.urandom(6).hex()), seed=root)
    outcome = jobs.ingest_job(spark, once, responses)
    assert sum(r.fetched for r in weeks) == outcome.stats["fetched"]
    assert sum(r.new_postings for r in weeks) == outcome.stats["new_postings"]
    assert store.current_postings(spark).count() == once.current_postings(spark).count()
    for r in weeks:
        assert r.enriched + r.skipped >= 0 and r.tagged <= r.scanned


def test_crawl_stream_fills_each_posting_once(spark, tmp_path):
    seed = write_seed(spark, str(tmp_path / "seed"), postings=[posting(1, "a", url="http://a"), posting(2, "b", url="http://b")])
    store = PostingStore(str(tmp_path / "store"), seed=seed)
    inbox = str(tmp_path / "crawl")
    schema = "fetch_id long, url string, fetched_at timestamp, status int, html string"
    first = [fetch(1, "http://a", LONG_PAGE), fetch(2, "http://zzz", LONG_PAGE)]
    second = [fetch(3, "http://a", LONG_PAGE.replace("Python", "Julia")), fetch(4, "http://nowhere", LONG_PAGE)]
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(inbox, f"drop-{i}"))
    source = landed.read_crawl_stream(spark, inbox, max_files=1, recursive=True)
    landed.run_stream(source, landed.crawl_batch_writer(store, "crawl"), str(tmp_path / "checkpoint"))
    got = {r.id: r.full_description for r in store.current_postings(spark).collect()}
    assert "Python" in got[1] and got[2] is None
    assert store.state(spark).streams["crawl"] == 1


def test_skill_batches_compact_to_the_same_rows(spark, tmp_path):
    seed = write_seed(spark, str(tmp_path / "seed"), postings=[posting(1, "a", description="Python"), posting(2, "b", description="nothing")])
    store = PostingStore(str(tmp_path / "store"), seed=seed)
    jobs.tag_job(spark, store, dt.date(2025, 1, 6))
    more = write_seed(spark, str(tmp_path / "more"), postings=[posting(3, "c", description="SQL and R")])
    from jobsight.operators.tagging import skill_rows_from, tag_texts, unprocessed_postings

    todo = unprocessed_postings(load_store(spark, more), store.current_skills(spark))
    folder = store.write_skills(skill_rows_from(tag_texts(todo), dt.date(2025, 1, 13)))
    store.commit(spark, store.state(spark), skills=store.state(spark).skills + (folder,))
    before = sorted(tuple(r) for r in store.current_skills(spark).collect())
    outcome = jobs.compact_skills_job(spark, store)
    assert outcome.stats["batches"] == 2 and len(outcome.state.skills) == 1
    assert sorted(tuple(r) for r in store.current_skills(spark).collect()) == before


def test_later_runs_rewrite_only_changed_partitions(spark, tmp_path):
    d1, d2, d3 = dt.date(2025, 1, 6), dt.date(2025, 1, 13), dt.date(2025, 1, 20)
    seed = write_seed(
        spark,
        str(tmp_path / "seed"),
        postings=[posting(1, "a", pulled=d1), posting(2, "b", pulled=d2), posting(3, "c", pulled=None)],
    )
    store = PostingStore(str(tmp_path / "store"), seed=seed)
    first = jobs.ingest_job(spark, store, responses_df(spark, [response(1000, [result("z")], pulled=d2)]))
    assert set(first.state.postings) == {"2025-01-06", "2025-01-13", "none"}
    rows = [response(2000, [result("a", url="http://a"), result("new")], pulled=d3)]
    second = jobs.ingest_job(spark, store, responses_df(spark, rows), first.state)
    before, after = first.state.postings, second.state.postings
    assert after["2025-01-13"] == before["2025-01-13"] and after["none"] == before["none"]
    assert after["2025-01-06"] != before["2025-01-06"] and "2025-01-20" in after
    got = sorted(tuple(r) for r in store.postings_at(spark, second.state).collect())
    full = PostingStore(str(tmp_path / "full"), seed=seed)
    everything = responses_df(spark, [response(1000, [result("z")], pulled=d2)] + rows)
    expected = sorted(tuple(r) for r in store.postings_at(spark, jobs.ingest_job(spark, full, everything).state).collect())
    assert got == expected
