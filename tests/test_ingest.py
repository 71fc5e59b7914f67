"""Ingest rules on hand-made landed responses (payloads are made up for the tests)."""

import datetime as dt


from jobsight.operators import ingest
from jobsight.plans import jobs
from jobsight.sources.responses import quarantined, sightings
from jobsight.sources.store import PostingStore
from jobsight.sources.tables import load_store
from tests.builders import posting, response, responses_df, result, write_seed


def test_dirty_payloads_are_set_aside_with_reasons(spark):
    rows = [
        response(1000, [result("a")]),
        response(1001, status=500, body=None),
        response(1002, status=429, body='{"error": "slow down"}'),
        response(1003, body=None),
        response(1004, body='{"results": [{"id": "b", "title": "cut'),
        response(1005, body=""),
        response(1006, body='{"count": 0}'),
        response(1007, body="[1, 2]"),
        response(1000, [result("a")]),
    ]
    got = {r.response_seq: r.reason for r in quarantined(responses_df(spark, rows)).collect()}
    assert got == {1001: "failed_status", 1002: "failed_status", 1003: "no_body", 1004: "undecodable", 1005: "undecodable", 1007: "undecodable"}


def test_flattening_keeps_nulls_and_id_forms(spark):
    payload = [
        result("x1", url="http://u/1"),
        result(12345, company=None),
        result(None, company=None),
        result(),
        {"id": "x2", "company": {}, "location": None, "salary_min": 50000, "salary_max": 61000.5, "created": "2025-01-01T00:00:00Z"},
    ]
    rows = [response(7000, payload), response(7000, payload), response(7001, body='{"results": null}')]
    out = ingest.flatten_search_results(responses_df(spark, rows)).orderBy("seq").collect()
    assert [r.seq for r in out] == [7000000, 7000001, 7000002, 7000003, 7000004]
    assert [r.position for r in out] == [0, 1, 2, 3, 4]
    assert [r.source_id for r in out] == ["x1", "12345", "None", "None", "x2"]
    assert out[1].company is None and out[4].company is None and out[4].location is None
    assert (out[4].salary_min, out[4].salary_max) == (50000.0, 61000.5)
    assert out[4].posted_date == "2025-01-01T00:00:00Z"


def test_first_sighting_wins_and_url_backfills(spark, tmp_path):
    seed = write_seed(
        spark,
        str(tmp_path / "seed"),
        postings=[posting(1, "old-no-url"), posting(2, "old-url", url="http://keep")],
    )
    rows = [
        response(2000, [result("k", title="first"), result("old-no-url"), result("old-url", url="http://new")], query="role A"),
        response(2001, [result("k", url="http://u1", title="second")], query="role B"),
        response(2002, [result("k", url="http://u2"), result("old-no-url", url="http://fill")], query="role C"),
    ]
    store = load_store(spark, seed)
    firsts = ingest.first_sightings(sightings(responses_df(spark, rows)))
    new = {r.source_id: r for r in ingest.new_postings_from(firsts, store).collect()}
    assert set(new) == {"k"}
    assert (new["k"].id, new["k"].title, new["k"].search_query, new["k"].redirect_url) == (2000000, "first", "role A", "http://u1")
    fills = {r.id: r.redirect_url for r in ingest.backfills_from(firsts, store).collect()}
    assert fills == {1: "http://fill"}
    after = {r.id: r for r in ingest.apply_ingest(store, firsts).collect()}
    assert after[1].redirect_url == "http://fill" and after[2].redirect_url == "http://keep"
    assert len(after) == 3


def test_ingest_counters_and_rerun_is_a_no_op(spark, tmp_path):
    seed = write_seed(spark, str(tmp_path / "seed"), postings=[posting(1, "s1")])
    rows = [
        response(3000, [result("s1", url="http://a"), result("s2"), result("s3")], query="q1"),
        response(3001, [result("s2"), result("s4")], query="q2"),
        response(3001, [result("s2"), result("s4")], query="q2"),
        response(3002, status=503, body=None, query="q3"),
    ]
    store = PostingStore(str(tmp_path / "store"), seed=seed)
    first = jobs.ingest_job(spark, store, responses_df(spark, rows))
    per_query = {r["search_query"]: (r["fetched"], r["new"]) for r in first.stats["per_query"]}
    assert per_query == {"q1": (3, 2), "q2": (2, 1), None: (5, 3)}
    snapshot = sorted(tuple(r) for r in store.current_postings(spark).collect())
    second = jobs.ingest_job(spark, store, responses_df(spark, rows))
    assert second.stats["new_postings"] == 0 and second.stats["fetched"] == 5
    assert sorted(tuple(r) for r in store.current_postings(spark).collect()) == snapshot
    assert store.quarantine_at(spark, second.state).select("response_seq").distinct().collect()[0][0] == 3002


def test_sightings_per_posting_counts_copies_once(spark, tmp_path):
    seed = write_seed(spark, str(tmp_path / "seed"), postings=[posting(1, "s1")])
    rows = [
        response(4000, [result("s1"), result()], query="q1"),
        response(4000, [result("s1"), result()], query="q1"),
        response(4001, [result("s1"), result(None)], query="q2"),
    ]
    got = {r.source_id: r for r in ingest.sightings_per_posting(responses_df(spark, rows), load_store(spark, seed)).collect()}
    assert (got["s1"].sightings, got["s1"].roles, got["s1"].first_seq, got["s1"].first_role, got["s1"].in_store) == (2, 2, 4000000, "q1", True)
    assert (got["None"].sightings, got["None"].roles, got["None"].in_store) == (2, 2, False)


def test_migrated_legacy_rows(spark, tmp_path):
    legacy = [
        (10, "l1", "t", "c", "loc", "d", None, None, "cat", "x", "2024-02-29", "q"),
        (11, "l2", "t", "c", "loc", "d", None, None, "cat", "x", "2024-02-30", None),
        (12, "l3", "t", "c", "loc", "d", None, None, "cat", "x", "03/04/2024", "q"),
        (13, "l4", "t", "c", "loc", "d", None, None, "cat", "x", "", "q"),
        (1, "clash", "t", "c", "loc", "d", None, None, "cat", "x", "2024-01-01", "q"),
    ]
    seed = write_seed(spark, str(tmp_path / "seed"), postings=[posting(1, "s1")], legacy=legacy)
    got = {r.id: r for r in load_store(spark, seed).collect()}
    assert got[10].pulled_date == dt.date(2024, 2, 29) and got[10].redirect_url is None and got[10].full_description is None
    assert got[11].pulled_date is None and got[12].pulled_date is None and got[13].pulled_date is None
    assert got[1].source_id == "s1" and len(got) == 5


def test_plans_have_no_python_udfs(spark, sf001):
    from jobsight import catalog

    for query in (catalog.extract_skills, catalog.usable_pages, catalog.new_postings, catalog.kpi_summary):
        plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_scans_read_only_needed_columns(spark, sf001):
    from jobsight import catalog

    plan = catalog.top_companies(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<company:string,search_query:string>" in plan or "ReadSchema: struct<id:bigint,company:string,search_query:string>" in plan
    assert "description" not in plan.split("stored_postings")[1].split("ReadSchema")[1].split("\n")[0]
