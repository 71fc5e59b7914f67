"""Store versions of weekly runs and the figures reported on them (rows are made up)."""

import datetime as dt

from jobsight.plans import history
from jobsight.sources.store import PostingStore
from jobsight.sources.tables import read_crawl_pages, read_landed_responses
from tests.builders import LONG_PAGE, fetch, posting, response, result, skill, write_seed

D1, D2, D3, D4 = (dt.date(2025, 1, day) for day in (6, 13, 20, 27))


def _figures(spark, store):
    columns = ["version", "pulled_date", "total_postings", "new_postings", "unique_companies", "skills_tracked", "top_skill", "full_texts", "skill_rows"]
    found = history.version_figures(spark, store)
    assert found.columns == columns
    return [tuple(r) for r in found.orderBy("version").collect()]


def test_one_version_per_run_that_changes_something(spark, tmp_path):
    late = dt.datetime(2025, 1, 21)
    seed = write_seed(
        spark,
        str(tmp_path / "seed"),
        postings=[posting(1, "a", description="nothing"), posting(2, "b", description="nothing", company=None)],
        skills=[skill(1, 1, "SQL"), skill(2, 99, "R")],
        crawl=[fetch(1, "http://n", LONG_PAGE)],
        responses=[
            response(2000, [result("n", url="http://n", company="Bolt", description="R")], pulled=D2),
            response(1000, [result("c", description="SQL")], pulled=D1),
            # Only known postings: this run changes nothing.
            response(3000, [result("a"), result("c")], pulled=D3),
            # A later landing of a response that was used, under another pull date.
            response(1000, [result("late")], pulled=D3, landed=late),
            response(4000, [result("b", url="http://b")], pulled=D4),
        ],
    )
    store = PostingStore(str(tmp_path / "store"), seed=seed)
    history.refresh_per_pull_date(spark, store, read_landed_responses(spark, seed), read_crawl_pages(spark, seed))
    assert _figures(spark, store) == [
        (0, None, 2, None, 1, 1, "SQL", 0, 2),
        (1, D1, 3, 1, 1, 1, "SQL", 0, 3),
        (2, D2, 4, 1, 2, 3, "SQL", 1, 5),
        (3, D4, 4, 0, 2, 3, "SQL", 1, 5),
    ]
    # The same responses again change nothing, so no version is added.
    history.refresh_per_pull_date(spark, store, read_landed_responses(spark, seed), read_crawl_pages(spark, seed))
    assert store.versions(spark) == [1, 2, 3]


def test_no_responses_leave_only_the_seed(spark, tmp_path):
    seed = write_seed(spark, str(tmp_path / "seed"))
    store = PostingStore(str(tmp_path / "store"), seed=seed)
    history.refresh_per_pull_date(spark, store, read_landed_responses(spark, seed), read_crawl_pages(spark, seed))
    assert _figures(spark, store) == [(0, None, 0, None, 0, 0, "—", 0, 0)]


def _jobs_of(spark, tmp_path, days):
    """Spark jobs that a refresh over some pull dates starts."""
    name = f"dates-{len(days)}"
    rows = [response(1000 * i, [result(f"p{i}", description="SQL")], pulled=day) for i, day in enumerate(days, 1)]
    store = PostingStore(str(tmp_path / name), seed=write_seed(spark, str(tmp_path / f"{name}-seed"), responses=rows))
    spark.sparkContext.setJobGroup(name, name)
    try:
        history.refresh_per_pull_date(spark, store, read_landed_responses(spark, store.seed), read_crawl_pages(spark, store.seed))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(store.versions(spark)) == len(days)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def test_more_runs_take_no_more_jobs(spark, tmp_path):
    few, many = (_jobs_of(spark, tmp_path, [D1 + dt.timedelta(days=7 * i) for i in range(n)]) for n in (1, 6))
    assert many <= few + 5
