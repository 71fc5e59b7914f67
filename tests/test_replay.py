"""Weekly runs worked out together, against one refresh after the other (rows are made up)."""

import datetime as dt

from jobsight.plans import jobs
from jobsight.sources.store import PostingStore
from jobsight.sources.tables import read_crawl_pages, read_landed_responses
from tests.builders import LONG_PAGE, fetch, posting, response, result, skill, write_seed

WEEKS = [dt.date(2025, 1, day) for day in (6, 13, 20)]


def _at(week, hour=14):
    return dt.datetime.combine(WEEKS[week], dt.time(hour))


def test_replay_leaves_what_single_refreshes_leave(spark, tmp_path):
    page = lambda id, url, week: fetch(id, url, LONG_PAGE)[:2] + (_at(week),) + fetch(id, url, LONG_PAGE)[3:]
    seed = write_seed(
        spark,
        str(tmp_path / "seed"),
        postings=[
            posting(1, "a", description="nothing"),
            posting(2, "b", url="http://b", description=None),
            posting(3, "c", url="http://c", full="Tableau"),
            posting(4, "d", full="nothing", description="SQL"),
            posting(5, "e", url="http://never", description=None),
        ],
        skills=[skill(1, 3, "SQL"), skill(2, 2000000, "R")],
        crawl=[page(1, "http://b", 1), page(2, "http://a", 0), page(3, "http://n", 2), page(4, "http://b", 2)],
        responses=[
            response(1000, [result("n", description="nothing"), result("a")], landed=_at(0), pulled=WEEKS[0]),
            response(2000, [result("m", url="http://a", description="R"), result("a", url="http://a"), result("d", url="http://d")], landed=_at(1), pulled=WEEKS[1]),
            response(2001, status=500, body=None, landed=_at(1), pulled=WEEKS[1]),
            response(3000, [result("n", url="http://n"), result("o", description=None)], landed=_at(2), pulled=WEEKS[2]),
            response(2001, [result("late", description="Excel")], landed=_at(2), pulled=WEEKS[1]),
            response(1000, [result("again")], landed=_at(2, 15), pulled=WEEKS[0]),
        ],
    )
    responses, crawl = read_landed_responses(spark, seed), read_crawl_pages(spark, seed)
    together, single = (PostingStore(str(tmp_path / name), seed=seed) for name in ("together", "single"))
    found = [r.asDict() for r in jobs.replay_weekly_history(spark, together, responses, crawl).collect()]
    for i, week in enumerate(WEEKS):
        until = [_at(1, 0), _at(2, 0), dt.datetime(2026, 1, 1)][i]
        since = [dt.datetime(2024, 1, 1), _at(1, 0), _at(2, 0)][i]
        arrived = responses.where(f"landed_at >= '{since}' AND landed_at < '{until}'")
        state, counters = jobs.weekly_refresh(spark, single, arrived, crawl.where(f"fetched_at < '{until}'"), week)
        assert found[i] == {"pull_week": week, **counters}
        then = together.state(spark, i + 1)
        for table in ("postings_at", "skills_at", "processed_at", "quarantine_at", "pages_at"):
            rows = [sorted(map(str, getattr(s, table)(spark, at).collect())) for s, at in ((together, then), (single, state))]
            assert rows[0] == rows[1], (i, table)
