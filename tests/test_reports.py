"""Report semantics on hand-made postings and skill rows (all made up for the tests)."""

import datetime as dt

from jobsight import catalog
from jobsight.operators import integrity, reports
from jobsight.schemas import POSTING_SCHEMA, SKILL_SCHEMA
from tests.builders import posting, skill

D1, D2, D3 = dt.date(2025, 1, 6), dt.date(2025, 1, 13), dt.date(2025, 1, 20)


def frames(spark, postings, skills):
    return spark.createDataFrame(skills, SKILL_SCHEMA), spark.createDataFrame(postings, POSTING_SCHEMA)


def test_row_counts_and_distinct_counts_differ_on_repeats(spark):
    skills, store = frames(spark, [posting(1, "a")], [skill(1, 1, "SQL"), skill(2, 1, "SQL")])
    assert reports.top_skills(skills).first().postings == 2
    assert reports.top_skills_for_role(skills, store).where("role_option = 'All roles'").first().postings == 1


def test_top_skill_tie_goes_to_code_point_order(spark):
    skills, store = frames(
        spark,
        [posting(1, "a"), posting(2, "b")],
        [skill(1, 1, "pandas", "Analysis"), skill(2, 2, "Tableau", "Analysis")],
    )
    got = {r.role_option: (r.skill, r.postings) for r in reports.top_skill(skills, store).collect()}
    assert got["All roles"] == ("Tableau", 1)


def test_option_without_skills_gets_a_dash(spark):
    skills, store = frames(spark, [posting(1, "a", query="r1"), posting(2, "b", query="r2")], [skill(1, 1, "SQL")])
    got = {r.role_option: (r.skill, r.postings) for r in reports.top_skill(skills, store).collect()}
    assert got == {"All roles": ("SQL", 1), "r1": ("SQL", 1), "r2": ("—", None)}
    kpi = {r.role_option: r for r in reports.kpi_summary(skills, store).collect()}
    assert kpi["r2"].top_skill == "—" and kpi["r2"].skills_tracked == 0 and kpi["r2"].total_postings == 1


def test_category_shares_divide_by_category_counts(spark):
    skills, store = frames(
        spark,
        [posting(1, "a")],
        [skill(1, 1, "Python"), skill(2, 1, "SQL"), skill(3, 1, "AWS", "Cloud")],
    )
    got = {(r.role_option, r.category): (r.postings, r.share) for r in reports.category_breakdown(skills, store).collect()}
    assert got[("All roles", "Language")] == (1, 0.5) and got[("All roles", "Cloud")] == (1, 0.5)


def test_cumulative_trend_has_no_row_for_empty_dates(spark):
    rows = [posting(i, f"s{i}", pulled=D1) for i in range(2)] + [posting(10 + i, f"t{i}", pulled=D3) for i in range(3)]
    rows.append(posting(99, "u", pulled=D2, query="other"))
    store = spark.createDataFrame(rows, POSTING_SCHEMA)
    got = sorted((r.pulled_date, r.postings) for r in reports.cumulative_postings(store).collect()
                 if r.role_option == "entry level data analyst")
    assert got == [(D1, 2), (D3, 5)]
    available = {r.role_option: r.available for r in reports.trend_available(store).collect()}
    assert available == {"All roles": True, "entry level data analyst": True, "other": False}


def test_heatmap_zero_fills_roles_with_top_skills(spark):
    skills, store = frames(
        spark,
        [posting(1, "a", query="r1"), posting(2, "b", query="r2"), posting(3, "c", query=None)],
        [skill(1, 1, "SQL"), skill(2, 2, "Excel", "Analysis"), skill(3, 3, "R")],
    )
    got = {(r.role, r.skill): r.postings for r in reports.role_skill_heatmap(skills, store).collect()}
    assert got == {
        ("r1", "Excel"): 0, ("r1", "R"): 0, ("r1", "SQL"): 1,
        ("r2", "Excel"): 1, ("r2", "R"): 0, ("r2", "SQL"): 0,
    }
    wide = reports.role_skill_heatmap_wide(skills, store).orderBy("role").collect()
    assert [r.asDict() for r in wide][0] == {"label": "R1", "role": "r1", "Excel": 0, "R": 0, "SQL": 1}


def test_weekly_demand_and_rising_skills(spark):
    skills, store = frames(
        spark,
        [posting(1, "a", pulled=D1), posting(2, "b", pulled=D2), posting(3, "c", pulled=D2)],
        [skill(1, 1, "SQL"), skill(2, 2, "SQL"), skill(3, 3, "SQL"), skill(4, 3, "R"), skill(5, 3, "R")],
    )
    weekly = {(r.pulled_date, r.skill): r.postings for r in reports.weekly_skill_demand(skills, store).collect()}
    assert weekly == {(D1, "R"): 0, (D1, "SQL"): 1, (D2, "R"): 1, (D2, "SQL"): 2}
    rising = {r.skill: (r.previous, r.change) for r in reports.rising_skills(skills, store).collect()}
    assert rising == {"R": (0, 1), "SQL": (1, 1)}


def test_companies_are_compared_exactly(spark):
    store = spark.createDataFrame(
        [posting(1, "a", company="Acme"), posting(2, "b", company="ACME "), posting(3, "c", company="Acme"), posting(4, "d", company=None)],
        POSTING_SCHEMA,
    )
    got = [(r.rank, r.company, r.postings) for r in reports.top_companies(store).where("role_option = 'All roles'").orderBy("rank").collect()]
    assert got == [(1, "Acme", 2), (2, "ACME ", 1)]


def test_integrity_violations(spark):
    postings = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (3, None), (4, None)], "id long, source_id string")
    skills = spark.createDataFrame([skill(1, 9, "SQL"), skill(2, 9, "R"), skill(3, None, "R"), skill(4, 1, "R")], SKILL_SCHEMA)
    got = sorted(tuple(r) for r in integrity.store_integrity_violations(postings, skills).collect())
    assert got == [("duplicate_id", "1", 2), ("duplicate_source_id", "b", 2), ("orphan_skill", "9", 2)]


def test_approximate_counts_are_within_five_percent(spark):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    approx = {r.role_option: r.unique_companies for r in catalog.approx_distinct_companies(spark, root).collect()}
    exact = {r.role_option: r.unique_companies for r in catalog.kpi_summary(spark, root).collect()}
    assert set(approx) == set(exact)
    for option, n in exact.items():
        assert abs(approx[option] - n) <= 0.05 * n
    approx = {(r.search_query, r.skill): r.postings for r in catalog.approx_role_skill_postings(spark, root).collect()}
    joined = catalog.skills_with_postings(spark, root).where("search_query is not null")
    pairs = joined.select("search_query", "skill", "posting_id").distinct().groupBy("search_query", "skill").count()
    exact = {(r.search_query, r.skill): r["count"] for r in pairs.collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_dashboard_panels_agree_with_the_reports(spark, sf001):
    panels = catalog.dashboard_panels(spark, sf001).cache()
    kpi = {r.role_option: r for r in catalog.kpi_summary(spark, sf001).collect()}
    for r in panels.where("panel = 'kpi'").collect():
        if r.item == "top_skill":
            assert r.detail == kpi[r.role_option].top_skill
        else:
            assert r.value == getattr(kpi[r.role_option], r.item)
    bars = {(r.role_option, r.rank): (r.skill, r.postings) for r in catalog.top_skills_for_role(spark, sf001).collect()}
    got = {(r.role_option, r.rank): (r.item, int(r.value)) for r in panels.where("panel = 'top_skills'").collect()}
    assert got == bars
    header = {r.item: (r.value, r.detail) for r in panels.where("panel = 'header'").collect()}
    summary = catalog.dataset_summary(spark, sf001).first()
    assert header["postings"][0] == summary.postings and header["last_pull"][1] == summary.last_pull_text
    panels.unpersist()


def test_console_report_with_ties_repeats_orphans_and_no_role(spark):
    skills, store = frames(
        spark,
        [posting(1, "a", query="r1"), posting(2, "b", query="r2"), posting(3, "c", query=None)],
        [
            skill(1, 1, "SQL"), skill(2, 1, "SQL"), skill(3, 1, "Python"), skill(4, 2, "Python"),
            skill(5, 3, "AWS", "Cloud"), skill(6, 99, "AWS", "Cloud"), skill(7, 3, "pandas", "Analysis"), skill(8, 3, "Tableau", "Analysis"),
        ],
    )
    got = {(r.section, r.grp, r["rank"]): (r.skill, r.category, r.postings) for r in reports.skills_console_report(skills, store).collect()}
    assert got == {
        ("overall", None, 1): ("AWS", "Cloud", 2),
        ("overall", None, 2): ("Python", "Language", 2),
        ("overall", None, 3): ("SQL", "Language", 2),
        ("overall", None, 4): ("Tableau", "Analysis", 1),
        ("overall", None, 5): ("pandas", "Analysis", 1),
        ("role", "r1", 1): ("SQL", None, 2),
        ("role", "r1", 2): ("Python", None, 1),
        ("role", "r2", 1): ("Python", None, 1),
        ("category", "Analysis", 1): ("Tableau", "Analysis", 1),
        ("category", "Analysis", 2): ("pandas", "Analysis", 1),
        ("category", "Cloud", 1): ("AWS", "Cloud", 2),
        ("category", "Language", 1): ("Python", "Language", 2),
        ("category", "Language", 2): ("SQL", "Language", 2),
    }
    counts = {(r.search_query, r.skill): r.postings for r in reports.role_skill_counts(skills, store).collect()}
    assert counts == {("r1", "SQL"): 2, ("r1", "Python"): 1, ("r2", "Python"): 1, (None, "AWS"): 1, (None, "pandas"): 1, (None, "Tableau"): 1}
