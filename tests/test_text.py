"""Page text and skill matching on small hand-made rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from jobsight.functions.labels import role_label
from jobsight.functions.text import html_to_text
from jobsight.operators.tagging import extract_skills

HTML_CASES = [
    ("<p>a</p><p>b</p>", "a b"),
    ("a<script>x</script>b", "ab"),
    ("<STYLE>p{}\n</style>a", "a"),
    ("<script>x", "x"),
    ("R&amp;D", "R&amp;D"),
    ("1 < 2 and 3 > 2", "1 2"),
    ("a<!-- c -->b", "a b"),
    ("<Script type='t'>var a = 1;\n</SCRIPT>kept", "kept"),
    ("  lead and trail \n", "lead and trail"),
    ("<nav>Home</nav> body <footer>Footer</footer>", "Home body Footer"),
    ("", ""),
]


def _texts(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id long, text string")


def test_html_to_text_cases(spark):
    df = _texts(spark, [h for h, _ in HTML_CASES]).select("id", html_to_text(F.col("text")).alias("out"))
    got = {r.id: r.out for r in df.collect()}
    assert [got[i] for i in range(len(HTML_CASES))] == [want for _, want in HTML_CASES]


SKILL_CASES = [
    ("SQL, python and PYTHON", ["Python", "SQL"]),
    ("SQL Server", ["SQL", "SQL Server"]),
    ("SQLServer, MySQL", ["MySQL", "SQL Server"]),
    ("R&D team", ["R"]),
    ("you will excel", ["Excel"]),
    ("excellent communicator", []),
    ("pyspark, k8s, sklearn, PowerBI, cicd", ["Spark", "scikit-learn", "Power BI", "Kubernetes", "CI/CD"]),
    ("machine learning", ["Machine Learning"]),
    ("JavaScript, GitHub, r_x", []),
    ("LLMs, stakeholders, REST APIs, A/B tests", []),
    ("A/B testing and ab test, hypothesis test", ["A/B Testing", "Hypothesis Testing"]),
    ("scikit learn or scikit-learn or scikitlearn", ["scikit-learn"]),
    ("éré", []),
    ("Rétro R", ["R"]),
    ("", []),
]


@pytest.mark.parametrize("text,want", SKILL_CASES)
def test_skill_cases(spark, text, want):
    got = extract_skills(_texts(spark, [text])).first().skills
    assert list(got) == want


def test_role_labels(spark):
    roles = ["entry level data analyst", "junior business analyst", "data analyst intern", "Junior Data Engineer", " ENTRY LEVEL x-ray tech "]
    df = spark.createDataFrame([(r,) for r in roles], "role string").select("role", role_label(F.col("role")).alias("label"))
    got = {r.role: r.label for r in df.collect()}
    assert got == {
        "entry level data analyst": "Data Analyst",
        "junior business analyst": "Business Analyst",
        "data analyst intern": "Data Analyst Intern",
        "Junior Data Engineer": "Data Engineer",
        " ENTRY LEVEL x-ray tech ": "X-Ray Tech",
    }


def test_title_and_location_cleaning(spark):
    from jobsight.operators.cleaning import normalize_titles_locations
    from jobsight.schemas import POSTING_SCHEMA
    from tests.builders import posting

    rows = [
        posting(1, "a", title="Data  Analyst (Remote) [Req 12]", location=" springfield,  il "),
        posting(2, "b", title="Senior Data Analyst", location="Austin, TX"),
        posting(3, "c", title="Data Leader Program", location="Paris"),
        posting(4, "d", title="Lead, Data", location=None),
        posting(5, "e", title=None, location="Reno, nv"),
    ]
    out = {r.id: (r.title, r.location) for r in normalize_titles_locations(spark.createDataFrame(rows, POSTING_SCHEMA)).collect()}
    assert out == {1: ("Data Analyst", "springfield, IL"), 3: ("Data Leader Program", "Paris"), 5: (None, "Reno, NV")}
