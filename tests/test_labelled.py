"""The trained tagger and the clean-up of typed titles and places (texts are made up for the tests)."""

import random

from jobsight import catalog
from jobsight.operators.cleaning import board_titles_locations

FILLER = "we are looking for a person who works well with others and likes data in a growing team near the river".split()


def judged(spark, count, seed):
    """Postings whose readers noted SQL and Kubernetes, the latter spelled in ways that no pattern knows."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        text, noted = rng.choices(FILLER, k=25), []
        for skill, ways in (("SQL", ["sql"]), ("Kubernetes", ["k8s", "container fleets"]), ("R", ["the r language"])):
            if rng.random() < 0.3:
                text.insert(rng.randrange(25), rng.choice(ways))
                noted.append(skill)
        rows.append((i, " ".join(text), noted))
    return spark.createDataFrame(rows, "id long, text string, noted array<string>")


def test_the_model_finds_more_than_the_patterns(spark, sf001):
    found = {r.tagger: r for r in catalog.skill_model_quality(spark, sf001.replace("sf0.01", "sf0.1")).collect()}
    assert found["model"].noted == found["patterns"].noted > 0
    assert found["model"].precision > 0.8 and found["model"].recall > 0.8
    assert found["model"].recall > found["patterns"].recall


def test_typed_titles_and_places_read_the_same(spark):
    rows = [
        (1, " \nBUSINESS\xa0ANALYST (REMOTE)", "kaula ,\tmn \n"),
        (2, "business analyst", "KAULA,MN"),
        (3, "Leadership program BI developer", "pel-wencor,  ost county, tx"),
        (4, "bi developer II", "Remote  "),
        (5, "Sr. Data Analyst", "Kaula, MN"),
        (6, None, None),
        (7, " \t", " , "),
        (8, "Data Analyst – Équipe données", "ÉVRY, FR"),
    ]
    found = {r.id: (r.title, r.location) for r in board_titles_locations(spark.createDataFrame(rows, "id long, title string, location string")).collect()}
    assert found == {
        1: ("Business Analyst", "Kaula, MN"),
        2: ("Business Analyst", "Kaula, MN"),
        3: ("Leadership program BI developer", "Pel-Wencor, Ost County, TX"),
        4: ("BI developer II", "Remote"),
        6: (None, None),
        7: (None, ","),
        8: ("Data Analyst – Équipe données", "Évry, FR"),
    }
