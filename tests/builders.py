"""Small hand-made tables for tests.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from jobsight.schemas import CRAWL_SCHEMA, LANDED_RESPONSE_SCHEMA, LEGACY_POSTING_SCHEMA, POSTING_SCHEMA, SKILL_SCHEMA

MONDAY = dt.date(2025, 1, 6)


def result(source_id=..., url=None, title="Data Analyst", company="Acme", description="Needs SQL", **extra):
    r = {"title": title, "company": {"display_name": company} if company is not None else None, "description": description}
    if source_id is not ...:
        r["id"] = source_id
    if url is not None:
        r["redirect_url"] = url
    r.update(extra)
    return r


def response(seq, results=None, query="entry level data analyst", status=200, body=..., landed=None, pulled=MONDAY):
    if body is ...:
        body = json.dumps({"results": results or []})
    landed = landed or dt.datetime(2025, 1, 6, 14, 0) + dt.timedelta(minutes=seq % 1000)
    return (seq, landed, pulled, query, status, body)


def responses_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, LANDED_RESPONSE_SCHEMA)


def posting(id, source_id, url=None, full=None, description="Needs SQL", query="entry level data analyst", pulled=MONDAY, company="Acme", **extra):
    values = {
        "id": id,
        "source_id": source_id,
        "title": "Data Analyst",
        "company": company,
        "location": "Springfield",
        "description": description,
        "full_description": full,
        "redirect_url": url,
        "salary_min": None,
        "salary_max": None,
        "category": "IT Jobs",
        "posted_date": "2025-01-01T00:00:00Z",
        "pulled_date": pulled,
        "search_query": query,
    }
    values.update(extra)
    return tuple(values[f.name] for f in POSTING_SCHEMA.fields)


def skill(id, posting_id, name, category="Language", day=MONDAY):
    return (id, posting_id, name, category, day)


def fetch(fetch_id, url, html, status=200, at=None):
    return (fetch_id, url, at or dt.datetime(2025, 1, 7, 9, 0) + dt.timedelta(minutes=fetch_id), status, html)


def write_seed(spark: SparkSession, folder: str, postings=(), legacy=(), skills=(), crawl=(), responses=()):
    """Write the input tables of a store seed folder as Parquet."""
    os.makedirs(folder, exist_ok=True)
    tables = {
        "stored_postings": (postings, POSTING_SCHEMA),
        "legacy_postings": (legacy, LEGACY_POSTING_SCHEMA),
        "stored_skills": (skills, SKILL_SCHEMA),
        "crawl_pages": (crawl, CRAWL_SCHEMA),
        "search_responses": (responses, LANDED_RESPONSE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


LONG_PAGE = "<html><body><nav>Jobs</nav><p>" + "Work with Python and Airflow every day. " * 8 + "</p></body></html>"
