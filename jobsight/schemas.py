"""Fixed schemas of the posting store, the skill table and landed payloads."""

from pyspark.sql import types as T

# Current layout of one stored posting, in column order.
POSTING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("full_description", T.StringType()),
        T.StructField("redirect_url", T.StringType()),
        T.StructField("salary_min", T.DoubleType()),
        T.StructField("salary_max", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("posted_date", T.StringType()),
        T.StructField("pulled_date", T.DateType()),
        T.StructField("search_query", T.StringType()),
    ]
)
POSTING_COLUMNS = [f.name for f in POSTING_SCHEMA.fields]

# Pre-migration posting layout: no page columns and the pull date as text.
LEGACY_POSTING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("salary_min", T.DoubleType()),
        T.StructField("salary_max", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("posted_date", T.StringType()),
        T.StructField("pulled_date", T.StringType()),
        T.StructField("search_query", T.StringType()),
    ]
)

# Reading pre-migration files with the full current layout: the page columns
# they lack come back NULL; the pull date is still text and is parsed after.
LEGACY_READ_SCHEMA = T.StructType(
    [T.StructField("pulled_date", T.StringType()) if f.name == "pulled_date" else f for f in POSTING_SCHEMA.fields]
)

# One row per (posting, skill) match.
SKILL_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("posting_id", T.LongType()),
        T.StructField("skill", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("extracted_date", T.DateType()),
    ]
)

# Rows a tagging run writes; the row id is left to the table.
SKILL_ROW_SCHEMA = T.StructType([f for f in SKILL_SCHEMA.fields if f.name != "id"])

LANDED_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_seq", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("pulled_date", T.DateType()),
        T.StructField("search_query", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

CRAWL_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)


def _display(name: str) -> T.StructField:
    return T.StructField(name, T.StructType([T.StructField("display_name", T.StringType())]))


# The part of a search-API result that the store keeps.  Keys not named here
# are ignored; a missing key or JSON null reads as NULL.  `id` is read as text
# so that numeric ids keep their digits.
SEARCH_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("redirect_url", T.StringType()),
        T.StructField("created", T.StringType()),
        T.StructField("salary_min", T.DoubleType()),
        T.StructField("salary_max", T.DoubleType()),
        _display("company"),
        _display("location"),
        T.StructField("category", T.StructType([T.StructField("label", T.StringType())])),
    ]
)

SEARCH_PAYLOAD_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(SEARCH_RESULT_SCHEMA))])

# Text of fetched pages; `usable` says whether it can replace a snippet, and only then is `text` kept.
PAGE_TEXT_SCHEMA = "fetch_id bigint, url string, fetched_at timestamp, usable boolean, text string"

# Skills that human readers noted for postings, and postings of a second board as employers typed them.
LABELLED_SCHEMA = "posting_id bigint, skills array<string>, held_out boolean"
BOARD_SCHEMA = "id bigint, title string, location string"
