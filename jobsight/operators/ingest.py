"""Ingest: landed responses -> new postings, URL backfills and the new store.

The first sighting of a source_id wins: the posting is built from its
lowest-seq result, its id is that seq, and its redirect_url comes from the
lowest-seq result that has one.  A source_id already in the store keeps its
row, except that a NULL redirect_url is filled from its lowest-seq sighting
with a URL.  Per source_id the work is a `min` over structs ordered by the
arrival key, which Spark combines map-side, so a hot source_id (all id-less
results share 'None') never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.schemas import POSTING_COLUMNS
from jobsight.sources.responses import result_counts, sightings
from jobsight.sources.tables import STORE_SQL

# Fields a new posting copies from its first sighting.
SIGHTING_FIELDS = [
    "title",
    "company",
    "location",
    "description",
    "salary_min",
    "salary_max",
    "category",
    "posted_date",
    "pulled_date",
    "search_query",
]

# Arrival order of sightings: batch ingest orders by seq, which follows pull
# week, request and position; a stream orders by landing time first.
BATCH_ORDER = ["seq"]
STREAM_ORDER = ["landed_at", "response_seq", "position"]


def first_sightings(sights: DataFrame, order: list[str] = BATCH_ORDER) -> DataFrame:
    """Per source_id: `first` (struct of the earliest sighting) and `first_url`."""
    key = [F.col(c) for c in order]
    return sights.groupBy("source_id").agg(
        F.min(F.struct(*key, F.col("seq").alias("id_seq"), *[F.col(c) for c in SIGHTING_FIELDS])).alias("first"),
        F.min(F.when(F.col("redirect_url").isNotNull(), F.struct(*key, F.col("redirect_url").alias("url")))).alias(
            "first_url"
        ),
    )


def _new_posting_rows(firsts: DataFrame) -> DataFrame:
    return firsts.select(
        *[
            F.col("first.id_seq").alias("id")
            if c == "id"
            else F.col("source_id")
            if c == "source_id"
            else F.col("first_url.url").alias("redirect_url")
            if c == "redirect_url"
            else F.lit(None).cast("string").alias("full_description")
            if c == "full_description"
            else F.col(f"first.{c}").alias(c)
            for c in POSTING_COLUMNS
        ]
    )


def new_postings_from(firsts: DataFrame, store: DataFrame) -> DataFrame:
    """Postings for source_ids the store does not hold yet."""
    fresh = firsts.join(store.select("source_id"), on="source_id", how="left_anti")
    return _new_posting_rows(fresh)


def _backfill_rows(firsts: DataFrame, store: DataFrame) -> DataFrame:
    missing = store.where(F.col("redirect_url").isNull()).select("id", "source_id", "pulled_date")
    urls = firsts.where(F.col("first_url").isNotNull()).select("source_id", F.col("first_url.url").alias("redirect_url"))
    return missing.join(urls, on="source_id", how="inner")


def backfills_from(firsts: DataFrame, store: DataFrame) -> DataFrame:
    """(id, source_id, redirect_url) for stored postings whose URL is NULL."""
    return _backfill_rows(firsts, store).select("id", "source_id", "redirect_url")


def new_postings(responses: DataFrame, store: DataFrame) -> DataFrame:
    return new_postings_from(first_sightings(sightings(responses)), store)


def backfill_redirect_urls(responses: DataFrame, store: DataFrame) -> DataFrame:
    return backfills_from(first_sightings(sightings(responses)), store)


def with_ingested(postings: DataFrame, fills: DataFrame, fresh: DataFrame) -> DataFrame:
    """`postings`, which may be part of the store, with their missing URLs filled, and the new ones."""
    kept = postings.join(fills.select("id", "filled_url"), on="id", how="left").select(
        *[F.coalesce(F.col("redirect_url"), F.col("filled_url")).alias(c) if c == "redirect_url" else F.col(c) for c in POSTING_COLUMNS]
    )
    return kept.unionByName(fresh)


def apply_ingest(store: DataFrame, firsts: DataFrame) -> DataFrame:
    """The store after ingest: backfilled stored rows plus new postings.

    Only narrow (id, source_id) columns meet the run's sightings; the wide
    stored rows pick up their backfill in a join by id, which Spark turns into
    a broadcast join by its own size estimate.
    """
    return with_ingested(store, url_fills(firsts, store), new_postings_from(firsts, store))


def url_fills(firsts: DataFrame, store: DataFrame) -> DataFrame:
    """(id, filled_url, pulled_date): one backfilled URL per stored posting id."""
    rows = _backfill_rows(firsts, store).select("id", F.col("redirect_url").alias("filled_url"), "pulled_date")
    return rows.dropDuplicates(["id"])


def ingest_run_stats_from(responses: DataFrame, fresh: DataFrame, decoded: bool = False) -> DataFrame:
    """fetched and new per search query plus a total row (search_query NULL)."""
    fetched = result_counts(responses, decoded).groupBy("search_query").agg(F.sum("results").alias("fetched"))
    created = fresh.groupBy("search_query").agg(F.count(F.lit(1)).alias("new"))
    per_query = fetched.join(created, on="search_query", how="left").select(
        F.explode(F.array(F.struct("search_query", F.lit(False).alias("total")), F.struct(F.lit(None).cast("string").alias("search_query"), F.lit(True).alias("total")))).alias("k"),
        "fetched",
        "new",
    )
    # A zero row keeps the total there when no response was used.
    none = responses.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("search_query"), F.lit(True).alias("total"), F.lit(0).alias("fetched"), F.lit(0).alias("new")
    )
    rows = per_query.select("k.search_query", "k.total", "fetched", "new").unionByName(none)
    return rows.groupBy("search_query", "total").agg(
        F.coalesce(F.sum("fetched"), F.lit(0)).cast("long").alias("fetched"),
        F.coalesce(F.sum("new"), F.lit(0)).cast("long").alias("new"),
    ).drop("total")


def ingest_run_stats(responses: DataFrame, store: DataFrame) -> DataFrame:
    return ingest_run_stats_from(responses, new_postings(responses, store))


def sightings_per_posting(responses: DataFrame, store: DataFrame) -> DataFrame:
    """How often each source_id was seen, by how many roles, and who saw it first.

    Copies of a response are removed per result seq first (seq is unique per
    result, so that shuffle is evenly spread); the per-source_id aggregation
    then combines map-side.
    """
    sights = sightings(responses, keep=()).select("seq", "source_id", "search_query").dropDuplicates(["seq"])
    per_source = sights.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("search_query").alias("roles"),
        F.min(F.struct("seq", "search_query")).alias("first"),
    )
    stored = store.select("source_id").where(F.col("source_id").isNotNull()).distinct().withColumn("in_store", F.lit(True))
    return per_source.join(stored, on="source_id", how="left").select(
        "source_id",
        "sightings",
        "roles",
        F.col("first.seq").alias("first_seq"),
        F.col("first.search_query").alias("first_role"),
        F.coalesce(F.col("in_store"), F.lit(False)).alias("in_store"),
    )


def flatten_search_results(responses: DataFrame) -> DataFrame:
    """Every result of every used response as one posting-candidate row.

    Copies of a response_seq produce the same rows; they are removed per
    result seq.
    """
    from jobsight.sources.responses import SIGHTING_COLUMNS

    return sightings(responses, keep=()).select(*SIGHTING_COLUMNS).dropDuplicates(["seq"])


# --- reference SQL (DuckDB), used by the tests to check the operators above ---

# A response is used when it loaded and its body is a JSON object; each
# response_seq counts once (its earliest landing).
USED_RESPONSES_SQL = """
used AS (
    SELECT response_seq, landed_at, pulled_date, search_query, body FROM search_responses
    WHERE status >= 200 AND status < 400 AND body IS NOT NULL
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY response_seq ORDER BY landed_at) = 1
)"""

SIGHTINGS_SQL = USED_RESPONSES_SQL + """,
positions AS (
    SELECT response_seq, landed_at, pulled_date, search_query, body,
           unnest(range(CAST(coalesce(json_array_length(body, '$.results'), 0) AS BIGINT))) AS position
    FROM used
),
sightings AS (
    SELECT response_seq * 1000 + position AS seq, response_seq, CAST(position AS INTEGER) AS position, landed_at,
           coalesce(json_extract_string(r, '$.id'), 'None') AS source_id,
           json_extract_string(r, '$.title') AS title,
           json_extract_string(r, '$.company.display_name') AS company,
           json_extract_string(r, '$.location.display_name') AS location,
           json_extract_string(r, '$.description') AS description,
           json_extract_string(r, '$.redirect_url') AS redirect_url,
           TRY_CAST(json_extract(r, '$.salary_min') AS DOUBLE) AS salary_min,
           TRY_CAST(json_extract(r, '$.salary_max') AS DOUBLE) AS salary_max,
           json_extract_string(r, '$.category.label') AS category,
           json_extract_string(r, '$.created') AS posted_date,
           pulled_date, search_query
    FROM (SELECT *, json_extract(body, '$.results[' || position || ']') AS r FROM positions)
)"""

BATCH_ORDER_SQL = "seq"
STREAM_ORDER_SQL = "landed_at, response_seq, position"


def ingested_sql(order: str = BATCH_ORDER_SQL) -> str:
    """CTEs firsts, first_urls, fresh (new postings) and ingested (the store after ingest)."""
    return f""",
firsts AS (
    SELECT * FROM sightings QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY {order}) = 1
),
first_urls AS (
    SELECT source_id, redirect_url AS first_url FROM sightings WHERE redirect_url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY {order}) = 1
),
fresh AS (
    SELECT f.seq AS id, f.source_id, f.title, f.company, f.location, f.description,
           CAST(NULL AS VARCHAR) AS full_description, u.first_url AS redirect_url,
           f.salary_min, f.salary_max, f.category, f.posted_date, f.pulled_date, f.search_query
    FROM firsts f LEFT JOIN first_urls u ON u.source_id = f.source_id
    WHERE NOT EXISTS (SELECT 1 FROM store s WHERE s.source_id = f.source_id)
),
ingested AS (
    SELECT s.id, s.source_id, s.title, s.company, s.location, s.description, s.full_description,
           coalesce(s.redirect_url, u.first_url) AS redirect_url,
           s.salary_min, s.salary_max, s.category, s.posted_date, s.pulled_date, s.search_query
    FROM store s LEFT JOIN first_urls u ON u.source_id = s.source_id
    UNION ALL
    SELECT * FROM fresh
)"""


FLATTEN_SEARCH_RESULTS_SQL = "WITH " + SIGHTINGS_SQL + """
SELECT seq, response_seq, position, source_id, title, company, location, description, redirect_url,
       salary_min, salary_max, category, posted_date, pulled_date, search_query
FROM sightings
"""

QUARANTINED_RESPONSES_SQL = """
WITH r AS (
    SELECT response_seq, landed_at, status,
           CASE WHEN status < 200 OR status >= 400 THEN 'failed_status'
                WHEN body IS NULL THEN 'no_body'
                WHEN NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN 'undecodable'
           END AS reason
    FROM search_responses
)
SELECT response_seq, min(landed_at) AS landed_at, arg_min(status, landed_at) AS status,
       arg_min(reason, landed_at) AS reason
FROM r GROUP BY response_seq
HAVING count(*) FILTER (WHERE reason IS NULL) = 0
"""

NEW_POSTINGS_SQL = "WITH " + STORE_SQL + "," + SIGHTINGS_SQL + ingested_sql() + "\nSELECT * FROM fresh"

BACKFILL_REDIRECT_URLS_SQL = "WITH " + STORE_SQL + "," + SIGHTINGS_SQL + ingested_sql() + """
SELECT s.id, s.source_id, u.first_url AS redirect_url
FROM store s JOIN first_urls u ON u.source_id = s.source_id
WHERE s.redirect_url IS NULL
"""

INGEST_LANDED_RESPONSES_SQL = "WITH " + STORE_SQL + "," + SIGHTINGS_SQL + ingested_sql() + "\nSELECT * FROM ingested"

INGEST_RUN_STATS_SQL = "WITH " + STORE_SQL + "," + SIGHTINGS_SQL + ingested_sql() + """,
per_query AS (
    SELECT search_query, CAST(sum(coalesce(json_array_length(body, '$.results'), 0)) AS BIGINT) AS fetched
    FROM used GROUP BY search_query
),
created AS (SELECT search_query, count(*) AS new FROM fresh GROUP BY search_query)
SELECT p.search_query, p.fetched, CAST(coalesce(c.new, 0) AS BIGINT) AS new
FROM per_query p LEFT JOIN created c ON c.search_query = p.search_query
UNION ALL
SELECT NULL, CAST(coalesce(sum(fetched), 0) AS BIGINT), (SELECT CAST(count(*) AS BIGINT) FROM fresh) FROM per_query
"""

SIGHTINGS_PER_POSTING_SQL = "WITH " + STORE_SQL + "," + SIGHTINGS_SQL + """
SELECT source_id, CAST(count(*) AS BIGINT) AS sightings, CAST(count(DISTINCT search_query) AS BIGINT) AS roles,
       min(seq) AS first_seq, arg_min(search_query, seq) AS first_role,
       source_id IN (SELECT source_id FROM store WHERE source_id IS NOT NULL) AS in_store
FROM sightings GROUP BY source_id
"""
