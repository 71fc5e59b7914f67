"""Enrichment: fill full_description of worklist postings from the crawl history.

The worklist is every store posting with a redirect_url and no full text.  A
fetch belongs to a posting when its url equals redirect_url exactly.  Each
worklist posting takes the page text of its earliest usable fetch (by
fetched_at, then fetch_id); without one it keeps NULL and stays on the
worklist for the next run.

Markup is reduced to text where it is read, so raw HTML never crosses the
network.  Reports take one earliest usable page per URL (a `min` that combines
map-side, so the hot landing URL shared by many postings is reduced before any
shuffle).  Jobs keep the texts in the store's page table and strip only fetches
that it lacks; there, the page of each URL is chosen on narrow columns and only
the chosen texts are moved.  Either way the join back to the postings is
many-to-one on url and never pairs postings with fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions.text import MIN_PAGE_TEXT_LENGTH, fetch_is_usable, html_to_text, html_to_text_sql
from jobsight.schemas import POSTING_COLUMNS
from jobsight.sources.tables import STORE_SQL

#: Postings of one URL that meet its fetches together, and the most shares they are dealt into
#: (with more postings than that, the shares grow).
POSTINGS_PER_SHARE = 500
MOST_SHARES = 200


def filled_rows(store: DataFrame, pages: DataFrame) -> DataFrame:
    """Worklist rows of `store` that `pages` (url, text) gives text to."""
    work = store.where(F.col("redirect_url").isNotNull() & F.col("full_description").isNull())
    return work.join(pages.select("url"), work["redirect_url"] == pages["url"], "left_semi")


def worklist(store: DataFrame) -> DataFrame:
    """(id, redirect_url) of postings with a URL and no full text yet."""
    return store.where(F.col("redirect_url").isNotNull() & F.col("full_description").isNull()).select("id", "redirect_url")


def attach_pages(store: DataFrame, crawl: DataFrame) -> DataFrame:
    """Every (worklist posting, fetch of its URL) pair.

    Thousands of postings can share one landing URL, and each pairs with every
    fetch of it.  Such postings are dealt into shares by id, and each share meets
    its own copy of the URL's fetches, so that several tasks write the pairs.
    """
    work = worklist(store)
    busy = work.groupBy("redirect_url").count().where(F.col("count") > POSTINGS_PER_SHARE)
    busy = F.broadcast(busy.select(F.col("redirect_url").alias("busy_url"), F.least(F.ceil(F.col("count") / POSTINGS_PER_SHARE), F.lit(MOST_SHARES)).alias("shares")))
    dealt = work.join(busy, F.col("redirect_url") == F.col("busy_url"), "left").select(
        "id", "redirect_url", F.pmod(F.xxhash64("id"), F.coalesce("shares", F.lit(1))).alias("share")
    )
    last = F.coalesce("shares", F.lit(1)) - 1
    copies = crawl.join(busy, F.col("url") == F.col("busy_url"), "left").select(crawl["*"], F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("page_share"))
    return dealt.join(copies, (F.col("redirect_url") == F.col("url")) & (F.col("share") == F.col("page_share"))).select(
        "id", "fetch_id", "fetched_at", "status", "html"
    )


def page_texts(crawl: DataFrame) -> DataFrame:
    """(fetch_id, text) for every fetch that returned markup."""
    fetched = crawl.where(F.col("html").isNotNull())
    return fetched.select("fetch_id", html_to_text(F.col("html")).alias("text"))


def usable_pages(crawl: DataFrame, min_length: int = MIN_PAGE_TEXT_LENGTH) -> DataFrame:
    """(fetch_id, url, fetched_at, text) of fetches that loaded with enough text."""
    loaded = crawl.where((F.col("status") >= 200) & (F.col("status") < 400) & F.col("html").isNotNull())
    texts = loaded.select("fetch_id", "url", "fetched_at", "status", "html", html_to_text(F.col("html")).alias("text"))
    return texts.where(fetch_is_usable(F.col("status"), F.col("html"), F.col("text"), min_length)).select(
        "fetch_id", "url", "fetched_at", "text"
    )


def stripped_pages(crawl: DataFrame, min_length: int = MIN_PAGE_TEXT_LENGTH) -> DataFrame:
    """Rows of the page table: every fetch, and its text when that can replace a snippet."""
    text = html_to_text(F.col("html"))
    usable = F.coalesce(fetch_is_usable(F.col("status"), F.col("html"), text, min_length), F.lit(False))
    return crawl.select("fetch_id", "url", "fetched_at", usable.alias("usable"), F.when(usable, text).alias("text"))


def earliest_usable_page(crawl: DataFrame, min_length: int = MIN_PAGE_TEXT_LENGTH) -> DataFrame:
    """(url, text): the earliest usable fetch per URL."""
    return usable_pages(crawl, min_length).groupBy("url").agg(F.min(F.struct("fetched_at", "fetch_id", "text")).alias("page")).select(
        "url", F.col("page.text").alias("text")
    )


def page_table_texts(pages: DataFrame, work: DataFrame) -> DataFrame:
    """(url, text, fetched_at) of the earliest usable fetch per URL of `work`, from the page table."""
    first = pages.where("usable").groupBy("url").agg(F.min(F.struct("fetched_at", "fetch_id")).alias("first"))
    wanted = first.join(work.select(F.col("redirect_url").alias("url")), "url", "left_semi").select("url", "first.fetch_id", "first.fetched_at")
    return wanted.join(pages.select("fetch_id", "text"), "fetch_id").select("url", "text", "fetched_at")


def pages_to_fetch(store: DataFrame, crawl: DataFrame, min_length: int = MIN_PAGE_TEXT_LENGTH) -> DataFrame:
    """Worklist addresses without a usable fetch: postings waiting, attempts so far and the latest attempt.

    Markup is judged where it is read and only narrow columns are shuffled; both
    sides are one row per address before they meet.
    """
    waiting = worklist(store).groupBy(F.col("redirect_url").alias("url")).agg(F.count("*").alias("postings"))
    usable = F.coalesce(fetch_is_usable(F.col("status"), F.col("html"), html_to_text(F.col("html")), min_length), F.lit(False))
    tried = crawl.select("url", "fetch_id", "fetched_at", "status", usable.alias("usable")).groupBy("url").agg(
        F.count("*").alias("attempts"),
        F.max(F.struct("fetched_at", "fetch_id", "status")).alias("last"),
        F.max("usable").alias("done"),
    )
    todo = waiting.join(tried, "url", "left").where(~F.coalesce("done", F.lit(False)))
    return todo.select(
        "url",
        "postings",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("last.status").alias("last_status"),
    )


def page_updates(store: DataFrame, crawl: DataFrame, min_length: int = MIN_PAGE_TEXT_LENGTH) -> DataFrame:
    """(id, redirect_url, full_description) for every worklist posting; NULL text when skipped."""
    work = worklist(store)
    pages = earliest_usable_page(crawl, min_length)
    return work.join(pages, work["redirect_url"] == pages["url"], "left").select(
        "id", "redirect_url", F.col("text").alias("full_description")
    )


def apply_full_descriptions(store: DataFrame, crawl: DataFrame) -> DataFrame:
    """(id, full_description) for worklist postings that found a usable page."""
    return page_updates(store, crawl).where(F.col("full_description").isNotNull()).select("id", "full_description")


def enrich_run_stats(store: DataFrame, crawl: DataFrame) -> DataFrame:
    """Worklist postings with a usable page and without; no text is moved to count them."""
    urls = stripped_pages(crawl).where("usable").select("url", F.lit(True).alias("found")).distinct()
    work = worklist(store)
    return work.join(urls, work["redirect_url"] == urls["url"], "left").agg(
        F.count_if(F.col("found").isNotNull()).cast("long").alias("enriched"),
        F.count_if(F.col("found").isNull()).cast("long").alias("skipped"),
    )


def enrich_store(store: DataFrame, pages: DataFrame) -> DataFrame:
    """`store` with worklist postings' full_description filled where `pages` (url, text) can.

    Rows off the worklist pass through untouched (no shuffle); only worklist
    rows meet the per-URL pages.
    """
    on_worklist = F.col("redirect_url").isNotNull() & F.col("full_description").isNull()
    untouched = store.where(~on_worklist)
    work = store.where(on_worklist)
    filled = work.join(pages, work["redirect_url"] == pages["url"], "left").select(
        *[F.col("text").alias(c) if c == "full_description" else work[c] for c in POSTING_COLUMNS]
    )
    return untouched.select(*POSTING_COLUMNS).unionByName(filled)


# --- reference SQL (DuckDB), used by the tests to check the operators above ---


def pages_sql(source: str = "store") -> str:
    """CTEs pages, usable, best (earliest usable text per URL) and work (worklist of `source`)."""
    return f"""
pages AS (
    SELECT fetch_id, url, fetched_at, {html_to_text_sql('html')} AS text
    FROM crawl_pages
    WHERE status >= 200 AND status < 400 AND html IS NOT NULL
),
usable AS (SELECT * FROM pages WHERE length(text) >= {MIN_PAGE_TEXT_LENGTH}),
best AS (
    SELECT url, text FROM usable
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) = 1
),
work AS (SELECT id, redirect_url FROM {source} WHERE redirect_url IS NOT NULL AND full_description IS NULL)"""


def enriched_sql(source: str = "store") -> str:
    """CTE enriched: `source` with worklist full text filled from `best`."""
    return f""",
enriched AS (
    SELECT s.id, s.source_id, s.title, s.company, s.location, s.description,
           CASE WHEN s.redirect_url IS NOT NULL AND s.full_description IS NULL THEN b.text
                ELSE s.full_description END AS full_description,
           s.redirect_url, s.salary_min, s.salary_max, s.category, s.posted_date, s.pulled_date, s.search_query
    FROM {source} s LEFT JOIN best b ON b.url = s.redirect_url
)"""


UNENRICHED_POSTINGS_SQL = "WITH " + STORE_SQL + """
SELECT id, redirect_url FROM store WHERE redirect_url IS NOT NULL AND full_description IS NULL
"""

ATTACH_PAGES_SQL = "WITH " + STORE_SQL + """
SELECT s.id, c.fetch_id, c.fetched_at, c.status, c.html
FROM store s JOIN crawl_pages c ON c.url = s.redirect_url
WHERE s.redirect_url IS NOT NULL AND s.full_description IS NULL
"""

HTML_TO_TEXT_SQL = f"SELECT fetch_id, {html_to_text_sql('html')} AS text FROM crawl_pages WHERE html IS NOT NULL"

USABLE_PAGES_SQL = "WITH " + pages_sql() + "\nSELECT fetch_id, url, fetched_at, text FROM usable"

APPLY_FULL_DESCRIPTIONS_SQL = "WITH " + STORE_SQL + "," + pages_sql() + """
SELECT w.id, b.text AS full_description FROM work w JOIN best b ON b.url = w.redirect_url
"""

ENRICH_RUN_STATS_SQL = "WITH " + STORE_SQL + "," + pages_sql() + """
SELECT CAST(count(b.url) AS BIGINT) AS enriched, CAST(count(*) - count(b.url) AS BIGINT) AS skipped
FROM work w LEFT JOIN best b ON b.url = w.redirect_url
"""

ENRICH_FROM_CRAWL_SQL = "WITH " + STORE_SQL + "," + pages_sql() + enriched_sql() + "\nSELECT * FROM enriched"

STREAM_CRAWL_ENRICHMENT_SQL = "WITH " + STORE_SQL + "," + pages_sql() + enriched_sql() + "\nSELECT id, full_description FROM enriched"

PAGES_TO_FETCH_SQL = "WITH " + STORE_SQL + "," + pages_sql() + """,
tried AS (
    SELECT url, count(*) AS attempts, arg_max(fetched_at, (fetched_at, fetch_id)) AS last_fetched_at,
           arg_max(status, (fetched_at, fetch_id)) AS last_status
    FROM crawl_pages GROUP BY url
)
SELECT w.redirect_url AS url, count(*) AS postings, coalesce(any_value(t.attempts), 0) AS attempts,
       any_value(t.last_fetched_at) AS last_fetched_at, any_value(t.last_status) AS last_status
FROM work w LEFT JOIN tried t ON t.url = w.redirect_url
WHERE w.redirect_url NOT IN (SELECT url FROM usable)
GROUP BY w.redirect_url
"""
