"""Reading the posting store and its inputs.

A table folder holds one Parquet dataset per table name
(`<root>/<name>.parquet`).  Every reader pins the schema it expects, so a
drifting file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.dates import strict_iso_date
from jobsight.schemas import (
    BOARD_SCHEMA,
    CRAWL_SCHEMA,
    LABELLED_SCHEMA,
    LANDED_RESPONSE_SCHEMA,
    LEGACY_READ_SCHEMA,
    POSTING_COLUMNS,
    POSTING_SCHEMA,
    SKILL_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_stored_postings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_postings", POSTING_SCHEMA)


def read_legacy_postings(spark: SparkSession, root: str) -> DataFrame:
    """Legacy rows read with the full current column set (page columns NULL)."""
    return read_table(spark, root, "legacy_postings", LEGACY_READ_SCHEMA)


def read_stored_skills(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_skills", SKILL_SCHEMA)


def read_landed_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_responses", LANDED_RESPONSE_SCHEMA)


def read_crawl_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_pages", CRAWL_SCHEMA)


def read_labelled_postings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labelled_postings", LABELLED_SCHEMA)


def read_board_postings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "board_postings", BOARD_SCHEMA)


def legacy_in_current_layout(legacy: DataFrame) -> DataFrame:
    """Pre-migration rows in the current layout.

    Page columns are NULL and the text pull date becomes a date only when it
    is a valid calendar date written exactly yyyy-MM-dd.
    """
    return legacy.select(
        *[
            F.lit(None).cast("string").alias(c)
            if c in ("full_description", "redirect_url")
            else strict_iso_date(F.col("pulled_date")).alias(c)
            if c == "pulled_date"
            else F.col(c)
            for c in POSTING_COLUMNS
        ]
    )


def stream_location(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file name (NULL for all files) that a file stream needs to read a whole table.

    A table is a folder of part files or a single file. A missing table is an error.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(f"no table {name} in {root}")
    return (str(path), None) if files.getFileStatus(path).isDirectory() else (root, f"{name}.parquet")


def combine_store(stored: DataFrame, legacy: DataFrame) -> DataFrame:
    """stored postings plus migrated legacy postings; stored rows win an id clash.

    Only legacy rows and the stored ids take part in the anti-join, so the
    wide stored rows are never shuffled for it.
    """
    stored_ids = stored.select("id")
    survivors = legacy.join(stored_ids, on="id", how="left_anti")
    return stored.select(*POSTING_COLUMNS).unionByName(legacy_in_current_layout(survivors))


def load_store(spark: SparkSession, root: str) -> DataFrame:
    """The posting store as the given tables describe it."""
    return combine_store(read_stored_postings(spark, root), read_legacy_postings(spark, root))


def all_posting_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every posting id of either layout (one column, may repeat)."""
    return read_stored_postings(spark, root).select("id").unionByName(read_legacy_postings(spark, root).select("id"))


# Reference SQL (DuckDB, tables registered as views under their names): the
# combined store as a CTE named `store`, for checking the queries above.
STORE_SQL = """
store AS (
    SELECT id, source_id, title, company, location, description, full_description, redirect_url,
           salary_min, salary_max, category, posted_date, pulled_date, search_query
    FROM stored_postings
    UNION ALL
    SELECT id, source_id, title, company, location, description,
           CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
           salary_min, salary_max, category, posted_date,
           CASE WHEN regexp_full_match(pulled_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(pulled_date, '%Y-%m-%d') AS DATE) END,
           search_query
    FROM legacy_postings l
    WHERE NOT EXISTS (SELECT 1 FROM stored_postings s WHERE s.id = l.id)
)"""

# Skill rows joined to store postings (needs `store`).
SKILL_POSTINGS_SQL = """
joined AS (
    SELECT k.id, k.posting_id, k.skill, k.category, p.search_query, p.pulled_date
    FROM stored_skills k JOIN store p ON k.posting_id = p.id
)"""

# Role options: 'All roles' over every posting, each role over its own.
OPTIONS_SQL = """
options AS (
    SELECT 'All roles' AS role_option
    UNION ALL
    SELECT DISTINCT search_query FROM store WHERE search_query IS NOT NULL
)"""

PARSE_PULLED_DATES_SQL = """
SELECT id, pulled_date AS pulled_text,
       CASE WHEN regexp_full_match(pulled_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(pulled_date, '%Y-%m-%d') AS DATE) END AS pulled_date
FROM legacy_postings
"""

MIGRATE_LEGACY_POSTINGS_SQL = "WITH " + STORE_SQL + "\nSELECT * FROM store"
