"""Decoding landed search-API responses.

A landed response is used when its status is 2xx/3xx and its body decodes as
a JSON object.  Its results (`body.results`, none when absent) are read with a
fixed schema, never inferred, and numbered from 0 in payload order.  A result's
`seq` is `response_seq * 1000 + position`, which orders sightings by request
and then by position without a global sort; a posting created from a sighting
takes that seq as its id.

A response can land several times, and later landings may differ.  Only its
earliest usable landing is used, or the one that an earlier run used already;
the others are marked as superseded, so that no two results share a seq.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.schemas import LANDED_RESPONSE_SCHEMA, SEARCH_PAYLOAD_SCHEMA

MAX_RESULTS_PER_RESPONSE = 1000
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

QUARANTINE_FAILED_STATUS = "failed_status"
QUARANTINE_NO_BODY = "no_body"
QUARANTINE_UNDECODABLE = "undecodable"
QUARANTINE_TOO_MANY_RESULTS = "too_many_results"
SUPERSEDED = "superseded"


def read_json_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses saved as JSON lines: one object per response, its payload as text in ``body``.

    A payload is text here, so a damaged one costs only its own response.
    """
    return spark.read.schema(LANDED_RESPONSE_SCHEMA).option("timestampFormat", JSON_TIMESTAMP).json(folder)


def status_ok(status: Column) -> Column:
    return (status >= 200) & (status < 400)


def _mark_superseded(decoded: DataFrame, taken: DataFrame | None) -> DataFrame:
    """Give usable landings that are not the one to use the reason `superseded`.

    The landing is chosen on narrow columns; only the few responses with more than
    one landing meet the payloads, which Spark does by a broadcast when they are few.
    """
    usable = decoded.where(F.col("reason").isNull())
    chosen = usable.groupBy("response_seq").agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
    chosen = chosen.withColumn("use", F.col("first"))
    if taken is not None:
        before = taken.groupBy("response_seq").agg(F.min("landed_at").alias("taken"))
        chosen = chosen.join(before, "response_seq", "left").withColumn("use", F.coalesce("taken", "first"))
    several = chosen.where("first < use OR last > use").select("response_seq", "use")
    spare = F.col("reason").isNull() & F.col("use").isNotNull() & (F.col("landed_at") != F.col("use"))
    marked = decoded.join(several, "response_seq", "left").withColumn("reason", F.when(spare, F.lit(SUPERSEDED)).otherwise(F.col("reason")))
    return marked.select(decoded.columns)


def decode_responses(responses: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Adds `payload` (the fixed-schema struct) and `reason` (NULL when used).

    `taken` holds the landings (response_seq, landed_at) that earlier runs used.

    JSON validity is checked on its own (`json_object_keys` is NULL for text
    that is not a JSON object), so a result field of an unexpected type only
    nulls that field instead of discarding the response.  That check stops at
    the end of the object, so the body must also stand as one element of an
    array and as a member of an object, which rules out text after it.  More
    results than `seq` has room for would take the next response's numbers, so
    such a response is set aside.
    """
    body = F.col("body")
    is_object = (
        F.json_object_keys(body).isNotNull()
        & F.json_object_keys(F.concat(F.lit('{"b":'), body, F.lit("}"))).isNotNull()
        & F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))
    )
    reason = (
        F.when(~status_ok(F.col("status")), F.lit(QUARANTINE_FAILED_STATUS))
        .when(F.col("body").isNull(), F.lit(QUARANTINE_NO_BODY))
        .when(~is_object, F.lit(QUARANTINE_UNDECODABLE))
    )
    parsed = responses.withColumn("reason", reason).withColumn(
        "payload",
        F.when(F.col("reason").isNull(), F.from_json(F.col("body"), SEARCH_PAYLOAD_SCHEMA)),
    )
    too_many = F.size("payload.results") > MAX_RESULTS_PER_RESPONSE
    parsed = parsed.withColumn("reason", F.when(too_many, F.lit(QUARANTINE_TOO_MANY_RESULTS)).otherwise(F.col("reason")))
    return _mark_superseded(parsed, taken)


def used_responses(responses: DataFrame, decoded: bool = False) -> DataFrame:
    """Used responses; pass `decoded=True` for a frame that went through decode_responses."""
    return (responses if decoded else decode_responses(responses)).where(F.col("reason").isNull())


def quarantined(responses: DataFrame, decoded: bool = False, by=()) -> DataFrame:
    """Responses that yield nothing, one row per response_seq (and `by`) with the reason.

    Copies of a response_seq collapse to one row with the earliest landing; a
    response_seq with any usable copy is used and never listed.  Only narrow
    columns are shuffled, the payloads never.
    """
    rows = (responses if decoded else decode_responses(responses)).select("response_seq", "landed_at", "status", "reason", *by)
    per_seq = rows.groupBy("response_seq", *by).agg(
        F.min("landed_at").alias("landed_at"),
        F.min_by(F.struct("status", "reason"), F.col("landed_at")).alias("first"),
        F.max((F.col("reason").isNull() | (F.col("reason") == SUPERSEDED)).cast("int")).alias("any_used"),
    )
    return per_seq.where(F.col("any_used") == 0).select(
        "response_seq", "landed_at", F.col("first.status").alias("status"), F.col("first.reason").alias("reason"), *by
    )


SIGHTING_COLUMNS = [
    "seq",
    "response_seq",
    "position",
    "source_id",
    "title",
    "company",
    "location",
    "description",
    "redirect_url",
    "salary_min",
    "salary_max",
    "category",
    "posted_date",
    "pulled_date",
    "search_query",
]


def sightings(responses: DataFrame, keep=("landed_at",), decoded: bool = False) -> DataFrame:
    """One row per result of a used response (equal copies of a landing repeat).

    source_id is the result's id as text, with a missing or null id written
    'None', so all id-less results share one posting.
    """
    used = used_responses(responses, decoded)
    exploded = used.select(
        "response_seq",
        "pulled_date",
        "search_query",
        *keep,
        F.posexplode(F.col("payload.results")).alias("position", "r"),
    )
    return exploded.select(
        (F.col("response_seq") * MAX_RESULTS_PER_RESPONSE + F.col("position")).alias("seq"),
        "response_seq",
        F.col("position").cast("int").alias("position"),
        F.coalesce(F.col("r.id"), F.lit("None")).alias("source_id"),
        F.col("r.title").alias("title"),
        F.col("r.company.display_name").alias("company"),
        F.col("r.location.display_name").alias("location"),
        F.col("r.description").alias("description"),
        F.col("r.redirect_url").alias("redirect_url"),
        F.col("r.salary_min").alias("salary_min"),
        F.col("r.salary_max").alias("salary_max"),
        F.col("r.category.label").alias("category"),
        F.col("r.created").alias("posted_date"),
        "pulled_date",
        "search_query",
        *keep,
    )


def result_counts(responses: DataFrame, decoded: bool = False, by=()) -> DataFrame:
    """(response_seq, *by, search_query, results) per used response, copies once.

    The dedup shuffles only these three narrow columns, never the payloads.
    """
    used = used_responses(responses, decoded).select(
        "response_seq",
        "search_query",
        F.when(F.col("payload.results").isNull(), F.lit(0)).otherwise(F.size(F.col("payload.results"))).alias("results"),
        *by,
    )
    return used.groupBy("response_seq", *by).agg(
        F.min("search_query").alias("search_query"),
        F.max("results").alias("results"),
    )
