"""Quality filter by importance resampling of hashed n-gram models.

Two generative models over hashed n-grams are compared: one of the labelled
texts worth keeping (the target), one of all labelled texts (the raw corpus).
A document's weight is the log ratio of the two over the n-grams it contains.
The filter then draws as many documents as the labels suggest are good, without
replacement and in proportion to their weights, by adding Gumbel noise and
taking the largest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from jobsight.llm.tables import saved
from jobsight.llm.words import find_words, mix, slices, spans

BUCKET_BITS = 20
LABELLED_ROWS = 50_000
GOOD_LOSS = 0.003
MIN_SIGMAS = 3.0


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every n-gram: words, word beginnings, word endings and immediate repeats."""
    plain = find_words(pc.utf8_lower(texts), letters_only=True)
    marked = find_words(texts)
    begin = spans(plain.data.astype(np.uint64) + np.uint64(1), plain.start, np.minimum(plain.start + 5, plain.stop))
    end = spans(marked.data.astype(np.uint64) + np.uint64(1), np.maximum(marked.start, marked.stop - 3), marked.stop)
    text = marked.texts()
    repeat = np.flatnonzero((marked.hashes[1:] == marked.hashes[:-1]) & (text[1:] == text[:-1]))
    parts = [plain.hashes, begin, end, np.zeros(len(repeat), dtype=np.uint64)]
    buckets = np.concatenate([mix(p, i + 1) >> np.uint64(64 - BUCKET_BITS) for i, p in enumerate(parts)])
    return buckets.astype(np.int64), np.concatenate([plain.texts(), plain.texts(), text, text[repeat]])


@F.arrow_udf(ArrayType(IntegerType()))
def _present(texts: pa.Array) -> pa.Array:
    """Distinct buckets of each text."""
    found, sizes = [np.empty(0, dtype=np.int32)], [np.zeros(1, dtype=np.int32)]
    for _, part in slices(texts):
        buckets, text = _ngrams(part.fill_null(""))
        text, buckets = np.divmod(np.unique((text << BUCKET_BITS) | buckets), 1 << BUCKET_BITS)
        found.append(buckets.astype(np.int32))
        sizes.append(np.bincount(text, minlength=len(part)).astype(np.int32))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes), dtype=np.int32)), pa.array(np.concatenate(found)))


def fit_ratio(labelled: DataFrame) -> np.ndarray:
    """Log ratio of target to raw model for every bucket, from columns ``text`` and ``good``.

    Documents count once per n-gram. Buckets whose count in the target is within
    ``MIN_SIGMAS`` standard deviations of what the raw model expects say nothing
    and weigh zero. The result has a fixed size, 2**BUCKET_BITS.
    """
    size = labelled.agg(F.count("*"), F.count(F.when(F.col("good"), 1))).first()
    ratio = np.zeros(1 << BUCKET_BITS)
    if not size[1]:
        return ratio
    share = size[1] / size[0]
    counts = labelled.select("good", F.explode(_present("text")).alias("bucket")).groupBy("bucket")
    counts = counts.agg(F.count(F.when(F.col("good"), 1)).alias("target"), (F.count("*") * share).alias("expected"))
    told = counts.where(F.abs(F.col("target") - F.col("expected")) > MIN_SIGMAS * F.sqrt("expected")).toArrow()
    target, expected = (told.column(c).to_numpy() for c in ("target", "expected"))
    ratio[told.column("bucket").to_numpy()] = np.log((target + 1) / (expected + 1))
    return ratio


def weights(ratio: np.ndarray):
    """Column function: log importance weight of a text; NULL counts as empty and weighs 0."""

    @F.arrow_udf(DoubleType())
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for at, part in slices(texts):
            buckets, text = _ngrams(part.fill_null(""))
            told = ratio[buckets] != 0
            text, buckets = np.divmod(np.unique((text[told] << BUCKET_BITS) | buckets[told]), 1 << BUCKET_BITS)
            out[at : at + len(part)] = np.bincount(text, ratio[buckets], minlength=len(part))
        return pa.array(out)

    return weigh


def kth_largest(df: DataFrame, column: str, k: int, gather: int = 1000) -> float:
    """The k-th largest value of a column of finite doubles, by narrowing a histogram."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while True:
        inside = df.where(F.col(column).between(low, high))
        if low == high or inside.count() <= gather:
            above = df.where(F.col(column) > high).count()
            rest = [r[0] for r in inside.select(column).orderBy(F.desc(column)).limit(gather).collect()]
            return rest[min(max(k - above, 1), len(rest)) - 1]
        width = (high - low) / gather
        bins = inside.groupBy(F.floor((F.col(column) - low) / width).alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        seen = df.where(F.col(column) > high).count()
        for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
            seen += row["n"]
            if seen >= k:
                break
        low, high = row["low"], row["high"]


def resample(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, good_loss: float = GOOD_LOSS) -> DataFrame:
    """The documents drawn: ``doc_id``, ``log_weight`` and ``draw`` (weight plus noise), one row each.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; rows with a NULL are
    not used. The models are fitted on at most ``labelled_rows`` of them, chosen
    by a hash; every document is weighed. As many are drawn as have a weight
    above that of all but ``good_loss`` of the good labelled documents. The
    noise depends on doc_id only, so a rerun draws the same documents. Without
    usable labels all documents stay. Rows without doc_id are left out, and rows
    that share a doc_id are judged by their lowest weight.
    """
    known = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")).where("doc_id IS NOT NULL AND good IS NOT NULL")
    known = known.groupBy("doc_id").agg(F.min("good").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    known = F.broadcast(saved(known, "quality-labels"))
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    ratio = fit_ratio(texts.join(known, "doc_id").select("text", "good"))

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = texts.select("doc_id", weights(ratio)("text").alias("log_weight")).groupBy("doc_id").agg(F.min("log_weight").alias("log_weight"))
    scored = saved(scored.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))), "quality-weights")
    good = scored.join(known, "doc_id").where("good").agg(F.percentile_approx("log_weight", good_loss, 100_000)).first()[0]
    if good is None:
        return scored
    size = scored.where(F.col("log_weight") >= good).count()
    return scored.where(F.col("draw") >= kth_largest(scored, "draw", size))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The drawn documents with all their columns."""
    return docs.join(resample(docs, labels).select("doc_id"), "doc_id", "left_semi").select(docs.columns)
