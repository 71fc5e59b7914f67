"""Postings and the fetches of their pages (rows are made up)."""

from pyspark.sql import functions as F

from jobsight.operators import enrich
from jobsight.sources.tables import load_store, read_crawl_pages
from tests.builders import LONG_PAGE, fetch, posting, write_seed


def test_several_tasks_pair_the_postings_of_one_address(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(enrich, "POSTINGS_PER_SHARE", 2)
    shared = [posting(i, f"s{i}", url="http://all") for i in range(40)]
    others = [posting(50, "o", url="http://one"), posting(51, "n", url=None), posting(52, "u", url="http://none")]
    crawl = [fetch(1, "http://all", LONG_PAGE), fetch(2, "http://all", None), fetch(3, "http://one", LONG_PAGE), fetch(4, "http://new", LONG_PAGE)]
    seed = write_seed(spark, str(tmp_path / "seed"), postings=shared + others, crawl=crawl)
    # Tables this small would be broadcast or put into one task.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        pairs = enrich.attach_pages(load_store(spark, seed), read_crawl_pages(spark, seed))
        rows = pairs.select("id", "fetch_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((r.id, r.fetch_id) for r in rows) == sorted([(i, f) for i in range(40) for f in (1, 2)] + [(50, 3)])
    assert len({r.task for r in rows if r.id < 40}) > 1
