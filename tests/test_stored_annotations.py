"""Annotations that are written once and used again."""

from collections import Counter

from crawlnote.plans import abuse
from crawlnote.plans.common import host_index
from crawlnote.sources.sinks import publish_annotation, read_published, write_bucketed


def test_a_rerun_replaces_the_output(spark, sf_tiny, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    first = abuse.sorted_annotation_write(spark, sf_tiny, str(tmp_path)).count()
    assert abuse.sorted_annotation_write(spark, sf_tiny, str(tmp_path)).count() == first > 0
    publish_annotation(spark.range(3).withColumnRenamed("id", "surt_host_name"), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 3 and (tmp_path / "notes.txt").read_text() == "not ours"


def test_stored_tables_join_without_a_shuffle(spark, sf_small, tmp_path):
    index = write_bucketed(host_index(spark, sf_small), "bucketed_index", str(tmp_path / "index"), buckets=4)
    flags = write_bucketed(abuse.abuse_flags(spark, sf_small), "bucketed_abuse", str(tmp_path / "abuse"), buckets=4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = abuse.malware_hosts(spark, sf_small, output="", index=index, annotation=flags)
        plan = stored._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, abuse.malware_hosts(spark, sf_small, output="").collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.sql("DROP TABLE bucketed_index")
        spark.sql("DROP TABLE bucketed_abuse")
