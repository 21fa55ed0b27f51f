"""Physical plans: filters reach the scans, partitions are pruned, key
derivation stays on the JVM, per-term top-k is limited before the shuffle."""

import os
import tempfile

from crawlnote.plans import abuse, lookups
from crawlnote.sources.scans import read_partitioned, write_partitioned
from crawlnote.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def formatted(df):
    return df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted") and \
        df._jdf.queryExecution().explainString(df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"))


def test_lookup_filters_reach_both_scans(spark, sf_small):
    text = formatted(lookups.host_prefix_lookup(spark, sf_small, output=""))
    assert text.count("StringStartsWith(surt_host_name,com,example)") == 2
    text = formatted(lookups.host_history_lookup(spark, sf_small, output=""))
    assert text.count("EqualTo(surt_host_name,com,example)") == 2


def test_crawl_partition_pruned(spark, sf_small):
    root = tempfile.mkdtemp(prefix="plan-test-")
    path = os.path.join(root, "hi")
    write_partitioned(read_table(spark, sf_small, "host_index"), path, ["crawl"])
    df = read_partitioned(spark, path).where("crawl = 'CRAWL-2024-33'")
    text = formatted(df)
    assert "PartitionFilters: [isnotnull(crawl" in text and "CRAWL-2024-33" in text
    leaf = [f for f in read_partitioned(spark, path).inputFiles() if "crawl=CRAWL-2024-33" in f]
    assert {r.crawl for r in read_partitioned(spark, path, leaf).select("crawl").distinct().collect()} == {
        "CRAWL-2024-33"}


def test_batch_lookup_limits_before_shuffle(spark, sf_small):
    text = formatted(lookups.batch_prefix_lookup(spark, sf_small, output=""))
    assert text.count("WindowGroupLimit") >= 2


def test_batch_lookup_filters_reach_the_scan(spark, sf_small):
    text = formatted(lookups.batch_prefix_lookup(spark, sf_small, terms=["example.com", "example.org"], output=""))
    assert "In(url_host_tld, [com,org])" in text
    assert "Or(StringStartsWith(surt_host_name,com,example),StringStartsWith(surt_host_name,org,example))" in text


def test_domain_rollup_aggregates_before_join(spark, sf_small):
    text = formatted(abuse.flagged_captures_per_crawl(spark, sf_small))
    join_at = text.index("Join")
    assert "HashAggregate" in text[join_at:]


def test_lookup_on_partitioned_index(spark, sf_small):
    root = tempfile.mkdtemp(prefix="plan-test-")
    path = os.path.join(root, "hi")
    write_partitioned(read_table(spark, sf_small, "host_index"), path, ["crawl"])
    a = sorted(map(tuple, lookups.host_history_lookup(spark, sf_small, index=path).collect()))
    b = sorted(map(tuple, lookups.host_history_lookup(spark, sf_small).collect()))
    assert a == b and a
