"""Merge jobs: N-way joins of annotation datasets written as one Parquet
dataset, with the output's row and column counts reported.

Each job writes its merge into ``output`` (default: a new folder under the
session's checkpoint folder) and returns the written dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlnote.operators.merge import merge
from crawlnote.plans.abuse import ABUSE_FLAGS_SQL, abuse_flags
from crawlnote.plans.scores import PAGE_SCORES_SQL, page_scores
from crawlnote.plans.tags import HOST_TAGS_SQL, host_tag_rows
from crawlnote.session import scratch_dir
from crawlnote.sources.sinks import write_parquet_counted
from crawlnote.sources.tables import read_table

HOST_CRAWL = ["surt_host_name", "crawl"]


def write_merge(spark: SparkSession, df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Write a merge result as one Parquet dataset, report its size and read it back."""
    path = output or scratch_dir(spark, name)
    write_parquet_counted(df, path)
    return spark.read.parquet(path)


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def merge_inner(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Link degrees and topic scores on host and crawl, keys in both only."""
    m = merge([_t(spark, data_dir, "web_graph"), _t(spark, data_dir, "host_topics")], HOST_CRAWL, "inner")
    return write_merge(spark, m, output, "merge-inner")


def merge_left(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every link-degree row with matching topic scores and index columns."""
    ins = [_t(spark, data_dir, n) for n in ("web_graph", "host_topics", "host_index")]
    return write_merge(spark, merge(ins, HOST_CRAWL, "left"), output, "merge-left")


def merge_outer(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Full outer merge of link degrees, topic scores and index rows on the
    coalesced host and crawl."""
    ins = [_t(spark, data_dir, n) for n in ("web_graph", "host_topics", "host_index")]
    return write_merge(spark, merge(ins, HOST_CRAWL, "outer"), output, "merge-outer")


def merge_outer_anchored(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Full outer merge where every input joins the first input's keys."""
    ins = [_t(spark, data_dir, n) for n in ("web_graph", "host_topics", "host_index")]
    return write_merge(spark, merge(ins, HOST_CRAWL, "outer", anchored=True), output, "merge-outer-anchored")


def merge_right(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every topic-score row with matching link degrees."""
    m = merge([_t(spark, data_dir, "web_graph"), _t(spark, data_dir, "host_topics")], HOST_CRAWL, "right")
    return write_merge(spark, m, output, "merge-right")


def merge_cross(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every language link paired with every crawl name of the index.

    The second input is the distinct crawl names, a set that grows by one per
    crawl rather than with the index, so the product is a broadcast nested
    loop over the first input with no shuffle.
    """
    crawls = _t(spark, data_dir, "host_index").select("crawl").distinct()
    m = merge([_t(spark, data_dir, "category_langlinks"), F.broadcast(crawls)], [], "cross")
    return write_merge(spark, m, output, "merge-cross")


def merge_annotations_outer(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Full outer merge of page scores, host tags and abuse flags on host
    key; clashing ``domain`` columns become ``domain``, ``domain_1``, ``domain_2``."""
    ins = [page_scores(spark, data_dir), host_tag_rows(spark, data_dir), abuse_flags(spark, data_dir)]
    return write_merge(spark, merge(ins, ["surt_host_name"], "outer"), output, "merge-annotations-outer")


# Reference SQL (DuckDB dialect, tables as views).
_GRAPH = "g.webgraph_outdegree, g.webgraph_indegree"
_TOPICS = "t.gneissweb_technology, t.gneissweb_science, t.gneissweb_education, t.gneissweb_medical, t.in_gneissweb"
_INDEX = "h.url_host_tld, h.url_host_registered_domain, h.hcrank, h.hcrank10"

MERGE_INNER_SQL = f"""
SELECT g.surt_host_name, g.crawl, {_GRAPH}, {_TOPICS}
FROM web_graph g JOIN host_topics t ON g.surt_host_name = t.surt_host_name AND g.crawl = t.crawl
"""

MERGE_LEFT_SQL = f"""
SELECT g.surt_host_name, g.crawl, {_GRAPH}, {_TOPICS}, {_INDEX}
FROM web_graph g
LEFT JOIN host_topics t ON g.surt_host_name = t.surt_host_name AND g.crawl = t.crawl
LEFT JOIN host_index h ON g.surt_host_name = h.surt_host_name AND g.crawl = h.crawl
"""

MERGE_OUTER_SQL = f"""
SELECT surt_host_name, crawl, {_GRAPH}, {_TOPICS}, {_INDEX}
FROM web_graph g
FULL JOIN host_topics t USING (surt_host_name, crawl)
FULL JOIN host_index h USING (surt_host_name, crawl)
"""

MERGE_OUTER_ANCHORED_SQL = f"""
SELECT coalesce(g.surt_host_name, t.surt_host_name, h.surt_host_name) AS surt_host_name,
       coalesce(g.crawl, t.crawl, h.crawl) AS crawl, {_GRAPH}, {_TOPICS}, {_INDEX}
FROM web_graph g
FULL JOIN host_topics t ON g.surt_host_name = t.surt_host_name AND g.crawl = t.crawl
FULL JOIN host_index h ON g.surt_host_name = h.surt_host_name AND g.crawl = h.crawl
"""

MERGE_RIGHT_SQL = f"""
SELECT t.surt_host_name, t.crawl, {_GRAPH}, {_TOPICS}
FROM web_graph g RIGHT JOIN host_topics t ON g.surt_host_name = t.surt_host_name AND g.crawl = t.crawl
"""

MERGE_CROSS_SQL = """
SELECT l.category, l.lang, l.title, c.crawl
FROM category_langlinks l CROSS JOIN (SELECT DISTINCT crawl FROM host_index) c
"""

MERGE_ANNOTATIONS_OUTER_SQL = f"""
WITH a AS ({PAGE_SCORES_SQL}), b AS ({HOST_TAGS_SQL}), c AS ({ABUSE_FLAGS_SQL})
SELECT coalesce(a.surt_host_name, b.surt_host_name, c.surt_host_name) AS surt_host_name, a.domain,
       a.fineweb_edu_pages, a.fineweb_edu_avg_score, a.fineweb_edu_max_score, a.fineweb_edu_avg_lang_score,
       b.domain AS domain_1, b.categories, c.domain AS domain_2,
       c.abuse_phishtank_phishing, c.abuse_urlhaus_malware, c.abuse_ut1_cryptojacking, c.abuse_ut1_ddos,
       c.abuse_ut1_malware, c.abuse_ut1_phishing
FROM a FULL JOIN b ON a.surt_host_name = b.surt_host_name
FULL JOIN c ON coalesce(a.surt_host_name, b.surt_host_name) = c.surt_host_name
"""
