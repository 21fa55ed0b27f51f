"""Index reports: registered-domain rollups, changes between crawls and between
list builds, the newest captures of institutions, and hosts that lists spell or judge in
different ways.

The rollups are grouped aggregations that combine map-side before their shuffle, so
a registered domain with a large share of all hosts (a hosting domain with
user subdomains) reaches its reducer as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlnote.functions.keys import host_key
from crawlnote.plans.abuse import ABUSE_FLAGS, abuse_annotation, abuse_flags
from crawlnote.plans.common import annotate_index, host_index, url_index
from crawlnote.plans.institutions import INSTITUTIONS_SQL, institutions_annotation
from crawlnote.plans.reliability import reliability_flags
from crawlnote.plans.spam import spam_flags
from crawlnote.sources.feeds import csv_field
from crawlnote.sources.sinks import with_csv
from crawlnote.sources.tables import read_table


def registered_domain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl and registered domain (NULL forms its own group): hosts,
    hosts with link degrees, mean and max centrality rank, and total in- and
    out-degree of the domain's hosts."""
    idx = host_index(spark, data_dir)
    graph = read_table(spark, data_dir, "web_graph")
    joined = annotate_index(idx, graph, ["surt_host_name", "crawl"], ["webgraph_outdegree", "webgraph_indegree"])
    return joined.groupBy("crawl", "url_host_registered_domain").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.count("webgraph_indegree").alias("hosts_with_links"),
        F.avg("hcrank10").alias("mean_hcrank10"),
        F.max("hcrank10").alias("max_hcrank10"),
        F.coalesce(F.sum("webgraph_indegree"), F.lit(0)).cast("bigint").alias("total_indegree"),
        F.coalesce(F.sum("webgraph_outdegree"), F.lit(0)).cast("bigint").alias("total_outdegree"),
    )


def crawl_host_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each crawl and the crawl before it (crawl names in order): hosts
    that persist, appear and disappear between the two.

    The crawl names are a handful of rows; numbering them is a window over
    that small distinct set only.  Host presence is then one full outer join
    on ``(pair, host)``, shuffled by host.
    """
    hosts = host_index(spark, data_dir).select("surt_host_name", "crawl").distinct()
    crawls = hosts.select("crawl").distinct().withColumn("n", F.row_number().over(Window.orderBy("crawl")))
    prev = crawls.select(F.col("crawl").alias("previous_crawl"), (F.col("n") + 1).alias("n"))
    pairs = crawls.join(prev, "n").select("n", "crawl", "previous_crawl")
    before = hosts.join(F.broadcast(pairs.select("n", F.col("previous_crawl").alias("crawl"))), "crawl").select(
        "n", "surt_host_name", F.lit(True).alias("was"))
    after = hosts.join(F.broadcast(pairs.select("n", "crawl")), "crawl").select(
        "n", "surt_host_name", F.lit(True).alias("now"))
    both = before.join(after, ["n", "surt_host_name"], "full")
    counts = both.groupBy("n").agg(
        F.count_if(F.col("was") & F.col("now")).alias("persisted"),
        F.count_if(F.col("was").isNull()).alias("appeared"),
        F.count_if(F.col("now").isNull()).alias("disappeared"),
    )
    return pairs.join(counts, "n", "left").select(
        "crawl", "previous_crawl",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("persisted", "appeared", "disappeared")])


def link_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link degrees of every host in each crawl against the last earlier crawl
    that has it, to find hosts that gain or lose links suddenly."""
    host = Window.partitionBy("surt_host_name")
    before = host.orderBy("_nth").rangeBetween(-1, -1)
    graph = (read_table(spark, data_dir, "web_graph").where(F.col("surt_host_name").isNotNull() & F.col("crawl").isNotNull())
             .withColumn("_nth", F.dense_rank().over(host.orderBy("crawl"))))
    last = F.min(F.struct("crawl", "webgraph_indegree", "webgraph_outdegree")).over(before)
    return graph.withColumn("_last", last).where(F.col("_nth") > 1).select(
        "surt_host_name", "crawl", F.col("_last.crawl").alias("previous_crawl"),
        "webgraph_indegree", (F.col("webgraph_indegree") - F.col("_last.webgraph_indegree")).alias("indegree_change"),
        "webgraph_outdegree", (F.col("webgraph_outdegree") - F.col("_last.webgraph_outdegree")).alias("outdegree_change"))


def build_changes(lines: DataFrame) -> DataFrame:
    """Hosts that each build of the abuse annotation adds and drops against the
    build before it.

    ``lines`` are feed lines with the name of their ``build``; builds follow each
    other by name.  ``flags`` are those of the build that holds the host.  Every
    host of a build counts once for that build and once for the next one; where
    only one of the two counts arrives, the host has come or gone.
    """
    builds = [row["build"] for row in lines.select("build").distinct().orderBy("build").collect() if row["build"] is not None]
    changes = lines.sparkSession.createDataFrame([], "build string, surt_host_name string, change string, flags array<string>")
    for i, build in enumerate(builds):
        hosts = abuse_annotation(lines.where(F.col("build") == build))
        flags = F.array_compact(F.array(*(F.when(F.bool_or(flag), F.lit(flag)) for flag in sorted(ABUSE_FLAGS))))
        hosts = hosts.groupBy("surt_host_name").agg(flags.alias("flags"))
        for at, change in ((i, "added"), (i + 1, "dropped")):
            if 0 < at < len(builds):
                changes = changes.union(hosts.select(F.lit(builds[at]), "surt_host_name", F.lit(change), "flags"))
    return (changes.groupBy("build", "surt_host_name")
            .agg(F.count("*").alias("n"), F.any_value("change").alias("change"), F.any_value("flags").alias("flags"))
            .where("n = 1").drop("n"))


def annotation_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn of the abuse lists from build to build, to review before publishing."""
    return build_changes(read_table(spark, data_dir, "list_builds"))


def newest_page_captures(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The newest stored capture of every page on an institution's domain and the
    archive file that holds it, to plan an extraction.  On equal times the first
    file name wins, then the first crawl."""
    domains = institutions_annotation(spark, data_dir).select(F.col("domain").alias("url_host_registered_domain"))
    stored = url_index(spark, data_dir).where((F.col("subset") == "warc") & F.col("warc_filename").isNotNull())
    age = F.coalesce(-F.unix_micros(F.col("fetch_time").cast("timestamp")), F.lit(2**63 - 1))
    newest = F.min(F.struct(age.alias("age"), "warc_filename", "crawl", "fetch_time")).alias("newest")
    out = (stored.join(domains, "url_host_registered_domain", "left_semi").groupBy("url_surtkey").agg(newest)
           .select("url_surtkey", "newest.crawl", "newest.fetch_time", "newest.warc_filename"))
    return with_csv(out, output)


# Where the lists name a host: the number of the CSV field, or the whole line where there is none.
HOST_FIELDS = {"urlhaus": 2, "phishtank": 1, "tranco": 1, "majestic": 2, "cisa_gov": 0, "gsa_nongov": 0, "misinfo": 0}
WITH_HEADER = ["phishtank", "majestic", "cisa_gov", "gsa_nongov", "misinfo"]
PATTERN_LISTS = ["wikipedia_spam", "wikipedia_shortener"]


def listed_hosts(list_lines: DataFrame) -> DataFrame:
    """``feed, spelling, surt_host_name`` of every line that names a host, the host
    spelled as in the list, less outer white space.  Lists of patterns name none."""
    feed, line = F.col("feed"), F.col("line")
    fields = F.create_map(*(F.lit(x) for item in HOST_FIELDS.items() for x in item))
    value = F.when(feed.isin(*HOST_FIELDS), csv_field("line", F.element_at(fields, feed))).otherwise(line)
    address = F.regexp_extract(F.trim(value), r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#]*@)?([^/?#:]*)", 1)
    spelling = F.regexp_replace(F.when(feed.isin("urlhaus", "phishtank"), address).otherwise(value), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
    lines = list_lines.where(~feed.isin(*PATTERN_LISTS) & ~(feed.isin(*WITH_HEADER) & (F.col("line_no") == 1)) & ~line.rlike(r'^\s*"?#'))
    named = lines.select("feed", spelling.alias("spelling")).where(F.col("spelling").rlike(r"[^.]\.+[^.]"))
    return named.withColumn("surt_host_name", host_key("spelling"))


def host_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host keys that the lists spell in two or more ways, with the spellings, to audit
    how keys are derived."""
    hosts = listed_hosts(read_table(spark, data_dir, "list_lines")).select("surt_host_name", "spelling").distinct()
    return (hosts.groupBy("surt_host_name").agg(F.array_sort(F.collect_list("spelling")).alias("spellings"))
            .where(F.size("spellings") > 1))


def labels_of(annotation: DataFrame, flags: list[str]) -> DataFrame:
    """``surt_host_name, label`` for every one of ``flags`` that is true."""
    true = F.array_compact(F.array(*(F.when(F.col(flag), F.lit(flag)) for flag in flags)))
    return annotation.select("surt_host_name", F.explode(true).alias("label"))


def trusted_hosts_on_blocklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that one annotation vouches for and another blocks, with the lists on either
    side, to find false positives before filtering."""
    lists = listed_hosts(read_table(spark, data_dir, "list_lines")).where(F.col("feed").isin("cisa_gov", "gsa_nongov", "ifcn"))
    trusted = (labels_of(reliability_flags(spark, data_dir), ["wikipedia_generally_reliable"])
               .union(labels_of(institutions_annotation(spark, data_dir), ["is_university"])).union(lists.select("surt_host_name", "feed")))
    blocked = labels_of(abuse_flags(spark, data_dir), ABUSE_FLAGS).union(labels_of(spam_flags(spark, data_dir), ["wikipedia_spam"]))
    named = trusted.withColumn("trusts", F.lit(True)).union(blocked.withColumn("trusts", F.lit(False))).where("surt_host_name != ''")
    side = lambda trusts: F.array_sort(F.collect_set(F.when(F.col("trusts") == trusts, F.col("label"))))
    return (named.groupBy("surt_host_name").agg(side(True).alias("trusted_by"), side(False).alias("blocked_by"))
            .where((F.size("trusted_by") > 0) & (F.size("blocked_by") > 0)))


# Reference SQL (DuckDB dialect, tables as views).
REGISTERED_DOMAIN_ROLLUP_SQL = """
SELECT h.crawl, h.url_host_registered_domain, count(*)::BIGINT AS hosts,
       count(g.webgraph_indegree)::BIGINT AS hosts_with_links, avg(h.hcrank10) AS mean_hcrank10,
       max(h.hcrank10) AS max_hcrank10, coalesce(sum(g.webgraph_indegree), 0)::BIGINT AS total_indegree,
       coalesce(sum(g.webgraph_outdegree), 0)::BIGINT AS total_outdegree
FROM host_index h LEFT JOIN web_graph g ON h.surt_host_name = g.surt_host_name AND h.crawl = g.crawl
GROUP BY h.crawl, h.url_host_registered_domain
"""

CRAWL_HOST_CHURN_SQL = """
WITH hosts AS (SELECT DISTINCT surt_host_name, crawl FROM host_index),
     c AS (SELECT crawl, row_number() OVER (ORDER BY crawl) AS n FROM (SELECT DISTINCT crawl FROM hosts)),
     pairs AS (SELECT a.crawl, b.crawl AS previous_crawl FROM c a JOIN c b ON a.n = b.n + 1)
SELECT p.crawl, p.previous_crawl,
       (SELECT count(*) FROM hosts x JOIN hosts y ON x.surt_host_name = y.surt_host_name
         WHERE x.crawl = p.crawl AND y.crawl = p.previous_crawl)::BIGINT AS persisted,
       (SELECT count(*) FROM hosts x WHERE x.crawl = p.crawl AND NOT EXISTS
         (SELECT 1 FROM hosts y WHERE y.crawl = p.previous_crawl AND y.surt_host_name = x.surt_host_name))::BIGINT
         AS appeared,
       (SELECT count(*) FROM hosts y WHERE y.crawl = p.previous_crawl AND NOT EXISTS
         (SELECT 1 FROM hosts x WHERE x.crawl = p.crawl AND x.surt_host_name = y.surt_host_name))::BIGINT
         AS disappeared
FROM pairs p
"""

LINK_GROWTH_SQL = """
SELECT g.surt_host_name, g.crawl, p.crawl AS previous_crawl,
       g.webgraph_indegree, g.webgraph_indegree - p.webgraph_indegree AS indegree_change,
       g.webgraph_outdegree, g.webgraph_outdegree - p.webgraph_outdegree AS outdegree_change
FROM web_graph g JOIN (SELECT DISTINCT * FROM web_graph) p ON p.surt_host_name = g.surt_host_name
WHERE p.crawl = (SELECT max(e.crawl) FROM web_graph e WHERE e.surt_host_name = g.surt_host_name AND e.crawl < g.crawl)
"""

NEWEST_PAGE_CAPTURES_SQL = f"""
SELECT url_surtkey, crawl, fetch_time, warc_filename
FROM url_index
WHERE subset = 'warc' AND warc_filename IS NOT NULL
  AND url_host_registered_domain IN (SELECT domain FROM ({INSTITUTIONS_SQL}))
QUALIFY row_number() OVER (PARTITION BY url_surtkey ORDER BY fetch_time DESC NULLS LAST, warc_filename, crawl) = 1
"""
