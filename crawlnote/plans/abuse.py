"""Abuse annotation: malware, phishing and category blocklists per host.

Each feed is parsed in its own layout (see :mod:`crawlnote.sources.feeds`)
into distinct hosts; hosts are then pivoted into one row per host with one
boolean per feed.  The pivot is a single grouped aggregation with one
``bool_or`` per feed, combined map-side before the shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlnote.functions.keys import host_key
from crawlnote.session import scratch_dir
from crawlnote.plans.common import DEFAULT_CRAWL, annotate_index, host_index, sql_host_key, sql_hostname, url_index
from crawlnote.sources.feeds import feed_hosts as parse_feed_hosts
from crawlnote.sources.feeds import feed_label, line_verdicts
from crawlnote.sources.sinks import flag_counts, print_counts, publish_annotation, with_csv, write_sorted_annotation
from crawlnote.sources.tables import read_table

# Flag of each abuse feed, in column order.
ABUSE_FEEDS = [
    "phishtank_phishing",
    "urlhaus_malware",
    "ut1_cryptojacking",
    "ut1_ddos",
    "ut1_malware",
    "ut1_phishing",
]
ABUSE_FLAGS = [f"abuse_{f}" for f in ABUSE_FEEDS]


def feed_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(feed, host)`` pairs of the abuse feeds."""
    return parse_feed_hosts(read_table(spark, data_dir, "list_lines"))


def abuse_annotation(list_lines: DataFrame, feeds: Sequence[str] = ABUSE_FEEDS) -> DataFrame:
    """One row per distinct host over all feeds: ``surt_host_name, domain``
    and one never-null ``abuse_<feed>`` flag per feed."""
    hosts = parse_feed_hosts(list_lines).select(feed_label("feed").alias("label"), "host")
    flags = [F.bool_or(F.col("label") == F.lit(f)).alias(f"abuse_{f}") for f in feeds]
    per_host = hosts.groupBy("host").agg(*flags)
    out = per_host.select(host_key("host").alias("surt_host_name"), F.col("host").alias("domain"),
                          *[F.col(f"abuse_{f}") for f in feeds])
    return out.where(F.col("surt_host_name").isNotNull())


def abuse_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The abuse annotation as a lazy plan over the feed lines."""
    return abuse_annotation(read_table(spark, data_dir, "list_lines"))


def build_abuse_flags(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build the abuse annotation: write it as Parquet sorted by host key
    (into ``output``, or a new folder under the checkpoint folder), print the
    true count of each flag, and return the written table."""
    path = output or scratch_dir(spark, "abuse-flags")
    counts = write_sorted_annotation(abuse_flags(spark, data_dir), path, "surt_host_name",
                                     metrics=flag_counts(ABUSE_FLAGS))
    print_counts(counts)
    return spark.read.parquet(path)


def abuse_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts flagged by each feed, plus the overlap of the two malware feeds."""
    ann = abuse_flags(spark, data_dir)
    both = "abuse_urlhaus_malware&abuse_ut1_malware"
    counts = ann.agg(
        *[F.count_if(F.col(c)).alias(c) for c in ABUSE_FLAGS],
        F.count_if(F.col("abuse_urlhaus_malware") & F.col("abuse_ut1_malware")).alias("both"),
    )
    pairs = [F.struct(F.lit(c).alias("measure"), F.col(c).alias("hosts")) for c in ABUSE_FLAGS]
    pairs.append(F.struct(F.lit(both).alias("measure"), F.col("both").alias("hosts")))
    return counts.select(F.explode(F.array(*pairs)).alias("m")).select("m.measure", "m.hosts")


def _flagged_index_rows(spark, data_dir, crawl, flags, output, index, annotation):
    ann = abuse_flags(spark, data_dir) if annotation is None else annotation
    idx = (host_index(spark, data_dir) if index is None else index).where(F.col("crawl") == F.lit(crawl))
    joined = annotate_index(idx, ann, "surt_host_name", flags)
    cond = F.col(flags[0]) | F.col(flags[1])
    out = joined.where(cond).select("surt_host_name", "crawl", *flags)
    return with_csv(out, output)


def malware_hosts(spark: SparkSession, data_dir: str, crawl: str = DEFAULT_CRAWL, output: str | None = None,
                  index: DataFrame | None = None, annotation: DataFrame | None = None) -> DataFrame:
    """Index rows of one crawl flagged by either malware feed.  ``index`` and ``annotation``
    are stored tables to use, in place of the host index and a new abuse annotation."""
    return _flagged_index_rows(spark, data_dir, crawl, ["abuse_urlhaus_malware", "abuse_ut1_malware"], output, index, annotation)


def phishing_hosts(spark: SparkSession, data_dir: str, crawl: str = DEFAULT_CRAWL, output: str | None = None,
                   index: DataFrame | None = None, annotation: DataFrame | None = None) -> DataFrame:
    """Index rows of one crawl flagged by either phishing feed; see :func:`malware_hosts`."""
    return _flagged_index_rows(spark, data_dir, crawl, ["abuse_phishtank_phishing", "abuse_ut1_phishing"], output, index, annotation)


def flagged_captures_per_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl and abuse flag, the captures whose registered domain the
    feed flags.

    Captures are first counted per (crawl, registered domain) with map-side
    partial aggregation, so a registered domain holding a large share of the
    index never reaches the join as raw rows; only the per-domain counts are
    joined to the annotation.
    """
    ann = abuse_flags(spark, data_dir)
    per_domain = url_index(spark, data_dir).groupBy("crawl", "url_host_registered_domain").agg(
        F.count(F.lit(1)).alias("n"))
    ann_flags = ann.groupBy("domain").agg(*[F.bool_or(c).alias(c) for c in ABUSE_FLAGS])
    joined = per_domain.join(ann_flags, per_domain["url_host_registered_domain"] == ann_flags["domain"], "left")
    sums = joined.groupBy("crawl").agg(
        *[F.coalesce(F.sum(F.when(F.col(c), F.col("n"))), F.lit(0)).cast("bigint").alias(c) for c in ABUSE_FLAGS])
    pairs = [F.struct(F.lit(c).alias("flag"), F.col(c).alias("captures")) for c in ABUSE_FLAGS]
    return sums.select("crawl", F.explode(F.array(*pairs)).alias("p")).select("crawl", "p.flag", "p.captures")


def sorted_annotation_write(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the abuse annotation range-split and sorted by host key, and read it back.
    A rerun into the same ``output`` takes the place of the version before (see
    :func:`crawlnote.sources.sinks.publish_annotation`); without ``output``, every run has
    a new folder under the checkpoint folder."""
    return publish_annotation(abuse_flags(spark, data_dir), output or scratch_dir(spark, "abuse-sorted"))


def rejected_feed_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Quarantine the blocklist lines that should name a host but give none, so that
    no input is lost silently: write them as a table (into ``output``, or a new folder
    under the checkpoint folder), print how many lines of each feed were accepted, left
    out and rejected, and return the written table."""
    path = output or scratch_dir(spark, "rejected-lines")
    checked = line_verdicts(read_table(spark, data_dir, "list_lines"))
    checked.where("verdict = 'rejected'").drop("verdict").write.parquet(path)
    counts = checked.groupBy("feed", "verdict").count().orderBy("feed", "verdict").collect()  # three rows a feed at most
    print_counts({f"{row['feed']}, {row['verdict']}": row["count"] for row in counts})
    return spark.read.parquet(path)


def host_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host keys of every distinct trimmed domain listed in the category
    blocklists and the fact-checker list."""
    lines = read_table(spark, data_dir, "list_lines")
    lines = lines.where((F.col("feed") == "ifcn") | F.col("feed").startswith("ut1/"))
    v = F.regexp_replace(F.col("line"), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
    vals = lines.select(v.alias("value")).where(F.col("value") != "").distinct()
    return vals.select("value", host_key("value").alias("surt_host_name"))


# Reference SQL (DuckDB dialect, tables as views).  Each CSV line is split
# into fields with one pattern and unquoted; hosts follow the same rules as
# the job (scheme required, userinfo and port dropped, outer dots trimmed).
_FIELDS = ("list_transform(regexp_extract_all(line, '(?:^|,)(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), lambda x: "
           "CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
           "THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END)")

FEED_HOSTS_SQL = f"""
WITH f AS (SELECT feed, file, line_no, line, {_FIELDS} AS fields FROM list_lines),
     hdr AS (SELECT file, list_position(fields, 'url') AS idx FROM f WHERE feed = 'phishtank' AND line_no = 1),
     hosts AS (
       SELECT feed, {sql_hostname('fields[3]')} AS host FROM f
       WHERE feed = 'urlhaus' AND len(fields) >= 3 AND NOT starts_with(fields[1], '#')
       UNION ALL
       SELECT f.feed, {sql_hostname('f.fields[h.idx]')} FROM f JOIN hdr h ON f.file = h.file
       WHERE f.feed = 'phishtank' AND f.line_no > 1 AND f.line <> '' AND h.idx > 0 AND len(f.fields) >= h.idx
       UNION ALL
       SELECT feed, CASE WHEN v <> '' AND NOT starts_with(v, '#') AND contains(trim(lower(v), '.'), '.')
                         THEN trim(lower(v), '.') END
       FROM (SELECT feed, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS v FROM list_lines
             WHERE starts_with(feed, 'ut1/')))
SELECT DISTINCT feed, host FROM hosts WHERE host IS NOT NULL AND host <> ''
"""

_LABEL = ("CASE WHEN feed = 'urlhaus' THEN 'urlhaus_malware' WHEN feed = 'phishtank' THEN 'phishtank_phishing' "
          "ELSE 'ut1_' || substr(feed, 5) END")

ABUSE_FLAGS_SQL = f"""
WITH h AS ({FEED_HOSTS_SQL}),
     g AS (SELECT host, {", ".join(f"bool_or({_LABEL} = '{f}') AS abuse_{f}" for f in ABUSE_FEEDS)}
           FROM h GROUP BY host)
SELECT {sql_host_key('host')} AS surt_host_name, host AS domain, {", ".join(ABUSE_FLAGS)}
FROM g WHERE {sql_host_key('host')} IS NOT NULL
"""

MALWARE_HOSTS_SQL = f"""
SELECT i.surt_host_name, i.crawl, a.abuse_urlhaus_malware, a.abuse_ut1_malware
FROM host_index i JOIN ({ABUSE_FLAGS_SQL}) a ON i.surt_host_name = a.surt_host_name
WHERE i.crawl = '{DEFAULT_CRAWL}' AND (a.abuse_urlhaus_malware OR a.abuse_ut1_malware)
"""

PHISHING_HOSTS_SQL = f"""
SELECT i.surt_host_name, i.crawl, a.abuse_phishtank_phishing, a.abuse_ut1_phishing
FROM host_index i JOIN ({ABUSE_FLAGS_SQL}) a ON i.surt_host_name = a.surt_host_name
WHERE i.crawl = '{DEFAULT_CRAWL}' AND (a.abuse_phishtank_phishing OR a.abuse_ut1_phishing)
"""

ABUSE_COVERAGE_SQL = f"""
WITH a AS ({ABUSE_FLAGS_SQL})
{" UNION ALL ".join(f"SELECT '{c}' AS measure, count_if({c})::BIGINT AS hosts FROM a" for c in ABUSE_FLAGS)}
UNION ALL SELECT 'abuse_urlhaus_malware&abuse_ut1_malware', count_if(abuse_urlhaus_malware AND abuse_ut1_malware)::BIGINT
FROM a
"""

FLAGGED_CAPTURES_SQL = f"""
WITH a AS ({ABUSE_FLAGS_SQL}),
     j AS (SELECT u.crawl, {", ".join(f"coalesce(a.{c}, false) AS {c}" for c in ABUSE_FLAGS)}
           FROM url_index u LEFT JOIN a ON u.url_host_registered_domain = a.domain),
     c AS (SELECT DISTINCT crawl FROM url_index)
{" UNION ALL ".join(f"SELECT c.crawl, '{f}' AS flag, (SELECT count(*) FROM j WHERE j.crawl = c.crawl AND j.{f})::BIGINT AS captures FROM c" for f in ABUSE_FLAGS)}
"""

HOST_KEYS_SQL = f"""
WITH v AS (SELECT DISTINCT regexp_replace(line, '^[\\s\\x{{0B}}\\x{{1C}}-\\x{{1F}}\\x{{85}}\\p{{Z}}]+|[\\s\\x{{0B}}\\x{{1C}}-\\x{{1F}}\\x{{85}}\\p{{Z}}]+$', '', 'g') AS value
           FROM list_lines WHERE feed = 'ifcn' OR starts_with(feed, 'ut1/'))
SELECT value, {sql_host_key('value')} AS surt_host_name FROM v WHERE value <> ''
"""
