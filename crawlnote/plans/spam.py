"""Wiki spam-blacklist and URL-shortener flags per host.

The blacklists are regular expressions, one per line.  Lines that are a plain
domain pattern -- letters, digits, ``-`` and escaped dots, with at most one
alternation group -- are expanded into the domains they name; every other
line is reported as not expandable.  Expansion is a per-row array transform
(no Python), followed by a grouped flag pivot per host key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlnote.functions.keys import host_key
from crawlnote.plans.common import DEFAULT_CRAWL, annotate_index, host_index, sql_host_key
from crawlnote.session import scratch_dir
from crawlnote.sources.sinks import with_csv, write_sorted_annotation
from crawlnote.sources.tables import read_table

SPAM_FEEDS = ["wikipedia_spam", "wikipedia_shortener"]

# One label character or an escaped dot.
_ATOM = r"(?:[\p{L}\p{Nd}-]|\\\.)"
# A whole expandable pattern: atoms with at most one (a|b|...) group of atoms.
EXPANDABLE = rf"^{_ATOM}*+(?:\({_ATOM}++(?:\|{_ATOM}++)*+\))?+{_ATOM}*+$"


def expand_patterns(lines: DataFrame) -> DataFrame:
    """Expand blocklist pattern lines into ``(feed, file, line_no, domain,
    expanded)``; a line that cannot be expanded gives one row with a NULL
    domain and ``expanded`` false."""
    s = F.regexp_replace(F.col("line"), r"(?s)#.*$", "")
    s = F.regexp_replace(s, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
    t = F.replace(s, F.lit("\\b"), F.lit(""))
    t = F.regexp_replace(t, r"^\(\?:www\\\.\)\?", "")
    staged = lines.select("feed", "file", "line_no", s.alias("s"), t.alias("t")).where(F.col("s") != "")
    t = F.col("t")
    has_group = t.contains("(")
    prefix = F.substring_index(t, "(", 1)
    suffix = F.when(has_group, F.substring_index(t, ")", -1)).otherwise(F.lit(""))
    inside = F.regexp_extract(t, r"\(([^)]*)\)", 1)
    alts = F.when(has_group, F.split(inside, r"\|")).otherwise(F.array(F.lit("")))
    names = F.transform(alts, lambda a: F.lower(F.replace(F.concat(prefix, a, suffix), F.lit("\\."), F.lit("."))))
    names = F.array_distinct(F.filter(names, lambda d: d.contains(".")))
    ok = t.rlike(EXPANDABLE)
    out = staged.select(
        "feed", "file", "line_no",
        F.when(ok, names).otherwise(F.array(F.lit(None).cast("string"))).alias("domains"),
        ok.alias("expanded"),
    )
    return out.select("feed", "file", "line_no", F.explode("domains").alias("domain"), "expanded")


def expand_regex_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanded domains of the wiki spam and shortener lists, with the lines
    that cannot be expanded reported (``expanded`` false)."""
    lines = read_table(spark, data_dir, "list_lines").where(F.col("feed").isin(*SPAM_FEEDS))
    return expand_patterns(lines)


def spam_annotation(expanded: DataFrame) -> DataFrame:
    """One row per host key with never-null spam and shortener flags."""
    rows = expanded.where(F.col("expanded")).select("feed", host_key("domain").alias("surt_host_name"))
    rows = rows.where(F.col("surt_host_name").isNotNull())
    return rows.groupBy("surt_host_name").agg(
        *[F.bool_or(F.col("feed") == F.lit(f)).alias(f) for f in SPAM_FEEDS])


def spam_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spam annotation as a lazy plan."""
    return spam_annotation(expand_regex_blocklist(spark, data_dir))


def build_spam_flags(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build the spam annotation, written sorted by host key (into ``output``,
    or a new folder under the checkpoint folder)."""
    path = output or scratch_dir(spark, "spam-flags")
    write_sorted_annotation(spam_flags(spark, data_dir), path, "surt_host_name")
    return spark.read.parquet(path)


def shortener_hosts(spark: SparkSession, data_dir: str, crawl: str = DEFAULT_CRAWL,
                    output: str | None = None) -> DataFrame:
    """Index rows of one crawl whose host is a URL shortener."""
    idx = host_index(spark, data_dir).where(F.col("crawl") == F.lit(crawl))
    joined = annotate_index(idx, spam_flags(spark, data_dir), "surt_host_name", ["wikipedia_shortener"])
    out = joined.where(F.col("wikipedia_shortener")).select("surt_host_name", "crawl", "wikipedia_shortener")
    return with_csv(out, output)


def spam_ranked_hosts(spark: SparkSession, data_dir: str, crawl: str = DEFAULT_CRAWL,
                      output: str | None = None) -> DataFrame:
    """Well-ranked spam hosts of one crawl: the index inner-joined to link
    degrees, then left-joined to the spam flags."""
    idx = host_index(spark, data_dir)
    graph = read_table(spark, data_dir, "web_graph")
    step1 = annotate_index(idx, graph, ["surt_host_name", "crawl"], ["webgraph_outdegree", "webgraph_indegree"],
                           join_type="inner")
    step2 = annotate_index(step1, spam_flags(spark, data_dir), "surt_host_name", ["wikipedia_spam"])
    out = step2.where(F.col("wikipedia_spam") & (F.col("hcrank10") > 5) & (F.col("crawl") == F.lit(crawl))).select(
        "surt_host_name", "crawl", "wikipedia_spam", "hcrank10", "webgraph_outdegree", "webgraph_indegree")
    return with_csv(out, output)


# Reference SQL (DuckDB dialect, tables as views).
_SQL_ATOM = r"(?:[\p{L}\p{Nd}-]|\\\.)"

EXPAND_SQL = rf"""
WITH s AS (SELECT feed, file, line_no, regexp_replace(regexp_replace(line, '#.*$', ''), '^\s+|\s+$', '', 'g') AS s
           FROM list_lines WHERE feed IN ('wikipedia_spam', 'wikipedia_shortener')),
     t AS (SELECT feed, file, line_no, regexp_replace(replace(s, '\b', ''), '^\(\?:www\\\.\)\?', '') AS t
           FROM s WHERE s <> ''),
     p AS (SELECT *, regexp_full_match(t, '{_SQL_ATOM}*(?:\({_SQL_ATOM}+(?:\|{_SQL_ATOM}+)*\))?{_SQL_ATOM}*') AS ok,
                  contains(t, '(') AS g FROM t),
     e AS (SELECT feed, file, line_no, ok,
                  list_distinct(list_filter(list_transform(
                    CASE WHEN g THEN string_split(regexp_extract(t, '\(([^)]*)\)', 1), '|') ELSE [''] END,
                    lambda a: lower(replace(split_part(t, '(', 1) || a || CASE WHEN g THEN split_part(t, ')', 2)
                                                                        ELSE '' END, '\.', '.'))),
                    lambda d: contains(d, '.'))) AS ds
           FROM p)
SELECT feed, file, line_no, unnest(ds) AS domain, true AS expanded FROM e WHERE ok
UNION ALL
SELECT feed, file, line_no, NULL AS domain, false AS expanded FROM e WHERE NOT ok
"""

SPAM_FLAGS_SQL = f"""
WITH x AS (SELECT feed, {sql_host_key('domain')} AS k FROM ({EXPAND_SQL}) WHERE expanded)
SELECT k AS surt_host_name, bool_or(feed = 'wikipedia_spam') AS wikipedia_spam,
       bool_or(feed = 'wikipedia_shortener') AS wikipedia_shortener
FROM x WHERE k IS NOT NULL GROUP BY k
"""

SHORTENER_HOSTS_SQL = f"""
SELECT i.surt_host_name, i.crawl, s.wikipedia_shortener
FROM host_index i JOIN ({SPAM_FLAGS_SQL}) s ON i.surt_host_name = s.surt_host_name
WHERE i.crawl = '{DEFAULT_CRAWL}' AND s.wikipedia_shortener
"""

SPAM_RANKED_SQL = f"""
SELECT i.surt_host_name, i.crawl, s.wikipedia_spam, i.hcrank10, g.webgraph_outdegree, g.webgraph_indegree
FROM host_index i JOIN web_graph g ON i.surt_host_name = g.surt_host_name AND i.crawl = g.crawl
JOIN ({SPAM_FLAGS_SQL}) s ON i.surt_host_name = s.surt_host_name
WHERE s.wikipedia_spam AND i.hcrank10 > 5 AND i.crawl = '{DEFAULT_CRAWL}'
"""
