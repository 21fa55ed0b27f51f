"""Index queries: host lookups, capture joins, stacked annotations, top-k,
free SQL and coverage reports.

Each function declares one plan over the index and its annotations.  Filters
on the key and crawl reach the Parquet scans of both join sides (Catalyst
infers the right side's key filter from the join condition), and a ``crawl``
predicate prunes partitions when the index is stored partitioned by crawl.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlnote.functions.keys import normalize_term, with_normalized_terms
from crawlnote.operators.annotate import Annotation, stack_annotations
from crawlnote.operators.lookup import batch_prefix_lookup as run_batch_lookup
from crawlnote.operators.lookup import host_lookup, prefix_lookup, subtree_lookup
from crawlnote.plans.annotate import bind_where
from crawlnote.plans.abuse import ABUSE_FLAGS, ABUSE_FLAGS_SQL, abuse_flags
from crawlnote.plans.common import DEFAULT_CRAWL, annotate_index, host_index, sql_host_key, url_index, with_limit
from crawlnote.plans.scores import PAGE_SCORES_BY_KEY_SQL, PAGE_SCORES_SQL, page_scores, page_scores_keyed
from crawlnote.sources.feeds import ranking_list
from crawlnote.sources.sinks import with_csv, with_csv_per_term
from crawlnote.sources.tables import read_table

LOOKUP_COLUMNS = ["surt_host_name", "crawl", "hcrank10", "webgraph_outdegree", "webgraph_indegree"]
DEFAULT_TERM = "example.com"
DEFAULT_TERMS = ("example.com", "com,example,*", "org", "*.example.com", "com,,bad")


def _with_degrees(spark, data_dir, index: DataFrame) -> DataFrame:
    graph = read_table(spark, data_dir, "web_graph")
    return annotate_index(index, graph, ["surt_host_name", "crawl"], ["webgraph_outdegree", "webgraph_indegree"])


def host_history_lookup(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM,
                        output: str | None = None, index: str | None = None) -> DataFrame:
    """One host's rank and link degrees in every crawl, ordered by crawl.

    The term is normalized first (a bad term raises ``LookupTermError``); the
    key and implied TLD filter the index before the join.
    """
    key, tld = normalize_term(term)
    idx = host_lookup(host_index(spark, data_dir, index), key, tld)
    out = _with_degrees(spark, data_dir, idx).select(*LOOKUP_COLUMNS).orderBy("crawl")
    return with_csv(out, output, single_file=True)


def host_prefix_lookup(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM,
                       output: str | None = None, index: str | None = None) -> DataFrame:
    """Hosts whose key starts with the term's key, highest rank first."""
    key, tld = normalize_term(term)
    idx = prefix_lookup(host_index(spark, data_dir, index), key, tld)
    out = _with_degrees(spark, data_dir, idx).select(*LOOKUP_COLUMNS).orderBy(F.desc_nulls_last("hcrank10"))
    return with_csv(out, output, order=[F.desc_nulls_last("hcrank10")])


def host_subtree_lookup(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM,
                        output: str | None = None, index: str | None = None) -> DataFrame:
    """A host and all of its subdomains in every crawl."""
    key, _ = normalize_term(term)
    idx = subtree_lookup(host_index(spark, data_dir, index), key)
    out = _with_degrees(spark, data_dir, idx).select(*LOOKUP_COLUMNS).orderBy("surt_host_name", "crawl")
    return with_csv(out, output, order=["surt_host_name", "crawl"])


def batch_prefix_lookup(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS,
                        limit: int = 100, output: str | None = None) -> DataFrame:
    """Many prefix lookups in one scan of the index.

    Per term, the top ``limit`` hosts by rank (0: all).  Each term's rows are
    also written as CSV into ``output/term=<term>``, a term without a match as a
    header alone; terms that fail normalization are reported on stderr and give
    no rows.
    """
    order = [F.desc_nulls_last("hcrank10"), F.asc("surt_host_name"), F.asc("crawl")]
    rows, bad = run_batch_lookup(spark, host_index(spark, data_dir), terms, order, limit,
                                 annotate=lambda df: _with_degrees(spark, data_dir, df))
    answered = [t for t in dict.fromkeys(terms) if t not in dict(bad)]
    return with_csv_per_term(rows.select("term", *LOOKUP_COLUMNS), answered, output)


def normalize_lookup_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize a table of lookup terms built from every index host in
    several spellings (host, ``www.`` host, URL, wildcard, URL with a path,
    raw key, key wildcard, TLD)."""
    keys = host_index(spark, data_dir).select("surt_host_name").distinct()
    host = F.array_join(F.reverse(F.split("surt_host_name", ",")), ".")
    k = F.col("surt_host_name")
    forms = F.array(
        host,
        F.concat(F.lit("www."), host),
        F.concat(F.lit("http://"), host),
        F.concat(F.lit("*."), host),
        F.concat(F.lit("http://"), host, F.lit("/x")),
        k,
        F.concat(k, F.lit(",*")),
        F.substring_index(k, ",", 1),
    )
    terms = keys.select(F.explode(forms).alias("term")).distinct()
    return with_normalized_terms(terms, "term")


def free_sql_action(spark: SparkSession, data_dir: str,
                    sql: str = ("SELECT surt_host_name, crawl, hcrank10, webgraph_outdegree, webgraph_indegree "
                                "FROM joined WHERE surt_host_name LIKE '{argv}%' "
                                "ORDER BY hcrank10 DESC NULLS LAST, surt_host_name, crawl"),
                    args: Sequence[str] = ("com,example",), annotations: Sequence[Annotation] | None = None,
                    limit: int = 0, view: str = "joined") -> DataFrame:
    """Run user SQL over the view ``joined`` (index plus annotations).

    ``{argv}`` is the first argument and ``{argN}`` the N-th; they are bound
    as SQL parameters (never pasted into the text), also where they sit
    inside a quoted literal such as ``'{argv}%'``.  A positive ``limit``
    replaces a trailing ``LIMIT n``.  Without annotations, link degrees are
    joined on host and crawl.
    """
    idx = host_index(spark, data_dir)
    if annotations is None:
        annotations = [Annotation(read_table(spark, data_dir, "web_graph"), ["surt_host_name", "crawl"],
                                  ["webgraph_outdegree", "webgraph_indegree"])]
    stack_annotations(idx, annotations).createOrReplaceTempView(view)
    params = {f"arg{i + 1}": a for i, a in enumerate(args)}
    if args:
        params["argv"] = args[0]
    text = bind_where(sql, {k: k for k in params})
    if limit:
        text = with_limit(text, limit)
    return spark.sql(text, args={k: v for k, v in params.items() if f":{k}" in text})


def medical_hosts_in_crawl(spark: SparkSession, data_dir: str, crawl: str = DEFAULT_CRAWL,
                           output: str | None = None) -> DataFrame:
    """Hosts of one crawl with a medical topic score above 0.5."""
    topics = read_table(spark, data_dir, "host_topics")
    idx = host_index(spark, data_dir).where(F.col("crawl") == F.lit(crawl))
    cols = ["gneissweb_technology", "gneissweb_science", "gneissweb_education", "gneissweb_medical"]
    joined = annotate_index(idx, topics, ["surt_host_name", "crawl"], cols, join_type="inner")
    out = joined.where(F.col("gneissweb_medical") > 0.5).select("surt_host_name", "crawl", "hcrank", "hcrank10", *cols)
    return with_csv(out, output)


def medical_captures(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Captures with a medical score above 0.5, joined on URL key, crawl and
    fetch time by exact equality."""
    topics = read_table(spark, data_dir, "capture_topics")
    cols = ["gneissweb_technology", "gneissweb_science", "gneissweb_education", "gneissweb_medical"]
    joined = annotate_index(url_index(spark, data_dir), topics, ["url_surtkey", "crawl", "fetch_time"], cols,
                            join_type="inner")
    out = joined.where(F.col("gneissweb_medical") > 0.5).select("url_surtkey", "crawl", "fetch_time",
                                                                  "warc_filename", *cols)
    return with_csv(out, output)


def top_ranked_domains(spark: SparkSession, data_dir: str, k: int = 100, output: str | None = None) -> DataFrame:
    """The ``k`` index rows whose registered domain ranks highest in the
    popularity list; every subdomain inherits its domain's rank."""
    ranks = ranking_list(read_table(spark, data_dir, "list_lines"), "tranco")
    joined = annotate_index(host_index(spark, data_dir), ranks,
                            {"left": ["url_host_registered_domain"], "right": ["domain"]}, ["rank"])
    out = (joined.where(F.col("rank").isNotNull()).select("surt_host_name", "crawl", "rank")
           .orderBy("rank", "surt_host_name", "crawl").limit(k))
    return with_csv(out, output, single_file=True)


def stacked_annotations_top_k(spark: SparkSession, data_dir: str, crawl: str = DEFAULT_CRAWL, k: int = 100,
                              output: str | None = None) -> DataFrame:
    """One crawl's hosts with link degrees, topic scores, page scores and
    abuse flags stacked on, top ``k`` by in-degree."""
    idx = host_index(spark, data_dir).where(F.col("crawl") == F.lit(crawl))
    topics = read_table(spark, data_dir, "host_topics").distinct()
    abuse = abuse_flags(spark, data_dir).groupBy("surt_host_name").agg(
        *[F.bool_or(c).alias(c) for c in ABUSE_FLAGS])
    steps = [
        Annotation(read_table(spark, data_dir, "web_graph"), ["surt_host_name", "crawl"],
                   ["webgraph_outdegree", "webgraph_indegree"]),
        Annotation(topics, ["surt_host_name", "crawl"], ["gneissweb_medical"]),
        Annotation(page_scores_keyed(spark, data_dir), "surt_host_name", ["fineweb_edu_avg_score"]),
        Annotation(abuse, "surt_host_name", ["abuse_urlhaus_malware", "abuse_ut1_phishing"]),
    ]
    joined = stack_annotations(idx, steps)
    out = (joined.where(F.col("webgraph_indegree").isNotNull())
           .select("surt_host_name", "crawl", "hcrank10", "webgraph_indegree", "webgraph_outdegree",
                   "gneissweb_medical", "fineweb_edu_avg_score", "abuse_urlhaus_malware", "abuse_ut1_phishing")
           .orderBy(F.desc("webgraph_indegree"), "surt_host_name").limit(k))
    return with_csv(out, output, single_file=True)


def annotation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl, how many index rows each annotation covers.

    Each annotation is reduced to its distinct keys first, so a repeated key
    never counts an index row twice; the reductions are small next to the
    index and are joined as semi-membership flags.
    """
    idx = host_index(spark, data_dir).select("surt_host_name", "crawl")
    graph = read_table(spark, data_dir, "web_graph").select("surt_host_name", "crawl").distinct() \
        .withColumn("g", F.lit(True))
    topics = read_table(spark, data_dir, "host_topics").select("surt_host_name", "crawl").distinct() \
        .withColumn("t", F.lit(True))
    pages = page_scores(spark, data_dir).select("surt_host_name").distinct().withColumn("p", F.lit(True))
    abuse = abuse_flags(spark, data_dir).select("surt_host_name").distinct().withColumn("a", F.lit(True))
    j = (idx.join(graph, ["surt_host_name", "crawl"], "left")
         .join(topics, ["surt_host_name", "crawl"], "left")
         .join(pages, "surt_host_name", "left")
         .join(abuse, "surt_host_name", "left"))
    return j.groupBy("crawl").agg(
        F.count(F.lit(1)).alias("index_rows"),
        F.count_if(F.col("g").isNotNull()).alias("with_web_graph"),
        F.count_if(F.col("t").isNotNull()).alias("with_topics"),
        F.count_if(F.col("p").isNotNull()).alias("with_page_scores"),
        F.count_if(F.col("a").isNotNull()).alias("with_abuse"),
    )


def captures_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures, distinct URLs and distinct hosts per crawl and registered
    domain.  Spark splits each distinct count into a first aggregation keyed
    by the distinct values, so a registered domain holding a large share of
    the captures is spread over many tasks before the final per-domain
    combine."""
    ui = url_index(spark, data_dir)
    return ui.groupBy("crawl", "url_host_registered_domain").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct("url_surtkey").alias("urls"),
        F.count_distinct(F.substring_index("url_surtkey", ")", 1)).alias("hosts"),
    )


# Reference SQL (DuckDB dialect, tables as views) for the default parameters.
HOST_HISTORY_SQL = """
SELECT h.surt_host_name, h.crawl, h.hcrank10, g.webgraph_outdegree, g.webgraph_indegree
FROM host_index h LEFT JOIN web_graph g ON h.surt_host_name = g.surt_host_name AND h.crawl = g.crawl
WHERE h.surt_host_name = 'com,example' AND h.url_host_tld = 'com'
ORDER BY h.crawl
"""

HOST_PREFIX_SQL = """
SELECT h.surt_host_name, h.crawl, h.hcrank10, g.webgraph_outdegree, g.webgraph_indegree
FROM host_index h LEFT JOIN web_graph g ON h.surt_host_name = g.surt_host_name AND h.crawl = g.crawl
WHERE starts_with(h.surt_host_name, 'com,example') AND h.url_host_tld = 'com'
ORDER BY h.hcrank10 DESC NULLS LAST
"""

HOST_SUBTREE_SQL = """
SELECT h.surt_host_name, h.crawl, h.hcrank10, g.webgraph_outdegree, g.webgraph_indegree
FROM host_index h LEFT JOIN web_graph g ON h.surt_host_name = g.surt_host_name AND h.crawl = g.crawl
WHERE h.surt_host_name = 'com,example' OR starts_with(h.surt_host_name, 'com,example,')
ORDER BY h.surt_host_name, h.crawl
"""

MEDICAL_HOSTS_SQL = """
SELECT h.surt_host_name, h.crawl, h.hcrank, h.hcrank10, t.gneissweb_technology, t.gneissweb_science,
       t.gneissweb_education, t.gneissweb_medical
FROM host_index h JOIN host_topics t ON h.surt_host_name = t.surt_host_name AND h.crawl = t.crawl
WHERE h.crawl = 'CRAWL-2024-33' AND t.gneissweb_medical > 0.5
"""

MEDICAL_CAPTURES_SQL = """
SELECT u.url_surtkey, u.crawl, u.fetch_time, u.warc_filename, c.gneissweb_technology, c.gneissweb_science,
       c.gneissweb_education, c.gneissweb_medical
FROM url_index u JOIN capture_topics c
  ON u.url_surtkey = c.url_surtkey AND u.crawl = c.crawl AND u.fetch_time = c.fetch_time
WHERE c.gneissweb_medical > 0.5
"""

TOP_RANKED_DOMAINS_SQL = """
WITH ranks AS (
  SELECT TRY_CAST(trim(split_part(line, ',', 1)) AS INTEGER) AS rank, split_part(line, ',', 2) AS domain
  FROM list_lines WHERE feed = 'tranco' AND line <> '')
SELECT h.surt_host_name, h.crawl, r.rank
FROM host_index h JOIN ranks r ON h.url_host_registered_domain = r.domain
WHERE r.rank IS NOT NULL
ORDER BY r.rank, h.surt_host_name, h.crawl
LIMIT 100
"""

BATCH_PREFIX_SQL = """
WITH terms(term, k, tld) AS (VALUES ('example.com', 'com,example', 'com'), ('com,example,*', 'com,example,', 'com'),
                                    ('org', 'org,', 'org'), ('*.example.com', 'com,example,', 'com')),
     j AS (SELECT t.term, h.surt_host_name, h.crawl, h.hcrank10, g.webgraph_outdegree, g.webgraph_indegree,
                  row_number() OVER (PARTITION BY t.term
                                     ORDER BY h.hcrank10 DESC NULLS LAST, h.surt_host_name, h.crawl) AS rn
           FROM host_index h JOIN terms t ON starts_with(h.surt_host_name, t.k) AND h.url_host_tld = t.tld
           LEFT JOIN web_graph g ON h.surt_host_name = g.surt_host_name AND h.crawl = g.crawl)
SELECT term, surt_host_name, crawl, hcrank10, webgraph_outdegree, webgraph_indegree FROM j WHERE rn <= 100
"""

HOST_PREFIX_FREE_SQL = """
SELECT h.surt_host_name, h.crawl, h.hcrank10, g.webgraph_outdegree, g.webgraph_indegree
FROM host_index h LEFT JOIN web_graph g ON h.surt_host_name = g.surt_host_name AND h.crawl = g.crawl
WHERE h.surt_host_name LIKE 'com,example%'
"""

CAPTURES_PER_DOMAIN_SQL = """
SELECT crawl, url_host_registered_domain, count(*)::BIGINT AS captures,
       count(DISTINCT url_surtkey)::BIGINT AS urls,
       count(DISTINCT split_part(url_surtkey, ')', 1))::BIGINT AS hosts
FROM url_index GROUP BY crawl, url_host_registered_domain
"""

STACKED_TOP_K_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM host_topics),
     p AS ({PAGE_SCORES_BY_KEY_SQL}),
     a AS (SELECT surt_host_name, bool_or(abuse_urlhaus_malware) AS abuse_urlhaus_malware,
                  bool_or(abuse_ut1_phishing) AS abuse_ut1_phishing
           FROM ({ABUSE_FLAGS_SQL}) GROUP BY surt_host_name)
SELECT i.surt_host_name, i.crawl, i.hcrank10, g.webgraph_indegree, g.webgraph_outdegree, t.gneissweb_medical,
       p.fineweb_edu_avg_score, a.abuse_urlhaus_malware, a.abuse_ut1_phishing
FROM host_index i
LEFT JOIN web_graph g ON i.surt_host_name = g.surt_host_name AND i.crawl = g.crawl
LEFT JOIN t ON i.surt_host_name = t.surt_host_name AND i.crawl = t.crawl
LEFT JOIN p ON i.surt_host_name = p.surt_host_name
LEFT JOIN a ON i.surt_host_name = a.surt_host_name
WHERE i.crawl = '{DEFAULT_CRAWL}' AND g.webgraph_indegree IS NOT NULL
ORDER BY g.webgraph_indegree DESC, i.surt_host_name
LIMIT 100
"""

ANNOTATION_COVERAGE_SQL = f"""
WITH g AS (SELECT DISTINCT surt_host_name, crawl FROM web_graph),
     t AS (SELECT DISTINCT surt_host_name, crawl FROM host_topics),
     p AS (SELECT DISTINCT surt_host_name FROM ({PAGE_SCORES_SQL})),
     a AS (SELECT DISTINCT surt_host_name FROM ({ABUSE_FLAGS_SQL}))
SELECT i.crawl, count(*)::BIGINT AS index_rows, count(g.surt_host_name)::BIGINT AS with_web_graph,
       count(t.surt_host_name)::BIGINT AS with_topics, count(p.surt_host_name)::BIGINT AS with_page_scores,
       count(a.surt_host_name)::BIGINT AS with_abuse
FROM host_index i
LEFT JOIN g ON i.surt_host_name = g.surt_host_name AND i.crawl = g.crawl
LEFT JOIN t ON i.surt_host_name = t.surt_host_name AND i.crawl = t.crawl
LEFT JOIN p ON i.surt_host_name = p.surt_host_name
LEFT JOIN a ON i.surt_host_name = a.surt_host_name
GROUP BY i.crawl
"""

NORMALIZE_TERMS_SQL = f"""
WITH k AS (SELECT DISTINCT surt_host_name AS k FROM host_index),
     h AS (SELECT k, array_to_string(list_reverse(string_split(k, ',')), '.') AS h FROM k),
     t AS (SELECT DISTINCT unnest([h, 'www.' || h, 'http://' || h, '*.' || h, 'http://' || h || '/x', k, k || ',*',
                                   split_part(k, ',', 1)]) AS term FROM h),
     c AS (SELECT term, regexp_replace(term, '\\s+$', '') AS t FROM t),
     d AS (SELECT term, NOT regexp_matches(t, '[/.]') AS is_key, regexp_replace(t, ',\\*$', ',') AS k1,
                  regexp_replace(t, '^[A-Za-z][A-Za-z0-9+.\\-]*://', '') AS rest FROM c),
     e AS (SELECT *, split_part(rest, '/', 1) AS host, regexp_matches(rest, '^[^/]*/.') AS has_path FROM d),
     f AS (SELECT *, {sql_host_key("regexp_replace(host, '^[*][.]', '')")} ||
                     CASE WHEN starts_with(host, '*.') THEN ',' ELSE '' END AS host_form FROM e),
     g AS (SELECT term,
                  CASE WHEN is_key THEN (CASE WHEN NOT regexp_matches(k1, '[*]|,,|^$')
                                              THEN (CASE WHEN contains(k1, ',') THEN k1 ELSE k1 || ',' END) END)
                       ELSE (CASE WHEN NOT has_path AND host_form IS NOT NULL AND NOT contains(host_form, ',,')
                                  THEN host_form END) END AS key
           FROM f)
SELECT term, key, split_part(key, ',', 1) AS tld, key IS NULL AS error FROM g
"""
