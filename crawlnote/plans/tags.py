"""Tag annotations: tag lists per URL and their union per host.

Tag sources are JSON objects mapping ``<group>/<tag>`` to ``{"urls": [...]}``.
Bodies are parsed with ``from_json`` into a map and exploded on the
executors; per-URL and per-host tag lists are built with ``collect_set``,
whose size is bounded by the number of distinct tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlnote.functions.keys import host_key, url_key
from crawlnote.functions.text import category_label, tag_label
from crawlnote.plans.common import annotate_index, host_index, sql_host_key, sql_url_key, url_index
from crawlnote.session import scratch_dir
from crawlnote.sources.sinks import with_csv, write_sorted_annotation
from crawlnote.sources.tables import read_table

TAG_SCHEMA = "map<string, struct<urls: array<string>>>"


def tag_urls(bodies: DataFrame) -> DataFrame:
    """``(tag, url)`` pairs of tag-list bodies; a missing ``urls`` list is empty."""
    m = bodies.select(F.explode(F.from_json("body", TAG_SCHEMA)).alias("tag", "info"))
    return m.select("tag", F.explode_outer(F.coalesce(F.col("info.urls"), F.array())).alias("url")).where(
        F.col("url").isNotNull())


def url_tags(bodies: DataFrame) -> DataFrame:
    """One row per tagged URL (as written) with its sorted distinct labels and
    both keys.  URLs containing ``*`` and hosts without a dot are skipped."""
    pairs = tag_urls(bodies).where(~F.col("url").contains("*"))
    netloc = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1))
    domain = F.regexp_replace(netloc, r"^www\.", "")
    rows = pairs.select("url", domain.alias("domain"), tag_label("tag").alias("label")).where(
        (F.col("domain") != "") & F.col("domain").contains("."))
    per_url = rows.groupBy("url", "domain").agg(F.array_sort(F.collect_set("label")).alias("categories"))
    host = F.regexp_replace(F.col("domain"), r":[^:]*$", "")
    out = per_url.select(
        host_key(host).alias("surt_host_name"),
        url_key("url").alias("surt_url_key"),
        "domain",
        "url",
        "categories",
    )
    return out.where(F.col("surt_host_name").isNotNull())


def host_tags(url_tag_rows: DataFrame) -> DataFrame:
    """Per ``(surt_host_name, domain)``, the sorted union of its URLs' tags."""
    tags = url_tag_rows.select("surt_host_name", "domain", F.explode("categories").alias("c"))
    return tags.groupBy("surt_host_name", "domain").agg(F.array_sort(F.collect_set("c")).alias("categories"))


def _tag_bodies(spark, data_dir):
    return read_table(spark, data_dir, "source_pages").where(F.col("list_id") == "slashtag")


def url_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URL-tag annotation as a lazy plan."""
    return url_tags(_tag_bodies(spark, data_dir))


def host_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host-tag annotation as a lazy plan."""
    return host_tags(url_tag_rows(spark, data_dir))


def build_url_tags(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build the URL-tag annotation, written sorted by host key (into
    ``output``, or a new folder under the checkpoint folder)."""
    path = output or scratch_dir(spark, "url-tags")
    write_sorted_annotation(url_tag_rows(spark, data_dir), path, "surt_host_name")
    return spark.read.parquet(path)


def build_host_tags(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build the host-tag annotation, written sorted by host key."""
    path = output or scratch_dir(spark, "host-tags")
    write_sorted_annotation(host_tag_rows(spark, data_dir), path, "surt_host_name")
    return spark.read.parquet(path)


def multi_tag_hosts(spark: SparkSession, data_dir: str, k: int = 50, output: str | None = None) -> DataFrame:
    """Up to ``k`` index rows whose host carries more than one tag."""
    joined = annotate_index(host_index(spark, data_dir), host_tag_rows(spark, data_dir), "surt_host_name",
                            ["domain", "categories"])
    out = joined.where(F.size(F.coalesce(F.col("categories"), F.array())) > 1).select(
        "surt_host_name", "domain", "categories").limit(k)
    return with_csv(out, output, single_file=True)


def tagged_captures(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Captures of tagged URLs with each capture's tag list."""
    joined = annotate_index(url_index(spark, data_dir), url_tag_rows(spark, data_dir),
                            {"left": ["url_surtkey"], "right": ["surt_url_key"]}, ["url", "categories"])
    out = joined.where(F.col("categories").isNotNull()).select("url_surtkey", "crawl", "fetch_time", "url", "categories")
    return with_csv(out, output)


def label_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short labels of tag names and of English category titles."""
    parsed = _tag_bodies(spark, data_dir).select(F.from_json("body", TAG_SCHEMA).alias("m"))
    tags = parsed.select(F.explode(F.map_keys("m")).alias("tag")).distinct()
    tags = tags.select(F.lit("tag").alias("kind"), F.col("tag").alias("name"), tag_label("tag").alias("label"))
    members = read_table(spark, data_dir, "category_members")
    titles = members.where((F.col("wiki") == "en") & (F.col("ns") == 14)).select("title").distinct()
    cats = titles.select(F.lit("category").alias("kind"), F.col("title").alias("name"),
                         category_label("title").alias("label"))
    return tags.unionByName(cats)


# Reference SQL (DuckDB dialect, tables as views).
LABEL_FROM_NAME_SQL = """
SELECT DISTINCT 'tag' AS kind, k AS name, regexp_extract(k, '[^/]*$') AS label
FROM (SELECT unnest(json_keys(body)) AS k FROM source_pages WHERE list_id = 'slashtag')
UNION ALL
SELECT 'category', title, lower(replace(replace(replace(title, 'Category:', ''), ' websites', ''), ' ', '_'))
FROM (SELECT DISTINCT title FROM category_members WHERE wiki = 'en' AND ns = 14)
"""

_NETLOC = "lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1))"

URL_TAGS_SQL = f"""
WITH k AS (SELECT body, unnest(json_keys(body)) AS tag FROM source_pages WHERE list_id = 'slashtag'),
     u AS (SELECT tag, unnest(from_json(json_extract(body, '$."' || tag || '".urls'), '["VARCHAR"]')) AS url FROM k),
     r AS (SELECT url, regexp_replace({_NETLOC}, '^www[.]', '') AS domain, regexp_extract(tag, '[^/]*$') AS label
           FROM u WHERE url IS NOT NULL AND NOT contains(url, '*')),
     g AS (SELECT url, domain, list_sort(list_distinct(list(label))) AS categories FROM r
           WHERE domain <> '' AND contains(domain, '.') GROUP BY url, domain)
SELECT {sql_host_key("regexp_replace(domain, ':[^:]*$', '')")} AS surt_host_name, {sql_url_key('url')} AS surt_url_key,
       domain, url, categories
FROM g WHERE {sql_host_key("regexp_replace(domain, ':[^:]*$', '')")} IS NOT NULL
"""

HOST_TAGS_SQL = f"""
SELECT surt_host_name, domain, list_sort(list_distinct(list(c))) AS categories
FROM (SELECT surt_host_name, domain, unnest(categories) AS c FROM ({URL_TAGS_SQL}))
GROUP BY surt_host_name, domain
"""

TAGGED_CAPTURES_SQL = f"""
SELECT u.url_surtkey, u.crawl, u.fetch_time, t.url, t.categories
FROM url_index u JOIN ({URL_TAGS_SQL}) t ON u.url_surtkey = t.surt_url_key
"""
