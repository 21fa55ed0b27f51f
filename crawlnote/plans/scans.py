"""Scan jobs: partitioned, manifest-pruned and schema-merged reads, format
detection and URL host variants.

Jobs that demonstrate a storage layout write their input in that layout into
a new folder under the session's checkpoint folder (shared storage on a
cluster) and read it back, so the scan itself is what is exercised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlnote.functions.keys import authority, bare_domain, hostname, site
from crawlnote.plans.common import DEFAULT_CRAWL, sql_hostname, sql_site
from crawlnote.session import scratch_dir
from crawlnote.sources.scans import (
    data_files,
    read_manifest_pruned,
    read_partitioned,
    read_union_by_name,
    source_format_col,
    write_manifest,
    write_partitioned,
)
from crawlnote.sources.tables import read_table


def partitioned_index_scan(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the host index partitioned by crawl and read its files back one by
    one, with ``crawl`` rebuilt from the folder names."""
    root = output or scratch_dir(spark, "host-index-by-crawl")
    write_partitioned(read_table(spark, data_dir, "host_index"), root, ["crawl"])
    df = read_partitioned(spark, root, [f"{root}/{file}" for file in data_files(spark, root)])
    return df.select("surt_host_name", "crawl", "url_host_tld", "url_host_registered_domain", "hcrank", "hcrank10")


def manifest_pruned_scan(spark: SparkSession, data_dir: str, grep=("crawl=CRAWL-2024-33/subset=warc/",),
                         count: int = 0, output: str | None = None) -> DataFrame:
    """Write the URL index partitioned by crawl and subset plus a gzip
    manifest of its files, then scan only the files the pruned manifest
    keeps."""
    root = output or scratch_dir(spark, "url-index")
    write_partitioned(read_table(spark, data_dir, "url_index"), f"{root}/data", ["crawl", "subset"])
    write_manifest(spark, data_files(spark, f"{root}/data"), f"{root}/manifest")
    df = read_manifest_pruned(spark, f"{root}/data", f"{root}/manifest", list(grep), count)
    return df.select("url_surtkey", "fetch_time", "warc_filename", "url_host_registered_domain", "crawl", "subset")


def union_by_name_scan(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write host and capture topic scores into two subfolders and read the
    tree back with schemas merged by name."""
    root = output or scratch_dir(spark, "topics")
    read_table(spark, data_dir, "host_topics").write.parquet(f"{root}/hosts")
    read_table(spark, data_dir, "capture_topics").write.parquet(f"{root}/captures")
    df = read_union_by_name(spark, root)
    cols = ["surt_host_name", "url_surtkey", "crawl", "fetch_time", "gneissweb_technology", "gneissweb_science",
            "gneissweb_education", "gneissweb_medical", "in_gneissweb"]
    return df.select(*cols)


def merge_release_files(spark: SparkSession, data_dir: str, change: str = DEFAULT_CRAWL) -> DataFrame:
    """Read an annotation's releases, whose files store the same columns in narrower
    and wider types, as one dataset.

    The link degrees are stored as two releases, each partitioned by crawl: crawls before
    ``change`` with 32-bit degrees, as far as these fit, all other rows with 64-bit degrees and
    the columns in another order."""
    graph = read_table(spark, data_dir, "web_graph")
    degrees = ["webgraph_outdegree", "webgraph_indegree"]
    small = (F.col("crawl") < change) & (F.greatest(*map(F.abs, degrees)) < 2**31)
    path = scratch_dir(spark, "releases")
    write_partitioned(graph.where(small).select("surt_host_name", "crawl", *(F.col(c).cast("int").alias(c) for c in degrees)), f"{path}/v1", ["crawl"])
    write_partitioned(graph.where(~small).select(*reversed(degrees), "crawl", "surt_host_name"), f"{path}/v2", ["crawl"])
    return read_union_by_name(spark, path).select("surt_host_name", F.col("crawl").cast("string").alias("crawl"), *degrees)


def source_format_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader format of every distinct feed file and source page path."""
    files = read_table(spark, data_dir, "list_lines").select(F.col("file").alias("path"))
    pages = read_table(spark, data_dir, "source_pages").select(F.col("page").alias("path"))
    paths = files.unionByName(pages).distinct()
    fmt = source_format_col("path")
    return paths.select("path", fmt.alias("format"), fmt.isNull().alias("error"))


def url_host_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four host variants of every distinct claimed official-site URL."""
    urls = read_table(spark, data_dir, "article_sites").where(F.col("url").isNotNull()).select("url").distinct()
    return urls.select("url", authority("url").alias("authority"), hostname("url").alias("hostname"),
                       site("url").alias("site"), bare_domain("url").alias("bare_domain"))


MERGED_RELEASES_SQL = "SELECT surt_host_name, crawl, webgraph_outdegree, webgraph_indegree FROM web_graph"

# Reference SQL (DuckDB dialect, tables as views): each scan gives back
# exactly the rows it wrote.
PARTITIONED_INDEX_SQL = """
SELECT surt_host_name, crawl, url_host_tld, url_host_registered_domain, hcrank, hcrank10 FROM host_index
"""

MANIFEST_SCAN_SQL = """
SELECT url_surtkey, fetch_time, warc_filename, url_host_registered_domain, crawl, subset
FROM url_index WHERE crawl = 'CRAWL-2024-33' AND subset = 'warc'
"""

UNION_BY_NAME_SQL = """
SELECT surt_host_name, NULL::VARCHAR AS url_surtkey, crawl, NULL::TIMESTAMP AS fetch_time, gneissweb_technology,
       gneissweb_science, gneissweb_education, gneissweb_medical, in_gneissweb
FROM host_topics
UNION ALL
SELECT NULL::VARCHAR, url_surtkey, crawl, fetch_time, gneissweb_technology, gneissweb_science,
       gneissweb_education, gneissweb_medical, NULL::BOOLEAN
FROM capture_topics
"""

SOURCE_FORMAT_SQL = """
WITH p AS (SELECT file AS path FROM list_lines UNION SELECT page FROM source_pages),
     q AS (SELECT path, regexp_replace(lower(split_part(path, '?', 1)), '[.](gz|bz2|zst)$', '') AS x FROM p),
     e AS (SELECT path, x, regexp_extract(x, '[^/]*$') AS last FROM q),
     f AS (SELECT path, CASE WHEN NOT contains(last, '.') THEN 'parquet'
                             WHEN regexp_matches(last, '[.](csv|tsv)$') THEN 'csv'
                             WHEN regexp_matches(last, '[.](json|jsonl|ndjson)$') THEN 'json'
                             WHEN regexp_matches(last, '[.]parquet$') THEN 'parquet' END AS format FROM e)
SELECT path, format, format IS NULL AS error FROM f
"""

URL_HOST_VARIANTS_SQL = f"""
WITH u AS (SELECT DISTINCT url FROM article_sites WHERE url IS NOT NULL),
     b AS (SELECT url, regexp_replace(regexp_replace(regexp_replace(lower(url), '^\\s+|\\s+$', '', 'g'), '/+$', ''),
                                     '^www[.]', '') AS bare FROM u)
SELECT url, CASE WHEN contains(url, '://') THEN regexp_extract(url, '^.*?://([^/]*)', 1) END AS authority,
       {sql_hostname('url')} AS hostname, {sql_site('url')} AS site,
       CASE WHEN contains(bare, '.') AND length(bare) > 3 THEN bare END AS bare_domain
FROM b
"""
