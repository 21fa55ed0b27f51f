"""Shared pieces of the jobs: input tables and the annotate-then-query step."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from crawlnote.operators.annotate import join_annotation
from crawlnote.sources.tables import read_table

# Crawl used when a query is asked about one crawl and none is given.
DEFAULT_CRAWL = "CRAWL-2024-33"


def with_limit(sql: str, rows: int) -> str:
    """``sql`` with a limit of ``rows``, in place of the one it may end with."""
    head, *tail = sql.rstrip("; \n\t").rsplit(maxsplit=2) or [""]
    ends = len(tail) == 2 and tail[0].upper() == "LIMIT" and tail[1].isdigit()
    return f"{head if ends else sql.rstrip('; ')}\nLIMIT {int(rows)}"


def host_index(spark: SparkSession, data_dir: str, index: str | None = None) -> DataFrame:
    """The host index: one row per host and crawl.  ``index`` names a folder
    partitioned by crawl (``crawl=<name>/``) to read instead of the data
    folder's table; crawl filters then prune whole partitions."""
    if index:
        from crawlnote.sources.scans import read_partitioned

        return read_partitioned(spark, index)
    return read_table(spark, data_dir, "host_index")


def url_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URL index: one row per capture."""
    return read_table(spark, data_dir, "url_index")


def annotate_index(index: DataFrame, annotation: DataFrame, join_columns, right_columns: Sequence[str] | None = None,
                   join_type: str = "left", prefix: str = "") -> DataFrame:
    """Left- (or inner-) join one annotation to an index; see
    :func:`crawlnote.operators.annotate.join_annotation`."""
    return join_annotation(index, annotation, join_columns, right_columns, prefix, join_type)


def sql_host_key(expr: str) -> str:
    """The host-key rule written as SQL text (used by the SQL statements the
    tests compare queries with): lower-case, trim outer dots, drop a
    leading ``www.`` when a dot remains after it, reverse the labels."""
    h1 = f"regexp_replace(lower({expr}), '^[.]+|[.]+$', '', 'g')"
    h2 = f"(CASE WHEN {h1} LIKE 'www.%' AND strpos(substr({h1}, 5), '.') > 0 THEN substr({h1}, 5) ELSE {h1} END)"
    return f"(CASE WHEN {h2} = '' THEN NULL ELSE array_to_string(list_reverse(string_split({h2}, '.')), ',') END)"


_SQL_SCHEME = "'^[A-Za-z][A-Za-z0-9+.\\-]*://'"


def sql_hostname(u: str) -> str:
    """The URL hostname rule (scheme required, no surrounding blanks,
    userinfo and port dropped, lower-cased, outer dots trimmed) as SQL text."""
    netloc = f"regexp_extract({u}, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1)"
    host = f"trim(lower(regexp_extract(regexp_replace({netloc}, '^.*@', ''), '^([^:]*)', 1)), '.')"
    ok = f"regexp_matches({u}, {_SQL_SCHEME}) AND NOT regexp_matches({u}, '^\\s|\\s$')"
    return f"(CASE WHEN {ok} THEN NULLIF({host}, '') END)"


def sql_site(u: str) -> str:
    """The site rule (missing scheme read as https://, hostname, leading www.
    removed, needs a dot) as SQL text."""
    h = sql_hostname(f"(CASE WHEN contains({u}, '://') THEN {u} ELSE 'https://' || {u} END)")
    h2 = f"regexp_replace({h}, '^www[.]', '')"
    return f"(CASE WHEN contains({h2}, '.') THEN {h2} END)"


def sql_url_key(u: str) -> str:
    """The URL-key rule (host key, non-default port, ``)``, path and query) as
    SQL text."""
    sch = f"lower(regexp_extract({u}, '^([A-Za-z][A-Za-z0-9+.\\-]*)://', 1))"
    rest = f"regexp_replace({u}, '^[A-Za-z][A-Za-z0-9+.\\-]*://', '')"
    pathq = f"regexp_extract({rest}, '^[^/?#]*([^#]*)', 1)"
    hostport = f"regexp_replace(regexp_extract({rest}, '^([^/?#]*)', 1), '^.*@', '')"
    host = f"regexp_extract({hostport}, '^([^:]*)', 1)"
    port = f"regexp_extract({hostport}, ':([^:]*)$', 1)"
    port_part = (f"(CASE WHEN {port} = '' OR ({sch} = 'http' AND {port} = '80') "
                 f"OR ({sch} = 'https' AND {port} = '443') THEN '' ELSE ':' || {port} END)")
    path = f"(CASE WHEN starts_with({pathq}, '/') THEN {pathq} ELSE '/' || {pathq} END)"
    return f"({sql_host_key(host)} || {port_part} || ')' || {path})"
