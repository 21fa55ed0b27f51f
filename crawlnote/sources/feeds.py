"""Blocklist and ranking feeds kept as tables of raw lines.

A feed table has one row per line: ``feed``, ``file``, ``line_no`` (1-based
within the file) and ``line``.  Each layout is parsed with built-in
expressions; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlnote.functions.keys import hostname
from crawlnote.sources.scans import read_numbered_lines

# One CSV field and the comma before it.  A quoted field without an end takes the rest
# of the line, as CSV readers have it.  Nothing is tried twice, so lines of any length pass.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"|\z)|[^,]*+)'


def raw_fields(line) -> Column:
    """The fields of one CSV line as they are written, quotes included."""
    line = line if isinstance(line, Column) else F.col(line)
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def unquoted(field: Column) -> Column:
    """The value of a written CSV field, null if it is empty."""
    value = F.regexp_replace(field, r'^"|"\z', "")
    return F.nullif(F.when(field.startswith('"'), F.replace(value, F.lit('""'), F.lit('"'))).otherwise(field), F.lit(""))


def csv_field(line, at) -> Column:
    """Field number ``at`` (from 0) of one CSV line: null where it is empty or missing."""
    return unquoted(F.get(raw_fields(line), at))


def _python_strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def feed_label(feed) -> Column:
    """Flag label of a feed: ``urlhaus`` → ``urlhaus_malware``, ``phishtank``
    → ``phishtank_phishing``, ``ut1/<c>`` → ``ut1_<c>``."""
    f = F.col(feed) if isinstance(feed, str) else feed
    return (
        F.when(f == "urlhaus", F.lit("urlhaus_malware"))
        .when(f == "phishtank", F.lit("phishtank_phishing"))
        .when(f.startswith("ut1/"), F.concat(F.lit("ut1_"), F.substring(f, 5, 1 << 20)))
    )


# Every parser below takes lines of one layout and returns them with two more columns:
# the ``host`` they name, if any, and ``aside``, true for lines not meant to name one.
_BLANK = r"(?U)^[\s\x1c-\x1f]*\z"


def commented_csv_lines(lines: DataFrame, at: int = 2) -> DataFrame:
    """Lines of a ``#``-commented CSV feed whose field number ``at`` is a URL."""
    comment = F.col("line").rlike('^"?#')
    return lines.select("*", F.when(~comment, hostname(csv_field("line", at))).alias("host"), (comment | F.col("line").rlike(_BLANK)).alias("aside"))


def header_csv_lines(lines: DataFrame, column: str = "url") -> DataFrame:
    """Lines of a CSV feed with a header line; ``column`` names the URL field.

    The header is each file's first line (smallest ``line_no``).  It is paired
    with the file's rows through a join on ``file`` (one small header row per
    file), so each file may order its columns differently.
    """
    first = lines.groupBy("file").agg(F.min("line_no").alias("_first"), F.min_by("line", "line_no").alias("_header"))
    headers = first.select("file", "_first", F.array_position(F.transform(raw_fields("_header"), unquoted), column).cast("int").alias("_at"))
    header = F.col("line_no") <= F.col("_first")
    url = F.when(~header & (F.col("_at") > 0), csv_field("line", F.col("_at") - 1))
    return (lines.join(headers, "file")
            .select(*(lines[name] for name in lines.columns if name != "file"), "file", hostname(url).alias("host"),
                    (header | F.col("line").rlike('^"?#') | F.col("line").rlike(_BLANK)).alias("aside")))


def domain_lines(lines: DataFrame) -> DataFrame:
    """Lines of a one-domain-per-line feed: trimmed, ``#`` lines skipped,
    lower-cased, outer dots trimmed, a host only with a dot."""
    v = _python_strip(F.col("line"))
    d = F.regexp_replace(F.lower(v), r"^\.+|\.+$", "")
    aside = (v == "") | v.startswith("#")
    return lines.select("*", F.when(~aside & d.contains("."), d).alias("host"), aside.alias("aside"))


def parsed_lines(list_lines: DataFrame) -> DataFrame:
    """Every line of the abuse feeds with the ``host`` it names and ``aside``, each
    feed in its own layout: ``urlhaus`` (commented CSV, URL third), ``phishtank`` (CSV
    with a ``url`` header) and ``ut1/<category>`` (one domain per line)."""
    feed = F.col("feed")
    parts = [commented_csv_lines(list_lines.where(feed == "urlhaus")), header_csv_lines(list_lines.where(feed == "phishtank")),
             domain_lines(list_lines.where(feed.startswith("ut1/")))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("host", F.nullif("host", F.lit("")))


def line_verdicts(list_lines: DataFrame) -> DataFrame:
    """``feed, file, line_no, line, verdict``: each line of the abuse feeds is either
    ``accepted`` (it names a host), ``left out`` (white space, a comment or a header) or
    ``rejected`` (it should name a host but doesn't)."""
    verdict = F.when(F.col("host").isNotNull(), "accepted").when(F.col("aside"), "left out").otherwise("rejected")
    return parsed_lines(list_lines).select("feed", "file", "line_no", "line", verdict.alias("verdict"))


def feed_hosts(list_lines: DataFrame) -> DataFrame:
    """Distinct ``(feed, host)`` over the abuse feeds.  Lines that name no host give
    nothing; the hosts of all files of a feed are pooled."""
    return parsed_lines(list_lines).where(F.col("host").isNotNull()).select("feed", "host").distinct()


def ranking_list(list_lines: DataFrame, feed: str = "tranco") -> DataFrame:
    """A headerless ``rank,domain`` popularity list with the declared schema
    ``rank int, domain string``; values taken as written."""
    rows = list_lines.where((F.col("feed") == feed) & (F.col("line") != ""))
    return rows.select(F.trim(csv_field("line", 0)).try_cast("int").alias("rank"), csv_field("line", 1).alias("domain"))


def read_feed_files(spark, feeds: dict) -> DataFrame:
    """Raw feed files (plain, gzip or bz2 text) as a table of lines:
    ``feed, file, line_no, line`` with ``line_no`` 1-based within each file.
    ``feeds`` maps a feed name to a path, glob or list of them."""
    parts = [read_numbered_lines(spark, paths).select(F.lit(feed).alias("feed"), "file", "line_no", "line")
             for feed, paths in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
