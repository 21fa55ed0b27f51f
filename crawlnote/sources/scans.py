"""Scans of partitioned folders, manifests, schema-merged trees and sources.

* :func:`read_partitioned` reads a Hive-style ``key=value`` folder, or any
  subset of its files, with the folder as ``basePath`` so partition columns
  are kept even when only leaf files are read.
* :func:`write_manifest` / :func:`pruned_paths` / :func:`read_manifest_pruned`
  list a dataset's files in a text manifest (plain or gzip) and prune it by
  path substring and file count before any data file is opened; only the kept
  files are listed and scanned.
* :func:`read_union_by_name` reads a folder tree of Parquet files whose
  schemas differ, merging columns by name.
* :func:`source_format` / :func:`source_format_col` pick a reader format from
  a path's extension, and :func:`read_source` reads one or many sources.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce
from typing import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlnote.sources.web import fetch_text, on_web, read_web_parquet


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet partitioned by ``columns`` (``col=value`` folders).
    Rows are brought together by partition first, so that files are few, and large
    partitions are split again."""
    df.hint("rebalance", *columns).write.mode(mode).partitionBy(*columns).parquet(path)


def read_partitioned(spark: SparkSession, root: str, files: Sequence[str] | None = None) -> DataFrame:
    """Read a partitioned Parquet folder, or only ``files`` inside it, keeping
    the partition columns (``basePath`` is the folder)."""
    reader = spark.read.option("basePath", root)
    return reader.parquet(*(files or [root]))


def data_files(spark: SparkSession, root: str) -> list[str]:
    """Data files of a written dataset, relative to ``root``.  File names are
    planning metadata that the driver lists anyway to plan a scan."""
    files = spark.read.option("basePath", root).parquet(root).inputFiles()
    marker = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", root).rstrip("/") + "/"
    out = []
    for f in files:
        i = f.find(marker)
        out.append(f[i + len(marker):] if i >= 0 else f)
    return sorted(out)


def write_manifest(spark: SparkSession, paths: Sequence[str], manifest: str, gzip: bool = True,
                   mode: str = "errorifexists") -> None:
    """Write a manifest folder: one relative path per line, gzip-compressed."""
    df = spark.createDataFrame([(p,) for p in paths], "value string").coalesce(1)
    w = df.write.mode(mode)
    if gzip:
        w = w.option("compression", "gzip")
    w.text(manifest)


def pruned_paths(spark: SparkSession, manifest: str, grep: Sequence[str] = (), count: int = 0) -> list[str]:
    """Paths of a manifest after pruning: each line is trimmed, the paths
    sorted, those containing any ``grep`` substring kept, then the first
    ``count`` (0 keeps all).  The surviving file names are collected, since
    the scan has to name them."""
    lines = spark.read.text(manifest).select(F.trim(F.col("value")).alias("path")).where(F.col("path") != "")
    if grep:
        cond = None
        for g in grep:
            t = F.col("path").contains(g)
            cond = t if cond is None else cond | t
        lines = lines.where(cond)
    lines = lines.orderBy("path")
    if count:
        lines = lines.limit(count)
    return [r.path for r in lines.collect()]


def read_manifest_pruned(spark: SparkSession, root: str, manifest: str, grep: Sequence[str] = (),
                         count: int = 0) -> DataFrame:
    """Scan the files a pruned manifest keeps, relative to ``root``, with
    partition columns restored.  Raises ``FileNotFoundError`` when pruning
    leaves no file."""
    keep = pruned_paths(spark, manifest, grep, count)
    if not keep:
        raise FileNotFoundError(f"manifest {manifest} has no file matching {list(grep)!r}")
    root = root.rstrip("/")
    return read_partitioned(spark, root, [f"{root}/{p}" for p in keep])


def read_numbered_lines(spark: SparkSession, paths) -> DataFrame:
    """Text files (plain, gzip or bz2) as ``file, line_no, line`` with
    ``line_no`` 1-based within each file.

    Line numbers are exact without gathering a file into one task: lines are
    counted per file split, the (small) table of splits gets running offsets
    per file, and each line adds its offset to its position inside its split
    (a split is read by one task, in order).
    """
    paths = list(paths) if isinstance(paths, (list, tuple)) else [paths]
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("file", "start").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
    w = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)))
    numbered = lines.join(splits.select("file", "start", "first_id", "offset"), ["file", "start"])
    return numbered.select("file", (F.col("offset") + F.col("id") - F.col("first_id") + 1).alias("line_no"), "line")


def read_documents(spark: SparkSession, paths, source: str, list_id: str) -> DataFrame:
    """Fetched documents (one file each: wikitext, HTML or JSON) as
    ``source, list_id, page, ordinal, body`` rows, each body the whole file;
    ``page`` is the file path and ``ordinal`` 0."""
    paths = list(paths) if isinstance(paths, (list, tuple)) else [paths]
    docs = spark.read.text(paths, wholetext=True)
    return docs.select(F.lit(source).alias("source"), F.lit(list_id).alias("list_id"),
                       F.col("_metadata.file_path").alias("page"), F.lit(0).cast("bigint").alias("ordinal"),
                       F.col("value").alias("body"))


# Number types that Spark reads as any of those after them.
_WIDER = ["tinyint", "smallint", "int", "bigint"], ["float", "double"]


def widest(a: T.StructType, b: T.StructType) -> T.StructType | None:
    """The columns of both schemas by name, with the wider of two number types.  None
    if some column has types that no single scan can read."""
    fields = {f.name: f for f in a}
    for field in b:
        known = fields.setdefault(field.name, field)
        kinds = {known.dataType.simpleString(), field.dataType.simpleString()}
        if len(kinds) > 1:
            order = next((types for types in _WIDER if kinds <= set(types)), None)
            if order is None:
                return None
            fields[field.name] = max(known, field, key=lambda f: order.index(f.dataType.simpleString()))
    return T.StructType([T.StructField(f.name, f.dataType) for f in fields.values()])


def readable_together(spark: SparkSession, files: Sequence[str]) -> list[tuple[T.StructType, list[str]]]:
    """Parquet ``files`` in groups that one scan can read, each with its columns.

    Spark merges the footers in one distributed job.  It refuses if types differ; then
    each half of the files is merged alike, which takes few jobs as long as the files
    of one release stand together."""
    try:
        return [(spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(*files).schema, list(files))]
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error) or len(files) < 2:
            raise
    half, groups = len(files) // 2, []
    for schema, some in readable_together(spark, files[:half]) + readable_together(spark, files[half:]):
        at, both = next(((i, wide) for i, (known, _) in enumerate(groups) if (wide := widest(known, schema))), (len(groups), schema))
        groups[at:at + 1] = [(both, (groups[at][1] if at < len(groups) else []) + some)]
    return groups


def partition_root(path: str) -> str:
    """The folder that holds the first ``column=value`` folder of a path, else its own."""
    found = re.match(r"(.*?)/[^/=]+=[^/]*/", path)
    return found.group(1) if found else path.rsplit("/", 1)[0]


def read_union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Read every Parquet file under ``root`` (recursively), merging schemas by
    column name; a column a file lacks is NULL in its rows, and where types
    differ the wider one holds (``int`` and ``bigint`` give ``bigint``).
    Columns named by ``column=value`` folders are kept.

    There is one scan for each folder that holds such folders and one for all files
    outside them, or several if no scan can read all their types.
    """
    scans = defaultdict(list)
    for i, (schema, files) in enumerate(readable_together(spark, sorted(nested_files(spark, root)))):
        for file in files:
            scans[i, partition_root(file) if "=" in file else None].append((schema, file))
    parts = []
    for (_, base), found in scans.items():
        options = {"basePath": base} if base else {"recursiveFileLookup": "true"}
        parts.append(spark.read.schema(found[0][0]).options(**options).parquet(*(file for _, file in found)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


# ---------------------------------------------------------------------------
# Source formats
# ---------------------------------------------------------------------------

_FORMATS = {".csv": "csv", ".tsv": "csv", ".json": "json", ".jsonl": "json", ".ndjson": "json",
            ".parquet": "parquet"}
_COMPRESSION = r"\.(gz|bz2|zst)$"


def source_format(path: str) -> str | None:
    """Reader format of one path: the query string is dropped, case ignored,
    one compression suffix skipped; ``csv`` for .csv/.tsv, ``json`` for
    .json/.jsonl/.ndjson, ``parquet`` for .parquet or a last segment without
    a dot; otherwise ``None``.  :func:`source_format_col` is the column form."""
    p = re.sub(_COMPRESSION, "", path.split("?", 1)[0].lower())
    last = p.rsplit("/", 1)[-1]
    if "." not in last:
        return "parquet"
    return _FORMATS.get("." + last.rsplit(".", 1)[-1])


def source_format_col(path) -> Column:
    """Column form of :func:`source_format` (NULL when unknown)."""
    p = F.col(path) if isinstance(path, str) else path
    p = F.regexp_replace(F.lower(F.substring_index(p, "?", 1)), _COMPRESSION, "")
    last = F.substring_index(p, "/", -1)
    ext = F.substring_index(last, ".", -1)
    fmt = F.element_at(F.create_map(*[F.lit(x) for k, v in _FORMATS.items() for x in (k[1:], v)]), ext)
    return F.when(~last.contains("."), F.lit("parquet")).otherwise(fmt)


def _holds_json_lines(spark: SparkSession, url: str) -> bool:
    """Whether the first line with text in a file is a JSON object by itself."""
    line = F.trim("value")
    first = spark.read.text(url).where(line != "").select(line.startswith("{") & F.get_json_object(line, "$").isNotNull()).head()
    return first is None or bool(first[0])


def nested_files(spark: SparkSession, path: str) -> list[str]:
    """Parquet files of a folder and all folders below it, or those a glob names."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path).inputFiles()


def read_source(spark: SparkSession, urls: Sequence[str] | str, fmt: str | None = None,
                options: dict | None = None) -> DataFrame:
    """Read one or many sources in one scan, or in two if some JSON files hold
    a record per line and others don't.  The first URL's extension picks
    the format unless ``fmt`` is given; CSV defaults to a header row and to
    tabs for ``.tsv``; a declared ``columns`` option (``{name: type}``) sets
    the schema, otherwise it is inferred.  ``column=value`` folders in Parquet
    paths become columns.  HTTP(S) addresses are fetched by the executors."""
    urls = [urls] if isinstance(urls, str) else list(urls)
    fmt, first = fmt or source_format(urls[0]), urls[0]
    if fmt is None:
        raise ValueError(f"cannot tell the format of {urls[0]!r}")
    opts = dict(options or {})
    columns = opts.pop("columns", None)
    if on_web(first):
        if fmt == "parquet":
            return read_web_parquet(spark, urls)
        urls = [fetch_text(spark, urls)]
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        bases = defaultdict(list)
        for url in urls:
            bases[partition_root(url)].append(url)
        parts = [spark.read.options(**{"basePath": base, **opts}).parquet(*some) if "=" in some[0] else reader.options(**opts).load(some)
                 for base, some in bases.items()]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if fmt == "csv":
        base = first.split("?", 1)[0].lower()
        opts.setdefault("header", "true")
        opts.setdefault("sep", "\t" if re.sub(_COMPRESSION, "", base).endswith(".tsv") else ",")
        if columns:
            reader = reader.schema(", ".join(f"`{k}` {v}" for k, v in columns.items()))
        else:
            opts.setdefault("inferSchema", "true")
    if fmt == "json" and "multiLine" not in opts:
        layouts = {}
        for url in urls:
            layouts.setdefault(str(not _holds_json_lines(spark, url)).lower(), []).append(url)
        parts = [spark.read.format(fmt).options(**opts, multiLine=whole).load(some) for whole, some in layouts.items()]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return reader.options(**opts).load(urls)
