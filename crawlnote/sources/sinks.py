"""Result and annotation writers.

* :func:`write_csv` writes a query result as CSV with a header, quoting the
  way common CSV readers expect (doubled quotes, padding kept), timestamps in
  ``yyyy-MM-dd HH:mm:ss[.ffffff]`` form and nested values as JSON text.
* :func:`with_csv` writes a query's result that way and returns it.
* :func:`write_parquet_counted` writes Parquet and reports rows and columns,
  counting rows with an observed metric during the same write (no second job).
* :func:`write_sorted_annotation` range-partitions an annotation by its key
  and sorts within each file, so files cover disjoint key ranges and Parquet
  row-group statistics let joins and lookups skip data.
* :func:`publish_annotation` does so again and again into one folder, whose newest
  version :func:`read_published` reads; :func:`write_bucketed` stores tables for joins
  without a shuffle.
* :func:`export_json_lines` and :func:`export_tsv` write an annotation in a
  fixed column order.

All writes are distributed: each task writes its own part file.  A write
into an existing folder fails unless the caller passes ``mode="overwrite"``;
the library never replaces data it did not write in the same run.
"""

from __future__ import annotations

import sys
import time
import uuid
from typing import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlnote.session import scratch_dir


def _flatten_for_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def csv_options(sep: str = ",") -> dict:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
        "emptyValue": '""' if sep == "," else "",
    }


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists", sep: str = ",") -> None:
    """Write ``df`` as CSV with a header into folder ``path``.

    ``single_file`` coalesces to one part file; use it only for results of
    bounded size (lookups, top-k).  Large results are written by every task in
    parallel, each part with its own header.
    """
    out = _flatten_for_text(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).options(**csv_options(sep)).csv(path)


def _computed_once(rows: DataFrame, order: Sequence = ()) -> DataFrame:
    """``rows`` from a table written for them, so that later uses don't repeat the query."""
    path = scratch_dir(rows.sparkSession, "result")
    rows.write.parquet(path)
    kept = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return kept.orderBy(*order) if order else kept


def with_csv(rows: DataFrame, output: str | None = None, single_file: bool = False, order: Sequence = ()) -> DataFrame:
    """Write a query's result as CSV and return it; the query runs once.

    The CSV goes to ``output``, or to a new folder under the checkpoint folder,
    which is then named on stderr.  An empty ``output`` writes nothing and leaves
    the query lazy.  ``order`` repeats the order of a result in several files.
    """
    if output == "":
        return rows
    kept = _computed_once(rows.coalesce(1) if single_file else rows, order)
    write_csv(kept, _named(rows, output), single_file)
    return kept


def with_csv_per_term(rows: DataFrame, terms: Sequence[str], output: str | None = None) -> DataFrame:
    """As :func:`with_csv`, with one CSV folder ``term=<term>`` for each of ``terms``,
    the values that the column ``term`` can have."""
    if output == "":
        return rows
    kept, path = _computed_once(rows), _named(rows, output)
    kept.write.partitionBy("term").options(**csv_options()).csv(path)
    found = {row["term"] for row in kept.select("term").distinct().collect()}  # some of the caller's terms
    for term in terms:
        if term not in found:
            write_csv(kept.drop("term").limit(0), f"{path}/term={quote(term, safe=' ,')}", single_file=True)
    return kept


def _named(rows: DataFrame, output: str | None) -> str:
    path = output or scratch_dir(rows.sparkSession, "csv")
    if not output:
        print(f"result as CSV: {path}", file=sys.stderr)
    return path


def write_parquet_counted(df: DataFrame, path: str, mode: str = "errorifexists", report: bool = True) -> tuple[int, int]:
    """Write ``df`` as Parquet; return and print ``(rows, columns)``."""
    obs = Observation("written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    rows = int(obs.get["rows"])
    cols = len(df.columns)
    if report:
        print(f"wrote {path}: {rows} rows, {cols} columns", file=sys.stderr)
    return rows, cols


def write_sorted_annotation(df: DataFrame, path: str, key: Sequence[str] | str = "surt_host_name",
                            partitions: int | None = None, mode: str = "errorifexists",
                            metrics: dict | None = None) -> dict:
    """Write ``df`` as Parquet range-split and sorted by ``key``.

    ``repartitionByRange`` samples the key to pick split points, so files
    cover disjoint, balanced key ranges; rows are then sorted within each
    file.  ``mode='overwrite'`` (the caller's choice) replaces an earlier
    output instead of failing.  ``metrics``
    (name to aggregate column) are computed during the write itself as
    observed metrics and returned, with ``rows`` always included.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [F.col(k) for k in keys]
    parts = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    out = df.repartitionByRange(int(parts), *cols).sortWithinPartitions(*cols)
    obs = Observation("annotation")
    aggs = [F.count(F.lit(1)).alias("rows")] + [c.alias(n) for n, c in (metrics or {}).items()]
    out.observe(obs, *aggs).write.mode(mode).parquet(path)
    return dict(obs.get)


def publish_annotation(df: DataFrame, output: str, key: Sequence[str] | str = "surt_host_name") -> DataFrame:
    """Write a new version of an annotation into ``output``, sorted by ``key``, and make
    it the one that :func:`read_published` finds.

    Versions have folders of their own, and a line in ``output/published`` names the newest
    complete one.  So readers never see half a version, two runs never mix, and nothing
    that was there before is changed or deleted; older versions can be removed by hand."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    write_sorted_annotation(df, f"{output}/version-{version}", key)
    df.sparkSession.createDataFrame([(version,)], "value string").coalesce(1).write.mode("append").text(f"{output}/published")
    return read_published(df.sparkSession, output)


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """The newest version that :func:`publish_annotation` wrote into ``output``."""
    version = spark.read.text(f"{output}/published").agg(F.max("value")).first()[0]
    return spark.read.parquet(f"{output}/version-{version}")


def write_bucketed(df: DataFrame, table: str, path: str, key: str = "surt_host_name", buckets: int = 64) -> DataFrame:
    """Store an index or annotation as ``table`` of the session's catalog, in ``path``, in
    ``buckets`` by ``key``.  Tables with equal buckets are joined on their key without
    being shuffled again."""
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def flag_counts(columns: Sequence[str]) -> dict:
    """Observed-metric aggregates counting the true values of each flag."""
    return {c: F.count_if(F.col(f"`{c}`")) for c in columns}


def print_counts(counts: dict, label: str = "") -> None:
    for name, n in counts.items():
        print(f"{label}{name}: {n}", file=sys.stderr)


def export_json_lines(df: DataFrame, path: str, columns: Sequence[str] | None = None, mode: str = "errorifexists") -> None:
    """JSON lines, one object per row, keys in ``columns`` order."""
    cols = list(columns or df.columns)
    df.select(*[F.col(f"`{c}`") for c in cols]).write.mode(mode).option("ignoreNullFields", "false").json(path)


def export_tsv(df: DataFrame, path: str, columns: Sequence[str] | None = None, mode: str = "errorifexists") -> None:
    """Tab-separated text with a header, booleans as true/false, empty strings
    as empty fields, in ``columns`` order."""
    cols = list(columns or df.columns)
    write_csv(df.select(*[F.col(f"`{c}`") for c in cols]), path, mode=mode, sep="\t")


def report_true_counts(df: DataFrame, flag_columns: Sequence[str], label: str = "") -> dict:
    """Count true values of each flag in one aggregation and print them."""
    row = df.agg(*[F.count_if(F.col(f"`{c}`")).alias(c) for c in flag_columns]).first()
    counts = {c: int(row[c]) for c in flag_columns}
    for c, n in counts.items():
        print(f"{label}{c}: {n}", file=sys.stderr)
    return counts
