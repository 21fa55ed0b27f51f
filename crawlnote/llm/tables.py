"""Helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlnote.session import scratch_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(rows: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to a new folder in the shared checkpoint folder and read
    them back: later steps neither recompute them nor depend on the executors
    that made them.  Tables with whole texts or token ids are best compressed by
    ``zstd``; small tables of numbers would then look small enough to broadcast."""
    spark = rows.sparkSession
    path = scratch_dir(spark, name)
    rows.write.option("compression", compression).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def held_out(doc_id) -> Column:
    """True for the fifth of the documents kept away from training: CRC-32 of
    the id as text leaves remainder 0 when divided by 5."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def running_sums(rows: DataFrame, group: str, value: str, ties: list[str], seed: int = 17) -> DataFrame:
    """Put each group's rows in a random but repeatable order and add ``total``,
    the sum of ``value`` over the row and all rows of its group before it.

    Rows are ordered by a hash of the columns ``ties`` (then by these columns).
    The hash range of every group is cut into equal slices, which are the unit
    of work: a group of any size is spread over all slices, so no task sorts a
    whole group.  Each slice sums its own rows; the sums of the slices before it
    are added from a table with one row per group and slice.

    ``group`` and ``value`` must not be null.  Rows equal in all of ``ties`` are
    placed next to each other in any order.
    """
    slices = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.withColumn("_key", F.xxhash64(F.lit(seed), *ties)).withColumn(
        "_slice", F.floor((F.col("_key") / F.lit(2.0**64) + 0.5) * slices))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy(group, "_slice").agg(F.sum(value).alias("_sum"))
              .select(group, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_slice").orderBy("_key", *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (keyed.withColumn("_inside", F.sum(value).over(inside)).join(starts, [group, "_slice"])
            .withColumn("total", F.col("_start") + F.col("_inside")).drop("_key", "_slice", "_inside", "_start"))
