"""Mix sources to target weights: sample each source to an exact word budget."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlnote.llm.tables import WORD, running_sums, stored
from crawlnote.sources.tables import read_table


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Word targets per source.

    ``sources`` has one row per source: ``source`` and ``source_size``.  In code
    point order, nulls last, the sources take ``weights`` in turn, repeating
    them.  Together they share ``share`` times all words; none gets more than
    ``most`` times its size, and what it can't take goes to the others by
    weight.  That is the level at which ``sum(least(most * size, level * weight))``
    gives the total, found from running sums over the sources sorted by the
    level at which each is full.  Adds ``rank`` (from 0), ``weight``, ``target``.
    The windows without a key see one row per source, not per document.
    """
    n, every = len(weights), Window.partitionBy()
    ranked = (sources.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("rank") % n + 1))
              .withColumn("_full", F.col("source_size") * F.lit(float(most)))
              .withColumn("_at", F.col("_full") / F.col("weight")))
    fuller = Window.orderBy("_at", "rank").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("_full").over(fuller), F.lit(0.0))
    free = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    level = F.min(F.when(F.col("_level") <= F.col("_at"), F.struct("_at", "rank", "_level"))).over(every)["_level"]
    return (ranked.withColumn("_level", left / free).withColumn("_level", level)
            .withColumn("target", F.least("_full", F.col("_level") * F.col("weight")))
            .drop("_full", "_at", "_level"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 17, keep: Sequence[str] = ()) -> DataFrame:
    """How many words of each document a mix of its sources takes.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words).  Within a source
    the documents stand in hash-random order and a running sum of their sizes
    is cut at the source's target: whole epochs first, then the documents before
    the cut once more; the document at the cut gives only the words that are
    missing.  So each source yields its target to the word, and reruns agree.

    Returns ``doc_id, size, source_size, target, taken`` and ``source``.  A null
    source is a source like any other; sizes that are null count as 0, and such
    documents are kept with nothing taken.  Repeated rows are documents of their
    own.  An empty table gives an empty result.  Other columns are ignored, but for
    those in ``keep``, which are returned too.
    """
    sized = stored(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), *keep), "sizes")
    plan = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    plan = stored(plan, "targets").withColumnRenamed("source", "_source")
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "weight")
    ordered = running_sums(joined, "rank", "size", ["doc_id", "size"], seed)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - (F.col("total") - F.col("size"))
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return ordered.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source", *keep)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of every document in a mix of all sources, weighted 5, 2, 1 in
    turn and half as large again as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return mix(docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("size")))
