"""Token totals for every context limit, from an exact histogram of lengths."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlnote.llm.tokens import encoder, in_parts, shared_definition
from crawlnote.sources.tables import read_table


def token_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Replace ``text`` by ``tokens``, the number of its token ids; a null text has none."""
    definition = shared_definition(docs.sparkSession, tokenizer)

    @F.pandas_udf("long")
    def count(text: pd.Series) -> pd.Series:
        words, texts = encoder(definition.value), text.fillna("").tolist()
        return pd.Series([len(ids) // 4 for _, part in in_parts(texts) for ids in words.encode(part)], dtype="int64")

    return docs.withColumn("text", count("text")).withColumnRenamed("text", "tokens")


def length_table(lengths: DataFrame, group: str) -> DataFrame:
    """What each context limit means for the documents of each group.

    ``lengths`` has ``group`` and ``tokens``.  Documents are first counted per
    group and length; everything else comes from sums over that histogram.
    Returns one row per group and distinct length, read as a context limit:

    * ``documents`` of exactly this length and ``longer`` ones, which a limit cuts;
    * ``fitting_tokens`` of the documents that fit, ``total_tokens`` of all;
    * ``truncated_tokens``, what is left if longer documents are cut at the limit;
    * ``quantile``, the share of documents that fit.

    Limits between two lengths follow from the row below: each further token of
    context adds ``longer`` tokens.  Null groups form a group; null lengths count
    as 0; an empty table gives no rows.
    """
    counts = (lengths.select(F.col(group).alias("_group"), F.coalesce("tokens", F.lit(0)).alias("context_limit"))
              .groupBy("_group", "context_limit").agg(F.count("*").alias("documents")))
    every = Window.partitionBy("_group")
    longer = every.orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("context_limit") * F.col("documents")
    sums = counts.select(
        "*", F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("_longer_tokens"),
        F.sum("documents").over(every).alias("_all"), F.sum(tokens).over(every).alias("total_tokens"))
    fitting = F.col("total_tokens") - F.col("_longer_tokens")
    return sums.select(
        F.col("_group").alias(group), "context_limit", "documents", "longer", fitting.alias("fitting_tokens"),
        "total_tokens", (fitting + F.col("context_limit") * F.col("longer")).alias("truncated_tokens"),
        (1 - F.col("longer") / F.col("_all")).alias("quantile"))


def context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens per source for every context limit."""
    docs = read_table(spark, data_dir, "documents").select("source", "text")
    return length_table(token_lengths(docs), "source")
