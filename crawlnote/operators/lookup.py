"""Host lookups over a host-keyed relation.

Because host keys put subdomains right after their parent, a lookup is an
equality or prefix predicate on ``surt_host_name``; both are pushed into the
Parquet scan (``PushedFilters: EqualTo / StringStartsWith``) so row groups of
a key-sorted index are skipped.  The TLD predicate the key implies is added
explicitly, since Catalyst cannot know the two columns are related; on an
index partitioned or sorted by TLD it prunes further.
"""

from __future__ import annotations

import sys
from functools import reduce
from operator import or_
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlnote.functions.keys import LookupTermError, normalize_term

# Up to so many prefixes are also pushed into the scan; a longer condition costs more than it saves.
PUSHED_PREFIXES = 100


def host_lookup(df: DataFrame, key: str, tld: str | None = None, key_col: str = "surt_host_name",
                tld_col: str = "url_host_tld") -> DataFrame:
    """Rows whose key equals ``key`` (and whose TLD column equals ``tld``)."""
    cond = F.col(key_col) == F.lit(key)
    if tld is not None and tld_col in df.columns:
        cond = cond & (F.col(tld_col) == F.lit(tld))
    return df.where(cond)


def prefix_lookup(df: DataFrame, key: str, tld: str | None = None, key_col: str = "surt_host_name",
                  tld_col: str = "url_host_tld") -> DataFrame:
    """Rows whose key starts with ``key`` as a literal, case-sensitive prefix.

    ``org,site1`` also matches ``org,site10``; a key ending in ``,`` matches
    subdomains only.
    """
    cond = F.col(key_col).startswith(F.lit(key))
    if tld is not None and tld_col in df.columns:
        cond = cond & (F.col(tld_col) == F.lit(tld))
    return df.where(cond)


def subtree_lookup(df: DataFrame, key: str, key_col: str = "surt_host_name") -> DataFrame:
    """A host and all of its subdomains: the key itself or ``key + ','``
    followed by anything.  A trailing ``,`` of ``key`` is ignored."""
    k = key[:-1] if key.endswith(",") else key
    c = F.col(key_col)
    return df.where((c == F.lit(k)) | c.startswith(F.lit(k + ",")))


def normalize_terms(terms: Iterable[str]) -> tuple[list[tuple[str, str, str]], list[tuple[str, str]]]:
    """Normalize lookup terms; returns ``([(term, key, tld)], [(term, error)])``.
    A term listed twice is kept once."""
    good, bad = [], []
    for t in dict.fromkeys(terms):
        try:
            key, tld = normalize_term(t)
            good.append((t, key, tld))
        except LookupTermError as e:
            bad.append((t, str(e)))
    return good, bad


def batch_prefix_lookup(
    spark: SparkSession,
    df: DataFrame,
    terms: Sequence[str],
    order_by: Sequence,
    limit: int = 100,
    key_col: str = "surt_host_name",
    tld_col: str = "url_host_tld",
    annotate=None,
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Answer many prefix lookups with one scan of ``df``.

    Each term's normalized key is matched as a prefix of ``key_col`` through
    an equi-join on ``substring(key, 1, len(term_key))``: every row is
    expanded once per distinct key length among the terms and probed against
    the term table, which is the caller's term list (its size is the number of
    terms given, so it is broadcast), and the index is read once and never
    compared pairwise.  Per term, rows are ordered by ``order_by`` and the
    first ``limit`` kept (0 keeps all), after ``annotate`` (a function of the
    tagged rows, such as an annotation join) is applied; Spark's window group
    limit keeps only
    ``limit`` rows per term and task before the shuffle, so a term matching a
    huge share of the index does not pile its rows into one task.  ``order_by``
    names columns of ``df``, so the limit is applied before ``annotate`` as well.
    The terms' TLDs and prefixes are filters on the scan of ``df``.

    Returns the tagged rows and the terms that failed normalization.
    """
    good, bad = normalize_terms(terms)
    for term, err in bad:
        print(f"lookup term rejected: {err}", file=sys.stderr)
    term_df = spark.createDataFrame(
        [(t, k, tld, len(k)) for t, k, tld in good],
        "term string, term_key string, term_tld string, term_len int",
    )
    lengths = sorted({len(k) for _, k, _ in good}) or [0]
    if tld_col in df.columns:
        df = df.where(F.col(tld_col).isin(sorted({tld for _, _, tld in good})))
    if 0 < len(good) <= PUSHED_PREFIXES:
        df = df.where(reduce(or_, (F.col(key_col).startswith(k) for k in sorted({k for _, k, _ in good}))))
    probe = df.withColumn("__len", F.explode(F.array(*[F.lit(n) for n in lengths])))
    probe = probe.withColumn("__prefix", F.substring(F.col(key_col), F.lit(1), F.col("__len")))
    probe = probe.where(F.length(F.col(key_col)) >= F.col("__len"))
    joined = probe.join(
        F.broadcast(term_df),
        (probe["__len"] == term_df["term_len"]) & (probe["__prefix"] == term_df["term_key"]),
    )
    if tld_col in df.columns:
        joined = joined.where(F.col(tld_col) == F.col("term_tld"))
    out = joined.drop("__len", "__prefix", "term_key", "term_tld", "term_len")
    if annotate is not None:
        out = annotate(top_per_term(out, order_by, limit))
    return top_per_term(out, order_by, limit), bad


def top_per_term(df: DataFrame, order_by: Sequence, limit: int, term_col: str = "term") -> DataFrame:
    """The first ``limit`` rows of each term in ``order_by`` order (0 keeps
    all).  ``row_number() <= limit`` is planned with a partial window group
    limit before the shuffle, so each task sends at most ``limit`` rows per
    term."""
    if not limit:
        return df
    w = Window.partitionBy(term_col).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= limit).drop("__rn")
