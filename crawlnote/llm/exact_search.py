"""Exact search for the largest inner products: the threshold algorithm over sorted lists.

For each dimension of a shard of vectors there is a list of them by falling
component.  A search reads all lists at once, from the end that suits the sign of
the query's component, and scores what it meets.  No vector further down can score
more than the components last read allow; once that bound falls below the k-th best
score so far, the rest of the shard is left unread.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlnote.llm.tables import stored
from crawlnote.sources.tables import read_table

SHARD_ROWS = 65_536
QUERY_ROWS = 16_384
FIRST_DEPTH = 16
SHARD = "size int, shard long, ids array<long>, vectors array<long>, lists array<int>"


def fixed_point(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, vector, size`` with each component x of ``embedding`` as
    floor(``scale`` * x).  Vectors that are null or empty, that hold null or
    non-finite components or that have no id are left out; repeated rows count once."""
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (F.size("embedding") > 0)
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return (vectors.filter(F.col("vec_id").isNotNull() & usable)
            .select("vec_id", vector.alias("vector"), F.size("embedding").alias("size")).distinct())


def build_lists(vectors: DataFrame, copies: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Sorted lists of all ``vectors`` (as :func:`fixed_point` gives them), one row
    per shard of about ``shard_rows`` vectors of one size.

    Of equal vectors, only those with the smallest ``copies`` ids are listed: no
    search for fewer results can return another.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    kept = vectors.withColumn("_copy", F.row_number().over(same)).filter(F.col("_copy") <= copies).drop("_copy")
    kept = stored(kept, "listed-vectors")
    shards = max(1, -(-kept.count() // shard_rows))

    def lists(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        values = np.stack(rows["vector"])
        order = np.argsort(-values, axis=0, kind="stable").T
        return pd.DataFrame({"size": rows["size"].iloc[:1], "shard": rows["shard"].iloc[:1], "ids": [rows["vec_id"].to_numpy()],
                             "vectors": [values.ravel()], "lists": [order.ravel().astype("int32")]})

    dealt = kept.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    return stored(dealt.groupBy("size", "shard").applyInPandas(lists, SHARD), "sorted-lists")


def threshold_search(values: np.ndarray, lists: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``values`` with the ``k`` largest inner products with ``query``, best
    first and equal ones in row order, and these products.

    ``lists[d]`` orders the rows by falling component d.  Depths double from round to
    round, so at most twice the needed part of each list is read.
    """
    n, falling = len(values), query >= 0
    seen = np.zeros(n, bool)
    best, scores = np.empty(0, "int64"), np.empty(0, values.dtype)
    depth = 0
    while depth < n:
        start, depth = depth, min(n, max(FIRST_DEPTH, 2 * depth))
        met = np.zeros(n, bool)
        met[lists[falling, start:depth]] = True
        met[lists[~falling, n - depth:n - start]] = True
        new = np.flatnonzero(met & ~seen)
        seen[new] = True
        best, scores = np.concatenate([best, new]), np.concatenate([scores, values[new] @ query])
        order = np.lexsort((best, -scores))[:k]
        best, scores = best[order], scores[order]
        last = np.where(falling, lists[:, depth - 1], lists[:, n - depth])
        bound = query @ values[last, np.arange(len(query))]
        if seen.all() or len(best) == k and bound < scores[-1]:  # an equal score could still win by its id
            break
    return best, scores


def exact_numbers(values: np.ndarray, queries: np.ndarray) -> type:
    """The fastest number type in which all inner products are exact."""
    largest = float(np.abs(values).max()) * float(np.abs(queries).max()) * values.shape[1]
    return np.float64 if largest < 2**53 else np.int64


def top_products(lists: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` listed vectors with the largest inner product with each query,
    itself excepted: ``query_id, rank`` (from 1), ``vec_id, score``, equal scores in
    the order of ids.

    ``lists`` come from :func:`build_lists` with at least ``k + 1`` copies, ``queries``
    from :func:`fixed_point`.  Only vectors of one size are compared, and inner
    products have to fit a long.  Queries travel in blocks; every block meets every
    shard once, and only ``k`` results of each meeting are kept.
    """
    spark = queries.sparkSession
    shards = max(1, lists.count())
    blocks = max(1, -(-queries.count() // QUERY_ROWS), -(-spark.sparkContext.defaultParallelism // shards))
    keys = ["size", "shard", "block"]
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("size", "block")
             .agg(F.collect_list(F.struct("vec_id", "vector")).alias("asked"))  # QUERY_ROWS queries at most, on average
             .join(lists.select("size", "shard").toDF("size", "shard"), "size"))
    spread = lists.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def best(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(shard) and len(asked):
            size, ids = shard["size"].iloc[0], shard["ids"].iloc[0]
            values = shard["vectors"].iloc[0].reshape(-1, size)
            order = shard["lists"].iloc[0].reshape(size, -1)
            wanted = asked["asked"].iloc[0]
            numbers = exact_numbers(values, np.stack([q["vector"] for q in wanted]))
            values = values.astype(numbers)
            for query in wanted:
                found, scores = threshold_search(values, order, np.asarray(query["vector"], numbers), k + 1)
                other = ids[found] != query["vec_id"]
                out.append(pd.DataFrame({"query_id": query["vec_id"], "vec_id": ids[found][other][:k], "score": scores[other][:k].astype("int64")}))
        return pd.concat(out[1:] or out)

    found = spread.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector with all other vectors,
    components in steps of 1/256."""
    vectors = fixed_point(read_table(spark, data_dir, "embeddings"))
    return top_products(build_lists(vectors, copies=6), vectors.filter("vec_id % 50 = 0"), k=5)
