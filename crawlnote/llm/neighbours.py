"""Approximate nearest neighbours: one proximity graph per shard of the vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlnote.llm.proximity_graph import beam_search, build
from crawlnote.llm.tables import stored
from crawlnote.sources.tables import read_table

SHARD_ROWS = 4000
QUERY_ROWS = 20_000
SEARCH_BEAM = 128
NODE = "size int, shard long, node int, ids array<long>, vector array<float>, links array<int>"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector, size`` of the vectors with a direction: not null, not zero,
    and without null or non-finite components."""
    vector = F.col("embedding").cast("array<float>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select("vec_id", vector.alias("vector"), F.size("embedding").alias("size"))
            .filter(~odd & F.exists(vector, lambda x: x != 0)))


def build_index(vectors: DataFrame, copies: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index every vector of ``vectors`` (``vec_id, embedding``).

    Vectors are dealt to shards of about ``shard_rows`` by a hash of their
    components, so equal ones share a shard; there they are one node, which lists the
    smallest ``copies`` ids: no search for fewer neighbours can need more.  Each
    shard is a graph of its own.  Vectors of different sizes never meet.
    """
    vectors = usable(vectors)
    shards = max(1, -(-vectors.count() // shard_rows))
    same = Window.partitionBy("vector").orderBy("vec_id")
    kept = (vectors.withColumn("_copy", F.row_number().over(same)).filter(F.col("_copy") <= copies)
            .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards))))

    def graph(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(rows["vector"])
        distinct, node = np.unique(values, axis=0, return_inverse=True)
        unit = distinct / np.linalg.norm(distinct.astype("float64"), axis=1)[:, None]
        order = np.random.default_rng(17).permutation(len(unit))
        centre = int(np.argmax(unit[order] @ unit.mean(0)))
        order[[0, centre]] = order[[centre, 0]]
        ids = rows.groupby(node.ravel())["vec_id"].agg(sorted)
        return pd.DataFrame({"size": rows["size"].iloc[0], "shard": rows["shard"].iloc[0], "node": np.arange(len(order)),
                             "ids": [ids[i] for i in order], "vector": list(distinct[order]), "links": list(build(unit[order].astype("float32")))})

    return stored(kept.drop("_copy").groupBy("size", "shard").applyInPandas(graph, NODE), "graph-index")


def search(index: DataFrame, queries: DataFrame, k: int, beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query by cosine, itself excepted.

    ``queries`` are vectors as in :func:`build_index`.  Every shard is searched for
    every query, in blocks of about ``QUERY_ROWS`` queries, and the best of all shards
    are kept.  Returns ``query_id, rank`` (from 1), ``vec_id, score``; equal scores
    stand in the order of ids.
    """
    queries = usable(queries)
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
             .join(F.broadcast(index.select("size", "shard").distinct().toDF("size", "shard")), "size"))  # one row per shard
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def nearest(nodes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if nodes.empty or asked.empty:
            return none
        nodes = nodes.sort_values("node")
        exact, ids = np.stack(nodes["vector"]).astype("float64"), nodes["ids"].tolist()
        norms = np.sqrt((exact * exact).sum(1))
        points, links, out = (exact / norms[:, None]).astype("float32"), np.stack(nodes["links"]), [none]
        for at in range(0, len(asked), 256):
            part = asked.iloc[at:at + 256]
            wanted = np.stack(part["vector"]).astype("float64")
            sizes = np.sqrt((wanted * wanted).sum(1))
            found = beam_search(points, links, (wanted / sizes[:, None]).astype("float32"), max(beam, 2 * k))[0]
            row, place = np.nonzero(found >= 0)
            node = found[row, place]
            score = (wanted[row] * exact[node]).sum(1) / (sizes[row] * norms[node])
            rows = pd.DataFrame({"query_id": part["vec_id"].to_numpy()[row], "vec_id": [ids[i] for i in node], "score": score})
            rows = rows.explode("vec_id").astype({"vec_id": "int64"})
            rows = rows[rows["query_id"] != rows["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            out.append(rows.groupby("query_id").head(k))
        return pd.concat(out[1:])

    keys = ["size", "shard", "block"]
    found = spread.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(nearest, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return search(build_index(vectors, copies=6), vectors.filter("vec_id % 50 = 0"), k=5)
