"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept and the folder of the input tables, and returns a table that
is written before the next step reads it.  All but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlnote.llm import mixing, packing, rule_ensemble, simhash, toxicity
from crawlnote.llm.tables import WORD, held_out, stored
from crawlnote.sources.tables import read_table


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out("doc_id"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are less likely toxic than not.  Null and empty texts stay."""
    name = _unused(docs, "_toxicity")
    scored = toxicity.score(docs, toxicity.fit(docs, _labels(spark, data_dir)), name)
    return scored.filter(F.col(name) < 0.5).drop(name)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose probability of good quality is 0.3 or more."""
    row = F.struct(*docs.columns).alias("_row")
    measured = stored(rule_ensemble.with_features(docs.select("doc_id", "text", row)), "text-features", "zstd")
    model = rule_ensemble.fit(measured.drop("_row"), _labels(spark, data_dir))
    return measured.filter(model.probability() >= 0.3).select("_row.*")


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a number of their own, as ids may be null or repeated, and its column."""
    key = _unused(docs, "_row")
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents", "zstd"), key


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once.
    One without an id is kept only if no other in its group has one."""
    keyed, key = _keyed(docs)
    groups = simhash.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), shingle=3, distance=3)
    members = groups.select(F.col("doc_id").alias(key), "component_id").join(keyed.select(key, "doc_id"), key)
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", key)
    first = members.groupBy("component_id").agg(F.min(order)[key].alias(key))
    return keyed.join(first, key, "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    Texts stay whole: the one document of each source at the cut comes in full.
    Documents without words, null texts among them, are left out."""
    keyed, key = _keyed(docs)
    sized = keyed.select(F.col(key).alias("_row"), "doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("size"))
    times = _unused(docs, "_copies")
    copies = (mixing.mix(sized, keep=["_row"])
              .select(F.col("_row").alias(key), F.ceil(F.try_divide("taken", "size")).cast("int").alias(times)).filter(F.col(times) > 0))
    repeated = keyed.join(copies, key).select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(times))))
    return repeated.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the token ids of all documents in sequences of 4096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
