"""Every stage of the corpus pipeline on documents with odd rows and clashing columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crawlnote.sources.tables import read_table


@pytest.fixture(scope="module")
def docs(spark, sf_tiny):
    """Real documents and a few made-up rows, with columns named like those the stages work with."""
    own = read_table(spark, sf_tiny, "documents").select("doc_id", "text", "source")
    odd = [(None, None, None), (None, "", "x"), (-1, "the same words again here", None), (-1, "the same words again here", "x"),
           (None, "the same words again here", "x"), (-2, "word " * 30_000, "x")]
    rows = own.union(spark.createDataFrame(odd, own.schema))
    marks = {name: F.concat(F.lit(f"{name} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none")))
             for name in ("_row", "_toxicity", "_copies", "_copy", "n_words", "size", "component_id")}
    return rows.withColumns(marks)


def counted(rows):
    return {tuple(row)[:-1]: row["count"] for row in rows.groupBy(*rows.columns).count().collect()}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:4])
def test_stages_choose_rows_and_keep_columns(spark, sf_tiny, docs, name, stage):
    kept = stage(spark, docs, sf_tiny)
    assert kept.columns == docs.columns
    before, after = (counted(rows) for rows in (docs, kept))
    assert after and set(after) <= set(before)
    if name != "source mix":
        assert all(n <= before[key] for key, n in after.items())
    if name == "near duplicates":
        same = [(key[0], n) for key, n in after.items() if key[1] == "the same words again here"]
        assert same == [(-1, 1)]
    assert stage(spark, docs.limit(0), sf_tiny).count() == 0


def test_packing_holds_every_document(spark, sf_tiny, docs):
    pieces = corpus_pipeline.pack_sequences(spark, docs, sf_tiny)
    assert pieces.filter("piece = 0").count() == docs.count()
    sequences = pieces.groupBy("sequence_id").agg(F.sum("length").alias("sum"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sequences.filter("sum <> end OR end > 4096").count() == 0
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), sf_tiny).count() == 0
