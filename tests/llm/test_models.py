"""Classifiers and the vector index on small tables built here."""

import numpy as np

from crawlnote.llm import neighbours, rule_ensemble, toxicity

SYLLABLES = ["ba", "lo", "mi", "tu", "re", "so", "ka", "ne"]


def sentences(rng, n):
    return [" ".join("".join(rng.choice(SYLLABLES, 3)) for _ in range(30)) for _ in range(n)]


def test_toxicity_finds_spellings_it_never_saw(spark):
    rng = np.random.default_rng(3)  # the insult is an invented word
    texts = [t + (" grumpfel" + "".join(rng.choice(SYLLABLES, 1)) if i % 4 == 0 else "") for i, t in enumerate(sentences(rng, 240))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    clean, other = sentences(rng, 2), " g r u m p f e l "
    new = [clean[0] + " grumxpfel", clean[0] + " g-rum.pfel!", clean[0] + other + clean[1], *clean, "", None, "12 :-)"]
    scored = toxicity.score(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.score >= 0.5 for r in scored] == [True] * 3 + [False] * 5
    assert toxicity.fit(docs, labels.limit(0)).probabilities(["x"]).tolist() == [0]
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_rule_ensemble(spark):
    rng = np.random.default_rng(4)
    texts = [t.replace(" ", "%% ") if i % 3 == 0 else t for i, t in enumerate(sentences(rng, 300))] + [None, ""]
    docs = rule_ensemble.with_features(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    model = rule_ensemble.fit(docs, labels)
    got = docs.withColumn("p", model.probability()).orderBy("doc_id").collect()
    assert [r.p > 0.5 for r in got[200:300]] == [i % 3 > 0 for i in range(200, 300)] and all(0 <= r.p <= 1 for r in got)
    assert docs.select(rule_ensemble.fit(docs, labels.limit(0)).probability()).first()[0] == 0.5


def test_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 16)).astype("float32")
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.search(neighbours.build_index(frame, copies=6, shard_rows=200), frame.filter("vec_id % 20 = 0"), k=5).collect()
    unit = vectors.astype("float64") / np.linalg.norm(vectors.astype("float64"), axis=1)[:, None]
    hits = 0
    for q in range(0, 600, 20):
        scores = np.round(unit @ unit[q], 9)
        scores[q] = -2
        mine = sorted((r["rank"], r.vec_id) for r in got if r.query_id == q)
        assert [rank for rank, _ in mine] == [1, 2, 3, 4, 5]
        hits += len({v for _, v in mine} & set(np.lexsort((np.arange(600), -scores))[:5].tolist()))
    assert hits >= 0.9 * 150 and [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0] == [100, 101, 102, 103, 104]
    assert neighbours.search(neighbours.build_index(frame.limit(0), 6), frame.limit(0), 5).count() == 0
