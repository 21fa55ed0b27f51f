"""Quality classifier: a sparse ensemble of rules that ends as one Spark expression."""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlnote.llm.quality_rules import text_statistics
from crawlnote.llm.tables import held_out, stored
from crawlnote.sources.tables import read_table

FEATURES = ["log_words", "word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "digits", "distinct_words",
            "line_words", "end_marks"]
TRAINING_DOCS = 20_000
CAPITALS = str.maketrans("", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def features(text: str | None) -> tuple[float, ...]:
    """Statistics of a whole text, most of them as shares of its words or characters."""
    import math

    text = text or ""
    words, chars, symbols, lines, repeated = text_statistics(text)
    per_word, per_char, rows = 1 / max(1, words), 1 / max(1, chars), text.count("\n") + 1
    return (math.log1p(words), chars * per_word, symbols * per_word, lines / rows, repeated * per_word,
            (len(text) - len(text.translate(CAPITALS))) * per_char, sum(map(text.count, "0123456789")) * per_char,
            len(set(text.split())) * per_word, words / rows, sum(map(text.count, ".!?")) * per_word)


def with_features(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by the columns of :func:`features`."""
    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def measure(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(features, text), columns=FEATURES, dtype="float64")

    return docs.withColumn("text", measure("text")).select(*(c for c in docs.columns if c != "text"), "text.*")


Rule = frozenset  # of (feature number, "<=" or ">", threshold)


def holds(rule: Rule) -> Column:
    """A rule as a Spark condition."""
    return F.expr(" AND ".join(f"{FEATURES[i]} {sign} {threshold!r}D" for i, sign, threshold in sorted(rule)))


def paths(node, above: Rule = Rule()) -> set[Rule]:
    """The conditions on the way to every node of a fitted tree."""
    if node.getClass().getSimpleName() != "InternalNode":
        return {above} - {Rule()}
    i, threshold = node.split().featureIndex(), node.split().threshold()
    left, right = above | {(i, "<=", threshold)}, above | {(i, ">", threshold)}
    return ({above} - {Rule()}) | paths(node.leftChild(), left) | paths(node.rightChild(), right)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weights of the rules that the lasso kept, and the intercept."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """The ensemble as one expression over the feature columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit(measured: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS, trees: int = 20, depth: int = 3,
        penalty: float = 1e-3) -> RuleEnsemble:
    """Learn ``quality`` (0 or 1) of ``labels`` from the features in ``measured``.

    A small forest proposes rules, one for each node; a logistic regression with an
    absolute penalty keeps the few that matter.  At most ``most`` labelled documents
    are used, taken by a hash of their ids.  Null labels are ignored.  If one class
    is missing, the ensemble has no rules and gives nearly 1 or nearly 0, or 0.5
    without any label.
    """
    labels = labels.select("doc_id", F.col("quality").cast("double").alias("label")).dropna().dropDuplicates(["doc_id"])
    chosen = measured.join(labels, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    train = stored(chosen.select(*FEATURES, "label"), "quality-training").coalesce(4)
    classes = {row["label"] for row in train.select("label").distinct().collect()}
    if len(classes) < 2:
        return RuleEnsemble({frozenset(): 0.0, frozenset({0.0}): -10.0}.get(frozenset(classes), 10.0), {})
    vectors = train.select("label", array_to_vector(F.array(*FEATURES)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.6", seed=17).fit(vectors)
    rules = sorted(set().union(*(paths(tree._java_obj.rootNode()) for tree in forest.trees)), key=sorted)
    flags = train.select("label", array_to_vector(F.array(*(holds(r).cast("double") for r in rules))).alias("features"))
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(flags)
    return RuleEnsemble(float(lasso.intercept), {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray()) if w})


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels that aren't held out.

    Null and empty texts are scored by the statistics of an empty text."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    measured = stored(with_features(docs.select("doc_id", "text")), "text-features")
    model = fit(measured, labels.filter(~held_out("doc_id")))
    return measured.withColumn("score", model.probability()).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
