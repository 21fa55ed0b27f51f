"""Find toxic documents by words that resemble insults, however they are spelled."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlnote.llm.string_kernel import Landmarks, WordScorer, fit_svm
from crawlnote.llm.tables import held_out
from crawlnote.llm.tokens import in_parts
from crawlnote.sources.tables import read_table

SPACE = " \t\n\v\f\r"
NOT_LETTERS = {code: None for code in range(128) if not chr(code).isalpha() and chr(code) not in SPACE}
TRAINING_DOCS = 1000
SUSPECTS = 3  # words of a document that count


def suspects(text: str) -> set[str]:
    """The distinct words of a text as an insult could hide in them: lower case,
    without digits and signs, so ``i.d-i0o*t`` is one word; and three or more
    single letters in a row, ``i d i o t``, are one word too."""
    words = text.lower().translate(NOT_LETTERS).split()
    found, run, last = set(words), [], -2
    for at in [i for i, word in enumerate(words) if len(word) == 1] + [len(words) + 1]:
        if at != last + 1:
            if len(run) > 2:
                found.add("".join(run))
            run = []
        run.append(words[at] if at < len(words) else "")
        last = at
    return found


def document_features(texts: list[set[str]], scorer: WordScorer) -> np.ndarray:
    """The highest word scores of each document, falling, and its number of words."""
    words = sorted(set().union(*texts))
    score = dict(zip(words, scorer(words).tolist()))
    out = np.full((len(texts), SUSPECTS + 1), -1.0)
    for row, bag in zip(out, texts):
        best = sorted(map(score.__getitem__, bag), reverse=True)[:SUSPECTS]
        if best:
            row[:SUSPECTS] = best + [best[-1]] * (SUSPECTS - len(best))
        row[-1] = np.log1p(len(bag))
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """``scorer`` rates words; a logistic curve over a document's worst words gives
    its probability.  Without a scorer, every document gets ``base``."""

    base: float
    scorer: WordScorer | None = None
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    curve: np.ndarray | None = None

    def probabilities(self, texts: list[str]) -> np.ndarray:
        if self.scorer is None:
            return np.full(len(texts), self.base)
        x = (document_features([suspects(text) for text in texts], self.scorer) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.curve[:-1] + self.curve[-1], -500, 500)))


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton steps."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (y - p)) - penalty * w
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w


def respelled(word: str) -> str:
    """The word with a letter inserted, place and letter chosen by the word's checksum."""
    number = crc32(word.encode())
    at = 1 + number % max(1, min(len(word), 7) - 1)
    return word[:at] + "abcdefghijklmnopqrstuvwxyz"[number // 64 % 26] + word[at:]


def fit_words(toxic: list[set[str]], clean: list[set[str]], landmarks: int = 128, others: int = 20_000, rounds: int = 3) -> WordScorer:
    """Learn which words are insults from documents labelled as a whole.

    The label of a document says that some of its sentences hold insults, not
    which.  So the first guess is the words that stand in toxic documents only.
    From then on, each round takes the worst words of every toxic document as
    insults, and words of clean documents, among them the worst, as harmless.
    Landmarks are words of both kinds.  Every insult is also learned with a letter put
    in, since writers do that to get past filters.
    """
    in_toxic, in_clean = Counter(w for bag in toxic for w in bag), Counter(w for bag in clean for w in bag)
    odds = 3 * len(toxic) / len(clean)
    marked = sorted(in_toxic, key=lambda w: (odds * in_clean[w] - in_toxic[w], w))[:landmarks]
    common = [w for w, _ in sorted(in_clean.items(), key=lambda item: (-item[1], item[0]))[:landmarks // 3]]
    near = Landmarks(list(dict.fromkeys(marked[:landmarks * 2 // 3] + common)))
    harmless = sorted(in_clean)
    picked = np.random.default_rng(17).permutation(len(harmless))[:others]
    sample = near(sorted({harmless[i] for i in picked} | set(common)))
    insults, shares, hard = near(marked), np.ones(len(marked)), np.zeros((0, sample.shape[1]))
    for _ in range(rounds):
        clean_rows = np.vstack([sample, hard])
        sizes = np.concatenate([shares / shares.sum(), np.full(len(clean_rows), 1 / len(clean_rows))])
        scorer = near.scorer(*fit_svm(np.vstack([insults, clean_rows]), np.arange(len(sizes)) < len(insults), sizes))
        words = sorted(in_toxic)
        score = dict(zip(words, scorer(words).tolist()))
        worst = Counter(w for bag in toxic for w in sorted(bag, key=lambda w: (-score[w], w))[:SUSPECTS])
        insults, shares = near([*worst, *map(respelled, worst)]), np.tile(np.array(list(worst.values()), float), 2)
        hard = near([harmless[i] for i in np.argsort(-scorer(harmless), kind="stable")[:others // 10]])
    return scorer


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> ToxicityModel:
    """Train on ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs`` (``doc_id, text``).

    The model is fitted to at most ``most`` toxic and twice as many clean documents,
    taken by a hash of their ids.  Null labels are ignored.  If one class is missing,
    every document gets the share of toxic labels, or 0 without any label.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().dropDuplicates(["doc_id"])
    known = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = chosen.filter("toxic = 1").limit(most).union(chosen.filter("toxic = 0").limit(2 * most))
    totals = dict(known.groupBy("toxic").count().collect())
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    if share in (0, 1):
        return ToxicityModel(float(share))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id").toArrow().to_pandas()  # bounded by ``most``
    bags, toxic = [suspects(text) for text in rows["text"].fillna("")], rows["toxic"].to_numpy() == 1
    scorer = fit_words([b for b, t in zip(bags, toxic) if t], [b for b, t in zip(bags, toxic) if not t])
    x = document_features(bags, scorer)
    centre, scale = x.mean(0), x.std(0) + 1e-9
    weight = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    return ToxicityModel(float(share), scorer, centre, scale, _fit_curve((x - centre) / scale, toxic.astype(float), weight))


def score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add the probability that a document is toxic, from its whole ``text``.  Null
    texts count as empty; an empty table stays empty; other columns are kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def rate(text: pd.Series) -> pd.Series:
        parts = [shared.value.probabilities(part) for _, part in in_parts(text.fillna("").tolist())]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.withColumn(name, rate("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit(docs, labels.filter(~held_out("doc_id")))
    return score(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
