"""Quality rules as a short-circuit cascade, cheapest rejection first."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Mapping
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlnote.sources.tables import read_table

SPACE, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
WINDOW = 8
SAMPLE_ROWS = 2000
CAPITALS, SMALL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words that lie in a window of ``window`` (a power of two) words
    found at least twice.  Windows are compared by 64-bit hashes, built by
    joining neighbouring hashes of half the length."""
    if len(words) <= window:
        return 0
    hashes, step = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 1
    while step < window:
        left = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)
        hashes = (left ^ (left >> np.uint64(29))) + hashes[step:] * np.uint64(0xBF58476D1CE4E5B9)
        step *= 2
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    change[starts] += 1
    change[starts + window] -= 1
    return int((np.cumsum(change) > 0).sum())


class Measures:
    """Statistics of one text, each computed when it is first asked for.  Words are
    parted at ASCII white space; a null text is an empty one."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def encoded(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.encoded.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        return self.text.count("\n") + 1

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.split("\n") if line.strip(SPACE)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        return repeated_words(self.words)

    def count_of(self, letters: bytes) -> int:
        return len(self.encoded) - len(self.encoded.translate(None, letters))


Rule = Callable[[Measures], bool]

BASE = "short_or_repetitive"
RULES: dict[str, Rule] = {
    BASE: lambda m: m.n_words < 20 or 100 * m.n_repeat_words > 30 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > 3 * m.n_words,
    "word_length": lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "shouting": lambda m: m.count_of(CAPITALS) > m.count_of(SMALL),
}


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for a text."""
    measures = Measures(text)
    return tuple(getattr(measures, name) for name in STATISTICS)


def cheapest_first(sample: DataFrame, rules: Mapping[str, Rule] = RULES, repeats: int = 3) -> list[str]:
    """Order rules by the texts of ``sample`` they reject per unit of cost.

    A rule's cost is the processor time it takes in the worker on a text that nothing
    is known of yet, so with all statistics it needs; the least of ``repeats``
    runs counts.  Costs are rounded to powers of two and equal rules keep their order,
    so that small differences in time don't change the result.  The order decides how
    much work the cascade does and which of several failed rules it names, never
    which texts it keeps.
    """
    names = list(rules)

    @F.pandas_udf("array<long>")
    def attempt(text: pd.Series) -> pd.Series:
        def both(value: str | None) -> list[int]:
            rejected, cost = [], []
            for rule in rules.values():
                times = []
                for _ in range(repeats):
                    fresh, began = Measures(value), time.thread_time_ns()
                    verdict = rule(fresh)
                    times.append(time.thread_time_ns() - began)
                rejected.append(int(verdict))
                cost.append(min(times))
            return rejected + cost

        return text.map(both, na_action=None)

    tried = sample.select(attempt("text").alias("tried"))
    sums = tried.agg(*(F.coalesce(F.sum(F.get("tried", i)), F.lit(0)) for i in range(2 * len(names)))).first()
    gain = {name: sums[i] / 2.0 ** round(math.log2(max(1, sums[i + len(names)]))) for i, name in enumerate(names)}
    return sorted(names, key=lambda name: -gain[name])


def cascade(docs: DataFrame, order: list[str], rules: Mapping[str, Rule] = RULES, report: bool = False) -> DataFrame:
    """Add ``rejected_by`` to documents with a ``text``: the first rule of ``order`` that
    holds, null for texts to keep.

    Later rules are not tried on a rejected text, and statistics that only they need
    are never computed.  ``report`` adds ``stats``, a struct of all ``STATISTICS``, which
    costs their computation for every text.
    """
    wanted = STATISTICS if report else []

    @F.pandas_udf(", ".join(["rejected_by string", *(f"{name} long" for name in wanted)]))
    def judged(text: pd.Series) -> pd.DataFrame:
        def verdict(value: str | None) -> tuple:
            measures = Measures(value)
            rejected = next((name for name in order if rules[name](measures)), None)
            return (rejected, *(getattr(measures, name) for name in wanted))

        return pd.DataFrame(map(verdict, text), columns=["rejected_by", *wanted]).astype({name: "int64" for name in wanted})

    found = docs.withColumn("_judged", judged("text")).withColumn("rejected_by", F.col("_judged.rejected_by"))
    if report:
        found = found.withColumn("stats", F.struct(*(F.col(f"_judged.{name}") for name in wanted)))
    return found.drop("_judged")


def judge(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Statistics and verdict of every document of ``docs`` (``doc_id, text``).

    Returns ``doc_id, stats, base_failed, rejected_by``.  About ``sample_rows``
    documents decide the order of the rules, and nothing else.  Null and empty texts
    have no words and fail; repeated rows stay; an empty table gives no rows; very long
    texts are read whole; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    share = min(1.0, sample_rows / max(1, docs.count()))
    order = cheapest_first(docs.sample(share, seed=17))
    stats = F.col("stats")
    base_failed = (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])
    return cascade(docs, order, report=True).select("doc_id", "stats", base_failed.alias("base_failed"), "rejected_by")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether to keep it."""
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "stats.*", "base_failed", F.col("rejected_by").isNull().alias("kept"), "rejected_by")
