"""The rule cascade against a plain count of every statistic."""

import re
from collections import Counter

import numpy as np
import pytest

from crawlnote.llm import quality_rules


def plain(text):
    """Statistics, base verdict and verdict of a text, straight from their definitions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    again = sum(line in lines[:i] for i, line in enumerate(lines))
    chars, symbols, n = sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(words)
    base = n < 20 or 100 * len(repeated) > 30 * n
    letters = re.findall("[A-Za-z]", text)
    bad = (10 * symbols > 3 * n or chars < 2 * n or chars > 20 * n or 2 * again > text.count("\n") + 1
           or 2 * sum(letter.isupper() for letter in letters) > len(letters))
    return (n, chars, symbols, again, len(repeated)), base, not (base or bad)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few different words, so that lines and windows repeat."""
    random = np.random.default_rng(17)
    parts = ["one", "TWO", "drei", "é x", "#", "a&b", "\n", "\n", "\t", "  ", "\x1c", "line of words\n", "a b c d e f g h i j "]
    made = ["".join(f"{part} " for part in random.choice(parts, n, p=random.dirichlet(np.ones(len(parts))))) for n in range(5, 205)]
    return [None, "", " \n ", "x" * 100_000, "word " * 50_000, *made, *made[:20]]


def test_statistics_and_verdicts(spark, texts):
    docs = spark.createDataFrame([(i, text, "mine") for i, text in enumerate(texts)], "doc_id long, text string, stats string")
    rows = {row.doc_id: row for row in quality_rules.judge(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        if text is None or len(text) < 50_000:
            assert (tuple(rows[i].stats), rows[i].base_failed, rows[i].rejected_by is None) == plain(text)
    assert rows[4].stats.n_repeat_words == 50_000


def test_order_by_rejections_per_cost(spark):
    def slow(m):
        return sum(i % 7 for i in range(20_000)) > 0 and m.text.startswith("a")

    rules = {"slow": slow, "never": lambda m: False, "rare": lambda m: m.text == "a1", "quick": lambda m: m.text.startswith("a")}
    sample = spark.createDataFrame([(f"a{i}",) for i in range(50)] + [("b",), (None,)], "text string")
    orders = {tuple(quality_rules.cheapest_first(sample, rules)) for _ in range(3)}
    assert len(orders) == 1 and orders.pop()[0] == "quick"
    assert quality_rules.cheapest_first(sample.limit(0), rules) == list(rules)


def test_later_rules_are_not_tried(spark):
    def fails(m):
        raise AssertionError("tried on a rejected text")

    docs = spark.createDataFrame([("a",), ("a",)], "text string")
    found = quality_rules.cascade(docs, ["first", "second"], {"second": fails, "first": lambda m: True})
    assert [row.rejected_by for row in found.collect()] == ["first", "first"]
