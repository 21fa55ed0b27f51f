"""Operators and builders on small rows built here (odd rows included)."""

import pytest
from pyspark.sql import functions as F

from crawlnote.operators.annotate import Annotation, join_annotation, stack_annotations, unique_names
from crawlnote.operators.graph import members_of, walk
from crawlnote.operators.lookup import batch_prefix_lookup
from crawlnote.operators.merge import MergeInput, merge
from crawlnote.plans.spam import expand_patterns
from crawlnote.plans.tags import url_tags
from crawlnote.sources.feeds import feed_hosts
from crawlnote.sources.scans import source_format


def srt(items):
    return sorted(items, key=repr)


def rows(df, *cols):
    return srt(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_left_join_multiplies_on_repeated_right_keys(spark):
    left = spark.createDataFrame([("com,a", "C1"), ("com,b", "C1"), (None, "C1")], "surt_host_name string, crawl string")
    right = spark.createDataFrame([("com,a", 1), ("com,a", 2), (None, 3)], "surt_host_name string, v int")
    out = join_annotation(left, right, "surt_host_name")
    assert rows(out) == srt([("com,a", "C1", 1), ("com,a", "C1", 2), ("com,b", "C1", None), (None, "C1", None)])
    inner = join_annotation(left, right, "surt_host_name", join_type="INNER")
    assert inner.count() == 2
    with pytest.raises(ValueError):
        join_annotation(left, right, "surt_host_name", join_type="cross")


def test_join_prefix_keys_and_clashes(spark):
    left = spark.createDataFrame([("a.com", "com,a")], "url_host_registered_domain string, surt_host_name string")
    right = spark.createDataFrame([("a.com", "x", 5)], "domain string, Surt_Host_Name string, rank int")
    out = join_annotation(left, right, {"left": ["url_host_registered_domain"], "right": ["domain"]},
                          ["domain", "Surt_Host_Name", "rank"], prefix="")
    assert out.columns == ["url_host_registered_domain", "surt_host_name", "domain", "Surt_Host_Name_1", "rank"]
    with pytest.raises(ValueError):
        join_annotation(left, right, {"left": ["a", "b"], "right": ["domain"]})


def test_stacked_join_uses_earlier_column(spark):
    idx = spark.createDataFrame([("com,a",)], "surt_host_name string")
    a1 = spark.createDataFrame([("com,a", "a.com")], "surt_host_name string, domain string")
    a2 = spark.createDataFrame([("a.com", 7)], "d string, score int")
    out = stack_annotations(idx, [Annotation(a1, "surt_host_name", ["domain"]),
                                  Annotation(a2, {"left": "domain", "right": "d"}, ["score"], join_type="inner")])
    assert rows(out) == [("com,a", "a.com", 7)]
    assert rows(stack_annotations(idx, [])) == [("com,a",)]


def test_unique_names():
    assert unique_names(["domain", "Domain", "x"], taken=["domain"]) == ["domain_1", "Domain_2", "x"]


def _three(spark):
    a = spark.createDataFrame([("k1", 1), ("k1", 2)], "k string, a int")
    b = spark.createDataFrame([("k1", 10), ("k2", 20)], "k string, b int")
    c = spark.createDataFrame([("k2", 100), ("k3", 300)], "k string, c int")
    return a, b, c


def test_merge_types(spark):
    a, b, c = _three(spark)
    assert rows(merge([a, b], ["k"], "inner")) == [("k1", 1, 10), ("k1", 2, 10)]
    assert rows(merge([a, b, c], ["k"], "left")) == [("k1", 1, 10, None), ("k1", 2, 10, None)]
    outer = rows(merge([a, b, c], ["k"], "outer"))
    assert outer == srt([("k1", 1, 10, None), ("k1", 2, 10, None), ("k2", None, 20, 100), ("k3", None, None, 300)])
    anchored = merge([a, b, c], ["k"], "outer", anchored=True)
    assert rows(anchored.where("k = 'k2'")) == srt([("k2", None, 20, None), ("k2", None, None, 100)])
    right = rows(merge([a, b], ["k"], "right"))
    assert right == [("k1", 1, 10), ("k1", 2, 10), ("k2", None, 20)]
    assert merge([a, b], [], "cross").count() == 4
    with pytest.raises(ValueError):
        merge([a], ["k"], "inner")
    with pytest.raises(ValueError):
        merge([a, b], [], "inner")


def test_merge_own_keys_and_exclude(spark):
    a = spark.createDataFrame([("k1", 1, "x")], "k string, a int, junk string")
    b = spark.createDataFrame([("k1", 2)], "key string, b int")
    out = merge([MergeInput(a, exclude=["junk"]), MergeInput(b, keys=["key"])], ["k"], "inner")
    assert out.columns == ["k", "a", "b"] and rows(out) == [("k1", 1, 2)]
    pre = merge([MergeInput(a, prefix="x_"), MergeInput(b, keys=["key"], prefix="x_")], ["k"], "left")
    assert pre.columns == ["k", "x_a", "x_junk", "x_b"]


def test_url_tags_domain_rule(spark):
    body = '{"g/news": {"urls": ["http://web.com/", "http://www.web.com/a", "http://*.x.com/"]}, ' \
           '"g/tech": {"urls": ["http://web.com/"]}, "g/empty": {}}'
    df = spark.createDataFrame([(body,)], "body string")
    out = {r.url: r for r in url_tags(df).collect()}
    assert set(out) == {"http://web.com/", "http://www.web.com/a"}
    assert out["http://web.com/"].domain == "web.com"
    assert out["http://web.com/"].categories == ["news", "tech"]
    assert out["http://www.web.com/a"].surt_url_key == "com,web)/a"


def test_feed_layouts(spark):
    # Feed lines are made up for the test.
    lines = [
        ("urlhaus", "u.txt", 1, "# id,dateadded,url"),
        ("urlhaus", "u.txt", 2, '"1","2024","http://Bad.Example.COM:81/x","online"'),
        ("urlhaus", "u.txt", 3, '"2","2024"'),
        ("phishtank", "p.csv", 1, "phish_id,url,other"),
        ("phishtank", "p.csv", 2, "9,https://user@phish.org/login,z"),
        ("phishtank", "p2.csv", 1, "url,phish_id"),
        ("phishtank", "p2.csv", 2, "https://second.org/,1"),
        ("ut1/malware", "m", 1, "  .Mal.Net.  "),
        ("ut1/malware", "m", 2, "# comment"),
        ("ut1/malware", "m", 3, "nodot"),
        ("ut1/malware", "m", 4, ""),
    ]
    df = spark.createDataFrame(lines, "feed string, file string, line_no long, line string")
    assert rows(feed_hosts(df)) == [("phishtank", "phish.org"), ("phishtank", "second.org"),
                                    ("urlhaus", "bad.example.com"), ("ut1/malware", "mal.net")]


def test_expand_patterns(spark):
    lines = [("wikipedia_spam", "f", 1, r"\bshortenlinks\.(com|org)\b"),
             ("wikipedia_spam", "f", 2, r"\b(?:www\.)?Site-A\.de\b   # note"),
             ("wikipedia_spam", "f", 3, r"\b[a-z]+-x\.com\b"),
             ("wikipedia_spam", "f", 4, "# only a comment"),
             ("wikipedia_spam", "f", 5, r"\bsame\.(com|com)\b")]
    df = spark.createDataFrame(lines, "feed string, file string, line_no long, line string")
    out = rows(expand_patterns(df), "line_no", "domain", "expanded")
    assert out == srt([(1, "shortenlinks.com", True), (1, "shortenlinks.org", True), (2, "site-a.de", True),
                       (3, None, False), (5, "same.com", True)])


def test_walk_cycle_diamond_depth(spark):
    edges = [("en", "T1", "A"), ("en", "A", "B"), ("en", "B", "A"), ("en", "T2", "A"), ("en", "B", "C"),
             ("en", "C", "D"), ("en", "A", "SKIP")]
    e = spark.createDataFrame(edges, "wiki string, parent string, child string")
    roots = spark.createDataFrame([("en", "t1", "T1"), ("en", "t2", "T2")], "wiki string, label string, category string")
    reached = walk(e, roots, 4, skip=["SKIP"])
    got = rows(reached, "label", "category", "depth")
    assert ("t1", "C", 4) in got and ("t2", "A", 2) in got
    assert not any(c == "D" for _, c, _ in got)
    assert not any(c == "SKIP" for _, c, _ in got)
    arts = spark.createDataFrame([("en", "D", "deep"), ("en", "A", "art"), ("en", "C", "art")],
                                 "wiki string, category string, title string")
    m = rows(members_of(reached, arts), "label", "article", "depth")
    assert ("t1", "art", 2) in m and ("t2", "art", 2) in m
    assert not [r for r in m if r[1] == "deep"]


def test_batch_lookup_matches_single_lookups(spark, sf_small):
    from crawlnote.functions.keys import normalize_term
    from crawlnote.sources.tables import read_table
    idx = read_table(spark, sf_small, "host_index")
    terms = ["example.com", "org", "com,example,*", "au", "bad,,term"]
    order = [F.desc_nulls_last("hcrank10"), F.asc("surt_host_name"), F.asc("crawl")]
    out, bad = batch_prefix_lookup(spark, idx, terms, order, limit=0)
    assert [b[0] for b in bad] == ["bad,,term"]
    for t in terms[:-1]:
        key, tld = normalize_term(t)
        want = idx.where(F.col("surt_host_name").startswith(key) & (F.col("url_host_tld") == tld)).count()
        assert out.where(F.col("term") == t).count() == want, t
    top, _ = batch_prefix_lookup(spark, idx, ["org"], order, limit=5)
    assert top.count() == 5


@pytest.mark.parametrize("path,fmt", [("A.CSV?x=1", "csv"), ("a.ndjson", "json"), ("a/full", "parquet"),
                                      ("x.tsv.gz", "csv"), ("x.jsonl.zst", "json"), ("x.txt", None)])
def test_source_format(path, fmt):
    assert source_format(path) == fmt
