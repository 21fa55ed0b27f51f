"""Key derivation and text rules on small rows built here, odd ones included."""

import pytest
from pyspark.sql import functions as F

from crawlnote.functions import keys as K


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("host,key", [
    ("example.com", "com,example"),
    ("www.example.com", "com,example"),
    ("WWW.Example.COM", "com,example"),
    ("www.com", "com,www"),
    ("blog.example.co.uk", "uk,co,example,blog"),
    (".example.com.", "com,example"),
    ("...", None),
    ("", None),
    (None, None),
])
def test_host_key(spark, host, key):
    assert one(spark, K.host_key, host) == key


@pytest.mark.parametrize("url,key", [
    ("www.example.com/README", "com,example)/README"),
    ("http://example.com", "com,example)/"),
    ("https://www.example.com/README", "com,example)/README"),
    ("http://example.com:80/a", "com,example)/a"),
    ("https://example.com:443/a", "com,example)/a"),
    ("http://example.com:8080/a?b=1#frag", "com,example:8080)/a?b=1"),
    ("http://user:pw@Example.com/x", "com,example)/x"),
    ("http://example.com?q=1", "com,example)/?q=1"),
    ("http:///nohost", None),
])
def test_url_key(spark, url, key):
    assert one(spark, K.url_key, url) == key


def test_host_variants(spark):
    u = "http://WWW.A.com:8080/x"
    assert one(spark, K.authority, u) == "WWW.A.com:8080"
    assert one(spark, K.hostname, u) == "www.a.com"
    assert one(spark, K.site, u) == "a.com"
    assert one(spark, K.hostname, "a.com/x") is None
    assert one(spark, K.site, "a.com/x") == "a.com"
    assert one(spark, K.site, " http://a.com") is None
    assert one(spark, K.bare_domain, " WWW.Example.org/ ") == "example.org"
    assert one(spark, K.bare_domain, "a.b") is None


@pytest.mark.parametrize("term,expected", [
    ("example.org", ("org,example", "org")),
    ("org", ("org,", "org")),
    ("com,example", ("com,example", "com")),
    ("com,example,*", ("com,example,", "com")),
    ("*.example.com", ("com,example,", "com")),
    ("http://www.example.com/", ("com,example", "com")),
    ("www.site1.org", ("org,site1", "org")),
])
def test_normalize_term(term, expected):
    assert K.normalize_term(term) == expected


@pytest.mark.parametrize("term", ["com,ex*", "com,,example", "example.com/page", "*"])
def test_normalize_term_rejects(term):
    with pytest.raises(K.LookupTermError):
        K.normalize_term(term)


def test_term_column_agrees_with_python(spark):
    terms = ["example.org", "org", "com,example", "com,example,*", "*.example.com", "com,ex*", "com,,example",
             "example.com/page", "http://a.b.c/", "www.site1.org", "*", "a..b.com"]
    rows = spark.createDataFrame([(t,) for t in terms], "t string").select(
        "t", K.normalize_term_col("t").alias("n")).collect()
    for r in rows:
        try:
            want = (*K.normalize_term(r.t), False)
        except K.LookupTermError:
            want = (None, None, True)
        assert (r.n.key, r.n.tld, r.n.error) == want, r.t
