"""URL handling against Python's urllib on the real tables (sf0.01 and odd)."""

import json
import re
from urllib.parse import urlsplit

import pytest

from crawlnote.plans import scans
from crawlnote.sources.tables import read_table

SCALES = ["sf_small", "odd"]


def _host(netloc):
    return netloc.rpartition("@")[2].partition(":")[0].lower().strip(".")


def _variants(url):
    authority = url.split("://", 1)[1].split("/", 1)[0] if "://" in url else None
    blank = url != url.strip()
    has_scheme = re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://", url) is not None
    hostname = _host(urlsplit(url).netloc) if has_scheme and not blank else ""
    full = url if "://" in url else "https://" + url
    site = _host(urlsplit(full).netloc) if not blank and re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://", full) else ""
    site = site[4:] if site.startswith("www.") else site
    bare = url.lower().strip().rstrip("/")
    bare = bare[4:] if bare.startswith("www.") else bare
    return (url, authority, hostname or None, site if "." in site else None,
            bare if "." in bare and len(bare) > 3 else None)


@pytest.mark.parametrize("scale", SCALES)
def test_url_host_variants(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    urls = {r.url for r in read_table(spark, data_dir, "article_sites").collect() if r.url is not None}
    got = {tuple(r) for r in scans.url_host_variants(spark, data_dir).collect()}
    assert got == {_variants(u) for u in urls}
