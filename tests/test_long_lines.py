"""Parsers on very long values and odd fields; all input is made up for the tests."""

import json
import os
from crawlnote.plans.spam import expand_patterns
from crawlnote.sources.feeds import feed_hosts
from crawlnote.sources.scans import read_source

LONG = 100_000
LINE = "feed string, file string, line_no long, line string"


def test_feed_lines(spark):
    lines = [("urlhaus", "f", 1, f'"1","2024","http://long.com/{"a" * LONG}","x"'),
             ("urlhaus", "f", 2, ",,http://empty.com/,x"),
             ("urlhaus", "f", 3, '"say ""hi"", twice",2024,http://quote.com/,x')]
    assert {r.host for r in feed_hosts(spark.createDataFrame(lines, LINE)).collect()} == {"long.com", "empty.com", "quote.com"}


def test_blocklist_lines(spark):
    lines = [("s", "f", 1, "a" * LONG + r"\.com"), ("s", "f", 2, "(" + "|".join(["ab"] * 2000) + r")\.com")]
    rows = expand_patterns(spark.createDataFrame(lines, LINE)).collect()
    assert {(r.line_no, len(r.domain), r.expanded) for r in rows} == {(1, LONG + 4, True), (2, 6, True)}


def test_json_lines_and_arrays(spark, tmp_path):
    records = [{"a": i} for i in range(3)]
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, records)))
    (tmp_path / "array.json").write_text(json.dumps(records, indent=1))
    for name in ("lines.json", "array.json"):
        assert read_source(spark, str(tmp_path / name)).count() == 3
