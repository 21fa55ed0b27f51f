"""Config-driven annotate-and-query over tables written for the test."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from crawlnote.sources.feeds import ranking_list
from crawlnote.sources.scans import write_partitioned
from crawlnote.sources.tables import read_table

EXAMPLES = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "examples")


@pytest.fixture(scope="module")
def workdir(spark, sf_small):
    d = tempfile.mkdtemp(prefix="annotate-test-")
    write_partitioned(read_table(spark, sf_small, "host_index"), os.path.join(d, "host_index"), ["crawl"])
    shutil.copy(os.path.join(sf_small, "web_graph.parquet"), os.path.join(d, "web_graph.parquet"))
    ranks = ranking_list(read_table(spark, sf_small, "list_lines")).where(F.col("rank").isNotNull())
    ranks.coalesce(1).write.mode("overwrite").option("header", "false").csv(os.path.join(d, "ranking.csv"))
    return d


def test_command_line_splits_configs_and_arguments():
    from crawlnote.__main__ import split_arguments
    assert split_arguments(["l.yaml", "j.yml", "a.yaml", "example.org", "x.json"]) == (
        ["l.yaml", "j.yml", "a.yaml"], ["example.org", "x.json"])


def test_command_line_run(spark, workdir):
    import glob

    from crawlnote.__main__ import main
    out = os.path.join(workdir, "results")
    left = os.path.join(workdir, "left.yaml")
    with open(left, "w", encoding="utf-8") as fh:
        fh.write("table:\n  local: ./host_index/\n")
    assert main([left, os.path.join(EXAMPLES, "join_web_graph.yaml"),
                 os.path.join(EXAMPLES, "action_surt_host_name.yaml"), "www.example.com",
                 "--output", out, "--base-dir", workdir]) == 0
    parts = glob.glob(os.path.join(out, "com,example.csv", "part-*.csv"))
    assert parts and open(parts[0], encoding="utf-8").readline().startswith("surt_host_name,crawl,hcrank10")
