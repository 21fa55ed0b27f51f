"""Writers and readers: round trips, key-sorted files, manifests and CSV details."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlnote.plans import abuse, lookups, reports, scans
from crawlnote.sources.scans import read_union_by_name
from crawlnote.sources.scans import (
    pruned_paths,
    read_manifest_pruned,
    read_source,
    write_manifest,
    write_partitioned,
)
from crawlnote.sources.sinks import write_csv, write_parquet_counted, write_sorted_annotation
from crawlnote.sources.tables import read_table


@pytest.fixture()
def tmp():
    return tempfile.mkdtemp(prefix="sink-test-")


def test_sorted_annotation_files_cover_disjoint_sorted_ranges(spark, sf_small, tmp):
    out = os.path.join(tmp, "abuse")
    ann = abuse.build_abuse_flags(spark, sf_small)
    write_sorted_annotation(ann, out, "surt_host_name", partitions=4)
    with pytest.raises(Exception):
        write_sorted_annotation(ann, out, "surt_host_name", partitions=4)
    write_sorted_annotation(ann, out, "surt_host_name", partitions=4, mode="overwrite")
    files = sorted(glob.glob(os.path.join(out, "*.parquet")))
    ranges = []
    for f in files:
        keys = pq.read_table(f, columns=["surt_host_name"]).column(0).to_pylist()
        if keys:
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(out).count() == ann.count()


def test_build_writes_and_reports(spark, sf_small, tmp, capsys):
    out = os.path.join(tmp, "abuse")
    abuse.build_abuse_flags(spark, sf_small, output=out)
    err = capsys.readouterr().err
    assert "abuse_urlhaus_malware:" in err
    rows, cols = write_parquet_counted(read_table(spark, sf_small, "web_graph"), os.path.join(tmp, "wg"))
    assert (rows, cols) == (read_table(spark, sf_small, "web_graph").count(), 4)


def test_csv_result_format(spark, tmp):
    df = spark.createDataFrame([("a,b", ["x", "y"], " pad ", None, True)],
                               "s string, l array<string>, p string, n string, b boolean")
    df = df.withColumn("t", F.to_timestamp(F.lit("2020-01-02 03:04:05")))
    out = os.path.join(tmp, "r.csv")
    write_csv(df, out, single_file=True)
    (part,) = glob.glob(os.path.join(out, "part-*.csv"))
    lines = open(part, encoding="utf-8").read().splitlines()
    assert lines[0] == "s,l,p,n,b,t"
    assert lines[1] == '"a,b","[""x"",""y""]", pad ,,true,2020-01-02 03:04:05'


def test_manifest_pruning(spark, sf_small, tmp):
    data = os.path.join(tmp, "data")
    write_partitioned(read_table(spark, sf_small, "url_index"), data, ["crawl", "subset"])
    from crawlnote.sources.scans import data_files
    files = data_files(spark, data)
    write_manifest(spark, ["  " + f + "  " for f in files], os.path.join(tmp, "m"))
    assert pruned_paths(spark, os.path.join(tmp, "m")) == sorted(files)
    one = pruned_paths(spark, os.path.join(tmp, "m"), ["subset=warc/"], 1)
    assert len(one) == 1 and "subset=warc/" in one[0]
    df = read_manifest_pruned(spark, data, os.path.join(tmp, "m"), ["crawl=CRAWL-2023-14/"])
    assert {r.crawl for r in df.select("crawl").distinct().collect()} == {"CRAWL-2023-14"}
    with pytest.raises(FileNotFoundError):
        read_manifest_pruned(spark, data, os.path.join(tmp, "m"), ["no-such"])


def test_read_sources(spark, tmp):
    tsv = os.path.join(tmp, "a.tsv")
    with open(tsv, "w", encoding="utf-8") as fh:
        fh.write("domain\trank\nexample.com\t1\nexample.org\t2\n")
    df = read_source(spark, tsv)
    assert sorted(map(tuple, df.collect())) == [("example.com", 1), ("example.org", 2)]
    js = os.path.join(tmp, "b.json")
    with open(js, "w", encoding="utf-8") as fh:
        fh.write('[{"domain": "a.com", "n": 1}, {"domain": "b.com", "n": 2}]')
    assert read_source(spark, js).count() == 2
    jl = os.path.join(tmp, "c.jsonl")
    with open(jl, "w", encoding="utf-8") as fh:
        fh.write('{"domain": "a.com"}\n{"domain": "b.com"}\n')
    assert read_source(spark, [jl, jl]).count() == 4
    csv = os.path.join(tmp, "d.csv")
    with open(csv, "w", encoding="utf-8") as fh:
        fh.write("1,a.com\n2,b.com\n")
    df = read_source(spark, csv, options={"header": "false", "columns": {"rank": "int", "domain": "string"}})
    assert df.columns == ["rank", "domain"] and df.count() == 2


def test_batch_lookup_writes_one_folder_per_term(spark, sf_small, tmp):
    lookups.batch_prefix_lookup(spark, sf_small, terms=["org", "example.com", "nobody.example.com", "bad,,"], limit=3,
                                output=os.path.join(tmp, "b"))
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(tmp, "b", "term=*")))
    assert folders == ["term=example.com", "term=nobody.example.com", "term=org"]
    assert spark.read.option("header", True).csv(os.path.join(tmp, "b", "term=nobody.example.com")).columns[0] == "surt_host_name"


def test_union_by_name_and_partition_scan(spark, sf_small, tmp):
    df = scans.union_by_name_scan(spark, sf_small, output=os.path.join(tmp, "u"))
    n = read_table(spark, sf_small, "host_topics").count() + read_table(spark, sf_small, "capture_topics").count()
    assert df.count() == n
    assert df.where("url_surtkey IS NULL AND surt_host_name IS NULL").count() == 0
    part = scans.partitioned_index_scan(spark, sf_small, output=os.path.join(tmp, "p"))
    assert part.count() == read_table(spark, sf_small, "host_index").count()
    assert os.path.isdir(os.path.join(tmp, "p", "crawl=CRAWL-2024-33"))


def test_feed_files_to_hosts(spark, tmp):
    import bz2
    import gzip

    from crawlnote.sources.feeds import feed_hosts, read_feed_files
    # Feed contents are made up for the test.
    with bz2.open(os.path.join(tmp, "phish.csv.bz2"), "wt", encoding="utf-8") as fh:
        fh.write("phish_id,url,target\n1,https://login.phish.example/a,x\n2,http://Second.Example:8080/,y\n")
    with gzip.open(os.path.join(tmp, "haus.txt.gz"), "wt", encoding="utf-8") as fh:
        fh.write('# comment\n"1","2024","http://bad.example/x","online"\n')
    with open(os.path.join(tmp, "mal.txt"), "w", encoding="utf-8") as fh:
        fh.write("".join(f"host{i}.example\n" for i in range(5000)))
    lines = read_feed_files(spark, {"phishtank": os.path.join(tmp, "phish.csv.bz2"),
                                    "urlhaus": os.path.join(tmp, "haus.txt.gz"),
                                    "ut1/malware": os.path.join(tmp, "mal.txt")})
    numbered = {(r.feed, r.line_no): r.line for r in lines.collect()}
    assert numbered[("phishtank", 1)].startswith("phish_id") and numbered[("ut1/malware", 5000)] == "host4999.example"
    assert sorted(n for f, n in numbered if f == "ut1/malware") == list(range(1, 5001))
    hosts = {(r.feed, r.host) for r in feed_hosts(lines).collect()}
    assert ("phishtank", "login.phish.example") in hosts and ("phishtank", "second.example") in hosts
    assert ("urlhaus", "bad.example") in hosts and len([h for h in hosts if h[0] == "ut1/malware"]) == 5000


def test_feed_line_numbers_across_splits(spark, tmp):
    from crawlnote.sources.feeds import read_feed_files
    path = os.path.join(tmp, "big.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(f"line{i}\n" for i in range(1, 20001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_feed_files(spark, {"ut1/x": path})
        assert lines.rdd.getNumPartitions() > 10
        rows = lines.select("line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 20000 and all(r.line == f"line{r.line_no}" for r in rows)


def test_queries_write_their_result_as_csv(spark, sf_small, tmp, capfd):
    path = os.path.join(tmp, "ranked")
    rows = lookups.top_ranked_domains(spark, sf_small, output=path).collect()
    back = spark.read.option("header", True).csv(path).collect()
    assert [tuple(map(str, row)) for row in rows] == [tuple(row) for row in back] and rows
    lookups.top_ranked_domains(spark, sf_small)
    assert "result as CSV: " in capfd.readouterr().err


def test_merging_files_widens_types_and_keeps_partitions(spark, tmp):
    rows = spark.range(2)
    rows.selectExpr("cast(id AS int) AS n", "'a' AS only_here").write.parquet(os.path.join(tmp, "m", "part=x"))
    rows.selectExpr("id + 5000000000 AS n").write.parquet(os.path.join(tmp, "m", "part=y"))
    rows.selectExpr("id + 0.5D AS n").write.mode("append").parquet(os.path.join(tmp, "m", "part=y"))
    merged = read_union_by_name(spark, os.path.join(tmp, "m"))
    found = {(row["part"], row["n"], row["only_here"]) for row in merged.collect()}
    assert found == {("x", 0.0, "a"), ("x", 1.0, "a"), ("y", 5e9, None), ("y", 5e9 + 1, None), ("y", 0.5, None), ("y", 1.5, None)}


def test_changes_between_list_builds(spark):
    # Feed lines made up for this test.
    lines = [("b1", "ut1/malware", "Old.example.com"), ("b1", "ut1/malware", "stays.example.com"),
             ("b2", "ut1/phishing", "www.stays.example.com"), ("b2", "ut1/phishing", "new.example.com"),
             ("b2", "ut1/malware", "new.example.com"), ("b3", "ut1/malware", "old.example.com"), ("b3", "ut1/malware", "no-host")]
    table = spark.createDataFrame([(b, feed, "f", i, line) for i, (b, feed, line) in enumerate(lines)],
                                  "build string, feed string, file string, line_no long, line string")
    found = {(r.build, r.surt_host_name, r.change, *r.flags) for r in reports.build_changes(table).collect()}
    assert found == {
        ("b2", "com,example,old", "dropped", "abuse_ut1_malware"),
        ("b2", "com,example,new", "added", "abuse_ut1_malware", "abuse_ut1_phishing"),
        ("b3", "com,example,new", "dropped", "abuse_ut1_malware", "abuse_ut1_phishing"),
        ("b3", "com,example,stays", "dropped", "abuse_ut1_phishing"),
        ("b3", "com,example,old", "added", "abuse_ut1_malware")}
    assert reports.build_changes(table.limit(0)).count() == 0


def test_json_arrays_and_lines_read_together(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"k": 1},\n {"k": 2}]')
    (tmp_path / "b.json").write_text('{"k": 3, "v": "x"}\n{"k": 4}\n')
    rows = read_source(spark, [str(tmp_path / "a.json"), str(tmp_path / "b.json")]).select("k", "v").collect()
    assert sorted(map(tuple, rows)) == [(1, None), (2, None), (3, "x"), (4, None)]
