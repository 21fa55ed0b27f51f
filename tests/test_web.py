"""Files behind addresses: local ones, and a stand-in for a server's answers."""

import gzip
import io
import os

import pytest
from crawlnote.sources import scans, web


class Answer(io.BytesIO):
    def __init__(self, data, total, ranges):
        super().__init__(data)
        self.status, self.headers = (206, {"Content-Range": f"bytes 0-0/{total}"}) if ranges else (200, {})


def test_remote_files_are_read_by_range(monkeypatch):
    content = bytes(range(256)) * 100
    asked = []

    def answer(request, timeout):
        first, last = map(int, request.get_header("Range")[6:].split("-"))
        asked.append(last - first + 1)
        return Answer(content[first:last + 1], len(content), "norange" not in request.full_url)

    monkeypatch.setattr(web, "urlopen", answer)
    file = web.RemoteFile("https://files.example/a")
    assert file.seek(-10, io.SEEK_END) == len(content) - 10 and file.read(100) == content[-10:]
    assert file.seek(5) == 5 and file.read(3) == content[5:8] and sum(asked) == 14
    assert web.open_url("https://files.example/a").read() == content
    with pytest.raises(OSError):
        web.RemoteFile("https://files.example/norange")


def test_parquet_behind_addresses(spark, tmp_path):
    spark.range(20).selectExpr("id", "id % 2 AS half", "timestamp_seconds(id) AS at").write.partitionBy("half").parquet(str(tmp_path / "t"))
    urls = [f"file://{path}" for path in sorted(map(str, (tmp_path / "t").glob("half=*/*.parquet")))]
    got = web.read_web_parquet(spark, urls)
    assert {(r.id, r.at.timestamp(), r.half) for r in got.collect()} == {(i, float(i), str(i % 2)) for i in range(20)}


def test_lines_behind_addresses(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,one\n")
    with gzip.open(tmp_path / "b.csv.gz", "wt") as file:
        file.write("x,y\r\n2,two\r\n")
    folder = web.fetch_text(spark, [f"file://{tmp_path}/a.csv", f"file://{tmp_path}/b.csv.gz"])
    assert sorted(map(tuple, scans.read_source(spark, folder, "csv").collect())) == [(1, "one"), (2, "two")]


def test_partition_columns_of_direct_sources(spark, tmp_path):
    for crawl, n in (("A-1", 2), ("B-2", 3)):
        spark.range(n).write.parquet(os.path.join(tmp_path, f"crawl={crawl}", "x.parquet"))
    got = scans.read_source(spark, [f"{tmp_path}/crawl=A-1/x.parquet", f"{tmp_path}/crawl=B-2/x.parquet"])
    assert got.groupBy("crawl").count().orderBy("crawl").collect() == [("A-1", 2), ("B-2", 3)]
    assert scans.read_source(spark, f"{tmp_path}/crawl=A-1/x.parquet").columns == ["id", "crawl"]
