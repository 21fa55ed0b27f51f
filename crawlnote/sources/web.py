"""Files behind HTTP and HTTPS addresses, fetched by the executors.

Spark's own readers can't list or open such addresses.  Two data sources fill the gap,
both with one task per address: ``web_parquet`` reads Parquet files, asking the server
only for the row groups' bytes, and ``web_lines`` reads text files line by line.
``file://`` addresses work too.
"""

from __future__ import annotations

import bz2
import gzip
import io
import json
import re
from typing import Sequence
from urllib.parse import unquote
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from crawlnote.session import scratch_dir

TIMEOUT = 60  # seconds without an answer
CHUNK = 4 << 20


def on_web(url: str) -> bool:
    return url.lower().startswith(("http://", "https://"))


class RemoteFile(io.RawIOBase):
    """A file behind an address, read by byte ranges."""

    def __init__(self, url: str):
        self.url, self.at = url, 0
        with self._ask("bytes=0-0") as answer:
            if answer.status != 206:
                raise OSError(f"{url} does not serve byte ranges")
            self.size = int(answer.headers["Content-Range"].rsplit("/", 1)[1])

    def _ask(self, part: str):
        return urlopen(Request(self.url, headers={"Range": part}), timeout=TIMEOUT)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.at

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self.at = offset + (0, self.at, self.size)[whence]
        return self.at

    def readinto(self, buffer) -> int:
        length = min(len(buffer), self.size - self.at)
        if length <= 0:
            return 0
        with self._ask(f"bytes={self.at}-{self.at + length - 1}") as answer:
            data = answer.read()
        buffer[:len(data)] = data
        self.at += len(data)
        return len(data)


def open_url(url: str):
    """A binary file that can be read at any place."""
    if url.startswith("file:"):
        return open(unquote(re.sub("^file:/*", "/", url)), "rb")
    return io.BufferedReader(RemoteFile(url), CHUNK)


def folder_values(url: str) -> dict[str, str]:
    """Values of the ``column=value`` folders in an address."""
    return {name: unquote(value) for name, value in re.findall(r"(?<=/)([^/=?]+)=([^/]*)(?=/)", url.split("?", 1)[0])}


class Address(InputPartition):
    def __init__(self, url: str):
        self.url = url


class _WebSource(DataSource):
    """Shared by both sources; the option ``urls`` is a JSON list of addresses."""

    @property
    def urls(self) -> list[str]:
        return json.loads(self.options["urls"])


class WebParquet(_WebSource):
    """Parquet files.  The first one gives the columns, which are matched by name;
    ``column=value`` folders add text columns."""

    @classmethod
    def name(cls) -> str:
        return "web_parquet"

    def schema(self):
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import from_arrow_schema

        with open_url(self.urls[0]) as file:
            found = from_arrow_schema(pq.read_schema(file))
        for name in folder_values(self.urls[0]):
            found = found.add(name, "string") if name not in found.names else found
        return found

    def reader(self, schema) -> DataSourceReader:
        return ParquetAddresses(self.urls, schema)


class ParquetAddresses(DataSourceReader):
    def __init__(self, urls: Sequence[str], schema):
        self.urls, self.schema = urls, schema

    def partitions(self) -> list[Address]:
        return [Address(url) for url in self.urls]

    def read(self, partition: Address):
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import to_arrow_schema

        wanted, folders = to_arrow_schema(self.schema), folder_values(partition.url)
        with open_url(partition.url) as source:
            file = pq.ParquetFile(source)
            stored = set(file.schema_arrow.names)
            for batch in file.iter_batches(columns=[name for name in wanted.names if name in stored]):
                columns = [batch.column(f.name).cast(f.type) if f.name in stored else pa.array([folders.get(f.name)] * len(batch), f.type)
                           for f in wanted]
                yield pa.RecordBatch.from_arrays(columns, schema=wanted)


class WebLines(_WebSource):
    """Text files, plain or compressed, one row per line."""

    @classmethod
    def name(cls) -> str:
        return "web_lines"

    def schema(self) -> str:
        return "value string"

    def reader(self, schema) -> DataSourceReader:
        return LineAddresses(self.urls, schema)


class LineAddresses(ParquetAddresses):
    def read(self, partition: Address):
        path = partition.url.split("?", 1)[0].lower()
        unpack = gzip.open if path.endswith(".gz") else bz2.open if path.endswith(".bz2") else lambda file: file
        answer = open_url(partition.url) if partition.url.startswith("file:") else urlopen(partition.url, timeout=TIMEOUT)
        with answer, unpack(answer) as file:
            for line in file:
                yield (line.decode("utf-8", "replace").rstrip("\r\n"),)


def _load(spark: SparkSession, source: type[DataSource], urls: Sequence[str]) -> DataFrame:
    spark.dataSource.register(source)
    return spark.read.format(source.name()).option("urls", json.dumps(list(urls))).load()


def read_web_parquet(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """Parquet files behind ``urls`` as one table."""
    return _load(spark, WebParquet, urls)


def fetch_text(spark: SparkSession, urls: Sequence[str]) -> str:
    """Copy text files to a new folder in the shared checkpoint folder, one part for
    each, for Spark's CSV and JSON readers.  Returns the folder."""
    path = scratch_dir(spark, "fetched")
    _load(spark, WebLines, urls).write.text(path)
    return path
