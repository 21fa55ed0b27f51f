"""Pack tokenized documents into as few training sequences as possible.

How well lengths pack depends only on how many pieces there are of each length,
so the packing is worked out on that histogram, which has at most one entry per
possible length however large the corpus is.  The result is a list of runs, each
placing many pieces of one length; a numbering of the pieces within each length,
computed in parallel, then finds every piece its place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlnote.llm.tables import running_sums, stored
from crawlnote.llm.tokens import encoder, in_parts, shared_definition
from crawlnote.sources.tables import read_table

END_OF_TEXT = np.array([1], "<u4").tobytes()
CAPACITY = 4096


def dominating_sets(counts: np.ndarray):
    """Yield ``(j, k, n)``: n sequences that hold one piece of length j and one of
    length k (0: none) and can be fixed for good.  ``counts[i]`` is the number of
    pieces of length i, up to the capacity; fixed pieces are subtracted from it.

    A set with piece j dominates every other one if whatever else could join j
    also fits into the place of k.  With k the longest piece that fits beside j,
    this is certain if k fills the sequence, if no two pieces fit beside j, or if
    no three do and no two are longer than k together.  (Martello and Toth.)
    """
    capacity = len(counts) - 1
    changed = True
    while changed:
        changed = False
        for j in range(capacity, 0, -1):
            while counts[j]:
                counts[j] -= 1
                room = capacity - j
                sizes = np.flatnonzero(counts[:room + 1])
                k = int(sizes[-1]) if len(sizes) else 0
                smallest = np.repeat(sizes[:3], np.minimum(counts[sizes[:3]], 3))[:3]
                sure = k in (0, room) or len(smallest) < 2 or smallest[:2].sum() > room
                if not sure and (len(smallest) < 3 or smallest.sum() > room):
                    beside = np.searchsorted(sizes, room - sizes, side="right") - 1
                    sure = (sizes + sizes[beside])[beside >= 0].max(initial=0) <= k
                counts[j] += 1
                if not sure:
                    break
                n = int(counts[j]) if not k else int(counts[j]) // 2 if k == j else int(min(counts[j], counts[k]))
                n = n if k or j > room else 1
                counts[j] -= n
                if k:
                    counts[k] -= n
                changed = True
                yield j, k, n


def plan_packing(counts: np.ndarray) -> np.ndarray:
    """Place all pieces: dominating sets first, then best fit, longest first.

    Returns runs, sorted by length and number: ``length, first`` (number of its
    first piece among those of that length), ``each`` (pieces per sequence),
    ``sequence`` (first sequence, the others follow) and ``offset``.

    Sequences in the same state are handled as one interval.  Each length splits
    at most two intervals and opens at most two, and an interval that takes
    pieces keeps less than half its room; so there are at most about
    4 * capacity * log2(capacity) runs, whatever the number of documents.
    """
    counts, capacity = counts.copy(), len(counts) - 1
    runs, placed, opened = [], defaultdict(int), 0

    def put(length: int, each: int, sequence: int, offset: int, pieces: int) -> None:
        runs.append((length, placed[length], each, sequence, offset))
        placed[length] += pieces

    for j, k, n in dominating_sets(counts):
        if j == k:
            put(j, 2, opened, 0, 2 * n)
        else:
            put(j, 1, opened, 0, n)
            if k:
                put(k, 1, opened, j, n)
        opened += n
    free, has = defaultdict(list), np.zeros(capacity + 1, bool)  # intervals of sequences by the room that is left

    def leave(room: int, sequence: int, n: int) -> None:
        if n:
            free[room].append((sequence, n))
            has[room] = True

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = length + int(np.argmax(has[length:]))
            if has[room]:
                sequence, n = free[room].pop()
                has[room] = bool(free[room])
            else:
                room, sequence, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = room // length
            full = min(n, left // each)
            if full:
                put(length, each, sequence, capacity - room, full * each)
                leave(room - each * length, sequence, full)
                left -= full * each
            if full < n and left:
                put(length, left, sequence + full, capacity - room, left)
                leave(room - left * length, sequence + full, 1)
                full, left = full + 1, 0
            leave(room, sequence + full, n - full)
    return np.array(sorted(runs), "int64").reshape(-1, 5)


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have ``doc_id``,
    ``piece`` and ``length`` (1 to ``capacity``).  Sequences are filled from
    offset 0 without gaps."""
    histogram = pieces.groupBy("length").count().collect()  # one row per possible length at most
    counts = np.zeros(capacity + 1, "int64")
    for row in histogram:
        counts[row["length"]] = row["count"]
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        runs, step = plan.value, np.int64(2**48)
        run = runs[np.searchsorted(runs[:, 0] * step + runs[:, 1], length * step + number, side="right") - 1]
        nth = number - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + nth // run[:, 2], "offset": run[:, 4] + nth % run[:, 2] * length})

    numbered = running_sums(pieces.withColumn("_one", F.lit(1)), "length", "_one", ["doc_id", "piece"])
    return (numbered.withColumn("_place", find("length", F.col("total") - 1)).select(*pieces.columns, "_place.*"))


def tokenized_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                     with_ids: bool = True) -> DataFrame:
    """Tokenize ``doc_id, text`` and cut what is longer than ``capacity``.

    Returns ``doc_id, piece, start, length``, ``ids_crc32`` (checksum of the ids as
    little-endian unsigned 32-bit integers) and, on request, these ``ids`` as binary.
    """
    definition = shared_definition(docs.sparkSession, tokenizer)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches):
        words = encoder(definition.value)
        for batch in batches:
            types = [batch.schema.field("doc_id").type, *kinds]
            for at in range(0, len(batch), 500):  # texts become Python strings a few at a time
                some = batch.slice(at, 500)
                doc_ids = some.column("doc_id").to_pylist()
                for first, texts in in_parts([text or "" for text in some.column("text").to_pylist()], 1_000_000):
                    rows = []
                    for doc_id, ids in zip(doc_ids[first:first + len(texts)], words.encode(texts)):
                        ids += END_OF_TEXT
                        for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                            part = ids[start:start + 4 * capacity]
                            rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part), part)[:5 + with_ids])
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids binary" * with_ids)


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id, text``) into sequences.

    Returns the pieces of :func:`tokenized_pieces` with ``sequence_id`` and
    ``offset``; each document ends with id 1.  A null or empty text is that one
    token, repeated rows are packed as often as they come, an empty table gives no
    rows, and other columns are ignored.
    """
    return place(stored(tokenized_pieces(docs, tokenizer, capacity, with_ids), "pieces", "zstd"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, with checksums in place of the ids."""
    return pack(read_table(spark, data_dir, "documents"), with_ids=False)
