"""Near duplicates by SimHash fingerprints, linked through multi-index hashing."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlnote.llm.components import components
from crawlnote.llm.tables import stored
from crawlnote.sources.tables import read_table

BITS = 64
_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``.

    Eight bits of a hash are counted at once, one in each byte of a 64-bit sum;
    a sum holds 255 hashes at most, so that no byte overflows."""
    ones = np.zeros((8, 8), np.int64)  # by bit within a byte, then byte
    for at in range(0, len(hashes), 255 * 256):
        part = (hashes[at:at + 255 * 256, None] >> _SHIFTS) & _LANES
        sums = np.add.reduceat(part, np.arange(0, len(part), 255), axis=0)
        ones += sums.astype("<u8").view(np.uint8).reshape(-1, 8, 8).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones.T > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles: A-Z lower-cased, words parted at ASCII
    white space, XXH64 with seed 42, repeats counted.  A text with fewer words is
    one shingle; one without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if n > 1 or len(words) == shingle else [b" ".join(words)]
    return majority_bits(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n))


def close_pairs(prints: DataFrame, distance: int, segments: int) -> DataFrame:
    """Pairs ``a, b`` of nodes whose fingerprints differ in 1 to ``distance`` bits.

    ``prints`` has one row per distinct ``fingerprint`` and its ``node``.  If two
    differ in at most ``distance`` bits, then in one of the ``segments`` they differ
    in at most ``distance // segments``.  So a table holds each fingerprint under
    the value of every segment, and every fingerprint looks up all values in the
    small Hamming ball around each of its own.  Of two fingerprints, only the one
    with a 0 in the highest bit that differs looks up the other.

    Both sides of the join are sorted and merged: Spark judges the lookups by the
    size of ``prints``, which they exceed many times, and would broadcast them.
    """
    width = BITS // segments
    masks = [sum(1 << bit for bit in bits) for r in range(distance // segments + 1) for bits in combinations(range(width), r)]
    top = [1 << mask.bit_length() - 1 if mask else 0 for mask in masks]
    value = lambda s: F.shiftright("fingerprint", s * width).bitwiseAND(F.lit(2**width - 1))
    tables = F.array(*(F.struct(F.lit(s).alias("segment"), value(s).alias("value")) for s in range(segments)))
    entries = prints.select("fingerprint", "node", F.inline(tables))
    balls = F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(t).cast("long").alias("top")) for m, t in zip(masks, top)))
    probes = (entries.select("*", F.inline(balls)).filter("value & top = 0")
              .select("segment", F.expr("value ^ mask").alias("value"), F.col("fingerprint").alias("other"), F.col("node").alias("b")))
    return (entries.join(probes.hint("merge"), ["segment", "value"])
            .filter(f"fingerprint != other AND bit_count(fingerprint ^ other) <= {distance}")
            .select(F.col("node").alias("a"), "b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, segments: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``fingerprint`` (long)
    and ``component_id``, the smallest doc_id of the group.  Documents with equal
    fingerprints count once in the search, so copies cost nothing there.  Null and
    empty texts have fingerprint 0 and form a group like any other; repeated rows
    stay; an empty table gives no rows; other columns are ignored.
    """
    @F.pandas_udf("long")
    def prints_of(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in text], np.uint64).view(np.int64))

    docs = stored(docs.select("doc_id", prints_of("text").alias("fingerprint")), "fingerprints")
    prints = stored(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = components(close_pairs(prints, distance, segments))
    labels = prints.join(groups.hint("merge"), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return docs.join(labels.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(number) -> Column:
    return F.lpad(F.lower(F.hex(number)), 16, "0")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", hex_digits("fingerprint"))
