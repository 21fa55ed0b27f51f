"""Align the tokens that two tokenizers give the same texts.

Wherever a token of either side ends at the same byte, the text can be cut; the
cuts are found by divide and conquer, and what lies between two neighbouring ones
is a group of tokens that correspond to each other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlnote.llm.tables import stored
from crawlnote.llm.tokens import in_parts
from crawlnote.llm.vocabularies import both, read_files
from crawlnote.sources.tables import read_table

ALIGNED = "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
NONE = np.iinfo("int64").max


def shared_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the values that ``b`` holds too.

    Both are ascending.  ``a`` consists of intervals from ``first`` to ``last``, whose
    last values are known to be shared.  Each interval is cut at the shared value
    nearest to its middle, found by bisecting ``b``, and both halves are treated alike
    until an interval holds none.  All intervals of one depth are handled together.
    """
    found, low, high = [last], first[first < last], last[first < last]
    while len(low):
        middle = (low + high) // 2
        open_ = np.flatnonzero(b[np.searchsorted(b, a[middle])] != a[middle])
        if len(open_):  # look for the nearest one on both sides
            sizes = (high - low)[open_]
            start = np.cumsum(sizes) - sizes
            places = np.arange(sizes.sum()) + np.repeat(low[open_] - start, sizes)
            away = places - np.repeat(middle[open_], sizes)
            shared = b[np.searchsorted(b, a[places])] == a[places]
            nearest = np.minimum.reduceat(np.where(shared, 2 * np.abs(away) + (away > 0), NONE), start)
            middle[open_] = np.where(nearest == NONE, -1, middle[open_] + np.where(nearest % 2, nearest // 2, -(nearest // 2)))
        cut = middle >= 0
        low, middle, high = low[cut], middle[cut], high[cut]
        found.append(middle)
        low, high = np.concatenate([low, middle + 1]), np.concatenate([middle, high])
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found))


def align_texts(texts: list[str], a_coder, b_coder) -> list[pa.Array]:
    """The columns of :func:`align` for ``texts``."""
    a_ids, b_ids = a_coder.encode(texts), b_coder.encode(texts)
    for i, (text, *spelled) in enumerate(zip(texts, a_coder.spelling.texts(a_ids), b_coder.spelling.texts(b_ids))):
        whole = (" " + text).encode()
        if not text or spelled != [whole, whole]:
            a_ids[i] = b_ids[i] = a_ids[i][:0]
    columns, ends = [], []
    for coder, ids in ((a_coder, a_ids), (b_coder, b_ids)):
        flat, lengths = np.concatenate(ids).astype("int64"), np.array([len(x) for x in ids])
        ends.append((np.cumsum(coder.spelling.sizes[flat]), np.cumsum(lengths), lengths))
        columns.append(lists(np.cumsum(lengths), flat))
    (a, a_last, lengths), (b, *_) = ends
    used = lengths > 0
    a_cuts = shared_ends(a, b, (a_last - lengths)[used], a_last[used] - 1)
    groups = np.searchsorted(a_cuts, a_last)
    for cuts in (a_cuts, np.searchsorted(b, a[a_cuts])):
        columns.append(lists(groups, np.diff(cuts, prepend=-1)))
    return columns


def lists(ends: np.ndarray, values: np.ndarray) -> pa.Array:
    """One list per text; ``ends`` says where each one's ``values`` stop."""
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype("int32"), pa.array(values.astype("int32")))


def aligned_batches(batches, coders):
    """Align batches of ``doc_id, text``, a few texts at a time."""
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.slice(first, 500)
            for start, texts in in_parts([text or "" for text in part.column("text").to_pylist()], 500_000):
                yield pa.RecordBatch.from_arrays([part.column("doc_id").slice(start, len(texts)), *align_texts(texts, *coders)],
                                                 ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])


def align(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize every text of ``docs`` (``doc_id, text``) twice and align the tokens.

    Returns ``doc_id``, the token ids ``a_ids`` (byte-level) and ``b_ids`` (pieces), and
    ``a_sizes`` and ``b_sizes``, the number of tokens of either side in each group.  All
    lists are empty for null and empty texts and for those that a tokenizer changes, so
    that its tokens no longer spell the text.  Repeated rows are aligned one by one, very
    long texts on their own, an empty table gives no rows, and other columns are
    ignored.  ``tokenizers`` is the folder of both vocabulary files.
    """
    return run_aligner(docs, tokenizers, ALIGNED, lambda batches: batches)


def run_aligner(docs: DataFrame, tokenizers: str | None, columns: str, then) -> DataFrame:
    """Align ``docs`` and pass the batches on to ``then`` in the same worker."""
    files = docs.sparkSession.sparkContext.broadcast(read_files(tokenizers))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: then(aligned_batches(batches, both(*files.value))), schema)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a column of lists, and where each list ends among them."""
    return column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())


def describe(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Align ``docs`` as :func:`align` does and return a summary of each text in place
    of its tokens: ``n_a`` and ``n_b``, their number on both sides, ``n_groups``,
    ``groups_sha256`` and ``links``.

    The digest covers the groups written as ``a1,a2|b1;a3|b2,b3`` and is empty without
    tokens.  A link is a pair of tokens that end together, the last ones of a group; it
    is written as 2^32 * (id on side a) + (id on side b).
    """
    return run_aligner(docs, tokenizers, "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>", summaries)


def summaries(batches):
    """The columns of :func:`describe` for batches of aligned texts."""
    number = np.array([b"%d" % i for i in range(2**16)], object)
    for batch in batches:
        (a, a_ends), (b, b_ends), (a_sizes, ends), (b_sizes, _) = (flat(batch.column(i)) for i in range(1, 5))
        a_stop, b_stop = np.cumsum(a_sizes), np.cumsum(b_sizes)
        a_place = np.arange(len(a)) + np.repeat(b_stop - b_sizes, a_sizes)
        b_place = np.arange(len(b)) + np.repeat(a_stop, b_sizes)
        parts = np.full(2 * (len(a) + len(b)), b",", object)  # each id and the sign after it
        parts[2 * a_place], parts[2 * b_place] = number[a], number[b]
        parts[2 * a_place[a_stop - 1] + 1], parts[2 * b_place[b_stop - 1] + 1] = b"|", b";"
        stops = (2 * (a_ends + b_ends)).tolist()
        digests = [hashlib.sha256(b"".join(parts[i:j - 1].tolist())).hexdigest() if i < j else "" for i, j in zip([0, *stops], stops)]
        links = (a[a_stop - 1].astype("int64") << 32) + b[b_stop - 1]
        counts = [np.diff(x, prepend=0).astype("int64") for x in (a_ends, b_ends, ends)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, counts), pa.array(digests, "string"),
             pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype("int32"), pa.array(links))],
            ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])


def count_links(described: DataFrame) -> DataFrame:
    """``link, count, best`` over all texts: how often each pair of ids is linked, and
    whether its side-b id is linked with no other id more often.

    Of two tokens that end together the shorter is an ending of the longer.  So there
    are at most as many different links as the tokens of both vocabularies have bytes,
    twice over: under a million for those used here, however many texts there are.
    """
    counts = described.select(F.explode("links").alias("link")).groupBy("link").count()
    piece = F.col("link").bitwiseAND(2**32 - 1)
    most = counts.groupBy(piece.alias("piece")).agg(F.max("count").alias("most"))
    return counts.join(most, piece == F.col("piece")).select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def rate_links(described: DataFrame) -> DataFrame:
    """Rate each text's links by how common they are in all texts.

    Adds to the columns of :func:`describe`, in place of ``links``: ``n_links``,
    ``n_best`` (links that are the commonest of their side-b id) and ``count_sum``
    (counts of all its links, added up)."""
    table = count_links(described).orderBy("link").toArrow()  # bounded by the vocabularies
    known = described.sparkSession.sparkContext.broadcast([column.to_numpy() for column in table.columns])

    def run(batches):
        links, counts, best = known.value
        sums = lambda values, ends: np.diff(np.concatenate([[0], np.cumsum(values, dtype="int64")])[ends], prepend=0)
        for batch in batches:
            own, ends = flat(batch.column("links"))
            at = np.searchsorted(links, own)
            added = [np.diff(ends, prepend=0).astype("int64"), sums(best[at], ends), sums(counts[at], ends)]
            kept = batch.drop_columns(["links"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, added)], [*kept.schema.names, "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in described.drop("links").schema)
    return described.mapInArrow(run, f"{schema}, n_links long, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tokenizers' tokens of all documents, aligned, summarized and rated."""
    return rate_links(stored(describe(read_table(spark, data_dir, "documents")), "alignments"))
