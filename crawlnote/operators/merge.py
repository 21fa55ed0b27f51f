"""N-way merge of annotation datasets into one table.

Every input after the first is joined in order on the key columns.  Output
columns are the keys, then each input's non-key columns in input order; a
clashing name (ignoring case) keeps its name in the first input and gains
``_1``, ``_2`` in later ones.  Join types:

* ``inner`` and ``left``: each input joins the first input's keys;
* ``outer``: full outer joins on the coalesced key, so a key missing from the
  first input but present in others still gives one row;
* ``outer`` with ``anchored=True``: each input joins the first input's key
  columns, and the output key is the first non-null key; a key missing from
  the first input splits into one half-filled row per input holding it;
* ``right``: the right side's key is kept for unmatched rows;
* ``cross``: the product of the inputs, with no keys.

Inner and left merges shuffle each input once on the shared keys; chained
full outer joins reshuffle on the coalesced key.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlnote.operators.annotate import unique_names

HOW = {"inner", "left", "outer", "full", "right", "cross"}


@dataclass
class MergeInput:
    """One merge input: a table, optionally its own key names (paired with the
    merge keys by position), columns to leave out, and a prefix for its
    remaining column names."""

    table: DataFrame
    keys: Sequence[str] | None = None
    exclude: Sequence[str] = field(default_factory=tuple)
    prefix: str = ""


def _as_input(x) -> MergeInput:
    return x if isinstance(x, MergeInput) else MergeInput(x)


def merge(inputs: Sequence, keys: Sequence[str] = (), how: str = "inner", anchored: bool = False) -> DataFrame:
    """Merge ``inputs`` (DataFrames or :class:`MergeInput`) on ``keys``."""
    how = how.lower()
    if how not in HOW:
        raise ValueError(f"unknown merge type {how!r}")
    ins = [_as_input(x) for x in inputs]
    if len(ins) < 2:
        raise ValueError("a merge needs at least two inputs")
    keys = list(keys)
    if how != "cross" and not keys:
        raise ValueError("a merge needs at least one key column")
    if how == "cross":
        keys = []

    # Per input: rename its keys to __k<i>_<j> and its value columns to unique names.
    taken = list(keys)
    prepared = []
    for i, inp in enumerate(ins):
        own = list(inp.keys) if inp.keys else list(keys)
        if len(own) != len(keys):
            raise ValueError(f"input {i} has {len(own)} keys, the merge has {len(keys)}")
        values = [c for c in inp.table.columns if c not in own and c not in set(inp.exclude)]
        names = unique_names([inp.prefix + c for c in values], taken=taken)
        taken += names
        sel = [F.col(f"`{k}`").alias(f"__k{i}_{j}") for j, k in enumerate(own)]
        sel += [F.col(f"`{c}`").alias(n) for c, n in zip(values, names)]
        prepared.append((inp.table.select(*sel), names))

    first, first_names = prepared[0]
    acc = first
    value_cols = list(first_names)
    nk = len(keys)
    for i, (df, names) in enumerate(prepared[1:], start=1):
        value_cols += names
        if how == "cross":
            acc = acc.crossJoin(df)
            continue
        if how in ("outer", "full") and not anchored:
            cur = [F.coalesce(*[F.col(f"__k{p}_{j}") for p in range(i)]) for j in range(nk)]
        else:
            cur = [F.col(f"__k0_{j}") for j in range(nk)]
        cond = None
        for j in range(nk):
            t = cur[j] == df[f"__k{i}_{j}"]
            cond = t if cond is None else cond & t
        jt = {"inner": "inner", "left": "left", "outer": "full", "full": "full", "right": "right"}[how]
        acc = acc.join(df, cond, jt)

    n = len(prepared)
    if how == "cross":
        key_out = []
    elif how in ("inner", "left"):
        key_out = [F.col(f"__k0_{j}").alias(k) for j, k in enumerate(keys)]
    elif how == "right":
        key_out = [F.coalesce(F.col(f"__k{n - 1}_{j}"), F.col(f"__k0_{j}")).alias(k) for j, k in enumerate(keys)]
    else:
        key_out = [F.coalesce(*[F.col(f"__k{p}_{j}") for p in range(n)]).alias(k) for j, k in enumerate(keys)]
    return acc.select(*key_out, *[F.col(f"`{c}`") for c in value_cols])
