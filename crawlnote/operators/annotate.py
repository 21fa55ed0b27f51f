"""Annotation joins: attach host- or URL-keyed tables to a crawl index.

An annotation is any DataFrame with a join key.  :func:`join_annotation` adds
its chosen columns to every index row (left join by default, or inner), and
:func:`stack_annotations` folds any number of such joins in order, so a later
join may key on a column an earlier one added.  The result is one lazy plan:
Catalyst pushes the query's filters into every scan and AQE chooses broadcast
or sort-merge per join from the runtime sizes, so an annotation as large as
the index is shuffled instead of broadcast.

Keys never match NULL, and repeated right keys multiply left rows; annotations
are never deduplicated implicitly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_TYPES = {"outer": "left", "left": "left", "inner": "inner"}


def resolve_keys(join_columns) -> tuple[list[str], list[str]]:
    """Left and right key names from a join specification.

    Accepts one name, a list of names shared by both sides, or a mapping
    ``{"left": [...], "right": [...]}`` paired by position.  Lists of unequal
    length are an error.
    """
    if isinstance(join_columns, str):
        return [join_columns], [join_columns]
    if isinstance(join_columns, dict):
        left = join_columns["left"]
        right = join_columns["right"]
        left = [left] if isinstance(left, str) else list(left)
        right = [right] if isinstance(right, str) else list(right)
        if len(left) != len(right):
            raise ValueError(f"join key lists differ in length: {left} vs {right}")
        return left, right
    keys = list(join_columns)
    if not keys:
        raise ValueError("a join needs at least one key column")
    return keys, keys


def unique_names(names: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """Rename clashing names: the first keeps its name, later ones (compared
    ignoring case) gain ``_1``, ``_2``, ..."""
    seen: dict[str, int] = {}
    for t in taken:
        seen[t.lower()] = seen.get(t.lower(), 0) + 1
    out = []
    for n in names:
        k = n.lower()
        if k in seen:
            c = seen[k]
            seen[k] = c + 1
            new = f"{n}_{c}"
            while new.lower() in seen:
                c += 1
                seen[k] = c + 1
                new = f"{n}_{c}"
            seen[new.lower()] = 1
            out.append(new)
        else:
            seen[k] = 1
            out.append(n)
    return out


def join_annotation(
    left: DataFrame,
    right: DataFrame,
    join_columns,
    right_columns: Sequence[str] | None = None,
    prefix: str = "",
    join_type: str = "left",
) -> DataFrame:
    """Join one annotation to ``left``.

    Output columns are all of ``left``'s, then ``right_columns`` (default: all
    right columns except the right keys), each named ``prefix + name``; a name
    that clashes with an earlier one gains ``_1``, ``_2``.  The right key
    appears only when listed, and then marks whether a row matched.
    ``join_type`` is ``left`` (also spelled ``outer``) or ``inner``, ignoring
    case.
    """
    how = JOIN_TYPES.get(join_type.lower())
    if how is None:
        raise ValueError(f"join_type must be OUTER, LEFT or INNER, not {join_type!r}")
    lkeys, rkeys = resolve_keys(join_columns)
    if right_columns is None:
        right_columns = [c for c in right.columns if c not in rkeys]
    wanted = list(dict.fromkeys(list(rkeys) + list(right_columns)))
    tmp = {c: f"__ann{i}" for i, c in enumerate(wanted)}
    r = right.select(*[F.col(f"`{c}`").alias(tmp[c]) for c in wanted])
    cond = None
    for lk, rk in zip(lkeys, rkeys):
        term = left[f"`{lk}`"] == r[tmp[rk]]
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    out_names = unique_names([prefix + c for c in right_columns], taken=left.columns)
    return joined.select(
        *[left[f"`{c}`"] for c in left.columns],
        *[r[tmp[c]].alias(n) for c, n in zip(right_columns, out_names)],
    )


@dataclass
class Annotation:
    """One join step: an annotation table and how to attach it."""

    table: DataFrame
    join_columns: object
    right_columns: Sequence[str] | None = None
    prefix: str = ""
    join_type: str = "left"
    options: dict = field(default_factory=dict)


def stack_annotations(index: DataFrame, annotations: Sequence[Annotation]) -> DataFrame:
    """Fold the annotations over ``index`` in order.  With none, the result
    is the index itself."""
    out = index
    for a in annotations:
        out = join_annotation(out, a.table, a.join_columns, a.right_columns, a.prefix, a.join_type)
    return out
