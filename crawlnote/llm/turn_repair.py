"""Find and repair faults in the structure of conversations."""

from __future__ import annotations

import hashlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlnote.llm.tables import WORD, stored
from crawlnote.llm.turn_edits import known_repair, repair

SPACE = r"\x20\x09-\x0D"
ROW_EDITS = "cost long, audit string, numbers array<int>, roles array<string>"


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id, turn, role, text``) in order, with their ``place`` among all.

    Turns without a number come first and equal numbers stand in the order of role and
    text.  Null roles and texts count as empty; other columns are left out.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select("conv_id", "turn", empty("role"), empty("text")).orderBy("conv_id", "turn", "role", "text")
    return stored(rows.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def turn_faults(ordered: DataFrame) -> DataFrame:
    """``conv_id, place, turn`` and the role's ``initial`` of each turn; its first
    ``fault``: ``b`` (blank text), ``d`` (role and text occurred before), ``t`` (does not
    end in ``.``, ``!`` or ``?``) or an empty string; and its ``code`` for the repair.
    Texts stay where they are; only digests are compared."""
    copy = ["conv_id", "role", F.sha2("text", 256).alias("digest")]
    firsts = ordered.groupBy(*copy).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (F.when(~F.col("text").rlike(WORD), "b").when(F.col("first").isNull(), "d")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "t").otherwise(""))
    initial = F.left("role", F.lit(1))
    code = F.when(F.col("fault") == "t", F.upper("initial")).when(F.col("fault") == "", F.col("initial")).otherwise("-")
    return (ordered.join(firsts, "place", "left")
            .select("conv_id", "place", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), fault.alias("fault"))
            .withColumn("code", code))


def _repairs(codes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([known_repair(c) if len(c) <= 16 else repair(c) for c in codes], columns=["cost", "audit", "numbers", "roles"])


def audit_conversations(ordered: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of :func:`ordered_turns`.

    Returns ``conv_id``; ``gaps`` in the numbers of its turns; how many turns are
    ``blank``, ``duplicate`` and ``truncated`` and how many neighbours have ``illegal``
    roles; ``cost`` and ``audit`` of the repair (see :mod:`crawlnote.llm.turn_edits`); and
    ``edits``, one struct of ``place, edit, role`` per letter of the audit.  A conversation
    is gathered as a few bytes per turn, without its texts.
    """
    count = lambda fault: F.count_if(F.col("fault") == fault)
    chats = turn_faults(ordered).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "turn", "initial", "code"))).alias("turns"),
        (F.max("turn") - F.min("turn") + 1).alias("span"), count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"))
    each = lambda name: F.transform("turns", lambda turn: turn[name])
    numbers = F.size(F.array_distinct(F.array_compact(each("turn"))))
    pairs = F.zip_with(each("initial"), F.slice(each("initial"), 2, F.size("turns")), lambda a, b: F.concat(a, b))  # null for the last turn
    fixed = chats.select(
        "conv_id", F.coalesce(F.col("span") - numbers, F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        each("place").alias("places"), F.pandas_udf(_repairs, ROW_EDITS)(F.array_join(each("code"), "")).alias("repair"))
    edit = lambda number, i: F.struct(F.get("places", number).alias("place"), F.get("letters", i).alias("edit"), F.get("repair.roles", i).alias("role"))
    return (fixed.withColumn("letters", F.split("repair.audit", ""))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit",
                    F.transform("repair.numbers", edit).alias("edits")))


def repaired_turns(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that the repairs in ``audits`` leave: ``conv_id, step`` (their order),
    ``edit, role, text``.  Inserted turns have empty texts."""
    steps = audits.select("conv_id", F.posexplode("edits").alias("step", "edit")).select("conv_id", "step", "edit.*")
    kept = (steps.filter("edit in ('K', 'R')").withColumnRenamed("role", "new_role").join(ordered.select("place", "role", "text"), "place")
            .select("conv_id", "step", "edit", F.coalesce("new_role", "role").alias("role"), "text"))
    return kept.unionByName(steps.filter("edit = 'I'").select("conv_id", "step", "edit", "role", F.lit("").alias("text")))


def line_digests(lines: DataFrame, group: str, order: str, line: Column) -> DataFrame:
    """SHA-256 (``digest``) of each group's lines in order, joined by line feeds.

    The lines pass through sorted, so no group's text is ever held as a whole."""
    def run(batches):
        current = digest = None
        for batch in batches:
            keys, digests = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if digest and key == current:
                    digest.update(b"\n" + text.encode())
                    continue
                if digest:
                    keys.append(current)
                    digests.append(digest.hexdigest())
                current, digest = key, hashlib.sha256(text.encode())
            kind = batch.schema.field(0).type
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, "string")], [group, "digest"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], [group, "digest"])

    return (lines.select(group, order, line.alias("line")).repartition(group).sortWithinPartitions(group, order)
            .mapInArrow(run, f"{group} {lines.schema[group].dataType.simpleString()}, digest string"))


def repair_report(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` and report on it: the columns of
    :func:`audit_conversations` but the edits, and ``repaired_sha256``, a digest of the
    repaired turns, written as ``role:text`` and joined by line feeds.

    Repeated rows are duplicate turns, turns without a conversation id form one
    conversation, and an empty table gives no rows.
    """
    ordered = ordered_turns(turns)
    audits = stored(audit_conversations(ordered), "conversation-audits")
    digests = line_digests(repaired_turns(ordered, audits), "conv_id", "step", F.concat("role", F.lit(":"), "text")).withColumnRenamed("conv_id", "_id")
    return (audits.drop("edits").join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
