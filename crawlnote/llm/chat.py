"""Format conversations as training text, with Spark expressions only.

The template of a turn is ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``.  Adjacent turns
of one role share a header and are kept apart by ``<|im_next|>``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
_LINE_BREAK = "<|n|>"


def escape(text) -> Column:
    """Put a backslash into every ``<|``, and one more into every ``<\\|``,
    ``<\\\\|`` and so on, so that no text can hold a marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, trained: Sequence[str] = ("assistant",)) -> DataFrame:
    """One training text per conversation, with its loss mask.

    ``turns`` has ``conv_id, turn, role, text``.  The turns of a conversation are
    collected as structs and sorted by ``turn``, null first; ties stand in the
    order of role and text.  Null roles and texts count as empty.  Repeated rows
    are turns of their own, an empty table gives no rows, and other columns are
    ignored.  A conversation becomes one string, so it has to fit a row.

    Returns ``conv_id``, ``formatted`` and ``mask``, one struct per turn: so many
    characters ``skipped``, then so many ``kept`` under the loss.  The loss covers
    the texts, without markers, of the roles in ``trained``.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    sorted_turns = F.array_sort(F.collect_list(F.struct("turn", empty("role"), empty("text"))))
    chats = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(_LINE_BREAK))
        header = F.concat(F.lit(START), role, F.lit("\n"))
        return F.struct(
            F.when(before == turn["role"], F.lit(NEXT)).otherwise(header).alias("open"),
            escape(turn["text"]).alias("body"),
            F.when(after == turn["role"], F.lit("")).otherwise(F.lit(END)).alias("close"),
            turn["role"].isin(*trained).alias("loss"))

    def run(part: Column, i: Column) -> Column:
        closed = F.coalesce(F.length(F.get("pieces", i - 1)["close"]), F.lit(0))
        body = F.length(part["body"])
        return F.struct((closed + F.length(part["open"]) + F.when(part["loss"], 0).otherwise(body)).alias("skipped"),
                        F.when(part["loss"], body).otherwise(0).alias("kept"))

    whole = F.transform("pieces", lambda p: F.concat(p["open"], p["body"], p["close"]))
    return (chats.select("conv_id", F.transform("turns", piece).alias("pieces"))
            .select("conv_id", F.array_join(whole, "").alias("formatted"), F.transform("pieces", run).alias("mask")))


def read_turns(formatted) -> Column:
    """The turns that a formatted text holds, as structs of role and text."""
    def block(text: Column) -> Column:
        role = F.substring_index(text, "\n", 1)
        rest = F.substr(text, F.length(role) + 2)
        bodies = F.split(F.left(rest, F.length(rest) - len(END)), r"<\|im_next\|>")
        name = unescape(F.replace(role, F.lit(_LINE_BREAK), F.lit("\n")))
        return F.transform(bodies, lambda body: F.struct(name.alias("role"), unescape(body).alias("text")))

    blocks = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), block))


def read_loss(formatted, mask) -> Column:
    """The text under the loss mask, unescaped."""
    text = F.col(formatted)
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))

    def add(state: Column, run: Column) -> Column:
        kept = unescape(F.substr(text, state["at"] + run["skipped"], run["kept"]))
        return F.struct((state["at"] + run["skipped"] + run["kept"]).alias("at"),
                        F.when(run["kept"] > 0, F.concat(state["out"], kept)).otherwise(state["out"]).alias("out"))

    return F.aggregate(mask, start, add, lambda state: state["out"])


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: per conversation the number of
    turns, a digest of the turns, and length and digest of the text that the
    loss covers, to compare a formatted corpus with its source."""
    back = format_chats(turns).select(
        "conv_id", read_turns("formatted").alias("turns"), read_loss("formatted", "mask").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
