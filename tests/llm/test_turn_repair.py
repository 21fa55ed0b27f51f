"""Conversation repair against a search through all edits; all turns are made up for the tests."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from crawlnote.llm.turn_edits import repair
from crawlnote.llm.turn_repair import repair_report

TURNS = "conv_id long, turn int, role string, text string, place string, cost int"  # two columns that operators use as names


def all_repairs(codes):
    """Every edit of every turn, with up to two insertions in each gap: (cost, audit, roles)."""
    gaps = [[]] + [list(p) for n in (1, 2) for p in product("ua", repeat=n)]
    ways = []
    for code in codes:
        options = [("D", 4, [])]
        if code != "-":
            cut = 3 * code.isupper()
            options += [("K", cut, [code.lower()]), ("R", 3 + cut, ["u"]), ("R", 3 + cut, ["a"])]
        ways.append(options)
    for edits in product(*ways):
        for before in product(gaps, repeat=len(codes) + 1):
            roles = list(before[0])
            audit, cost = "I" * len(before[0]), 3 * sum(map(len, before))
            for (letter, price, role), added in zip(edits, before[1:]):
                audit, cost = audit + letter + "I" * len(added), cost + price
                roles += role + added
            if re.fullmatch("(s?(ua)+)?", "".join(roles)):
                yield cost, audit, "".join(roles)


@pytest.mark.parametrize("length", [0, 1, 2])
def test_cheapest_of_all_repairs(length):
    for codes in product("suaxSUA-", repeat=length):
        cost, audit, roles = min(all_repairs(codes))
        got = repair("".join(codes))
        assert got[:2] == (cost, audit)
        kept = [role[0] if role else codes[number].lower() for edit, number, role in zip(audit, *got[2:]) if edit != "D"]
        assert "".join(kept) == roles


def plain_best(codes):
    """Least cheapest audit by keeping a whole audit for each ending: '', s, u or a."""
    best = {"": (0, "")}
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def insert(best):
        for _ in range(4):
            for end, (cost, audit) in list(best.items()):
                new = follows[end][-1]
                best[new] = min(best.get(new, (10**9, "")), (cost + 3, audit + "I"))
        return best

    for code in codes:
        new = {}
        for end, (cost, audit) in insert(best).items():
            options = [("D", 4, end)]
            if code != "-":
                options += [("K", 0, code.lower())] * (code.lower() in follows[end]) + [("R", 3, follows[end][-1])]
            for letter, price, after in options:
                price += 3 * (code.isupper() and letter != "D")
                new[after] = min(new.get(after, (10**9, "")), (cost + price, audit + letter))
        best = new
    return min(way for end, way in insert(best).items() if end in ("", "a"))


def test_long_conversations():
    rng = np.random.default_rng(4)
    for length in [*range(3, 40), 3000]:
        codes = "".join(rng.choice(list("suaxSUAX-"), length, p=[.04, .35, .35, .03, .02, .06, .06, .02, .07]))
        assert repair(codes)[:2] == plain_best(codes)


def test_report(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    chats = {
        1: ([(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")], (0, 0, 0, 0, 0, 0, "KKK"), "system:Be kind.\nuser:Hi.\nassistant:Hello!"),
        2: ([(0, "user", "Hi."), (0, "user", "Hi."), (4, "assistant", "Cut of")], (3, 0, 1, 1, 1, 7, "KDK"), "user:Hi.\nassistant:Cut of"),
        3: ([(None, "tool", None), (None, None, " \n")], (0, 2, 0, 0, 1, 8, "DD"), ""),
        4: ([(5, "assistant", "Well. ")], (0, 0, 0, 0, 0, 3, "IK"), "user:\nassistant:Well. "),
        None: ([(1, "user", "a?"), (None, "user", "b?")], (0, 0, 0, 0, 1, 3, "KR"), "user:b?\nassistant:a?"),
        5: ([(i, "ua"[i % 2] + "x", f"{i}.") for i in range(5000)], (0, 0, 0, 0, 0, 0, "K" * 5000), "\n".join(f"{'ua'[i % 2]}x:{i}." for i in range(5000))),
    }
    rows = [(chat, *turn, "x", None) for chat, (turns, *_) in chats.items() for turn in turns]
    got = {r[0]: tuple(r[1:]) for r in repair_report(spark.createDataFrame(rows, TURNS).repartition(3)).collect()}
    assert got == {chat: (*numbers, sha(text)) for chat, (_, numbers, text) in chats.items()}
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
