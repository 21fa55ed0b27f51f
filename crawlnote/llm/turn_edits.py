"""The cheapest edits that give a conversation a valid order of roles.

A valid conversation is an optional system turn followed by one or more pairs of a
user and an assistant turn, or has no turn at all.  Four states describe what the
turns so far end with: nothing, the system turn, a user turn or an assistant turn.

Every turn has a code: the initial of its role (``s``, ``u``, ``a`` or ``x`` for any
other), as a capital if its text is cut off, or ``-`` if it has to go.  ``$`` stands for
the end.  An audit is a string of edits: Keep, Rerole, Delete and Insert.
"""

from __future__ import annotations

from functools import lru_cache

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # a user or assistant turn that may follow
KEPT = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3


def _steps(code: str) -> list[list[tuple[int, str, int]]]:
    """For each state, the best ``(cost, edits, next state)`` to pass one turn for
    every next state.  Insertions before the turn are part of it."""
    out = []
    for start in range(4):
        best, state = {}, start
        for inserted in range(3):
            if code == "$":
                options = [(0, "", NOTHING)] if state in (NOTHING, ASSISTANT) else []
            else:
                options = [(DELETE, "D", state)]
                if code != "-":
                    extra = CUT_OFF if code.isupper() else 0
                    options.append((REROLE + extra, "R", AFTER[state]))
                    if (code.lower(), state) in KEPT:
                        options.append((extra, "K", KEPT[code.lower(), state]))
            for cost, edit, end in options:
                option = (cost + INSERT * inserted, "I" * inserted + edit)
                best[end] = min(best.get(end, option), option)
            state = AFTER[state]
        out.append([(cost, edits, end) for end, (cost, edits) in best.items()])
    return out


STEPS = {code: _steps(code) for code in "suaxSUAX-$"}


def forward(codes: str, start: int) -> dict[int, tuple[int, int]]:
    """Cost of reaching each state, and the rank of its least cheapest audit among
    those of all states.

    Audits of different states part at some edit, since the edits up to there decide
    the state; so ranks and the newest edits order them without keeping them.
    """
    best = {start: (0, 0)}
    for code in codes:
        options = {}
        for state, (cost, rank) in best.items():
            for added, edits, end in STEPS[code][state]:
                option = (cost + added, rank, edits)
                if end not in options or option < options[end]:
                    options[end] = option
        order = sorted(options, key=lambda end: options[end][1:])
        best = {end: (options[end][0], rank) for rank, end in enumerate(order)}
    return best


def backward(codes: str, end: int) -> dict[int, int]:
    """Cost of reaching ``end`` from each state."""
    best = {end: 0}
    for code in reversed(codes):
        costs = {}
        for state in range(4):
            ways = [cost + best[after] for cost, _, after in STEPS[code][state] if after in best]
            if ways:
                costs[state] = min(ways)
        best = costs
    return best


def cheapest_audit(codes: str, start: int = NOTHING, end: int = NOTHING) -> str:
    """The least of the cheapest audits of ``codes`` between two states.

    Costs from the front and from the back meet in the middle.  Of the states that
    give the lowest sum, the one with the least audit is crossed, and both halves are
    solved alike; so memory grows with the codes alone.  (Hirschberg.)
    """
    if len(codes) == 1:
        return min((cost, edits) for cost, edits, after in STEPS[codes][start] if after == end)[1]
    middle = len(codes) // 2
    front, back = forward(codes[:middle], start), backward(codes[middle:], end)
    crossing = min((front[state][0] + back[state], front[state][1], state) for state in front if state in back)[2]
    return cheapest_audit(codes[:middle], start, crossing) + cheapest_audit(codes[middle:], crossing, end)


def repair(codes: str) -> tuple[int, str, list[int], list[str]]:
    """Cost and audit of the cheapest repair; for every edit the number of its turn, -1
    for an inserted one, and the role that the turn gets, if any."""
    cost, audit = forward(codes + "$", NOTHING)[NOTHING][0], cheapest_audit(codes + "$")
    turns, roles, at, state = [], [], 0, NOTHING
    for edit in audit:
        turns.append(-1 if edit == "I" else at)
        if edit in "IR":
            state = AFTER[state]
        elif edit == "K":
            state = KEPT[codes[at].lower(), state]
        roles.append({USER: "user", ASSISTANT: "assistant"}[state] if edit in "IR" else None)
        at += edit != "I"
    return cost, audit, turns, roles


known_repair = lru_cache(50_000)(repair)  # most conversations are short, so their codes repeat
