"""Repaired conversations against a search over all edits.  All turns are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import product

from sentinelle.llm.conversations import Grammar, new_grammar, repair_conversations

GOOD = re.compile("(s?(ua)+)?")
WORDS = ["Hello.", "Is it on?", "Try again!", "cut off in the", "", " \t\n", "Yes. ", "Yes."]


def cheapest(turns):
    """(cost, audit, roles) of the cheapest edits, by trying every prefix of a good conversation from the left.

    ``turns`` holds (role initial, fault).  Ways are compared by cost and then audit.
    """
    best = {("", 0): (0, "")}
    order = [("", 0)]
    # Roles so far are enough of a state: at most two more turns than there were are ever inserted for each.
    limit = 3 * len(turns) + 4
    while order:
        order.sort(key=lambda s: best[s])
        roles, at = order.pop(0)
        cost, audit = best[roles, at]
        if at == len(turns) and GOOD.fullmatch(roles):
            return cost, audit, roles
        steps = []
        if len(roles) < limit:
            steps += [(roles + r, at, 5, "I") for r in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            steps.append((roles, at + 1, 2, "D"))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                steps += [(roles + r, at + 1, 1 + extra, "R") for r in "ua"] + [(roles + initial, at + 1, extra, "K")]
        for roles, at, more, edit in steps:
            if re.fullmatch("s?(ua)*u?", roles) and (cost + more, audit + edit) < best.get((roles, at), (10**9, "")):
                if (roles, at) not in best:
                    order.append((roles, at))
                best[roles, at] = cost + more, audit + edit


def with_all_pairs(sequences):
    grammar: Grammar = new_grammar()
    for _ in range(4):
        pairs = Counter(a + b for s in map(grammar.shorten, sequences) for a, b in zip(s, s[1:]))
        for pair, _ in pairs.most_common(3):
            grammar.add(pair)
    return grammar


def test_grammar_finds_the_cheapest_repair():
    sequences = ["".join(s) for n in range(4) for s in product("suaoUAx", repeat=n)]
    draw = random.Random(0)
    sequences += ["".join(draw.choices("suaoSUAOx", [1, 6, 6, 1, 1, 1, 1, 1, 2], k=draw.randint(4, 8))) for _ in range(150)]
    grammar, plain = with_all_pairs(sequences), new_grammar()
    for s in sequences:
        turns = [(c.lower(), "truncated" if c.isupper() else "blank" if c == "x" else None) for c in s]
        assert grammar.repair(s) == plain.repair(s) == cheapest(turns)[:2], s


def expected(rows):
    """The report's row and the repaired turns of one conversation."""
    rows = sorted(((turn is not None, turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0], r[1] or 0, *r[2:]))
    seen, turns = set(), []
    for _, _, role, text in rows:
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        turns.append((role[:1] or "?", "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None))
        seen.add((role, text))
    numbers = {t for has, t, *_ in rows if has}
    faults = Counter(f for _, f in turns)
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, roles = cheapest(turns)
    out, at, left = [], 0, list(roles)
    for edit in audit:
        if edit in "KR":
            role = left.pop(0)
            out.append((rows[at][2] if edit == "K" else {"u": "user", "a": "assistant"}[role], rows[at][3]))
        elif edit == "I":
            out.append(({"u": "user", "a": "assistant"}[left.pop(0)], ""))
        at += edit != "I"
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit), out


def test_damaged_conversations(spark):
    draw = random.Random(3)
    rows = []
    for conversation in [None, *range(60)]:
        for turn in range(draw.randint(1, 7)):
            row = (conversation, draw.choice([turn, turn, turn, turn + 3, None]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), draw.choice([*WORDS, f"Turn {turn}.", None]), "clash")
            rows += [row] * draw.choice([1, 1, 1, 2])
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(6))
    whole, repaired = defaultdict(list), defaultdict(list)
    for conversation, *row, _ in rows:
        whole[conversation].append(row)
    for conversation, turn, role, text in sorted(found.rows.collect(), key=lambda r: r["turn"]):
        assert turn == len(repaired[conversation])
        repaired[conversation].append((role, text))
    report = {r[0]: tuple(r)[1:] for r in found.report.collect()}
    assert set(report) == set(whole)
    for conversation, some in whole.items():
        assert (report[conversation], repaired[conversation]) == expected(some)


def test_no_conversations(spark):
    found = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.report.count() == found.rows.count() == 0


def test_long_conversation(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(30_000)]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert found.report.select("cost", "audit").collect() == [(0, "K" * 30_000)]
    assert found.rows.count() == 30_000
