"""Conversation repair against trying all edits."""

import hashlib
import itertools
import random
import re

from marquee.llm.conversations import Costs, cheapest_edits, conversation_digests, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def try_everything(rows, costs, most_inserts):
    """The least (cost, letters) over every list of edits with up to ``most_inserts`` insertions."""
    n, best = len(rows) // 2, None
    for inserts in range(most_inserts + 1):
        for places in itertools.combinations_with_replacement(range(n + 1), inserts):
            slots = [x for i in range(n + 1) for x in [("I", None)] * places.count(i) + [("row", i)] * (i < n)]
            options = []
            for kind, i in slots:
                if kind == "I":
                    options.append([("I", r, costs.insert) for r in "ua"])
                    continue
                role, fault = rows[2 * i:2 * i + 2]
                extra = costs.truncated * (fault == "t")
                stay = [("K", role, extra), *(("R", r, costs.rerole + extra) for r in "ua")] if fault not in "bd" else []
                options.append([("D", "", costs.delete), *stay])
            for edits in itertools.product(*options):
                if SOUND.fullmatch("".join(e[1] for e in edits)):
                    found = (sum(e[2] for e in edits), "".join(e[0] for e in edits))
                    best = found if best is None else min(best, found)
    return best


def test_cheapest_and_first_edits():
    dice = random.Random(5)
    for costs in (Costs(), Costs(rerole=2, delete=2, insert=1, truncated=1), Costs(rerole=3, delete=4, insert=1, truncated=0)):
        for _ in range(60):
            rows = "".join(dice.choice("suuaaa-") + dice.choice("----tbd") for _ in range(dice.randrange(5)))
            assert cheapest_edits(rows, costs) == try_everything(rows, costs, 3), (rows, costs)
    assert cheapest_edits("u-a-" * 3000) == (0, "K" * 6000)


def test_report_turns_and_digests(spark):
    # Invented chats: a sound one; gaps, nulls, a repeated and a cut-off turn; only blank rows; an unknown role.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
             (2, 2, "user", "One?"), (2, 5, "user", "One?"), (2, 6, "assistant", "Tw"), (2, 9, "user", "Two."), (2, None, None, None),
             (3, None, "user", ""), (3, None, "assistant", "\t"),
             (4, 1, "user", "A."), (4, 2, "tool", "B" * 100000 + ".")]
    table = spark.createDataFrame(turns, SCHEMA).selectExpr("*", "1 AS row", "2 AS fault")
    report, repaired = repair_conversations(table)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 1, 1, 1, 2, 7, "DKDDR"),  # the null turn comes first
                     3: (0, 2, 0, 0, 0, 4, "DD"), 4: (0, 0, 0, 0, 1, 1, "KR")}
    lines = {}
    for r in sorted(repaired.collect()):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[4] == ["user:A.", "assistant:" + "B" * 100000 + "."] and 3 not in lines
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repaired).collect()}
    assert digests == {i: hashlib.sha256("\n".join(x).encode()).hexdigest() for i, x in lines.items()}


def test_empty_table(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
