import itertools
import random
import re

from terrapanel.llm.conversation_repair import apply_edits, cheapest_edits, faults, repair_conversations, repair_digests


def brute(initials, found):
    """The cheapest repair among all edit strings, shortest rows first, up to two insertions in a row."""
    best = None
    options = []
    for initial, fault in zip(initials, found):
        own = [("D", "", 4)]
        if fault not in ("blank", "duplicate"):
            more = 3 * bool(fault)
            own += [("K", initial or "?", more), ("R", "u", 3 + more), ("R", "a", 3 + more)]
        options.append(own)
    gaps = [("", "", 0)] + [("I" * n, "".join(x), 3 * n) for n in (1, 2) for x in itertools.product("ua", repeat=n)]
    for chosen in itertools.product(*options):
        for put in itertools.product(gaps, repeat=len(options) + 1):
            parts = [put[0], *(p for pair in zip(chosen, put[1:]) for p in pair)]
            edits, roles, cost = "".join(p[0] for p in parts), "".join(p[1] for p in parts), sum(p[2] for p in parts)
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, edits) < best):
                best = cost, edits
    return best


def test_equals_all_edit_strings():
    rng = random.Random(1)
    kinds = ["", "", "", "truncated", "blank", "duplicate"]
    for n in (0, 1, 2, 3):
        for _ in range({0: 1, 1: 30, 2: 60, 3: 40}[n]):
            initials, found = [rng.choice(["s", "u", "a", "t", ""]) for _ in range(n)], [rng.choice(kinds) for _ in range(n)]
            assert cheapest_edits(initials, found) == brute(initials, found), (initials, found)


def test_long_conversations():
    turns = [("user", f"What is {i}?") if i % 2 == 0 else ("assistant", f"It is {i}.") for i in range(4000)]
    del turns[1001]
    cost, edits = cheapest_edits([role[0] for role, _ in turns], faults(turns))
    assert cost == 3 and len(edits) == 4000 and edits.count("I") == 1
    assert [role for role, _ in apply_edits(turns, edits)] == ["user", "assistant"] * 2000


def test_odd_conversations(spark):
    """All turns are made up for the test."""
    rows = [
        (1, 0, "user", "Hi?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "And"),
        (2, None, None, None), (3, 0, "system", "Be brief."), (3, 2, "assistant", "Done."), (None, 5, "user", " \t"),
    ]
    turns = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, cost int").repartition(3)
    ids = spark.createDataFrame([(9,), (9,), (1,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(turns, ids).collect()}
    assert got.keys() == {1, 2, 3, 9, None}

    def told(conv_id):
        r = got[conv_id]
        return (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired])

    assert told(1) == (2, 0, 1, 1, 1, 8, "KKDD", [("user", "Hi?"), ("assistant", "Yes.")])
    assert told(2) == (0, 1, 0, 0, 0, 4, "D", [])
    assert told(3) == (1, 0, 0, 0, 1, 3, "KIK", [("system", "Be brief."), ("user", ""), ("assistant", "Done.")])
    assert told(9) == (0, 0, 0, 0, 0, 0, "", [])
    assert repair_digests(repair_conversations(turns.limit(0))).count() == 0
