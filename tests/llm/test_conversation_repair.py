import hashlib
import itertools
import random
import re

from spokeyard.llm.conversation_repair import cheapest_repair
from spokeyard.llm.queries import repaired_conversations

GRAMMAR = re.compile("(s?(ua)+)?")


def brute_force(roles, faults):
    """Least (cost, audit) over all edits of the turns with up to two inserted ones per gap."""
    best = {("", ""): 0}
    inserts = ["", "u", "a", "ua", "au"]

    def extended(states, role, letter, cost):
        return {(done + role, audit + letter): total + cost for (done, audit), total in states.items()}

    def with_inserts(states):
        found = {}
        for more in inserts:
            found |= extended(states, more, "I" * len(more), 5 * len(more))
        return found

    def possible(states):
        return {k: v for k, v in states.items() if any(GRAMMAR.fullmatch(k[0] + rest) for rest in ("", "a", "ua"))}

    for role, fault in zip(roles, faults):
        best = possible(with_inserts(best))
        found = extended(best, "", "D", 2)
        if fault not in "bd":
            harm = 5 if fault == "t" else 0
            found |= extended(best, role, "K", harm)
            for other in "ua":
                for key, cost in extended(best, other, "R", 1 + harm).items():
                    found[key] = min(cost, found.get(key, cost))
        best = possible(found)
    return min((cost, audit) for (done, audit), cost in with_inserts(best).items() if GRAMMAR.fullmatch(done))


def test_repairs_match_brute_force():
    for n in range(4):
        for roles in itertools.product("sua-", repeat=n):
            for faults in itertools.product("-bt", repeat=n):
                assert cheapest_repair("".join(roles), "".join(faults)) == brute_force(roles, faults), (roles, faults)
    rng = random.Random(2)
    for _ in range(150):
        roles, faults = "".join(rng.choices("suaua-", k=5)), "".join(rng.choices("----bdt", k=5))
        assert cheapest_repair(roles, faults) == brute_force(roles, faults), (roles, faults)


def test_long_conversation_in_a_narrow_band():
    roles = "s" + "ua" * 300 + "u" + "ua" * 300
    cost, audit = cheapest_repair(roles, "-" * len(roles))
    assert cost == 2 and audit.count("D") == 1 and len(audit) == len(roles)


def sha(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_table_with_odd_rows(spark):
    # Made-up chats with deliberate faults.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 4, "user", "Hi."), (1, 5, "assistant", "Oh?\n"),
        (2, None, "user", "One."), (2, None, "user", "One."), (2, 3, None, "Two."), (2, 7, "tool", " \t"),
        (3, 2, "assistant", "no end"), (None, 0, "user", "Lost."), (4, None, "system", None),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(i,) for i in range(1, 6)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repaired_conversations(turns, ids).collect()}
    assert found == {
        # The repeated question goes, and with it one of the two answers.
        1: (2, 0, 1, 0, 0, 4, "KDDK", sha("user:Hi.", "assistant:Oh?\n")),
        2: (3, 1, 1, 0, 3, 5, "KDRD", sha("user:One.", "assistant:Two.")),
        3: (0, 0, 0, 1, 0, 2, "D", sha("")),
        4: (0, 1, 0, 0, 0, 2, "D", sha("")),
        5: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    assert repaired_conversations(turns.limit(0), ids.limit(0)).count() == 0
