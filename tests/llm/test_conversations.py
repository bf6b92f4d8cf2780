"""Conversation repair against all possible edits.  All turns are made up for these tests."""

import hashlib
import itertools
import random
import re

from kiln.llm import conversations as C

SOUND = re.compile(r"(s?(ua)+)?")
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def cheapest(turns):
    """The least (cost, edits, output) over every way to edit ``(role, fault)`` turns."""
    gaps = ["", "I", "II"]
    best = None
    for gap in itertools.product(gaps, repeat=len(turns) + 1):
        for does in itertools.product("KRD", repeat=len(turns)):
            if any(d != "D" and f in "bd" for d, (_, f) in zip(does, turns)):
                continue
            edits = "".join(g + d for g, d in zip(gap, does)) + gap[-1]
            cost = sum(COSTS[e] for e in edits) + sum(d != "D" and f == "t" for d, (_, f) in zip(does, turns))
            if best and (cost, edits) >= best[:2]:
                continue
            for roles in itertools.product("ua", repeat=len(re.findall("[IR]", edits))):
                new, old, out = iter(roles), iter(turns), []
                for e in edits:
                    role = next(old)[0] if e != "I" else None
                    if e != "D":
                        out.append(role if e == "K" else next(new))
                if SOUND.fullmatch("".join(out)):
                    best = cost, edits, "".join(out)
                    break
    return best


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(3)
    for n in [0, 1, 2, 3] * 12:
        turns = [(rng.choice("suau?"), rng.choice("....tbd")) for _ in range(n)]
        ways = C.solve_part("".join(r for r, _ in turns), "".join(f for _, f in turns), C.START)
        closed = min((cost + more, edits + end) for _, state, cost, edits in ways for _, more, end in C._CLOSE[state])
        assert closed == cheapest(turns)[:2]


def test_final_edits_leave_memory():
    paths, done = C.Survivors(C.START), 0
    for role in "ua" * 5000:
        done += len(list(paths.step(C._edits(role, "."))))
        assert len(paths.open_edits(next(iter(paths.best)))) < 10
    assert done > 9990


ODD = [(1, 0, "system", "Hello."), (1, 1, "user", "One?"), (1, 1, "user", "One?"), (1, 4, "assistant", "no end"),
       (2, None, "user", "  \n"), (2, None, None, None), (3, 5, "assistant", "Second."), (3, 4, "assistant", "First."),
       (None, 1, "user", "Nobody asks."), (None, 2, "assistant", "Nobody answers."), (4, 1, "tool", "x."),
       *[(5, i, random.Random(i).choice(["user", "assistant"]), f"Turn {i}.") for i in range(40)]]


def repaired(spark, rows, part_turns):
    schema = "conv_id long, turn long, role string, text string, place string, part string"
    placed = C.place_turns(spark.createDataFrame([(*r, "x", "y") for r in rows], schema).repartition(3))
    faults = C.turn_faults(placed)
    edits = C.cheapest_edits(faults, part_turns)
    turns = C.repaired_turns(placed, edits)
    return ({r["conv_id"]: r.asDict() for r in C.repair_summary(placed, faults, edits).collect()},
            sorted(turns.collect(), key=lambda r: (r["part"], r["at"])),
            {r["conv_id"]: r["sha256"] for r in C.conversation_hashes(turns).collect()})


def test_odd_conversations_are_repaired_alike_in_parts_of_any_size(spark):
    summary, turns, hashes = repaired(spark, ODD, C.PART_TURNS)
    assert summary[1] == {"conv_id": 1, "gaps": 2, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 1,
                          "cost": 4, "audit": "KKDK"}
    assert summary[2]["audit"] == "DD" and summary[2]["gaps"] == 0 and summary[2]["blank"] == 2
    assert summary[3]["audit"] == "RK" and summary[None]["audit"] == "KK" and summary[4]["audit"] == "D"
    assert [(r["role"], r["text"]) for r in turns if r["conv_id"] == 3] == [("user", "First."), ("assistant", "Second.")]
    for conv, digest in hashes.items():
        said = "\n".join(f"{r['role']}:{r['text']}" for r in turns if r["conv_id"] == conv)
        assert digest == hashlib.sha256(said.encode()).hexdigest()
        assert SOUND.fullmatch("".join(r["role"][0] for r in turns if r["conv_id"] == conv))
    for size in (1, 3):
        again, _, same = repaired(spark, ODD, size)
        assert again == summary and same == hashes


def test_no_conversations(spark):
    assert repaired(spark, [], C.PART_TURNS) == ({}, [], {})
