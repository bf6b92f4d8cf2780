"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then pairs of user and
assistant turns, or nothing.  Turns are kept, given another role or deleted,
and empty turns are inserted; blank turns and repeats always go.  The cheapest
edits are found as by Viterbi's algorithm: for every state of the structure the
best edits that lead there survive.  They form a tree of back pointers.  As
soon as all survivors share their first edits, these are final and leave
memory; of equal costs, the edits that come first in ASCII order survive.

Long conversations are cut into parts that are solved side by side for every
state in which they may start, and then joined by the same algorithm.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import cache, lru_cache, partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.positions import join_groups, positions
from kiln.runtime import materialize

PART_TURNS = 4096
WHITE = " \t\n\x0b\x0c\r"
RETITLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
START, SYSTEM, USER, COMPLETE, END = range(5)
#: For each state, where a turn with an allowed role leads.
_NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": COMPLETE}, {"u": USER})
#: No state can do what another cannot make up for at this cost.
_CATCH_UP = DELETE + INSERT
_NAMES = {"u": "user", "a": "assistant"}
_PART = "conv_id {kind}, part long, cost long, illegal long, edits array<struct<place:long,edit:string,role:string>>"


def _given(state: int) -> str:
    """The role that a new or renamed turn gets in ``state``."""
    return "a" if state == USER else "u"


@cache
def _edits(role: str, fault: str) -> list[list[tuple[int, int, str]]]:
    """For each state: the states after one more turn, with cost and edits.

    Insertions stand before the edit of the turn, so no list of edits for the
    same turns is the beginning of another, and their order is settled for good.
    """
    out = []
    for start in range(END):
        best: dict[int, tuple[int, str]] = {}
        state, cost, before = start, 0, ""
        for _ in range(3):
            found = [(state, DELETE, "D")]
            if fault in ".t":
                late = UNFINISHED if fault == "t" else 0
                found.append((_NEXT[state][_given(state)], RETITLE + late, "R"))
                if role in _NEXT[state]:
                    found.append((_NEXT[state][role], late, "K"))
            for end, more, edit in found:
                best[end] = min(best.get(end, (1 << 60, "")), (cost + more, before + edit))
            state, cost, before = _NEXT[state][_given(state)], cost + INSERT, before + "I"
        out.append([(end, *how) for end, how in best.items()])
    return out


#: How each state comes to a sound end.
_CLOSE = [[(END, 0, "")], [(END, 2 * INSERT, "II")], [(END, INSERT, "I")], [(END, 0, "")]]


class _Node:
    __slots__ = ("parent", "edits", "state", "children")

    def __init__(self, parent: _Node | None, edits: str, state: int):
        self.parent, self.edits, self.state = parent, edits, state
        self.children: set[_Node] = set()


class Survivors:
    """The best edits that lead to each state, as a tree of back pointers."""

    def __init__(self, start: int):
        self.root = _Node(None, "", start)
        #: State to (cost, node), in the ASCII order of all edits so far.
        self.best = {start: (0, self.root)}

    def step(self, ways: list[list[tuple[int, int, str]]]) -> Iterator[tuple[int, str]]:
        """Go one step on; yield (state before, edits) for each step that is now final."""
        found: dict[int, tuple] = {}
        for order, (state, (cost, node)) in enumerate(self.best.items()):
            for end, more, edits in ways[state]:
                way = (cost + more, order, edits, node)
                if end not in found or way[:3] < found[end][:3]:
                    found[end] = way
        enough = min(way[0] for way in found.values()) + _CATCH_UP
        old = [node for _, node in self.best.values()]
        self.best = {}
        for end, (cost, _, edits, node) in sorted(found.items(), key=lambda f: f[1][1:3]):
            if cost <= enough:
                child = _Node(node, edits, end)
                node.children.add(child)
                self.best[end] = (cost, child)
        for node in old:
            while not node.children and node.parent:
                node.parent.children.remove(node)
                node = node.parent
        while len(self.root.children) == 1:
            (child,) = self.root.children
            yield self.root.state, child.edits
            child.parent, self.root = None, child

    def open_edits(self, state: int) -> str:
        """The edits that lead to ``state`` and are not final yet."""
        out, node = [], self.best[state][1]
        while node.parent:
            out.append(node.edits)
            node = node.parent
        return "".join(reversed(out))


@lru_cache(1 << 15)
def solve_part(roles: str, faults: str, start: int) -> list[tuple[int, int, int, str]]:
    """The cheapest edits from ``start`` to each state: (start, end, cost, edits)."""
    paths = Survivors(start)
    final = "".join(edits for role, fault in zip(roles, faults, strict=True)
                    for _, edits in paths.step(_edits(role, fault)))
    return [(start, end, cost, final + paths.open_edits(end)) for end, (cost, _) in paths.best.items()]


def _solve_parts(part: pd.Series, roles: pd.Series, faults: pd.Series) -> pd.Series:
    return pd.Series([[way for start in ([START] if p == 0 else range(END)) for way in solve_part(r, f, start)]
                      for p, r, f in zip(part, roles, faults, strict=True)])


def _spelled(before: int, roles: str, state: int, edits: str) -> list[tuple[int | None, str, str | None]]:
    """Each edit with the turn's place, if it had one, and the role it gets, if new.

    ``before`` turns of the conversation stand before these.
    """
    out, at = [], 0
    for edit in edits:
        new = _given(state) if edit in "IR" else None
        if edit != "D":
            state = _NEXT[state][new or roles[at]]
        out.append((None if edit == "I" else before + at + 1, edit, _NAMES.get(new)))
        at += edit != "I"
    return out


def _join_parts(part_turns: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Choose the edits of each part; parts come in order, conversation by conversation."""
    waiting: deque = deque()
    paths, last, names = None, None, ["conv_id", "part", "cost", "illegal", "edits"]

    def chosen(final):
        for state, edits in final:
            conv, part, roles, illegal = waiting.popleft()
            yield conv, part, 0, illegal, _spelled(part * part_turns, roles, state, edits)

    def closed():
        """The open parts, and one row with the cost and the turns added at the end."""
        conv, part = last[:2]
        waiting.append((conv, part + 1, "", 0))
        rows = list(chosen(paths.step(_CLOSE)))
        yield from rows[:-1]
        yield *rows[-1][:2], paths.best[END][0], *rows[-1][3:]

    for batch in batches:
        out: list[tuple] = []
        for conv, part, roles, solved in batch.itertuples(index=False, name=None):
            if part == 0:
                if paths:
                    out += closed()
                paths, last = Survivors(START), None
            ways: list[list] = [[] for _ in range(END)]
            for way in solved:
                ways[way["start"]].append((way["end"], way["cost"], way["edits"]))
            seam = (last[2][-1] if last else "") + roles
            illegal = len(seam) - 1 - sum(seam.count(pair) for pair in ("su", "ua", "au"))
            last = (conv, part, roles, illegal)
            waiting.append(last)
            out += chosen(paths.step(ways))
        if out:
            yield pd.DataFrame(out, columns=names)
    if paths:
        yield pd.DataFrame(list(closed()), columns=names)


def place_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation: ``conv_id, turn, role, text, place``.

    The order is by turn, nulls first, then by role and text.  Null roles and
    texts count as empty.  The rows are written once.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return materialize(positions(rows, ["turn", "role", "text"], by=["conv_id"], name="place"), "turns")


def turn_faults(placed: DataFrame) -> DataFrame:
    """The first letter of each turn's role and its first fault: ``b`` blank,
    ``d`` a repeat of an earlier turn, ``t`` without an end mark, or ``.``."""
    body = F.rtrim("text", F.lit(WHITE))
    initial = F.left("role", F.lit(1))
    marks = placed.select(
        "conv_id", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("role"),
        F.when(body == "", "b").when(F.right(body, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t").alias("fault"))
    firsts = (placed.groupBy("conv_id", "role", F.md5("text")).agg(F.min("place").alias("place"))
              .select("conv_id", "place", F.lit(None).cast("string").alias("role"), F.lit("first").alias("fault")))
    both = marks.union(firsts).groupBy("conv_id", "place").agg(
        F.max("role").alias("role"), F.max(F.when(F.col("fault") != "first", F.col("fault"))).alias("fault"),
        F.bool_or(F.col("fault") == "first").alias("first"))
    return both.select("conv_id", "place", "role",
                       F.when((F.col("fault") == "b") | F.col("first"), F.col("fault")).otherwise("d").alias("fault"))


def cheapest_edits(faults: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """The cheapest edits that make each conversation sound, in parts.

    Takes ``turn_faults``.  ``edits`` lists, in order, the place of the turn
    (null if inserted), the edit (Keep, Rerole, Delete or Insert, by its first
    letter) and the new role, if any.  ``illegal`` counts neighbouring turns
    whose roles do not follow each other; ``cost`` stands in the last part.
    """
    order = F.array_sort(F.collect_list(F.struct("place", "role", "fault")))
    parts = (faults.groupBy("conv_id", F.floor((F.col("place") - 1) / part_turns).alias("part"))
             .agg(order.alias("t")).select("conv_id", "part", F.array_join("t.role", "").alias("roles"),
                                           F.array_join("t.fault", "").alias("faults")))
    solve = F.pandas_udf(_solve_parts, "array<struct<start:int,end:int,cost:long,edits:string>>")
    solved = parts.select("conv_id", "part", "roles", solve("part", "roles", "faults").alias("solved"))
    kind = faults.schema["conv_id"].dataType.simpleString()
    return (solved.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInPandas(partial(_join_parts, part_turns), _PART.format(kind=kind)))


def repaired_turns(placed: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of the sound conversations: ``conv_id, part, at, role, text``.

    They are in order by ``part`` and ``at``.  Inserted turns have no text.
    """
    steps = (edits.select("conv_id", "part", F.posexplode("edits").alias("at", "e"))
             .select(F.col("conv_id").alias("_conv"), "part", "at", "e.*").where("edit != 'D'")
             .withColumnsRenamed({"place": "_place", "role": "_role"}))
    return (steps.join(placed, F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("_place") == F.col("place")), "left")
            .select(F.col("_conv").alias("conv_id"), "part", "at", F.coalesce("_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` turns, joined by line breaks.

    A conversation's turns pass through one task, since the hash is made in
    order, but they are never held together.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                if digest and conv == last[0]:
                    digest.update(b"\n")
                else:
                    if digest:
                        done.append((last, digest.hexdigest()))
                    last, digest = pa.array([conv.as_py()], type=conv.type), hashlib.sha256()
                digest.update(line.encode("utf-8", "surrogatepass"))
            if done:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays([c for c, _ in done]), pa.array([h for _, h in done])],
                                                 names=["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([last, pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "at")
            .select("conv_id", F.concat("role", F.lit(":"), "text"))
            .mapInArrow(hashed, f"conv_id {kind}, sha256 string"))


def repair_summary(placed: DataFrame, faults: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per conversation: its missing turn numbers (``gaps``), turns by
    fault, ``illegal`` neighbours, the ``cost`` of the edits and their initials (``audit``)."""
    gaps = placed.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    counts = faults.groupBy("conv_id").agg(*[
        F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")])
    letters = F.array_sort(F.collect_list(F.struct("part", F.array_join("edits.edit", "").alias("e"))))
    edited = edits.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                                          F.array_join(letters["e"], "").alias("audit"))
    return join_groups(join_groups(gaps, counts, ["conv_id"]), edited, ["conv_id"])
