"""Repair the turn structure of conversations with the cheapest edits, found by iterative-deepening A*."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

WHITE_SPACE = " \t\n\v\f\r"
#: A turn's first fault; a turn that only breaks the order of roles has none.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# A repaired conversation is empty, or at most one system turn, then user and assistant turns in pairs.
# Each state says what has been kept so far: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The one role with which a state can go on besides a system turn, and the state after it.
NEXT = (("user", USER), ("user", USER), ("assistant", ASSISTANT), ("user", USER))
NEVER = 1 << 60
ENDINGS = (0, NEVER, NEVER, 0)

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
#: Turns that one search spans. Longer conversations are searched window by window.
WINDOW = 48


class Search:
    """Cheapest edits of one window of turns, given the cost of all that follows it for each state.

    ``turns`` holds (first letter of the role, fault). ``least`` is the transposition table: for a position
    and state whose search failed, what the rest costs at least. Where nothing is known yet, the costs that
    no edit can avoid stand in.
    """

    def __init__(self, turns: list[tuple[str, int]], after: tuple[int, ...], last: bool):
        self.turns, self.after, self.last = turns, after, last
        self.least: dict[tuple[int, int], int] = {}
        self.forced = [min(after)]
        for initial, fault in reversed(turns):
            cost = COSTS[DELETE] if fault in (BLANK, DUPLICATE) else (
                (fault == TRUNCATED) * TRUNCATED_COST + COSTS[REROLE] * (initial not in ("s", "u", "a")))
            self.forced.append(self.forced[-1] + min(cost, COSTS[DELETE]))
        self.forced.reverse()

    def moves(self, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """(edit, cost, position, state) of every edit possible here, in the order of their letters."""
        role, follows = NEXT[state]
        if at == len(self.turns):
            if self.last:
                yield INSERT, COSTS[INSERT], at, follows
            return
        initial, fault = self.turns[at]
        yield DELETE, COSTS[DELETE], at + 1, state
        yield INSERT, COSTS[INSERT], at, follows
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            if initial == role[0]:
                yield KEEP, COSTS[KEEP] + extra, at + 1, follows
            elif initial == "s" and state == START:
                yield KEEP, COSTS[KEEP] + extra, at + 1, SYSTEM
            yield REROLE, COSTS[REROLE] + extra, at + 1, follows

    def within(self, at: int, state: int, budget: int, path: list[str]) -> bool:
        """Depth-first search for edits of at most ``budget``; the first found are left in ``path``."""
        needed = self.after[state] if at == len(self.turns) else NEVER
        if needed <= budget:
            return True
        for edit, cost, to, follows in self.moves(at, state):
            rest = self.least.get((to, follows), self.forced[to])
            if cost + rest <= budget:
                path.append(edit)
                if self.within(to, follows, budget - cost, path):
                    return True
                path.pop()
                rest = self.least[to, follows]
            needed = min(needed, cost + rest)
        self.least[at, state] = needed
        return False

    def solve(self, state: int) -> tuple[int, list[str]]:
        """The least cost from a state on, and of the edits that reach it the first by their letters."""
        bound = self.least.get((0, state), self.forced[0])
        while bound < NEVER:
            path: list[str] = []
            if self.within(0, state, bound, path):
                return bound, path
            bound = self.least[0, state]
        return NEVER, []


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation; of equally cheap ones the first by ASCII.

    Windows are solved from the last to the first, so that each knows what every state costs after it. Their
    edits then follow from the first window on, each starting in the state that the one before ends in.
    """
    starts = range(0, max(len(turns), 1), WINDOW)
    after, windows = ENDINGS, []
    for start in reversed(starts):
        windows.append(Search(turns[start:start + WINDOW], after, after is ENDINGS))
        if start:
            after = tuple(windows[-1].solve(state)[0] for state in range(len(ENDINGS)))
    state, edits = START, []
    total = None
    for window in reversed(windows):
        cost, path = window.solve(state)
        total = cost if total is None else total
        edits += path
        state = last_state(window.turns, path, state)
    return total, "".join(edits)


def last_state(turns: list[tuple[str, int]], path: list[str], state: int) -> int:
    at = 0
    for edit in path:
        if edit != DELETE:
            state = SYSTEM if edit == KEEP and turns[at][0] == "s" else NEXT[state][1]
        at += edit != INSERT
    return state


def diagnose(rows: list[dict]) -> tuple:
    """Counts of faults, and the repair, of a conversation's turns in order."""
    turns, seen = [], set()
    for row in rows:
        fault = BLANK if row["blank"] else DUPLICATE if row["same"] in seen else TRUNCATED if row["cut"] else SOUND
        seen.add(row["same"])
        turns.append((row["initial"], fault))
    faults = [fault for _, fault in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in itertools.pairwise(turns))
    numbers = {row["turn"] for row in rows if row["turn"] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, edits = cheapest_edits(turns)
    return gaps, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, cost, edits


FINDINGS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_lines(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[str]:
    """The lines ``role:text`` of a conversation after its edits; ``turns`` are read as they are needed."""
    state = START
    for edit in edits:
        role, text = next(turns) if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        if edit == KEEP and role[:1] == "s":
            state = SYSTEM
        else:
            expected, state = NEXT[state]
            role = role if edit == KEEP else expected
        yield f"{role}:{text}"


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of each conversation: (``key``, gaps, blank, duplicate, truncated, illegal,
    cost, audit, repaired_sha256).

    ``turns`` has ``key``, turn, role and text; other columns are left out. Turns are taken by number, null
    first, then by role and by the MD5 hash of their text. A null role or text counts as one space. A turn
    without any character but white space is blank, one whose role and text came before a duplicate, one
    that does not end in ``.``, ``!`` or ``?`` truncated; only the first that holds counts. ``gaps`` are
    turn numbers missing between the lowest and the highest, ``illegal`` neighbours whose roles cannot
    follow each other.

    The repaired roles are an optional system turn, then pairs of user and assistant, or nothing. ``audit``
    has one letter for each edit: Keep costs 0, Rerole to user or assistant 2, Delete 3, Insert an empty turn 2; a
    truncated turn that stays costs 1 more, blank and duplicate ones must go. Of equally cheap
    edits the first by ASCII wins. ``repaired_sha256`` hashes the repaired lines ``role:text``.

    Keys of ``conversations`` without turns are returned too, with zeros and an empty repair. Rows with a null key are one conversation. Repeated rows are duplicates. A task holds a
    conversation's turns without their texts, some 50 bytes each; the texts pass it one by one.
    """
    rows = turns.select(
        F.col(key).alias("key"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("hash", F.unhex(F.md5("text")))
    ending = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    facts = rows.select("key", F.struct(
        "turn", "role", "hash", F.substring("role", 1, 1).alias("initial"),
        F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))).alias("same"),
        (ending == "").alias("blank"), (~ending.isin(".", "!", "?")).alias("cut")).alias("fact"))
    if conversations is not None:
        facts = facts.unionByName(conversations.select(F.col(key).alias("key")), allowMissingColumns=True)
    whole = facts.groupBy("key").agg(F.sort_array(F.collect_list("fact")).alias("turns"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(diagnose(rows.as_py()) for rows in batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], names=["key", *FINDINGS])

    columns = ", ".join(f"{name} {'string' if name == 'audit' else 'long'}" for name in FINDINGS)
    plans = whole.mapInArrow(search, f"key {whole.schema['key'].dataType.simpleString()}, {columns}")
    no_plan = [F.lit(None).cast(kind).alias(name) for name, kind in plans.dtypes if name != "key"]
    no_turn = [F.lit(None).cast(kind).alias(name) for name, kind in rows.dtypes if name != "key"]
    together = plans.select("*", *no_turn).unionByName(rows.select("*", *no_plan))
    streamed = together.repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), "turn", "role", "hash").select(
        "key", *FINDINGS, "role", "text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        results = (finish(key, group) for key, group in itertools.groupby(lines, itemgetter(0)))
        while done := list(itertools.islice(results, 1000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*done), fields)], schema=fields)

    def finish(key, group: Iterator[tuple]) -> tuple:
        plan = next(group)
        digest, joint = hashlib.sha256(), ""
        for line in repaired_lines(plan[len(FINDINGS)], ((row[-2], row[-1]) for row in group)):
            digest.update((joint + line).encode())
            joint = "\n"
        return *plan[:len(FINDINGS) + 1], digest.hexdigest()

    schema = T.StructType([*plans.schema.fields, T.StructField("repaired_sha256", T.StringType())])
    fields = to_arrow_schema(schema)
    return streamed.mapInArrow(apply, schema).withColumnRenamed("key", key)
