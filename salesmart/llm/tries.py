"""The tree of conversation starts, built as double-array tries over ranges of conversations in order."""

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

from salesmart.config import Stager

#: A range of paths is cut into shards of about so many turns, and at least so many paths.
SHARD_TURNS = 1 << 16
SHARD_PATHS = 16
#: Ids whose text is joined at once before it is hashed.
ID_BITS = 12
DIGEST = 16
FREE = -1

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, node binary, parent binary")
#: A path of turn hashes, the bytes of each turn's text, and what is known of nodes on it: members below them that
#: no other path brings, the smallest of these, children, childless nodes and saved tokens likewise, and the
#: hash of the conversations that end there.
PATHS = ("path binary, sizes array<long>, parts array<struct<depth:long,members:long,first:long,children:long,leaves:long,"
         "saved:long,ends:string>>")


class DoubleArray:
    """A trie in two arrays: the child of slot ``s`` by turn ``t`` is at ``base[s] + t`` if ``check`` there is ``s``."""

    def __init__(self, paths: list[list[int]]):
        """``paths`` are sequences of dense turn ids, distinct, with those of equal starts next to each other."""
        self.base, self.check, self.free = [0], [0], 1
        self.order = [0]
        waiting = [(0, 0, len(paths), 0)]
        while waiting:
            slot, low, high, depth = waiting.pop()
            while low < high and len(paths[low]) == depth:
                low += 1
            if low == high:
                continue
            turns, starts = [], []
            for row in range(low, high):
                turn = paths[row][depth]
                if not turns or turn != turns[-1]:
                    turns.append(turn)
                    starts.append(row)
            self.base[slot] = base = self.room(turns)
            for turn, start, end in zip(turns, starts, [*starts[1:], high]):
                self.check[base + turn] = slot
                self.order.append(base + turn)
                waiting.append((base + turn, start, end, depth + 1))

    def room(self, turns: list[int]) -> int:
        """The base of free slots for all ``turns``, in the first gaps or behind the last slot; they are then taken."""
        check, lowest = self.check, min(turns)
        while self.free < len(check) and check[self.free] != FREE:
            self.free += 1
        base = self.free - lowest
        for _ in range(8):
            if all(base + turn >= len(check) or check[base + turn] == FREE for turn in turns):
                break
            base += 1
        else:
            base = len(check) - lowest
        missing = base + max(turns) + 1 - len(check)
        if missing > 0:
            check.extend([FREE] * missing)
            self.base.extend([0] * missing)
        for turn in turns:
            check[base + turn] = 0
        return base

    def walk(self, path: list[int]) -> list[int]:
        """Slots of the nodes along a path, the root first."""
        slots = [0]
        for turn in path:
            slot = self.base[slots[-1]] + turn
            if self.check[slot] != slots[-1]:
                raise KeyError(turn)
            slots.append(slot)
        return slots


def merge_shard(rows: list[dict], named: bool, whole: bool) -> tuple[list[tuple], list[dict]]:
    """Finished nodes of a shard's paths, and the paths on which nodes may have more members elsewhere.

    Paths come in order, so only nodes on the first and the last one can go on in other shards, unless this is
    the ``whole`` tree. They are handed on with what this shard adds to them. ``named`` says that the paths
    were handed on before: then other shards may know their nodes as parents, by the hash of their path.
    """
    ids: dict[bytes, int] = {}
    paths = [[ids.setdefault(row["path"][at:at + DIGEST], len(ids)) for at in range(0, len(row["path"]), DIGEST)]
             for row in rows]
    trie = DoubleArray(paths)
    depth, size, members, children, leaves, saved = ([0] * len(trie.check) for _ in range(6))
    first, ends = [None] * len(trie.check), [None] * len(trie.check)
    for row, path in zip(rows, paths):
        slots = trie.walk(path)
        for at, slot in enumerate(slots[1:], 1):
            depth[slot], size[slot] = at, row["sizes"][at - 1]
        for part in row["parts"]:
            slot = slots[part["depth"]]
            members[slot] += part["members"]
            first[slot] = smaller(first[slot], part["first"])
            children[slot] += part["children"]
            leaves[slot] += part["leaves"]
            saved[slot] += part["saved"]
            ends[slot] = part["ends"] or ends[slot]

    edges = [] if whole else sorted({0, len(rows) - 1})
    border = {slot for row in edges for slot in trie.walk(paths[row])}
    names: dict[int, bytes] = {}
    for row in range(len(rows)) if named else edges:
        name = hashlib.md5()
        for at, slot in enumerate(trie.walk(paths[row])):
            name.update(rows[row]["path"][(at - 1) * DIGEST:at * DIGEST] if at else b"")
            if slot not in names:
                names[slot] = name.copy().digest()

    finished = [slot for slot in reversed(trie.order) if slot not in border]
    for slot in finished:
        leaves[slot] = leaves[slot] if children[slot] else 1
        saved[slot] += (members[slot] - 1) * size[slot]
        if slot:
            above = trie.check[slot]
            members[above] += members[slot]
            first[above] = smaller(first[above], first[slot])
            children[above] += 1
            leaves[above] += leaves[slot]
            saved[above] += saved[slot]
    nodes = []
    for slot in finished:
        above = trie.check[slot] if slot else None
        nodes.append((
            first[slot], depth[slot], None if above is None or above in border else first[above], members[slot], children[slot],
            leaves[slot], saved[slot], ends[slot], names.get(slot), names[above] if above in border else None))

    handed_on, told = [], set()
    for row in edges:
        slots = trie.walk(paths[row])
        parts = [dict(depth=at, members=members[slot], first=first[slot], children=children[slot], leaves=leaves[slot],
                      saved=saved[slot], ends=ends[slot]) for at, slot in enumerate(slots) if slot not in told]
        told.update(slots)
        handed_on.append({"path": rows[row]["path"], "sizes": rows[row]["sizes"], "parts": parts})
    return nodes, handed_on


def smaller(one: int | None, other: int | None) -> int | None:
    return other if one is None else one if other is None else min(one, other)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Consecutive rows with about ``SHARD_TURNS`` turns."""
    rows, turns = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        rows.append(row)
        turns += len(row["sizes"])
        if turns >= SHARD_TURNS and len(rows) >= SHARD_PATHS:
            yield rows
            rows, turns = [], 0
    if rows:
        yield rows


def merge_paths(paths: DataFrame, named: bool, whole: bool) -> DataFrame:
    """``merge_shard`` for all shards of the sorted paths: rows are nodes, or paths handed on."""
    schema = to_arrow_schema(T.StructType.fromDDL(f"{NODES}, {PATHS}"))
    n_nodes = len(NODES.split(","))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in [list(itertools.chain.from_iterable(shards(batches)))] if whole else shards(batches):
            if not rows:
                continue
            nodes, handed_on = merge_shard(rows, named, whole)
            columns = [*zip(*nodes)] or [()] * n_nodes
            fields = list(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, fields)]
                + [pa.nulls(len(nodes), field.type) for field in fields[n_nodes:]], schema=schema)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(handed_on), field.type) for field in fields[:n_nodes]]
                + [pa.array([row[field.name] for row in handed_on], field.type) for field in fields[n_nodes:]], schema=schema)

    return paths.mapInArrow(merge, f"{NODES}, {PATHS}")


def hash_of_ends(conversations: DataFrame) -> DataFrame:
    """(name, ends): SHA-256 of the ascending, comma-joined ids of the conversations with each path.

    Ids are joined within small ranges first; the ranges' texts then pass the hash in order, one by one.
    """
    ranges = conversations.groupBy("name", F.shiftright("id", ID_BITS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("id")), ",").alias("ids"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        results = (finish(name, group) for name, group in itertools.groupby(rows, itemgetter(0)))
        while done := list(itertools.islice(results, 10_000)):
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], names=["name", "ends"])

    def finish(name: bytes, group: Iterator[tuple]) -> tuple[bytes, str]:
        digest, joint = hashlib.sha256(), ""
        for _, ids in group:
            digest.update((joint + ids).encode())
            joint = ","
        return name, digest.hexdigest()

    return ranges.repartition("name").sortWithinPartitions("name", "range").select("name", "ids").mapInArrow(
        join, "name binary, ends string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row for each different sequence of turns with which conversations start, the empty one included.

    Returns the smallest ``key`` of a conversation that starts so, depth (turns), parent_conv_id (the smallest one
    of the sequence without its last turn), n_convs (conversations), n_children and n_leaves (longer sequences by one
    turn, and those below without any), saved_tokens (bytes that storing each node's last text only once saves
    in all, here and below) and ends_sha256 (of the ids of conversations that end here, ascending, joined by commas).

    ``turns`` has ``key`` (a whole number), turn, role and text; other columns are left out. Turns are taken by
    number, null first, then by the hash of role and text. A null role or text is an empty one. Rows that
    repeat are turns of their own; those with a null key belong to no conversation. ``conversations`` may name
    keys without turns, which count at the empty start. Without conversations there are no nodes.

    Equal conversations are counted first. The others are put in order by their turns' hashes and cut into
    shards, each merged in a double-array trie. Only nodes on a shard's first and last path can have members
    elsewhere; these few paths are merged again in the same way until one shard holds them all.
    """
    stages = Stager(turns.sparkSession, "prefixes")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    facts = turns.select(F.col(key).cast("long").alias("id"), F.struct(
        "turn", F.md5(F.concat_ws(":", F.length(role), role, text)).alias("hash"),
        F.octet_length(text).cast("long").alias("size")).alias("fact"))
    if conversations is not None:
        facts = facts.unionByName(conversations.select(F.col(key).cast("long").alias("id")), allowMissingColumns=True)
    whole = facts.filter("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("fact")).alias("facts"))
    path = F.unhex(F.array_join("facts.hash", ""))
    each = stages.stage(whole.select("id", path.alias("path"), F.col("facts.size").alias("sizes"), F.unhex(F.md5(path)).alias("name")), "each")
    copies = each.groupBy("path").agg(
        F.first("sizes").alias("sizes"), F.first("name").alias("name"), F.count("*").alias("members"), F.min("id").alias("first"))
    none = F.lit(0).cast("long")
    part = F.struct(F.size("sizes").cast("long").alias("depth"), "members", "first", none.alias("children"), none.alias("leaves"),
                    none.alias("saved"), "ends")
    paths = stages.stage(copies.join(hash_of_ends(each), "name").select("path", "sizes", F.array(part).alias("parts")), "paths")

    levels, last = [], False
    while not last:
        count, size = paths.agg(F.count("*"), F.coalesce(F.sum(F.size("sizes")), F.lit(0))).first()
        pieces = min(-(-size // SHARD_TURNS), -(-count // SHARD_PATHS))
        last = pieces <= 1
        dealt = paths.repartition(1) if last else paths.repartitionByRange(pieces, "path")
        merged = stages.stage(merge_paths(dealt.sortWithinPartitions("path"), bool(levels), last), f"level-{len(levels)}")
        levels.append(merged.filter("path is null"))
        paths = merged.filter("path is not null").select("path", "sizes", "parts")
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    above = nodes.filter("node is not null").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.filter("parent is null").unionByName(
        nodes.filter("parent is not null").drop("parent_conv_id").join(above, "parent"))
    return placed.select(
        F.col("conv_id").alias(key), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
