"""The prefix trie of conversations, for sharing what many of them start with.

Conversations become strings of turn digests and are sorted by them. Neighbours
then share the longest prefixes, and the trie follows from the lengths of these:
taken in descending depth, each one joins two components of a union-find, and
their common prefix is a node where they branch. Between two branchings a
component is a chain of nodes with the same members.

Every task does this for a range of the sorted conversations. Nodes on the path
of its first or last conversation may have members elsewhere, so they stay open.
What remains of a task's forest are these two paths, with what hangs below each
of their nodes summed up. The paths of neighbouring tasks are merged by the same
procedure, in rounds, until one trie is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from hashlib import md5, sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.scratch import Scratch
from vulnlake.workers import ship_package

DIGEST = 16
TASK_TURNS = 200_000
CHUNK_IDS = 100_000
FAN_IN = 500

# What is known of a node before all its members are: members and the least of
# them, children, leaves and saved bytes below it, and the digest of the ids
# that end there (null while unknown or none).
Sums = list
NOTHING = [0, None, 0, 0, 0, None]
STEP = pa.struct([("depth", pa.int32()), ("n", pa.int64()), ("low", pa.int64()), ("children", pa.int64()),
                  ("leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string())])
NODE = pa.struct([("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                  ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
                  ("ends_sha256", pa.string()), ("name", pa.binary()), ("parent", pa.binary())])
PATH = pa.struct([("part", pa.int32()), ("side", pa.int32()), ("turns", pa.binary()), ("sizes", pa.list_(pa.int64())), ("steps", pa.list_(STEP))])
ENDS = pa.struct([("name", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
OUTPUT = pa.schema([("node", NODE), ("path", PATH), ("ends", ENDS)])
STEP_DDL = "depth int, n long, low long, children long, leaves long, saved long, ends string"
OUTPUT_DDL = (
    "node struct<conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, name binary, parent binary>, "
    f"path struct<part int, side int, turns binary, sizes array<long>, steps array<struct<{STEP_DDL}>>>, "
    "ends struct<name binary, first long, ids string>")


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns in the longest common prefix."""
    limit = min(len(a), len(b))
    if a[:limit] == b[:limit]:
        return limit // DIGEST
    at = 0
    while a[at:at + DIGEST] == b[at:at + DIGEST]:
        at += DIGEST
    return at // DIGEST


def names_along(turns: bytes) -> list[bytes]:
    """A short name for each node on a conversation's path, from the root on."""
    digest = md5()
    names = [digest.digest()]
    for at in range(0, len(turns), DIGEST):
        digest.update(turns[at:at + DIGEST])
        names.append(digest.digest())
    return names


def add(into: Sums, other: Sums) -> None:
    """Add what is known of a node in one place to what is known in another."""
    into[0] += other[0]
    into[1] = min((low for low in (into[1], other[1]) if low is not None), default=None)
    into[2] += other[2]
    into[3] += other[3]
    into[4] += other[4]
    into[5] = into[5] or other[5]


class Path:
    """A conversation's turns with their sizes, and what is known of its nodes."""

    def __init__(self, turns: bytes, sizes: list[int], steps: dict[int, Sums]):
        self.turns, self.sizes, self.steps = turns, sizes, steps

    def take(self, depth: int) -> Sums:
        return self.steps.pop(depth, None) or NOTHING.copy()

    @cached_property
    def names(self) -> list[bytes]:
        return names_along(self.turns)


class Branch:
    """A component of the union-find: conversations that share ``depth`` turns.
    ``sums`` describes their node there; ``children`` are the finished nodes
    right below, which still miss their parent."""

    def __init__(self, path: Path):
        self.path, self.depth, self.last = path, len(path.sizes), False
        self.sums, self.children = path.take(self.depth), []


class Forest:
    """The trie of some conversations in sorted order.

    ``rows`` are its finished nodes. Unless it is ``whole``, the nodes of the
    first and last conversation stay open: ``open`` holds these two paths.
    ``named`` nodes can be found by children that were finished elsewhere.
    """

    def __init__(self, paths: list[Path], whole: bool, named: bool):
        self.rows, self.whole, self.named = [], whole, named
        self.open = [Path(path.turns, path.sizes, {}) for path in (paths[0], paths[-1])]
        shared = [shared_turns(a.turns, b.turns) for a, b in zip(paths, paths[1:])]
        # What several paths know of a node is brought together on the first of them.
        for left, right, common in reversed(list(zip(paths, paths[1:], shared))):
            for depth in [depth for depth in right.steps if depth <= common]:
                add(left.steps.setdefault(depth, NOTHING.copy()), right.steps.pop(depth))
        self.grow([Branch(path) for path in paths], shared)

    def grow(self, branches: list[Branch], shared: list[int]) -> None:
        branches[-1].last = True
        above = list(range(len(branches)))

        def find(i: int) -> int:
            while above[i] != i:
                above[i] = i = above[above[i]]
            return i

        for edge in sorted(range(len(shared)), key=shared.__getitem__, reverse=True):
            left, right = find(edge), find(edge + 1)
            a, b = branches[left], branches[right]
            self.climb(a, shared[edge], left == 0)
            self.climb(b, shared[edge], False)
            add(a.sums, b.sums)
            a.children += b.children
            a.last |= b.last
            above[right], branches[right] = left, None
        self.climb(branches[0], -1, True)

    def climb(self, branch: Branch, depth: int, first: bool) -> None:
        """Finish a component's nodes that lie deeper than ``depth``."""
        while branch.depth > depth:
            above = branch.path.take(branch.depth - 1)
            if (first or branch.last) and not self.whole:
                self.open[0 if first else 1].steps[branch.depth] = branch.sums
                for row in branch.children:
                    row["parent"] = branch.path.names[branch.depth]
                branch.children = []
            else:
                row = self.finish(branch)
                add(above, [row["n_convs"], row["conv_id"], 1, row["n_leaves"], row["saved_tokens"], None])
                branch.children = [row]
            branch.sums, branch.depth = above, branch.depth - 1

    def finish(self, branch: Branch) -> dict:
        n, low, children, leaves, saved, ends = branch.sums
        for row in branch.children:
            row["parent_conv_id"] = low
        saved += (n - 1) * branch.path.sizes[branch.depth - 1] if branch.depth else 0
        row = {"conv_id": low, "depth": branch.depth, "n_convs": n, "n_children": children, "n_leaves": leaves or 1,
               "saved_tokens": saved, "ends_sha256": ends, "name": branch.path.names[branch.depth] if self.named else None}
        self.rows.append(row)
        return row


def batches_of(forest: Forest, part: int, ends: list[dict] = ()) -> Iterator[pa.RecordBatch]:
    """Everything that a forest hands on, some thousand rows at a time."""
    paths = [] if forest.whole else [
        {"part": part, "side": side, "turns": path.turns, "sizes": path.sizes,
         "steps": [dict(zip(STEP.names, (depth, *sums))) for depth, sums in path.steps.items()]}
        for side, path in enumerate(forest.open)]
    rows = chain(({"node": row} for row in forest.rows), ({"path": path} for path in paths), ({"ends": row} for row in ends))
    while block := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(block, OUTPUT)


def first_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The forest of a task's conversations, sorted by turns and conv_id."""
    rows = chain.from_iterable(zip(*(batch[name].to_pylist() for name in ("turns", "conv_id", "sizes"))) for batch in batches)
    paths, members = [], []
    for turns, group in groupby(rows, itemgetter(0)):
        _, first, sizes = next(group)
        members.append([first, *(conv_id for _, conv_id, _ in group)])
        paths.append(Path(turns, sizes, {len(sizes): [len(members[-1]), first, 0, 0, 0, None]}))
    if not paths:
        return
    # Equal conversations lie side by side, so only the first and the last kind can go on in another task.
    for path, ids in zip(paths[1:-1], members[1:-1]):
        path.steps[len(path.sizes)][5] = sha256(",".join(map(str, ids)).encode()).hexdigest()
    ends = [{"name": path.names[-1], "first": ids[start], "ids": ",".join(map(str, ids[start:start + CHUNK_IDS]))}
            for path, ids in list(zip(paths, members))[::max(1, len(paths) - 1)] for start in range(0, len(ids), CHUNK_IDS)]
    del members
    yield from batches_of(Forest(paths, whole=False, named=False), TaskContext.get().partitionId(), ends)


def merged_forests(paths: DataFrame, whole: bool) -> DataFrame:
    """Merge the open paths of ``FAN_IN`` neighbouring parts each."""

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.sort_by([("part", "ascending"), ("side", "ascending")]).to_pylist()
        known = [Path(row["turns"], row["sizes"], {step["depth"]: [step[name] for name in STEP.names[1:]] for step in row["steps"]})
                 for row in rows]
        return pa.Table.from_batches(batches_of(Forest(known, whole, named=True), key[0].as_py()), OUTPUT)

    return paths.groupBy((F.col("part") / FAN_IN).cast("int")).applyInArrow(merge, OUTPUT_DDL)


def digests_of(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each node's list of ids, whose pieces follow each other.
    A digest can only be taken in order, but no list is ever held whole."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([state.hexdigest()])], names=["name", "digest"])

        name = state = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["name"] == name:
                    state.update(b",")
                else:
                    if state:
                        yield done()
                    name, state = row["name"], sha256()
                state.update(row["ids"].encode())
        if state:
            yield done()

    return ends.repartition("name").sortWithinPartitions("name", "first").mapInArrow(digest, "name binary, digest string")


def turn_strings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation: its turns as a string of digests, and their sizes."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    found = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        found = conversations.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "full")
    listed = F.coalesce("turns", F.array())
    return found.select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(listed["digest"], "")).alias("turns"),
                        listed["size"].alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of conversations, one row per node.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name
    conversations (conv_id) without turns. A node stands for the conversations
    that start with the same turns. Returns its least member ``conv_id``, its
    ``depth``, its parent's conv_id (null for the root), its members, children
    and ``n_leaves`` (childless nodes below it or itself), ``saved_tokens``
    (bytes of text that need not be stored or computed again, here and below)
    and ``ends_sha256``, the digest of the members that end there, by number and
    separated by commas.

    Turns are ordered by ``turn``, null first; turns with the same number are
    ordered by a digest. Null role and text are empty, and turns without a
    conv_id are left out. An empty table has no nodes. Other columns don't
    matter. A task holds the digests of one conversation's turns, not its texts.
    """
    spark = turns.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "prefix-trie")
    strings = scratch.keep(turn_strings(turns, conversations), "strings")
    size = strings.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    parts = max(size // TASK_TURNS + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["turns", "conv_id"]
    first = scratch.keep(strings.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .mapInArrow(first_forests, OUTPUT_DDL), "forests")
    inner, paths = first.where("node is not null").select("node.*"), first.where("path is not null").select("path.*")
    merged = None
    while merged is None or parts > 1:
        parts = (parts - 1) // FAN_IN + 1
        step = scratch.keep(merged_forests(paths, whole=parts == 1), "merged")
        nodes, paths = step.where("node is not null").select("node.*"), step.where("path is not null").select("path.*")
        merged = nodes if merged is None else merged.union(nodes)
    merged = scratch.keep(merged.join(digests_of(first.where("ends is not null").select("ends.*")), "name", "left")
                          .withColumn("ends_sha256", F.coalesce("ends_sha256", "digest")).select(*inner.columns), "open")
    names = merged.select(F.col("name").alias("parent"), F.col("conv_id").alias("found"))
    nodes = inner.union(merged)
    linked = nodes.where("parent is not null").join(names, "parent").withColumn("parent_conv_id", F.col("found")).select(*nodes.columns)
    return nodes.where("parent is null").union(linked).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
