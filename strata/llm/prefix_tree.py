"""Which conversations begin alike: the tree of shared first turns, with what sharing them would save.

Conversations are sorted by their turns and cut into shards, so that one shard
holds neighbouring parts of the tree.  A shard has, for every position and
turn, a bitmap of the conversations with that turn there.  A node's
conversations are a bitmap too; intersected with the next position's bitmaps it
gives the children, their sizes and the conversations that end, depth first.

Only nodes on the path of a shard's first or last conversation can continue in
another shard.  These few stay open: their parts are added up afterwards, and
what lies below them is summed along those paths.  Every other node is
finished within its shard, however large the groups of equal conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import PRIME, tidy
from strata.session import scratch_folder, written

# Conversations in a shard and turns in it, at most; a longer conversation has its own.
SHARD, TURNS = 4096, 1 << 16

# ``place`` tells the open nodes of one depth apart; ``border`` is the conversation on whose path an open node was met.
NODE = ("border long, place long, depth long, conv_id long, parent_conv_id long, parent_open boolean, parent_place long, "
        "n_convs long, n_children long, n_leaves long, saved_tokens long, n_chars long, ends array<long>")
COLUMNS = [part.split()[0] for part in NODE.split(", ")]


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and text.

    Turns are ordered by ``turn`` (null first), equal ones by role and text; a
    null role or text becomes empty.  Rows without conv_id belong to none.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return found.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def grow(convs: list[int], turns: list[list[tuple[int, int]]]) -> list[SimpleNamespace]:
    """Nodes of one shard, whose conversations are sorted by their turns, each a (key, characters)."""
    posting: dict[tuple, int] = {}
    ended: dict[int, int] = {}
    for i, path in enumerate(turns):
        bit = 1 << i
        for place in enumerate(path):
            posting[place] = posting.get(place, 0) | bit
        ended[len(path)] = ended.get(len(path), 0) | bit
    border = 1 | 1 << len(turns) - 1
    nodes, waiting = [], [((1 << len(turns)) - 1, 0, -1, 0)]
    while waiting:
        members, depth, parent, chars = waiting.pop()
        ends = members & ended.get(depth, 0)
        node = SimpleNamespace(
            members=members, depth=depth, parent=parent, open=bool(members & border), n_chars=chars, n_convs=members.bit_count(),
            conv_id=min(numbered(members, convs)), ends=sorted(numbered(ends, convs)), n_children=0, n_leaves=0, saved_tokens=0)
        left = members ^ ends
        while left:
            turn = turns[(left & -left).bit_length() - 1][depth]
            child = members & posting[depth, turn]
            waiting.append((child, depth + 1, len(nodes), turn[1]))
            left ^= child
        nodes.append(node)
    # Children come after their parents; an open node is finished later.
    for node in reversed(nodes):
        if not node.open:
            node.n_leaves += not node.n_children
            node.saved_tokens += (node.n_convs - 1) * node.n_chars
            above = nodes[node.parent]
            above.n_children += 1
            above.n_leaves += node.n_leaves
            above.saved_tokens += node.saved_tokens
    return nodes


def numbered(members: int, convs: list[int]) -> Iterator[int]:
    while members:
        low = members & -members
        yield convs[low.bit_length() - 1]
        members ^= low


def _rows(convs: list[int], turns: list[list[tuple[int, int]]]) -> list[tuple]:
    """Rows of ``NODE``: finished nodes once, open ones for each border conversation (the second time without figures)."""
    nodes = grow(convs, turns)
    places = [[0], [0]]
    for path, place in zip((turns[0], turns[-1]), places, strict=True):
        for key, chars in path:
            place.append(((place[-1] ^ key) * PRIME + chars + 1) % (1 << 64))
    signed = [[p - (1 << 64) if p >> 63 else p for p in place] for place in places]
    rows = []
    for node in nodes:
        above = nodes[node.parent] if node.depth else None
        if not node.open:
            side = 0 if above.members & 1 else 1
            rows.append((None, None, node.depth, node.conv_id, None if above.open else above.conv_id, above.open,
                         signed[side][above.depth] if above.open else None,
                         node.n_convs, node.n_children, node.n_leaves, node.saved_tokens, node.n_chars, node.ends or None))
            continue
        own = [side for side, bit in enumerate((1, 1 << len(turns) - 1)) if node.members & bit]
        for again, side in enumerate(own if len(turns) > 1 else own[:1]):
            figures = (0, 0, 0, 0) if again else (node.n_convs, node.n_children, node.n_leaves, node.saved_tokens)
            rows.append((convs[-side], signed[side][node.depth], node.depth, node.conv_id, None, True,
                         signed[side][node.depth - 1] if node.depth else None,
                         *figures, node.n_chars, None if again else node.ends or None))
    return rows


def prefix_tree(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree of all sequences of first turns, and the conversations that end at its nodes.

    Needs ``conv_id`` (integer, unique) and ``turns``, an array of structs
    whose ``role`` and ``text`` identify a turn; other columns are ignored.  A
    node is a sequence of first turns that some conversation has, from the
    root with none.  Conversations without turns end at the root; null roles
    and texts count as empty, and rows without conv_id are left out.  No rows
    give no nodes.

    The first frame has one row per node: ``conv_id`` (its smallest
    conversation) and ``depth``, which identify it, parent_conv_id, n_convs,
    n_children, ``n_leaves`` (childless nodes at or below it) and
    ``saved_tokens`` (characters that need no second encoding if each turn at
    or below it is encoded once).  The second has conv_id and depth of a node
    with ``ends``, conversations that end there, ascending; a large group has
    several rows, of which each continues the one with the next smaller ``ends``.
    """
    spark = conversations.sparkSession
    folder = scratch_folder(spark, "prefix-tree")
    path = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        F.xxhash64(F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))).alias("key"),
        F.coalesce(F.char_length(t["text"]), F.lit(0)).cast("long").alias("chars")))
    keyed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), path.alias("path"))

    @tidy
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"ends": pa.list_(pa.int64()), "parent_open": pa.bool_()}

        def planted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, types.get(n, pa.int64())) for n, c in zip(COLUMNS, zip(*_rows(convs, turns), strict=True), strict=True)], names=COLUMNS)

        convs, turns, size = [], [], 0
        for batch in batches:
            for conv, path in zip(batch.column("conv_id").to_pylist(), batch.column("path"), strict=True):
                steps = path.values
                if convs and (len(convs) == SHARD or size + len(steps) > TURNS):
                    yield planted()
                    convs, turns, size = [], [], 0
                convs.append(conv)
                turns.append(list(zip(steps.field("key").to_pylist(), steps.field("chars").to_pylist(), strict=True)))
                size += len(steps)
        if convs:
            yield planted()

    ranged = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = written(ranged.mapInArrow(shards, NODE), f"{folder}/parts")

    met = parts.where("border is not null")
    merged = met.groupBy("depth", "place").agg(
        F.min("conv_id").alias("conv_id"), F.min("border").alias("owner"), F.max("parent_place").alias("parent_place"),
        F.max("n_chars").alias("n_chars"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    below = merged.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_place").alias("place")).agg(
        F.count("*").alias("open_children"))
    merged = merged.join(below, ["depth", "place"], "left").withColumn("n_children", F.col("n_children") + F.coalesce("open_children", F.lit(0)))
    merged = written(merged.select(
        "depth", "place", "conv_id", "owner", "parent_place", "n_convs", "n_children",
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens")), f"{folder}/merged")

    # A node's figures count once, on its owner's path, for every node of that path from the root down to it.
    upwards = Window.partitionBy("border").orderBy(F.desc("depth"))
    mine = F.col("border") == F.col("owner")
    on_path = met.select("border", "depth", "place").join(merged.select("depth", "place", "owner", "n_leaves", "saved_tokens"), ["depth", "place"])
    summed = on_path.select("depth", "place", *[
        F.sum(F.when(mine, F.col(c)).otherwise(0)).over(upwards).alias(c) for c in ("n_leaves", "saved_tokens")])
    summed = summed.groupBy("depth", "place").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    head = merged.select((F.col("depth") + 1).alias("depth"), F.col("place").alias("parent_place"), F.col("conv_id").alias("head"))
    opened = merged.drop("n_leaves", "saved_tokens").join(summed, ["depth", "place"]).join(head, ["depth", "parent_place"], "left")
    closed = parts.where("border is null")
    shown = ["depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    below_open = closed.where("parent_open").join(head, ["depth", "parent_place"])
    nodes = closed.where("not parent_open").select("conv_id", "parent_conv_id", *shown)
    for part in (below_open, opened):
        nodes = nodes.unionByName(part.select("conv_id", F.col("head").alias("parent_conv_id"), *shown))

    ends = closed.where("ends is not null").select("conv_id", "depth", "ends")
    of_open = met.where("ends is not null").select("depth", "place", "ends").join(merged.select("depth", "place", "conv_id"), ["depth", "place"])
    return nodes, ends.unionByName(of_open.select("conv_id", "depth", "ends"))


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, joined by commas; a large group is read row by row."""
    @tidy
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ends")), strict=True):
                if node == (conv, depth):
                    hashed.update(b",")
                else:
                    if node:
                        done.append((*node, hashed.hexdigest()))
                    node, hashed = (conv, depth), hashlib.sha256()
                hashed.update(",".join(map(str, ids)).encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done], schema=schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, hashed.hexdigest()), strict=True))], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    rows = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "ends")
    return rows.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")
