"""The prefix trie of conversations: which of them begin with the same turns.

Conversations that begin alike can share their computed prefix in training and serving.
A node stands for one sequence of first turns, its members are all conversations that
begin with it, and the root, without a turn, has all of them.

Equal conversations become one row with a number of copies. The rows are sorted by their
turns, so a node's members lie side by side, and each row knows how many turns it shares
with the one before it. The sorted rows are cut into blocks of bounded length. In a block, a
sparse table holds the least number of shared turns over every stretch of 1, 2, 4, ..
rows. With it each prefix searches its own extent to the left and to the right by halving
steps, without looking at other prefixes, and sums over the extent are differences of
running totals.

Prefixes that go on beyond their block give one partial row for each block, and these are
added up; there are few of them, however many conversations share the prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.storage import stored

#: A turn's key in bytes, and the binary logarithm of a block's rows.
KEY, BLOCK_BITS = 16, 12
SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
NODE = "depth long, path string, parent_path string, conv_id long, parent_conv_id long, " + ", ".join(
    f"{s} long" for s in SUMS) + ", ends_sha256 string"


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each class, from rows sorted by class and id."""
    now, digest = None, None
    for batch in batches:
        classes, ids = batch["class"].to_pylist(), batch["conv_id"].to_pylist()
        done = []
        for name, conv in zip(classes, ids, strict=True):
            if name == now:
                digest.update(b",%d" % conv)
                continue
            if digest:
                done.append((now, digest.hexdigest()))
            now, digest = name, hashlib.sha256(b"%d" % conv)
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in range(2)], ["class", "ends"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], ["class", "ends"])


def conversation_classes(conversations: DataFrame) -> DataFrame:
    """(keys, sizes, copies, least, ends) of each different conversation.

    ``keys`` joins a key for every turn, ``sizes`` are the bytes of the texts, ``least`` is the
    smallest id, and ``ends`` a digest of all ids in order.
    """
    def field(turn: Column, name: str) -> Column:
        return F.coalesce(turn[name], F.lit(""))

    def key(turn: Column) -> Column:
        return F.md5(F.concat_ws(":", F.char_length(field(turn, "role")), field(turn, "role"), field(turn, "text")).cast("binary"))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, key), "")).alias("keys"),
        F.transform(turns, lambda t: F.octet_length(field(t, "text")).cast("long")).alias("sizes"))
    rows = stored(rows.withColumn("class", F.md5("keys")), "turn-keys")
    classes = rows.groupBy("class").agg(F.any_value("keys").alias("keys"), F.any_value("sizes").alias("sizes"),
                                        F.count("*").alias("copies"), F.min("conv_id").alias("least"))
    members = rows.select("class", "conv_id").repartition("class").sortWithinPartitions("class", "conv_id")
    return classes.join(members.mapInArrow(_ends, "class string, ends string"), "class").drop("class")


def shared_turns(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many first turns two conversations share; -1 if one of them is null."""
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True):
        if x is None or y is None:
            out.append(-1)
            continue
        n = min(len(x), len(y)) // KEY * KEY
        differ = np.flatnonzero(np.frombuffer(x, np.uint8, n) != np.frombuffer(y, np.uint8, n))
        out.append((int(differ[0]) if len(differ) else n) // KEY)
    return pa.array(out, pa.int64())


def sorted_rows(classes: DataFrame) -> DataFrame:
    """The classes in the order of their turns: adds block, place, before and after.

    ``before`` and ``after`` are the numbers of turns shared with the neighbouring rows.
    """
    place = F.monotonically_increasing_id()  # the partition, then the row within it
    rows = stored(classes.orderBy("keys").withColumn("place", place).withColumn("part", F.expr("shiftright(place, 33)")), "sorted")
    # Neighbours across partitions: one row for each partition.
    edges = rows.groupBy("part").agg(F.min_by("keys", "place").alias("first"), F.max_by("keys", "place").alias("last"))
    parts = Window.orderBy("part")
    edges = edges.select("part", F.lag("last").over(parts).alias("left"), F.lead("first").over(parts).alias("right"))
    near = Window.partitionBy("part").orderBy("place")
    lined = rows.withColumn("previous", F.lag("keys").over(near)).withColumn("next", F.lead("keys").over(near)).join(edges, "part")
    shared = F.arrow_udf(shared_turns, "long")
    return lined.select(F.shiftright("place", BLOCK_BITS).alias("block"), "place", "keys", "sizes", "copies", "least", "ends",
                        shared("keys", F.coalesce("previous", "left")).alias("before"),
                        shared("keys", F.coalesce("next", "right")).alias("after"))


def sparse_table(values: np.ndarray) -> np.ndarray:
    """Row k holds the least of 2**k values from each place on; -1 where they'd pass the end."""
    rows = [values]
    while 2 << (len(rows) - 1) <= len(values):
        half, last = 1 << (len(rows) - 1), rows[-1]
        least = np.full(len(values), -1)
        least[:-half] = np.minimum(last[:-half], last[half:])
        rows.append(least)
    return np.array(rows)


def extents(table: np.ndarray, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last rows that share ``depth`` turns with ``row``, each search on its own.

    ``table`` is the sparse table of the turns that each row shares with the one before.
    """
    n, left, right = table.shape[1], row.copy(), row.copy()
    for k in reversed(range(len(table))):
        step = 1 << k
        inside = right + step < n
        right += step * (inside & (table[k][np.where(inside, right + 1, 0)] >= depth))
        inside = left - step >= 0
        left -= step * (inside & (table[k][np.where(inside, left - step + 1, 0)] >= depth))
    return left, right


def block_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of a block of sorted rows; those that other blocks share have a ``path``."""
    rows = rows.sort_by("place")
    keys, ends = rows["keys"].to_pylist(), np.array(rows["ends"].to_pylist(), object)
    before, after, copies, least = (rows[c].to_numpy() for c in ("before", "after", "copies", "least"))
    n, lengths = len(keys), np.array([len(k) // KEY for k in keys])
    sizes = rows["sizes"].combine_chunks().flatten().to_numpy()
    first_size = np.concatenate([[0], np.cumsum(lengths)])
    running = np.concatenate([[0], np.cumsum(sizes)])

    def text_bytes(row: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Bytes of the first ``turns`` turns of each row."""
        return running[first_size[row] + np.maximum(turns, 0)] - running[first_size[row]]

    # Each row brings the prefixes that the row before it doesn't have; the first one, all of its own.
    new_from = before + 1
    new_from[0] = 0
    counts = lengths - new_from + 1
    start = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(n), counts)
    depth = np.arange(start[-1]) - start[row] + new_from[row]
    table = sparse_table(before)
    _, last = extents(table, row, depth)
    parent_row, _ = extents(table, row, depth - 1)
    parent = np.where(depth > 0, start[parent_row] + depth - 1 - new_from[parent_row], 0)

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[last + 1] - sums[row]

    whole = text_bytes(np.arange(n), lengths)
    own = whole - text_bytes(np.arange(n), before)  # texts of nodes that begin with a row
    is_new = (row > 0) | (depth > before[0])
    n_convs = total(copies)
    # Texts of all members from this node on, less each node's text once.
    once = total(own) - own[row] + whole[row] - text_bytes(row, np.maximum(depth - 1, before[row]))
    saved = total(copies * whole) - n_convs * text_bytes(row, depth - 1) - once
    smallest = sparse_table(least)
    k = np.frexp(last - row + 1)[1] - 1  # two stretches of 2**k rows cover the extent
    conv = np.minimum(smallest[k, row], smallest[k, last - (1 << k) + 1])
    is_leaf = np.append(before[1:], after[-1]) < lengths
    has_end = is_new & (lengths[row] == depth)
    is_open = ~is_new | ((last == n - 1) & (depth <= after[-1]))
    path = np.full(len(row), None, object)
    for i in np.flatnonzero(is_open):
        path[i] = hashlib.md5(keys[row[i]][: KEY * depth[i]]).hexdigest()
    inner = depth > 0
    known = inner & ~is_open[parent]
    columns = {
        "depth": depth, "path": path, "parent_path": np.where(inner, path[parent], None), "conv_id": conv,
        "parent_conv_id": np.where(known, conv[parent], None), "n_convs": n_convs,
        "n_children": np.bincount(parent[inner & is_new], minlength=len(row)), "n_leaves": total(is_leaf),
        "saved_bytes": saved, "ends_sha256": np.where(has_end, ends[row], None)}
    kinds = {"path": pa.string(), "parent_path": pa.string(), "ends_sha256": pa.string()}
    return pa.table({c: pa.array(v, kinds.get(c, pa.int64())) for c, v in columns.items()})


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conversations`` (conv_id, turns: array of role and text).

    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``; ``n_convs``,
    members; ``n_children``; ``n_leaves`` and ``saved_bytes`` of the whole subtree, the latter the
    text that need not be computed again if each node is computed once; ``ends_sha256``, a
    digest of the comma-joined ids of the conversations that end here, null without any.

    Null roles, texts and turns count as empty. Conversations without an id are left out;
    rows that repeat an id are conversations of their own. Without rows there is no node.
    """
    rows = sorted_rows(conversation_classes(conversations))
    nodes = stored(rows.groupBy("block").applyInArrow(block_nodes, NODE), "nodes")
    parts = nodes.where("path is not null").groupBy("path").agg(
        F.max("depth").alias("depth"), F.max("parent_path").alias("parent_path"), F.min("conv_id").alias("conv_id"),
        *[F.sum(s).alias(s) for s in SUMS], F.max("ends_sha256").alias("ends_sha256"))
    across = stored(parts, "shared-nodes")
    out = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    inside = nodes.where("path is null")
    below = inside.where("parent_conv_id is null").drop("path", "parent_conv_id").unionByName(across.drop("path"))
    parents = across.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    return inside.where("parent_conv_id is not null").select(out).union(below.join(parents, "parent_path", "left").select(out))
