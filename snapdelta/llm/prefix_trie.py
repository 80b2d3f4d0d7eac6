"""The tree of shared openings of many conversations.

Conversations that begin with the same turns share the nodes of those turns, so a model that
keeps its state per node reads each shared opening once. The tree is built without following
pointers: conversations are dealt out by ranges of their turn sequences, and each task sorts
its range as a padded matrix of turn ids. Going through the columns, a mask collects the rows
at which any turn so far has changed: there a node starts. Sums over the rows between two
starts give every node of that depth at once.

A range's first and last conversation may share nodes with the neighbouring ranges. What a
task knows of those few nodes is added up afterwards. Each of them then passes its numbers on
to the nodes above it, along one of the conversations that it was found with.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.sources.workspace import scratch

#: Bytes of a turn's id, and of a node's.
ID_BYTES = 16
#: Turns that a task should get, and cells of the matrix that it sorts at a time.
RANGE_TURNS = 500_000
MATRIX_CELLS = 4_000_000
WORD = r"[^\x20\x09-\x0D]+"
NODES = (
    "node_id binary, parent_id binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, words long, boundary long"
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` (role and text) in the order of ``turn``, NULL first.

    NULL roles and texts become empty. Turns of one number are ordered by role, then text.
    A conversation has to fit into a row. Other columns are ignored.
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *texts))).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def turn_paths(conversations: DataFrame) -> DataFrame:
    """Per conversation the ids of its turns, one after the other in ``path``, and the number of words of each."""

    def digest(turn):
        return F.md5(F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"]))

    path = F.unhex(F.array_join(F.transform("turns", digest), ""))
    words = F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(WORD)).cast("int"))
    return conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), path.alias("path"), words.alias("words"))


def _sorted_rows(paths: list[bytes], ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The order of the turn sequences; shorter ones come before those that go on.

    As many columns are sorted as a matrix of bounded size can hold. Longer sequences that
    are equal so far are ordered by the rest of their bytes.
    """
    width = int(min(lengths.max(), max(1, MATRIX_CELLS // len(paths))))
    columns = []
    for turn in range(width - 1, -1, -1):
        there = lengths > turn
        for half in (1, 0):
            column = np.zeros(len(paths), np.uint64)
            column[there] = ids[starts[there] + turn, half]
            columns.append(column)
    order = np.lexsort(columns) if columns else np.arange(len(paths))
    if width < lengths.max():
        cut = ID_BYTES * width
        heads = [paths[i][:cut] for i in order]
        first = 0
        for i in range(1, len(order) + 1):
            if i == len(order) or heads[i] != heads[first]:
                if i - first > 1:
                    order[first:i] = sorted(order[first:i].tolist(), key=paths.__getitem__)
                first = i
    return order


def _sums(parents: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the values of each parent's children, which lie next to each other."""
    total = np.zeros(size, np.int64)
    if len(parents):
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        total[parents[first]] = np.add.reduceat(values, first)
    return total


def range_nodes(convs: np.ndarray, paths: list[bytes], words: np.ndarray, part: int) -> list[tuple]:
    """The nodes of one range of conversations, as rows of ``NODES``.

    A node that may go on in a neighbouring range has a ``boundary``, which names the first or
    last conversation, and counts only its children that don't. A node of both is there twice,
    the second time without counts.
    """
    lengths = np.array([len(path) // ID_BYTES for path in paths], np.int64)
    starts = np.cumsum(lengths) - lengths
    ids = np.frombuffer(b"".join(paths), ">u8").reshape(-1, 2).astype(np.uint64)
    order = _sorted_rows(paths, ids, starts, lengths)
    convs, starts, lengths = convs[order], starts[order], lengths[order]
    rows, changed, node_of, levels = np.arange(len(order)), np.zeros(len(order), bool), np.zeros(len(order), np.int64), []
    changed[0] = True
    for depth in range(int(lengths.max()) + 1):
        if depth:
            rows = rows[lengths[rows] >= depth]
            before = np.maximum(rows - 1, 0)
            goes_on = lengths[before] >= depth
            turn, previous = ids[starts[rows] + depth - 1], ids[np.where(goes_on, starts[before] + depth - 1, 0)]
            changed[rows] |= ~goes_on | (turn != previous).any(axis=1)
        first = np.flatnonzero(changed[rows])
        top = rows[first]
        level = {
            "row": top,
            "parent": node_of[top],
            "n_convs": np.diff(first, append=len(rows)),
            "conv_id": np.minimum.reduceat(convs[rows], first),
            "words": words[starts[top] + depth - 1].astype(np.int64) if depth else np.zeros(1, np.int64),
            "first": (rows[0] == 0) & (np.arange(len(top)) == 0),
            "last": (rows[-1] == len(order) - 1) & (np.arange(len(top)) == len(top) - 1),
        }
        node_of[rows] = np.cumsum(changed[rows]) - 1
        levels.append(level)
    below = {"parent": np.zeros(0, np.int64), "inner": np.zeros(0, bool)} | dict.fromkeys(("leaves", "saved"), np.zeros(0, np.int64))
    for level in reversed(levels):
        size, inner = len(level["row"]), ~(level["first"] | level["last"])
        own = below["parent"][below["inner"]]
        level["children"] = _sums(own, np.ones(len(own), np.int64), size)
        level["leaves"], level["saved"] = (_sums(own, below[c][below["inner"]], size) for c in ("leaves", "saved"))
        level["leaves"] += inner & (level["children"] == 0)
        level["saved"] += inner * (level["n_convs"] - 1) * level["words"]
        level["inner"] = inner
        below = level
    found, above = [], None
    for depth, level in enumerate(levels):
        columns = [level[c].tolist() for c in ("row", "parent", "conv_id", "n_convs", "children", "leaves", "saved", "words", "first", "last")]
        inner_above = above["inner"].tolist() if above else []
        conv_above = above["conv_id"].tolist() if above else []
        for row, parent, conv, n, children, leaves, saved, own, is_first, is_last in zip(*columns, strict=True):
            path = paths[order[row]]
            node = hashlib.md5(path[: ID_BYTES * depth]).digest()
            known = depth and inner_above[parent]
            parent_id = hashlib.md5(path[: ID_BYTES * (depth - 1)]).digest() if depth and not known else None
            counts = (depth, conv, conv_above[parent] if known else None)
            boundaries = [2 * part + i for i, there in enumerate((is_first, is_last)) if there]
            found.append((node, parent_id, *counts, n, children, leaves, saved, own, boundaries[0] if boundaries else None))
            if len(boundaries) == 2:
                found.append((node, parent_id, *counts, 0, 0, 0, 0, own, boundaries[1]))
        above = level
    return found


def _joined_boundaries(parts: DataFrame) -> DataFrame:
    """The nodes at the boundaries of the ranges, each with the numbers of its whole subtree."""
    whole = parts.groupBy("node_id").agg(
        F.max("parent_id").alias("parent_id"),
        F.max("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("words").alias("words"),
        F.min("boundary").alias("giver"),
    )
    more = whole.where("parent_id is not null").groupBy(F.col("parent_id").alias("node_id")).agg(F.count("*").alias("more"))
    children = F.col("n_children") + F.coalesce("more", F.lit(0))
    whole = whole.join(more, "node_id", "left").withColumn("n_children", children)
    own_leaves = F.col("n_leaves") + (F.col("n_children") == 0).cast("long")
    own_saved = F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")
    given = parts.select("node_id", F.col("depth").alias("at"), "boundary").join(
        whole.select("node_id", "giver", own_leaves.alias("leaves"), own_saved.alias("saved")), "node_id"
    )
    upwards = Window.partitionBy("boundary").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    once = F.col("boundary") == F.col("giver")
    passed = given.select("node_id", *[F.sum(F.when(once, F.col(c)).otherwise(0)).over(upwards).alias(c) for c in ("leaves", "saved")])
    subtrees = passed.groupBy("node_id").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    return whole.drop("n_leaves", "saved_tokens").join(subtrees, "node_id")


def conversation_trie(paths: DataFrame, range_turns: int = RANGE_TURNS) -> DataFrame:
    """The prefix tree of conversations given as :func:`turn_paths`, one row per node.

    A node is a distinct sequence of first turns, from the root without any. ``node_id`` is a
    digest of the sequence; ``conv_id`` the smallest conversation that starts with it, whose turn
    number ``depth`` is the node's; ``parent_conv_id`` the parent's. ``n_convs`` counts the
    conversations, ``n_children`` the nodes one turn deeper, ``n_leaves`` the childless nodes of the
    subtree, itself included, and ``saved_tokens`` the words that the subtree's nodes don't repeat.
    Conversations without turns belong to the root. Repeated ones each count. An empty table has no
    nodes, not even a root.
    """
    spark = paths.sparkSession
    turns = paths.agg(F.sum(F.size("words"))).first()[0] or 0

    def build(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        words = np.concatenate([batch.column(2).flatten().to_numpy(zero_copy_only=False) for batch in batches])
        nodes = range_nodes(table.column(0).to_numpy(), table.column(1).to_pylist(), words, TaskContext.get().partitionId())
        for at in range(0, len(nodes), 50_000):
            columns = zip(*nodes[at : at + 50_000], strict=True)
            types = [pa.binary(), pa.binary(), *[pa.int64()] * 9]
            names = [column.split()[0] for column in NODES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    ranges = paths.select("conv_id", "path", "words").repartitionByRange(turns // range_turns + 1, "path", "conv_id")
    found, joined = scratch(spark, "trie-nodes"), scratch(spark, "trie-boundaries")
    ranges.mapInArrow(build, NODES).write.parquet(found)
    nodes = spark.read.parquet(found)
    _joined_boundaries(nodes.where("boundary is not null")).write.parquet(joined)
    boundaries = spark.read.parquet(joined)
    columns = ["node_id", "parent_id", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    every = nodes.where("boundary is null").select(*columns).unionByName(
        boundaries.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)
    )
    above = boundaries.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("_above"))
    named = every.join(above, "parent_id", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    return named.select(*[c for c in columns if c != "parent_id"])


def end_digests(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    The ids of a node pass through one task, as a digest is made from front to back, but none are kept there.
    """

    def digest(batches):
        node, text = None, None
        for batch in batches:
            done = []
            for own, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own == node:
                    text.update(b",%d" % conv)
                    continue
                if node is not None:
                    done.append((node, text.hexdigest()))
                node, text = own, hashlib.sha256(b"%d" % conv)
            yield _digest_rows(done)
        if node is not None:
            yield _digest_rows([(node, text.hexdigest())])

    ends = paths.select(F.unhex(F.md5("path")).alias("node_id"), "conv_id")
    return ends.repartition("node_id").sortWithinPartitions("node_id", "conv_id").mapInArrow(digest, "node_id binary, ends_sha256 string")


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    nodes, digests = zip(*rows, strict=True) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node_id", "ends_sha256"])


def trie_digests(conversations: DataFrame) -> DataFrame:
    """The nodes of the prefix tree of ``conversations`` (see :func:`gather_turns`), each with a digest of those that end there."""
    spark = conversations.sparkSession
    path = scratch(spark, "turn-paths")
    turn_paths(conversations).write.parquet(path)
    paths = spark.read.parquet(path)
    nodes = conversation_trie(paths).join(end_digests(paths), "node_id", "left")
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).drop("node_id")
