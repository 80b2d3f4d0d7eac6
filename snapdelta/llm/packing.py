"""Packing tokenized documents into as few fixed-length training sequences as possible.

How many items there are of each length decides the packing, and there are at
most ``capacity`` lengths. So the packing is planned on those counts: a plan row
places a run of equally long items into a run of sequences. Each item then finds
its place from its rank among the items of its length, without meeting the others.

* Items above a third of the capacity fit into a sequence two at a time at most.
  Going from the longest down, each is matched with the longest partner that fits.
* Smaller items, longest first, fill the smallest gap that still holds them.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdelta.llm.tokens import sliced, text_bytes, text_encoder, tokenizer_path
from snapdelta.sources.tables import read_table
from snapdelta.sources.workspace import scratch

SEQUENCE_TOKENS = 4096
DOCUMENT_END = 1
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = DOCUMENT_END) -> DataFrame:
    """Tokenize whole documents, each closed by ``end_id``, and cut those above ``capacity`` into pieces.

    A NULL or empty text is a document of the end token alone. Columns other than
    ``doc_id`` and ``text`` are ignored. The pieces carry a checksum of their ids.
    """

    def cut(batches):
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in sliced(batches):
            texts, rows = text_bytes(batch.column(1)), []
            encoder.prepare(texts)
            for doc_id, text in zip(batch.column(0).to_pylist(), texts, strict=True):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, piece * capacity, len(own) // 4, zlib.crc32(own)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


class _Gaps:
    """Runs of sequences by the room that is left in them."""

    def __init__(self):
        self.rooms: list[int] = []
        self.runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)

    def add(self, room: int, first: int, count: int, used: int) -> None:
        if room and count:
            if not self.runs[room]:
                insort(self.rooms, room)
            self.runs[room].append((first, count, used))

    def take(self, least: int) -> tuple[int, int, int, int] | None:
        """A run with the smallest room of at least ``least``."""
        at = bisect_left(self.rooms, least)
        if at == len(self.rooms):
            return None
        room = self.rooms[at]
        run = self.runs[room].pop()
        if not self.runs[room]:
            self.rooms.pop(at)
        return room, *run


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Rows ``(length, first rank, first sequence, offset, items per sequence)`` that place every item.

    ``counts`` says how many items have each length from 1 to ``capacity``. The items
    of a length from a row's first rank up to the next row's go into consecutive
    sequences, so many in each, one behind the other from ``offset`` on.
    """
    left = {length: n for length, n in counts.items() if n}
    placed: dict[int, int] = defaultdict(int)
    plan, gaps, sequences = [], _Gaps(), 0

    def place(length: int, first: int, offset: int, each: int, items: int) -> None:
        plan.append((length, placed[length], first, offset, each))
        placed[length] += items

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        at = bisect_right(large, capacity - length)
        if at and large[at - 1] == length and left[length] == 1:
            at -= 1
        partner = large[at - 1] if at else None
        if partner is None:
            n = left[length]
            place(length, sequences, 0, 1, n)
            gaps.add(capacity - length, sequences, n, length)
            left[length] = 0
        elif partner == length:
            n = left[length] // 2
            place(length, sequences, 0, 2, 2 * n)
            gaps.add(capacity - 2 * length, sequences, n, 2 * length)
            left[length] -= 2 * n
        else:
            n = min(left[length], left[partner])
            place(length, sequences, 0, 1, n)
            place(partner, sequences, length, 1, n)
            gaps.add(capacity - length - partner, sequences, n, length + partner)
            left[length] -= n
            left[partner] -= n
            if not left[partner]:
                large.pop(at - 1)
        if not left[length]:
            large.pop()
        sequences += n

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        n = left[length]
        while n:
            run = gaps.take(length)
            if run is None:
                each = capacity // length
                room, first, count, used = capacity, sequences, -(-n // each), 0
                sequences += count
            else:
                room, first, count, used = run
                each = room // length
            full = min(count, n // each)
            if full:
                place(length, first, used, each, full * each)
                gaps.add(room - each * length, first, full, used + each * length)
                n -= full * each
            if n and full < count:  # the last items of this length share one more sequence
                place(length, first + full, used, n, n)
                gaps.add(room - n * length, first + full, 1, used + n * length)
                full, n = full + 1, 0
            gaps.add(room, first + full, count - full, used)
    return sorted(plan)


def _ranked(items: DataFrame) -> DataFrame:
    """Number the items of each length: within a task while they pass, then over all tasks from their counts."""

    def number(batches):
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            nth = []
            for length in batch.column("length").to_pylist():
                nth.append(seen[length])
                seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * len(nth), pa.int32()), pa.array(nth, pa.int64())],
                names=[*batch.schema.names, "_part", "_nth"],
            )

    return items.mapInArrow(number, T.StructType([*items.schema, T.StructField("_part", T.IntegerType()), T.StructField("_nth", T.LongType())]))


def pack(items: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every item a ``sequence_id`` and its ``offset`` there; sequences have no gap before an item.

    ``items`` needs a column ``length`` from 1 to ``capacity``; other columns pass
    through, but for older ones named ``sequence_id`` and ``offset``, which are
    replaced. Repeated rows are items of their own. An empty table gives an empty one.
    """
    spark = items.sparkSession
    staged = scratch(spark, "packing")
    _ranked(items.drop("sequence_id", "offset").withColumn("length", F.col("length").cast("long"))).write.parquet(staged)
    ranked = spark.read.parquet(staged)
    per_task = ranked.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    counts = {row["length"]: row["n"] for row in per_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"every length must be from 1 to {capacity}")
    plan = np.array(plan_packing(counts, capacity), dtype=np.int64).reshape(-1, 5)

    earlier = F.sum("_n").over(Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    bases = per_task.select("length", "_part", F.coalesce(earlier, F.lit(0)).alias("_base"))
    placed = ranked.join(bases, ["length", "_part"]).select(*ranked.columns, "_base")

    def find_place(batches):
        lengths, ranks, firsts, offsets, each = plan.T
        widest = int(ranks.max(initial=0)) + 1
        keys = lengths * widest + ranks
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("_nth").to_numpy(zero_copy_only=False) + batch.column("_base").to_numpy(zero_copy_only=False)
            row = np.searchsorted(keys, length * widest + np.minimum(rank, widest - 1), side="right") - 1
            nth = rank - ranks[row]
            own = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(firsts[row] + nth // each[row]), pa.array(offsets[row] + nth % each[row] * length)],
                names=[*names, "sequence_id", "offset"],
            )

    names = [name for name in ranked.columns if name not in ("_part", "_nth")]
    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return placed.mapInArrow(find_place, T.StructType([*ranked.select(*names).schema, *added]))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize, cut and pack documents: one row per piece with its place in a training sequence."""
    return pack(cut_documents(documents, tokenizer, capacity), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())
