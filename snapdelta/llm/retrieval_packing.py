"""Packing documents into training sequences together with the documents they are most alike.

A seed document opens a sequence. The unused documents that BM25 ranks highest for its
tokens follow, until the sequence is full; the last one is cut, and its rest seeds the next
sequence. So no sequence is padded, but for a short one at the end of each task, which is cut
into sequences whose lengths are powers of two.

The index is sharded. Documents are sorted by MinHashes of their tokens, which brings like
ones together, and every run of so many tokens gets an inverted index of its own, built,
used and dropped within a task. What few documents are left of a shard go into the next
one. The inverse document frequencies come from all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.llm.tokens import BYTE_TOKENIZER, load_byte_tokenizer, sliced, tokenizer_path
from snapdelta.sources.tables import read_table
from snapdelta.sources.workspace import scratch

SEQUENCE_TOKENS = 2048
DOCUMENT_END = 1
SHARD_TOKENS = 1_000_000
#: Token ids are kept in 16 bits.
VOCABULARY = 1 << 16
#: BM25's term saturation and length normalisation.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _token_orders() -> list[np.ndarray]:
    """Two random orders of the vocabulary, the same everywhere; a MinHash is the first token of a text in one."""
    random = np.random.default_rng(12)
    return [random.permutation(VOCABULARY).astype(np.int32) for _ in range(2)]


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int = DOCUMENT_END) -> DataFrame:
    """Whole documents as 16-bit token ids, closed by ``end_id``, with two MinHashes of their tokens."""

    def encode(batches):
        encoding, orders = load_byte_tokenizer(tokenizer), _token_orders()
        for batch in sliced(batches):
            ids, hashes = [], []
            for text in batch.column(1).to_pylist():
                own = encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u2")
                hashes.append([int(order[own].min(initial=VOCABULARY)) for order in orders])
                ids.append(own.tobytes() + end_id.to_bytes(2, "little"))
            first, second = (pa.array([h[i] for h in hashes], pa.int32()) for i in range(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), first, second], names=["doc_id", "ids", "first", "second"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary, first int, second int"
    )


def inverse_frequencies(encoded: DataFrame) -> np.ndarray:
    """BM25's inverse document frequency of every token, over all documents; never negative."""

    def count(batches):
        total = np.zeros(VOCABULARY, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total[np.unique(np.frombuffer(ids.as_buffer(), "<u2"))] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])

    having = np.zeros(VOCABULARY)
    for token, n in encoded.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        having[token] = n
    documents = having[DOCUMENT_END]
    return np.maximum(np.log((documents - having + 0.5) / (having + 0.5)), 0)


class ShardIndex:
    """An inverted index of the texts of one shard, with the BM25 weight of each posting."""

    def __init__(self, texts: list[np.ndarray], frequencies: np.ndarray):
        self.size = len(texts)
        lengths = np.array([len(text) for text in texts])
        owners = np.repeat(np.arange(self.size), lengths)
        postings, times = np.unique(np.concatenate(texts).astype(np.int64) * self.size + owners, return_counts=True)
        tokens, self.owners = np.divmod(postings, self.size)
        useful = frequencies[tokens] > 0  # the others add nothing to any score
        tokens, self.owners, times = tokens[useful], self.owners[useful], times[useful]
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / lengths.mean())
        self.weights = frequencies[tokens] * times * (SATURATION + 1) / (times + norm[self.owners])
        self.first = np.searchsorted(tokens, np.arange(VOCABULARY + 1))

    def scores(self, text: np.ndarray) -> np.ndarray:
        """The BM25 score of every text for the distinct tokens of ``text``."""
        tokens = np.unique(text).astype(np.int64)
        starts, sizes = self.first[tokens], self.first[tokens + 1] - self.first[tokens]
        skipped = np.cumsum(sizes) - sizes
        found = np.repeat(starts - skipped, sizes) + np.arange(sizes.sum())
        return np.bincount(self.owners[found], self.weights[found], minlength=self.size).astype(float)


class _Window:
    """Documents waiting for a place, as ``[doc_id, ids, start]``, and the sequences that they fill."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity = capacity
        self.next_id = first_id
        self.rows: list[tuple] = []

    def fill(self, pieces: list[tuple[list, int]]) -> None:
        """Place so many tokens of each document behind each other in a new sequence."""
        offset = 0
        for item, length in pieces:
            doc_id, ids, start = item
            own = ids[start : start + length].astype("<u4").tobytes()
            self.rows.append((doc_id, start, length, len(ids), self.next_id, offset, own))
            item[2] += length
            offset += length
        self.next_id += 1

    def pack(self, waiting: list[list], frequencies: np.ndarray) -> list[list]:
        """Fill sequences as long as there are enough tokens; returns the documents that are left."""
        for item in waiting:
            while len(item[1]) - item[2] >= self.capacity:
                self.fill([(item, self.capacity)])
        waiting = [item for item in waiting if item[2] < len(item[1])]
        texts = [item[1][item[2] :] for item in waiting]
        unused = np.array([len(text) for text in texts], np.int64)
        left, seed, following = int(unused.sum()), None, 0
        index = ShardIndex(texts, frequencies) if left >= self.capacity else None
        while left >= self.capacity:
            if seed is None:
                while not unused[following]:
                    following += 1
                seed = following
            scores = index.scores(texts[seed])
            scores[unused == 0] = -1
            scores[seed] = np.inf
            order = np.argsort(-scores, kind="stable")
            filled = np.cumsum(unused[order])
            last = int(np.searchsorted(filled, self.capacity))
            over = int(filled[last]) - self.capacity
            lengths = unused[order[: last + 1]].tolist()
            lengths[-1] -= over
            chosen = order[: last + 1].tolist()
            self.fill([(waiting[i], n) for i, n in zip(chosen, lengths, strict=True)])
            unused[chosen] = 0
            unused[chosen[-1]] = over
            seed = chosen[-1] if over else None
            left -= self.capacity
        return [item for item in waiting if item[2] < len(item[1])]

    def finish(self, waiting: list[list]) -> None:
        """Put what is left, less than one sequence, into sequences whose lengths are powers of two."""
        left = sum(len(item[1]) - item[2] for item in waiting)
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            pieces = []
            for item in waiting:
                length = min(room, len(item[1]) - item[2])
                if length:
                    pieces.append((item, length))
                    room -= length
            self.fill(pieces)

    def taken(self) -> pa.RecordBatch:
        """The rows since the last call."""
        columns, self.rows = list(zip(*self.rows, strict=True)) or [()] * 7, []
        types = [*[pa.int64()] * 6, pa.binary()]
        names = [column.split()[0] for column in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def pack_with_neighbours(
    documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, shard_tokens: int = SHARD_TOKENS, end_id: int = DOCUMENT_END
) -> DataFrame:
    """Tokenize whole documents and pack them, each next to those it is most alike.

    Returns the pieces: ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens`` (all of the document's), ``sequence_id`` (any numbers), ``offset`` there, and
    ``ids`` as little-endian 32-bit numbers. Every id is in exactly one piece. A NULL or empty text
    is a document of the end token alone, repeated rows are documents of their own, and columns
    other than ``doc_id`` and ``text`` are ignored. An empty table gives an empty one.
    """
    spark = documents.sparkSession
    path = scratch(spark, "encoded-documents")
    encode_documents(documents, tokenizer, end_id).write.parquet(path)
    encoded = spark.read.parquet(path)
    frequencies = inverse_frequencies(encoded)

    def pack(batches):
        window = _Window(capacity, TaskContext.get().partitionId() << 40)
        waiting, tokens = [], 0
        for batch in sliced(batches, 100):
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                waiting.append([doc_id, np.frombuffer(ids, "<u2"), 0])
                tokens += len(ids) // 2
                if tokens >= shard_tokens:
                    waiting, tokens = window.pack(waiting, frequencies), 0
                    yield window.taken()
        window.finish(window.pack(waiting, frequencies))
        yield window.taken()

    like_ones = ["first", "second", "doc_id", F.xxhash64("ids")]
    return encoded.repartitionByRange(*like_ones).sortWithinPartitions(*like_ones).select("doc_id", "ids").mapInArrow(pack, PIECES)


def documents_with_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed with their nearest ones into sequences of 2048 tokens, each piece with a checksum of its ids."""
    pieces = pack_with_neighbours(read_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
