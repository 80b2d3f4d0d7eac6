"""Scoring texts by a model of the corpus that predicts each word from the words before it.

Frequent words are predicted by context mixing (see :mod:`~snapdelta.llm.word_contexts`), all
others together as one, which are then told apart by their shares. A word's share is that of its
count, or, with the share of words that occur once, that of being spelt anew.

The spelling model works in the same way on a word's bytes, bit by bit. For each of several
context lengths it hashes the bytes before and looks up how often the bit was 1; a small
network with gated weights mixes these predictions, learning online as words pass, and
a table of past outcomes refines its answer.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.llm.tokens import sliced, text_bytes
from snapdelta.llm.word_contexts import ORDERS as WORD_ORDERS
from snapdelta.llm.word_contexts import TextMixer, WordTree, count_bits
from snapdelta.sources.tables import read_table
from snapdelta.sources.workspace import delete_scratch, scratch

FOLDS, HELD_OUT_FOLD = 7, 2
#: Stands for the end of a text among the words, and for the end of a word among its bytes.
END = b"\n"
ORDERS = (1, 2, 3, 4, 6)
#: Slots of a context length's table: about one for eight different words, within these bounds.
LEAST_SLOT_BITS, MOST_SLOT_BITS = 14, 20
LEARNING_RATE = 0.02
STEP = 4096
BUCKETS = 33
#: Words that every task keeps at hand. All others are looked up by a join.
COMMON_WORDS = 1 << 17
COUNTED_WORDS = 500_000
#: Words that are predicted one by one from those before them, the most frequent ones.
PREDICTED_WORDS = 1 << 12
#: Slots for what follows the words before, for each number of them.
MOST_TEXT_SLOT_BITS = 21


def is_held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from learning, by the CRC-32 of its id as text (NULL: the empty text)."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % FOLDS == HELD_OUT_FOLD


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often it occurs in the documents to learn from."""

    def rows(counts):
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    def count(batches):
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                words = [*text.lower().split(), END]
                counts.update(dict.fromkeys(words, 0) if is_held_out(doc_id) else words)
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Bits:
    """The bytes of many words one after the other, each word closed by ``END``, with hashes of what comes before."""

    data: np.ndarray
    starts: np.ndarray
    contexts: list[np.ndarray]

    @classmethod
    def of(cls, words: list[bytes]) -> Bits:
        words = [b"" if word == END else word for word in words]
        data = np.frombuffer(END.join(words) + END, np.uint8)
        starts = np.cumsum([0, *(len(word) + 1 for word in words[:-1])])
        place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
        hashed, contexts = np.zeros(len(data), np.uint64), []
        for n in range(1, max(ORDERS) + 1):
            before = np.zeros(len(data), np.uint64)
            before[n:] = data[:-n]
            before[place < n] = 0
            hashed = (hashed + before + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            if n in ORDERS:
                contexts.append(hashed ^ (hashed >> np.uint64(29)))
        return cls(data, starts, contexts)

    def steps(self, slot_bits: int):
        """For each of a byte's bits: its value, the bits before it as a node, and the slot for each context length."""
        for bit in range(7, -1, -1):
            node = (self.data.astype(np.uint64) | np.uint64(256)) >> np.uint64(bit + 1)
            spread = node * np.uint64(0xD6E8FEB86659FD93)
            slots = [((x ^ spread) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - slot_bits) for x in self.contexts]
            yield bit, (self.data >> bit) & 1, node.astype(np.int64), [x.astype(np.int64) for x in slots]


def _added_up(rows: DataFrame, size: int, count: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """A table of ``size`` numbers, to which ``count`` adds each batch of the rows."""
    part = min(size, 1 << 15)

    def count_all(batches):
        table = np.zeros(size, np.float32)
        for batch in batches:
            if batch.num_rows:
                count(table, batch)
        parts = table.reshape(-1, part)
        used = [n for n, own in enumerate(parts) if own.any()]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([parts[n].tobytes() for n in used], pa.binary())], names=["part", "counts"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(part, np.float32)
        for batch in batches:
            for own in batch.column("counts").to_pylist():
                total += np.frombuffer(own, np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["part", "counts"])

    schema = "part int, counts binary"
    table = np.zeros((size // part, part), np.float32)
    for row in rows.mapInArrow(count_all, schema).groupBy("part").applyInArrow(add, schema).toLocalIterator():
        table[row["part"]] = np.frombuffer(bytes(row["counts"]), np.float32)
    return table.ravel()


def _tables(words: DataFrame, slot_bits: int) -> np.ndarray:
    """How often each bit was 0 and 1 in each slot, over all different words: order x value x slot."""

    def count(table: np.ndarray, batch: pa.RecordBatch) -> None:
        tables = table.reshape(len(ORDERS), 2 << slot_bits)
        for _, value, _, slots in Bits.of(batch.column(0).to_pylist()).steps(slot_bits):
            for order, own in enumerate(slots):
                np.add.at(tables[order], own + (value.astype(np.int64) << slot_bits), np.float32(1))

    return _added_up(words.select("word"), len(ORDERS) * 2 << slot_bits, count).reshape(len(ORDERS), 2, 1 << slot_bits)


class Mixer:
    """Mixes the context lengths' predictions in the logistic domain and refines the result.

    Weights are gated by the bit's place in the byte and by how many context lengths
    have seen anything. ``seen`` counts outcomes by the bits before and the mixed
    prediction.
    """

    def __init__(self, tables: np.ndarray):
        self.tables, self.slot_bits = tables, tables.shape[2].bit_length() - 1
        self.weights = np.full((8, len(ORDERS) + 1, len(ORDERS)), 0.35)
        self.seen = np.zeros((2, 256, BUCKETS))

    def _inputs(self, slots: list[np.ndarray], value: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Each context length's prediction as log odds, and the gate; leaves one occurrence of ``value`` out if given."""
        zeros = np.stack([self.tables[n, 0, own] for n, own in enumerate(slots)])
        ones = np.stack([self.tables[n, 1, own] for n, own in enumerate(slots)])
        if value is not None:
            zeros, ones = zeros - (value == 0), ones - (value == 1)
        return np.log((ones + 0.1) / (zeros + 0.1)), (zeros + ones > 0).sum(axis=0)

    @staticmethod
    def _odds(weights: np.ndarray, gate: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        return sum(own[gate] * x for own, x in zip(weights.T.astype(np.float32), inputs))

    @staticmethod
    def _bucket(odds: np.ndarray) -> np.ndarray:
        return np.rint(np.clip(odds, -8, 8) * 2).astype(np.int64) + BUCKETS // 2

    def learn(self, words: list[bytes]) -> None:
        for bit, value, node, slots in Bits.of(words).steps(self.slot_bits):
            inputs, gate = self._inputs(slots, value)
            weights = self.weights[bit]
            for at in range(0, len(value), STEP):
                own, x, y = gate[at : at + STEP], inputs[:, at : at + STEP], value[at : at + STEP]
                odds = self._odds(weights, own, x)
                missed = y - 1 / (1 + np.exp(-odds))
                many = np.maximum(np.bincount(own, minlength=len(weights)), 64)
                for n in range(len(ORDERS)):
                    weights[:, n] += LEARNING_RATE * np.bincount(own, missed * x[n], minlength=len(weights)) / many
                np.add.at(self.seen.reshape(-1), (256 * y.astype(np.int64) + node[at : at + STEP]) * BUCKETS + self._bucket(odds), 1.0)

    def log10_probabilities(self, words: list[bytes]) -> np.ndarray:
        """The logarithm of each word's probability of being spelt so."""
        spelt = Bits.of(words)
        total = np.zeros(len(spelt.data))
        ones, often = self.seen[1].ravel(), self.seen.sum(axis=0).ravel() + 8
        for bit, value, node, slots in spelt.steps(self.slot_bits):
            inputs, gate = self._inputs(slots, None)
            odds = self._odds(self.weights[bit], gate, inputs)
            bucket = self._bucket(odds)
            mixed = 1 / (1 + np.exp(-odds))
            place = node * BUCKETS + bucket
            one = (mixed + (ones[place] + 8 * mixed) / often[place]) / 2
            total += np.log10(np.clip(np.abs(one - (1 - value)), 1e-9, 1))
        return np.add.reduceat(total, spelt.starts)


def _learnt(rows: DataFrame, mixer: Mixer | TextMixer, learn: Callable[[Mixer | TextMixer, pa.RecordBatch], None]) -> Mixer | TextMixer:
    """The mixer after it has learnt from all rows. Tasks learn on their own; their weights are averaged."""
    begun = rows.sparkSession.sparkContext.broadcast(mixer)

    def learn_all(batches):
        own, n = copy(begun.value), 0
        own.weights, own.seen = own.weights.copy(), own.seen.copy()
        for batch in batches:
            if batch.num_rows:
                learn(own, batch)
                n += batch.num_rows
        values = np.concatenate([n * own.weights.ravel(), own.seen.ravel(), [n]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["at", "value"])

    values = np.zeros(mixer.weights.size + mixer.seen.size + 1)
    for row in rows.mapInArrow(learn_all, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():  # as many as the model has weights and outcomes
        values[row["at"]] = row["value"]
    if values[-1]:
        mixer.weights = values[: mixer.weights.size].reshape(mixer.weights.shape) / values[-1]
        mixer.seen = values[mixer.weights.size : -1].reshape(mixer.seen.shape)
    return mixer


def train(words: DataFrame, different: int) -> Mixer:
    """A spelling model of all the ``different`` words that were counted."""
    slot_bits = min(MOST_SLOT_BITS, max(LEAST_SLOT_BITS, (max(different, 1) // 8).bit_length()))
    return _learnt(words.select("word"), Mixer(_tables(words, slot_bits)), lambda mixer, batch: mixer.learn(batch.column(0).to_pylist()))


def _numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words' numbers of several texts, one after the other, and where each text starts."""
    data = texts.to_pylist()
    return np.frombuffer(b"".join(data), np.int32), np.cumsum([0, *(len(x) // 4 for x in data[:-1])])


def train_on_texts(texts: DataFrame, tree: WordTree, tokens: int) -> TextMixer:
    """A model of what follows which words, from texts given by their words' numbers."""
    slot_bits = min(MOST_TEXT_SLOT_BITS, max(LEAST_SLOT_BITS, (2 * tokens).bit_length()))

    def count(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in sliced([batch]):
            count_bits(table.reshape(len(WORD_ORDERS), -1), tree, *_numbers(part.column(0)))

    def learn(mixer: TextMixer, batch: pa.RecordBatch) -> None:
        for part in sliced([batch]):
            mixer.learn(*_numbers(part.column(0)))

    tables = _added_up(texts, len(WORD_ORDERS) * 2 << slot_bits, count)
    return _learnt(texts, TextMixer(tree, tables.reshape(len(WORD_ORDERS), -1)), learn)


def score_documents(documents: DataFrame) -> DataFrame:
    """The log10 probability of every whole text under a model learnt from six sevenths of them.

    Texts are lower-cased (A-Z) and cut into words and one end. Columns are ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that were learnt), ``train_tokens``,
    ``base_score`` (add-one word counts alone), ``score`` and ``bits_per_byte``. A NULL
    text counts as empty: it has the end alone. Repeated rows are scored each; other
    columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = scratch(spark, "word-counts")
    count_words(texts).write.parquet(counted)
    counts = spark.read.parquet(counted)
    learnt = counts.where("n > 0")
    tokens, different, once = learnt.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    model = spark.sparkContext.broadcast(train(learnt, different))
    anew = min(max(once, 1) / max(tokens, 2), 0.5) if tokens else 1.0

    def share(batches):
        for batch in batches:
            if batch.num_rows:
                spelt = anew * 10 ** model.value.log10_probabilities(batch.column(0).to_pylist())
                values = np.log10(np.maximum((1 - anew) * batch.column(1).to_numpy() / max(tokens, 1) + spelt, 1e-300))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values)], names=["word", "n", "log10_p"])

    shared = scratch(spark, "word-shares")
    counts.select("word", "n").mapInArrow(share, "word binary, n long, log10_p double").write.parquet(shared)
    delete_scratch(spark, counted)
    shares = spark.read.parquet(shared)
    common = shares.where("n > 0").orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    log10_p = common.column(2).to_numpy().copy()
    own_shares = 10 ** log10_p[:PREDICTED_WORDS]
    others = max(1 - own_shares.sum(), 1e-12)
    tree = WordTree(np.append(own_shares, others))
    log10_p -= math.log10(others)
    log10_p[:PREDICTED_WORDS] = 0
    at_hand = spark.sparkContext.broadcast((common.column(0).to_pylist(), common.column(1).to_numpy(), log10_p))

    def number(batches):
        words, n, log10_p = at_hand.value
        place = {word: at for at, word in enumerate(words)}
        base, values = np.append(np.log10((n + 1) / (tokens + different + 1)), 0.0), np.append(log10_p, 0.0)
        part, row = TaskContext.get().partitionId() << 40, 0
        for batch in sliced(batches):
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                own = [*text.lower().split(), END]
                at = np.fromiter(map(place.get, own, repeat(len(words))), np.int32, len(own))
                rare = Counter([own[x] for x in np.flatnonzero(at == len(words)).tolist()])
                known = len(own) - sum(rare.values())
                found.append((part + row, doc_id, is_held_out(doc_id), len(own), len(text), known, float(base[at].sum()), float(values[at].sum()), at.tobytes(), [{"word": w, "times": x} for w, x in rare.items()]))
                row += 1
            yield pa.RecordBatch.from_arrays([pa.array(x, y) for x, y in zip(list(zip(*found)) or [()] * 10, types)], names=names)

    rare_type = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))
    names = ["row", "doc_id", "held_out", "n_tokens", "n_bytes", "known", "base", "value", "numbers", "rare"]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), rare_type]
    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_bytes long, known long, base double, value double, numbers binary, rare array<struct<word: binary, times: long>>"
    numbered = scratch(spark, "numbered-texts")
    texts.mapInArrow(number, schema).write.parquet(numbered)
    sums = spark.read.parquet(numbered)
    mixer = spark.sparkContext.broadcast(train_on_texts(sums.where("not held_out").select("numbers"), tree, tokens))

    def predict(batches):
        for batch in sliced(batches):
            if batch.num_rows:
                words, starts = _numbers(batch.column(8))
                predicted = np.add.reduceat(mixer.value.log10_probabilities(words, starts), starts)
                yield pa.RecordBatch.from_arrays([*batch.columns[:7], pa.array(batch.column(7).to_numpy() + predicted)], names=names[:8])

    predicted = sums.select(*names[:9]).mapInArrow(predict, schema[: schema.index(", numbers")])
    times = F.col("times")
    rare = sums.select("row", F.inline("rare")).join(shares, "word")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("rare_known"),
        F.sum(times * F.log10((F.col("n") + 1) / F.lit(float(tokens + different + 1)))).alias("rare_base"),
        F.sum(times * (F.col("log10_p") - math.log10(others))).alias("rare_value"),
    )
    total = F.col("value") + F.coalesce("rare_value", F.lit(0.0))
    return predicted.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        total.alias("score"),
        (-total * math.log2(10) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scores of all documents."""
    return score_documents(read_table(spark, tables_dir, "documents"))
