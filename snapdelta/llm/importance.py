"""Drawing the documents of a corpus that look most like a target collection.

Texts are compared by their runs of one to three words, hashed into a fixed number of
buckets. A bucket's gain says how much more common it is in the target than in the corpus.
A document's weight is the sum of its runs' gains, and adding Gumbel noise to the weights
turns the highest scores into a sample without replacement, in proportion to importance.

The words come from the pre-tokenizer of the ``tokenizers`` library: a regular expression
that nothing is trained for, over text in which only A to Z are lower-cased. Each text is
hashed once; its buckets are kept, two bytes each, for counting and for weighing.
"""

from __future__ import annotations

import math
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.llm.ranking import with_position
from snapdelta.llm.tokens import sliced
from snapdelta.sources.tables import read_table
from snapdelta.sources.workspace import scratch

#: Words: digits, small letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST_RUN = 3
BUCKETS = 10_000  # at most 65,536
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42


@lru_cache(maxsize=1)
def _word_splitter():
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    return Split(Regex(WORD), "removed", invert=True)


def run_buckets(text: str, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a lower-cased text, and the bucket of each run of 1 to 3 words, joined by one space.

    The runs are cut out of the space-joined words by pairs of offsets.
    """
    words = _word_splitter().pre_tokenize_str(text)
    if not words:
        return 0, np.empty(0, "<u2")
    encoded = [word.encode() for word, _ in words]
    joined = b" ".join(encoded)
    ends = np.cumsum([len(word) + 1 for word in encoded]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()
    hashes = []
    for more in range(LONGEST_RUN):
        hashes.extend(map(crc32, map(joined.__getitem__, map(slice, starts, ends[more:]))))
    return len(words), (np.array(hashes, np.int64) % buckets).astype("<u2")


def hashed_runs(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Replace ``text`` by its number of words and the buckets of its runs, as little-endian 16-bit numbers."""
    others = [c for c in texts.columns if c != "text"]

    def hash_texts(batches):
        for batch in sliced(batches):
            found = [run_buckets(text or "", buckets) for text in pc.ascii_lower(batch.column(len(others))).to_pylist()]
            counts, runs = pa.array([n for n, _ in found], pa.int64()), pa.array([own.tobytes() for _, own in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], counts, runs], names=[*others, "n_words", "runs"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(*others).schema), "n_words long", "runs binary"])
    return texts.select(*others, F.col("text").cast("string")).mapInArrow(hash_texts, schema)


def bucket_counts(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket; every task adds up its own first."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                total += np.bincount(np.frombuffer(runs.as_buffer(), "<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in hashed.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths: the log of its share in the target against that in the corpus, both smoothed by one."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in pairs], np.int64)


def _weighed(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    def weigh(batches):
        for batch in batches:
            runs = [np.frombuffer(own.as_buffer(), "<u2") for own in batch.column("runs")]
            sizes, weights = pa.array([len(own) for own in runs], pa.int64()), pa.array([int(gains[own].sum()) for own in runs], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], sizes, weights], names=["doc_id", "n_words", "n_features", "weight"])

    return hashed.select("doc_id", "n_words", "runs").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from a hash of the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(2**32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw the best ``percent`` of those with enough words.

    Both tables need ``text``; NULL has no words. Returns per document ``doc_id``,
    ``n_features`` (its runs), ``weight``, ``score`` and ``rank``: 1, 2, 3, ... for the drawn ones
    from the highest score down, ties to the smaller id, and NULL for the others. Repeated rows
    are documents of their own; a NULL id is drawn like an empty one and comes first among ties.
    Other columns are ignored. Without target texts, common runs weigh least.
    """
    spark = documents.sparkSession
    path = scratch(spark, "hashed-runs")
    hashed_runs(documents.select(F.col("doc_id").cast("long"), "text"), buckets).write.parquet(path)
    hashed = spark.read.parquet(path)
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(hashed_runs(target.select("text"), buckets), buckets))
    scored = _weighed(hashed, gains).withColumn("score", F.col("weight") + _noise("doc_id", seed))
    enough = F.col("n_words") >= least_words
    placed = with_position(scored.withColumn("short", ~enough), [F.col("short"), F.desc("score"), F.asc("doc_id")])
    drawn = hashed.where(enough).count() * percent // 100
    rank = F.when(~F.col("short") & (F.col("position") <= drawn), F.col("position"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored by their likeness to the benchmark's texts, with the rank of the twentieth that is drawn."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
