"""Near-duplicate documents by SimHash fingerprints, linked through signatures with one bit left out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.llm.components import connected_components
from snapdelta.llm.tokens import text_bytes
from snapdelta.sources.tables import read_table
from snapdelta.sources.workspace import scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's lower-cased word shingles, repeats included.

    A bit is 1 if it is set in over half the shingles' XXH64 hashes. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        spans = [(0, len(joined))]
    else:
        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(joined)]
        spans = list(zip(starts, ends[shingle_words - 1 :]))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(spans), 1 << 16):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans[at : at + (1 << 16)]], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its bits as a long) of every row; a NULL text counts as empty."""

    def hash_texts(batches):
        for batch in batches:
            found = np.array([fingerprint(text, shingle_words) for text in text_bytes(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(hash_texts, "doc_id long, fingerprint long")


def signatures(classes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every fingerprint under each ``signature`` of it: one of its segments with one bit left out.

    There are just so many segments that two fingerprints within ``max_distance``
    differ by one bit at most in one of them, and so share a signature.
    """
    segments = max_distance // 2 + 1
    bounds = [64 * n // segments for n in range(segments + 1)]
    masks = [((1 << end) - (1 << start)) & ~(1 << bit) for start, end in zip(bounds, bounds[1:]) for bit in range(start, end)]
    mask_of = F.array(*[F.lit(mask - (1 << 64) if mask >> 63 else mask) for mask in masks])
    spread = classes.select("*", F.posexplode(mask_of).alias("bit", "mask"))
    signature = F.xxhash64("bit", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return spread.select(signature.alias("signature"), *classes.columns)


def close_fingerprints(classes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The ``first_id`` of either fingerprint, as ``a`` and ``b``, of each pair within ``max_distance`` bits.

    Spark takes the signatures for as small as the fingerprints they come from and would
    send them all through the driver, hence the hint to sort and merge them.
    """
    left, right = signatures(classes, max_distance).alias("a"), signatures(classes, max_distance).alias("b")
    close = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_distance
    same = (F.col("a.signature") == F.col("b.signature")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
    return left.join(right.hint("merge"), same & close).select(F.col("a.first_id").alias("a"), F.col("b.first_id").alias("b"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Fingerprints link at ``max_distance`` differing bits or fewer, and a component is
    named by the smallest ``doc_id`` that links lead to, itself included. Documents of
    one fingerprint are one node, so copies are never paired with each other. All joins are
    merged, so no table passes through the driver. NULL and
    empty texts have fingerprint 0 and link like any other. Repeated rows stay repeated;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    staged = scratch(spark, "fingerprints")
    fingerprints(documents, shingle_words).write.parquet(staged)
    hashed = spark.read.parquet(staged)
    classes = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(close_fingerprints(classes, max_distance))
    named = classes.join(components.hint("merge"), classes["first_id"] == components["node"], "left")
    named = named.select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return hashed.join(named.hint("merge"), "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
