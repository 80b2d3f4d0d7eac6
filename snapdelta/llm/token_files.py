"""Token ids of whole documents in ORC files, in ascending order of document id.

A row holds one document's ids as an integer array, which ORC run-length-encodes.
Each file covers a range of document ids: its row index and stripe statistics
let a reader skip to a range, and a Bloom filter to single documents. Stripes are
read in parallel.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdelta.llm.tokens import sliced, text_bytes, text_encoder, tokenizer_path
from snapdelta.sources.tables import read_table
from snapdelta.sources.workspace import scratch

DOCUMENT_END = 2
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = DOCUMENT_END) -> None:
    """Write every document's ids, closed by ``end_id``, as ORC files below ``path``, which must not exist.

    Rows are ``doc_id``, ``file_no`` (files are numbered in order of ``doc_id``),
    ``file_start`` (ids before the document in its file) and ``ids``. A NULL or empty
    text has the end id alone. Documents are dealt out by ranges of ``doc_id``, NULL
    first; rows with one id stay next to each other. Other columns are ignored.
    """

    def encode(batches):
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        file_no, start = TaskContext.get().partitionId(), 0
        for batch in sliced(batches):
            texts = text_bytes(batch.column(1))
            encoder.prepare(texts)
            packed = [encoder.encode(text) + end for text in texts]
            bounds = np.cumsum([0, *(len(ids) // 4 for ids in packed)])
            ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([file_no] * len(texts), pa.int32()), pa.array(start + bounds[:-1]), ids],
                names=["doc_id", "file_no", "file_start", "ids"],
            )
            start += int(bounds[-1])

    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "doc_id long, file_no int, file_start long, ids array<int>").write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in ``path``: ``doc_id``, ``file_no``, ``file_start`` and ``ids``."""
    return spark.read.schema("doc_id long, file_no int, file_start long, ids array<int>").orc(path)


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by their number and the CRC-32 of their little-endian 32-bit form."""

    def check(batches):
        for batch in batches:
            ids = batch.column("ids")
            ends = ids.offsets.to_numpy().astype(np.int64)
            packed = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
            sums = [zlib.crc32(packed[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in ("doc_id", "file_no", "file_start")), pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                names=["doc_id", "file_no", "file_start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(check, "doc_id long, file_no int, file_start long, n_tokens long, ids_crc32 long")


def with_start(documents: DataFrame, path: str) -> DataFrame:
    """Replace ``file_no`` and ``file_start`` by ``start``, the number of ids of all documents before it in ``path``.

    Drop or digest ``ids`` first where they aren't needed: the rows may be shuffled.
    """
    stored = read_token_files(documents.sparkSession, path)
    sizes = stored.groupBy("file_no").agg(F.max(F.col("file_start") + F.size("ids")).alias("n"))
    earlier = F.sum("n").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("file_no", F.coalesce(earlier, F.lit(0)).alias("base"))  # a row for each file
    others = [x for x in documents.columns if x not in ("doc_id", "file_no", "file_start")]
    return documents.join(bases, "file_no").select("doc_id", (F.col("base") + F.col("file_start")).alias("start"), *others)


def stored_token_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read back each one's position, length and checksum."""
    path = scratch(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path())
    return with_start(with_checksum(read_token_files(spark, path)), path)
