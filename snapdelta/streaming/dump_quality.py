"""Per-file defect counts computed while dump rows stream in.

The file source never splits a file across micro-batches, so each micro-batch
holds whole files and their counts are final once computed. Each micro-batch
writes its files' counts to a folder named after the batch, replacing it, so
a micro-batch replayed after a restart rewrites the same result.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapdelta.functions.columns import ADDRESS_KEY, ADDRESS_PAYLOAD, FILE_ID
from snapdelta.plans import sql_text as q


def file_counts(batch: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """Per file: rows, NULL-key rows, repeated rows (rows minus distinct rows) and distinct non-NULL keys."""
    copies = batch.groupBy(FILE_ID, *payload).agg(F.count("*").alias("copies"))
    per_key = copies.groupBy(FILE_ID, key).agg(F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows"))
    return per_key.groupBy(FILE_ID).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("rows")).otherwise(0)).cast("bigint").alias("null_key_rows"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.count(key).cast("bigint").alias("distinct_keys"),
    )


def start(
    spark: SparkSession,
    landing: str,
    schema,
    output: str,
    checkpoint: str,
    key: str = ADDRESS_KEY[0],
    payload: Sequence[str] = ADDRESS_PAYLOAD,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream the files of ``landing`` and write their counts under ``output``; stops when all are read.

    ``files_per_batch`` bounds the files of one micro-batch (all available by
    default); any grouping gives the same counts, as files are never split.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        file_counts(batch, key, payload).write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    return stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(FILE_ID, "rows", "null_key_rows", "repeated_rows", "distinct_keys")


# Expected result as DuckDB SQL.
FILE_COUNTS_SQL = (
    "SELECT file_id, count(*)::BIGINT AS rows, count(*) FILTER (WHERE cle_interop IS NULL)::BIGINT AS null_key_rows, "
    f"(count(*) - count(DISTINCT ({q.PAYLOAD})))::BIGINT AS repeated_rows, count(DISTINCT cle_interop)::BIGINT AS distinct_keys "
    "FROM address_dumps GROUP BY file_id"
)
