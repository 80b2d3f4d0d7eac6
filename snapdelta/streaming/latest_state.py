"""Maintaining the current table from the change log read as a stream.

Each micro-batch folds the events of the day partitions that arrived into the table. For
every key the table keeps its deciding event (latest day, then the same-day tie-break of
:mod:`snapdelta.operators.replay`), deletions included, so days may arrive in any order
and the stream needs no state beside the table.

The table is cut into buckets by the first characters of the key, as changes come in
clusters (of communes, say). A micro-batch rewrites only the buckets that it touches::

    rows/version=N/bucket=B/   what micro-batch N wrote
    versions/N.json            for each bucket, the version that holds it; written last

Readers follow the newest list of versions, so they never see a half-written table. A
micro-batch that comes again, because the stream broke off before it was noted as done,
starts from the version before its own, or is skipped if its list is there. One table
belongs to one stream checkpoint.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapdelta.functions.columns import ADDRESS_KEY, ADDRESS_PAYLOAD, DAY, DELETE, KEY_STRUCT, OPERATION, qcol, qcols
from snapdelta.functions.fingerprint import STRICT, with_fingerprint
from snapdelta.operators.dated_lookup import LAST_CHANGE
from snapdelta.operators.replay import latest_events_keyed
from snapdelta.plans import sql_text as q
from snapdelta.sources.change_log import file_names, log_schema, read_text, write_whole_text

VERSION, BUCKET = "version", "bucket"


class CurrentTable:
    """The current table of a change log fed as a stream of day partitions."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = ADDRESS_KEY,
        payload: Sequence[str] = ADDRESS_PAYLOAD,
        buckets: int = 64,
        bucket_characters: int = 5,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = tuple(keys)
        self.payload = tuple(payload)
        self.buckets = buckets
        self.bucket_characters = bucket_characters

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.substring(qcol(self.keys[0]), 1, self.bucket_characters)), F.lit(self.buckets)).cast("int")

    def _versions(self, before: int | None = None) -> dict[str, int]:
        """For each bucket that has rows, the version that holds it, after the newest micro-batch (below ``before``)."""
        folder = os.path.join(self.root, "versions")
        numbers = [int(n.removesuffix(".json")) for n in file_names(self.spark, folder) if n.endswith(".json")]
        done = [n for n in numbers if before is None or n < before]
        return json.loads(read_text(self.spark, self._list_path(max(done)))) if done else {}

    def _list_path(self, number: int) -> str:
        return os.path.join(self.root, "versions", f"{number}.json")

    def _events(self, versions: dict[str, int]) -> DataFrame:
        """The deciding events stored in these buckets."""
        schema = log_schema(self.payload)
        paths = [os.path.join(self.root, "rows", f"{VERSION}={v}", f"{BUCKET}={b}") for b, v in versions.items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def current(self) -> DataFrame:
        """The newest complete table, payload only; empty if there is none."""
        return self._events(self._versions()).where(F.col(OPERATION) != DELETE).select(*qcols(self.payload))

    def last_changes(self, encoding: str = STRICT) -> DataFrame:
        """Per present key, the day of its latest event and the fingerprint of its current row, recomputed."""
        present = self._events(self._versions()).where(F.col(OPERATION) != DELETE)
        fingerprinted = with_fingerprint(present, self.payload, encoding)
        return fingerprinted.select(*qcols(self.keys), F.col(DAY).alias(LAST_CHANGE), "hash_value")

    def handle(self, events: DataFrame, batch_id: int) -> None:
        """Fold the events of one micro-batch into the buckets of their keys."""
        if read_text(self.spark, self._list_path(batch_id)) is not None:
            return
        changed = latest_events_keyed(events, self.keys).drop(KEY_STRUCT).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [str(r[0]) for r in changed.select(self._bucket()).distinct().collect()]
            versions = self._versions(before=batch_id)
            stored = self._events({b: v for b, v in versions.items() if b in touched})
            merged = latest_events_keyed(stored.unionByName(changed), self.keys).drop(KEY_STRUCT)
            target = os.path.join(self.root, "rows", f"{VERSION}={batch_id}")
            merged.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(target)
            write_whole_text(self.spark, self._list_path(batch_id), json.dumps(versions | dict.fromkeys(touched, batch_id)))
        finally:
            changed.unpersist()

    def start(self, log_root: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
        """Stream the day folders under ``log_root``; stops once every file present is read.

        ``files_per_batch`` bounds the log files of one micro-batch (all available by
        default); the result doesn't depend on how events are grouped into micro-batches.
        """
        reader = self.spark.readStream.schema(log_schema(self.payload)).option("basePath", log_root)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(log_root).writeStream.foreachBatch(self.handle)
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# Expected result as DuckDB SQL.
CURRENT_TABLE_SQL = f"SELECT {q.PAYLOAD} FROM ({q.replay()})"
