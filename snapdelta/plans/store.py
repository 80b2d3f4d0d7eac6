"""A store that keeps the history of a keyed table delivered as full daily dumps.

Layout under the store root::

    log/day=YYYY-MM-DD/   change events of each ingested day (the source of truth)
    log-N/                the log after it was rewritten N times; the newest finished one counts
    changes-N/            events of several days that are being put into the log together
    latest/               the current table with its fingerprints (a cache)
    deliveries/           files that catch-up runs have seen, with the reason if refused

Integrating day D diffs D's deduplicated dump against the state *before* D,
then replaces the log folder of D and the latest table. The state before D is
the latest table when a marker written after it says it holds the last logged
day (and D is later); otherwise it is replayed from the log, which stays the
source of truth.
Because the baseline is always the log before D, rerunning a day (after a
crash, or with a corrected redelivery) replaces that day's events instead of
adding to them. Plain Parquet has no transaction across two folders, so a
single writer is assumed; a crash between the two writes is repaired by
rerunning the day or by :meth:`ChangeStore.rebuild_latest`.

Two kinds of change touch several days and happen as a whole or not at all. A day put
into the middle of the history changes its own events and those of the next day
(:meth:`ChangeStore.backfill`): both are first written aside, and the next use of the
store finishes what a crash broke off. Compacting, thinning and repairing write a new log
beside the old one, which counts as soon as its marker file is there.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdelta.functions.columns import (
    ADDRESS_KEY,
    ADDRESS_PAYLOAD,
    DAY,
    DELETE,
    DUMP_DAY,
    FILE_ID,
    HASH,
    KEY_STRUCT,
    OPERATION,
    RESERVED,
    qcols,
)
from snapdelta.functions.fingerprint import STRICT, with_fingerprint
from snapdelta.operators.dedup import deduplicate_keyed, with_key
from snapdelta.operators.diff import diff_keyed, observed_counts, union_changes
from snapdelta.operators.proof import compare_with_log
from snapdelta.operators.replay import compacted, events_before, events_until, replay_keyed, state_with_fingerprint
from snapdelta.operators.rewriting import repaired_states, thinned_states, transitions, weekly_days
from snapdelta.operators.series import series_changes
from snapdelta.sources import change_log as logio
from snapdelta.sources.deliveries import delivery_status, latest_files, parts_in_force
from snapdelta.sources.snapshot_files import check_outside
from snapdelta.sources.tables import as_day
from snapdelta.sources.workspace import delete_scratch


# Marker file inside the latest folder: the day and encoding the table holds.
LATEST_MARK = "_snapdelta_day"
# Marker file inside a rewritten log, written last: the log is complete and in force.
COMPACTED_MARK = "_snapdelta_compacted"
# Marker files inside a folder of changes: complete, and put into the log.
READY_MARK, APPLIED_MARK = "_snapdelta_ready", "_snapdelta_applied"


class SchemaDriftError(ValueError):
    """A delivery whose columns differ from the store's payload."""


class ReservedColumnError(ValueError):
    """A payload column uses a name the store adds itself."""


class LateDayError(ValueError):
    """A day earlier than the last ingested day."""


@dataclass(frozen=True)
class IntegrationResult:
    day: dt.date
    insertions: int
    deletions: int
    updates: int


def check_reserved(columns: Sequence[str]) -> None:
    """Refuse payload columns named ``day``, ``operation`` or ``hash_value``; other unusual names are fine."""
    clash = sorted(set(columns) & RESERVED)
    if clash:
        raise ReservedColumnError(f"payload columns {clash} collide with the store's own columns {sorted(RESERVED)}")


def check_schema(expected: Sequence[str], delivered: Sequence[str]) -> None:
    """Accept reordered columns; refuse added or removed ones, before anything is written."""
    added = [c for c in delivered if c not in set(expected)]
    missing = [c for c in expected if c not in set(delivered)]
    if added or missing:
        raise SchemaDriftError(f"delivery columns differ from the store: added {added}, missing {missing}")


class ChangeStore:
    """History of one keyed table: a day-partitioned change log plus the latest table.

    With ``accept_new_columns``, deliveries may bring columns that the store doesn't know yet.
    They count as NULL in everything logged before, which stays as it is on disk, so a row gets
    an update only once it has a value there. Which columns were added is read from the newest
    day of the log. Missing columns are refused in any case.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = ADDRESS_KEY,
        payload: Sequence[str] = ADDRESS_PAYLOAD,
        encoding: str = STRICT,
        accept_new_columns: bool = False,
    ):
        check_reserved(payload)
        missing = [k for k in keys if k not in payload]
        if missing:
            raise ValueError(f"key columns {missing} are not payload columns")
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = tuple(keys)
        self.payload = tuple(payload)
        self.encoding = encoding
        self.accept_new_columns = accept_new_columns
        self._added: tuple[str, ...] | None = None if accept_new_columns else ()

    # -- columns --------------------------------------------------------------
    @property
    def added(self) -> tuple[str, ...]:
        """Columns that deliveries added to the payload after the store was set up."""
        if self._added is None:
            days = self.days()
            newest = self.spark.read.parquet(logio.day_path(self.log_root, days[-1])).columns if days else []
            self._added = tuple(c for c in newest if c not in self.payload and c not in RESERVED)
        return self._added

    @property
    def columns(self) -> tuple[str, ...]:
        return self.payload + self.added

    def _check_delivery(self, rows: DataFrame) -> None:
        """Refuse reserved, missing and, unless the store accepts them, new columns."""
        delivered = [c for c in rows.columns if c not in (FILE_ID, DUMP_DAY)]
        check_reserved(delivered)
        new = [c for c in delivered if c not in self.columns] if self.accept_new_columns else []
        check_schema([*self.columns, *new], delivered)
        self._added = (*self.added, *new)

    def _fingerprinted(self, rows: DataFrame) -> DataFrame:
        return with_fingerprint(rows, self.payload, self.encoding, self.added)

    # -- layout -------------------------------------------------------------
    def _compactions(self) -> list[int]:
        """Numbers of the rewritten logs, unfinished ones included, ascending."""
        return logio.numbered_folders(self.spark, self.root, "log-")

    def _compacted_root(self, number: int) -> str:
        return os.path.join(self.root, f"log-{number}")

    @property
    def log_root(self) -> str:
        """Folder of the log in force: that of the newest finished rewrite, or the first log."""
        for number in reversed(self._compactions()):
            if logio.path_exists(self.spark, os.path.join(self._compacted_root(number), COMPACTED_MARK)):
                return self._compacted_root(number)
        return os.path.join(self.root, "log")

    @property
    def latest_path(self) -> str:
        return os.path.join(self.root, "latest")

    @property
    def deliveries_path(self) -> str:
        return os.path.join(self.root, "deliveries")

    @property
    def latest_mark(self) -> str:
        return os.path.join(self.latest_path, LATEST_MARK)

    def _mark_latest(self, day: dt.date) -> None:
        """Record, after the latest table is complete, which day and encoding it holds."""
        logio.write_text(self.spark, self.latest_mark, f"{day.isoformat()} {self.encoding}")

    def _latest_holds(self) -> dt.date | None:
        text = logio.read_text(self.spark, self.latest_mark)
        if not text:
            return None
        day, _, encoding = text.strip().partition(" ")
        return as_day(day) if encoding == self.encoding else None

    def days(self) -> list[dt.date]:
        """Ingested days, empty ones included."""
        self._finish_replacement()
        return logio.logged_days(self.spark, self.log_root)

    def log(self) -> DataFrame:
        self._finish_replacement()
        return logio.read_log(self.spark, self.log_root, self.columns)

    def latest(self) -> DataFrame:
        stored = T.StructType(logio.log_schema(self.columns).fields[:-2])
        return self.spark.read.schema(stored).parquet(self.latest_path)

    def events(self, day: str | dt.date) -> DataFrame:
        """Events logged for one day."""
        return self.log().where(F.col(DAY) == F.lit(as_day(day)))

    def _empty_log(self) -> DataFrame:
        return self.spark.createDataFrame([], logio.log_schema(self.columns))

    def _log_or_empty(self) -> DataFrame:
        return self.log() if self.days() else self._empty_log()

    # -- writing --------------------------------------------------------------
    def adopt_log(self, log: DataFrame) -> None:
        """Take over an existing change log (payload, ``hash_value``, ``operation``, ``day``) as this store's history."""
        if self.days():
            raise ValueError(f"store at {self.root} already has a log")
        check_schema(self.payload, [c for c in log.columns if c not in RESERVED])
        logio.write_days(log.select(*qcols(self.payload), HASH, OPERATION, DAY), self.log_root)

    def replace_day(self, events: DataFrame, day: str | dt.date) -> None:
        """Replace one day's events (possibly with none); every other day is untouched."""
        self._finish_replacement()
        logio.write_day(events.select(*qcols(self.columns), HASH, OPERATION), self.log_root, day)

    def _write_log(self, events: DataFrame, days: Sequence[dt.date], root: str) -> None:
        """Write events to a new log folder, with an empty day folder for each of ``days`` that has none."""
        logio.write_days(events.select(*qcols(self.columns), HASH, OPERATION, DAY), root)
        for d in sorted(set(days) - set(logio.logged_days(self.spark, root))):
            logio.write_day(self._empty_log(), root, d)

    def replace_days(self, events: DataFrame, days: Sequence[dt.date]) -> None:
        """Replace the events of several days together; ``days`` without events become empty.

        The new events are written aside first. Once they are complete, they are copied into
        the log, by the next use of the store if this run breaks off.
        """
        self._finish_replacement()
        numbers = logio.numbered_folders(self.spark, self.root, "changes-")
        aside = os.path.join(self.root, f"changes-{max(numbers, default=0) + 1}")
        self._write_log(events, days, aside)
        logio.write_text(self.spark, os.path.join(aside, READY_MARK), "")
        self._put_into_log(aside)
        delete_scratch(self.spark, aside)

    def _finish_replacement(self) -> None:
        """Put changes into the log that were complete when an earlier run broke off."""
        for number in logio.numbered_folders(self.spark, self.root, "changes-"):
            aside = os.path.join(self.root, f"changes-{number}")
            ready, applied = (logio.path_exists(self.spark, os.path.join(aside, m)) for m in (READY_MARK, APPLIED_MARK))
            if ready and not applied:
                self._put_into_log(aside)

    def _put_into_log(self, aside: str) -> None:
        """Copy the day folders in ``aside`` over those of the log; doing so again changes nothing."""
        root = self.log_root
        columns = [c for c in self.spark.read.parquet(aside).columns if c not in RESERVED]
        events = logio.read_log(self.spark, aside, columns)
        logio.write_days(events, root, rebalance=False)
        with_events = {r[0] for r in events.select(DAY).distinct().collect()}
        for d in sorted(set(logio.logged_days(self.spark, aside)) - with_events):
            logio.write_day(events.limit(0), root, d)
        logio.write_text(self.spark, os.path.join(aside, APPLIED_MARK), "")

    def _replace_log(self, events: DataFrame, days: Sequence[dt.date], note: str) -> DataFrame:
        """Replace the whole log, which keeps recording ``days``; returns the new one.

        The new log is written to a folder of its own and comes into force by a marker file
        written last, so a failure at any point leaves the old log in force and complete. The
        old log stays beside it, for the operator to remove once checked.
        """
        target = self._compacted_root(max(self._compactions(), default=0) + 1)
        self._write_log(events, days, target)
        logio.write_text(self.spark, os.path.join(target, COMPACTED_MARK), note)
        return self.log()

    def _validate_day(self, day: dt.date) -> None:
        days = self.days()
        if days and day < days[-1]:
            raise LateDayError(f"{day} is earlier than the last ingested day {days[-1]}; refusing to rewrite history")

    def _prepare(self, rows: DataFrame) -> DataFrame:
        self._check_delivery(rows)
        return deduplicate_keyed(self._fingerprinted(rows.select(*qcols(self.columns))), self.keys)

    def _replayed(self, events: DataFrame) -> DataFrame:
        """The state that ``events`` of the log leave, with recomputed fingerprints and the key struct."""
        return state_with_fingerprint(events, self.keys, self.payload, self.encoding, self.added)

    def _replace_latest(self, table: DataFrame, day: dt.date) -> None:
        table.select(*qcols(self.columns), HASH).write.mode("overwrite").parquet(self.latest_path)
        self._mark_latest(day)

    def state_before(self, day: str | dt.date) -> DataFrame:
        """The table before ``day`` with fingerprints and the key struct.

        When ``day`` is after the last logged day and the latest table is marked
        as holding that day, it is read directly: one scan instead of a replay
        of the whole log. Otherwise the log before ``day`` is replayed and the
        fingerprints recomputed.
        """
        d = as_day(day)
        days = self.days()
        if days and d > days[-1] and self._latest_holds() == days[-1]:
            return with_key(self.latest(), self.keys)
        return self._replayed(events_before(self._log_or_empty(), d))

    def _changes(self, new: DataFrame, day: dt.date) -> DataFrame:
        return diff_keyed(self.state_before(day), new, self.columns)

    def changes_for(self, rows: DataFrame, day: str | dt.date) -> DataFrame:
        """The events integrating ``rows`` as ``day`` would log, without writing anything."""
        return self._changes(self._prepare(rows), as_day(day))

    def integrate(self, rows: DataFrame, day: str | dt.date) -> IntegrationResult:
        """Integrate one day's delivered rows; returns the insert, delete and update counts.

        Rejects a day earlier than the last ingested one and any schema drift
        before writing. The day's deduplicated snapshot is persisted because
        both the log write and the latest write need it.
        """
        d = as_day(day)
        self._validate_day(d)
        new = self._prepare(rows).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            observed, counts = observed_counts(self._changes(new, d))
            self.replace_day(observed, d)
            self._replace_latest(new, d)
        finally:
            new.unpersist()
        return _result(d, counts.get)

    def backfill(self, rows: DataFrame, day: str | dt.date) -> IntegrationResult:
        """Put a day that was delivered late, or corrected since, into its place in the history.

        Its events are its differences from the day logged before it. The next logged day's
        events become its differences from the new day, so that its own table and every later
        one stay as they were. No other day is written, and doing it again leaves the same log.
        The latest table is untouched, unless no later day is logged: then this is :meth:`integrate`.
        """
        d = as_day(day)
        later = [x for x in self.days() if x > d]
        if not later:
            return self.integrate(rows, d)
        new = self._prepare(rows).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            log = self.log()
            own, counts = observed_counts(diff_keyed(self._replayed(events_before(log, d)), new, self.columns))
            following = diff_keyed(new, self._replayed(events_until(log, later[0])), self.columns)
            events = own.withColumn(DAY, F.lit(d)).unionByName(following.withColumn(DAY, F.lit(later[0])))
            self.replace_days(events, [d, later[0]])
        finally:
            new.unpersist()
        return _result(d, counts.get)

    def integrate_days(self, rows: DataFrame, days: Sequence[dt.date], every_latest: bool = False) -> list[dt.date]:
        """Integrate several days, delivered together, in one distributed pass; returns the days written.

        ``rows`` carry their ``dump_day``; one of ``days`` without rows is an empty table. Days
        before the last logged one are skipped. It and every later day are (re)built against the
        state before them, so a rerun leaves the same log. All days are diffed at once by a window
        per key over their snapshots. All events get into the log together; quiet days get an empty
        folder. The latest table is then replaced by the newest day's or, with ``every_latest``, by
        each day's in turn.
        """
        logged = self.days()
        todo = [d for d in sorted(set(days)) if not logged or d >= logged[-1]]
        if not todo:
            return []
        self._check_delivery(rows)
        initial_day = todo[0] - dt.timedelta(days=1)
        initial = self._replayed(events_before(self._log_or_empty(), todo[0])).withColumn(DUMP_DAY, F.lit(initial_day)).persist(StorageLevel.MEMORY_AND_DISK)
        delivered = self._fingerprinted(rows.where(F.col(DUMP_DAY).isin(todo)).select(DUMP_DAY, *qcols(self.columns)))
        states = deduplicate_keyed(delivered, self.keys, by=[DUMP_DAY]).persist(StorageLevel.MEMORY_AND_DISK)
        seq = [initial_day, *todo]
        calendar = self.spark.createDataFrame(
            list(zip(seq, [None, *seq[:-1]], [*seq[1:], None], strict=True)), f"{DUMP_DAY} date, previous_day date, next_day date"
        )
        narrow = [KEY_STRUCT, DUMP_DAY, HASH]
        changes = series_changes(states.select(narrow).unionByName(initial.select(narrow)), calendar, self.columns, attach=[])
        # The day whose table has the event's row. The changed rows are sent to where their day and key lie, not all rows to them.
        row_day = F.when(F.col(OPERATION) == DELETE, F.col("previous_day")).otherwise(F.col(DAY))
        changes = changes.select(KEY_STRUCT, DAY, OPERATION, row_day.alias(DUMP_DAY)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            held = [changes.join(table, [DUMP_DAY, KEY_STRUCT]).drop(DUMP_DAY) for table in ((states, initial) if logged else (states,))]
            self.replace_days(union_changes(held, [*self.columns, HASH, OPERATION, DAY]), todo)
            for d in todo if every_latest else todo[-1:]:
                self._replace_latest(states.where(F.col(DUMP_DAY) == F.lit(d)), d)
        finally:
            for table in (changes, states, initial):
                table.unpersist()
        return todo

    def integrate_deliveries(self, dumps: DataFrame, files: DataFrame, backfill_late: bool = False) -> list[dt.date]:
        """Catch up on every delivered file; returns the days written.

        Files are taken in arrival order: one received after a file of a later day is late. Of
        the others, the newest per shard and day is used, all days in one pass (see
        :meth:`integrate_days`). Late files are rejected and recorded with the reason. With
        ``backfill_late`` their days are put into their place in the history afterwards, one by
        one in order of arrival, from the newest file of each shard, late or not. The latest table
        is then written for the newest day only, otherwise after each day.
        """
        logged = self.days()
        start = logged[-1] if logged else None
        status = delivery_status(files)
        self._record_deliveries(status, start, backfill_late)
        accepted = latest_files(files, None, accepted_only=True).select(FILE_ID, DUMP_DAY)
        days = [r[0] for r in accepted.select(DUMP_DAY).distinct().collect()]
        written = self.integrate_days(dumps.join(accepted, FILE_ID), days, every_latest=not backfill_late)
        if backfill_late:
            late = status.where(F.col("status") == "rejected_late").groupBy(DUMP_DAY).agg(F.max("received_at").alias("arrived"))
            for d, _ in late.orderBy("arrived", DUMP_DAY).collect():
                newest = latest_files(files, [d]).select(FILE_ID)
                self.backfill(dumps.join(newest, FILE_ID, "left_semi"), d)
                written.append(d)
        return sorted(written)

    def integrate_parts(self, dumps: DataFrame, parts: DataFrame, part: str) -> list[dt.date]:
        """Catch up on deliveries of which each holds only some parts of the table; returns the days written.

        ``parts`` lists what was sent (see :func:`~snapdelta.sources.deliveries.parts_in_force`), and
        the column ``part``, which both tables have, names a row's part of its file. It is never
        NULL. A part that wasn't sent keeps the rows it was last sent with, so none are logged as
        deleted; one that was sent without rows loses them. The files in force must still be there.
        """
        days = [r[0] for r in parts.select(DUMP_DAY).distinct().collect()]
        rows = dumps.join(parts_in_force(parts, part), [FILE_ID, part]).drop(part)
        return self.integrate_days(rows, days)

    def _record_deliveries(self, status: DataFrame, start: dt.date | None, backfill_late: bool) -> None:
        """Add the files not seen by an earlier run; what is recorded of the others stays."""
        late = F.lit(not backfill_late) & (F.col("status") == "rejected_late")
        old = F.lit(False) if start is None else F.col(DUMP_DAY) < F.lit(start)
        reason = F.when(late, F.lit("a file of a later day was received earlier")).when(old, F.lit("day already in the log"))
        seen = status.select(FILE_ID, "shard", DUMP_DAY, "received_at", reason.alias("reason"))
        if logio.path_exists(self.spark, os.path.join(self.deliveries_path, "_SUCCESS")):
            seen = seen.join(self.spark.read.parquet(self.deliveries_path).select(FILE_ID), FILE_ID, "left_anti")
        seen.write.mode("append").parquet(self.deliveries_path)

    def rejected(self) -> DataFrame:
        """Files refused by catch-up runs, with the reason."""
        return self.spark.read.parquet(self.deliveries_path).where(F.col("reason").isNotNull())

    # -- reading history --------------------------------------------------------
    def as_of(self, day: str | dt.date) -> DataFrame:
        """The table as it stood on ``day`` (inclusive), payload only; empty before the first event."""
        return replay_keyed(events_until(self.log(), day), self.keys).select(*qcols(self.columns))

    def verify(self, dumps: DataFrame, files: DataFrame) -> DataFrame:
        """Whether the log gives back every delivered day's table, as a check before its dumps are deleted.

        One row per dump day with the numbers of missing, surplus and different rows (see
        :func:`~snapdelta.operators.proof.compare_with_log`).
        """
        newest = latest_files(files).select(FILE_ID, DUMP_DAY)
        rows = self._fingerprinted(dumps.join(newest, FILE_ID).select(DUMP_DAY, *qcols(self.columns)))
        snapshots = with_key(rows, self.keys).groupBy(DUMP_DAY, KEY_STRUCT).agg(F.min(HASH).alias(HASH))
        days = sorted(r[0] for r in newest.select(DUMP_DAY).distinct().collect())
        return compare_with_log(snapshots, self.log(), days, self.keys, self.payload, self.encoding, self.added)

    def export(self, day: str | dt.date, path: str) -> DataFrame:
        """Write the table as of ``day`` to ``path`` (outside the store), replacing it; returns it read back."""
        check_outside(self.spark, path, self.root)
        self.as_of(day).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def rebuild_latest(self) -> DataFrame:
        """Recompute the latest table from the log (fingerprints recomputed) and replace it."""
        state = self._replayed(self.log()).select(*qcols(self.columns), HASH)
        state.write.mode("overwrite").parquet(self.latest_path)
        days = self.days()
        if days:
            self._mark_latest(days[-1])
        return self.latest()

    def merge_into_latest(self, events: DataFrame) -> DataFrame:
        """Upsert one day's events into the latest table: inserts added, updates replaced, deletes removed.

        The result is written to a new folder and then swapped in.
        """
        current = with_key(self.latest(), self.keys)
        changed = with_key(events.select(*qcols(self.columns), HASH, OPERATION), self.keys)
        kept = current.join(changed.select(KEY_STRUCT), KEY_STRUCT, "left_anti").select(*qcols(self.columns), HASH)
        upserts = changed.where(F.col(OPERATION) != "DELETE").select(*qcols(self.columns), HASH)
        merged = kept.unionByName(upserts)
        staging = os.path.join(self.root, f"_latest-{uuid.uuid4().hex[:12]}")
        merged.write.parquet(staging)
        self.spark.read.parquet(staging).write.mode("overwrite").parquet(self.latest_path)
        delete_scratch(self.spark, staging)
        return self.latest()

    def compact(self, cutoff: str | dt.date) -> DataFrame:
        """Fold all events up to ``cutoff`` into one baseline day; later days stay as they are, empty ones included."""
        c = as_day(cutoff)
        new_log = compacted(self.log(), c, self.keys, self.payload, self.encoding, self.added)
        return self._replace_log(new_log, [c, *(d for d in self.days() if d > c)], f"compacted {c.isoformat()}")

    def thin(self, before: str | dt.date) -> DataFrame:
        """Keep, of the days before ``before``, only the last logged one of each week; returns the new log.

        Made from the log alone. Replaying it to a kept day gives the same table as before.
        """
        kept = weekly_days(self.days(), as_day(before))
        states = thinned_states(self.log(), kept, self.keys, self.payload, self.encoding, self.added)
        return self._replace_log(transitions(states, self.columns), list(kept.values()), f"thinned before {before}")

    def repair(self) -> DataFrame:
        """Rewrite a damaged log so that a key has at most one event a day, each a real change; returns the new log.

        Every day stays recorded, also without events.
        """
        states = repaired_states(self.log(), self.keys, self.payload, self.encoding, self.added)
        return self._replace_log(transitions(states, self.columns), self.days(), "repaired")


def _result(day: dt.date, counts: dict) -> IntegrationResult:
    return IntegrationResult(day, *(int(counts.get(c, 0)) for c in ("insertions", "deletions", "updates")))
