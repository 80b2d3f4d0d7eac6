"""Jobs over the whole series of delivered daily dumps.

All of them start from the same plan: every day's snapshot built in one scan of
``address_dumps`` and the changes between consecutive dump days found with one
window per key (see :mod:`snapdelta.operators.series`). Days are those with a
delivered file, late ones included; each day is compared with the previous such
day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdelta.functions.codes import DEPARTMENT, department
from snapdelta.functions.columns import ADDRESS_KEY, ADDRESS_PAYLOAD, COMMUNE_CODE, DAY, DELETE, DUMP_DAY, INSERT, KEY_STRUCT, OPERATION, UPDATE
from snapdelta.operators.series import BACK_TO, PREVIOUS, counts_per_day, series_changes
from snapdelta.operators.snapshots import daily_states
from snapdelta.plans import sql_text as q
from snapdelta.sources import tables
from snapdelta.sources.deliveries import dump_days

# Number of communes in the most-changed report.
TOP_COMMUNES = 20


def _changes(spark: SparkSession, tables_dir: str, attach=(), with_back_to: bool = False, with_previous: bool = False):
    dumps, files = tables.dumps(spark, tables_dir), tables.manifest(spark, tables_dir)
    states = daily_states(dumps, files, keep=list(attach))
    calendar = dump_days(files)
    changes = series_changes(states, calendar, ADDRESS_PAYLOAD, with_back_to, list(attach), with_previous)
    return states, calendar, changes


def _op_counts() -> list:
    op = F.col(OPERATION)
    return [
        F.count_if(op == INSERT).alias("insertions"),
        F.count_if(op == DELETE).alias("deletions"),
        F.count_if(op == UPDATE).alias("updates"),
    ]


def consecutive_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every dump day after the first: inserts, deletes and updates against the previous dump day."""
    _, calendar, changes = _changes(spark, tables_dir)
    return counts_per_day(changes, calendar)


def department_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, deletes and updates per department and day (the old row's department for a delete)."""
    _, _, changes = _changes(spark, tables_dir, attach=[COMMUNE_CODE])
    return changes.groupBy(DAY, department(COMMUNE_CODE).alias(DEPARTMENT)).agg(*_op_counts())


def most_changed_communes(spark: SparkSession, tables_dir: str, top: int = TOP_COMMUNES) -> DataFrame:
    """The communes with the most changes over the series, ranked; ties by code with NULL first."""
    _, _, changes = _changes(spark, tables_dir, attach=[COMMUNE_CODE])
    per_commune = changes.groupBy(COMMUNE_CODE).agg(F.count("*").alias("changes"))
    ordered = per_commune.orderBy(F.desc("changes"), F.asc_nulls_first(COMMUNE_CODE)).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("changes"), F.asc_nulls_first(COMMUNE_CODE)))
    return ordered.select(rank.alias("rank"), COMMUNE_CODE, F.col("changes").cast("bigint"))


def column_change_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each payload column, how many (key, day) updates changed its value."""
    _, _, changes = _changes(spark, tables_dir, attach=ADDRESS_PAYLOAD, with_previous=True)
    updates = changes.where(F.col(OPERATION) == UPDATE)
    sums = updates.agg(
        *[F.count_if(~F.col(f"{PREVIOUS}.{c}").eqNullSafe(F.col(c))).alias(c) for c in ADDRESS_PAYLOAD]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("updates")) for c in ADDRESS_PAYLOAD])
    return sums.select(F.explode(pairs).alias("p")).select("p.column_name", "p.updates")


def reverted_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates whose new content equals the key's content on an earlier day; ``back_to`` is the latest such day."""
    _, _, changes = _changes(spark, tables_dir, with_back_to=True)
    reverted = changes.where((F.col(OPERATION) == UPDATE) & F.col(BACK_TO).isNotNull())
    return reverted.select(F.col(f"{KEY_STRUCT}.{ADDRESS_KEY[0]}").alias(ADDRESS_KEY[0]), DAY, BACK_TO)


def daily_change_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every dump day after the first: table size, number of changes and changes per address.

    A sudden rise flags a suspicious delivery (a truncated or reformatted file)
    before it is integrated.
    """
    states, calendar, changes = _changes(spark, tables_dir)
    counts = counts_per_day(changes, calendar)
    sizes = states.groupBy(F.col(DUMP_DAY).alias(DAY)).agg(F.count("*").alias("addresses"))
    changed = F.col("insertions") + F.col("deletions") + F.col("updates")
    return counts.join(sizes, DAY).select(
        DAY, "previous_day", "addresses", changed.alias("changes"), (changed / F.col("addresses")).alias("change_rate")
    )


def storage_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by full daily snapshots against rows of a change log holding the same history."""
    states, calendar, changes = _changes(spark, tables_dir)
    first = calendar.where(F.col("previous_day").isNull()).select(DUMP_DAY)
    is_first = F.col("_first").isNotNull()
    snap = states.join(first.withColumn("_first", F.lit(True)), DUMP_DAY, "left").select(
        F.lit(1).alias("full"), F.when(is_first, 1).otherwise(0).alias("change")
    )
    events = changes.select(F.lit(0).alias("full"), F.lit(1).alias("change"))
    totals = snap.unionByName(events).agg(F.sum("full").cast("bigint").alias("full_rows"), F.sum("change").cast("bigint").alias("change_rows"))
    return totals.select("full_rows", "change_rows", (F.col("change_rows") / F.col("full_rows")).alias("ratio"))


# Expected results as DuckDB SQL. They pair every day with its previous dump day
# through a full outer join per day, independently of the window used above.
_CAL = "SELECT dump_day, lag(dump_day) OVER (ORDER BY dump_day) AS previous_day FROM (SELECT DISTINCT dump_day FROM dump_files)"
_ROW = ", ".join(f"CASE WHEN n.dump_day IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in ADDRESS_PAYLOAD)
_OLDV = ", ".join(f"o.{c} AS old_{c}" for c in ADDRESS_PAYLOAD)
SERIES_CHANGES_SQL = (
    f"WITH s AS ({q.snapshot('TRUE')}), c AS ({_CAL}), "
    "old AS (SELECT c.dump_day AS day, s.* EXCLUDE (dump_day) FROM s JOIN c ON s.dump_day = c.previous_day), "
    "new AS (SELECT s.* FROM s JOIN c ON s.dump_day = c.dump_day WHERE c.previous_day IS NOT NULL), "
    "ch AS (SELECT coalesce(o.day, n.dump_day) AS day, "
    "CASE WHEN o.day IS NULL THEN 'INSERT' WHEN n.dump_day IS NULL THEN 'DELETE' "
    "WHEN o.hash_value <> n.hash_value THEN 'UPDATE' END AS operation, "
    f"{_ROW}, {_OLDV} FROM old o FULL OUTER JOIN new n ON o.day = n.dump_day AND o.cle_interop IS NOT DISTINCT FROM n.cle_interop) "
)
CONSECUTIVE_DAY_COUNTS_SQL = (
    SERIES_CHANGES_SQL
    + "SELECT c.dump_day AS day, c.previous_day, count(*) FILTER (WHERE operation = 'INSERT')::BIGINT AS insertions, "
    "count(*) FILTER (WHERE operation = 'DELETE')::BIGINT AS deletions, count(*) FILTER (WHERE operation = 'UPDATE')::BIGINT AS updates "
    "FROM c LEFT JOIN ch ON ch.day = c.dump_day WHERE c.previous_day IS NOT NULL GROUP BY c.dump_day, c.previous_day"
)
DEPARTMENT_CHURN_SQL = (
    SERIES_CHANGES_SQL
    + "SELECT day, substring(commune_insee, 1, 2) AS departement, count(*) FILTER (WHERE operation = 'INSERT')::BIGINT AS insertions, "
    "count(*) FILTER (WHERE operation = 'DELETE')::BIGINT AS deletions, count(*) FILTER (WHERE operation = 'UPDATE')::BIGINT AS updates "
    "FROM ch WHERE operation IS NOT NULL GROUP BY ALL"
)
MOST_CHANGED_COMMUNES_SQL = (
    SERIES_CHANGES_SQL
    + "SELECT row_number() OVER (ORDER BY changes DESC, commune_insee ASC NULLS FIRST)::INTEGER AS rank, commune_insee, changes FROM "
    "(SELECT commune_insee, count(*)::BIGINT AS changes FROM ch WHERE operation IS NOT NULL GROUP BY ALL) "
    "ORDER BY changes DESC, commune_insee ASC NULLS FIRST LIMIT 20"
)
COLUMN_CHANGE_FREQUENCY_SQL = (
    SERIES_CHANGES_SQL
    + "SELECT column_name, updates FROM (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE old_{c} IS DISTINCT FROM {c})::BIGINT AS {c}" for c in ADDRESS_PAYLOAD)
    + " FROM ch WHERE operation = 'UPDATE') UNPIVOT (updates FOR column_name IN ("
    + ", ".join(ADDRESS_PAYLOAD)
    + "))"
)
DAILY_CHANGE_RATE_SQL = (
    SERIES_CHANGES_SQL
    + ", n AS (SELECT dump_day, count(*)::BIGINT AS addresses FROM s GROUP BY dump_day), "
    "k AS (SELECT c.dump_day AS day, c.previous_day, count(ch.operation)::BIGINT AS changes FROM c LEFT JOIN ch ON ch.day = c.dump_day "
    "WHERE c.previous_day IS NOT NULL GROUP BY c.dump_day, c.previous_day) "
    "SELECT k.day, k.previous_day, n.addresses, k.changes, k.changes / n.addresses AS change_rate FROM k JOIN n ON n.dump_day = k.day"
)
STORAGE_SAVINGS_SQL = (
    SERIES_CHANGES_SQL
    + ", t AS (SELECT (SELECT count(*) FROM s)::BIGINT AS full_rows, "
    "((SELECT count(*) FROM s WHERE dump_day = (SELECT min(dump_day) FROM s)) "
    "+ (SELECT count(*) FROM ch WHERE operation IS NOT NULL))::BIGINT AS change_rows) "
    "SELECT full_rows, change_rows, change_rows / full_rows AS ratio FROM t"
)
REVERTED_UPDATES_SQL = (
    f"WITH s AS ({q.snapshot('TRUE')}), c AS ({_CAL}), "
    "u AS (SELECT n.cle_interop, n.dump_day AS day, c.previous_day, n.hash_value FROM s n JOIN c ON n.dump_day = c.dump_day "
    "JOIN s o ON o.dump_day = c.previous_day AND o.cle_interop IS NOT DISTINCT FROM n.cle_interop AND o.hash_value <> n.hash_value) "
    "SELECT u.cle_interop, u.day, max(e.dump_day) AS back_to FROM u JOIN s e ON e.cle_interop IS NOT DISTINCT FROM u.cle_interop "
    "AND e.hash_value = u.hash_value AND e.dump_day < u.previous_day GROUP BY u.cle_interop, u.day"
)
