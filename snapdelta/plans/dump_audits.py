"""Jobs auditing delivered dumps before integration, and fingerprinting them.

They read ``address_dumps`` (every delivered line, tagged with its file) and,
where needed, the manifest ``dump_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.functions.columns import ADDRESS_KEY, ADDRESS_PAYLOAD, COMMUNE_CODE, FILE_ID, HASH, RESERVED
from snapdelta.functions.fingerprint import CONCAT, STRICT, ensure_fingerprint, with_fingerprint
from snapdelta.operators import quality
from snapdelta.operators.snapshots import file_snapshots
from snapdelta.plans import sql_text as q
from snapdelta.plans.store import check_reserved, check_schema
from snapdelta.sources import tables
from snapdelta.sources.workspace import scratch

_KEY = ADDRESS_KEY[0]


def _dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.dumps(spark, tables_dir).select(FILE_ID, *ADDRESS_PAYLOAD)


def fingerprinted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row with its strict fingerprint, repeats kept."""
    return with_fingerprint(_dumps(spark, tables_dir), ADDRESS_PAYLOAD, STRICT)


def legacy_fingerprinted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row with the legacy ``'||'`` digest, byte-identical to older stores."""
    return with_fingerprint(_dumps(spark, tables_dir), ADDRESS_PAYLOAD, CONCAT)


def deduplicated_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file and key: the row with the smallest fingerprint."""
    return file_snapshots(_dumps(spark, tables_dir)).select(FILE_ID, *ADDRESS_PAYLOAD, HASH)


def fingerprints_where_absent(spark: SparkSession, tables_dir: str, rehash: bool = False) -> DataFrame:
    """Both tables with a fingerprint: the log keeps its stored digests, the dumps get computed ones."""
    log = tables.change_log(spark, tables_dir).select(*ADDRESS_PAYLOAD, HASH)
    dumps = tables.dumps(spark, tables_dir).select(*ADDRESS_PAYLOAD)
    parts = []
    for name, df in (("change_log", log), ("address_dumps", dumps)):
        parts.append(ensure_fingerprint(df, ADDRESS_PAYLOAD, STRICT, rehash).select(F.lit(name).alias("table_name"), *ADDRESS_PAYLOAD, HASH))
    return parts[0].unionByName(parts[1])


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered more than once in one file, and how many distinct lines they have."""
    return quality.duplicate_keys(_dumps(spark, tables_dir), _KEY, ADDRESS_PAYLOAD).select(FILE_ID, _KEY, "rows", "distinct_payloads")


def file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, the defects it carries."""
    return quality.file_quality(_dumps(spark, tables_dir), tables.manifest(spark, tables_dir), _KEY, ADDRESS_PAYLOAD)


def quarantine_null_keys(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the rows without a key, with their file, to their own folder; returns them read back."""
    rows = _dumps(spark, tables_dir).where(F.col(_KEY).isNull())
    path = target or scratch(spark, "quarantine")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def commune_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commune codes delivered under more than one spelling of their name."""
    return quality.name_variants(_dumps(spark, tables_dir), COMMUNE_CODE, "commune_nom")


def _accepted_files(dumps: DataFrame, payload_count: int) -> DataFrame:
    return dumps.groupBy(FILE_ID).agg(F.count("*").alias("rows")).select(
        FILE_ID, F.col("rows").cast("bigint"), F.lit(payload_count).alias("payload_columns"), F.lit("accepted").alias("status")
    )


def delivery_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check delivered files against the store's payload before anything is written.

    Columns are matched by name: a reordered delivery passes, an added or a
    removed column raises :class:`~snapdelta.plans.store.SchemaDriftError`.
    The store's payload is the payload of the stored change log. Returns the
    accepted files with their row counts.
    """
    dumps = tables.dumps(spark, tables_dir)
    delivered = [c for c in dumps.columns if c != FILE_ID]
    expected = [c for c in tables.change_log(spark, tables_dir).columns if c not in RESERVED]
    check_schema(expected, delivered)
    return _accepted_files(dumps, len(delivered))


def reserved_name_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refuse deliveries with payload columns named ``day``, ``operation`` or ``hash_value``.

    Other unusual names (``row_num``, ``a.b``) are accepted and kept as they
    are. Returns the accepted files with their row counts.
    """
    dumps = tables.dumps(spark, tables_dir)
    delivered = [c for c in dumps.columns if c != FILE_ID]
    check_reserved(delivered)
    return _accepted_files(dumps, len(delivered))


# Expected results as DuckDB SQL.
FINGERPRINTED_ROWS_SQL = f"SELECT file_id, {q.PAYLOAD}, {q.STRICT_FP} AS hash_value FROM address_dumps"
LEGACY_FINGERPRINTED_ROWS_SQL = f"SELECT file_id, {q.PAYLOAD}, {q.CONCAT_FP} AS hash_value FROM address_dumps"
DEDUPLICATED_FILES_SQL = (
    f"SELECT file_id, {q.PAYLOAD}, {q.STRICT_FP} AS hash_value FROM address_dumps "
    f"QUALIFY row_number() OVER (PARTITION BY file_id, cle_interop ORDER BY hash_value, {q.PAYLOAD_ORDER}) = 1"
)
FINGERPRINTS_WHERE_ABSENT_SQL = (
    f"SELECT 'change_log' AS table_name, {q.PAYLOAD}, hash_value FROM change_log UNION ALL "
    f"SELECT 'address_dumps', {q.PAYLOAD}, {q.STRICT_FP} FROM address_dumps"
)
DUPLICATE_KEYS_SQL = (
    f"SELECT file_id, cle_interop, count(*)::BIGINT AS rows, count(DISTINCT ({q.PAYLOAD}))::BIGINT AS distinct_payloads "
    "FROM address_dumps GROUP BY file_id, cle_interop HAVING count(*) > 1"
)
_EMPTY = " + ".join(f"({c} IS NOT DISTINCT FROM '')::INT" for c in ADDRESS_PAYLOAD)
_BLANK = " + ".join(f"coalesce(regexp_full_match({c}, ' +'), false)::INT" for c in ADDRESS_PAYLOAD)
FILE_QUALITY_SQL = (
    "WITH k AS (SELECT file_id, cle_interop, count(DISTINCT (" + q.PAYLOAD + ")) AS d FROM address_dumps GROUP BY ALL), "
    "a AS (SELECT file_id, count(*) AS rows, count(DISTINCT cle_interop) AS distinct_keys, "
    "count(*) FILTER (WHERE cle_interop IS NULL) AS null_key_rows, "
    f"count(*) - count(DISTINCT (file_id, {q.PAYLOAD})) AS repeated_rows, "
    f"sum({_EMPTY}) AS empty_values, sum({_BLANK}) AS blank_values FROM address_dumps GROUP BY file_id), "
    "c AS (SELECT file_id, count(*) FILTER (WHERE d > 1) AS conflicting_keys FROM k GROUP BY file_id) "
    "SELECT f.file_id, coalesce(rows, 0)::BIGINT AS rows, coalesce(distinct_keys, 0)::BIGINT AS distinct_keys, "
    "coalesce(null_key_rows, 0)::BIGINT AS null_key_rows, coalesce(repeated_rows, 0)::BIGINT AS repeated_rows, "
    "coalesce(conflicting_keys, 0)::BIGINT AS conflicting_keys, coalesce(empty_values, 0)::BIGINT AS empty_values, "
    "coalesce(blank_values, 0)::BIGINT AS blank_values FROM dump_files f LEFT JOIN a USING (file_id) LEFT JOIN c USING (file_id)"
)
QUARANTINE_NULL_KEYS_SQL = f"SELECT file_id, {q.PAYLOAD} FROM address_dumps WHERE cle_interop IS NULL"
COMMUNE_NAME_VARIANTS_SQL = (
    "SELECT commune_insee, list_sort(list(DISTINCT commune_nom)) AS names, count(DISTINCT nfc_normalize(commune_nom))::BIGINT AS nfc_names "
    "FROM address_dumps WHERE commune_insee IS NOT NULL AND commune_nom IS NOT NULL GROUP BY commune_insee "
    "HAVING count(DISTINCT commune_nom) > 1"
)
