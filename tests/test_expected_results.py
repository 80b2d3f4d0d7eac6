"""Every job against its expected result, stated independently as DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duck
from table_folders import data_root
from snapdelta.plans import dump_audits, dump_diffs, dump_series, integration, log_history, log_upkeep, reports

CASES = [
    (dump_diffs.inserted_addresses, dump_diffs.INSERTED_ADDRESSES_SQL),
    (dump_diffs.deleted_addresses, dump_diffs.DELETED_ADDRESSES_SQL),
    (dump_diffs.updated_addresses, dump_diffs.UPDATED_ADDRESSES_SQL),
    (dump_diffs.change_counts, dump_diffs.CHANGE_COUNTS_SQL),
    (dump_diffs.address_changes, dump_diffs.ADDRESS_CHANGES_SQL),
    (dump_diffs.changed_columns, dump_diffs.CHANGED_COLUMNS_SQL),
    (dump_diffs.text_only_changes, dump_diffs.TEXT_ONLY_CHANGES_SQL),
    (dump_diffs.postal_address_changes, dump_diffs.POSTAL_ADDRESS_CHANGES_SQL),
    (dump_diffs.tagged_changes, dump_diffs.TAGGED_CHANGES_SQL),
    (dump_diffs.separate_change_sets, dump_diffs.ADDRESS_CHANGES_SQL),
    (log_history.present_rows, log_history.PRESENT_ROWS_SQL),
    (dump_series.consecutive_day_counts, dump_series.CONSECUTIVE_DAY_COUNTS_SQL),
    (dump_series.department_churn, dump_series.DEPARTMENT_CHURN_SQL),
    (dump_series.most_changed_communes, dump_series.MOST_CHANGED_COMMUNES_SQL),
    (dump_series.column_change_frequency, dump_series.COLUMN_CHANGE_FREQUENCY_SQL),
    (dump_series.reverted_updates, dump_series.REVERTED_UPDATES_SQL),
    (dump_series.storage_savings, dump_series.STORAGE_SAVINGS_SQL),
    (dump_series.daily_change_rate, dump_series.DAILY_CHANGE_RATE_SQL),
    (log_history.counts_by_day, log_history.COUNTS_BY_DAY_SQL),
    (log_history.events_up_to, log_history.EVENTS_UP_TO_SQL),
    (log_history.latest_event_per_key, log_history.LATEST_EVENT_PER_KEY_SQL),
    (log_history.operation_breakdown, log_history.OPERATION_BREAKDOWN_SQL),
    (log_history.breakdown_series, log_history.BREAKDOWN_SERIES_SQL),
    (log_history.table_size_by_day, log_history.TABLE_SIZE_BY_DAY_SQL),
    (log_history.validity_ranges, log_history.VALIDITY_RANGES_SQL),
    (log_history.key_lifecycle, log_history.KEY_LIFECYCLE_SQL),
    (log_history.returning_keys, log_history.RETURNING_KEYS_SQL),
    (log_history.integrity_issues, log_history.INTEGRITY_ISSUES_SQL),
    (log_history.net_changes_between, log_history.NET_CHANGES_BETWEEN_SQL),
    (log_history.table_as_of, log_history.TABLE_AS_OF_SQL),
    (log_history.export_as_of, log_history.EXPORT_AS_OF_SQL),
    (log_history.compact_log, log_history.COMPACT_LOG_SQL),
    (log_history.deduplicate_log, log_history.DEDUPLICATE_LOG_SQL),
    (integration.integrate_day, integration.INTEGRATE_DAY_SQL),
    (integration.integrate_day_legacy_digest, integration.INTEGRATE_DAY_LEGACY_DIGEST_SQL),
    (integration.first_load, integration.FIRST_LOAD_SQL),
    (integration.rerun_redelivered_day, integration.RERUN_REDELIVERED_DAY_SQL),
    (integration.integrate_all_deliveries, integration.INTEGRATE_ALL_DELIVERIES_SQL),
    (integration.backfill_late_deliveries, integration.BACKFILL_LATE_DELIVERIES_SQL),
    (log_upkeep.repair_log, log_upkeep.REPAIR_LOG_SQL),
    (log_upkeep.thin_log, log_upkeep.THIN_LOG_SQL),
    (log_upkeep.compact_between_days, log_upkeep.COMPACT_BETWEEN_DAYS_SQL),
    (integration.delivery_report, integration.DELIVERY_REPORT_SQL),
    (integration.merge_day_into_latest, integration.MERGE_DAY_INTO_LATEST_SQL),
    (integration.rebuild_latest, integration.REBUILD_LATEST_SQL),
    (integration.replace_latest, integration.REPLACE_LATEST_SQL),
    (integration.stale_digest_effect, integration.STALE_DIGEST_EFFECT_SQL),
    (reports.with_department, reports.WITH_DEPARTMENT_SQL),
    (reports.department_stats, reports.DEPARTMENT_STATS_SQL),
    (reports.overseas_department_stats, reports.OVERSEAS_DEPARTMENT_STATS_SQL),
    (reports.department_summary, reports.DEPARTMENT_SUMMARY_SQL),
    (reports.formatted_summary, reports.FORMATTED_SUMMARY_SQL),
    (reports.top_departments, reports.TOP_DEPARTMENTS_SQL),
    (reports.sorted_departments, reports.SORTED_DEPARTMENTS_SQL),
    (reports.distinct_communes, reports.DISTINCT_COMMUNES_SQL),
    (reports.latest_report, reports.LATEST_REPORT_SQL),
    (reports.report_as_of, reports.REPORT_AS_OF_SQL),
    (reports.department_stats_as_of, reports.DEPARTMENT_STATS_AS_OF_SQL),
    (reports.stage_row_counts, reports.STAGE_ROW_COUNTS_SQL),
    (dump_audits.fingerprinted_rows, dump_audits.FINGERPRINTED_ROWS_SQL),
    (dump_audits.legacy_fingerprinted_rows, dump_audits.LEGACY_FINGERPRINTED_ROWS_SQL),
    (dump_audits.deduplicated_files, dump_audits.DEDUPLICATED_FILES_SQL),
    (dump_audits.fingerprints_where_absent, dump_audits.FINGERPRINTS_WHERE_ABSENT_SQL),
    (dump_audits.duplicate_keys, dump_audits.DUPLICATE_KEYS_SQL),
    (dump_audits.file_quality, dump_audits.FILE_QUALITY_SQL),
    (dump_audits.quarantine_null_keys, dump_audits.QUARANTINE_NULL_KEYS_SQL),
    (dump_audits.commune_name_variants, dump_audits.COMMUNE_NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, folder, job, sql):
    tables_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (dump_diffs.address_changes, dump_diffs.ADDRESS_CHANGES_SQL),
        (dump_series.consecutive_day_counts, dump_series.CONSECUTIVE_DAY_COUNTS_SQL),
        (integration.integrate_day, integration.INTEGRATE_DAY_SQL),
        (integration.integrate_all_deliveries, integration.INTEGRATE_ALL_DELIVERIES_SQL),
        (reports.latest_report, reports.LATEST_REPORT_SQL),
        (reports.report_as_of, reports.REPORT_AS_OF_SQL),
        (log_history.table_size_by_day, log_history.TABLE_SIZE_BY_DAY_SQL),
    ],
    ids=lambda c: getattr(c, "__name__", "sql"),
)
def test_headline_jobs_at_larger_scale(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sf_mid), sql)
