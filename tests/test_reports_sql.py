"""Table reports against their expected-result SQL, on the regular and the odd tables."""

import pytest

from landfall.plans import reports
from landfall.plans import sql

from tests.compare import assert_same

CASES = [
    ("invalid_row_report", sql.INVALID_ROWS),
    ("duplicate_delivery_report", sql.DUPLICATE_DELIVERIES),
    ("hourly_message_volume", sql.HOURLY_MESSAGE_VOLUME),
    ("user_daily_summary", sql.USER_DAILY_SUMMARY),
    ("top_users_per_day", sql.TOP_USERS_PER_DAY),
    ("new_users_per_day", sql.NEW_USERS_PER_DAY),
    ("late_row_report", sql.LATE_ROWS),
    ("parse_event_timestamps", sql.EVENT_TIMESTAMPS),
    ("dedup_latest_per_key", sql.LATEST_COMMENT_PER_ID),
    ("merge_upsert_comments", sql.MERGED_COMMENTS),
    ("target_key_uniqueness_check", sql.REPEATED_TARGET_KEYS),
    ("rerun_audit", sql.RERUN_AUDIT),
    ("comment_version_history", sql.COMMENT_VERSIONS),
    ("path_date_mismatch_report", sql.PATH_DATE_MISMATCH),
    ("match_files_by_format", sql.MATCHED_FILES),
    ("assign_arrival_interval", sql.ARRIVAL_INTERVALS),
    ("empty_file_report", sql.EMPTY_FILES),
    ("interval_volume_by_source", sql.INTERVAL_VOLUME),
    ("file_validity_summary", sql.FILE_VALIDITY),
    ("freshness_by_source", sql.FRESHNESS),
    ("event_arrival_day_matrix", sql.EVENT_ARRIVAL_DAYS),
    ("sliding_hour_message_counts", sql.SLIDING_HOUR_COUNTS),
    ("arrival_lag_percentiles", sql.ARRIVAL_LAG_PERCENTILES),
    ("list_interval_files", sql.INTERVAL_FILES_SG_CHAT),
    ("prefix_overlap_report", sql.PREFIX_OVERLAP),
    ("header_mismatch_report", sql.HEADER_MISMATCH),
    ("skip_empty_runs", sql.SKIPPED_RUNS),
    ("missed_interval_files", sql.MISSED_INTERVAL_FILES),
    ("batch_footprint_report", sql.BATCH_FOOTPRINT_SG_CHAT),
    ("run_schedule_coverage", sql.SCHEDULE_COVERAGE),
    ("check_required_fields", sql.REQUIRED_FIELD_NULLS),
    ("user_activity_across_sources", sql.USER_ACTIVITY),
    ("user_message_sessions", sql.USER_SESSIONS),
    ("user_retention_by_first_day", sql.USER_RETENTION),
    ("interval_validity_timeline", sql.INTERVAL_VALIDITY),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, name, query):
    tables_dir = request.getfixturevalue(which)
    assert_same(getattr(reports, name)(spark, tables_dir), tables_dir, query)
