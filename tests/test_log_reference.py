"""Log queries against their DuckDB reference SQL at sf0.01."""

import pytest

from strata.plans import logs
from strata.plans import logs_sql as S

from oracle_util import assert_same

CASES = [
    (logs.log_nonempty_lines, S.LOG_NONEMPTY_LINES),
    (logs.log_parse_strict, S.LOG_PARSE_STRICT),
    (logs.log_line_count, S.LOG_LINE_COUNT),
    (logs.log_level_counts, S.LOG_LEVEL_COUNTS),
    (logs.log_stage_counts, S.LOG_STAGE_COUNTS),
    (logs.log_stage_repo_row_count, S.LOG_STAGE_REPO_ROW_COUNT),
    (logs.log_http_requests, S.LOG_HTTP_REQUESTS),
    (logs.log_repo_mentions, S.LOG_REPO_MENTIONS),
    (logs.client_request_counts, S.CLIENT_REQUEST_COUNTS),
    (logs.client_failure_rates, S.CLIENT_FAILURE_RATES),
    (logs.log_hourly_activity, S.LOG_HOURLY_ACTIVITY),
    (logs.repo_activity_counts, S.REPO_ACTIVITY_COUNTS),
    (logs.client_distinct_repos, S.CLIENT_DISTINCT_REPOS),
    (logs.top_client_http, S.TOP_CLIENT_HTTP),
    (logs.top_client_failed, S.TOP_CLIENT_FAILED),
    (logs.top_repo, S.TOP_REPO),
    (logs.log_quarantine_report, S.LOG_QUARANTINE_REPORT),
    (logs.failed_status_counts, S.FAILED_STATUS_COUNTS),
    (logs.daily_client_activity, S.DAILY_CLIENT_ACTIVITY),
    (logs.repo_daily_activity, S.REPO_DAILY_ACTIVITY),
    (logs.late_line_report, S.LATE_LINE_REPORT),
    (logs.api_quota_low_points, S.API_QUOTA_LOW_POINTS),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_log_query_matches_reference(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_log_query_matches_reference_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), odd, sql)
