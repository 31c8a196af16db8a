"""Every query with a reference statement gives the same rows as DuckDB.

Runs on the smallest table set and on the copy with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from switchboard.operators import activity, agents, call_log, quality, reports
from switchboard.operators.base import BASE_MASTER_SQL
from switchboard.operators.summary import HOURLY_SUMMARY_SQL
from switchboard.plans import operator_jobs, report_jobs, summary_jobs
from tests.support import assert_same_rows, duck_connection

CASES = {
    "full_load": (summary_jobs.hourly_summary_rows, HOURLY_SUMMARY_SQL),
    "base_master": (summary_jobs.base_master_rows, BASE_MASTER_SQL),
    "daily_report": (report_jobs.daily_report, call_log.DAILY_REPORT_SQL),
    "abandonment_rates": (report_jobs.abandonment_rates, reports.ABANDONMENT_RATES_SQL),
    "answered_vs_unanswered": (report_jobs.answered_vs_unanswered, reports.ANSWERED_VS_UNANSWERED_SQL),
    "hourly_distribution": (report_jobs.hourly_distribution, reports.HOURLY_DISTRIBUTION_SQL),
    "agent_performance": (report_jobs.agent_performance, reports.AGENT_PERFORMANCE_SQL),
    "campaign_analysis": (report_jobs.campaign_analysis, reports.CAMPAIGN_ANALYSIS_SQL),
    "operational_kpis": (report_jobs.operational_kpis, reports.OPERATIONAL_KPIS_SQL),
    "rollup_averages": (report_jobs.rollup_averages, reports.ROLLUP_AVERAGES_SQL),
    "summary_subtotals": (report_jobs.summary_subtotals, reports.SUMMARY_SUBTOTALS_SQL),
    "direction_pivot": (report_jobs.direction_pivot, reports.DIRECTION_PIVOT_SQL),
    "monthly_client_summary": (report_jobs.monthly_client_summary, reports.MONTHLY_CLIENT_SUMMARY_SQL),
    "summary_null_key_groups": (report_jobs.summary_null_key_groups, reports.SUMMARY_NULL_KEY_GROUPS_SQL),
    "peak_hour_per_day": (report_jobs.peak_hour_per_day, activity.PEAK_HOUR_PER_DAY_SQL),
    "top_agents_by_answered": (report_jobs.top_agents_by_answered, activity.TOP_AGENTS_BY_ANSWERED_SQL),
    "service_level": (report_jobs.service_level, activity.SERVICE_LEVEL_SQL),
    "queue_wait_stats": (report_jobs.queue_wait_stats, activity.QUEUE_WAIT_STATS_SQL),
    "typification_distribution": (report_jobs.typification_distribution, activity.TYPIFICATION_DISTRIBUTION_SQL),
    "agent_daily_activity": (report_jobs.agent_daily_activity, activity.AGENT_DAILY_ACTIVITY_SQL),
    "distinct_callers": (report_jobs.distinct_callers, activity.DISTINCT_CALLERS_SQL),
    "repeat_callers": (report_jobs.repeat_callers, activity.REPEAT_CALLERS_SQL),
    "weekday_hour_heatmap": (report_jobs.weekday_hour_heatmap, activity.WEEKDAY_HOUR_HEATMAP_SQL),
    "week_over_week_volume": (report_jobs.week_over_week_volume, activity.WEEK_OVER_WEEK_VOLUME_SQL),
    "moving_average_volume": (report_jobs.moving_average_volume, activity.MOVING_AVERAGE_VOLUME_SQL),
    "cumulative_monthly_calls": (report_jobs.cumulative_monthly_calls, activity.CUMULATIVE_MONTHLY_CALLS_SQL),
    "abandonment_trend": (report_jobs.abandonment_trend, activity.ABANDONMENT_TREND_SQL),
    "volume_anomalies": (report_jobs.volume_anomalies, activity.VOLUME_ANOMALIES_SQL),
    "top_callers": (report_jobs.top_callers, activity.TOP_CALLERS_SQL),
    "caller_sessions": (report_jobs.caller_sessions, activity.CALLER_SESSIONS_SQL),
    "next_outbound": (report_jobs.next_outbound, activity.CALLBACK_EXACT_SQL),
    "calls_outside_login": (report_jobs.calls_outside_login, agents.CALLS_OUTSIDE_LOGIN_SQL),
    "agent_name_correction": (report_jobs.agent_name_correction, agents.AGENT_NAME_CORRECTION_SQL),
    "queue_hour_abandonment": (report_jobs.queue_hour_abandonment, activity.QUEUE_HOUR_ABANDONMENT_SQL),
    "forecast_hourly_volume": (report_jobs.forecast_hourly_volume, activity.FORECAST_HOURLY_VOLUME_SQL),
    "queue_time_abandonment": (report_jobs.queue_time_abandonment, activity.QUEUE_TIME_ABANDONMENT_SQL),
    "answer_flag_disagreement": (report_jobs.answer_flag_disagreement, activity.ANSWER_FLAG_DISAGREEMENT_SQL),
    "orphan_client_tickets": (report_jobs.orphan_client_tickets, quality.ORPHAN_CLIENT_TICKETS_SQL),
    "duplicate_client_ids": (report_jobs.duplicate_client_ids, quality.DUPLICATE_CLIENT_IDS_SQL),
    "data_quality_profile": (report_jobs.data_quality_profile, quality.DATA_QUALITY_PROFILE_SQL),
    "duplicate_ticket_rows": (report_jobs.duplicate_ticket_rows, quality.DUPLICATE_TICKET_ROWS_SQL),
    "agent_name_conflicts": (report_jobs.agent_name_conflicts, quality.AGENT_NAME_CONFLICTS_SQL),
    "campaign_name_collisions": (report_jobs.campaign_name_collisions, quality.CAMPAIGN_NAME_COLLISIONS_SQL),
    "ticket_rule_violations": (report_jobs.ticket_rule_violations, quality.TICKET_RULE_VIOLATIONS_SQL),
    "late_ticket_report": (report_jobs.late_ticket_report, quality.LATE_TICKET_REPORT_SQL),
    "label_truncation_report": (report_jobs.label_truncation_report, quality.LABEL_TRUNCATION_REPORT_SQL),
    "call_log_quality": (report_jobs.call_log_quality, call_log.CALL_LOG_QUALITY_SQL),
    "daily_status_breakdown": (report_jobs.daily_status_breakdown, call_log.DAILY_STATUS_BREAKDOWN_SQL),
    "ticket_flags": (operator_jobs.ticket_flags, operator_jobs.TICKET_FLAGS_SQL),
    "kept_tickets": (operator_jobs.kept_tickets, operator_jobs.KEPT_TICKETS_SQL),
    "enriched_tickets": (operator_jobs.enriched_tickets, operator_jobs.ENRICHED_TICKETS_SQL),
    "lookback_tickets": (operator_jobs.lookback_tickets, operator_jobs.LOOKBACK_TICKETS_SQL),
    "lookback_call_log": (operator_jobs.lookback_call_log, operator_jobs.LOOKBACK_CALL_LOG_SQL),
    "ticket_measures": (operator_jobs.ticket_measures, operator_jobs.TICKET_MEASURES_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder).collect()
    con = duck_connection(folder)
    expected = con.execute(sql).fetchall()
    assert_same_rows(got, expected, f"{name} on {os.path.basename(folder)}")
