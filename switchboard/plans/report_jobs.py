"""Runnable reports over a folder of tables.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame. Summary-based reports start from the hourly
summary computed from the tickets and clients in the folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from switchboard.operators import activity, agents, call_log, capacity, fairness, quality, reach, reports, shifts
from switchboard.operators.summary import summarize_tickets
from switchboard.session import run_folder
from switchboard.sources.tables import read_agent_sessions, read_call_log, read_clients, read_tickets

DAILY_REPORT_AS_OF = dt.datetime(2026, 12, 31, 12, 0, 0)


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_tickets(read_tickets(spark, tables_dir), read_clients(spark, tables_dir))


# Reports over the hourly summary.


def abandonment_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.abandonment_rates(_summary(spark, tables_dir))


def answered_vs_unanswered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.answered_vs_unanswered(_summary(spark, tables_dir))


def hourly_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_distribution(_summary(spark, tables_dir))


def agent_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.agent_performance(_summary(spark, tables_dir))


def campaign_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.campaign_analysis(_summary(spark, tables_dir))


def operational_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.operational_kpis(_summary(spark, tables_dir), read_clients(spark, tables_dir))


def rollup_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rollup_averages(_summary(spark, tables_dir))


def summary_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.summary_subtotals(_summary(spark, tables_dir))


def direction_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.direction_pivot(_summary(spark, tables_dir))


def monthly_client_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_client_summary(_summary(spark, tables_dir))


def summary_null_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.summary_null_key_groups(_summary(spark, tables_dir))


def staffing_requirement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.staffing_requirement(_summary(spark, tables_dir))


# Reports over kept calls.


def peak_hour_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.peak_hour_per_day(read_tickets(spark, tables_dir))


def top_agents_by_answered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_agents_by_answered(read_tickets(spark, tables_dir))


def service_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.service_level(read_tickets(spark, tables_dir))


def queue_wait_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.queue_wait_stats(read_tickets(spark, tables_dir))


def typification_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.typification_distribution(read_tickets(spark, tables_dir))


def agent_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.agent_daily_activity(read_tickets(spark, tables_dir))


def distinct_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.distinct_callers(read_tickets(spark, tables_dir))


def approx_distinct_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_distinct_callers(read_tickets(spark, tables_dir))


def repeat_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.repeat_callers(read_tickets(spark, tables_dir))


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.weekday_hour_heatmap(read_tickets(spark, tables_dir))


def week_over_week_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.week_over_week_volume(read_tickets(spark, tables_dir))


def moving_average_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.moving_average_volume(read_tickets(spark, tables_dir))


def cumulative_monthly_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.cumulative_monthly_calls(read_tickets(spark, tables_dir))


def abandonment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.abandonment_trend(read_tickets(spark, tables_dir))


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.volume_anomalies(read_tickets(spark, tables_dir))


def handle_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.handle_time_percentiles(read_tickets(spark, tables_dir))


def top_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_callers(read_tickets(spark, tables_dir))


def qa_sample_per_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.qa_sample_per_agent(read_tickets(spark, tables_dir))


def forecast_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.forecast_hourly_volume(read_tickets(spark, tables_dir))


def caller_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.caller_sessions(read_tickets(spark, tables_dir))


def callback_responsiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.callback_responsiveness(read_tickets(spark, tables_dir))


def next_outbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.next_outbound(read_tickets(spark, tables_dir))


def queue_hour_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.queue_hour_abandonment(read_tickets(spark, tables_dir))


def queue_time_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.queue_time_abandonment(read_tickets(spark, tables_dir))


def answer_flag_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.answer_flag_disagreement(read_tickets(spark, tables_dir))


# Feed-health checks.


def orphan_client_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_client_tickets(read_tickets(spark, tables_dir), read_clients(spark, tables_dir))


def duplicate_client_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_client_ids(read_tickets(spark, tables_dir), read_clients(spark, tables_dir))


def data_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_profile(read_tickets(spark, tables_dir))


def duplicate_ticket_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_ticket_rows(read_tickets(spark, tables_dir))


def agent_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.agent_name_conflicts(read_tickets(spark, tables_dir))


def campaign_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.campaign_name_collisions(read_tickets(spark, tables_dir))


def ticket_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ticket_rule_violations(read_tickets(spark, tables_dir))


def late_ticket_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_ticket_report(read_tickets(spark, tables_dir))


def label_truncation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.label_truncation_report(read_tickets(spark, tables_dir))


# Capacity reports.


def peak_concurrent_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.peak_concurrent_calls(read_tickets(spark, tables_dir))


def caller_patience_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.caller_patience_curve(read_tickets(spark, tables_dir))


def outbound_attempt_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.outbound_attempt_yield(read_tickets(spark, tables_dir))


def agent_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.agent_occupancy(read_agent_sessions(spark, tables_dir), read_tickets(spark, tables_dir))


def agent_shrinkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.agent_shrinkage(read_agent_sessions(spark, tables_dir))


# Call-log reports.


def daily_report_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report as of the moment it runs."""
    return call_log.daily_report(read_call_log(spark, tables_dir))


def daily_report(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DAILY_REPORT_AS_OF) -> DataFrame:
    return call_log.daily_report(read_call_log(spark, tables_dir), as_of)


def call_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_log.call_log_quality(read_call_log(spark, tables_dir))


def daily_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_log.daily_status_breakdown(read_call_log(spark, tables_dir))


# Agents' logins and names, callers reached, lasting changes.


def calls_outside_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agents.calls_outside_login(read_tickets(spark, tables_dir), read_agent_sessions(spark, tables_dir))


def agent_name_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agents.agent_name_correction(read_tickets(spark, tables_dir))


def caller_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reach.caller_reach_of(spark, read_tickets(spark, tables_dir), run_folder(spark, "caller-reach"))


def abandonment_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shifts.abandonment_shifts(read_tickets(spark, tables_dir))


def fair_agent_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fairness.fair_agent_comparison(read_tickets(spark, tables_dir))
