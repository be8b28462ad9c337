"""Every report with reference SQL returns exactly the rows the SQL states."""

import pytest

from funnelstar import reports

from .sqlcheck import connect, differences

NAMES = sorted(reports.reference_sql())


@pytest.fixture(scope="module")
def duck(small_tables):
    return connect(small_tables)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, small_tables, duck, name):
    df = getattr(reports, name)(spark, small_tables)
    only_sql, only_spark, n_sql, n_spark = differences(df, duck, reports.reference_sql()[name])
    assert not only_sql and not only_spark, (name, n_sql, n_spark, only_sql, only_spark)


ODD_NAMES = ["silver_stage", "silver_quarantine", "quarantine_reasons", "dim_rep", "dim_lead_source", "board_kpis",
             "board_column_totals", "domain_checks", "operational_summary", "current_stage_from_events",
             "stage_event_merge", "apply_board_actions", "board_action_events", "quote_response_stats",
             "silver_clean", "insert_if_absent", "current_stage_stream", "daily_stage_entries_stream",
             "live_refresh_stream", "stage_event_dedup_stream", "stall_alerts_stream"]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_report_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    df = getattr(reports, name)(spark, odd)
    only_sql, only_spark, n_sql, n_spark = differences(df, connect(odd), reports.reference_sql()[name])
    assert not only_sql and not only_spark, (name, n_sql, n_spark, only_sql, only_spark)
