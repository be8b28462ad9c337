"""The gold star of a few made-up leads, held against rows worked out by hand."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from funnelstar import reports
from funnelstar.plans import analyses, jobs, marts, star
from funnelstar.sources.warehouse import Warehouse

D = dt.date
T = dt.datetime
CLEAN = ("LeadId string, CustomerName string, RepName string, LeadSourceName string, ProjectType string, Stage string,"
         " EstimatedValue int, CreatedDate date, ConsultDate date, WonDate date, LastUpdated date")


@pytest.fixture(scope="module")
def gold(spark):
    clean = spark.createDataFrame([
        ("L-1", "Ada Moss", "Ivo", "Ads", "Closet", "won", 900, D(2026, 1, 1), D(2026, 1, 5), D(2026, 1, 20), D(2026, 1, 21)),
        ("L-2", "Bo Lind", "Ivo", "Fair", None, "lost", None, D(2026, 2, 1), None, None, D(2026, 2, 11)),
        ("L-3", "Cy Roe", "Unknown", "Ads", "Pantry", "new", 50, D(2026, 12, 30), None, None, D(2026, 12, 30)),
    ], CLEAN)
    clean = clean.withColumn("EstimatedValue", F.col("EstimatedValue").cast("decimal(12,2)"))
    reps = spark.createDataFrame([("r1", "Ivo", "austin")], "id string, name string, showroom string")
    sources = spark.createDataFrame([("s1", "Ads", "web")], "id string, name string, channel string")
    leads = spark.createDataFrame([
        ("a", "Di Fox", None, "quote", T(2026, 6, 1, 9), T(2026, 6, 8, 9), "r1", "s9"),
    ], "id string, customerName string, projectType string, stage string, createdAt timestamp, updatedAt timestamp,"
       " rep_id string, leadSource_id string").withColumn("estimatedValue", F.lit(70).cast("decimal(18,2)"))
    events = spark.createDataFrame([
        ("e1", "a", "new", T(2026, 6, 1, 9), T(2026, 6, 1, 10)), ("e2", "a", "quote", T(2026, 6, 8, 9), T(2026, 6, 8, 10)),
        ("e2", "a", "quote", T(2026, 6, 8, 9), T(2026, 6, 9, 10)), ("e3", "nobody", "new", T(2026, 6, 8), T(2026, 6, 8)),
    ], "id string, lead_id string, stage string, enteredAt timestamp, mirroredAt timestamp")
    return star.build_star(spark, clean, reps, sources, leads, events, D(2027, 1, 1))


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_lead_fact(gold):
    keys = {r.RepName: r.RepKey for r in gold.dim_rep.collect()}
    got = rows(gold.fact_lead, "LeadKey", "LeadBK", "RepKey", "CurrentStageKey", "CreatedDateKey", "WonDateKey",
               "IsWon", "IsLost", "IsOpen", "IsStalled")
    assert got == [
        (1, "hist:L-1", keys["Ivo"], 4, 20260101, 20260120, 1, 0, 0, 0),
        (2, "hist:L-2", keys["Ivo"], 5, 20260201, None, 0, 1, 0, 0),
        (3, "hist:L-3", 0, 1, 20261230, None, 0, 0, 1, 0),
        (4, "live:a", keys["Ivo"], 3, 20260601, None, 0, 0, 1, 1),
    ]


def test_event_fact(gold):
    quoted = 20260105 + star.QUOTE_AFTER_CONSULT_DAYS
    asked = D(2026, 2, 1) + dt.timedelta(days=star.QUOTE_AFTER_CREATED_DAYS)
    to_win = (D(2026, 1, 20) - D(2026, 1, 5)).days - star.QUOTE_AFTER_CONSULT_DAYS
    assert rows(gold.fact_stage_event, "StageEventKey", "LeadKey", "StageKey", "EnteredDateKey", F.coalesce("DurationDays", F.lit(-1))) == [
        (1, 1, 1, 20260101, 4), (2, 1, 2, 20260105, star.QUOTE_AFTER_CONSULT_DAYS), (3, 1, 3, quoted, to_win), (4, 1, 4, 20260120, -1),
        (5, 2, 1, 20260201, star.QUOTE_AFTER_CREATED_DAYS), (6, 2, 3, int(asked.strftime("%Y%m%d")), (D(2026, 2, 11) - asked).days),
        (7, 2, 5, 20260211, -1), (8, 3, 1, 20261230, -1), (9, 4, 1, 20260601, 7), (10, 4, 3, 20260608, -1),
    ]


def test_history_events_are_keyed_without_sorting_events(spark, monkeypatch):
    monkeypatch.setattr(star, "LEADS_PER_BLOCK", 2)  # so that keys go on from block to block
    leads = spark.createDataFrame(
        [(k, 1, 1, "won", D(2026, 1, 1), D(2026, 1, 3), D(2026, 2, 1), None) if k % 2 else (k, 2, 1, "new", D(2026, 1, 5), None, None, None)
         for k in (5, 2, 4, 1, 3)],
        "LeadKey int, RepKey int, LeadSourceKey int, _stage string, _created date, _consult date, _won date, _last_updated date")
    events = star.history_events(leads)
    assert "rangepartitioning" not in events._jdf.queryExecution().executedPlan().toString()
    won = [(1, 2), (2, star.QUOTE_AFTER_CONSULT_DAYS), (3, 29 - star.QUOTE_AFTER_CONSULT_DAYS), (4, -1)]
    expected = [(lead, *e) for lead in range(1, 6) for e in (won if lead % 2 else [(1, -1)])]
    got = rows(events, "StageEventKey", "LeadKey", "StageKey", F.coalesce("DurationDays", F.lit(-1)))
    assert got == [(key, *e) for key, e in enumerate(expected, start=1)]


def test_stored_gold_gives_the_lead_mart_without_its_events(spark, gold, tmp_path):
    def build():
        raise AssertionError("the event fact was read")

    stored = jobs.put_star(Warehouse(str(tmp_path)).draft(spark), gold)
    mart = marts.metric_lead(replace(stored, build_events=build), D(2027, 1, 1))
    assert rows(mart, "customerName", "reachedMask") == [("Ada Moss", 2 + 4 + 8 + 16), ("Bo Lind", 2 + 8 + 32), ("Cy Roe", 2)]


def test_lead_mart_and_kpis(gold):
    got = rows(marts.metric_lead(gold, D(2027, 1, 1)), "customerName", "repName", "stageName", "reachedMask", "estimatedValue", "daysIdle")
    assert [(*r[:4], float(r[4]), r[5]) for r in got] == [
        ("Ada Moss", "Ivo", "Won", 2 + 4 + 8 + 16, 900.0, 346), ("Bo Lind", "Ivo", "Lost", 2 + 8 + 32, 0.0, 324),
        ("Cy Roe", "Unknown", "New", 2, 50.0, 2),
    ]
    kpi = marts.mart_kpi(gold).first()
    assert (kpi.totalLeads, kpi.wonLeads, kpi.lostLeads, kpi.openLeads, kpi.winRate, kpi.pipelineValue, kpi.wonValue,
            kpi.stalledLeads) == (4, 1, 1, 2, 0.5, 120.0, 900.0, 1)


@pytest.mark.parametrize("report", ["dashboard_kpis", "measure_by_rep", "mart_kpi"])
def test_lead_reports_build_no_events(spark, small_tables, monkeypatch, report):
    def build(*_):
        raise AssertionError("the event fact was built")

    monkeypatch.setattr(star, "key_events", build)
    monkeypatch.setattr(star, "live_events", build)
    assert getattr(reports, report)(spark, small_tables).count() > 0


def test_cohorts_count_each_stage_once(gold):
    got = rows(analyses.cohort_conversion(gold), "CohortMonth", "FromStage", "entered", "converted")
    assert got == [
        ("2026-01", "Consult", 1, 1), ("2026-01", "New", 1, 1), ("2026-01", "Quote", 1, 1),
        ("2026-02", "Consult", 0, 0), ("2026-02", "New", 1, 0), ("2026-02", "Quote", 1, 0),
        ("2026-06", "Consult", 0, 0), ("2026-06", "New", 1, 0), ("2026-06", "Quote", 1, 0),
        ("2026-12", "Consult", 0, 0), ("2026-12", "New", 1, 0), ("2026-12", "Quote", 0, 0),
    ]


def test_leaderboard_of_a_quarter(gold):
    got = rows(analyses.rep_leaderboard(gold), "period", "RepName", "place", "wonValue", "winRate", "wonLeads", "lostLeads")
    assert got == [("2026-Q1", "Ivo", 1, 900, 0.5, 1, 1)]


def test_pipeline_as_it_stood(gold):
    table = analyses.pipeline_month_end(gold, D(2027, 1, 1))
    assert table.count() == 48 * 5
    held = table.where("Leads > 0")
    assert rows(held.where("MonthEnd = '2026-01-31'"), "StageName", "Leads", "Value") == [("Won", 1, 900)]
    assert rows(held.where("MonthEnd = '2026-12-31'"), "StageName", "Leads", "Value") == [
        ("New", 1, 50), ("Quote", 2, 70), ("Won", 1, 900)]


def test_measures_of_both_facts_by_month_and_stage(gold):
    got = {(r.YearMonth, r.StageName): tuple(r)[2:] for r in analyses.stage_month_measures(gold).collect()}
    assert got["2026-06", "Quote"] == (1, 1, 70.0, None, 1, None)
    assert got["2026-01", "New"] == (None, None, None, None, 1, 4.0)
    assert got["2026-01", "Won"] == (1, None, None, 1, 1, None)


def test_trust_report_finds_each_fault(spark, gold):
    mirrored = spark.createDataFrame([("e1", "a"), ("e2", "a"), ("e2", "a"), ("e3", "nobody"), ("e4", None)],
                                     "id string, lead_id string").withColumn("mirroredAt", F.lit(T(2026, 6, 1)))
    known = spark.createDataFrame([("a",), ("a",)], "id string")
    got = {r.checkName: (r.checked, r.failed) for r in analyses.trust_report(gold, mirrored, known, D(2027, 1, 1)).collect()}
    assert got == {
        "repeated_lead": (4, 0), "unknown_rep": (4, 1), "unknown_source": (4, 1), "created_off_calendar": (4, 0),
        "no_stage_event": (4, 0), "won_undated": (1, 0), "won_in_future": (1, 0), "event_undated": (10, 0),
        "negative_duration": (10, 1), "orphan_event": (4, 1),
    }


def test_stalled_spans_include_their_bounds(spark):
    leads = spark.createDataFrame([(d, int(d > 14)) for d in (14, 15, 30, 31, 365, 366)], "daysIdle int, isStalled int")
    leads = leads.select("*", F.lit("New").alias("stageName"), F.lit("Ivo").alias("repName"), F.lit(2).alias("estimatedValue"))
    assert rows(analyses.stalled_by_age(leads), "idleSpan", "leads", "value", "longestIdle") == [
        ("15-30", 2, 4, 30), ("181-365", 1, 2, 365), ("31-90", 1, 2, 31), ("366+", 1, 2, 366)]


def test_drill_pages_leave_out_their_own_dimension(spark):
    leads = spark.createDataFrame([
        ("Won", "Ivo", "Ads", "2026-01", 1, 0, 5), ("Lost", "Ivo", "Ads", None, 0, 1, 7), ("Won", "Uma", "Fair", "2026-01", 1, 0, None),
    ], "stageName string, repName string, sourceName string, yearMonth string, isWon int, isLost int, estimatedValue int")
    table = analyses.drill_breakdowns(leads)
    page = table.where("dim = 'rep' and value = 'Ivo'")
    assert rows(page.where("visual = 'funnel'"), "member", "totalLeads") == [
        ("Consult", 0), ("Lost", 1), ("New", 0), ("Quote", 0), ("Won", 1)]
    assert rows(page.where("visual = 'source'"), "member", "totalLeads", "wonLeads", "winRate", "wonValue") == [("Ads", 2, 1, 0.5, 5.0)]
    assert {r.visual for r in page.collect()} == {"funnel", "source", "trend"}
    assert table.where("dim = 'month'").select("value").distinct().count() == 1
    assert analyses.drill_breakdowns(leads, "rep", "Ivo").exceptAll(page).isEmpty()


def test_stored_dashboard_shows_marts_in_display_order(spark):
    kpi = spark.createDataFrame([(1, T(2026, 1, 1), 3), (2, T(2026, 1, 2), 4)], "id int, refreshedAt timestamp, totalLeads int")
    for name in ("wonLeads", "lostLeads", "openLeads", "pipelineValue", "wonValue", "stalledLeads"):
        kpi = kpi.withColumn(name, F.lit(0))
    funnel = spark.createDataFrame([("Quote", 3, 1), ("New", 1, 4)], "stageName string, stageOrder int, leadsReaching int")
    trend = spark.createDataFrame([(None, 1, 0), ("2026-01", 3, 1)], "yearMonth string, totalLeads int, wonLeads int")
    rep = spark.createDataFrame([("Uma", 0, 0, 9), ("Ivo", 1, 1, 2), ("Ann", 0, 2, 2)],
                                "repName string, wonLeads int, lostLeads int, totalLeads int")
    source = spark.createDataFrame([("Ads", 1, 0, 0.0), ("Fair", 3, 1, 9.0)],
                                   "sourceName string, totalLeads int, wonLeads int, wonValue double")
    table = analyses.stored_dashboard(kpi, funnel, trend, rep, source)
    order = {}
    for r in table.orderBy("visual", "position").collect():
        if r.member not in order.setdefault(r.visual, []):
            order[r.visual].append(r.member)
    assert order == {"kpi": ["all"], "funnel": ["New", "Quote"], "trend": ["2026-01", None],
                     "rep": ["Ivo", "Ann", "Uma"], "source": ["Fair", "Ads"]}
    assert table.where("visual = 'kpi' and measure = 'totalLeads'").first().value == 4.0
