"""Entry jobs rewrite equal tables on rerun; sinks append and merge as stated."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from funnelstar import reports
from funnelstar.operators import board
from funnelstar.plans import jobs
from funnelstar.plans.star import build_star
from funnelstar.session import fresh_folder
from funnelstar.sources.sinks import append_absent, merge_latest
from funnelstar.sources.tables import Tables
from funnelstar.sources.warehouse import Warehouse

TABLES = ("bronze_historical_leads", "silver_lead_stage", "silver_lead_quarantine", "silver_lead_clean", "DimRep",
          "DimLeadSource", "DimStage", "DimDate", "FactLead", "FactStageEvent")


def _snapshot(spark, wh):
    return {t: Counter(tuple(r) for r in wh.read(spark, t).collect()) for t in TABLES}


def test_history_build_rerun_rewrites_equal_tables(spark, small_tables):
    wh = Warehouse(fresh_folder(spark, "warehouse"))
    args = (spark, small_tables, wh)
    first_check = sorted(jobs.history_star_build(*args).collect())
    first = _snapshot(spark, wh)
    second_check = sorted(jobs.history_star_build(*args).collect())
    assert first_check == second_check
    assert _snapshot(spark, wh) == first


def test_refresh_rerun_gives_equal_marts(spark, small_tables):
    wh = Warehouse(fresh_folder(spark, "warehouse"))
    args = (spark, small_tables, wh)
    marts = ("MetricLead", "MetricKpi", "MetricFunnel", "MetricTrend", "MetricRep", "MetricSource")

    def snap():
        return {m: Counter(tuple(r) for r in wh.read(spark, m).drop("id", "refreshedAt").collect())
                for m in marts}

    log1 = jobs.refresh_run(*args, stamp=dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)).collect()
    s1 = snap()
    log2 = jobs.refresh_run(*args).collect()
    assert log1 == log2 and snap() == s1
    ids = wh.read(spark, "MetricLead").select("id")
    assert ids.distinct().count() == ids.count()


def test_append_absent_adds_only_new_keys(spark):
    path = fresh_folder(spark, "t")
    spark.createDataFrame([("a", "1"), ("b", "2")], "name string, id string").write.parquet(path)
    cand = spark.createDataFrame([("b", "0"), ("c", "9"), ("c", "3"), ("C", "4")], "name string, id string")
    out = sorted(tuple(r) for r in append_absent(path, cand, "name").collect())
    assert out == [("C", "4"), ("a", "1"), ("b", "2"), ("c", "3")]


def test_merge_is_order_free_and_idempotent(spark):
    base = spark.createDataFrame([("e1", 1, "old")], "id string, m int, v string")
    upd = spark.createDataFrame([("e1", 3, "new"), ("e1", 2, "mid"), ("e2", 1, "x")], "id string, m int, v string")
    once = merge_latest(base, upd, "id", ["m"])
    again = merge_latest(base, upd.orderBy(F.desc("m")).union(upd), "id", ["m"])
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in again.collect()) == [
        ("e1", 3, "new"), ("e2", 1, "x")]


def test_implied_reach_counts(spark):
    from funnelstar.plans.silver import implied_reach_counts

    clean = spark.createDataFrame([(s,) for s in ["new", "consult", "quote", "won", "lost", "won"]], "Stage string")
    got = {r.stage: r.leads for r in implied_reach_counts(clean).collect()}
    assert got == {"new": 6, "consult": 5, "quote": 4, "won": 2, "lost": 1}


def test_readers_see_a_change_only_when_it_is_whole(spark):
    wh = Warehouse(fresh_folder(spark, "warehouse"))
    draft = wh.draft(spark)
    draft.put("a", spark.range(10), F.expr("id div 4"))
    draft.put("b", spark.range(1))
    assert not wh.has(spark, "a")
    draft.publish()
    seen = wh.read(spark, "a")
    failed = wh.draft(spark)  # a job that ends before it publishes
    failed.put("a", spark.range(3))
    draft = wh.draft(spark)
    before = dict(draft.folders["a"])
    draft.put_parts("a", spark.range(8, 12), F.expr("id div 4"))
    draft.append("b", spark.range(5))
    assert wh.read(spark, "a").count() == 10 and wh.read(spark, "b").count() == 1
    draft.publish()
    assert wh.read(spark, "a").count() == 12 and wh.read(spark, "b").count() == 6 and seen.count() == 10
    assert {p for p, folder in draft.folders["a"].items() if folder == before.get(p)} == {"0", "1"}


def _facts(spark, wh):
    return {r.LeadBK: r.asDict() for r in wh.read(spark, "FactLead").where("SourceSystem = 'live'").collect()}


def test_gold_is_brought_up_to_date_and_board_batches_count_once(spark, small_tables):
    """Against gold built anew over the changed live tables."""
    folder = fresh_folder(spark, "warehouse")
    wh = Warehouse(folder)
    reports.refresh_run(spark, small_tables, warehouse=folder)
    before, stored = _facts(spark, wh), wh.tables(spark)[1]
    history = wh.read(spark, "FactLead").where("SourceSystem = 'hist'").agg(F.max("LeadKey")).first()[0]
    draft = wh.draft(spark)
    jobs.put_star(draft, jobs.read_star(draft), 100)  # small parts, so that some stay
    draft.publish()
    cut = wh.tables(spark)[1]
    reports.gold_incremental_refresh(spark, small_tables, folder, leads_per_part=100)
    after, tables = _facts(spark, wh), wh.tables(spark)
    kept = [p for p, f in tables[1]["FactLead"].items() if cut["FactLead"].get(p) == f]
    assert len(kept) >= history // 100 and stored["DimRep"] != tables[1]["DimRep"]
    assert all(after[bk]["LeadKey"] == row["LeadKey"] for bk, row in before.items())
    new = sorted(set(after) - set(before))
    most = max(r["LeadKey"] for r in before.values())
    assert new and [after[bk]["LeadKey"] for bk in new] == [*range(most + 1, most + 1 + len(new))]

    anew = wh.draft(spark)
    star = build_star(spark, anew.read("silver_lead_clean"), Tables(spark, small_tables).reps,
                      Tables(spark, small_tables).lead_sources, anew.read("Lead"), anew.read("StageEvent"))
    want = {r.LeadBK: r.asDict() for r in star.fact_lead.where("SourceSystem = 'live'").collect()}
    assert {bk: r | {"LeadKey": 0} for bk, r in after.items()} == {bk: r | {"LeadKey": 0} for bk, r in want.items()}

    def steps(facts, leads):
        named = facts.join(leads.select("LeadKey", "LeadBK"), "LeadKey")
        return Counter(tuple(r) for r in named.where("SourceSystem = 'live'").drop("LeadKey", "StageEventKey").collect())

    events = wh.read(spark, "FactStageEvent")
    assert steps(events, wh.read(spark, "FactLead")) == steps(star.fact_stage_event, star.fact_lead)
    assert events.select("StageEventKey").distinct().count() == events.count()
    reports.gold_incremental_refresh(spark, small_tables, folder, leads_per_part=100)
    assert wh.tables(spark) == tables  # the same batch again writes nothing


def test_writeback_moves_totals_by_the_created_leads(spark, small_tables):
    folder = fresh_folder(spark, "warehouse")
    before, after = reports.writeback_dashboard(spark, small_tables, folder).orderBy(F.desc("phase")).collect()
    t = Tables(spark, small_tables)
    leads = board.apply_board_actions(t.app_leads, t.board_actions).leads
    assert before[1:] == reports.dashboard_kpis(spark, small_tables).first()
    assert after.totalLeads - before.totalLeads == leads.count() - t.app_leads.count() > 0
    tables = Warehouse(folder).tables(spark)
    again = reports.writeback_dashboard(spark, small_tables, folder).collect()
    assert all(r[1:] == after[1:] for r in again) and Warehouse(folder).tables(spark) == tables
    assert reports.dashboard_kpis(spark, small_tables, warehouse=folder).first() == after[1:]


def test_a_refresh_that_fails_its_checks_changes_nothing(spark, small_tables):
    wh, t = Warehouse(fresh_folder(spark, "warehouse")), Tables(spark, small_tables)
    broken = t.lead_export.withColumn("Stage", F.lit(None).cast("string"))
    first = jobs.gated_refresh(spark, broken, t, wh).collect()
    assert {r.visibleLeads for r in first} == {0} and not wh.has(spark, "FactLead")
    good = jobs.gated_refresh(spark, t.lead_export, t, wh).collect()
    assert all(r.passed and r.published for r in good) and {r.checkName for r in good} == {*jobs.CHECKS}
    tables = wh.tables(spark)
    again = {r.checkName: r for r in jobs.gated_refresh(spark, broken, t, wh).collect()}
    assert [name for name, r in again.items() if not r.passed] == ["history_present"]
    assert {(r.published, r.visibleLeads) for r in again.values()} == {(False, good[0].visibleLeads)} and wh.tables(spark) == tables
