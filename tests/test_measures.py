"""Blank semantics of governed measures."""

from funnelstar import reports
from funnelstar.operators.measures import Query, evaluate


def test_filters_matching_nothing_give_one_row_of_nulls(spark, small_tables):
    out = reports.measure_kpis(spark, small_tables, filters={"RepName": ["No Such Rep"]}).collect()
    assert len(out) == 1 and all(v is None for v in out[0])


def test_filters_narrow_the_context(spark, small_tables):
    star = reports.gold_star(spark, small_tables)
    by_rep = {r.RepName: r.TotalLeads for r in evaluate(star, Query(["TotalLeads"], ["RepName"])).collect()}
    name = max(by_rep, key=by_rep.get)
    one = evaluate(star, Query(["TotalLeads"], [], {"RepName": [name]})).first()
    assert one.TotalLeads == by_rep[name]
    assert sum(by_rep.values()) == star.fact_lead.count()


def test_win_rate_is_blank_without_wins(spark, small_tables):
    star = reports.gold_star(spark, small_tables)
    row = evaluate(star, Query(["WinRate", "WonLeads", "LostLeads"], [], {"StageName": ["Lost"]})).first()
    assert row.WonLeads is None and row.LostLeads is not None and row.WinRate is None


def test_dashboard_win_rate_is_zero_without_decisions(spark, small_tables):
    from funnelstar.operators.dashboard import Slicers

    row = reports.dashboard_kpis(spark, small_tables, slicers=Slicers(stages=["New"])).first()
    assert row.winRate == 0.0 and row.wonLeads == 0 and row.totalLeads > 0


def test_leads_and_events_in_one_query(spark, small_tables):
    """Each fact follows its own relations, and events never multiply leads."""
    star = reports.gold_star(spark, small_tables)
    rep = star.dim_rep.where("RepKey > 0").first().RepName
    filters = {"RepName": [rep]}
    both = evaluate(star, Query(["TotalLeads", "LeadsReaching", "WonInMonth"], ["Year"], filters)).collect()
    for measure in ("TotalLeads", "LeadsReaching", "WonInMonth"):
        alone = {r.Year: r[measure] for r in evaluate(star, Query([measure], ["Year"], filters)).collect()}
        assert alone == {r.Year: r[measure] for r in both if r[measure] is not None}
    one = evaluate(star, Query(["WonLeads", "LeadsReaching"], [], filters)).first()
    assert one.WonLeads == sum(r.WonInMonth or 0 for r in both) and one.LeadsReaching is not None
    by_win = evaluate(star, Query(["WonLeads"], ["Year"], filters, date_key="WonDateKey")).collect()
    assert {r.Year: r.WonLeads for r in by_win} == {r.Year: r.WonInMonth for r in both if r.WonInMonth}


def test_reach_mart_counts_a_lead_once_in_any_period(spark, small_tables, tmp_path):
    warehouse = str(tmp_path)
    reports.refresh_run(spark, small_tables, warehouse=warehouse)
    star = reports.gold_star(spark, small_tables, warehouse=warehouse)
    reports.reach_from_mart(spark, small_tables, warehouse=warehouse)
    names = [r.RepName for r in star.dim_rep.orderBy("RepName").limit(3).collect()]
    for reps in (None, names):
        got = {tuple(r)[:3]: r.approxLeads for r in reports.reach_from_mart(
            spark, small_tables, reps, warehouse=warehouse, refresh=False).collect()}
        leads: dict[tuple, set] = {}
        events = star.fact_stage_event.join(star.dim_rep, "RepKey").join(star.dim_stage, "StageKey").join(
            star.dim_date, star.fact_stage_event.EnteredDateKey == star.dim_date.DateKey)
        for e in events.select("LeadKey", "RepName", "Showroom", "StageName", "YearMonth").collect():
            year, month = e.YearMonth.split("-")
            if reps is None or e.RepName in reps:
                for period in (e.YearMonth, f"{year}-Q{(int(month) + 2) // 3}", year):
                    for stage in (e.StageName, "Any"):
                        leads.setdefault((period, e.Showroom, stage), set()).add(e.LeadKey)
        assert got.keys() == leads.keys()
        errors = sorted(abs(got[key] - len(own)) / len(own) for key, own in leads.items())
        assert errors[-1] <= 0.1 and errors[int(len(errors) * 0.95)] <= 0.05
