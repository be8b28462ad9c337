"""Runnable reports: each function takes a Spark session and a tables folder and returns a DataFrame.

A tables folder holds the raw export (``lead_export``), the cleaning rules
(``conform_rules``) and the operational mirror (``app_leads``, ``stage_events``, ``quotes``,
``board_actions``, ``reps``, ``lead_sources``). ``warehouse`` names the folder where jobs keep
their tables: jobs replace them there, and views read the gold star, marts and live leads stored there
instead of building them. Without it a job writes to a fresh folder below the session's shared work folder,
and a view builds what it needs. Parameters default to the reporting date 2027-01-01 and to no filters.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.dates import key_date
from .operators import board, dashboard, events, stats
from .operators.dashboard import Cross, Slicers
from .operators.measures import Query, evaluate
from .plans import analyses, jobs, marts, silver, star
from .session import fresh_folder, materialize
from .sources.export import all_string, csv_header, profile_columns, read_export_csv, read_export_parquet, write_export_csv
from .sources.sinks import append_absent, merge_latest, with_fresh_ids
from .sources.tables import Tables, table_path
from .sources.warehouse import Warehouse
from .streaming import stage_streams

AS_OF = silver.DEFAULT_AS_OF


# ---------------------------------------------------------------- building blocks

def _sql_files() -> dict[str, str]:
    root = Path(__file__).parent
    return {p.stem: p.read_text() for p in sorted(root.rglob("*.sql"))}


def _compose(name: str, files: dict[str, str], seen: list[str]) -> None:
    """Depth-first order of the SQL files ``name`` builds on (declared by '-- uses:' lines)."""
    for line in files[name].splitlines():
        if line.startswith("-- uses:"):
            for dep in (d.strip() for d in line[len("-- uses:"):].split(",")):
                if dep and dep not in seen:
                    _compose(dep, files, seen)
    if name not in seen:
        seen.append(name)


def reference_sql() -> dict[str, str]:
    """DuckDB reference SQL shipped beside the operators, keyed by the query each file states.

    The SQL reads the tables as views named after them. A file may build on others named in a
    '-- uses:' line; those become common table expressions. Files whose name starts with '_'
    are building blocks only. Tests compare each report with its SQL.
    """
    files = _sql_files()
    out = {}
    for name in files:
        if name.startswith("_"):
            continue
        order: list[str] = []
        _compose(name, files, order)
        deps = order[:-1]
        body = "\n".join(line for line in files[name].strip().splitlines() if not line.startswith("--"))
        if deps:
            ctes = ",\n".join(f"{d} AS (\n{files[d].strip()}\n)" for d in deps)
            if body.lstrip()[:4].upper() == "WITH":
                out[name] = f"WITH {ctes},\n{body.lstrip()[4:]}"
            else:
                out[name] = f"WITH {ctes}\n{body}"
        else:
            out[name] = body
    return out


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_export_parquet(spark, table_path(tables_dir, "lead_export"))


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.stage_export(_bronze(spark, tables_dir), Tables(spark, tables_dir).conform_rules)


def _clean(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return silver.clean(_staged(spark, tables_dir), as_of)


def history_star(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> star.Star:
    t = Tables(spark, tables_dir)
    return star.build_star(spark, _clean(spark, tables_dir, as_of), t.reps, t.lead_sources, as_of=as_of,
                           materialize_clean=True)


def gold_star(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> star.Star:
    """The stored star of ``warehouse``, or one built from the tables."""
    if warehouse:
        return jobs.read_star(Warehouse(warehouse).draft(spark))
    t = Tables(spark, tables_dir)
    return star.build_star(spark, _clean(spark, tables_dir, as_of), t.reps, t.lead_sources, t.app_leads,
                           t.stage_events, as_of, materialize_clean=True)


def _dashboard_base(spark: SparkSession, tables_dir: str, as_of=AS_OF, now=None,
                    warehouse: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    if warehouse:
        stored = Warehouse(warehouse).draft(spark)
        lead_mart, leads = stored.read("MetricLead"), jobs.live_tables(stored, t)[0]
    else:
        lead_mart, leads = marts.metric_lead(gold_star(spark, tables_dir, as_of), as_of), t.app_leads
    return marts.dashboard_rows(lead_mart, marts.live_dashboard_rows(leads, t.reps, t.lead_sources, now or as_of))


def _warehouse(spark: SparkSession, folder: str | None) -> Warehouse:
    return Warehouse(folder or fresh_folder(spark, "warehouse"))


def _written(spark: SparkSession, df: DataFrame, name: str, warehouse: str | None = None) -> DataFrame:
    """Replace one table of the warehouse and return it."""
    draft = _warehouse(spark, warehouse).draft(spark)
    written = draft.put(name, df)
    draft.publish()
    return written


# ---------------------------------------------------------------- bronze and silver

def bronze_landing(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land the raw export verbatim as an all-string bronze table with safe column names."""
    return _written(spark, _bronze(spark, tables_dir), "bronze_historical_leads", warehouse)


def land_export(spark: SparkSession, files: str, warehouse: str | None = None) -> DataFrame:
    """Entry job: replace the bronze table by the CSV export files in ``files``, with a CSV copy under safe headers.

    Returns a profile of every column.
    """
    headers = csv_header(spark, files)
    bronze = _written(spark, all_string(read_export_csv(spark, files, headers)), "bronze_historical_leads", warehouse)
    write_export_csv(bronze, fresh_folder(spark, "bronze_csv"))
    return profile_columns(bronze, headers)


def silver_stage(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Type, parse and conform every bronze row (the staged silver table)."""
    return _written(spark, _staged(spark, tables_dir), "silver_lead_stage", warehouse)


def export_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four export date columns parsed under the fixed date rule."""
    return silver.parse_export_dates(_bronze(spark, tables_dir))


def conform_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw stage, source, rep and project text mapped to conformed members by the rule table."""
    return silver.conform_members(_bronze(spark, tables_dir), Tables(spark, tables_dir).conform_rules)


def silver_quarantine(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Staged rows that cannot be placed."""
    return _written(spark, silver.quarantine(_staged(spark, tables_dir), as_of), "silver_lead_quarantine", warehouse)


def silver_clean(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Valid staged rows collapsed to the most complete row per logical lead."""
    return _written(spark, _clean(spark, tables_dir, as_of), "silver_lead_clean", warehouse)


def quarantine_reasons(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Quarantined rows counted by first failing reason."""
    return silver.quarantine_reasons(silver.quarantine(_staged(spark, tables_dir), as_of), as_of)


def distinct_member_counts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Distinct conformed reps, sources and projects among clean leads."""
    return silver.distinct_member_counts(_clean(spark, tables_dir, as_of))


def layer_row_counts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Row counts of each medallion layer of a history build."""
    t = Tables(spark, tables_dir)
    staged = _staged(spark, tables_dir)
    clean = silver.clean(staged, as_of)
    s = star.build_star(spark, clean, t.reps, t.lead_sources, as_of=as_of, materialize_clean=True)
    return jobs.layer_counts({
        "bronze": t.lead_export, "staged": staged, "quarantine": silver.quarantine(staged, as_of), "clean": clean,
        "fact_lead": s.fact_lead, "fact_stage_event": s.fact_stage_event,
    })


def history_star_build(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Entry job: the whole history build into the warehouse; returns the layer check."""
    return jobs.history_star_build(spark, tables_dir, _warehouse(spark, warehouse), as_of)


# ---------------------------------------------------------------- gold star

def dim_rep(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Rep dimension from clean history, Unknown at key 0."""
    t = Tables(spark, tables_dir)
    return _written(spark, star.dim_rep(_clean(spark, tables_dir, as_of), t.reps), "DimRep", warehouse)


def dim_lead_source(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Lead source dimension from clean history, Unknown at key 0."""
    t = Tables(spark, tables_dir)
    return _written(spark, star.dim_lead_source(_clean(spark, tables_dir, as_of), t.lead_sources), "DimLeadSource", warehouse)


def fact_lead_history(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Lead fact of clean history."""
    return _written(spark, history_star(spark, tables_dir, as_of).fact_lead, "FactLead")


def fact_stage_event_history(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Synthesized stage-event fact of clean history with days to the next stage."""
    return _written(spark, history_star(spark, tables_dir, as_of).fact_stage_event, "FactStageEvent")


def _rebuilt(spark: SparkSession, tables_dir: str, name: str, as_of, warehouse: str) -> DataFrame:
    """A table of gold after all of gold was rebuilt in the warehouse: its tables share their keys."""
    draft = Warehouse(warehouse).draft(spark)
    jobs.rebuild_gold(draft, _bronze(spark, tables_dir), Tables(spark, tables_dir), as_of)
    draft.publish()
    return draft.read(name)


def gold_fact_lead(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Lead fact rebuilt from clean history united with live leads."""
    if warehouse:
        return _rebuilt(spark, tables_dir, "FactLead", as_of, warehouse)
    return _written(spark, gold_star(spark, tables_dir, as_of).fact_lead, "FactLead")


def gold_fact_stage_event(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Stage-event fact rebuilt from synthesized history events and live events."""
    if warehouse:
        return _rebuilt(spark, tables_dir, "FactStageEvent", as_of, warehouse)
    return _written(spark, gold_star(spark, tables_dir, as_of).fact_stage_event, "FactStageEvent")


def reached_mask(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Bitmask of reached stages per gold lead."""
    g = gold_star(spark, tables_dir, as_of, warehouse)
    return events.reached_mask(g.fact_lead, g.fact_stage_event)


def leads_reaching_stage(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Distinct gold leads reaching each stage."""
    g = gold_star(spark, tables_dir, as_of, warehouse)
    return events.leads_reaching(g.fact_stage_event, g.dim_stage)


def gold_kpi_check(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Check row of the rebuilt gold lead fact."""
    return marts.gold_kpi_check(gold_star(spark, tables_dir, as_of, warehouse).fact_lead)


# ---------------------------------------------------------------- marts and refresh

def metric_lead_mart(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Lead-level dashboard table from the history part of gold (stored with fresh ids)."""
    rows = marts.metric_lead(gold_star(spark, tables_dir, as_of, warehouse), as_of)
    return _written(spark, with_fresh_ids(rows), "MetricLead", warehouse).select(*marts.DASHBOARD_COLUMNS)


def _mart(spark: SparkSession, tables_dir: str, build, name: str, as_of=AS_OF, stamp: bool = False,
          warehouse: str | None = None) -> DataFrame:
    built = build(gold_star(spark, tables_dir, as_of, warehouse))
    when = dt.datetime.now(dt.timezone.utc) if stamp else None
    return _written(spark, with_fresh_ids(built, when), name, warehouse).select(*built.columns)


def mart_kpi(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """One-row KPI mart from governed measures over all gold leads (blanks stored as 0)."""
    return _mart(spark, tables_dir, marts.mart_kpi, "MetricKpi", as_of, stamp=True, warehouse=warehouse)


def mart_funnel(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Funnel mart: distinct gold leads reaching each stage."""
    return _mart(spark, tables_dir, marts.mart_funnel, "MetricFunnel", as_of, warehouse=warehouse)


def mart_trend(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Monthly trend mart: leads and won leads by created month."""
    return _mart(spark, tables_dir, marts.mart_trend, "MetricTrend", as_of, warehouse=warehouse)


def mart_rep(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """By-rep mart: won, lost and total leads."""
    return _mart(spark, tables_dir, marts.mart_rep, "MetricRep", as_of, warehouse=warehouse)


def mart_source(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """By-source mart: total leads, won leads and won value."""
    return _mart(spark, tables_dir, marts.mart_source, "MetricSource", as_of, warehouse=warehouse)


def reach_from_mart(spark: SparkSession, tables_dir: str, reps: list[str] | None = None,
                    sources: list[str] | None = None, as_of=AS_OF, warehouse: str | None = None,
                    refresh: bool = True) -> DataFrame:
    """Estimated leads with an event per period, showroom and stage, for some reps and sources or all.

    The reach mart is replaced first. With ``refresh`` off, the one stored in ``warehouse`` answers.
    """
    wh = _warehouse(spark, warehouse)
    if refresh:
        draft = wh.draft(spark)
        draft.put("MetricReach", marts.mart_reach(gold_star(spark, tables_dir, as_of, warehouse)))
        draft.publish()
    return marts.reach_by_period(wh.read(spark, "MetricReach"), reps, sources)


def refresh_run(spark: SparkSession, tables_dir: str, as_of=AS_OF, skip_gold: bool = False,
                skip_model: bool = False, warehouse: str | None = None) -> DataFrame:
    """Entry job: rebuild gold, write the lead mart and the five marts; returns the lead mart's log row."""
    return jobs.refresh_run(spark, tables_dir, _warehouse(spark, warehouse), as_of, skip_gold, skip_model)


def gold_incremental_refresh(spark: SparkSession, tables_dir: str, warehouse: str | None = None, as_of=AS_OF,
                             leads_per_part: int = jobs.LEADS_PER_PART) -> DataFrame:
    """Entry job: carry the board actions into the live leads and bring the stored gold facts up to date.

    A warehouse without gold gets it built first. Returns the lead fact.
    """
    t, wh = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    draft = wh.draft(spark)
    if "FactLead" not in draft:
        jobs.rebuild_gold(draft, _bronze(spark, tables_dir), t, as_of, leads_per_part)
    jobs.update_gold(draft, t, jobs.apply_board_batch(draft, t, t.board_actions), as_of, leads_per_part)
    draft.publish()
    return wh.read(spark, "FactLead")


def writeback_dashboard(spark: SparkSession, tables_dir: str,
                        warehouse: str | None = None, as_of=AS_OF, now=None) -> DataFrame:
    """Entry job: carry the board actions into the live leads; dashboard totals before and after.

    History comes from the stored lead mart, which is built only if the warehouse lacks it.
    """
    t, wh = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    draft = wh.draft(spark)
    if "MetricLead" not in draft:
        draft.put("MetricLead", with_fresh_ids(marts.metric_lead(history_star(spark, tables_dir, as_of), as_of)))

    def totals(phase: str) -> DataFrame:
        live = marts.live_dashboard_rows(jobs.live_tables(draft, t)[0], t.reps, t.lead_sources, now or as_of)
        rows = dashboard.kpis(marts.dashboard_rows(draft.read("MetricLead"), live))
        return rows.select(F.lit(phase).alias("phase"), "*")

    before = totals("before")
    jobs.apply_board_batch(draft, t, t.board_actions)
    draft.publish()
    return before.unionByName(totals("after"))


# ---------------------------------------------------------------- dashboard

def dashboard_rows(spark: SparkSession, tables_dir: str, as_of=AS_OF, now=None,
                   warehouse: str | None = None) -> DataFrame:
    """History lead mart rows plus live leads in the same row shape."""
    return _dashboard_base(spark, tables_dir, as_of, now, warehouse)


def _view(spark, tables_dir, slicers, cross, as_of, now, warehouse=None) -> DataFrame:
    return dashboard.filtered(_dashboard_base(spark, tables_dir, as_of, now, warehouse), slicers, cross)


def dashboard_kpis(spark: SparkSession, tables_dir: str, slicers: Slicers | None = None, cross: Cross | None = None,
                   as_of=AS_OF, now=None, warehouse: str | None = None) -> DataFrame:
    """KPI tiles over dashboard rows after slicers and cross filter."""
    return dashboard.kpis(_view(spark, tables_dir, slicers, cross, as_of, now, warehouse))


def funnel_current(spark: SparkSession, tables_dir: str, slicers: Slicers | None = None, cross: Cross | None = None,
                   as_of=AS_OF, now=None, warehouse: str | None = None) -> DataFrame:
    """Current-stage funnel, five zero-filled rows."""
    return dashboard.funnel_current(_view(spark, tables_dir, slicers, cross, as_of, now, warehouse))


def trend_monthly(spark: SparkSession, tables_dir: str, slicers: Slicers | None = None, cross: Cross | None = None,
                  as_of=AS_OF, now=None, warehouse: str | None = None) -> DataFrame:
    """Monthly total and won leads."""
    return dashboard.trend_monthly(_view(spark, tables_dir, slicers, cross, as_of, now, warehouse))


def win_rate_by_rep(spark: SparkSession, tables_dir: str, slicers: Slicers | None = None, cross: Cross | None = None,
                    as_of=AS_OF, now=None, warehouse: str | None = None) -> DataFrame:
    """Win rate, won and total leads per rep, best first."""
    out = dashboard.win_rate_by_rep(_view(spark, tables_dir, slicers, cross, as_of, now, warehouse))
    return out.orderBy(F.col("WinRate").desc(), F.col("RepName").asc())


def by_source(spark: SparkSession, tables_dir: str, slicers: Slicers | None = None, cross: Cross | None = None,
              as_of=AS_OF, now=None, warehouse: str | None = None) -> DataFrame:
    """Total, won and won value per source, largest first."""
    out = dashboard.by_source(_view(spark, tables_dir, slicers, cross, as_of, now, warehouse))
    return out.orderBy(F.col("TotalLeads").desc(), F.col("LeadSourceName").asc())


def by_source_long(spark: SparkSession, tables_dir: str, slicers: Slicers | None = None, cross: Cross | None = None,
                   as_of=AS_OF, now=None, warehouse: str | None = None) -> DataFrame:
    """The by-source chart in long form."""
    return dashboard.by_source_long(_view(spark, tables_dir, slicers, cross, as_of, now, warehouse))


def slicer_options(spark: SparkSession, tables_dir: str, as_of=AS_OF, now=None,
                   warehouse: str | None = None) -> DataFrame:
    """Choices each slicer offers, from all dashboard rows."""
    return dashboard.slicer_options(_dashboard_base(spark, tables_dir, as_of, now, warehouse))


def cross_filter_visuals(spark: SparkSession, tables_dir: str, slicers: Slicers | None = None,
                         cross: Cross | None = None, as_of=AS_OF, now=None, warehouse: str | None = None) -> DataFrame:
    """Per-visual rows under a cross filter, with the owning visual exempt and highlighted.

    The dashboard rows feed eight aggregates, so they are materialized once.
    """
    rows = materialize(_dashboard_base(spark, tables_dir, as_of, now, warehouse), "dashboard_rows")
    return dashboard.cross_filter_visuals(rows, slicers, cross)


DRILL_COLUMNS = ("customerName", "repName", "sourceName", "projectType", "stageName", "yearMonth", "estimatedValue",
                 "daysIdle", "rank")


def drill_through(spark: SparkSession, tables_dir: str, dim: str = "stage", value: str = "Quote", as_of=AS_OF,
                  now=None, warehouse: str | None = None) -> DataFrame:
    """Drill rows for one dimension value, ranked by value descending."""
    return dashboard.drill_rows(_dashboard_base(spark, tables_dir, as_of, now, warehouse), dim, value).select(*DRILL_COLUMNS)


def drill_kpis(spark: SparkSession, tables_dir: str, dim: str = "stage", value: str = "Quote", as_of=AS_OF,
               now=None, warehouse: str | None = None) -> DataFrame:
    """KPI row of the drill page (the same rows as ``drill_through``)."""
    col = {"stage": "stageName", "rep": "repName", "source": "sourceName", "month": "yearMonth"}.get(dim)
    rows = _dashboard_base(spark, tables_dir, as_of, now, warehouse)
    return dashboard.kpis(rows if col is None else rows.where(F.col(col) == F.lit(value)))


SEARCH_COLUMNS = ("customerName", "repName", "sourceName", "projectType", "stageName", "estimatedValue", "daysIdle",
                  "yearMonth")


def search_rows(spark: SparkSession, tables_dir: str, q: str = "gar", slicers: Slicers | None = None,
                cross: Cross | None = None, as_of=AS_OF, now=None, warehouse: str | None = None) -> DataFrame:
    """Free-text search over filtered dashboard rows."""
    return dashboard.search_rows(_view(spark, tables_dir, slicers, cross, as_of, now, warehouse), q).select(*SEARCH_COLUMNS)


def sorted_page(spark: SparkSession, tables_dir: str, q: str = "", key: str = "estimatedValue",
                descending: bool = True, page: int = 0, slicers: Slicers | None = None, cross: Cross | None = None,
                as_of=AS_OF, now=None, warehouse: str | None = None) -> DataFrame:
    """One table page of searched rows under a user sort, with the page count."""
    rows = dashboard.search_rows(_view(spark, tables_dir, slicers, cross, as_of, now, warehouse), q)
    return dashboard.sorted_page(rows, key, descending, page)


def lead_table_export(spark: SparkSession, tables_dir: str, q: str = "", key: str = "estimatedValue",
                      descending: bool = True, slicers: Slicers | None = None, cross: Cross | None = None, as_of=AS_OF,
                      now=None, warehouse: str | None = None, folder: str | None = None) -> DataFrame:
    """Entry job: the searched and sorted lead table as CSV files in ``folder``, which must be new; their records."""
    rows = dashboard.search_rows(_view(spark, tables_dir, slicers, cross, as_of, now, warehouse), q)
    return dashboard.export_rows(rows, folder or fresh_folder(spark, "lead_table"), key, descending)


def follow_up_top6(spark: SparkSession, tables_dir: str, slicers: Slicers | None = None, cross: Cross | None = None,
                   as_of=AS_OF, now=None, warehouse: str | None = None) -> DataFrame:
    """The six stalled leads idle longest."""
    return dashboard.follow_up(_view(spark, tables_dir, slicers, cross, as_of, now, warehouse), 6)


def kpi_display_format(spark: SparkSession, tables_dir: str, as_of=AS_OF, now=None,
                       warehouse: str | None = None) -> DataFrame:
    """KPI tiles as display strings."""
    return dashboard.kpi_display(dashboard_kpis(spark, tables_dir, as_of=as_of, now=now, warehouse=warehouse))


# ---------------------------------------------------------------- governed measures

def _measure(spark, tables_dir, q: Query, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    return evaluate(gold_star(spark, tables_dir, as_of, warehouse), q)


KPI_MEASURES = ["TotalLeads", "WonLeads", "LostLeads", "OpenLeads", "StalledLeads", "WinRate", "PipelineValue",
                "WonValue", "AvgDealSize"]


def measure_kpis(spark: SparkSession, tables_dir: str, filters: dict[str, list] | None = None,
                 as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Governed KPI measures under an optional filter context (attribute -> allowed values)."""
    return _measure(spark, tables_dir, Query(KPI_MEASURES, [], dict(filters or {})), as_of, warehouse)


def measure_funnel_reaching(spark: SparkSession, tables_dir: str, filters: dict[str, list] | None = None,
                            as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Leads Reaching Stage per stage, in funnel order, under optional filters."""
    out = _measure(spark, tables_dir, Query(["LeadsReaching"], ["StageName", "StageOrder"], dict(filters or {})),
                   as_of, warehouse)
    return out.select("StageName", F.col("StageOrder").cast("int"), "LeadsReaching").orderBy("StageOrder")


def measure_trend(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Total and won leads per created year-month."""
    return _measure(spark, tables_dir, Query(["TotalLeads", "WonLeads"], ["YearMonth"]), as_of, warehouse)


def measure_by_rep(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Win rate, won, lost and total leads per rep."""
    return _measure(spark, tables_dir, Query(["WinRate", "WonLeads", "LostLeads", "TotalLeads"], ["RepName"]),
                    as_of, warehouse)


def measure_by_source(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Total leads, won leads and won value per lead source."""
    return _measure(spark, tables_dir, Query(["TotalLeads", "WonLeads", "WonValue"], ["LeadSourceName"]), as_of, warehouse)


def measure_grid(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Lead counts, stalled leads and pipeline for every showroom and channel pair."""
    q = Query(["TotalLeads", "OpenLeads", "StalledLeads", "PipelineValue"], ["Showroom", "Channel"])
    return _measure(spark, tables_dir, q, as_of, warehouse)


def avg_days_in_stage(spark: SparkSession, tables_dir: str, group_by: str = "StageName", as_of=AS_OF,
                      warehouse: str | None = None) -> DataFrame:
    """Average days in stage per group; defined only where the group covers one stage."""
    rows = evaluate(gold_star(spark, tables_dir, as_of, warehouse), Query(["AvgDaysInStage", "LeadsReaching"], [group_by]))
    return rows.select(F.col(group_by).cast("string").alias("GroupValue"), "AvgDaysInStage")


def avg_days_to_win(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Average days from creation to win per rep, over won leads with a won date."""
    g = gold_star(spark, tables_dir, as_of, warehouse)
    won = g.fact_lead.where((F.col("IsWon") == 1) & F.col("WonDateKey").isNotNull())
    days = F.datediff(key_date("WonDateKey"), key_date("CreatedDateKey"))
    return won.join(F.broadcast(g.dim_rep.select("RepKey", "RepName")), "RepKey", "inner").groupBy("RepName").agg(
        F.avg(days).alias("AvgDaysToWin"), F.count(F.lit(1)).cast("bigint").alias("WonCount")
    )


def won_by_won_month(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Won leads and their value by the month of the win."""
    won = _measure(spark, tables_dir, Query(["WonLeads", "WonValue"], ["YearMonth"], date_key="WonDateKey"), as_of, warehouse)
    return won.where("WonLeads is not null").withColumn("WonValue", F.col("WonValue").cast("decimal(22,2)"))


# ---------------------------------------------------------------- operational

def board_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board headline numbers over live leads."""
    return board.board_kpis(Tables(spark, tables_dir).app_leads)


def board_column_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, value and share per board column."""
    return board.board_column_totals(Tables(spark, tables_dir).app_leads)


def board_tally_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live leads by source (top five) and by rep (all)."""
    t = Tables(spark, tables_dir)
    return board.board_tally(t.app_leads, t.reps, t.lead_sources, 5)


def board_open_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board list newest first with member names."""
    t = Tables(spark, tables_dir)
    return board.board_open_list(t.app_leads, t.reps, t.lead_sources)


def keyset_page(spark: SparkSession, tables_dir: str, cursor: tuple | None = None, n: int = 25) -> DataFrame:
    """The next n leads after a cursor in (createdAt desc, id) order."""
    return board.keyset_page(Tables(spark, tables_dir).app_leads, cursor, n)


def lead_api_query(spark: SparkSession, tables_dir: str, predicates: list[board.Predicate] | None = None,
                   first: int | None = None) -> DataFrame:
    """Data-API read; the default spec asks for open-or-won austin leads worth at least 5,000."""
    t = Tables(spark, tables_dir)
    preds = predicates if predicates is not None else [
        board.Predicate("stage", "ne", "lost"), board.Predicate("rep.showroom", "eq", "austin"),
        board.Predicate("estimatedValue", "gte", 5000),
    ]
    order = [F.col("createdAt").desc_nulls_last(), F.col("id").asc()]
    return board.lead_api_query(t.app_leads, t.reps, t.lead_sources, preds,
                                ["id", "customerName", "estimatedValue", "createdAt"], order, first)


def row_policy(spark: SparkSession, tables_dir: str, caller_email: str | None = None,
               is_admin: bool = False) -> DataFrame:
    """Leads a caller may see; by default the caller is the rep owning the most leads."""
    t = Tables(spark, tables_dir)
    caller = (spark.createDataFrame([(caller_email,)], "email string") if caller_email is not None
              else board.busiest_rep_email(t.app_leads, t.reps))
    return board.row_policy(t.app_leads, t.reps, caller, is_admin).select(
        "id", "customerName", "stage", "rep_id", "createdAt")


def operational_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live leads per stage with count and value, plus table row counts."""
    t = Tables(spark, tables_dir)
    return board.operational_summary(t.app_leads, {
        "reps": t.reps, "lead_sources": t.lead_sources, "app_leads": t.app_leads, "quotes": t.quotes,
        "stage_events": t.stage_events,
    })


def domain_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain rule violations in the operational tables."""
    t = Tables(spark, tables_dir)
    return board.domain_checks(t.app_leads, t.reps, t.lead_sources, t.quotes)


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed reps: the table of active reps, then reps whose name it lacks appended (smallest id per name)."""
    reps = Tables(spark, tables_dir).reps
    path = fresh_folder(spark, "Rep")
    reps.where(F.col("active")).write.mode("overwrite").parquet(path)
    return append_absent(path, reps, "name").select("name", "id")


def apply_board_actions(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The stored lead table after a batch of board actions, whose stage events are stored with it."""
    t, draft = Tables(spark, tables_dir), _warehouse(spark, warehouse).draft(spark)
    jobs.apply_board_batch(draft, t, t.board_actions)
    draft.publish()
    return jobs.live_tables(draft, t)[0].select(*board.LEAD_COLUMNS)


def board_action_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage events a batch of board actions appends."""
    t = Tables(spark, tables_dir)
    return board.apply_board_actions(t.app_leads, t.board_actions).events


def current_stage_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's current stage from its stage-event history."""
    return events.current_stage(Tables(spark, tables_dir).stage_events)


def stage_event_merge(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mirrored stage events merged by id into the clean event table (latest mirrored version wins)."""
    ev, draft = Tables(spark, tables_dir).stage_events, _warehouse(spark, warehouse).draft(spark)
    stored = draft.read("CleanStageEvent") if "CleanStageEvent" in draft else ev.limit(0)
    merged = draft.put("CleanStageEvent", merge_latest(stored, ev, "id", ["mirroredAt"]))
    draft.publish()
    return merged


def quote_response_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote acceptance rate and response time per rep and issue month."""
    t = Tables(spark, tables_dir)
    return stats.quote_response_stats(t.quotes, t.app_leads, t.reps)


# ---------------------------------------------------------------- statistics

def approx_reach_by_month(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Approximate distinct leads entering each stage per month."""
    return stats.approx_reach_by_month(gold_star(spark, tables_dir, as_of, warehouse).fact_stage_event)


def stage_duration_quantiles(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                             warehouse: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of days in each stage."""
    return stats.stage_duration_quantiles(gold_star(spark, tables_dir, as_of, warehouse).fact_stage_event)


def funnel_absorption(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Probability of eventually winning from each open stage, from observed transitions."""
    return stats.funnel_absorption(events.transitions(gold_star(spark, tables_dir, as_of, warehouse).fact_stage_event))


def _scored_open(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                 warehouse: str | None = None) -> tuple[DataFrame, star.Star]:
    g = gold_star(spark, tables_dir, as_of, warehouse)
    closed = stats.closed_outcomes(g.fact_lead, g.dim_rep, g.dim_lead_source)
    reach = g.fact_stage_event.select("LeadKey", "StageKey").distinct()
    model = stats.win_rate_model(closed, reach)
    open_rows = stats.open_stage_rows(g.fact_lead, g.dim_rep, g.dim_lead_source)
    return stats.score(open_rows, model), g


def win_probability_scoring(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                            warehouse: str | None = None) -> DataFrame:
    """Open live leads scored with a win probability learned from closed leads."""
    scored, _ = _scored_open(spark, tables_dir, as_of, warehouse)
    return scored.select(
        F.expr("substring(LeadBK, 6)").alias("id"), "CustomerName", "StageKey", "RepName", "LeadSourceName",
        "winProbability", (F.coalesce("EstimatedValue", F.lit(0)).cast("double") * F.col("winProbability")).alias(
            "expectedValue"),
    )


def open_value_forecast(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Expected won value of the open live pipeline per expected close month."""
    scored, g = _scored_open(spark, tables_dir, as_of, warehouse)
    return stats.open_value_forecast(scored, stats.days_to_win_from_stage(g.fact_stage_event, g.fact_lead), as_of)


# ---------------------------------------------------------------- analyses

def funnel_conversion_by_cohort(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                                warehouse: str | None = None) -> DataFrame:
    """Conversion from stage to stage of the leads created in each month."""
    return analyses.cohort_conversion(gold_star(spark, tables_dir, as_of, warehouse))


def rep_leaderboard_period(spark: SparkSession, tables_dir: str, grain: str = "quarter", as_of=AS_OF,
                           warehouse: str | None = None) -> DataFrame:
    """Reps ranked by won value in each reporting period."""
    return analyses.rep_leaderboard(gold_star(spark, tables_dir, as_of, warehouse), grain)


def stage_month_measures(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Lead and stage-flow measures side by side per month and stage."""
    return analyses.stage_month_measures(gold_star(spark, tables_dir, as_of, warehouse))


def pipeline_month_end(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Leads and value per stage as they stood at each month's end."""
    return analyses.pipeline_month_end(gold_star(spark, tables_dir, as_of, warehouse), as_of)


def gold_trust_report(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Checks of the rebuilt star: rows examined and rows failing."""
    t = Tables(spark, tables_dir)
    return analyses.trust_report(gold_star(spark, tables_dir, as_of, warehouse), t.stage_events, t.app_leads, as_of)


def stalled_by_stage_age(spark: SparkSession, tables_dir: str, bounds: tuple[int, ...] = analyses.IDLE_BOUNDS,
                         as_of=AS_OF, now=None, warehouse: str | None = None) -> DataFrame:
    """Stalled open leads per stage, rep and span of idle days."""
    return analyses.stalled_by_age(_dashboard_base(spark, tables_dir, as_of, now, warehouse), bounds)


def drill_page_breakdowns(spark: SparkSession, tables_dir: str, dim: str | None = None, value: str | None = None,
                          as_of=AS_OF, now=None, warehouse: str | None = None) -> DataFrame:
    """Every drill page, or the one picked, broken down by the three other dimensions."""
    return analyses.drill_breakdowns(_dashboard_base(spark, tables_dir, as_of, now, warehouse), dim, value)


def stored_mart_dashboard(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The governed dashboard read from the marts of ``warehouse``; without one, a refresh stores them first."""
    wh = _warehouse(spark, warehouse)
    if warehouse is None:
        jobs.refresh_run(spark, tables_dir, wh)
    stored = wh.draft(spark)
    return analyses.stored_dashboard(*[stored.read(name) for name in jobs.MART_BUILDERS])


# ---------------------------------------------------------------- streams

def _stream_source(tables_dir: str) -> str:
    return stage_streams.file_glob(tables_dir, "stage_events.parquet")


def current_stage_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stage per lead kept by a stream over the stage-event feed (run to the end of input)."""
    base = fresh_folder(spark, "current_stage")
    stage_streams.run_to_end(stage_streams.current_stage(spark, _stream_source(tables_dir), f"{base}/table", f"{base}/_ck"))
    return stage_streams.current_stage_table(spark, f"{base}/table")


def live_refresh_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-stage funnel of live leads refreshed by the stage-event stream."""
    base = fresh_folder(spark, "live_funnel")
    leads = Tables(spark, tables_dir).app_leads
    stage_streams.run_to_end(stage_streams.live_refresh(spark, _stream_source(tables_dir), leads, f"{base}/state",
                                                  f"{base}/mart", f"{base}/_ck"))
    return spark.read.parquet(f"{base}/mart")


def stall_alerts_stream(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Stays of live leads of 15 days or more in an open stage, kept by a stream over the stage-event feed."""
    base = fresh_folder(spark, "stall_alerts")
    stage_streams.run_to_end(stage_streams.stall_alerts(spark, _stream_source(tables_dir), f"{base}/table", f"{base}/_ck"))
    start_of_day = dt.datetime.combine(AS_OF, dt.time(), dt.timezone.utc)
    return stage_streams.stall_alerts_table(spark, f"{base}/table", now or start_of_day)


def stage_event_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mirrored event id emitted once (first mirrored version)."""
    base = fresh_folder(spark, "clean_events")
    stage_streams.run_to_end(stage_streams.dedup_events(spark, _stream_source(tables_dir), f"{base}/table", f"{base}/_ck"))
    return stage_streams.dedup_events_table(spark, f"{base}/table")


def daily_stage_entries_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage entries per UTC day and stage from the stream, within the lateness bound."""
    base = fresh_folder(spark, "daily_entries")
    stage_streams.run_to_end(stage_streams.daily_entries(spark, _stream_source(tables_dir), f"{base}/table", f"{base}/_ck"))
    stage_streams.finish_daily_entries(spark, f"{base}/table")
    return stage_streams.daily_entries_table(spark, f"{base}/table")
