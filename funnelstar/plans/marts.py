"""Marts over the gold star: the lead-level dashboard table and five aggregate marts.

The lead-level mart is built from the history part of gold; the aggregate marts come from
governed measures over all gold leads (history and live), with blanks stored as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, instant_literal, key_date, utc_date, whole_days_between, date_key
from ..operators.measures import Query, evaluate
from .silver import DEFAULT_AS_OF
from .star import STAGES, STALL_DAYS, Star

DASHBOARD_COLUMNS = (
    "customerName", "repName", "showroom", "sourceName", "projectType", "stageName", "stageOrder",
    "reachedMask", "estimatedValue", "createdDateKey", "yearMonth", "isWon", "isLost", "isOpen",
    "isStalled", "daysIdle",
)


def metric_lead(star: Star, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One dashboard row per history gold lead whose created day is in the calendar."""
    fl = star.history_leads
    rows = (
        fl.join(F.broadcast(star.dim_stage), fl["CurrentStageKey"] == star.dim_stage["StageKey"], "inner")
        .join(F.broadcast(star.dim_rep.select("RepKey", "RepName", "Showroom")), "RepKey", "inner")
        .join(F.broadcast(star.dim_lead_source.select("LeadSourceKey", "LeadSourceName")), "LeadSourceKey", "inner")
        .join(F.broadcast(star.dim_date.select("DateKey", "YearMonth")), fl["CreatedDateKey"] == F.col("DateKey"), "inner")
    )
    return rows.select(
        F.col("CustomerName").alias("customerName"),
        F.col("RepName").alias("repName"),
        F.col("Showroom").alias("showroom"),
        F.col("LeadSourceName").alias("sourceName"),
        F.coalesce("ProjectType", F.lit("Unknown")).alias("projectType"),
        F.col("StageName").alias("stageName"),
        F.col("StageOrder").cast("int").alias("stageOrder"),
        F.col("ReachedMask").cast("int").alias("reachedMask"),
        F.coalesce("EstimatedValue", F.lit(0)).cast("decimal(18,2)").alias("estimatedValue"),
        F.col("CreatedDateKey").alias("createdDateKey"),
        F.col("YearMonth").alias("yearMonth"),
        F.col("IsWon").alias("isWon"), F.col("IsLost").alias("isLost"), F.col("IsOpen").alias("isOpen"),
        F.col("IsStalled").alias("isStalled"),
        F.datediff(F.lit(as_date(as_of)), key_date("LastEventDateKey")).cast("int").alias("daysIdle"),
    )


def live_dashboard_rows(leads: DataFrame, reps: DataFrame, sources: DataFrame, now=DEFAULT_AS_OF) -> DataFrame:
    """Operational leads in the dashboard row shape (idle time in whole 24-hour periods)."""
    rep = reps.select(F.col("id").alias("rep_id"), F.struct("name", "showroom").alias("_rep"))
    src = sources.select(F.col("id").alias("leadSource_id"), F.col("name").alias("_source"))
    rows = leads.join(rep, "rep_id", "left").join(src, "leadSource_id", "left")
    stage_name = None
    stage_order = None
    for code, label, key in STAGES:
        stage_name = F.when(F.col("stage") == code, label) if stage_name is None else stage_name.when(F.col("stage") == code, label)
        stage_order = F.when(F.col("stage") == code, key) if stage_order is None else stage_order.when(F.col("stage") == code, key)
    stage_name = stage_name.otherwise("New")
    stage_order = stage_order.otherwise(1)
    idle = F.greatest(F.lit(0), whole_days_between(F.col("updatedAt"), instant_literal(now)))
    created = utc_date("createdAt")
    is_open = F.when(stage_order <= 3, 1).otherwise(0)
    return rows.select(
        F.col("customerName"),
        F.coalesce(F.col("_rep.name"), F.lit("Unknown")).alias("repName"),
        F.coalesce(F.col("_rep.showroom"), F.lit("unknown")).alias("showroom"),
        F.coalesce(F.col("_source"), F.lit("Unknown")).alias("sourceName"),
        F.coalesce(F.col("projectType"), F.lit("Unknown")).alias("projectType"),
        stage_name.alias("stageName"),
        stage_order.cast("int").alias("stageOrder"),
        F.call_function("shiftleft", F.lit(1), stage_order).cast("int").alias("reachedMask"),
        F.coalesce(F.col("estimatedValue"), F.lit(0)).cast("decimal(18,2)").alias("estimatedValue"),
        date_key(created).alias("createdDateKey"),
        F.date_format(created, "yyyy-MM").alias("yearMonth"),
        F.when(F.col("stage") == "won", 1).otherwise(0).alias("isWon"),
        F.when(F.col("stage") == "lost", 1).otherwise(0).alias("isLost"),
        is_open.alias("isOpen"),
        F.when((is_open == 1) & (idle > STALL_DAYS), 1).otherwise(0).alias("isStalled"),
        idle.cast("int").alias("daysIdle"),
    )


def dashboard_rows(lead_mart: DataFrame, live_rows: DataFrame) -> DataFrame:
    """History lead mart rows plus live rows, one dashboard row shape."""
    return lead_mart.select(*DASHBOARD_COLUMNS).unionByName(live_rows.select(*DASHBOARD_COLUMNS))


def _stored_int(c: str) -> F.Column:
    return F.coalesce(F.bround(F.col(c)).cast("int"), F.lit(0))


def _stored_float(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def mart_kpi(star: Star) -> DataFrame:
    q = Query(["TotalLeads", "WonLeads", "LostLeads", "OpenLeads", "WinRate", "PipelineValue", "WonValue", "StalledLeads"])
    m = evaluate(star, q)
    return m.select(
        _stored_int("TotalLeads").alias("totalLeads"), _stored_int("WonLeads").alias("wonLeads"),
        _stored_int("LostLeads").alias("lostLeads"), _stored_int("OpenLeads").alias("openLeads"),
        _stored_float("WinRate").alias("winRate"), _stored_float("PipelineValue").alias("pipelineValue"),
        _stored_float("WonValue").alias("wonValue"), _stored_int("StalledLeads").alias("stalledLeads"),
    )


def mart_funnel(star: Star) -> DataFrame:
    m = evaluate(star, Query(["LeadsReaching"], ["StageName", "StageOrder"]))
    return m.select(
        F.col("StageName").alias("stageName"), F.col("StageOrder").cast("int").alias("stageOrder"),
        _stored_int("LeadsReaching").alias("leadsReaching"),
    )


def mart_trend(star: Star) -> DataFrame:
    m = evaluate(star, Query(["TotalLeads", "WonLeads"], ["YearMonth"]))
    return m.select(
        F.col("YearMonth").alias("yearMonth"), _stored_int("TotalLeads").alias("totalLeads"),
        _stored_int("WonLeads").alias("wonLeads"),
    )


def mart_rep(star: Star) -> DataFrame:
    m = evaluate(star, Query(["WonLeads", "LostLeads", "TotalLeads"], ["RepName"]))
    return m.select(
        F.col("RepName").alias("repName"), _stored_int("WonLeads").alias("wonLeads"),
        _stored_int("LostLeads").alias("lostLeads"), _stored_int("TotalLeads").alias("totalLeads"),
    )


def mart_source(star: Star) -> DataFrame:
    m = evaluate(star, Query(["TotalLeads", "WonLeads", "WonValue"], ["LeadSourceName"]))
    return m.select(
        F.col("LeadSourceName").alias("sourceName"), _stored_int("TotalLeads").alias("totalLeads"),
        _stored_int("WonLeads").alias("wonLeads"), _stored_float("WonValue").alias("wonValue"),
    )


REACH_LG_K = 13  # sketches of 2^13 cells: a standard error of 1.2%


def mart_reach(star: Star) -> DataFrame:
    """Who had an event in each month, stage, rep and source, as a sketch that counts leads once when merged.

    Events outside the calendar are left out.
    """
    month = F.floor(F.col("EnteredDateKey") / 100).alias("_month")
    sketches = star.fact_stage_event.groupBy(month, "StageKey", "RepKey", "LeadSourceKey").agg(
        F.hll_sketch_agg("LeadKey", REACH_LG_K).alias("leads"))
    months = star.dim_date.select(F.floor(F.col("DateKey") / 100).alias("_month"), "YearMonth").distinct()
    return (
        sketches.join(months, "_month")
        .join(star.dim_stage.select("StageKey", "StageName"), "StageKey")
        .join(star.dim_rep.select("RepKey", "RepName", "Showroom"), "RepKey", "left")
        .join(star.dim_lead_source.select("LeadSourceKey", "LeadSourceName"), "LeadSourceKey", "left")
        .select("YearMonth", "StageName", "RepName", "Showroom", "LeadSourceName", "leads")
    )


def reach_by_period(reach: DataFrame, reps: list[str] | None = None, sources: list[str] | None = None) -> DataFrame:
    """Estimated leads with an event per month, quarter and year, showroom and stage ('Any': in whatever stage).

    Reads the reach mart only. ``reps`` and ``sources`` are allowed names; none means all.
    """
    for column, allowed in (("RepName", reps), ("LeadSourceName", sources)):
        if allowed:
            reach = reach.where(F.col(column).isin(allowed))
    months = reach.groupBy("YearMonth", "Showroom", "StageName").agg(F.hll_union_agg("leads").alias("leads"))
    year, month = F.substring("YearMonth", 1, 4), F.substring("YearMonth", 6, 2).cast("int")
    quarter = F.concat(year, F.lit("-Q"), F.ceil(month / 3).cast("string"))
    periods = months.select(F.explode(F.array("YearMonth", quarter, year)).alias("period"), "Showroom", "StageName", "leads")
    stages = periods.select("period", "Showroom", F.explode(F.array("StageName", F.lit("Any"))).alias("StageName"), "leads")
    return stages.groupBy("period", "Showroom", "StageName").agg(
        F.hll_sketch_estimate(F.hll_union_agg("leads")).cast("bigint").alias("approxLeads"))


def gold_kpi_check(fact_lead: DataFrame) -> DataFrame:
    """Check row of a rebuilt lead fact: outcome counts, win percent, values, stalled."""
    won, lost = F.sum("IsWon"), F.sum("IsLost")
    pct = F.try_divide(won.cast("decimal(20,0)") * 100, F.nullif(won + lost, F.lit(0)).cast("decimal(20,0)"))
    return fact_lead.agg(
        won.cast("bigint").alias("WonLeads"),
        lost.cast("bigint").alias("LostLeads"),
        F.sum("IsOpen").cast("bigint").alias("OpenLeads"),
        F.round(pct, 1).cast("decimal(5,1)").alias("WinRatePct"),
        F.sum(F.when(F.col("IsWon") == 1, F.col("EstimatedValue"))).cast("decimal(22,2)").alias("WonValue"),
        F.sum(F.when(F.col("IsOpen") == 1, F.col("EstimatedValue"))).cast("decimal(22,2)").alias("PipelineValue"),
        F.sum("IsStalled").cast("bigint").alias("StalledLeads"),
    )
