"""Analyses over the gold star and the dashboard rows: cohorts, leaderboards, month ends, trust checks.

Per-lead results are aggregated by lead before any join, so a lead with very many events is
combined map-side; what is left per month, stage or member is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, date_key, key_date, year_month
from ..operators.events import one_per_id
from ..operators.measures import Query, evaluate
from .star import CALENDAR_DAYS, CALENDAR_START, STAGES, STALL_DAYS, Star

STAGE_NAMES = tuple(name for _, name, _ in STAGES)
STEPS = (("New", "Consult"), ("Consult", "Quote"), ("Quote", "Won"))
STAGE_KEYS = {name: key for _, name, key in STAGES}
CALENDAR_END = CALENDAR_START + dt.timedelta(days=CALENDAR_DAYS - 1)
IDLE_BOUNDS = (30, 90, 180, 365)
PERIODS = ("month", "quarter", "year")
PAGE_DIMS = {"stage": ("stageName", "funnel"), "rep": ("repName", "rep"), "source": ("sourceName", "source"),
             "month": ("yearMonth", "trend")}


def _in_calendar(key: str) -> Column:
    first, last = (int(d.strftime("%Y%m%d")) for d in (CALENDAR_START, CALENDAR_END))
    return F.col(key).between(first, last)


def _stage_name(key: str) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in STAGE_NAMES]), F.col(key).cast("int"))


def _bit(stage: str) -> Column:
    return F.lit(1 << STAGE_KEYS[stage])


def _lead_stages(events: DataFrame) -> DataFrame:
    """LeadKey and the bitmask of the stages it has events of."""
    bit = F.call_function("shiftleft", F.lit(1), F.col("StageKey"))
    return events.groupBy("LeadKey").agg(F.bit_or(bit).alias("_stages"))


def cohort_conversion(gold: Star) -> DataFrame:
    """Per month of creation and funnel step: leads that reached the first stage, and those that reached the next too.

    Leads without a day of creation belong to no cohort.
    """
    leads = gold.fact_lead.where(F.col("CreatedDateKey").isNotNull()).select(
        "LeadKey", year_month(key_date("CreatedDateKey")).alias("CohortMonth"))
    rows = leads.join(_lead_stages(gold.fact_stage_event), "LeadKey", "left")
    counts = []
    for start, end in STEPS:
        entered = F.col("_stages").bitwiseAND(_bit(start)) != 0
        both = entered & (F.col("_stages").bitwiseAND(_bit(end)) != 0)
        counts += [F.count_if(entered).alias(f"{start}_in"), F.count_if(both).alias(f"{start}_on")]
    steps = F.array(*[F.struct(F.lit(a).alias("FromStage"), F.lit(b).alias("ToStage"), F.col(f"{a}_in").alias("entered"),
                               F.col(f"{a}_on").alias("converted")) for a, b in STEPS])
    return rows.groupBy("CohortMonth").agg(*counts).select("CohortMonth", F.inline(steps)).withColumn(
        "conversion", F.try_divide(F.col("converted").cast("double"), F.col("entered")))


def rep_leaderboard(gold: Star, grain: str = "quarter") -> DataFrame:
    """Reps of each month, quarter or year ranked by the value they won in it; equal values share a place."""
    if grain not in PERIODS:
        raise ValueError(f"grain must be one of {PERIODS}")
    day = key_date("LastEventDateKey")
    period = {"month": year_month(day), "quarter": F.concat(F.year(day), F.lit("-Q"), F.quarter(day)),
              "year": F.year(day).cast("string")}[grain]
    closed = gold.fact_lead.where((F.col("IsWon") == 1) | (F.col("IsLost") == 1))
    value = F.when(F.col("IsWon") == 1, F.col("EstimatedValue"))
    per_rep = closed.join(gold.dim_rep.select("RepKey", "RepName"), "RepKey", "left").groupBy(
        period.alias("period"), "RepName").agg(
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(22,2)").alias("wonValue"),
        F.count_if(F.col("IsWon") == 1).alias("wonLeads"), F.count_if(F.col("IsLost") == 1).alias("lostLeads"))
    place = F.rank().over(Window.partitionBy("period").orderBy(F.col("wonValue").desc()))
    return per_rep.select("period", "RepName", place.cast("int").alias("place"), "wonValue",
                          (F.col("wonLeads") / (F.col("wonLeads") + F.col("lostLeads"))).alias("winRate"),
                          "wonLeads", "lostLeads")


def stage_month_measures(gold: Star) -> DataFrame:
    """Lead and event measures side by side per month and stage; a measure over nothing is NULL.

    Days outside the calendar fall in month NULL.
    """
    measures = ["TotalLeads", "StalledLeads", "PipelineValue", "WonInMonth", "LeadsReaching", "AvgDaysInStage"]
    return evaluate(gold, Query(measures, ["YearMonth", "StageName"])).withColumnRenamed("LeadsReaching", "LeadsReachingStage")


def pipeline_month_end(gold: Star, as_of) -> DataFrame:
    """Leads and their value per stage as they stood at each month's end before ``as_of``.

    A lead's last event of a month moves it from the stage it was in to a new one. The moves,
    summed per month and stage, are added up over the months.
    """
    spark = gold.fact_lead.sparkSession
    last = as_date(as_of).replace(day=1) - dt.timedelta(days=1)
    first = (CALENDAR_START.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    day = key_date("EnteredDateKey")
    per_month = gold.fact_stage_event.where(day <= F.lit(last)).groupBy(
        "LeadKey", F.greatest(F.last_day(day), F.lit(first)).alias("MonthEnd")).agg(
        F.max(F.struct("EnteredDateKey", "StageKey"))["StageKey"].alias("_to"))
    moves = per_month.withColumn("_from", F.lag("_to").over(Window.partitionBy("LeadKey").orderBy("MonthEnd"))).where(
        F.col("_from").isNull() | (F.col("_from") != F.col("_to")))
    value = F.coalesce("EstimatedValue", F.lit(0)).cast("decimal(18,2)")
    both = F.array(F.struct(F.col("_to").alias("StageKey"), F.lit(1).alias("n")),
                   F.struct(F.col("_from").alias("StageKey"), F.lit(-1).alias("n")))
    changes = moves.join(gold.fact_lead.select("LeadKey", value.alias("_value")), "LeadKey").select(
        "MonthEnd", "_value", F.inline(both)).where(F.col("StageKey").isNotNull()).groupBy("MonthEnd", "StageKey").agg(
        F.sum("n").alias("_n"), F.sum(F.when(F.col("n") > 0, F.col("_value")).otherwise(-F.col("_value"))).alias("_v"))
    months = F.sequence(F.lit(first.replace(day=1)), F.lit(last), F.expr("interval 1 month"))
    grid = spark.range(0 if last < first else 1).select(F.explode(months).alias("_m")).select(
        F.last_day("_m").alias("MonthEnd"), F.explode(F.array(*[F.lit(k) for k in STAGE_KEYS.values()])).alias("StageKey"))
    so_far = Window.partitionBy("StageKey").orderBy("MonthEnd").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(changes, ["MonthEnd", "StageKey"], "left").select(
        "MonthEnd", _stage_name("StageKey").alias("StageName"),
        F.coalesce(F.sum("_n").over(so_far), F.lit(0)).cast("bigint").alias("Leads"),
        F.coalesce(F.sum("_v").over(so_far), F.lit(0)).cast("decimal(22,2)").alias("Value"))


def _checks(rows: DataFrame, checks: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One row per named (examined, failing) pair of conditions, all counted in one pass."""
    counts = rows.agg(*[F.count_if(seen).alias(f"{n}_seen") for n, (seen, _) in checks.items()],
                      *[F.count_if(seen & bad).alias(f"{n}_bad") for n, (seen, bad) in checks.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("checkName"), F.col(f"{n}_seen").alias("checked"), F.col(f"{n}_bad").alias("failed"))
        for n in checks])))


def trust_report(gold: Star, stage_events: DataFrame, live_leads: DataFrame, as_of) -> DataFrame:
    """Rows examined and failing per check of the star: repeated keys, unknown members, impossible dates, misfit events."""
    every, won = F.lit(True), F.col("IsWon") == 1
    leads = gold.fact_lead.join(_lead_stages(gold.fact_stage_event), "LeadKey", "left")
    current = F.call_function("shiftleft", F.lit(1), F.col("CurrentStageKey"))
    on_leads = _checks(leads, {
        "unknown_rep": (every, F.col("RepKey") == 0),
        "unknown_source": (every, F.col("LeadSourceKey") == 0),
        "created_off_calendar": (every, ~_in_calendar("CreatedDateKey")),
        "no_stage_event": (every, F.coalesce("_stages", F.lit(0)).bitwiseAND(current) == 0),
        "won_undated": (won, F.col("WonDateKey").isNull()),
        "won_in_future": (won, F.col("WonDateKey") > date_key(F.lit(as_date(as_of)))),
    })
    shared = gold.fact_lead.groupBy("LeadBK").agg(F.count(F.lit(1)).alias("n"))
    repeated = (F.col("n") > 1) & F.col("LeadBK").isNotNull()
    on_events = _checks(gold.fact_stage_event, {
        "event_undated": (every, F.col("EnteredDateKey").isNull()),
        "negative_duration": (every, F.col("DurationDays") < 0),
    })
    per_lead = one_per_id(stage_events).groupBy("lead_id").agg(F.count(F.lit(1)).alias("n"))
    known = live_leads.select(F.col("id").alias("lead_id"), F.lit(True).alias("_known")).distinct()
    orphan = F.col("lead_id").isNotNull() & F.col("_known").isNull()

    def summed(rows: DataFrame, name: str, bad: Column) -> DataFrame:
        return rows.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("checked"),
                        F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).alias("failed")).select(
            F.lit(name).alias("checkName"), "checked", "failed")

    return on_leads.unionByName(on_events).unionByName(summed(shared, "repeated_lead", repeated)).unionByName(
        summed(per_lead.join(known, "lead_id", "left"), "orphan_event", orphan))


def stalled_by_age(rows: DataFrame, bounds: tuple[int, ...] = IDLE_BOUNDS) -> DataFrame:
    """Stalled dashboard rows per stage, rep and span of idle days (``bounds`` are the spans' last days)."""
    lows = (STALL_DAYS + 1, *[b + 1 for b in bounds])
    span = F.lit(f"{lows[-1]}+")
    for low, high in reversed(list(zip(lows, bounds))):
        span = F.when(F.col("daysIdle") <= high, f"{low}-{high}").otherwise(span)
    return rows.where(F.col("isStalled") == 1).groupBy("stageName", "repName", span.alias("idleSpan")).agg(
        F.count(F.lit(1)).alias("leads"), F.sum("estimatedValue").cast("decimal(28,2)").alias("value"),
        F.max("daysIdle").alias("longestIdle"))


def drill_breakdowns(rows: DataFrame, dim: str | None = None, value: str | None = None) -> DataFrame:
    """Each drill page (a stage, rep, source or month) broken down by the three other dimensions.

    Rows are first combined per stage, rep, source and month; only those cells are dealt out to
    their pages. The funnel lists all five stages, with zeros where a page has no lead.
    """
    cells = rows.groupBy(*[c for c, _ in PAGE_DIMS.values()]).agg(
        F.count(F.lit(1)).alias("_all"), F.sum("isWon").alias("_won"), F.sum("isLost").alias("_lost"),
        F.sum(F.when(F.col("isWon") == 1, F.col("estimatedValue"))).alias("_value"))
    pages = {d: c for d, (c, _) in PAGE_DIMS.items() if dim in (None, d)}

    def entry(page: str, column: str, visual: str, member: Column, own: Column) -> Column:
        return F.struct(F.lit(page).alias("dim"), F.col(column).alias("value"), F.lit(visual).alias("visual"),
                        member.alias("member"), own.alias("_own"))

    entries = [entry(d, c, visual, F.col(other), F.lit(True))
               for d, c in pages.items() for o, (other, visual) in PAGE_DIMS.items() if o != d]
    entries += [entry(d, c, "funnel", F.lit(name), F.lit(False))
                for d, c in pages.items() if d != "stage" for name in STAGE_NAMES]
    dealt = cells.select("_all", "_won", "_lost", "_value", F.inline(F.array(*entries))).where(F.col("value").isNotNull())
    if value is not None:
        dealt = dealt.where(F.col("value") == F.lit(value))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_own"), F.col(column))), F.lit(0))

    return dealt.groupBy("dim", "value", "visual", "member").agg(
        total("_all").cast("bigint").alias("totalLeads"), total("_won").cast("bigint").alias("wonLeads"),
        F.coalesce(F.try_divide(total("_won").cast("double"), total("_won") + total("_lost")), F.lit(0.0)).alias("winRate"),
        total("_value").cast("double").alias("wonValue"))


def stored_dashboard(kpi: DataFrame, funnel: DataFrame, trend: DataFrame, rep: DataFrame, source: DataFrame) -> DataFrame:
    """The governed dashboard from its stored marts: one row per visual, member in display order, and measure."""
    closed = F.col("wonLeads") + F.col("lostLeads")
    rep = rep.withColumn("winRate", F.coalesce(F.try_divide(F.col("wonLeads").cast("double"), closed), F.lit(0.0)))
    newest = kpi.orderBy(F.col("refreshedAt").desc_nulls_last(), F.col("id").desc()).limit(1)

    def visual(name: str, mart: DataFrame, member: Column, order: list[Column], measures: list[str]) -> DataFrame:
        placed = mart.withColumn("member", member).withColumn(
            "position", F.row_number().over(Window.orderBy(*order, F.col("member").asc())).cast("int"))
        return placed.select("position", "member", *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
            ["position", "member"], measures, "measure", "value").select(
            F.lit(name).alias("visual"), "position", "member", "measure", "value")

    parts = [
        visual("kpi", newest, F.lit("all"), [], ["totalLeads", "wonLeads", "lostLeads", "openLeads", "pipelineValue",
                                                 "wonValue", "stalledLeads"]),
        visual("funnel", funnel, F.col("stageName"), [F.col("stageOrder").asc()], ["leadsReaching"]),
        visual("trend", trend, F.col("yearMonth"), [F.col("yearMonth").asc_nulls_last()], ["totalLeads", "wonLeads"]),
        visual("rep", rep, F.col("repName"), [F.col("winRate").desc()], ["winRate", "wonLeads", "totalLeads"]),
        visual("source", source, F.col("sourceName"), [F.col("totalLeads").desc()], ["totalLeads", "wonLeads", "wonValue"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
