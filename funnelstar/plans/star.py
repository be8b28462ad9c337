"""Gold star schema: dimensions, the lead fact and the stage-event fact.

History leads come from silver's clean rows; live leads from the operational lead table.
Small dimensions (stage, date, rep, source) are bounded: stages and calendar days are fixed,
and rep / source members are canonical values of the rule table (plus Unknown), so they are
broadcast. Fact keys are dense over a total order and assigned without a single-task window
(see ``operators.keys``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, date_key, utc_date
from ..operators.events import one_per_id, reached_mask
from ..operators.keys import dense_keys
from ..operators.skew import salted_join
from ..session import materialize
from .silver import DEFAULT_AS_OF

# Funnel stages: code, display name, key (= funnel order).
STAGES = (("new", "New", 1), ("consult", "Consult", 2), ("quote", "Quote", 3), ("won", "Won", 4), ("lost", "Lost", 5))
OPEN_STAGES = ("new", "consult", "quote")
# Calendar of the date dimension: 2023-01-01 and the following 1826 days (through 2027-12-31).
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_DAYS = 1826
# Days without a stage change after which an open lead counts as stalled.
STALL_DAYS = 14
# Days after the consult at which a quote is assumed, and after creation when no consult is known.
QUOTE_AFTER_CONSULT_DAYS = 7
QUOTE_AFTER_CREATED_DAYS = 12
# History leads whose events are counted together.
LEADS_PER_BLOCK = 100_000

FACT_LEAD_COLUMNS = (
    "LeadKey", "LeadBK", "CustomerName", "RepKey", "LeadSourceKey", "CurrentStageKey", "CreatedDateKey",
    "WonDateKey", "ProjectType", "EstimatedValue", "IsWon", "IsLost", "IsOpen", "LastEventDateKey",
    "IsStalled", "SourceSystem",
)
FACT_EVENT_COLUMNS = (
    "StageEventKey", "LeadKey", "StageKey", "EnteredDateKey", "DurationDays", "RepKey", "LeadSourceKey",
    "SourceSystem",
)


def stage_key(code: str | Column) -> Column:
    """Stage code -> key 1..5 (NULL for anything else)."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for name, _, key in STAGES:
        expr = F.when(c == name, F.lit(key)) if expr is None else expr.when(c == name, F.lit(key))
    return expr


def dim_stage(spark: SparkSession) -> DataFrame:
    rows = [(key, label, key) for _, label, key in STAGES]
    return spark.createDataFrame(rows, "StageKey int, StageName string, StageOrder int")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Calendar dimension generated from a day sequence (no join)."""
    d = F.col("Date")
    return (
        spark.range(days)
        .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("Date"))
        .select(
            date_key(d).alias("DateKey"), d,
            F.year(d).alias("Year"),
            F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("Quarter"),
            F.month(d).alias("MonthNumber"),
            F.date_format(d, "MMMM").alias("MonthName"),
            F.date_format(d, "yyyy-MM").alias("YearMonth"),
            F.date_format(d, "EEEE").alias("DayOfWeek"),
            F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).alias("IsWeekend"),
        )
    )


def _member_dim(members: DataFrame, name_col: str, key_col: str, attr: DataFrame, attr_col: str,
                out_attr: str) -> DataFrame:
    """Members plus 'Unknown' at key 0, others 1..n in binary name order; attribute by exact name."""
    names = members.select(F.col(name_col)).where(F.col(name_col).isNotNull())
    names = names.unionByName(members.sparkSession.createDataFrame([("Unknown",)], f"{name_col} string")).distinct()
    attrs = attr.groupBy(F.col("name").alias(name_col)).agg(F.min(attr_col).alias(out_attr))
    ranked = names.withColumn(
        key_col,
        (F.row_number().over(Window.orderBy(F.col(name_col) != "Unknown", F.col(name_col))) - 1).cast("int"),
    )
    out = ranked.join(attrs, name_col, "left")
    return out.withColumn(
        out_attr, F.when(F.col(name_col) == "Unknown", F.lit("unknown")).otherwise(F.coalesce(out_attr, F.lit("unknown")))
    )


def _live_members(leads: DataFrame, table: DataFrame, fk: str, name_col: str) -> DataFrame:
    return leads.select(fk).distinct().join(
        table.select(F.col("id").alias(fk), F.col("name").alias(name_col)), fk, "inner").select(name_col)


def dim_rep(clean_rows: DataFrame, reps: DataFrame, live_leads: DataFrame | None = None) -> DataFrame:
    """Rep dimension from history members; Showroom of the rep with that exact name.

    With ``live_leads``, reps that only live leads name become members too, so live rows of a
    new rep get their own key instead of Unknown.
    """
    members = clean_rows.select("RepName")
    if live_leads is not None:
        members = members.unionByName(_live_members(live_leads, reps, "rep_id", "RepName"))
    d = _member_dim(members, "RepName", "RepKey", reps, "showroom", "Showroom")
    return d.select("RepKey", "RepName", "Showroom", F.lit(1).alias("IsActive"), F.lit("hist").alias("SourceSystem"))


def dim_lead_source(clean_rows: DataFrame, sources: DataFrame, live_leads: DataFrame | None = None) -> DataFrame:
    """Lead source dimension from history members; Channel of the source with that exact name.

    With ``live_leads``, sources that only live leads name become members too.
    """
    members = clean_rows.select("LeadSourceName")
    if live_leads is not None:
        members = members.unionByName(_live_members(live_leads, sources, "leadSource_id", "LeadSourceName"))
    d = _member_dim(members, "LeadSourceName", "LeadSourceKey", sources, "channel", "Channel")
    return d.select("LeadSourceKey", "LeadSourceName", "Channel")


def _flags(stage: Column) -> list[Column]:
    return [
        F.when(stage == "won", 1).otherwise(0).alias("IsWon"),
        F.when(stage == "lost", 1).otherwise(0).alias("IsLost"),
        F.when(stage.isin(*OPEN_STAGES), 1).otherwise(0).alias("IsOpen"),
    ]


def _stalled(as_of) -> Column:
    d = F.lit(as_date(as_of))
    return F.when((F.col("IsOpen") == 1) & (F.datediff(d, F.col("_last_event")) > STALL_DAYS), 1).otherwise(0)


def history_arm(clean_rows: DataFrame, reps_dim: DataFrame, sources_dim: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unkeyed history fact rows, carrying the dates the synthesized events need."""
    stage = F.col("Stage")
    last_event = F.coalesce(
        F.when(stage == "won", F.col("WonDate"))
        .when(stage == "lost", F.col("LastUpdated"))
        .when(stage == "quote", F.date_add("ConsultDate", QUOTE_AFTER_CONSULT_DAYS))
        .when(stage == "consult", F.col("ConsultDate"))
        .when(stage == "new", F.col("CreatedDate")),
        F.col("CreatedDate"),
    )
    rep = F.broadcast(reps_dim.select("RepName", "RepKey"))
    src = F.broadcast(sources_dim.select("LeadSourceName", "LeadSourceKey"))
    rows = clean_rows.join(rep, "RepName", "left").join(src, "LeadSourceName", "left")
    out = rows.select(
        F.concat(F.lit("hist:"), F.col("LeadId")).alias("LeadBK"),
        "CustomerName",
        F.coalesce("RepKey", F.lit(0)).alias("RepKey"),
        F.coalesce("LeadSourceKey", F.lit(0)).alias("LeadSourceKey"),
        stage_key(stage).cast("int").alias("CurrentStageKey"),
        date_key("CreatedDate").alias("CreatedDateKey"),
        date_key("WonDate").alias("WonDateKey"),
        "ProjectType",
        F.col("EstimatedValue").cast("decimal(12,2)").alias("EstimatedValue"),
        *_flags(stage),
        last_event.alias("_last_event"),
        F.lit("hist").alias("SourceSystem"),
        F.col("Stage").alias("_stage"),
        F.col("CreatedDate").alias("_created"),
        F.col("ConsultDate").alias("_consult"),
        F.col("WonDate").alias("_won"),
        F.col("LastUpdated").alias("_last_updated"),
    )
    return out.withColumn("IsStalled", _stalled(as_of))


def live_arm(leads: DataFrame, reps: DataFrame, sources: DataFrame, reps_dim: DataFrame, sources_dim: DataFrame,
             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unkeyed live fact rows: operational leads resolved to history dimension keys (else 0)."""
    rep_keys = reps.select(F.col("id").alias("rep_id"), F.col("name").alias("RepName")).join(
        F.broadcast(reps_dim.select("RepName", "RepKey")), "RepName", "inner"
    ).select("rep_id", "RepKey")
    src_keys = sources.select(F.col("id").alias("leadSource_id"), F.col("name").alias("LeadSourceName")).join(
        F.broadcast(sources_dim.select("LeadSourceName", "LeadSourceKey")), "LeadSourceName", "inner"
    ).select("leadSource_id", "LeadSourceKey")
    rows = leads.join(rep_keys, "rep_id", "left").join(src_keys, "leadSource_id", "left")
    stage = F.col("stage")
    out = rows.select(
        F.concat(F.lit("live:"), F.col("id")).alias("LeadBK"),
        F.col("customerName").alias("CustomerName"),
        F.coalesce("RepKey", F.lit(0)).alias("RepKey"),
        F.coalesce("LeadSourceKey", F.lit(0)).alias("LeadSourceKey"),
        stage_key(stage).cast("int").alias("CurrentStageKey"),
        date_key(utc_date("createdAt")).alias("CreatedDateKey"),
        F.when(stage == "won", date_key(utc_date("updatedAt"))).alias("WonDateKey"),
        F.col("projectType").alias("ProjectType"),
        F.col("estimatedValue").try_cast("decimal(12,2)").alias("EstimatedValue"),
        *_flags(stage),
        utc_date("updatedAt").alias("_last_event"),
        F.lit("live").alias("SourceSystem"),
    )
    return out.withColumn("IsStalled", _stalled(as_of))


# Fact columns that break ties between rows sharing a business key, in this order.
FACT_TIEBREAK = ("CustomerName", "RepKey", "LeadSourceKey", "CurrentStageKey", "CreatedDateKey", "WonDateKey",
                 "ProjectType", "EstimatedValue", "_last_event", "_consult", "_last_updated")


def _key_fact(arms: DataFrame) -> DataFrame:
    keyed = dense_keys(arms, ["SourceSystem", "LeadBK"], "LeadKey", tiebreak=list(FACT_TIEBREAK))
    return keyed.withColumn("LastEventDateKey", date_key("_last_event"))


def fact_columns(keyed: DataFrame) -> DataFrame:
    return keyed.select(*FACT_LEAD_COLUMNS)


def _reached_stages() -> Column:
    """Stage and date of each event that a history fact row stands for."""
    stage = F.col("_stage")
    quote_date = F.coalesce(F.date_add("_consult", QUOTE_AFTER_CONSULT_DAYS), F.date_add("_created", QUOTE_AFTER_CREATED_DAYS))

    def ev(k: int, d: Column, cond: Column) -> Column:
        return F.when(cond, F.struct(F.lit(k).alias("StageKey"), d.alias("EnteredDate")))

    events = F.array(
        ev(1, F.col("_created"), F.lit(True)),
        ev(2, F.col("_consult"), F.col("_consult").isNotNull()),
        ev(3, quote_date, stage.isin("won", "lost", "quote")),
        ev(4, F.col("_won"), stage == "won"),
        ev(5, F.col("_last_updated"), stage == "lost"),
    )
    return F.filter(events, lambda e: e.isNotNull())


def history_leads(keyed_hist: DataFrame) -> DataFrame:
    """History fact rows with the bitmask of the stages they reached, without building their events."""
    bits = F.aggregate(_reached_stages(), F.lit(0), lambda mask, e: mask.bitwiseOR(F.call_function("shiftleft", F.lit(1), e["StageKey"])))
    return keyed_hist.select(*FACT_LEAD_COLUMNS, bits.alias("ReachedMask"))


def history_events(keyed_hist: DataFrame) -> DataFrame:
    """One synthesized event per reached stage of each history fact row, keyed from 1 by (LeadKey, StageKey).

    A lead's events and the days between them come from its own row, so only leads are put in order, never
    events: each block of leads starts after the events of the blocks before it.
    """
    dates = ["_stage", "_created", "_consult", "_won", "_last_updated"]
    leads = keyed_hist.select(
        "LeadKey", "RepKey", "LeadSourceKey", *dates, F.size(_reached_stages()).alias("_n"),
        F.floor(F.col("LeadKey") / LEADS_PER_BLOCK).alias("_block"),
    )
    # One row per block, so the window without partitions and the broadcast stay small.
    blocks = leads.groupBy("_block").agg(F.sum("_n").alias("_in_block"))
    starts = blocks.select("_block", (F.sum("_in_block").over(Window.orderBy("_block")) - F.col("_in_block")).alias("_start"))
    upto = F.sum("_n").over(Window.partitionBy("_block").orderBy("LeadKey"))
    numbered = leads.withColumn("_before", upto - F.col("_n")).join(F.broadcast(starts), "_block")
    events = numbered.withColumn("_events", _reached_stages()).select("*", F.posexplode("_events").alias("_at", "_e"))
    entered, following = F.col("_e.EnteredDate"), F.get("_events", F.col("_at") + 1)["EnteredDate"]
    return events.select(
        (F.col("_start") + F.col("_before") + F.col("_at") + 1).cast("int").alias("StageEventKey"), "LeadKey",
        F.col("_e.StageKey").alias("StageKey"), date_key(entered).alias("EnteredDateKey"),
        F.datediff(following, entered).cast("int").alias("DurationDays"),
        "RepKey", "LeadSourceKey", F.lit("hist").alias("SourceSystem"),
    )


def live_events(stage_events: DataFrame, keyed_live: DataFrame) -> DataFrame:
    """Operational stage events (one per id, first mirrored version) attached to live fact rows; events of unknown leads drop out.

    The join is on the lead's business key. A lead holding a large share of all events makes a
    hot key on the event side, so the join splits hot keys (``salted_join``).
    """
    # Feeds the hot-key count, the range sampling and the key write: computed once.
    first = materialize(one_per_id(stage_events.select("id", "lead_id", "stage", "enteredAt", "mirroredAt")).drop("mirroredAt"),
                        "live_events")
    leads = keyed_live.select("LeadKey", "LeadBK", "RepKey", "LeadSourceKey")
    ev = salted_join(first.withColumn("LeadBK", F.concat(F.lit("live:"), F.col("lead_id"))), leads, "LeadBK", "inner")
    return ev.select(
        "LeadKey", stage_key("stage").cast("int").alias("StageKey"),
        utc_date("enteredAt").alias("EnteredDate"),
        F.col("enteredAt").alias("_entered_ts"), F.col("id").alias("_event_id"),
        "RepKey", "LeadSourceKey", F.lit("live").alias("SourceSystem"),
    )


def key_events(events: DataFrame, start: int = 1) -> DataFrame:
    """StageEventKey from ``start`` by (LeadKey, StageKey, entered time, event id); DurationDays to the lead's next event."""
    order = [F.col("LeadKey").asc(), F.col("StageKey").asc(), F.col("_entered_ts").asc(), F.col("_event_id").asc()]
    keyed = dense_keys(events, order, "StageEventKey", start, following=["LeadKey", "EnteredDate"])
    days = F.datediff(F.col("next_EnteredDate"), F.col("EnteredDate")).cast("int")
    return keyed.select(
        "StageEventKey", "LeadKey", "StageKey", date_key("EnteredDate").alias("EnteredDateKey"),
        F.when(F.col("next_LeadKey") == F.col("LeadKey"), days).alias("DurationDays"),
        "RepKey", "LeadSourceKey", "SourceSystem",
    )


@dataclass
class Star:
    """The built star: dimensions and facts.

    Events are by far the largest table, so their fact is built when it is first read.
    """

    dim_stage: DataFrame
    dim_date: DataFrame
    dim_rep: DataFrame
    dim_lead_source: DataFrame
    fact_lead: DataFrame
    build_events: Callable[[], DataFrame]
    build_history: Callable[[], DataFrame] | None = None

    @cached_property
    def fact_stage_event(self) -> DataFrame:
        return self.build_events()

    @cached_property
    def history_leads(self) -> DataFrame:
        """The lead fact's history rows and the bitmask of the stages that each reached."""
        if self.build_history:
            return self.build_history()
        leads = self.fact_lead.where(F.col("SourceSystem") == "hist")
        events = self.fact_stage_event.where(F.col("SourceSystem") == "hist")
        return leads.join(reached_mask(leads, events), "LeadKey", "left")


def build_star(spark: SparkSession, clean_rows: DataFrame, reps: DataFrame, sources: DataFrame,
               live_leads: DataFrame | None = None, stage_events: DataFrame | None = None,
               as_of=DEFAULT_AS_OF, materialize_clean: bool = False, live_members: bool = False) -> Star:
    """History-only star (no live inputs) or the gold rebuild (history united with live rows).

    ``clean_rows`` feeds both dimensions and the history arm; pass a written table, or set
    ``materialize_clean`` to compute it once into the shared work folder first. Dimensions
    hold history members only (a live lead of a rep unknown to history gets key 0) unless
    ``live_members`` adds the members live leads name.
    """
    if materialize_clean:
        clean_rows = materialize(clean_rows)
    extra = live_leads if live_members else None
    # Both member dimensions are used by both fact arms and every downstream view: written once.
    rdim = materialize(dim_rep(clean_rows, reps, extra), "DimRep")
    sdim = materialize(dim_lead_source(clean_rows, sources, extra), "DimLeadSource")
    arms = history_arm(clean_rows, rdim, sdim, as_of)
    if live_leads is not None:
        arms = arms.unionByName(live_arm(live_leads, reps, sources, rdim, sdim, as_of), allowMissingColumns=True)
    keyed = _key_fact(arms)
    history = keyed.where(F.col("SourceSystem") == "hist")

    def build_events() -> DataFrame:
        events = history_events(history)
        if stage_events is None:
            return events
        # History leads have the lowest keys, so live events follow all of theirs.
        last = history.agg(F.sum(F.size(_reached_stages()))).first()[0] or 0
        live = live_events(stage_events, keyed.where(F.col("SourceSystem") == "live"))
        return events.unionByName(key_events(live, start=last + 1))

    return Star(
        dim_stage=dim_stage(spark),
        dim_date=dim_date(spark),
        dim_rep=rdim,
        dim_lead_source=sdim,
        fact_lead=fact_columns(keyed),
        build_events=build_events,
        build_history=lambda: history_leads(history),
    )
