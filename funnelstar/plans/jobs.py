"""Jobs that keep a warehouse: history build, refresh, gated refresh, board batches, gold brought up to date.

Each job writes its tables beside the visible ones and publishes them together, so readers see the result
of a whole job or none of it, and a job that is run again over the same input leaves equal tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import board
from ..operators.keys import dense_keys
from ..session import materialize
from ..sources.export import read_export_parquet
from ..sources.sinks import with_fresh_ids
from ..sources.tables import Tables, table_path
from ..sources.warehouse import Draft, Warehouse
from . import marts, silver
from .star import FACT_LEAD_COLUMNS, Star, build_star, date_key, key_events, live_arm, live_events

LEADS_PER_PART = 1_000_000  # keys whose facts are replaced together
CHECKS = ("history_present", "lead_key_unique", "events_have_lead", "mart_matches_gold")


def layer_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """One (step, rows) row per layer, as a union of labelled counts."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(step).alias("step"), "rows")
             for step, df in layers.items()]
    return reduce(DataFrame.unionByName, parts)


def _part(leads_per_part: int) -> Column:
    return F.floor(F.col("LeadKey") / F.lit(leads_per_part)).cast("string")


def put_star(draft: Draft, star: Star, leads_per_part: int = LEADS_PER_PART) -> Star:
    """Write all tables of the star. The facts are cut by lead key, so a later refresh can replace some leads only."""
    for name, table in (("DimStage", star.dim_stage), ("DimDate", star.dim_date), ("DimRep", star.dim_rep),
                        ("DimLeadSource", star.dim_lead_source)):
        draft.put(name, table)
    draft.put("FactLead", star.fact_lead, _part(leads_per_part), in_order=True)
    draft.put("FactStageEvent", star.fact_stage_event, _part(leads_per_part), in_order=True)
    return replace(read_star(draft), build_history=star.build_history)


def read_star(draft: Draft) -> Star:
    """The star as it stands after the draft's changes."""
    return Star(
        dim_stage=draft.read("DimStage"), dim_date=draft.read("DimDate"), dim_rep=draft.read("DimRep"),
        dim_lead_source=draft.read("DimLeadSource"), fact_lead=draft.read("FactLead"),
        build_events=lambda: draft.read("FactStageEvent"),
    )


def history_star_build(spark: SparkSession, tables_dir: str, wh: Warehouse, as_of=silver.DEFAULT_AS_OF) -> DataFrame:
    """Export -> bronze -> staged -> quarantine / clean -> dims -> facts; returns the layer check."""
    t, draft = Tables(spark, tables_dir), wh.draft(spark)
    bronze = draft.put("bronze_historical_leads", read_export_parquet(spark, table_path(tables_dir, "lead_export")))
    staged = draft.put("silver_lead_stage", silver.stage_export(bronze, t.conform_rules))
    quarantined = draft.put("silver_lead_quarantine", silver.quarantine(staged, as_of))
    clean = draft.put("silver_lead_clean", silver.clean(staged, as_of))
    star = put_star(draft, build_star(spark, clean, t.reps, t.lead_sources, as_of=as_of))
    draft.publish()
    return layer_counts({
        "bronze": bronze, "staged": staged, "quarantine": quarantined, "clean": clean,
        "fact_lead": star.fact_lead, "fact_stage_event": star.fact_stage_event,
    })


def rebuild_gold(draft: Draft, export: DataFrame, t: Tables, as_of=silver.DEFAULT_AS_OF,
                 leads_per_part: int = LEADS_PER_PART) -> Star:
    """Clean history united with live leads and events, written whole."""
    clean = draft.put("silver_lead_clean", silver.clean(silver.stage_export(export, t.conform_rules), as_of))
    star = build_star(draft.spark, clean, t.reps, t.lead_sources, *live_tables(draft, t), as_of)
    return put_star(draft, star, leads_per_part)


def live_tables(draft: Draft, t: Tables) -> tuple[DataFrame, DataFrame]:
    """Live leads and their stage events: those that board batches changed if any were stored, else as mirrored."""
    return tuple(draft.read(name) if name in draft else mirrored
                 for name, mirrored in (("Lead", t.app_leads), ("StageEvent", t.stage_events)))


MART_BUILDERS = {
    "MetricKpi": marts.mart_kpi, "MetricFunnel": marts.mart_funnel, "MetricTrend": marts.mart_trend,
    "MetricRep": marts.mart_rep, "MetricSource": marts.mart_source,
}


def _put_marts(draft: Draft, star: Star, as_of, skip_model: bool, stamp: dt.datetime | None) -> DataFrame:
    lead_mart = draft.put("MetricLead", with_fresh_ids(marts.metric_lead(star, as_of)))
    if not skip_model:
        when = stamp or dt.datetime.now(dt.timezone.utc)
        for name, build in MART_BUILDERS.items():
            draft.put(name, with_fresh_ids(build(star), when if name == "MetricKpi" else None))
    return lead_mart


def refresh_run(spark: SparkSession, tables_dir: str, wh: Warehouse, as_of=silver.DEFAULT_AS_OF, skip_gold: bool = False,
                skip_model: bool = False, stamp: dt.datetime | None = None) -> DataFrame:
    """Rebuild gold (or take the stored one), replace the lead mart, then the five marts (unless skipped).

    Returns the log row of the lead mart: leads, won, lost.
    """
    draft = wh.draft(spark)
    if skip_gold:
        star = read_star(draft)
    else:
        star = rebuild_gold(draft, read_export_parquet(spark, table_path(tables_dir, "lead_export")), Tables(spark, tables_dir), as_of)
    lead_mart = _put_marts(draft, star, as_of, skip_model, stamp)
    draft.publish()
    return lead_mart.agg(
        F.count(F.lit(1)).cast("bigint").alias("leads"),
        F.coalesce(F.sum("isWon"), F.lit(0)).cast("bigint").alias("won"),
        F.coalesce(F.sum("isLost"), F.lit(0)).cast("bigint").alias("lost"),
    )


def _checks(star: Star, kpi: DataFrame) -> dict[str, bool]:
    leads = star.fact_lead
    counts = leads.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("IsWon"), F.lit(0)), F.coalesce(F.sum("IsLost"), F.lit(0)),
        F.coalesce(F.sum("IsOpen"), F.lit(0)), F.count_if(F.col("SourceSystem") == "hist")).first()
    shown = kpi.select("totalLeads", "wonLeads", "lostLeads", "openLeads").first()
    return dict(zip(CHECKS, (
        counts[4] > 0,
        leads.groupBy("LeadKey").count().where("count > 1").isEmpty(),
        star.fact_stage_event.join(leads, "LeadKey", "left_anti").isEmpty(),
        shown is not None and tuple(shown) == tuple(counts)[:4],
    )))


def gated_refresh(spark: SparkSession, export: DataFrame, t: Tables, wh: Warehouse, as_of=silver.DEFAULT_AS_OF) -> DataFrame:
    """Rebuild gold and marts beside the visible ones and publish them only if every check holds.

    Returns a row for each check: passed, published (all tables became visible) and visibleLeads, the rows of
    the lead fact that readers see afterwards.
    """
    draft = wh.draft(spark)
    star = rebuild_gold(draft, export, t, as_of)
    _put_marts(draft, star, as_of, False, None)
    passed = _checks(star, draft.read("MetricKpi"))
    if all(passed.values()):
        draft.publish()
    visible = wh.read(spark, "FactLead").count() if wh.has(spark, "FactLead") else 0
    rows = [(name, ok, all(passed.values()), visible) for name, ok in passed.items()]
    return spark.createDataFrame(rows, "checkName string, passed boolean, published boolean, visibleLeads bigint")


def apply_board_batch(draft: Draft, t: Tables, actions: DataFrame) -> DataFrame:
    """Carry a batch of board actions into the stored live leads and return the stage events it appended.

    The first batch starts from the mirrored tables. Changed leads, new events and the ids of the batch's
    actions belong to one draft: a batch that was interrupted before it was published has changed nothing, and one
    that comes again, in whole or in part, finds its actions done.
    """
    leads, events = live_tables(draft, t)
    done = draft.read("BoardAction") if "BoardAction" in draft else None
    new = actions if done is None else actions.join(done, "action_id", "left_anti")
    if new.isEmpty():
        return _as_stage_events(draft.spark.createDataFrame([], "action_id string, lead_id string, stage string, enteredAt timestamp"))
    batch = board.apply_board_actions(leads, new)
    added = materialize(_as_stage_events(batch.events), "batch_events")
    draft.put("Lead", batch.leads)
    if "StageEvent" not in draft:
        draft.put("StageEvent", events)
    draft.append("StageEvent", added)
    draft.append("BoardAction", batch.processed)
    return added


def _as_stage_events(moves: DataFrame) -> DataFrame:
    """The events of board actions in the shape of mirrored ones: the action gives the id, and it is mirrored at once."""
    return moves.select(F.col("action_id").alias("id"), "lead_id", "stage", "enteredAt",
                        F.lit(None).cast("string").alias("note"), F.col("enteredAt").alias("mirroredAt"))


def update_gold(draft: Draft, t: Tables, new_events: DataFrame, as_of=silver.DEFAULT_AS_OF,
                leads_per_part: int = LEADS_PER_PART) -> None:
    """Bring the stored facts up to date with the live leads and ``new_events`` instead of building them anew.

    Stored leads keep their key; new ones go on after the greatest, by business key. Leads whose row changed or
    that have new events get all their events, and the days between them, anew, under keys after the greatest.
    Only parts of the facts that hold such leads are written; history leads have the lowest keys and stay.
    ``leads_per_part`` must be that of the stored facts.
    """
    star = read_star(draft)
    leads, events = live_tables(draft, t)
    fresh = live_arm(leads, t.reps, t.lead_sources, star.dim_rep, star.dim_lead_source, as_of)
    fresh = fresh.withColumn("LastEventDateKey", date_key("_last_event"))
    own = [c for c in FACT_LEAD_COLUMNS if c not in ("LeadKey", "LeadBK")]
    stored = star.fact_lead.where(F.col("SourceSystem") == "live").select("LeadKey", "LeadBK", F.struct(*own).alias("_old"))
    compared = fresh.select("LeadBK", F.struct(*own).alias("_new")).join(stored, "LeadBK", "left")
    compared = compared.join(
        new_events.select(F.concat(F.lit("live:"), F.col("lead_id")).alias("LeadBK"), F.lit(True).alias("_moved")).distinct(), "LeadBK", "left")
    changed = F.col("LeadKey").isNull() | ~F.col("_old").eqNullSafe(F.col("_new"))
    touched = materialize(compared.where(changed | F.col("_moved")).select("LeadKey", "LeadBK", "_new.*"), "touched_leads")
    if touched.isEmpty():
        return
    most = star.fact_lead.agg(F.max("LeadKey")).first()[0] or 0
    added = dense_keys(touched.where("LeadKey is null").drop("LeadKey"), ["LeadBK"], "LeadKey", start=most + 1)
    keyed = materialize(touched.where("LeadKey is not null").unionByName(added).select(*FACT_LEAD_COLUMNS), "touched_leads")
    last = star.fact_stage_event.agg(F.max("StageEventKey")).first()[0] or 0
    theirs = events.join(keyed.select(F.expr("substring(LeadBK, 6)").alias("lead_id")), "lead_id", "left_semi")
    replaced = {"FactLead": keyed, "FactStageEvent": key_events(live_events(theirs, keyed), start=last + 1)}
    parts = [row[0] for row in keyed.select(_part(leads_per_part)).distinct().collect()]
    for name, rows in replaced.items():
        old = [p for p in parts if p in draft.folders[name]]
        kept = [draft.read(name, old).join(keyed.select("LeadKey"), "LeadKey", "left_anti")] if old else []
        draft.put_parts(name, reduce(DataFrame.unionByName, kept, rows), _part(leads_per_part))
