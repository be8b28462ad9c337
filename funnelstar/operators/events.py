"""Stage-event operators: reach masks, leads reaching a stage, current stage, transitions.

All per-lead results are partial aggregations (``bit_or``, ``max_by``, counts), so a lead
holding a large share of the events is combined map-side rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stage codes in funnel order; a later code wins a tie on time.
STAGE_CODES = ("new", "consult", "quote", "won", "lost")


def stage_rank(col: str = "stage") -> F.Column:
    expr = None
    for i, code in enumerate(STAGE_CODES, start=1):
        expr = F.when(F.col(col) == code, i) if expr is None else expr.when(F.col(col) == code, i)
    return expr.otherwise(0)


def reached_mask(fact_lead: DataFrame, fact_stage_event: DataFrame) -> DataFrame:
    """LeadKey -> bitmask of reached stages (bit s for stage key s); no events: the current stage's bit."""
    masks = fact_stage_event.groupBy("LeadKey").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("StageKey"))).alias("_mask")
    )
    return fact_lead.select("LeadKey", "CurrentStageKey").join(masks, "LeadKey", "left").select(
        "LeadKey",
        F.coalesce(F.col("_mask"), F.call_function("shiftleft", F.lit(1), F.col("CurrentStageKey"))).cast("int").alias("ReachedMask"),
    )


def leads_reaching(fact_stage_event: DataFrame, dim_stage: DataFrame) -> DataFrame:
    """Distinct leads with an event in each stage that has events, in funnel order.

    Distinct (stage, lead) pairs are formed first (partial aggregation), then counted.
    """
    pairs = fact_stage_event.select("StageKey", "LeadKey").distinct()
    counts = pairs.groupBy("StageKey").agg(F.count(F.lit(1)).alias("LeadsReaching"))
    return counts.join(F.broadcast(dim_stage), "StageKey", "inner").select(
        "StageName", F.col("StageOrder").cast("int").alias("StageOrder"), F.col("LeadsReaching").cast("bigint")
    )


def one_per_id(stage_events: DataFrame, keep: str = "first") -> DataFrame:
    """One row per event id: the first mirrored version (a replay is a copy), or the latest.

    Ties on the mirror time fall to the smallest (or largest) remaining content, so the pick
    never depends on row order.
    """
    cols = stage_events.columns
    rest = [c for c in cols if c not in ("id", "mirroredAt")]
    version = F.struct("mirroredAt", *rest)
    pick = F.min if keep == "first" else F.max
    return stage_events.groupBy("id").agg(pick(version).alias("_e")).select("id", "_e.*").select(*cols)


def current_stage(stage_events: DataFrame) -> DataFrame:
    """Per lead: stage of its latest event by time (ties: later funnel stage, then larger id), time, distinct ids.

    Each event id counts once, in its first mirrored version.
    """
    per_id = one_per_id(stage_events.select("id", "lead_id", "stage", "enteredAt", "mirroredAt"))
    latest = per_id.groupBy("lead_id").agg(
        F.max(F.struct(F.col("enteredAt").alias("t"), stage_rank("stage").alias("r"), F.col("id").alias("i"),
                       F.col("stage").alias("s"))).alias("_l"),
        F.count(F.lit(1)).alias("events"),
    )
    return latest.select(
        "lead_id", F.col("_l.s").alias("stage"), F.col("_l.t").alias("lastEnteredAt"), F.col("events").cast("bigint")
    )


def transitions(fact_stage_event: DataFrame) -> DataFrame:
    """Counts of consecutive (from stage, to stage) pairs of one lead in event-key order.

    Keys follow a lead's stages, so n events of a stage make n - 1 pairs within it and one with the
    lead's next stage. Only the counts of a lead's stages, five at most, are brought together.
    """
    per_stage = fact_stage_event.groupBy("LeadKey", "StageKey").agg(F.count(F.lit(1)).alias("n"))
    stages = per_stage.groupBy("LeadKey").agg(F.sort_array(F.collect_list(F.struct("StageKey", "n"))).alias("s"))
    pairs = stages.select(F.explode(F.expr("""concat(
        transform(s, x -> struct(x.StageKey as from_stage, x.StageKey as to_stage, x.n - 1 as n)),
        transform(slice(s, 2, 5), (x, i) -> struct(s[i].StageKey as from_stage, x.StageKey as to_stage, 1L as n)))""")).alias("p"))
    return pairs.where("p.n > 0").groupBy("p.from_stage", "p.to_stage").agg(F.sum("p.n").alias("n"))
