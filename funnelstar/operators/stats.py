"""Funnel statistics: approximate reach, duration quantiles, win probabilities, forecasts.

Sketch-based aggregates (HyperLogLog++ distinct counts, Greenwald-Khanna quantiles) merge
partial results per partition, so a stage or month holding most events is never gathered
whole. The absorbing-chain solve runs on the aggregated transition counts, a table bounded by
the square of the stage count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, key_date, utc_date, year_month
from ..plans.star import STAGES

# Relative standard deviation asked of the distinct-count sketch.
REACH_RSD = 0.01
# Rank accuracy of the quantile sketch (rank error about 1 / accuracy of n).
QUANTILE_ACCURACY = 10_000
# Pseudo-count pulling a small group's win rate toward its parent group's rate.
SMOOTHING = 20.0

_TRANSIENT = (1, 2, 3)
_WON, _LOST = 4, 5


def approx_reach_by_month(fact_stage_event: DataFrame) -> DataFrame:
    """Approximate distinct leads per (entered month, stage)."""
    ym = year_month(key_date("EnteredDateKey"))
    return fact_stage_event.groupBy(ym.alias("YearMonth"), F.col("StageKey").cast("int").alias("StageKey")).agg(
        F.approx_count_distinct("LeadKey", REACH_RSD).cast("bigint").alias("approxLeads")
    )


def stage_duration_quantiles(fact_stage_event: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of DurationDays per stage, with the exact count."""
    d = fact_stage_event.where(F.col("DurationDays").isNotNull())
    q = F.percentile_approx("DurationDays", [0.5, 0.9], QUANTILE_ACCURACY)
    return d.groupBy(F.col("StageKey").cast("int").alias("StageKey")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")
    ).select("StageKey", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def _solve_absorption(pdf: pd.DataFrame) -> pd.DataFrame:
    """Win probability from each transient stage of an absorbing chain given transition counts."""
    names = {key: label for _, label, key in STAGES}
    counts = {(int(r.from_stage), int(r.to_stage)): float(r.n) for r in pdf.itertuples()}
    out_total = {s: sum(n for (f, _), n in counts.items() if f == s) for s in _TRANSIENT}
    winning = {_WON}  # stages from which a win can be reached; in the others its probability is 0
    while more := {f for (f, t), n in counts.items() if n > 0 and f in _TRANSIENT and t in winning} - winning:
        winning |= more
    live = [s for s in _TRANSIENT if s in winning]
    share = np.array([[counts.get((f, t), 0.0) / out_total[f] for t in (*live, _WON)] for f in live]).reshape(len(live), -1)
    solved = np.linalg.solve(np.eye(len(live)) - share[:, :-1], share[:, -1]) if live else []
    x = dict(zip(live, solved))
    probs = pd.Series([float(x.get(s, 0.0)) if out_total[s] > 0 else None for s in _TRANSIENT], dtype="object")
    return pd.DataFrame({"StageName": [names[s] for s in _TRANSIENT], "winProbability": probs})


def funnel_absorption(transition_counts: DataFrame) -> DataFrame:
    """P(reach won before lost) from new, consult and quote; NULL for a stage with no outgoing transition."""
    none = transition_counts.sparkSession.range(1).select(
        *[F.lit(0).cast(transition_counts.schema[c].dataType).alias(c) for c in transition_counts.columns]
    )  # so that there is a group without any transition, too
    return (
        transition_counts.unionByName(none).withColumn("_g", F.lit(0))
        .groupBy("_g")
        .applyInPandas(lambda key, pdf: _solve_absorption(pdf), "StageName string, winProbability double")
    )


def closed_outcomes(fact_lead: DataFrame, dim_rep: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Closed gold leads (history and live) with their outcome and members."""
    return (
        fact_lead.where((F.col("IsWon") == 1) | (F.col("IsLost") == 1))
        .join(F.broadcast(dim_rep.select("RepKey", "RepName")), "RepKey", "left")
        .join(F.broadcast(dim_source.select("LeadSourceKey", "LeadSourceName")), "LeadSourceKey", "left")
        .select("LeadKey", "LeadBK", "RepName", "LeadSourceName", F.col("IsWon").alias("won"))
    )


def win_rate_model(closed: DataFrame, reach: DataFrame) -> dict[str, DataFrame]:
    """Smoothed win rates: per reached stage, then per (stage, source), then per (stage, source, rep).

    ``reach`` maps LeadKey to each StageKey it reached. Each level is pulled toward its parent
    level's rate with ``SMOOTHING`` pseudo-leads, so thin groups fall back to broader ones.
    """
    obs = closed.join(reach, "LeadKey", "inner")
    stage = obs.groupBy("StageKey").agg(F.count(F.lit(1)).alias("n"), F.sum("won").alias("w")).select(
        "StageKey", F.try_divide(F.col("w").cast("double"), F.col("n")).alias("p_stage")
    )
    src = obs.groupBy("StageKey", "LeadSourceName").agg(F.count(F.lit(1)).alias("n"), F.sum("won").alias("w")) \
        .join(stage, "StageKey").select(
            "StageKey", "LeadSourceName",
            ((F.col("w") + F.lit(SMOOTHING) * F.col("p_stage")) / (F.col("n") + F.lit(SMOOTHING))).alias("p_source"))
    rep = obs.groupBy("StageKey", "LeadSourceName", "RepName").agg(F.count(F.lit(1)).alias("n"), F.sum("won").alias("w")) \
        .join(src, ["StageKey", "LeadSourceName"]).select(
            "StageKey", "LeadSourceName", "RepName",
            ((F.col("w") + F.lit(SMOOTHING) * F.col("p_source")) / (F.col("n") + F.lit(SMOOTHING))).alias("p_rep"))
    return {"stage": stage, "source": src, "rep": rep}


def score(leads: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Attach winProbability to rows with StageKey, LeadSourceName, RepName (most specific level known)."""
    out = (
        leads.join(F.broadcast(model["stage"]), "StageKey", "left")
        .join(model["source"], ["StageKey", "LeadSourceName"], "left")
        .join(model["rep"], ["StageKey", "LeadSourceName", "RepName"], "left")
    )
    return out.withColumn("winProbability", F.coalesce("p_rep", "p_source", "p_stage")).drop("p_rep", "p_source", "p_stage")


def quote_response_stats(quotes: DataFrame, leads: DataFrame, reps: DataFrame) -> DataFrame:
    """Per rep and issue month: quotes, responded, acceptance rate, mean response hours, open quotes."""
    q = quotes.join(leads.select(F.col("id").alias("lead_id"), "rep_id"), "lead_id", "inner") \
        .join(reps.select(F.col("id").alias("rep_id"), F.col("name").alias("_rep")), "rep_id", "left")
    hours = (F.unix_micros("respondedAt") - F.unix_micros("issuedAt")) / F.lit(3_600_000_000.0)
    responded = F.count(F.when(F.col("status").isin("accepted", "rejected"), 1))
    return q.groupBy(
        F.coalesce("_rep", F.lit("Unknown")).alias("repName"), year_month(utc_date("issuedAt")).alias("month")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("quotes"),
        responded.cast("bigint").alias("responded"),
        F.try_divide(F.count(F.when(F.col("status") == "accepted", 1)).cast("double"), F.nullif(responded, F.lit(0))).alias("acceptRate"),
        F.avg(F.when(F.col("respondedAt").isNotNull(), hours)).alias("avgResponseHours"),
        F.count(F.when(F.col("status").isin("draft", "sent"), 1)).cast("bigint").alias("open"),
    )


def open_stage_rows(fact_lead: DataFrame, dim_rep: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Open live gold leads with their stage key and members, ready for scoring."""
    return (
        fact_lead.where((F.col("SourceSystem") == "live") & (F.col("IsOpen") == 1))
        .join(F.broadcast(dim_rep.select("RepKey", "RepName")), "RepKey", "left")
        .join(F.broadcast(dim_source.select("LeadSourceKey", "LeadSourceName")), "LeadSourceKey", "left")
        .select("LeadKey", "LeadBK", "CustomerName", F.col("CurrentStageKey").alias("StageKey"), "RepName",
                "LeadSourceName", "EstimatedValue", "LastEventDateKey")
    )


def days_to_win_from_stage(fact_stage_event: DataFrame, fact_lead: DataFrame) -> DataFrame:
    """Won leads per stage and number of days from first entering it to the win."""
    entered = fact_stage_event.groupBy("LeadKey", "StageKey").agg(F.min("EnteredDateKey").alias("_entered"))
    won = fact_lead.where((F.col("IsWon") == 1) & F.col("WonDateKey").isNotNull()).select("LeadKey", "WonDateKey")
    days = F.datediff(key_date("WonDateKey"), key_date("_entered"))
    return entered.join(won, "LeadKey").groupBy("StageKey", days.alias("days")).agg(F.count(F.lit(1)).alias("wins"))


def open_value_forecast(scored: DataFrame, days_to_win: DataFrame, as_of) -> DataFrame:
    """Expected won value of open leads per month in which they should close, never before ``as_of``.

    A lead idle for d days is expected to close after the median time of those wins that took
    more than d days from its stage. Where no win ever took so long, the month is NULL and
    nothing is expected. Leads are first combined per stage and idle day, so the comparison
    with the wins grows with the days covered and not with the leads.
    """
    today = F.lit(as_date(as_of))
    value = F.coalesce(F.col("EstimatedValue"), F.lit(0)).cast("double")
    idle = F.greatest(F.coalesce(F.datediff(today, key_date("LastEventDateKey")), F.lit(0)), F.lit(0))
    cells = scored.groupBy("StageKey", idle.alias("idle")).agg(
        F.count(F.lit(1)).alias("_leads"), F.sum(value).alias("_value"),
        F.sum(value * F.coalesce("winProbability", F.lit(0.0))).alias("_won"))
    wins = days_to_win.select(F.col("StageKey").alias("_stage"), "days", "wins")
    known = cells.join(wins, (F.col("StageKey") == F.col("_stage")) & (F.col("days") > F.col("idle")), "left")
    timed = known.groupBy("StageKey", "idle", "_leads", "_value", "_won").agg(
        F.percentile("days", 0.5, F.col("wins")).alias("_days"))
    close = F.date_add(today, F.ceil(F.col("_days") - F.col("idle")).cast("int"))
    return timed.groupBy(year_month(close).alias("month")).agg(
        F.sum("_leads").cast("bigint").alias("openLeads"),
        F.sum("_value").alias("pipelineValue"),
        F.sum(F.when(F.col("_days").isNotNull(), F.col("_won")).otherwise(0.0)).alias("expectedWonValue"),
    )
