"""Statistics: sketches within their bounds, absorption against value iteration, scoring on held-out leads."""

import numpy as np
from pyspark.sql import functions as F

from funnelstar import reports
from funnelstar.functions.dates import key_date, year_month
from funnelstar.operators import events, stats
from funnelstar.operators.stats import _solve_absorption


def test_approx_reach_within_tolerance(spark, small_tables):
    fe = reports.gold_star(spark, small_tables).fact_stage_event
    approx = stats.approx_reach_by_month(fe)
    exact = fe.groupBy(year_month(key_date("EnteredDateKey")).alias("YearMonth"), "StageKey").agg(
        F.countDistinct("LeadKey").alias("n"))
    cond = approx["YearMonth"].eqNullSafe(exact["YearMonth"]) & (approx["StageKey"] == exact["StageKey"])
    j = approx.join(exact, cond, "full").collect()
    errs = [abs(r.approxLeads - r.n) / r.n for r in j]
    assert all(e <= 0.10 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_quantiles_within_rank_tolerance(spark, small_tables):
    fe = reports.gold_star(spark, small_tables).fact_stage_event.where(F.col("DurationDays").isNotNull())
    q = {r.StageKey: r for r in stats.stage_duration_quantiles(fe).collect()}
    values = {}
    for r in fe.select("StageKey", "DurationDays").collect():
        values.setdefault(r.StageKey, []).append(r.DurationDays)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert q[key].n == n
        for val, p in ((q[key].p50, 0.5), (q[key].p90, 0.9)):
            lo = sum(v < val for v in vs)
            hi = sum(v <= val for v in vs)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_absorption_matches_value_iteration():
    import pandas as pd

    counts = pd.DataFrame({"from_stage": [1, 1, 2, 2, 3, 3, 3, 2],
                           "to_stage": [2, 5, 3, 5, 4, 5, 2, 2],
                           "n": [80, 20, 50, 30, 40, 15, 5, 10]})
    got = dict(_solve_absorption(counts).itertuples(index=False))
    p = np.zeros((6, 6))
    for r in counts.itertuples():
        p[r.from_stage, r.to_stage] = r.n
    for s in (1, 2, 3):
        p[s] /= p[s].sum()
    x = np.zeros(6)
    x[4] = 1.0
    for _ in range(10_000):
        x = np.array([x[i] if i in (4, 5, 0) else p[i] @ x for i in range(6)])
    assert abs(got["New"] - x[1]) < 1e-6 and abs(got["Consult"] - x[2]) < 1e-6 and abs(got["Quote"] - x[3]) < 1e-6


def test_absorption_null_without_outgoing():
    import pandas as pd

    got = dict(_solve_absorption(pd.DataFrame({"from_stage": [1], "to_stage": [4], "n": [3]})).itertuples(index=False))
    assert got["New"] == 1.0 and got["Consult"] is None and got["Quote"] is None


def test_scoring_is_calibrated_on_held_out_leads(spark, data_root):
    star = reports.gold_star(spark, f"{data_root}/sf0.01")
    closed = stats.closed_outcomes(star.fact_lead, star.dim_rep, star.dim_lead_source)
    fold = F.abs(F.xxhash64("LeadBK")) % 5 == 0
    train, test = closed.where(~fold), closed.where(fold)
    reach = star.fact_stage_event.select("LeadKey", "StageKey").distinct()
    model = stats.win_rate_model(train, reach)
    # Score each held-out lead at every open stage it passed through, as it looked at that moment.
    pairs = test.join(reach.where(F.col("StageKey") <= 3), "LeadKey")
    scored = stats.score(pairs, model).select("won", "winProbability").toPandas()
    base = train.agg(F.avg("won")).first()[0]
    brier = ((scored.winProbability - scored.won) ** 2).mean()
    brier_base = ((base - scored.won) ** 2).mean()
    assert scored.winProbability.notna().all()
    assert abs(scored.winProbability.mean() - scored.won.mean()) < 0.05
    assert brier <= brier_base + 0.005


def test_transitions_cover_every_consecutive_pair(spark, small_tables):
    fe = reports.gold_star(spark, small_tables).fact_stage_event
    total = events.transitions(fe).agg(F.sum("n")).first()[0]
    leads = fe.select("LeadKey").distinct().count()
    assert total == fe.count() - leads


def test_forecast_counts_from_today(spark):
    from funnelstar.operators.stats import open_value_forecast

    wins = spark.createDataFrame([(3, 5, 9), (3, 40, 2), (3, 41, 1)], "StageKey int, days int, wins long")
    leads = spark.createDataFrame([(3, 20261231, 100, 0.5), (3, 20261212, 10, 0.5), (3, 20250101, 7, 0.5)],
                                  "StageKey int, LastEventDateKey int, EstimatedValue int, winProbability double")
    got = {r.month: tuple(r)[1:] for r in open_value_forecast(leads, wins, "2027-01-01").collect()}
    # One day idle: most wins took 5 days. Twenty: those left took 40. Two years: none ever took so long.
    assert got == {"2027-01": (2, 110.0, 55.0), None: (1, 7.0, 0.0)}
