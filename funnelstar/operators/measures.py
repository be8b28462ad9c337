"""Governed measures over the star, evaluated under a filter context and group-by.

Measures follow the semantic-layer conventions: a count over no rows is blank (NULL), not 0;
blank + n = n; blank / n = blank; groups whose measures are all blank are dropped. Attributes
resolve through many-to-one relationships from a fact to its dimensions; only the
dimensions a query touches are joined (all are small and bounded, so broadcast). Unmatched
keys fall into a NULL member. Days of a lead mean its created date, unless a measure or the query
names another date of the lead.

A query may mix measures of leads and events. Each fact is aggregated alone under its own relationships
and only the groups are brought together, so a lead's events never multiply its lead measures.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.star import Star


def _blank_count(cond: Column | None = None) -> Column:
    c = F.count(F.lit(1)) if cond is None else F.count(F.when(cond, F.lit(1)))
    return F.nullif(c, F.lit(0)).cast("bigint")


def _won() -> Column:
    return _blank_count(F.col("IsWon") == 1)


def _lost() -> Column:
    return _blank_count(F.col("IsLost") == 1)


def _value_where(flag: str) -> Column:
    return F.sum(F.when(F.col(flag) == 1, F.col("EstimatedValue"))).cast("double")


def _win_rate() -> Column:
    return F.try_divide(_won().cast("double"), F.coalesce(_won(), F.lit(0)) + F.coalesce(_lost(), F.lit(0)))


def _avg_deal() -> Column:
    return F.try_divide(_value_where("IsWon"), _won().cast("double"))


def _avg_days_in_stage() -> Column:
    return F.when(F.min("StageKey") == F.max("StageKey"), F.avg("DurationDays"))


def _avg_days_to_win() -> Column:
    days = F.datediff(F.to_date(F.col("WonDateKey").cast("string"), "yyyyMMdd"),
                      F.to_date(F.col("CreatedDateKey").cast("string"), "yyyyMMdd"))
    return F.avg(F.when((F.col("IsWon") == 1) & F.col("WonDateKey").isNotNull(), days))


@dataclass(frozen=True)
class Measure:
    """A governed measure: its fact, aggregate expression and display metadata.

    ``date_key`` names the date of the lead by which the measure always goes.
    """

    name: str
    fact: str
    expr: Callable[[], Column]
    format: str = "#,0"
    folder: str = ""
    description: str = ""
    date_key: str | None = None


MEASURES: dict[str, Measure] = {
    m.name: m
    for m in [
        Measure("TotalLeads", "lead", lambda: _blank_count(), "#,0", "Volume", "Number of leads"),
        Measure("WonLeads", "lead", _won, "#,0", "Outcome", "Leads in stage won"),
        Measure("LostLeads", "lead", _lost, "#,0", "Outcome", "Leads in stage lost"),
        Measure("OpenLeads", "lead", lambda: _blank_count(F.col("IsOpen") == 1), "#,0", "Volume",
                "Leads in new, consult or quote"),
        Measure("WinRate", "lead", _win_rate, "0.0%", "Outcome", "Won / (won + lost)"),
        Measure("PipelineValue", "lead", lambda: _value_where("IsOpen"), "$#,0", "Value",
                "Estimated value of open leads"),
        Measure("WonValue", "lead", lambda: _value_where("IsWon"), "$#,0", "Value", "Estimated value of won leads"),
        Measure("AvgDealSize", "lead", _avg_deal, "$#,0", "Value", "Won value per won lead"),
        Measure("StalledLeads", "lead", lambda: _blank_count(F.col("IsStalled") == 1), "#,0", "Health",
                "Open leads idle for more than two weeks"),
        Measure("AvgDaysToWin", "lead", _avg_days_to_win, "0.0", "Velocity",
                "Days from creation to win over won leads with a won date"),
        Measure("WonInMonth", "lead", _won, "#,0", "Outcome", "Leads won, by the day they were won", "WonDateKey"),
        Measure("LeadsReaching", "event", lambda: F.nullif(F.countDistinct("LeadKey"), F.lit(0)).cast("bigint"),
                "#,0", "Funnel", "Distinct leads with an event in the stage"),
        Measure("AvgDaysInStage", "event", _avg_days_in_stage, "0.0", "Velocity",
                "Mean days before the next stage; only when one stage is in context"),
    ]
}


@dataclass(frozen=True)
class _Attr:
    dim: str
    column: str
    lead_key: str
    event_key: str
    dim_key: str


ATTRIBUTES: dict[str, _Attr] = {
    "RepName": _Attr("dim_rep", "RepName", "RepKey", "RepKey", "RepKey"),
    "Showroom": _Attr("dim_rep", "Showroom", "RepKey", "RepKey", "RepKey"),
    "LeadSourceName": _Attr("dim_lead_source", "LeadSourceName", "LeadSourceKey", "LeadSourceKey", "LeadSourceKey"),
    "Channel": _Attr("dim_lead_source", "Channel", "LeadSourceKey", "LeadSourceKey", "LeadSourceKey"),
    "StageName": _Attr("dim_stage", "StageName", "CurrentStageKey", "StageKey", "StageKey"),
    "StageOrder": _Attr("dim_stage", "StageOrder", "CurrentStageKey", "StageKey", "StageKey"),
    "YearMonth": _Attr("dim_date", "YearMonth", "CreatedDateKey", "EnteredDateKey", "DateKey"),
    "Year": _Attr("dim_date", "Year", "CreatedDateKey", "EnteredDateKey", "DateKey"),
}


@dataclass
class Query:
    """A measure query: measures, group-by attributes, filters (attribute -> allowed values).

    ``date_key`` is the date of a lead that days, months and years refer to in this query.
    """

    measures: list[str]
    group_by: list[str] = field(default_factory=list)
    filters: dict[str, list] = field(default_factory=dict)
    date_key: str = "CreatedDateKey"


def _resolve(fact: DataFrame, star: Star, date_key: str | None, attrs: list[str]) -> DataFrame:
    """Left-join leads (by ``date_key``) or events (without one) to the dimensions that the attributes need."""
    out = fact
    joined: dict[tuple[str, str], str] = {}
    for a in attrs:
        spec = ATTRIBUTES[a]
        if date_key is None:
            fk = spec.event_key
        else:
            fk = date_key if spec.dim == "dim_date" else spec.lead_key
        role = (spec.dim, fk)
        if role not in joined:
            alias = f"_r{len(joined)}"
            dim = getattr(star, spec.dim)
            cols = [c for c in dim.columns]
            d = dim.select(*[F.col(c).alias(f"{alias}_{c}") for c in cols])
            out = out.join(F.broadcast(d), out[fk] == d[f"{alias}_{spec.dim_key}"], "left")
            joined[role] = alias
        out = out.withColumn(a, F.col(f"{joined[role]}_{spec.column}"))
    return out


def _evaluate_fact(star: Star, query: Query, date_key: str | None, measures: list[str]) -> DataFrame:
    fact = star.fact_stage_event if date_key is None else star.fact_lead
    rows = _resolve(fact, star, date_key, list(dict.fromkeys([*query.group_by, *query.filters.keys()])))
    for a, allowed in query.filters.items():
        if allowed:
            rows = rows.where(F.col(a).isin(list(allowed)))
    out = rows.groupBy(*query.group_by).agg(*[MEASURES[m].expr().alias(m) for m in measures])
    return out.where(F.coalesce(*[F.col(m).cast("double") for m in measures]).isNotNull()) if query.group_by else out


def evaluate(star: Star, query: Query) -> DataFrame:
    """One row per group in which any measure is not blank, or one row in all if the query has no groups."""
    relations: dict[str | None, list[str]] = {}
    for m in query.measures:
        spec = MEASURES[m]
        relations.setdefault(None if spec.fact == "event" else spec.date_key or query.date_key, []).append(m)
    parts = [_evaluate_fact(star, query, date_key, measures) for date_key, measures in relations.items()]
    if len(parts) == 1:
        return parts[0]
    groups = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    return groups.groupBy(*query.group_by).agg(*[F.max(m).alias(m) for m in query.measures])
