"""Slicers, month ranges and cross filters against a pandas brute force over the same dashboard rows."""

import pandas as pd
import pytest

from funnelstar.operators import dashboard
from funnelstar.operators.dashboard import Cross, Slicers
from funnelstar.reports import dashboard_rows


@pytest.fixture(scope="module")
def rows(spark, small_tables):
    df = dashboard_rows(spark, small_tables)
    return spark.createDataFrame(df.collect(), df.schema)


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()])


def _brute(pdf, slicers, cross=None):
    m = pd.Series(True, index=pdf.index)
    for values, col in ((slicers.reps, "repName"), (slicers.sources, "sourceName"), (slicers.stages, "stageName"),
                        (slicers.showrooms, "showroom")):
        if values:
            m &= pdf[col].isin(values)
    if slicers.month_from:
        m &= pdf["yearMonth"] >= slicers.month_from
    if slicers.month_to:
        m &= pdf["yearMonth"] <= slicers.month_to
    if cross is not None:
        m &= pdf[dashboard.CROSS_COLUMNS[cross.dim]] == cross.value
    return pdf[m]


def _some(pdf, col, k):
    return sorted(pdf[col].dropna().unique())[:k]


def test_slicers_and_cross_filter(rows):
    pdf = _pdf(rows)
    slicers = Slicers(reps=_some(pdf, "repName", 6), stages=["New", "Won", "Lost"], month_from="2024-01",
                      month_to="2026-06")
    cross = Cross("source", _some(pdf, "sourceName", 1)[0])
    got = dashboard.kpis(dashboard.filtered(rows, slicers, cross)).first()
    exp = _brute(pdf, slicers, cross)
    assert got.totalLeads == len(exp)
    assert got.wonLeads == exp.isWon.sum() and got.stalledLeads == exp.isStalled.sum()
    assert abs(got.wonValue - float(exp[exp.isWon == 1].estimatedValue.sum())) < 1e-6
    funnel = {r.StageName: r.Leads for r in dashboard.funnel_current(dashboard.filtered(rows, slicers, cross)).collect()}
    assert sum(funnel.values()) == len(exp) and funnel["Consult"] == 0


def test_visual_owning_the_cross_dimension_is_exempt(rows):
    pdf = _pdf(rows)
    slicers = Slicers(showrooms=_some(pdf, "showroom", 2))
    rep = _some(pdf, "repName", 3)[-1]
    out = _pdf(dashboard.cross_filter_visuals(rows, slicers, Cross("rep", rep)))
    sliced = _brute(pdf, slicers)
    full = _brute(pdf, slicers, Cross("rep", rep))
    rep_rows = out[out.visual == "rep"].set_index("member")
    assert rep_rows.leads.to_dict() == sliced.groupby("repName").size().to_dict()
    assert rep_rows.highlight.to_dict() == {m: m == rep for m in rep_rows.index}
    src_rows = out[out.visual == "source"].set_index("member")
    assert src_rows.leads.to_dict() == full.groupby("sourceName").size().to_dict()
    assert not out[out.visual != "rep"].highlight.any()


def test_search_ignores_case_and_outer_spaces(rows):
    a = dashboard.search_rows(rows, "  GaR ").count()
    b = dashboard.search_rows(rows, "gar").count()
    pdf = _pdf(rows)
    hit = pd.Series(False, index=pdf.index)
    for c in ("customerName", "repName", "sourceName", "projectType", "stageName"):
        hit |= pdf[c].fillna("").str.lower().str.contains("gar", regex=False)
    assert a == b == int(hit.sum())
    assert dashboard.search_rows(rows, "   ").count() == rows.count()


def test_pages_clamp_and_cover_every_row(rows):
    n = rows.count()
    pages = dashboard.page_count(n)
    seen = []
    for p in range(pages):
        seen += [r.pos for r in dashboard.sorted_page(rows, "daysIdle", False, p).collect()]
    assert seen == list(range(1, n + 1))
    last = dashboard.sorted_page(rows, "daysIdle", False, pages + 5).collect()
    assert [r.pos for r in last] == list(range((pages - 1) * 25 + 1, n + 1))


def test_locale_aware_sort_ignores_case(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([("b", 1), ("A", 2), ("a", 1), ("B", 2)], "customerName string, daysIdle int")
    for column in dashboard.DASHBOARD_COLUMNS:
        if column not in rows.columns:
            rows = rows.withColumn(column, F.lit(0))

    def names(locale_aware):
        order = dashboard.sort_order("customerName", False, locale_aware)
        return [r.customerName for r in rows.orderBy(*order).collect()]

    assert names(True) == ["a", "A", "b", "B"]
    assert names(False) == ["A", "B", "a", "b"]


def test_live_members_join_the_dimensions(spark, small_tables):
    from funnelstar.plans import star
    from funnelstar.reports import _clean
    from funnelstar.sources.tables import Tables

    t = Tables(spark, small_tables)
    clean = _clean(spark, small_tables)
    hist_only = {r.RepName for r in star.dim_rep(clean, t.reps).collect()}
    with_live = {r.RepName for r in star.dim_rep(clean, t.reps, t.app_leads).collect()}
    leads, reps = t.app_leads, t.reps
    live_names = {r.name for r in leads.join(reps, leads.rep_id == reps.id).select("name").collect()}
    assert hist_only <= with_live and live_names <= with_live
