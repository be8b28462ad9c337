"""Dashboard views over lead-level rows: slicers, cross filter, KPI tiles, charts, search, paging.

Every view is a lazy plan over the dashboard rows; nothing is collected. Charts are small
aggregates; lists that the user pages through are ordered with a unique tie-breaker so a
page is reproducible.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.formats import count_text, csv_field, money_text, percent_text
from ..plans.marts import DASHBOARD_COLUMNS
from ..plans.star import STAGES
from ..session import materialize
from ..sources.export import write_lines
from .keys import dense_keys

# Cross-filter dimensions and the dashboard column each one filters.
CROSS_COLUMNS = {"rep": "repName", "source": "sourceName", "showroom": "showroom", "month": "yearMonth",
                 "stage": "stageName"}
# Chart visuals and the dimension each one owns.
VISUAL_DIMS = {"funnel": "stage", "trend": "month", "rep": "rep", "source": "source"}
PAGE_SIZE = 25
SORT_KEYS = ("customerName", "repName", "sourceName", "projectType", "estimatedValue", "stageName", "daysIdle")


@dataclass
class Slicers:
    """Allowed values per dimension (empty = all; OR within, AND across) and a month range."""

    reps: list[str] = field(default_factory=list)
    sources: list[str] = field(default_factory=list)
    stages: list[str] = field(default_factory=list)
    showrooms: list[str] = field(default_factory=list)
    month_from: str | None = None
    month_to: str | None = None

    def predicate(self) -> Column:
        p = F.lit(True)
        for values, col in ((self.reps, "repName"), (self.sources, "sourceName"),
                            (self.stages, "stageName"), (self.showrooms, "showroom")):
            if values:
                p = p & F.col(col).isin(list(values))
        if self.month_from:
            p = p & (F.col("yearMonth") >= self.month_from)
        if self.month_to:
            p = p & (F.col("yearMonth") <= self.month_to)
        return p


@dataclass
class Cross:
    """One (dimension, value) cross filter from a chart click; stage means current stage."""

    dim: str
    value: str

    def predicate(self) -> Column:
        return F.col(CROSS_COLUMNS[self.dim]) == F.lit(self.value)


def by_slicers(rows: DataFrame, slicers: Slicers | None) -> DataFrame:
    """Rows passing the slicers (a NULL member fails a non-empty slicer)."""
    return rows if slicers is None else rows.where(slicers.predicate())


def filtered(rows: DataFrame, slicers: Slicers | None = None, cross: Cross | None = None) -> DataFrame:
    """Rows passing the slicers and the cross filter; plain predicates so they push toward the scans."""
    out = by_slicers(rows, slicers)
    if cross is not None and cross.dim in CROSS_COLUMNS:
        out = out.where(cross.predicate())
    return out


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def kpis(rows: DataFrame) -> DataFrame:
    """KPI tiles; an empty set gives zeros, and the win rate is 0 when nothing is decided."""
    won, lost = F.sum("isWon"), F.sum("isLost")
    agg = rows.agg(
        F.count(F.lit(1)).alias("totalLeads"),
        won.alias("wonLeads"), lost.alias("lostLeads"), F.sum("isOpen").alias("openLeads"),
        F.sum("isStalled").alias("stalledLeads"),
        F.sum(F.when(F.col("isOpen") == 1, F.col("estimatedValue"))).alias("pipelineValue"),
        F.sum(F.when(F.col("isWon") == 1, F.col("estimatedValue"))).alias("wonValue"),
    )
    z = _zero
    return agg.select(
        F.col("totalLeads").cast("bigint"), z("wonLeads").cast("bigint").alias("wonLeads"),
        z("lostLeads").cast("bigint").alias("lostLeads"), z("openLeads").cast("bigint").alias("openLeads"),
        z("stalledLeads").cast("bigint").alias("stalledLeads"),
        z("pipelineValue").cast("double").alias("pipelineValue"), z("wonValue").cast("double").alias("wonValue"),
        F.coalesce(F.try_divide(z("wonLeads").cast("double"), z("wonLeads") + z("lostLeads")), F.lit(0.0)).alias("winRate"),
    )


def _stage_dim(spark) -> DataFrame:
    return spark.createDataFrame([(label, key) for _, label, key in STAGES], "StageName string, StageOrder int")


def funnel_current(rows: DataFrame) -> DataFrame:
    """Five rows in funnel order with the number of rows currently in each stage (0 if none)."""
    counts = rows.groupBy(F.col("stageName").alias("StageName")).agg(F.count(F.lit(1)).alias("Leads"))
    return _stage_dim(rows.sparkSession).join(counts, "StageName", "left").select(
        "StageName", "StageOrder", F.coalesce("Leads", F.lit(0)).cast("bigint").alias("Leads")
    )


def trend_monthly(rows: DataFrame) -> DataFrame:
    """Total and won rows per created month present."""
    return rows.groupBy(F.col("yearMonth").alias("YearMonth")).agg(
        F.count(F.lit(1)).alias("TotalLeads"), F.sum("isWon").cast("bigint").alias("WonLeads")
    )


def win_rate_by_rep(rows: DataFrame) -> DataFrame:
    """Win rate (0 if nothing closed), won and total per rep present."""
    agg = rows.groupBy(F.col("repName").alias("RepName")).agg(
        F.sum("isWon").cast("bigint").alias("WonLeads"), F.sum("isLost").alias("_lost"),
        F.count(F.lit(1)).alias("TotalLeads"),
    )
    rate = F.coalesce(F.try_divide(F.col("WonLeads").cast("double"), F.col("WonLeads") + F.col("_lost")), F.lit(0.0))
    return agg.select("RepName", rate.alias("WinRate"), "WonLeads", "TotalLeads")


def by_source(rows: DataFrame) -> DataFrame:
    """Total, won and won value per source present."""
    return rows.groupBy(F.col("sourceName").alias("LeadSourceName")).agg(
        F.count(F.lit(1)).alias("TotalLeads"),
        F.sum("isWon").cast("bigint").alias("WonLeads"),
        F.coalesce(F.sum(F.when(F.col("isWon") == 1, F.col("estimatedValue"))), F.lit(0)).cast("double").alias("WonValue"),
    )


def by_source_long(rows: DataFrame) -> DataFrame:
    """The by-source chart folded to (source, series, value)."""
    wide = by_source(rows).select(
        "LeadSourceName", F.col("TotalLeads").alias("Total Leads"), F.col("WonLeads").alias("Won Leads")
    )
    return wide.unpivot(["LeadSourceName"], ["Total Leads", "Won Leads"], "series", "value").select(
        "LeadSourceName", "series", F.col("value").cast("bigint")
    )


def slicer_options(rows: DataFrame) -> DataFrame:
    """Choices per slicer with their position (binary text order; stages in funnel order)."""
    long = rows.select(
        F.explode(F.array(
            F.struct(F.lit("rep").alias("slicer"), F.col("repName").alias("value"), F.lit(0).alias("o")),
            F.struct(F.lit("source").alias("slicer"), F.col("sourceName").alias("value"), F.lit(0).alias("o")),
            F.struct(F.lit("showroom").alias("slicer"), F.col("showroom").alias("value"), F.lit(0).alias("o")),
            F.struct(F.lit("month").alias("slicer"), F.col("yearMonth").alias("value"), F.lit(0).alias("o")),
            F.struct(F.lit("stage").alias("slicer"), F.col("stageName").alias("value"), F.col("stageOrder").alias("o")),
        )).alias("x")
    ).select("x.*").where(F.col("value").isNotNull())
    distinct = long.groupBy("slicer", "value").agg(F.min("o").alias("o"))
    # One row per distinct member: the window's partitions are as small as each dimension's cardinality.
    w = Window.partitionBy("slicer").orderBy("o", "value")
    return distinct.select("slicer", "value", F.row_number().over(w).cast("int").alias("position"))


def _visual_rows(rows: DataFrame, visual: str) -> DataFrame:
    if visual == "funnel":
        return funnel_current(rows).select(F.col("StageName").alias("member"), F.col("Leads").alias("leads"))
    if visual == "trend":
        return trend_monthly(rows).select(F.col("YearMonth").alias("member"), F.col("TotalLeads").alias("leads"))
    if visual == "rep":
        return win_rate_by_rep(rows).select(F.col("RepName").alias("member"), F.col("TotalLeads").alias("leads"))
    return by_source(rows).select(F.col("LeadSourceName").alias("member"), F.col("TotalLeads").alias("leads"))


def cross_filter_visuals(rows: DataFrame, slicers: Slicers | None = None, cross: Cross | None = None) -> DataFrame:
    """Rows per (visual, member): the visual owning the cross dimension aggregates slicer-only rows."""
    sliced = by_slicers(rows, slicers)
    full = filtered(rows, slicers, cross)
    parts = []
    for visual, dim in VISUAL_DIMS.items():
        owns = cross is not None and cross.dim == dim
        base = sliced if owns else full
        part = _visual_rows(base, visual).select(
            F.lit(visual).alias("visual"), "member", F.col("leads").cast("bigint"),
            (F.coalesce(F.col("member") == F.lit(cross.value), F.lit(False)) if owns else F.lit(False)).alias("highlight"),
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def search_rows(rows: DataFrame, q: str | None) -> DataFrame:
    """Rows where the trimmed, lower-cased query occurs in name, rep, source, project or stage."""
    needle = (q or "").strip().lower()
    if not needle:
        return rows
    hit = F.lit(False)
    for c in ("customerName", "repName", "sourceName", "projectType", "stageName"):
        hit = hit | F.coalesce(F.instr(F.lower(F.col(c)), F.lit(needle)) > 0, F.lit(False))
    return rows.where(hit)


TEXT_SORT_KEYS = ("customerName", "repName", "sourceName", "projectType", "stageName")


def sort_order(key: str = "estimatedValue", descending: bool = True, locale_aware: bool = False) -> list[Column]:
    """User sort plus the tie-breakers: customerName, then the remaining columns ascending.

    Text sorts in binary order by default; ``locale_aware`` compares text keys under the
    case-insensitive Unicode collation instead.
    """
    if key not in SORT_KEYS:
        raise ValueError(f"unknown sort key {key}")
    c = F.collate(F.col(key), "UNICODE_CI") if locale_aware and key in TEXT_SORT_KEYS else F.col(key)
    first = c.desc_nulls_last() if descending else c.asc_nulls_first()
    rest = [F.col(c).asc_nulls_first() for c in DASHBOARD_COLUMNS if c not in (key, "customerName")]
    ties = [F.col("customerName").asc_nulls_first()] if key != "customerName" else []
    return [first, *ties, *rest]


def page_count(n_rows: int, size: int = PAGE_SIZE) -> int:
    return max(1, -(-n_rows // size))


def sorted_page(rows: DataFrame, key: str = "estimatedValue", descending: bool = True, page: int = 0,
                size: int = PAGE_SIZE, locale_aware: bool = False) -> DataFrame:
    """One page of rows under a user sort, with the 1-based overall position and the page count.

    Positions come from a range-partitioned order of the searched rows, so any page, however
    deep, is read from the written table without gathering the rows before it.
    """
    placed = dense_keys(materialize(rows), sort_order(key, descending, locale_aware), "pos", key_type="bigint")
    pages = page_count(placed.count(), size)
    start = min(max(page, 0), pages - 1) * size
    return placed.where(F.col("pos").between(start + 1, start + size)).select(
        "pos", "customerName", "repName", "estimatedValue", "daysIdle", "stageName",
        F.lit(pages).cast("bigint").alias("pages")).orderBy("pos")


def drill_rows(rows: DataFrame, dim: str, value: str) -> DataFrame:
    """Rows of one dimension value, ranked by value descending (ties: customerName); unknown dim keeps all.

    The rank is a dense key over the whole (possibly large) drill set, assigned by range
    partitioning rather than a single-partition window.
    """
    col = {"stage": "stageName", "rep": "repName", "source": "sourceName", "month": "yearMonth"}.get(dim)
    base = rows if col is None else rows.where(F.col(col) == F.lit(value))
    order = [F.col("estimatedValue").desc_nulls_last(), F.col("customerName").asc_nulls_first()]
    ties = [F.col(c).asc_nulls_first() for c in DASHBOARD_COLUMNS if c not in ("estimatedValue", "customerName")]
    return dense_keys(base, order, "rank", key_type="bigint", tiebreak=ties)


def follow_up(rows: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` stalled rows idle longest (ties: customerName, then value descending)."""
    order = [F.col("daysIdle").desc_nulls_last(), F.col("customerName").asc_nulls_first(),
             F.col("estimatedValue").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in DASHBOARD_COLUMNS if c not in ("daysIdle", "customerName", "estimatedValue")
    ]
    top = rows.where(F.col("isStalled") == 1).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customerName", "repName", "stageName", "daysIdle", "estimatedValue",
    )


def kpi_display(kpi_row: DataFrame) -> DataFrame:
    """KPI tiles as display strings, one row per tile."""
    tiles = kpi_row.select(
        count_text("totalLeads").alias("total"), count_text("wonLeads").alias("won"),
        count_text("openLeads").alias("open"), count_text("stalledLeads").alias("stalled"),
        money_text("pipelineValue").alias("pipeline"), money_text("wonValue").alias("won_value"),
        percent_text("winRate").alias("win_rate"),
    )
    names = ["total", "won", "open", "stalled", "pipeline", "won_value", "win_rate"]
    return tiles.unpivot([], names, "tile", "text")


# Table export: dashboard column -> header, in export order.
EXPORT_HEADERS = (
    ("customerName", "Customer"), ("repName", "Rep"), ("showroom", "Showroom"), ("sourceName", "Source"),
    ("projectType", "Project"), ("stageName", "Stage"), ("estimatedValue", "Value"), ("yearMonth", "Created month"),
    ("daysIdle", "Days idle"), ("isStalled", "Stalled"),
)


def export_rows(rows: DataFrame, path: str, key: str = "estimatedValue", descending: bool = True) -> DataFrame:
    """Write table rows under the user sort as CSV files for spreadsheets and return their records with positions.

    Each file starts with a byte order mark and the header line, lines end with CR LF, and the files follow each
    other in order. Amounts have no trailing zeros. Rows tied in the sort key go by the exported fields from left
    to right, an empty field first. Executors write the files side by side. ``path`` must be new.
    """
    fields = {c: F.col(c).cast("string") for c, _ in EXPORT_HEADERS}
    fields["estimatedValue"] = F.regexp_replace(fields["estimatedValue"], r"\.0+$|(?<=\.\d)0$", "")
    fields["isStalled"] = F.when(F.col("isStalled") == 1, "Yes").otherwise("No")
    record = F.concat_ws(",", *[csv_field(field) for field in fields.values()])
    texts = {c for c, kind in rows.dtypes if kind == "string"}
    ties = [F.coalesce(c, F.lit("")).asc() if c in texts else F.col(c).asc_nulls_first() for c, _ in EXPORT_HEADERS]
    placed = dense_keys(materialize(rows), [sort_order(key, descending)[0], *ties], "position", key_type="bigint")
    records = placed.select("position", record.alias("record"))

    header = F.lit("\ufeff" + ",".join(h for _, h in EXPORT_HEADERS))
    spark = rows.sparkSession
    if records.isEmpty():
        lines = spark.range(1, numPartitions=1).select(header)
    else:
        # The low 33 bits of this id count the rows of a task, which writes one file.
        opens_file = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
        lines = records.repartitionByRange("position").sortWithinPartitions("position").select(
            F.when(opens_file, F.concat(header, F.lit("\r\n"), "record")).otherwise(F.col("record")))
    # Not the CSV writer: it would turn line breaks within a text into CR LF.
    write_lines(lines, path, "\r\n", ".csv")
    return records
