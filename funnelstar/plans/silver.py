"""Silver: type, parse and conform the bronze export; quarantine; deduplicate.

* ``stage_export``: one typed, conformed row per bronze row (repeated rows stay).
* ``quarantine`` / ``valid_rows``: an exact split of the staged rows.
* ``clean``: one row per logical lead (name, project, created date), keeping the most
  complete row. The pick is a partial aggregation (the least rank struct), so a
  logical lead repeated many times is reduced map-side instead of sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, parse_export_date
from ..functions.text import clean_email, has_value_flag, norm_name, parse_money
from ..operators.conform import ConformSpec, conform_columns

DEFAULT_AS_OF = dt.date(2027, 1, 1)

STAGED_COLUMNS = (
    "LeadId", "CustomerName", "NormName", "Email", "EstimatedValue", "Stage", "LeadSourceName",
    "RepName", "ProjectType", "CreatedDate", "ConsultDate", "WonDate", "LastUpdated", "HasQuote",
)
CLEAN_COLUMNS = (
    "LeadId", "CustomerName", "Email", "EstimatedValue", "Stage", "LeadSourceName", "RepName",
    "ProjectType", "CreatedDate", "ConsultDate", "WonDate", "LastUpdated", "HasQuote", "NormName",
)

CONFORM_SPECS = [
    ConformSpec("stage", "Stage", "_stage"),
    ConformSpec("source", "Source", "_source"),
    ConformSpec("rep", "Rep", "_rep"),
    ConformSpec("project", "project_type", "_project"),
]

# Export date cells and the silver column each becomes.
DATE_COLUMNS = (("created", "CreatedDate"), ("consult_date", "ConsultDate"),
                ("won_date", "WonDate"), ("last_updated", "LastUpdated"))


def conform_members(bronze: DataFrame, rules: DataFrame) -> DataFrame:
    """lead_id_legacy plus the four conformed members of each export row."""
    out = conform_columns(bronze, rules, CONFORM_SPECS)
    return out.select(
        "lead_id_legacy",
        F.col("_stage").alias("Stage"),
        F.col("_source").alias("LeadSourceName"),
        F.col("_rep").alias("RepName"),
        F.col("_project").alias("ProjectType"),
    )


def parse_export_dates(bronze: DataFrame) -> DataFrame:
    """lead_id_legacy plus the four parsed date columns."""
    return bronze.select("lead_id_legacy", *[parse_export_date(src).alias(dst) for src, dst in DATE_COLUMNS])


def stage_export(bronze: DataFrame, rules: DataFrame) -> DataFrame:
    """Every bronze row typed and conformed (the staged silver table), in one pass over the export."""
    conformed = conform_columns(bronze, rules, CONFORM_SPECS)
    return conformed.select(
        F.trim("lead_id_legacy").alias("LeadId"),
        F.trim("Customer_Name").alias("CustomerName"),
        norm_name("Customer_Name").alias("NormName"),
        clean_email("customer_email").alias("Email"),
        parse_money("Estimated_Value").alias("EstimatedValue"),
        F.col("_stage").alias("Stage"),
        F.col("_source").alias("LeadSourceName"),
        F.col("_rep").alias("RepName"),
        F.col("_project").alias("ProjectType"),
        *[parse_export_date(src).alias(dst) for src, dst in DATE_COLUMNS],
        has_value_flag("quote_amount").alias("HasQuote"),
    )


def quarantine_condition(as_of=DEFAULT_AS_OF) -> Column:
    """Rows that cannot be placed: no created date, unknown stage, or created after ``as_of``."""
    d = F.lit(as_date(as_of))
    return F.col("CreatedDate").isNull() | (F.col("Stage") == "unknown") | (F.col("CreatedDate") > d)


def quarantine(staged: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return staged.where(quarantine_condition(as_of)).select(*STAGED_COLUMNS)


def valid_rows(staged: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact complement of ``quarantine`` (the condition is never NULL: NULL dates are caught first)."""
    return staged.where(~F.coalesce(quarantine_condition(as_of), F.lit(True)))


def dedup_keep_best(valid: DataFrame) -> DataFrame:
    """One row per (NormName, ProjectType, CreatedDate): value present, then email present, then smallest LeadId."""
    keys = ["NormName", "ProjectType", "CreatedDate"]
    rest = [c for c in CLEAN_COLUMNS if c not in keys]
    # Rows still tied after (value present, email present, LeadId) fall to the smallest remaining
    # content, so the kept row never depends on input order.
    tail = [c for c in rest if c != "LeadId"]
    rank = F.struct(
        F.col("EstimatedValue").isNull().alias("_no_value"),
        F.col("Email").isNull().alias("_no_email"),
        F.col("LeadId"),
        *tail,
    )
    picked = valid.groupBy(*keys).agg(F.min(rank).alias("_row"))  # the rank holds the whole row
    return picked.select(*keys, "_row.*").select(*CLEAN_COLUMNS)


def clean(staged: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dedup_keep_best(valid_rows(staged, as_of))


def quarantine_reasons(quarantined: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quarantined rows counted by their first failing reason."""
    d = F.lit(as_date(as_of))
    reason = (
        F.when(F.col("CreatedDate").isNull(), "null_created")
        .when(F.col("Stage") == "unknown", "unknown_stage")
        .when(F.col("CreatedDate") > d, "future_created")
        .otherwise("other")
    )
    return quarantined.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def distinct_member_counts(clean_rows: DataFrame) -> DataFrame:
    """Distinct conformed reps, sources and projects among clean leads (one pass)."""
    agg = clean_rows.agg(
        F.countDistinct("RepName").alias("distinct reps"),
        F.countDistinct("LeadSourceName").alias("distinct sources"),
        F.countDistinct("ProjectType").alias("distinct projects"),
    )
    return agg.unpivot([], ["distinct reps", "distinct sources", "distinct projects"], "k", "n").select(
        "k", F.col("n").cast("bigint").alias("n")
    )


def implied_reach_counts(clean_rows: DataFrame) -> DataFrame:
    """Leads reaching each stage when any later stage implies the earlier ones (one pass of conditional sums).

    Every lead is new; consult is implied by consult, quote, won or lost; quote by quote, won
    or lost; won and lost by themselves.
    """
    stage = F.col("Stage")
    return clean_rows.agg(
        F.count(F.lit(1)).alias("new"),
        F.count(F.when(stage.isin("consult", "quote", "won", "lost"), 1)).alias("consult"),
        F.count(F.when(stage.isin("quote", "won", "lost"), 1)).alias("quote"),
        F.count(F.when(stage == "won", 1)).alias("won"),
        F.count(F.when(stage == "lost", 1)).alias("lost"),
    ).unpivot([], ["new", "consult", "quote", "won", "lost"], "stage", "leads")
