"""Sales-board operations on the live lead table.

Reads: headline numbers, column totals, tallies, the newest-first list with cursor paging,
a data-API style query with parent-column predicates, row-level access, domain checks and an
operational summary. Writes: a batch of board actions (create, advance, lost) applied
set-based, producing the new lead table and the stage events to append.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.star import OPEN_STAGES
from ..session import materialize
from .keys import dense_keys, running_sums
from .skew import salted_join

STAGE_CODES = ("new", "consult", "quote", "won", "lost")
# Allowed values of the operational enumerations.
SHOWROOMS = ("austin", "la", "dallas", "online")
CHANNELS = ("web", "referral", "showroom", "event", "ad", "partner")
QUOTE_STATUSES = ("draft", "sent", "accepted", "rejected")
# Length limits of operational text fields.
MAX_CUSTOMER_NAME = 160
MAX_MEMBER_NAME = 120


def _value() -> Column:
    return F.coalesce(F.col("estimatedValue"), F.lit(0))


def board_kpis(leads: DataFrame) -> DataFrame:
    """Open leads, win rate (0 if nothing decided), pipeline, won value and average deal (0 if no wins)."""
    is_open = F.col("stage").isin(*OPEN_STAGES)
    agg = leads.agg(
        F.count(F.when(is_open, 1)).alias("openLeads"),
        F.count(F.when(F.col("stage") == "won", 1)).alias("_won"),
        F.count(F.when(F.col("stage") == "lost", 1)).alias("_lost"),
        F.sum(F.when(is_open, _value())).alias("_pipe"),
        F.sum(F.when(F.col("stage") == "won", _value())).alias("_wonv"),
    )
    wonv = F.coalesce(F.col("_wonv"), F.lit(0)).cast("double")
    return agg.select(
        F.col("openLeads").cast("bigint"),
        F.coalesce(F.try_divide(F.col("_won").cast("double"), F.col("_won") + F.col("_lost")), F.lit(0.0)).alias("winRate"),
        F.coalesce(F.col("_pipe"), F.lit(0)).cast("double").alias("pipelineValue"),
        wonv.alias("wonValue"),
        F.coalesce(F.try_divide(wonv, F.col("_won").cast("double")), F.lit(0.0)).alias("avgDeal"),
    )


def _stage_codes(spark) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(STAGE_CODES)], "stage string, _o int")


def board_column_totals(leads: DataFrame) -> DataFrame:
    """Per stage column: leads, value (NULL as 0) and share of all leads (0 if none)."""
    per = leads.groupBy("stage").agg(F.count(F.lit(1)).alias("_n"), F.sum(_value()).alias("_v"))
    # The total is a window over the per-stage table: one row per distinct stage value.
    per = per.withColumn("_all", F.sum("_n").over(Window.partitionBy()))
    cols = _stage_codes(leads.sparkSession).join(per, "stage", "left")
    return cols.select(
        "stage", F.coalesce("_n", F.lit(0)).cast("bigint").alias("leads"),
        F.coalesce("_v", F.lit(0)).cast("decimal(28,2)").alias("value"),
        F.coalesce(F.try_divide(F.coalesce("_n", F.lit(0)).cast("double"), F.col("_all")), F.lit(0.0)).alias("share"),
    )


def named_leads(leads: DataFrame, reps: DataFrame, sources: DataFrame) -> DataFrame:
    """Leads with repName ('Unassigned' if no rep) and sourceName ('Unknown' if no source)."""
    r = reps.select(F.col("id").alias("rep_id"), F.col("name").alias("repName"))
    s = sources.select(F.col("id").alias("leadSource_id"), F.col("name").alias("sourceName"))
    out = leads.join(r, "rep_id", "left").join(s, "leadSource_id", "left")
    return out.withColumn("repName", F.coalesce("repName", F.lit("Unassigned"))).withColumn(
        "sourceName", F.coalesce("sourceName", F.lit("Unknown"))
    )


def board_open_list(leads: DataFrame, reps: DataFrame, sources: DataFrame) -> DataFrame:
    """Every lead newest first with member names; rank is a dense key over (createdAt desc, id)."""
    named = named_leads(leads, reps, sources).select(
        "id", "customerName", "stage", "createdAt", "repName", "sourceName",
        F.col("stage").isin(*OPEN_STAGES).alias("isOpen"),
    )
    ranked = dense_keys(named, [F.col("createdAt").desc_nulls_last(), F.col("id").asc()], "rank", key_type="bigint")
    return ranked.select("rank", "id", "customerName", "stage", "createdAt", "repName", "sourceName", "isOpen")


def board_tally(leads: DataFrame, reps: DataFrame, sources: DataFrame, top_sources: int = 5) -> DataFrame:
    """Leads per source (top ``top_sources``) and per rep (all), ranked by count desc then name.

    Both tallies have one row per member; the rep ranking's window runs over the rep members
    only (a table bounded by the rep list), and the source top-k is a bounded take.
    """
    named = named_leads(leads, reps, sources)
    w = Window.orderBy(F.col("leads").desc(), F.col("name").asc())
    src = named.groupBy(F.col("sourceName").alias("name")).agg(F.count(F.lit(1)).alias("leads"))
    src_top = src.orderBy(F.col("leads").desc(), F.col("name").asc()).limit(top_sources)
    rep = named.groupBy(F.col("repName").alias("name")).agg(F.count(F.lit(1)).alias("leads"))
    ranked_src = src_top.select(F.lit("source").alias("kind"), "name", "leads", F.row_number().over(w).alias("rank"))
    ranked_rep = rep.select(F.lit("rep").alias("kind"), "name", "leads", F.row_number().over(w).alias("rank"))
    return ranked_src.unionByName(ranked_rep).select(
        "kind", "name", F.col("leads").cast("bigint"), F.col("rank").cast("int")
    )


def keyset_page(leads: DataFrame, cursor: tuple | None = None, n: int = 25) -> DataFrame:
    """The next ``n`` leads after ``cursor`` = (createdAt, id) in (createdAt desc, id asc) order."""
    rows = leads
    if cursor is not None:
        c_ts, c_id = cursor
        ts = F.lit(c_ts).cast("timestamp")
        rows = rows.where((F.col("createdAt") < ts) | ((F.col("createdAt") == ts) & (F.col("id") > F.lit(c_id))))
    order = [F.col("createdAt").desc_nulls_last(), F.col("id").asc()]
    top = rows.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "id", "customerName", "stage", "createdAt"
    )


# Parent columns reachable from a lead by dotted navigation.
PARENT_COLUMNS = {
    "rep.name": ("rep", "name"), "rep.showroom": ("rep", "showroom"),
    "leadSource.name": ("leadSource", "name"), "leadSource.channel": ("leadSource", "channel"),
}


@dataclass(frozen=True)
class Predicate:
    column: str
    op: str
    value: object

    def to_column(self) -> Column:
        """The predicate as a filter condition; NULL (missing value or parent) fails it in a WHERE.

        Kept free of wrappers so Catalyst can push it into the scan or below the parent join.
        """
        c = F.col(f"`{self.column}`")
        v = F.lit(self.value)
        ops = {
            "eq": c == v, "ne": c != v, "gt": c > v, "gte": c >= v, "lt": c < v, "lte": c <= v,
            "contains": F.instr(c, v) > 0,
        }
        return ops[self.op]


def lead_api_query(leads: DataFrame, reps: DataFrame, sources: DataFrame, predicates: list[Predicate],
                   select: list[str], order: list[Column], first: int | None = None) -> DataFrame:
    """Data-API read: ANDed predicates (NULL fails), parent columns by left join, select, order, first n."""
    rows = leads
    parents = {PARENT_COLUMNS[p.column][0] for p in predicates if p.column in PARENT_COLUMNS}
    if "rep" in parents:
        rows = rows.join(reps.select(F.col("id").alias("rep_id"), F.col("name").alias("rep.name"),
                                     F.col("showroom").alias("rep.showroom")), "rep_id", "left")
    if "leadSource" in parents:
        rows = rows.join(sources.select(F.col("id").alias("leadSource_id"), F.col("name").alias("leadSource.name"),
                                        F.col("channel").alias("leadSource.channel")), "leadSource_id", "left")
    for p in predicates:
        rows = rows.where(p.to_column())
    out = rows.orderBy(*order)
    if first is not None:
        out = out.limit(first)
    return out.select(*select)


def row_policy(leads: DataFrame, reps: DataFrame, caller: DataFrame, is_admin: bool = False,
               hidden=("customerEmail", "customerPhone")) -> DataFrame:
    """Leads the caller may see: those of the caller's rep, or all for an admin; hidden fields dropped.

    ``caller`` is a one-column frame of the caller's email (a join keeps the check on the
    executors, whatever the size of the lead table).
    """
    if is_admin:
        visible = leads
    else:
        own = reps.join(caller.select("email"), "email", "left_semi").select(F.col("id").alias("_rid"))
        visible = leads.join(own, F.col("rep_id") == F.col("_rid"), "left_semi")
    return visible.drop(*hidden)


def busiest_rep_email(leads: DataFrame, reps: DataFrame) -> DataFrame:
    """One-row frame with the email of the rep owning the most leads (ties: smallest email)."""
    per = leads.groupBy("rep_id").agg(F.count(F.lit(1)).alias("_n"))
    j = per.join(reps.select(F.col("id").alias("rep_id"), "email"), "rep_id", "inner")
    return j.agg(F.min_by("email", F.struct(-F.col("_n"), F.col("email"))).alias("email"))


def operational_summary(leads: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per stage: leads and value; per table: row count."""
    stages = leads.groupBy("stage").agg(F.count(F.lit(1)).alias("n"), F.sum("estimatedValue").alias("value")).select(
        F.lit("stage").alias("scope"), F.col("stage").alias("name"), F.col("n").cast("bigint"),
        F.col("value").cast("decimal(28,2)"),
    )
    out = stages
    for name, df in tables.items():
        out = out.unionByName(df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("table").alias("scope"), F.lit(name).alias("name"), F.col("n").cast("bigint"),
            F.lit(None).cast("decimal(28,2)").alias("value"),
        ))
    return out


def _violations(df: DataFrame, table: str, id_col: str, rules: dict[str, Column]) -> DataFrame:
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return df.select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
                     F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("rule"))


def _shared(df: DataFrame, key: str) -> DataFrame:
    """Ids of rows whose ``key`` value is held by another row too."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    return df.join(counts.where(F.col("_k") > 1).select(key), key, "left_semi").select("id")


def domain_checks(leads: DataFrame, reps: DataFrame, sources: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per (table, row id, rule) violated."""
    lr = leads.join(reps.select(F.col("id").alias("_rid")), F.col("rep_id") == F.col("_rid"), "left") \
        .join(sources.select(F.col("id").alias("_sid")), F.col("leadSource_id") == F.col("_sid"), "left")
    lead_v = _violations(lr, "app_leads", "id", {
        "stage": ~F.coalesce(F.col("stage").isin(*STAGE_CODES), F.lit(False)),
        "name_required": F.col("customerName").isNull(),
        "name_length": F.length("customerName") > MAX_CUSTOMER_NAME,
        "rep_fk": F.col("_rid").isNull(),
        "source_fk": F.col("_sid").isNull(),
    })
    rep_v = _violations(reps, "reps", "id", {
        "showroom": ~F.coalesce(F.col("showroom").isin(*SHOWROOMS), F.lit(False)),
        "name_length": F.length("name") > MAX_MEMBER_NAME,
    }).unionByName(_shared(reps, "email").select(
        F.lit("reps").alias("table_name"), F.col("id").alias("row_id"), F.lit("email_unique").alias("rule")))
    src_v = _violations(sources, "lead_sources", "id", {
        "channel": ~F.coalesce(F.col("channel").isin(*CHANNELS), F.lit(False)),
    }).unionByName(_shared(sources, "name").select(
        F.lit("lead_sources").alias("table_name"), F.col("id").alias("row_id"), F.lit("name_unique").alias("rule")))
    ql = quotes.join(leads.select(F.col("id").alias("_lid")), F.col("lead_id") == F.col("_lid"), "left")
    quote_v = _violations(ql, "quotes", "id", {
        "status": ~F.coalesce(F.col("status").isin(*QUOTE_STATUSES), F.lit(False)),
        "lead_fk": F.col("_lid").isNull(),
    })
    return lead_v.unionByName(rep_v).unionByName(src_v).unionByName(quote_v).distinct()


LEAD_COLUMNS = ("id", "customerName", "projectType", "estimatedValue", "stage", "createdAt", "updatedAt",
                "rep_id", "leadSource_id")


@dataclass
class BoardBatch:
    """Result of applying a batch: the new lead table, the stage events to append and the ids of all its actions."""

    leads: DataFrame
    events: DataFrame
    processed: DataFrame


def _stage_index(c: Column) -> Column:
    return (F.when(c == "new", 0).when(c == "consult", 1).when(c == "quote", 2).when(c == "won", 3)
            .when(c == "lost", 4))


def apply_board_actions(leads: DataFrame, actions: DataFrame, processed: DataFrame | None = None) -> BoardBatch:
    """Apply create / advance / lost actions set-based, per lead in (requestedAt, action_id) order.

    Retries (rows repeating an action_id) count once; actions in ``processed`` (the ids that
    earlier batches returned, those without effect included) are skipped, so re-applying a
    batch changes nothing more. The lead table keeps all its columns. A create adds a lead unless the
    id exists; advance moves new->consult->quote->won and is a no-op on won or lost; lost always
    sets lost. Actions on leads that do not exist (yet) are ignored.

    The state before each action follows from running counts in action order: once a lead has
    a lost action it stays lost; before that its stage is the start stage advanced by the
    number of earlier advances, capped at won. Running counts use ``running_sums``, which
    splits a lead with very many actions into blocks instead of one window partition.
    """
    acts = actions.dropDuplicates(["action_id"])
    if processed is not None:
        acts = acts.join(processed.select("action_id"), "action_id", "left_anti")
    existing = leads.select(F.col("id").alias("lead_id"), F.col("stage").alias("_s0"), F.lit(True).alias("_exists"))
    a = salted_join(acts, existing, "lead_id", "left").withColumn("_exists", F.coalesce("_exists", F.lit(False)))
    seq = dense_keys(a, ["lead_id", "requestedAt", "action_id"], "_seq", key_type="long")
    is_create = F.col("action") == "create"
    pass1 = running_sums(seq, "lead_id", "_seq", {"_creates": F.when(is_create, 1).otherwise(0)})
    first_create = is_create & (F.col("_creates") == 1) & ~F.col("_exists")
    active = F.col("_exists") | (F.col("_creates") >= 1)
    pass1 = pass1.withColumn("_first_create", first_create).withColumn("_active", active)
    counted = (F.col("_active") & ~F.col("_first_create"))
    pass2 = running_sums(pass1, "lead_id", "_seq", {
        "_adv": F.when(counted & (F.col("action") == "advance"), 1).otherwise(0),
        "_lost": F.when(counted & (F.col("action") == "lost"), 1).otherwise(0),
    })
    own_adv = F.when(counted & (F.col("action") == "advance"), 1).otherwise(0)
    own_lost = F.when(counted & (F.col("action") == "lost"), 1).otherwise(0)
    adv_before = F.col("_adv") - own_adv
    lost_before = F.col("_lost") - own_lost
    start_idx = F.when(F.col("_exists"), _stage_index(F.col("_s0"))).otherwise(F.lit(0))
    idx_before = F.when((lost_before > 0) | (start_idx == 4), F.lit(4)).otherwise(F.least(start_idx + adv_before, F.lit(3)))
    stage_after = (
        F.when(F.col("_first_create"), F.lit("new"))
        .when(counted & (F.col("action") == "lost"), F.lit("lost"))
        .when(counted & (F.col("action") == "advance") & (idx_before == 0), F.lit("consult"))
        .when(counted & (F.col("action") == "advance") & (idx_before == 1), F.lit("quote"))
        .when(counted & (F.col("action") == "advance") & (idx_before == 2), F.lit("won"))
    )
    # Feeds the events, the moved leads and the created ones: computed once.
    effective = materialize(pass2.withColumn("_stage_after", stage_after).where(F.col("_stage_after").isNotNull()),
                            "board_moves")
    events = effective.select("action_id", "lead_id", F.col("_stage_after").alias("stage"),
                              F.col("requestedAt").alias("enteredAt"))
    last = effective.groupBy("lead_id").agg(
        F.max_by(F.struct(F.col("_stage_after").alias("stage"), F.col("requestedAt").alias("updatedAt")), "_seq").alias("_last")
    )
    created = effective.where(F.col("_first_create")).select(
        F.col("lead_id").alias("id"), "customerName", "projectType", "estimatedValue",
        F.col("requestedAt").alias("createdAt"), "rep_id", "leadSource_id",
    )
    base = leads.unionByName(
        created.withColumn("stage", F.lit("new")).withColumn("updatedAt", F.col("createdAt")), allowMissingColumns=True)
    moved = {"stage": F.coalesce("_last.stage", "stage"), "updatedAt": F.coalesce("_last.updatedAt", "updatedAt")}
    merged = base.join(last.withColumnRenamed("lead_id", "id"), "id", "left").select(
        *[moved[c].alias(c) if c in moved else F.col(c) for c in leads.columns])
    return BoardBatch(leads=merged, events=events, processed=acts.select("action_id"))
