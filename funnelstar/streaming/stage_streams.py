"""Streaming jobs over mirrored stage events.

Each job reads the event folder as a file stream with a declared schema. What a job must remember of past
events stays in Spark's state store, keyed by event id and by lead, so a micro-batch costs what it brings, not
what came before it; the checkpoint lets a stopped job go on. ``foreachBatch`` only writes results: epoch ``e``
overwrites its own folders, so a batch that is replayed after a restart adds nothing.

* ``current_stage``: per lead, the stage of the latest event (time, then funnel order, then id)
  and the number of distinct event ids; files may arrive in any order.
* ``live_refresh``: the same, and after every batch the five-row funnel of the live leads.
* ``stall_alerts``: an alert for every stay of 15 days in an open stage; late events correct or withdraw it.
* ``dedup_events``: each event id once, in its first mirrored version, from a feed in mirror order.
* ``daily_entries``: entries per UTC day and stage from a feed in mirror order, counting an event
  only if it was mirrored within the lateness bound; a day is emitted once it is finished.

Large feeds need the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``), which keeps
state on disk instead of in an executor's memory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..functions.dates import utc_date
from ..operators.events import STAGE_CODES, stage_rank
from ..sources.tables import SCHEMAS

DAY = dt.timedelta(days=1)
# Events mirrored later than this after they happened are too late for the daily counts.
LATENESS = 7 * DAY
# A lead that enters an open stage and has no other event for this long is stalled.
STALL = 15 * DAY
OPEN_STAGES = ("new", "consult", "quote")
# Events of one lead and period are kept in this many groups, so that a lead with very many stays divided.
GROUPS = 16


def file_glob(folder: str, name: str) -> str:
    """A glob selecting one table's files in ``folder`` (works for a single file or a folder of parts)."""
    return f"{folder.rstrip('/')}/{{{name}}}"


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["stage_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_epoch_table(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """All stored epochs of a table (empty with ``schema`` when nothing was written yet)."""
    try:
        return spark.read.parquet(table_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, _epoch int")


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest epoch for each key of an epoch table."""
    cols = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "_epoch").alias("_v")).select(*keys, "_v.*")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(rows: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Hand the keys whose state changed in a micro-batch to ``step``."""
    writer = rows.writeStream.outputMode("update").foreachBatch(step).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _version() -> Column:
    """One version of an event id; the smallest is the first mirrored one."""
    return F.struct("mirroredAt", "lead_id", "stage", "enteredAt")


# ---------------------------------------------------------------- feeds in any order

VERSION_SCHEMA = "id string, mirroredAt timestamp, lead_id string, stage string, enteredAt timestamp, counts boolean"
EVENT = "struct<enteredAt: timestamp, rank: int, id: string, stage: string, mirroredAt: timestamp>"
PERIOD_SCHEMA = f"lead_id string, period bigint, part int, events bigint, first {EVENT}, last {EVENT}"
ALERT = "struct<event_id: string, stage: string, since: timestamp, endedAt: timestamp>"


def _versions(events: DataFrame) -> DataFrame:
    """All versions of each event id that a micro-batch touches; the first mirrored one counts.

    Versions never leave the state. One that gave way to an earlier version never counts again.
    """
    known = events.groupBy("id").agg(F.sort_array(F.collect_set(_version())).alias("versions"))
    return known.select("id", F.posexplode("versions").alias("place", "version")).select(
        "id", "version.*", (F.col("place") == 0).alias("counts"))


def _periods(versions: DataFrame) -> DataFrame:
    """First and last event and number of events of each lead, period of ``STALL`` and group that a micro-batch touches.

    The state holds two sets, versions that counted at some time and versions that gave way, so order
    and repetition of the input don't matter. A group may be left without events.
    """
    time, width = F.unix_micros("enteredAt"), F.lit(_micros(STALL))
    event = F.struct("enteredAt", stage_rank("stage").alias("rank"), "id", "stage", "mirroredAt")
    sets = versions.groupBy(
        "lead_id", ((time - F.pmod(time, width)) / width).cast("bigint").alias("period"),
        F.pmod(F.xxhash64("id"), F.lit(GROUPS)).cast("int").alias("part"),
    ).agg(F.collect_set(F.when(F.col("counts"), event)).alias("counted"),
          F.collect_set(F.when(~F.col("counts"), event)).alias("gone"))
    left = sets.withColumn("left", F.when(F.size("gone") == 0, F.col("counted")).otherwise(F.array_except("counted", "gone")))
    return left.select("lead_id", "period", "part", F.size("left").cast("bigint").alias("events"),
                       F.array_min("left").alias("first"), F.array_max("left").alias("last"))


def _follow_leads(spark: SparkSession, events_path: str, table_path: str, checkpoint: str, available_now: bool,
                  max_files_per_trigger: int | None = None,
                  after: Callable[[int], None] = lambda epoch: None) -> StreamingQuery:
    """Keep the periods of all leads up to date, in two streams: event ids to versions, versions to leads.

    ``after`` runs when a micro-batch of the second stream has been stored. An available-now run ends
    the first stream before it starts the second. Otherwise both run side by side, and
    ``spark.streams`` lists the two.
    """
    stored = f"{table_path}/versions"
    spark.createDataFrame([], VERSION_SCHEMA).write.mode("ignore").parquet(stored)

    def store_versions(batch: DataFrame, epoch: int) -> None:
        # Appended, since the second stream may be reading. A replayed batch repeats versions, which changes no set.
        batch.write.mode("append").parquet(stored)

    def store_periods(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/periods/_epoch={epoch}")
        after(epoch)

    ids = _start(_versions(read_event_stream(spark, events_path, max_files_per_trigger)), store_versions,
                 f"{checkpoint}/ids", available_now)
    if available_now:
        run_to_end(ids)
    versions = spark.readStream.schema(VERSION_SCHEMA).parquet(stored)
    return _start(_periods(versions), store_periods, f"{checkpoint}/leads", available_now)


def _stored_periods(spark: SparkSession, table_path: str) -> DataFrame:
    rows = read_epoch_table(spark, f"{table_path}/periods", PERIOD_SCHEMA)
    return latest_per_key(rows, ["lead_id", "period", "part"])


def current_stage(spark: SparkSession, events_path: str, table_path: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the current-stage stream; the table resolves with ``current_stage_table``.

    Files may arrive in any order and no event is dropped for lateness: the first mirrored
    version of each id counts, whenever it arrives.
    """
    return _follow_leads(spark, events_path, table_path, checkpoint, available_now, max_files_per_trigger)


def current_stage_table(spark: SparkSession, table_path: str) -> DataFrame:
    leads = _stored_periods(spark, table_path).where(F.col("events") > 0).groupBy("lead_id").agg(
        F.max("last").alias("last"), F.sum("events").alias("events"))
    return leads.select("lead_id", "last.stage", F.col("last.enteredAt").alias("lastEnteredAt"), "events")


def live_funnel(spark: SparkSession, leads: DataFrame, state: DataFrame) -> DataFrame:
    """Five rows: live leads per current stage (by their events, else their own stage), 0 if none."""
    cur = leads.select(F.col("id").alias("lead_id"), F.col("stage").alias("_own")).join(
        state.select("lead_id", F.col("stage").alias("_ev")), "lead_id", "left")
    counts = cur.groupBy(F.coalesce("_ev", "_own").alias("stage")).agg(F.count(F.lit(1)).alias("_n"))
    codes = spark.createDataFrame([(c, i) for i, c in enumerate(STAGE_CODES)], "stage string, _o int")
    return codes.join(counts, "stage", "left").select("stage", F.coalesce("_n", F.lit(0)).cast("bigint").alias("leads"))


def live_refresh(spark: SparkSession, events_path: str, leads: DataFrame, state_path: str, mart_path: str,
                 checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the current stages and rewrite the funnel mart of the live leads after every micro-batch."""

    def refresh(epoch: int) -> None:
        live_funnel(spark, leads, current_stage_table(spark, state_path)).write.mode("overwrite").parquet(mart_path)

    return _follow_leads(spark, events_path, state_path, checkpoint, available_now, after=refresh)


def _stalls(periods: DataFrame) -> DataFrame:
    """Per lead, its stays of at least ``STALL`` in an open stage, and the epoch that last touched the lead.

    Two events of one period are less than ``STALL`` apart. So only the last event of a period can start a
    stall, and only the first one of the lead's next period ends it: however many events a lead has, one task
    sees no more than its periods. The last stay has no end yet. Events without a time are left out.
    """
    merged = periods.where("period is not null").groupBy("lead_id", "period").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("_epoch").alias("_epoch"))
    leads = merged.groupBy("lead_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("last").isNotNull(), F.struct("period", "first", "last")))).alias("periods"),
        F.max("_epoch").alias("_epoch"))

    def stay(period: Column, place: Column) -> Column:
        return F.struct(period["last"]["id"].alias("event_id"), period["last"]["stage"].alias("stage"),
                        period["last"]["enteredAt"].alias("since"),
                        F.get("periods", place + 1)["first"]["enteredAt"].alias("endedAt"))

    def stalled(stay: Column) -> Column:
        return stay["stage"].isin(*OPEN_STAGES) & (
            stay["endedAt"].isNull() | (F.unix_micros(stay["endedAt"]) - F.unix_micros(stay["since"]) >= _micros(STALL)))

    return leads.select("lead_id", F.filter(F.transform("periods", stay), stalled).alias("stalls"), "_epoch")


def stall_alerts(spark: SparkSession, events_path: str, table_path: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream of stall alerts; the table resolves with ``stall_alerts_table``.

    After every micro-batch the alerts of the leads it touched are stored anew, which corrects or withdraws
    earlier ones. Files may arrive in any order.
    """

    def refresh(epoch: int) -> None:
        stalls = _stalls(_stored_periods(spark, table_path))
        stalls.where(F.col("_epoch") == epoch).drop("_epoch").write.mode("overwrite").parquet(f"{table_path}/alerts/_epoch={epoch}")

    return _follow_leads(spark, events_path, table_path, checkpoint, available_now, max_files_per_trigger, refresh)


def stall_alerts_table(spark: SparkSession, table_path: str, now: dt.datetime) -> DataFrame:
    """One row per stall. One that no event has ended shows from the moment ``now`` reaches its alert."""
    rows = read_epoch_table(spark, f"{table_path}/alerts", f"lead_id string, stalls array<{ALERT}>")
    alerts = latest_per_key(rows, ["lead_id"]).select("lead_id", F.explode("stalls").alias("s")).select(
        "s.event_id", "lead_id", "s.stage", "s.since", (F.col("s.since") + F.lit(STALL)).alias("alertAt"), "s.endedAt")
    return alerts.where(F.col("endedAt").isNotNull() | (F.col("alertAt") <= F.lit(now)))


# ---------------------------------------------------------------- feeds in mirror order

def _first_mirrored(events: DataFrame) -> DataFrame:
    """Each event id that a micro-batch touches, in its first mirrored version; ``fresh`` if no earlier batch had it.

    A micro-batch has one timestamp of its own, which it keeps when it is replayed. ``read`` is the latest
    mirror time of the id.
    """
    ids = events.select("id", _version().alias("version"), F.current_timestamp().alias("batch")).groupBy("id").agg(
        F.min("version").alias("version"), F.min("batch").alias("first"), F.max("batch").alias("last"),
        F.max("version.mirroredAt").alias("read"))
    return ids.select("id", "version.lead_id", "version.stage", "version.enteredAt", "version.mirroredAt",
                      (F.col("first") == F.col("last")).alias("fresh"), "read")


def dedup_events(spark: SparkSession, events_path: str, table_path: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the first mirrored version of each event id once; replays are never re-emitted."""

    def emit(batch: DataFrame, epoch: int) -> None:
        batch.where("fresh").drop("fresh", "read").write.mode("overwrite").parquet(f"{table_path}/_epoch={epoch}")

    return _start(_first_mirrored(read_event_stream(spark, events_path, max_files_per_trigger)), emit, checkpoint, available_now)


def dedup_events_table(spark: SparkSession, table_path: str) -> DataFrame:
    schema = "id string, lead_id string, stage string, enteredAt timestamp, mirroredAt timestamp"
    return read_epoch_table(spark, table_path, schema).drop("_epoch")


DAILY_SCHEMA = "day date, stage string, entries bigint"


def _day_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "stage").agg(F.sum("entries").alias("entries")).where("entries > 0")


def daily_entries(spark: SparkSession, events_path: str, table_path: str, checkpoint: str,
                  available_now: bool = True, lateness: dt.timedelta = LATENESS,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stage entries per UTC day and stage, counting each id once (first mirrored version) if mirrored within ``lateness``.

    The feed arrives in mirror order. Each micro-batch stores its own counts per day and stage, then emits
    the days it finished: those that ended at least ``lateness`` before its latest event was mirrored. No
    later event can count for them, so an emitted row never changes. ``finish_daily_entries`` emits the open
    days once the feed has ended.
    """

    def step(batch: DataFrame, epoch: int) -> None:
        timely = F.col("fresh") & (F.unix_micros("mirroredAt") - F.unix_micros("enteredAt") <= _micros(lateness))
        batch.groupBy(utc_date("enteredAt").alias("day"), "stage").agg(
            F.count(F.when(timely, 1)).alias("entries"), F.max("read").alias("read"),
        ).write.mode("overwrite").parquet(f"{table_path}/counts/_epoch={epoch}")
        counts = spark.read.parquet(f"{table_path}/counts").where(F.col("_epoch") <= epoch)
        read = F.unix_micros("read")
        before, now = counts.agg(F.max(F.when(F.col("_epoch") < epoch, read)), F.max(read)).first()
        final = (F.unix_date("day") + 1) * F.lit(_micros(DAY)) + F.lit(_micros(lateness))
        fresh = F.lit(True) if before is None else final > F.lit(before)
        _day_totals(counts).where((final <= F.lit(now)) & fresh).write.mode("overwrite").parquet(
            f"{table_path}/finished/_epoch={epoch}")

    return _start(_first_mirrored(read_event_stream(spark, events_path, max_files_per_trigger)), step, checkpoint, available_now)


def finish_daily_entries(spark: SparkSession, table_path: str) -> None:
    """Emit the days still open; call it once, when the feed has ended and its stream has stopped."""
    days = _day_totals(read_epoch_table(spark, f"{table_path}/counts", DAILY_SCHEMA))
    emitted = read_epoch_table(spark, f"{table_path}/finished", DAILY_SCHEMA)
    days.join(emitted, ["day", "stage"], "left_anti").write.mode("overwrite").parquet(f"{table_path}/open_at_end")


def daily_entries_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows emitted so far."""
    columns = ["day", "stage", "entries"]
    return read_epoch_table(spark, f"{table_path}/finished", DAILY_SCHEMA).select(*columns).unionByName(
        read_epoch_table(spark, f"{table_path}/open_at_end", DAILY_SCHEMA).select(*columns))
