"""Streams resume from their checkpoint and end equal to the batch result."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from funnelstar.operators.events import current_stage, one_per_id
from funnelstar.sources.tables import read_table
from funnelstar.streaming import stage_streams


def _split_events(spark, tables_dir, folder, parts=4):
    """Write the event table as several files ordered by mirror time, as a feed would deliver them."""
    ev = read_table(spark, tables_dir, "stage_events").orderBy("mirroredAt", "id").toPandas()
    for c in ("enteredAt", "mirroredAt"):
        ev[c] = ev[c].astype("datetime64[us]")
    os.makedirs(folder)
    size = -(-len(ev) // parts)
    for k in range(parts):
        ev.iloc[k * size:(k + 1) * size].to_parquet(f"{folder}/part-{k:02d}.parquet", index=False)
    return len(ev)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_stage_stream_resumes_and_equals_batch(spark, small_tables):
    base = tempfile.mkdtemp(prefix="fs-stream-")
    src = f"{base}/feed"
    _split_events(spark, small_tables, src)
    staging = f"{base}/staging"
    os.rename(src, staging)
    os.makedirs(src)
    files = sorted(os.listdir(staging))
    for f in files[:2]:
        os.rename(f"{staging}/{f}", f"{src}/{f}")
    stage_streams.run_to_end(stage_streams.current_stage(spark, src, f"{base}/table", f"{base}/ck"))
    for f in files[2:]:
        os.rename(f"{staging}/{f}", f"{src}/{f}")
    stage_streams.run_to_end(stage_streams.current_stage(spark, src, f"{base}/table", f"{base}/ck"))
    got = stage_streams.current_stage_table(spark, f"{base}/table")
    assert _rows(got) == _rows(current_stage(read_table(spark, small_tables, "stage_events")))


def test_dedup_stream_never_reemits_after_restart(spark, small_tables):
    base = tempfile.mkdtemp(prefix="fs-dedup-")
    src = f"{base}/feed"
    _split_events(spark, small_tables, src)
    stage_streams.run_to_end(stage_streams.dedup_events(spark, src, f"{base}/table", f"{base}/ck", max_files_per_trigger=1))
    stage_streams.run_to_end(stage_streams.dedup_events(spark, src, f"{base}/table", f"{base}/ck"))
    got = stage_streams.dedup_events_table(spark, f"{base}/table")
    assert got.count() == got.select("id").distinct().count()
    expected = one_per_id(read_table(spark, small_tables, "stage_events")).select(
        "id", "lead_id", "stage", "enteredAt", "mirroredAt")
    assert _rows(got) == _rows(expected)


def test_daily_entries_emit_finished_days_once(spark, small_tables):
    base = tempfile.mkdtemp(prefix="fs-daily-")
    src = f"{base}/feed"
    _split_events(spark, small_tables, src, parts=3)
    stage_streams.run_to_end(stage_streams.daily_entries(spark, src, f"{base}/many", f"{base}/ck", max_files_per_trigger=1))
    finished = _rows(stage_streams.daily_entries_table(spark, f"{base}/many"))
    events = one_per_id(read_table(spark, small_tables, "stage_events"))
    timely = events.where("mirroredAt <= enteredAt + interval 7 days").groupBy(
        F.to_date("enteredAt").alias("day"), "stage").count()
    newest = read_table(spark, small_tables, "stage_events").agg(F.max("mirroredAt")).first()[0]
    assert finished == _rows(timely.where(F.expr("timestamp(day) + interval 8 days") <= F.lit(newest)))
    stage_streams.finish_daily_entries(spark, f"{base}/many")
    assert _rows(stage_streams.daily_entries_table(spark, f"{base}/many")) == _rows(timely)


def test_current_stage_takes_the_first_version_in_any_file_order(spark):
    base = tempfile.mkdtemp(prefix="fs-order-")
    day = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    late = [("e1", "a", "won", day, day + dt.timedelta(2)), ("e2", "b", "new", day, day + dt.timedelta(2))]
    early = [("e1", "a", "quote", day, day + dt.timedelta(1)), ("e2", "c", "new", day, day + dt.timedelta(1))]
    schema = "id string, lead_id string, stage string, enteredAt timestamp, mirroredAt timestamp"
    for rows in (late, early, late):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/feed")
        stage_streams.run_to_end(stage_streams.current_stage(spark, f"{base}/feed", f"{base}/table", f"{base}/ck"))
    got = stage_streams.current_stage_table(spark, f"{base}/table")
    assert _rows(got.select("lead_id", "stage", "events")) == [("a", "quote", 1), ("c", "new", 1)]


def test_late_events_correct_and_withdraw_stall_alerts(spark):
    base = tempfile.mkdtemp(prefix="fs-stall-")
    start = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    now = start + dt.timedelta(60)

    def event(event_id, lead, stage, day, mirrored=0):
        return event_id, lead, stage, start + dt.timedelta(day), start + dt.timedelta(100 + mirrored)

    schema = "id string, lead_id string, stage string, enteredAt timestamp, mirroredAt timestamp"
    deliveries = [
        [event("e1", "a", "new", 0), event("e2", "a", "won", 40), event("e3", "b", "quote", 0), event("e4", "c", "new", 50)],
        # a had another event on day 14, which leaves a later stall; b's event was mirrored earlier for lead d
        [event("e5", "a", "consult", 14), event("e3", "d", "quote", 10, -1)],
        [event("e6", "d", "lost", 24.999)],
        [event("e1", "a", "new", 0, 5), event("e3", "b", "quote", 0)],
    ]
    expected = [
        [("e1", 0, 40), ("e3", 0, None)],
        [("e3", 10, None), ("e5", 14, 40)],
        [("e5", 14, 40)],
        [("e5", 14, 40)],
    ]
    for rows, stalls in zip(deliveries, expected):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/feed")
        stage_streams.run_to_end(stage_streams.stall_alerts(spark, f"{base}/feed", f"{base}/table", f"{base}/ck"))
        days = [F.timestamp_diff("DAY", F.lit(start), F.col(c)) for c in ("since", "endedAt")]
        assert _rows(stage_streams.stall_alerts_table(spark, f"{base}/table", now).select("event_id", *days)) == stalls
