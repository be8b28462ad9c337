"""Plan shapes that matter at scale: pushed filters, pruned columns, no shuffle of the export to conform it."""

import pytest

from funnelstar import reports
from funnelstar.operators.events import one_per_id
from funnelstar.operators.keys import dense_keys


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_conforms_without_shuffling_the_export(spark, small_tables):
    plan = _plan(reports._staged(spark, small_tables))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_api_predicates_reach_the_scans(spark, small_tables):
    plan = _plan(reports.lead_api_query(spark, small_tables))
    assert "EqualTo(showroom,austin)" in plan
    assert "Not(EqualTo(stage,lost))" in plan


def test_board_kpis_read_two_columns(spark, small_tables):
    plan = _plan(reports.board_kpis(spark, small_tables))
    assert "ReadSchema: struct<estimatedValue:decimal(18,2),stage:string>" in plan


@pytest.mark.parametrize("n", [1, 5])
def test_dense_keys_use_no_single_partition_window(spark, n):
    df = spark.range(100).selectExpr("cast(id % 7 as string) as g", "id")
    plan = _plan(dense_keys(df, ["g", "id"], "k", partitions=n))
    assert "Window" not in plan.split("BroadcastExchange")[0]


def test_a_picked_version_is_shuffled_once(spark):
    events = spark.createDataFrame([("e", "a", 2), ("e", "b", 1), ("e", "c", 3)], "id string, stage string, mirroredAt int")
    for keep, stage in (("first", "b"), ("latest", "c")):
        picked = one_per_id(events, keep)
        assert "_by(" not in _plan(picked)  # which would hold each version beside a copy to order it by
        assert picked.first() == ("e", stage, {"b": 1, "c": 3}[stage])


def test_written_keys_hold_no_column_that_is_only_for_ties(spark):
    keyed = dense_keys(spark.range(20), ["id"], "k", partitions=2)
    assert set(spark.read.parquet(*keyed.inputFiles()).columns) == {"id", "_rid"}
