"""Physical-plan checks: shuffles, pushdown, pruning and the absence of Python."""

import os

import pytest

from tapekit.plans import activity, lookups, matching


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [matching.quote_at_trade, matching.nearest_quote_at_trade])
def test_asof_is_one_exchange_without_python_or_nested_loops(spark, data_dir, job):
    plan = plan_text(job(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_hourly_match_splits_hours_into_buckets(spark, data_dir):
    plan = plan_text(matching.merged_hourly(spark, data_dir))
    # The window is partitioned by a time bucket, not by whole symbol-hours.
    assert any("hashpartitioning(" in line and "__bucket" in line for line in plan.split("\n"))
    # One scan reads the quote payload; the quoted-hours filter reads keys only.
    schemas = [line[line.index("ReadSchema"):] for line in plan.split("\n")
               if "quote_ticks.parquet" in line and "ReadSchema" in line]
    assert sum("BID" in schema for schema in schemas) == 1
    for schema in schemas:
        if "BID" not in schema:
            fields = schema.split("struct<", 1)[1].rstrip(">").split(",")
            assert {f.split(":")[0] for f in fields} <= {"SYM_ROOT", "SYM_SUFFIX", "DATE", "TIME_M"}
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_hour_slice_filters_reach_the_scan(spark, data_dir):
    plan = plan_text(lookups.symbol_hour_slice(spark, data_dir))
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    for expected in ("DATE", "TIME_M", "SYM_ROOT"):
        assert expected in pushed


def test_activity_reads_only_the_columns_it_needs(spark, data_dir):
    plan = plan_text(activity.symbol_trade_activity(spark, data_dir))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "SIZE" in schema and "PRICE" not in schema and "TR_SCOND" not in schema
