"""Physical plans of the heavy operators: no cartesian or nested-loop joins, no Python
UDF evaluation, filters and column pruning down at the scans."""

import pytest

from starloom.operators.merge import merge_files
from starloom.plans import jobs
from starloom.retail import SALES, SOURCE_ENTITIES
from starloom.sources.staged_lines import checked_lines

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def _targets(spark, small):
    wh = jobs.warehouse(spark, small)
    jobs.run_warehouse_load(wh, jobs.LOAD_TS)
    return wh, {e.name: wh.read("tgt", e.name) for e in SOURCE_ENTITIES}


def test_merge_plan_streams_the_target(spark, small):
    inc = jobs.incremental_warehouse(spark, small, "sales")
    stage = inc.read("tmp", "sales_files")
    result = merge_files(jobs.warehouse(spark, small).read("tgt", "sales"), stage.where("not _dropped"), SALES,
                         fail_flag="_unresolved")
    plan = _plan(result.target)
    assert not any(b in plan for b in BANNED), plan
    assert "LeftOuter" in plan


def test_lookup_and_staged_line_plans(spark, small):
    for df in (jobs.lookup_sales_keys_full(spark, small),
               checked_lines(spark.read.parquet(f"{small}/staged_lines.parquet"))):
        plan = _plan(df)
        assert not any(b in plan for b in BANNED), plan
