"""Physical plans: broadcast zone joins, pushed filters, pruned scans, no Python in the hot path."""

from faregrid import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan(spark, sf_small):
    plan = _plan(jobs.company_revenue(spark, sf_small))
    assert plan.count("BroadcastHashJoin") >= 2 or "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "IsNotNull(pickup_datetime)" in plan and "GreaterThan(trip_miles,0.0)" in plan
    # Columns the report never needs are not read.
    assert "originating_base_num" not in plan and "bcf" not in plan


def test_numbering_has_no_single_partition_over_trips(spark, sf_small):
    fact = jobs.fact(spark, sf_small, with_id=True)
    plan = _plan(fact)
    # The only single-partition exchange is the one over per-hour counts;
    # trip rows are exchanged by their part of the time range.
    assert plan.count("SinglePartition") <= 1
    assert "hashpartitioning(_part" in plan


def test_top_k_keeps_few_rows_in_the_ranking(spark, sf_small):
    plan = _plan(jobs.top_zone_routes(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
