"""Counting rules of the declarative checks on small built tables."""
from faregrid.plans import audits
from faregrid.schemas import RAW_TRIP_COLUMNS, RAW_TRIPS


def test_only_recurring_rows_are_grouped_in_full(spark):
    # Made-up rows: one three times (0.0 equals -0.0), one twice with NULLs, and two that differ in which value is NULL.
    def row(**values):
        return tuple(values.get(c) for c in RAW_TRIP_COLUMNS)

    rows = [row(tips=0.0, trip_time=5), row(tips=-0.0, trip_time=5), row(tips=0.0, trip_time=5), row(tolls=1.0), row(tolls=1.0), row(bcf=2.0), row(sales_tax=2.0)]
    found = audits.duplicate_trip_rows(spark.createDataFrame(rows, RAW_TRIPS))
    assert sorted((r.tips, r.tolls, r.copies) for r in found.where("tips IS NOT NULL").collect()) == [(0.0, None, 3)]
    assert sorted((r.tolls, r.copies) for r in found.where("tips IS NULL").collect()) == [(1.0, 2)]
    # Rows are compared in full only after the others have been left out.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi") and plan.count("Aggregate") == 1
