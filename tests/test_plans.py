"""Physical plans: pruned scans, broadcast dimensions, no Python in the classification."""

from __future__ import annotations

import contextlib
import io

from feedgate.plans import jobs


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_reconciliation_report_reads_only_what_it_needs(spark, data_dir):
    plan = _plan(jobs.reconciliation_report(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "feed_landing" in line]
    assert scans
    for line in scans:
        read = line.split("ReadSchema: struct<")[1]
        assert "weather_condition" not in read and "units_sold" not in read


def test_classification_has_no_python_and_no_global_window(spark, data_dir):
    plan = _plan(jobs.classify_feed(spark, f"{data_dir}/sf0.01"))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the per-partition row counts of the id assignment (one row per partition) meet in one task.
            assert "min(_row_pointer" in lines[i + 1], lines[i + 1]
    assert "Window [count" not in plan


def test_value_checks_push_filters_to_the_scan(spark, data_dir):
    plan = _plan(jobs.negative_forecast_rows(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(demand_forecast), LessThan(demand_forecast,0.0)]" in plan
