"""Jobs that go on with, or read, what an earlier call stored."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedgate.plans import jobs
from feedgate.plans.warehouse import Warehouse
from feedgate.schema import CLASSIFIED_SCHEMA


def test_stored_tables_are_read_not_made_again(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    jobs.persist_classified_outputs(spark, base, scratch_dir)
    assert jobs.persisted_output_audit(spark, base, scratch_dir).first()["unreconciled"] == 0
    warehouse = Warehouse(scratch_dir)
    accepted = warehouse.read(spark, "accepted_customer_feed", CLASSIFIED_SCHEMA)
    first = accepted.agg(F.min("source_row_id")).first()[0]
    warehouse.publish(accepted.where(F.col("source_row_id") != first), "accepted_customer_feed")
    assert jobs.persisted_output_audit(spark, base, scratch_dir).first()["unreconciled"] == 1


def test_runs_and_streams_go_on_under_their_name(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    run = jobs.validation_run(spark, base, "monday", f"{scratch_dir}/runs").first()
    assert run["run_id"] == "monday"
    assert jobs.validation_run(spark, base, "monday", f"{scratch_dir}/runs").first() == run
    totals = jobs.stream_reconciliation(spark, base, f"{scratch_dir}/stream").first()
    assert jobs.stream_reconciliation(spark, base, f"{scratch_dir}/stream").first() == totals
