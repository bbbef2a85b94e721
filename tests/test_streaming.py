"""Streaming classification: after every prefix it equals the batch classification of that prefix."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedgate.operators import classify, reconcile
from feedgate.sources import incremental
from feedgate.sources.staging import stage_fields
from feedgate.streaming import classify_stream, sink, windows
from tests.conftest import landing_frame

# Made-up deliveries: file 2 repeats a key of file 1 and adds odd rows; file 3 repeats again.
ROWS = [
    ("f_1.csv", 2, "2024-01-01", "S1", "P1", "5"),
    ("f_1.csv", 3, "2024-01-01", "S1", "P2", "5"),
    ("f_1.csv", 4, None, None, None, None),
    ("f_2.csv", 2, "2024-01-01", "S1", "P1", "6"),
    ("f_2.csv", 3, "2024-01-02", "S1", None, "-1"),
    ("f_2.csv", 4, None, None, None, None),
    ("f_2.csv", 5, "2024-01-02", "S9", "P2", "5"),
    ("f_3.csv", 2, "2024-01-01", "S1", "P2", "-2"),
    ("f_3.csv", 3, "2024-01-03", "S1", "P1", "5"),
]


def _dims(spark):
    return (spark.createDataFrame([("S1",)], "store_id string"),
            spark.createDataFrame([("P1",), ("P2",)], "product_id string"))


def test_stream_follows_every_prefix(spark, scratch_dir):
    stores, products = _dims(spark)
    landing = landing_frame(spark, ROWS)
    staged_root, out, cp = f"{scratch_dir}/staged", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    for files in (["f_1.csv"], ["f_1.csv", "f_2.csv"], ["f_1.csv", "f_2.csv", "f_3.csv"]):
        prefix = landing.where(F.col("feed_file").isin(files))
        incremental.stage_new_files(prefix, staged_root)
        classify_stream.start_classification(spark, f"{staged_root}/data/*", stores, products, out, cp).awaitTermination()
        got = sorted(tuple(r) for r in classify_stream.current_classification(spark, out).collect())
        want = sorted(
            tuple(r) for r in classify.classify_feed(incremental.read_staged(spark, staged_root), stores, products).collect()
        )
        assert got == want
        totals = classify_stream.current_totals(spark, out).first()
        rollup = reconcile.key_rollup(stage_fields(prefix), classify.references(stores, products))
        assert tuple(totals) == tuple(reconcile.reconciliation_report(rollup).first())


@pytest.mark.parametrize("step", ["_record", "_move_in"])
def test_stream_after_a_staging_run_that_died(spark, scratch_dir, monkeypatch, step):
    stores, products = _dims(spark)
    landing = landing_frame(spark, ROWS)
    staged_root, out, cp = f"{scratch_dir}/staged", f"{scratch_dir}/out", f"{scratch_dir}/cp"

    def die(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        broken.setattr(incremental, step, die)
        incremental.stage_new_files(landing, staged_root)
    incremental.stage_new_files(landing, staged_root)
    classify_stream.start_classification(spark, f"{staged_root}/data/*", stores, products, out, cp).awaitTermination()
    rollup = reconcile.key_rollup(stage_fields(landing), classify.references(stores, products))
    want = reconcile.reconciliation_report(rollup).first()
    assert tuple(classify_stream.current_totals(spark, out).first()) == tuple(want)
    assert want[0] == incremental.read_staged(spark, staged_root).count()


def test_stream_state_is_kept_on_disk(spark, scratch_dir):
    incremental.stage_new_files(landing_frame(spark, ROWS), f"{scratch_dir}/staged")
    query = classify_stream.start_classification(
        spark, f"{scratch_dir}/staged/data/*", *_dims(spark), f"{scratch_dir}/out", f"{scratch_dir}/cp"
    )
    query.awaitTermination()
    assert any(m.startswith("rocksdb") for m in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get(classify_stream.STATE_STORE, None) is None


def test_newest_records_are_found_without_sorting_all(spark, scratch_dir):
    def record(row_id, status, before):
        return (row_id, "2024-01-01", "S1", "P1", "5", 0, 0, 0, 0, int(status != "ACCEPT"), status, None, before)

    batches = [[record(1, "ACCEPT", None), record(2, "ACCEPT", None)], [record(3, "QUARANTINE", None), record(1, "QUARANTINE", "ACCEPT")]]
    for batch_id, records in enumerate(batches):
        sink.write_batch(spark.createDataFrame(records, classify_stream.CHANGE_SCHEMA), batch_id, scratch_dir)
    current = classify_stream.current_classification(spark, scratch_dir)
    assert {(r.source_row_id, r.validation_status) for r in current.collect()} == {(1, "QUARANTINE"), (2, "ACCEPT"), (3, "QUARANTINE")}
    assert "SortAggregate" not in current._jdf.queryExecution().toString()


def test_staging_looks_for_new_files_once(spark, scratch_dir):
    reads = spark.sparkContext.accumulator(0)

    def read(name):
        reads.add(1)
        return name

    counted = F.udf(read, "string").asNondeterministic()
    landing = landing_frame(spark, ROWS).withColumn("feed_file", counted("feed_file"))
    assert incremental.stage_new_files(landing, f"{scratch_dir}/staged", 2) == 2
    # To find the files, to count their lines and to number them.
    assert reads.value <= 3 * len(ROWS)


def test_window_counts_drop_rows_beyond_the_lateness_bound(spark, scratch_dir):
    stores, products = _dims(spark)
    rows = [("f_1.csv", 2, "2024-01-01", "S1", "P1", "5"), ("f_1.csv", 3, "2024-01-20", "S1", "P1", "-5"),
            ("f_2.csv", 2, "2024-01-02", "S1", "P1", "5"), ("f_2.csv", 3, "2024-01-19", "S1", "P1", "5"),
            ("f_2.csv", 4, "2024-1-19", "S1", "P1", "5")]
    landing = landing_frame(spark, rows)
    staged_root, out, cp = f"{scratch_dir}/staged", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    for files in (["f_1.csv"], ["f_1.csv", "f_2.csv"]):
        incremental.stage_new_files(landing.where(F.col("feed_file").isin(files)), staged_root)
        windows.start_windowed_volume(spark, f"{staged_root}/data/*", stores, products, out, cp,
                                      lateness="7 days").awaitTermination()
    got = {str(r["window_start"]): (r["received_rows"], r["exception_rows"]) for r in windows.current_windows(spark, out).collect()}
    # 2024-01-02 arrives after the watermark passed it (20th minus 7 days) and is dropped.
    assert got == {"2024-01-01": (1, 0), "2024-01-20": (1, 1), "2024-01-19": (1, 0)}
