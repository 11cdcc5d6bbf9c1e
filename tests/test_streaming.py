"""Streams resumed from their checkpoint give the batch answer, each row once."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockwright import jobs
from stockwright.sources import feed as FD
from stockwright.sources import sinks
from stockwright.sources.tables import TABLE_NAMES, Tables
from stockwright.streaming.progress import STREAM_COMPLETIONS_SQL, STREAM_PROGRESS_SQL, stream_completions, stream_progress
from stockwright.streaming.sync import _new_rows, stream_full_sync, stream_quantity_sync

from .conftest import duck_rows, rows_of_spark, tables_dir


def _split_copy(name: str, split_col: str) -> tuple[str, str]:
    """Copy the sample tables to a new folder; ``name`` becomes a folder whose second half arrives later."""
    src = tables_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="stockwright-stream-")
    for t in TABLE_NAMES:
        if t != name:
            pq.write_table(pq.read_table(f"{src}/{t}.parquet"), f"{root}/{t}.parquet")
    table = pq.read_table(f"{src}/{name}.parquet").sort_by(split_col)
    half = table.num_rows // 2
    os.makedirs(f"{root}/{name}.parquet")
    pq.write_table(table.slice(0, half), f"{root}/{name}.parquet/part-0.parquet")
    later = f"{root}/later.parquet"
    pq.write_table(table.slice(half), later)
    return root, later


def _arrive(root: str, name: str, later: str) -> None:
    os.replace(later, f"{root}/{name}.parquet/part-1.parquet")


def test_progress_stream_resumes(spark):
    root, later = _split_copy("row_status_log", "event_id")
    state, ckpt = f"{root}/_state", f"{root}/_checkpoint"
    first = rows_of_spark(stream_progress(spark, root, state, ckpt))
    assert first  # the first half already gives counts
    _arrive(root, "row_status_log", later)
    got = stream_progress(spark, root, state, ckpt)
    want = duck_rows(STREAM_PROGRESS_SQL, tables_dir("sf0.001"), got.columns)
    assert rows_of_spark(got) == want
    # A restart with nothing new changes nothing.
    assert rows_of_spark(stream_progress(spark, root, state, ckpt)) == want


def test_completion_stream_resumes_and_emits_once(spark):
    root, later = _split_copy("row_status_log", "event_id")
    state, ckpt = f"{root}/_state", f"{root}/_checkpoint"
    t = Tables(spark, root)
    totals = FD.feed_row_counts(FD.load_feed(t).rows)
    stream_completions(spark, root, totals, t.manifest_bound, state, ckpt)
    _arrive(root, "row_status_log", later)
    got = stream_completions(spark, root, totals, t.manifest_bound, state, ckpt)
    again = stream_completions(spark, root, totals, t.manifest_bound, state, ckpt)
    want = duck_rows(STREAM_COMPLETIONS_SQL, tables_dir("sf0.001"), got.columns)
    assert rows_of_spark(got) == want
    assert rows_of_spark(again) == want


def test_sync_stream_resumes_without_repeats(spark):
    from stockwright.plans.sync import SYNC_QUANTITIES_SQL

    root, later = _split_copy("feed_manifest", "file_key")
    state, ckpt = f"{root}/_state", f"{root}/_checkpoint"
    stream_quantity_sync(spark, root, state, ckpt)
    _arrive(root, "feed_manifest", later)
    got = stream_quantity_sync(spark, root, state, ckpt)
    want = duck_rows(SYNC_QUANTITIES_SQL, tables_dir("sf0.001"), got.columns)
    assert rows_of_spark(got) == want


def test_batch_and_stream_sync_agree(spark, tables):
    assert rows_of_spark(jobs.stream_sync(spark, tables)) == rows_of_spark(jobs.sync_quantities(spark, tables))


def test_sync_stream_waits_for_records_that_arrive_after_the_entry(spark):
    from stockwright.plans.sync import SYNC_QUANTITIES_SQL

    root, later = _split_copy("feed_records", "file_key")
    state, ckpt = f"{root}/_state", f"{root}/_checkpoint"
    first = stream_quantity_sync(spark, root, state, ckpt)
    _arrive(root, "feed_records", later)
    got = stream_quantity_sync(spark, root, state, ckpt)
    want = duck_rows(SYNC_QUANTITIES_SQL, tables_dir("sf0.001"), got.columns)
    assert sum(rows_of_spark(first).values()) < sum(want.values())
    assert rows_of_spark(got) == want


@pytest.mark.parametrize("stream,batch", [(stream_quantity_sync, jobs.sync_quantities), (stream_full_sync, jobs.sync_full)])
def test_records_may_arrive_in_parts_with_a_stop_between(spark, tables, tmp_path, stream, batch):
    root = tmp_path / "tables"
    root.mkdir()
    for name in os.listdir(tables):
        if name != "feed_records.parquet":
            os.symlink(os.path.join(tables, name), root / name)
    records = spark.read.parquet(f"{tables}/feed_records.parquet").withColumn("part", F.hash("file_key", "record_no") % 2 == 0)
    for first in (True, False):
        # The headers come with the first part.
        arriving = records.where(F.col("part") | (F.col("record_no") < 20) if first else ~F.col("part") & (F.col("record_no") >= 20)).drop("part")
        arriving.coalesce(1).write.mode("append").parquet(str(root / "feed_records.parquet"))
        out = stream(spark, str(root), str(tmp_path / "state"), str(tmp_path / "checkpoint"))
    assert rows_of_spark(out) == rows_of_spark(batch(spark, tables).select(out.columns))
    updates = spark.read.parquet(str(tmp_path / "state" / "updates"))
    assert updates.count() == updates.select("file_key", "row_index").distinct().count() == out.where("reason = 'changed'").count()
    if stream is stream_full_sync:
        saved = sinks.read_saved_missing(spark, str(tmp_path / "state" / "missing"))
        assert rows_of_spark(saved.select("file_key", "row_index")) == rows_of_spark(out.where("reason = 'missing'").select("file_key", "row_index"))


@pytest.mark.parametrize(
    "stream,table,output",
    [
        (stream_full_sync, "feed_records", "outcomes"),
        (stream_quantity_sync, "feed_records", "outcomes"),
        (stream_progress, "row_status_log", "progress"),
        (lambda s, root, *to: stream_completions(s, root, FD.read_feed(s, root).groupBy("file_key").agg(F.count("*").alias("total")), 100, *to), "row_status_log", "completions"),
    ],
    ids=["full_sync", "quantity_sync", "progress", "completions"],
)
def test_files_that_arrived_together_are_taken_in_one_batch(spark, tables, tmp_path, stream, table, output):
    root = tmp_path / "tables"
    root.mkdir()
    for name in os.listdir(tables):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(tables, name), root / name)
    spark.read.parquet(f"{tables}/{table}.parquet").repartition(4).write.parquet(str(root / f"{table}.parquet"))
    stream(spark, str(root), str(tmp_path / "state"), str(tmp_path / "checkpoint"))
    assert [b for b in os.listdir(tmp_path / "state" / output) if b.startswith("batch_id=")] == ["batch_id=0"]


def test_a_batch_reads_what_arrived_once_to_find_its_ready_files(spark, tables, tmp_path):
    t = Tables(spark, tables)
    inp = _new_rows(spark, t, str(tmp_path), t.manifest_bound, t["feed_records"].select("file_key"), 0)
    assert inp.feed.manifest.inputFiles() == []
    ready = t["feed_manifest"].where("status = 'ready'").join(t["feed_records"], "file_key", "left_semi")
    assert rows_of_spark(inp.feed.manifest.select("file_key")) == rows_of_spark(ready.select("file_key"))
