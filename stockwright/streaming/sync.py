"""Incremental syncs: files are reconciled once they are ready and their records arrived.

The manifest and the record table are both read as streams; each micro-batch
names the files whose entries or records arrived. Those files are looked up
in the manifest as it stands (latest entry per file), and the ready ones are
synced as in the batch syncs, leaving out the rows that an earlier batch
reconciled. A file whose records arrive in parts is taken again with each part.
Each batch reads the feed and the catalog, so by default one batch takes all
files that have arrived since the last one. Outcomes and updates are written to
the batch's own partition, so a restart from the stream checkpoint neither
repeats nor drops rows.

The full sync may create store categories. The tree that a batch leaves behind
is the one that the next batch starts from, so no category is created twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.full import full_frame
from ..plans.sync import OUTCOME_COLUMNS, SyncInputs, missing_rows, quantity_frame, quantity_payload, sync_inputs
from ..session import bounded_broadcast, cut_lineage
from ..sources.feed import READY
from ..sources.sinks import add_missing
from ..sources.tables import Tables, table_path
from .state import read_all, read_before, read_stream, write_batch

OUTCOME_SCHEMA = "file_key string, row_index bigint, part_number string, product_id bigint, status string, reason string"
UPDATE_SCHEMA = "file_key string, row_index bigint, payload string"


def _latest_entries(manifest: DataFrame) -> DataFrame:
    """The latest entry per file (entries carry updated_at, else uploaded_at)."""
    order = F.struct(F.coalesce("updated_at", "uploaded_at"), "uploaded_at")
    return manifest.groupBy("file_key").agg(F.max_by(F.struct(*manifest.columns), order).alias("m")).select("m.*")


def _new_rows(spark: SparkSession, tables: Tables, state: str, manifest_rows: int, batch: DataFrame, batch_id: int) -> SyncInputs | None:
    """Inputs of a sync over the rows of the files that ``batch`` names and that are ready, without those reconciled before."""
    touched = batch.select("file_key").distinct()
    manifest = tables["feed_manifest"]
    latest = _latest_entries(manifest.join(bounded_broadcast(touched, manifest_rows), "file_key", "left_semi"))
    # Kept, because each step of reading the feed asks for these few files, and each would read all records that arrived.
    ready = cut_lineage(latest.where(F.col("status") == READY))
    if ready.isEmpty():
        return None
    done = read_before(spark, state, "outcomes", batch_id, OUTCOME_SCHEMA).select("file_key", "row_index")
    inp = sync_inputs(tables, manifest=ready)
    rows = inp.feed.rows
    return replace(inp, feed=replace(inp.feed, rows=rows.join(done, ["file_key", "row_index"], "left_anti").select(rows.columns)))


def _sync_batch(spark: SparkSession, root: str, state: str, manifest_rows: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        inp = _new_rows(spark, Tables(spark, root), state, manifest_rows, batch, batch_id)
        if inp is None:
            return
        frame = quantity_frame(inp).select(*OUTCOME_COLUMNS, "quantity", "manufacturer").persist()
        write_batch(frame.select(*OUTCOME_COLUMNS), state, "outcomes", batch_id)
        write_batch(quantity_payload(frame.where(F.col("reason") == "changed")), state, "updates", batch_id)
        frame.unpersist()

    return run


def _category_tree(spark: SparkSession, tables: Tables, state: str, batch_id: int) -> DataFrame:
    """The store categories that the latest batch before this one left behind, at first those of ``tables``."""
    given = tables["store_categories"]
    left = read_before(spark, state, "store_categories", batch_id, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in given.schema))
    last = left.agg(F.max("batch_id")).first()[0]
    return given if last is None else left.where(F.col("batch_id") == last).drop("batch_id")


def _full_batch(spark: SparkSession, root: str, state: str, manifest_rows: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        tables = Tables(spark, root)
        tables = tables.replaced(store_categories=_category_tree(spark, tables, state, batch_id))
        inp = _new_rows(spark, tables, state, manifest_rows, batch, batch_id)
        if inp is None:
            return
        frame, grown = full_frame(inp)
        frame = cut_lineage(frame.select(*OUTCOME_COLUMNS, "manufacturer", "category", F.col("feed_attrs").alias("attrs"), F.to_json("payload").alias("payload")))
        write_batch(grown, state, "store_categories", batch_id)
        write_batch(frame.where(F.col("reason") == "changed").select("file_key", "row_index", "payload"), state, "updates", batch_id)
        add_missing(missing_rows(inp, frame), f"{state}/missing")
        # Last, so that a batch that failed before is taken again whole.
        write_batch(frame.select(*OUTCOME_COLUMNS), state, "outcomes", batch_id)

    return run


def stream_full_sync(spark: SparkSession, root: str, state: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """The full sync run like :func:`stream_quantity_sync`; ``state`` also holds the payloads, saved missing rows and category trees."""
    return _drain(spark, root, state, checkpoint, files_per_trigger, _full_batch)


def stream_quantity_sync(spark: SparkSession, root: str, state: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Drain the manifest and record streams under ``root`` and return all outcomes written so far.

    ``state`` holds the per-batch outcome and update tables; ``checkpoint`` the
    stream's offsets. Calling again with the same folders resumes.
    """
    return _drain(spark, root, state, checkpoint, files_per_trigger, _sync_batch)


def _drain(spark: SparkSession, root: str, state: str, checkpoint: str, files_per_trigger: int | None, batch: Callable) -> DataFrame:
    tables = Tables(spark, root)
    entries = read_stream(spark, table_path(root, "feed_manifest"), files_per_trigger).select("file_key")
    records = read_stream(spark, table_path(root, "feed_records"), files_per_trigger).select("file_key")
    stream = entries.unionByName(records)
    q = (
        stream.writeStream.foreachBatch(batch(spark, root, state, max(tables.manifest_bound, 1)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_all(spark, state, "outcomes", OUTCOME_SCHEMA).select(*OUTCOME_COLUMNS)
