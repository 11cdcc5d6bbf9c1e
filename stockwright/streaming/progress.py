"""Streaming file progress and completion events over the row status log.

``stream_progress``: a streaming aggregate keeps, per ``(file_key,
row_index)``, the deciding event (greatest attempt, then recorded_at, then
event_id) in Spark's fault-tolerant state store. Each micro-batch receives
the rows whose deciding event changed; it compares them with the status
each row had before (the rows emitted by earlier batches) and writes per
file and status the change in count. The progress of a file is the sum of
its changes, so a replayed row moves a count from one status to another
instead of adding to it.

``stream_completions``: each batch appends its events to a history table.
Files touched by the batch and not completed before are checked: a file
completes at the event where its number of distinct rows first reaches its
total, found by ranking each file's rows by their first event id with a
distributed rank. Counts are those of the file's events up to that one.

Batches read what earlier ones wrote, so by default one batch takes all log
files that have arrived since the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ids import rank_within
from ..operators.reports import STATUSES, latest_status, status_counts
from ..session import bounded_broadcast
from ..sources.tables import table_path
from .state import read_all, read_before, read_stream, write_batch

ROW_SCHEMA = "file_key string, row_index bigint, status string"
DELTA_SCHEMA = "file_key string, status string, delta bigint"
EVENT_SCHEMA = "event_id bigint, file_key string, row_index bigint, status string, attempt int, recorded_at timestamp"
COMPLETION_SCHEMA = "file_key string, completed_event_id bigint, updated bigint, skipped bigint, failed bigint"
PROGRESS_COLUMNS = ["file_key", *STATUSES, "completed"]


def _log_stream(spark: SparkSession, log_path: str, files_per_trigger: int | None) -> DataFrame:
    return read_stream(spark, log_path, files_per_trigger)


def _pivot_deltas(deltas: DataFrame) -> DataFrame:
    g = deltas.groupBy("file_key").agg(*[F.sum(F.when(F.col("status") == s, F.col("delta")).otherwise(0)).cast("long").alias(s) for s in STATUSES])
    return g.withColumn("completed", F.col("updated") + F.col("skipped") + F.col("failed"))


def _progress_batch(spark: SparkSession, state: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        now = batch.select("file_key", "row_index", F.col("e.status").alias("status"))
        earlier = read_before(spark, state, "rows", batch_id, ROW_SCHEMA)
        # The status a row had before this batch: the one emitted by the latest earlier batch.
        before = earlier.groupBy("file_key", "row_index").agg(F.max_by("status", "batch_id").alias("old"))
        j = now.join(before, ["file_key", "row_index"], "left")
        plus = j.select("file_key", "status", F.lit(1).cast("long").alias("delta"))
        minus = j.where(F.col("old").isNotNull()).select("file_key", F.col("old").alias("status"), F.lit(-1).cast("long").alias("delta"))
        deltas = plus.unionByName(minus).groupBy("file_key", "status").agg(F.sum("delta").alias("delta"))
        write_batch(now, state, "rows", batch_id)
        write_batch(deltas, state, "deltas", batch_id)
        # The updated counts of the files this batch touched.
        touched = deltas.select("file_key").distinct()
        upto = read_before(spark, state, "deltas", batch_id + 1, DELTA_SCHEMA).join(touched, "file_key", "left_semi")
        write_batch(_pivot_deltas(upto), state, "progress", batch_id)

    return run


def stream_progress(spark: SparkSession, root: str, state: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Drain the status log stream under ``root``; return the current counts per file."""
    log = _log_stream(spark, table_path(root, "row_status_log"), files_per_trigger)
    deciding = log.groupBy("file_key", "row_index").agg(F.max(F.struct("attempt", "recorded_at", "event_id", "status")).alias("e"))
    q = (
        deciding.writeStream.outputMode("update")
        .foreachBatch(_progress_batch(spark, state))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return _pivot_deltas(read_all(spark, state, "deltas", DELTA_SCHEMA)).select(*PROGRESS_COLUMNS)


def completion_points(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Per file with ``total > 0`` distinct rows among ``events``: the event id where the count reaches it."""
    first = events.groupBy("file_key", "row_index").agg(F.min("event_id").alias("first_eid"))
    ranked = rank_within(first, "file_key", ["first_eid", "row_index"], "seq")
    hit = ranked.join(totals.where(F.col("total") > 0), "file_key").where(F.col("seq") == F.col("total") - 1)
    return hit.select("file_key", F.col("first_eid").alias("completed_event_id"))


def _completion_batch(spark: SparkSession, state: str, totals: DataFrame, files_bound: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        ev = batch.select("event_id", "file_key", "row_index", "status", "attempt", "recorded_at")
        write_batch(ev, state, "events", batch_id)
        done = read_before(spark, state, "completions", batch_id, COMPLETION_SCHEMA).select("file_key")
        touched = ev.select("file_key").distinct().join(bounded_broadcast(done, files_bound), "file_key", "left_anti")
        history = read_before(spark, state, "events", batch_id + 1, EVENT_SCHEMA).drop("batch_id")
        history = history.join(bounded_broadcast(touched, files_bound), "file_key", "left_semi")
        points = completion_points(history, totals)
        upto = history.join(bounded_broadcast(points, files_bound), "file_key").where(F.col("event_id") <= F.col("completed_event_id"))
        counts = status_counts(latest_status(upto.drop("completed_event_id")))
        out = points.join(counts, "file_key", "left").select(
            "file_key", "completed_event_id", *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in STATUSES]
        )
        write_batch(out, state, "completions", batch_id)

    return run


def stream_completions(
    spark: SparkSession, root: str, totals: DataFrame, files_bound: int, state: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the status log stream; return one completion event per file that completed.

    ``totals`` is ``(file_key, total)`` per file, with at most ``files_bound`` rows.
    """
    totals = totals.select("file_key", "total").persist()
    log = _log_stream(spark, table_path(root, "row_status_log"), files_per_trigger)
    q = (
        log.writeStream.foreachBatch(_completion_batch(spark, state, totals, files_bound))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    totals.unpersist()
    return read_all(spark, state, "completions", COMPLETION_SCHEMA).drop("batch_id")


# Reference SQL (DuckDB, tables as views by name) of the drained streams, used by the tests.
STREAM_PROGRESS_SQL = """
WITH ranked AS (
    SELECT file_key, row_index, status,
           row_number() OVER (PARTITION BY file_key, row_index ORDER BY attempt DESC, recorded_at DESC, event_id DESC) AS rn
    FROM row_status_log
)
SELECT file_key,
       count(*) FILTER (WHERE status = 'updated') AS updated,
       count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status IN ('updated', 'skipped', 'failed')) AS completed
FROM ranked WHERE rn = 1 GROUP BY file_key
"""


def _completions_sql() -> str:
    from ..sources.feed import FEED_ROW_COUNTS_SQL

    return f"""
WITH totals AS ({FEED_ROW_COUNTS_SQL}),
firsts AS (SELECT file_key, row_index, min(event_id) AS first_eid FROM row_status_log GROUP BY ALL),
seqd AS (SELECT *, row_number() OVER (PARTITION BY file_key ORDER BY first_eid, row_index) AS n FROM firsts),
points AS (
    SELECT s.file_key, s.first_eid AS completed_event_id FROM seqd s JOIN totals t ON t.file_key = s.file_key
    WHERE t.total > 0 AND s.n = t.total
), upto AS (
    SELECT l.file_key, l.row_index, l.status,
           row_number() OVER (PARTITION BY l.file_key, l.row_index ORDER BY l.attempt DESC, l.recorded_at DESC, l.event_id DESC) AS rn
    FROM row_status_log l JOIN points p ON p.file_key = l.file_key WHERE l.event_id <= p.completed_event_id
)
SELECT p.file_key, p.completed_event_id,
       count(*) FILTER (WHERE u.status = 'updated') AS updated,
       count(*) FILTER (WHERE u.status = 'skipped') AS skipped,
       count(*) FILTER (WHERE u.status = 'failed') AS failed
FROM points p LEFT JOIN upto u ON u.file_key = p.file_key AND u.rn = 1
GROUP BY p.file_key, p.completed_event_id
"""


STREAM_COMPLETIONS_SQL = _completions_sql()
