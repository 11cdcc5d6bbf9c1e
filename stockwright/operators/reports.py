"""Run reports over row outcomes, the manifest and worker logs.

Outcome logs may hold retries and late arrivals: each ``(file_key,
row_index)`` counts once, with its event of greatest ``(attempt,
recorded_at, event_id)``. Counting is a partial/final aggregate keyed by the
row, then by file, so a file holding a large share of the rows is spread over
many tasks in the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dictionaries import DEFAULT_BATCH_SIZE
from ..functions.text import WS
from ..session import bounded_broadcast
from .ids import carry_forward, rank_within

STATUSES = ("updated", "skipped", "failed")


def latest_status(log: DataFrame) -> DataFrame:
    """One row per logged ``(file_key, row_index)`` with the status of its deciding event."""
    g = log.groupBy("file_key", "row_index").agg(
        F.max(F.struct("attempt", "recorded_at", "event_id", "status")).alias("e")
    )
    return g.select("file_key", "row_index", F.col("e.status").alias("status"), F.col("e.event_id").alias("event_id"))


def status_counts(latest: DataFrame) -> DataFrame:
    """Updated, skipped, failed and completed rows per file."""
    g = latest.groupBy("file_key").agg(*[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    return g.withColumn("completed", F.col("updated") + F.col("skipped") + F.col("failed"))


def file_progress(log: DataFrame, totals: DataFrame) -> DataFrame:
    """Per file: counts by status, completed, total, remaining and percentage done."""
    counts = status_counts(latest_status(log))
    j = counts.join(totals, "file_key", "full")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    out = j.select(
        "file_key",
        total.alias("total"),
        *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in (*STATUSES, "completed")],
    )
    out = out.withColumn("remaining", F.greatest(F.lit(0), F.col("total") - F.col("completed")).cast("long"))
    pct = F.when(F.col("total") == 0, F.lit(0)).otherwise(F.floor(F.lit(100.0) * F.col("completed") / F.col("total") + F.lit(0.5)))
    return out.withColumn("percentage", pct.cast("long"))


def file_completion(progress: DataFrame) -> DataFrame:
    """``done`` per file and ``run_done``: at least one file and every file done."""
    done = (F.col("total") > 0) & (F.col("completed") >= F.col("total"))
    p = progress.select("file_key", done.alias("done"))
    run = p.agg((F.count(F.lit(1)) > 0) & F.coalesce(F.bool_and("done"), F.lit(False))).scalar()
    return p.withColumn("run_done", run)


def status_lists(log: DataFrame) -> DataFrame:
    """Distinct notes per file and status, ordered by first occurrence by ``(row_index, event_id)``."""
    first = log.groupBy("file_key", "status", "note").agg(F.min(F.struct("row_index", "event_id")).alias("f"))
    g = first.groupBy("file_key", "status").agg(F.sort_array(F.collect_list(F.struct("f", "note"))).alias("l"))
    return g.select("file_key", "status", F.transform("l", lambda e: e["note"]).alias("notes"))


def row_sequence(rows: DataFrame) -> DataFrame:
    """Add ``seq``: 0-based rank of ``row_index`` within its file.

    Ranks come from a distributed global rank over ``(file_key, row_index)``
    less each file's first rank, so no file is sorted in a single task.
    """
    return rank_within(rows, "file_key", ["row_index"], "seq")


def assign_batches(rows: DataFrame, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Batches of ``size`` rows per file in row order: seq, batch start and batch size."""
    s = row_sequence(rows.select("file_key", "row_index"))
    s = s.withColumn("batch_start", (F.floor(F.col("seq") / size) * size).cast("long"))
    sizes = s.groupBy("file_key", "batch_start").agg(F.count(F.lit(1)).cast("int").alias("batch_size"))
    return s.join(sizes, ["file_key", "batch_start"]).select("file_key", "row_index", "seq", "batch_start", "batch_size")


def high_water_mark(log: DataFrame, progress: DataFrame, sequenced: DataFrame, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Row up to which each file has advanced, capped at its size, and the unlogged rows below it."""
    ends = log.groupBy("file_key").agg((F.max("batch_start") + size).alias("_end"))
    p = progress.select("file_key", "total").join(ends, "file_key", "left")
    p = p.withColumn("mark", F.when(F.col("_end").isNull(), 0).otherwise(F.least(F.col("total"), F.col("_end"))).cast("long")).select("file_key", "mark")
    logged = log.select("file_key", "row_index").distinct()
    below = sequenced.join(p, "file_key").where(F.col("seq") < F.col("mark"))
    gaps = below.join(logged, ["file_key", "row_index"], "left_anti").groupBy("file_key").agg(F.count(F.lit(1)).alias("gaps"))
    return p.join(gaps, "file_key", "left").select("file_key", "mark", F.coalesce(F.col("gaps"), F.lit(0)).cast("long").alias("gaps"))


def manifest_status_counts(manifest: DataFrame) -> DataFrame:
    """Entries ready, processing and completed (exact words), and all entries."""
    return manifest.agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ("ready", "processing", "completed")],
        F.count(F.lit(1)).alias("total"),
    )


def missing_summary(missing: DataFrame) -> DataFrame:
    """Missing rows per file and their distinct leaf slugs, sorted."""
    return missing.groupBy("file_key").agg(
        F.count(F.lit(1)).alias("n_missing"), F.sort_array(F.collect_set("leaf_slug")).alias("slugs")
    )


LOG_LINE = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] (.*)$"


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Stamped lines ``[YYYY-MM-DD HH:MM:SS] [ENV] message`` with their parts; others drop. A date that doesn't exist gives a null stamp."""
    t = F.col("text")
    ok = t.isNotNull() & (F.trim(t) != "") & t.rlike(LOG_LINE)
    parsed = lines.where(ok).select(
        "line_id",
        "log_name",
        F.try_to_timestamp(F.regexp_extract(t, LOG_LINE, 1), F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"),
        F.regexp_extract(t, LOG_LINE, 2).alias("env"),
        F.regexp_extract(t, LOG_LINE, 3).alias("message"),
    )
    return parsed


def log_tail(lines: DataFrame, log_name: str = "info", env: str | None = None, n: int = 50) -> DataFrame:
    """The last ``n`` stamped lines of one log (optionally one environment), in order, with the total."""
    p = parse_log_lines(lines.where(F.col("log_name") == log_name))
    if env is not None:
        p = p.where(F.col("env") == env)
    total = p.agg(F.count(F.lit(1))).scalar()
    tail = p.orderBy(F.col("line_id").desc()).limit(n)
    return tail.select("line_id", "ts", "env", "message", total.alias("total")).orderBy("line_id")


ENTRY_START = r"(?s)^\[(\d{4}-\d{2}-\d{2}) \d{2}:\d{2}:\d{2}\] \[([^\]]*)\] (.*)\z"


def error_report(lines: DataFrame, log_name: str = "error") -> DataFrame:
    """Entries of one log counted per day, environment and message, digits in messages aside.

    A stamped line starts an entry and the lines up to the next one belong to
    it, however far apart they are stored. Lines before the first entry drop.
    """
    text = F.col("text")
    is_start = text.rlike(ENTRY_START)
    entry = F.struct(
        F.regexp_extract(text, ENTRY_START, 1).alias("day"),
        F.regexp_extract(text, ENTRY_START, 2).alias("env"),
        F.regexp_replace(F.regexp_extract(text, ENTRY_START, 3), "[0-9]+", "0").alias("message"),
    )
    own = lines.where(F.col("log_name") == log_name).select(
        "line_id", is_start.alias("starts"), (~is_start & ~text.rlike(rf"^{WS}*\z")).alias("traces"), F.when(is_start, entry).alias("entry")
    )
    start_id = F.when(F.col("starts"), F.col("line_id"))
    return carry_forward(own, "line_id", "entry").where(F.col("entry").isNotNull()).groupBy("entry").agg(
        F.count_if("starts").alias("n"), F.count_if("traces").alias("trace_lines"), F.min(start_id).alias("first_line_id"), F.max(start_id).alias("last_line_id")
    ).select("entry.*", "n", "trace_lines", "first_line_id", "last_line_id")


def pending_rows(rows: DataFrame, completion: DataFrame, log: DataFrame, files_bound: int | None) -> DataFrame:
    """Rows of files not done that no logged event covers."""
    done = completion.where(F.col("done")).select("file_key")
    r = rows.select("file_key", "row_index").join(bounded_broadcast(done, files_bound), "file_key", "left_anti")
    return r.join(log.select("file_key", "row_index"), ["file_key", "row_index"], "left_anti")


def conflicting_updates(changed: DataFrame) -> DataFrame:
    """Products that two or more changed rows would update, and the row that wins."""
    g = changed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("quantity").alias("n_values"),
        F.max(F.struct("file_key", "row_index")).alias("w"),
    )
    return g.where(F.col("n_rows") >= 2).select(
        "product_id", "n_rows", "n_values", F.col("w.file_key").alias("winner_file_key"), F.col("w.row_index").alias("winner_row_index")
    )


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("file_key", "status", "reason").agg(F.count(F.lit(1)).alias("n"))


# Reference SQL (DuckDB, tables as views by name) used by the tests.
def _progress_sql() -> str:
    from ..sources.feed import FEED_ROW_COUNTS_SQL

    return f"""
WITH totals AS ({FEED_ROW_COUNTS_SQL}),
ranked AS (
    SELECT file_key, row_index, status,
           row_number() OVER (PARTITION BY file_key, row_index ORDER BY attempt DESC, recorded_at DESC, event_id DESC) AS rn
    FROM row_status_log
), counts AS (
    SELECT file_key,
           count(*) FILTER (WHERE status = 'updated') AS updated,
           count(*) FILTER (WHERE status = 'skipped') AS skipped,
           count(*) FILTER (WHERE status = 'failed') AS failed
    FROM ranked WHERE rn = 1 GROUP BY file_key
), joined AS (
    SELECT coalesce(c.file_key, t.file_key) AS file_key, coalesce(t.total, 0) AS total,
           coalesce(c.updated, 0) AS updated, coalesce(c.skipped, 0) AS skipped, coalesce(c.failed, 0) AS failed
    FROM counts c FULL OUTER JOIN totals t ON c.file_key = t.file_key
)
SELECT file_key, total, updated, skipped, failed, updated + skipped + failed AS completed,
       greatest(0, total - (updated + skipped + failed)) AS remaining,
       CASE WHEN total = 0 THEN 0
            ELSE CAST(floor(100.0::DOUBLE * (updated + skipped + failed) / total + 0.5) AS BIGINT) END AS percentage
FROM joined
"""


FILE_PROGRESS_SQL = _progress_sql()

FILE_COMPLETION_SQL = f"""
WITH p AS ({FILE_PROGRESS_SQL}),
d AS (SELECT file_key, total > 0 AND completed >= total AS done FROM p)
SELECT file_key, done, (SELECT count(*) > 0 AND coalesce(bool_and(done), false) FROM d) AS run_done FROM d
"""

MANIFEST_STATUS_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE status = 'ready') AS ready,
       count(*) FILTER (WHERE status = 'processing') AS processing,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) AS total
FROM feed_manifest
"""

STATUS_LISTS_SQL = """
WITH firsts AS (
    SELECT file_key, status, note, min((row_index, event_id)) AS f FROM row_status_log GROUP BY file_key, status, note
)
SELECT file_key, status, list(note ORDER BY f) AS notes FROM firsts GROUP BY file_key, status
"""


def _sequenced_sql() -> str:
    from ..sources.feed import READY_FEED_ROWS_SQL

    return f"""
SELECT file_key, row_index, row_number() OVER (PARTITION BY file_key ORDER BY row_index) - 1 AS seq
FROM ({READY_FEED_ROWS_SQL})
"""


ASSIGN_BATCHES_SQL = f"""
WITH s AS ({_sequenced_sql()}),
b AS (SELECT file_key, row_index, seq, 20 * (seq // 20) AS batch_start FROM s)
SELECT file_key, row_index, seq, batch_start,
       CAST(count(*) OVER (PARTITION BY file_key, batch_start) AS INTEGER) AS batch_size
FROM b
"""

HIGH_WATER_MARK_SQL = f"""
WITH p AS ({FILE_PROGRESS_SQL}),
e AS (SELECT file_key, max(batch_start) + 20 AS end_row FROM row_status_log GROUP BY file_key),
m AS (SELECT p.file_key, CASE WHEN e.end_row IS NULL THEN 0 ELSE least(p.total, e.end_row) END AS mark FROM p LEFT JOIN e ON p.file_key = e.file_key),
s AS ({_sequenced_sql()}),
g AS (
    SELECT s.file_key, count(*) AS gaps FROM s JOIN m ON s.file_key = m.file_key
    WHERE s.seq < m.mark AND NOT EXISTS (
        SELECT 1 FROM row_status_log l WHERE l.file_key = s.file_key AND l.row_index = s.row_index)
    GROUP BY s.file_key
)
SELECT m.file_key, m.mark, coalesce(g.gaps, 0) AS gaps FROM m LEFT JOIN g ON m.file_key = g.file_key
"""


def _pending_sql() -> str:
    from ..sources.feed import READY_FEED_ROWS_SQL

    return f"""
WITH c AS ({FILE_COMPLETION_SQL})
SELECT r.file_key, r.row_index FROM ({READY_FEED_ROWS_SQL}) r
WHERE r.file_key NOT IN (SELECT file_key FROM c WHERE done)
  AND NOT EXISTS (SELECT 1 FROM row_status_log l WHERE l.file_key = r.file_key AND l.row_index = r.row_index)
"""


PENDING_ROWS_SQL = _pending_sql()

ERROR_REPORT_SQL = r"""
WITH l AS (
    SELECT line_id, text, regexp_full_match(text, '(?s)\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] \[[^\]]*\] .*') AS starts
    FROM app_log_lines WHERE log_name = 'error'
), g AS (
    SELECT *, max(CASE WHEN starts THEN line_id END) OVER (ORDER BY line_id) AS start_id FROM l
), e AS (
    SELECT start_id, count(*) FILTER (WHERE NOT starts AND trim(text, E' \t\r\n') <> '') AS traces, arg_min(text, line_id) AS text
    FROM g WHERE start_id IS NOT NULL GROUP BY start_id
)
SELECT text[2:11] AS day, regexp_extract(text, '^\[[^\]]*\] \[([^\]]*)\]', 1) AS env,
       regexp_replace(regexp_extract(text, '(?s)^\[[^\]]*\] \[[^\]]*\] (.*)$', 1), '[0-9]+', '0', 'g') AS message,
       count(*) AS n, sum(traces)::BIGINT AS trace_lines, min(start_id) AS first_line_id, max(start_id) AS last_line_id
FROM e GROUP BY ALL
"""

LOG_TAIL_SQL = r"""
WITH p AS (
    SELECT line_id, text FROM app_log_lines
    WHERE log_name = 'info' AND trim(text) <> ''
      AND regexp_full_match(text, '\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] \[[^\]]*\] .*')
), parsed AS (
    SELECT line_id,
           strptime(regexp_extract(text, '^\[([^\]]*)\]', 1), '%Y-%m-%d %H:%M:%S') AS ts,
           regexp_extract(text, '^\[[^\]]*\] \[([^\]]*)\] ', 1) AS env,
           regexp_extract(text, '^\[[^\]]*\] \[[^\]]*\] (.*)$', 1) AS message
    FROM p
)
SELECT line_id, ts, env, message, (SELECT count(*) FROM parsed) AS total
FROM parsed ORDER BY line_id DESC LIMIT 50
"""
