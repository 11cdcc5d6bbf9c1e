"""Request building and delivery to the shop.

Bulk update bodies group the changed rows of each input batch (at most
``size`` rows, so a body never grows with the data). Delivery runs on the
executors with ``mapInPandas``: each partition sends its requests through a
caller-supplied ``send`` function, retrying failed bulk requests with
exponential back-off, and yields one receipt per request. Concurrency is
bounded by the partition count, pacing by ``send`` itself. Every request
carries a deterministic id, so a retried task re-sends the same ids and the
receiving side can drop repeats (at-least-once delivery).
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dictionaries import DEFAULT_BATCH_SIZE
from ..operators.ids import global_rank
from ..operators.reports import row_sequence

RECEIPT_SCHEMA = "request_id string, kind string, attempts int, ok boolean, acknowledged long, new_id long, error string"


def batched_changes(frame: DataFrame, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The changed rows of ``frame`` with the ``batch_start`` of the request that carries them."""
    start = (F.floor(F.col("seq") / size) * size).cast("long")
    return row_sequence(frame).where(F.col("reason") == "changed").withColumn("batch_start", start)


def bulk_update_requests(frame: DataFrame, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """One ``{"update": [...]}`` body per ``(file_key, batch)`` holding a quantity change.

    A row's batch is its rank by row_index within the file, divided by
    ``size``. Elements are in row order: ``{"id", "meta_data": [{"key":
    "quantity", "value"}]}``.
    """
    changed = batched_changes(frame.select("file_key", "row_index", "reason", "product_id", "quantity"), size)
    item = F.struct(
        F.col("row_index").alias("row_index"),
        F.struct(
            F.col("product_id").alias("id"),
            F.array(F.struct(F.lit("quantity").alias("key"), F.col("quantity").alias("value"))).alias("meta_data"),
        ).alias("u"),
    )
    g = changed.groupBy("file_key", "batch_start").agg(F.sort_array(F.collect_list(item)).alias("items"))
    body = F.to_json(F.struct(F.transform("items", lambda e: e["u"]).alias("update")))
    return g.select("file_key", "batch_start", F.size("items").cast("long").alias("n_updates"), body.alias("body"))


def failed_deliveries(frame: DataFrame, responses: DataFrame, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The changed rows of ``frame`` whose bulk request the shop refused, as failed outcomes with their ``batch_start``.

    A request is refused if it was answered and no answer accepted it. The note
    names the status of its last attempt.
    """
    accepted = F.col("status_code").between(200, 299)
    answers = responses.groupBy("file_key", "batch_start").agg(
        F.bool_or(accepted).alias("delivered"), F.max_by("status_code", F.struct("attempt", "response_id")).alias("code")
    )
    rows = batched_changes(frame.select("file_key", "row_index", "part_number", "product_id", "reason"), size)
    refused = rows.join(answers.where(~F.col("delivered")), ["file_key", "batch_start"])
    note = F.format_string("Row %s: %s - FAILED: Request failed with status code %s", F.col("row_index") + 1, "part_number", "code")
    return refused.select(
        "file_key", "row_index", "part_number", "product_id", F.lit("failed").alias("status"), F.lit("error").alias("reason"), note.alias("note"), "batch_start"
    )


def log_outcomes(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Next row status log: ``outcomes`` (with ``note`` and ``batch_start``) added as a further attempt at their rows."""
    tried = log.groupBy("file_key", "row_index").agg(F.max("attempt").alias("tried"))
    top = log.agg(F.coalesce(F.max("event_id"), F.lit(0))).scalar()
    new = global_rank(outcomes.join(tried, ["file_key", "row_index"], "left"), ["file_key", "row_index"])
    new = new.withColumn("attempt", (F.coalesce("tried", F.lit(0)) + 1).cast("int")).withColumn("recorded_at", F.current_timestamp())
    return log.unionByName(new.withColumn("event_id", (F.col("rank") + top).cast("long")).select(*log.columns))


def request_id(*cols: str) -> F.Column:
    """Deterministic request id from the columns naming a request."""
    return F.sha2(F.concat_ws("|", *[F.col(c).cast("string") for c in cols]), 256)


def acknowledge(kind: str, body: str) -> dict:
    """A ``send`` that delivers nothing: it acknowledges every item, for dry runs and planning."""
    doc = json.loads(body)
    n = len(doc.get("update", [])) if kind == "bulk_update" else 1
    return {"acknowledged": n, "new_id": None}


def new_product(first_id: int) -> Callable[[str, str], dict]:
    """A ``send`` that plays the shop for create requests: it gives each a new id from ``first_id`` on and refuses products without a name.

    The id follows from the request's number, so sending a request again gives
    the same one.
    """

    def send(kind: str, body: str) -> dict:
        doc = json.loads(body)
        if not doc["name"].strip():
            raise ValueError("product name is missing")
        return {"acknowledged": 1, "new_id": first_id + doc["request_no"]}

    return send


def create_requests(creates: DataFrame) -> DataFrame:
    """One create request per row of ``creates`` (``file_key``, ``row_index``, ``payload``), numbered from 0 in ``request_no``."""
    numbered = global_rank(creates.select("file_key", "row_index", "payload"), ["file_key", "row_index"]).withColumn("request_no", F.col("rank") - 1)
    body = F.to_json(F.struct("request_no", "payload.*"))
    return numbered.select("file_key", "row_index", request_id("file_key", "row_index").alias("request_id"), F.lit("create").alias("kind"), body.alias("body"))


# Create requests that one task sends, unless the caller names the number of partitions.
REQUESTS_PER_TASK = 20_000


def deliver_creates(requests: DataFrame, send: Callable[[str, str], dict], partitions: int | None = None) -> DataFrame:
    """Send each of ``requests`` (see :func:`create_requests`) once; its receipt has the new id or the shop's message.

    The tasks grow in number with the requests, so that none reads a large
    share of them. ``partitions`` bounds how many requests are under way at once.
    """
    if partitions is None:
        partitions = max(2, -(-requests.count() // REQUESTS_PER_TASK))
    receipts = deliver_requests(requests, send, partitions, create_attempts=1)
    return requests.select("file_key", "row_index", "request_id").join(receipts, "request_id").select(
        "file_key", "row_index", "attempts", F.when(F.col("ok"), "created").otherwise("failed").alias("status"), F.col("new_id").alias("product_id"), "error"
    )


def _deliver(send: Callable[[str, str], dict], attempts: dict[str, int], backoff_s: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rid, kind, body in zip(pdf["request_id"], pdf["kind"], pdf["body"]):
                limit = attempts.get(kind, 1)
                n, err, res = 0, None, None
                while n < limit:
                    n += 1
                    try:
                        res = send(kind, body)
                        err = None
                        break
                    except Exception as e:  # a failed request becomes a receipt, never a failed task
                        err = str(e) or type(e).__name__
                        if n < limit and backoff_s > 0:
                            time.sleep(backoff_s * (2 ** (n - 1)))
                ok = err is None
                out.append(
                    {
                        "request_id": rid,
                        "kind": kind,
                        "attempts": n,
                        "ok": ok,
                        "acknowledged": int(res.get("acknowledged", 0)) if ok and res else 0,
                        "new_id": res.get("new_id") if ok and res else None,
                        "error": err,
                    }
                )
            yield pd.DataFrame(out, columns=["request_id", "kind", "attempts", "ok", "acknowledged", "new_id", "error"]).astype(
                {"attempts": "int32", "acknowledged": "int64", "new_id": "Int64"}
            )

    return run


def deliver_requests(
    requests: DataFrame,
    send: Callable[[str, str], dict] = acknowledge,
    partitions: int = 2,
    bulk_attempts: int = 5,
    create_attempts: int = 1,
    backoff_s: float = 1.0,
) -> DataFrame:
    """Send ``requests`` (``request_id, kind, body``) and return one receipt per request.

    ``kind`` is ``bulk_update`` (retried ``bulk_attempts`` times with 2^n
    back-off) or ``create`` (sent once; a failure does not stop the rest).
    """
    attempts = {"bulk_update": bulk_attempts, "create": create_attempts}
    return requests.select("request_id", "kind", "body").repartition(partitions, "request_id").mapInPandas(
        _deliver(send, attempts, backoff_s), RECEIPT_SCHEMA
    )


def _bulk_sql() -> str:
    from .sync import SYNC_ROWS_SQL

    return f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY file_key ORDER BY row_index) - 1 AS seq FROM ({SYNC_ROWS_SQL})),
c AS (SELECT file_key, 20 * (seq // 20) AS batch_start, row_index, product_id, quantity FROM s WHERE reason = 'changed')
SELECT file_key, batch_start, count(*) AS n_updates,
       CAST(to_json({{'update': list({{'id': product_id, 'meta_data': [{{'key': 'quantity', 'value': quantity}}]}} ORDER BY row_index)}}) AS VARCHAR) AS body
FROM c GROUP BY file_key, batch_start
"""


# Reference SQL (DuckDB, tables as views by name) used by the tests.
BULK_UPDATE_REQUESTS_SQL = _bulk_sql()


def _failed_sql() -> str:
    from .sync import SYNC_ROWS_SQL

    return f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY file_key ORDER BY row_index) - 1 AS seq FROM ({SYNC_ROWS_SQL})),
a AS (
    SELECT file_key, batch_start, arg_max(status_code, (attempt, response_id)) AS code FROM delivery_responses
    GROUP BY ALL HAVING NOT bool_or(status_code BETWEEN 200 AND 299)
)
SELECT s.file_key, s.row_index, s.part_number, s.product_id, 'failed' AS status, 'error' AS reason,
       'Row ' || (s.row_index + 1) || ': ' || s.part_number || ' - FAILED: Request failed with status code ' || a.code AS note
FROM s JOIN a ON a.file_key = s.file_key AND a.batch_start = 20 * (s.seq // 20) WHERE s.reason = 'changed'
"""


FAILED_DELIVERIES_SQL = _failed_sql()
