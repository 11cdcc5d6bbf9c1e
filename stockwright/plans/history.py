"""What all uploaded feeds say together: stock over time, current data per part, parts to create, products no longer offered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from ..operators.harmonize import apply_update_aliases
from ..operators.manufacturers import resolve_column
from ..operators.matching import product_keys, valid_part
from .sync import SyncInputs, quantity_frame

# Manifest statuses of files whose rows have been, or are being, offered.
OFFERED = ("ready", "processing", "completed")


def stock_history(inp: SyncInputs) -> DataFrame:
    """One row per change of a product's quantity, with the time from which and until which it held.

    ``inp`` reads the files whose rows count. A file's last validated row of a
    product gives the quantity. Files follow each other by upload time; a
    product's first file always gives a row.
    """
    rows = quantity_frame(inp).where(F.col("reason").isin("changed", "unchanged"))
    per_file = rows.groupBy("product_id", "file_key").agg(F.max_by("quantity", "row_index").alias("quantity"))
    uploads = inp.tables["feed_manifest"].select("file_key", F.col("uploaded_at").alias("valid_from"))
    in_order = Window.partitionBy("product_id").orderBy("valid_from", "file_key")
    changes = per_file.join(uploads, "file_key").withColumn("before", F.lag("quantity").over(in_order))
    changes = changes.where(F.col("before").isNull() | (F.col("before") != F.col("quantity"))).drop("before")
    return changes.withColumn("valid_to", F.lead("valid_from").over(in_order)).select("product_id", "file_key", "quantity", "valid_from", "valid_to")


def stale_products(inp: SyncInputs) -> DataFrame:
    """Catalog products whose keys no valid feed row has, with the stock that the shop still shows."""
    rows = resolve_column(inp.feed.rows.where(valid_part()).select("part_number", "manufacturer"), "manufacturer", inp.makers)
    offered = rows.select(F.lower(trim_ws("part_number")).alias("o_part"), F.col("maker_key").alias("o_maker")).distinct()
    keys = product_keys(inp.products, inp.makers)
    same = F.col("part_key").eqNullSafe(F.col("o_part")) & F.col("maker_key").eqNullSafe(F.col("o_maker"))
    return keys.join(offered, same, "left_anti").select("id", "part_number", "manufacturer", "quantity")


def with_part_keys(rows: DataFrame, inp: SyncInputs) -> DataFrame:
    """``rows`` with the ``part_key`` and ``maker_key`` that rows of one part share, and their files' ``uploaded_at``."""
    keyed = resolve_column(rows, "manufacturer", inp.makers).withColumn("part_key", F.lower(trim_ws("part_number")))
    return keyed.join(inp.tables["feed_manifest"].select("file_key", "uploaded_at"), "file_key")


# Rows with greater values here are newer.
NEWEST = ["uploaded_at", "file_key", "row_index"]


def master_list(inp: SyncInputs) -> DataFrame:
    """One current value per part and field: that of the newest row which has the field, empty cells included."""
    rows = inp.feed.rows.where(trim_ws("part_number") != "")
    cells = with_part_keys(apply_update_aliases(rows), inp).select("part_key", "maker_key", "file_key", "row_index", "uploaded_at", F.inline("attrs"))
    # The value comes last, where it decides nothing: what names the newest row is then sorted and sent once per cell.
    newest = cells.groupBy("part_key", "maker_key", F.col("key").alias("field")).agg(F.max(F.struct(*NEWEST, "value")).alias("e"))
    return newest.select("part_key", "maker_key", "field", "e.value", "e.file_key", "e.row_index")


def missing_parts(inp: SyncInputs, missing: DataFrame) -> DataFrame:
    """The distinct parts among ``missing`` rows, each with its newest row and how many rows and files name it."""
    rows = with_part_keys(missing, inp)
    row = F.struct("file_key", "row_index", "part_number", "manufacturer", "leaf_slug")
    per_file = rows.groupBy("part_key", "maker_key", "file_key").agg(F.count("row_index").alias("n"), F.max(F.struct(*NEWEST)).alias("at"), F.max_by(row, F.struct(*NEWEST)).alias("row"))
    parts = per_file.groupBy("part_key", "maker_key").agg(F.sum("n").alias("n_rows"), F.count("file_key").alias("n_files"), F.max_by("row", "at").alias("row"))
    return parts.select("part_key", "maker_key", "n_rows", "n_files", "row.*")


def _history_sql() -> str:
    from .sync import SYNC_ROWS_SQL

    # The rows of ready files, with the statuses that count here in place of 'ready'.
    rows = SYNC_ROWS_SQL.replace("status = 'ready'", "status IN ('ready', 'processing', 'completed')")
    return f"""
WITH f AS (
    SELECT product_id, file_key, arg_max(quantity, row_index) AS quantity
    FROM ({rows}) WHERE reason IN ('changed', 'unchanged') GROUP BY ALL
), o AS (
    SELECT f.*, m.uploaded_at AT TIME ZONE 'UTC' AS valid_from, lag(quantity) OVER (PARTITION BY product_id ORDER BY m.uploaded_at, f.file_key) AS before
    FROM f JOIN feed_manifest m ON m.file_key = f.file_key
)
SELECT product_id, file_key, quantity, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from, file_key) AS valid_to
FROM o WHERE before IS NULL OR before <> quantity
"""


def _stale_sql() -> str:
    from ..functions.text import sql_manufacturer_key, sql_trim_ws
    from ..operators.manufacturers import resolve_spellings_sql
    from ..sources.catalog import READ_CATALOG_SQL
    from ..sources.feed import READY_FEED_FIELDS_SQL

    res = resolve_spellings_sql(
        f"SELECT DISTINCT manufacturer AS raw FROM ({READ_CATALOG_SQL}) UNION SELECT DISTINCT manufacturer FROM ({READY_FEED_FIELDS_SQL})"
    )
    return f"""
WITH res AS ({res}),
c AS (SELECT c.*, {sql_manufacturer_key('res.canonical')} AS maker_key FROM ({READ_CATALOG_SQL}) c LEFT JOIN res ON c.manufacturer IS NOT DISTINCT FROM res.raw),
f AS (
    SELECT DISTINCT lower({sql_trim_ws('f.part_number')}) AS part_key, {sql_manufacturer_key('res.canonical')} AS maker_key
    FROM ({READY_FEED_FIELDS_SQL}) f LEFT JOIN res ON f.manufacturer IS NOT DISTINCT FROM res.raw WHERE f.part_number <> ''
)
SELECT id, part_number, manufacturer, quantity FROM c
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.part_key IS NOT DISTINCT FROM c.part_key AND f.maker_key IS NOT DISTINCT FROM c.maker_key)
"""


def _parts_sql() -> tuple[str, str]:
    from ..functions.text import sql_manufacturer_key, sql_trim_ws
    from ..operators.harmonize import APPLY_ALIASES_SQL
    from ..operators.manufacturers import resolve_spellings_sql
    from ..sources.feed import READY_FEED_FIELDS_SQL
    from .sync import MISSING_ROWS_SQL

    def keyed(rows: str) -> str:
        res = resolve_spellings_sql(f"SELECT DISTINCT manufacturer AS raw FROM ({rows})")
        return f"""
SELECT r.*, lower({sql_trim_ws('r.part_number')}) AS part_key, {sql_manufacturer_key('res.canonical')} AS maker_key,
       (m.uploaded_at, r.file_key, r.row_index) AS newest
FROM ({rows}) r JOIN feed_manifest m ON m.file_key = r.file_key LEFT JOIN ({res}) res ON r.manufacturer IS NOT DISTINCT FROM res.raw"""

    master = f"""
WITH r AS ({keyed(READY_FEED_FIELDS_SQL)}), a AS ({APPLY_ALIASES_SQL}),
c AS (SELECT r.part_key, r.maker_key, r.newest, unnest(a.attrs) AS e FROM r JOIN a ON a.file_key = r.file_key AND a.row_index = r.row_index WHERE r.part_key <> '')
SELECT part_key, maker_key, e.key AS field, arg_max(e.value, newest) AS value, max(newest)[2] AS file_key, max(newest)[3] AS row_index FROM c GROUP BY ALL
"""
    missing = f"""
WITH r AS ({keyed(MISSING_ROWS_SQL)}), p AS (
    SELECT part_key, maker_key, count(*) AS n_rows, count(DISTINCT file_key) AS n_files, max(newest) AS newest FROM r GROUP BY ALL
)
SELECT p.part_key, p.maker_key, p.n_rows, p.n_files, r.file_key, r.row_index, r.part_number, r.manufacturer, r.leaf_slug FROM p JOIN r ON r.newest = p.newest
"""
    return master.replace("status = 'ready'", "status IN ('ready', 'processing', 'completed')"), missing


# Reference SQL (DuckDB, tables as views by name) used by the tests.
MASTER_LIST_SQL, MISSING_PARTS_SQL = _parts_sql()
STOCK_HISTORY_SQL = _history_sql()
STALE_PRODUCTS_SQL = _stale_sql()
