"""Reconciliation of ready feed rows with the catalog.

The plan is one lazy frame with exactly one outcome per feed row; the first
rule that holds wins:

=================  =========  ==============
condition          status     reason
=================  =========  ==============
no part number     failed     no_part_number
no product         skipped    missing
identity differs   skipped    mismatch
field changed      updated    changed
otherwise          skipped    unchanged
=================  =========  ==============

``run_*`` functions materialise that frame once in a run folder and derive
the outcome table, the update payloads and the saved missing rows from it, so
the expensive join runs once however many outputs are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import nonempty
from ..operators.categories import (
    category_ancestors,
    leaf_slugs,
    read_taxonomy_candidates,
    resolve_category_store,
    resolve_category_taxonomy,
)
from ..operators.manufacturers import MakerDictionary, maker_dictionary
from ..operators.matching import best_products, match_rows, product_keys, row_quantity, valid_part
from ..session import bounded_broadcast, checkpoint_frame, count_bound, cut_lineage, path_join
from ..sources.feed import READY, Feed, load_feed
from ..sources.sinks import write_missing, write_snapshot
from ..sources.tables import Tables

QUANTITY = "quantity"
FULL = "full"

# Outcome note texts per reason and mode.
NOTE_TEXT = {
    "missing": "product not found (saved to missing)",
    "mismatch": "identity mismatch, skipped",
    ("changed", QUANTITY): "quantity updated",
    ("changed", FULL): "fully updated",
    ("unchanged", QUANTITY): "quantity unchanged",
    ("unchanged", FULL): "no changes detected",
}

OUTCOME_COLUMNS = ["file_key", "row_index", "part_number", "product_id", "status", "reason"]


@dataclass
class SyncInputs:
    tables: Tables
    feed: Feed
    makers: MakerDictionary

    @property
    def products(self) -> DataFrame:
        return self.tables["catalog_products"]


def sync_inputs(
    tables: Tables, fuzzy_manufacturers: bool = False, manifest: DataFrame | None = None, statuses: tuple[str, ...] = (READY,), columns: tuple[str, ...] = ()
) -> SyncInputs:
    feed = load_feed(tables, manifest, statuses, columns)
    makers = maker_dictionary(
        tables["maker_names"], tables["maker_aliases"], tables.bound("maker_names"), tables.bound("maker_aliases"), fuzzy_manufacturers
    )
    return SyncInputs(tables, feed, makers)


def note(reason: Column, mode: str) -> Column:
    """``Row <row_index + 1>: <part> - <text>``; rows without a part number have no part prefix."""
    row = F.concat(F.lit("Row "), (F.col("row_index") + 1).cast("string"), F.lit(": "))
    text = (
        F.when(reason == "missing", F.lit(NOTE_TEXT["missing"]))
        .when(reason == "mismatch", F.lit(NOTE_TEXT["mismatch"]))
        .when(reason == "changed", F.lit(NOTE_TEXT[("changed", mode)]))
        .otherwise(F.lit(NOTE_TEXT[("unchanged", mode)]))
    )
    return F.when(reason == "no_part_number", F.concat(row, F.lit("Missing part_number - skipped"))).otherwise(
        F.concat(row, F.coalesce(F.col("part_number"), F.lit("")), F.lit(" - "), text)
    )


def matched_frame(inp: SyncInputs, carry: list[str] | None = None) -> DataFrame:
    """Feed rows with their match in one pass over the feed; rows without a part number match nothing.

    ``carry`` product columns come along as ``p_<name>``.
    """
    rows = inp.feed.rows.withColumn("quantity", row_quantity())
    best = best_products(product_keys(inp.products, inp.makers, carry))
    return match_rows(rows, best, inp.makers)


def quantity_frame(inp: SyncInputs) -> DataFrame:
    """One row per feed row with its quantity outcome."""
    m = matched_frame(inp)
    old_q = F.coalesce(nonempty(F.col("p_quantity")), F.lit("0"))
    reason = (
        F.when(~valid_part(), F.lit("no_part_number"))
        .when(F.col("product_id").isNull(), F.lit("missing"))
        .when(~F.col("identity_ok"), F.lit("mismatch"))
        .when(F.col("quantity") != old_q, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    m = m.withColumn("old_quantity", old_q).withColumn("reason", reason)
    status = F.when(F.col("reason") == "no_part_number", "failed").when(F.col("reason") == "changed", "updated").otherwise("skipped")
    return m.withColumn("status", status).withColumn("note", note(F.col("reason"), QUANTITY))


def quantity_payload(frame: DataFrame) -> DataFrame:
    """Minimal update of each matched row: id, raw part number and manufacturer, quantity."""
    return frame.where(F.col("product_id").isNotNull()).select(
        "file_key", "row_index", F.col("product_id").alias("id"), "part_number", "manufacturer", "quantity"
    )


def category_slugs(inp: SyncInputs, texts: DataFrame) -> DataFrame:
    """Leaf slug of each distinct text in column ``raw`` (null included)."""
    t = inp.tables
    tree = t["store_categories"]
    tree_rows = t.bound("store_categories")
    texts = cut_lineage(texts)
    non_empty = texts.where(nonempty(F.col("raw")).isNotNull())
    store = resolve_category_store(non_empty, tree, tree_rows, ancestors=category_ancestors(tree, tree_rows))
    cands, cand_rows = read_taxonomy_candidates(t)
    tax = resolve_category_taxonomy(non_empty, cands, cand_rows)
    return leaf_slugs(texts, store, tax)


def missing_rows(inp: SyncInputs, frame: DataFrame) -> DataFrame:
    """Valid rows without a product, tagged with the leaf slug of their category field."""
    # Kept, because the texts, the rows and the writers after them each read it.
    miss = cut_lineage(frame.where(F.col("reason") == "missing").select("file_key", "row_index", "part_number", "manufacturer", "category", "attrs"))
    texts = miss.select(F.col("category").alias("raw")).distinct()
    slugs = cut_lineage(category_slugs(inp, texts))
    out = miss.join(bounded_broadcast(slugs, count_bound(slugs)), miss["category"].eqNullSafe(slugs["raw"]), "left").drop("raw")
    return out.select("file_key", "row_index", "part_number", "manufacturer", "category", "attrs", "leaf_slug")


@dataclass
class SyncRun:
    folder: str
    frame: DataFrame
    outcomes: DataFrame
    updates: DataFrame
    missing_root: str


def run_quantity_sync(inp: SyncInputs, folder: str, missing_root: str | None = None) -> SyncRun:
    """Materialise the quantity sync once and write outcomes, updates and missing rows.

    ``folder`` is the run's own folder; ``missing_root`` the shared store of
    saved missing rows (default: inside the run folder).
    """
    spark = inp.tables.spark
    frame = checkpoint_frame(quantity_frame(inp), spark, path_join(folder, "rows"))
    write_snapshot(frame.select(*OUTCOME_COLUMNS, "note"), path_join(folder, "outcomes"))
    write_snapshot(quantity_payload(frame.where(F.col("reason") == "changed")), path_join(folder, "updates"))
    missing_root = missing_root or path_join(folder, "missing")
    write_missing(missing_rows(inp, frame), missing_root)
    outcomes = spark.read.parquet(path_join(folder, "outcomes"))
    updates = spark.read.parquet(path_join(folder, "updates"))
    return SyncRun(folder, frame, outcomes, updates, missing_root)


def _sync_rows_sql() -> str:
    from ..functions.text import sql_manufacturer_key, sql_trim_ws
    from ..sources.feed import READY_FEED_FIELDS_SQL

    def resolved(raw: str, a: str, c: str) -> str:
        return f"CASE WHEN {raw} IS NULL OR {sql_trim_ws(raw)} = '' THEN NULL ELSE coalesce({a}.canonical, {c}.name, {sql_trim_ws(raw)}) END"

    return f"""
WITH feed AS ({READY_FEED_FIELDS_SQL}), aliases AS (
    SELECT {sql_manufacturer_key('alias')} AS key, arg_min(canonical, alias) AS canonical FROM maker_aliases GROUP BY 1
), canon AS (
    SELECT {sql_manufacturer_key('name')} AS key, arg_min(name, ord) AS name FROM maker_names GROUP BY 1
), feed_keys AS (
    SELECT f.*, lower({sql_trim_ws('f.part_number')}) AS part_key,
           {sql_manufacturer_key(resolved('f.manufacturer', 'a', 'c'))} AS maker_key
    FROM feed f
    LEFT JOIN aliases a ON a.key = {sql_manufacturer_key('f.manufacturer')}
    LEFT JOIN canon c ON c.key = {sql_manufacturer_key('f.manufacturer')}
), prod AS (
    SELECT id, name,
           list_filter(meta_data, lambda e: lower(e.key) = 'part_number') AS pnl,
           list_filter(meta_data, lambda e: e.key = 'manufacturer')[1].value AS manufacturer,
           list_filter(meta_data, lambda e: e.key = 'quantity')[1].value AS quantity
    FROM catalog_products
), prod_keys AS (
    SELECT p.id, p.quantity,
           CASE WHEN len(p.pnl) > 0 THEN {sql_trim_ws('p.pnl[1].value')} ELSE {sql_trim_ws('p.name')} END AS part_number,
           {sql_manufacturer_key(resolved('p.manufacturer', 'a', 'c'))} AS maker_key
    FROM prod p
    LEFT JOIN aliases a ON a.key = {sql_manufacturer_key('p.manufacturer')}
    LEFT JOIN canon c ON c.key = {sql_manufacturer_key('p.manufacturer')}
), best AS (
    SELECT lower(part_number) AS part_key, maker_key, min(id) AS id FROM prod_keys GROUP BY 1, 2
), matched AS (
    SELECT f.file_key, f.row_index, f.part_number, f.manufacturer, f.category, f.quantity, b.id AS product_id, f.vendor_category,
           pk.part_number AS p_part_number, coalesce(nullif(pk.quantity, ''), '0') AS p_quantity
    FROM feed_keys f
    LEFT JOIN best b ON f.part_number IS NOT NULL AND f.part_number <> ''
                    AND f.part_key = b.part_key AND f.maker_key IS NOT DISTINCT FROM b.maker_key
    LEFT JOIN prod_keys pk ON pk.id = b.id
), decided AS (
    SELECT *, CASE WHEN part_number IS NULL OR part_number = '' THEN 'no_part_number'
                   WHEN product_id IS NULL THEN 'missing'
                   WHEN part_number IS DISTINCT FROM p_part_number THEN 'mismatch'
                   WHEN quantity <> p_quantity THEN 'changed'
                   ELSE 'unchanged' END AS reason
    FROM matched
)
SELECT *, CASE reason WHEN 'no_part_number' THEN 'failed' WHEN 'changed' THEN 'updated' ELSE 'skipped' END AS status
FROM decided
"""


# Reference SQL (DuckDB, tables as views by name) used by the tests: every
# feed row with its match and outcome, and the outputs derived from it.
SYNC_ROWS_SQL = _sync_rows_sql()

SYNC_QUANTITIES_SQL = f"""
SELECT file_key, row_index, part_number, product_id, status, reason FROM ({SYNC_ROWS_SQL})
"""

VALIDATE_IDENTITY_SQL = f"""
SELECT file_key, row_index, product_id, reason <> 'mismatch' AS identity_ok
FROM ({SYNC_ROWS_SQL}) WHERE product_id IS NOT NULL
"""

QUANTITY_DIFF_SQL = f"""
SELECT file_key, row_index, product_id AS id, manufacturer, quantity, p_quantity AS old_quantity
FROM ({SYNC_ROWS_SQL}) WHERE reason = 'changed'
"""

QUANTITY_PAYLOAD_SQL = f"""
SELECT file_key, row_index, product_id AS id, part_number, manufacturer, quantity
FROM ({SYNC_ROWS_SQL}) WHERE product_id IS NOT NULL
"""

CONFLICTING_UPDATES_SQL = f"""
SELECT product_id, count(*) AS n_rows, count(DISTINCT quantity) AS n_values,
       arg_max(file_key, (file_key, row_index)) AS winner_file_key, arg_max(row_index, (file_key, row_index)) AS winner_row_index
FROM ({SYNC_ROWS_SQL}) WHERE reason = 'changed' GROUP BY product_id HAVING count(*) >= 2
"""

APPLY_UPDATES_SQL = f"""
WITH w AS (
    SELECT product_id, arg_max(quantity, (file_key, row_index)) AS q FROM ({SYNC_ROWS_SQL}) WHERE reason = 'changed' GROUP BY product_id
)
SELECT p.id, coalesce(w.q, list_filter(p.meta_data, lambda e: e.key = 'quantity')[1].value) AS quantity
FROM catalog_products p LEFT JOIN w ON w.product_id = p.id
"""

def _resync_sql() -> str:
    # The same rows matched again, with the winning quantities in place of the catalog's.
    return f"""
WITH s AS ({SYNC_ROWS_SQL}),
w AS (SELECT product_id, arg_max(quantity, (file_key, row_index)) AS q FROM s WHERE reason = 'changed' GROUP BY product_id)
SELECT s.file_key, s.row_index, s.product_id, s.quantity, coalesce(w.q, s.p_quantity) AS catalog_quantity
FROM s LEFT JOIN w ON w.product_id = s.product_id
WHERE s.reason IN ('changed', 'unchanged') AND s.quantity <> coalesce(w.q, s.p_quantity)
"""


RESYNC_AFTER_APPLY_SQL = _resync_sql()

REJECT_INVALID_ROWS_SQL = f"""
SELECT file_key, row_index, part_number IS NOT NULL AND part_number <> '' AS valid,
       CASE WHEN part_number IS NULL OR part_number = '' THEN 'Row ' || (row_index + 1) || ': Missing part_number - skipped' END AS note
FROM ({SYNC_ROWS_SQL})
"""

# Reference SQL of the match of every valid row and of the outcome counts, from the same outcomes.
MATCH_PRODUCTS_SQL = f"""
SELECT file_key, row_index, product_id FROM ({SYNC_QUANTITIES_SQL}) WHERE reason <> 'no_part_number'
"""

OUTCOME_SUMMARY_SQL = f"""
SELECT file_key, status, reason, count(*) AS n FROM ({SYNC_QUANTITIES_SQL}) GROUP BY file_key, status, reason
"""



def _missing_rows_sql() -> str:
    from ..operators.categories import leaf_slug_sql

    slugs = leaf_slug_sql(f"SELECT DISTINCT category AS raw FROM ({SYNC_ROWS_SQL}) WHERE reason = 'missing'")
    return f"""
WITH m AS (SELECT * FROM ({SYNC_ROWS_SQL}) WHERE reason = 'missing'), s AS ({slugs})
SELECT m.file_key, m.row_index, m.part_number, m.manufacturer, m.category, s.leaf_slug
FROM m LEFT JOIN s ON m.category IS NOT DISTINCT FROM s.raw
"""


MISSING_ROWS_SQL = _missing_rows_sql()

MISSING_SUMMARY_SQL = f"""
SELECT file_key, count(*) AS n_missing, list(DISTINCT leaf_slug ORDER BY leaf_slug) AS slugs
FROM ({MISSING_ROWS_SQL}) GROUP BY file_key
"""

WRITE_MISSING_SQL = rf"""
SELECT file_key, row_index, part_number, replace(regexp_replace(file_key, '(?i)\.csv$', ''), '/', '_') AS clean_file_key, leaf_slug
FROM ({MISSING_ROWS_SQL})
"""

READ_MISSING_SQL = f"""
WITH w AS ({WRITE_MISSING_SQL}),
g AS (SELECT clean_file_key, leaf_slug, count(*) AS n FROM w GROUP BY ALL ORDER BY n DESC, clean_file_key, leaf_slug LIMIT 1)
SELECT w.file_key, w.row_index, w.part_number FROM w JOIN g USING (clean_file_key, leaf_slug)
"""


def _resume_sql() -> str:
    from ..operators.reports import PENDING_ROWS_SQL
    from ..sources.feed import READY_FEED_ROWS_SQL

    return f"""
WITH l AS (
    SELECT file_key, row_index, arg_max({{'status': status, 'product_id': product_id}}, (attempt, recorded_at, event_id)) AS e
    FROM row_status_log GROUP BY ALL
)
SELECT r.file_key, r.row_index, l.e.status AS status, l.e.product_id AS product_id, false AS resumed
FROM ({READY_FEED_ROWS_SQL}) r JOIN l ON l.file_key = r.file_key AND l.row_index = r.row_index
UNION ALL
SELECT s.file_key, s.row_index, s.status, s.product_id, true
FROM ({SYNC_QUANTITIES_SQL}) s JOIN ({PENDING_ROWS_SQL}) p ON p.file_key = s.file_key AND p.row_index = s.row_index
"""


RESUME_SYNC_SQL = _resume_sql()
