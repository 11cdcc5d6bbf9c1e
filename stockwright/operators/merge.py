"""Table merges: manifest upkeep, catalog snapshots, inserts and repair lists.

Parquet tables cannot be updated in place, so every merge returns the next
snapshot of a table as a DataFrame and the caller writes it to a new folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dictionaries import DEFAULT_DATASHEET_BASE
from ..session import bounded_broadcast
from .ids import global_rank

MANIFEST_COLUMNS = ["file_key", "status", "header_row", "headers"]


def new_entries(records: DataFrame, manifest: DataFrame, now: Column) -> DataFrame:
    """A pending entry without a mapping for each file of ``records``: header row 1, the lowest record as headers."""
    first = records.groupBy("file_key").agg(F.min_by("cells", "record_no").alias("headers"))
    return first.select(
        "file_key",
        F.lit("pending").alias("status"),
        "headers",
        F.lit(None).cast(manifest.schema["mapping"].dataType).alias("mapping"),
        F.lit(1).cast("int").alias("header_row"),
        now.alias("uploaded_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("completed_at"),
    )


def register_files(manifest: DataFrame, files: DataFrame, records: DataFrame, now: Column | None = None) -> DataFrame:
    """Next manifest: ``files`` (``file_key``) that it lacks registered as pending; one without records has no headers."""
    now = now if now is not None else F.current_timestamp()
    unseen = files.select("file_key").distinct().join(manifest, "file_key", "left_anti")
    found = unseen.join(records.groupBy("file_key").agg(F.min_by("cells", "record_no").alias("cells")), "file_key", "left")
    cells = F.coalesce("cells", F.array().cast("array<string>"))
    return manifest.unionByName(new_entries(found.select("file_key", F.lit(0).alias("record_no"), cells.alias("cells")), manifest, now))


def apply_mapping_edits(manifest: DataFrame, edits: DataFrame) -> DataFrame:
    """Next manifest after ``edits`` (``edit_id``, ``file_key``, ``deleted``, ``mapping``, ``status``, ``edited_at``) in ``edit_id`` order.

    Only a file's last edit and whether any edit deleted its entry matter: a
    last edit that deletes removes the entry, any other gives it its mapping
    and status, and after a deletion the entry starts afresh. Applying the same
    edits again changes nothing but ``updated_at``.
    """
    last = F.max_by(F.struct("deleted", "mapping", "status", "edited_at"), "edit_id")
    e = edits.groupBy(F.col("file_key").alias("e_file")).agg(last.alias("e"), F.bool_or("deleted").alias("afresh"))
    j = manifest.join(e, F.col("file_key") == F.col("e_file"), "full").where(F.col("e").isNull() | ~F.col("e.deleted"))
    edited = F.col("e").isNotNull()
    afresh = edited & (F.col("afresh") | F.col("file_key").isNull())

    def kept(name: str, new: Column | None = None) -> Column:
        return F.when(afresh, new if new is not None else F.lit(None)).otherwise(F.col(name)).alias(name)

    return j.select(
        F.coalesce("file_key", "e_file").alias("file_key"),
        F.when(edited, F.col("e.status")).otherwise(F.col("status")).alias("status"),
        kept("headers"),
        F.when(edited, F.col("e.mapping")).otherwise(F.col("mapping")).alias("mapping"),
        kept("header_row", F.lit(1).cast("int")),
        kept("uploaded_at", F.col("e.edited_at")),
        F.when(edited, F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at"),
        kept("completed_at"),
    )


def merge_manifest(manifest: DataFrame, records: DataFrame, completion: DataFrame, manifest_rows: int | None, now: Column | None = None) -> DataFrame:
    """Next manifest: unseen files registered as pending, ready files that are done marked completed.

    A file in the records but not the manifest gets header row 1 and the cells
    of its lowest record as headers. Existing entries keep their fields except
    ``ready`` -> ``completed`` for done files, which also stamps
    ``updated_at`` and ``completed_at``. Nothing is deleted; merging twice
    gives the same entries.
    """
    now = now if now is not None else F.current_timestamp()
    known = manifest.select("file_key")
    unseen = records.join(bounded_broadcast(known, manifest_rows), "file_key", "left_anti")
    new = new_entries(unseen, manifest, now)
    done = completion.where(F.col("done")).select("file_key", F.lit(True).alias("_done"))
    m = manifest.join(done, "file_key", "left")
    flip = (F.col("status") == "ready") & F.coalesce(F.col("_done"), F.lit(False))
    m = m.select(
        "file_key",
        F.when(flip, F.lit("completed")).otherwise(F.col("status")).alias("status"),
        "headers",
        "mapping",
        "header_row",
        "uploaded_at",
        F.when(flip, now).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(flip, now).otherwise(F.col("completed_at")).alias("completed_at"),
    )
    return m.unionByName(new)


def set_status(manifest: DataFrame, files: DataFrame, status: str, files_bound: int | None, now: Column | None = None) -> DataFrame:
    """Next manifest with ``files`` set to ``status`` (and ``updated_at`` stamped)."""
    now = now if now is not None else F.current_timestamp()
    chosen = files.select("file_key", F.lit(True).alias("_hit"))
    m = manifest.join(bounded_broadcast(chosen, files_bound), "file_key", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return m.withColumn("status", F.when(hit, F.lit(status)).otherwise(F.col("status"))).withColumn(
        "updated_at", F.when(hit, now).otherwise(F.col("updated_at"))
    ).drop("_hit")


def stuck_files(manifest: DataFrame) -> DataFrame:
    """Files left in 'processing': their run stopped before finishing."""
    return manifest.where(F.col("status") == "processing").select("file_key")


def drop_files(df: DataFrame, files: DataFrame, files_bound: int | None) -> DataFrame:
    """Rows of ``df`` whose file is not in ``files``; other rows unchanged, repeats included."""
    return df.join(bounded_broadcast(files.select("file_key").distinct(), files_bound), "file_key", "left_anti")


def exclude_failed_ids(fixes: DataFrame, failed: DataFrame) -> DataFrame:
    """Repair-list records whose id is not in the failed list; repeated records stay."""
    return fixes.join(failed.select("id").distinct(), "id", "left_anti").select("id", "title", "category")


def datasheet_urls(fixes: DataFrame, base: str = DEFAULT_DATASHEET_BASE) -> DataFrame:
    """``Part_Id, Part_Number, Datasheet_URL``: '/' in the title becomes '-'; URL = base + category + '/' + part + '.pdf'."""
    part = F.translate(F.col("title"), "/", "-")
    url = F.concat(F.lit(base), F.col("category"), F.lit("/"), part, F.lit(".pdf"))
    return fixes.select(F.col("id").alias("Part_Id"), part.alias("Part_Number"), url.alias("Datasheet_URL"))


def upsert_meta(meta: Column, key: str, value: Column) -> Column:
    """Meta list with every ``key`` entry set to ``value``, or one entry appended when absent."""
    m = F.coalesce(meta, F.array().cast("array<struct<id:bigint,key:string,value:string>>"))
    replaced = F.transform(m, lambda e: F.when(e["key"] == key, e.withField("value", value)).otherwise(e))
    appended = F.concat(m, F.array(F.struct(F.lit(None).cast("bigint").alias("id"), F.lit(key).alias("key"), value.alias("value"))))
    return F.when(value.isNull(), meta).when(F.exists(m, lambda e: e["key"] == key), replaced).otherwise(appended)


def winning_updates(changed: DataFrame) -> DataFrame:
    """Per product the update of the greatest ``(file_key, row_index)``."""
    g = changed.groupBy("product_id").agg(F.max(F.struct("file_key", "row_index", "quantity")).alias("w"))
    return g.select(F.col("product_id").alias("id"), F.col("w.quantity").alias("new_quantity"))


def apply_quantity_updates(products: DataFrame, changed: DataFrame) -> DataFrame:
    """Next catalog snapshot: the winning quantity of each updated product upserted into its meta."""
    w = winning_updates(changed)
    j = products.join(w, "id", "left")
    return j.withColumn("meta_data", upsert_meta(F.col("meta_data"), "quantity", F.col("new_quantity"))).drop("new_quantity")


def insert_products(catalog: DataFrame, creates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append ``creates`` with new ids above the greatest id; reject SKUs already taken.

    A SKU is taken if the catalog holds it or an earlier create (lowest
    ``(file_key, row_index)``) uses it. Returns ``(inserted, rejected)``;
    inserted rows carry their new ``id``. An empty SKU is never taken.

    SKUs are checked and ids given without the payloads, which join them
    when the results are read. ``creates`` must give its rows in the same
    order each time, as a materialised frame does.
    """
    numbered = creates.withColumn("_row", F.monotonically_increasing_id())
    keys = numbered.select("_row", "file_key", "row_index", "sku")
    taken = catalog.where(F.col("sku").isNotNull() & (F.col("sku") != "")).select("sku").distinct()
    named = keys.where(F.col("sku") != "")
    first = named.groupBy("sku").agg(F.min(F.struct("file_key", "row_index")).alias("_f"))
    c = keys.join(first, "sku", "left")
    is_first = (F.col("file_key") == F.col("_f.file_key")) & (F.col("row_index") == F.col("_f.row_index"))
    c = c.withColumn("_first", F.coalesce(is_first, F.lit(True))).drop("_f")
    in_catalog = c.join(taken.withColumn("_taken", F.lit(True)), "sku", "left")
    ok = ~F.coalesce(F.col("_taken"), F.lit(False)) & F.col("_first")
    reason = F.when(F.coalesce(F.col("_taken"), F.lit(False)), F.lit("sku_taken")).otherwise(F.lit("sku_repeated"))
    refused = in_catalog.where(~ok).select("_row", reason.alias("reason"))
    top = catalog.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    ranked = global_rank(in_catalog.where(ok).select("_row", "file_key", "row_index"), ["file_key", "row_index"])
    ids = ranked.select("_row", (F.col("rank") + top).cast("long").alias("id"))
    return numbered.join(ids, "_row").drop("_row"), numbered.join(refused, "_row").drop("_row")


# Reference SQL (DuckDB, tables as views by name) used by the tests.
EXCLUDE_FAILED_IDS_SQL = """
SELECT id, title, category FROM datasheet_fixes WHERE id NOT IN (SELECT id FROM failed_updates)
"""

DATASHEET_REPAIR_SQL = f"""
SELECT id AS Part_Id, replace(title, '/', '-') AS Part_Number,
       '{DEFAULT_DATASHEET_BASE}' || category || '/' || replace(title, '/', '-') || '.pdf' AS Datasheet_URL
FROM datasheet_fixes WHERE id NOT IN (SELECT id FROM failed_updates)
"""

RESET_FILES_SQL = """
SELECT event_id, file_key, row_index, status FROM row_status_log
WHERE file_key NOT IN (SELECT file_key FROM feed_manifest WHERE status = 'processing')
"""


def _merge_manifest_sql() -> str:
    from .reports import FILE_COMPLETION_SQL

    return f"""
WITH c AS ({FILE_COMPLETION_SQL}),
new AS (
    SELECT file_key, arg_min(cells, record_no) AS headers FROM feed_records
    WHERE file_key NOT IN (SELECT file_key FROM feed_manifest) GROUP BY file_key
)
SELECT m.file_key, CASE WHEN m.status = 'ready' AND coalesce(c.done, false) THEN 'completed' ELSE m.status END AS status,
       m.header_row, m.headers
FROM feed_manifest m LEFT JOIN c ON c.file_key = m.file_key
UNION ALL SELECT file_key, 'pending', 1, headers FROM new
"""


MERGE_MANIFEST_SQL = _merge_manifest_sql()

APPLY_MAPPING_EDITS_SQL = """
WITH e AS (
    SELECT file_key, bool_or(deleted) AS afresh, arg_max({'deleted': deleted, 'mapping': mapping, 'status': status}, edit_id) AS e
    FROM mapping_edits GROUP BY file_key
), next AS (
    SELECT file_key, e.status AS status, e.mapping AS mapping,
           CASE WHEN NOT afresh THEN (SELECT headers FROM feed_manifest m WHERE m.file_key = e.file_key) END AS headers
    FROM e WHERE NOT e.deleted
    UNION ALL
    SELECT file_key, status, mapping, headers FROM feed_manifest WHERE file_key NOT IN (SELECT file_key FROM mapping_edits)
)
SELECT file_key, status, mapping.part_number AS part_column, mapping.category AS category_column,
       mapping.manufacturer AS manufacturer_column, headers
FROM next
"""


def upsert_meta_entries(meta: Column, entries: Column) -> Column:
    """``meta`` with every entry whose key ``entries`` holds set to that value; new keys appended in order.

    ``entries`` is an ``array<struct<key, value>>`` ; of a repeated key the last entry counts. Repeated
    keys of ``meta`` all take the new value, so the first one still reads it.
    """
    m = F.coalesce(meta, F.array().cast("array<struct<id:bigint,key:string,value:string>>"))
    given = F.coalesce(entries, F.array().cast("array<struct<key:string,value:string>>"))
    # Searched only where a key repeats: an entry is the last of its key if it comes first from behind.
    last = _once(F.reverse(given["key"]), lambda back: F.filter(given, lambda e, i: F.array_position(back, e["key"]) == F.size(back) - i))
    last = F.when(F.size(F.array_distinct(given["key"])) == F.size(given), given).otherwise(last)

    def upserted(both: Column) -> Column:
        new, kept = both["new"], both["last"]
        replaced = F.transform(m, lambda e: F.when(F.map_contains_key(new, e["key"]), e.withField("value", F.try_element_at(new, e["key"]))).otherwise(e))
        fresh = F.filter(kept, lambda p: ~F.array_contains(both["keys"], p["key"]))
        return F.concat(replaced, F.transform(fresh, lambda p: F.struct(F.lit(None).cast("bigint").alias("id"), p["key"].alias("key"), p["value"].alias("value"))))

    both = _once(last, lambda kept: F.struct(kept.alias("last"), F.map_from_entries(kept).alias("new"), m["key"].alias("keys")))
    return F.when(entries.isNull(), meta).otherwise(_once(both, upserted))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it, also for each entry of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def apply_full_updates(products: DataFrame, changed: DataFrame) -> DataFrame:
    """Next catalog snapshot from full update payloads (column ``payload``); per product the greatest row wins.

    SKU and description are overwritten when the payload gives them, meta
    entries are upserted by key and the category list is replaced when the
    payload carries one. Products without an update are unchanged.
    """
    w = changed.groupBy(F.col("product_id").alias("id")).agg(F.max_by("payload", F.struct("file_key", "row_index")).alias("_p"))
    j = products.join(w, "id", "left")
    p = F.col("_p")
    cats = F.transform(p["categories"], lambda i: F.struct(i.alias("id")))
    return j.select(
        "id",
        "name",
        F.coalesce(p["sku"], F.col("sku")).alias("sku"),
        F.coalesce(p["description"], F.col("description")).alias("description"),
        "short_description",
        F.when(p["categories"].isNotNull(), cats).otherwise(F.col("categories")).alias("categories"),
        upsert_meta_entries(F.col("meta_data"), p["meta_data"]).alias("meta_data"),
        F.when(p.isNotNull(), F.current_timestamp()).otherwise(F.col("date_modified")).alias("date_modified"),
    )
