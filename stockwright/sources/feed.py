"""Vendor feed files: manifest, header records and data rows.

A feed file is stored as tokenised records ``(file_key, record_no, cells)``.
Each file has its own header, on the row the manifest names, so columns are
resolved per file: the header record of every file becomes a small per-file
*layout* (cleaned keys with their positions and the positions of the three
mapped key fields). The layout table is one row per file and is broadcast to
the record scan, so turning billions of records into rows is a map-only pass
with no shuffle, whatever the size or skew of individual files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import WS, ingest_key
from ..session import bounded_broadcast, spread
from .tables import Tables

KEY_FIELDS = ("part_number", "category", "manufacturer")
# Columns that a row's category text is made of, besides the category field.
CATEGORY_COLUMNS = ("main_category", "sub_category", "2nd_sub_category", "product_category")
READY = "ready"


def ready_manifest(manifest: DataFrame) -> DataFrame:
    """Manifest entries whose status is exactly 'ready'."""
    return manifest.where(F.col("status") == READY)


def ready_files(manifest: DataFrame) -> DataFrame:
    """Ready manifest files with their raw column mapping."""
    return ready_manifest(manifest).select(
        "file_key",
        "header_row",
        F.col("mapping.part_number").alias("part_column"),
        F.col("mapping.category").alias("category_column"),
        F.col("mapping.manufacturer").alias("manufacturer_column"),
    )


def max_header_row(manifest: DataFrame) -> int | None:
    """Greatest header row of the manifest, a single number used to prune the header scan."""
    v = manifest.agg(F.max("header_row")).first()[0]
    return int(v) if v is not None else None


def header_records(
    records: DataFrame, manifest: DataFrame, manifest_rows: int | None, header_row_cap: int | None = None
) -> DataFrame:
    """The header record of every manifest file that has one.

    The header is the record with ``record_no = header_row - 1``. Records past
    the greatest header row cannot be headers, so that bound is applied as a
    scan filter before the broadcast join to the manifest.
    """
    m = manifest.select(
        F.col("file_key").alias("m_file_key"),
        (F.col("header_row") - 1).cast("long").alias("header_record_no"),
    )
    r = records.select("file_key", "record_no", "cells")
    if header_row_cap is not None:
        r = r.where(F.col("record_no") <= F.lit(header_row_cap - 1))
    j = r.join(
        bounded_broadcast(m, manifest_rows),
        (F.col("file_key") == F.col("m_file_key")) & (F.col("record_no") == F.col("header_record_no")),
    )
    return j.select("file_key", "header_record_no", F.col("cells").alias("header"))


def discover_headers(headers: DataFrame) -> DataFrame:
    """One row per header cell: position from 0 and the raw text."""
    return headers.select(
        "file_key", F.posexplode("header").alias("position", "header")
    ).select("file_key", F.col("position").cast("int"), "header")


def field_source(mapping: Column, field: str) -> Column:
    """The cleaned column a key field comes from: the one ``mapping`` names, if any, or without a mapping that of the same name."""
    return F.when(mapping.isNull(), F.lit(field)).otherwise(ingest_key(mapping[field]))


def _plan_entry(plan: Column, key: Column) -> Column:
    return F.get(F.filter(plan, lambda p: p["key"] == key), 0)


def file_layouts(headers: DataFrame, manifest: DataFrame, manifest_rows: int | None) -> DataFrame:
    """Per-file layout: cleaned keys in header order and the mapped key fields.

    ``plan`` lists each distinct cleaned key once, at its first position, with
    all positions holding it; a repeated key then reads its last present cell.
    """
    cells = headers.select("file_key", "header_record_no", F.posexplode("header").alias("pos", "raw"))
    per_key = (
        cells.withColumn("key", ingest_key("raw"))
        .groupBy("file_key", "header_record_no", "key")
        .agg(F.min("pos").alias("first"), F.max("pos").alias("last"), F.sort_array(F.collect_list("pos")).alias("positions"))
    )
    plans = per_key.groupBy("file_key", "header_record_no").agg(
        F.sort_array(F.collect_list(F.struct("first", "key", "last", "positions"))).alias("plan")
    )
    m = manifest.select(F.col("file_key").alias("m_file_key"), "mapping")
    out = plans.join(bounded_broadcast(m, manifest_rows), F.col("file_key") == F.col("m_file_key"), "left")
    cols = [F.col("file_key"), F.col("header_record_no"), F.col("plan")]
    for field in KEY_FIELDS:
        src = field_source(F.col("mapping"), field)
        cols.append(src.alias(f"{field}_source"))
        cols.append(_plan_entry(F.col("plan"), src).alias(f"{field}_entry"))
    cols += [_plan_entry(F.col("plan"), F.lit(name)).alias(f"{name}_entry") for name in CATEGORY_COLUMNS]
    return out.select(*cols)


def _pick(cells: Column, entry: Column, n: Column) -> Column:
    # The last cell of a key's positions that the record actually has. Most
    # records hold every column, so the last position is tried first and the
    # search over the positions only runs for short records.
    return (
        F.when(entry["last"] < n, F.get(cells, entry["last"]))
        .when(entry["first"] < n, F.get(cells, F.array_max(F.filter(entry["positions"], lambda q: q < n))))
    )


def blank_record(cells: Column) -> Column:
    """True when every cell is empty after trimming white space."""
    # Most records start with a visible ASCII character, which needs no search of the other cells.
    first = F.get(cells, 0)
    return F.when((first >= "!") & (first < "\x7f"), F.lit(False)).otherwise(F.concat_ws("", cells).rlike(rf"^{WS}*$"))


def spread_records(records: DataFrame) -> DataFrame:
    """Records spread over all cores, hashed on ``(file_key, record_no)`` so every file,
    the largest included, lands in many tasks (see ``session.spread``)."""
    return spread(records, "file_key", "record_no")


def feed_rows(records: DataFrame, layouts: DataFrame, layout_rows: int | None, columns: tuple[str, ...] = ()) -> DataFrame:
    """Data rows of the files in ``layouts``: one per non-blank record after the header.

    ``columns``, some of ``CATEGORY_COLUMNS``, are given beside ``attrs`` too,
    so that readers of these alone need not build the whole row.
    """
    r = spread_records(records).join(bounded_broadcast(layouts, layout_rows), "file_key")
    r = r.where((F.col("record_no") > F.col("header_record_no")) & ~blank_record(F.col("cells")))
    n = F.size("cells")
    cells = F.col("cells")
    attrs = F.transform(
        F.filter(F.col("plan"), lambda p: p["first"] < n),
        lambda p: F.struct(p["key"].alias("key"), _pick(cells, p, n).alias("value")),
    )
    return r.select(
        "file_key",
        (F.col("record_no") - F.col("header_record_no") - 1).alias("row_index"),
        *[_pick(cells, F.col(f"{f}_entry"), n).alias(f) for f in (*KEY_FIELDS, *columns)],
        attrs.alias("attrs"),
    )


@dataclass
class Feed:
    """The ready part of the feed: per-file layouts, data rows and files that failed to read."""

    headers: DataFrame
    layouts: DataFrame
    rows: DataFrame
    failures: DataFrame
    manifest: DataFrame
    manifest_rows: int


def load_feed(tables: Tables, manifest: DataFrame | None = None, statuses: tuple[str, ...] = (READY,), columns: tuple[str, ...] = ()) -> Feed:
    """Read the feed files whose manifest status is one of ``statuses``; ``columns`` as in :func:`feed_rows`."""
    manifest = tables["feed_manifest"] if manifest is None else manifest
    bound = tables.manifest_bound
    chosen = manifest.where(F.col("status").isin(list(statuses)))
    cap = max_header_row(chosen)
    headers = header_records(tables["feed_records"], chosen, bound, cap)
    layouts = file_layouts(headers, chosen, bound)
    rows = feed_rows(tables["feed_records"], layouts, bound, columns)
    failures = chosen.select("file_key").join(headers.select("file_key"), "file_key", "left_anti").select(
        "file_key", F.lit("header_record_missing").alias("reason")
    )
    return Feed(headers, layouts, rows, failures, manifest, bound)


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every ready feed file under ``root``."""
    return load_feed(Tables(spark, root)).rows


def feed_row_counts(rows: DataFrame) -> DataFrame:
    """Data rows per file (records, not lines; repeated records count)."""
    return rows.groupBy("file_key").agg(F.count(F.lit(1)).alias("total"))


def latest_folder_files(file_keys: DataFrame, name_filter: str | None = None) -> DataFrame:
    """CSV keys of the greatest top-level folder of a bucket listing.

    The folder of ``uploads/<folder>/<name>`` is ``<folder>``; keys without a
    second '/' have none. Code-point order picks the latest folder.
    """
    keys = file_keys.select("file_key").distinct()
    parts = F.split(F.col("file_key"), "/", 3)
    keyed = keys.withColumn("folder", F.when(F.size(parts) >= 3, F.get(parts, 1)))
    keyed = keyed.withColumn("name", F.element_at(F.split(F.col("file_key"), "/"), -1))
    latest = keyed.where(F.col("folder").isNotNull()).agg(F.max(F.col("folder").cast("binary")).alias("latest"))
    out = keyed.join(F.broadcast(latest), F.col("folder").cast("binary") == F.col("latest"))
    out = out.where(F.lower(F.col("file_key")).endswith(".csv"))
    if name_filter:
        out = out.where(F.col("name").startswith(name_filter))
    return out.select("file_key")


# Reference SQL (DuckDB, tables as views by name) used by the tests: the
# data rows of ready files, as (file_key, row_index), and their counts.
READY_FEED_ROWS_SQL = r"""
WITH ready AS (
    SELECT file_key, header_row FROM feed_manifest WHERE status = 'ready'
), hdr AS (
    SELECT r.file_key, r.record_no AS hno
    FROM feed_records r JOIN ready m ON r.file_key = m.file_key AND r.record_no = m.header_row - 1
)
SELECT r.file_key, r.record_no - h.hno - 1 AS row_index
FROM feed_records r JOIN hdr h ON r.file_key = h.file_key
WHERE r.record_no > h.hno
  AND NOT regexp_full_match(array_to_string(r.cells, ''), '[\t\n\v\f\r \p{Z}\x{FEFF}]*')
"""

FEED_ROW_COUNTS_SQL = f"""
SELECT file_key, count(*) AS total FROM ({READY_FEED_ROWS_SQL}) GROUP BY file_key
"""

READY_FILES_SQL = """
SELECT file_key, header_row, mapping.part_number AS part_column, mapping.category AS category_column,
       mapping.manufacturer AS manufacturer_column
FROM feed_manifest WHERE status = 'ready'
"""

DISCOVER_HEADERS_SQL = """
WITH hdr AS (
    SELECT r.file_key, r.cells FROM feed_records r JOIN feed_manifest m
    ON r.file_key = m.file_key AND r.record_no = m.header_row - 1
)
SELECT file_key, CAST(pos - 1 AS INTEGER) AS position, cells[pos] AS header
FROM (SELECT file_key, cells, generate_subscripts(cells, 1) AS pos FROM hdr)
"""

LATEST_FOLDER_FILES_SQL = r"""
WITH keys AS (SELECT DISTINCT file_key FROM feed_records),
foldered AS (
    SELECT file_key, split_part(file_key, '/', 2) AS folder FROM keys WHERE len(string_split(file_key, '/')) >= 3
)
SELECT file_key FROM foldered
WHERE folder = (SELECT max(folder COLLATE "binary") FROM foldered) AND lower(file_key) LIKE '%.csv'
"""


def _ready_feed_sql(final: str) -> str:
    from ..functions.text import SQL_WS, sql_ingest_key

    return f"""
WITH ready AS (
    SELECT file_key, header_row, mapping FROM feed_manifest WHERE status = 'ready'
), hdr AS (
    SELECT r.file_key, r.record_no AS hno, r.cells AS header, m.mapping
    FROM feed_records r JOIN ready m ON r.file_key = m.file_key AND r.record_no = m.header_row - 1
), hcols AS (
    SELECT file_key, {sql_ingest_key('cell')} AS key, pos
    FROM (SELECT file_key, unnest(header) AS cell, generate_subscripts(header, 1) AS pos FROM hdr)
), srcs AS (
    SELECT file_key,
           CASE WHEN mapping IS NULL THEN 'part_number' ELSE {sql_ingest_key('mapping.part_number')} END AS pn_src,
           CASE WHEN mapping IS NULL THEN 'manufacturer' ELSE {sql_ingest_key('mapping.manufacturer')} END AS mf_src,
           CASE WHEN mapping IS NULL THEN 'category' ELSE {sql_ingest_key('mapping.category')} END AS cat_src
    FROM hdr
), rows AS (
    SELECT r.file_key, r.record_no - h.hno - 1 AS row_index, r.cells, len(r.cells) AS n
    FROM feed_records r JOIN hdr h ON r.file_key = h.file_key
    WHERE r.record_no > h.hno AND NOT regexp_full_match(array_to_string(r.cells, ''), '{SQL_WS}*')
), vals AS (
    SELECT w.file_key, w.row_index, c.key, min(c.pos) AS first_pos, arg_max(w.cells[c.pos], c.pos) AS val
    FROM rows w JOIN hcols c ON w.file_key = c.file_key AND c.pos <= w.n
    GROUP BY w.file_key, w.row_index, c.key
), fields AS (
    SELECT w.file_key, w.row_index,
           max(v.val) FILTER (WHERE v.key = s.pn_src) AS part_number,
           max(v.val) FILTER (WHERE v.key = s.mf_src) AS manufacturer,
           max(v.val) FILTER (WHERE v.key = s.cat_src) AS category,
           max(v.val) FILTER (WHERE v.key = 'main_category') AS main_category,
           max(v.val) FILTER (WHERE v.key = 'sub_category') AS sub_category,
           max(v.val) FILTER (WHERE v.key = '2nd_sub_category') AS sub2_category,
           max(v.val) FILTER (WHERE v.key = 'product_category') AS product_category,
           coalesce(nullif(arg_max(v.val, v.first_pos) FILTER (WHERE v.key IN ('quantity', 'stock_quantity', 'quantity_available')), ''), '0') AS quantity
    FROM rows w JOIN srcs s ON w.file_key = s.file_key
    LEFT JOIN vals v ON v.file_key = w.file_key AND v.row_index = w.row_index
    GROUP BY w.file_key, w.row_index
)
{final}
"""


def _ready_feed_fields_sql() -> str:
    return _ready_feed_sql("""SELECT *, CASE WHEN concat_ws(' > ', nullif(main_category, ''), nullif(sub_category, ''), nullif(sub2_category, '')) <> ''
            THEN concat_ws(' > ', nullif(main_category, ''), nullif(sub_category, ''), nullif(sub2_category, ''))
            WHEN category <> '' THEN category
            ELSE nullif(product_category, '') END AS vendor_category FROM fields""")


# Reference SQL of every present cell of ready rows: (file_key, row_index,
# ingest key, first position, value of the last position).
READY_FEED_CELLS_SQL = _ready_feed_sql("SELECT file_key, row_index, key, first_pos, val FROM vals")


# Reference SQL of every data row of ready files with its mapped fields,
# hierarchy columns, quantity text and vendor category text.
READY_FEED_FIELDS_SQL = _ready_feed_fields_sql()

VENDOR_CATEGORY_SQL = f"""
SELECT file_key, row_index, vendor_category FROM ({READY_FEED_FIELDS_SQL})
"""

READ_FEED_SQL = f"""
WITH f AS ({READY_FEED_FIELDS_SQL}),
a AS (
    SELECT file_key, row_index, list({{'key': key, 'value': val}} ORDER BY first_pos) AS attrs
    FROM ({READY_FEED_CELLS_SQL}) GROUP BY file_key, row_index
)
SELECT f.file_key, f.row_index, f.part_number, f.category, f.manufacturer, a.attrs
FROM f LEFT JOIN a ON a.file_key = f.file_key AND a.row_index = f.row_index
"""
