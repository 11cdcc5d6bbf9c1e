"""Feed column harmonisation: header dialects, aliases, cleaning and profiles.

Attribute arrays are rewritten with higher-order functions. Each rewrite is
its own ``select`` so the per-element work (regular expressions, alias
lookups) runs once per element rather than once per reference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dictionaries import CREATE_ALIASES, CREATE_PLACEHOLDERS, UPDATE_ALIASES, UPDATE_FIELDS
from ..functions.text import create_key, create_key_from_ingest, ingest_key, trim_ws, update_key, update_key_from_ingest
from ..session import bounded_broadcast, computed_once, count_bound, cut_lineage
from ..sources.feed import KEY_FIELDS, blank_record, field_source
from .categories import attr


def alias_map(aliases: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])


def _aliased(key: Column, aliases: dict[str, str]) -> Column:
    # Most keys are no alias, which a set tells faster than the map.
    return F.when(key.isin(list(aliases)), F.try_element_at(alias_map(aliases), key)).otherwise(key)


def normalize_headers(headers: DataFrame) -> DataFrame:
    """Each distinct raw header in the ingest, update and create dialects."""
    h = headers.select("header").distinct()
    return h.select("header", ingest_key("header").alias("ingest"), update_key("header").alias("update"), create_key("header").alias("create"))


def merge_keys(df: DataFrame, col: str = "attrs") -> DataFrame:
    """Merge entries sharing a key: first key position, last value (empty values count)."""
    df = df.withColumn("_keys", F.array_distinct(F.col(col)["key"]))
    merged = F.transform(
        "_keys",
        lambda k: F.struct(
            k.alias("key"), F.element_at(F.filter(F.col(col), lambda e: e["key"] == k), -1)["value"].alias("value")
        ),
    )
    # Searching the entries of each key is only needed where a key repeats.
    unique = F.size(F.array_compact("_keys")) == F.size(col)
    return computed_once(df.withColumn(col, F.when(unique, F.col(col)).otherwise(merged)).drop("_keys"), col)


def rekey(df: DataFrame, key_fn, col: str = "attrs") -> DataFrame:
    """Rewrite every key of ``col`` with ``key_fn`` (values unchanged)."""
    return df.withColumn(col, F.transform(F.col(col), lambda e: F.struct(key_fn(e["key"]).alias("key"), e["value"].alias("value"))))


def apply_update_aliases(rows: DataFrame, aliases: dict[str, str] = UPDATE_ALIASES) -> DataFrame:
    """Attrs in the update dialect, renamed to canonical fields; colliding keys merged."""
    return merge_keys(rename_keys(rows, update_key_from_ingest, aliases))


def rename_keys(rows: DataFrame, clean, aliases: dict[str, str]) -> DataFrame:
    """Keys of ``attrs`` rewritten with ``clean``, then renamed by ``aliases``; in two steps, so that each key is cleaned once."""
    return rekey(rekey(rows, clean), lambda k: _aliased(k, aliases))


def rewrite_keys(rows: DataFrame, rewrite: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rewrite(rows)``, worked out once for each distinct list of keys in ``attrs`` instead of once per row.

    The rows of a file share their keys. ``rewrite`` must choose keys and
    entries by the keys alone. ``rows`` are read twice, so they should be
    materialised.
    """
    keyed = rows.withColumn("_key_list", F.col("attrs")["key"])
    lists = keyed.select("_key_list").where(F.col("_key_list").isNotNull()).distinct()
    # In place of its value, each entry has its position, which tells afterwards where to take the value from.
    positions = F.transform("_key_list", lambda k, i: F.struct(k.alias("key"), i.alias("value")))
    found = cut_lineage(rewrite(lists.withColumn("attrs", positions)).select("_key_list", F.col("attrs").alias("_found")))
    out = keyed.join(bounded_broadcast(found, count_bound(found)), "_key_list", "left")
    attrs = F.transform("_found", lambda e: F.struct(e["key"].alias("key"), F.get(F.col("attrs"), e["value"])["value"].alias("value")))
    return computed_once(out.select(*[attrs.alias(c) if c == "attrs" else F.col(c) for c in rows.columns]), "attrs")


def set_key_fields(rows: DataFrame) -> DataFrame:
    """Attrs whose key fields are those of the row, as its file's column mapping found them.

    ``attrs`` still has its columns as read. A field that the mapping leaves
    out loses the column of that name. The others come last, so that they
    prevail over columns which aliases rename to them.
    """
    others = F.filter("attrs", lambda e: ~e["key"].isin(*KEY_FIELDS))
    own = [F.struct(F.lit(name).alias("key"), F.col(name).alias("value")) for name in KEY_FIELDS]
    return rows.withColumn("attrs", F.concat(others, F.filter(F.array(*own), lambda e: e["value"].isNotNull())))


def clean_create_rows(rows: DataFrame, aliases: dict[str, str] = CREATE_ALIASES, materialised: bool = False) -> DataFrame:
    """Attrs for product creation: key fields as mapped, create-dialect keys, create aliases, values trimmed, placeholders blanked.

    Keys of ``materialised`` rows are cleaned by :func:`rewrite_keys`.
    """

    def rename(r: DataFrame) -> DataFrame:
        return merge_keys(rename_keys(r, create_key_from_ingest, aliases))

    r = set_key_fields(rows)
    r = rewrite_keys(r, rename) if materialised else rename(r)
    trimmed = F.transform("attrs", lambda e: F.struct(e["key"].alias("key"), trim_ws(e["value"]).alias("value")))
    blanked = F.transform(
        trimmed,
        lambda e: F.struct(e["key"].alias("key"), F.when(e["value"].isin(CREATE_PLACEHOLDERS), F.lit("")).otherwise(e["value"]).alias("value")),
    )
    return computed_once(r.withColumn("attrs", blanked), "attrs")


def reject_invalid_rows(rows: DataFrame) -> DataFrame:
    """``valid`` per row (part number neither null nor ''), with the failure note of invalid rows."""
    pn = F.col("part_number")
    valid = pn.isNotNull() & (pn != "")
    note = F.when(~valid, F.concat(F.lit("Row "), (F.col("row_index") + 1).cast("string"), F.lit(": Missing part_number - skipped")))
    return rows.select("file_key", "row_index", valid.alias("valid"), note.alias("note"))


def apply_column_mapping(manifest: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per file of ``manifest``, the cleaned column each key field comes from and whether the header holds it.

    A file without a header record holds none.
    """
    cols = [F.col("file_key")]
    for field, short in (("part_number", "part"), ("category", "category"), ("manufacturer", "manufacturer")):
        cols.append(field_source(F.col("mapping"), field).alias(f"{short}_source"))
        cols.append(F.col(f"{field}_entry").isNotNull().alias(f"{short}_present"))
    entries = layouts.select("file_key", *[f"{field}_entry" for field in KEY_FIELDS])
    return manifest.select("file_key", "mapping").join(entries, "file_key", "left").select(*cols)


# Records after the header in which most columns have a value.
SAMPLE_RECORDS = 100


def first_values(records: DataFrame, headers: DataFrame, files_bound: int | None) -> DataFrame:
    """``file_key``, ``position`` and ``value``: the first non-empty value under each header cell.

    The first records of each file settle most columns. Only the columns still
    empty are looked up in the rest.
    """

    def firsts(files: DataFrame, within: Column) -> DataFrame:
        r = records.join(bounded_broadcast(files, files_bound), "file_key").where((F.col("record_no") > F.col("header_record_no")) & within)
        cells = F.transform("positions", lambda p: F.struct(p.alias("position"), F.get(F.col("cells"), p).alias("value")))
        held = r.where(~blank_record(F.col("cells"))).select("file_key", "record_no", F.inline(F.filter(cells, lambda c: c["value"] != "")))
        return held.groupBy("file_key", "position").agg(F.min_by("value", "record_no").alias("value"))

    near = F.col("record_no") <= F.col("header_record_no") + SAMPLE_RECORDS
    positions = F.transform("header", lambda _, i: i)
    files = headers.select("file_key", "header_record_no", positions.alias("positions"))
    found = cut_lineage(firsts(files, near))
    known = found.groupBy("file_key").agg(F.collect_set("position").alias("known"))
    left = F.array_except("positions", F.coalesce("known", F.array().cast("array<int>")))
    rest = files.join(known, "file_key", "left").select("file_key", "header_record_no", left.alias("positions")).where(F.size("positions") > 0)
    return found.unionByName(firsts(rest, ~near))


def field_mapping_report(headers: DataFrame, values: DataFrame, aliases: dict[str, str] = UPDATE_ALIASES) -> DataFrame:
    """Every feed column of ready files: raw header, update key, canonical field, mapped flag, sample.

    The sample is the first 50 characters of the column's entry in ``values``
    (see :func:`first_values`).
    """
    h = headers.select("file_key", F.posexplode("header").alias("position", "header"))
    h = h.withColumn("key", update_key("header"))
    h = h.withColumn("field", _aliased(F.col("key"), aliases))
    canonical = set(UPDATE_FIELDS) | set(aliases.values())
    h = h.withColumn("mapped", (F.col("field") != F.col("key")) | F.col("field").isin(sorted(canonical)))
    return h.join(values, ["file_key", "position"], "left").select(
        "file_key", F.col("position").cast("int"), "header", "key", "field", "mapped", F.substring("value", 1, 50).alias("sample")
    )


def header_drift(manifest: DataFrame, headers: DataFrame) -> DataFrame:
    """Registered headers against each file's actual header record."""
    j = manifest.select("file_key", "headers", "mapping").join(headers.select("file_key", F.col("header").alias("actual")), "file_key", "left")
    same = F.when(F.col("actual").isNotNull(), F.coalesce(F.col("headers") == F.col("actual"), F.lit(False)))
    src = F.when(F.col("mapping").isNull(), F.lit("part_number")).otherwise(ingest_key(F.col("mapping.part_number")))
    keys = F.transform(F.coalesce(F.col("actual"), F.array().cast("array<string>")), lambda c: ingest_key(c))
    ok = F.coalesce(F.array_contains(keys, src), F.lit(False))
    return j.select("file_key", same.alias("same"), ok.alias("part_column_ok"))


def vendor_category_column(rows: DataFrame) -> Column:
    from .categories import vendor_category

    return vendor_category(rows)


def attr_value(key: str) -> Column:
    return attr("attrs", key)


def _normalize_headers_sql() -> str:
    from ..functions.text import sql_create_key, sql_ingest_key, sql_update_key
    from ..sources.feed import DISCOVER_HEADERS_SQL

    return f"""
SELECT header, {sql_ingest_key('header')} AS ingest, {sql_update_key('header')} AS update, {sql_create_key('header')} AS "create"
FROM (SELECT DISTINCT header FROM ({DISCOVER_HEADERS_SQL}))
"""


# Reference SQL (DuckDB, tables as views by name) used by the tests.
NORMALIZE_HEADERS_SQL = _normalize_headers_sql()


def _header_sql() -> tuple[str, str]:
    from ..functions.text import sql_ingest_key

    drift = f"""
WITH h AS (
    SELECT r.file_key, r.cells FROM feed_records r JOIN feed_manifest m ON r.file_key = m.file_key AND r.record_no = m.header_row - 1
)
SELECT m.file_key, CASE WHEN h.cells IS NULL THEN NULL ELSE m.headers = h.cells END AS same,
       coalesce(list_contains(list_transform(h.cells, lambda c: {sql_ingest_key('c')}),
                CASE WHEN m.mapping IS NULL THEN 'part_number' ELSE {sql_ingest_key('m.mapping.part_number')} END), false) AS part_column_ok
FROM feed_manifest m LEFT JOIN h ON h.file_key = m.file_key
"""

    def src(field: str) -> str:
        return f"CASE WHEN m.mapping IS NULL THEN '{field}' ELSE {sql_ingest_key(f'm.mapping.{field}')} END"

    cols = []
    for field, short in (("part_number", "part"), ("category", "category"), ("manufacturer", "manufacturer")):
        cols.append(f"{src(field)} AS {short}_source")
        cols.append(f"coalesce(list_contains(k.keys, {src(field)}), false) AS {short}_present")
    mapping = f"""
WITH h AS (
    SELECT r.file_key, list_transform(r.cells, lambda c: {sql_ingest_key('c')}) AS keys
    FROM feed_records r JOIN feed_manifest m ON r.file_key = m.file_key AND r.record_no = m.header_row - 1
    WHERE m.status = 'ready'
)
SELECT m.file_key, {", ".join(cols)}
FROM feed_manifest m LEFT JOIN h k ON k.file_key = m.file_key WHERE m.status = 'ready'
"""
    return drift, mapping


# Reference SQL (DuckDB, tables as views by name) used by the tests.
HEADER_DRIFT_SQL, APPLY_COLUMN_MAPPING_SQL = _header_sql()


def _apply_aliases_sql() -> str:
    from ..functions.dictionaries import UPDATE_ALIASES
    from ..functions.text import sql_update_key
    from ..sources.feed import READY_FEED_CELLS_SQL

    pairs = ", ".join(f"'{k}': '{v}'" for k, v in UPDATE_ALIASES.items())
    uk = sql_update_key("key")
    return f"""
WITH c AS (
    SELECT file_key, row_index, first_pos, val, coalesce(MAP {{{pairs}}}[{uk}], {uk}) AS field
    FROM ({READY_FEED_CELLS_SQL})
), m AS (
    SELECT file_key, row_index, field, min(first_pos) AS pos, arg_max(val, first_pos) AS val FROM c GROUP BY ALL
)
SELECT file_key, row_index, list({{'key': field, 'value': val}} ORDER BY pos) AS attrs FROM m GROUP BY file_key, row_index
"""


APPLY_ALIASES_SQL = _apply_aliases_sql()


def _field_mapping_report_sql() -> str:
    from ..functions.dictionaries import UPDATE_ALIASES, UPDATE_FIELDS
    from ..functions.text import SQL_WS, sql_update_key

    pairs = ", ".join(f"'{k}': '{v}'" for k, v in UPDATE_ALIASES.items())
    canonical = ", ".join(f"'{f}'" for f in sorted(set(UPDATE_FIELDS) | set(UPDATE_ALIASES.values())))
    return f"""
WITH hdr AS (
    SELECT r.file_key, r.record_no AS hno, r.cells AS header
    FROM feed_records r JOIN feed_manifest m ON r.file_key = m.file_key AND r.record_no = m.header_row - 1
    WHERE m.status = 'ready'
), cols AS (
    SELECT file_key, hno, CAST(pos - 1 AS INTEGER) AS position, header[pos] AS header
    FROM (SELECT file_key, hno, header, generate_subscripts(header, 1) AS pos FROM hdr)
), rows AS (
    SELECT r.file_key, r.record_no - h.hno - 1 AS row_index, r.cells
    FROM feed_records r JOIN hdr h ON r.file_key = h.file_key
    WHERE r.record_no > h.hno AND NOT regexp_full_match(array_to_string(r.cells, ''), '{SQL_WS}*')
), firsts AS (
    SELECT c.file_key, c.position, arg_min(w.cells[c.position + 1], w.row_index) AS v
    FROM cols c JOIN rows w ON w.file_key = c.file_key
    WHERE len(w.cells) > c.position AND w.cells[c.position + 1] <> ''
    GROUP BY c.file_key, c.position
), keyed AS (
    SELECT c.*, {sql_update_key('c.header')} AS key FROM cols c
)
SELECT k.file_key, k.position, k.header, k.key, coalesce(MAP {{{pairs}}}[k.key], k.key) AS field,
       coalesce(MAP {{{pairs}}}[k.key], k.key) <> k.key OR coalesce(MAP {{{pairs}}}[k.key], k.key) IN ({canonical}) AS mapped,
       substr(f.v, 1, 50) AS sample
FROM keyed k LEFT JOIN firsts f ON f.file_key = k.file_key AND f.position = k.position
"""


FIELD_MAPPING_REPORT_SQL = _field_mapping_report_sql()
