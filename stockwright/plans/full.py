"""Full reconciliation: every tracked field and the category list.

The catalog fields compared (sku, description, meta data, categories) travel
with the reduced catalog through the single feed-to-catalog join. Category
paths are resolved once per distinct vendor text against the broadcast
taxonomy, and store ids come from the get-or-create tree merge, which is
bounded by the taxonomy's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dictionaries import DEFAULT_BUCKET_MARKER, DEFAULT_MIRROR_MARKER
from ..functions.text import nonempty, normalize_text
from ..operators import payloads as P
from ..operators.categories import ensure_categories, read_taxonomy_candidates, resolve_category_taxonomy, vendor_category
from ..operators.harmonize import apply_update_aliases, rewrite_keys, set_key_fields
from ..session import bounded_broadcast, checkpoint_frame, computed_once, count_bound, cut_lineage, path_join
from ..sources.sinks import write_missing, write_snapshot
from .sync import FULL, OUTCOME_COLUMNS, SyncInputs, matched_frame, missing_rows, note

CARRY = ["sku", "description", "meta_data", "categories"]


def _ids_array(cats: Column) -> Column:
    return F.transform(F.coalesce(cats, F.array().cast("array<struct<id:bigint>>")), lambda c: c["id"])


def category_chains(inp: SyncInputs, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Id chain per distinct vendor text that resolves in the taxonomy, and the grown store tree."""
    t = inp.tables
    cands, cn = read_taxonomy_candidates(t)
    paths = resolve_category_taxonomy(texts, cands, cn)
    ids, grown = ensure_categories(paths, t["store_categories"], t.bound("store_categories"))
    chain = F.array_compact(F.array("main_id", "sub_id", "sub2_id"))
    per_text = paths.join(ids, ["main", "sub", "sub2"], "left").select("raw", chain.alias("chain"), "main", "sub", "sub2")
    return per_text, grown


def with_categories(inp: SyncInputs, frame: DataFrame, keep_existing: bool = False) -> tuple[DataFrame, DataFrame]:
    """Add ``vendor_category`` and ``categories`` (null when the text does not resolve)."""
    f = frame if "vendor_category" in frame.columns else frame.withColumn("vendor_category", vendor_category(frame))
    texts = cut_lineage(f.select(F.col("vendor_category").alias("raw")).where(nonempty(F.col("raw")).isNotNull()).distinct())
    chains, grown = category_chains(inp, texts)
    chains = cut_lineage(chains)
    f = f.join(bounded_broadcast(chains, count_bound(chains)), f["vendor_category"] == chains["raw"], "left").drop("raw")
    base = _ids_array(F.col("p_categories")) if keep_existing else F.array().cast("array<bigint>")
    cats = F.when(F.col("chain").isNotNull(), F.array_distinct(F.concat(base, F.col("chain"))))
    return f.withColumn("categories", cats).drop("chain"), grown


def assign_categories(inp: SyncInputs, frame: DataFrame | None = None, keep_existing: bool = False) -> DataFrame:
    """Validated rows whose vendor category resolves, with the category id list of their update."""
    if frame is None or (keep_existing and "p_categories" not in frame.columns):
        frame = matched_frame(inp, ["categories"] if keep_existing else [])
    # Kept with the few columns it needs, because the texts and the rows both read it.
    own = ["p_categories"] if keep_existing else []
    frame = cut_lineage(frame.select("file_key", "row_index", "product_id", "identity_ok", vendor_category(frame).alias("vendor_category"), *own))
    # Ids come from the paths of all rows, as the category creation itself does,
    # so a row's chain does not depend on which other rows validated.
    f, _ = with_categories(inp, frame, keep_existing)
    return f.where(F.col("identity_ok") & F.col("categories").isNotNull())


def url_guards(inp: SyncInputs, frame: DataFrame | None = None, mirror: str = DEFAULT_MIRROR_MARKER, bucket: str = DEFAULT_BUCKET_MARKER) -> DataFrame:
    """Per validated row, whether its datasheet or image change must not be sent."""
    frame = frame if frame is not None and "p_meta_data" in frame.columns else matched_frame(inp, CARRY)
    ok = apply_update_aliases(frame.where(F.col("identity_ok")))
    ok = ok.withColumn("_am", P.attr_map("attrs")).withColumn("_cur", current_meta(F.col("p_meta_data")))
    new_ds, new_img = P.get(F.col("_am"), "datasheet"), P.get(F.col("_am"), "image_url")
    old_ds = P.get(F.col("_cur"), "datasheet")
    return ok.select(
        "file_key",
        "row_index",
        F.coalesce(new_ds.isNotNull() & P.datasheet_blocked(new_ds, old_ds, mirror, bucket), F.lit(False)).alias("datasheet_blocked"),
        F.coalesce(new_img.isNotNull() & P.image_blocked(new_img, mirror), F.lit(False)).alias("image_blocked"),
    )


def current_meta(p_meta: Column) -> Column:
    """A product's meta data as a key -> value map, the first entry of a repeated key winning."""
    meta = F.coalesce(p_meta, F.array().cast("array<struct<id:bigint,key:string,value:string>>"))
    keys = F.array_distinct(meta["key"])
    firsts = F.transform(keys, lambda k: F.get(F.filter(meta, lambda m: m["key"] == k), 0)["value"])
    # Searching the entries of each key is only needed where a key repeats.
    return F.map_from_arrays(keys, F.when(F.size(keys) == F.size(meta), meta["value"]).otherwise(firsts))


def guarded_payload(payload: Column, cur: Column, mirror: str, bucket: str) -> Column:
    """``payload`` without the datasheet and image entries that must not be sent; ``cur`` is the product's :func:`current_meta`."""

    def sent(e: Column) -> Column:
        ds = ~P.datasheet_blocked(e["value"], F.try_element_at(cur, e["key"]), mirror, bucket)
        return F.when(e["key"].isin("datasheet", "datasheet_url"), ds).when(e["key"] == "image_url", ~P.image_blocked(e["value"], mirror)).otherwise(F.lit(True))

    return payload.withField("meta_data", F.filter(payload["meta_data"], sent))


def payload_changes(payload: Column, p_sku: Column, p_desc: Column, p_meta: Column, cur: Column, p_categories: Column) -> Column:
    """Array of the ``(field, old, new)`` changes that ``payload`` makes to its product.

    ``cur`` is :func:`current_meta` of ``p_meta``, computed once per row.
    """
    categories = payload["categories"]
    # The current value is looked up once per entry.
    beside = F.transform(payload["meta_data"], lambda e: F.struct(e["key"].alias("field"), F.try_element_at(cur, e["key"]).alias("old"), e["value"].alias("new")))
    # Equal texts need no normalising. Without a current value, null in the catalog or absent from it, any text is a change.
    changed = F.filter(
        beside,
        lambda e: F.when(e["old"].isNull(), F.when(F.map_contains_key(cur, e["field"]), normalize_text(e["new"]) != "").otherwise(nonempty(e["new"]).isNotNull()))
        .when(e["old"] == e["new"], F.lit(False))
        .otherwise(normalize_text(e["old"]) != normalize_text(e["new"])),
    )
    meta_diffs = F.transform(changed, lambda e: F.struct(F.concat(F.lit("meta_data."), e["field"]).alias("field"), e["old"].alias("old"), e["new"].alias("new")))
    meta_missing = F.when(p_meta.isNull(), F.array(F.struct(F.lit("meta_data").alias("field"), F.lit(None).cast("string").alias("old"), F.lit(None).cast("string").alias("new"))))
    sku = F.when(normalize_text(payload["sku"]) != normalize_text(p_sku), F.struct(F.lit("sku").alias("field"), p_sku.alias("old"), payload["sku"].alias("new")))
    desc = F.when(
        normalize_text(payload["description"]) != normalize_text(p_desc), F.struct(F.lit("description").alias("field"), p_desc.alias("old"), payload["description"].alias("new"))
    )
    old_ids = F.sort_array(F.array_distinct(_ids_array(p_categories)))
    new_ids = F.sort_array(F.array_distinct(categories))
    cat = F.when(
        categories.isNotNull() & (old_ids != new_ids),
        F.struct(F.lit("categories").alias("field"), F.array_join(old_ids, ",").alias("old"), F.array_join(new_ids, ",").alias("new")),
    )
    return F.concat(F.array_compact(F.array(sku, desc, cat)), F.coalesce(meta_missing, meta_diffs))


def full_frame(inp: SyncInputs, keep_existing: bool = False, mirror: str = DEFAULT_MIRROR_MARKER, bucket: str = DEFAULT_BUCKET_MARKER) -> tuple[DataFrame, DataFrame]:
    """One row per feed row with its full-mode outcome, payload and changes; and the grown store tree."""
    m = matched_frame(inp, CARRY)
    # The vendor category reads the columns as read; payloads read them aliased.
    m = m.withColumn("vendor_category", vendor_category(m))
    # Materialised once: the distinct category texts and the payloads both
    # read this frame, so the feed scan and catalog join run a single time.
    # Only rows with a validated product get a payload, and only rows without a
    # product are saved as they were read.
    m = m.withColumn("feed_attrs", F.when(F.col("product_id").isNull(), F.col("attrs"))).withColumn("attrs", F.when(F.col("identity_ok"), F.col("attrs")))
    m = rewrite_keys(cut_lineage(set_key_fields(m)), apply_update_aliases)
    m, grown = with_categories(inp, m, keep_existing)
    m = m.withColumn("_am", P.attr_map("attrs")).withColumn("_cur", current_meta(F.col("p_meta_data")))
    payload = P.full_update_payload(F.col("attrs"), F.col("_am"), F.col("product_id"), F.col("part_number"), F.col("manufacturer"), mirror)
    m = m.withColumn("_payload", payload.withField("categories", F.col("categories")))
    m = m.withColumn("payload", guarded_payload(F.col("_payload"), F.col("_cur"), mirror, bucket)).drop("_payload", "_am")
    diffs = payload_changes(F.col("payload"), F.col("p_sku"), F.col("p_description"), F.col("p_meta_data"), F.col("_cur"), F.col("p_categories"))
    m = computed_once(m.withColumn("changes", diffs).drop("_cur"), "changes")
    reason = (
        F.when((F.col("part_number").isNull()) | (F.col("part_number") == ""), F.lit("no_part_number"))
        .when(F.col("product_id").isNull(), F.lit("missing"))
        .when(~F.col("identity_ok"), F.lit("mismatch"))
        .when(F.size("changes") > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    m = m.withColumn("reason", reason)
    status = F.when(F.col("reason") == "no_part_number", "failed").when(F.col("reason") == "changed", "updated").otherwise("skipped")
    m = m.withColumn("status", status).withColumn("note", note(F.col("reason"), FULL))
    return m, grown


def field_diff(frame: DataFrame) -> DataFrame:
    """Changed fields of every matched, validated row: ``(field, old, new)`` in long form."""
    ok = frame.where(F.col("identity_ok"))
    return ok.select("file_key", "row_index", "product_id", F.inline("changes")).select(
        "file_key", "row_index", "product_id", "field", "old", "new"
    )


def run_full_sync(inp: SyncInputs, folder: str, keep_existing: bool = False) -> DataFrame:
    """Materialise the full sync; write outcomes, update payloads, missing rows and the grown tree."""
    spark = inp.tables.spark
    frame, grown = full_frame(inp, keep_existing)
    kept = [F.when(F.col("reason") == "changed", F.col("payload")).alias("payload"), F.col("feed_attrs").alias("attrs")]
    frame = checkpoint_frame(frame.select(*OUTCOME_COLUMNS, "note", "manufacturer", "category", *kept), spark, path_join(folder, "rows"))
    write_snapshot(frame.select(*OUTCOME_COLUMNS, "note"), path_join(folder, "outcomes"))
    updates = frame.where(F.col("reason") == "changed").select("file_key", "row_index", "payload")
    write_snapshot(updates, path_join(folder, "updates"))
    write_snapshot(grown, path_join(folder, "store_categories"))
    unmatched = missing_rows(inp, frame)
    write_missing(unmatched, path_join(folder, "missing"))
    return spark.read.parquet(path_join(folder, "updates"))


def _url_guards_sql() -> str:
    from ..functions.text import sql_update_key
    from ..sources.feed import READY_FEED_CELLS_SQL
    from .sync import SYNC_ROWS_SQL

    # A row's datasheet and image after the update aliases: the last column landing on the field.
    def field(name: str, sources: tuple[str, ...]) -> str:
        keys = ", ".join(f"'{k}'" for k in sources)
        return f"arg_max(val, first_pos) FILTER (WHERE {sql_update_key('key')} IN ({keys})) AS {name}"

    return f"""
WITH ok AS (SELECT file_key, row_index, product_id FROM ({SYNC_ROWS_SQL}) WHERE product_id IS NOT NULL AND reason <> 'mismatch'),
c AS (
    SELECT file_key, row_index, {field('new_ds', ('datasheet', 'datasheet_url'))}, {field('new_img', ('image_url', 'image_attachment_url'))}
    FROM ({READY_FEED_CELLS_SQL}) GROUP BY file_key, row_index
), p AS (
    SELECT id, list_filter(meta_data, lambda e: e.key = 'datasheet')[1].value AS old_ds FROM catalog_products
)
SELECT ok.file_key, ok.row_index,
       coalesce(c.new_ds IS NOT NULL AND (contains(lower(c.new_ds), '{DEFAULT_MIRROR_MARKER}')
           OR coalesce(contains(lower(p.old_ds), '{DEFAULT_BUCKET_MARKER}') AND p.old_ds IS DISTINCT FROM c.new_ds, false)), false) AS datasheet_blocked,
       coalesce(c.new_img IS NOT NULL AND contains(c.new_img, '{DEFAULT_MIRROR_MARKER}.test'), false) AS image_blocked
FROM ok LEFT JOIN c ON c.file_key = ok.file_key AND c.row_index = ok.row_index LEFT JOIN p ON p.id = ok.product_id
"""


# Reference SQL (DuckDB, tables as views by name) used by the tests.
URL_GUARDS_SQL = _url_guards_sql()


def _assign_categories_sql() -> str:
    from ..operators.categories import ENSURE_CATEGORIES_SQL, RESOLVE_CATEGORY_TAXONOMY_SQL
    from .sync import SYNC_ROWS_SQL

    return f"""
WITH ok AS (SELECT file_key, row_index, vendor_category FROM ({SYNC_ROWS_SQL}) WHERE product_id IS NOT NULL AND reason <> 'mismatch'),
res AS ({RESOLVE_CATEGORY_TAXONOMY_SQL}),
ids AS ({ENSURE_CATEGORIES_SQL})
SELECT ok.file_key, ok.row_index, list_filter([ids.main_id, ids.sub_id, ids.sub2_id], lambda x: x IS NOT NULL) AS categories
FROM ok JOIN res ON res.raw = ok.vendor_category
LEFT JOIN ids ON ids.main = res.main AND ids.sub = res.sub AND ids.sub2 = res.sub2
"""


ASSIGN_CATEGORIES_SQL = _assign_categories_sql()
