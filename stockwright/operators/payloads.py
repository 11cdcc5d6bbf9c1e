"""Update and create payloads built from harmonised feed rows.

All builders are column expressions over a row's ``attrs`` array (keys
already in the right dialect and aliased), so payloads are computed inside
the scan/join stages with no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dictionaries import (
    CREATE_INFO_EXCLUDED_KEYS,
    CREATE_META,
    DEFAULT_BUCKET_MARKER,
    DEFAULT_MIRROR_MARKER,
    TRACKED_COLUMNS,
    TRACKED_META_KEYS,
    UPDATE_INFO_EXCLUDED_KEYS,
    UPDATE_INFO_EXCLUDED_LABELS,
    UPDATE_META_SOURCES,
)
from ..functions.text import field_label_create, field_label_update, join_path, kv_first, nonempty

KV = "array<struct<key:string,value:string>>"


def attr_map(attrs: Column | str) -> Column:
    """``attrs`` as a key -> value map; keys are unique once aliases are merged."""
    return F.map_from_entries(F.col(attrs) if isinstance(attrs, str) else attrs)


def has(amap: Column, key: str) -> Column:
    """Whether the row has column ``key`` (``amap`` from :func:`attr_map`)."""
    return F.map_contains_key(amap, F.lit(key))


def get(amap: Column, key: str) -> Column:
    """Value of column ``key`` (``amap`` from :func:`attr_map`), null when absent."""
    return F.try_element_at(amap, F.lit(key))


def first_nonempty(amap: Column, keys: list[str], default: str = "") -> Column:
    return F.coalesce(*[nonempty(get(amap, k)) for k in keys], F.lit(default))


def entry(key: str | Column, value: Column) -> Column:
    k = F.lit(key) if isinstance(key, str) else key
    return F.struct(k.alias("key"), value.alias("value"))


def entries(*found: tuple[Column, Column]) -> Column:
    """The entries of ``(condition, entry)`` pairs whose condition holds, in order.

    Joined from arrays of one entry, because Spark compiles that, while it
    interprets everything inside ``filter`` and ``array_compact``.
    """
    return F.concat(*[F.when(held, F.array(e)).otherwise(F.array().cast(KV)) for held, e in found])


# ------------------------------------------------------------------ update


def update_meta(amap: Column, mirror: str = DEFAULT_MIRROR_MARKER) -> Column:
    """Meta entries of a full update: one per present known column in dictionary order, empties kept.

    A present ``datasheet`` adds ``datasheet`` and ``datasheet_url`` unless it
    points at the distributor mirror (any case).
    """
    known = [(has(amap, src), entry(key, F.coalesce(get(amap, src), F.lit("")))) for src, key in UPDATE_META_SOURCES]
    ds = F.coalesce(get(amap, "datasheet"), F.lit(""))
    ok = has(amap, "datasheet") & ~F.lower(ds).contains(mirror.lower())
    return entries(*known, (ok, entry("datasheet", ds)), (ok, entry("datasheet_url", ds)))


def additional_info_update(attrs: Column, amap: Column) -> Column:
    """Leftover columns as ``<strong>Label:</strong> value<br>`` items; a non-empty additional_info wins."""
    skip = [s for s, _ in UPDATE_META_SOURCES] + UPDATE_INFO_EXCLUDED_KEYS
    kept = F.filter(
        attrs,
        lambda e: ~e["key"].isin(skip)
        & (F.coalesce(e["value"], F.lit("")) != "")
        & (e["value"] != "NaN"),
    )
    labelled = F.transform(kept, lambda e: F.struct(field_label_update(e["key"]).alias("label"), e["value"].alias("value")))
    shown = F.filter(labelled, lambda e: ~e["label"].isin(UPDATE_INFO_EXCLUDED_LABELS))
    folded = F.array_join(F.transform(shown, lambda e: F.concat(F.lit("<strong>"), e["label"], F.lit(":</strong> "), e["value"], F.lit("<br>"))), "")
    return F.coalesce(nonempty(get(amap, "additional_info")), folded)


def full_update_payload(attrs: Column, amap: Column, product_id: Column, part_number: Column, manufacturer: Column, mirror: str = DEFAULT_MIRROR_MARKER) -> Column:
    """``struct(id, part_number, sku, description, meta_data)`` of a full update.

    ``sku`` is the row's sku, else ``<part>_<manufacturer>`` with the raw
    manufacturer, or the bare part number when there is none.
    """
    pn = F.coalesce(nonempty(get(amap, "part_number")), part_number)
    mfr = F.coalesce(get(amap, "manufacturer"), manufacturer)
    sku = F.coalesce(nonempty(get(amap, "sku")), F.concat(pn, F.lit("_"), nonempty(mfr)), pn)
    desc = first_nonempty(amap, ["detail_description", "short_description", "part_description"])
    meta = F.concat(update_meta(amap, mirror), F.array(entry("additional_key_information", additional_info_update(attrs, amap))))
    return F.struct(
        product_id.alias("id"), pn.alias("part_number"), sku.alias("sku"), desc.alias("description"), meta.alias("meta_data")
    )


# ------------------------------------------------------------------ create


def additional_info_create(attrs: Column) -> Column:
    """Non-empty leftover fields as ``<strong>Label:</strong> value`` joined by ``<br/>``."""
    kept = F.filter(attrs, lambda e: ~e["key"].isin(CREATE_INFO_EXCLUDED_KEYS) & (F.coalesce(e["value"], F.lit("")) != ""))
    return F.array_join(F.transform(kept, lambda e: F.concat(F.lit("<strong>"), field_label_create(e["key"]), F.lit(":</strong> "), e["value"])), "<br/>")


def create_meta(attrs: Column, amap: Column, part_number: Column, manufacturer: Column) -> Column:
    """The ordered meta entries of a new product with fallbacks; empties drop except part number and manufacturer."""
    out = []
    for key, sources, default in CREATE_META:
        if key == "part_number":
            out.append(F.array(entry(key, F.coalesce(part_number, F.lit("")))))
        elif key == "manufacturer":
            out.append(F.array(entry(key, F.coalesce(manufacturer, F.lit("")))))
        elif key == "additional_key_information":
            # Filtered, so that the block is built once and not for a condition as well.
            out.append(F.filter(F.array(entry(key, additional_info_create(attrs))), lambda e: e["value"] != ""))
        else:
            value = first_nonempty(amap, sources, default)
            out.append(entries((value != "", entry(key, value))))
    return F.concat(*out)


def create_payload(attrs: Column, amap: Column, canonical: Column, category_ids: Column) -> Column:
    """``struct(name, sku, description, short_description, categories, meta_data)`` of a create request."""
    pn = F.coalesce(get(amap, "part_number"), F.lit(""))
    name = F.coalesce(nonempty(get(amap, "part_title")), nonempty(pn), F.lit(""))
    sku = F.coalesce(nonempty(get(amap, "sku")), pn)
    desc = first_nonempty(amap, ["detail_description", "part_description"])
    short = first_nonempty(amap, ["short_description", "part_description"])
    mfr = F.coalesce(canonical, get(amap, "manufacturer"), F.lit(""))
    cats = F.transform(F.coalesce(category_ids, F.array().cast("array<bigint>")), lambda i: F.struct(i.alias("id")))
    return F.struct(
        name.alias("name"), sku.alias("sku"), desc.alias("description"), short.alias("short_description"), cats.alias("categories"), create_meta(attrs, amap, pn, mfr).alias("meta_data")
    )


def proposed_category_meta(meta: Column, main: Column, sub: Column, sub2: Column) -> Column:
    """Meta entries plus the proposed category levels and path when a category resolved."""
    extra = F.array(
        entry("proposed_category_main", F.coalesce(main, F.lit(""))),
        entry("proposed_category_sub", F.coalesce(sub, F.lit(""))),
        entry("proposed_category_sub2", F.coalesce(sub2, F.lit(""))),
        entry("proposed_category_path", F.coalesce(join_path(main, sub, sub2), F.lit(""))),
    )
    return F.concat(meta, F.when(nonempty(main).isNotNull(), extra).otherwise(F.array().cast(KV)))


# ------------------------------------------------------------------ guards


def datasheet_blocked(new_ds: Column, old_ds: Column, mirror: str = DEFAULT_MIRROR_MARKER, bucket: str = DEFAULT_BUCKET_MARKER) -> Column:
    """A datasheet change must not be sent: a mirror link, or replacing a self-hosted datasheet."""
    mirror_hit = F.coalesce(F.lower(new_ds).contains(mirror.lower()), F.lit(False))
    own = F.coalesce(F.lower(old_ds).contains(bucket.lower()) & ~old_ds.eqNullSafe(new_ds), F.lit(False))
    return mirror_hit | own


def image_blocked(new_img: Column, mirror: str = DEFAULT_MIRROR_MARKER) -> Column:
    """An image change must not be sent when it points at the mirror host (case counts)."""
    return F.coalesce(new_img.contains(mirror + ".test"), F.lit(False))


# ------------------------------------------------------------------ catalog views


def tracked_projection(products: DataFrame) -> DataFrame:
    """Each product reduced to name, SKU, description and the tracked meta keys, in long form."""
    entries = [entry(c, F.coalesce(F.col(c), F.lit(""))) for c in TRACKED_COLUMNS]
    entries += [entry(k, F.coalesce(kv_first("meta_data", k)["value"], F.lit(""))) for k in TRACKED_META_KEYS]
    return products.select("id", F.inline(F.array(*entries))).select("id", F.col("key").alias("field"), "value")


# Reference SQL (DuckDB, tables as views by name) used by the tests.
def _tracked_sql() -> str:
    parts = [f"SELECT id, '{c}' AS field, coalesce({c}, '') AS value FROM catalog_products" for c in TRACKED_COLUMNS]
    parts += [
        f"SELECT id, '{k}', coalesce(list_filter(meta_data, lambda e: e.key = '{k}')[1].value, '') FROM catalog_products"
        for k in TRACKED_META_KEYS
    ]
    return "\nUNION ALL ".join(parts)


TRACKED_PROJECTION_SQL = _tracked_sql()


def _field_label_sql() -> str:
    from ..functions.text import sql_update_key

    def cap(c: str) -> str:
        return (
            f"array_to_string(list_transform(regexp_extract_all({c}, '([A-Za-z0-9_]+|[^A-Za-z0-9_]+)'), "
            "lambda t: CASE WHEN regexp_matches(t, '^[A-Za-z0-9_]') THEN upper(t[1]) || t[2:] ELSE t END), '')"
        )

    return f"""
WITH h AS (
    SELECT DISTINCT {sql_update_key('cell')} AS key
    FROM (SELECT unnest(r.cells) AS cell FROM feed_records r JOIN feed_manifest m
          ON r.file_key = m.file_key AND r.record_no = m.header_row - 1 WHERE m.status = 'ready')
)
SELECT key, {cap("translate(key, '_-', '  ')")} AS update_label, {cap("replace(key, '_', ' ')")} AS create_label FROM h
"""


FIELD_LABEL_SQL = _field_label_sql()
