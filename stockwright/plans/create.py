"""New catalog products from saved missing rows.

Rows are cleaned in the create dialect, manufacturers resolved (new names are
learned), categories resolved by cascade (store, taxonomy, literal path) and
created where missing, and create payloads built. Ids of new products come
from a distributed rank above the catalog's greatest id; SKUs already taken
are rejected rather than overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import nonempty
from ..operators import payloads as P
from ..operators.categories import (
    category_ancestors,
    category_path,
    ensure_categories,
    read_taxonomy_candidates,
    resolve_category,
    resolve_category_store,
    resolve_category_taxonomy,
)
from ..operators.harmonize import clean_create_rows
from ..operators.manufacturers import learn_manufacturers, resolve_column
from ..operators.merge import insert_products
from ..session import bounded_broadcast, count_bound, cut_lineage
from .sync import SyncInputs


@dataclass
class CreatePlan:
    creates: DataFrame
    inserted: DataFrame
    rejected: DataFrame
    tree: DataFrame
    makers: DataFrame


def resolved_categories(inp: SyncInputs, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cascade result per distinct text plus its id chain, and the grown store tree."""
    t = inp.tables
    tree, n = t["store_categories"], t.bound("store_categories")
    cands, cn = read_taxonomy_candidates(t)
    store = resolve_category_store(texts, tree, n, ancestors=category_ancestors(tree, n))
    res = resolve_category(texts, store, resolve_category_taxonomy(texts, cands, cn), category_path(texts))
    paths = res.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("main", "sub", "sub2")])
    ids, grown = ensure_categories(paths, tree, n)
    keyed = res.select("raw", "tier", *[F.coalesce(F.col(c), F.lit("")).alias(f"k_{c}") for c in ("main", "sub", "sub2")], "main", "sub", "sub2")
    chain = F.array_compact(F.array("main_id", "sub_id", "sub2_id"))
    out = keyed.join(ids, (F.col("k_main") == ids["main"]) & (F.col("k_sub") == ids["sub"]) & (F.col("k_sub2") == ids["sub2"]), "left")
    out = out.select("raw", "tier", keyed["main"], keyed["sub"], keyed["sub2"], chain.alias("category_ids"))
    return out, grown


def plan_creates(inp: SyncInputs, missing: DataFrame) -> CreatePlan:
    """Create payloads, inserted products, rejects, grown tree and grown maker list for ``missing`` rows."""
    rows = clean_create_rows(missing.select("file_key", "row_index", "part_number", "manufacturer", "category", "attrs"), materialised=True)
    attrs, amap = F.col("attrs"), F.col("_am")
    rows = rows.withColumn("_am", P.attr_map(attrs))
    rows = rows.withColumn("_mfr_raw", F.coalesce(P.get(amap, "manufacturer"), F.lit("")))
    rows = rows.withColumn("_cat_raw", F.coalesce(P.get(amap, "category"), F.lit("")))
    r = resolve_column(rows, "_mfr_raw", inp.makers, prefix="m_")
    r = cut_lineage(r.withColumn("canonical_manufacturer", F.coalesce(F.col("m_canonical"), F.col("_mfr_raw"))))
    texts = cut_lineage(r.select(F.col("_cat_raw").alias("raw")).where(nonempty(F.col("raw")).isNotNull()).distinct())
    cats, grown = resolved_categories(inp, texts)
    cats = cut_lineage(cats)
    r = r.join(bounded_broadcast(cats, count_bound(cats)), r["_cat_raw"] == cats["raw"], "left").drop("raw")
    r = r.withColumn("_payload", P.create_payload(attrs, amap, F.col("canonical_manufacturer"), F.col("category_ids")))
    payload = F.col("_payload")
    r = r.withColumn("payload", payload.withField("meta_data", P.proposed_category_meta(payload["meta_data"], F.col("main"), F.col("sub"), F.col("sub2"))))
    creates = r.select(
        "file_key",
        "row_index",
        F.coalesce(P.get(amap, "part_number"), F.lit("")).alias("part_number"),
        "canonical_manufacturer",
        F.col("tier").alias("category_tier"),
        F.col("payload.sku").alias("sku"),
        "payload",
    )
    creates = cut_lineage(creates)
    inserted, rejected = insert_products(inp.products, creates)
    learned_rows = missing.select("file_key", "row_index", F.col("manufacturer"))
    makers = learn_manufacturers(learned_rows, inp.tables["maker_names"], inp.makers)
    return CreatePlan(creates, inserted, rejected, grown, makers)


def create_results(plan: CreatePlan) -> DataFrame:
    """One row per missing row: created with its new id, or rejected with the reason."""
    ok = plan.inserted.select(
        "file_key", "row_index", "part_number", "sku", F.col("payload.name").alias("name"), F.col("id").alias("product_id"),
        F.lit("created").alias("status"), F.lit(None).cast("string").alias("reason"), "canonical_manufacturer", "category_tier",
        F.transform("payload.categories", lambda c: c["id"]).alias("category_ids"),
    )
    bad = plan.rejected.select(
        "file_key", "row_index", "part_number", "sku", F.col("payload.name").alias("name"), F.lit(None).cast("long").alias("product_id"),
        F.lit("rejected").alias("status"), "reason", "canonical_manufacturer", "category_tier",
        F.transform("payload.categories", lambda c: c["id"]).alias("category_ids"),
    )
    return ok.unionByName(bad)


def catalog_rows(inserted: DataFrame) -> DataFrame:
    """Inserted products in the catalog's own shape, ready to append to a snapshot."""
    p = F.col("payload")
    return inserted.select(
        F.col("id"),
        p["name"].alias("name"),
        p["sku"].alias("sku"),
        p["description"].alias("description"),
        p["short_description"].alias("short_description"),
        p["categories"].alias("categories"),
        F.transform(p["meta_data"], lambda e: F.struct(F.lit(None).cast("bigint").alias("id"), e["key"].alias("key"), e["value"].alias("value"))).alias("meta_data"),
        F.current_timestamp().alias("date_modified"),
    )
