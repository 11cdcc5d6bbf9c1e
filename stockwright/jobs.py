"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler calls. Every job reads the tables
under ``root`` (see ``sources.tables``), builds its plan from the operators
and returns the resulting DataFrame; jobs whose work includes writing state
(snapshots, outboxes, saved missing rows) write it under a fresh run folder
in the shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import text as T
from .functions.dictionaries import DEFAULT_BATCH_SIZE, DEFAULT_BUCKET_MARKER, DEFAULT_MIRROR_MARKER
from .operators import categories as C
from .operators import harmonize as H
from .operators import manufacturers as M
from .operators import matching as X
from .operators import merge as G
from .operators import reports as R
from .plans import sync as S
from .session import computed_once, cut_lineage, new_run_dir, path_join
from .sources import catalog as K
from .sources import feed as FD
from .sources import sinks
from .sources.tables import Tables

# ------------------------------------------------------------------ helpers


def _inputs(spark: SparkSession, root: str, fuzzy: bool = False) -> S.SyncInputs:
    return S.sync_inputs(Tables(spark, root), fuzzy)


def _makers(t: Tables, fuzzy: bool = False) -> M.MakerDictionary:
    return M.maker_dictionary(t["maker_names"], t["maker_aliases"], t.bound("maker_names"), t.bound("maker_aliases"), fuzzy)


def _spellings(inp: S.SyncInputs) -> DataFrame:
    feed = inp.feed.rows.select(F.col("manufacturer").alias("raw"))
    cat = K.read_catalog(inp.products).select(F.col("manufacturer").alias("raw"))
    return feed.unionByName(cat).distinct()


def _vendor_texts(rows: DataFrame) -> DataFrame:
    v = rows.select(C.vendor_category(rows).alias("raw"))
    if not set(FD.CATEGORY_COLUMNS) <= set(rows.columns):
        v = computed_once(rows, "attrs").select(C.vendor_category(rows).alias("raw"))
    return cut_lineage(v.where(T.nonempty(F.col("raw")).isNotNull()).distinct())


def _category_rows(t: Tables) -> DataFrame:
    return FD.load_feed(t, columns=FD.CATEGORY_COLUMNS).rows


def _tree(t: Tables) -> tuple[DataFrame, int]:
    return t["store_categories"], t.bound("store_categories")


# ------------------------------------------------------------ feed sources


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every ready feed file as rows of cleaned attrs plus the three key fields; files without a header record are written out as failed."""
    feed = FD.load_feed(Tables(spark, root))
    sinks.write_snapshot(feed.failures, path_join(new_run_dir(spark, "read_feed"), "failures"))
    return feed.rows


def ready_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest files ready for processing with their column mapping."""
    return FD.ready_files(Tables(spark, root)["feed_manifest"])


def discover_headers(spark: SparkSession, root: str) -> DataFrame:
    """Raw header cells, in order, of every registered file that has records."""
    t = Tables(spark, root)
    m = t["feed_manifest"]
    h = FD.header_records(t["feed_records"], m, t.manifest_bound, FD.max_header_row(m))
    return FD.discover_headers(h)


def feed_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Data rows per ready file, the total used for progress."""
    return FD.feed_row_counts(FD.read_feed(spark, root))


def latest_folder_files(spark: SparkSession, root: str, name_filter: str | None = None) -> DataFrame:
    """CSV keys of the latest upload folder of the bucket listing."""
    return FD.latest_folder_files(Tables(spark, root)["feed_records"], name_filter)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog products with their identity keys."""
    return K.read_catalog(Tables(spark, root)["catalog_products"])


def read_category_tree(spark: SparkSession, root: str) -> DataFrame:
    """Store categories with a normalised matching label."""
    return K.read_category_tree(Tables(spark, root)["store_categories"])


def read_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Category taxonomy rows, raw and normalised, without blank rows."""
    return K.read_taxonomy(Tables(spark, root)["taxonomy_rows"])


# ------------------------------------------------------------ harmonising


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct feed header in the ingest, update and create dialects."""
    return H.normalize_headers(discover_headers(spark, root))


def apply_column_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Per ready file, the cleaned columns feeding the three key fields."""
    feed = FD.load_feed(Tables(spark, root))
    return H.apply_column_mapping(FD.ready_manifest(feed.manifest), feed.layouts)


def apply_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Feed attrs renamed to canonical update fields."""
    return H.apply_update_aliases(FD.read_feed(spark, root)).select("file_key", "row_index", "attrs")


def clean_create_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows cleaned for product creation."""
    rows = FD.read_feed(spark, root)
    return H.clean_create_rows(rows).select("file_key", "row_index", "part_number", "manufacturer", "category", "attrs")


def reject_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ready rows split into valid rows and rows failing for a missing part number, which are written out whole as rejects."""
    rows = FD.read_feed(spark, root)
    sinks.write_snapshot(rows.where(~X.valid_part()), path_join(new_run_dir(spark, "reject_invalid_rows"), "rejects"))
    return H.reject_invalid_rows(rows)


def vendor_category(spark: SparkSession, root: str) -> DataFrame:
    """Vendor category text of every ready row."""
    rows = _category_rows(Tables(spark, root))
    return rows.select("file_key", "row_index", C.vendor_category(rows).alias("vendor_category"))


def field_mapping_report(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every feed column of ready files."""
    t = Tables(spark, root)
    f = FD.load_feed(t)
    return H.field_mapping_report(f.headers, H.first_values(t["feed_records"], f.headers, f.manifest_rows))


def assign_batches(spark: SparkSession, root: str, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Each ready file's rows split into batches in file order."""
    return R.assign_batches(FD.read_feed(spark, root), size)


def header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Registered manifest headers checked against each file's header record."""
    t = Tables(spark, root)
    m = t["feed_manifest"]
    h = FD.header_records(t["feed_records"], m, t.manifest_bound, FD.max_header_row(m))
    return H.header_drift(m, h)


# ------------------------------------------------------------ manufacturers


def manufacturer_key(spark: SparkSession, root: str) -> DataFrame:
    """Comparison key of every manufacturer spelling in feeds, catalog and dictionaries."""
    inp = _inputs(spark, root)
    t = inp.tables
    raws = _spellings(inp).where(F.col("raw").isNotNull()).unionByName(t["maker_names"].select(F.col("name").alias("raw")))
    raws = raws.unionByName(t["maker_aliases"].select(F.col("alias").alias("raw")))
    raws = raws.unionByName(t["maker_aliases"].select(F.col("canonical").alias("raw")))
    return M.manufacturer_key_report(raws.where(F.col("raw").isNotNull()))


def canonical_manufacturers(spark: SparkSession, root: str) -> DataFrame:
    """The canonical manufacturer list, first spelling per key."""
    return M.canonical_manufacturers(Tables(spark, root)["maker_names"])


def resolve_manufacturer(spark: SparkSession, root: str, fuzzy: bool = False) -> DataFrame:
    """Resolution of each feed and catalog manufacturer spelling."""
    inp = _inputs(spark, root, fuzzy)
    return M.resolve_spellings(_spellings(inp), inp.makers)


def fuzzy_match(spark: SparkSession, root: str) -> DataFrame:
    """Closest canonical manufacturer for spellings no alias or exact key resolves."""
    inp = _inputs(spark, root)
    r = M.resolve_column(_spellings(inp).where(F.col("raw").isNotNull()), "raw", inp.makers)
    probes = r.where(F.col("matched_on") == "new").select(T.manufacturer_key("raw").alias("probe")).distinct()
    return M.fuzzy_manufacturers(probes, inp.makers)


def learn_manufacturers(spark: SparkSession, root: str) -> DataFrame:
    """The maker list grown by names first seen in feeds, written as a new snapshot."""
    inp = _inputs(spark, root)
    grown = M.learn_manufacturers(inp.feed.rows, inp.tables["maker_names"], inp.makers)
    folder = path_join(new_run_dir(spark, "learn_manufacturers"), "maker_names")
    sinks.write_snapshot(grown, folder)
    return spark.read.parquet(folder)


def manufacturer_report(spark: SparkSession, root: str) -> DataFrame:
    """How feed manufacturer spellings resolve and how many rows and files each covers."""
    inp = _inputs(spark, root)
    rows = inp.feed.rows
    counts = rows.groupBy(F.col("manufacturer").alias("raw")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("file_key").alias("n_files")
    )
    res = M.resolve_column(counts, "raw", inp.makers)
    return res.select("raw", "canonical", "matched_on", "n_rows", "n_files")


# ------------------------------------------------------------ matching


def match_products(spark: SparkSession, root: str) -> DataFrame:
    """Each valid feed row's catalog product (lowest id on equal keys), or null."""
    m = S.matched_frame(_inputs(spark, root))
    return m.where(X.valid_part()).select("file_key", "row_index", "product_id")


def validate_identity(spark: SparkSession, root: str) -> DataFrame:
    """Matched rows with the exact part number and manufacturer check."""
    m = S.matched_frame(_inputs(spark, root))
    return m.where(F.col("product_id").isNotNull()).select("file_key", "row_index", "product_id", "identity_ok")


def catalog_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Catalog products sharing a part number and canonical manufacturer."""
    t = Tables(spark, root)
    return X.catalog_duplicates(X.product_keys(t["catalog_products"], _makers(t)))


def quantity_diff(spark: SparkSession, root: str) -> DataFrame:
    """Matched, validated rows whose quantity differs from the catalog's."""
    q = S.quantity_frame(_inputs(spark, root))
    return q.where(F.col("reason") == "changed").select(
        "file_key", "row_index", F.col("product_id").alias("id"), "manufacturer", "quantity", "old_quantity"
    )


def quantity_payload(spark: SparkSession, root: str) -> DataFrame:
    """Minimal quantity update of every matched row."""
    return S.quantity_payload(S.quantity_frame(_inputs(spark, root)))


def missing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows with no catalog product, tagged with their category's leaf slug."""
    inp = _inputs(spark, root)
    return S.missing_rows(inp, S.quantity_frame(inp)).drop("attrs")


def conflicting_updates(spark: SparkSession, root: str) -> DataFrame:
    """Products several changed rows would update, and the winning row."""
    q = S.quantity_frame(_inputs(spark, root))
    return R.conflicting_updates(q.where(F.col("reason") == "changed"))


def outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sync outcomes counted per file, status and reason."""
    return R.outcome_summary(S.quantity_frame(_inputs(spark, root)))


# ------------------------------------------------------------ sync jobs


def sync_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Quantity sync of all ready rows: outcomes, updates, saved missing rows and the next manifest."""
    inp = _inputs(spark, root)
    folder = new_run_dir(spark, "sync_quantities")
    run = S.run_quantity_sync(inp, folder)
    totals = FD.feed_row_counts(run.frame.select("file_key", "row_index"))
    log = run.outcomes.select(
        "file_key", "row_index", "status", F.lit(1).alias("attempt"), F.current_timestamp().alias("recorded_at"), F.lit(0).cast("long").alias("event_id")
    )
    completion = R.file_completion(R.file_progress(log, totals))
    nxt = G.merge_manifest(inp.tables["feed_manifest"], inp.tables["feed_records"], completion, inp.feed.manifest_rows)
    sinks.write_snapshot(nxt, path_join(folder, "manifest"))
    return run.outcomes.select(*S.OUTCOME_COLUMNS)


def apply_updates(spark: SparkSession, root: str) -> DataFrame:
    """Catalog snapshot after applying a sync's quantity updates (greatest row wins)."""
    inp = _inputs(spark, root)
    q = S.quantity_frame(inp)
    nxt = G.apply_quantity_updates(inp.products, q.where(F.col("reason") == "changed"))
    folder = path_join(new_run_dir(spark, "apply_updates"), "catalog_products")
    sinks.write_snapshot(nxt, folder)
    snap = spark.read.parquet(folder)
    return snap.select("id", T.meta_value("meta_data", "quantity").alias("quantity"))


def bulk_update_requests(spark: SparkSession, root: str, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """One bulk request body per input batch holding a quantity change, written to an outbox once."""
    from .plans import delivery as D

    inp = _inputs(spark, root)
    q = S.quantity_frame(inp)
    req = D.bulk_update_requests(q, size)
    folder = path_join(new_run_dir(spark, "bulk_update_requests"), "outbox")
    sinks.write_snapshot(req, folder)
    return spark.read.parquet(folder)


def write_missing(spark: SparkSession, root: str) -> DataFrame:
    """Missing rows saved by file and leaf slug (twice, to show the save is replaced), read back."""
    inp = _inputs(spark, root)
    miss = S.missing_rows(inp, S.quantity_frame(inp))
    store = path_join(new_run_dir(spark, "write_missing"), "missing")
    sinks.write_missing(miss, store)
    sinks.write_missing(miss, store)
    return sinks.read_saved_missing(spark, store).select("file_key", "row_index", "part_number", "clean_file_key", "leaf_slug")


def read_missing(spark: SparkSession, root: str, slug: str | None = None, clean_key: str | None = None) -> DataFrame:
    """One saved group of missing rows; by default the largest group."""
    inp = _inputs(spark, root)
    miss = S.missing_rows(inp, S.quantity_frame(inp))
    store = path_join(new_run_dir(spark, "read_missing"), "missing")
    sinks.write_missing(miss, store)
    saved = sinks.read_saved_missing(spark, store)
    if slug is None or clean_key is None:
        top = saved.groupBy("clean_file_key", "leaf_slug").count().orderBy(F.desc("count"), "clean_file_key", "leaf_slug").first()
        if top is None:
            return saved.limit(0).select("file_key", "row_index", "part_number")
        clean_key, slug = top["clean_file_key"], top["leaf_slug"]
    return sinks.read_missing(spark, store, slug, clean_key).select("file_key", "row_index", "part_number")


# ------------------------------------------------------------ categories


def normalize_category_name(spark: SparkSession, root: str) -> DataFrame:
    """Taxonomy cells and store names in the taxonomy and store dialects."""
    t = Tables(spark, root)
    tax = t["taxonomy_rows"]
    raws = tax.select(F.col("main_category").alias("raw")).unionByName(tax.select(F.col("sub_category").alias("raw")))
    raws = raws.unionByName(tax.select(F.col("sub2_category").alias("raw")))
    raws = raws.unionByName(t["store_categories"].select(F.col("name").alias("raw")))
    raws = raws.where(F.col("raw").isNotNull()).distinct()
    return raws.select("raw", T.category_name_taxonomy("raw").alias("taxonomy"), T.category_name_store("raw").alias("store"))


def taxonomy_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Up to three labelled match candidates per taxonomy row."""
    c, _ = C.read_taxonomy_candidates(Tables(spark, root))
    return c.select("ord", "level", "label", "main", "sub", "sub2")


def resolve_category_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Vendor category texts fuzzy-matched to the taxonomy."""
    t = Tables(spark, root)
    cands, n = C.read_taxonomy_candidates(t)
    return C.resolve_category_taxonomy(_vendor_texts(_category_rows(t)), cands, n)


def category_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Top three levels of each store category's path."""
    tree, n = _tree(Tables(spark, root))
    return C.category_ancestors(tree, n)


def resolve_category_store(spark: SparkSession, root: str) -> DataFrame:
    """Vendor category texts fuzzy-matched to store categories."""
    t = Tables(spark, root)
    tree, n = _tree(t)
    return C.resolve_category_store(_vendor_texts(_category_rows(t)), tree, n)


def category_path(spark: SparkSession, root: str) -> DataFrame:
    """Literal parse and format of vendor category texts."""
    rows = _category_rows(Tables(spark, root))
    v = rows.select(C.vendor_category(rows).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return C.category_path(v)


def resolve_category(spark: SparkSession, root: str) -> DataFrame:
    """Vendor categories resolved by cascade: store, taxonomy, literal."""
    t = Tables(spark, root)
    texts = _vendor_texts(_category_rows(t))
    tree, n = _tree(t)
    cands, cn = C.read_taxonomy_candidates(t)
    return C.resolve_category(texts, C.resolve_category_store(texts, tree, n), C.resolve_category_taxonomy(texts, cands, cn), C.category_path(texts))


def leaf_slug(spark: SparkSession, root: str) -> DataFrame:
    """File slug grouping each distinct category field."""
    inp = _inputs(spark, root)
    texts = inp.feed.rows.select(F.col("category").alias("raw")).distinct()
    return S.category_slugs(inp, texts)


def ensure_categories(spark: SparkSession, root: str) -> DataFrame:
    """Store category ids of each resolved taxonomy path, creating missing ones; the grown tree is written."""
    t = Tables(spark, root)
    cands, cn = C.read_taxonomy_candidates(t)
    paths = C.resolve_category_taxonomy(_vendor_texts(_category_rows(t)), cands, cn)
    tree, n = _tree(t)
    ids, grown = C.ensure_categories(paths, tree, n)
    folder = new_run_dir(spark, "ensure_categories")
    sinks.write_snapshot(grown, path_join(folder, "store_categories"))
    sinks.write_snapshot(ids, path_join(folder, "paths"))
    return spark.read.parquet(path_join(folder, "paths"))


def assign_categories(spark: SparkSession, root: str, keep_existing: bool = False) -> DataFrame:
    """Category id list each validated row's update carries."""
    from .plans import full as FU

    inp = S.sync_inputs(Tables(spark, root), columns=FD.CATEGORY_COLUMNS)
    return FU.assign_categories(inp, keep_existing=keep_existing).select("file_key", "row_index", "categories")


# ------------------------------------------------------------ reports


def _log(t: Tables) -> DataFrame:
    return t["row_status_log"]


def file_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per-file progress from the row status log and the feed totals."""
    t = Tables(spark, root)
    return R.file_progress(_log(t), FD.feed_row_counts(FD.load_feed(t).rows))


def file_completion(spark: SparkSession, root: str) -> DataFrame:
    """Which files are done and whether the run is."""
    return R.file_completion(file_progress(spark, root))


def status_lists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct outcome notes per file and status in first-seen order."""
    return R.status_lists(_log(Tables(spark, root)))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Row each file has advanced to, capped at its size, and unlogged rows below it."""
    t = Tables(spark, root)
    rows = FD.load_feed(t).rows
    prog = R.file_progress(_log(t), FD.feed_row_counts(rows))
    return R.high_water_mark(_log(t), prog, R.row_sequence(rows.select("file_key", "row_index")))


def manifest_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Manifest files counted by status."""
    return R.manifest_status_counts(Tables(spark, root)["feed_manifest"])


def missing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Missing rows per file with their distinct slugs."""
    return R.missing_summary(missing_rows(spark, root))


def log_tail(spark: SparkSession, root: str, log_name: str = "info", env: str | None = None, n: int = 50) -> DataFrame:
    """The last lines of a worker log with the total count."""
    return R.log_tail(Tables(spark, root)["app_log_lines"], log_name, env, n)


def pending_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ready rows still to process."""
    t = Tables(spark, root)
    rows = FD.load_feed(t).rows
    comp = R.file_completion(R.file_progress(_log(t), FD.feed_row_counts(rows)))
    return R.pending_rows(rows, comp, _log(t), t.manifest_bound + t.manifest_bound)


def merge_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Next manifest: unseen files pending, done ready files completed; written as a new snapshot."""
    t = Tables(spark, root)
    comp = file_completion(spark, root)
    nxt = G.merge_manifest(t["feed_manifest"], t["feed_records"], comp, t.manifest_bound)
    folder = path_join(new_run_dir(spark, "merge_manifest"), "feed_manifest")
    sinks.write_snapshot(nxt, folder)
    return spark.read.parquet(folder).select(*G.MANIFEST_COLUMNS)


def reset_files(spark: SparkSession, root: str) -> DataFrame:
    """Files stuck in processing set ready again; their logged outcomes and saved missing rows dropped.

    The saved missing rows are those of every file that has been worked on.
    """
    t = Tables(spark, root)
    m = t["feed_manifest"]
    stuck = G.stuck_files(m)
    folder = new_run_dir(spark, "reset_files")
    sinks.write_snapshot(G.set_status(m, stuck, "ready", t.manifest_bound), path_join(folder, "feed_manifest"))
    worked_on = m.where(F.col("status").isin("ready", "processing")).withColumn("status", F.lit("ready"))
    inp = S.sync_inputs(t, manifest=worked_on)
    store = path_join(folder, "missing")
    sinks.write_missing(S.missing_rows(inp, S.quantity_frame(inp)), store)
    sinks.forget_missing(spark, store, stuck)
    log = G.drop_files(_log(t), stuck, t.manifest_bound)
    sinks.write_snapshot(log, path_join(folder, "row_status_log"))
    return spark.read.parquet(path_join(folder, "row_status_log")).select("event_id", "file_key", "row_index", "status")


# ------------------------------------------------------------ repair lists


def exclude_failed_ids(spark: SparkSession, root: str) -> DataFrame:
    """Repair-list records whose id is not in the failed list."""
    t = Tables(spark, root)
    return G.exclude_failed_ids(t["datasheet_fixes"], t["failed_updates"])


def datasheet_repair(spark: SparkSession, root: str) -> DataFrame:
    """Datasheet URLs of repair-list products, exported as CSV with a header line."""
    urls = G.datasheet_urls(exclude_failed_ids(spark, root))
    folder = path_join(new_run_dir(spark, "datasheet_repair"), "datasheet_urls")
    sinks.write_csv_export(urls, folder)
    back = spark.read.option("header", True).options(**sinks.CSV_OPTIONS).schema("Part_Id bigint, Part_Number string, Datasheet_URL string").csv(folder)
    return back


# ------------------------------------------------------------ scalar views


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Catalog texts as compared: markup stripped, entities decoded, white space squeezed."""
    p = Tables(spark, root)["catalog_products"]
    raws = p.select(F.col("name").alias("raw")).unionByName(p.select(F.col("description").alias("raw")))
    raws = raws.unionByName(p.select(F.col("short_description").alias("raw"))).distinct()
    return raws.select("raw", T.normalize_text("raw").alias("normalized"))


def slugify(spark: SparkSession, root: str) -> DataFrame:
    """File and store slugs of vendor category texts and store names."""
    t = Tables(spark, root)
    rows = _category_rows(t)
    v = rows.select(C.vendor_category(rows).alias("raw"))
    raws = v.unionByName(t["store_categories"].select(F.col("name").alias("raw"))).where(F.col("raw").isNotNull()).distinct()
    return raws.select("raw", T.file_slug("raw").alias("file_slug"), T.store_slug("raw").alias("store_slug"))


def field_label(spark: SparkSession, root: str) -> DataFrame:
    """Display labels of cleaned column keys."""
    t = Tables(spark, root)
    h = FD.load_feed(t).headers
    keys = h.select(F.explode("header").alias("h")).select(T.update_key("h").alias("key")).distinct()
    return keys.select("key", T.field_label_update("key").alias("update_label"), T.field_label_create("key").alias("create_label"))


def clean_file_key(spark: SparkSession, root: str) -> DataFrame:
    """Folder-safe names of feed file keys."""
    keys = Tables(spark, root)["feed_records"].select("file_key").distinct()
    return keys.select("file_key", T.clean_file_key("file_key").alias("clean_file_key"))


def meta_value(spark: SparkSession, root: str, key: str = "quantity", default: str = "0", any_case: bool = False) -> DataFrame:
    """One meta field of every product with a default."""
    p = Tables(spark, root)["catalog_products"]
    return p.select("id", T.meta_value("meta_data", key, default, any_case).alias("value"))


def url_guards(spark: SparkSession, root: str, mirror: str = DEFAULT_MIRROR_MARKER, bucket: str = DEFAULT_BUCKET_MARKER) -> DataFrame:
    """Datasheet and image changes that must not be sent."""
    from .plans import full as FU

    inp = _inputs(spark, root)
    return FU.url_guards(inp, S.matched_frame(inp), mirror, bucket)


def tracked_projection(spark: SparkSession, root: str) -> DataFrame:
    """Each product reduced to its tracked fields, in long form."""
    from .operators import payloads as P

    return P.tracked_projection(Tables(spark, root)["catalog_products"])


# ------------------------------------------------------------ full sync and payloads


def _full(spark: SparkSession, root: str):
    from .plans import full as FU

    inp = _inputs(spark, root)
    frame, grown = FU.full_frame(inp)
    return inp, frame, grown


def sync_full(spark: SparkSession, root: str) -> DataFrame:
    """Full sync of all ready rows: outcomes, full update payloads, missing rows and the grown tree."""
    from .plans import full as FU

    inp = _inputs(spark, root)
    folder = new_run_dir(spark, "sync_full")
    FU.run_full_sync(inp, folder)
    out = spark.read.parquet(path_join(folder, "outcomes"))
    upd = spark.read.parquet(path_join(folder, "updates"))
    return out.join(upd, ["file_key", "row_index"], "left").select(*S.OUTCOME_COLUMNS, F.to_json("payload").alias("payload"))


def apply_full_updates(spark: SparkSession, root: str) -> DataFrame:
    """Catalog snapshot after applying a full sync's update payloads, with the grown category tree beside it."""
    from .plans import full as FU

    inp = _inputs(spark, root)
    folder = new_run_dir(spark, "apply_full_updates")
    updates = FU.run_full_sync(inp, path_join(folder, "sync"))
    nxt = G.apply_full_updates(inp.products, updates.select("file_key", "row_index", F.col("payload.id").alias("product_id"), "payload"))
    sinks.write_snapshot(nxt, path_join(folder, "catalog_products"))
    snap = spark.read.parquet(path_join(folder, "catalog_products"))
    return snap.select("id", "sku", "description", F.transform("categories", lambda c: c["id"]).alias("categories"), "meta_data")


def field_diff(spark: SparkSession, root: str) -> DataFrame:
    """Changed fields of each validated match under the full update rules."""
    from .plans import full as FU

    _, frame, _ = _full(spark, root)
    return FU.field_diff(frame)


def update_meta(spark: SparkSession, root: str) -> DataFrame:
    """Ordered meta entries of a full update for every ready row."""
    from .operators import payloads as P

    rows = H.apply_update_aliases(H.set_key_fields(FD.read_feed(spark, root))).withColumn("_am", P.attr_map("attrs"))
    return rows.select("file_key", "row_index", P.update_meta(F.col("_am")).alias("meta_data"))


def additional_info(spark: SparkSession, root: str) -> DataFrame:
    """Additional-information block of every ready row in the update and create dialects."""
    from .operators import payloads as P

    rows = FD.read_feed(spark, root)
    upd = H.apply_update_aliases(rows).withColumn("_am", P.attr_map("attrs"))
    upd = upd.select("file_key", "row_index", P.additional_info_update(F.col("attrs"), F.col("_am")).alias("update_info"))
    crt = H.clean_create_rows(rows).select("file_key", "row_index", P.additional_info_create(F.col("attrs")).alias("create_info"))
    return upd.join(crt, ["file_key", "row_index"])


def full_update_payload(spark: SparkSession, root: str) -> DataFrame:
    """Full update payload of every validated match (guarded entries removed)."""
    _, frame, _ = _full(spark, root)
    ok = frame.where(F.col("identity_ok"))
    p = F.col("payload")
    return ok.select(
        "file_key", "row_index", p["id"].alias("id"), p["part_number"].alias("part_number"), p["sku"].alias("sku"),
        p["description"].alias("description"), p["meta_data"].alias("meta_data"), p["categories"].alias("categories"),
    )


def _missing(inp: S.SyncInputs) -> DataFrame:
    return S.missing_rows(inp, S.quantity_frame(inp))


def create_meta(spark: SparkSession, root: str) -> DataFrame:
    """Ordered create meta entries of every ready row."""
    from .operators import payloads as P

    inp = _inputs(spark, root)
    rows = H.clean_create_rows(inp.feed.rows).withColumn("_am", P.attr_map("attrs"))
    r = M.resolve_column(rows.withColumn("_m", F.coalesce(P.get(F.col("_am"), "manufacturer"), F.lit(""))), "_m", inp.makers, prefix="m_")
    pn = F.coalesce(P.get(F.col("_am"), "part_number"), F.lit(""))
    mfr = F.coalesce(F.col("m_canonical"), F.col("_m"))
    return r.select("file_key", "row_index", P.create_meta(F.col("attrs"), F.col("_am"), pn, mfr).alias("meta_data"))


def create_payload(spark: SparkSession, root: str) -> DataFrame:
    """Create request of each missing row."""
    from .plans import create as CR

    inp = _inputs(spark, root)
    plan = CR.plan_creates(inp, _missing(inp))
    p = F.col("payload")
    return plan.creates.select(
        "file_key", "row_index", p["name"].alias("name"), p["sku"].alias("sku"), p["description"].alias("description"),
        p["short_description"].alias("short_description"), F.transform(p["categories"], lambda c: c["id"]).alias("categories"), p["meta_data"].alias("meta_data"),
    )


def proposed_category_meta(spark: SparkSession, root: str) -> DataFrame:
    """Proposed category entries appended to each create payload whose category resolved."""
    from .plans import create as CR

    inp = _inputs(spark, root)
    plan = CR.plan_creates(inp, _missing(inp))
    prop = F.filter(F.col("payload.meta_data"), lambda e: e["key"].startswith("proposed_category_"))
    return plan.creates.select("file_key", "row_index", "category_tier", prop.alias("proposed"))


def insert_products(spark: SparkSession, root: str) -> DataFrame:
    """New products from missing rows appended to the catalog; taken SKUs rejected."""
    from .plans import create as CR

    inp = _inputs(spark, root)
    plan = CR.plan_creates(inp, _missing(inp))
    folder = new_run_dir(spark, "insert_products")
    grown = inp.products.unionByName(CR.catalog_rows(plan.inserted))
    sinks.write_snapshot(grown, path_join(folder, "catalog_products"))
    sinks.write_snapshot(plan.rejected.drop("payload"), path_join(folder, "rejects"))
    snap = spark.read.parquet(path_join(folder, "catalog_products"))
    base = inp.products.select("id")
    return snap.join(base, "id", "left_anti").select("id", "name", "sku", F.transform("categories", lambda c: c["id"]).alias("categories"))


def create_missing(spark: SparkSession, root: str) -> DataFrame:
    """Missing rows turned into new products, categories created and manufacturers learned."""
    from .plans import create as CR

    inp = _inputs(spark, root)
    plan = CR.plan_creates(inp, _missing(inp))
    folder = new_run_dir(spark, "create_missing")
    sinks.write_snapshot(CR.create_results(plan), path_join(folder, "results"))
    sinks.write_snapshot(inp.products.unionByName(CR.catalog_rows(plan.inserted)), path_join(folder, "catalog_products"))
    sinks.write_snapshot(plan.tree, path_join(folder, "store_categories"))
    sinks.write_snapshot(plan.makers, path_join(folder, "maker_names"))
    return spark.read.parquet(path_join(folder, "results"))


def deliver_requests(spark: SparkSession, root: str) -> DataFrame:
    """Bulk quantity requests of the catalog sent with retries; one receipt per request.

    The catalog's own quantities are sent back in id order, batches of 20, as
    a dry run through the acknowledging sender; real callers pass their own
    ``send`` to ``plans.delivery.deliver_requests``.
    """
    from .plans import delivery as D

    p = Tables(spark, root)["catalog_products"]
    q = p.select(
        F.lit("catalog").alias("file_key"), F.col("id").alias("row_index"), F.col("id").alias("product_id"),
        T.meta_value("meta_data", "quantity", "0").alias("quantity"), F.lit("changed").alias("reason"),
    )
    req = D.bulk_update_requests(q).select(
        D.request_id("file_key", "batch_start").alias("request_id"), F.lit("bulk_update").alias("kind"), "body"
    )
    folder = path_join(new_run_dir(spark, "deliver_requests"), "receipts")
    sinks.write_snapshot(D.deliver_requests(req, backoff_s=0.0), folder)
    return spark.read.parquet(folder)


# ------------------------------------------------------------ streams


def stream_sync(spark: SparkSession, root: str) -> DataFrame:
    """Quantity sync run incrementally as manifest entries turn ready, drained and read back."""
    from .streaming.sync import stream_quantity_sync

    run = new_run_dir(spark, "stream_sync")
    return stream_quantity_sync(spark, root, path_join(run, "state"), path_join(run, "checkpoint"))


def stream_full_sync(spark: SparkSession, root: str) -> DataFrame:
    """Full sync run incrementally as manifest entries turn ready, drained and read back."""
    from .streaming.sync import stream_full_sync as run_full

    run = new_run_dir(spark, "stream_full_sync")
    return run_full(spark, root, path_join(run, "state"), path_join(run, "checkpoint"))


def stream_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per-file outcome counts kept current over the status log stream, drained and read back."""
    from .streaming.progress import stream_progress as run_progress

    run = new_run_dir(spark, "stream_progress")
    return run_progress(spark, root, path_join(run, "state"), path_join(run, "checkpoint"))


def stream_completions(spark: SparkSession, root: str) -> DataFrame:
    """One completion event per file, from the status log stream, drained and read back."""
    from .streaming.progress import stream_completions as run_completions

    t = Tables(spark, root)
    totals = FD.feed_row_counts(FD.load_feed(t).rows)
    run = new_run_dir(spark, "stream_completions")
    return run_completions(spark, root, totals, t.manifest_bound, path_join(run, "state"), path_join(run, "checkpoint"))


# ------------------------------------------------------------ uploads and mappings


def import_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Records of the uploaded CSV files, added to a feed table; files the manifest lacks are registered as pending."""
    from .sources import upload as U

    t = Tables(spark, root)
    folder = new_run_dir(spark, "import_feed_files")
    records = U.import_files(t["raw_feed_files"], path_join(folder, "feed_records"))
    sinks.write_snapshot(G.register_files(t["feed_manifest"], t["raw_feed_files"], records), path_join(folder, "feed_manifest"))
    return records


def apply_mapping_edits(spark: SparkSession, root: str) -> DataFrame:
    """The manifest after all saved and deleted column mappings, written as its next snapshot."""
    t = Tables(spark, root)
    folder = path_join(new_run_dir(spark, "apply_mapping_edits"), "feed_manifest")
    sinks.write_snapshot(G.apply_mapping_edits(t["feed_manifest"], t["mapping_edits"]), folder)
    fields = [F.col(f"mapping.{f}").alias(f"{short}_column") for f, short in (("part_number", "part"), ("category", "category"), ("manufacturer", "manufacturer"))]
    return spark.read.parquet(folder).select("file_key", "status", *fields, "headers")


# ------------------------------------------------------------ deliveries


def failed_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose update the shop refused, as failed outcomes; the status log with them is written as its next snapshot."""
    from .plans import delivery as D

    inp = _inputs(spark, root)
    failed = cut_lineage(D.failed_deliveries(S.quantity_frame(inp), inp.tables["delivery_responses"]))
    folder = path_join(new_run_dir(spark, "failed_deliveries"), "row_status_log")
    sinks.write_snapshot(D.log_outcomes(_log(inp.tables), failed), folder)
    return failed.drop("batch_start")


def deliver_creates(spark: SparkSession, root: str) -> DataFrame:
    """A create request for every missing row, each sent once, after the categories it needs; one receipt per row.

    As a dry run the requests go to ``plans.delivery.new_product``; real
    callers pass their own ``send`` to ``plans.delivery.deliver_creates``.
    """
    from .plans import create as CR
    from .plans import delivery as D

    inp = _inputs(spark, root)
    plan = CR.plan_creates(inp, _missing(inp))
    folder = new_run_dir(spark, "deliver_creates")
    sinks.write_snapshot(plan.tree, path_join(folder, "store_categories"))
    sinks.write_snapshot(D.create_requests(plan.creates), path_join(folder, "outbox"))
    top = inp.products.agg(F.max("id")).first()[0] or 0
    receipts = D.deliver_creates(spark.read.parquet(path_join(folder, "outbox")), D.new_product(top + 1))
    sinks.write_snapshot(receipts, path_join(folder, "receipts"))
    return spark.read.parquet(path_join(folder, "receipts"))


def resume_sync(spark: SparkSession, root: str) -> DataFrame:
    """Quantity sync of only those ready rows that earlier runs left out, beside the logged outcomes of the others.

    Writes the new outcomes, updates and missing rows, and the next snapshots
    of the status log and the manifest.
    """
    from .plans import delivery as D

    inp = _inputs(spark, root)
    t, rows, log = inp.tables, inp.feed.rows, _log(inp.tables)
    # Kept, because all steps but the sync itself only ask which rows there are, and each would read the feed again.
    keys = cut_lineage(rows.select("file_key", "row_index"))
    totals = FD.feed_row_counts(keys)
    # Progress, one row per file, is kept because completion reads it twice.
    progress = cut_lineage(R.file_progress(log, totals))
    pending = cut_lineage(R.pending_rows(keys, R.file_completion(progress), log, 2 * t.manifest_bound))
    left_out = rows.join(pending, ["file_key", "row_index"], "left_semi").select(rows.columns)
    folder = new_run_dir(spark, "resume_sync")
    run = S.run_quantity_sync(replace(inp, feed=replace(inp.feed, rows=left_out)), folder)

    batches = R.assign_batches(keys).select("file_key", "row_index", "batch_start")
    sinks.write_snapshot(D.log_outcomes(log, run.outcomes.join(batches, ["file_key", "row_index"])), path_join(folder, "row_status_log"))
    progress = cut_lineage(R.file_progress(spark.read.parquet(path_join(folder, "row_status_log")), totals))
    sinks.write_snapshot(G.merge_manifest(t["feed_manifest"], t["feed_records"], R.file_completion(progress), t.manifest_bound), path_join(folder, "feed_manifest"))

    last = F.max_by(F.struct("status", "product_id"), F.struct("attempt", "recorded_at", "event_id")).alias("e")
    logged = log.groupBy("file_key", "row_index").agg(last).join(keys, ["file_key", "row_index"], "left_semi")
    new = run.outcomes.select("file_key", "row_index", "status", "product_id", F.lit(True).alias("resumed"))
    return logged.select("file_key", "row_index", "e.*", F.lit(False).alias("resumed")).unionByName(new)


# ------------------------------------------------------------ history


def stock_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product's quantity over time, one row per change, from all feeds uploaded so far."""
    from .plans import history as HI

    return HI.stock_history(S.sync_inputs(Tables(spark, root), statuses=HI.OFFERED))


def master_list(spark: SparkSession, root: str) -> DataFrame:
    """The newest value of every field of every part in the feeds uploaded so far."""
    from .plans import history as HI

    return HI.master_list(S.sync_inputs(Tables(spark, root), statuses=HI.OFFERED))


def missing_parts(spark: SparkSession, root: str) -> DataFrame:
    """The distinct parts that no product matches, for review before they are created."""
    from .plans import history as HI

    inp = _inputs(spark, root)
    return HI.missing_parts(inp, _missing(inp))


def stale_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalog products that no ready feed offers any more."""
    from .plans import history as HI

    return HI.stale_products(_inputs(spark, root))


def resync_after_apply(spark: SparkSession, root: str) -> DataFrame:
    """Rows that still differ from the catalog once all quantity updates are applied: their product had another row win."""
    inp = _inputs(spark, root)
    q = S.quantity_frame(inp)
    folder = path_join(new_run_dir(spark, "resync_after_apply"), "catalog_products")
    sinks.write_snapshot(G.apply_quantity_updates(inp.products, q.where(F.col("reason") == "changed")), folder)
    again = S.quantity_frame(S.sync_inputs(inp.tables.replaced(catalog_products=spark.read.parquet(folder))))
    return again.where(F.col("reason") == "changed").select("file_key", "row_index", "product_id", "quantity", F.col("old_quantity").alias("catalog_quantity"))


def error_report(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the worker's log counted per day and environment, with the stack-trace lines that belong to them."""
    return R.error_report(Tables(spark, root)["app_log_lines"])
