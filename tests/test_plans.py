"""End-to-end plans whose output is judged by their purpose and laws."""

from __future__ import annotations

import json
import os
import tempfile
from dataclasses import replace

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stockwright import jobs
from stockwright.functions.text import meta_value
from stockwright.operators import categories as C
from stockwright.operators.merge import apply_quantity_updates
from stockwright.plans import delivery as D
from stockwright.plans import history as HI
from stockwright.plans import sync as S
from stockwright.sources.tables import TABLE_NAMES, Tables

from .conftest import rows_of_spark, tables_dir


def test_ensure_categories_rerun_creates_nothing(spark, tables):
    t = Tables(spark, tables)
    cands, n = C.read_taxonomy_candidates(t)
    texts = jobs._vendor_texts(jobs.FD.load_feed(t).rows)
    paths = C.resolve_category_taxonomy(texts, cands, n)
    tree = t["store_categories"]
    ids, grown = C.ensure_categories(paths, tree, t.bound("store_categories"))
    ids, grown = ids.collect(), grown.collect()
    assert len(grown) >= tree.count()
    assert len({r["id"] for r in grown}) == len(grown)
    grown_df = spark.createDataFrame(grown, tree.schema)
    ids2, grown2 = C.ensure_categories(paths, grown_df, len(grown))
    assert grown2.count() == len(grown)
    assert sorted(map(tuple, ids), key=str) == sorted(map(tuple, ids2.collect()), key=str)
    for r in ids:
        if r["sub2_id"] is not None:
            assert r["sub_id"] is not None and r["main_id"] is not None


def test_insert_products_gives_new_ids_and_refuses_taken_skus(spark, tables):
    df = jobs.insert_products(spark, tables)
    catalog = spark.read.parquet(f"{tables}/catalog_products.parquet")
    top = catalog.agg(F.max("id")).first()[0]
    rows = df.collect()
    assert rows and all(r["id"] > top for r in rows)
    assert len({r["id"] for r in rows}) == len(rows)
    taken = {r["sku"] for r in catalog.select("sku").collect() if r["sku"]}
    assert not any(r["sku"] in taken for r in rows)
    assert len({r["sku"] for r in rows}) == len(rows)


def test_create_missing_gives_one_result_per_missing_row(spark, tables):
    res = jobs.create_missing(spark, tables)
    miss = jobs.missing_rows(spark, tables)
    assert res.count() == miss.count()
    assert set(r["status"] for r in res.collect()) <= {"created", "rejected"}


def test_deliver_requests_retries_then_records_failures(spark):
    # Made-up request bodies for the test.
    reqs = spark.createDataFrame(
        [("r1", "bulk_update", json.dumps({"update": [{"id": 1}, {"id": 2}]})), ("r2", "bulk_update", "{}"), ("r3", "create", "{}")],
        "request_id string, kind string, body string",
    )

    def send(kind, body):
        doc = json.loads(body)
        if kind == "create":
            raise RuntimeError("refused")
        if not doc:
            raise RuntimeError("empty body")
        return {"acknowledged": len(doc["update"])}

    got = {r["request_id"]: r for r in D.deliver_requests(reqs, send, backoff_s=0.0).collect()}
    assert (got["r1"]["ok"], got["r1"]["attempts"], got["r1"]["acknowledged"]) == (True, 1, 2)
    assert (got["r2"]["ok"], got["r2"]["attempts"], got["r2"]["error"]) == (False, 5, "empty body")
    assert (got["r3"]["ok"], got["r3"]["attempts"]) == (False, 1)


def test_full_sync_keeps_the_quantity_sync_identity_rules(spark, tables):
    full = {(r["file_key"], r["row_index"]): r for r in jobs.sync_full(spark, tables).collect()}
    qty = {(r["file_key"], r["row_index"]): r for r in jobs.sync_quantities(spark, tables).collect()}
    assert full.keys() == qty.keys()
    for k, q in qty.items():
        f = full[k]
        if q["reason"] in ("no_part_number", "missing", "mismatch"):
            assert f["reason"] == q["reason"]
        else:
            assert f["reason"] in ("changed", "unchanged")
            assert (f["payload"] is not None) == (f["reason"] == "changed")


def test_resync_after_applying_updates_changes_only_products_several_rows_match(spark):
    src = tables_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="stockwright-apply-")
    for t in TABLE_NAMES:
        if t != "catalog_products":
            pq.write_table(pq.read_table(f"{src}/{t}.parquet"), f"{root}/{t}.parquet")
    inp = jobs._inputs(spark, src)
    q = S.quantity_frame(inp)
    changed = q.where(F.col("reason") == "changed")
    # Products several validated rows match can change again: their other rows hold other quantities.
    matched = q.where(F.col("product_id").isNotNull() & F.col("identity_ok"))
    contested = {r["product_id"] for r in matched.groupBy("product_id").count().where("count > 1").collect()}
    nxt = apply_quantity_updates(inp.products, changed)
    nxt.write.parquet(os.path.join(root, "catalog_products.parquet"))
    again = jobs.sync_quantities(spark, root).where(F.col("reason") == "changed").collect()
    assert {r["product_id"] for r in again} <= contested
    # The snapshot holds the winning quantity of each updated product.
    assert nxt.select(meta_value("meta_data", "quantity").alias("q")).where(F.col("q").isNull()).count() <= inp.products.where(
        meta_value("meta_data", "quantity").isNull()
    ).count()


def test_apply_full_updates_upserts_meta_and_replaces_fields(spark):
    from stockwright.operators.merge import apply_full_updates

    products = spark.createDataFrame(
        [
            (1, "n1", "s1", "d1", "sd1", [(10,)], [(1, "quantity", "5"), (2, "series", "A"), (3, "quantity", "6")], None),
            (2, "n2", "s2", "d2", "sd2", [(11,)], None, None),
            (3, "n3", "s3", "d3", "sd3", [], [(4, "series", "B")], None),
        ],
        "id long, name string, sku string, description string, short_description string, categories array<struct<id:long>>,"
        " meta_data array<struct<id:long,key:string,value:string>>, date_modified timestamp",
    )
    pay = "struct<id:long,part_number:string,sku:string,description:string,meta_data:array<struct<key:string,value:string>>,categories:array<long>>"
    changed = spark.createDataFrame(
        [
            ("f", 1, 1, (1, "P1", "S1-new", None, [("quantity", "9"), ("voltage", "5V")], [20, 21])),
            ("f", 0, 1, (1, "P1", "older", "old", [("quantity", "1")], None)),
            ("g", 3, 2, (2, "P2", None, "D2-new", [("series", "C")], None)),
        ],
        f"file_key string, row_index long, product_id long, payload {pay}",
    )
    got = {r["id"]: r for r in apply_full_updates(products, changed).collect()}
    one = got[1]
    assert (one["sku"], one["description"], [c["id"] for c in one["categories"]]) == ("S1-new", "d1", [20, 21])
    assert [(m["key"], m["value"]) for m in one["meta_data"]] == [("quantity", "9"), ("series", "A"), ("quantity", "9"), ("voltage", "5V")]
    two = got[2]
    assert (two["sku"], two["description"], [c["id"] for c in two["categories"]]) == ("s2", "D2-new", [11])
    assert [(m["key"], m["value"]) for m in two["meta_data"]] == [("series", "C")]
    three = got[3]
    assert (three["sku"], [(m["key"], m["value"]) for m in three["meta_data"]], three["date_modified"]) == ("s3", [("series", "B")], None)


def test_resumed_sync_gives_its_outcomes_without_reading_the_feed_again(spark, tables):
    out = jobs.resume_sync(spark, tables)
    assert not [f for f in out.inputFiles() if "feed_records" in f]


def test_resumed_sync_takes_odd_logs(spark, tables, tmp_path):
    # Made up for the test: every event comes twice, and some name rows that no feed has.
    for name in os.listdir(tables):
        if name != "row_status_log.parquet":
            os.symlink(os.path.join(tables, name), tmp_path / name)
    log = spark.read.parquet(f"{tables}/row_status_log.parquet")
    unknown = log.limit(3).withColumn("row_index", F.lit(-5).cast("long"))
    log.unionByName(log).unionByName(unknown).write.parquet(str(tmp_path / "row_status_log.parquet"))
    assert rows_of_spark(jobs.resume_sync(spark, str(tmp_path))) == rows_of_spark(jobs.resume_sync(spark, tables))


def test_master_list_takes_each_field_from_its_newest_row_and_sends_the_file_once(spark, tables):
    inp = S.sync_inputs(Tables(spark, tables), statuses=HI.OFFERED)
    files = spark.sql("SELECT * FROM VALUES ('z.csv', TIMESTAMP'2024-01-01'), ('a.csv', TIMESTAMP'2024-01-02') AS t(file_key, uploaded_at)")
    old, new = [("volts", "9"), ("watts", "1"), ("amps", "3")], [("volts", None), ("watts", "")]
    # Made up for the test: the newest row comes twice, one manufacturer is missing and one part number is blank.
    found = [("z.csv", 7, "P1", None, None, old), ("a.csv", 1, " p1 ", None, None, new), ("a.csv", 1, " p1 ", None, None, new), ("a.csv", 0, "p1", None, None, old), ("a.csv", 2, " ", None, "x", old)]
    rows = spark.createDataFrame(found, "file_key string, row_index bigint, part_number string, category string, manufacturer string, attrs array<struct<key:string,value:string>>")
    out = HI.master_list(replace(inp, tables=inp.tables.replaced(feed_manifest=files), feed=replace(inp.feed, rows=rows)))
    want = {("p1", None, "volts", None, "a.csv", 1): 1, ("p1", None, "watts", "", "a.csv", 1): 1, ("p1", None, "amps", "3", "a.csv", 0): 1}
    assert rows_of_spark(out) == want
    by_field = [line for line in out._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [part_key" in line]
    assert [line.count("file_key#") for line in by_field] == [1]
