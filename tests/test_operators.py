"""Operators on small rows built here, odd ones included."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from stockwright.functions import text as T
from stockwright.operators import categories as C
from stockwright.operators import harmonize as H
from stockwright.operators import manufacturers as M
from stockwright.operators.fuzzy import best_label
from stockwright.operators.ids import global_rank, rank_within
from stockwright.sources import feed as FD

from .conftest import rows_of_spark


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "raw,want",
    [
        ("<b> 3.3 V &deg; </b>", "3.3 V °"),
        (None, ""),
        ("<br/>", "<br/>"),
        ("A &amp;&nbsp;B\t\n C", "A & B C"),
        ("Dual ¬Æ Relay", "Dual ® Relay"),
    ],
)
def test_normalize_text(spark, raw, want):
    assert one(spark, T.normalize_text("v"), raw) == want


@pytest.mark.parametrize(
    "raw,file_slug,store_slug",
    [("LED Emitters (IR/UV)", "led-emitters-ir-uv", "led-emitters-ir-uv"), ("A - B", "a-b", "a---b"), ("***", "unknown", "")],
)
def test_slugs(spark, raw, file_slug, store_slug):
    assert one(spark, T.file_slug("v"), raw) == file_slug
    assert one(spark, T.store_slug("v"), raw) == store_slug


@pytest.mark.parametrize(
    "raw,ingest,update,create",
    [
        ("Package / Case", "package_/_case", "package__case", "package_/_case"),
        ("Datasheet URL*", "datasheet_url*", "datasheet_url", "datasheet_url"),
        ("﻿Part  Number ", "part_number", "part_number", "part_number"),
        ("Lead-Time (Weeks)", "lead-time_(weeks)", "leadtime_weeks", "lead_time_weeks"),
    ],
)
def test_header_dialects(spark, raw, ingest, update, create):
    assert one(spark, T.ingest_key("v"), raw) == ingest
    assert one(spark, T.update_key("v"), raw) == update
    assert one(spark, T.create_key("v"), raw) == create


def test_manufacturer_key_law(spark):
    spellings = ["Brinsolkes Optics, Inc.", "brinsolkes  optics inc", " BRINSOLKES OPTICS INC. ", "Brinsolkes.Optics,Inc"]
    keys = {one(spark, T.manufacturer_key("v"), s) for s in spellings[:3]}
    assert keys == {"brinsolkes optics inc"}
    # Dots and commas are deleted, not turned into spaces.
    assert one(spark, T.manufacturer_key("v"), spellings[3]) == "brinsolkesopticsinc"


def test_field_labels(spark):
    assert one(spark, T.field_label_update("v"), "moisture_sensitivity_level") == "Moisture Sensitivity Level"
    assert one(spark, T.field_label_update("v"), "rf-type") == "Rf Type"
    assert one(spark, T.field_label_create("v"), "rf-type") == "Rf-Type"
    assert one(spark, T.clean_file_key("v"), "uploads/a/b.CSV") == "uploads_a_b"


def test_category_path(spark):
    df = spark.createDataFrame([(" Sensors > > Temperature >Probes> Extra ",), ("  >  ",)], "raw string")
    got = {r["raw"]: r for r in C.category_path(df).collect()}
    a = got[" Sensors > > Temperature >Probes> Extra "]
    assert (a["main"], a["sub"], a["sub2"], a["matched_on"], a["formatted"]) == ("Sensors", "Temperature", "Probes", "sub2", "Sensors > Temperature > Probes")
    b = got["  >  "]
    assert b["main"] is None and b["score"] is None and b["formatted"] is None


def _feed(spark, records, manifest):
    rec = spark.createDataFrame(records, "file_key string, record_no long, cells array<string>")
    man = spark.createDataFrame(
        manifest,
        "file_key string, status string, header_row int, mapping struct<part_number:string,category:string,manufacturer:string>",
    )
    headers = FD.header_records(rec, man, 10, FD.max_header_row(man))
    layouts = FD.file_layouts(headers, man, 10)
    return FD.feed_rows(rec, layouts, 10)


def test_feed_rows_with_preamble_bom_short_blank_and_repeated_columns(spark):
    # Invented feed: a preamble line, a BOM header, a repeated column, short and blank records.
    records = [
        ("f.csv", 0, ["Export", "x", "y"]),
        ("f.csv", 1, ["﻿Mfr Part #", "Qty", "Qty ", "Maker"]),
        ("f.csv", 2, ["P1", "5", "6", "Acme"]),
        ("f.csv", 3, ["P2", "7"]),
        ("f.csv", 4, ["", " ", " "]),
        ("f.csv", 5, ["P3", "", "", "Acme", "extra"]),
    ]
    manifest = [("f.csv", "ready", 2, ("Mfr Part #", None, "maker"))]
    rows = {r["row_index"]: r for r in _feed(spark, records, manifest).collect()}
    assert sorted(rows) == [0, 1, 3]
    r0 = rows[0]
    assert r0["part_number"] == "P1" and r0["manufacturer"] == "Acme" and r0["category"] is None
    assert [(a["key"], a["value"]) for a in r0["attrs"]] == [("mfr_part_#", "P1"), ("qty", "6"), ("maker", "Acme")]
    # A short record keeps the columns it has; the repeated key reads its last present cell.
    assert [(a["key"], a["value"]) for a in rows[1]["attrs"]] == [("mfr_part_#", "P2"), ("qty", "7")]
    assert rows[1]["manufacturer"] is None
    assert [(a["key"], a["value"]) for a in rows[3]["attrs"]] == [("mfr_part_#", "P3"), ("qty", ""), ("maker", "Acme")]


def test_feed_without_mapping_uses_field_names_and_skips_other_files(spark):
    records = [("g.csv", 0, ["Part Number", "Category"]), ("g.csv", 1, ["A1", "Relays > Power"]), ("h.csv", 0, ["Part Number"]), ("h.csv", 1, ["B1"])]
    manifest = [("g.csv", "ready", 1, None), ("h.csv", "completed", 1, None)]
    rows = _feed(spark, records, manifest.copy())
    rows = rows.join(spark.createDataFrame([("g.csv",)], "file_key string"), "file_key")
    got = rows.collect()
    assert [(r["part_number"], r["category"]) for r in got] == [("A1", "Relays > Power")]


def test_update_aliases_merge_later_column_wins(spark):
    df = spark.createDataFrame(
        [("f", 0, [("stock_quantity", "5"), ("quantity_available", ""), ("eccn", "EAR99")])],
        "file_key string, row_index long, attrs array<struct<key:string,value:string>>",
    )
    out = H.apply_update_aliases(df).first()["attrs"]
    assert [(a["key"], a["value"]) for a in out] == [("quantity", ""), ("export_control_class_number", "EAR99")]


def test_manufacturer_tiers(spark):
    names = spark.createDataFrame([(1, "Acme Corp", "static"), (2, "Brinsolkes Optics", "static"), (3, "acme corp.", "learned")], "ord long, name string, source string")
    aliases = spark.createDataFrame([("B.O.", "Brinsolkes Optics")], "alias string, canonical string")
    dic = M.maker_dictionary(names, aliases, 3, 1)
    raws = spark.createDataFrame([("ACME  corp",), ("b.o.",), ("  Nova Parts ",), ("   ",)], "raw string")
    got = {r["raw"]: r for r in M.resolve_spellings(raws, dic).collect()}
    assert (got["ACME  corp"]["canonical"], got["ACME  corp"]["matched_on"]) == ("Acme Corp", "exact")
    assert (got["b.o."]["canonical"], got["b.o."]["matched_on"]) == ("Brinsolkes Optics", "alias")
    assert (got["  Nova Parts "]["canonical"], got["  Nova Parts "]["is_new"]) == ("Nova Parts", True)
    assert got["   "]["canonical"] is None and got["   "]["is_new"] is False


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_best_label_equals_brute_force(spark):
    probes = ["relay", "relays power", "temperature sensor", "x", "capacitor ceramic", "led emitter ir"]
    labels = ["relays", "power relays", "temperature sensors", "ceramic capacitors", "led emitters", "sensor", "xy"]
    p = spark.createDataFrame([(s, s) for s in probes], "grp string, probe string")
    lab = spark.createDataFrame([(i, s) for i, s in enumerate(labels)], "ord long, label string")
    got = {r["grp"]: (r["label"], round(r["score"], 9)) for r in best_label(p, lab, 0.4, ["grp"], label_order=["ord"]).collect()}
    want = {}
    for s in probes:
        scored = [(1 - _lev(s, lb) / max(len(s), len(lb)), -i, lb) for i, lb in enumerate(labels)]
        score, _, lb = max(scored)
        if score >= 0.4:
            want[s] = (lb, round(score, 9))
    assert got == want


def test_ranks_are_dense_and_grouped(spark):
    rows = [("a", i) for i in range(50)] + [("b", i) for i in range(7)] + [("c", 3), ("c", 3)]
    df = spark.createDataFrame(rows, "g string, k long")
    ranks = sorted(r["rank"] for r in global_rank(df, ["g", "k"]).collect())
    assert ranks == list(range(1, len(rows) + 1))
    seq = rank_within(df, "g", ["k"]).collect()
    by = {}
    for r in seq:
        by.setdefault(r["g"], []).append(r["seq"])
    assert sorted(by["a"]) == list(range(50)) and sorted(by["b"]) == list(range(7)) and sorted(by["c"]) == [0, 1]


MISSING = (
    "file_key string, row_index bigint, part_number string, manufacturer string, category string,"
    " attrs array<struct<key:string,value:string>>, leaf_slug string"
)


def test_new_products_are_ranked_without_their_payloads(spark, monkeypatch):
    from stockwright.operators import merge

    ranked = []
    monkeypatch.setattr(merge, "global_rank", lambda df, cols: ranked.append(df.columns) or global_rank(df, cols))
    catalog = spark.createDataFrame([(7, "old"), (5, None)], "id bigint, sku string")
    rows = [("a", 1, "new", "p1"), ("a", 2, "old", "p2"), ("a", 3, "new", "p3"), ("a", 4, "", "p4"), ("b", 1, "", "p5"), ("b", 1, "", "p5")]
    creates = spark.createDataFrame(rows, "file_key string, row_index bigint, sku string, payload string")
    inserted, rejected = merge.insert_products(catalog, creates)
    assert sorted((r.id, r.payload) for r in inserted.collect()) == [(8, "p1"), (9, "p4"), (10, "p5"), (11, "p5")]
    assert sorted((r.payload, r.reason) for r in rejected.collect()) == [("p2", "sku_taken"), ("p3", "sku_repeated")]
    assert "payload" not in ranked[0]


def test_the_first_save_is_not_compared_with_earlier_ones(spark, tmp_path):
    from stockwright.sources import sinks

    saved = sinks.read_saved_missing(spark, str(tmp_path / "new"))
    joined = saved.join(spark.range(3).selectExpr("string(id) AS clean_file_key"), "clean_file_key", "left_semi")
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()


def test_saved_missing_rows_are_replaced_per_file(spark, tmp_path):
    from stockwright.sources import sinks

    def saved():
        return sorted((r.file_key, r.row_index, r.leaf_slug) for r in sinks.read_saved_missing(spark, store).collect())

    def rows(*found):
        return spark.createDataFrame([(f, i, "p", "m", "c", [], slug) for f, i, slug in found], MISSING)

    store = str(tmp_path / "missing")
    sinks.write_missing(rows(), store)
    assert saved() == []
    sinks.write_missing(rows(("a", 1, "0402"), ("a", 2, "b"), ("z", 1, "b")), store)
    sinks.write_missing(rows(("a", 1, "0402")), store)
    assert saved() == [("a", 1, "0402"), ("z", 1, "b")]
    sinks.forget_missing(spark, store, spark.createDataFrame([("z",)], "file_key string"))
    assert saved() == [("a", 1, "0402")]


def test_mapped_columns_reach_creation_and_empty_sku_keeps_the_part_number(spark):
    from stockwright.operators.harmonize import clean_create_rows

    attrs = [("part", "X-1"), ("mfr", "Acme"), ("sku", "")]
    rows = spark.createDataFrame(
        [("a", 0, "X-1", "Acme", None, attrs)],
        "file_key string, row_index long, part_number string, manufacturer string, category string, attrs array<struct<key:string,value:string>>",
    )
    found = {e.key: e.value for e in clean_create_rows(rows).first().attrs}
    assert (found["part_number"], found["manufacturer"]) == ("X-1", "Acme")


def test_repeated_meta_keys_take_the_last_value(spark):
    from pyspark.sql import functions as F

    from stockwright.operators.merge import upsert_meta_entries

    row = spark.createDataFrame(
        [([(1, "a", "old")], [("a", "x"), ("b", "y"), ("a", "z")])],
        "meta array<struct<id:bigint,key:string,value:string>>, entries array<struct<key:string,value:string>>",
    )
    merged = row.select(upsert_meta_entries(F.col("meta"), F.col("entries")).alias("m")).first().m
    assert [(e.key, e.value) for e in merged] == [("a", "z"), ("b", "y")]


def test_a_file_without_events_has_mark_zero(spark):
    from stockwright.operators.reports import high_water_mark

    log = spark.createDataFrame([("a", 0, 0)], "file_key string, row_index long, batch_start long")
    progress = spark.createDataFrame([("a", 30), ("b", 30)], "file_key string, total long")
    rows = spark.createDataFrame([(f, i, i) for f in "ab" for i in range(30)], "file_key string, row_index long, seq long")
    assert {r.file_key: (r.mark, r.gaps) for r in high_water_mark(log, progress, rows).collect()} == {"a": (20, 19), "b": (0, 0)}


def test_a_column_computed_once_is_not_written_again_into_filters(spark):
    from stockwright.session import computed_once

    rows = spark.createDataFrame([(1, ["a", "b"]), (2, []), (3, None)], "id int, xs array<string>").repartition(2)
    upper = computed_once(rows.withColumn("xs", F.transform("xs", lambda x: F.upper(x))), "xs")
    found = upper.where(F.array_contains("xs", "B") | (F.size("xs") == 0))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("transform(") == 1
    assert sorted((r["id"], r["xs"]) for r in found.collect()) == [(1, ["A", "B"]), (2, [])]
    assert upper.count() == 3


def test_saving_missing_rows_reads_the_feed_once(spark, tables):
    from stockwright.plans import sync as S
    from stockwright.sources.tables import Tables

    inp = S.sync_inputs(Tables(spark, tables))
    missing = S.missing_rows(inp, S.quantity_frame(inp))
    assert "feed_records" not in str(missing.inputFiles()) and missing.count() > 0


def test_a_table_of_one_file_is_spread_however_many_splits_it_has(spark, tmp_path):
    from stockwright.session import spread

    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "one")
    spark.range(100_000).coalesce(1).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        table = spark.read.parquet(path)
        # One row group, so one split holds all rows.
        assert table.rdd.getNumPartitions() >= cores
        assert table.groupBy(F.spark_partition_id()).count().count() == 1
        assert "Exchange" in spread(table, "id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_category_texts_are_read_without_building_whole_rows(spark, tables):
    from stockwright import jobs

    plan = jobs.vendor_category(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "transform(" not in plan.split("Join")[0]


def test_keys_and_texts_that_need_no_cleaning_stay_as_full_cleaning_leaves_them(spark):
    keys = ["part_number", "a__b", "_a_", "package_/_case", "datasheet_url*", "lead-time_(weeks)", "size_/_dimension", "part_#", "µ_x", "", "__", "a^b", "x[1]"]
    rows = spark.createDataFrame([(k,) for k in keys], "k string")
    found = rows.select(T.create_key_from_ingest("k"), T.create_key("k"), T.update_key_from_ingest("k"), T.update_key("k")).collect()
    assert all(r[0] == r[1] and r[2] == r[3] for r in found)
    texts = ["Surface Mount", " a", "a ", "a  b", "a&amp;b", "<b>a</b>", "a\n", "", "3.3 V °", "a\u00a0b"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert all(r[0] == r[1] for r in rows.select(T.normalize_text("t"), T._normalize_marked_text(F.col("t"))).collect())


def test_payload_entries_keep_their_order_and_drop_those_that_do_not_hold(spark):
    from stockwright.operators import payloads as P

    rows = spark.createDataFrame([("x", ""), ("", "y"), (None, "z")], "a string, b string")
    found = rows.select(P.entries((F.col("a") != "", P.entry("a", F.col("a"))), (F.col("b") != "", P.entry("b", F.col("b")))).alias("e")).collect()
    assert [[tuple(e) for e in r.e] for r in found] == [[("a", "x")], [("b", "y")], [("b", "z")]]


def test_create_requests_are_sent_by_more_tasks_when_there_are_more_of_them(spark, monkeypatch):
    from stockwright.plans import delivery as D

    monkeypatch.setattr(D, "REQUESTS_PER_TASK", 10)
    # Made-up request bodies for the test.
    rows = [("f", i, f"r{i}", "create", '{"name": "n", "request_no": %d}' % i) for i in range(45)]
    requests = spark.createDataFrame(rows, "file_key string, row_index long, request_id string, kind string, body string")
    receipts = D.deliver_creates(requests, D.new_product(100))
    assert "hashpartitioning(request_id" in (plan := receipts._jdf.queryExecution().executedPlan().toString()) and ", 5), REPARTITION_BY_NUM" in plan
    assert sorted(r.product_id for r in receipts.collect()) == list(range(100, 145))


def test_missing_rows_are_not_shuffled_by_their_category(spark, tables):
    from stockwright.plans import sync as S
    from stockwright.sources.tables import Tables

    inp = S.sync_inputs(Tables(spark, tables))
    plan = S.missing_rows(inp, S.quantity_frame(inp))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_changes_of_a_payload_against_its_product(spark):
    from stockwright.plans import full as FU

    kv, meta = "array<struct<key:string,value:string>>", "array<struct<id:bigint,key:string,value:string>>"
    new = [("same", "a b"), ("spaced", "a b"), ("changed", "y"), ("absent", "n"), ("absent_empty", ""), ("null_before", " ")]
    old = [(1, "same", "a b"), (2, "spaced", " a  b"), (3, "changed", "x"), (4, "null_before", None), (5, "changed", "later")]
    row = spark.createDataFrame(
        [(("s", "d", new, [2, 1]), "s", "d", old, [(1,), (2,)])],
        f"payload struct<sku:string,description:string,meta_data:{kv},categories:array<bigint>>, sku string, description string, meta {meta}, cats array<struct<id:bigint>>",
    ).withColumn("cur", FU.current_meta(F.col("meta")))
    changes = FU.payload_changes(*(F.col(c) for c in ("payload", "sku", "description", "meta", "cur", "cats")))
    assert [tuple(c) for c in row.select(changes.alias("c")).first().c] == [("meta_data.changed", "x", "y"), ("meta_data.absent", None, "n")]


def test_assigning_categories_reads_the_feed_once(spark, tables):
    from stockwright.plans import full as FU
    from stockwright.plans import sync as S
    from stockwright.sources.tables import Tables

    found = FU.assign_categories(S.sync_inputs(Tables(spark, tables)))
    assert "feed_records" not in str(found.inputFiles()) and found.count() > 0


def test_keys_are_rewritten_once_per_distinct_list(spark):
    from stockwright.operators.harmonize import clean_create_rows, rewrite_keys

    lists = (["Part-No", "part_no", "part no"], ["qty"], ["qty", None], [], None)
    rows = spark.createDataFrame(
        [(i, f"P{i}", None, "Acme", keys and [(k, f" {k}{i} ") for k in keys if k]) for i in range(20) for keys in lists],
        "row_index int, part_number string, category string, manufacturer string, attrs array<struct<key:string,value:string>>",
    )
    seen = []

    def reversed_keys(r):
        seen.append(r.count())
        return r.withColumn("attrs", F.reverse("attrs"))

    assert rows_of_spark(rewrite_keys(rows, reversed_keys)) == rows_of_spark(rows.withColumn("attrs", F.reverse("attrs")))
    assert seen == [3]
    assert rows_of_spark(clean_create_rows(rows, materialised=True)) == rows_of_spark(clean_create_rows(rows))


def test_meta_entries_are_matched_without_searching_them_for_each_other(spark):
    from stockwright.operators.merge import upsert_meta_entries

    # An entry per search of all entries would take minutes here.
    n = 60_000
    row = spark.range(1).select(
        F.expr("array(named_struct('id', 7L, 'key', 'k5', 'value', 'old'))").alias("meta"),
        F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.struct(F.concat(F.lit("k"), i).alias("key"), i.cast("string").alias("value"))).alias("entries"),
    )
    start = time.monotonic()
    merged = row.repartition(1).select(upsert_meta_entries(F.col("meta"), F.col("entries")).alias("m")).first().m
    assert time.monotonic() - start < 60
    assert (merged[0].id, merged[0].value, merged[1].key, merged[-1].key, len(merged)) == (7, "5", "k1", f"k{n}", n)
