"""Importing uploads, editing mappings and delivering requests, on small rows built here and on the sample tables."""

from __future__ import annotations

import json
import random
from collections import Counter

from pyspark.sql import functions as F

from stockwright import jobs
from stockwright.operators import harmonize as H
from stockwright.operators.ids import carry_forward
from stockwright.operators.merge import apply_mapping_edits
from stockwright.operators.reports import error_report, file_progress
from stockwright.plans import delivery as D
from stockwright.sources import sinks
from stockwright.sources.upload import import_files, parse_files


def parsed(text: str) -> list[list[str]]:
    """A CSV text read letter by letter."""
    text = text.removeprefix("﻿")
    records, cells, cell, at = [], [], "", 0
    quoted = started = False
    while at < len(text):
        c = text[at]
        if quoted:
            if c == '"' and text[at + 1 : at + 2] == '"':
                cell, at = cell + '"', at + 1
            elif c == '"':
                quoted = False
            else:
                cell += c
        elif c == '"' and not started:
            quoted = started = True
        elif c == ",":
            cells, cell, started = [*cells, cell], "", False
        elif c == "\n" or text[at : at + 2] == "\r\n":
            at += c == "\r"
            records.append([*cells, cell])
            cells, cell, started = [], "", False
        else:
            cell, started = cell + c, True
        at += 1
    if text and (quoted or started or cells):
        records.append([*cells, cell])
    return records


def test_csv_texts_are_read_like_letter_by_letter(spark):
    rng = random.Random(4)
    # Made-up texts, most of them deliberately broken.
    texts = ["".join(rng.choices(['"', '""', ",", "\n", "\r\n", "\r", "a", " é", "﻿", '5"'], k=rng.randint(0, 12))) for _ in range(3000)]
    texts += ["", "﻿", "\n", '"', '""', 'a,"cut, off\nhere\r\n', '﻿"q",1\n', '"' + 'x"",\n' * 200_000 + '",z', "y" * 2_000_000 + ",\r\n"]
    rows = parse_files(spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "file_key string, content string").repartition(8)).collect()
    found: dict[int, dict] = {i: {} for i in range(len(texts))}
    for r in rows:
        found[int(r.file_key)][r.record_no] = r.cells
    for i, text in enumerate(texts):
        assert [found[i][k] for k in range(len(found[i]))] == parsed(text), repr(text[:80])


def test_importing_again_adds_nothing(spark, tables, tmp_path):
    files = spark.read.parquet(f"{tables}/raw_feed_files.parquet")
    first = Counter((r.file_key, r.record_no, *r.cells) for r in import_files(files.limit(5), str(tmp_path / "feed")).collect())
    records = [(r.file_key, r.record_no, *r.cells) for r in import_files(files, str(tmp_path / "feed")).collect()]
    assert len(records) == len(set(records)) == import_files(files, str(tmp_path / "feed")).count()
    assert first <= Counter(records)
    assert Counter(k for k, *_ in records) == Counter({f.file_key: len(parsed(f.content)) for f in files.collect()})


def test_replayed_edits_change_nothing(spark, tables):
    manifest, edits = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("feed_manifest", "mapping_edits"))
    once = apply_mapping_edits(manifest, edits)
    twice = apply_mapping_edits(once, edits)
    assert once.columns == manifest.columns
    for a, b in ((once, twice), (twice, once)):
        assert a.drop("updated_at").exceptAll(b.drop("updated_at")).isEmpty()


def test_mapped_fields_replace_the_columns_of_their_names(spark):
    rows = spark.createDataFrame(
        [("mapped", "P1", None, None, [("part_number", "own"), ("manufacturer", "Brand"), ("mpn", "P1")]), ("added", " N/A ", "M", "C", [("qty", "1")])],
        "file_key string, part_number string, manufacturer string, category string, attrs array<struct<key:string,value:string>>",
    )
    keyed = {r.file_key: [tuple(a) for a in r.attrs] for r in H.set_key_fields(rows).collect()}
    assert keyed["mapped"] == [("mpn", "P1"), ("part_number", "P1")]
    assert keyed["added"] == [("qty", "1"), ("part_number", " N/A "), ("category", "C"), ("manufacturer", "M")]
    cleaned = {r.file_key: dict(map(tuple, r.attrs)) for r in H.clean_create_rows(rows).collect()}
    assert cleaned["added"]["part_number"] == "" and "manufacturer" not in cleaned["mapped"]


def test_samples_are_taken_per_position(spark, monkeypatch):
    monkeypatch.setattr(H, "SAMPLE_RECORDS", 1)
    records = spark.createDataFrame(
        [("f", 0, ["Note", "note", "x"]), ("f", 1, ["", "b"]), ("f", 2, [" ", " ", " "]), ("f", 3, ["late", "c", ""])], "file_key string, record_no long, cells array<string>"
    )
    headers = spark.createDataFrame([("f", 0, ["Note", "note", "x"])], "file_key string, header_record_no long, header array<string>")
    report = H.field_mapping_report(headers, H.first_values(records, headers, 1))
    assert {r.position: r["sample"] for r in report.collect()} == {0: "late", 1: "b", 2: None}


def test_empty_cells_and_nulls_survive_the_csv_export(spark, tmp_path):
    rows = [("", None), (None, ""), ('a "b"\n', " ")]
    sinks.write_csv_export(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "out"))
    back = spark.read.option("header", True).options(**sinks.CSV_OPTIONS).schema("a string, b string").csv(str(tmp_path / "out"))
    assert Counter(map(tuple, back.collect())) == Counter(rows)


def test_values_carry_over_ranges(spark):
    rng = random.Random(5)
    values = [rng.choice([None, None, None, str(k)]) for k in range(300)]
    rows = spark.createDataFrame(list(enumerate(values)), "at long, value string").repartition(7)
    last, want = None, []
    for v in values:
        last = v or last
        want.append(last)
    assert [r.value for r in carry_forward(rows, "at", "value").orderBy("at").collect()] == want


def test_traces_belong_to_the_entry_before_them(spark):
    # A made-up log: one entry is followed by more lines than one range of ids holds.
    lines = ["lost", "[2026-02-30 10:00:00] [A] late 12 of 7", *["  at x"] * 200, "", "[2026-02-30 09:00:00] [A] late 3 of 44", "Stack", "[2026-01-01 09:00:00] [] ok"]
    rows = spark.createDataFrame([(k, "error", t) for k, t in enumerate(lines)], "line_id long, log_name string, text string")
    assert {tuple(r) for r in error_report(rows).collect()} == {
        ("2026-02-30", "A", "late 0 of 0", 2, 201, 1, 203), ("2026-01-01", "", "ok", 1, 0, 205, 205),
    }


def test_refused_rows_count_as_failed(spark, tables):
    failed = jobs.failed_deliveries(spark, tables)
    log = spark.read.parquet(f"{tables}/row_status_log.parquet")
    outcomes = failed.withColumn("batch_start", F.lit(0).cast("long"))
    new = D.log_outcomes(log, outcomes)
    assert new.count() == log.count() + failed.count() and new.select("event_id").distinct().count() == new.count()
    totals = spark.createDataFrame([], "file_key string, total long")
    counted = {r.file_key: r.failed for r in file_progress(new, totals).collect()}
    before = {r.file_key: r.failed for r in file_progress(log.join(failed, ["file_key", "row_index"], "left_anti"), totals).collect()}
    refused = Counter(r.file_key for r in failed.collect())
    assert refused and all(counted[f] == before.get(f, 0) + n for f, n in refused.items())


def test_every_missing_row_gets_one_receipt(spark, tables):
    receipts = jobs.deliver_creates(spark, tables).collect()
    missing = {(r.file_key, r.row_index) for r in jobs.missing_rows(spark, tables).collect()}
    assert len(receipts) == len(missing) and {(r.file_key, r.row_index) for r in receipts} == missing
    known = {r.id for r in spark.read.parquet(f"{tables}/catalog_products.parquet").select("id").collect()}
    ids = [r.product_id for r in receipts if r.status == "created"]
    assert len(ids) == len(set(ids)) and not known & set(ids)


def test_a_refused_create_stops_no_other(spark):
    creates = spark.createDataFrame([("f", k, (name, "s")) for k, name in enumerate(["a", " ", "a", "b"])], "file_key string, row_index long, payload struct<name:string,sku:string>")
    receipts = sorted(D.deliver_creates(D.create_requests(creates), D.new_product(100)).collect(), key=lambda r: r.row_index)
    assert [(r.attempts, r.status, r.product_id, r.error) for r in receipts] == [
        (1, "created", 100, None), (1, "failed", None, "product name is missing"), (1, "created", 102, None), (1, "created", 103, None)
    ]
    assert json.loads(D.create_requests(creates).orderBy("row_index").first().body)["name"] == "a"
