"""Queries against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from stockwright import jobs
from stockwright.functions.text import CLEAN_FILE_KEY_SQL, NORMALIZE_TEXT_SQL, QUANTITY_META_VALUE_SQL
from stockwright.operators.manufacturers import CANONICAL_MANUFACTURERS_SQL
from stockwright.operators.merge import DATASHEET_REPAIR_SQL, EXCLUDE_FAILED_IDS_SQL
from stockwright.operators.reports import FILE_COMPLETION_SQL, FILE_PROGRESS_SQL, MANIFEST_STATUS_COUNTS_SQL, STATUS_LISTS_SQL
from stockwright.operators.categories import (
    CATEGORY_ANCESTORS_SQL,
    CATEGORY_PATH_SQL,
    ENSURE_CATEGORIES_SQL,
    LEAF_SLUG_SQL,
    RESOLVE_CATEGORY_SQL,
    RESOLVE_CATEGORY_STORE_SQL,
    RESOLVE_CATEGORY_TAXONOMY_SQL,
    SLUGIFY_SQL,
)
from stockwright.operators.harmonize import (
    APPLY_ALIASES_SQL,
    APPLY_COLUMN_MAPPING_SQL,
    FIELD_MAPPING_REPORT_SQL,
    HEADER_DRIFT_SQL,
    NORMALIZE_HEADERS_SQL,
)
from stockwright.operators.manufacturers import FUZZY_MATCH_SQL, LEARN_MANUFACTURERS_SQL, MANUFACTURER_KEY_SQL, RESOLVE_MANUFACTURER_SQL
from stockwright.operators.matching import CATALOG_DUPLICATES_SQL
from stockwright.operators.merge import APPLY_MAPPING_EDITS_SQL, MERGE_MANIFEST_SQL, RESET_FILES_SQL
from stockwright.operators.payloads import FIELD_LABEL_SQL, TRACKED_PROJECTION_SQL
from stockwright.plans.delivery import BULK_UPDATE_REQUESTS_SQL, FAILED_DELIVERIES_SQL
from stockwright.plans.full import ASSIGN_CATEGORIES_SQL, URL_GUARDS_SQL
from stockwright.operators.reports import ASSIGN_BATCHES_SQL, ERROR_REPORT_SQL, HIGH_WATER_MARK_SQL, LOG_TAIL_SQL, PENDING_ROWS_SQL
from stockwright.plans.history import MASTER_LIST_SQL, MISSING_PARTS_SQL, STALE_PRODUCTS_SQL, STOCK_HISTORY_SQL
from stockwright.plans.sync import (
    APPLY_UPDATES_SQL,
    CONFLICTING_UPDATES_SQL,
    MATCH_PRODUCTS_SQL,
    MISSING_ROWS_SQL,
    MISSING_SUMMARY_SQL,
    READ_MISSING_SQL,
    WRITE_MISSING_SQL,
    OUTCOME_SUMMARY_SQL,
    QUANTITY_DIFF_SQL,
    QUANTITY_PAYLOAD_SQL,
    REJECT_INVALID_ROWS_SQL,
    RESUME_SYNC_SQL,
    RESYNC_AFTER_APPLY_SQL,
    VALIDATE_IDENTITY_SQL,
)
from stockwright.sources.catalog import (
    NORMALIZE_CATEGORY_NAME_SQL,
    READ_CATALOG_SQL,
    READ_CATEGORY_TREE_SQL,
    READ_TAXONOMY_SQL,
    TAXONOMY_CANDIDATES_SQL,
)
from stockwright.sources.feed import (
    DISCOVER_HEADERS_SQL,
    FEED_ROW_COUNTS_SQL,
    LATEST_FOLDER_FILES_SQL,
    READ_FEED_SQL,
    READY_FILES_SQL,
    VENDOR_CATEGORY_SQL,
)

from stockwright.streaming.progress import STREAM_COMPLETIONS_SQL, STREAM_PROGRESS_SQL

from .conftest import data_dir, duck_rows, rows_of_spark

CASES = [
    (jobs.feed_row_counts, FEED_ROW_COUNTS_SQL),
    (jobs.file_progress, FILE_PROGRESS_SQL),
    (jobs.file_completion, FILE_COMPLETION_SQL),
    (jobs.manifest_status_counts, MANIFEST_STATUS_COUNTS_SQL),
    (jobs.status_lists, STATUS_LISTS_SQL),
    (jobs.clean_file_key, CLEAN_FILE_KEY_SQL),
    (jobs.meta_value, QUANTITY_META_VALUE_SQL),
    (jobs.exclude_failed_ids, EXCLUDE_FAILED_IDS_SQL),
    (jobs.datasheet_repair, DATASHEET_REPAIR_SQL),
    (jobs.canonical_manufacturers, CANONICAL_MANUFACTURERS_SQL),
    (jobs.match_products, MATCH_PRODUCTS_SQL),
    (jobs.outcome_summary, OUTCOME_SUMMARY_SQL),
    (jobs.validate_identity, VALIDATE_IDENTITY_SQL),
    (jobs.quantity_diff, QUANTITY_DIFF_SQL),
    (jobs.quantity_payload, QUANTITY_PAYLOAD_SQL),
    (jobs.conflicting_updates, CONFLICTING_UPDATES_SQL),
    (jobs.apply_updates, APPLY_UPDATES_SQL),
    (jobs.reject_invalid_rows, REJECT_INVALID_ROWS_SQL),
    (jobs.ready_files, READY_FILES_SQL),
    (jobs.discover_headers, DISCOVER_HEADERS_SQL),
    (jobs.latest_folder_files, LATEST_FOLDER_FILES_SQL),
    (jobs.assign_batches, ASSIGN_BATCHES_SQL),
    (jobs.high_water_mark, HIGH_WATER_MARK_SQL),
    (jobs.pending_rows, PENDING_ROWS_SQL),
    (jobs.read_taxonomy, READ_TAXONOMY_SQL),
    (jobs.taxonomy_candidates, TAXONOMY_CANDIDATES_SQL),
    (jobs.category_ancestors, CATEGORY_ANCESTORS_SQL),
    (jobs.read_catalog, READ_CATALOG_SQL),
    (jobs.read_category_tree, READ_CATEGORY_TREE_SQL),
    (jobs.normalize_category_name, NORMALIZE_CATEGORY_NAME_SQL),
    (jobs.normalize_headers, NORMALIZE_HEADERS_SQL),
    (jobs.resolve_manufacturer, RESOLVE_MANUFACTURER_SQL),
    (jobs.manufacturer_key, MANUFACTURER_KEY_SQL),
    (jobs.learn_manufacturers, LEARN_MANUFACTURERS_SQL),
    (jobs.catalog_duplicates, CATALOG_DUPLICATES_SQL),
    (jobs.reset_files, RESET_FILES_SQL),
    (jobs.vendor_category, VENDOR_CATEGORY_SQL),
    (jobs.category_path, CATEGORY_PATH_SQL),
    (jobs.resolve_category_taxonomy, RESOLVE_CATEGORY_TAXONOMY_SQL),
    (jobs.resolve_category_store, RESOLVE_CATEGORY_STORE_SQL),
    (jobs.resolve_category, RESOLVE_CATEGORY_SQL),
    (jobs.leaf_slug, LEAF_SLUG_SQL),
    (jobs.missing_rows, MISSING_ROWS_SQL),
    (jobs.missing_summary, MISSING_SUMMARY_SQL),
    (jobs.write_missing, WRITE_MISSING_SQL),
    (jobs.read_missing, READ_MISSING_SQL),
    (jobs.tracked_projection, TRACKED_PROJECTION_SQL),
    (jobs.url_guards, URL_GUARDS_SQL),
    (jobs.header_drift, HEADER_DRIFT_SQL),
    (jobs.apply_column_mapping, APPLY_COLUMN_MAPPING_SQL),
    (jobs.merge_manifest, MERGE_MANIFEST_SQL),
    (jobs.slugify, SLUGIFY_SQL),
    (jobs.field_label, FIELD_LABEL_SQL),
    (jobs.normalize_text, NORMALIZE_TEXT_SQL),
    (jobs.bulk_update_requests, BULK_UPDATE_REQUESTS_SQL),
    (jobs.read_feed, READ_FEED_SQL),
    (jobs.apply_aliases, APPLY_ALIASES_SQL),
    (jobs.fuzzy_match, FUZZY_MATCH_SQL),
    (jobs.log_tail, LOG_TAIL_SQL),
    (jobs.stream_progress, STREAM_PROGRESS_SQL),
    (jobs.stream_completions, STREAM_COMPLETIONS_SQL),
    (jobs.field_mapping_report, FIELD_MAPPING_REPORT_SQL),
    (jobs.ensure_categories, ENSURE_CATEGORIES_SQL),
    (jobs.assign_categories, ASSIGN_CATEGORIES_SQL),
    (jobs.apply_mapping_edits, APPLY_MAPPING_EDITS_SQL),
    (jobs.failed_deliveries, FAILED_DELIVERIES_SQL),
    (jobs.stock_history, STOCK_HISTORY_SQL),
    (jobs.stale_products, STALE_PRODUCTS_SQL),
    (jobs.master_list, MASTER_LIST_SQL),
    (jobs.missing_parts, MISSING_PARTS_SQL),
    (jobs.resync_after_apply, RESYNC_AFTER_APPLY_SQL),
    (jobs.resume_sync, RESUME_SYNC_SQL),
    (jobs.error_report, ERROR_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    root = f"{data_dir()}/{folder}"
    df = job(spark, root)
    got = rows_of_spark(df)
    want = duck_rows(sql, root, df.columns)
    assert got == want, f"only in Spark: {list((got - want).items())[:5]} only in SQL: {list((want - got).items())[:5]}"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_sync_quantities_matches_reference_sql(spark, folder):
    from stockwright.plans.sync import SYNC_QUANTITIES_SQL

    root = f"{data_dir()}/{folder}"
    df = jobs.sync_quantities(spark, root)
    got = rows_of_spark(df)
    want = duck_rows(SYNC_QUANTITIES_SQL, root, df.columns)
    assert sum(got.values()) == sum(want.values())
    assert got == want, f"only in Spark: {list((got - want).items())[:5]} only in SQL: {list((want - got).items())[:5]}"


def test_stream_sync_equals_batch_sync(spark):
    from stockwright.plans.sync import SYNC_QUANTITIES_SQL

    root = f"{data_dir()}/sf0.01"
    df = jobs.stream_sync(spark, root)
    assert rows_of_spark(df) == duck_rows(SYNC_QUANTITIES_SQL, root, df.columns)
