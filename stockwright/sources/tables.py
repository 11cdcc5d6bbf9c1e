"""Named input tables of a sync: feed records, manifest, catalog, dictionaries, logs.

Each table is one Parquet dataset ``<root>/<name>.parquet``. ``Tables`` reads
them lazily and remembers the row counts of the small ones, which serve as
the size proof before a broadcast join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..session import count_bound

TABLE_NAMES = (
    "feed_records",
    "feed_manifest",
    "catalog_products",
    "store_categories",
    "taxonomy_rows",
    "maker_names",
    "maker_aliases",
    "row_status_log",
    "app_log_lines",
    "datasheet_fixes",
    "failed_updates",
    "raw_feed_files",
    "delivery_responses",
    "mapping_edits",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the input tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def replaced(self, **frames: DataFrame) -> Tables:
        """These tables with some taken from other frames, for example a later snapshot."""
        out = Tables(self.spark, self.root)
        out._frames = self._frames | frames
        return out

    def bound(self, name: str) -> int:
        """Row count of a small table (manifest, dictionaries, category tree)."""
        if name not in self._counts:
            self._counts[name] = count_bound(self[name])
        return self._counts[name]

    @cached_property
    def manifest_bound(self) -> int:
        return self.bound("feed_manifest")
