"""Idempotent writers and readers of job state: outcomes, missing rows, outboxes, snapshots.

Every writer either targets a fresh folder (snapshots named by run) or
overwrites only the partitions it writes (``partitionOverwriteMode=dynamic``),
so replaying a run after a lost executor or a restart never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_file_key
from ..session import cut_lineage

MISSING_PARTITIONS = ("clean_file_key", "leaf_slug")

# Rows of one (file, slug) group written by one task. Larger groups are split
# into chunks of consecutive rows, so a file holding a large share of the
# feed is written by many tasks while small groups still give one file.
ROWS_PER_WRITER = 500_000


def write_snapshot(df: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write ``df`` whole to a folder of its own (a new snapshot)."""
    df.write.mode("overwrite").format(fmt).save(folder)


# How saved rows are read: by name, so that an empty save has columns and a slug like "0402" stays text.
SAVED_MISSING = (
    "file_key string, row_index bigint, part_number string, manufacturer string, category string,"
    " attrs array<struct<key:string,value:string>>, clean_file_key string, leaf_slug string"
)

# Keeps white space, quotes and line breaks inside cells, and nulls apart from empty cells.
CSV_OPTIONS = {
    "quoteAll": True, "escape": '"', "multiLine": True, "emptyValue": "", "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_missing(missing: DataFrame, root: str, files: DataFrame | None = None) -> None:
    """Save unmatched rows partitioned by clean file key and leaf slug.

    Every earlier group of the files in ``missing``, and of ``files``
    (``file_key``), is replaced. A group that has no rows any more is
    overwritten with a row without a ``row_index``, which readers skip.
    """
    out = missing.withColumn("clean_file_key", clean_file_key("file_key"))
    rerun = out.select("clean_file_key")
    if files is not None:
        rerun = rerun.union(files.select(clean_file_key("file_key")))
    groups = read_saved_missing(missing.sparkSession, root).select(*MISSING_PARTITIONS).distinct()
    gone = groups.join(rerun.distinct(), "clean_file_key", "left_semi").join(
        out.select(*MISSING_PARTITIONS).distinct(), list(MISSING_PARTITIONS), "left_anti"
    )
    # Read before the partitions are overwritten.
    out = out.unionByName(cut_lineage(gone), allowMissingColumns=True)
    chunk = F.floor(F.coalesce("row_index", F.lit(0)) / F.lit(ROWS_PER_WRITER))
    out = out.repartition(*[F.col(c) for c in MISSING_PARTITIONS], chunk)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*MISSING_PARTITIONS)
        .parquet(root)
    )


def add_missing(missing: DataFrame, root: str) -> None:
    """Save unmatched rows beside those saved earlier for the same files; a row saved again is replaced."""
    new = cut_lineage(missing)
    saved = read_saved_missing(missing.sparkSession, root).join(new.select("file_key").distinct(), "file_key", "left_semi")
    kept = saved.join(new.select("file_key", "row_index"), ["file_key", "row_index"], "left_anti").select(*new.columns)
    write_missing(cut_lineage(new.unionByName(kept)), root)


def forget_missing(spark: SparkSession, root: str, files: DataFrame) -> None:
    """Drop the saved missing rows of ``files`` (``file_key``)."""
    write_missing(read_saved_missing(spark, root).drop("clean_file_key").limit(0), root, files)


def read_saved_missing(spark: SparkSession, root: str) -> DataFrame:
    """All saved rows; none if nothing was saved yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        # The limit tells the optimiser that there are no rows, so it leaves out joins with them.
        return spark.createDataFrame([], SAVED_MISSING).limit(0)
    return spark.read.schema(SAVED_MISSING).parquet(root).where(F.col("row_index").isNotNull())


def read_missing(spark: SparkSession, root: str, slug: str, clean_key: str) -> DataFrame:
    """One saved group; partition filters prune the scan to that folder. An absent group is empty."""
    df = read_saved_missing(spark, root)
    return df.where((F.col("leaf_slug") == slug) & (F.col("clean_file_key") == clean_key))


def write_csv_export(df: DataFrame, folder: str) -> None:
    """CSV with a header line, for hand-off to tools outside Spark."""
    df.write.mode("overwrite").option("header", True).options(**CSV_OPTIONS).csv(folder)
