"""Per-batch state folders shared by the streaming jobs.

Every micro-batch writes its output to ``<table>/batch_id=<id>`` with
overwrite, so a batch replayed after a failure replaces exactly what its
first attempt wrote and never duplicates rows. Reading a table for batch
``b`` only looks at partitions below ``b``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Replace the batch's own partition of ``table``."""
    df.write.mode("overwrite").parquet(batch_path(root, table, batch_id))


def read_before(spark: SparkSession, root: str, table: str, batch_id: int, schema: str) -> DataFrame:
    """Rows ``table`` received from batches before ``batch_id`` (empty before the first write)."""
    path = f"{root.rstrip('/')}/{table}"
    try:
        df = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    except Exception as e:  # the folder does not exist until a batch wrote to it
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], f"{schema}, batch_id bigint")
        raise
    return df.where(F.col("batch_id") < F.lit(batch_id))


def read_all(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    return read_before(spark, root, table, 1 << 62, schema)


def read_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table, whether stored as a folder or as a single file.

    A micro-batch takes every file that has arrived, or at most
    ``files_per_trigger`` of them.

    The file source watches folders, so a single-file table is read as its
    parent folder filtered to that file name.
    """
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
