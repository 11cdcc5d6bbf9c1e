"""Session settings, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a dictionary-like side may hold before it is joined by shuffle
# instead of broadcast. Dictionaries here are a few hundred rows; manifests
# one row per uploaded file.
BROADCAST_MAX_ROWS = 200_000


def build_session(
    app: str = "stockwright",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins from runtime sizes and splits skewed partitions, which
    matters because one feed file can hold a large share of all rows.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder, so a
    cluster job never writes to a machine-local path.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        base = tempfile.mkdtemp(prefix="stockwright-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/stockwright-runs/{job}/{uuid.uuid4().hex}"


def path_join(*parts: str) -> str:
    return os.path.join(*parts) if not parts[0].startswith(("s3", "hdfs", "gs", "abfs")) else "/".join(p.strip("/") for p in parts)


def bounded_broadcast(df: DataFrame, bound_rows: int | None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when its proven row bound fits, else leave the join to a shuffle.

    ``bound_rows`` is an upper bound on the rows of ``df`` known from a small
    input (for example the manifest row count for a per-file table).
    """
    if bound_rows is not None and bound_rows <= max_rows:
        return F.broadcast(df)
    return df


def count_bound(df: DataFrame) -> int:
    """Row count of a small input, used as the size proof for a broadcast."""
    return df.count()


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` hash-partitioned on ``cols`` when its scan may keep fewer tasks busy than the cluster has cores.

    Tables stored as a few large files give a few scan tasks, and all the
    per-row work after the scan would run in them. More splits than files do
    not help: a row group is read by one task, and the other splits of it are
    empty. Tables with enough files and splits are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores and len(df.inputFiles()) >= cores:
        return df
    return df.repartition(*cols)


def computed_once(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` with each of ``cols`` computed once per row, however many later steps read it.

    The optimiser moves filters below the columns they test and writes each
    column's expression into the filter again, once per use. For columns built
    from others with array functions that multiplies the work of every row. A
    one-element array that is exploded gives the same rows, and filters stay
    above it.
    """
    for col in cols:
        df = df.select(*[F.explode(F.array(c)).alias(c) if c == col else F.col(c) for c in df.columns])
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it without its lineage.

    Used between the rounds of iterative operators, whose plans would
    otherwise repeat every earlier round.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_frame(df: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder`` and read it back, cutting lineage."""
    df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)
