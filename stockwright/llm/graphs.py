"""Connected components of links between documents."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to ``folder`` in the shared work folder and read back, which cuts its lineage.

    The shuffle files behind it are freed as soon as it is written. Without
    that they would fill the executors' disks until the driver collects garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.parquet(folder)


def discard(spark: SparkSession, *folders: str) -> None:
    """Delete folders that :func:`stored` wrote in this run and that no frame still in use reads."""
    for folder in folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def components(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id that ``links`` (``a``, ``b``) names.

    Every round takes the smallest label among the neighbours and then the
    label of that label, so chains shrink by more than half per round.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{folder}/edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("component")), f"{folder}/labels-0")
    for step in count(1):
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        above = labels.select(F.col("id").alias("component"), F.col("component").alias("above"))
        jumped = lower.join(above, "component", "left").select("id", "old", F.least("component", "above").alias("component"))
        new = stored(jumped, f"{folder}/labels-{step}")
        discard(links.sparkSession, f"{folder}/labels-{step - 1}")
        labels = new.select("id", "component")
        if new.filter(F.col("old") != F.col("component")).isEmpty():
            discard(links.sparkSession, f"{folder}/edges")
            return labels
