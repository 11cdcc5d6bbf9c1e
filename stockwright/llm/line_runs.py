"""Deleting passages that repeat line by line.

Lines are replaced by ids, and every line starts a suffix of its document's
id sequence. Prefix doubling ranks the suffixes: two suffixes that agree on
their first ``2^k`` lines get the same rank at level ``k``, and the ranks of
the next level come from pairs of ranks ``2^k`` lines apart. Only ranks that
occur twice go on to the next level, so the work shrinks with every level.

Going back down the levels gives, for each suffix, the longest run of lines
that it shares with an earlier one. These common prefixes mark the maximal
repeated runs, and all but their first copies are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .columns import let
from .graphs import discard, stored

# Shorter repeated passages are boilerplate that readers expect, or chance.
MIN_WORDS = 50


def _firsts(suffixes: DataFrame) -> DataFrame:
    """Ranks that occur more than once, each with the place of its first suffix."""
    place = F.struct("row", "at")
    return (
        suffixes.groupBy("rank")
        .agg(F.min(place).alias("first"), F.max(place).alias("_last"))
        .filter(F.col("first") != F.col("_last"))
        .drop("_last")
    )


def repeated_runs(lines: DataFrame, folder: str) -> DataFrame:
    """The longest run of lines from each place on that also starts at an earlier place.

    ``lines`` has ``row``, ``at`` (line number), ``rank`` (line id) and
    ``words``. Returns ``row``, ``at``, ``size`` in lines and ``words``.
    ``folder`` holds the ranks of the levels.
    """
    levels: list[DataFrame] = []
    level = lines
    while True:
        level = stored(level.join(_firsts(level), "rank"), f"{folder}/level-{len(levels)}")
        if level.isEmpty():
            break
        levels.append(level)
        half = 1 << (len(levels) - 1)
        ahead = level.select("row", (F.col("at") - half).alias("at"), F.col("rank").alias("_rank"), F.col("words").alias("_words"))
        level = level.join(ahead, ["row", "at"]).select(
            "row", "at", F.xxhash64("rank", "_rank").alias("rank"), (F.col("words") + F.col("_words")).alias("words")
        )
    if not levels:
        return lines.select("row", "at", F.lit(0).alias("size"), "words").limit(0)

    # A suffix whose run grows leaves its old state. The first suffix of a group
    # doesn't grow, but stands by in the group's new state for others to match.
    none = F.lit(0).cast("long")
    runs = levels[0].select("row", "at", F.lit(0).alias("size"), none.alias("rank"), none.alias("words"), F.lit(True).alias("own"))
    for k in range(len(levels) - 1, -1, -1):
        ahead = levels[k].select(F.col("row").alias("_row"), F.col("at").alias("_at"), F.col("rank").alias("_rank"), F.col("words").alias("_words"))
        reached = (F.col("row") == F.col("_row")) & (F.col("at") + F.col("size") == F.col("_at"))
        tried = runs.join(ahead, reached).select(
            "row",
            "at",
            (F.col("size") + (1 << k)).alias("size"),
            F.xxhash64("size", "rank", "_rank").alias("rank"),
            (F.col("words") + F.col("_words")).alias("words"),
            "own",
        )
        is_first = F.struct("row", "at") == F.col("first")
        grown = (
            tried.join(_firsts(tried), "rank")
            .filter(is_first | F.col("own"))
            .select("row", "at", "size", "rank", "words", (~is_first).alias("own"))
            .distinct()
        )
        grown = stored(grown, f"{folder}/grown-{k}")
        moved = grown.filter("own").select("row", "at", "own")
        runs = runs.join(moved, ["row", "at", "own"], "left_anti").select(grown.columns).unionByName(grown)
        runs = stored(runs, f"{folder}/runs-{k}")
        discard(lines.sparkSession, f"{folder}/grown-{k}", f"{folder}/level-{k}", f"{folder}/runs-{k + 1}")
    return runs.filter(F.col("own") & (F.col("size") > 0)).select("row", "at", "size", "words")


def _disjoint(runs: DataFrame) -> DataFrame:
    """The lines that ``runs`` cover, as ranges ``at`` to ``end`` (past the last line) that neither overlap nor touch."""
    runs = runs.select("row", "at", (F.col("at") + F.col("size")).alias("end"))
    in_order = Window.partitionBy("row").orderBy("at")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.withColumn("starts", F.when(F.col("at") <= reached, 0).otherwise(1))
    numbered = starts.withColumn("number", F.sum("starts").over(in_order))
    return numbered.groupBy("row", "number").agg(F.min("at").alias("at"), F.max("end").alias("end")).drop("number")


def _without(lines: Column, cuts: Column) -> Column:
    """``lines`` without those of ``cuts``, ranges of the lines that hold words, in order."""
    numbers = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(r"\S"), i)), lambda i: i.isNotNull())
    # Each kept part ends where a cut starts, and the last one after the last line.
    cuts = let(numbers, lambda n: F.transform(cuts, lambda c: F.struct(n[c["at"]].alias("first"), (n[c["end"] - 1] + 1).alias("next"))))
    ends = F.concat(cuts, F.array(F.struct(F.size(lines).alias("first"), F.size(lines).alias("next"))))
    return let(
        ends,
        lambda e: F.flatten(
            F.transform(e, lambda c, i: let(F.when(i == 0, 0).otherwise(F.get(e, i - 1)["next"]), lambda at: F.slice(lines, at + 1, c["first"] - at)))
        ),
    )


def drop_repeated_lines(docs: DataFrame, spark: SparkSession, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines of later copies of passages of at least ``min_words`` words.

    A passage is a run of whole lines; lines are compared exactly. Lines
    without words don't count, so passages may differ in them; those inside a
    deleted passage go with it. The first copy, in order of ``doc_id``, stays.
    Documents that lose all their text are dropped; null and empty texts stay
    as they are. All other columns are kept.
    """
    folder = new_run_dir(spark, "line-runs")
    numbered = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("_n")), f"{folder}/docs")
    row = F.struct(F.col("doc.doc_id").alias("doc_id"), "_n")
    split = F.split("doc.text", "\n", -1)
    # Numbered without blank lines, so that paragraphs are neighbours.
    lines = numbered.select(row.alias("row"), F.posexplode(F.filter(split, lambda line: line.rlike(r"\S"))).alias("at", "line")).select(
        "row", "at", F.xxhash64("line").alias("rank"), F.size(F.split(F.trim("line"), r"\s+")).cast("long").alias("words")
    )
    runs = repeated_runs(lines, folder).filter(F.col("words") >= min_words)
    cuts = _disjoint(runs).groupBy(F.col("row._n").alias("_n")).agg(F.sort_array(F.collect_list(F.struct("at", "end"))).alias("cuts"))
    kept = let(split, lambda lines: F.array_join(_without(lines, F.col("cuts")), "\n"))
    cut = numbered.join(cuts, "_n", "left").withColumn("text", F.when(F.col("cuts").isNull(), F.col("doc.text")).otherwise(kept))
    return cut.filter(F.col("cuts").isNull() | F.col("text").rlike(r"\S")).select(
        *[F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without later copies of repeated passages."""
    return drop_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"), spark)
