"""Finding benchmark passages in documents.

Every run of ten consecutive benchmark words is a window. The windows go into
a broadcast hash table under their longest word, so that scanning a document
costs one lookup per word; where the word is found, the words around it are
compared with the whole window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import let, lower_ascii, split_words

# Everything in ASCII but digits and lower-case letters separates words.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same before lowering, which is enough for counting.
UNLOWERED_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10

# A benchmark with more text than this is joined by a shuffle instead of a broadcast.
BROADCAST_MAX_BYTES = 16 << 20


def _words(column: str):
    return split_words(lower_ascii(F.col(column).cast("string")), WORD_GAP)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per distinct window: its words, the items it occurs in, its longest word and where that stands.

    An item with fewer words than ``window`` is one window; an item without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words("text").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = (
        items.filter(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("at"))
        .select("item_id", F.slice("words", F.col("at"), window).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
    )
    longest = F.array_max(F.transform("window", lambda w, i: F.struct(F.length(w), w.alias("word"), i.alias("place"))))
    return windows.withColumn("longest", longest).select("window", "items", "longest.word", "longest.place")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every place in ``docs`` where a benchmark window occurs.

    Returns ``doc_id``, ``text_hash`` (so that documents sharing an id stay
    apart), ``start`` (index of the first word), ``size`` in words and the
    ``items`` the window comes from. Null and empty texts, and an empty
    benchmark, give no rows.
    """
    windows = benchmark_windows(benchmark, window)
    held = benchmark.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    near, near_at = F.col("words"), F.lit(0)
    if held <= BROADCAST_MAX_BYTES:
        windows = F.broadcast(windows)
    else:  # the scanned words are shuffled, so each takes only its surroundings along
        near_at = F.greatest(F.col("at") - (window - 1), F.lit(0))
        near = F.slice("words", near_at + 1, 2 * window - 1)
    # The outer form and the null-safe comparison keep Spark from adding null checks that split every text again.
    scanned = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words("text").alias("words"))
        .select("doc_id", "text_hash", "words", F.posexplode_outer("words").alias("at", "word"))
        .select("doc_id", "text_hash", "at", "word", near.alias("near"), near_at.alias("near_at"))
    )
    start = F.col("at") - F.col("place")
    there = F.slice("near", F.greatest(start - F.col("near_at"), F.lit(0)) + 1, F.size("window"))
    return scanned.join(windows, "word").filter((start >= 0) & there.eqNullSafe(F.col("window"))).select(
        "doc_id", "text_hash", start.alias("start"), F.size("window").alias("size"), "items"
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the benchmark items found.

    Returns ``doc_id``, ``text_hash``, ``n_hit`` and ``items`` (sorted) for
    documents that hold a window, one row per distinct id and text.
    """
    places = F.transform("runs", lambda r: F.sequence(r.start, r.start + r.size - 1))
    return (
        find_passages(docs, benchmark, window)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("start", "size")).alias("runs"), F.collect_set("items").alias("items"))
        .select(
            "doc_id",
            "text_hash",
            F.size(F.array_distinct(F.flatten(places))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark window, with all their columns."""
    hits = contamination(docs, benchmark, window).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = docs["doc_id"].eqNullSafe(hits["_id"]) & (F.xxhash64(docs["text"]) == hits["_hash"])
    return docs.join(hits, same, "left_anti")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and which items they come from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    hits = contamination(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "n_hit", "items")
    n_words = F.size(split_words(F.col("text"), UNLOWERED_GAP)).cast("long")
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), n_words.alias("n_words"))
    same = counted["doc_id"].eqNullSafe(hits["_id"]) & (counted["text_hash"] == hits["_hash"])
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
