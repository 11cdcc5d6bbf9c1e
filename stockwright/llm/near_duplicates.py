"""Near-duplicate documents by parity sketches of their word shingles.

Every shingle flips its own pattern of bits in one piece of a sketch, so the
pieces in which two sketches differ are at most as many as the shingles in
which the sets differ. Two sets similar enough to be linked differ in at most
``d`` shingles, where ``d`` follows from their size bands. Of ``d + 1 + r``
pieces, two linked sets have at least ``r + 1`` in common. Pieces of few
shingles say little, so each set leaves out its ``r`` emptiest: the fullest
piece in common is never among them. Documents that share a piece are
candidates, and candidates are verified on their whole sets.

Documents with equal sets count as one throughout. Of the others that share a
piece, each is first compared with the best connected one. Those that remain in
different components are then compared with each other, first by sketches of
their whole sets. Where many documents share pieces without being similar
enough to link, the sketch comparisons grow with the square of their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .graphs import components, discard, stored
from .textbytes import LOWER, SPACE, buffer_of, hash_spans, mix, spans, text_slices, window_hashes

SHINGLE_WORDS = 3
SIMILARITY = 0.9
SKETCH_WORDS = 16  # of 64 bits


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles; a text of fewer words is one shingle."""
    data, offsets = buffer_of(texts)
    data = LOWER[data]
    starts, ends, rows = spans(data, offsets, SPACE)
    words = hash_spans(data, starts, ends)
    shingles, at = window_hashes(words, rows, size)
    bounds = np.searchsorted(rows[at], np.arange(len(texts) + 1))
    word_bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    for k in range(len(texts)):
        own = np.sort(shingles[bounds[k] : bounds[k + 1]])
        short = words[word_bounds[k] : word_bounds[k + 1]]
        if len(own):
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif len(short):
            yield window_hashes(short, np.zeros(len(short)), len(short))[0] + np.uint64(len(short))
        else:
            yield own


def sketch_keys(shingles: np.ndarray, similarity: float) -> np.ndarray:
    """Hashes of the fuller sketch pieces, for the set's own size band and for the next one.

    Sets similar enough lie in the same or in neighbouring bands, so they meet
    in the pieces for the higher band, or for the one after their own.
    """
    step = math.log(1 / similarity)
    band = int(math.log(len(shingles)) / step)
    flipped = np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(shingles)))
    keys = []
    for b in (band, band + 1):
        most = int((math.exp(b * step) + math.exp((b + 1) * step)) * (1 - similarity) / (1 + similarity))
        spare = most // 4
        pieces = np.arange(most + 2 + spare, dtype=np.uint64)
        # Shingles are sorted, so each piece is a range of them.
        bounds = np.searchsorted(shingles >> np.uint64(32), (pieces << np.uint64(32)) // pieces[-1])
        own = mix(flipped[bounds[1:]] ^ flipped[bounds[:-1]] ^ mix(pieces[:-1] + np.uint64(b << 32)))
        keys.append(own[np.lexsort((own, np.diff(bounds)))[spare:]])
    return np.concatenate(keys).view(np.int64)


def whole_sketch(shingles: np.ndarray) -> np.ndarray:
    """A parity sketch of fixed length, for comparing two sets of any sizes."""
    odd = np.bincount((shingles & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Size, hash and sketches of every document's set; of equal sets in one task only the first has ``keys``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in text_slices(batches, "text"):
            counts, hashes, keys, bits = [], [], [], []
            for own in shingle_sets(part.column("text"), size):
                counts.append(len(own))
                hashes.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)))
                new = len(own) > 0 and hashes[-1] not in seen
                seen.add(hashes[-1])
                keys.append(sketch_keys(own, similarity) if new else np.zeros(0, np.int64))
                bits.append(whole_sketch(own))
            columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hashes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            columns.append(pa.array(bits, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_hash", "keys", "bits"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_hash long, keys array<long>, bits array<long>")


def _shared_keys(pieces: DataFrame) -> DataFrame:
    """The rows of ``pieces`` (``doc_id``, ``key``) whose key another document has too."""
    same = Window.partitionBy("key")
    return pieces.withColumns({"a": F.min("doc_id").over(same), "z": F.max("doc_id").over(same)}).filter("a != z").select("doc_id", "key")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = pa.array([own.tobytes() for own in shingle_sets(part.column("text"), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], ["doc_id", "shingles"])

    return docs.mapInArrow(build, "doc_id long, shingles binary")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are similar enough."""
    percent = round(100 * similarity)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                both = np.sort(np.concatenate((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64))))
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    x = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, spark: SparkSession, size: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if their sets' intersection is at least
    ``similarity`` times their union. The component is named by the smallest
    id that links lead to. Null, empty and blank texts have no shingles and no
    links; rows with a null id stay alone, with a null component; rows that
    share an id are one document for the links.
    """
    folder = new_run_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keyed = stored(_sketches(docs, size, similarity), f"{folder}/keyed")
    sketches = stored(keyed.drop("keys"), f"{folder}/sketches")
    filled = sketches.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = filled.groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("rep"))
    members = stored(
        filled.select("doc_id", "n_shingles", "set_hash").join(classes, ["n_shingles", "set_hash"]).select("doc_id", "rep"),
        f"{folder}/members",
    )
    # Keys are by far the most rows here: they are shuffled once, and only those that several documents have go on.
    shared = _shared_keys(keyed.filter("doc_id IS NOT NULL").select("doc_id", F.explode("keys").alias("key")))
    shared = _shared_keys(shared.join(members, "doc_id").select(F.col("rep").alias("doc_id"), "key").distinct())
    shared = stored(shared, f"{folder}/shared")
    discard(spark, f"{folder}/keyed")
    weights = stored(shared.groupBy("doc_id").agg(F.count("key").alias("weight")), f"{folder}/weights")
    sets = stored(_sets(docs.join(weights, "doc_id", "left_semi"), size), f"{folder}/sets")

    links = members.filter(F.col("doc_id") != F.col("rep")).select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    tested = None
    for step in range(2):
        if step == 0:
            hubs = shared.join(weights, "doc_id").groupBy("key").agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("hub"))
            pairs = shared.join(hubs, "key").filter(F.col("doc_id") != F.col("hub")).select(
                F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")
            )
        else:
            # Pairs of one key whose components still differ; the component most of the key's documents are in
            # meets the rest, never itself.
            labels = components(links, f"{folder}/components-0")
            known = shared.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
                "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
            )
            split = known.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("z")).filter("a != z").select("key")
            words = [F.col("bits")[k].alias(f"bits_{k}") for k in range(SKETCH_WORDS)]
            known = stored(known.join(split, "key").join(filled.select("doc_id", "n_shingles", *words), "doc_id"), f"{folder}/split")
            other = known.withColumnsRenamed({c: f"_{c}" for c in known.columns if c != "key"})
            # Whole sketches differ in no more bits than the sets in shingles, so most pairs end here.
            differ = sum(F.bit_count(F.col(f"bits_{k}").bitwiseXOR(F.col(f"_bits_{k}"))) for k in range(SKETCH_WORDS))
            most = (F.col("n_shingles") + F.col("_n_shingles")) * ((1 - similarity) / (1 + similarity)) + 1e-6
            pairs = known.join(other, "key").filter(
                (F.col("doc_id") < F.col("_doc_id")) & (F.col("component") != F.col("_component")) & (differ <= most)
            )
            pairs = pairs.select(F.col("doc_id").alias("a"), F.col("_doc_id").alias("b")).join(tested, ["a", "b"], "left_anti")
        tested = stored(pairs.distinct(), f"{folder}/pairs-{step}")
        links = links.unionByName(stored(_verified(tested, sets, similarity), f"{folder}/links-{step}"))
    found = components(links, f"{folder}/components-1").withColumnRenamed("id", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, spark: SparkSession, size: int = 5, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, one with the smallest id; rows with a null id all stay.

    Rows that share an id are told apart.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))
    numbered = stored(numbered, f"{new_run_dir(spark, 'one-of-each')}/docs")
    named = numbered.filter(F.col("doc.doc_id").isNotNull())
    found = near_duplicates(named.select(F.col("row").alias("doc_id"), "doc.text"), spark, size, similarity)
    found = found.select(F.col("doc_id").alias("row"), F.col("component_id").alias("component"))
    # Only groups of several rows: the row that names a group is in it, and others point to it.
    others = found.filter(F.col("row") != F.col("component"))
    members = others.unionByName(others.select(F.col("component").alias("row"), "component").distinct())
    members = members.join(named.select("row", "doc.doc_id"), "row")
    first = members.groupBy("component").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    copies = members.join(first, "component").filter(F.col("row") != F.col("first.row")).select("row")
    return numbered.join(copies, "row", "left_anti").select(*[F.col(f"doc.`{c}`") for c in docs.columns])


def duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), spark)
