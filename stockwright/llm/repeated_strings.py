"""Removing long byte strings that occur in more than one place.

Every string of ``size`` bytes holds an anchor, the least of its hashed pieces.
Equal strings have equal anchors, so texts are cut into segments of
neighbouring strings with one anchor, and only segments whose anchor occurs
again meet in a task. There a suffix array brings equal strings together:

1. A suffix that is smaller than its successor is sorted directly.
2. Every other suffix is placed by scanning the buckets of first bytes in
   order, since its successor already has its place.
3. Neighbours with ``size`` bytes or more in common are repeated strings.

Equal segments take part as at most two copies, which is enough to show that
they repeat, and all copies share the result.

Where many different segments hold one anchor, they are cut again at anchors of
twice the length, which fewer of them share, and so on up to whole strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .graphs import stored
from .textbytes import buffer_of, hash_spans, mix, ranges, text_slices

SIZE = 400
PIECE = 128  # bytes that are hashed to choose an anchor
BLOCK = 1 << 20  # places looked at together
SORTED_TOGETHER = 200_000  # suffixes
CROWDED = 2_000_000  # bytes of different segments with one anchor

_PLACE = np.uint64((1 << 22) - 1)
_SPAN = pa.struct({"start": pa.int64(), "length": pa.int64()})


def piece_hashes(data: np.ndarray, piece: int) -> np.ndarray:
    """A hash of the ``piece`` bytes from each place on."""
    hashes = mix(np.ndarray((len(data) - 7,), "<u8", buffer=np.ascontiguousarray(data), strides=(1,)))
    width = 8
    while width < piece:
        step = min(width, piece - width)
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
        width += step
    return hashes


def segments_of(data: np.ndarray, offsets: np.ndarray, size: int, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first place and number of places of each run of strings with one anchor.

    Strings lie within one of the rows that ``offsets`` bounds.
    """
    found = []
    for at in range(0, len(data) - size + 1, BLOCK):
        hashes = piece_hashes(data[at : at + BLOCK + size - 1], piece)
        # The low bits hold the place, counted down, so that the last of equal pieces is chosen.
        least = (hashes & ~_PLACE) | (_PLACE - np.arange(len(hashes), dtype=np.uint64))
        width, wanted = 1, size - piece + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        n = len(least)
        limits = np.concatenate((offsets[:-1], np.maximum(offsets[1:] - size + 1, offsets[:-1]))) - at
        cuts = np.unique(np.concatenate(([0, n], np.flatnonzero(least[1:] != least[:-1]) + 1, limits[(limits > 0) & (limits < n)])))
        starts, counts = cuts[:-1], np.diff(cuts)
        rows = np.searchsorted(offsets, starts + at, "right") - 1
        inside = starts + at + size <= offsets[rows + 1]
        starts, counts = starts[inside], counts[inside]
        found.append((hashes[(_PLACE - (least[starts] & _PLACE)).astype(np.int64)], starts + at, counts))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def suffix_order(text: np.ndarray, wanted: np.ndarray, size: int) -> np.ndarray:
    """The ``wanted`` places of ``text`` by the ``size`` bytes that follow, and a few places more.

    ``text`` ends with its only smallest byte.
    """
    # A place is rising if its suffix is smaller than the next one: the next different byte tells.
    last_of_run = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    rises = np.append(text[last_of_run[:-1]] < text[last_of_run[1:]], False)
    rising = np.repeat(rises, np.diff(last_of_run, prepend=-1))
    # What is placed by its successor needs all places up to the next rising one, or the end.
    stops = np.flatnonzero(rising | (np.arange(len(text)) == len(text) - 1))
    places = np.flatnonzero(wanted)
    marks = np.zeros(len(text) + 1, np.int64)
    np.add.at(marks, places, 1)
    np.add.at(marks, stops[np.searchsorted(stops, places)] + 1, -1)
    needed = np.cumsum(marks[:-1]) > 0

    raw = text.tobytes()
    direct = sorted(np.flatnonzero(needed & rising).tolist(), key=lambda i: raw[i : i + size])
    direct = np.array(direct, np.int64)
    falling = needed & ~rising
    sizes = np.bincount(text[needed], minlength=256)
    heads = np.cumsum(sizes) - sizes
    first = heads.copy()
    order = np.zeros(int(sizes.sum()), np.int64)
    ends = heads + sizes
    own = np.bincount(text[direct], minlength=256)
    order[np.repeat(ends - own - (np.cumsum(own) - own), own) + np.arange(len(direct))] = direct
    if falling[-1]:
        order[heads[text[-1]]] = len(text) - 1
        heads[text[-1]] += 1
    for byte in np.flatnonzero(sizes):
        before = order[first[byte] : heads[byte]] - 1
        while len(before := before[before >= 0]) and len(before := before[falling[before] & (text[before] == byte)]):
            order[heads[byte] : heads[byte] + len(before)] = before
            heads[byte] += len(before)
            before = before - 1
        before = order[first[byte] : ends[byte]] - 1
        before = before[before >= 0]
        before = before[falling[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        counts = np.bincount(text[before], minlength=256)
        order[np.repeat(heads - (np.cumsum(counts) - counts), counts) + np.arange(len(before))] = before
        heads += counts
    return order


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to ``size``."""
    windows = np.lib.stride_tricks.sliding_window_view(text, size)
    out = np.zeros(len(a), np.int64)
    for k in range(0, len(a), 8192):
        differ = windows[a[k : k + 8192]] != windows[b[k : k + 8192]]
        at = differ.argmax(axis=1)
        out[k : k + 8192] = np.where(differ[np.arange(len(at)), at], at, size)
    return out


def repeated_places(segments: list[bytes], size: int) -> list[np.ndarray]:
    """For each segment, whether the string of ``size`` bytes at each of its places occurs at another place in any of them."""
    # UTF-8 has no byte 255, so bytes can move up by one and leave 0 to end each segment.
    text = np.frombuffer(b"\xff".join(segments) + b"\xff", np.uint8) + np.uint8(1)
    lengths = np.array([len(s) + 1 for s in segments])
    starts = np.cumsum(lengths) - lengths
    bounds = np.zeros(len(text) + 1, np.int64)
    counts = lengths - size
    np.add.at(bounds, starts, 1)
    np.add.at(bounds, starts + counts, -1)
    wanted = np.cumsum(bounds[:-1]) > 0
    order = suffix_order(text, wanted, size)
    order = order[wanted[order]]
    same = common_prefixes(text, order[:-1], order[1:], size) >= size
    repeated = np.zeros(len(text), bool)
    repeated[order[:-1][same]] = True
    repeated[order[1:][same]] = True
    return [repeated[s : s + n] for s, n in zip(starts, counts)]


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2] - edges[::2]


def _segments(texts: DataFrame, size: int, piece: int = PIECE) -> DataFrame:
    """The segments of whole texts, or of the places in the column ``asked`` if there is one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            data, offsets = buffer_of(part.column("text"))
            rows, before = np.arange(part.num_rows), np.zeros(part.num_rows, np.int64)
            if "asked" in part.schema.names:
                asked = part.column("asked")
                rows = np.repeat(rows, asked.value_lengths().to_numpy())
                asked = asked.flatten()
                before, lengths = asked.field("start").to_numpy(), asked.field("n").to_numpy() + size - 1
                data = data[ranges(offsets[rows] + before, lengths)]
                offsets = np.concatenate(([0], np.cumsum(lengths)))
            keys, starts, counts = segments_of(data, offsets, size, piece)
            own = np.searchsorted(offsets, starts, "right") - 1
            hashes = hash_spans(data, starts, starts + counts + size - 1)
            columns = [pa.array(x) for x in (keys.view(np.int64), hashes.view(np.int64), starts - offsets[own] + before[own], counts)]
            yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(rows[own])), *columns], ["row", "key", "segment", "start", "n"])

    return texts.mapInArrow(cut, "row long, key long, segment long, start long, n long")


def _shared(segments: DataFrame, folder: str) -> DataFrame:
    """The segments whose key occurs again."""
    segments = stored(segments, f"{folder}/segments")
    # Stored, so that the join below stands alone and Spark can split a frequent key.
    keys = stored(segments.groupBy("key").agg(F.count("*").alias("_all")).filter("_all > 1").select("key"), f"{folder}/keys")
    return stored(segments.join(keys, "key", "left_semi"), f"{folder}/shared")


def _crowded(segments: DataFrame, size: int) -> DataFrame:
    """The keys with too many different segments for one task."""
    taken = (F.first("n") + size - 1) * F.least(F.count("*"), F.lit(2))
    weights = segments.groupBy("key", "segment").agg(taken.alias("weight"))
    return weights.groupBy("key").agg(F.sum("weight").alias("weight")).filter(F.col("weight") > CROWDED).select("key")


def _with_bytes(wanted: DataFrame, size: int) -> DataFrame:
    """The bytes of the segments that each text is asked for."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            data, offsets = buffer_of(part.column("text"))
            asked = part.column("asked")
            rows = np.repeat(offsets[:-1], asked.value_lengths().to_numpy())
            asked = asked.flatten()
            starts = rows + asked.field("start").to_numpy()
            ends = starts + asked.field("n").to_numpy() + size - 1
            raw = data.tobytes()
            found = pa.array([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([*(asked.field(c) for c in ("key", "segment", "copies")), found], ["key", "segment", "copies", "bytes"])

    return wanted.mapInArrow(fetch, "key long, segment long, copies long, bytes binary")


def _repeats(segments: DataFrame, size: int) -> DataFrame:
    """The runs of repeated places in each segment; all segments of a key are in one partition, in order."""

    def solve(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        texts = [r[3] for r in rows for _ in range(min(r[2], 2))]
        firsts = np.cumsum([0] + [min(r[2], 2) for r in rows])
        flags = repeated_places(texts, size)
        out = []
        for (key, segment, _, _), k in zip(rows, firsts):
            out += [(key, segment, a, n) for a, n in zip(*(x.tolist() for x in runs(flags[k])))]
        columns = zip(*out) if out else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "segment", "at", "places"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, places = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "segment", "copies", "bytes"))):
                if places >= SORTED_TOGETHER and row[0] != held[-1][0]:
                    yield solve(held)
                    held, places = [], 0
                held.append(row)
                places += min(row[2], 2) * (len(row[3]) - size + 1)
        if held:
            yield solve(held)

    return segments.mapInArrow(sort, "key long, segment long, at long, places long")


def mark_repeats(docs: DataFrame, spark: SparkSession, size: int = SIZE) -> DataFrame:
    """``docs`` with ``kept``, the bytes of ``text`` outside repeated strings, and ``removed``, the runs cut out.

    A byte goes if any string of ``size`` bytes (``PIECE`` or more) over it
    also starts at another place of this or another row. ``removed`` lists
    ``start`` and ``length`` in bytes. Null texts count as empty, and texts
    shorter than ``size`` stay whole. Rows may repeat and ids may be null.
    Columns of ``docs`` with the names of the two new ones are replaced.
    """
    folder = new_run_dir(spark, "repeated-strings")
    docs = docs.drop("kept", "removed").withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), f"{folder}/docs")
    texts = numbered.select("row", "doc.text")
    piece = PIECE
    last = _shared(_segments(texts, size), f"{folder}/{piece}")
    segments = last.limit(0)
    while piece < size:
        crowded = stored(_crowded(last, size), f"{folder}/{piece}/crowded")
        if crowded.isEmpty():
            break
        segments = segments.unionByName(last.join(crowded, "key", "left_anti"))
        asked = last.join(crowded, "key", "left_semi").groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("asked"))
        piece = min(2 * piece, size)
        last = _shared(_segments(texts.join(asked, "row"), size, piece), f"{folder}/{piece}")
    whole = last if piece == size else last.limit(0)  # one string each, so equal ones need no sorting
    segments = segments if piece == size else segments.unionByName(last)
    distinct = segments.groupBy("key", "segment").agg(F.min(F.struct("row", "start", "n")).alias("place"), F.count("*").alias("copies"))
    asked = distinct.groupBy("place.row").agg(F.collect_list(F.struct("key", "segment", "copies", "place.start", "place.n")).alias("asked"))
    found = _with_bytes(texts.join(asked, "row").select("text", "asked"), size)
    repeats = stored(_repeats(found.repartition("key").sortWithinPartitions("key"), size), f"{folder}/repeats")
    span = F.struct((F.col("start") + F.col("at")).alias("start"), (F.col("places") + size - 1).alias("length"))
    equal = whole.groupBy("key", "segment").agg(F.count("*").alias("copies")).filter("copies > 1")
    strings = whole.join(equal, ["key", "segment"], "left_semi").select("row", F.struct("start", F.lit(size).cast("long").alias("length")).alias("span"))
    spans = segments.join(repeats, ["key", "segment"]).select("row", span.alias("span")).unionByName(strings)
    spans = spans.groupBy("row").agg(F.collect_list("span").alias("spans"))
    marked = numbered.join(spans, "row", "left").select("doc", "spans")
    doc = numbered.schema["doc"].dataType.simpleString()
    return marked.mapInArrow(_cut, f"doc {doc}, kept binary, removed array<struct<start:long,length:long>>").select("doc.*", "kept", "removed")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spans of each text and take them out."""
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column("doc").field("text"), batch.column("spans").to_pylist()):
            text = text.as_buffer().to_pybytes()
            merged: list[dict[str, int]] = []
            for span in sorted(spans or [], key=lambda s: s["start"]):
                end = span["start"] + span["length"]
                if merged and span["start"] <= merged[-1]["start"] + merged[-1]["length"]:
                    merged[-1]["length"] = max(merged[-1]["length"], end - merged[-1]["start"])
                else:
                    merged.append(span)
            ends = [0, *(s["start"] + s["length"] for s in merged)]
            kept.append(b"".join(text[a:b] for a, b in zip(ends, [*(s["start"] for s in merged), len(text)])))
            removed.append(merged)
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(_SPAN))], ["doc", "kept", "removed"])


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without byte strings that occur elsewhere, as sizes and a digest."""
    marked = mark_repeats(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), spark)
    return marked.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        (F.octet_length("text") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
