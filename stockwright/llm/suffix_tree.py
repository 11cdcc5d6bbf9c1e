"""Scoring texts with a probabilistic suffix tree over words.

The tree's states are the runs of words that may stand before a word. A run
becomes a state if it is frequent enough and if what follows it differs enough
from what follows the run without its first word. A word's probability comes
from the longest state before it, smoothed by the shorter ones: the more
different words follow a state, the more the shorter ones count. The shortest
state, with no words, gives each word its own frequency.

The tree is as large as the corpus demands and never lies in one place. Texts
are cut into slices. A slice sends the runs it needs, each once, to the tasks
that sum them up over all slices, and gets back the sums. Everything a state
needs is such a sum over the places where it occurs, so a few of these
exchanges learn the tree and score all texts. A frequent word costs a slice no
more than a rare one.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .graphs import stored
from .textbytes import LOWER, SPACE, buffer_of, hash_spans, mix, spans, text_slices

DEPTH = 2  # words in the longest state
MIN_COUNT = 10
MIN_DIVERGENCE = 0.01  # nats

SLICE_BYTES = 4 << 20
BUCKET_TOKENS = 4 << 20

_END = np.uint64(0)  # stands for the end of a text, and for what lies before its first word
_ROOT, _NEXT = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))
_STATE = np.uint64(1)
_UNIT = 2.0**32  # fractions are sent as whole numbers of 1 / _UNIT, which take half the room

MEASURES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"

Question = tuple[np.ndarray, np.ndarray]
Part = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _settle(keys: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """What is told of the summed values under each key.

    Runs have even keys and get their sums. States have odd ones and get only
    how much the shorter states count beside them: the number of different
    words that follow, or 0 if the state is dropped.
    """
    gains, kinds = sums
    weights = np.where(gains >= MIN_DIVERGENCE * _UNIT, np.rint(kinds / _UNIT), 0)
    return np.where(keys & _STATE > 0, [weights, np.zeros(len(keys))], sums)


def _ask(*parts: Part) -> Generator[Question, np.ndarray, list[np.ndarray]]:
    """Sums over all slices of two values under each key, for parts of keys, first values, second values and ``sent``.

    No key repeats. Where ``sent`` is false, this slice alone has values.
    """
    keys, sent = (np.concatenate([part[k] for part in parts]) for k in (0, 3))
    values = np.concatenate([np.array(part[1:3], float) for part in parts], axis=1)
    order = np.flatnonzero(sent)
    order = order[np.argsort(keys[order], kind="stable")]
    answers = yield keys[order], values[:, order]
    values = _settle(keys, values)
    values[:, order] = answers
    return np.split(values, np.cumsum([len(part[0]) for part in parts])[:-1], axis=1)


def score_slice(
    words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, learn: np.ndarray, depth: int
) -> Generator[Question, np.ndarray, list[np.ndarray]]:
    """Learn from the texts of a slice and score them, asking for sums over all slices on the way.

    ``tokens`` are indices into the hashes ``words``; each text ends with the
    end token and has ``lengths`` tokens. ``learn`` tells which texts to learn
    from. Yields ``depth + 2`` questions and returns the columns of ``MEASURES``.

    Runs are counted from short to long, and so are the slices that hold them.
    A run is in no other slice if one of its parts is in no other, and what
    follows a rare run is not needed. So most runs need not be asked for.
    States are asked for one question after the runs that follow them.
    """
    n = len(tokens)
    stream = np.concatenate(([np.flatnonzero(words == _END)[0]], tokens))
    room = np.concatenate(([0], np.arange(1, n + 1) - np.repeat(np.cumsum(lengths) - lengths, lengths)))
    learned = np.concatenate(([0.0], np.repeat(learn.astype(float), lengths)))

    # The runs of k words, which of them ends at each place, and how often the training texts hold it.
    runs, at, own = mix(words + _NEXT) << _STATE, stream, np.bincount(stream, learned, len(words))
    root, one = np.array([_ROOT << _STATE]), np.ones(1)
    (count, holders), (total, _) = yield from _ask((runs, own, np.ones(len(runs)), runs == runs), (root, own.sum(keepdims=True), one, one > 0))
    shared, here, shorter = holders > 1, count[at], np.full(n + 1, total[0])
    single, seen = here[1:], own > 0
    states = (root | _STATE, one * _UNIT, np.rint((own[seen] / count[seen]).sum(keepdims=True) * _UNIT), one > 0)
    levels, weights = [], []
    for k in range(1, depth + 1):
        place = np.flatnonzero((room[1:] >= k) & (here[:-1] >= MIN_COUNT)) + 1
        state = at[place - 1]
        longer, which = np.unique(mix(runs[state] * _NEXT + words[stream[place]]) << _STATE, return_inverse=True)
        sent = np.zeros(len(longer), bool)
        sent[which] = shared[state] & shared[at[place]]
        (grown, holders), found = yield from _ask((longer, np.bincount(which, learned[place], len(longer)), np.ones(len(longer)), sent), states)
        weights.append(found[0])
        after, size = grown[which], count[state]
        levels.append((place, state, after, size))
        known = learned[place] > 0
        gain = np.log(after[known] / size[known] / (here[place[known]] / shorter[place[known] - 1])) / size[known]
        gains, kinds = (np.rint(np.bincount(state[known], v, len(runs)) * _UNIT) for v in (gain, 1 / after[known]))
        states = (runs | _STATE, gains, kinds, shared & (count >= MIN_COUNT))
        runs, count, shared = longer, grown, holders > 1
        at, here, shorter = np.zeros(n + 1, np.int64), np.zeros(n + 1), here
        at[place], here[place] = which, after
    (last,) = yield from _ask(states)
    weights.append(last[0])
    p = (single + 0.5) / (total[0] + 0.5 * (weights[0][0] + 1))
    starts = np.cumsum(lengths) - lengths
    base = np.add.reduceat(np.log10(p), starts)
    for (place, state, after, size), weight in zip(levels, weights[1:]):
        kept = weight[state] > 0
        place, more = place[kept] - 1, weight[state[kept]]
        p[place] = (after[kept] + more * p[place]) / (size[kept] + more)
    known = np.add.reduceat((single > 0).astype(np.int64), starts)
    return [lengths, known, np.full(len(lengths), round(total[0])), base, np.add.reduceat(np.log10(p), starts)]


def _pack(values: np.ndarray) -> bytes:
    """Values compressed with the bytes of equal weight side by side."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, dtype: type, n: int) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(dtype)[:, 0]


def _slices(docs: DataFrame) -> DataFrame:
    """One row per slice: ids of its texts, whether to learn from them, their lengths, words and tokens."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"slice long, doc_id array<{id_type}>, held_out array<boolean>, lengths array<long>, n long, words binary, tokens binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in text_slices(batches, "text", SLICE_BYTES):
            data, offsets = buffer_of(part.column("text"))
            data = LOWER[data]
            starts, ends, rows = spans(data, offsets, SPACE)
            per_text = np.bincount(rows, minlength=part.num_rows)
            hashes = np.insert(hash_spans(data, starts, ends), np.cumsum(per_text), _END)
            words, tokens, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            frequent = np.argsort(-counts, kind="stable")  # small numbers for frequent words compress well
            rank = np.empty(len(words), np.uint32)
            rank[frequent] = np.arange(len(words))
            row = [number, part.column("doc_id").to_pylist(), part.column("held_out").to_pylist(), per_text + 1, len(words), _pack(np.diff(words[frequent], prepend=np.uint64(0))), _pack(rank[tokens])]
            types = [pa.int64(), pa.list_(part.schema.field("doc_id").type), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], ["slice", "doc_id", "held_out", "lengths", "n", "words", "tokens"])
            number += 1

    return docs.select("doc_id", "text", "held_out").mapInArrow(cut, schema)


def _replay(rows: pa.Table, depth: int, steps: int) -> tuple[dict, Question | list[np.ndarray]]:
    """A slice, and its next question after ``steps`` answers or, if it has none left, its measures."""
    table = rows.to_pylist()
    own = next(r for r in table if r["tokens"] is not None)
    answers = sorted((r for r in table if r["tokens"] is None), key=lambda r: (r["step"], r["bucket"]))
    lengths = np.array(own["lengths"])
    words = np.cumsum(_unpack(own["words"], np.uint64, own["n"]), dtype=np.uint64)
    talk = score_slice(words, _unpack(own["tokens"], np.uint32, int(lengths.sum())), lengths, ~np.array(own["held_out"], bool), depth)
    question = next(talk)
    try:
        for step in range(steps):
            parts = [_unpack(r["totals"], np.int64, 2 * r["n"]).reshape(2, -1) for r in answers if r["step"] == step]
            question = talk.send(np.concatenate([np.zeros((2, 0)), *parts], axis=1))
    except StopIteration as end:
        return own, end.value
    return own, question


def score_texts(docs: DataFrame, folder: str, depth: int = DEPTH) -> DataFrame:
    """``doc_id``, ``held_out`` and the measures of every text, learned from the texts not held out.

    ``docs`` has ``doc_id``, ``text`` and ``held_out`` (not null); other columns
    are ignored. Every row gives one row, also if ids are null or repeat or
    texts are equal. A null text counts as empty: its only token is the end.
    ``score`` is the log10 probability of the text and ``base_score`` the one
    that single word frequencies give. Without any training text both are 0.
    An empty table gives an empty result. ``folder`` takes the slices and sums.
    """
    slices = stored(_slices(docs), f"{folder}/slices")
    size = slices.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets = size // BUCKET_TOKENS + 1

    def ask(rows: pa.Table) -> pa.Table:
        own, (keys, values) = _replay(rows, depth, step)
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
        parts = [
            (own["slice"], int(bucket[a]), int(b - a), _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(values[:, a:b].astype(np.int64).ravel()))
            for a, b in zip(cuts[:-1], cuts[1:])
        ]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        return pa.table([pa.array([p[k] for p in parts], t) for k, t in enumerate(types)], ["slice", "bucket", "n", "keys", "totals"])

    def ask_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield from ask(pa.Table.from_batches([batch.slice(k, 1)])).to_batches()

    def add_up(rows: pa.Table) -> pa.Table:
        sizes = rows.column("n").to_numpy()
        keys = np.concatenate([np.cumsum(_unpack(x.as_buffer(), np.uint64, n), dtype=np.uint64) for x, n in zip(rows.column("keys"), sizes)])
        values = np.concatenate([_unpack(x.as_buffer(), np.int64, 2 * n).reshape(2, n) for x, n in zip(rows.column("totals"), sizes)], axis=1)
        distinct, at = np.unique(keys, return_inverse=True)
        sums = np.array([np.bincount(at, v, len(distinct)) for v in values])
        totals = np.split(_settle(distinct, sums)[:, at], np.cumsum(sizes)[:-1], axis=1)
        return rows.drop(["keys", "totals"]).append_column("totals", pa.array([_pack(x.astype(np.int64).ravel()) for x in totals], pa.binary()))

    def measure(rows: pa.Table) -> pa.Table:
        own, measures = _replay(rows, depth, depth + 2)
        ids = pa.array(own["doc_id"], rows.schema.field("doc_id").type.value_type)
        return pa.table([ids, pa.array(own["held_out"]), *map(pa.array, measures)], names)

    asked, answered = "slice long, bucket long, n long, keys binary, totals binary", "slice long, bucket long, n long, totals binary"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {id_type}, held_out boolean, {MEASURES}"
    names = [part.split()[0] for part in result.split(", ")]
    rows = slices
    for step in range(depth + 2):
        questions = slices.mapInArrow(ask_first, asked) if step == 0 else rows.groupBy("slice").applyInArrow(ask, asked)
        answers = stored(questions.groupBy("bucket").applyInArrow(add_up, answered), f"{folder}/sums-{step}")
        rows = rows.unionByName(answers.withColumn("step", F.lit(step)), allowMissingColumns=True)
    return rows.groupBy("slice").applyInArrow(measure, result)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The suffix tree's score of every document beside that of single word frequencies; a fifth is not learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, new_run_dir(spark, "suffix-tree"))
