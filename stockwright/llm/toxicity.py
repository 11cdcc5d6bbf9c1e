"""Toxic spans tagged by a linear-chain conditional random field.

Only documents are labelled, so token labels are derived first: in a toxic
document, a token is toxic if the token itself or one of its beginnings is far
more frequent in toxic documents than in others. The field then learns, from
hashed tokens and their beginnings, how likely a token is toxic given its
neighbours in the line. Forward-backward gives each token's probability, and
the most likely toxic token decides the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .textbytes import LOWER, buffer_of, hash_spans, mix, spans, text_slices

# Labelled documents of each class that the field is fitted on, at most.
FIT_DOCUMENTS = 800

FEATURE_BITS = 21
BEGINNINGS = (4, 5, 6)  # bytes
# A feature is typical of toxic texts if it stands in so many settings per text, and in so many times as many as elsewhere.
MIN_SETTINGS = 0.03
MIN_ODDS = 20.0
PASSES = 25

# Letters, digits and all non-ASCII bytes make up tokens; the rest separates them.
_GAP = np.ones(256, dtype=bool)
_GAP[128:] = False
for _first, _last in ("09", "AZ", "az"):
    _GAP[ord(_first) : ord(_last) + 1] = False


@dataclass
class Tokens:
    """The tokens of a slice of texts: byte spans, text row, first token of each line, and hashed features."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    lines: np.ndarray
    features: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    data, offsets = buffer_of(texts)
    low = LOWER[data]
    starts, ends, rows = spans(low, offsets, _GAP)
    hashes = [hash_spans(low, starts, ends)]
    for k in BEGINNINGS:
        hashes.append(mix(hash_spans(low, starts, np.minimum(ends, starts + k)) + np.uint64(k)))
    features = np.stack([h >> np.uint64(64 - FEATURE_BITS) for h in hashes], axis=1).astype(np.int64)
    line = np.searchsorted(np.flatnonzero(data == ord("\n")), starts)
    new = np.ones(len(starts), bool)
    new[1:] = (line[1:] != line[:-1]) | (rows[1:] != rows[:-1])
    return Tokens(starts - offsets[rows], ends - offsets[rows], rows, np.flatnonzero(new), features)


@dataclass
class ChainField:
    """Two tags per token; ``weights`` score tag 1 by feature, ``steps[a, b]`` the change from tag a to tag b."""

    weights: np.ndarray
    steps: np.ndarray

    def messages(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Odds of tag 1 from the token itself, from what stands before (with itself), and from what follows.

        All lines advance together, one token per step, longest lines first.
        """
        own = np.exp(np.clip(self.weights[tokens.features].sum(axis=1) + self.weights[-1], -30, 30)).astype(np.float64)
        t = np.exp(self.steps)
        sizes = np.diff(np.append(tokens.lines, len(own)))
        order = np.argsort(-sizes, kind="stable")
        firsts, sizes = tokens.lines[order], sizes[order]
        live = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1 if len(sizes) else 1), "right")
        before, after = own.copy(), np.ones_like(own)
        for k in range(1, len(live)):
            at = firsts[: live[k]] + k
            r = before[at - 1]
            before[at] *= (t[0, 1] + r * t[1, 1]) / (t[0, 0] + r * t[1, 0])
        for k in range(len(live) - 1, 0, -1):
            at = firsts[: live[k]] + k
            s = own[at] * after[at]
            after[at - 1] = (t[1, 0] + t[1, 1] * s) / (t[0, 0] + t[0, 1] * s)
        return own, before, after

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Probability of tag 1 for each token."""
        _, before, after = self.messages(tokens)
        odds = before * after
        return odds / (1 + odds)

    def fit(self, tokens: Tokens, tags: np.ndarray) -> None:
        """Gradient ascent on the likelihood of ``tags`` with a step size per weight."""
        self.weights[-1] = np.log((tags.sum() + 1) / (len(tags) + 2))
        inner = np.ones(len(tags), bool)
        inner[tokens.lines] = False
        later = np.flatnonzero(inner)
        seen = np.zeros((2, 2))
        np.add.at(seen, (tags[later - 1], tags[later]), 1)
        squares, step_squares = np.full(len(self.weights), 1e-6), np.full((2, 2), 1e-6)
        for _ in range(PASSES):
            own, before, after = self.messages(tokens)
            odds = before * after
            miss = tags - odds / (1 + odds)
            slope = sum(np.bincount(column, miss, len(self.weights)) for column in tokens.features.T)
            slope -= 0.05 * self.weights
            slope[-1] = 0.0  # stays at the share of toxic tokens, which unseen words then get
            squares += slope**2
            self.weights += 0.5 * slope / np.sqrt(squares)
            r, s, t = before[later - 1], own[later] * after[later], np.exp(self.steps)
            pairs = np.array([[np.full_like(r, t[0, 0]), t[0, 1] * s], [t[1, 0] * r, t[1, 1] * r * s]])
            step = seen - (pairs / pairs.sum(axis=(0, 1))).sum(axis=2) - 0.05 * self.steps
            step_squares += step**2
            self.steps += 0.1 * step / np.sqrt(step_squares)


def derive_tags(tokens: Tokens, toxic: np.ndarray) -> np.ndarray:
    """1 for tokens of toxic texts with a feature that is typical of toxic texts, else 0.

    A feature is counted once for each token it follows, so that passages
    copied from text to text don't make their words typical.
    """
    size = 1 << FEATURE_BITS
    before = np.concatenate(([0], tokens.features[:-1, 0]))

    def settings(label: int) -> np.ndarray:
        own = toxic[tokens.rows] == label
        pairs = np.sort((tokens.features[own] * size + before[own, None]).ravel())
        return np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] // size, minlength=size)

    a, b = settings(1), settings(0)
    n_toxic, n_clean = toxic.sum(), len(toxic) - toxic.sum()
    odds = (a + 0.1) * max(n_clean, 1) / ((b + 0.1) * max(n_toxic, 1))
    typical = (a >= np.maximum(5, MIN_SETTINGS * n_toxic)) & (odds >= MIN_ODDS)
    return (typical[tokens.features].any(axis=1) & (toxic[tokens.rows] == 1)).astype(np.int64)


def fit_field(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ChainField:
    """Learn from ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``), at most ``fit_documents`` ids of each class.

    The ids are those that hash lowest. Null labels are left out; without any
    labelled document every token is as likely toxic as not.
    """
    docs = docs.select("doc_id", "text")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches)
        if not sample.num_rows:
            return
        tokens = tokenize(sample.column("text").combine_chunks())
        tags = derive_tags(tokens, sample.column("toxic").to_numpy())
        # Most features occur nowhere in the sample, and their weights stay 0.
        used, own = np.unique(tokens.features, return_inverse=True)
        field = ChainField(np.zeros(len(used) + 1), np.zeros((2, 2)))
        field.fit(replace(tokens, features=own.reshape(tokens.features.shape)), tags)
        row = [x.tobytes() for x in (used, field.weights, field.steps)]
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in row], ["used", "weights", "steps"])

    chosen = [labels.filter(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents) for t in (0, 1)]
    # A few thousand ids at most.
    parts = [docs.join(F.broadcast(ids.select("doc_id", "toxic")), "doc_id") for ids in chosen]
    sample = parts[0].unionByName(parts[1]).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("long"))
    # The sample is small enough for one task, which spares the driver its memory. Sorted, so that every run learns the same.
    sample = sample.repartition(1).sortWithinPartitions("toxic", "doc_id", "text")
    learned = sample.mapInArrow(fit, "used binary, weights binary, steps binary").first()
    field = ChainField(np.zeros((1 << FEATURE_BITS) + 1), np.zeros((2, 2)))
    if learned:
        weights = np.frombuffer(learned["weights"])
        field.weights[np.frombuffer(learned["used"], np.int64)] = weights[:-1]
        field.weights[-1] = weights[-1]
        field.steps[:] = np.frombuffer(learned["steps"]).reshape(2, 2)
    return field


def tag_toxicity(docs: DataFrame, field: ChainField) -> DataFrame:
    """``docs`` with ``toxic_score`` (0 to 1) and ``toxic_spans``, the byte ranges of tokens more likely toxic than not.

    Null and empty texts score 0. Columns already named so are replaced.
    """
    kept = docs.drop("toxic_score", "toxic_spans").withColumn("text", F.col("text").cast("string"))
    weights = ChainField(field.weights.astype(np.float32), field.steps)
    empty = "cast(0 as double) as toxic_score", "cast(array() as array<struct<start:int,end:int>>) as toxic_spans"
    schema = kept.selectExpr("*", *empty).schema
    span = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 2 << 20):
            tokens = tokenize(part.column("text"))
            toxic = weights.marginals(tokens)
            scores = np.zeros(part.num_rows)
            np.maximum.at(scores, tokens.rows, toxic)
            found: list[list[dict]] = [[] for _ in range(part.num_rows)]
            for k in np.flatnonzero(toxic >= 0.5):
                found[tokens.rows[k]].append({"start": tokens.starts[k], "end": tokens.ends[k]})
            columns = [*part.columns, pa.array(scores), pa.array(found, span)]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "toxic_score", "toxic_spans"])

    return kept.mapInArrow(tag, schema)


def _fifth(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def learn_toxicity(spark: SparkSession, tables: str) -> ChainField:
    """The field learned from ``labels``, leaving out the fifth of the documents kept for testing."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    return fit_field(docs, labels.filter(_fifth() != 0))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, and whether it was kept from learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return tag_toxicity(docs, learn_toxicity(spark, tables)).select(
        "doc_id",
        F.coalesce(_fifth() == 0, F.lit(False)).alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"),
    )
