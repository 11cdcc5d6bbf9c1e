"""Ranked search of all documents for a set of query texts, as products of dense matrices.

The terms of the queries form a compact vocabulary. One pass over the
documents keeps, per document, the vocabulary terms it holds with their
counts. Scores are then the product of a tile of queries (how often each asks
for a term) and a tile of documents (what each term adds to a document's
score). All factors are whole numbers and the sums of one product stay below
2^53, so float64 multiplication gives exact scores. Every task keeps the best
documents per query, ties at the border included, and Spark ranks those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import new_run_dir
from .graphs import stored
from .textbytes import LOWER, buffer_of, hash_spans, spans, text_slices

# Bytes between terms: everything in ASCII but digits and letters.
GAP = np.ones(256, dtype=bool)
GAP[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

BEST = 20
# Query text searched for in one pass; more is searched in several.
BLOCK_BYTES = 4 << 20
# Entries of one dense tile, 32 MB of float64.
TILE = 4 << 20
EXACT = 2**53
# No term adds more than its weight times this to a score.
MOST_IMPACT = 10**6


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, with A-Z lowered, and the row each is in."""
    data, offsets = buffer_of(texts)
    data = LOWER[data]
    starts, ends, rows = spans(data, offsets, GAP)
    return hash_spans(data, starts, ends), rows


def query_tiles(rows: np.ndarray, terms: np.ndarray, n_queries: int) -> list[tuple[range, np.ndarray, np.ndarray, np.ndarray]]:
    """Consecutive queries whose dense matrix over their own terms fits a tile.

    ``rows`` and ``terms`` are the query and vocabulary place of every term.
    Each tile is its queries, its terms, and the query and term of each occurrence.
    """
    bounds = np.searchsorted(rows, np.arange(n_queries + 1))
    tiles, first = [], 0
    while first < n_queries:
        last = min(first + 256, n_queries)
        while last - first > 1 and (last - first) * (bounds[last] - bounds[first]) > TILE:
            last = first + (last - first) // 2
        own = slice(bounds[first], bounds[last])
        vocabulary, at = np.unique(terms[own], return_inverse=True)
        tiles.append((range(first, last), vocabulary, rows[own] - first, at))
        first = last
    return tiles


def exact_parts(counts: np.ndarray, most: int) -> list[np.ndarray]:
    """Matrices that add up to ``counts`` and whose rows each sum to ``most`` at most."""
    upto = np.concatenate((np.zeros((len(counts), 1), np.int64), np.cumsum(counts, axis=1)), axis=1)
    parts = range(0, max(int(upto[:, -1].max(initial=0)), 1), most)
    return [np.diff(np.clip(upto, low, low + most), axis=1).astype(np.float64) for low in parts]


def best_of(queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, best: int) -> np.ndarray:
    """Places of each query's ``best`` entries, by descending score and ascending id."""
    order = np.lexsort((ids, -scores, queries))
    ranked = queries[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < best]


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            hashes, rows = terms_of(part.column("text"))
            sizes = np.bincount(rows, minlength=part.num_rows)
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            held, counts = np.unique(rows[known] * len(vocabulary) + at[known], return_counts=True)
            bounds = pa.array(np.searchsorted(held, np.arange(part.num_rows + 1) * len(vocabulary)), pa.int32())
            columns = [part.column("doc_id"), pa.array(sizes, pa.int64())]
            for values in (held % len(vocabulary), counts):
                columns.append(pa.ListArray.from_arrays(bounds, pa.array(values, pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(match, "doc_id long, n_terms long, terms array<long>, counts array<long>")


def _statistics(postings: DataFrame, n_vocabulary: int) -> np.ndarray:
    """Documents holding each vocabulary term, then documents with terms, then all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_vocabulary + 2, np.int64)
        for batch in batches:
            held[:-2] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_vocabulary)
            sizes = batch.column("n_terms").to_numpy()
            held[-2:] += (int((sizes > 0).sum()), int(sizes.sum()))
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["at", "n"])

    out = np.zeros(n_vocabulary + 2, np.int64)
    # One row per vocabulary term, which BLOCK_BYTES bounds.
    held = postings.select("terms", "n_terms").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out[held.column("at").to_numpy()] = held.column("n").to_numpy()
    return out


def _scored(postings: DataFrame, names: pa.Array, schema: StructType, tiles: list, statistics: np.ndarray, best: int) -> DataFrame:
    n_docs, n_terms = int(statistics[-2]), int(statistics[-1])
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * statistics[:-2] + 1))).astype(np.int64)
    most = EXACT // (MOST_IMPACT * max(int(weights.max(initial=1)), 1))

    def tile_scores(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query, score and document place of the entries that may be among the best."""
        lists = batch.column("terms")
        terms, counts = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
        bounds = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        docs = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        length = 75 + (25 * batch.column("n_terms").to_numpy() * n_docs) // n_terms
        impacts = weights[terms] * ((10**9 * counts) // (1000 * counts + 12 * length[docs]))
        place = np.full(len(weights), -1)
        for queries, vocabulary, rows, at in tiles:
            asked = np.zeros((len(queries), len(vocabulary)), np.int64)
            np.add.at(asked, (rows, at), 1)
            parts = exact_parts(asked, most)
            place[vocabulary] = np.arange(len(vocabulary))
            step = min(max(TILE // max(len(vocabulary), len(queries), 1), 1), 2048)
            for low in range(0, batch.num_rows, step):
                high = min(low + step, batch.num_rows)
                own = slice(bounds[low], bounds[high])
                column = place[terms[own]]
                dense = np.zeros((len(vocabulary), high - low))
                dense[column[column >= 0], docs[own][column >= 0] - low] = impacts[own][column >= 0]
                scores = sum((part @ dense).astype(np.int64) for part in parts)
                least = np.ones(len(queries), np.int64)
                if high - low > best:
                    least = np.maximum(np.partition(scores, -best, axis=1)[:, -best], 1)
                query, doc = np.nonzero(scores >= least[:, None])
                yield query + queries[0], scores[query, doc], doc + low
            place[vocabulary] = -1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            found = [(query, scores, ids[doc]) for query, scores, doc in tile_scores(batch)]
            kept = [np.concatenate((old, *new)) for old, new in zip(kept, zip(*found))] if found else kept
            order = best_of(*kept, best)
            kept = [column[order] for column in kept]
        query, scores, ids = kept
        yield pa.RecordBatch.from_arrays([names.take(pa.array(query)), pa.array(ids), pa.array(scores)], schema.names)

    return postings.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(score, schema)


def search(docs: DataFrame, items: DataFrame, spark: SparkSession, best: int = BEST) -> DataFrame:
    """The ``best`` documents (``doc_id``, ``text``) for each query of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; documents
    that hold none of the item's terms are left out. Equal scores rank by
    ascending id. Null and empty texts have no terms. Rows of ``items`` that
    share an id are one query with the terms of their different texts.
    Documents that share an id are ranked each for itself; those with a null id
    count in the statistics but are not returned. No documents or no items give
    no rows.
    """
    items = items.select("item_id", F.col("text").cast("string"))
    schema = StructType([items.schema["item_id"], StructField("doc_id", LongType()), StructField("score", LongType())])
    items = items.groupBy("item_id").agg(F.concat_ws(" ", F.array_sort(F.collect_set("text"))).alias("text"))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    held = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-held // BLOCK_BYTES)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        hashes, rows = terms_of(own.column("text").combine_chunks())
        vocabulary, terms = np.unique(hashes, return_inverse=True)
        if not len(vocabulary):
            continue
        postings = stored(_postings(docs, vocabulary), f"{new_run_dir(spark, 'search')}/postings")
        statistics = _statistics(postings, len(vocabulary))
        tiles = query_tiles(rows, terms, own.num_rows)
        found = found.unionByName(_scored(postings, own.column("item_id").combine_chunks(), schema, tiles, statistics, best))
    ranks = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", ranks).filter(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return search(docs, spark.read.parquet(f"{tables}/benchmark.parquet"), spark)
