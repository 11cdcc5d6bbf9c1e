"""How far the sources of each language differ in their use of words, and in which words.

Word counts become shares of a billion, smoothed so that no share is zero.
The distance of two sources is the sum of their differences over all kept
terms. A source meets only the peers that hold its own terms: it looks each
term up in an index from terms to sources and adds the differences into one
array over all its peers. Terms that one or both lack have the same smoothed
share everywhere, so they are added in closed form.

The index is cut into blocks of terms and the sources into tiles, so a task
holds a bounded part of both; sums of blocks are added by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .graphs import stored
from .textbytes import LOWER, buffer_of, hash_spans, mix, ranges, spans, text_slices

# Bytes between terms: everything in ASCII but letters.
GAP = np.ones(256, dtype=bool)
GAP[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

MIN_DOCS = 30
PRIOR = 5
SCALE = 10**9
TOP_TERMS = 50

BLOCK_ENTRIES = 1_000_000
TILE_SOURCES = 256


def share(count, total, n_terms: int):
    """``1 + floor(SCALE * (count + PRIOR) / (total + PRIOR * n_terms))``, in steps that stay within 64 bits."""
    whole = np.maximum(np.asarray(total, np.int64) + PRIOR * n_terms, 1)
    high, rest = np.divmod((np.asarray(count, np.int64) + PRIOR) * 10**6, whole)
    return 1 + high * (SCALE // 10**6) + rest * (SCALE // 10**6) // whole


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of every term per ``lang`` and ``source``, and the ``docs`` that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 8 << 20):
            data, offsets = buffer_of(part.column("text"))
            data = LOWER[data]
            starts, ends, rows = spans(data, offsets, GAP)
            if not len(starts):
                continue
            lang, source = (part.column(c).dictionary_encode().indices.to_numpy().astype(np.uint64) for c in ("lang", "source"))
            keys = mix(hash_spans(data, starts, ends) + mix((lang << np.uint64(32)) + source + np.uint64(1))[rows])
            order = np.argsort(keys, kind="stable")
            new_key = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
            new_doc = new_key | np.concatenate(([True], rows[order][1:] != rows[order][:-1]))
            heads = np.flatnonzero(new_key)
            first = order[heads]
            sizes = ends[first] - starts[first]
            text = data[ranges(starts[first], sizes)]
            bounds = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            terms = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(text))
            own = pa.array(rows[first])
            columns = [part.column("lang").take(own), part.column("source").take(own), terms]
            columns += [pa.array(np.diff(np.append(heads, len(order)))), pa.array(np.add.reduceat(new_doc.astype(np.int64), heads))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    partial = docs.select("text", "lang", "source").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def peer_distances(source: np.ndarray, term: np.ndarray, p: np.ndarray, base: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Distance of each of the sources ``rows`` to every source, over the terms that the index holds.

    The index lists ``source``, ``term`` and share ``p``, sorted by term;
    ``base`` is each source's share of a term it lacks.
    """
    n_terms = int(term[-1]) + 1 if len(term) else 0
    bounds = np.searchsorted(term, np.arange(n_terms + 1))
    # Shares sorted per source with running sums, for distances to one level.
    levels = np.sort((source << 31) | p)
    upto = np.concatenate(([0], np.cumsum(levels & (2**31 - 1))))
    ends = np.searchsorted(levels, np.arange(len(base) + 1) << 31)
    by_source = np.argsort(source, kind="stable")

    def to_level(of: np.ndarray, level: np.ndarray) -> np.ndarray:
        """Sum of the distances of the shares of source ``of`` to ``level``."""
        at = np.searchsorted(levels, (of << 31) | level)
        low, high = ends[of], ends[of + 1]
        return upto[high] + upto[low] - 2 * upto[at] + (2 * at - low - high) * level

    everyone = np.arange(len(base))
    held = np.diff(ends)
    out = np.zeros((len(rows), len(base)), np.int64)
    for k, g in enumerate(rows):
        own = by_source[ends[g] : ends[g + 1]]
        found = bounds[term[own] + 1] - bounds[term[own]]
        at = ranges(bounds[term[own]], found)
        peer, mine, theirs = source[at], np.repeat(p[own], found), p[at]
        both = np.abs(mine - theirs) - np.abs(mine - base[peer]) - np.abs(base[g] - theirs) + np.abs(base[g] - base[peer])
        # Shares of one source add up to little more than SCALE, so the sums are exact in float64.
        out[k] = np.bincount(peer, both, len(base)).astype(np.int64)
        out[k] += to_level(np.full(len(base), g), base) + to_level(everyone, np.full(len(base), base[g]))
        out[k] += (n_terms - held[g] - held) * np.abs(base[g] - base)
    return out


def _audit_block(top: int):
    def audit(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        is_source = block.column("term").is_null()
        sources = block.filter(is_source)
        index = block.filter(pc.invert(is_source))
        names = sources.column("source").combine_chunks()
        lang, n_terms, lang_total = (sources.column(c)[0].as_py() for c in ("lang", "n_terms", "lang_total"))
        totals = sources.column("n").to_numpy()
        words = index.column("term").unique()
        words = words.take(pc.sort_indices(words.cast(pa.binary())))
        term = pc.index_in(index.column("term"), words).to_numpy().astype(np.int64)
        source = pc.index_in(index.column("source"), names).to_numpy().astype(np.int64)
        order = np.lexsort((source, term))
        term, source, n = term[order], source[order], index.column("n").to_numpy()[order]
        p = share(n, totals[source], n_terms)
        rows = np.flatnonzero(sources.column("own").to_numpy(zero_copy_only=False))
        far = peer_distances(source, term, p, share(0, totals, n_terms), rows)
        a, b = np.nonzero(rows[:, None] != np.arange(len(names)))
        parts = [(rows[a], names.take(pa.array(b)), far[a, b], "pair")]

        usual = share(np.bincount(term, n, len(words)).astype(np.int64), lang_total, n_terms)
        more = p - usual[term]
        at = np.flatnonzero((more > 0) & np.isin(source, rows))
        at = at[np.lexsort((term[at], -more[at], source[at]))]
        at = at[np.arange(len(at)) - np.searchsorted(source[at], source[at]) < top]
        parts.append((source[at], words.take(pa.array(term[at])), more[at], "term"))
        return pa.concat_tables(
            pa.table(
                [pa.array([lang] * len(of), pa.string()), names.take(pa.array(of)), pa.array([part] * len(of), pa.string()), item, pa.array(value)],
                ["lang", "source", "part", "item", "value"],
            )
            for of, item, value, part in parts
        )

    return audit


def source_divergence(docs: DataFrame, spark: SparkSession, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms each source overuses.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as ''. Terms
    are kept if ``min_docs`` documents of the language hold them. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: for part
    'pair' the item is every other source of the language, for part 'term' one
    of the ``top`` terms whose share is above the language's. Sources without
    terms are compared too; an empty table gives no rows. Repeated rows count
    each time.
    """
    folder = new_run_dir(spark, "source-divergence")
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = stored(term_counts(docs), f"{folder}/counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs).select("lang", "term")
    index = stored(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n"), f"{folder}/index")

    groups = docs.select("lang", "source").distinct().join(index.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    groups = stored(groups.fillna(0, "n"), f"{folder}/sources")
    langs = groups.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("source").alias("n_sources"))
    sizes = index.groupBy("lang").agg(F.count("n").alias("entries"), F.count_distinct("term").alias("n_terms"))
    langs = langs.join(sizes, "lang", "left").fillna(0, ["entries", "n_terms"])
    blocks = F.ceil(F.greatest("entries", F.lit(1)) / BLOCK_ENTRIES).alias("blocks")
    # One row per language: at most as many as there are sources, which are compared in pairs anyway.
    langs = stored(langs.select("lang", "lang_total", "n_terms", blocks, F.ceil(F.col("n_sources") / TILE_SOURCES).alias("tiles")), f"{folder}/langs")

    every_tile = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    entries = index.join(langs, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), every_tile, "source", "term", "n",
        F.lit(False).alias("own"), F.lit(0).cast("long").alias("n_terms"), F.lit(0).cast("long").alias("lang_total"),
    )
    heads = groups.join(langs, "lang").select("*", every_block).select("*", every_tile).select(
        "lang", "block", "tile", "source", F.lit(None).cast("string").alias("term"), "n",
        (F.pmod(F.xxhash64("source"), "tiles") == F.col("tile")).alias("own"), "n_terms", "lang_total",
    )
    audited = entries.unionByName(heads).groupBy("lang", "block", "tile").applyInArrow(
        _audit_block(top), "lang string, source string, part string, item string, value long"
    )
    # Terms lie in one block each; only distances are added up.
    found = audited.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranks = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", ranks).filter((F.col("part") == "pair") | (F.col("rank") <= top))


def divergence_report(spark: SparkSession, tables: str) -> DataFrame:
    """Distances between the sources of the documents, and the terms each overuses."""
    return source_divergence(spark.read.parquet(f"{tables}/documents.parquet"), spark)
