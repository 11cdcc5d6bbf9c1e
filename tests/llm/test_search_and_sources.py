"""Ranked search and source divergence against plain Python versions, on small rows and odd ones.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwright.llm import lexical_search, source_divergence

WORDS = "alpha Beta gamma delta été 汉字 eta theta x1 iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best_documents(docs: list[tuple], items: list[tuple], best: int) -> set[tuple]:
    """``docs`` and ``items`` hold an id and a text."""

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))

    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in held:
            if c:
                m = 75 + 25 * c.total() * n_docs // n_terms
                w = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in c}
                scores.append((-sum(w[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c), doc))
        out |= {(item, k, doc, -s) for k, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:best], 1)}
    return out


def divergences(docs: list[tuple], min_docs: int, top: int) -> set[tuple]:
    """``docs`` holds texts, languages and sources."""
    counts, holding, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        holding[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in holding[lang].items() if n >= min_docs]
        own = {s: {t: counts[lang, s][t] for t in kept} for g, s in groups if g == lang}
        own[None] = {t: sum(c[t] for c in own.values()) for t in kept}
        p = {s: {t: 1 + 10**9 * (n + 5) // (sum(c.values()) + 5 * len(kept)) for t, n in c.items()} for s, c in own.items()}
        for s in own.keys() - {None}:
            far = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own.keys() - {None, s})
            out |= {(lang, s, "pair", o.decode(), -v, k) for k, (v, o) in enumerate(far, 1)}
            more = sorted((p[None][t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > p[None][t])
            out |= {(lang, s, "term", t.decode(), -v, k) for k, (v, t) in enumerate(more[:top], 1)}
    return out


def some_texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    texts = [rng.choice(" _-\n").join(rng.choices(WORDS, range(1, len(WORDS) + 1), k=rng.randint(1, 40))) for _ in range(n)]
    return [*texts, texts[0], texts[0], None, "", " --- ", "tau " * 5000, "É é E e"]


@pytest.mark.parametrize("block_bytes, tile", [(4 << 20, 4 << 20), (60, 40)])
def test_best_documents_match_plain_scores(spark, monkeypatch, block_bytes, tile):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "TILE", tile)
    docs = [(3 * i % 101, t) for i, t in enumerate(some_texts(1, 60))]
    items = [(1, "Tau tau, alpha x1!"), (2, "été 汉字"), (3, None), (4, "unheard"), (None, "pi"), (5, " ".join(WORDS))]
    found = lexical_search.search(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("kept out")).repartition(5),
        spark.createDataFrame(items, "item_id int, text string"), spark, best=7,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == best_documents(docs, items, 7)


def test_large_counts_are_split_into_exact_products():
    counts = np.array([[5, 0, 9], [1, 1, 1]])
    parts = lexical_search.exact_parts(counts, 4)
    assert all(p.sum(axis=1).max() <= 4 for p in parts)
    assert (sum(parts) == counts).all()


def test_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "alpha")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "alpha")], "item_id string, text string")
    assert lexical_search.search(docs.limit(0), items, spark).count() == 0
    assert lexical_search.search(docs, items.limit(0), spark).count() == 0


@pytest.mark.parametrize("entries, sources", [(1_000_000, 256), (7, 2)])
def test_sources_match_plain_distances(spark, monkeypatch, entries, sources):
    monkeypatch.setattr(source_divergence, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", sources)
    rng = random.Random(2)
    docs = [(t, rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s2", "é", "", None])) for t in some_texts(3, 90)]
    docs += [(None, "no terms", s) for s in "ab"] + [("alone", "alone", "x")] + [("Tau tau", "en", "big")] * 50
    frame = spark.createDataFrame(docs, "text string, lang string, source string").withColumn("term", F.lit(1)).repartition(4)
    found = source_divergence.source_divergence(frame, spark, min_docs=8, top=5)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == divergences(docs, 8, 5)
    assert source_divergence.source_divergence(frame.limit(0), spark).count() == 0
