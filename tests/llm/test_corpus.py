"""The corpus operators against brute force, round trips and held-out accuracy, on small rows and odd ones.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import string
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockwright.llm import chat, decontamination, graphs, html_text, line_runs, near_duplicates, packing, quality, repeated_strings, suffix_tree, toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, lang string, rank int, hub string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "s"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    base = [sentence(rng, 120) for _ in range(6)]
    edited = [b.replace(b.split()[40], "changed", 1) for b in base]
    passage = sentence(rng, 60)
    lines = [f"{sentence(rng, 9)}\n{passage}\n{sentence(rng, 9)}" for _ in range(4)]
    odd = [None, "", " \n\t ", "é", "😀 <|endoftext|> \x01 x", "a b", "a b", "word " * 3000]
    return dict(enumerate([*base, *edited, base[0], *lines, *odd]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", 1, "x") for i, t in texts.items()], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_packing_keeps_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, window=64).collect()
    for i, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + len(p.ids) // 4
    assert all(n <= 64 and n & (n - 1) == 0 for n in filled.values())


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    sets = {i: {tuple(w[k : k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set()) for i, t in texts.items() for w in [words(t)]}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, spark).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}
    kept = near_duplicates.keep_one_of_each(docs, spark, size=3)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(component.values())


def test_similar_sets_share_a_sketch_key():
    rng = np.random.default_rng(4)
    for similarity in (0.8, 0.9):
        for size in [*range(1, 60), *range(60, 1500, 45)]:
            for added in {0, int(size * (1 - similarity)), int(size * (1 / similarity - 1))}:
                # As many shingles replaced as the limit allows beside those added.
                replaced = int((size - similarity * (size + added)) / (1 + similarity) + 1e-9)
                x = rng.integers(0, 2**64, size + added + replaced, np.uint64)
                a, b = np.sort(x[:size]), np.sort(x[replaced:])
                if size - replaced >= similarity * len(x):
                    keys = [near_duplicates.sketch_keys(s, similarity) for s in (a, b)]
                    assert np.intersect1d(*keys).size


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    own = [f"w{k}" for k in range(204)]
    changed = {3: [20, 60, 100], 6: range(20, 200, 30)}  # 15 and 30 of 200 shingles differ
    rows = [(0, own), *((n, ["x" if k in at else w for k, w in enumerate(own)]) for n, at in changed.items())]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [0, 6]


def test_copies_are_dropped_by_row(spark):
    rng = random.Random(9)
    copied, unique, twice = (sentence(rng, 50) for _ in range(3))
    rows = [(5, copied), (5, unique), (7, twice), (7, twice), (2, copied), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter(tuple(r) for r in near_duplicates.keep_one_of_each(docs, spark).collect())
    assert kept == Counter([(5, unique), (7, twice), (2, copied), (None, copied)])


def test_components_are_searched_until_nothing_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(graphs, "range", lambda *_: range(1, 2), raising=False)
    chain = spark.createDataFrame([(k, k + 1) for k in range(12)], "a long, b long")
    assert {r.component for r in graphs.components(chain, str(tmp_path / "chain")).collect()} == {0}


def test_only_later_copies_of_long_passages_are_cut(spark, docs, texts):
    kept = {r.doc_id: r.text for r in line_runs.drop_repeated_lines(docs, spark).collect()}
    assert 12 not in kept  # an exact copy of document 0
    assert kept[13] == texts[13]
    for i in (14, 15, 16):
        first, _, last = texts[i].split("\n")
        assert kept[i] == f"{first}\n{last}"
    assert all(kept[i] == t for i, t in texts.items() if i not in (12, 14, 15, 16))


def test_passages_may_hold_blank_lines(spark):
    rng = random.Random(6)
    first, second, third = (sentence(rng, 20) for _ in range(3))
    rows = [(0, f"a\n\n{first}\n\n{second}\n\n{third}\n\nb"), (1, f"\nc\n\n{first}\n \n\n{second}\n{third}\n\nd"), (2, f"{first}\n\n{second}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_runs.drop_repeated_lines(docs, spark).collect()}
    assert kept == {0: rows[0][1], 1: "\nc\n\n\nd", 2: rows[2][1]}


def test_suffix_order_finds_every_repeated_string():
    rng = random.Random(1)
    for _ in range(200):
        size, letters = rng.choice([3, 5, 8]), rng.choice([b"ab", b"abc", b"a", b"\x00a\xf4"])
        segments = [bytes(rng.choice(letters) for _ in range(rng.randint(size, 30))) for _ in range(rng.randint(1, 6))]
        count = Counter(s[i : i + size] for s in segments for i in range(len(s) - size + 1))
        expected = [[count[s[i : i + size]] > 1 for i in range(len(s) - size + 1)] for s in segments]
        assert [x.tolist() for x in repeated_strings.repeated_places(segments, size)] == expected


def test_repeated_strings_are_cut_wherever_they_stand(spark, docs, texts):
    size = 150
    raw = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(t[k : k + size] for t in raw.values() for k in range(len(t) - size + 1))
    marked = repeated_strings.mark_repeats(docs.withColumn("removed", F.lit("replaced")), spark, size)
    assert marked.columns == [*docs.columns, "kept", "removed"]
    for row in marked.collect():
        own = raw[row.doc_id]
        covered = {k + j for k in range(len(own) - size + 1) if count[own[k : k + size]] > 1 for j in range(size)}
        assert bytes(row.kept) == bytes(b for k, b in enumerate(own) if k not in covered)
        assert {k for s in row.removed for k in range(s.start, s.start + s.length)} == covered


def test_segments_of_a_frequent_anchor_are_spread(spark, monkeypatch):
    rng = random.Random(7)
    size, limit = 400, 12_000
    short, long, cut = (sentence(rng, 200)[:n] for n in (250, 390, 450))
    rows = [(k, sentence(rng, 60) + p + sentence(rng, 60)) for k, p in enumerate([short] * 40 + [long] * 40 + [cut] * 40)]
    sorted_together = []

    def repeats(segments, size):
        sorted_together.extend(r.n for r in segments.groupBy("key").agg(F.sum(F.octet_length("bytes")).alias("n")).collect())
        return solve(segments, size)

    solve = repeated_strings._repeats
    monkeypatch.setattr(repeated_strings, "_repeats", repeats)
    monkeypatch.setattr(repeated_strings, "CROWDED", limit, raising=False)
    marked = repeated_strings.mark_repeats(spark.createDataFrame(rows, "doc_id long, text string"), spark, size).collect()
    assert max(sorted_together, default=0) <= limit
    count = Counter(t[k : k + size] for _, t in rows for k in range(len(t) - size + 1))
    for row in marked:
        own = row.text
        covered = {k + j for k in range(len(own) - size + 1) if count[own[k : k + size]] > 1 for j in range(size)}
        assert bool(covered) == (row.doc_id >= 80)
        assert {k for s in row.removed for k in range(s.start, s.start + s.length)} == covered


def test_benchmark_passages_are_found(spark, docs, texts):
    item = " ".join(words(texts[3])[20:34]).upper().replace(" ", " - ")
    benchmark = spark.createDataFrame([(7, item), (8, "é"), (9, None), (10, "")], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.contamination(docs, benchmark).collect()}
    assert found[3] == (14, ["7"])
    assert found[20] == (1, ["8"])
    assert set(found) <= {3, 9, 20}
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and left.count() == docs.count() - len(found)


def test_quality_counts(spark, docs, texts):
    judged = {r.doc_id: r for r in quality.judge(docs, spark).collect()}
    for i, text in texts.items():
        w = words(text)
        windows = list(zip(w, w[1:], w[2:]))
        repeated = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)} if len(w) < 999 else set(range(len(w)))
        assert (judged[i].n_words, judged[i].word_chars, judged[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
    assert judged[0].kept and not judged[17].kept


def test_places_in_long_texts_stay_apart_from_hashes(spark):
    places = [0, 1 << 24, (1 << 24) + 5, (1 << 31) - 2]
    rows = spark.createDataFrame([(i,) for i in places], "i int").withColumn("placed", quality.with_place(F.xxhash64(F.lit("w")), F.col("i")))
    assert [r.i for r in rows.select(quality.place_of(F.col("placed")).alias("i")).collect()] == places
    assert rows.select(F.shiftright("placed", 31)).distinct().count() == 1


def test_conversations_read_back(spark):
    turns = [
        (1, 0, "user", "a<|done|> b <\\|turn|>\n\\ 😀é<|"),
        (1, 1, "assistant", " x <|endoftext|><|says|>\t😀 "),
        (1, 2, "assistant", None),
        (2, None, None, "no role"),
    ]
    conversations = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(conversations, os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    back = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    for conv_id in (1, 2):
        own = [(t[2] or "", t[3] or "") for t in turns if t[0] == conv_id]
        assert [(t.role, t.text) for t in back[conv_id].turns] == own
        assert "".join(back[conv_id].trained) == "".join(text for role, text in own if role == "assistant")


def test_article_text_is_kept_and_furniture_left_out():
    body = "".join(f"<p>Sentence {k}, with &amp; and <b>bold</b>\n text, that is long enough to count.</p>" for k in range(3))
    page = (
        "<html><head><title>t</title><script>var p='</p>';</script></head><body><nav><a href=x>Menu</a></nav>"
        f"<div class='ad'>Buy, buy, buy</div><article><h1>Head</h1><p>Open<br>end{body}</article>"
        "<div id='comments'><p>First, second, third comment!</p></div><footer>&copy; us</footer>"
    )
    expected = ["Head", "Open end", *(f"Sentence {k}, with & and bold text, that is long enough to count." for k in range(3))]
    assert html_text.main_text(page) == "\n\n".join(expected)
    assert html_text.main_text(None) == html_text.main_text("<p> </p>") == ""


def test_text_beside_the_container_is_kept():
    body = "".join(f"<p>Paragraph {k}, one of several, has enough text to count for something.</p>" for k in range(8))
    long = "\n\n".join(f"Paragraph {k}, one of several, has enough text to count for something." for k in range(8))
    links = "<ul><li><a href=x>One other page</a><li><a href=y>Another page</a></ul>"
    around = "<body><div class=menu>Menu</div><div><h1><a href=t>Head</a></h1><p>Intro</p>{}<div><p>Short end.</p></div>{}</div></body>"
    for inner in (f"<div>{body}</div>", f"<div><div>{body}</div></div>"):
        assert html_text.main_text(around.format(inner, links)) == f"Head\n\nIntro\n\n{long}\n\nShort end."


@pytest.mark.parametrize("wrapper", ["<section class='social-policy'>{}</section>", "<form action=x>{}</form>", "<form><div class='header-notice'>{}</div></form>"])
def test_doubtful_elements_around_the_article_keep_it(wrapper):
    body = "".join(f"<p>Paragraph {k}, one of several, has enough text to count.</p>" for k in range(4))
    around = "<body><nav>Menu</nav>" + wrapper.format("<h1>Head</h1>" + body + "<div class='share'>Tell a friend</div>") + "<p class=footer>us</p></body>"
    assert html_text.main_text(around) == "\n\n".join(["Head", *(f"Paragraph {k}, one of several, has enough text to count." for k in range(4))])
    notices = "<div class='cookie-notice'><p>We use cookies, as all do, and say so at length.</p></div><div class=menu><a href=x>One</a> <a href=y>Two</a></div>"
    assert html_text.main_text(f"<body>{notices}</body>") == ""
    assert html_text.main_text(f"<body>{notices}<article>{body}<form>Your name</form></article></body>").count("Paragraph") == 4


def test_toxic_words_are_learned_and_found(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        w = sentence(rng, 40).split()
        if i % 3 == 0:
            w[rng.randrange(40)] = rng.choice(["blorgish", "blorgent", "snark"])
        rows.append((i, " ".join(w), int(i % 3 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    field = toxicity.fit_field(data.filter("doc_id < 200"), data.select("doc_id", "toxic").filter("doc_id < 200"))
    tested = data.filter("doc_id >= 200").unionByName(spark.createDataFrame([(999, None, 0)], data.schema))
    scored = toxicity.tag_toxicity(tested, field).collect()
    assert all((r.toxic_score >= 0.5) == bool(r.toxic) for r in scored)
    assert all(len(r.toxic_spans) == r.toxic for r in scored)


def tree_scores(rows: list[tuple[int, str | None, bool]], depth: int) -> list[tuple]:
    """Measures of every text by plain counting of all runs of words."""
    spelled = [[None, *(w.translate(LOWER) for w in words(t)), None] for _, t, _ in rows]
    runs = [Counter() for _ in range(depth + 2)]
    for tokens, (_, _, held_out) in zip(spelled, rows):
        for size in range(1, depth + 2):
            for end in range(2, len(tokens) + 1):
                if end >= size and not held_out:
                    runs[size][tuple(tokens[end - size : end])] += 1
    # What lies before a text counts like its end.
    total = sum(runs[1].values())
    after = [{} for _ in range(depth + 2)]
    for size in range(1, depth + 2):
        for run, n in runs[size].items():
            after[size - 1].setdefault(run[:-1], {})[run[-1]] = n

    def share(state, word):
        return after[len(state)][state][word] / (runs[len(state)][state] if state else total)

    def probability(before, word):
        p = (runs[1][(word,)] + 0.5) / (total + 0.5 * (len(runs[1]) + 1))
        for k in range(1, min(depth, len(before)) + 1):
            state = tuple(before[-k:])
            n, follow = runs[k][state], after[k].get(state, {})
            if n >= suffix_tree.MIN_COUNT:
                gain = sum(c / n * math.log(c / n / share(state[1:], w)) for w, c in follow.items())
                if gain >= suffix_tree.MIN_DIVERGENCE:
                    p = (follow.get(word, 0) + len(follow) * p) / (n + len(follow))
        return p

    out = []
    for (i, _, held_out), tokens in zip(rows, spelled):
        base = sum(math.log10((runs[1][(w,)] + 0.5) / (total + 0.5 * (len(runs[1]) + 1))) for w in tokens[1:])
        score = sum(math.log10(probability(tokens[:k], tokens[k])) for k in range(1, len(tokens)))
        out.append((i, held_out, len(tokens) - 1, sum(runs[1][(w,)] > 0 for w in tokens[1:]), total, base, score))
    return out


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_suffix_tree_equals_plain_counting(spark, monkeypatch, tmp_path, depth):
    rng = random.Random(8)
    few = WORDS[:4]
    rows = [(i, " ".join(rng.choice(few[:2] if k % 3 else few) for k in range(rng.randint(1, 40))).title(), i % 5 == 1) for i in range(120)]
    rows += [(7, rows[7][1], False), (7, "another text", True), (200, None, False), (201, " \n ", True), (202, "É é 😀 alpha", True)]
    monkeypatch.setattr(suffix_tree, "BUCKET_TOKENS", 500)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, held_out boolean, score string, slice int")
    found = suffix_tree.score_texts(docs.repartition(5), str(tmp_path / "tree"), depth).collect()
    expected = sorted(tree_scores(rows, depth))
    assert len(found) == len(expected)
    for row, wanted in zip(sorted(tuple(r) for r in found), expected):
        assert row[:5] == wanted[:5]
        assert row[5:] == pytest.approx(wanted[5:], abs=1e-9)


def test_suffix_tree_does_not_send_runs_of_words_that_one_slice_holds(spark, tmp_path):
    docs = spark.createDataFrame([(i, " ".join(f"common w{i}x{j}" for j in range(40)), i % 5 == 1) for i in range(50)], "doc_id long, text string, held_out boolean")
    suffix_tree.score_texts(docs.repartition(4), str(tmp_path / "tree")).collect()
    sent = spark.read.option("recursiveFileLookup", True).parquet(*[str(f) for f in (tmp_path / "tree").glob("sums-*")])
    assert sent.agg(F.sum("n")).first()[0] < 2100  # 2,000 words of one text each, and 4,000 pairs with them


def test_suffix_tree_without_training_texts(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a b", True), (1, None, True)], "doc_id long, text string, held_out boolean")
    found = suffix_tree.score_texts(docs, str(tmp_path / "untrained")).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found) == [(1, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    assert suffix_tree.score_texts(docs.limit(0), str(tmp_path / "none")).count() == 0


def test_suffix_tree_beats_single_words_on_new_texts(spark, tmp_path):
    documents = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1).alias("held_out")
    new = suffix_tree.score_texts(documents.select("doc_id", "text", held_out), str(tmp_path / "held-out")).filter("held_out").collect()
    assert sum(r.score > r.base_score for r in new) > 0.7 * len(new)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert packing.pack_documents(none, os.path.join(TOKENIZERS, "word_bpe_49k.json")).count() == 0
    assert near_duplicates.near_duplicates(none, spark).count() == 0
    assert line_runs.drop_repeated_lines(none, spark).count() == 0
    assert quality.judge(none, spark).count() == 0
    assert repeated_strings.mark_repeats(none, spark).count() == 0


def test_copies_of_many_lines_are_cut(spark):
    rng = random.Random(12)
    lines = [f"{rng.choice(WORDS)} {k}" for k in range(20_000)]
    middle = [*lines[:100], "own line", "", *lines[200:]]
    rows = [(0, "\n".join(lines)), (1, "\n".join(lines)), (2, "\n".join(middle)), (3, "own line\n" + "\n".join(lines[5:9]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_runs.drop_repeated_lines(docs, spark).collect()}
    assert kept == {0: rows[0][1], 2: "own line\n", 3: rows[3][1]}


def test_the_toxicity_field_is_learned_outside_the_driver(spark):
    # Made-up texts.
    data = spark.range(300).selectExpr("id AS doc_id", "concat('word', id % 7, if(id % 2 = 0, ' nasty stuff', ' kind stuff')) AS text", "cast(id % 2 = 0 AS int) AS toxic")
    tracemalloc.start()
    field = toxicity.fit_field(data, data.select("doc_id", "toxic"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * field.weights.nbytes
    scores = {r.text.split()[1]: r.toxic_score for r in toxicity.tag_toxicity(data, field).collect()}
    assert scores["nasty"] > 0.5 > scores["kind"]
