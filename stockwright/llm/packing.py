"""Packing tokenised documents into fixed training windows.

Each task packs the documents of its own partition, so nothing is shuffled.
A document is its token ids followed by an end id. Whole windows are cut off
long documents first. The rest goes to an open window by the sum-of-squares
rule: of all fill levels it fits on, take the one after which the sum over
levels of (number of windows at that level) squared is smallest. An array
holds the number of open windows per level, so a placement does not depend on
how many windows are open.

When a partition ends, the fullest open windows are topped up with pieces cut
from the emptiest ones. What is left, less than one window, is cut into
sequences whose lengths are powers of two, so no padding is needed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .textbytes import LOWER, SPACE, buffer_of, hash_spans, ranges, spans, text_slices

WINDOW = 2048
END_ID = 1

PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"

# A character that words rarely hold; the tokenizer gives it one token of its own.
_MARK = "\x01"
_CACHED_WORDS = 500_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("a") : ord("z") + 1] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord("."), ord(",")]] = True
_LAST_LATIN = "\u024f"


class WordTokenizer:
    """Token ids of texts, encoding each distinct word once.

    For tokenizers that lower their input, drop white space, never merge
    across it and keep letters apart from other characters.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids[0]
        # Words of Latin letters alone need no splitting into letters, digits and signs.
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self._clear()

    def _clear(self) -> None:
        self.index: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.begins = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)

    def _encode_words(self, words: list[str], plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and the number of ids of each; ``plain`` words hold Latin letters alone."""
        tokenizer = self.letters if plain else self.tokenizer
        lines = [f" {_MARK} ".join([*words[at : at + 50], ""]) for at in range(0, len(words), 50)]
        encoded = tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.array([i for line in encoded for i in line.ids], np.uint32)
        ends = np.flatnonzero(ids == self.mark)
        if len(ends) == len(words):
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        each = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        return np.array([i for x in each for i in x], np.uint32), np.array([len(x) for x in each])

    def _learn(self, words: dict[int, str]) -> None:
        plain = {h: w for h, w in words.items() if w.isalpha() and (w.isascii() or max(w) <= _LAST_LATIN)}
        for group in (plain, {h: w for h, w in words.items() if h not in plain}):
            if group:
                ids, counts = self._encode_words(list(group.values()), group is plain)
                self.index.update(zip(group, range(len(self.counts), len(self.counts) + len(group))))
                self.begins = np.concatenate((self.begins, len(self.ids) + np.cumsum(counts) - counts))
                self.counts = np.concatenate((self.counts, counts))
                self.ids = np.concatenate((self.ids, ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the number of ids of each text."""
        data, offsets = buffer_of(texts)
        if b"<|" not in data.tobytes():  # special tokens are matched before lowering
            data = LOWER[data]
        stops = np.flatnonzero(_LETTER[data[:-1]] & _STOP[data[1:]]) + 1
        starts, ends, rows = spans(data, offsets, SPACE, stops)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        hashes = hash_spans(data, starts, ends)
        order = np.argsort(hashes)
        new = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))
        word = np.empty(len(hashes), np.int64)
        word[order] = np.cumsum(new) - 1
        first = order[new]
        if len(self.index) > _CACHED_WORDS:
            self._clear()
        raw = data.tobytes()
        keys = hashes[first].tolist()
        self._learn({h: raw[starts[i] : ends[i]].decode() for h, i in zip(keys, first) if h not in self.index})
        known = np.array([self.index[h] for h in keys])[word]
        counts = self.counts[known]
        per_text = np.bincount(rows, weights=counts, minlength=len(texts)).astype(np.int64)
        return self.ids[ranges(self.begins[known], counts)], per_text


class SumOfSquaresPacker:
    """Places pieces ``(doc_id, start, doc_tokens, ids)`` into windows and hands back each sequence when it is final."""

    def __init__(self, window: int):
        self.window = window
        self.level_counts = np.zeros(window, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(window)]

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[tuple]]:
        n, w = len(ids), self.window
        whole = n - n % w
        for start in range(0, whole, w):
            yield [(doc_id, start, n, ids[start : start + w])]
        size = n - whole
        if not size:
            return
        counts = self.level_counts
        # Growth of the sum of squares (halved) when a window moves from level h to h + size;
        # level 0 stands for a new window, and a full window leaves the levels.
        growth = -counts[: w - size + 1]
        growth[0] = 0
        growth[: w - size] += counts[size:] + 1
        usable = counts[: w - size + 1] > 0
        usable[0] = True
        level = int(np.argmin(np.where(usable, growth, np.iinfo(np.int64).max)))
        pieces: list[tuple] = []
        if level:
            pieces = self.open[level].pop()
            counts[level] -= 1
        pieces.append((doc_id, whole, n, ids[whole:]))
        if level + size == w:
            yield pieces
        else:
            self.open[level + size].append(pieces)
            counts[level + size] += 1

    def finish(self) -> Iterator[list[tuple]]:
        left = [pieces for level in reversed(self.open) for pieces in level]
        while len(left) > 1:
            fullest = left.pop(0)
            room = self.window - sum(len(p[3]) for p in fullest)
            while room and left:
                doc_id, start, n, ids = left[-1].pop()
                if len(ids) > room:
                    left[-1].append((doc_id, start, n, ids[:-room]))
                    start, ids = start + len(ids) - room, ids[-room:]
                fullest.append((doc_id, start, n, ids))
                room -= len(ids)
                if not left[-1]:
                    left.pop()
            if room:
                left = [fullest]
                break
            yield fullest
        pieces = left[0] if left else []
        total = sum(len(p[3]) for p in pieces)
        while total:
            room = 1 << (total.bit_length() - 1)
            total -= room
            sequence = []
            while room:
                doc_id, start, n, ids = pieces.pop(0)
                if len(ids) > room:
                    pieces.insert(0, (doc_id, start + room, n, ids[room:]))
                    ids = ids[:room]
                sequence.append((doc_id, start, n, ids))
                room -= len(ids)
            yield sequence


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``window`` tokens.

    Returns one row per piece: ``start`` is the number of the document's ids
    before it, ``ids`` its ids as little-endian unsigned 32-bit integers, and
    ``offset`` its place in the sequence. A null or empty text gives a piece
    holding only the end id; repeated rows are packed once each; a null
    ``doc_id`` stays null; an empty table gives no rows. Other columns are
    ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = WordTokenizer(tokenizer_path)
        packer = SumOfSquaresPacker(window)
        next_id = TaskContext.get().partitionId() << 40

        def rows_of(sequences: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal next_id
            out: list[tuple] = []
            for pieces in sequences:
                offset = 0
                for doc_id, start, n, ids in pieces:
                    out.append((doc_id, start, n, next_id, offset, ids.astype("<u4").tobytes()))
                    offset += len(ids)
                next_id += 1
            kinds = [pa.int64()] * 5 + [pa.binary()]
            names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

        for part in text_slices(batches, "text"):
            ids, counts = tokenizer.encode(part.column("text"))
            ends = np.cumsum(counts)
            done = []
            for doc_id, start, end in zip(part.column("doc_id").to_pylist(), ends - counts, ends):
                done.extend(packer.add(doc_id, np.append(ids[start:end], np.uint32(end_id))))
            if done:
                yield rows_of(done)
        if done := list(packer.finish()):
            yield rows_of(done)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where every token of ``documents`` went, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
