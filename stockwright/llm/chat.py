"""Formatting conversations for training, with the loss on the assistant's words alone.

A turn is rendered as ``<|turn|>role<|says|>text<|done|>``. Each of the three
control strings is one token that ordinary text can't produce: inside roles
and texts, ``<|`` gets a backslash between its two characters, which reading
back takes out again.

A conversation is rendered whole and encoded once. The tokenizer's character
offsets are then matched with the sorted spans of the assistant's texts by
binary search.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, DONE = "<|turn|>", "<|says|>", "<|done|>"

FORMATTED = "conv_id long, formatted string, ids array<int>, loss_mask array<boolean>, loss_spans array<struct<start:int,size:int>>"


def escape(text: Column) -> Column:
    """``text`` without control strings: every ``<|``, with or without backslashes between, gets one more."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undoes ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation with its escaped ``roles`` and ``texts`` in order."""
    parts = F.struct(
        F.col("turn").cast("long").alias("turn"),
        escape(F.col("role").cast("string")).alias("role"),
        escape(F.col("text").cast("string")).alias("text"),
    )
    return (
        conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list(parts)).alias("turns"))
        .select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    )


def format_conversations(conversations: DataFrame, tokenizer_path: str, trained_role: str = "assistant") -> DataFrame:
    """Render and encode ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns per conversation the ``formatted`` text, its token ``ids``, the
    ``loss_mask`` over them, and ``loss_spans``, the characters under the mask.
    Turns are ordered by ``turn``, nulls first, then by role and text; repeated
    rows stay repeated turns. A null role or text counts as empty, and rows
    with a null ``conv_id`` form one conversation.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import AddedToken, Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.add_special_tokens([AddedToken(t, special=True, normalized=False) for t in (TURN, SAYS, DONE)])
        for batch in batches:
            for conv_id, roles, texts in zip(*(c.to_pylist() for c in batch.columns)):
                heads = [f"{TURN}{role}{SAYS}" for role in roles]
                formatted = "".join(f"{head}{text}{DONE}" for head, text in zip(heads, texts))
                sizes = np.array([(len(h), len(t), len(DONE)) for h, t in zip(heads, texts)])
                starts = np.cumsum(sizes.sum(axis=1)) - sizes[:, 1] - len(DONE)
                trained = np.array([role == trained_role for role in roles])
                spans = np.stack((starts, starts + sizes[:, 1]), axis=1)[trained]

                encoded = tokenizer.encode(formatted, add_special_tokens=False)
                offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
                turn = np.searchsorted(spans[:, 0], offsets[:, 0], "right") - 1
                ends = np.append(spans[:, 1], -1)  # index -1: before the first span
                mask = offsets[:, 1] <= ends[turn]
                under = offsets[mask]
                # Tokens of one text touch each other; a gap starts a new span.
                first = np.flatnonzero(_gaps(under))
                last = np.append(first[1:], len(under)) - 1
                loss = [{"start": under[a, 0], "size": under[b, 1] - under[a, 0]} for a, b in zip(first, last)]
                yield pa.RecordBatch.from_pylist(
                    [{"conv_id": conv_id, "formatted": formatted, "ids": encoded.ids, "loss_mask": mask.tolist(), "loss_spans": loss}],
                    _ARROW,
                )

    return ordered_turns(conversations).mapInArrow(encode, FORMATTED)


_ARROW = pa.schema(
    {
        "conv_id": pa.int64(),
        "formatted": pa.string(),
        "ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "size": pa.int32()})),
    }
)


def _gaps(spans: np.ndarray) -> np.ndarray:
    """True where a span starts after the end of the one before, and for the first."""
    return np.concatenate((np.ones(min(len(spans), 1), bool), spans[1:, 0] > spans[:-1, 1]))


def read_back(formatted: DataFrame) -> DataFrame:
    """Roles, texts and trained texts of formatted conversations, taken from the formatted text and the loss spans alone."""
    turns = F.slice(F.split("formatted", r"<\|done\|>", -1), 1, F.size(F.split("formatted", r"<\|done\|>", -1)) - 1)
    text = F.col("formatted")
    return formatted.select(
        "conv_id",
        "formatted",
        F.transform(
            turns,
            lambda t: F.struct(
                unescape(F.regexp_replace(F.substring_index(t, SAYS, 1), r"^<\|turn\|>", "")).alias("role"),
                unescape(F.substring_index(t, SAYS, -1)).alias("text"),
            ),
        ).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(F.substr(text, s.start + 1, s.size))).alias("trained"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of what formatted conversations say and of what they are trained on."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read_back(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
