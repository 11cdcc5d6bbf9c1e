"""Column expressions shared by the text operators that run on Spark functions alone."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lowered and every other letter left as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def split_words(text: Column, gap: str) -> Column:
    """The words of ``text`` between matches of ``gap``; null has none."""
    parts = F.split(F.coalesce(text, F.lit("")), gap)
    return let(parts, lambda p: F.slice(p, F.when(p[0] == "", 2).otherwise(1), F.greatest(F.size(p) - _blank_ends(p), F.lit(0))))


def _blank_ends(parts: Column) -> Column:
    """How many of the first and the last part are empty; a single empty part counts twice."""
    return (parts[0] == "").cast("int") + (F.element_at(parts, -1) == "").cast("int")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]
