"""Uploaded CSV files: from the text of whole files to feed records.

Two regular expressions do the scanning inside Spark: one cuts a text into
records, minding line breaks in quoted cells, the other cuts a record into
cells. Both only ever move forward, so long cells cost no stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What a cell may hold outside quotes: all but commas and line ends. A CR that no LF follows is text.
_PLAIN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
# A quote that never closes takes the rest of the text.
_CELL = rf'(?:"{_QUOTED}(?:"{_PLAIN}|\z)|(?!"){_PLAIN})'
_RECORD = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"


def csv_records(text: Column) -> Column:
    """The records of a CSV text, uncut. A line break at its end starts no further record."""
    text = F.when(text.startswith("﻿"), F.substring(text, 2, 2**31 - 1)).otherwise(text)
    found = F.regexp_extract_all(text, F.lit(_RECORD), F.lit(1))
    # The search always ends with an empty match after the last record.
    return F.slice(found, 1, F.size(found) - 1)


def _unquoted(cell: Column) -> Column:
    inner = F.regexp_extract(cell, f'^"({_QUOTED})', 1)
    after = F.substring(cell, F.char_length(inner) + 3, F.lit(2**31 - 1))
    return F.when(cell.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(cell)


def csv_cells(record: Column) -> Column:
    """The cells of one record without their quotes, nothing trimmed; text after a closing quote stays."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CELL})"), F.lit(1)), _unquoted)


def parse_files(files: DataFrame) -> DataFrame:
    """``file_key``, ``record_no`` (from 0) and ``cells`` of every record of ``files`` (``file_key``, ``content``)."""
    records = files.select("file_key", F.posexplode(csv_records(F.col("content"))).alias("record_no", "record"))
    return records.select("file_key", F.col("record_no").cast("long"), csv_cells(F.col("record")).alias("cells"))


def imported_records(spark: SparkSession, folder: str) -> DataFrame:
    """The feed records that :func:`import_files` has added to ``folder``."""
    return spark.read.schema("file_key string, record_no bigint, cells array<string>").parquet(folder)


def import_files(files: DataFrame, folder: str) -> DataFrame:
    """Add the records of ``files`` to the feed table ``folder``, leaving out files it already holds; returns the table.

    Spark publishes the new records when all of them are written, so an
    import that fails half-way adds nothing.
    """
    spark = files.sparkSession
    parse_files(files.limit(0)).write.mode("append").parquet(folder)  # the table exists from here on
    known = imported_records(spark, folder).select("file_key").distinct()
    parse_files(files.join(known, "file_key", "left_anti")).write.mode("append").parquet(folder)
    return imported_records(spark, folder)
