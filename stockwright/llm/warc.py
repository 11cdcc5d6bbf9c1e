"""Web archives that hold every payload once.

Pages are written as WARC 1.1 records. Their headers alone are shuffled by
payload digest, which finds the first page of every payload. That page becomes
a response record; the others become revisit records, which name it instead of
holding the payload again. All headers are new, whatever archive a page came
from.

Every record starts with the id of the run that wrote it. The id is drawn after
the pages were, so no page holds it, and Spark's text reader can cut archives
of any size into records at that line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .graphs import stored

# Bytes from which a revisit record is shorter than the payload.
MIN_BYTES = 100

BREAK = "\r\n\r\n"
RUN_FIELD = "WARC-Warcinfo-ID: "
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _fields(**values: Column) -> Column:
    """Header lines, without those whose value is null; ``_`` in a name stands for '-'."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name.replace('_', '-')}: "), value) for name, value in values.items()])


def _record_id(run: str, page_id: Column, digest: Column, copy: Column) -> Column:
    """The same id each time a task writes the record."""
    name = F.sha2(F.concat_ws(" ", F.lit(run), digest, copy, page_id), 256)
    return F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "urn:uuid:$1-$2-$3-$4-$5")


def _uri(url: Column) -> Column:
    """``url`` with white space and control characters escaped, which would end the header line."""
    bad = r"[\x00-\x20\x7F]"
    escaped = F.transform(F.split(url, ""), lambda c: F.when(c.rlike(bad), F.concat(F.lit("%"), F.lpad(F.hex(F.ascii(c)), 2, "0"))).otherwise(c))
    return F.when(url.rlike(bad), F.array_join(escaped, "")).otherwise(url)


def _first_pages(heads: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id`` and ``digest`` of all pages that share their payload, with the ``first`` page that has it."""
    heads = heads.filter(F.col("bytes") >= min_bytes)
    place = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    firsts = heads.groupBy("digest").agg(F.min(place).alias("first"), F.count("digest").alias("n")).filter("n > 1").drop("n")
    return heads.select("page_id", "digest").distinct().join(firsts, "digest")


def write_archives(pages: DataFrame, folder: str, spark: SparkSession, min_bytes: int = MIN_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzip-compressed archives to the new folder ``folder``.

    Of pages with equal payloads of at least ``min_bytes`` the one with the
    smallest id is written as a response, and the others as revisits of it.
    Repeated rows count as pages of their own; null ids come last. Null pages
    have an empty payload. Other columns are left out, and an empty table gives
    no records.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"), _uri(F.col("url").cast("string")).alias("url"), html.alias("html"),
        F.octet_length(html).cast("long").alias("bytes"), F.sha2(html.cast("binary"), 256).alias("digest"),
    )
    work = new_run_dir(spark, "archives")
    heads = stored(pages.drop("html"), f"{work}/heads")
    shared = stored(_first_pages(heads, min_bytes), f"{work}/shared").withColumnsRenamed({"page_id": "_page", "digest": "_digest"})
    pages = pages.join(shared, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    # Only rows that repeat a page need numbers, and then the payloads have to move.
    repeated = not heads.groupBy("page_id", "digest").count().filter("count > 1").isEmpty()
    copies = F.row_number().over(Window.partitionBy("page_id", "digest").orderBy("url")) if repeated else F.lit(1)
    pages = pages.withColumn("copy", copies)

    run = f"urn:uuid:{uuid.uuid4()}"
    first = F.col("first")
    is_first = first.isNull() | (first["page_id"].eqNullSafe(F.col("page_id")) & (F.col("copy") == 1))
    record = _record_id(run, F.col("page_id"), F.col("digest"), F.col("copy"))
    original = F.when(~is_first, _record_id(run, first["page_id"], F.col("digest"), F.lit(1)))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(BREAK))
    fields = _fields(
        WARC_Type=F.when(is_first, "response").otherwise("revisit"),
        WARC_Record_ID=F.concat(F.lit("<"), record, F.lit(">")),
        WARC_Date=now,
        WARC_Target_URI=F.coalesce("url", record),
        WARC_Payload_Digest=F.concat(F.lit("sha256:"), "digest"),
        WARC_Profile=F.when(~is_first, SAME_PAYLOAD),
        WARC_Refers_To=F.concat(F.lit("<"), original, F.lit(">")),
        WARC_Refers_To_Target_URI=F.when(~is_first, F.coalesce(first["url"], original)),
        WARC_Refers_To_Date=F.when(~is_first, now),
        Page_ID=F.col("page_id").cast("string"),
        Refers_To_Page_ID=F.when(~is_first, first["page_id"]).cast("string"),
        Content_Type=F.lit("application/http; msgtype=response"),
        Content_Length=(F.octet_length(http) + F.when(is_first, F.col("bytes")).otherwise(0)).cast("string"),
    )
    start = F.lit(f"WARC/1.1\r\n{RUN_FIELD}<{run}>\r\n")
    text = F.concat(start, fields, F.lit(BREAK), http, F.when(is_first, F.col("html")).otherwise(""))
    pages.select(text.alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that :func:`write_archives` wrote to ``folder``.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) are those of the whole
    payload: counted anew for responses, and as recorded for revisits, whose
    ``payload`` is null. ``refers_to`` is the page that a revisit names.
    """
    # Compressed files are never split, so the first such line is in the header of a file's first record.
    line = spark.read.option("lineSep", "\r\n").text(folder).filter(F.col("value").startswith(RUN_FIELD)).first()
    start = f"WARC/1.1\r\n{line[0] if line else RUN_FIELD}\r\n"
    # A file's first record still has its start, and its last one the break that ends it.
    text = F.when(F.col("value").startswith(start), F.substring("value", len(start) + 1, 2**31 - 1)).otherwise(F.col("value"))
    records = spark.read.option("lineSep", BREAK + start).text(folder).filter("value != ''").select(text.alias("text"))
    records = records.withColumn("head", F.substring_index("text", BREAK, 1))
    records = records.withColumn("http", F.substring_index(F.expr("substring(text, char_length(head) + 5)"), BREAK, 1))
    f = F.str_to_map("head", F.lit("\r\n"), F.lit(": "))
    size = F.substring_index("http", ": ", -1).cast("int")
    at = F.octet_length("head") + F.octet_length("http") + 2 * len(BREAK) + 1
    payload = F.when(f["WARC-Type"] == "response", F.substring(F.col("text").cast("binary"), at, size))
    record = F.substring_index(F.ltrim(f["WARC-Record-ID"], F.lit("<")), ">", 1)
    return records.select(
        f["Page-ID"].cast("long").alias("page_id"),
        F.nullif(f["WARC-Target-URI"], record).alias("url"),
        f["WARC-Type"].alias("record_type"),
        record.alias("record_id"),
        f["Refers-To-Page-ID"].cast("long").alias("refers_to"),
        F.substring_index(F.ltrim(f["WARC-Refers-To"], F.lit("<")), ">", 1).alias("refers_to_record"),
        F.coalesce(F.octet_length(payload), size).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), F.substring_index(f["WARC-Payload-Digest"], ":", -1)).alias("payload_digest"),
        payload.alias("payload"),
    )


def whole_pages(records: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``html`` of all ``records``, revisits with the payload of the response that they name."""
    responses = records.filter("record_type = 'response'")
    payloads = responses.select(F.col("record_id").alias("refers_to_record"), F.col("payload").alias("_payload"))
    revisits = records.filter("record_type = 'revisit'").drop("payload").join(payloads, "refers_to_record")
    found = responses.select("page_id", "url", "payload").union(revisits.select("page_id", "url", "_payload"))
    return found.select("page_id", "url", F.col("payload").cast("string").alias("html"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages, written to archives and read back: what each record holds or which page it revisits."""
    folder = f"{new_run_dir(spark, 'warc')}/archives"
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder, spark)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
