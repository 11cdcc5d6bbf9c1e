"""Feed rows -> catalog products on (part number, canonical manufacturer).

Both sides get the same keys: the trimmed, lower-cased part number and the
comparison key of the canonical manufacturer (null equals null). The catalog
is reduced to one product per key (the lowest id) by an aggregate, which
leaves it hash-partitioned on the join keys, so the match is a single
shuffle of the feed rows. Rows without a part number never enter the join:
a null key would send all of them to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from ..sources.catalog import read_catalog
from .manufacturers import MakerDictionary, resolve_column

ROW_QUANTITY_KEYS = ["quantity", "stock_quantity", "quantity_available"]

# Start of the join key of rows that cannot match: a control character no
# trimmed, lower-cased part number begins with.
NO_MATCH_PREFIX = "\u0001"


def valid_part(c: Column | str = "part_number") -> Column:
    """A row can be matched when its part number is neither null nor ''; ' ' is valid."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "")


def row_quantity(attrs: Column | str = "attrs") -> Column:
    """Quantity text of a feed row: last present of the quantity columns, '0' when absent or ''."""
    a = F.col(attrs) if isinstance(attrs, str) else attrs
    v = F.get(F.reverse(F.filter(a, lambda e: e["key"].isin(ROW_QUANTITY_KEYS))), 0)["value"]
    return F.coalesce(F.when(v != "", v), F.lit("0"))


def product_keys(products: DataFrame, dic: MakerDictionary, carry: list[str] | None = None) -> DataFrame:
    """Catalog identity keys: ``read_catalog`` columns plus canonical manufacturer and its key.

    ``carry`` names product columns (for example ``meta_data``) kept beside
    the keys for later comparison, so no second join to the catalog is needed.
    """
    carry = list(carry or [])
    cat = read_catalog(products, carry)
    cols = ["id", "part_number", "part_key", "manufacturer", "quantity", "canonical", "maker_key"]
    return resolve_column(cat, "manufacturer", dic).select(*cols, *[f"p_{c}" for c in carry])


def best_products(keys: DataFrame) -> DataFrame:
    """One product per ``(part_key, maker_key)``: the lowest id, with the fields matching needs."""
    carried = [c for c in keys.columns if c.startswith("p_")]
    best = keys.groupBy("part_key", "maker_key").agg(
        F.min(F.struct("id", "part_number", "quantity", "canonical", *carried)).alias("b")
    )
    return best.select(
        F.col("part_key").alias("p_part_key"),
        F.col("maker_key").alias("p_maker_key"),
        F.col("b.id").alias("product_id"),
        F.col("b.part_number").alias("p_part_number"),
        F.col("b.quantity").alias("p_quantity"),
        F.col("b.canonical").alias("p_canonical"),
        *[F.col(f"b.{c}").alias(c) for c in carried],
    )


def catalog_duplicates(keys: DataFrame) -> DataFrame:
    """Keys held by two or more products, with their ids ascending and the kept (lowest) id."""
    g = keys.groupBy("part_key", "maker_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list("id")).alias("ids"), F.min("id").alias("kept_id")
    )
    return g.where(F.col("_n") >= 2).select("part_key", "maker_key", "ids", "kept_id")


def match_rows(rows: DataFrame, best: DataFrame, dic: MakerDictionary) -> DataFrame:
    """Rows with their match (``product_id`` null when none or without a part number) and identity check.

    Adds ``canonical``, ``maker_key``, ``part_key``, ``product_id``,
    ``p_part_number``, ``p_quantity`` and ``identity_ok`` (null without match).
    """
    r = resolve_column(rows, "manufacturer", dic)
    r = r.withColumn("part_key", F.lower(trim_ws("part_number")))
    # Rows without a part number take a key of their own that no product
    # holds, so they pass through the same join without gathering on one key.
    own = F.concat(F.lit(NO_MATCH_PREFIX), F.col("file_key"), F.lit("/"), F.col("row_index").cast("string"))
    r = r.withColumn("_join_key", F.when(valid_part(), F.col("part_key")).otherwise(own))
    j = r.join(
        best,
        (F.col("_join_key") == F.col("p_part_key")) & F.col("maker_key").eqNullSafe(F.col("p_maker_key")),
        "left",
    )
    ok = F.when(F.col("product_id").isNotNull(), F.coalesce(F.col("part_number") == F.col("p_part_number"), F.lit(False)))
    return j.drop("p_part_key", "p_maker_key", "_join_key").withColumn("identity_ok", ok)


def _catalog_duplicates_sql() -> str:
    from ..functions.text import sql_manufacturer_key
    from ..sources.catalog import READ_CATALOG_SQL
    from .manufacturers import resolve_spellings_sql

    res = resolve_spellings_sql(f"SELECT DISTINCT manufacturer AS raw FROM ({READ_CATALOG_SQL})")
    return f"""
WITH c AS ({READ_CATALOG_SQL}), res AS ({res}),
k AS (
    SELECT c.id, c.part_key, {sql_manufacturer_key('res.canonical')} AS maker_key
    FROM c LEFT JOIN res ON c.manufacturer IS NOT DISTINCT FROM res.raw
)
SELECT part_key, maker_key, list(id ORDER BY id) AS ids, min(id) AS kept_id
FROM k GROUP BY part_key, maker_key HAVING count(*) >= 2
"""


# Reference SQL (DuckDB, tables as views by name) used by the tests.
CATALOG_DUPLICATES_SQL = _catalog_duplicates_sql()
