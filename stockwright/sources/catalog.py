"""Catalog products, the store category tree and the category taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import category_name_store, category_name_taxonomy, is_blank, kv_first, trim_ws


def read_catalog(products: DataFrame, carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Products with the identity keys used for matching.

    ``part_number`` is the first meta entry keyed part_number in any case,
    trimmed; the trimmed name when there is no such entry. ``part_key`` is it
    lower-cased. ``manufacturer`` and ``quantity`` are the first entries with
    exactly those keys. ``carry`` columns are passed through as ``p_<name>``.
    """
    pn = kv_first("meta_data", "part_number", any_case=True)
    part_number = F.when(pn.isNotNull(), trim_ws(pn["value"])).otherwise(trim_ws(F.col("name")))
    return products.select(
        "id",
        part_number.alias("part_number"),
        F.lower(part_number).alias("part_key"),
        kv_first("meta_data", "manufacturer")["value"].alias("manufacturer"),
        kv_first("meta_data", "quantity")["value"].alias("quantity"),
        *[F.col(c).alias(f"p_{c}") for c in carry],
    )


def read_category_tree(categories: DataFrame) -> DataFrame:
    """Store categories with a label normalised in the store dialect."""
    return categories.select("id", "name", "slug", "parent", category_name_store("name").alias("label"))


def read_taxonomy(rows: DataFrame) -> DataFrame:
    """Taxonomy rows with trimmed and normalised cells; rows blank in all three cells drop."""
    cells = {"main": "main_category", "sub": "sub_category", "sub2": "sub2_category"}
    out = rows.where(~(is_blank("main_category") & is_blank("sub_category") & is_blank("sub2_category")))
    cols = [F.col("ord")]
    for short, name in cells.items():
        cols.append(F.coalesce(trim_ws(name), F.lit("")).alias(short))
    out = out.select(*cols)
    return out.select(
        "ord", "main", "sub", "sub2", *[category_name_taxonomy(c).alias(f"{c}_norm") for c in cells]
    )


# Reference SQL (DuckDB, tables as views by name) used by the tests.
def _taxonomy_sql() -> str:
    from ..functions.text import SQL_WS, sql_trim_ws

    def norm(c: str) -> str:
        return f"regexp_replace(lower({sql_trim_ws(f'replace({c}, chr(160), {chr(39)} {chr(39)})')}), '{SQL_WS}+', ' ', 'g')"

    cells = {"main": "main_category", "sub": "sub_category", "sub2": "sub2_category"}
    trimmed = ", ".join(f"coalesce({sql_trim_ws(c)}, '') AS {k}" for k, c in cells.items())
    return f"""
WITH t AS (SELECT ord, {trimmed} FROM taxonomy_rows)
SELECT ord, main, sub, sub2, {norm('main')} AS main_norm, {norm('sub')} AS sub_norm, {norm('sub2')} AS sub2_norm
FROM t WHERE NOT (main = '' AND sub = '' AND sub2 = '')
"""


READ_TAXONOMY_SQL = _taxonomy_sql()

TAXONOMY_CANDIDATES_SQL = f"""
WITH t AS ({READ_TAXONOMY_SQL})
SELECT ord, 'main' AS level, main_norm AS label, main, sub, sub2 FROM t WHERE main <> ''
UNION ALL SELECT ord, 'sub', sub_norm, main, sub, sub2 FROM t WHERE sub <> ''
UNION ALL SELECT ord, 'sub2', sub2_norm, main, sub, sub2 FROM t WHERE sub2 <> ''
"""


def _read_catalog_sql() -> str:
    from ..functions.text import sql_trim_ws

    return f"""
WITH p AS (
    SELECT id, name, list_filter(meta_data, lambda e: lower(e.key) = 'part_number') AS pnl,
           list_filter(meta_data, lambda e: e.key = 'manufacturer')[1].value AS manufacturer,
           list_filter(meta_data, lambda e: e.key = 'quantity')[1].value AS quantity
    FROM catalog_products
), k AS (
    SELECT id, CASE WHEN len(pnl) > 0 THEN {sql_trim_ws('pnl[1].value')} ELSE {sql_trim_ws('name')} END AS part_number,
           manufacturer, quantity
    FROM p
)
SELECT id, part_number, lower(part_number) AS part_key, manufacturer, quantity FROM k
"""


READ_CATALOG_SQL = _read_catalog_sql()


def _category_names_sql() -> tuple[str, str]:
    from ..functions.text import sql_category_name_store, sql_category_name_taxonomy

    tree = f"SELECT id, name, slug, parent, {sql_category_name_store('name')} AS label FROM store_categories"
    names = f"""
WITH raws AS (
    SELECT main_category AS raw FROM taxonomy_rows UNION SELECT sub_category FROM taxonomy_rows
    UNION SELECT sub2_category FROM taxonomy_rows UNION SELECT name FROM store_categories
)
SELECT raw, {sql_category_name_taxonomy('raw')} AS taxonomy, {sql_category_name_store('raw')} AS store
FROM raws WHERE raw IS NOT NULL
"""
    return tree, names


READ_CATEGORY_TREE_SQL, NORMALIZE_CATEGORY_NAME_SQL = _category_names_sql()
